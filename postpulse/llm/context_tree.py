"""Scoring texts by context-tree weighting over bytes, and by a word-frequency model for comparison.

Every byte is predicted bit by bit from the bytes before it. For each context of no to five bytes, and each
place in the binary tree of the next byte, the training texts give two counts, and from them a
Krichevsky-Trofimov estimate. Context-tree weighting mixes the estimates of all depths: a node's own
estimate and its longer contexts share the weight according to how well each coded the training texts.
After training the mixture is fixed, so each run of six bytes has one code length.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.number_table import NumberTable
from postpulse.llm.rows import add_columns, corpus, remainder, small, stored, text_bytes

DEPTH = 5
#: Code lengths that are broadcast at a time, at 16 bytes each; more of them take several passes.
BLOCK_RUNS = 4_000_000
#: The most frequent words are looked up in a broadcast table, all others by a join.
FREQUENT_WORDS = 200_000

_EDGE = b"\xff"  # before and after each text; no UTF-8 text has this byte
_SLICE = 1 << 22
_END_TOKEN = b""


def byte_runs(text: bytes) -> np.ndarray:
    """For each byte of the text and its end, that byte with the ``DEPTH`` before it, as one number.

    ASCII letters count as lower case and any white space between words as one space.
    """
    data = np.frombuffer(_EDGE * DEPTH + b" ".join(text.lower().split()) + _EDGE, np.uint8).astype(np.int64)
    runs = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        runs |= data[DEPTH - back: len(data) - back] << (8 * back)
    return runs


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def count_runs(documents: DataFrame) -> DataFrame:
    """``run`` and ``n``, its count in the training texts, for every run of bytes of any text."""

    def count(batches):
        keys, counts, waiting, size = [], [], {True: [], False: []}, 0

        def settle():
            for training, runs in waiting.items():
                if runs:
                    found, n = np.unique(np.concatenate(runs), return_counts=True)
                    keys.append(found)
                    counts.append(n if training else np.zeros_like(n))
                    runs.clear()
            found, n = _summed(keys, counts)
            keys[:], counts[:] = [found], [n]

        for batch in small(batches):
            for text, training in zip(text_bytes(batch), batch.column("training").to_pylist()):
                runs = byte_runs(text)
                waiting[bool(training)].append(runs)
                size += len(runs)
                if size > _SLICE:
                    settle()
                    size = 0
                    if len(keys[0]) > _SLICE:
                        yield pa.RecordBatch.from_arrays([pa.array(keys.pop()), pa.array(counts.pop())], names=["run", "n"])
        if size:
            settle()
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(keys.pop()), pa.array(counts.pop())], names=["run", "n"])

    return documents.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _log_gamma(x: Column) -> Column:
    """Stirling's series six steps up, brought back down by the recurrence; exact to about twelve digits."""
    y = x + 6
    series = (y - 0.5) * F.ln(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - F.ln(x * (x + 1) * (x + 2)) - F.ln((x + 3) * (x + 4) * (x + 5))


def _bits(runs: DataFrame) -> DataFrame:
    """Each run's eight steps down the tree of its last byte: the ``context``, the ``node`` and the ``bit`` taken there."""
    byte = F.col("run").bitwiseAND(F.lit(255))
    taken = runs.select("run", "n", F.shiftright("run", 8).alias("context"), byte.alias("byte"), F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i"))
    return taken.select("run", "n", "context", F.expr("shiftright(256L | byte, 8 - i)").alias("node"), F.expr("shiftright(byte, 7 - i) & 1L").alias("bit"))


def code_lengths(runs: DataFrame) -> DataFrame:
    """``run`` and ``log_p``, the natural logarithm of its last byte's probability after the others."""
    steps = _bits(runs)
    zeros, ones = F.sum(F.when(F.col("bit") == 0, F.col("n")).otherwise(0)), F.sum(F.col("n") * F.col("bit"))
    level = steps.groupBy("context", "node").agg(zeros.cast("double").alias("zeros"), ones.cast("double").alias("ones"))
    estimate = _log_gamma(F.col("zeros") + 0.5) + _log_gamma(F.col("ones") + 0.5) - _log_gamma(F.col("zeros") + F.col("ones") + 1) - math.log(math.pi)
    levels = [stored(level.withColumn("weighted", estimate).withColumn("share", F.lit(1.0)), "contexts")]
    for depth in reversed(range(DEPTH)):  # from the longest contexts to none
        shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * depth) - 1))
        level = levels[-1].groupBy(shorter.alias("context"), "node").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("longer")).withColumn("own", estimate)
        best = F.greatest("own", "longer")
        levels.append(stored(level.select(
            "context", "node", "zeros", "ones", (best + F.ln((F.exp(F.col("own") - best) + F.exp(F.col("longer") - best)) / 2)).alias("weighted"),
            (F.exp(F.col("own") - best) / (F.exp(F.col("own") - best) + F.exp(F.col("longer") - best))).alias("share")), "contexts"))
    one = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    mixture = levels[-1].select("context", "node", (F.col("share") * one).alias("p"), (1 - F.col("share")).alias("rest"))
    for depth, level in enumerate(reversed(levels[:-1])):
        longer = level.withColumn("shorter", F.col("context").bitwiseAND(F.lit((1 << 8 * depth) - 1)))
        mixture = longer.join(mixture.withColumnRenamed("context", "shorter"), ["shorter", "node"]).select(
            "context", "node", (F.col("p") + F.col("rest") * F.col("share") * one).alias("p"), (F.col("rest") * (1 - F.col("share"))).alias("rest"))
    taken = steps.join(mixture, ["context", "node"])
    return taken.groupBy("run").agg(F.sum(F.ln(F.when(F.col("bit") == 1, F.col("p")).otherwise(1 - F.col("p")))).alias("log_p"))


def add_tree_scores(documents: DataFrame) -> DataFrame:
    """Add ``score``, the base-10 logarithm of each text's probability, to ``documents(text, training)``.

    The texts for which ``training`` holds are learnt from. What is predicted is the sequence of lower-case words and the
    end, as for word frequencies, so both scores compare. A null text is an empty one, which still has an end.
    """
    lengths = stored(code_lengths(stored(count_runs(documents.select("text", "training")), "byte-runs")), "code-lengths")
    blocks = -(-lengths.count() // BLOCK_RUNS) or 1
    scored = documents.withColumn("score", F.lit(0.0))
    for block in range(blocks):
        part = lengths.where(F.pmod(F.xxhash64("run"), F.lit(blocks)) == block).toArrow()
        table = documents.sparkSession.sparkContext.broadcast((part["run"].to_numpy(), part["log_p"].to_numpy() / math.log(10)))

        def start(table=table):
            runs, logs = table.value
            known = NumberTable(len(runs))
            known.add(runs, logs)
            return lambda batch: [pa.array([before + float(known.get(byte_runs(text), 0.0).sum()) for before, text in zip(batch.column("score").to_pylist(), text_bytes(batch))], pa.float64())]

        scored = add_columns(scored, "score double", start)
        if blocks > 1:
            scored = stored(scored, "tree-scores")
    return scored


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all ``texts(text)``; the empty word stands for the end of a text."""

    def count(batches):
        words: Counter = Counter()
        for batch in small(batches):
            for text in text_bytes(batch):
                words.update(text.lower().split())
                words[_END_TOKEN] += 1
                if len(words) > 1_000_000:
                    yield rows(words)
                    words.clear()
        yield rows(words)

    def rows(words):
        return pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Score every text by the context tree and by word frequencies, both learnt where ``training`` holds.

    Replaces ``text`` by ``n_tokens`` (words and one end), ``n_known`` (those in the training texts), ``train_tokens``,
    ``base_score`` and ``score``, both the base-10 logarithm of a probability.
    """
    rows = documents.withColumn("training", F.coalesce(training, F.lit(False)))
    vocabulary = stored(count_words(rows.where("training")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = total + 0.1 * (distinct + 1)
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = documents.sparkSession.sparkContext.broadcast(top)

    def start():
        words, counts = (column.to_pylist() for column in frequent.value.columns)
        logs = {word: math.log10((n + 0.1) / scale) for word, n in zip(words, counts)}

        def work(batch):
            columns = [], [], [], []
            for text in text_bytes(batch):
                words = text.lower().split()
                words.append(_END_TOKEN)
                found = list(map(logs.get, words))
                rare = Counter(word for word, log in zip(words, found) if log is None)
                n_rare = sum(rare.values())
                for column, value in zip(columns, (len(words), len(words) - n_rare, sum(x for x in found if x is not None), [{"word": w, "n": n} for w, n in rare.items()])):
                    column.append(value)
            return [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))))]

        return work

    numbered = add_tree_scores(rows).withColumn("row", F.monotonically_increasing_id())
    scored = stored(add_columns(numbered, "n_tokens long, n_known long, base_score double, rare array<struct<word: binary, n: long>>", start, drop=("text", "training")), "scores")
    # Frequent words are no part of this join, so none of its keys is hot.
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", F.col("r.word").alias("word"), F.col("r.n").alias("times")).join(vocabulary, "word", "left")
    logs = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(scale)) * F.col("times")
    rest = rare.groupBy("row").agg(F.sum(logs).alias("rare_score"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    kept = [c for c in scored.columns if c not in ("row", "rare", "rare_score", "n_tokens", "n_known", "base_score", "score")]
    return scored.join(rest, "row", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both scores of every document, learnt from nine tenths of them; ``held_out`` marks the others."""
    held_out = remainder("doc_id", 10) == 0
    documents = corpus(spark, tables_dir, "doc_id", "text")
    return score_texts(documents, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
