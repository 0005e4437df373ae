"""Toxic texts, told from ordinary ones by two Kneser-Ney models that share their backoff counts.

Each class has a model of words, letter by letter after the letters before. An expression, which is the beginning of a
word, counts once for each different word before it, so that copied passages weigh no more than one. What a class has
rarely seen falls back on the counts of both classes together, which makes rare words say nothing. A text's score comes
from the mean difference of the two log-likelihoods a word. The median of these differences is taken off first, since it
tells the text's language and subject, while toxic words stand out from it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.rows import add_columns, corpus, remainder, stored
from postpulse.sources.tables import table_path

#: About so many labelled texts of each class are learnt from, and as many are set aside to learn what the scores mean.
LEARNT_TEXTS = 20_000
#: The models know so many expressions, the most frequent ones, of at most so many letters.
EXPRESSIONS, LETTERS = 300_000, 8
#: Absolute discount of every count, and how many counts the shared model is worth in each context.
DISCOUNT, SHARED_WEIGHT = 0.75, 300
_ALPHABET = 60
_END = " "
_BEGINNING = re.compile(rf"([^\W\d_]{{1,{LETTERS}}})[^\W\d_]*")
_REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """``differences``: toxic less ordinary log-likelihood of each expression; ``slope`` and ``offset`` turn means into chances."""

    differences: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0


class _Words(dict):
    """The difference of each word by its first ``LETTERS`` letters: that of the longest known beginning, found once."""

    def __init__(self, differences: dict[str, float]):
        super().__init__()
        self._differences = differences

    def __missing__(self, word: str) -> float:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        known, expression = self._differences, (word + _END)[:LETTERS]
        while expression and expression not in known:
            expression = expression[:-1]
        self[word] = found = known.get(expression, 0.0)
        return found


def _excess(texts: DataFrame, differences: dict[str, float], text: str) -> DataFrame:
    """``texts`` with ``excess``, how far a text's mean difference lies above its median one; 0 without words."""

    def start():
        words = _Words(differences)

        def one(value: str | None) -> float:
            found = np.array([words[w] for w in _BEGINNING.findall((value or "").lower())])
            return float(found.mean() - np.median(found)) if len(found) else 0.0

        return lambda batch: [[one(value) for value in batch.column(text).to_pylist()]]

    return add_columns(texts, "excess double", start)


def _expressions(labelled: DataFrame) -> DataFrame:
    """How many different words stand before each ``expression``, in ``toxic`` and in ``ordinary`` texts."""
    words = labelled.select("label", F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "").alias("words"))
    pairs = words.select("label", F.explode(F.transform("words", lambda w, i: F.struct(F.get("words", i - 1).alias("before"), w.alias("word")))).alias("pair"))
    counted = pairs.distinct().groupBy(F.col("pair.word").alias("word")).agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary"))
    ended = F.concat("word", F.lit(_END))
    beginnings = F.transform(F.sequence(F.lit(1), F.least(F.length(ended), F.lit(LETTERS))), lambda n: F.substring(ended, F.lit(1), n))
    return counted.select(F.explode(beginnings).alias("expression"), "toxic", "ordinary").groupBy("expression").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _differences(counts: pd.DataFrame) -> dict[str, float]:
    """Log-likelihood differences of all expressions, from the letters of each after the ones before."""
    counts = counts.assign(both=counts.toxic + counts.ordinary, context=counts.expression.str[:-1], length=counts.expression.str.len())
    kinds = ["toxic", "ordinary", "both"]
    contexts = counts.groupby("context")[kinds]
    seen, choices = contexts.transform("sum"), (counts[kinds] > 0).groupby(counts.context).transform("sum")
    kept = (counts[kinds] - DISCOUNT).clip(lower=0)
    shared = (kept.both + DISCOUNT * choices.both / _ALPHABET) / seen.both
    chance = {kind: (kept[kind] + (DISCOUNT * choices[kind] + SHARED_WEIGHT) * shared) / (seen[kind] + SHARED_WEIGHT) for kind in kinds[:2]}
    counts["own"] = np.log(chance["toxic"] / chance["ordinary"])
    found: dict[str, float] = {}
    for _, level in counts.sort_values("length").groupby("length"):
        found.update({e: own + found.get(c, 0.0) for e, c, own in zip(level.expression, level.context, level.own)})
    return found


def _fitted(excess: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression, by Newton's method; a weak prior keeps them finite."""
    x = np.column_stack((excess, np.ones(len(excess))))
    fit, prior = np.zeros(2), np.diag([1e-4, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + prior, x.T @ (weight * (label - p)) - prior @ fit)
        fit = fit + np.clip(step, -20, 20)
    return float(fit[0]), float(fit[1])


def learn_toxicity(labelled: DataFrame, texts_per_class: int = LEARNT_TEXTS) -> ToxicityModel:
    """Learn from rows of ``text`` and ``label``, 1 for toxic and 0 for ordinary; rows with a null in either count for nothing.

    Up to about ``texts_per_class`` rows of each label are learnt from, and a third as many show how scores turn into
    chances. Which ones they are depends on the text alone. Without rows of both labels the model finds nothing toxic.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("label").isin(0, 1)).select(F.col("label").cast("int").alias("label"), "text")
    found = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(found) < 2:
        return ToxicityModel({}, offset=-5.0)
    share = {label: min(1.0, texts_per_class * 4 / 3 / n) for label, n in found.items()}
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    drawn = stored(rows.withColumn("place", place / F.when(F.col("label") == 1, share[1]).otherwise(share[0])).where("place < 1"), "labelled-texts")
    counts = _expressions(drawn.where("place < 0.75")).orderBy(F.desc(F.col("toxic") + F.col("ordinary")), "expression").limit(EXPRESSIONS)
    differences = _differences(counts.toPandas())
    shown = _excess(drawn.where("place >= 0.75"), differences, "text").select("label", "excess").toPandas()
    if shown.label.nunique() < 2:
        return ToxicityModel(differences, offset=-5.0)
    return ToxicityModel(differences, *_fitted(shown.excess.to_numpy(), shown.label.to_numpy(), shown.label.map({k: 1 / v for k, v in share.items()}).to_numpy()))


def score_toxicity(texts: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``texts`` with ``score``, the chance that a text is toxic, and ``predicted``, 1 from a half on, else 0.

    Null, empty and wordless texts get the score of a text in which nothing stands out. Columns of the new names are replaced.
    """
    rows = texts.drop("score", "predicted")
    scored = _excess(rows, model.differences, text)
    chance = 1 / (1 + F.exp(-(F.col("excess") * model.slope + model.offset)))
    return scored.withColumn("score", chance).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("excess")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, having learnt from the labelled ones outside the held-out fifth."""
    documents = corpus(spark, tables_dir, "doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", F.col("toxic").alias("label"))
    model = learn_toxicity(documents.where(remainder("doc_id", 5) != 0).join(labels, "doc_id"))
    return score_toxicity(documents, model).select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
