"""Phrases whose words keep company more than their parts would suggest, counted by sorting suffixes.

Every word begins a suffix: its language and up to ``WORDS`` words of its piece of text. Equal suffixes of a slice of
text are counted together. They end early where two neighbouring words are surely too rare a pair for any phrase: one pass over
the text before counts pairs in a table of fixed size, where a crowded place can only keep more. The suffixes then go to ranges of their leading words, which split even the most frequent
beginning over many tasks. Each range is sorted by multikey three-way quicksort on suffix pointers: a part of equal words is a
phrase, its weight the phrase's count, and parts below the least count are given up. A phrase that may go on in the
neighbouring range is handed on whatever its count, and added up.
"""

from __future__ import annotations

import zlib
from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.rows import corpus, small, stored
from postpulse.llm.word_windows import mixed, prefix_sums, span_hashes

#: Longest phrase, least count of a phrase, and phrases reported of each language.
WORDS, LEAST_COUNT, REPORTED = 4, 30, 2000
#: A phrase is dropped if a longer one that holds it is at least this frequent, in per cent of its own count.
ABSORBED_PERCENT = 80
#: Bytes of text whose suffixes one task sorts, about.
RANGE_BYTES = 8 << 20
#: Places of the table that counts pairs of words, by hash, and the parts it is added up in.
PAIR_PLACES, _PARTS = 1 << 23, 64
#: A suffix this frequent in one slice of text is kept back, to leave the task only once.
_OFTEN, _KEPT_BACK = 16, 200_000

_BETWEEN = b"\n"
_ENDS = b".,;:!?\n\x0b\x0c\r"
_BLANKS = b" \t"
_CONTROLS = bytes(range(9))
#: Letters A-Z in lower case; line feeds, which sort before all that a word holds, in place of what words cannot hold;
#: and, for the control characters below the line feed, characters that no word can hold.
_WRITTEN = np.arange(256, dtype=np.uint8)
_WRITTEN[65:91] += 32
_WRITTEN[list(_ENDS + _BLANKS)] = 10
_WRITTEN[list(_CONTROLS)] = list(_ENDS.replace(b"\n", b""))
_READ = bytes.maketrans(_ENDS.replace(b"\n", b"") + b"\n", _CONTROLS + b" ")
_KIND = np.zeros(256, np.uint8)
_KIND[list(_BLANKS)], _KIND[list(_ENDS)] = 1, 2


def _gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The parts of ``data`` as binary values."""
    ends = np.cumsum(sizes)
    places = np.repeat(starts - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])


class _Written:
    """The words of texts that share a language, one line each, and which of them follow each other within a piece."""

    def __init__(self, texts: list[bytes], lang: str):
        data = np.frombuffer(_BETWEEN.join([*texts, b""]), np.uint8)
        kind = _KIND[data]
        word = kind == 0
        before = np.concatenate(([False], word[:-1]))
        ended = np.cumsum(kind == 2, dtype=np.int32)[word & ~before]
        self.text = _WRITTEN[data][word | before]
        self.begins = np.concatenate(([0], np.flatnonzero(self.text == 10) + 1))
        self.followed = np.concatenate((ended[1:] == ended[:-1], [False]))[: len(ended)]
        self._sums, self._seed = prefix_sums(self.text), np.uint64(zlib.crc32(lang.encode()))

    def hashes(self, first: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """One hash for each run of ``sizes`` words."""
        return mixed(span_hashes(self._sums, self.begins[first], self.begins[first + sizes] - 1) + self._seed)

    def pairs(self, places: int) -> tuple[np.ndarray, np.ndarray]:
        """Where pairs begin, and their places in a table of so many."""
        first = np.flatnonzero(self.followed)
        return first, (self.hashes(first, 2) % np.uint64(places)).astype(np.int64)

    def suffixes(self, frequent: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The words and the count of each distinct suffix; ``frequent`` has a bit for each place in the table of pairs."""
        first, places = self.pairs(8 * len(frequent))
        going = np.zeros(len(self.followed) + WORDS, np.int64)
        going[first] = frequent[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1
        words = np.arange(len(self.followed))
        sizes = np.ones(len(words), np.int64)
        for ahead in range(WORDS - 2, -1, -1):
            sizes = 1 + going[words + ahead] * sizes
        _, at, counts = np.unique(self.hashes(words, sizes), return_index=True, return_counts=True)
        starts = self.begins[at]
        return _gathered(self.text, starts, self.begins[at + sizes[at]] - 1 - starts), counts


def _by_language(batches):
    """The words of all texts, a slice of one language at a time."""
    for batch in small(batches):
        groups: dict[str, list[bytes]] = {}
        for text, lang in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lang").to_pylist()):
            groups.setdefault("und" if lang is None else lang, []).append(text or b"")
        for lang, texts in groups.items():
            yield lang, _Written(texts, lang)


def _frequent_pairs(rows: DataFrame, least: int, places: int) -> np.ndarray:
    """A bit for each place in the table of pairs: whether ``least`` pairs or more fell on it."""

    def count(batches):
        table = np.zeros(places, np.uint8)
        for _, written in _by_language(batches):
            met, counts = np.unique(written.pairs(places)[1], return_counts=True)
            table[met] = np.minimum(table[met] + counts, 255)
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([part.tobytes() for part in np.split(table, _PARTS)], pa.binary())], names=["part", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = np.minimum(sums.get(part, 0) + np.frombuffer(counts, np.uint8).astype(np.uint16), 255)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([np.packbits(x >= min(least, 255)).tobytes() for x in sums.values()], pa.binary())], names=["part", "frequent"])

    counted = rows.mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(add, "part int, frequent binary")
    found = {r.part: r.frequent for r in counted.collect()}  # one bit a place, a megabyte in all
    return np.frombuffer(b"".join(found.get(part, bytes(places // _PARTS // 8)) for part in range(_PARTS)), np.uint8)


def _written_out(batches, frequent_pairs: np.ndarray):
    """``lang``, ``words`` and ``n`` of the suffixes of all texts; frequent ones once a task."""
    names = ["lang", "words", "n"]
    often: Counter = Counter()

    def kept_back():
        keys = list(often)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.binary()), pa.array(list(often.values()), pa.int64())], names=names)
        often.clear()

    for name, written in _by_language(batches):
        words, counts = written.suffixes(frequent_pairs)
        frequent = counts >= _OFTEN
        for key, n in zip(words.filter(pa.array(frequent)).to_pylist(), counts[frequent].tolist()):
            often[name, key] += n
        rest = pa.array(~frequent)
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()).take(pa.array(np.zeros(int((~frequent).sum()), np.int32))), words.filter(rest), pa.array(counts[~frequent])], names=names)
        if len(often) > _KEPT_BACK:
            yield from kept_back()
    yield from kept_back()


def frequent_prefixes(keys: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The prefixes of the rows of ``keys`` that weigh ``least`` or more: a row that has each, its length and its weight.

    Rows end at a zero. All parts of a level are split at once, each around its middle row's key into smaller, equal and
    greater ones; equal ones go on with the next key, and parts that weigh too little are left.
    """
    pointers, starts, depths = np.arange(len(keys)), np.zeros(min(len(keys), 1), np.int64), np.zeros(min(len(keys), 1), np.int64)
    found = []
    while len(starts):
        sizes = np.diff(np.append(starts, len(pointers)))
        part = np.repeat(np.arange(len(starts)), sizes)
        own = keys[pointers, depths[part]]
        pivots = own[starts + sizes // 2]
        side = part * 3 + (own >= pivots[part]) + (own > pivots[part])
        order = np.argsort(side, kind="stable")
        pointers, side = pointers[order], side[order]
        begins = np.flatnonzero(np.concatenate(([True], side[1:] != side[:-1])))
        weight = np.add.reduceat(weights[pointers], begins)
        parent, equal = side[begins] // 3, side[begins] % 3 == 1
        depth = depths[parent] + equal
        going = (weight >= least) & ~(equal & (pivots[parent] == 0))
        met = going & equal
        found.append((pointers[begins[met]], depth[met], weight[met]))
        going &= depth < keys.shape[1]
        kept = np.repeat(going, np.diff(np.append(begins, len(pointers))))
        lengths = np.diff(np.append(begins, len(pointers)))[going]
        pointers, starts, depths = pointers[kept], np.cumsum(lengths) - lengths, depth[going]
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def _keys(languages: list[int], words: pa.Array) -> np.ndarray:
    """A row for each suffix: the number of its language, the hashes of its words, then zeros."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset: words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    offsets -= offsets[0]
    gaps = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], gaps + 1)))
    ends = np.sort(np.concatenate((offsets[1:], gaps)))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    keys = np.zeros((len(words), WORDS + 1), np.uint64)
    keys[:, 0] = languages
    keys[owner, np.arange(len(starts)) - np.searchsorted(owner, owner) + 1] = span_hashes(prefix_sums(data), starts, ends) | np.uint64(1)
    return keys


def _sorted_range(batches, least: int):
    """``lang``, ``words`` (null for all words of the language) and ``n`` of the phrases in one range of suffixes."""
    numbers: dict[str, int] = {}
    lang, words, keys, weights, ends = [], [], [], [], []
    for batch in batches:
        names, values = batch.column("lang").to_pylist(), batch.column("words")
        if names:
            first = sum(map(len, lang))
            rows = list(zip(names, values.to_pylist(), range(first, first + len(names))))
            ends += [min(rows), max(rows)]
            lang.append(batch.column("lang"))
            words.append(values)
            keys.append(_keys([numbers.setdefault(name, len(numbers) + 1) for name in names], values))
            weights.append(batch.column("n").to_numpy())
    if not ends:
        return
    lang, words, keys, weights = pa.concat_arrays(lang), pa.chunked_array(words), np.concatenate(keys), np.concatenate(weights)
    edges = [min(ends)[2], max(ends)[2]]
    # What the range's first and last suffix begin with may go on in the next range.
    shared = [np.cumprod((keys == keys[edge]) & (keys[edge] != 0), axis=1).sum(axis=1) for edge in edges]
    rows, lengths, counts = frequent_prefixes(keys, weights, least)
    inner = (lengths > shared[0][rows]) & (lengths > shared[1][rows])
    found = list(zip(rows[inner].tolist(), lengths[inner].tolist(), counts[inner].tolist()))
    for edge, own, other in ((edges[0], shared[0], None), (edges[1], shared[1], shared[0])):
        for length in range(1 + (0 if other is None else int(other[edge])), int(own[edge]) + 1):
            found.append((edge, length, int(weights[own >= length].sum())))
    texts = [_BETWEEN.join(words[row].as_py().split(_BETWEEN)[: length - 1]).translate(_READ) if length > 1 else None for row, length, _ in found]
    yield pa.RecordBatch.from_arrays([lang.take(pa.array([row for row, _, _ in found])), pa.array(texts, pa.binary()).cast(pa.string()), pa.array([n for _, _, n in found], pa.int64())], names=["lang", "phrase", "n"])


def count_phrases(documents: DataFrame, least: int = LEAST_COUNT, pair_places: int = PAIR_PLACES) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for all phrases of up to ``WORDS`` words that occur ``least`` times or more.

    Words are what spaces and tabs part within a piece, and pieces end at ``.,;:!?`` and line ends; letters A-Z count as
    lower-case. ``phrase`` joins its words by spaces, and is null for the number of all words of the language. Texts without a
    language are in ``und``; null texts have no words.
    """
    rows = documents.select("text", F.col("lang").cast("string").alias("lang"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(ceil(size / RANGE_BYTES), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    frequent = _frequent_pairs(rows, least, pair_places)
    suffixes = rows.mapInArrow(lambda batches: _written_out(batches, frequent), "lang string, words binary, n long")
    routed = suffixes.repartitionByRange(ranges, "lang", "words")
    found = routed.mapInArrow(lambda batches: _sorted_range(batches, least), "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _part(words: Column, first: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def mine_phrases(documents: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` best phrases of two to ``WORDS`` words in each language of ``documents(text, lang)``.

    A phrase of count ``a`` can be cut in two after any word; with ``l`` and ``r`` the counts of the two parts, its
    ``score`` is 2,000,000 a / (l + r), rounded down, at the cut where that is lowest. Phrases that mostly occur within one longer
    phrase are left out. ``n`` counts all words of the language. Equal scores are ranked by count, then by phrase.
    """
    counts = stored(count_phrases(documents, least), "phrase-counts")
    phrases = counts.where(F.col("phrase").isNotNull()).withColumn("words", F.split("phrase", " "))
    long = phrases.where(F.size("words") > 1)

    # Of each longer phrase, all phrases of two words or more within it.
    spans = [(first, size, length) for size in range(3, WORDS + 1) for length in range(2, size) for first in range(1, size - length + 2)]
    within = F.filter(F.array(*[F.when(F.size("words") == size, F.array_join(F.slice("words", first, length), " ")) for first, size, length in spans]), lambda x: x.isNotNull())
    held = long.where(F.size("words") > 2).select("lang", F.explode(within).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = long.join(held, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * ABSORBED_PERCENT))

    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"), _part(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The best of each of many shares of a language first, so that no task sorts all its phrases.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    top = lambda rows, *groups: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *groups).orderBy(*best)).cast("long")).where(F.col("rank") <= reported)
    ranked = top(top(lowest.withColumn("share", share), "share").drop("rank", "share"))
    totals = counts.where(F.col("phrase").isNull()).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that the documents name."""
    return mine_phrases(corpus(spark, tables_dir, "text", "lang"))
