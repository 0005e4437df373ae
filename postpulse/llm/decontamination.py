"""Finding and removing benchmark passages in training texts.

The benchmark's word windows form a hash set that every task holds. A task hashes each window of
its documents, looks the hashes up, and compares the words themselves wherever a hash is found.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.rows import add_columns, corpus, stored, text_bytes
from postpulse.llm.word_windows import Words
from postpulse.sources.tables import table_path

WINDOW = 10
#: At most about so many bytes of benchmark text are broadcast at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

# Letters are lower-cased within ASCII only; other ASCII characters than letters and digits separate words.
_NORMAL = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in bytes(range(256)).lower())


def normalised(text: bytes) -> bytes:
    return text.translate(_NORMAL)


class WindowSet:
    """The distinct word windows of some benchmark items, each with the items that hold it."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        windows: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, dict[int, list[bytes]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = Words(normalised(text))
            length = min(size, len(words))
            for first, code in enumerate(words.hashes(length).tolist() if length else []):
                window = words.run(first, length)
                if window not in windows:
                    hashes[length][code].append(window)
                windows[window].add(item)
        self.items = {k: sorted(v) for k, v in windows.items()}
        self.hashes = {n: np.array(sorted(codes), np.uint64) for n, codes in hashes.items()}

    def find(self, words: Words) -> tuple[np.ndarray, set[str]]:
        """For each word whether an occurring window covers it, and the items of these windows."""
        edges, found = np.zeros(len(words) + 1, np.int64), set()
        for length, known in self.hashes.items():
            codes = words.hashes(length)
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            for first in np.flatnonzero(known[at] == codes).tolist():
                if items := self.items.get(words.run(first, length)):
                    edges[first] += 1
                    edges[first + length] -= 1
                    found.update(items)
        return np.cumsum(edges[:-1]) > 0, found


def _spans(hit: np.ndarray) -> list[int]:
    """The runs of hit words as start, end, start, end, ..."""
    return np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])))).tolist()


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (word positions, start and end in turn) and ``items`` to each document.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer words than ``window`` is a window of its own.
    Null and empty texts have no words and no hits; repeated items and documents each count for themselves.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    found = documents.withColumns({"n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast("array<long>"), "items": F.array().cast("array<string>")})
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        broadcast = documents.sparkSession.sparkContext.broadcast([(r.item or "", bytes(r.text)) for r in part.collect()])

        def start(broadcast=broadcast):
            windows = WindowSet(broadcast.value, window)

            def work(batch):
                rows = []
                for text, spans, before in zip(text_bytes(batch), batch.column("hit_spans").to_pylist(), batch.column("items").to_pylist()):
                    words = Words(normalised(text))
                    hit, new = windows.find(words)
                    for first, end in zip(spans[::2], spans[1::2]):
                        hit[first:end] = True
                    rows.append((len(words), _spans(hit), sorted(new.union(before))))
                return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string())))]

            return work

        found = add_columns(found, "n_words long, hit_spans array<long>, items array<string>", start)
        if blocks > 1:
            found = stored(found, "benchmark-passages")
    return found


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents of which they are more than ``max_share``.

    A passage goes from its first to its last word with what stands between them; all other text stays as it is.
    """

    def start():
        def work(batch):
            return [pa.array([_cut(text, spans) if spans else text for text, spans in zip(batch.column("text").to_pylist(), batch.column("hit_spans").to_pylist())], pa.string())]

        return work

    found = find_passages(documents, benchmark, window)
    hit = F.expr("aggregate(sequence(0, size(hit_spans) - 1), 0L, (n, i) -> n + if(i % 2 = 1, hit_spans[i], -hit_spans[i]))")
    clean = found.where((F.size("hit_spans") == 0) | (hit <= F.col("n_words") * max_share))
    return add_columns(clean, "text string", start).select(*documents.columns)


def _cut(text: str, spans: list[int]) -> str:
    data = text.encode()
    kind = np.frombuffer(normalised(data), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], kind, [False]))))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for first, end in zip(spans[::2], spans[1::2]):
        kept.append(data[at: starts[first]])
        at = ends[end - 1]
    return b"".join([*kept, data[at:]]).decode()


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how many of its words stand in benchmark passages, and of which items."""

    def start():
        def work(batch):
            spans, items = batch.column("hit_spans").to_pylist(), batch.column("items").to_pylist()
            return [pa.array([sum(x[1::2]) - sum(x[::2]) for x in spans], pa.int64()), pa.array([len(x) for x in items], pa.int64()),
                    pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string())]

        return work

    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = find_passages(corpus(spark, tables_dir, "doc_id", "text"), benchmark).drop("text")
    counted = add_columns(found, "n_hit long, n_items long, items_sha256 string", start, drop=("hit_spans", "items"))
    return counted.withColumn("contaminated", F.col("n_hit") > 0)
