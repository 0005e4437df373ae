"""Packing documents into training sequences, similar documents next to each other.

Each document becomes a point: its byte four-grams are hashed into a count vector, which a fixed
random projection takes to a few dimensions. Sorting by the position along a Hilbert curve puts
near points near each other in one order that Spark can sort by range.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.rows import add_columns, corpus, small, text_bytes, tidy
from postpulse.llm.tokenizing import kept_encoder, load_tokenizer

SEQUENCE = 2048
END_ID = 1
DIMENSIONS, BITS = 3, 16
_HASH_BITS = 12
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Sequences of one task have ids from its number times this.
_SEQUENCES_PER_TASK = 1 << 40


def project(texts: list[bytes]) -> np.ndarray:
    """A point in ``DIMENSIONS`` dimensions for each text, each coordinate from 0 to ``2 ** BITS - 1``."""
    directions = np.random.default_rng(11).standard_normal((1 << _HASH_BITS, DIMENSIONS))
    points = np.zeros((len(texts), DIMENSIONS))
    for row, text in enumerate(texts):
        data = np.frombuffer(text.lower() + b"\0\0\0", np.uint8).astype(np.uint32)
        grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
        vector = np.sqrt(np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _HASH_BITS), minlength=1 << _HASH_BITS))
        points[row] = vector @ directions / max(np.sqrt(len(grams)), 1)
    return np.clip((points + 4) * (1 << BITS) / 8, 0, (1 << BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The position of each point (a row of non-negative integers below ``2 ** bits``) along a Hilbert curve."""
    axes = points.T.copy()
    step = 1 << (bits - 1)
    while step > 1:  # undo, from the coarsest level on, how each part of the curve is turned and mirrored
        for axis in axes:
            mirrored = (axis & step) > 0
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & (step - 1))
            axes[0] ^= np.where(mirrored, step - 1, swapped)
            axis ^= swapped
        step >>= 1
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    parity = np.zeros_like(axes[0])
    for level in range(1, bits):
        parity ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= parity
    keys = np.zeros_like(parity)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID, length: int = SEQUENCE,
                   keep_words: bool = False) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` ids.

    Returns a row per piece: the ids ``start`` to ``start + length`` of the ``doc_tokens`` ids of a document
    (``end_id`` last; a null text is empty), at ``offset`` of sequence ``sequence_id``. Every task fills its sequences
    one after the other. What remains at its end goes to sequences whose lengths are powers of two, so nothing needs padding.
    With ``keep_words`` a worker remembers the ids of words from one task to the next, which is faster but holds its memory.
    """
    def place():
        return lambda batch: [pa.array(hilbert_keys(project(text_bytes(batch))))]

    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack(batches):
        encoder = (kept_encoder if keep_words else load_tokenizer)(definition.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        rest, sequence = _Run.empty(), None
        for batch in small(batches):
            if not batch.num_rows:
                continue
            if sequence is None:
                sequence = batch.column("task")[0].as_py() * _SEQUENCES_PER_TASK
            ids = [x + end for x in encoder.encode(text_bytes(batch))]
            run = rest.then(_Run.of(batch.column("doc_id").to_pylist(), ids, encoder.dtype))
            full = len(run.ids) // length
            yield run.pieces(np.arange(full + 1) * length, sequence)
            rest, sequence = run.after(full * length), sequence + full
        if len(rest.ids):
            powers = [1 << i for i in reversed(range(length.bit_length())) if len(rest.ids) >> i & 1]
            yield rest.pieces(np.cumsum([0, *powers]), sequence)

    keyed = add_columns(documents.select("doc_id", "text"), "place long", place)
    # Copies share a place on the curve; their ids, then their texts, spread them over tasks.
    order = [F.col("place"), F.col("doc_id"), F.xxhash64("text")]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("doc_id", "text", F.spark_partition_id().cast("long").alias("task")).mapInArrow(tidy(pack), _PIECES)


class _Run:
    """Consecutive ids with the parts of documents that they are."""

    def __init__(self, ids: np.ndarray, docs: list, starts: np.ndarray, sizes: np.ndarray, totals: np.ndarray):
        self.ids, self.docs, self.starts, self.sizes, self.totals = ids, docs, starts, sizes, totals

    @classmethod
    def empty(cls) -> _Run:
        none = np.empty(0, np.int64)
        return cls(np.empty(0, "<u4"), [], none, none, none)

    @classmethod
    def of(cls, docs: list, ids: list[bytes], dtype: np.dtype) -> _Run:
        sizes = np.array([len(x) for x in ids], np.int64) // dtype.itemsize
        return cls(np.frombuffer(b"".join(ids), dtype).astype("<u4"), docs, np.zeros_like(sizes), sizes, sizes)

    def then(self, other: _Run) -> _Run:
        joined = [np.concatenate((getattr(self, k), getattr(other, k))) for k in ("starts", "sizes", "totals")]
        return _Run(np.concatenate((self.ids, other.ids)), self.docs + other.docs, *joined)

    def after(self, n: int) -> _Run:
        """What follows the first ``n`` ids."""
        ends = np.cumsum(self.sizes)
        first = int(np.searchsorted(ends, n, side="right"))
        starts, sizes = self.starts[first:].copy(), self.sizes[first:].copy()
        if len(sizes):
            cut = n - int(ends[first] - sizes[0])
            starts[0] += cut
            sizes[0] -= cut
        return _Run(self.ids[n:].copy(), self.docs[first:], starts, sizes, self.totals[first:])

    def pieces(self, edges: np.ndarray, sequence: int) -> pa.RecordBatch:
        """The pieces of the sequences that lie between ``edges``; the first is number ``sequence``."""
        begins = np.cumsum(self.sizes) - self.sizes
        cuts = np.union1d(begins[begins < edges[-1]], edges)
        at, sizes = cuts[:-1], np.diff(cuts)
        doc = np.searchsorted(begins, at, side="right") - 1
        own = np.searchsorted(edges, at, side="right") - 1
        data = self.ids.tobytes()
        columns = [pa.array([self.docs[i] for i in doc.tolist()], pa.int64()), pa.array(self.starts[doc] + at - begins[doc]), pa.array(sizes),
                   pa.array(self.totals[doc]), pa.array(own + sequence), pa.array(at - edges[own]),
                   pa.array([data[4 * a: 4 * (a + n)] for a, n in zip(at.tolist(), sizes.tolist())], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(corpus(spark, tables_dir, "doc_id", "text"), tokenizer, keep_words=True)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
