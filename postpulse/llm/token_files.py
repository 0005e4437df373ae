"""Token ids of a corpus as compressed files, in document order.

A file set is a folder with two Parquet tables. ``code`` holds the length of each id's canonical
Huffman code, which defines the code, fitted to the counts of the whole corpus. ``blocks`` holds
independent blocks of about a million ids: the documents, their sizes, the encoded ids, and the bit
offsets at which decoding can begin. ``shard`` and ``position`` put the blocks in order.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.llm.huffman import STRIDE, Code, code_lengths
from postpulse.llm.rows import add_columns, corpus, small, stored, text_bytes, tidy
from postpulse.llm.tokenizing import kept_encoder as _kept_encoder
from postpulse.session import new_work_dir

BLOCK_IDS = 1 << 20
END_ID = 2

_BLOCKS = "shard int, position long, n long, doc_ids array<long>, sizes array<long>, offsets array<long>, data binary"


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian, 16 bits each if the vocabulary allows, else 32), ``end_id`` last.

    A null text is encoded as an empty one.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def start():
        encoder = _kept_encoder(definition.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        return lambda batch: [pa.array([ids + end for ids in encoder.encode(text_bytes(batch))], pa.binary())]

    return add_columns(documents.select("doc_id", "text"), "ids binary", start, drop=("text",))


def _count_ids(tokens: DataFrame, dtype: str) -> np.ndarray:
    def count(batches):
        total = np.zeros(1, np.int64)
        for batch in small(batches):
            counts = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype))
            if len(counts) > len(total):
                total, counts = counts, total
            total[: len(counts)] += counts
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = counts["id"].to_numpy()
    result = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    result[ids] = counts["n"].to_numpy()
    return result


def write_token_files(tokens: DataFrame, path: str, dtype: str = "<u2") -> None:
    """Write ``tokens(doc_id, ids)`` to a new file set at ``path``, by ascending ``doc_id``.

    Null ids come first. Rows of one ``doc_id`` follow each other, equal ones in any order. ``tokens`` is read
    several times, so it should be a stored table.
    """
    spark = tokens.sparkSession
    lengths = code_lengths(_count_ids(tokens, dtype))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id long, length int").coalesce(1).write.parquet(f"{path}/code")

    def encode(batches):
        code = Code(lengths)
        for batch in small(batches):
            ids = batch.column("ids").to_pylist()
            sizes = np.array([len(x) for x in ids], np.int64) // np.dtype(dtype).itemsize
            data, offsets = code.encode(np.frombuffer(b"".join(ids), dtype), sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("doc_id"), pa.array(sizes), pa.array(data, pa.binary()), pa.array(offsets, pa.list_(pa.int64()))],
                names=["shard", "doc_id", "size", "data", "offsets"])

    # Dealing rows out by range reads them twice, so they are encoded only after that.
    ordered = tokens.select("doc_id", "ids", F.xxhash64("ids").alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    placed = ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "ids")
    placed.mapInArrow(tidy(lambda batches: _gather(encode(batches))), _BLOCKS).write.parquet(f"{path}/blocks")


def _gather(batches):
    """Join documents to blocks of ``BLOCK_IDS`` ids or a little more."""
    position, rows, n = 0, [], 0

    def block():
        starts = np.cumsum([0] + [len(r["data"]) for r in rows]) * 8
        offsets = [o + int(s) for r, s in zip(rows, starts) for o in r["offsets"]]
        row = {"shard": rows[0]["shard"], "position": position, "n": n, "doc_ids": [r["doc_id"] for r in rows],
               "sizes": [r["size"] for r in rows], "offsets": offsets, "data": b"".join(r["data"] for r in rows)}
        return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            n += row["size"]
            if n >= BLOCK_IDS:
                yield block()
                position, rows, n = position + n, [], 0
    if rows:
        yield block()


_BLOCK_SCHEMA = pa.schema([("shard", pa.int32()), ("position", pa.int64()), ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("sizes", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("data", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (32 bits each)."""
    code = spark.read.schema("id long, length int").parquet(f"{path}/code").toArrow()
    coded = code["id"].to_numpy()
    lengths = np.zeros(int(coded.max(initial=0)) + 1, np.uint8)
    lengths[coded] = code["length"].to_numpy()
    blocks = spark.read.schema(StructType.fromDDL(_BLOCKS)).parquet(f"{path}/blocks")
    # One row for each task that wrote the blocks.
    shards = sorted(map(tuple, blocks.groupBy("shard").agg(F.sum("n")).collect()))
    before = dict(zip([s for s, _ in shards], np.cumsum([0] + [n for _, n in shards]).tolist()))

    def decode(batches):
        code = Code(lengths)
        for batch in small(batches):
            for block in batch.to_pylist():
                sizes = np.array(block["sizes"], np.int64)
                runs = -(-sizes // STRIDE)
                run_sizes = np.full(int(runs.sum()), STRIDE)
                run_sizes[np.cumsum(runs)[runs > 0] - 1] = (sizes - (runs - 1) * STRIDE)[runs > 0]
                ids = code.decode(block["data"], np.array(block["offsets"], np.int64), run_sizes).astype("<u4").tobytes()
                ends = np.cumsum(np.concatenate(([0], sizes)))
                starts = ends[:-1] + before[block["shard"]] + block["position"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts), pa.array([ids[4 * a: 4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")


def corpus_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, write them as token files, and list what the files hold of each document."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = stored(tokenize(corpus(spark, tables_dir, "doc_id", "text"), tokenizer), "token-ids")
    path = new_work_dir(spark, "token-files")
    write_token_files(tokens, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
