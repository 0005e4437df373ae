"""Prefix scans over ordered streams of rows, split into chunks so no single task scans a key.

``latest_before`` answers, for every row, "what is the greatest value among rows of the same key
with a lower position?" A plain window ``partitionBy(key).orderBy(position)`` would scan a busy
key in one task. Here positions are cut into fixed chunks: a window runs per (key, chunk), a
small table of chunk maxima gives each chunk the maximum of all earlier chunks, and the two are
combined. The chunk table has one row per chunk, so adaptive execution broadcasts it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions per chunk: each window task handles at most this many rows of one key.
DEFAULT_CHUNK = 1 << 16


def latest_before(df: DataFrame, keys: list[str], position: str, value: str, out: str,
                  chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same keys with a strictly lower ``position``.

    ``position`` must be unique within the keys (e.g. a message offset within its partition).
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(position) / chunk))
    within = (Window.partitionBy(*keys, "_chunk").orderBy(position)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = chunked.withColumn("_local_max", F.max(value).over(within))
    chunks = chunked.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_earlier_max", F.max("_chunk_max").over(earlier))
    chunks = chunks.select(*[F.col(k).alias(f"_c_{i}") for i, k in enumerate(keys)],
                           F.col("_chunk").alias("_c_chunk"), "_earlier_max")
    cond = [local["_chunk"] == chunks["_c_chunk"]]
    cond += [local[k].eqNullSafe(chunks[f"_c_{i}"]) for i, k in enumerate(keys)]
    joined = local.join(chunks, reduce(lambda a, b: a & b, cond), "left")
    result = joined.withColumn(out, F.greatest(F.col("_local_max"), F.col("_earlier_max")))
    return result.select(*df.columns, out)
