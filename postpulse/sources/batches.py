"""Idempotent per-batch outputs for ``foreachBatch`` sinks.

A micro-batch may run again after a failure. Each batch is written once, to
``<root>/batch=<key>/attempt=<uuid>``; a later run of the same batch finds the committed attempt
(the one holding ``_SUCCESS``) and writes nothing. Readers only see committed attempts, so a crash
in the middle of a write never shows half a batch. Nothing is ever deleted.

Folders are listed through Hadoop's FileSystem API, so the root may be HDFS, S3 or local.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH_DIR = re.compile(r"^batch=(.+)$")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath))


def _subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]


def committed_attempt(spark: SparkSession, root: str, key) -> str | None:
    """Path of the committed attempt of batch ``key``, if any."""
    batch_dir = f"{root}/batch={key}"
    for name in sorted(_subdirs(spark, batch_dir)):
        candidate = f"{batch_dir}/{name}"
        if path_exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def write_batch(df: DataFrame, root: str, key) -> str:
    """Write ``df`` as batch ``key`` unless that batch is already committed; return its path."""
    spark = df.sparkSession
    done = committed_attempt(spark, root, key)
    if done:
        return done
    target = f"{root}/batch={key}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return target


def committed_batches(spark: SparkSession, root: str) -> dict[str, str]:
    """Batch key -> committed attempt path, for every committed batch under ``root``.

    One glob for ``batch=*/attempt=*/_SUCCESS`` lists them all in a single file-system call.
    """
    fs, _ = _filesystem(spark, root)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*/attempt=*/_SUCCESS")
    statuses = fs.globStatus(pattern) or []
    out: dict[str, str] = {}
    for status in statuses:
        attempt = status.getPath().getParent()
        match = _BATCH_DIR.match(attempt.getParent().getName())
        if match and match.group(1) not in out:
            out[match.group(1)] = attempt.toString()
    return out


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches under ``root`` as one DataFrame with a string ``batch`` column."""
    batches = committed_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch", T.StringType())]))
    paths = [path for _, path in sorted(batches.items())]
    key = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([^/]+)/attempt=", 1)
    return spark.read.schema(schema).parquet(*paths).withColumn("batch", key)


def read_latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The committed batch with the greatest numeric key (a complete-mode snapshot)."""
    batches = committed_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema)
    latest = max(batches, key=lambda k: int(k))
    return spark.read.schema(schema).parquet(batches[latest])
