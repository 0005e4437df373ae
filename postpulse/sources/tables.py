"""Reading the input tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "submissions", "post_comments", "topic_messages", "stored_posts", "lexicon", "watch_configs",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The table's path for a streaming reader, which takes a single file only by a pattern that matches it.

    The pattern matches nothing else, and a folder of files as well as one file.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it yields fewer partitions than the cluster has cores.

    A small table stored as one Parquet row group is read by a single task, and the per-row
    decoding and scoring after it would run on one core. At scale a scan has far more partitions
    than cores and this is a no-op. Catalyst still pushes column pruning and filters below the
    repartition into the scan.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without a local SparkContext (Spark Connect) keep the scan as it is
    return df.repartition(cores) if partitions < cores else df


def in_pieces(df: DataFrame, pieces: int = 8) -> DataFrame:
    """Deal every partition of a scan out to ``pieces`` tasks, and to no fewer tasks than the cluster has cores.

    A scan's partitions have up to a fixed size on disk. Decoded payloads take many times that, so
    a job that keeps them in memory works on smaller parts.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df  # as in ``spread``
    return df.repartition(max(cores, pieces * partitions))


def read_table(spark: SparkSession, tables_dir: str, name: str, balance: bool = True) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan.

    ``balance`` spreads a scan with fewer partitions than cores (see ``spread``); small dimension
    tables (the lexicon, the watch configs) are read as they are.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if balance else df


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submissions")


def post_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_comments")


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def stored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_posts")


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon", balance=False)


def watch_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watch_configs", balance=False)
