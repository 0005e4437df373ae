"""Keeping one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], newest_first: list[Column]) -> DataFrame:
    """One row per key: the first row under ``newest_first``.

    Written as ``row_number() = 1`` so Spark plans a partial group limit before the shuffle:
    each map task forwards at most one row per key, so a key repeated many times costs no more
    shuffle than a key seen once.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return (df.withColumn("_latest_rank", F.row_number().over(w))
            .where(F.col("_latest_rank") == 1)
            .drop("_latest_rank"))


def latest_posts(submissions: DataFrame) -> DataFrame:
    """One row per post id: the fetch with the greatest ``fetched_at``.

    Rows equal in ``(id, fetched_at)`` are copies, so which copy survives does not matter.
    """
    return latest_per_key(submissions, ["id"], [F.col("fetched_at").desc_nulls_last()])
