"""Read-only jobs over the stored-post table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import title_prefix as prefix_of
from postpulse.schemas import STORED_COLUMNS
from postpulse.sources import tables

log = logging.getLogger(__name__)


def title_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored title cut to its first 50 code points, without an ellipsis."""
    stored = tables.stored_posts(spark, tables_dir)
    return stored.select("local_id", prefix_of(F.col("title")).alias("title_prefix"))


def post_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored rows, repeats included; 0 for an empty table."""
    return tables.stored_posts(spark, tables_dir).agg(F.count(F.lit(1)).alias("post_count"))


def stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with all its columns."""
    return tables.stored_posts(spark, tables_dir).select(*STORED_COLUMNS)


def stored_posts_view(spark: SparkSession, tables_dir: str, display: bool = False) -> DataFrame:
    """Every stored row's local id, post id, title, body and community, unchanged.

    Logs the number of stored rows (0 when empty). With ``display``, prints it and the first rows under
    their column names.
    """
    stored = tables.stored_posts(spark, tables_dir)
    rows = stored.select("local_id", "reddit_id", "title", "selftext", "subreddit")
    count = stored.count()
    log.warning("stored posts: %s", count)
    if display:
        print(f"stored posts: {count}")
        rows.show(truncate=False)
    return rows


def duplicate_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids stored more than once: copies, first and last local id, communities seen."""
    stored = tables.stored_posts(spark, tables_dir).where(F.col("reddit_id").isNotNull())
    grouped = stored.groupBy("reddit_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("local_id").alias("first_local_id"),
        F.max("local_id").alias("last_local_id"),
        F.array_sort(F.collect_set("subreddit")).alias("communities"))
    return grouped.where(F.col("copies") > 1)


# Reference SQL (DuckDB dialect) of the jobs above, used by the tests.
POST_COUNT_SQL = "SELECT count(*) AS post_count FROM stored_posts"

STORED_TABLE_SQL = "SELECT local_id, reddit_id, title, selftext, subreddit, num_comments, ups, downs FROM stored_posts"

STORED_POSTS_VIEW_SQL = "SELECT local_id, reddit_id, title, selftext, subreddit FROM stored_posts"

TITLE_PREFIX_SQL = "SELECT local_id, substring(title, 1, 50) AS title_prefix FROM stored_posts"

DUPLICATE_POST_REPORT_SQL = """
SELECT reddit_id, count(*) AS copies, min(local_id) AS first_local_id, max(local_id) AS last_local_id,
       list_sort(list_distinct(list(subreddit) FILTER (WHERE subreddit IS NOT NULL))) AS communities
FROM stored_posts
WHERE reddit_id IS NOT NULL
GROUP BY reddit_id
HAVING count(*) > 1"""
