"""Ranking each community's current posts under the five listing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.ranking import check_sort, rank_posts
from postpulse.plans.common import current_posts

# Posts per community a listing returns unless told otherwise.
DEFAULT_LIMIT = 100


def ranked(spark: SparkSession, tables_dir: str, sort: str, limit: int | None = None, as_of=None) -> DataFrame:
    check_sort(sort)
    posts = current_posts(spark, tables_dir).select("id", "subreddit", "score", "ups", "downs", "created_utc")
    return rank_posts(posts, sort, limit, as_of=as_of).select("subreddit", "id", "sort_key", "rank")


def rank_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post ranked within its community by score, highest first."""
    return ranked(spark, tables_dir, "top")


def rank_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post ranked by votes weighed against age (log10 score + created / 45000)."""
    return ranked(spark, tables_dir, "hot")


def rank_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post ranked by creation time, newest first."""
    return ranked(spark, tables_dir, "new")


def rank_controversial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post ranked by controversy: many votes, evenly split."""
    return ranked(spark, tables_dir, "controversial")


def rank_rising(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Posts of the last 24 hours before ``as_of`` (default: newest post) ranked by score per hour."""
    return ranked(spark, tables_dir, "rising", as_of=as_of)


def top_n_per_community(spark: SparkSession, tables_dir: str, sort: str = "top",
                        n: int = DEFAULT_LIMIT) -> DataFrame:
    """The first ``n`` posts of each community under ``sort``; ``n <= 0`` keeps all."""
    return ranked(spark, tables_dir, sort, n)


# Reference SQL (DuckDB dialect) of each ranking over the same tables, used by the tests.
_LATEST_POSTS_SQL = """WITH posts AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""
_RANKED_SQL = """
SELECT subreddit, id, sort_key,
       CAST(row_number() OVER (PARTITION BY subreddit ORDER BY sort_key DESC, id ASC) AS INTEGER) AS rank
FROM keyed"""

RANK_TOP_SQL = _LATEST_POSTS_SQL + """, keyed AS (
  SELECT subreddit, id, CAST(score AS DOUBLE) AS sort_key FROM posts
)""" + _RANKED_SQL

RANK_HOT_SQL = _LATEST_POSTS_SQL + """, keyed AS (
  SELECT subreddit, id,
         round(sign(score) * log10(greatest(abs(CAST(score AS DOUBLE)), 1)) + created_utc / 45000, 7) AS sort_key
  FROM posts
)""" + _RANKED_SQL

RANK_NEW_SQL = _LATEST_POSTS_SQL + """, keyed AS (
  SELECT subreddit, id, CAST(created_utc AS DOUBLE) AS sort_key FROM posts
)""" + _RANKED_SQL

RANK_CONTROVERSIAL_SQL = _LATEST_POSTS_SQL + """, keyed AS (
  SELECT subreddit, id,
         CASE WHEN ups > 0 AND downs > 0
              THEN round(pow(CAST(ups AS DOUBLE) + downs, CAST(least(ups, downs) AS DOUBLE) / greatest(ups, downs)), 7)
              ELSE 0 END AS sort_key
  FROM posts
)""" + _RANKED_SQL

RANK_RISING_SQL = _LATEST_POSTS_SQL + """, ref AS (SELECT max(created_utc) AS as_of FROM posts),
keyed AS (
  SELECT subreddit, id, round(score / greatest((as_of - created_utc) / 3600.0, 1), 7) AS sort_key
  FROM posts, ref
  WHERE created_utc BETWEEN as_of - 86400 AND as_of
)""" + _RANKED_SQL

TOP_100_PER_COMMUNITY_SQL = "SELECT * FROM (" + RANK_TOP_SQL + ") WHERE rank <= 100"
