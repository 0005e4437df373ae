"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import Lexicon
from postpulse.functions.text import author_name, epoch_to_timestamp
from postpulse.operators.dedup import latest_posts
from postpulse.sources import tables


def load_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    return Lexicon.from_dataframe(tables.lexicon(spark, tables_dir))


def current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: its latest fetch."""
    return latest_posts(tables.submissions(spark, tables_dir))


def flat_posts(submissions: DataFrame) -> DataFrame:
    """Raw submissions reduced to the flat post record plus ``subreddit``."""
    return submissions.select(
        "title", "selftext", "url", "score", author_name(F.col("author")).alias("authorName"), "id",
        epoch_to_timestamp(F.col("created_utc")).alias("created_utc"), "permalink", "ups", "downs",
        "num_comments", "subreddit")
