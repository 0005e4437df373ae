"""Jobs that check whether posts get from their listing to the stored-post table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import payload as pl
from postpulse.functions.keywords import DEFAULT_KEYWORDS, matches_any, valid_keywords
from postpulse.operators.dedup import latest_posts
from postpulse.sources import tables
from postpulse.sources.topics import FILTERED_TOPIC

# The way of a post, in order. A post that matches no keyword is not meant to go further.
STAGES = ("listed", "published", "matching", "relayed", "stored")


def delivery_stages(posts: DataFrame, messages: DataFrame, stored: DataFrame, keywords) -> DataFrame:
    """Per listed post ``id`` and ``subreddit``, and for each stage whether the post got there through all stages before.

    Every sign of a post is a row of its id. Merging them by id is one aggregate, so a post sent a million times shuffles no more
    than one row a task.
    """
    def signs(rows: DataFrame, post_id, subreddit=None, **reached) -> DataFrame:
        return rows.select(post_id.alias("id"), (F.lit(None).cast("string") if subreddit is None else subreddit).alias("subreddit"),
                           *[F.coalesce(reached.get(stage, F.lit(False)), F.lit(False)).alias(stage) for stage in STAGES])

    filtered = F.col("topic") == FILTERED_TOPIC
    sent = pl.decode_posts(messages, ("topic",), fields=("id",))
    rows = reduce(DataFrame.union, [
        signs(posts, F.col("id"), F.col("subreddit"), listed=F.lit(True), matching=matches_any(F.col("title"), keywords)),
        signs(sent, F.col("id"), published=~filtered, relayed=filtered),
        signs(stored, F.col("reddit_id"), stored=F.lit(True))])
    merged = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("subreddit").alias("subreddit"), *[F.max(stage).alias(stage) for stage in STAGES])
    through = [reduce(lambda a, b: a & b, [F.col(s) for s in STAGES[: n + 1]]).alias(STAGES[n]) for n in range(len(STAGES))]
    return merged.where("listed").select("id", "subreddit", *through)


def _stages(spark: SparkSession, tables_dir: str, keywords) -> DataFrame:
    keywords = valid_keywords(spark, keywords)
    posts = latest_posts(tables.submissions(spark, tables_dir).select("id", "subreddit", "title", "fetched_at"))
    return delivery_stages(posts, tables.topic_messages(spark, tables_dir), tables.stored_posts(spark, tables_dir), keywords)


def post_delivery_audit(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per community, how many of its listed posts were published, match a keyword, were relayed and were stored."""
    return _stages(spark, tables_dir, keywords).groupBy("subreddit").agg(*[F.count_if(F.col(stage)).alias(stage) for stage in STAGES])


def lost_posts(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """The listed posts that got lost on their way, with the stage they failed to reach: published, relayed or stored."""
    lost = (F.when(~F.col("published"), "published").when(F.col("matching") & ~F.col("relayed"), "relayed")
            .when(F.col("relayed") & ~F.col("stored"), "stored"))
    return _stages(spark, tables_dir, keywords).select("id", "subreddit", lost.alias("failed_to_reach")).where(F.col("failed_to_reach").isNotNull())
