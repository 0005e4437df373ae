"""Jobs that compare communities: when their mood turned, and which share their authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.sentiment import score_rows
from postpulse.functions.text import epoch_to_timestamp
from postpulse.operators.dedup import latest_posts
from postpulse.operators.ordering import top_in_groups
from postpulse.plans.common import load_lexicon
from postpulse.sources import tables

_DAY = 86_400
# Scores have four decimals; as whole numbers their sums don't depend on the order of rows.
_SCORE_UNIT = 10_000


def turning_points(scored: DataFrame) -> DataFrame:
    """Per community of ``scored(subreddit, created_utc, score)``, the time that parts its posts into the two most different halves.

    Sums up to each time are those of earlier days plus those of earlier times on the same day, so a large community is split by days.
    """
    moments = (scored.groupBy("subreddit", "created_utc").agg(F.count("*").alias("n"), F.sum(F.round(F.col("score") * _SCORE_UNIT).cast("long")).alias("s"))
               .withColumn("day", F.floor(F.col("created_utc") / _DAY)))
    before = lambda order, *keys: Window.partitionBy("subreddit", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("subreddit")
    days = moments.groupBy("subreddit", "day").agg(F.sum("n").alias("day_n"), F.sum("s").alias("day_s"))
    sums = days.select("subreddit", "day", *[expression.alias(name) for c in "ns" for name, expression in (
        (f"earlier_{c}", F.coalesce(F.sum(f"day_{c}").over(before("day")), F.lit(0))), (f"all_{c}", F.sum(f"day_{c}").over(whole)))])
    earlier = {c: F.col(f"earlier_{c}") + F.coalesce(F.sum(c).over(before("created_utc", "day")), F.lit(0)) for c in "ns"}
    splits = moments.join(sums, ["subreddit", "day"]).select(
        "subreddit", "created_utc", earlier["n"].alias("posts_before"), earlier["s"].alias("s"), "all_n", "all_s").where("posts_before > 0")
    n, m = F.col("posts_before"), F.col("all_n") - F.col("posts_before")
    means = splits.withColumn("posts_after", m).withColumn("mean_before", F.col("s") / _SCORE_UNIT / n).withColumn("mean_after", (F.col("all_s") - F.col("s")) / _SCORE_UNIT / m)
    shifted = means.withColumn("shift", F.round((F.col("mean_after") - F.col("mean_before")) * F.sqrt(n * F.col("posts_after") / F.col("all_n")), 6))
    row = F.struct(epoch_to_timestamp(F.col("created_utc")).alias("turned_at"), "posts_before", "posts_after", "mean_before", "mean_after", "shift")
    best = F.max_by(row, F.struct(F.abs("shift"), -F.col("created_utc")))
    return shifted.groupBy("subreddit").agg(best.alias("best")).select("subreddit", "best.*")


def sentiment_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each community the moment at which the sentiment of its titles changed most."""
    posts = latest_posts(tables.submissions(spark, tables_dir).select("id", "subreddit", "title", "created_utc", "fetched_at"))
    return turning_points(score_rows(posts.where(F.col("title").isNotNull()), "title", load_lexicon(spark, tables_dir), ["id"]))


def shared_members(members: DataFrame, kept: int = 10) -> DataFrame:
    """For each community of ``members(subreddit, author)`` the ``kept`` others that share the largest part of their authors.

    Each author brings together the communities they are active in, so the work grows with these and not with posts.
    """
    distinct = members.where(F.coalesce("author", F.lit("")) != "").select("subreddit", "author").distinct()
    sizes = distinct.groupBy("subreddit").agg(F.count("*").alias("size"))
    other = distinct.select(F.col("subreddit").alias("related"), "author")
    shared = distinct.join(other, "author").where("subreddit <> related").groupBy("subreddit", "related").agg(F.count("*").alias("shared"))
    sized = shared.join(sizes, "subreddit").join(sizes.select(F.col("subreddit").alias("related"), F.col("size").alias("other_size")), "related")
    similarity = F.round(F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared")), 6)
    ranked = top_in_groups(sized.withColumn("similarity", similarity), ["subreddit"], [F.desc("similarity"), F.asc("related")], kept)
    return ranked.select("subreddit", "rank", "related", "shared", "similarity")


def related_communities(spark: SparkSession, tables_dir: str, kept: int = 10) -> DataFrame:
    """For each community the others whose posts and comments come from the same authors."""
    posts = latest_posts(tables.submissions(spark, tables_dir).select("id", "subreddit", "author", "fetched_at"))
    comments = tables.post_comments(spark, tables_dir).select(F.col("post_id").alias("id"), F.col("author.name").alias("commenter"))
    members = posts.select("subreddit", F.col("author.name").alias("author")).union(comments.join(posts.select("id", "subreddit"), "id").select("subreddit", "commenter"))
    return shared_members(members, kept)
