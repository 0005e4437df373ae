"""Comment threads: dropping placeholders, flattening comments and attaching them to posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import author_name, epoch_to_timestamp, or_deleted

# Fields of a flat comment, in record order.
COMMENT_FIELDS = ("body", "score", "created_utc", "id", "permalink", "ups", "downs", "author")


def drop_stubs(comments: DataFrame) -> DataFrame:
    """Remove "more comments" placeholders (kind exactly ``more``); nothing is fetched instead."""
    return comments.where(~F.col("kind").eqNullSafe("more"))


def flat_comment_columns() -> list:
    """The flat comment record: missing bodies and authors shown as ``Deleted``, time as an instant."""
    return [or_deleted(F.col("body")).alias("body"), F.col("score"),
            epoch_to_timestamp(F.col("created_utc")).alias("created_utc"), F.col("id"),
            F.col("permalink"), F.col("ups"), F.col("downs"), author_name(F.col("author")).alias("author")]


def project_comments(comments: DataFrame) -> DataFrame:
    """Placeholders dropped, each remaining comment flattened; repeats kept."""
    return drop_stubs(comments).select("post_id", "position", *flat_comment_columns()).select(
        "post_id", "position", "id", "body", "score", "created_utc", "permalink", "ups", "downs", "author")


def comment_arrays(comments: DataFrame) -> DataFrame:
    """Per post id, its distinct comments (placeholders dropped) ordered by position, then id.

    Exact repeats of a comment row are kept once. The list is built with a partial
    aggregate on each map task and merged after the shuffle; a very long thread is one output
    row by definition, so its array is assembled in one task.
    """
    flat = drop_stubs(comments).dropDuplicates().select(
        "post_id", F.struct(F.col("position"), F.col("id").alias("order_id"), *flat_comment_columns()).alias("c"))
    grouped = flat.groupBy("post_id").agg(F.array_sort(F.collect_list("c")).alias("_sorted"))
    return grouped.select("post_id", F.transform("_sorted", lambda x: F.struct(
        *[x[name].alias(name) for name in COMMENT_FIELDS])).alias("comments"))


def nest_comments(posts: DataFrame, comments: DataFrame, post_key: str = "id") -> DataFrame:
    """Each post with its ordered comments; ``[]`` when it has none. Comments of unknown posts drop."""
    arrays = comment_arrays(comments)
    joined = posts.join(arrays, posts[post_key] == arrays["post_id"], "left").drop("post_id")
    empty = F.array().cast(arrays.schema["comments"].dataType)
    return joined.withColumn("comments", F.coalesce(F.col("comments"), empty))
