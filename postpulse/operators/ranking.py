"""Listing orders of a community's posts: top, hot, new, controversial and rising.

Each order is a sort key per post; ``rank`` is the 1-based position within the community by key
descending, ties broken by post id ascending (byte order), so ranks have no gaps or repeats.
Floating keys are rounded to 7 decimals before ordering so that equal-looking keys tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.ordering import number_in_groups

# The listing orders a user may choose.
SORTS = ("top", "hot", "new", "controversial", "rising")
# Seconds of age that weigh as much as a tenfold score in the hot order.
HOT_AGE_SECONDS = 45000
# Rising looks at posts created up to this many seconds before the reference instant.
RISING_WINDOW_SECONDS = 24 * 3600
KEY_DECIMALS = 7


def check_sort(sort: str | None) -> str:
    """Reject an unknown listing order before any data is read."""
    if sort not in SORTS:
        raise ValueError(f"unknown sort {sort!r}; expected one of {', '.join(SORTS)}")
    return sort


def top_key(score: Column) -> Column:
    return score.cast("double")


def hot_key(score: Column, created_utc: Column) -> Column:
    s = score.cast("double")
    return F.round(F.signum(s) * F.log10(F.greatest(F.abs(s), F.lit(1.0))) + created_utc / HOT_AGE_SECONDS,
                   KEY_DECIMALS)


def new_key(created_utc: Column) -> Column:
    return created_utc.cast("double")


def controversial_key(ups: Column, downs: Column) -> Column:
    u, d = ups.cast("double"), downs.cast("double")
    balanced = F.pow(u + d, F.least(u, d) / F.greatest(u, d))
    return F.when((u > 0) & (d > 0), F.round(balanced, KEY_DECIMALS)).otherwise(F.lit(0.0))


def rising_key(score: Column, created_utc: Column, as_of: Column) -> Column:
    age_hours = (as_of - created_utc) / 3600.0
    return F.round(score.cast("double") / F.greatest(age_hours, F.lit(1.0)), KEY_DECIMALS)


def latest_created(posts: DataFrame) -> Column:
    """The greatest ``created_utc`` of all posts, as a scalar subquery."""
    return posts.agg(F.max("created_utc")).scalar()


def with_sort_key(posts: DataFrame, sort: str, as_of: Column | float | None = None) -> DataFrame:
    """Add ``sort_key`` for ``sort``; rising also keeps only posts of the 24 hours up to ``as_of``
    (default: the latest creation time of all posts). ``created_utc`` is epoch seconds."""
    check_sort(sort)
    score, created = F.col("score"), F.col("created_utc")
    if sort == "top":
        return posts.withColumn("sort_key", top_key(score))
    if sort == "hot":
        return posts.withColumn("sort_key", hot_key(score, created))
    if sort == "new":
        return posts.withColumn("sort_key", new_key(created))
    if sort == "controversial":
        return posts.withColumn("sort_key", controversial_key(F.col("ups"), F.col("downs")))
    ref = latest_created(posts) if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(float(as_of)))
    recent = posts.where((created >= ref - RISING_WINDOW_SECONDS) & (created <= ref))
    return recent.withColumn("sort_key", rising_key(score, created, ref))


def listing_order() -> list[Column]:
    return [F.col("sort_key").desc_nulls_last(), F.col("id").asc_nulls_last()]


def rank_posts(posts: DataFrame, sort: str, limit: int | None = None,
               groups: tuple[str, ...] = ("subreddit",), as_of=None, **numbering) -> DataFrame:
    """Posts with ``sort_key`` and ``rank`` within each group, keeping ranks up to ``limit``
    (every post when ``limit`` is None or <= 0)."""
    keyed = with_sort_key(posts, sort, as_of)
    return number_in_groups(keyed, list(groups), listing_order(), limit, "rank", **numbering)
