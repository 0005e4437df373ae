"""Jobs driven by watch configs: what users asked to follow (communities, keywords, sort, limit).

Configs are few and posts many, so each config's communities are exploded and joined to the
current posts; a post of a community that several configs follow appears once per config.
Ranking per (config, community) switches to the skew-safe sequence when one popular community,
possibly followed by every config, is too large for one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import sentiment as sent
from postpulse.functions.keywords import all_valid, config_keywords, config_pattern, matches_any_of, pattern_is_valid
from postpulse.functions.payload import post_to_json
from postpulse.functions.text import author_name
from postpulse.operators import ranking as rk
from postpulse.operators.aggregates import sentiment_totals
from postpulse.operators.ordering import number_in_groups
from postpulse.plans.common import current_posts, load_lexicon
from postpulse.session import new_work_dir
from postpulse.sources import tables
from postpulse.sources.topics import FileTopics, publish, published_values

log = logging.getLogger(__name__)

# Posts per community when a config sets no limit.
DEFAULT_ROW_LIMIT = 100


def effective_limit(row_limit: Column) -> Column:
    """The config's limit: 100 when NULL, NULL (no limit) when 0 or less."""
    return F.when(row_limit.isNull(), F.lit(DEFAULT_ROW_LIMIT)).when(row_limit > 0, row_limit)


def sort_ok(sort: Column) -> Column:
    return F.coalesce(sort.isin(*rk.SORTS), F.lit(False))


def checked_configs(configs: DataFrame) -> DataFrame:
    """Each config with its checks: known sort, keyword pattern and its validity, effective limit."""
    pattern = config_pattern(F.col("keywords"))
    return configs.select(
        "config_id", "communities", "keywords", "sort", "row_limit",
        sort_ok(F.col("sort")).alias("sort_ok"), pattern.alias("pattern"),
        pattern_is_valid(pattern).alias("pattern_ok"),
        config_keywords(F.col("keywords")).alias("expressions"), all_valid(config_keywords(F.col("keywords"))).alias("expressions_ok"),
        effective_limit(F.col("row_limit")).alias("effective_limit"),
        (F.coalesce(F.size("communities"), F.lit(0)) > 0).alias("communities_ok"))


def watch_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per config: known sort, keyword pattern and validity, effective limit, communities present,
    and the named communities that no submission belongs to."""
    checked = checked_configs(tables.watch_configs(spark, tables_dir))
    known = tables.submissions(spark, tables_dir).select(F.col("subreddit").alias("name")).distinct()
    named = checked.select("config_id", F.explode(F.array_distinct("communities")).alias("name"))
    unknown = (named.join(known, "name", "left_anti").groupBy("config_id")
               .agg(F.array_sort(F.collect_set("name")).alias("unknown_communities")))
    empty = F.array().cast("array<string>")
    return (checked.join(unknown, "config_id", "left")
            .select("config_id", "sort_ok", "pattern", "pattern_ok", "effective_limit", "communities_ok",
                    F.coalesce("unknown_communities", empty).alias("unknown_communities")))


def sort_key_of(sort: Column, as_of: Column) -> Column:
    """The listing key of the row's post under the row's sort (see ``operators.ranking``)."""
    score, created = F.col("score"), F.col("created_utc")
    return (F.when(sort == "top", rk.top_key(score))
            .when(sort == "hot", rk.hot_key(score, created))
            .when(sort == "new", rk.new_key(created))
            .when(sort == "controversial", rk.controversial_key(F.col("ups"), F.col("downs")))
            .when(sort == "rising", rk.rising_key(score, created, as_of)))


def config_listings(spark: SparkSession, tables_dir: str, post_columns: list[str],
                    lexicon=None) -> DataFrame:
    """For each config with a known sort: its communities' current posts ranked by its sort and
    cut to its limit, with ``config_id, expressions, expressions_ok, rank`` and ``post_columns``. With a
    ``lexicon``, posts carry the ``sentiment`` of their title, scored once per post before the
    posts are copied to each config that follows their community."""
    configs = checked_configs(tables.watch_configs(spark, tables_dir)).where("sort_ok")
    follows = configs.select("config_id", "sort", "effective_limit", "expressions", "expressions_ok",
                             F.explode(F.array_distinct("communities")).alias("subreddit"))
    needed = list(dict.fromkeys(["id", "subreddit", "score", "ups", "downs", "created_utc", *post_columns]))
    needed = [c for c in needed if c != "sentiment"]
    posts = current_posts(spark, tables_dir).select(*needed)
    as_of = rk.latest_created(posts)
    if lexicon is not None:
        followed = follows.select("subreddit").distinct()
        posts = sent.label_rows(posts.join(followed, "subreddit", "left_semi"), "title", lexicon, ["id"])
    joined = follows.join(posts, "subreddit")
    in_window = (F.col("sort") != "rising") | (
        (F.col("created_utc") >= as_of - rk.RISING_WINDOW_SECONDS) & (F.col("created_utc") <= as_of))
    keyed = joined.where(in_window).withColumn("sort_key", sort_key_of(F.col("sort"), as_of))
    # A (config, community) group holds at most that community's posts, so the posts bound it.
    ranked = number_in_groups(keyed, ["config_id", "subreddit"], rk.listing_order(), None, "rank", size_of=posts)
    limit = F.col("effective_limit")
    return ranked.where(limit.isNull() | (F.col("rank") <= limit))


def watch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per config and label: the config's listed posts whose title matches its keywords, totalled.

    Configs with an unknown sort or an invalid keyword pattern are skipped (see
    ``watch_config_check`` for the reasons).
    """
    report_skipped(spark, tables_dir)
    lex = load_lexicon(spark, tables_dir)
    listed = config_listings(spark, tables_dir, ["title", "num_comments", "sentiment"], lex)
    matched = listed.where(F.when(F.col("expressions_ok"), matches_any_of(F.col("title"), F.col("expressions"))))
    return sentiment_totals(matched, ("config_id",))


def listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per config, community and kept post: its rank and the post as a JSON message (all keys,
    NULL as null, creation time in epoch seconds)."""
    cols = ["title", "selftext", "url", "author", "permalink", "num_comments"]
    listed = config_listings(spark, tables_dir, cols)
    record = F.struct("title", "selftext", "url", "score", author_name(F.col("author")).alias("authorName"),
                      "id", "created_utc", "permalink", "ups", "downs", "num_comments")
    return listed.select("config_id", F.col("subreddit").alias("topic"), "rank",
                         post_to_json(record, keep_nulls=True).alias("value"))


def skipped_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configs a job skips, with the reason: unknown sort or invalid keyword pattern."""
    checked = checked_configs(tables.watch_configs(spark, tables_dir))
    reason = F.when(~F.col("sort_ok"), F.lit("unknown sort")).when(~F.col("expressions_ok"), F.lit("invalid keyword"))
    return checked.select("config_id", "sort", "pattern", reason.alias("reason")).where(F.col("reason").isNotNull())


def report_skipped(spark: SparkSession, tables_dir: str, unknown_sort_only: bool = False) -> list:
    """Log the configs a job skips and why; the config table is small (one row per user request)."""
    skipped = skipped_configs(spark, tables_dir)
    if unknown_sort_only:
        skipped = skipped.where(F.col("reason") == "unknown sort")
    rows = skipped.collect()
    for row in rows:
        log.warning("skipping watch config %s: %s (sort=%r, pattern=%r)", row.config_id, row.reason, row.sort, row.pattern)
    return rows


def community_listing_publish(spark: SparkSession, tables_dir: str, sink=None) -> DataFrame:
    """Publish each config's ranked, limited posts to the topic named after their community.

    ``sink`` is a ``FileTopics`` or ``KafkaTopics``; by default a new topic folder in the work
    folder. Returns the published messages with their config and rank.
    """
    report_skipped(spark, tables_dir, unknown_sort_only=True)
    messages = listing_messages(spark, tables_dir)
    sink = sink or FileTopics(new_work_dir(spark, "listing-topics"))
    publish(messages.select("topic", "value", "config_id", "rank"), sink)
    if isinstance(sink, FileTopics):
        return published_values(spark, sink, "config_id long, rank int").select("config_id", "topic", "rank", "value")
    return messages
