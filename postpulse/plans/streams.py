"""Streaming jobs run over the message table until caught up, returning what they wrote.

Each call works in a new folder under the session's checkpoint folder: outputs and checkpoints
of one run never mix with another's. In production the same ``start_*`` functions run with an
interval trigger against Kafka or a growing topic folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import payload as pl
from postpulse.functions.keywords import DEFAULT_KEYWORDS, valid_keywords
from postpulse.session import new_work_dir
from postpulse.sources import batches, tables
from postpulse.sources.topics import read_topics, table_topics
from postpulse.plans.common import load_lexicon
from postpulse.streaming import analysis, intervals
from postpulse.streaming.delays import first_arrivals, start_delay_stream
from postpulse.streaming.relay import read_relayed, start_relay
from postpulse.streaming.repeats import SENT, start_repeat_free_relay
from postpulse.streaming.runner import run
from postpulse.streaming.snapshot import read_snapshot, start_snapshot_stream
from postpulse.schemas import ENVELOPE

TOTALS = T.StructType([
    T.StructField("sentiment", T.StringType()), T.StructField("sentiment_count", T.LongType()),
    T.StructField("total_ups", T.LongType()), T.StructField("total_downs", T.LongType()),
    T.StructField("total_num_comments", T.LongType())])
WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("count", T.LongType())])
TOPIC_WINDOW_COUNTS = T.StructType([T.StructField("topic", T.StringType())] + WINDOW_COUNTS.fields)
LABEL_WINDOW_COUNTS = T.StructType(WINDOW_COUNTS.fields[:2] + [T.StructField("sentiment", T.StringType()),
                                                                WINDOW_COUNTS.fields[2]])
INTERVAL_TOTALS = T.StructType([T.StructField("config_id", T.LongType()), *WINDOW_COUNTS.fields[:2], *TOTALS.fields])
BURSTS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("burst_start", T.TimestampType()), T.StructField("burst_end", T.TimestampType()),
    T.StructField("messages", T.LongType()), T.StructField("posts", T.LongType())])
# How long past the newest creation time a window stays open for late posts.
CREATION_WATERMARK = "10 minutes"


def topic_union_read(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    """Read the chosen topics (default: all but the filtered topic) from the earliest offset as one
    stream of envelopes, and return what the stream delivered."""
    work = new_work_dir(spark, "topic-union")
    stream = read_topics(spark, table_topics(tables_dir), topics, stream=True)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{work}/_cp")
    run(writer, path=f"{work}/out")
    return spark.read.schema(ENVELOPE).parquet(f"{work}/out")


def keyword_filter_relay(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS, topics=None) -> DataFrame:
    """Relay posts whose title matches a keyword from the community topics to the filtered topic."""
    work = new_work_dir(spark, "keyword-relay")
    start_relay(spark, table_topics(tables_dir), f"{work}/filtered", f"{work}/_cp", keywords, topics)
    return read_relayed(spark, f"{work}/filtered")


def repeat_free_relay(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS, topics=None, hold_seconds: int = 86_400) -> DataFrame:
    """Relay like ``keyword_filter_relay``, but send a payload again only once ``hold_seconds`` have passed since it was sent."""
    work = new_work_dir(spark, "repeat-free-relay")
    start_repeat_free_relay(spark, table_topics(tables_dir), f"{work}/filtered", f"{work}/_cp", valid_keywords(spark, keywords), topics, hold_seconds)
    return spark.read.schema(SENT).parquet(f"{work}/filtered")


def sentiment_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled per-message feed of the filtered topic."""
    work = new_work_dir(spark, "sentiment-feed")
    rows = analysis.labelled_stream(spark, table_topics(tables_dir), load_lexicon(spark, tables_dir))
    analysis.start_feed(rows, f"{work}/feed", f"{work}/_cp")
    return spark.read.parquet(f"{work}/feed")


def sentiment_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per label of the filtered topic, as emitted after the last micro-batch."""
    work = new_work_dir(spark, "sentiment-totals")
    rows = analysis.labelled_stream(spark, table_topics(tables_dir), load_lexicon(spark, tables_dir))
    analysis.start_snapshot(analysis.totals(rows), f"{work}/totals", f"{work}/_cp")
    return batches.read_latest_batch(spark, f"{work}/totals", TOTALS)


def minute_message_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered-topic messages per one-minute window of message time."""
    work = new_work_dir(spark, "minute-counts")
    msgs = analysis.filtered_messages(spark, table_topics(tables_dir))
    analysis.start_snapshot(analysis.minute_counts(msgs), f"{work}/counts", f"{work}/_cp")
    return batches.read_latest_batch(spark, f"{work}/counts", WINDOW_COUNTS)


def analysis_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed, totals and minute counts from one source definition; returns the final totals."""
    work = new_work_dir(spark, "analysis")
    outs = analysis.start_fanout(spark, table_topics(tables_dir), load_lexicon(spark, tables_dir), work)
    return batches.read_latest_batch(spark, outs["totals"], TOTALS)


def topic_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and one-minute window of message time, over every topic."""
    work = new_work_dir(spark, "topic-minute-counts")
    msgs = read_topics(spark, table_topics(tables_dir), None, stream=True, exclude=())
    analysis.start_snapshot(analysis.minute_counts(msgs, ("topic",)), f"{work}/counts", f"{work}/_cp")
    return batches.read_latest_batch(spark, f"{work}/counts", TOPIC_WINDOW_COUNTS)


def sentiment_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered-topic messages per one-minute window and title label."""
    work = new_work_dir(spark, "sentiment-per-minute")
    rows = analysis.labelled_stream(spark, table_topics(tables_dir), load_lexicon(spark, tables_dir))
    analysis.start_snapshot(analysis.sentiment_minute_counts(rows), f"{work}/counts", f"{work}/_cp")
    return batches.read_latest_batch(spark, f"{work}/counts", LABEL_WINDOW_COUNTS)


def creation_minute_counts_watermarked(spark: SparkSession, tables_dir: str,
                                       delay: str = CREATION_WATERMARK) -> DataFrame:
    """Posts per minute of creation time on the community topics, with a watermark.

    Windows are emitted once the watermark (newest creation time seen minus ``delay``) passes
    their end, and messages for windows already closed are dropped, so state stays bounded.
    """
    work = new_work_dir(spark, "creation-minute-counts")
    msgs = read_topics(spark, table_topics(tables_dir), None, stream=True)
    created = msgs.select(pl.time_field(pl.parse_payload(F.col("value")), "created_utc").alias("created_utc"))
    counted = (created.where(F.col("created_utc").isNotNull()).withWatermark("created_utc", delay)
               .groupBy(F.window("created_utc", analysis.WINDOW).alias("w")).count()
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"))
    writer = counted.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{work}/_cp")
    run(writer, path=f"{work}/out")
    return spark.read.schema(WINDOW_COUNTS).parquet(f"{work}/out")


def sentiment_totals_console(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the running totals per label of the filtered topic to the console after each
    micro-batch (complete mode), and return the final totals."""
    from postpulse.streaming.console import start_console
    work = new_work_dir(spark, "totals-console")
    rows = analysis.labelled_stream(spark, table_topics(tables_dir), load_lexicon(spark, tables_dir))
    start_console(analysis.totals(rows), "complete", f"{work}/_cp_console")
    analysis.start_snapshot(analysis.totals(rows), f"{work}/totals", f"{work}/_cp")
    return batches.read_latest_batch(spark, f"{work}/totals", TOTALS)


def latest_post_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per post id from the community topics, upserted batch by batch."""
    work = new_work_dir(spark, "post-snapshot")
    start_snapshot_stream(spark, table_topics(tables_dir), f"{work}/posts", f"{work}/_cp")
    return read_snapshot(spark, f"{work}/posts")


def watch_interval_totals(spark: SparkSession, tables_dir: str, time: str = "timestamp", lateness: str | None = None) -> DataFrame:
    """Per watch config and interval of its own length, matching posts of its communities totalled per title label."""
    work = new_work_dir(spark, "interval-totals")
    configs = tables.watch_configs(spark, tables_dir)
    intervals.report_skipped(configs)
    msgs = read_topics(spark, table_topics(tables_dir), None, stream=True)
    table = intervals.interval_totals(msgs, configs, load_lexicon(spark, tables_dir), time, lateness)
    analysis.start_snapshot(table, f"{work}/totals", f"{work}/_cp")
    return batches.read_latest_batch(spark, f"{work}/totals", INTERVAL_TOTALS)


def activity_bursts(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800, least: int = 2) -> DataFrame:
    """The bursts of each community topic that hold ``least`` messages or more."""
    work = new_work_dir(spark, "bursts")
    msgs = read_topics(spark, table_topics(tables_dir), None, stream=True)
    analysis.start_snapshot(intervals.bursts(msgs, gap_seconds), f"{work}/bursts", f"{work}/_cp")
    return batches.read_latest_batch(spark, f"{work}/bursts", BURSTS).where(F.col("messages") >= least)


def _arrivals(spark: SparkSession, tables_dir: str, keywords, topics, limit_seconds: int) -> DataFrame:
    outputs = start_delay_stream(spark, table_topics(tables_dir), new_work_dir(spark, "relay-delays"), valid_keywords(spark, keywords), topics, limit_seconds)
    return first_arrivals(spark, *outputs)


def relay_delay_report(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS, topics=None, limit_seconds: int = 86_400) -> DataFrame:
    """Per topic, how many matching messages reached the filtered topic within the limit, and how long that took."""
    found = _arrivals(spark, tables_dir, keywords, topics, limit_seconds)
    return found.groupBy("topic").agg(
        F.count("*").alias("matching"), F.count("delay_s").alias("relayed"), F.count_if(F.col("delay_s").isNull()).alias("missing"),
        F.median("delay_s").alias("median_delay_s"), F.max("delay_s").alias("max_delay_s"))


def missing_relayed_messages(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS, topics=None, limit_seconds: int = 86_400) -> DataFrame:
    """The matching messages whose post never reached the filtered topic within the limit."""
    return _arrivals(spark, tables_dir, keywords, topics, limit_seconds).where(F.col("delay_s").isNull()).drop("delay_s")


# Reference SQL (DuckDB dialect) of the stream results, used by the tests.
FILTERED_MINUTE_COUNTS_SQL = """
SELECT timezone('UTC', time_bucket(INTERVAL 1 minute, "timestamp")) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 1 minute, "timestamp")) + INTERVAL 1 minute AS window_end,
       count(*) AS "count"
FROM topic_messages WHERE topic = 'filtered_results' AND "timestamp" IS NOT NULL
GROUP BY 1, 2"""

TOPIC_MINUTE_COUNTS_SQL = """
SELECT topic, timezone('UTC', time_bucket(INTERVAL 1 minute, "timestamp")) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 1 minute, "timestamp")) + INTERVAL 1 minute AS window_end,
       count(*) AS "count"
FROM topic_messages WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3"""

COMMUNITY_TOPICS_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM topic_messages WHERE topic <> 'filtered_results'"""
