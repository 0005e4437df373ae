"""The keyword relay: read community topics, keep posts whose title matches, republish as JSON.

The keywords are checked before the stream starts. The query is stateless (decode, filter,
encode), so each micro-batch is one narrow stage; the checkpoint records the offsets read and
the file sink's log the files written, so a restart neither loses nor repeats a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import payload as pl
from postpulse.functions.keywords import DEFAULT_KEYWORDS, matches_any, valid_keywords
from postpulse.sources.topics import FILTERED_TOPIC, FileTopics, KafkaTopics, read_topics
from postpulse.streaming.runner import AVAILABLE_NOW, Trigger, run

RELAYED_KEYS = pl.POST_KEYS


def filter_and_encode(messages: DataFrame, keywords: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages whose decoded title matches a keyword, as ``topic, partition, offset, timestamp,
    value``: the post's non-NULL fields as JSON, ``created_utc`` as ISO-8601 UTC, and
    ``subreddit`` from the payload or else the source topic. Columns named in ``keep`` stay."""
    kept = pl.decode_posts(messages, ("topic", "partition", "offset", "timestamp", *keep)).where(matches_any(F.col("title"), keywords))
    record = F.struct(*[F.col(k) for k in RELAYED_KEYS],
                      F.coalesce(F.col("subreddit"), F.col("topic")).alias("subreddit"))
    return kept.select("topic", "partition", "offset", "timestamp", *keep, pl.post_to_json(record).alias("value"))


def relay_stream(spark: SparkSession, source, keywords=DEFAULT_KEYWORDS, topics=None) -> DataFrame:
    """The relay as a streaming DataFrame; raises ``ValueError`` for an invalid keyword pattern."""
    keywords = valid_keywords(spark, keywords)
    return filter_and_encode(read_topics(spark, source, topics, stream=True), keywords)


def start_relay(spark: SparkSession, source, sink, checkpoint: str, keywords=DEFAULT_KEYWORDS,
                topics=None, trigger: Trigger = AVAILABLE_NOW):
    """Run the relay into the filtered topic: Kafka, or a file topic folder whose rows keep the
    source coordinates in ``source_topic, source_partition, offset``."""
    relayed = relay_stream(spark, source, keywords, topics)
    if isinstance(sink, KafkaTopics):
        writer = (relayed.select("value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", sink.brokers).option("topic", FILTERED_TOPIC)
                  .option("checkpointLocation", checkpoint))
        return run(writer, trigger)
    # Messages of several topics meet in one, so each source partition becomes a partition of its own.
    rows = relayed.select(F.lit(FILTERED_TOPIC).alias("topic"), F.hash("topic", "partition").bitwiseAND(F.lit(0x7FFFFFFF)).alias("partition"),
                          "offset", "timestamp", "value", F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return run(writer, trigger, sink.path if isinstance(sink, FileTopics) else sink)


def read_relayed(spark: SparkSession, sink_path: str) -> DataFrame:
    """What the relay wrote to a file topic, keyed by the source message."""
    out = spark.read.parquet(sink_path)
    return out.select(F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"), "offset", "value")
