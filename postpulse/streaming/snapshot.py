"""An upserted table of the latest message per post id.

The stream groups messages by post id and keeps, in its state store, the newest message by
(timestamp, topic, partition, offset) and how many messages carried the id. Update mode emits
only the ids a batch changed; each batch's changes are saved as a committed batch, and the
current table is the newest change per id (merge on read). A late message never replaces a
newer one, whatever its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import payload as pl
from postpulse.sources import batches
from postpulse.sources.topics import read_topics
from postpulse.streaming.runner import AVAILABLE_NOW, Trigger, run, snapshot_writer

SNAPSHOT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("subreddit", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("score", T.IntegerType()),
    T.StructField("ups", T.IntegerType()), T.StructField("downs", T.IntegerType()),
    T.StructField("num_comments", T.IntegerType()), T.StructField("created_utc", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()), T.StructField("versions", T.LongType())])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]


def post_versions(messages: DataFrame) -> DataFrame:
    """Decoded post messages with non-NULL id and their ordering struct."""
    parsed = messages.select("topic", "partition", "offset", "timestamp", "value",
                             pl.parse_payload(F.col("value")).alias("obj"))
    obj, text = F.col("obj"), pl.payload_text(F.col("value"))
    decoded = parsed.select(
        pl.string_field(obj, "id", text).alias("id"),
        F.struct(F.col("timestamp").alias("last_seen"), "topic", "partition", "offset",
                 pl.string_field(obj, "title", text).alias("title"), pl.int_field(obj, "score").alias("score"),
                 pl.int_field(obj, "ups").alias("ups"), pl.int_field(obj, "downs").alias("downs"),
                 pl.int_field(obj, "num_comments").alias("num_comments"),
                 pl.time_field(obj, "created_utc").alias("created_utc")).alias("v"))
    return decoded.where(F.col("id").isNotNull())


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per id: the newest version (greatest timestamp, then topic, partition, offset) and a count."""
    grouped = versions.groupBy("id").agg(F.max("v").alias("v"), F.count(F.lit(1)).alias("versions"))
    return grouped.select("id", F.col("v.topic").alias("subreddit"), "v.title", "v.score", "v.ups", "v.downs",
                          "v.num_comments", "v.created_utc", "v.last_seen", "versions")


def start_snapshot_stream(spark: SparkSession, source, out_dir: str, checkpoint: str, topics=None,
                          trigger: Trigger = AVAILABLE_NOW):
    """Merge each batch's messages into the post table (update mode, changed ids only)."""
    table = latest_versions(post_versions(read_topics(spark, source, topics, stream=True)))
    return run(snapshot_writer(table, out_dir, checkpoint, "update"), trigger)


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table: for each id, its row from the latest batch that changed it."""
    changes = batches.read_batches(spark, out_dir, SNAPSHOT)
    newest = Window.partitionBy("id").orderBy(F.col("batch").cast("long").desc())
    return (changes.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
            .select(*SNAPSHOT_COLUMNS))
