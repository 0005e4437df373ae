"""How long relayed posts take to reach the filtered topic, by a stream-to-stream join within a time bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import payload as pl
from postpulse.functions.keywords import matches_any
from postpulse.sources.topics import FILTERED_TOPIC, read_topics
from postpulse.streaming.runner import AVAILABLE_NOW, Trigger, start_together

SOURCE = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
ARRIVAL = T.StructType([*SOURCE.fields, T.StructField("delay_us", T.LongType())])


def matching_messages(messages: DataFrame, keywords: list[str]) -> DataFrame:
    """The coordinates, time and post id of messages whose title matches a keyword."""
    posts = pl.decode_posts(messages, ("topic", "partition", "offset", "timestamp"), fields=("title", "id"))
    return posts.where(matches_any(F.col("title"), keywords) & F.col("id").isNotNull()).drop("title")


def arrivals(sent: DataFrame, relayed: DataFrame, limit_seconds: int) -> DataFrame:
    """Each message of ``sent`` with each one of ``relayed`` that carries its post at most ``limit_seconds`` later."""
    answers = pl.decode_posts(relayed, ("timestamp",), fields=("id",)).select(F.col("id").alias("relayed_id"), F.col("timestamp").alias("relayed_at"))
    in_time = ((F.col("relayed_id") == F.col("id")) & (F.col("relayed_at") >= F.col("timestamp")) &
               (F.col("relayed_at") <= F.col("timestamp") + F.make_dt_interval(secs=F.lit(limit_seconds))))
    return sent.join(answers, in_time).select("topic", "partition", "offset", (F.unix_micros("relayed_at") - F.unix_micros("timestamp")).alias("delay_us"))


def start_delay_stream(spark: SparkSession, source, work_dir: str, keywords: list[str], topics=None, limit_seconds: int = 86_400,
                       lateness: str | None = None, trigger: Trigger = AVAILABLE_NOW) -> tuple[str, str]:
    """Write the matching messages and their arrivals at the filtered topic; returns the two folders.

    With ``lateness``, how late a message may arrive, the join forgets what no message can answer any more.
    """
    sent = matching_messages(read_topics(spark, source, topics, stream=True), keywords)
    relayed = read_topics(spark, source, [FILTERED_TOPIC], stream=True)
    timed = [rows if lateness is None else rows.withWatermark("timestamp", lateness) for rows in (sent, relayed)]
    outputs = {f"{work_dir}/sent": sent.drop("id", "timestamp"), f"{work_dir}/arrived": arrivals(*timed, limit_seconds)}
    writers = [(rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{path}-checkpoint"), path) for path, rows in outputs.items()]
    start_together(writers, trigger)
    return tuple(outputs)


def first_arrivals(spark: SparkSession, sent: str, arrived: str) -> DataFrame:
    """Each matching message with ``delay_s`` until its post first arrived, NULL if it did not."""
    earliest = spark.read.schema(ARRIVAL).parquet(arrived).groupBy("topic", "partition", "offset").agg((F.min("delay_us") / 1e6).alias("delay_s"))
    return spark.read.schema(SOURCE).parquet(sent).join(earliest, ["topic", "partition", "offset"], "left")
