"""Message topics: Kafka, or folders of Parquet files holding the same message envelope.

Either way a topic reader yields ``topic, partition, offset, timestamp, value``. Kafka needs the
``spark-sql-kafka`` connector on the classpath; a file topic needs nothing and is what the tests
use. Both are read from the earliest message, and the stream's checkpoint records what was read,
so a restarted query neither loses nor repeats messages.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.schemas import ENVELOPE
from postpulse.sources.tables import stream_path

# The topic that carries posts whose titles matched someone's keywords.
FILTERED_TOPIC = "filtered_results"
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


@dataclass(frozen=True)
class FileTopics:
    """Topics stored as Parquet files of envelope rows under ``path``.

    ``glob`` restricts which files belong to the topics (for example one table's file in a folder
    of tables). Publishing appends files partitioned by ``topic``.
    """

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def _reader(self, reader):
        reader = reader.schema(ENVELOPE)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        return reader

    def read(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark.read).parquet(self.path).select(*ENVELOPE_COLUMNS)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = self._reader(spark.readStream)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.path).select(*ENVELOPE_COLUMNS)


@dataclass(frozen=True)
class KafkaTopics:
    """Topics of a Kafka cluster (needs the Kafka connector package).

    ``min_partitions`` asks the connector to split offset ranges so that a topic with few
    partitions still feeds every core, without a shuffle; ``max_offsets_per_trigger`` bounds a
    micro-batch. Other reader options pass through ``options``.
    """

    brokers: str
    min_partitions: int | None = None
    max_offsets_per_trigger: int | None = None
    options: tuple[tuple[str, str], ...] = ()

    def _reader(self, reader, topics):
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", self.brokers)
                  .option("subscribe", ",".join(dict.fromkeys(topics))).option("startingOffsets", "earliest"))
        if self.min_partitions:
            reader = reader.option("minPartitions", self.min_partitions)
        if self.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", self.max_offsets_per_trigger)
        for key, value in self.options:
            reader = reader.option(key, value)
        return reader

    def read(self, spark: SparkSession, topics) -> DataFrame:
        return self._reader(spark.read, topics).load().select(*ENVELOPE_COLUMNS)

    def read_stream(self, spark: SparkSession, topics) -> DataFrame:
        return self._reader(spark.readStream, topics).load().select(*ENVELOPE_COLUMNS)


def select_topics(messages: DataFrame, topics=None, exclude=(FILTERED_TOPIC,)) -> DataFrame:
    """Messages of the named topics (each name once, exact case), or of all topics but ``exclude``."""
    if topics is None:
        return messages.where(~F.col("topic").isin(*exclude)) if exclude else messages
    names = list(dict.fromkeys(topics))
    return messages.where(F.col("topic").isin(*names))


def read_topics(spark: SparkSession, source, topics=None, stream: bool = False,
                exclude=(FILTERED_TOPIC,)) -> DataFrame:
    """Messages of ``topics`` (default: every topic but ``exclude``) from the earliest offset."""
    if isinstance(source, KafkaTopics):
        if topics is None:
            raise ValueError("name the Kafka topics to read")
        return source.read_stream(spark, topics) if stream else source.read(spark, topics)
    messages = source.read_stream(spark) if stream else source.read(spark)
    return select_topics(messages, topics, exclude)


def table_topics(tables_dir: str) -> FileTopics:
    """The topic messages kept in a folder of tables, as file topics."""
    return FileTopics(stream_path(tables_dir, "topic_messages"))


def publish(rows: DataFrame, sink) -> None:
    """Append ``topic, value`` rows (plus any other columns) to their topics, as a batch.

    Kafka assigns partitions, offsets and times itself. A file topic gets an envelope from the
    write: a partition of its own, an offset unique within it, and the write's time; extra columns
    are kept beside the envelope.
    """
    if isinstance(sink, KafkaTopics):
        (rows.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", sink.brokers).save())
        return
    extra = [c for c in rows.columns if c not in ENVELOPE_COLUMNS]
    envelope = rows.select(
        "topic", F.lit(uuid.uuid4().int & 0x7FFFFFFF).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value"), *extra)
    envelope.write.mode("append").partitionBy("topic").parquet(sink.path)


def published_values(spark: SparkSession, topics: FileTopics, extra: str = "") -> DataFrame:
    """What was published to file topics, none included: topic, text and the ``extra`` columns, given as DDL."""
    schema = "topic string, value binary" + (f", {extra}" if extra else "")
    return spark.read.schema(schema).parquet(topics.path).withColumn("value", F.col("value").cast("string"))
