"""Jobs over topic messages: decoding, checks and per-topic reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import payload as pl
from postpulse.operators.ordering import sequence_in_groups
from postpulse.operators.scans import latest_before
from postpulse.sources import tables
from postpulse.sources.topics import FILTERED_TOPIC

COORDS = ("topic", "partition", "offset")
# Relative standard deviation asked of the distinct-count sketch; well inside a 5% error.
DISTINCT_RSD = 0.01


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = tables.topic_messages(spark, tables_dir)
    return msgs.select("topic", "partition", "offset", "timestamp", "value",
                       pl.parse_payload(F.col("value")).alias("obj"))


def payload_text_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its payload decoded as UTF-8 text (invalid bytes as U+FFFD)."""
    msgs = tables.topic_messages(spark, tables_dir)
    return msgs.select("topic", "partition", "offset", "timestamp", pl.payload_text(F.col("value")).alias("text"))


def post_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's payload as the typed post record; malformed payloads give NULL fields."""
    return pl.decode_posts(tables.topic_messages(spark, tables_dir), COORDS)


def analysis_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered-topic messages decoded into the analysis record, with their message time."""
    parsed = _parsed(spark, tables_dir).where(F.col("topic") == FILTERED_TOPIC)
    text = pl.payload_text(F.col("value"))
    return parsed.select("partition", "offset", "timestamp", *pl.analysis_columns(F.col("obj"), text))


def created_time_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload's creation time as raw JSON text and as an instant (epoch seconds or ISO-8601)."""
    parsed = _parsed(spark, tables_dir)
    obj = F.col("obj")
    text = pl.payload_text(F.col("value"))
    return parsed.select(*COORDS, pl.raw_field_text(obj, "created_utc", text).alias("raw_created"),
                         pl.time_field(obj, "created_utc").alias("created_utc"))


def title_or_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's title as text, or one space when unusable."""
    parsed = _parsed(spark, tables_dir)
    return parsed.select(*COORDS, pl.title_or_blank(F.col("obj"), pl.payload_text(F.col("value"))).alias("title"))


def required_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted when the payload is an object holding every key the store needs, else a reason."""
    parsed = _parsed(spark, tables_dir)
    accepted, reason = pl.store_key_check(F.col("obj"))
    return parsed.select(*COORDS, accepted.alias("accepted"), reason.alias("reason"))


def store_row_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message mapped to the stored-table columns (no local id yet)."""
    parsed = _parsed(spark, tables_dir)
    return parsed.select(*COORDS, *pl.store_columns(F.col("obj"), F.col("topic"), pl.payload_text(F.col("value"))))


def payload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, malformed, missing required keys, undecodable numbers and times, repeats.

    Repeats compare SHA-256 digests of the payload bytes, so the distinct count shuffles 32 bytes
    per message rather than the payloads themselves.
    """
    parsed = _parsed(spark, tables_dir)
    obj = F.col("obj")
    missing = F.size(pl.missing_store_keys(obj)) > 0

    def undecodable(key, decoded):
        return pl.has_key(obj, key) & (pl.field_type(obj, key) != "VOID") & decoded.isNull()

    bad_number = reduce_or([undecodable(k, pl.int_field(obj, k)) for k in pl.INT_KEYS])
    bad_created = undecodable("created_utc", pl.time_field(obj, "created_utc"))
    flagged = parsed.select(
        "topic", F.sha2(F.col("value"), 256).alias("digest"),
        obj.isNull().alias("is_malformed"),
        (obj.isNotNull() & missing).alias("is_missing"),
        (obj.isNotNull() & bad_number).alias("is_bad_number"),
        (obj.isNotNull() & bad_created).alias("is_bad_created"))
    return flagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("is_malformed").alias("malformed"),
        F.count_if("is_missing").alias("missing_keys"),
        F.count_if("is_bad_number").alias("bad_numbers"),
        F.count_if("is_bad_created").alias("bad_created"),
        (F.count(F.lit(1)) - F.count_distinct("digest")).alias("repeated"))


def reduce_or(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, those timed before an earlier offset, and the worst lateness."""
    msgs = tables.topic_messages(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
    with_prior = latest_before(msgs, ["topic", "partition"], "offset", "timestamp", "prior_max")
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / 1e6
    flagged = with_prior.select("topic", "partition",
                                F.when(F.col("timestamp") < F.col("prior_max"), lateness).alias("late_by"))
    return flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("late_by").alias("late_messages"),
        F.coalesce(F.max("late_by"), F.lit(0.0)).alias("max_lateness_s"))


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload holds every key the store needs, with the parsed payload as ``obj``."""
    parsed = messages.withColumn("obj", pl.parse_payload(F.col("value")))
    accepted, _ = pl.store_key_check(F.col("obj"))
    return parsed.where(accepted)


def assign_local_ids(rows: DataFrame, base, out: str = "local_id") -> DataFrame:
    """Ids above ``base`` growing with (timestamp, topic, partition, offset); same input, same ids."""
    order = [F.col("timestamp").asc(), F.col("topic").asc(), F.col("partition").asc(), F.col("offset").asc()]
    numbered = sequence_in_groups(rows, [], order, "_arrival")
    base_col = base if not isinstance(base, (int, float)) else F.lit(int(base))
    return numbered.withColumn(out, (base_col + F.col("_arrival")).cast("long")).drop("_arrival")


def local_id_assign(spark: SparkSession, tables_dir: str, base: int = 0) -> DataFrame:
    """Row ids for the accepted messages, above ``base`` and growing with arrival."""
    accepted = accepted_messages(tables.topic_messages(spark, tables_dir)).select(
        "topic", "partition", "offset", "timestamp")
    # Numbering reads its rows twice, first for a sample of their order; payloads are only parsed the first time.
    accepted.persist(StorageLevel.DISK_ONLY)
    try:
        return assign_local_ids(accepted, base).select(*COORDS, "local_id")
    finally:
        accepted.unpersist()


def approx_distinct_posts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of message time, an estimate of distinct post ids on the community topics."""
    msgs = tables.topic_messages(spark, tables_dir).where(F.col("topic") != FILTERED_TOPIC)
    text = pl.payload_text(F.col("value"))
    ids = msgs.select("timestamp", pl.string_field(pl.parse_payload(F.col("value")), "id", text).alias("id"))
    ids = ids.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    return (ids.groupBy(F.window("timestamp", "1 minute").start.alias("window_start"))
            .agg(F.approx_count_distinct("id", DISTINCT_RSD).alias("distinct_posts")))


# Reference SQL (DuckDB dialect) of the jobs above, used by the tests.
LATE_MESSAGE_REPORT_SQL = """
WITH prior AS (
  SELECT topic, "partition", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM topic_messages
)
SELECT topic, "partition", count(*) AS messages,
       count(*) FILTER (WHERE "timestamp" < prior_max) AS late_messages,
       coalesce(max(CASE WHEN "timestamp" < prior_max
                         THEN (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 END), 0.0) AS max_lateness_s
FROM prior GROUP BY topic, "partition\""""
