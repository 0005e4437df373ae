"""Jobs that follow posts and stored rows over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.sentiment import Lexicon, label_rows
from postpulse.operators.aggregates import sentiment_totals
from postpulse.operators.scans import latest_before
from postpulse.plans.common import load_lexicon
from postpulse.session import new_work_dir
from postpulse.sources import tables
from postpulse.sources.batches import path_exists

HISTORY = T.StructType([
    T.StructField("read_id", T.LongType()), T.StructField("read_at", T.TimestampType()),
    T.StructField("first_id", T.LongType()), T.StructField("last_id", T.LongType()), T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_count", T.LongType()), T.StructField("total_ups", T.LongType()),
    T.StructField("total_downs", T.LongType()), T.StructField("total_num_comments", T.LongType())])


def cycles_of_rows(rows: DataFrame, reads: DataFrame) -> DataFrame:
    """``rows`` with ``up_to_id`` of the first read that covers each; rows above every read are left out.

    Reads and rows are put in one line by id, and each row looks back from the far end for the nearest read. The line is scanned in
    chunks, so neither the number of reads nor that of rows is bound to one task.
    """
    # Reads have odd places and rows even ones, so that a read covers the row of its own id.
    line = rows.select((F.col("local_id") * -2).alias("place"), F.lit(None).cast("long").alias("mark")).union(
        reads.where(F.col("up_to_id").isNotNull()).select((F.col("up_to_id") * -2 - 1), -F.col("up_to_id")).distinct())
    covered = latest_before(line, [], "place", "mark", "nearest").where(F.col("mark").isNull() & F.col("nearest").isNotNull())
    return rows.join(covered.select((F.col("place") / -2).cast("long").alias("local_id"), (-F.col("nearest")).alias("up_to_id")), "local_id")


def sentiment_history(stored: DataFrame, reads: DataFrame, lexicon: Lexicon, last_id: int | None = None) -> DataFrame:
    """One row per cycle and label: totals over the stored rows that each read took first, with the cycle's id range.

    Reads that saw the same ``up_to_id`` are one cycle, named by the earliest of them. Rows up to ``last_id`` were taken before.
    """
    waiting = stored if last_id is None else stored.where(F.col("local_id") > last_id)
    rows = cycles_of_rows(waiting.select("local_id", "title", "ups", "downs", "num_comments"), reads)
    labelled = label_rows(rows, "title", lexicon, ["local_id"])
    totals = sentiment_totals(labelled, ("up_to_id",))
    spans = labelled.groupBy("up_to_id").agg(F.min("local_id").alias("first_id"), F.max("local_id").alias("last_id"))
    named = reads.groupBy("up_to_id").agg(F.min(F.struct("read_at", "read_id")).alias("read"))
    return (totals.join(spans, "up_to_id").join(named, "up_to_id")
            .select("read.read_id", "read.read_at", *[f.name for f in HISTORY.fields[2:]]))


def stored_sentiment_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None, last_id: int | None = None) -> DataFrame:
    """Add the cycles since the last run to the history and return all of it.

    ``history_dir`` keeps the totals and id ranges of all cycles. A row counts as retired once a saved cycle took it: the next run
    starts above the greatest saved id, or above ``last_id`` if that is greater. New cycles are written in one step,
    so a run that fails before it retires nothing.
    """
    history_dir = history_dir or new_work_dir(spark, "sentiment-history")
    if path_exists(spark, history_dir):
        saved = spark.read.schema(HISTORY).parquet(history_dir).agg(F.max("last_id")).first()[0]
        last_id = max((x for x in (last_id, saved) if x is not None), default=None)
    reads = tables.read_table(spark, tables_dir, "drain_reads")
    cycles = sentiment_history(tables.stored_posts(spark, tables_dir), reads, load_lexicon(spark, tables_dir), last_id)
    cycles.write.mode("append").parquet(history_dir)
    return spark.read.schema(HISTORY).parquet(history_dir)


def vote_history(readings: DataFrame) -> DataFrame:
    """Each post's votes and comments at every full hour from its first reading to its last, with the score gained.

    Only the latest reading before each hour mark matters. Marks without a new one repeat the reading before, as far as the
    next, so the hours in between are made from one row and not from a join with a calendar.
    """
    hour = F.date_trunc("hour", "fetched_at")
    mark = F.when(hour == F.col("fetched_at"), hour).otherwise(hour + F.expr("INTERVAL 1 HOUR"))
    reading = F.struct(F.col("fetched_at").alias("read_at"), "score", "ups", "downs", "num_comments")
    shown = readings.groupBy("id", mark.alias("mark")).agg(F.max(reading).alias("reading"))
    line = Window.partitionBy("id").orderBy("mark")
    until = F.coalesce(F.lead("mark").over(line) - F.expr("INTERVAL 1 HOUR"), F.col("mark"))
    spans = shown.select("id", "mark", "reading", until.alias("until"), F.lag("mark").over(line).isNull().alias("is_first"), F.lag("reading.score").over(line).alias("before"))
    hours = spans.select("*", F.explode(F.sequence("mark", "until", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    score = F.col("reading.score").cast("long")
    gain = F.when(F.col("hour") > F.col("mark"), score - score).when(~F.col("is_first"), score - F.col("before"))
    return hours.select("id", "hour", "reading.*", gain.alias("score_gain"))


def vote_history_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly history of every post's votes and comments."""
    return vote_history(tables.submissions(spark, tables_dir))
