"""Streams around the stored-post table: the consumer that fills it, incremental label totals,
and the periodic drain cycle."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import payload as pl
from postpulse.functions.sentiment import Lexicon, label_rows, text_label
from postpulse.operators.aggregates import sentiment_totals
from postpulse.schemas import STORED
from postpulse.sources import batches
from postpulse.sources.tables import in_pieces
from postpulse.sources.store import CYCLE, PostStore, cycle_totals
from postpulse.sources.topics import read_topics
from postpulse.streaming.runner import AVAILABLE_NOW, Trigger, run, snapshot_writer

# Coordinates of a message; ids grow with offset within each topic partition.
ARRIVAL_ORDER = ("topic", "partition", "offset")


def store_batch(store: PostStore, messages: DataFrame, batch_id) -> None:
    """Quarantine the batch's rejected messages and append the accepted ones with new local ids.

    The batch is decoded once, in pieces so that no task holds much of it, and kept for the three
    passes over it: quarantine, id blocks and the append.
    """
    obj = pl.parse_payload(F.col("value"))
    parsed = in_pieces(messages).select("topic", "partition", "offset", "timestamp", "value", obj.alias("obj"))
    accepted, reason = pl.store_key_check(F.col("obj"))
    flagged = parsed.withColumn("_accepted", accepted).withColumn("reason", reason).persist()
    try:
        store.quarantine(flagged.where(~F.col("_accepted")), batch_id)
        rows = flagged.where(F.col("_accepted")).select(
            *ARRIVAL_ORDER, *pl.store_columns(F.col("obj"), F.col("topic"), pl.payload_text(F.col("value"))))
        store.append_messages(rows, batch_id)
    finally:
        flagged.unpersist()


def start_store_consumer(spark: SparkSession, source, store: PostStore, checkpoint: str,
                         topics=None, trigger: Trigger = AVAILABLE_NOW):
    """Append every message of the topics (default: all, from the earliest offset) to the store.

    The table is created first if absent. ``foreachBatch`` is at-least-once, and the store makes
    each batch id idempotent, so a retried or replayed batch stores nothing twice.
    """
    store.create()
    # Batch keys carry the consumer's identity, so consumers that share a store (one after the
    # other) never take each other's batches for retries of their own.
    consumer = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]
    messages = read_topics(spark, source, topics, stream=True, exclude=())
    writer = (messages.writeStream
              .foreachBatch(lambda df, batch_id: store_batch(store, df, f"{consumer}-{batch_id}"))
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger)


def stored_rows_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows as a stream of appended files under ``path``."""
    return spark.readStream.schema(STORED).option("recursiveFileLookup", "true").parquet(path)


def start_incremental_totals(rows: DataFrame, lexicon: Lexicon, out_dir: str, checkpoint: str,
                             trigger: Trigger = AVAILABLE_NOW):
    """Keep per-label totals of appended stored rows current.

    The running totals live in the stream's state store, so each batch reads only the new rows,
    and the checkpoint makes every row count once across restarts. Each batch saves the complete
    totals table as a snapshot.
    """
    table = sentiment_totals(rows.withColumn("sentiment", text_label("title", lexicon)))
    return run(snapshot_writer(table, out_dir, checkpoint, "complete"), trigger)


def drain_batch(store: PostStore, rows: DataFrame, lexicon: Lexicon, batch_id) -> None:
    """One drain cycle over the rows a micro-batch brought: save totals and id range, then retire.

    The stream's checkpoint hands each stored file to exactly one micro-batch, so every row of
    the batch is new, whatever the order of ids across files; the saved cycle is keyed by the
    batch id, so a replayed batch saves nothing twice.
    """
    totals = cycle_totals(label_rows(rows, "title", lexicon, ["local_id"]))
    if totals.isEmpty():
        return
    path = batches.write_batch(totals, store.cycles_dir, batch_id)
    last_id = store.spark.read.schema(CYCLE).parquet(path).agg(F.max("last_id")).first()[0]
    store._retire(last_id, str(batch_id))


def start_drain_stream(rows: DataFrame, store: PostStore, lexicon: Lexicon, checkpoint: str,
                       trigger: Trigger = AVAILABLE_NOW):
    """Run the drain cycle each trigger interval over the rows stored since the previous one."""
    drainer = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]
    writer = (rows.writeStream
              .foreachBatch(lambda df, batch_id: drain_batch(store, df, lexicon, f"{drainer}-{batch_id}"))
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger)
