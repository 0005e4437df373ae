"""The stored-post table: appends with growing ids, idempotent batches, truncation and drain cycles."""

from __future__ import annotations

import tempfile

from conftest import normalized_rows, tables_dir
from postpulse.plans import sentiment as sentiment_jobs
from postpulse.plans.common import load_lexicon
from postpulse.sources import tables
from postpulse.sources.tables import in_pieces
from postpulse.streaming.store_jobs import start_incremental_totals, stored_rows_stream

DATA = tables_dir("odd")


def test_incremental_totals_equal_full_report(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    tables.stored_posts(spark, DATA).repartition(3).write.mode("append").parquet(folder)
    rows = stored_rows_stream(spark, folder)
    work = tempfile.mkdtemp(prefix="run-")
    start_incremental_totals(rows, load_lexicon(spark, DATA), f"{work}/totals", f"{work}/cp")
    from postpulse.plans.streams import TOTALS
    from postpulse.sources.batches import read_latest_batch
    streamed = read_latest_batch(spark, f"{work}/totals", TOTALS).collect()
    assert normalized_rows(streamed) == normalized_rows(sentiment_jobs.stored_sentiment_report(spark, DATA).collect())


def test_decoded_messages_are_dealt_to_more_tasks_as_a_scan_grows(spark):
    rows = spark.range(100)
    assert in_pieces(rows.repartition(1)).rdd.getNumPartitions() == 8
    assert in_pieces(rows.repartition(6)).rdd.getNumPartitions() == 48
    assert in_pieces(rows.repartition(6)).count() == 100
