"""Streams: results equal the same work done in one batch, across micro-batches and restarts."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import normalized_rows, tables_dir
from postpulse.plans import payloads as payload_jobs
from postpulse.plans import streams as stream_jobs
from postpulse.sources import batches, tables
from postpulse.sources.topics import FILTERED_TOPIC, FileTopics, select_topics
from postpulse.streaming.relay import filter_and_encode, read_relayed, start_relay
from postpulse.streaming.snapshot import latest_versions, post_versions, read_snapshot, start_snapshot_stream

DATA = tables_dir("odd")


@pytest.fixture(scope="module")
def messages(spark):
    return tables.topic_messages(spark, DATA)


def staged_topics(messages, parts: int, where=None) -> FileTopics:
    """Copy messages into a new folder as several files, one micro-batch per file."""
    folder = tempfile.mkdtemp(prefix="run-")
    rows = messages if where is None else messages.where(where)
    rows.repartition(parts, "topic", "partition").write.mode("append").parquet(folder)
    return FileTopics(folder, max_files_per_trigger=1)


def decoded_values(rows):
    return sorted((r.topic, r.partition, r.offset, json.dumps(json.loads(r.value), sort_keys=True)) for r in rows)


def test_relay_stream_equals_batch(spark, messages):
    work = tempfile.mkdtemp(prefix="run-")
    source = staged_topics(messages, 4)
    start_relay(spark, source, f"{work}/out", f"{work}/cp")
    streamed = read_relayed(spark, f"{work}/out").collect()
    batch = filter_and_encode(select_topics(messages), ["food", "science", "war"]).collect()
    assert decoded_values(streamed) == decoded_values(batch)


def test_relay_restart_reads_each_message_once(spark, messages):
    work = tempfile.mkdtemp(prefix="run-")
    source = staged_topics(messages, 3, F.col("offset") <= 20)
    start_relay(spark, source, f"{work}/out", f"{work}/cp")
    first = read_relayed(spark, f"{work}/out").count()
    messages.where(F.col("offset") > 20).repartition(2).write.mode("append").parquet(source.path)
    start_relay(spark, source, f"{work}/out", f"{work}/cp")
    streamed = read_relayed(spark, f"{work}/out").collect()
    batch = filter_and_encode(select_topics(messages), ["food", "science", "war"]).collect()
    assert 0 < first < len(streamed)
    assert decoded_values(streamed) == decoded_values(batch)


def test_relay_checks_pattern_before_starting(spark, messages):
    with pytest.raises(ValueError):
        start_relay(spark, staged_topics(messages, 1), "/unused/out", "/unused/cp", ["(unclosed"])


def test_snapshot_stream_keeps_newest_message(spark, messages):
    work = tempfile.mkdtemp(prefix="run-")
    start_snapshot_stream(spark, staged_topics(messages, 4), f"{work}/posts", f"{work}/cp")
    streamed = read_snapshot(spark, f"{work}/posts").collect()
    batch = latest_versions(post_versions(select_topics(messages))).collect()
    assert normalized_rows(streamed) == normalized_rows(batch)


def test_union_read_equals_batch(spark):
    streamed = stream_jobs.topic_union_read(spark, DATA, ["WildMakers", "WildMakers", "NoSuchTopic"])
    batch = tables.topic_messages(spark, DATA).where(F.col("topic") == "WildMakers")
    assert normalized_rows(streamed.collect()) == normalized_rows(batch.collect())


def test_local_ids_follow_arrival(spark):
    ids = payload_jobs.local_id_assign(spark, DATA, base=500)
    joined = ids.join(tables.topic_messages(spark, DATA), ["topic", "partition", "offset"])
    rows = joined.orderBy("local_id").collect()
    assert len({r.local_id for r in rows}) == len(rows) and min(r.local_id for r in rows) > 500
    keys = [(r.timestamp, r.topic, r.partition, r.offset) for r in rows]
    assert keys == sorted(keys)


def test_watermarked_creation_counts_never_exceed_exact(spark):
    where = tables_dir("sf0.01")
    emitted = {r.window_start: r["count"] for r in stream_jobs.creation_minute_counts_watermarked(spark, where).collect()}
    created = payload_jobs.created_time_normalize(spark, where).where(
        (F.col("topic") != FILTERED_TOPIC) & F.col("created_utc").isNotNull())
    exact = {r.w: r.n for r in created.groupBy(F.window("created_utc", "1 minute").start.alias("w"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert emitted and set(emitted) <= set(exact)
    assert all(emitted[w] <= exact[w] for w in emitted)
    assert max(emitted) < max(exact)


def test_per_minute_labels_add_up_to_minute_counts(spark):
    by_label = stream_jobs.sentiment_per_minute(spark, DATA)
    totals = {r.window_start: r["count"] for r in stream_jobs.minute_message_counts_stream(spark, DATA).collect()}
    summed = {r.window_start: r.n for r in by_label.groupBy("window_start").agg(F.sum("count").alias("n")).collect()}
    assert summed == totals and totals
