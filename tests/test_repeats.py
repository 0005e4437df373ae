"""The relay without repeats against going through all messages in order."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from conftest import tables_dir
from postpulse.plans import streams
from postpulse.schemas import ENVELOPE
from postpulse.sources.topics import FileTopics
from postpulse.streaming.repeats import SENT, start_repeat_free_relay

UTC = dt.timezone.utc


def brute_sent(messages, hold):
    """Messages: topic, partition, offset, time, payload."""
    sent, last = set(), {}
    for topic, partition, offset, at, payload in sorted(messages, key=lambda m: (m[3], m[1], m[2])):
        if (topic, payload) not in last or at - last[topic, payload] >= hold:
            last[topic, payload] = at
            sent.add((topic, partition, offset))
    return sent


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeats_within_a_day_are_held_back(spark, folder):
    where = tables_dir(folder)
    relayed = {(r.topic, r.partition, r.offset): r.value for r in streams.keyword_filter_relay(spark, where).collect()}
    rows = spark.read.schema(ENVELOPE).parquet(f"{where}/topic_messages.parquet").collect()
    kept = [(r.topic, r.partition, r.offset, r.timestamp, bytes(r.value)) for r in rows if (r.topic, r.partition, r.offset) in relayed]
    found = {(r.topic, r.partition, r.offset): r.value for r in streams.repeat_free_relay(spark, where).collect()}
    assert found.keys() == brute_sent(kept, dt.timedelta(days=1)) and len(found) < len(relayed)
    assert all(relayed[key] == value for key, value in found.items())


def test_a_restart_sends_nothing_twice(spark, tmp_path):
    """Made-up messages; the second run finds one more."""
    topics, at = str(tmp_path / "topics"), dt.datetime(2026, 3, 1, tzinfo=UTC)
    for offset, days in enumerate((0, 3)):
        spark.createDataFrame([("t", 0, offset, at + dt.timedelta(days=days), b'{"title":"food"}')], ENVELOPE).write.mode("append").parquet(topics)
        start_repeat_free_relay(spark, FileTopics(topics), str(tmp_path / "sent"), str(tmp_path / "checkpoint"), ["food"])
    assert sorted(r.offset for r in spark.read.schema(SENT).parquet(str(tmp_path / "sent")).collect()) == [0, 1]


def test_a_running_relay_waits_for_late_messages(spark, tmp_path):
    """Made-up messages in minutes; each file is one run of the stream, which goes on from its checkpoint."""
    start, messages = dt.datetime(2026, 3, 1, tzinfo=UTC), defaultdict(list)
    payload = lambda name: json.dumps({"title": f"food {name}"}).encode()
    for run, (minute, name) in enumerate([(30, "a"), (10, "a"), (65, "a"), (75, "b"), (71, "a"), (200, "b"), (1000, "end"), (2000, "end"), (3000, "end")]):
        messages[run].append(("t", 0, run, start + dt.timedelta(minutes=minute), payload(name)))
    for run in messages:
        spark.createDataFrame(messages[run], ENVELOPE).write.mode("append").parquet(str(tmp_path / "topics"))
        start_repeat_free_relay(spark, FileTopics(str(tmp_path / "topics")), str(tmp_path / "sent"), str(tmp_path / "checkpoint"), ["food"], None, 3600, "60 minutes")
    found = spark.read.schema(SENT).parquet(str(tmp_path / "sent")).collect()
    expected = brute_sent([m for run in messages.values() for m in run], dt.timedelta(hours=1))
    assert sorted((r.topic, r.partition, r.offset) for r in found if "end" not in r.value) == sorted(e for e in expected if e[2] < 6)
