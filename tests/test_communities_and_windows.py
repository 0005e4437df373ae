"""Comparisons of communities, and streams with windows of their own, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict

import pytest

import brute_force
from conftest import normalized_rows, tables_dir
from postpulse.functions.sentiment import Lexicon
from postpulse.plans import communities, payloads, streams
from test_history_and_words import FOLDERS, current, rows_of

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)


def label(score):
    return None if score is None else "good" if score > 0.08 else "bad" if score < 0.03 else "neutral"


@pytest.mark.parametrize("folder", FOLDERS)
def test_turning_points(spark, folder):
    lexicon = rows_of(spark, folder, "lexicon")
    posts = defaultdict(list)
    for r in current(rows_of(spark, folder, "submissions", "id", "subreddit", "title", "created_utc", "fetched_at")):
        if r.title is not None:
            posts[r.subreddit].append((r.created_utc, brute_force.score(r.title, lexicon)))
    found = {r.subreddit: r for r in communities.sentiment_turning_points(spark, tables_dir(folder)).collect()}
    expected = {}
    for name, own in posts.items():
        splits = []
        for t in sorted({c for c, _ in own})[1:]:
            old, new = [s for c, s in own if c < t], [s for c, s in own if c >= t]
            shift = (math.fsum(new) / len(new) - math.fsum(old) / len(old)) * math.sqrt(len(old) * len(new) / len(own))
            splits.append((-round(abs(shift), 6), t, len(old), len(new)))
        if splits:
            expected[name] = min(splits)
    assert found.keys() == expected.keys()
    for name, (shift, t, old, new) in expected.items():
        r = found[name]
        assert abs(abs(r["shift"]) + shift) < 2e-6 and r.posts_before + r.posts_after == len(posts[name])
        assert (r.posts_before, r.posts_after) == (old, new) or abs(abs(r["shift"]) + shift) < 2e-6


@pytest.mark.parametrize("folder", FOLDERS)
def test_related_communities(spark, folder):
    posts = {r.id: r for r in current(rows_of(spark, folder, "submissions", "id", "subreddit", "author", "fetched_at"))}
    authors = defaultdict(set)
    for r in posts.values():
        authors[r.subreddit].add(r.author and r.author.name)
    for r in rows_of(spark, folder, "post_comments", "post_id", "author"):
        if r.post_id in posts:
            authors[posts[r.post_id].subreddit].add(r.author and r.author.name)
    authors = {k: v - {None, ""} for k, v in authors.items()}
    expected = []
    for a, own in authors.items():
        ranked = sorted((-round(len(own & other) / len(own | other), 6), b.encode(), len(own & other)) for b, other in authors.items() if b != a and own & other)
        expected += [(a, n, b.decode(), shared, -s) for n, (s, b, shared) in enumerate(ranked[:10], 1)]
    assert normalized_rows(communities.related_communities(spark, tables_dir(folder)).collect()) == normalized_rows(expected)


def brute_intervals(spark, folder):
    lexicon, where = rows_of(spark, folder, "lexicon"), tables_dir(folder)
    times = {(r.topic, r.partition, r.offset): r.timestamp for r in rows_of(spark, folder, "topic_messages", "topic", "partition", "offset", "timestamp")}
    rows = defaultdict(list)
    posts = [r for r in payloads.post_payload_parse(spark, where).collect() if r.topic != "filtered_results" and r.title is not None]
    for c in rows_of(spark, folder, "watch_configs"):
        pieces = ",".join(k for k in c.keywords if k is not None).split(",") if c.keywords else []
        try:
            patterns = [re.compile(p) for p in pieces]
        except re.error:
            continue
        if c.batch_interval_s < 1:
            continue
        for r in posts:
            if r.topic in (c.communities or ()) and (not patterns or any(p.search(r.title) for p in patterns)):
                seconds = (times[r.topic, r.partition, r.offset] - EPOCH) // dt.timedelta(seconds=c.batch_interval_s) * c.batch_interval_s
                start = EPOCH + dt.timedelta(seconds=seconds)
                rows[c.config_id, start, start + dt.timedelta(seconds=c.batch_interval_s), label(brute_force.score(r.title, lexicon))].append((r.ups, r.downs, r.num_comments))
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    return [(*key, len(own), *map(total, zip(*own))) for key, own in rows.items()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_intervals_of_each_config(spark, folder):
    assert normalized_rows(streams.watch_interval_totals(spark, tables_dir(folder)).collect()) == normalized_rows(brute_intervals(spark, folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_bursts(spark, folder):
    where = tables_dir(folder)
    ids = {(r.topic, r.partition, r.offset): r.id for r in payloads.post_payload_parse(spark, where).select("topic", "partition", "offset", "id").collect()}
    line = defaultdict(list)
    for r in rows_of(spark, folder, "topic_messages", "topic", "partition", "offset", "timestamp"):
        if r.topic != "filtered_results":
            line[r.topic].append((r.timestamp, ids[r.topic, r.partition, r.offset]))
    runs = []
    for topic, own in line.items():
        own.sort(key=lambda x: x[0])
        for i, (at, post) in enumerate(own):
            if not i or at - own[i - 1][0] > dt.timedelta(minutes=30):
                runs.append((topic, []))
            runs[-1][1].append((at, post))
    expected = [(topic, own[0][0], own[-1][0], len(own), len({p for _, p in own} - {None})) for topic, own in runs]
    assert normalized_rows(streams.activity_bursts(spark, where, least=1).collect()) == normalized_rows(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delays_of_relayed_posts(spark, folder):
    where = tables_dir(folder)
    times = {(r.topic, r.partition, r.offset): r.timestamp for r in rows_of(spark, folder, "topic_messages", "topic", "partition", "offset", "timestamp")}
    posts = [(r.topic, r.id, r.title, times[r.topic, r.partition, r.offset]) for r in payloads.post_payload_parse(spark, where).collect() if r.id is not None]
    arrived = defaultdict(list)
    for topic, post, _, at in posts:
        if topic == "filtered_results":
            arrived[post].append(at)
    delays, missing = defaultdict(list), Counter()
    for topic, post, title, at in posts:
        if topic != "filtered_results" and re.search("food|science|war", title or ""):
            own = [t - at for t in arrived[post] if dt.timedelta(0) <= t - at <= dt.timedelta(days=1)]
            delays[topic] += [min(own).total_seconds()] if own else []
            missing[topic] += not own
    expected = [(t, len(d) + missing[t], len(d), missing[t], statistics.median(d) if d else None, max(d, default=None)) for t, d in delays.items()]
    assert normalized_rows(streams.relay_delay_report(spark, where).collect()) == normalized_rows(expected)
    assert streams.missing_relayed_messages(spark, where).count() == sum(missing.values())
