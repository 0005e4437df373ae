"""The payload jobs over whole message tables, against plain-Python decoding."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb
import pytest

import brute_force as bf
from conftest import tables_dir
from postpulse.plans import payloads, posts, watch


def messages(where):
    con = duckdb.connect()
    return con.sql(f"SELECT topic, partition, \"offset\", value FROM '{where}/topic_messages.parquet'").fetchall()


def raw_text(obj, key):
    if obj is None or obj.get(key) is None:
        return None
    return obj[key] if isinstance(obj[key], str) else json.dumps(obj[key])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_created_time_normalize(spark, folder):
    where = tables_dir(folder)
    got = {(r.topic, r.partition, r.offset): r for r in payloads.created_time_normalize(spark, where).collect()}
    for topic, part, off, value in messages(where):
        obj = bf.decode_object(value)
        row = got[(topic, part, off)]
        expected = bf.time_value(obj, "created_utc")
        assert row.created_utc == (None if expected is None else expected.replace(tzinfo=None))
        assert row.raw_created == raw_text(obj, "created_utc")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analysis_and_store_projections(spark, folder):
    where = tables_dir(folder)
    analysis = {(r.partition, r.offset): r for r in payloads.analysis_payload_parse(spark, where).collect()}
    stored = {(r.topic, r.partition, r.offset): r for r in payloads.store_row_projection(spark, where).collect()}
    filtered = 0
    for topic, part, off, value in messages(where):
        obj = bf.decode_object(value)
        row = stored[(topic, part, off)]
        assert row.reddit_id == bf.string_value(obj, "id")
        assert row.subreddit == (bf.string_value(obj, "subreddit") or topic)
        assert (row.ups, row.downs, row.num_comments) == tuple(bf.int_value(obj, k) for k in ("ups", "downs", "num_comments"))
        if topic == "filtered_results":
            filtered += 1
            a = analysis[(part, off)]
            assert a.reddit_id == (bf.string_value(obj, "reddit_id") or bf.string_value(obj, "id"))
            assert a.title == bf.string_value(obj, "title")
            assert a.created == (raw_text(obj, "created") or raw_text(obj, "created_utc"))
    assert filtered == len(analysis)


def test_rows_to_json_round_trip(spark):
    import datetime as dt
    where = tables_dir("odd")
    encoded = {(r.id, r.fetched_at): json.loads(r.value) for r in posts.rows_to_json(spark, where).collect()}
    source = posts.tables.submissions(spark, where).collect()
    assert len(encoded) == len({(r.id, r.fetched_at) for r in source})
    keys = ["title", "selftext", "url", "score", "id", "permalink", "ups", "downs", "num_comments"]
    for row in source:
        obj = dict(encoded[(row.id, row.fetched_at)])
        expected = {k: row[k] for k in keys if row[k] is not None}
        name = row.author.name if row.author is not None else None
        if name is not None:
            expected["authorName"] = name
        created = obj.pop("created_utc")
        assert obj == expected
        instant = dt.datetime.fromisoformat(created.replace("Z", "+00:00"))
        assert created.endswith("Z") and abs(instant.timestamp() - row.created_utc) < 0.001


def test_watch_config_check(spark):
    where = tables_dir("sf0.01")
    con = duckdb.connect()
    known = {r[0] for r in con.sql(f"SELECT DISTINCT subreddit FROM '{where}/submissions.parquet'").fetchall()}
    rows = con.sql(f"SELECT config_id, communities, keywords, sort, row_limit FROM '{where}/watch_configs.parquet'").fetchall()
    got = {r.config_id: r for r in watch.watch_config_check(spark, where).collect()}
    for config_id, communities, keywords, sort, limit in rows:
        r = got[config_id]
        pattern = "|".join(f"({k})" for k in ",".join(keywords).split(","))
        assert r.pattern == pattern
        try:
            re.compile(pattern)
            valid = True
        except re.error:
            valid = False
        assert r.pattern_ok == valid
        assert r.sort_ok == (sort in ("top", "hot", "new", "controversial", "rising"))
        assert r.effective_limit == (100 if limit is None else (limit if limit > 0 else None))
        assert r.communities_ok == bool(communities)
        assert r.unknown_communities == sorted({c for c in communities if c not in known})


def test_latest_post_snapshot_against_brute_force(spark):
    import collections
    from postpulse.plans import streams
    where = tables_dir("odd")
    con = duckdb.connect()
    rows = con.sql(f"""SELECT topic, partition, "offset", "timestamp", value FROM '{where}/topic_messages.parquet'
                       WHERE topic <> 'filtered_results'""").fetchall()
    newest, versions = {}, collections.Counter()
    for topic, part, off, ts, value in rows:
        pid = bf.string_value(bf.decode_object(value), "id")
        if pid is None:
            continue
        versions[pid] += 1
        order = (ts, topic, part, off)
        if pid not in newest or order > newest[pid][0]:
            newest[pid] = (order, bf.decode_object(value))
    got = {r.id: r for r in streams.latest_post_snapshot(spark, where).collect()}
    assert got.keys() == newest.keys()
    for pid, ((ts, topic, _, _), obj) in newest.items():
        r = got[pid]
        assert (r.subreddit, r.versions, r.title) == (topic, versions[pid], bf.string_value(obj, "title"))
        assert r.last_seen == ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert (r.ups, r.score) == (bf.int_value(obj, "ups"), bf.int_value(obj, "score"))
