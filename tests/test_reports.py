"""Reports and watch-config jobs checked against plain-Python versions over the same rows."""

from __future__ import annotations

import collections
import json
import re

import duckdb
import pytest

import brute_force as bf
from conftest import tables_dir
from postpulse.plans import payloads, posts, sentiment, watch

FOLDERS = ["sf0.01", "odd"]


def latest_posts(where):
    con = duckdb.connect()
    rows = con.sql(f"""SELECT * FROM '{where}/submissions.parquet'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1""")
    cols = rows.columns
    return [dict(zip(cols, r)) for r in rows.fetchall()]


def lexicon(where):
    return duckdb.connect().sql(f"SELECT word, kind, valence FROM '{where}/lexicon.parquet'").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_error(spark, folder):
    where = tables_dir(folder)
    by_sub = collections.defaultdict(list)
    counts = collections.Counter()
    for p in latest_posts(where):
        counts[p["subreddit"]] += 1
        if p["ups"] is not None:
            by_sub[p["subreddit"]].append(p["ups"])
    rows = posts.approx_ups_quantiles_per_community(spark, where).collect()
    assert {r.subreddit for r in rows} == set(counts)
    for r in rows:
        assert r.posts == counts[r.subreddit]
        ups = by_sub[r.subreddit]
        for q, v in ((0.5, r.ups_p50), (0.9, r.ups_p90), (0.99, r.ups_p99)):
            if not ups:
                assert v is None
                continue
            n = len(ups)
            assert sum(u < v for u in ups) <= (q + 0.01) * n
            assert sum(u <= v for u in ups) >= (q - 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates_within_error(spark, folder):
    where = tables_dir(folder)
    con = duckdb.connect()
    exact = dict(con.sql(f"""SELECT subreddit, count(DISTINCT author.name) FROM '{where}/submissions.parquet'
                             GROUP BY subreddit""").fetchall())
    got = {r.subreddit: r.authors for r in posts.approx_distinct_authors_per_community(spark, where).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_posts_per_minute_within_error(spark, folder):
    where = tables_dir(folder)
    con = duckdb.connect()
    msgs = con.sql(f"""SELECT "timestamp", value FROM '{where}/topic_messages.parquet'
                       WHERE topic <> 'filtered_results'""").fetchall()
    exact = collections.defaultdict(set)
    for ts, value in msgs:
        pid = bf.string_value(bf.decode_object(value), "id")
        if pid is not None and ts is not None:
            exact[ts.replace(second=0, microsecond=0, tzinfo=None)].add(pid)
    got = {r.window_start: r.distinct_posts for r in payloads.approx_distinct_posts_per_minute(spark, where).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_posts_per_label(spark, folder):
    where = tables_dir(folder)
    lex = lexicon(where)
    by_label = collections.defaultdict(list)
    for p in latest_posts(where):
        if p["title"] is not None:
            by_label[bf.label(bf.score(p["title"], lex))].append((-(p["score"]), p["id"]))
    expected = sorted((label, i + 1, pid) for label, items in by_label.items()
                      for i, (_, pid) in enumerate(sorted(items)[:10]))
    got = sorted((r.sentiment, r.rank, r.id) for r in sentiment.top_posts_per_label(spark, where).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_quality_report_counts(spark, folder):
    where = tables_dir(folder)
    con = duckdb.connect()
    msgs = con.sql(f"SELECT topic, value FROM '{where}/topic_messages.parquet'").fetchall()
    expected = collections.defaultdict(lambda: collections.Counter())
    seen = collections.defaultdict(set)
    for topic, value in msgs:
        c = expected[topic]
        c["messages"] += 1
        obj = bf.decode_object(value)
        if value is not None:
            seen[topic].add(bytes(value))
        if obj is None:
            c["malformed"] += 1
            continue
        if any(k not in obj for k in ("id", "title", "selftext", "num_comments", "ups", "downs")):
            c["missing_keys"] += 1
        if any(obj.get(k) is not None and bf.int_value(obj, k) is None for k in ("score", "ups", "downs", "num_comments")):
            c["bad_numbers"] += 1
        if obj.get("created_utc") is not None and bf.time_value(obj, "created_utc") is None:
            c["bad_created"] += 1
    got = {r.topic: r for r in payloads.payload_quality_report(spark, where).collect()}
    assert got.keys() == expected.keys()
    for topic, c in expected.items():
        r = got[topic]
        assert (r.messages, r.malformed, r.missing_keys, r.bad_numbers, r.bad_created) == \
               (c["messages"], c["malformed"], c["missing_keys"], c["bad_numbers"], c["bad_created"]), topic
        assert r.repeated == c["messages"] - len(seen[topic])


def _listing(where, config):
    """Plain-Python ranking of one config's communities, as the listing publisher defines it."""
    posts_ = latest_posts(where)
    as_of = max(p["created_utc"] for p in posts_)
    limit = 100 if config["row_limit"] is None else (config["row_limit"] if config["row_limit"] > 0 else None)
    out = []
    for community in dict.fromkeys(config["communities"]):
        rows = [p for p in posts_ if p["subreddit"] == community]
        sort = config["sort"]
        keyed = []
        for p in rows:
            s, c, u, d = p["score"], p["created_utc"], p["ups"], p["downs"]
            if sort == "top":
                k = float(s)
            elif sort == "new":
                k = float(c)
            elif sort == "hot":
                import math
                sign = (s > 0) - (s < 0)
                k = round(sign * math.log10(max(abs(s), 1)) + c / 45000, 7)
            elif sort == "controversial":
                k = round((u + d) ** (min(u, d) / max(u, d)), 7) if u > 0 and d > 0 else 0.0
            else:
                if not (as_of - 86400 <= c <= as_of):
                    continue
                k = round(s / max((as_of - c) / 3600, 1), 7)
            keyed.append((-k, p["id"].encode(), p))
        keyed.sort(key=lambda t: (t[0], t[1]))
        for rank, (_, _, p) in enumerate(keyed, 1):
            if limit is None or rank <= limit:
                out.append((community, rank, p))
    return out


def test_watch_report_and_listing(spark):
    where = tables_dir("sf0.01")
    con = duckdb.connect()
    cols = ["config_id", "communities", "keywords", "sort", "row_limit"]
    configs = [dict(zip(cols, r)) for r in con.sql(f"SELECT {', '.join(cols)} FROM '{where}/watch_configs.parquet'").fetchall()]
    lex = lexicon(where)
    expected_report, expected_listing = collections.Counter(), set()
    for config in configs:
        if config["sort"] not in ("top", "hot", "new", "controversial", "rising"):
            continue
        listed = _listing(where, config)
        for community, rank, p in listed:
            expected_listing.add((config["config_id"], community, rank, p["id"]))
        pieces = ",".join(config["keywords"]).split(",")
        try:
            pattern = re.compile("|".join(f"({k})" for k in pieces))
        except re.error:
            continue
        for _, _, p in listed:
            if p["title"] is not None and pattern.search(p["title"]):
                expected_report[(config["config_id"], bf.label(bf.score(p["title"], lex)))] += 1
    report = {(r.config_id, r.sentiment): r.sentiment_count for r in watch.watch_report(spark, where).collect()}
    assert report == dict(expected_report)
    listing = {(r.config_id, r.topic, r.rank, json.loads(r.value)["id"])
               for r in watch.community_listing_publish(spark, where).collect()}
    assert listing == expected_listing
