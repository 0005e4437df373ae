"""Payload decoding: edge cases, brute-force agreement, key checks and serialisation."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_force as bf
from conftest import tables_dir
from postpulse.functions import payload as pl
from postpulse.plans import payloads as jobs

UTC = dt.timezone.utc
NOV_14 = dt.datetime(2023, 11, 14, 22, 13, 20)


def decode(spark, texts):
    df = spark.createDataFrame([(i, None if t is None else t.encode("utf-8")) for i, t in enumerate(texts)],
                               "i int, value binary")
    parsed = df.select("i", pl.parse_payload(F.col("value")).alias("obj"))
    return {r.i: r for r in parsed.select("i", "obj", *pl.post_columns(F.col("obj"))).collect()}


def test_creation_time_forms(spark):
    texts = ['{"created_utc": 1700000000}', '{"created_utc": 1700000000.0}',
             '{"created_utc": "2023-11-14T22:13:20.000Z"}', '{"created_utc": "1700000000"}',
             '{"created_utc": "x"}', '{"created_utc": 1e300}', '{"created_utc": null}', '{}',
             '{"created_utc": "2023-11-14T23:13:20+01:00"}', '{"created_utc": 1700000000.1234567}']
    got = decode(spark, texts)
    assert [got[i].created_utc for i in range(4)] == [NOV_14] * 4
    assert [got[i].created_utc for i in range(4, 8)] == [None] * 4
    assert got[8].created_utc == NOV_14
    assert got[9].created_utc == dt.datetime(2023, 11, 14, 22, 13, 20, 123457)


def test_integer_fields(spark):
    texts = ['{"ups": "7", "title": "a"}', '{"ups": 1.5, "title": "a"}', '{"ups": 3000000000, "title": "a"}',
             '{"ups": 7, "downs": -2147483648}', '{"ups": true}']
    got = decode(spark, texts)
    assert [got[i].ups for i in range(3)] == [None, None, None]
    assert [got[i].title for i in range(3)] == ["a", "a", "a"]
    assert (got[3].ups, got[3].downs) == (7, -2147483648)
    assert got[4].ups is None


def test_malformed_payloads_give_null_fields(spark):
    # Invented broken payloads for the test: plain text, a cut-off object, an array, empty, NULL.
    texts = ["nope", '{"title": "a"', '[{"title": "a"}]', "", None, '{"title": "a"} trailing']
    got = decode(spark, texts)
    for i in range(len(texts)):
        assert got[i].obj is None
        assert got[i].title is None and got[i].id is None


def test_string_fields(spark):
    texts = ['{"title": 12}', '{"Title": "a"}', '{"title": {"x": 1}}', '{"title": [1]}', '{"title": true}',
             '{"title": "caf\\u00e9 \\ud83d\\ude00"}']
    got = decode(spark, texts)
    assert [got[i].title for i in range(6)] == ["12", None, None, None, "true", "café 😀"]


def test_title_or_blank(spark):
    texts = ["nope", "{}", '{"title": null}', '{"title": ""}', '{"title": "x"}', '{"title": {"a": 1}}']
    df = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    got = [r[0] for r in df.select(pl.title_or_blank(pl.parse_payload(F.col("value")))).collect()]
    assert got == [" ", " ", " ", "", "x", " "]


def test_required_keys(spark):
    full = {"id": "a", "title": "t", "selftext": "s", "num_comments": 1, "ups": 1, "downs": 0}
    no_body = {k: v for k, v in full.items() if k != "selftext"}
    no_title_body = {k: v for k, v in no_body.items() if k != "title"}
    null_body = dict(full, selftext=None)
    texts = [json.dumps(no_body), json.dumps(null_body), "{bad", json.dumps(no_title_body)]
    df = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    accepted, reason = pl.store_key_check(pl.parse_payload(F.col("value")))
    got = [(r[0], r[1]) for r in df.select(accepted, reason).collect()]
    assert got == [(False, "missing:selftext"), (True, None), (False, "malformed"),
                   (False, "missing:title,selftext")]


def test_required_keys_of_odd_payloads(spark):
    # Made up for the test: no payload, other JSON values, keys of other case, inside a value or with odd values.
    every = ",".join(pl.REQUIRED_STORE_KEYS)
    nested = '{"id": {"title": 1}, "title": [], "selftext": null, "num_comments": {}, "ups": "", "downs": false}'
    texts = [None, "", "null", "[]", "{}", '{"ID": 1}', '{"x": ' + nested + "}", nested, nested + " x"]
    df = spark.createDataFrame([(i, None if t is None else t.encode()) for i, t in enumerate(texts)], "i int, value binary")
    obj = pl.parse_payload(F.col("value"))
    accepted, reason = pl.store_key_check(obj)
    missing = F.array_join(pl.missing_store_keys(obj), ",")
    got = [tuple(r) for r in df.orderBy("i").select(accepted, reason, missing).collect()]
    malformed, lacking = (False, "malformed", every), (False, f"missing:{every}", every)
    assert got == [malformed] * 4 + [lacking] * 3 + [(True, None, ""), malformed]


def test_accepted_messages_are_not_parsed_for_each_key(spark):
    messages = spark.createDataFrame([("t", 0, 1, b"{}")], "topic string, partition int, offset long, value binary")
    plan = jobs.accepted_messages(messages).select("offset")._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("parseJson") <= 3


def test_local_ids_parse_payloads_once_and_keep_nothing(spark, monkeypatch):
    read = []
    number = jobs.assign_local_ids
    monkeypatch.setattr(jobs, "assign_local_ids", lambda rows, base: read.append(rows.storageLevel) or number(rows, base))
    got = jobs.local_id_assign(spark, tables_dir("sf0.01"), base=7)
    assert read[0].useDisk and not read[0].useMemory
    assert sorted(r.local_id for r in got.collect()) == list(range(8, 8 + got.count()))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_json_leaves_out_null_fields(spark):
    df = spark.createDataFrame([("a", None, 3)], "title string, selftext string, ups int")
    value = df.select(pl.post_to_json(F.struct("title", "selftext", "ups"))).first()[0]
    assert json.loads(value) == {"title": "a", "ups": 3}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_post_parse_matches_brute_force(spark, folder):
    where = tables_dir(folder)
    con = duckdb.connect()
    msgs = {(t, p, o): v for t, p, o, v in
            con.sql(f"SELECT topic, partition, \"offset\", value FROM '{where}/topic_messages.parquet'").fetchall()}
    got = {(r.topic, r.partition, r.offset): r for r in jobs.post_payload_parse(spark, where).collect()}
    assert got.keys() == msgs.keys()
    for key, value in msgs.items():
        obj, row = bf.decode_object(value), got[key]
        for f in pl.STRING_KEYS:
            assert getattr(row, f) == bf.string_value(obj, f), (key, f)
        for f in pl.INT_KEYS:
            assert getattr(row, f) == bf.int_value(obj, f), (key, f)
        expected = bf.time_value(obj, "created_utc")
        assert row.created_utc == (None if expected is None else expected.replace(tzinfo=None)), key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_check_and_text_match_brute_force(spark, folder):
    where = tables_dir(folder)
    con = duckdb.connect()
    msgs = {(t, p, o): v for t, p, o, v in
            con.sql(f"SELECT topic, partition, \"offset\", value FROM '{where}/topic_messages.parquet'").fetchall()}
    checks = {(r.topic, r.partition, r.offset): (r.accepted, r.reason) for r in jobs.required_key_check(spark, where).collect()}
    texts = {(r.topic, r.partition, r.offset): r.text for r in jobs.payload_text_decode(spark, where).collect()}
    for key, value in msgs.items():
        obj = bf.decode_object(value)
        if obj is None:
            expected = (False, "malformed")
        else:
            missing = [k for k in pl.REQUIRED_STORE_KEYS if k not in obj]
            expected = (True, None) if not missing else (False, "missing:" + ",".join(missing))
        assert checks[key] == expected, key
        assert texts[key] == (None if value is None else bytes(value).decode("utf-8", "replace"))


def test_relayed_json_round_trips(spark):
    where = tables_dir("sf0.01")
    parsed = jobs.post_payload_parse(spark, where)
    record = F.struct(*[F.col(k) for k in pl.POST_KEYS])
    encoded = parsed.select("topic", "partition", "offset", pl.post_to_json(record).alias("value"))
    again = pl.decode_posts(encoded.withColumn("value", F.encode("value", "UTF-8")))
    cols = ["topic", "partition", "offset", *pl.POST_KEYS]
    original = {tuple(r) for r in parsed.select(*cols).collect()}
    assert original == {tuple(r) for r in again.select(*cols).collect()}


def test_numbers_keep_their_literal_text(spark):
    texts = ['{"title": 7.0, "created_utc": 1774284391.0}', '{"title": 12, "created_utc": "1774284391.0"}',
             '{"nested": {"created_utc": 5}, "created_utc": 6.5}']
    df = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    text = pl.payload_text(F.col("value"))
    obj = pl.parse_payload(F.col("value"))
    rows = df.select(pl.string_field(obj, "title", text).alias("title"),
                     pl.raw_field_text(obj, "created_utc", text).alias("raw")).collect()
    assert [(r.title, r.raw) for r in rows] == [("7.0", "1774284391.0"), ("12", "1774284391.0"), (None, "6.5")]


JSON_VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="ab cé😀\\\"'{}[]:,0123456789.-T", max_size=12),
    st.lists(st.integers(0, 3), max_size=2), st.dictionaries(st.sampled_from(["x", "y"]), st.integers(0, 3), max_size=1))
KEYS = ["title", "selftext", "id", "ups", "downs", "score", "num_comments", "created_utc", "Title", "subreddit"]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(KEYS), JSON_VALUES, max_size=8), min_size=30, max_size=60))
def test_random_payloads_decode_like_brute_force(spark, objects):
    # Payloads invented by the test: random JSON objects with every JSON type in every field.
    texts = [json.dumps(o, ensure_ascii=bool(i % 2)) for i, o in enumerate(objects)]
    got = decode(spark, texts)
    for i, text in enumerate(texts):
        obj = bf.decode_object(text.encode())
        row = got[i]
        for key in ("title", "selftext", "id", "subreddit"):
            expected = bf.string_value(obj, key)
            if isinstance(obj.get(key), float):
                assert row[key] is not None and float(row[key]) == obj[key]
            else:
                assert row[key] == expected, (text, key)
        for key in ("ups", "downs", "score", "num_comments"):
            assert row[key] == bf.int_value(obj, key), (text, key)
        expected_time = bf.time_value(obj, "created_utc")
        assert row.created_utc == (None if expected_time is None else expected_time.replace(tzinfo=None)), text


@pytest.mark.parametrize("text", ["2023-11-14T22:13Z", "20231114T221300Z", "20231114T2213Z", "2023-11-14T23:13+01:00", "2023-11-14 22:13"])
def test_iso_times_in_all_their_forms(spark, text):
    at = spark.range(1).select(F.unix_seconds(pl.iso_text_to_timestamp(F.lit(text)))).first()[0]
    assert at == 1_700_000_000 - 20


def test_nothing_may_follow_an_object(spark):
    for text in ('{"a":1},"end of payload"', '{"a":1}]', '{"a":1} {"b":2}', '{"a":1},1'):
        assert spark.range(1).select(pl.json_object(F.lit(text)).isNull()).first()[0]
