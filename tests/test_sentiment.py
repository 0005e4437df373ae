"""Sentiment scoring: hand-worked scores, label thresholds, the SQL function and a brute-force check."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import brute_force as bf
from conftest import tables_dir
from postpulse.functions import sentiment as sent
from postpulse.plans import sentiment as jobs

# A small lexicon invented for these tests; its valences are not those of any published list.
TEST_LEXICON = [
    ("good", "word", 2.0), ("great", "word", 3.0), ("love", "word", 3.0), ("okay", "word", 0.2),
    (":)", "word", 2.0), ("bad", "word", -2.5), ("terrible", "word", -3.0), ("war", "word", -3.0),
    ("idiot", "word", -2.0), ("stupid", "word", -2.5), ("very", "booster", None),
    ("extremely", "booster", None), ("slightly", "dampener", None), ("barely", "dampener", None),
    ("not", "negator", None), ("never", "negator", None), ("XD", "word", 1.5),
]

# (title, score, label): S worked by hand from the rules, score = round(S / sqrt(S^2 + 15), 4).
PHRASES = [
    ("good news for science", 0.4588, "good"),
    ("very good food", 0.5095, "good"),
    ("not good at all", -0.357, "bad"),
    ("GOOD food today", 0.5766, "good"),
    ("good game!!", 0.555, "good"),
    ("the food was good but the service was terrible", -0.6705, "bad"),
    ("war spreads in the north", -0.6124, "bad"),
    ("software release notes", 0.0, "bad"),
    ("an okay day for science", 0.0516, "neutral"),
    ("War is bad", -0.8176, "bad"),
    ("", 0.0, "bad"),
    (None, None, None),
    ("café 😀 we love this long headline about food and other matters", 0.6124, "good"),
    ("slightly bad weather??", -0.5525, "bad"),
    ("GOOD BAD", -0.128, "bad"),
    ("xd is not in the lower-case lexicon", 0.0, "bad"),
    ("isn't good", -0.357, "bad"),
]


@pytest.fixture(scope="module")
def lexicon():
    return sent.Lexicon.from_rows(TEST_LEXICON)


def test_hand_worked_scores_and_labels(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(PHRASES)], "i int, title string")
    got = {r.i: (r.score, r.sentiment) for r in sent.with_sentiment(df, "title", lexicon).collect()}
    for i, (_, score, label) in enumerate(PHRASES):
        assert got[i] == (score, label), PHRASES[i]


def test_label_thresholds(spark):
    scores = [0.0, 0.0299, 0.03, 0.08, 0.0801, None, -0.5]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [r[0] for r in df.select(sent.sentiment_label(df.s)).collect()]
    assert got == ["bad", "bad", "neutral", "neutral", "good", None, "bad"]


def test_sql_function_equals_column(spark, lexicon):
    sent.register_label_function(spark, lexicon, "label_for_test")
    df = spark.createDataFrame([(t,) for t, _, _ in PHRASES], "title string")
    df.createOrReplaceTempView("phrases")
    via_sql = [r[0] for r in spark.sql("SELECT label_for_test(title) FROM phrases").collect()]
    assert via_sql == [label for _, _, label in PHRASES]


def test_lexicon_beyond_the_bound_stays_a_table(spark):
    table = spark.createDataFrame([(f"w{i}", "word", 1.0) for i in range(20)], "word string, kind string, valence double")
    big = sent.Lexicon.from_dataframe(table, max_entries=10)
    assert not big.is_literal and big.table.count() == 20
    sent.register_label_function(spark, big, "label_by_table")
    assert spark.sql("SELECT label_by_table('a w19 here')").first()[0] == "good"
    with pytest.raises(ValueError):
        sent.label_rows(table, "word", big)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_match_brute_force_on_tables(spark, folder):
    where = tables_dir(folder)
    con = duckdb.connect()
    lex = con.sql(f"SELECT word, kind, valence FROM '{where}/lexicon.parquet'").fetchall()
    titles = dict(con.sql(f"SELECT local_id, title FROM '{where}/stored_posts.parquet'").fetchall())
    got = {r.local_id: r.score for r in jobs.sentiment_score(spark, where).collect()}
    assert got == {k: bf.score(t, lex) for k, t in titles.items()}
    bodies = dict(con.sql(f"""SELECT id, selftext FROM '{where}/submissions.parquet'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1""").fetchall())
    got = {r.id: (r.score, r.sentiment) for r in jobs.selftext_sentiment(spark, where).collect()}
    expected = {k: (bf.score(t, lex), bf.label(bf.score(t, lex))) for k, t in bodies.items()}
    assert got == expected


def test_stored_labels_are_consistent(spark):
    where = tables_dir("sf0.01")
    by_column = {r.local_id: r.sentiment for r in jobs.stored_post_sentiment(spark, where).collect()}
    by_sql = {r.local_id: r.sentiment for r in jobs.sentiment_sql_function(spark, where).collect()}
    assert by_column == by_sql
    report = {r.sentiment: r for r in jobs.stored_sentiment_report(spark, where).collect()}
    by_community = jobs.stored_sentiment_by_community(spark, where).collect()
    for label, row in report.items():
        assert row.sentiment_count == sum(r.sentiment_count for r in by_community if r.sentiment == label)
    assert sum(r.sentiment_count for r in report.values()) == sum(1 for v in by_column.values() if v is not None)


WORDS = ["good", "GOOD", "bad", "very", "not", "never", "slightly", "but", "BUT", "war", "okay", ":)",
         "isn't", "the", "food", "!", "?", "great!!", "love??", "idiot,", "(stupid)", "XD", "a", "😀", "ß"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), min_size=20, max_size=40))
def test_random_texts_match_brute_force(spark, texts):
    lexicon = sent.Lexicon.from_rows(TEST_LEXICON)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", sent.sentiment_score("t", lexicon).alias("s")).collect()}
    assert got == {i: bf.score(t, TEST_LEXICON) for i, t in enumerate(texts)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_lexicon_path_equals_literal_path(spark, folder):
    where = tables_dir(folder)
    table = spark.read.parquet(f"{where}/lexicon.parquet")
    literal = sent.Lexicon.from_dataframe(table)
    joined = sent.Lexicon.from_dataframe(table, max_entries=10)
    assert literal.is_literal and not joined.is_literal
    stored = spark.read.parquet(f"{where}/stored_posts.parquet").select("local_id", "title")
    a = {r.local_id: (r.score, r.sentiment) for r in sent.with_sentiment(stored, "title", literal).collect()}
    b = {r.local_id: (r.score, r.sentiment) for r in sent.with_sentiment(stored, "title", joined, key=["local_id"]).collect()}
    assert a == b
    as_expression = stored.select("local_id", sent.sentiment_score("title", joined).alias("score")).collect()
    assert {r.local_id: r.score for r in as_expression} == {i: score for i, (score, _) in a.items()}


def test_table_lexicon_labels_texts_without_keys(spark):
    table = spark.read.parquet(f"{tables_dir('odd')}/lexicon.parquet")
    literal, joined = sent.Lexicon.from_dataframe(table), sent.Lexicon.from_dataframe(table, max_entries=10)
    comments = spark.read.parquet(f"{tables_dir('odd')}/post_comments.parquet").select("id", "body")
    a = sorted(((r.id, r.body, r.sentiment) for r in sent.label_texts(comments, "body", literal).collect()), key=repr)
    b = sorted(((r.id, r.body, r.sentiment) for r in sent.label_texts(comments, "body", joined).collect()), key=repr)
    assert a == b and any(r[2] is None for r in a)


def test_large_lexicons_serve_expressions_too(spark):
    """Streams and the SQL function need one expression, however many entries the lexicon has."""
    entries = spark.range(60_000).selectExpr("concat('word', id) AS word", "'word' AS kind", "IF(id % 2 = 0, 2.0D, -2.0D) AS valence")
    lexicon = sent.Lexicon.from_dataframe(entries)
    assert not lexicon.is_literal
    sent.register_label_function(spark, lexicon, "large_lexicon_label")
    found = spark.sql("SELECT large_lexicon_label('a word59998 here') AS good, large_lexicon_label('a word59999 here') AS bad").first()
    assert tuple(found) == ("good", "bad")
