"""Keyword filters and comment threads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from postpulse.functions.keywords import check_pattern, config_keywords, keyword_pattern, matches_any, matches_any_of, split_at_commas, valid_keywords
from postpulse.operators.comments import nest_comments
from postpulse.plans import comments as comment_jobs
from postpulse.plans import posts as post_jobs
from postpulse.plans import watch as watch_jobs


def test_pattern_building():
    assert keyword_pattern(["food", "war"]) == "(food)|(war)"
    assert keyword_pattern([]) == "()"
    assert split_at_commas(["food,drink", "war"]) == ["food", "drink", "war"]


def test_invalid_pattern_fails_before_reading(spark):
    with pytest.raises(ValueError):
        check_pattern(spark, "(unclosed")
    with pytest.raises(ValueError):
        post_jobs.keyword_title_filter(spark, "/nonexistent", ["(unclosed"])


def test_keyword_filter_laws(spark):
    where = tables_dir("odd")

    def kept(keywords):
        return sorted(tuple(r) for r in post_jobs.keyword_title_filter(spark, where, keywords).collect())

    every, food, war = kept([]), kept(["food"]), kept(["war"])
    both, food_science = kept(["food", "war"]), kept(["food", "science"])
    titled = post_jobs.submission_projection(spark, where).where(F.col("title").isNotNull()).count()
    assert len(every) == titled
    assert set(both) == set(food) | set(war)
    assert set(food) <= set(food_science)
    assert all("food" in r[3] for r in food)
    assert any("software" in r[3] and "war" not in r[3].replace("software", "") for r in war)


def test_selftext_never_matches(spark):
    df = spark.createDataFrame([("1", "nothing here", "about food")], "id string, title string, selftext string")
    assert df.where(F.col("title").rlike(keyword_pattern(["food"]))).count() == 0


def test_nested_comments_keep_order_and_empty_threads(spark):
    posts = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "id string")
    # Invented comments: p1 has two out of order plus a copy and a placeholder; p3 only a placeholder.
    comments = spark.createDataFrame([
        ("p1", 2, "c2", "comment", "second", None, 1, 1, 0, 1.0, "/c2"),
        ("p1", 1, "c1", "comment", "", ("ann",), 1, 1, 0, None, "/c1"),
        ("p1", 1, "c1", "comment", "", ("ann",), 1, 1, 0, None, "/c1"),
        ("p1", 3, "m1", "more", None, None, None, None, None, None, None),
        ("p3", 0, "m3", "more", None, None, None, None, None, None, None),
        ("gone", 0, "c9", "comment", "orphan", None, 1, 1, 0, 1.0, "/c9"),
    ], "post_id string, position int, id string, kind string, body string, author struct<name:string>, "
       "score int, ups int, downs int, created_utc double, permalink string")
    got = {r.id: r.comments for r in nest_comments(posts, comments).collect()}
    assert set(got) == {"p1", "p2", "p3"}
    assert [(c.id, c.body, c.author) for c in got["p1"]] == [("c1", "Deleted", "ann"), ("c2", "second", "Deleted")]
    assert got["p2"] == [] and got["p3"] == []


def test_thread_export_counts(spark):
    where = tables_dir("sf0.01")
    threads = comment_jobs.comment_thread_export(spark, where)
    posts = post_jobs.submission_projection(spark, where).select("id").distinct().count()
    assert threads.count() == posts
    attached = threads.select(F.sum(F.size("comments"))).first()[0]
    comments = comment_jobs.comment_stub_drop(spark, where).dropDuplicates()
    known = comments.join(threads.select(F.col("id").alias("post_id")), "post_id", "left_semi").count()
    assert attached == known


def test_comment_sentiment_adds_up(spark):
    rows = comment_jobs.comment_sentiment_by_post(spark, tables_dir("odd")).collect()
    assert rows and all(r.comments == r.good + r.bad + r.neutral for r in rows)


def test_each_keyword_keeps_its_own_groups(spark):
    titles = spark.createDataFrame([("aa",), ("ab",), ("food",), (None,)], "title string")
    assert [r.title for r in titles.where(matches_any(F.col("title"), valid_keywords(spark, ["xyz", r"(a)\1"]))).collect()] == ["aa"]
    listed = titles.withColumn("keywords", F.array(F.lit("xyz,b"), F.lit(r"(o)\1"), F.lit(None)))
    assert [r.title for r in listed.where(matches_any_of(F.col("title"), config_keywords(F.col("keywords")))).collect()] == ["ab", "food"]
    assert titles.where(matches_any_of(F.col("title"), F.array().cast("array<string>"))).count() == 3


def test_publishing_no_posts(spark, tmp_path):
    for name in ("submissions", "watch_configs"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert post_jobs.publish_by_community(spark, str(tmp_path)).isEmpty()
    assert watch_jobs.community_listing_publish(spark, str(tmp_path)).isEmpty()
