"""Skew-safe row numbering, top-N per group, ranking rules and the chunked prefix scan."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import tables_dir
from postpulse.operators.ordering import number_in_groups, sequence_in_groups, top_in_groups
from postpulse.operators.ranking import check_sort, rank_posts
from postpulse.operators.scans import latest_before
from postpulse.plans import ranking as jobs


def skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rng.random() < 0.4 else f"g{rng.randint(0, 30)}"
        rows.append((group, f"id{i:05d}", rng.randint(-5, 5), None if i % 97 == 0 else group))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_sequence_equals_window_row_number(spark, partitions):
    df = spark.createDataFrame(skewed_rows(), "g string, id string, k int, nullable_group string")
    order = [F.col("k").desc(), F.col("id").asc()]
    for group in ("g", "nullable_group"):
        got = sequence_in_groups(df, [group], order, "rank", partitions=partitions)
        expected = df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
        assert sorted(got.collect()) == sorted(expected.collect())


def test_sequence_without_groups_is_a_global_order(spark):
    df = spark.createDataFrame(skewed_rows(500), "g string, id string, k int, nullable_group string")
    got = sequence_in_groups(df, [], [F.col("id").asc()], "n", partitions=5)
    assert [r.id for r in got.orderBy("n").collect()] == sorted(r.id for r in df.collect())
    assert sorted(r.n for r in got.collect()) == list(range(1, 501))
    assert got.schema["n"].dataType.typeName() == "long"  # an int ends at 2,147,483,647 rows


@pytest.mark.parametrize("max_rows_per_task", [10, 10_000_000])
def test_top_and_limits(spark, max_rows_per_task):
    df = spark.createDataFrame(skewed_rows(), "g string, id string, k int, nullable_group string")
    order = [F.col("k").desc(), F.col("id").asc()]
    full = sequence_in_groups(df, ["g"], order, "rank")
    assert sorted(top_in_groups(df, ["g"], order, 5).collect()) == sorted(full.where("rank <= 5").collect())
    forced = dict(max_rows_per_task=max_rows_per_task, small_input_bytes=0)
    got = number_in_groups(df, ["g"], order, 2000, **forced)
    assert sorted(got.collect()) == sorted(full.where("rank <= 2000").collect())
    for no_limit in (0, -1, None):
        got = number_in_groups(df, ["g"], order, no_limit, **forced)
        assert sorted(got.collect()) == sorted(full.collect())


def test_ties_break_by_id_bytes(spark):
    posts = spark.createDataFrame(
        [("s", "b", 5, 1, 1, 1.0), ("s", "a", 5, 1, 1, 1.0), ("s", "B", 5, 1, 1, 1.0), ("s", "c", 9, 1, 1, 1.0)],
        "subreddit string, id string, score int, ups int, downs int, created_utc double")
    got = [r.id for r in rank_posts(posts, "top").orderBy("rank").collect()]
    assert got == ["c", "B", "a", "b"]


def test_unknown_sort_is_rejected_before_reading(spark):
    for bad in ("best", "Top", None):
        with pytest.raises(ValueError):
            check_sort(bad)
        with pytest.raises(ValueError):
            jobs.top_n_per_community(spark, "/nonexistent", sort=bad)


def test_top_n_is_per_community(spark):
    where = tables_dir("sf0.01")
    ranked = jobs.top_n_per_community(spark, where, "hot", 3)
    per_group = ranked.groupBy("subreddit").agg(F.max("rank").alias("m"), F.count("*").alias("c")).collect()
    assert all(r.m == r.c <= 3 for r in per_group)
    assert jobs.top_n_per_community(spark, where, "new", 0).count() == jobs.rank_new(spark, where).count()


def test_latest_before_equals_plain_window(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    rows = [(f"t{rng.randint(0, 2)}", rng.randint(0, 1), i, base + dt.timedelta(seconds=i * 10 - rng.randint(0, 400)))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp")
    got = latest_before(df, ["topic", "partition"], "offset", "ts", "prior", chunk=37)
    w = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("prior", F.max("ts").over(w))
    assert sorted(got.collect()) == sorted(expected.collect())
