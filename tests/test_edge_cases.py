"""Edge cases of windows, totals and labels on small rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from postpulse.functions.sentiment import Lexicon

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def test_title_prefix_counts_code_points(spark):
    from postpulse.functions.text import title_prefix
    title = "é" * 49 + "😀😀"
    df = spark.createDataFrame([(title,), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(title_prefix(F.col("t"))).collect()] == ["é" * 49 + "😀", "", None]


def test_stored_view_reports_count(spark, capsys):
    from conftest import tables_dir
    from postpulse.plans.stored import stored_posts_view
    rows = stored_posts_view(spark, tables_dir("sf0.001"), display=True)
    printed = capsys.readouterr().out
    assert f"stored posts: {rows.count()}" in printed
