"""Physical plans of core jobs: no Python evaluation, pruned scans, bounded group limits."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from postpulse.plans import payloads, posts, ranking, sentiment, watch

CORE = [sentiment.keyword_sentiment_totals, sentiment.stored_sentiment_report, sentiment.selftext_sentiment,
        sentiment.top_posts_per_label, posts.keyword_title_filter, payloads.post_payload_parse,
        payloads.payload_quality_report, payloads.late_message_report, ranking.rank_hot,
        ranking.top_n_per_community, watch.watch_report]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, tables_dir("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scans_read_only_needed_columns(spark):
    df = posts.keyword_title_filter(spark, tables_dir("sf0.01"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "selftext" not in text and "author" not in text
    assert "RLIKE" in text


def test_top_n_uses_partial_group_limit(spark):
    text = plan_text(ranking.top_n_per_community(spark, tables_dir("sf0.01"), "top", 10))
    assert "WindowGroupLimit" in text


def test_latest_posts_limit_before_shuffle(spark):
    text = plan_text(sentiment.stored_sentiment_report(spark, tables_dir("sf0.01")))
    assert "Window" not in text
    text = plan_text(sentiment.community_sentiment_totals(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in text
