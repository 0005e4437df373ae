"""Jobs compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import duckdb_rows, normalized_rows, tables_dir
from postpulse.plans import comments, payloads, posts, ranking, sentiment, stored, streams

CASES = [
    (ranking.rank_top, ranking.RANK_TOP_SQL),
    (ranking.rank_hot, ranking.RANK_HOT_SQL),
    (ranking.rank_new, ranking.RANK_NEW_SQL),
    (ranking.rank_controversial, ranking.RANK_CONTROVERSIAL_SQL),
    (ranking.rank_rising, ranking.RANK_RISING_SQL),
    (ranking.top_n_per_community, ranking.TOP_100_PER_COMMUNITY_SQL),
    (stored.post_count, stored.POST_COUNT_SQL),
    (stored.stored_posts_view, stored.STORED_POSTS_VIEW_SQL),
    (stored.stored_table, stored.STORED_TABLE_SQL),
    (stored.title_prefix, stored.TITLE_PREFIX_SQL),
    (stored.duplicate_post_report, stored.DUPLICATE_POST_REPORT_SQL),
    (posts.submission_projection, posts.SUBMISSION_PROJECTION_SQL),
    (posts.keyword_title_filter, posts.FOOD_SCIENCE_WAR_TITLES_SQL),
    (posts.keyword_hit_counts, posts.FOOD_SCIENCE_WAR_HITS_SQL),
    (posts.community_engagement_summary, posts.COMMUNITY_ENGAGEMENT_SUMMARY_SQL),
    (comments.comment_stub_drop, comments.COMMENT_STUB_DROP_SQL),
    (comments.comment_projection, comments.COMMENT_PROJECTION_SQL),
    (payloads.late_message_report, payloads.LATE_MESSAGE_REPORT_SQL),
    (streams.minute_message_counts_stream, streams.FILTERED_MINUTE_COUNTS_SQL),
    (streams.topic_minute_counts, streams.TOPIC_MINUTE_COUNTS_SQL),
    (streams.topic_union_read, streams.COMMUNITY_TOPICS_SQL),
    (sentiment.sentiment_score, sentiment.SENTIMENT_SCORE_SQL),
    (sentiment.stored_post_sentiment, sentiment.STORED_POST_SENTIMENT_SQL),
    (sentiment.sentiment_sql_function, sentiment.STORED_POST_SENTIMENT_SQL),
    (sentiment.sentiment_label, sentiment.SENTIMENT_LABEL_SQL),
    (sentiment.selftext_sentiment, sentiment.SELFTEXT_SENTIMENT_SQL),
    (sentiment.stored_sentiment_report, sentiment.STORED_SENTIMENT_REPORT_SQL),
    (sentiment.stored_sentiment_by_community, sentiment.STORED_SENTIMENT_BY_COMMUNITY_SQL),
    (sentiment.community_sentiment_totals, sentiment.COMMUNITY_SENTIMENT_TOTALS_SQL),
    (sentiment.keyword_sentiment_totals, sentiment.FOOD_SCIENCE_WAR_SENTIMENT_TOTALS_SQL),
    (sentiment.hourly_sentiment_trend, sentiment.HOURLY_SENTIMENT_TREND_SQL),
    (sentiment.top_posts_per_label, sentiment.TOP_POSTS_PER_LABEL_SQL),
    (comments.comment_sentiment_by_post, comments.COMMENT_SENTIMENT_BY_POST_SQL),
    (sentiment.keyword_hourly_trend, sentiment.FOOD_SCIENCE_WAR_HOURLY_TREND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    where = tables_dir(folder)
    got = normalized_rows(job(spark, where).collect())
    expected = normalized_rows(duckdb_rows(where, sql))
    assert len(got) == len(expected)
    assert got == expected
