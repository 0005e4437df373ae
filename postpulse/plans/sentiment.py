"""Sentiment jobs over stored posts, current posts, bodies and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import sentiment as sent
from postpulse.functions.keywords import DEFAULT_KEYWORDS
from postpulse.operators.aggregates import sentiment_totals
from postpulse.operators.ordering import top_in_groups
from postpulse.plans.common import current_posts, load_lexicon
from postpulse.plans.posts import keyword_matches
from postpulse.session import new_work_dir
from postpulse.sources import tables

# Posts kept per label by the top-posts report.
TOP_POSTS_PER_LABEL = 10


def sentiment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score in [-1, 1] of every stored title."""
    lex = load_lexicon(spark, tables_dir)
    stored = tables.stored_posts(spark, tables_dir).select("local_id", "title")
    return sent.score_rows(stored, "title", lex, ["local_id"]).select("local_id", "score")


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and good / bad / neutral label of every current post's title."""
    lex = load_lexicon(spark, tables_dir)
    posts = current_posts(spark, tables_dir).select("id", "title")
    return sent.with_sentiment(posts, "title", lex, key=["id"]).select("id", "score", "sentiment")


def stored_post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of every stored row's title, with its local id."""
    lex = load_lexicon(spark, tables_dir)
    stored = tables.stored_posts(spark, tables_dir).select("local_id", "title")
    return sent.label_rows(stored, "title", lex, ["local_id"]).select("local_id", "sentiment")


def sentiment_sql_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ``analyzer_function`` for SQL and label every stored post with it."""
    lex = load_lexicon(spark, tables_dir)
    name = sent.register_label_function(spark, lex, "analyzer_function")
    tables.stored_posts(spark, tables_dir).createOrReplaceTempView("stored_posts")
    return spark.sql(f"SELECT local_id, {name}(title) AS sentiment FROM stored_posts")


def selftext_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and label of every current post's whole body."""
    lex = load_lexicon(spark, tables_dir)
    posts = current_posts(spark, tables_dir).select("id", "selftext")
    return sent.with_sentiment(posts, "selftext", lex, key=["id"]).select("id", "score", "sentiment")


def labelled_stored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = load_lexicon(spark, tables_dir)
    stored = tables.stored_posts(spark, tables_dir)
    return sent.label_rows(stored, "title", lex, ["local_id"])


def stored_sentiment_report(spark: SparkSession, tables_dir: str, listing_dir: str | None = None,
                            display: bool = True) -> DataFrame:
    """Per label of the stored titles: rows and their total ups, downs and comments.

    Every stored row's ``local_id`` and label are written to ``listing_dir`` (by default a new
    folder in the work folder); the totals are computed from that listing, so each title is
    scored once, and shown on the console when ``display``.
    """
    out = listing_dir or new_work_dir(spark, "stored-labels")
    labelled = labelled_stored_posts(spark, tables_dir).select("local_id", "sentiment", "ups", "downs", "num_comments")
    labelled.write.mode("errorifexists").parquet(out)
    totals = sentiment_totals(spark.read.parquet(out))
    if display:
        totals.show(truncate=False)
    return totals


def stored_sentiment_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored community value and label: rows and engagement totals."""
    return sentiment_totals(labelled_stored_posts(spark, tables_dir), ("subreddit",))


def labelled_current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts with a title, labelled by it."""
    lex = load_lexicon(spark, tables_dir)
    posts = current_posts(spark, tables_dir).where(F.col("title").isNotNull())
    return sent.label_rows(posts, "title", lex, ["id"])


def community_sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community and title label: posts and engagement totals."""
    return sentiment_totals(labelled_current_posts(spark, tables_dir), ("subreddit",))


def keyword_sentiment_totals(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per keyword and title label: posts whose title the keyword matches, and their engagement.

    A post matching two keywords counts under both.
    """
    lex = load_lexicon(spark, tables_dir)
    posts = current_posts(spark, tables_dir).select("id", "title", "ups", "downs", "num_comments")
    # A label is NULL exactly when the title is; each post is scored once, before the keyword fan-out.
    labelled = sent.label_rows(posts.where(F.col("title").isNotNull()), "title", lex, ["id"])
    return sentiment_totals(keyword_matches(labelled, keywords, spark), ("keyword",))


def hourly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and summed ups per community, creation hour (UTC) and title label."""
    labelled = labelled_current_posts(spark, tables_dir)
    hour = F.timestamp_seconds((F.floor(F.col("created_utc") / 3600) * 3600).cast("long"))
    return (labelled.groupBy("subreddit", hour.alias("hour"), "sentiment")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum(F.col("ups").cast("long")).alias("total_ups")))


def keyword_hourly_trend(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per keyword and creation hour (UTC): matching current posts and how many are good, bad and
    neutral, to follow how the watched topics move over time. Each post is scored once."""
    lex = load_lexicon(spark, tables_dir)
    posts = current_posts(spark, tables_dir).select("id", "title", "created_utc").where(F.col("title").isNotNull())
    labelled = keyword_matches(sent.label_rows(posts, "title", lex, ["id"]), keywords, spark)
    hour = F.timestamp_seconds((F.floor(F.col("created_utc") / 3600) * 3600).cast("long"))
    return labelled.groupBy("keyword", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("sentiment") == "good").alias("good"),
        F.count_if(F.col("sentiment") == "bad").alias("bad"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"))


def top_posts_per_label(spark: SparkSession, tables_dir: str, n: int = TOP_POSTS_PER_LABEL) -> DataFrame:
    """The ``n`` highest-scoring current posts of each title label (ties by id).

    Only ``n`` rows per label leave each map task, so the three huge label groups never meet in
    one task.
    """
    labelled = labelled_current_posts(spark, tables_dir).select("sentiment", "id", "subreddit", "title", "score")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    return top_in_groups(labelled, ["sentiment"], order, n).select(
        "sentiment", "rank", "id", "subreddit", "title", "score")


# Reference SQL (DuckDB dialect) of the scorer, written independently of the Spark expression:
# tokens are unnested, joined to the lexicon, and the look-back rules read neighbours with lag().
# Prefix it with a CTE ``texts(key, text)`` whose key is unique; it defines ``labels(key, score,
# sentiment)``.
_SCORES_SQL = r"""
split AS (
  SELECT key, text, unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS raw,
         generate_subscripts(regexp_split_to_array(text, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), 1) AS pos
  FROM texts WHERE text IS NOT NULL
), stripped AS (
  SELECT key, pos, CASE WHEN length(s) >= 2 THEN s ELSE raw END AS tok
  FROM (SELECT key, pos, raw, regexp_replace(raw, '^[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+|[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+$', '', 'g') AS s FROM split)
), tokens AS (
  SELECT key, row_number() OVER (PARTITION BY key ORDER BY pos) AS i, tok, lower(tok) AS low,
         upper(tok) = tok AND lower(tok) <> tok AS caps
  FROM stripped WHERE length(tok) >= 2
), marked AS (
  SELECT t.*, l.kind, CASE WHEN l.kind = 'word' THEN l.valence END AS val,
         bool_or(NOT t.caps) OVER (PARTITION BY t.key) AS mixed,
         min(CASE WHEN t.low = 'but' THEN t.i END) OVER (PARTITION BY t.key) AS but_at
  FROM tokens t LEFT JOIN lexicon l ON l.word = t.low
), neighbours AS (
  SELECT *,
    lag(kind, 1) OVER w AS k1, lag(val, 1) OVER w AS v1, lag(low, 1) OVER w AS l1, lag(i, 1) OVER w AS i1,
    lag(kind, 2) OVER w AS k2, lag(val, 2) OVER w AS v2, lag(low, 2) OVER w AS l2, lag(i, 2) OVER w AS i2,
    lag(kind, 3) OVER w AS k3, lag(val, 3) OVER w AS v3, lag(low, 3) OVER w AS l3, lag(i, 3) OVER w AS i3
  FROM marked WINDOW w AS (PARTITION BY key ORDER BY i)
), step0 AS (
  SELECT *, CASE WHEN mixed AND caps THEN (CASE WHEN val > 0 THEN val + 0.733 ELSE val - 0.733 END) ELSE val END AS a0
  FROM neighbours WHERE val IS NOT NULL
), step1 AS (
  SELECT *, CASE WHEN i1 IS NOT NULL AND v1 IS NULL AND (k1 = 'negator' OR contains(l1, 'n''t'))
                 THEN b1 * -0.74 ELSE b1 END AS a1
  FROM (SELECT *, CASE WHEN i1 IS NULL OR v1 IS NOT NULL THEN a0
                       WHEN k1 = 'booster' THEN a0 + (CASE WHEN a0 < 0 THEN -0.293 ELSE 0.293 END)
                       WHEN k1 = 'dampener' THEN a0 - (CASE WHEN a0 < 0 THEN -0.293 ELSE 0.293 END)
                       ELSE a0 END AS b1 FROM step0)
), step2 AS (
  SELECT *, CASE WHEN i2 IS NOT NULL AND v2 IS NULL AND (k2 = 'negator' OR contains(l2, 'n''t'))
                 THEN b2 * -0.74 ELSE b2 END AS a2
  FROM (SELECT *, CASE WHEN i2 IS NULL OR v2 IS NOT NULL THEN a1
                       WHEN k2 = 'booster' THEN a1 + (CASE WHEN a1 < 0 THEN -0.293 ELSE 0.293 END) * 0.95
                       WHEN k2 = 'dampener' THEN a1 - (CASE WHEN a1 < 0 THEN -0.293 ELSE 0.293 END) * 0.95
                       ELSE a1 END AS b2 FROM step1)
), step3 AS (
  SELECT *, CASE WHEN i3 IS NOT NULL AND v3 IS NULL AND (k3 = 'negator' OR contains(l3, 'n''t'))
                 THEN b3 * -0.74 ELSE b3 END AS a3
  FROM (SELECT *, CASE WHEN i3 IS NULL OR v3 IS NOT NULL THEN a2
                       WHEN k3 = 'booster' THEN a2 + (CASE WHEN a2 < 0 THEN -0.293 ELSE 0.293 END) * 0.9
                       WHEN k3 = 'dampener' THEN a2 - (CASE WHEN a2 < 0 THEN -0.293 ELSE 0.293 END) * 0.9
                       ELSE a2 END AS b3 FROM step2)
), sums AS (
  SELECT key, sum(a3 * CASE WHEN but_at IS NULL THEN 1 WHEN i < but_at THEN 0.5 WHEN i > but_at THEN 1.5 ELSE 1 END) AS s
  FROM step3 GROUP BY key
), pushed AS (
  SELECT t.key, t.text, coalesce(s.s, 0) AS s,
         least(length(t.text) - length(replace(t.text, '!', '')), 4) * 0.292 +
         CASE WHEN length(t.text) - length(replace(t.text, '?', '')) > 3 THEN 0.96
              WHEN length(t.text) - length(replace(t.text, '?', '')) > 1
              THEN (length(t.text) - length(replace(t.text, '?', ''))) * 0.18 ELSE 0 END AS emphasis
  FROM texts t LEFT JOIN sums s USING (key)
), scores AS (
  SELECT key, CASE WHEN text IS NULL THEN NULL
              ELSE round(CAST(z / sqrt(z * z + 15) AS DECIMAL(18, 12)), 4)::DOUBLE END AS score
  FROM (SELECT key, text, CASE WHEN s > 0 THEN s + emphasis WHEN s < 0 THEN s - emphasis ELSE 0 END AS z FROM pushed)
), labels AS (
  SELECT key, score, CASE WHEN score > 0.08 THEN 'good' WHEN score < 0.03 THEN 'bad'
                          WHEN score IS NOT NULL THEN 'neutral' END AS sentiment
  FROM scores
)"""

_LATEST_POSTS = """SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"""

SENTIMENT_SCORE_SQL = ("WITH texts AS (SELECT local_id AS key, title AS text FROM stored_posts)," + _SCORES_SQL +
                       " SELECT key AS local_id, score FROM labels")

STORED_POST_SENTIMENT_SQL = ("WITH texts AS (SELECT local_id AS key, title AS text FROM stored_posts)," +
                             _SCORES_SQL + " SELECT key AS local_id, sentiment FROM labels")

SENTIMENT_LABEL_SQL = ("WITH texts AS (SELECT id AS key, title AS text FROM (" + _LATEST_POSTS + "))," +
                       _SCORES_SQL + " SELECT key AS id, score, sentiment FROM labels")

SELFTEXT_SENTIMENT_SQL = ("WITH texts AS (SELECT id AS key, selftext AS text FROM (" + _LATEST_POSTS + "))," +
                          _SCORES_SQL + " SELECT key AS id, score, sentiment FROM labels")

_TOTALS = """count(sentiment) AS sentiment_count, CAST(sum(ups) AS BIGINT) AS total_ups,
       CAST(sum(downs) AS BIGINT) AS total_downs, CAST(sum(num_comments) AS BIGINT) AS total_num_comments"""

STORED_SENTIMENT_REPORT_SQL = (
    "WITH texts AS (SELECT local_id AS key, title AS text FROM stored_posts)," + _SCORES_SQL +
    " SELECT sentiment, " + _TOTALS + " FROM stored_posts JOIN labels ON key = local_id GROUP BY sentiment")

STORED_SENTIMENT_BY_COMMUNITY_SQL = (
    "WITH texts AS (SELECT local_id AS key, title AS text FROM stored_posts)," + _SCORES_SQL +
    " SELECT subreddit, sentiment, " + _TOTALS +
    " FROM stored_posts JOIN labels ON key = local_id GROUP BY subreddit, sentiment")

_TITLED_POSTS = ("WITH posts AS (" + _LATEST_POSTS + "), texts AS (SELECT id AS key, title AS text FROM posts "
                 "WHERE title IS NOT NULL),")

COMMUNITY_SENTIMENT_TOTALS_SQL = (
    _TITLED_POSTS + _SCORES_SQL + " SELECT subreddit, sentiment, " + _TOTALS +
    " FROM posts JOIN labels ON key = id GROUP BY subreddit, sentiment")

FOOD_SCIENCE_WAR_SENTIMENT_TOTALS_SQL = (
    _TITLED_POSTS + _SCORES_SQL + """ SELECT keyword, sentiment, """ + _TOTALS + """
    FROM posts JOIN labels ON key = id, (VALUES ('food'), ('science'), ('war')) AS k(keyword)
    WHERE regexp_matches(title, keyword) GROUP BY keyword, sentiment""")

HOURLY_SENTIMENT_TREND_SQL = (
    _TITLED_POSTS + _SCORES_SQL + """ SELECT subreddit,
    make_timestamp(CAST(floor(created_utc / 3600) * 3600 * 1000000 AS BIGINT)) AS hour, sentiment,
    count(*) AS posts, CAST(sum(ups) AS BIGINT) AS total_ups
    FROM posts JOIN labels ON key = id GROUP BY 1, 2, 3""")

TOP_POSTS_PER_LABEL_SQL = (
    _TITLED_POSTS + _SCORES_SQL + """ SELECT * FROM (
      SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY p.score DESC, id) AS INTEGER) AS rank,
             id, subreddit, title, p.score
      FROM posts p JOIN labels l ON l.key = p.id) WHERE rank <= 10""")

FOOD_SCIENCE_WAR_HOURLY_TREND_SQL = (
    _TITLED_POSTS + _SCORES_SQL + """ SELECT keyword,
    make_timestamp(CAST(floor(created_utc / 3600) * 3600 * 1000000 AS BIGINT)) AS hour, count(*) AS posts,
    count(*) FILTER (WHERE sentiment = 'good') AS good, count(*) FILTER (WHERE sentiment = 'bad') AS bad,
    count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
    FROM posts JOIN labels ON key = id, (VALUES ('food'), ('science'), ('war')) AS k(keyword)
    WHERE regexp_matches(title, keyword) GROUP BY 1, 2""")
