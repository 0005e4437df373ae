"""Jobs over the raw submissions: projection, keyword filters, serialisation and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.keywords import DEFAULT_KEYWORDS, matches_any, valid_keywords
from postpulse.functions.payload import post_to_json
from postpulse.functions.text import author_name, epoch_to_timestamp
from postpulse.plans.common import current_posts, flat_posts
from postpulse.sources import tables

# Relative standard deviation asked of the distinct-count sketches; well inside a 5% error.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000


def submission_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw submission as a flat post: author name or ``Deleted``, creation time as an instant."""
    return flat_posts(tables.submissions(spark, tables_dir))


def keyword_title_filter(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Submissions whose title matches any keyword (case-sensitive regex found anywhere).

    The keywords are checked before any data is read; they are literals, so Spark compiles each once
    and evaluates them inside the scan's stage.
    """
    keywords = valid_keywords(spark, keywords)
    subs = tables.submissions(spark, tables_dir)
    return subs.where(matches_any(F.col("title"), keywords)).select("id", "fetched_at", "subreddit", "title")


def publish_by_community(spark: SparkSession, tables_dir: str, sink=None) -> DataFrame:
    """Publish every current post as a JSON message to the topic named after its community.

    Messages hold every post key (NULL as JSON null, creation time in epoch seconds, the author's
    name or ``Deleted``). ``sink`` is ``FileTopics`` or ``KafkaTopics``; by default a new topic
    folder in the work folder, partitioned by topic. Returns the published ``topic, value`` rows.
    """
    from postpulse.session import new_work_dir
    from postpulse.sources.topics import FileTopics, publish, published_values
    posts = current_posts(spark, tables_dir)
    record = F.struct("title", "selftext", "url", "score", author_name(F.col("author")).alias("authorName"),
                      "id", "created_utc", "permalink", "ups", "downs", "num_comments")
    messages = posts.select(F.col("subreddit").alias("topic"), post_to_json(record, keep_nulls=True).alias("value"))
    sink = sink or FileTopics(new_work_dir(spark, "community-topics"))
    publish(messages, sink)
    if isinstance(sink, FileTopics):
        return published_values(spark, sink).select("topic", "value")
    return messages


def keyword_matches(posts: DataFrame, keywords, spark: SparkSession) -> DataFrame:
    """One row per post and distinct keyword its title matches, as column ``keyword``."""
    keywords = valid_keywords(spark, keywords)
    hits = F.array(*[F.when(F.col("title").rlike(k), F.lit(k)) for k in keywords])
    return (posts.withColumn("_hits", F.filter(hits, lambda k: k.isNotNull()))
            .select("*", F.explode("_hits").alias("keyword")).drop("_hits"))


def keyword_hit_counts(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per community and keyword, the number of current posts whose title the keyword matches."""
    posts = current_posts(spark, tables_dir).select("id", "subreddit", "title")
    return (keyword_matches(posts, keywords, spark)
            .groupBy("subreddit", "keyword").agg(F.count(F.lit(1)).alias("posts")))


def rows_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (id, fetched_at) submission as compact JSON of the post record, NULLs left out."""
    subs = tables.submissions(spark, tables_dir).dropDuplicates(["id", "fetched_at"])
    record = F.struct(
        "title", "selftext", "url", "score", F.col("author.name").alias("authorName"), "id",
        epoch_to_timestamp(F.col("created_utc")).alias("created_utc"), "permalink", "ups", "downs",
        "num_comments")
    return subs.select("id", "fetched_at", post_to_json(record).alias("value"))


def community_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community: posts, summed score, votes and comments, distinct authors, creation span."""
    posts = current_posts(spark, tables_dir)
    name = F.col("author.name")
    return posts.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("score").cast("long")).alias("total_score"),
        F.sum(F.col("ups").cast("long")).alias("total_ups"),
        F.sum(F.col("downs").cast("long")).alias("total_downs"),
        F.sum(F.col("num_comments").cast("long")).alias("total_num_comments"),
        F.count_distinct(F.when(name != "", name)).alias("authors"),
        epoch_to_timestamp(F.min("created_utc")).alias("first_created"),
        epoch_to_timestamp(F.max("created_utc")).alias("last_created"))


def approx_distinct_authors_per_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community, a HyperLogLog++ estimate of its distinct non-NULL author names."""
    subs = tables.submissions(spark, tables_dir)
    return subs.groupBy("subreddit").agg(
        F.approx_count_distinct(F.col("author.name"), DISTINCT_RSD).alias("authors"))


def approx_ups_quantiles_per_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community: exact post count and approximate 50th, 90th and 99th percentiles of ups."""
    posts = current_posts(spark, tables_dir)
    q = F.percentile_approx("ups", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (posts.groupBy("subreddit").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
            .select("subreddit", "posts", F.col("_q")[0].alias("ups_p50"),
                    F.col("_q")[1].alias("ups_p90"), F.col("_q")[2].alias("ups_p99")))


# Reference SQL (DuckDB dialect) of the jobs above, used by the tests.
SUBMISSION_PROJECTION_SQL = """
SELECT title, selftext, url, score, coalesce(nullif(author.name, ''), 'Deleted') AS authorName, id,
       make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_utc,
       permalink, ups, downs, num_comments, subreddit
FROM submissions"""

FOOD_SCIENCE_WAR_TITLES_SQL = """
SELECT id, timezone('UTC', fetched_at) AS fetched_at, subreddit, title
FROM submissions
WHERE regexp_matches(title, '(food)|(science)|(war)')"""

FOOD_SCIENCE_WAR_HITS_SQL = """
WITH posts AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), hits AS (
  SELECT subreddit, k.keyword FROM posts, (VALUES ('food'), ('science'), ('war')) AS k(keyword)
  WHERE regexp_matches(title, k.keyword)
)
SELECT subreddit, keyword, count(*) AS posts FROM hits GROUP BY subreddit, keyword"""

COMMUNITY_ENGAGEMENT_SUMMARY_SQL = """
WITH posts AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)
SELECT subreddit, count(*) AS posts, CAST(sum(score) AS BIGINT) AS total_score,
       CAST(sum(ups) AS BIGINT) AS total_ups, CAST(sum(downs) AS BIGINT) AS total_downs,
       CAST(sum(num_comments) AS BIGINT) AS total_num_comments,
       count(DISTINCT CASE WHEN author.name <> '' THEN author.name END) AS authors,
       make_timestamp(CAST(round(min(created_utc) * 1000000) AS BIGINT)) AS first_created,
       make_timestamp(CAST(round(max(created_utc) * 1000000) AS BIGINT)) AS last_created
FROM posts GROUP BY subreddit"""
