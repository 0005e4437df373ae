"""Jobs over raw comments: placeholders, flat comments, threads and comment sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import payload as pl
from postpulse.functions import sentiment as sent
from postpulse.operators.comment_readings import CommentReadings
from postpulse.operators.comments import drop_stubs, nest_comments, project_comments
from postpulse.operators.reply_trees import reply_trees
from postpulse.plans.common import current_posts, flat_posts, load_lexicon
from postpulse.plans.sentiment import _SCORES_SQL
from postpulse.schemas import COMMENT
from postpulse.session import new_work_dir
from postpulse.sources import tables

THREAD_COLUMNS = ("id", "subreddit", "title", "selftext", "url", "score", "authorName", "created_utc",
                  "permalink", "ups", "downs", "num_comments", "comments")


def comment_stub_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments without the "more comments" placeholders, all columns unchanged."""
    return drop_stubs(tables.post_comments(spark, tables_dir))


def comment_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments as flat comment records, placeholders dropped, missing text as ``Deleted``."""
    return project_comments(tables.post_comments(spark, tables_dir))


def comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current post with its comments in listing order."""
    posts = flat_posts(current_posts(spark, tables_dir))
    return nest_comments(posts, tables.post_comments(spark, tables_dir)).select(*THREAD_COLUMNS)


def export_threads(threads: DataFrame, out_dir: str) -> DataFrame:
    """Write one JSON object per post to ``out_dir`` and read the export back."""
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    threads.write.mode("errorifexists").options(**options).json(out_dir)
    return threads.sparkSession.read.schema(threads.schema).options(**options).json(out_dir)


def comment_thread_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every post with its ordered comments as JSON lines; returns the exported rows."""
    out = out_dir or new_work_dir(spark, "comment-threads")
    return export_threads(comment_threads(spark, tables_dir), out)


def comment_sentiment_by_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: distinct non-empty comments and how many bodies are good, bad and neutral."""
    lex = load_lexicon(spark, tables_dir)
    comments = (drop_stubs(tables.post_comments(spark, tables_dir)).dropDuplicates()
                .where(F.col("body").isNotNull() & (F.col("body") != "")))
    labelled = sent.label_texts(comments.select("post_id", "body"), "body", lex, "label")
    return labelled.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("label") == "good").alias("good"),
        F.count_if(F.col("label") == "bad").alias("bad"),
        F.count_if(F.col("label") == "neutral").alias("neutral"))


def comment_reply_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's top comment, its depth beneath it, and how many replies hang beneath the comment itself."""
    return reply_trees(tables.post_comments(spark, tables_dir))


def comment_refetch_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current comments after repeated readings of their threads, with those since folded away or gone."""
    return CommentReadings.of(tables.read_table(spark, tables_dir, "comment_fetches")).current()


def parse_comment_payloads(payloads: DataFrame, value: str = "value") -> DataFrame:
    """Comment JSON payloads typed as the comment record; bad fields are NULL, nothing raises."""
    text = F.col(value)
    if dict(payloads.dtypes)[value] == "binary":
        text = pl.payload_text(text)
    parsed = payloads.select(pl.json_object(text).alias("_obj"))
    obj = F.col("_obj")
    cols = []
    for field in COMMENT.fields:
        if field.name in ("score", "ups", "downs"):
            cols.append(pl.int_field(obj, field.name).alias(field.name))
        elif field.name == "created_utc":
            cols.append(pl.time_field(obj, field.name).alias(field.name))
        else:
            cols.append(pl.string_field(obj, field.name).alias(field.name))
    return parsed.select(*cols)


# Reference SQL (DuckDB dialect) of the jobs above, used by the tests.
COMMENT_STUB_DROP_SQL = "SELECT * FROM post_comments WHERE kind IS DISTINCT FROM 'more'"

COMMENT_PROJECTION_SQL = """
SELECT post_id, position, id, coalesce(nullif(body, ''), 'Deleted') AS body, score,
       make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_utc, permalink, ups, downs,
       coalesce(nullif(author.name, ''), 'Deleted') AS author
FROM post_comments WHERE kind IS DISTINCT FROM 'more'"""

COMMENT_SENTIMENT_BY_POST_SQL = (
    """WITH comments AS (
      SELECT DISTINCT * FROM post_comments WHERE kind IS DISTINCT FROM 'more' AND body IS NOT NULL AND body <> ''
    ), keyed AS (SELECT row_number() OVER () AS key, * FROM comments),
    texts AS (SELECT key, body AS text FROM keyed),""" + _SCORES_SQL + """
    SELECT post_id, count(*) AS comments, count(*) FILTER (WHERE sentiment = 'good') AS good,
           count(*) FILTER (WHERE sentiment = 'bad') AS bad, count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
    FROM keyed JOIN labels USING (key) GROUP BY post_id""")
