"""A table of comments that is kept current by reading the same threads again and again.

A reading holds all rows of one post fetched at one time. Two small tables carry what later readings can change: the newest row
and first sight of each comment, and the latest reading of each post. Merging takes the greater or smaller value everywhere, so any
order of readings, and any grouping of them, gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.comments import drop_stubs, flat_comment_columns

_OUTPUT = ("id", "post_id", "parent_id", "body", "author", "score", "ups", "downs", "created_utc", "first_seen", "last_seen", "state")


def _newest_comments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max_by("comment", "last_seen").alias("comment"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def _latest_readings(rows: DataFrame) -> DataFrame:
    """Per post the latest reading and whether it held a placeholder, under which comments may be folded."""
    return rows.groupBy("post_id").agg(F.max("reading").alias("reading"))


@dataclass(frozen=True)
class CommentReadings:
    """``comments``: id, comment, first_seen, last_seen; ``readings``: post_id, reading(fetched_at, folds)."""

    comments: DataFrame
    readings: DataFrame

    @classmethod
    def of(cls, fetches: DataFrame) -> CommentReadings:
        """What raw comment rows with ``fetched_at`` tell, whichever readings they hold, as long as each is whole."""
        flat = {c: column for c, column in zip(("body", "score", "created_utc", "id", "permalink", "ups", "downs", "author"), flat_comment_columns())}
        comment = F.struct("post_id", "parent_id", *[flat[name].alias(name) for name in ("body", "author", "score", "ups", "downs", "created_utc")])
        seen = drop_stubs(fetches).select("id", comment.alias("comment"), F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"))
        reading = F.struct("fetched_at", F.col("kind").eqNullSafe("more").alias("folds"))
        return cls(_newest_comments(seen), _latest_readings(fetches.select("post_id", reading.alias("reading"))))

    def merged(self, other: CommentReadings) -> CommentReadings:
        return CommentReadings(_newest_comments(self.comments.unionByName(other.comments)), _latest_readings(self.readings.unionByName(other.readings)))

    def current(self) -> DataFrame:
        """One row per comment ever seen; ``state`` is ``present``, ``folded`` under a placeholder or ``gone``."""
        rows = self.comments.select("id", "comment.*", "first_seen", "last_seen").join(self.readings, "post_id", "left")
        state = F.when(F.col("last_seen") == F.col("reading.fetched_at"), "present").when(F.col("reading.folds"), "folded").otherwise("gone")
        return rows.withColumn("state", state).select(*_OUTPUT)
