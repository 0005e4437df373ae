"""Keyword patterns: case-sensitive regular expressions searched anywhere in a title.

A keyword is a regular expression, so ``war`` also matches ``software``, and each is matched by itself, so that its
back-references keep their numbers. An empty list matches every non-NULL title. Patterns use Java regular expressions, the
engine behind Spark's ``rlike``; they are checked before any job reads data. Reports show the keywords of a config as one
alternation ``(k1)|(k2)|...``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The keywords of the default watch: posts about food, science or war.
DEFAULT_KEYWORDS = ("food", "science", "war")


def keyword_pattern(keywords) -> str:
    """``(k1)|(k2)|...`` in the given order; ``()`` for no keywords."""
    keywords = list(keywords)
    if not keywords:
        return "()"
    return "|".join(f"({k})" for k in keywords)


def split_at_commas(keywords) -> list[str]:
    """Keywords as a job receives them: joined with commas, then split at commas again."""
    return ",".join(keywords).split(",")


def distinct_keywords(keywords) -> list[str]:
    """Keywords in first-seen order, each once."""
    return list(dict.fromkeys(keywords))


def pattern_is_valid(pattern: Column) -> Column:
    """Whether a pattern column compiles as a Java regular expression (no error for invalid ones)."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def check_pattern(spark: SparkSession, pattern: str) -> str:
    """Raise ``ValueError`` unless ``pattern`` compiles; returns it otherwise."""
    return valid_keywords(spark, [pattern])[0]


def valid_keywords(spark: SparkSession, keywords) -> list[str]:
    """The distinct keywords; raises ``ValueError`` naming those that are no valid expressions by themselves."""
    keywords = distinct_keywords(keywords)
    checks = F.array(*[pattern_is_valid(F.lit(k)) for k in keywords]) if keywords else F.array()
    invalid = [k for k, ok in zip(keywords, spark.range(1).select(checks.alias("ok")).first()["ok"]) if not ok]
    if invalid:
        raise ValueError(f"invalid keyword pattern: {', '.join(map(repr, invalid))}")
    return keywords


def matches_any(text: Column, keywords) -> Column:
    """Whether any keyword is found in ``text``, each searched by itself; without keywords, whether there is a text."""
    return reduce(lambda a, b: a | b, [text.rlike(k) for k in keywords]) if keywords else text.isNotNull()


def config_keywords(keywords: Column) -> Column:
    """The expressions of a keyword array column, which commas split further, as a job receives them; ``[]`` when empty."""
    listed = F.coalesce(keywords, F.array().cast("array<string>"))
    return F.when(F.size(listed) == 0, listed).otherwise(F.split(F.array_join(listed, ","), ","))


def all_valid(keywords: Column) -> Column:
    """Whether every expression of an array column is valid by itself."""
    return F.forall(keywords, pattern_is_valid)


def matches_any_of(text: Column, keywords: Column) -> Column:
    """Whether any expression of the array column ``keywords`` is found in ``text``; all must be valid."""
    return text.isNotNull() & ((F.size(keywords) == 0) | F.exists(keywords, lambda k: F.rlike(text, k)))


def config_pattern(keywords: Column) -> Column:
    """The pattern of a keyword array column, split at commas as a job does: ``()`` when empty."""
    pieces = F.split(F.array_join(keywords, ","), ",")
    return F.array_join(F.transform(pieces, lambda k: F.concat(F.lit("("), k, F.lit(")"))), "|")
