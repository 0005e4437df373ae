"""Filtering web captures by dated block lists, as the lists stood when each page was fetched.

Dated entries (a list adds or removes a domain) become validity intervals. The intervals that
concern a host, its own and those of its parent domains, are laid over each other to a timeline of
disjoint segments, so each capture meets at most one segment: the one in force at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-case host of an absolute URL without user, port and final dot; null if there is none. IPv6 addresses keep their brackets."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^]/?#]*\]|[^/?#:]*?)\.?(?:[:/?#]|$)", 1)), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``domain``, ``valid_from`` and ``valid_until`` (null: still valid) from dated entries.

    ``entries`` has ``list_name``, ``domain``, ``listed_at`` and ``listed`` (false: taken off the list). An entry holds
    until the next one of its list and domain; of several at one time a removal wins. Entries with a null say nothing.
    """
    dated = (entries.select("list_name", F.lower("domain").alias("domain"), "listed_at", "listed").dropna()
             .groupBy("list_name", "domain", "listed_at").agg(F.min("listed").alias("listed")))
    following = F.lead("listed_at").over(Window.partitionBy("list_name", "domain").orderBy("listed_at"))
    return dated.withColumn("valid_until", following).where("listed").select("list_name", "domain", F.col("listed_at").alias("valid_from"), "valid_until")


def host_timelines(hosts: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each distinct ``host`` the segments of time in which ``n_lists`` (at least one) lists name it or a parent.

    A list that names both a host and its parent counts once for each.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = hosts.where("host IS NOT NULL").distinct().select("host", F.explode(suffixes).alias("domain")).join(intervals, "domain")
    changes = named.select("host", F.explode(F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("change")),
                                                     F.struct(F.col("valid_until").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    by_time = Window.partitionBy("host").orderBy("segment_from")
    return (changes.where("c.at IS NOT NULL").groupBy("host", F.col("c.at").alias("segment_from")).agg(F.sum("c.change").alias("change"))
            .select("host", "segment_from", F.lead("segment_from").over(by_time).alias("segment_until"), F.sum("change").over(by_time).alias("n_lists"))
            .where("n_lists > 0"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, ``n_lists`` (entries in force for the capture's host when it was fetched) and ``blocked``.

    ``captures`` has ``url`` and ``fetched_at``. All captures stay; one without a host or a fetch time is not blocked.
    A host with very many captures is split by adaptive execution, because its timeline is short.
    """
    kept = [c for c in captures.columns if c.lower() not in ("host", "n_lists", "blocked")]
    located = captures.select(*kept, url_host(F.col("url")).alias("host"))
    timelines = host_timelines(located.select("host"), validity_intervals(entries)).withColumnRenamed("host", "listed_host")
    in_force = ((F.col("host") == F.col("listed_host")) & (F.col("fetched_at") >= F.col("segment_from"))
                & (F.col("segment_until").isNull() | (F.col("fetched_at") < F.col("segment_until"))))
    n_lists = F.coalesce("n_lists", F.lit(0))
    return located.join(timelines, in_force, "left").select(*kept, "host", n_lists.alias("n_lists"), (n_lists > 0).alias("blocked"))
