"""Groups of similar items: star-shaped candidate pairs from shared buckets, and distributed union-find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.rows import stored


def star_pairs(posts: DataFrame, priority: Column) -> DataFrame:
    """Pair the members of each bucket with one of them, its hub: ``item``, ``hub`` and in how many buckets they met.

    ``posts`` has ``bucket`` and ``item``. The hub is the member of the highest ``priority``, so a bucket of n
    members makes n - 1 pairs. Finding it is an aggregate and pairing a join, so a very large bucket can be split.
    """
    hubs = posts.groupBy("bucket").agg(F.count("*").alias("n"), F.max(F.struct(priority.alias("p"), "item"))["item"].alias("hub"))
    pairs = posts.join(hubs.where("n > 1").select("bucket", "hub"), "bucket").where("item <> hub")
    return pairs.groupBy("item", "hub").agg(F.count("*").alias("met"))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``(item, hub)`` whose full sets, ``sets(item, shingles)``, share ``similarity`` per cent of their union, as links ``(a, b)``."""
    both = (pairs.select("item", "hub").join(sets.select("item", F.col("shingles").alias("own")), "item")
            .join(sets.select(F.col("item").alias("hub"), F.col("shingles").alias("other")), "hub"))
    shared = F.size(F.array_intersect("own", "other"))
    return both.where(shared * 100 >= (F.size("own") + F.size("other") - shared) * similarity).select(F.col("item").alias("a"), F.col("hub").alias("b"))


def apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs that no chain of links joins yet."""
    root = lambda name: components.select(F.col("item").alias(name), F.col("root").alias(f"{name}_root"))
    joined = pairs.join(root("item"), "item", "left").join(root("hub"), "hub", "left")
    return joined.where(F.coalesce("item_root", "item") != F.coalesce("hub_root", "hub")).select(pairs.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """``item`` and ``root``, the smallest item that ``links(a, b)`` lead to, for every linked item but the roots.

    Alternates the two steps of Kiveris and others' "Connected Components in MapReduce and Beyond": each item's
    larger neighbours are linked to its smallest one, then its smaller neighbours and itself. That keeps components and
    ends in one star for each, after a number of rounds that hardly grows with their size.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("item"), F.least("a", "b").alias("root")).distinct()
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        if are_stars(edges):
            return edges


def are_stars(edges: DataFrame) -> bool:
    """Whether each item of ``edges(item, root)`` has one root, which is no item itself. Nothing is left to join then."""
    ends = edges.select(F.col("item").alias("node"), F.lit(True).alias("item")).union(edges.select("root", F.lit(False)))
    nodes = ends.groupBy("node").agg(F.count_if("item").alias("roots"), F.count_if(~F.col("item")).alias("items"))
    return not nodes.agg(F.count_if(F.expr("roots > 1 OR roots = 1 AND items > 0"))).first()[0]


def extended_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components``, as ``connected_components`` gives them, after further ``links(a, b)``; only roots are followed again."""
    if links.isEmpty():
        return components
    root = lambda name: components.select(F.col("item").alias(name), F.col("root").alias(f"{name}_root"))
    between = links.join(root("a"), "a", "left").join(root("b"), "b", "left").select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    joined = connected_components(between)
    moved = components.join(joined.select(F.col("item").alias("root"), F.col("root").alias("new")), "root", "left")
    return stored(moved.select("item", F.coalesce("new", "root").alias("root")).union(joined), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "item")).toDF("item", "other")
    least = both.groupBy("item").agg(F.min("other").alias("least"))
    larger = both.join(least, "item").where("other > item")
    return larger.select(F.col("other").alias("item"), F.least("item", "least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("item").agg(F.min("root").alias("least"))
    moved = edges.join(least, "item").where("root <> least").select(F.col("root").alias("item"), F.col("least").alias("root"))
    return least.toDF("item", "root").union(moved).distinct()
