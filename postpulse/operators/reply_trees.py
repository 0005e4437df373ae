"""Reply trees from parent links, by pointer doubling.

Each round every comment that has not met its top comment yet looks twice as far up as before: it takes over what the
comment it points to points to. So a chain of n replies takes about log2(n) rounds, however long it is. The number of replies
beneath a comment grows the same way: comments hand their count to the one they point to. Comments whose parents run in
a circle never arrive; they are what is left once a round brings nobody home.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.comments import drop_stubs
from postpulse.session import work_root


def _linked(comments: DataFrame) -> DataFrame:
    """Each comment with ``up``, its parent's id or NULL; a comment without a parent is its own ``top``."""
    parents = comments.select(F.col("id").alias("up"), F.concat(F.lit("t1_"), "id").alias("parent_id"))
    linked = comments.join(parents, "parent_id", "left")
    attached = F.coalesce(F.col("parent_id") == F.concat(F.lit("t3_"), "post_id"), F.lit(False))
    top = F.when(F.col("up").isNull(), F.struct(F.col("id").alias("id"), attached.alias("attached")))
    return linked.select("id", "post_id", "up", top.alias("top"), F.when(F.col("up").isNull(), 0).alias("depth"), F.lit(1).cast("long").alias("size"))


def _looked_further(tree: DataFrame, distance: int) -> DataFrame:
    """One round: ``up`` is ``distance`` comments away before it and twice as many after it."""
    above = tree.select(F.col("id").alias("up"), F.col("up").alias("next_up"), F.col("top").alias("next_top"), F.col("depth").alias("next_depth"))
    handed = tree.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("handed"))
    return tree.join(above, "up", "left").join(handed, "id", "left").select(
        "id", "post_id", F.col("next_up").alias("up"), F.coalesce("top", "next_top").alias("top"),
        F.coalesce(F.col("depth"), F.col("next_depth") + distance).alias("depth"), (F.col("size") + F.coalesce("handed", F.lit(0))).alias("size"))


def reply_trees(comments: DataFrame) -> DataFrame:
    """Per comment of the raw ``comments``: its top comment, its depth beneath it, and the replies beneath itself.

    Placeholders are dropped and repeated rows count once. ``attached`` tells whether the top comment answers its post. Comments in
    a circle, and all beneath one, have NULL in the four columns.
    """
    work_root(comments.sparkSession)
    distinct = drop_stubs(comments).select("id", "post_id", "parent_id").dropDuplicates(["id"])
    tree, distance, on_the_way = _linked(distinct).checkpoint(), 1, None
    while (left := tree.where(F.col("up").isNotNull()).count()) and left != on_the_way:
        tree, distance, on_the_way = _looked_further(tree, distance).checkpoint(), distance * 2, left
    home = F.col("top").isNotNull()
    return tree.select("id", "post_id", F.col("top.id").alias("root_id"), F.when(home, F.col("depth")).cast("int").alias("depth"),
                       F.when(home, F.col("size") - 1).alias("replies"), F.col("top.attached").alias("attached"))
