"""Exact row numbers within groups that stay balanced when one group holds much of the data.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one task, so a
community holding a third of all posts would be sorted by a single task. ``sequence_in_groups``
instead range-partitions on ``(group, order)``, which splits a large group across many
partitions, numbers rows inside each partition in sorted order, and adds the number of rows the
same group has in earlier partitions. The per-(partition, group) counts are tiny (at most
partitions + groups rows), so adaptive execution broadcasts them back to the rows at run time.

The numbered rows are written once with a reliable ``checkpoint()`` to the session's checkpoint
folder before the counts are taken: both uses then read the same partitions (two independent
range shuffles could sample different boundaries), and a lost executor is recovered from the
checkpoint rather than by recomputing the shuffle. Pass only the columns the caller needs.

``number_in_groups`` picks the cheapest exact plan: a partial group limit for small N, a plain
window when the input is small by Catalyst's estimate or a count of the largest group (a partial
aggregate, one row per group) shows that every group fits one task, and the range-partitioned
sequence otherwise.

``top_in_groups`` covers the common "first N per group" case: for N up to Spark's window group
limit threshold, Spark keeps only the first N rows per group in each map task before the
shuffle, which bounds the data any group sends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import work_root

# Largest N for which Spark applies its partial window group limit by default.
GROUP_LIMIT_THRESHOLD = 1000
# Largest group a single task sorts and numbers with a plain window.
MAX_ROWS_PER_TASK = 5_000_000
# Inputs estimated below this size cannot hold a group too large for one task; no count needed.
SMALL_INPUT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and the plan), without running a job."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return 1 << 62  # no estimate available (Spark Connect): treat the input as large
    return int(size) if isinstance(size, int) else int(size.toString())


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sequence_in_groups(df: DataFrame, groups: list[str], order: list[Column], out: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Add ``out``, a long: 1, 2, 3, ... within each group by ``order``, which must be a total order.

    The number of range partitions is fixed explicitly so adaptive execution keeps them as they
    are; partition ids then follow the global sort order.
    """
    keys = [F.col(g) for g in groups] + list(order)
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(_partitions(df, partitions), *keys).sortWithinPartitions(*keys)
    tagged = (ranged.withColumn("_seq_part", F.spark_partition_id())
              .withColumn("_seq_pos", F.monotonically_increasing_id())).checkpoint(eager=True)
    spans = (tagged.groupBy("_seq_part", *groups)
             .agg(F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_pos").alias("_seq_first")))
    earlier = Window.partitionBy(*groups).orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_seq_before", F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)))
    spans = spans.select(F.col("_seq_part").alias("_span_part"),
                         *[F.col(g).alias(f"_span_{i}") for i, g in enumerate(groups)],
                         "_seq_first", "_seq_before")
    conditions = [tagged["_seq_part"] == spans["_span_part"]]
    conditions += [tagged[g].eqNullSafe(spans[f"_span_{i}"]) for i, g in enumerate(groups)]
    joined = tagged.join(spans, reduce(lambda a, b: a & b, conditions))
    numbered = joined.withColumn(
        out, F.col("_seq_pos") - F.col("_seq_first") + F.col("_seq_before") + 1)
    return numbered.select(*df.columns, out)


def top_in_groups(df: DataFrame, groups: list[str], order: list[Column], n: int,
                  out: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a total order), numbered 1..n."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def largest_group(df: DataFrame, groups: list[str]) -> int:
    """Rows in the largest group (0 for no rows); one partial aggregate over the group keys."""
    biggest = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    return int(biggest or 0)


def number_in_groups(df: DataFrame, groups: list[str], order: list[Column], limit: int | None = None,
                     out: str = "rank", max_rows_per_task: int = MAX_ROWS_PER_TASK,
                     small_input_bytes: int = SMALL_INPUT_BYTES, size_of: DataFrame | None = None) -> DataFrame:
    """Row numbers within groups, keeping rows numbered up to ``limit`` (all rows when None or <= 0).

    ``size_of`` is a DataFrame whose size bounds every group (for example the table a fan-out
    join copies rows from), used when Catalyst's estimate of ``df`` itself is inflated by joins.
    """
    if limit is not None and 0 < limit <= GROUP_LIMIT_THRESHOLD:
        return top_in_groups(df, groups, order, limit, out)
    small = estimated_bytes(df if size_of is None else size_of) <= small_input_bytes
    if groups and (small or largest_group(df, groups) <= max_rows_per_task):
        numbered = df.withColumn(out, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    else:
        numbered = sequence_in_groups(df, groups, order, out).withColumn(out, F.col(out).cast("int"))
    if limit is not None and limit > 0:
        numbered = numbered.where(F.col(out) <= limit)
    return numbered
