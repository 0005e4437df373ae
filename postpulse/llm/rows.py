"""Shared plumbing: reading corpus tables, adding columns by Arrow batches, cutting lineage."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.session import new_work_dir
from postpulse.sources.tables import table_path

BatchWork = Callable[[pa.RecordBatch], list]

#: Spark then deletes a job's shuffle files at its end, not when the driver happens to collect its garbage.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def corpus(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, with only the named columns if there are any."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return documents.select(*columns) if columns else documents


def remainder(doc_id: str, modulus: int):
    """``crc32`` of the id written as text, modulo ``modulus``: a stable way to split a corpus in folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def without(rows: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` without the columns called ``names``, whatever their case."""
    taken = {name.lower() for name in names}
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in taken])


def small(batches, size: int = 4 << 20):
    """Arrow batches in slices of about ``size`` bytes, since Python values take many times the memory of Arrow's."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def tidy(run: Callable) -> Callable:
    """``run``, a function for ``mapInArrow``, that at its end gives freed memory back to the system.

    Spark keeps Python workers for later tasks, and each would go on holding as much as its largest task took.
    """
    def work(batches):
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only GNU's C library has it and needs it
                trim(0)

    return work


def add_columns(rows: DataFrame, added: str, start: Callable[[], BatchWork], drop: tuple[str, ...] = ()) -> DataFrame:
    """Append columns that ``start()`` computes from whole Arrow batches.

    ``added`` is the DDL of the new columns. ``start`` runs once per task and returns a function
    that maps a batch to one array or list per new column. ``drop`` names input columns that the
    work needs but the result does not.
    """
    fields = StructType.fromDDL(added)
    taken = {name.lower() for name in (*fields.names, *drop)}
    kept = [f for f in rows.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]
    schema = StructType([*kept, *fields])

    def run(batches):
        work = start()
        for batch in small(batches):
            new = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + new, names=names + fields.names)

    return rows.mapInArrow(tidy(run), schema)


def text_bytes(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column, null as empty."""
    return [x or b"" for x in batch.column(name).cast(pa.binary()).to_pylist()]


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once to the shared work folder and read them back.

    Everything after it reads the files, so nothing before it runs twice and a lost executor
    costs no more than its running tasks. What was shuffled for them is deleted at once.
    """
    spark = rows.sparkSession
    path, before = new_work_dir(spark, label), spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)
