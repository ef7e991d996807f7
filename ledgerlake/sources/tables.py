"""Parquet table writers for the staging, history, current and report layers.

Parquet has no transaction log, so these writers add the checks a table
format would otherwise give: an append with a different schema is refused,
an empty batch is refused rather than silently keeping an old day, and a
partitioned overwrite replaces only the days present in the batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgerlake.sources.workspace import new_workspace

PARTITION = "process_date"

_PARTITION_IN_PATH = re.compile(r"/process_date=(\d{4}-\d{2}-\d{2})/")


class SchemaMismatch(ValueError):
    """A batch does not have the schema of the table it is written to."""


class EmptyBatch(ValueError):
    """A batch for a requested day has no rows."""


def _is_missing(error: AnalysisException) -> bool:
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the current contents of a table written by this module.

    A partitioned table without rows has no files to learn its columns from;
    with ``schema`` it reads as an empty table.
    """
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def try_read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a table, or ``None`` when nothing has been written there yet."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return None


def partition_days(spark: SparkSession, path: str) -> set[date]:
    """Days present in a ``process_date``-partitioned table, from file names only."""
    table = try_read_table(spark, path)
    if table is None:
        return set()
    days = set()
    for f in table.inputFiles():
        m = _PARTITION_IN_PATH.search(f)
        if m:
            days.add(date.fromisoformat(m.group(1)))
    return days


def _same_schema(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def check_schema(df: DataFrame, expected: StructType, what: str) -> None:
    if not _same_schema(df.schema, expected):
        raise SchemaMismatch(
            f"{what}: batch schema {df.schema.simpleString()} "
            f"differs from {expected.simpleString()}"
        )


def _ordered_for_table(df: DataFrame, existing: StructType) -> DataFrame:
    """Put the partition column where Spark puts it on read (last)."""
    return df.select(*[f.name for f in existing.fields])


def write_partitions(df: DataFrame, path: str, rebalance: bool = True) -> None:
    """Replace the ``process_date`` partitions present in ``df``; other days stay.

    ``rebalance`` asks adaptive execution to group rows by day into evenly
    sized tasks before writing, so a large day does not become one huge task
    and a small day does not become many tiny files. Rows that ``stage`` gives are
    grouped by day already.
    """
    out = df.hint("rebalance", PARTITION) if rebalance else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def replace_days(
    df: DataFrame, path: str, days: Iterable[date], written: set[date] | None = None, rebalance: bool = True
) -> None:
    """Replace the ``process_date`` partitions of ``days`` by the rows of ``df``.

    A day without rows in ``df`` gets an empty partition. ``df`` must not read
    ``path``. Pass the days that ``df`` has as ``written`` when they are known.
    """
    if written is None:
        written = {r[0] for r in df.select(PARTITION).distinct().collect()}
    write_partitions(df, path, rebalance)
    nothing = df.drop(PARTITION).limit(0)
    for day in sorted(set(days) - written):
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION}={day.isoformat()}")


def append_partitions(df: DataFrame, path: str, added: Iterable[str] = (), rebalance: bool = True) -> None:
    """Append rows to a ``process_date``-partitioned table, refusing a schema change.

    The schema is compared with the table as it reads back (partition column
    last), before anything is written. Older parts of the table may lack the
    columns ``added``.
    """
    spark = df.sparkSession
    existing = try_read_table(spark, path)
    batch = df
    if existing is not None:
        reordered = [c for c in df.columns if c != PARTITION] + [PARTITION]
        batch = df.select(*reordered)
        check_schema(batch.drop(*added), existing.drop(*added).schema, f"append to {path}")
    out = batch.hint("rebalance", PARTITION) if rebalance else batch
    out.write.mode("append").partitionBy(PARTITION).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table that can be computed again from others.

    Never call this with a DataFrame that reads ``path`` itself; it must be ``stored`` first.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def append_table(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Append rows to an unpartitioned table, refusing a schema change.

    With ``schema`` the table is one of ours whose columns are declared; columns
    that ``df`` lacks are NULL.
    """
    if schema is not None:
        given = {f.name: F.col(f.name) if f.name in df.columns else F.lit(None) for f in schema}
        df = df.select(*[given[f.name].cast(f.dataType).alias(f.name) for f in schema])
    else:
        existing = try_read_table(df.sparkSession, path)
        if existing is not None:
            check_schema(df, existing.schema, f"append to {path}")
    df.write.mode("append").parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a DataFrame that reads a table is written back over it, and to
    keep iterative plans short. Reliable (shared-storage) checkpoints survive
    the loss of an executor; local checkpoints would not.
    """
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Cuts the lineage: what follows reads the files, whichever executors are lost.
    For tables that grow with the data: the files are compressed and computed once,
    and Spark knows their size, so a small table is broadcast to a large one.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
