"""Tables of one row per key that streams update in small steps.

Rows lie in folders by a hash of their key, so an update reads and writes only the
buckets of the keys it brings. Every bucket has two folders. An update writes the
one that is not current, under its own number, and the row with the higher number
counts: a stopped update leaves the current folder whole, and running it again
gives the same table. All other buckets' files stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import try_read_table

BUCKETS = 64
_OWN = ("_version", "_bucket", "_side")


def _sides(table: DataFrame, before: int | None = None) -> dict[int, int]:
    """The current folder of each bucket: at most ``BUCKETS`` numbers."""
    rows = table if before is None else table.filter(F.col("_version") < before)
    newest = rows.groupBy("_bucket").agg(F.max(F.struct("_version", "_side"))["_side"].alias("side"))
    return {r["_bucket"]: r["side"] for r in newest.collect()}


def _of_sides(sides: dict[int, int]) -> Column:
    """Rows of these folders; names only partition columns, so no other folder is read."""
    return (F.col("_bucket") * 2 + F.col("_side")).isin([2 * b + side for b, side in sides.items()])


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The table as its latest updates left it."""
    table = spark.read.parquet(path)
    return table.filter(_of_sides(_sides(table))).drop(*_OWN)


def update_buckets(
    changed: DataFrame, path: str, key: str, version: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> None:
    """Merge ``changed`` into the table at ``path``.

    ``merge(existing, changed)`` gets the rows of the touched buckets (``None`` at
    first) and returns them as they shall be, with one row per key. ``version`` grows
    from update to update; an update that is repeated keeps its number.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    changed = changed.persist()
    try:
        touched = [r[0] for r in changed.select(bucket).distinct().collect()]
        if not touched:
            return
        table = try_read_table(changed.sparkSession, path)
        sides = {} if table is None else _sides(table.filter(F.col("_bucket").isin(touched)), version)
        existing = None
        if sides:
            # The folders read here are not the ones written below.
            existing = table.filter(_of_sides(sides) & (F.col("_version") < version)).drop(*_OWN)
        current = F.lit(1)
        for b, side in sides.items():
            current = F.when(F.col("_bucket") == b, side).otherwise(current)
        (
            merge(existing, changed)
            .withColumn("_version", F.lit(version).cast("bigint"))
            .withColumn("_bucket", bucket)
            .withColumn("_side", (1 - current).cast("int"))
            .hint("rebalance", "_bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket", "_side")
            .parquet(path)
        )
    finally:
        changed.unpersist()
