"""Joins of a large table to a table with at most one row per key, safe for hot keys.

A key that holds a large share of the big side (one account carrying a third
of all transactions) would otherwise land in a single join task. Adaptive
execution can split such a partition only when both sides arrive straight
from a shuffle; here the one-row-per-key side usually comes out of a
deduplication or an aggregation that is already partitioned by the key, so
the split is done explicitly:

1. count rows per key on the big side (partial aggregation, a small shuffle);
2. keys holding more than ``1 / (HOT_FACTOR * partitions)`` of all rows are
   hot; there are at most ``HOT_FACTOR * partitions`` of them, so the list has
   a proven size bound and is broadcast;
3. rows of a hot key get a salt in ``[0, buckets)`` from a hash of their
   identifying columns, with ``buckets`` proportional to the key's share (about
   two per partition's worth of rows); the small side's row for a hot key is
   repeated once per salt;
4. the join runs on (key, salt). Other keys use salt 0, and each big row still
   meets exactly the one small row of its key. Rows with a NULL key match
   nothing, so they are spread over all salts rather than sent to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_FACTOR = 4
# Salt buckets per partition's worth of rows: more, smaller buckets make two
# buckets of one hot key less likely to land in the same task.
BUCKETS_PER_PARTITION = 2
# Below this many rows a key is not worth splitting. It changes only the plan:
# the joined rows are the same for any value.
MIN_HOT_ROWS = 10_000


def shuffle_partitions(big: DataFrame) -> int:
    """The session's shuffle partition count (200 when it is not a plain number)."""
    try:
        return int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return 200


def hot_keys(big: DataFrame, key: str, partitions: int, min_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """(key, _buckets) for keys holding more than 1/(HOT_FACTOR*partitions) of the rows."""
    counts = big.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return hot_keys_from_counts(counts, key, partitions, min_rows)


def hot_keys_from_counts(
    counts: DataFrame, key: str, partitions: int, min_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """``hot_keys`` from rows already counted per key (column ``_n``)."""
    counts = counts.filter(F.col(key).isNotNull())
    total = counts.select(F.sum("_n")).scalar()
    share = total / F.lit(HOT_FACTOR * partitions)
    return counts.filter((F.col("_n") > share) & (F.col("_n") >= min_rows)).select(
        key,
        F.least(
            F.lit(BUCKETS_PER_PARTITION * partitions),
            F.ceil(F.col("_n") * BUCKETS_PER_PARTITION * partitions / total).cast("int"),
        ).alias("_buckets"),
    )


def join_splitting_hot_keys(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    row_id: Sequence[str],
    min_rows: int = MIN_HOT_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` for ``how`` in inner / left / left_semi /
    left_anti, where ``small`` has at most one row per key; ``row_id`` columns
    spread a hot key's rows over its buckets. Pass ``hot`` (from ``hot_keys``)
    when the same big side is joined repeatedly."""
    partitions = shuffle_partitions(big)
    if hot is None:
        hot = hot_keys(big, key, partitions, min_rows)
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in row_id])
    salted_big = big.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_buckets").isNotNull(), F.pmod(row_hash, F.col("_buckets")))
        .when(F.col(key).isNull(), F.pmod(row_hash, F.lit(BUCKETS_PER_PARTITION * partitions)))
        .otherwise(F.lit(0)).cast("bigint"),
    ).drop("_buckets")
    salted_small = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), (F.coalesce(F.col("_buckets"), F.lit(1)) - 1).cast("bigint"))
        ),
    ).drop("_buckets")
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
