"""Exact duplicates by content sort.

Texts are compared after each run of white space became one space. The rows
are range-partitioned by the beginning of their normalised text, and by digest
where many texts begin alike (Spark samples the splitters, which stay short),
and sorted on disk, so equal texts become neighbours; neighbours are compared in
full, and of equal texts the row with the smallest doc_id stays.

A text that very many rows share would fill one range. Such texts are found
first by counting SHA-256 digests with partial aggregation; their count and
smallest doc_id are then known, the list is short by construction (each holds
more than a set share of all rows) and is broadcast, and their rows pass the
sort without text, spread by doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import HOT_FACTOR, shuffle_partitions

# Rows from which a text may count as hot; the result does not depend on it.
MIN_HOT_COPIES = 200
# What the range splitters are made of.
SPLIT_BY = ("head", "digest")


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _with_hot_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, more) with content, digest and what is known of hot texts."""
    body = docs.withColumn("content", normalised(F.col("text")))
    body = body.withColumn("digest", F.sha2("content", 256))
    return body.join(F.broadcast(_hot_texts(body.select("doc_id", "digest"))), "digest", "left")


def _hot_texts(digests: DataFrame) -> DataFrame:
    counts = digests.groupBy("digest").agg(
        F.count(F.lit(1)).alias("hot_size"), F.min("doc_id").alias("hot_keep")
    )
    least = digests.count() / (HOT_FACTOR * shuffle_partitions(digests))
    return counts.filter(F.col("hot_size") > max(least, MIN_HOT_COPIES))


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, text_sha256.

    ``keep_id`` is the smallest doc_id with an equal text, the row's own when no
    other is equal. NULL text equals empty text. Rows repeating a doc_id count
    as copies of each other when their texts are equal; a NULL doc_id is never
    the smallest unless the whole group has none. An empty table gives none.
    """
    is_hot = F.col("hot_size").isNotNull()
    placed = _with_hot_texts(docs.select("doc_id", "text")).select(
        "doc_id",
        "digest",
        "hot_size",
        "hot_keep",
        F.when(~is_hot, F.col("content")).alias("content"),
        F.when(~is_hot, F.substring("content", 1, 32)).alias("head"),
        F.when(is_hot, F.xxhash64("doc_id")).alias("spread"),
    )
    equal = Window.partitionBy(*SPLIT_BY, "spread", "content")
    return placed.repartitionByRange(*SPLIT_BY, "spread").select(
        "doc_id",
        F.coalesce("hot_keep", F.min("doc_id").over(equal)).alias("keep_id"),
        F.coalesce("hot_size", F.count(F.lit(1)).over(equal)).alias("group_size"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, more) with one row per different text: the smallest doc_id.

    Of repeated rows one stays. Copies of hot texts are dropped before the sort.
    """
    rows = _with_hot_texts(docs.select("doc_id", "text", F.struct("*").alias("row")))
    first = F.col("hot_keep").isNull() | F.col("doc_id").eqNullSafe(F.col("hot_keep"))
    equal = Window.partitionBy(*SPLIT_BY, "content").orderBy(F.col("doc_id").asc_nulls_last())
    return (
        rows.filter(first)
        .select("doc_id", "digest", F.substring("content", 1, 32).alias("head"), "content", "row")
        .repartitionByRange(*SPLIT_BY)
        .withColumn("place", F.row_number().over(equal))
        .filter("place = 1")
        .select("row.*")
    )
