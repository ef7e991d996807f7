"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Documents kept for measuring accuracy: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents that are not held out.

    The rows with the smallest id hashes are taken, so reruns agree. Labels that
    are NULL, or whose document is missing, are left out.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .select(F.col("doc_id").alias("of"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("of"), "of", "label")
        .limit(rows)
    )
    # At most ``rows`` pairs of numbers are broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).select(
        F.coalesce("text", F.lit("")).alias("text"), "label"
    )
