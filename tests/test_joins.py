"""Joins that split hot keys give exactly the rows of the plain join."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.joins import hot_keys, join_splitting_hot_keys


@pytest.fixture(scope="module")
def tables(spark):
    # A third of the big side belongs to key 'K1'; some keys are NULL or absent
    # from the small side, and the small side has keys the big side lacks.
    big = spark.range(0, 3000).select(
        F.concat(F.lit("R"), F.col("id")).alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit("K1"))
        .when(F.col("id") % 17 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("K"), (F.col("id") % 40).cast("string")))
        .alias("key"),
        F.col("id").alias("value"),
    )
    small = spark.range(0, 30).select(
        F.concat(F.lit("K"), F.col("id")).alias("key"), (F.col("id") * 10).alias("attr")
    ).unionByName(spark.createDataFrame([("Z9", 1)], "key string, attr bigint"))
    return big, small


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(spark, tables, how):
    big, small = tables
    split = join_splitting_hot_keys(big, small, "key", how, ["row_id"], min_rows=1)
    plain = big.join(small, "key", how)
    assert split.columns == plain.columns
    assert rows(split) == rows(plain)


def test_hot_key_found_with_buckets(spark, tables):
    big, _ = tables
    hot = {r.key: r._buckets for r in hot_keys(big, "key", 8, min_rows=1).collect()}
    assert "K1" in hot and hot["K1"] >= 2
    assert len(hot) <= 4 * 8
