"""Cheap estimates and repeatable samples over the current transactions.

* distinct customers per day: HyperLogLog++ (``approx_count_distinct``), a
  fixed-size sketch per group merged across tasks, relative error 1%;
* amount percentiles: Greenwald-Khanna summaries (``percentile_approx``),
  which return values that occur in the data, rank error 1/accuracy;
* most frequent merchants: counts per merchant are combined inside each map
  task before the shuffle, so the exact count costs what a sketch would and
  trivially meets any error bound;
* audit sample: each row is kept when a seeded 64-bit hash of its id falls
  below the fraction, so the sample depends only on the data, the fraction
  and the seed (not on partitioning, unlike ``rand``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import merchant_key
from ledgerlake.operators.activity import event_date, top_k
from ledgerlake.plans.current import current_transactions

HASH_RANGE = 2**53


def approx_distinct_customers(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per event day."""
    return (
        transactions.filter(F.col("timestamp").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(event_date().alias("event_date"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    )


def amount_percentiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per transaction type."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        transactions.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
        .select(
            "transaction_type",
            "transactions",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def frequent_merchants(transactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants (case and outer spaces ignored) with the most transactions."""
    counts = (
        transactions.filter(F.col("merchant").isNotNull())
        .groupBy(merchant_key("merchant").alias("merchant_key"))
        .agg(F.count(F.lit(1)).alias("approx_transactions"))
    )
    return top_k(counts, k, [F.col("approx_transactions").desc(), F.col("merchant_key")]).select(
        "merchant_key", "approx_transactions"
    )


def hash_fraction(key: str, seed: int):
    """A number in [0, 1) from a seeded 64-bit hash of ``key``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(HASH_RANGE)) / F.lit(float(HASH_RANGE))


def audit_sample(transactions: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each current transaction kept independently with probability ``fraction``."""
    return transactions.filter(hash_fraction("transaction_id", seed) < F.lit(fraction)).select(
        "transaction_id", "account_id", "customer_id", "amount", "transaction_type", "timestamp"
    )


def approx_distinct_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct transacting customers per event day."""
    return approx_distinct_customers(current_transactions(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of valid amounts per type."""
    return amount_percentiles(current_transactions(spark, data_dir))


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent merchants by valid transaction count."""
    return frequent_merchants(current_transactions(spark, data_dir), 20)


def audit_sample_transactions(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """A repeatable random sample of current valid transactions."""
    return audit_sample(current_transactions(spark, data_dir), fraction, seed)
