"""Jobs: customer segments, overdraft risk, anomaly scores, merchant names, test feeds."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.entities import ACCOUNTS
from ledgerlake.operators import merchants
from ledgerlake.operators import models as ops
from ledgerlake.operators.clean import stage
from ledgerlake.operators.snapshots import account_snapshots
from ledgerlake.operators.synth import derive_feeds
from ledgerlake.plans.current import current_accounts, current_customers, current_transactions
from ledgerlake.sources.feeds import read_feed, read_table
from ledgerlake.sources.tables import checkpoint
from ledgerlake.sources.workspace import new_workspace


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural segments of current customers from balances and activity."""
    features = checkpoint(
        ops.customer_features(
            current_customers(spark, data_dir),
            current_accounts(spark, data_dir),
            current_transactions(spark, data_dir),
        )
    )
    return ops.customer_segments(features)


def overdraft_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on snapshot pairs (features now, overdrawn at the next snapshot) and
    score every account's latest snapshot."""
    snapshots = account_snapshots(stage(read_feed(spark, data_dir, ACCOUNTS), ACCOUNTS))
    rows = checkpoint(ops.account_risk_features(snapshots, current_transactions(spark, data_dir)))
    fitted = ops.fit_overdraft_model(rows.filter(F.col("next_overdrawn").isNotNull()))
    # Keep the trained model with the run, and score with the saved copy.
    model_path = new_workspace(spark, "overdraft_model")
    fitted.write().save(model_path)
    model = PipelineModel.load(model_path)
    latest = rows.filter(F.col("next_overdrawn").isNull())
    return ops.score_overdraft(model, latest).select(
        "account_id",
        "customer_id",
        F.col("process_date").alias("snapshot_date"),
        "balance",
        "account_status",
        "overdraft_probability",
        "predicted_overdrawn",
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each valid transaction is for its account and customer."""
    return ops.transaction_anomaly_scores(current_transactions(spark, data_dir))


def merchant_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw merchant spelling mapped to one canonical merchant."""
    return ops.merchant_name_resolution(current_transactions(spark, data_dir))


def related_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each merchant the ten others whose customers overlap most with its own."""
    return merchants.related_merchants(current_transactions(spark, data_dir))


def derive_feeds_from_shared_tables(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 2, 1)
) -> DataFrame:
    """Dirty customer, account and transaction feeds for two batch days, built
    from the customer, orders and events tables; one frame with an ``entity``
    column."""
    feeds = derive_feeds(
        read_table(spark, data_dir, "customer"),
        read_table(spark, data_dir, "orders"),
        read_table(spark, data_dir, "events"),
        first_day,
    )
    out = None
    for name, rows in feeds.items():
        tagged = rows.withColumn("entity", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
