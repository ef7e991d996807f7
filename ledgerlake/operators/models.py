"""Models and scores over the current tables and the snapshot history.

All features are built with DataFrame aggregations (partial aggregation
before every shuffle, many-to-one joins back); the models are Spark MLlib
estimators, which train by distributed passes over the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import fold_upper, merchant_key
from ledgerlake.operators.dedup import keep_first
from ledgerlake.operators.joins import (
    hot_keys_from_counts,
    join_splitting_hot_keys,
    shuffle_partitions,
)
from ledgerlake.operators.reports import customer_account_360


def signed_log(c: str | Column) -> Column:
    """sign(x) * log(1 + |x|): keeps order and sign, tames heavy tails."""
    x = F.col(c) if isinstance(c, str) else c
    x = x.cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


# --- Customer segments ----------------------------------------------------------

SEGMENT_FEATURES = ("f_balance", "f_accounts", "f_transactions", "f_turnover", "f_avg_amount")


def customer_features(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Per current customer: balance and activity features (missing facts count as 0)."""
    view = customer_account_360(customers, accounts, transactions)
    zero = F.lit(0)
    return view.select(
        "customer_id",
        F.coalesce("total_balance", zero).alias("total_balance"),
        F.coalesce("total_accounts", zero).alias("total_accounts"),
        F.coalesce("total_transactions", zero).alias("total_transactions"),
        F.coalesce("total_transaction_amount", zero).alias("total_transaction_amount"),
        signed_log(F.coalesce("total_balance", zero)).alias("f_balance"),
        F.log1p(F.coalesce("total_accounts", zero).cast("double")).alias("f_accounts"),
        F.log1p(F.coalesce("total_transactions", zero).cast("double")).alias("f_transactions"),
        signed_log(F.coalesce("total_transaction_amount", zero)).alias("f_turnover"),
        signed_log(F.coalesce("avg_transaction_amount", F.lit(0.0))).alias("f_avg_amount"),
    )


def customer_segments(features: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means segments on standardized features.

    Segments are numbered 0..k-1 by increasing mean turnover of their members,
    so the numbering is stable across runs and readable.
    """
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed),
        ]
    )
    scored = pipeline.fit(features).transform(features)
    order = scored.groupBy("_cluster").agg(F.avg("f_turnover").alias("_t"))
    # One row per segment (k rows), so numbering them in one window is cheap.
    order = order.withColumn(
        "segment", (F.row_number().over(Window.orderBy("_t", "_cluster")) - 1).cast("int")
    )
    return scored.join(order.select("_cluster", "segment"), "_cluster").select(
        "customer_id",
        "segment",
        "total_balance",
        "total_accounts",
        "total_transactions",
        "total_transaction_amount",
    )


# --- Overdraft risk ----------------------------------------------------------------

RISK_FEATURES = (
    "f_balance",
    "f_overdrawn",
    "f_change",
    "f_gap_days",
    "f_snapshots",
    "f_transactions",
    "f_turnover",
    "f_savings",
)


def account_risk_features(snapshots: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per account snapshot: features at that snapshot, and the label
    ``next_overdrawn`` (whether the account's next snapshot is overdrawn; NULL
    for the latest snapshot, which is the one to score). Only transactions up to
    the snapshot's day count."""
    w = Window.partitionBy("account_id").orderBy("process_date")
    day = F.coalesce(F.to_date("timestamp"), "process_date")
    # One row per account and day, so the running totals' windows stay small.
    activity = transactions.groupBy("account_id", day.alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_turnover")
    )
    so_far = Window.partitionBy("account_id").orderBy("_day")
    with_activity = (
        snapshots.withColumns({"_day": F.col("process_date"), "_snapshot": F.lit(True)})
        .unionByName(activity, allowMissingColumns=True)
        .withColumns({c: F.sum(c).over(so_far) for c in ("_n", "_turnover")})
        .filter("_snapshot")
    )
    return (
        with_activity.withColumn("_prev_balance", F.lag("balance").over(w))
        .withColumn("_prev_day", F.lag("process_date").over(w))
        .withColumn("_seq", F.row_number().over(w))
        .withColumn("_next_status", F.lead("account_status").over(w))
        .select(
            "account_id",
            "customer_id",
            "process_date",
            "balance",
            "account_status",
            signed_log(F.coalesce("balance", F.lit(0))).alias("f_balance"),
            (F.col("account_status") == "OVERDRAWN").cast("double").alias("f_overdrawn"),
            signed_log(F.coalesce(F.col("balance") - F.col("_prev_balance"), F.lit(0))).alias(
                "f_change"
            ),
            F.coalesce(F.datediff("process_date", "_prev_day"), F.lit(0)).cast("double").alias(
                "f_gap_days"
            ),
            F.log1p(F.col("_seq").cast("double")).alias("f_snapshots"),
            F.log1p(F.coalesce("_n", F.lit(0)).cast("double")).alias("f_transactions"),
            signed_log(F.coalesce("_turnover", F.lit(0))).alias("f_turnover"),
            F.coalesce(fold_upper("account_type") == "SAVINGS", F.lit(False))
            .cast("double")
            .alias("f_savings"),
            F.when(F.col("_next_status").isNotNull(), (F.col("_next_status") == "OVERDRAWN"))
            .cast("double")
            .alias("next_overdrawn"),
        )
    )


def fit_overdraft_model(training: DataFrame):
    """Logistic regression of ``next_overdrawn`` on the snapshot features."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="_features", labelCol="next_overdrawn", maxIter=50, regParam=0.01
            ),
        ]
    )
    return pipeline.fit(training)


def score_overdraft(model, rows: DataFrame) -> DataFrame:
    """Probability that each row's next snapshot is overdrawn."""
    scored = model.transform(rows)
    return scored.withColumn(
        "overdraft_probability", vector_to_array("probability")[1]
    ).withColumn("predicted_overdrawn", F.col("overdraft_probability") >= 0.5)


# --- Transaction anomaly scores ------------------------------------------------------


def transaction_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """How unusual each transaction's amount is for its account and for its customer.

    ``account_z`` / ``customer_z`` are z-scores of log(amount) against the
    account's / customer's own mean and standard deviation (NULL with fewer
    than two transactions or no spread); ``anomaly_score`` is the larger
    absolute value, 0 when neither exists. Statistics come from partial
    aggregations and are joined back many-to-one, so a hot account is never
    gathered into one task.
    """
    logs = transactions.withColumn("_x", F.log1p(F.col("amount").cast("double")))

    partitions = shuffle_partitions(transactions)

    def stats(key: str, prefix: str) -> DataFrame:
        return logs.groupBy(key).agg(
            F.avg("_x").alias(f"{prefix}_mean"),
            F.stddev_samp("_x").alias(f"{prefix}_sd"),
            F.count(F.lit(1)).alias("_n"),
        )

    def attach(big: DataFrame, key: str, prefix: str) -> DataFrame:
        # The statistics already count rows per key, which is all the hot-key
        # split needs; Spark reuses the one aggregation for both uses.
        per_key = stats(key, prefix)
        hot = hot_keys_from_counts(per_key.select(key, "_n"), key, partitions)
        return join_splitting_hot_keys(
            big, per_key.drop("_n"), key, "left", ["transaction_id"], hot=hot
        )

    def z(prefix: str) -> Column:
        sd = F.col(f"{prefix}_sd")
        return F.when(sd > 0, (F.col("_x") - F.col(f"{prefix}_mean")) / sd)

    scored = attach(attach(logs, "account_id", "a"), "customer_id", "c")
    return scored.select(
        "transaction_id",
        "account_id",
        "customer_id",
        "amount",
        "transaction_type",
        "timestamp",
        z("a").alias("account_z"),
        z("c").alias("customer_z"),
    ).withColumn(
        "anomaly_score",
        F.coalesce(
            F.greatest(F.abs("account_z"), F.abs("customer_z")), F.lit(0.0)
        ),
    )


# --- Merchant name resolution --------------------------------------------------------

# Card descriptor wrappers seen around merchant names: a leading processor
# phrase, and a trailer that starts at a keyword such as REF followed by digits.
# Without the digits the keyword is part of a name, and so is a lone "pos".
DESCRIPTOR_PREFIX = r"^(pos purchase|card purchase)\s+"
DESCRIPTOR_TRAILER = r"\s+(ref|terminal|auth|settlement)\W*\d.*$"
TERMINAL_PREFIX = r"^pos\s+"


def resolved_merchant_key(c: str | Column) -> Column:
    """Merchant key with card descriptor wrappers removed and spaces collapsed."""
    key = F.regexp_replace(merchant_key(c), DESCRIPTOR_PREFIX, "")
    bare = F.regexp_replace(key, DESCRIPTOR_TRAILER, "")
    key = F.when(key != bare, F.regexp_replace(bare, TERMINAL_PREFIX, "")).otherwise(key)
    return F.trim(F.regexp_replace(key, r"\s+", " "))


def merchant_name_resolution(transactions: DataFrame) -> DataFrame:
    """One row per raw merchant spelling with its canonical merchant.

    The canonical name of a resolved key is its most frequent trimmed spelling
    (ties to the smaller text), chosen with one aggregation per key.
    """
    raw = (
        transactions.filter(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("transactions"))
        .withColumn("canonical_key", resolved_merchant_key("merchant"))
    )
    spelled = raw.withColumn("_spelling", F.trim("merchant"))
    votes = spelled.groupBy("canonical_key", "_spelling").agg(F.sum("transactions").alias("_n"))
    names = keep_first(
        votes, ["canonical_key"], [F.col("_n").desc(), F.col("_spelling")]
    ).select("canonical_key", F.col("_spelling").alias("canonical_merchant"))
    # Card descriptors carry unique reference numbers, so one merchant can have
    # a huge number of raw spellings: split that key in the join.
    return join_splitting_hot_keys(raw, names, "canonical_key", "left", ["merchant"]).select(
        "merchant", "canonical_key", "canonical_merchant", "transactions"
    )
