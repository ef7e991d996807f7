"""Analyses of current valid transactions (and the current customers and accounts).

Every aggregation here is a hash aggregate with a partial (map-side) step, so
a hot key such as one customer carrying a tenth of all rows is reduced inside
each map task before the shuffle. Top-k reports use ``orderBy().limit(k)``,
which Spark plans as a per-task top-k followed by one small merge; ranks are
numbered only on those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import fold_lower, merchant_key
from ledgerlake.operators.joins import hot_keys, join_splitting_hot_keys, shuffle_partitions
from ledgerlake.operators.reports import mean
from ledgerlake.sources.tables import checkpoint

MONEY_TOTAL = "decimal(28,2)"


def event_date(ts: str | Column = "timestamp") -> Column:
    """Calendar date of an event time (NULL with it)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def hour_start(ts: str = "timestamp") -> Column:
    """The event time truncated to its clock hour, kept as ``timestamp_ntz``."""
    return F.window(ts, "1 hour").start


def daily_transaction_summary(transactions: DataFrame) -> DataFrame:
    """Count and turnover per (event date, transaction type)."""
    return (
        transactions.withColumn("event_date", event_date())
        .groupBy("event_date", "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").alias("total_amount"),
        )
        .withColumn("avg_amount", mean(F.col("total_amount"), F.col("transactions")))
    )


def monthly_customer_activity(transactions: DataFrame) -> DataFrame:
    """Per customer and calendar month: count, turnover, mean, largest amount, accounts used."""
    return (
        transactions.filter(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("customer_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .select(
            "customer_id",
            "year",
            "month",
            "transactions",
            "total_amount",
            mean(F.col("total_amount"), F.col("transactions")).alias("avg_amount"),
            "max_amount",
            "accounts",
        )
    )


def _by_merchant(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("merchant").isNotNull()).withColumn(
        "merchant_key", merchant_key("merchant")
    )


def merchant_summary(transactions: DataFrame) -> DataFrame:
    """Per merchant (case and outer spaces ignored): count, turnover, mean, distinct customers."""
    return (
        _by_merchant(transactions)
        .groupBy("merchant_key")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            "merchant_key",
            "transactions",
            "total_amount",
            mean(F.col("total_amount"), F.col("transactions")).alias("avg_amount"),
            "customers",
        )
    )


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """First ``k`` rows under a total ``order``, numbered 1..k in column ``rank``."""
    head = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, already gathered by the limit.
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_merchants_by_turnover(transactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the highest turnover; ties go to the smaller key."""
    totals = (
        _by_merchant(transactions)
        .groupBy("merchant_key")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transactions"))
    )
    ranked = top_k(totals, k, [F.col("total_amount").desc_nulls_last(), F.col("merchant_key")])
    return ranked.select("rank", "merchant_key", "total_amount", "transactions")


def top_customers_by_turnover(
    transactions: DataFrame, customers: DataFrame, k: int = 100
) -> DataFrame:
    """The ``k`` customers with the highest turnover, with their full name when known."""
    totals = (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transactions"))
    )
    ranked = top_k(totals, k, [F.col("total_amount").desc_nulls_last(), F.col("customer_id")])
    # Names of the k winners only: the k ids (a proven size bound) are broadcast
    # into the customer scan, so the customer table is never shuffled.
    names = customers.join(
        F.broadcast(ranked.select("customer_id")), "customer_id", "inner"
    ).select("customer_id", "full_name")
    return ranked.join(names, "customer_id", "left").select(
        "rank", "customer_id", "total_amount", "transactions", "full_name"
    )


def hourly_activity_profile(transactions: DataFrame) -> DataFrame:
    """Count and turnover by hour of day (0-23) and transaction type."""
    return (
        transactions.filter(F.col("timestamp").isNotNull())
        .groupBy(F.hour("timestamp").alias("hour_of_day"), "transaction_type")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))
    )


def customer_activity_span(transactions: DataFrame) -> DataFrame:
    """Per customer: count, first and last transaction time, distinct active days."""
    return (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.min("timestamp").alias("first_transaction_at"),
            F.max("timestamp").alias("last_transaction_at"),
            F.count_distinct(event_date()).alias("active_days"),
        )
    )


def customer_net_flow(transactions: DataFrame) -> DataFrame:
    """Credits minus debits per customer; the type is matched whatever its case."""
    kind = F.lower("transaction_type")

    def total(which: str) -> Column:
        return F.coalesce(
            F.sum(F.when(kind == which, F.col("amount"))), F.lit(0)
        ).cast(MONEY_TOTAL)

    return (
        transactions.filter(F.col("customer_id").isNotNull() & kind.isin("credit", "debit"))
        .groupBy("customer_id")
        .agg(total("credit").alias("credits"), total("debit").alias("debits"))
        .withColumn("net_flow", F.col("credits") - F.col("debits"))
    )


def rolling_7day_turnover(transactions: DataFrame) -> DataFrame:
    """Per account and active day: that day's and the trailing seven days' turnover.

    Rows are first reduced to one per (account, day), so the range window runs
    over at most one row per active day of an account, however hot the account.
    """
    daily = (
        transactions.filter(F.col("timestamp").isNotNull())
        .groupBy("account_id", event_date().alias("event_date"))
        .agg(F.count(F.lit(1)).alias("day_transactions"), F.sum("amount").alias("day_amount"))
        .withColumn("_day", F.unix_date("event_date"))
    )
    week = Window.partitionBy("account_id").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "account_id",
        "event_date",
        "day_transactions",
        "day_amount",
        F.sum("day_transactions").over(week).alias("window_transactions"),
        F.sum("day_amount").over(week).cast(MONEY_TOTAL).alias("window_amount"),
    )


def velocity_alerts(transactions: DataFrame, threshold: int = 20) -> DataFrame:
    """Account-hours with at least ``threshold`` valid transactions."""
    return (
        transactions.filter(F.col("timestamp").isNotNull())
        .groupBy("account_id", hour_start().alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))
        .filter(F.col("transactions") >= threshold)
    )


def large_transactions(
    transactions: DataFrame, customers: DataFrame, threshold: str = "10000.00"
) -> DataFrame:
    """Transactions with amount at or above ``threshold``, with the customer's full name."""
    big = transactions.filter(F.col("amount") >= F.lit(threshold).cast("decimal(18,2)"))
    names = customers.select("customer_id", "full_name")
    return join_splitting_hot_keys(big, names, "customer_id", "left", ["transaction_id"]).select(
        "transaction_id",
        "account_id",
        "customer_id",
        "amount",
        "transaction_type",
        "timestamp",
        "full_name",
    )


def dormant_accounts(accounts: DataFrame, transactions: DataFrame, days: int = 30) -> DataFrame:
    """Current accounts with no valid transaction in the last ``days`` days of activity.

    The last active day is a scalar subquery over the transactions, evaluated
    once; it is not joined to every row.
    """
    last_day = transactions.select(F.max(event_date())).scalar()
    d = event_date()
    recent = F.coalesce(
        (d >= F.date_sub(last_day, days - 1)) & (d <= last_day), F.lit(False)
    )
    per_account = transactions.groupBy("account_id").agg(
        F.max("timestamp").alias("last_transaction_at"),
        F.max(recent.cast("int")).alias("_recent"),
    )
    return (
        accounts.join(per_account, "account_id", "left")
        .filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select(
            "account_id",
            "customer_id",
            "account_type",
            "balance",
            "account_status",
            "last_transaction_at",
        )
    )


def owner_mismatch_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions whose customer differs from the current owner of their account."""
    owners = accounts.select("account_id", F.col("customer_id").alias("account_customer_id"))
    return (
        join_splitting_hot_keys(
            transactions.filter(F.col("customer_id").isNotNull()),
            owners,
            "account_id",
            "inner",
            ["transaction_id"],
        )
        .filter(~F.col("account_customer_id").eqNullSafe(F.col("customer_id")))
        .select(
            "transaction_id",
            "account_id",
            F.col("customer_id").alias("transaction_customer_id"),
            "account_customer_id",
            "amount",
        )
    )


def email_domain_distribution(customers: DataFrame) -> DataFrame:
    """Current customers per email domain, with one row for NULL and one for ''."""
    return customers.groupBy("email_domain").agg(F.count(F.lit(1)).alias("customers"))


def customer_retention_cohorts(transactions: DataFrame) -> DataFrame:
    """Of the customers who first transacted in a week, how many are active in each later week.

    Transactions are reduced to distinct (customer, week) pairs first. Weeks begin on
    Monday; a week without activity has its row.
    """
    day = event_date()
    weeks = (
        transactions.filter(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("customer_id", F.date_sub(day, F.weekday(day)).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    )
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = weeks.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_customers"))
    # From here on there is at most one row per pair of weeks.
    last_week = F.max(F.max(F.date_add("cohort_week", F.col("weeks_later") * 7))).over(Window.partitionBy())
    cohorts = active.groupBy("cohort_week").agg(
        F.max(F.when(F.col("weeks_later") == 0, F.col("active_customers"))).alias("cohort_customers"),
        last_week.alias("_last_week"),
    )
    grid = cohorts.select(
        "cohort_week",
        "cohort_customers",
        F.explode(F.sequence(F.lit(0), (F.date_diff("_last_week", "cohort_week") / 7).cast("int"))).alias("weeks_later"),
    )
    count = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week",
        "weeks_later",
        "cohort_customers",
        count.alias("active_customers"),
        (count / F.col("cohort_customers")).alias("retention"),
    )


CUBE = ("month", "city", "account_type", "transaction_type")


def turnover_cube(transactions: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions, turnover and distinct customers under every subset of ``CUBE``.

    City and account type come from the current customer and account, NULL where there
    is none; texts are trimmed and lower-cased. ``grouped_by`` names the subset, ''
    for the grand total. Transactions are added up per customer and account before
    the joins and again before the sixteen groupings, so those see one row per
    customer and combination of values, not one per transaction.
    """
    facts = checkpoint(
        transactions.groupBy(
            F.trunc(event_date(), "month").alias("month"),
            "customer_id",
            "account_id",
            fold_lower("transaction_type").alias("transaction_type"),
        ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    hot_accounts = hot_keys(facts, "account_id", shuffle_partitions(facts))
    cities = customers.select("customer_id", fold_lower("city").alias("city"))
    types = accounts.select("account_id", fold_lower("account_type").alias("account_type"))
    facts = join_splitting_hot_keys(facts, cities, "customer_id", "left", ["account_id", "month"])
    facts = join_splitting_hot_keys(facts, types, "account_id", "left", ["customer_id", "month"], hot=hot_accounts)
    per_customer = facts.groupBy(*CUBE, "customer_id").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    return (
        per_customer.cube(*CUBE)
        .agg(
            F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]).alias("grouped_by"),
            F.sum("n").alias("transactions"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select("grouped_by", *CUBE, "transactions", "total_amount", "customers")
    )
