"""Histories built from daily snapshots: customer versions and account balances.

Customers and accounts are re-sent as snapshots, at most one staged row per
key and batch day. Windows here are partitioned by the key and ordered by
``process_date``, so one partition holds at most one row per batch day of one
key: even an account sent every day stays a small, bounded window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import account_status, parse_money
from ledgerlake.functions.text import clean_email, trim_spaces

TRACKED = ("first_name", "last_name", "email", "phone", "city", "country")


def account_snapshots(staged: DataFrame) -> DataFrame:
    """Staged accounts with an id, balance typed and status derived."""
    balance = parse_money("balance")
    return staged.filter(F.col("account_id").isNotNull()).select(
        "account_id",
        "customer_id",
        "account_type",
        "process_date",
        balance.alias("balance"),
        account_status(balance).alias("account_status"),
    )


def _by_account() -> Window:
    return Window.partitionBy("account_id").orderBy("process_date")


def account_balance_history(snapshots: DataFrame) -> DataFrame:
    """Balance per account and snapshot day, with the change from the previous snapshot."""
    w = _by_account()
    return snapshots.select(
        "account_id",
        "process_date",
        "balance",
        "account_status",
        F.lag("process_date").over(w).alias("previous_process_date"),
        F.lag("balance").over(w).alias("previous_balance"),
    ).withColumn("balance_change", F.col("balance") - F.col("previous_balance"))


def account_status_transitions(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose status differs from the account's previous snapshot."""
    w = _by_account()
    return (
        snapshots.withColumn("from_status", F.lag("account_status").over(w))
        .filter(
            F.col("from_status").isNotNull() & (F.col("from_status") != F.col("account_status"))
        )
        .select(
            "account_id",
            "process_date",
            "from_status",
            F.col("account_status").alias("to_status"),
            "balance",
        )
    )


def account_owner_changes(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose owner text differs from the previous snapshot's (NULL equals NULL)."""
    w = _by_account()
    return (
        snapshots.withColumn("previous_customer_id", F.lag("customer_id").over(w))
        .withColumn("_n", F.row_number().over(w))
        .filter((F.col("_n") > 1) & ~F.col("customer_id").eqNullSafe(F.col("previous_customer_id")))
        .select("account_id", "process_date", "previous_customer_id", "customer_id")
    )


def _latest_until(last_day: Column) -> Column:
    """Last day on which a snapshot is its account's latest one."""
    return F.coalesce(F.date_sub(F.lead("process_date").over(_by_account()), 1), last_day)


def _each_day() -> Column:
    return F.explode(F.sequence("process_date", "_until"))


def daily_balance_summary(snapshots: DataFrame, last_day: Column) -> DataFrame:
    """The balance report as it stood after each day: per (day, account_type,
    account_status) the accounts, total, mean, largest and smallest balance of
    each account's latest snapshot on or before that day.

    Snapshots that are the latest over the same days are added up first, so only
    these sums are repeated per day, not the accounts.
    """
    groups = ["account_type", "account_status"]
    spans = (
        snapshots.withColumn("_until", _latest_until(last_day))
        .groupBy("process_date", "_until", *groups)
        .agg(
            F.count("account_id").alias("_accounts"),
            F.count("balance").alias("_balances"),
            F.sum("balance").alias("_total"),
            F.max("balance").alias("_max"),
            F.min("balance").alias("_min"),
        )
    )
    money = F.sum("_total").cast(spans.schema["_total"].dataType)
    return (
        spans.withColumn("balance_date", _each_day())
        .groupBy("balance_date", *groups)
        .agg(
            F.sum("_accounts").alias("total_accounts"),
            money.alias("total_balance"),
            F.try_divide(money.cast("double"), F.sum("_balances")).alias("avg_balance"),
            F.max("_max").alias("max_balance"),
            F.min("_min").alias("min_balance"),
        )
    )


def daily_balance_series(snapshots: DataFrame, last_day: Column) -> DataFrame:
    """One row per account and calendar day from its first snapshot to ``last_day``.

    Each snapshot is expanded over the days until the account's next snapshot
    (or ``last_day``), so no join is needed to carry values forward; output
    size is accounts times days, which is the result itself.
    """
    days = snapshots.withColumn("_until", _latest_until(last_day)).withColumn("balance_date", _each_day())
    return days.select(
        "account_id",
        "balance_date",
        F.col("process_date").alias("snapshot_date"),
        "balance",
        "account_status",
    )


def customer_snapshots(staged: DataFrame) -> DataFrame:
    """Staged customers with an id, names trimmed and email normalized."""
    return staged.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        clean_email("email").alias("email"),
        "phone",
        "city",
        "country",
        "process_date",
    )


def customer_history_scd2(snapshots: DataFrame) -> DataFrame:
    """Customer versions with validity dates (type-2 slowly changing dimension).

    A version starts at a customer's first snapshot and at every snapshot whose
    tracked attributes differ from the previous snapshot's.
    """
    w = Window.partitionBy("customer_id").orderBy("process_date")
    same = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in TRACKED],
    )
    starts = (
        snapshots.withColumn("_n", F.row_number().over(w))
        .withColumn("_same", same)
        .filter((F.col("_n") == 1) | ~F.col("_same"))
    )
    v = Window.partitionBy("customer_id").orderBy("process_date")
    return starts.select(
        "customer_id",
        *TRACKED,
        F.col("process_date").alias("valid_from"),
        F.lead("process_date").over(v).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def monthly_account_statements(snapshots: DataFrame, transactions: DataFrame, last_day: Column) -> DataFrame:
    """Per account and month from its first snapshot to ``last_day``: balances, movements and what they leave open.

    An account's snapshots are reduced to the last one of each month, and each of
    these stands for the following months until the next one: balances as of month
    ends without comparing dates row by row. Transactions are added up per account
    and month before they are joined.
    """
    month = F.trunc("process_date", "month")
    last = F.max(F.struct("process_date", "balance"))
    ends = snapshots.groupBy("account_id", month.alias("_from")).agg(last["balance"].alias("closing_balance"))
    by_month = Window.partitionBy("account_id").orderBy("_from")
    until = F.coalesce(F.add_months(F.lead("_from").over(by_month), -1), F.trunc(last_day, "month"))
    months = (
        ends.withColumn("_until", until)
        .withColumn("_before", F.lag("closing_balance").over(by_month))
        .withColumn("month", F.explode(F.expr("sequence(_from, _until, interval 1 month)")))
        .withColumn(
            "opening_balance",
            F.when(F.col("month") == F.col("_from"), F.col("_before")).otherwise(F.col("closing_balance")),
        )
    )

    def total(kind: str) -> Column:
        return F.sum(F.when(F.lower("transaction_type") == kind, F.col("amount"))).cast("decimal(28,2)")

    moved = (
        transactions.filter(F.col("timestamp").isNotNull())
        .groupBy("account_id", F.trunc(F.to_date("timestamp"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"), total("credit").alias("credits"), total("debit").alias("debits"))
    )
    nothing = F.lit(0).cast("decimal(28,2)")
    return (
        months.join(moved, ["account_id", "month"], "left")
        .select(
            "account_id",
            "month",
            "opening_balance",
            "closing_balance",
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
            F.coalesce("credits", nothing).alias("credits"),
            F.coalesce("debits", nothing).alias("debits"),
        )
        .withColumn(
            "unexplained",
            (F.col("closing_balance") - F.col("opening_balance") - F.col("credits") + F.col("debits")).cast("decimal(30,2)"),
        )
    )
