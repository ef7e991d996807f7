"""Staging, history stamping and the current (silver) tables.

* ``stage`` keeps one row per key and batch day, values untouched.
* ``stamp_load_time`` marks the rows of one history load.
* ``silver_customers`` / ``silver_accounts`` / ``silver_transactions`` reduce
  the history to one current, typed and cleaned row per key.

All are pure DataFrame functions; reading and writing happen in
``ledgerlake.plans``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Entity
from ledgerlake.functions.parsing import (
    account_status,
    parse_date,
    parse_event_time,
    parse_money,
)
from ledgerlake.functions.text import clean_email, email_domain, full_name, trim_spaces
from ledgerlake.operators.dedup import across_days_order, keep_first, within_day_order


def stamp_process_date(df: DataFrame, day: date) -> DataFrame:
    """Add the batch date of a landing file, independent of any date in its rows."""
    return df.withColumn("process_date", F.lit(day).cast("date"))


# Tasks, and so files, that the rows of one day are spread over at most.
DAY_PARTS = 32


def stage(rows: DataFrame, entity: Entity) -> DataFrame:
    """One row per (process_date, key): the day's survivor, raw text kept.

    ``rows`` holds the feed columns and ``process_date`` (other columns are
    ignored). A NULL key is one key, so a day's NULL-key rows collapse into one.

    Rows are shuffled by day and a part of the day, and come out sorted by day: a
    table partitioned by day can be written from them without a second shuffle.
    """
    part = F.pmod(F.xxhash64(entity.key), F.lit(DAY_PARTS)).alias("_part")
    parts = rows.select(*entity.columns, "process_date", part).repartition("process_date", "_part")
    return keep_first(parts, ["process_date", "_part", entity.key], within_day_order(entity)).drop("_part")


def stamp_load_time(staged: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``: one value for every row of one load.

    ``current_timestamp()`` is evaluated once per query; pass ``at`` for a
    repeatable value.
    """
    ts = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return staged.withColumn("ingestion_timestamp", ts)


def current_rows(history: DataFrame, entity: Entity, per_day: bool = False) -> DataFrame:
    """Newest surviving history row per non-NULL key, still raw text.

    ``per_day`` keys rows by (process_date, key) instead, for feeds whose ids
    restart every day.
    """
    by = ["process_date", entity.key] if per_day else [entity.key]
    return keep_first(history.filter(F.col(entity.key).isNotNull()), by, across_days_order(entity))


def valid_transactions(rows: DataFrame) -> DataFrame:
    """Rows with an id and an amount that parses as money greater than zero."""
    return rows.filter(
        F.col("transaction_id").isNotNull() & (parse_money("amount") > F.lit(0))
    )


def clean_customers(current: DataFrame) -> DataFrame:
    """Type and clean customer rows (one per key) into the silver layout."""
    first = trim_spaces("first_name")
    last = trim_spaces("last_name")
    email = clean_email("email")
    return current.select(
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        email.alias("email"),
        "phone",
        "city",
        "country",
        parse_event_time("updated_at").alias("updated_at"),
        "process_date",
        "ingestion_timestamp",
        full_name(first, last).alias("full_name"),
        email_domain(email).alias("email_domain"),
    )


def clean_accounts(current: DataFrame) -> DataFrame:
    """Type account rows (one per key) into the silver layout."""
    balance = parse_money("balance")
    return current.select(
        "account_id",
        "customer_id",
        "account_type",
        balance.alias("balance"),
        parse_date("created_at").alias("created_at"),
        "process_date",
        "ingestion_timestamp",
        account_status(balance).alias("account_status"),
    )


def clean_transactions(current: DataFrame, *others: str) -> DataFrame:
    """Type valid transaction rows (one per key) into the silver layout, followed by the columns ``others``."""
    ts = parse_event_time("transaction_date")
    return current.select(
        "transaction_id",
        "account_id",
        "customer_id",
        parse_money("amount").alias("amount"),
        "transaction_type",
        "merchant",
        "transaction_date",
        "process_date",
        "ingestion_timestamp",
        ts.alias("timestamp"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        *others,
    )


def silver_customers(history: DataFrame) -> DataFrame:
    """Current customers: newest snapshot per id, names trimmed, email normalized."""
    return clean_customers(current_rows(history, CUSTOMERS))


def silver_accounts(history: DataFrame) -> DataFrame:
    """Current accounts: newest snapshot per id, exact balance and status."""
    return clean_accounts(current_rows(history, ACCOUNTS))


def silver_transactions(history: DataFrame, per_day: bool = False) -> DataFrame:
    """Current valid transactions: invalid rows are dropped *before* deduplication,
    so a newer invalid row never hides an older valid one. ``per_day`` keeps one
    row per (process_date, transaction_id), for ids that restart every day."""
    return clean_transactions(current_rows(valid_transactions(history), TRANSACTIONS, per_day))


SILVER_BUILDERS = {
    CUSTOMERS.name: silver_customers,
    ACCOUNTS.name: silver_accounts,
    TRANSACTIONS.name: silver_transactions,
}
