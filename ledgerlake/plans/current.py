"""Current (silver) tables built from the landed feed rows of a data folder.

The silver survivor is the newest row under the staging order, and staging's
order is the same order without the leading ``process_date`` term. Taking the
first row per (day, key) and then the first per key therefore equals taking
the first per key directly, so these jobs build silver from the landed rows
with a single shuffle on the key. (Transactions drop invalid rows first, which
staging's "valid rows first" term makes equivalent as well.) The staged and
history layers themselves are built and written by ``ledgerlake.plans.batch``.

The ``*_SQL`` constants state the same tables in plain SQL over the feed
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerlake.operators.clean import (
    clean_accounts,
    clean_customers,
    clean_transactions,
    current_rows,
    stamp_load_time,
    valid_transactions,
)
from ledgerlake.sources.feeds import read_feed
from ledgerlake.sources.tables import overwrite_table, read_table
from ledgerlake.sources.workspace import new_workspace


def current_customers(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    rows = stamp_load_time(read_feed(spark, data_dir, CUSTOMERS).drop("file_name"), at)
    return clean_customers(current_rows(rows, CUSTOMERS))


def current_accounts(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    rows = stamp_load_time(read_feed(spark, data_dir, ACCOUNTS).drop("file_name"), at)
    return clean_accounts(current_rows(rows, ACCOUNTS))


def current_transactions(
    spark: SparkSession, data_dir: str, at: datetime | None = None
) -> DataFrame:
    rows = stamp_load_time(read_feed(spark, data_dir, TRANSACTIONS).drop("file_name"), at)
    return clean_transactions(current_rows(valid_transactions(rows), TRANSACTIONS))


def publish(df: DataFrame, label: str) -> DataFrame:
    """Overwrite the job's output table in a fresh shared folder and read it back."""
    spark = df.sparkSession
    path = new_workspace(spark, label)
    overwrite_table(df, path)
    return read_table(spark, path)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current customer table."""
    return publish(current_customers(spark, data_dir), "silver_customers")


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current account table."""
    return publish(current_accounts(spark, data_dir), "silver_accounts")


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current valid transaction table."""
    return publish(current_transactions(spark, data_dir), "silver_transactions")


# --- Result SQL (DuckDB dialect) over the feed tables -----------------------

# An event time parses only from 'YYYY-MM-DD H:M:S' text.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

MONEY_SQL = "TRY_CAST({c} AS DECIMAL(18,2))"


def _desc(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


CUSTOMER_ORDER_SQL = (
    EVENT_TIME_SQL.format(c="updated_at")
    + " DESC NULLS LAST, "
    + _desc(CUSTOMERS.values)
)
ACCOUNT_ORDER_SQL = _desc(ACCOUNTS.values)
TRANSACTION_ORDER_SQL = (
    f"coalesce({MONEY_SQL.format(c='amount')} > 0, false) DESC, " + _desc(TRANSACTIONS.values)
)

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id,
       trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name,
       lower(trim(email, ' ')) AS email,
       phone, city, country,
       {EVENT_TIME_SQL.format(c='updated_at')} AS updated_at,
       process_date,
       CAST(NULL AS TIMESTAMPTZ) AS ingestion_timestamp,
       concat_ws(' ', trim(first_name, ' '), trim(last_name, ' ')) AS full_name,
       CASE WHEN strpos(lower(trim(email, ' ')), '@') > 0
            THEN split_part(lower(trim(email, ' ')), '@', 2) END AS email_domain
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY process_date DESC, {CUSTOMER_ORDER_SQL}) AS rn
  FROM customer_feed WHERE customer_id IS NOT NULL
) WHERE rn = 1
"""

SILVER_ACCOUNTS_SQL = f"""
SELECT account_id, customer_id, account_type,
       {MONEY_SQL.format(c='balance')} AS balance,
       CASE WHEN regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN TRY_CAST(created_at AS DATE) END AS created_at,
       process_date,
       CAST(NULL AS TIMESTAMPTZ) AS ingestion_timestamp,
       CASE WHEN {MONEY_SQL.format(c='balance')} < 0 THEN 'OVERDRAWN' ELSE 'ACTIVE' END
         AS account_status
FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY process_date DESC, {ACCOUNT_ORDER_SQL}) AS rn
  FROM account_feed WHERE account_id IS NOT NULL
) WHERE rn = 1
"""

SILVER_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id, customer_id,
       {MONEY_SQL.format(c='amount')} AS amount,
       transaction_type, merchant, transaction_date, process_date,
       CAST(NULL AS TIMESTAMPTZ) AS ingestion_timestamp,
       {EVENT_TIME_SQL.format(c='transaction_date')} AS timestamp,
       CAST(year({EVENT_TIME_SQL.format(c='transaction_date')}) AS INTEGER) AS year,
       CAST(month({EVENT_TIME_SQL.format(c='transaction_date')}) AS INTEGER) AS month,
       CAST(day({EVENT_TIME_SQL.format(c='transaction_date')}) AS INTEGER) AS day
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY process_date DESC, {_desc(TRANSACTIONS.values)}) AS rn
  FROM transaction_feed
  WHERE transaction_id IS NOT NULL AND {MONEY_SQL.format(c='amount')} > 0
) WHERE rn = 1
"""


def with_silver(sql: str) -> str:
    """Prefix a query over the silver tables with their definitions as CTEs.

    A query that starts with its own ``WITH`` has its CTEs appended to these.
    """
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        body = "," + body[4:]
    else:
        body = "\n" + body
    return (
        f"WITH silver_customers AS ({SILVER_CUSTOMERS_SQL}),\n"
        f"silver_accounts AS ({SILVER_ACCOUNTS_SQL}),\n"
        f"silver_transactions AS ({SILVER_TRANSACTIONS_SQL}){body}"
    )
