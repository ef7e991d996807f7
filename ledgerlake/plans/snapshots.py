"""Jobs over the daily snapshot history of customers and accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.entities import ACCOUNTS, CUSTOMERS
from ledgerlake.operators import snapshots as ops
from ledgerlake.operators.clean import clean_accounts, current_rows, stage, stamp_load_time
from ledgerlake.plans.batch import STAGED_ACCOUNTS_SQL, STAGED_CUSTOMERS_SQL
from ledgerlake.plans.current import (
    MONEY_SQL,
    SILVER_ACCOUNTS_SQL,
    SILVER_TRANSACTIONS_SQL,
    current_transactions,
    publish,
)
from ledgerlake.sources.feeds import read_feed


def _account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.account_snapshots(stage(read_feed(spark, data_dir, ACCOUNTS), ACCOUNTS))


def account_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of each account at each snapshot day, with the change since the last."""
    return ops.account_balance_history(_account_snapshots(spark, data_dir))


def account_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flip of an account between active and overdrawn."""
    return ops.account_status_transitions(_account_snapshots(spark, data_dir))


def account_owner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of an account's recorded owner between consecutive snapshots."""
    return ops.account_owner_changes(_account_snapshots(spark, data_dir))


def daily_balance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily balance per account through the last batch day."""
    feed = read_feed(spark, data_dir, ACCOUNTS)
    last_day = feed.select(F.max("process_date")).scalar()
    return ops.daily_balance_series(ops.account_snapshots(stage(feed, ACCOUNTS)), last_day)


def daily_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account balance report as it stood after each calendar day."""
    feed = read_feed(spark, data_dir, ACCOUNTS)
    last_day = feed.select(F.max("process_date")).scalar()
    return ops.daily_balance_summary(ops.account_snapshots(stage(feed, ACCOUNTS)), last_day)


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement per account, with the balance change that its transactions do not explain."""
    feed = read_feed(spark, data_dir, ACCOUNTS)
    last_day = feed.select(F.max("process_date")).scalar()
    snapshots = ops.account_snapshots(stage(feed, ACCOUNTS))
    return ops.monthly_account_statements(snapshots, current_transactions(spark, data_dir), last_day)


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return customer versions with validity dates."""
    staged = stage(read_feed(spark, data_dir, CUSTOMERS), CUSTOMERS)
    return publish(ops.customer_history_scd2(ops.customer_snapshots(staged)), "customer_history")


def accounts_as_of(spark: SparkSession, data_dir: str, day: date = date(2024, 3, 31)) -> DataFrame:
    """The current-account table as it stood after batch day ``day``.

    The day filter reaches the Parquet scan, so later snapshots are not read.
    """
    rows = read_feed(spark, data_dir, ACCOUNTS).filter(F.col("process_date") <= F.lit(day))
    return clean_accounts(current_rows(stamp_load_time(rows.drop("file_name")), ACCOUNTS))


# --- Result SQL (DuckDB) ----------------------------------------------------

_SNAPSHOTS_SQL = f"""
snapshots AS (
  SELECT account_id, customer_id, process_date,
         {MONEY_SQL.format(c='balance')} AS balance,
         CASE WHEN {MONEY_SQL.format(c='balance')} < 0 THEN 'OVERDRAWN' ELSE 'ACTIVE' END
           AS account_status
  FROM ({STAGED_ACCOUNTS_SQL}) WHERE account_id IS NOT NULL)
"""

ACCOUNT_BALANCE_HISTORY_SQL = f"""
WITH {_SNAPSHOTS_SQL}
SELECT account_id, process_date, balance, account_status,
       lag(process_date) OVER w AS previous_process_date,
       lag(balance) OVER w AS previous_balance,
       CAST(balance - lag(balance) OVER w AS DECIMAL(19,2)) AS balance_change
FROM snapshots WINDOW w AS (PARTITION BY account_id ORDER BY process_date)
"""

ACCOUNT_STATUS_TRANSITIONS_SQL = f"""
WITH {_SNAPSHOTS_SQL}
SELECT account_id, process_date, from_status, account_status AS to_status, balance
FROM (SELECT *, lag(account_status) OVER (PARTITION BY account_id ORDER BY process_date)
                  AS from_status FROM snapshots)
WHERE from_status IS NOT NULL AND from_status <> account_status
"""

ACCOUNT_OWNER_CHANGES_SQL = f"""
WITH {_SNAPSHOTS_SQL}
SELECT account_id, process_date, previous_customer_id, customer_id
FROM (SELECT *, lag(customer_id) OVER w AS previous_customer_id,
             row_number() OVER w AS n
      FROM snapshots WINDOW w AS (PARTITION BY account_id ORDER BY process_date))
WHERE n > 1 AND customer_id IS DISTINCT FROM previous_customer_id
"""

DAILY_BALANCE_SERIES_SQL = f"""
WITH {_SNAPSHOTS_SQL},
ranges AS (
  SELECT *, coalesce(lead(process_date) OVER (PARTITION BY account_id ORDER BY process_date)
                     - 1, (SELECT max(process_date) FROM account_feed)) AS until
  FROM snapshots)
SELECT account_id, CAST(d AS DATE) AS balance_date, process_date AS snapshot_date,
       balance, account_status
FROM ranges, LATERAL (SELECT unnest(generate_series(CAST(process_date AS TIMESTAMP),
                                                    CAST(until AS TIMESTAMP),
                                                    INTERVAL 1 DAY)) AS d)
"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH snapshots AS (
  SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
         lower(trim(email, ' ')) AS email, phone, city, country, process_date
  FROM ({STAGED_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL),
marked AS (
  SELECT *, row_number() OVER w AS n,
         (first_name IS NOT DISTINCT FROM lag(first_name) OVER w
          AND last_name IS NOT DISTINCT FROM lag(last_name) OVER w
          AND email IS NOT DISTINCT FROM lag(email) OVER w
          AND phone IS NOT DISTINCT FROM lag(phone) OVER w
          AND city IS NOT DISTINCT FROM lag(city) OVER w
          AND country IS NOT DISTINCT FROM lag(country) OVER w) AS same
  FROM snapshots WINDOW w AS (PARTITION BY customer_id ORDER BY process_date))
SELECT customer_id, first_name, last_name, email, phone, city, country,
       process_date AS valid_from,
       lead(process_date) OVER (PARTITION BY customer_id ORDER BY process_date) AS valid_to,
       lead(process_date) OVER (PARTITION BY customer_id ORDER BY process_date) IS NULL
         AS is_current
FROM marked WHERE n = 1 OR NOT same
"""

ACCOUNTS_AS_OF_SQL = SILVER_ACCOUNTS_SQL.replace(
    "FROM account_feed WHERE account_id IS NOT NULL",
    "FROM account_feed WHERE account_id IS NOT NULL AND process_date <= DATE '2024-03-31'",
)

DAILY_BALANCE_SUMMARY_SQL = f"""
WITH {_SNAPSHOTS_SQL.replace("SELECT account_id, customer_id, process_date,",
                             "SELECT account_id, customer_id, account_type, process_date,")},
ranges AS (
  SELECT *, coalesce(lead(process_date) OVER (PARTITION BY account_id ORDER BY process_date)
                     - 1, (SELECT max(process_date) FROM account_feed)) AS until
  FROM snapshots),
days AS (
  SELECT *, CAST(d AS DATE) AS balance_date
  FROM ranges, LATERAL (SELECT unnest(generate_series(CAST(process_date AS TIMESTAMP),
                                                      CAST(until AS TIMESTAMP),
                                                      INTERVAL 1 DAY)) AS d))
SELECT balance_date, account_type, account_status, count(account_id) AS total_accounts,
       CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
       CAST(sum(balance) AS DOUBLE) / nullif(count(balance), 0) AS avg_balance,
       max(balance) AS max_balance, min(balance) AS min_balance
FROM days GROUP BY 1, 2, 3
"""

MONTHLY_ACCOUNT_STATEMENTS_SQL = f"""
WITH {_SNAPSHOTS_SQL},
months AS (
  SELECT account_id, CAST(unnest(generate_series(
           CAST(date_trunc('month', min(process_date)) AS TIMESTAMP),
           CAST((SELECT max(process_date) FROM account_feed) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM snapshots GROUP BY account_id),
balances AS (
  SELECT m.account_id, m.month,
         (SELECT s.balance FROM snapshots s WHERE s.account_id = m.account_id AND s.process_date < m.month
          ORDER BY s.process_date DESC LIMIT 1) AS opening_balance,
         (SELECT s.balance FROM snapshots s
          WHERE s.account_id = m.account_id AND s.process_date < m.month + INTERVAL 1 MONTH
          ORDER BY s.process_date DESC LIMIT 1) AS closing_balance
  FROM months m),
moved AS (
  SELECT account_id, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS transactions,
         coalesce(sum(amount) FILTER (lower(transaction_type) = 'credit'), 0) AS credits,
         coalesce(sum(amount) FILTER (lower(transaction_type) = 'debit'), 0) AS debits
  FROM ({SILVER_TRANSACTIONS_SQL}) WHERE timestamp IS NOT NULL GROUP BY 1, 2)
SELECT b.account_id, b.month, opening_balance, closing_balance, coalesce(transactions, 0) AS transactions,
       CAST(coalesce(credits, 0) AS DECIMAL(28,2)) AS credits, CAST(coalesce(debits, 0) AS DECIMAL(28,2)) AS debits,
       CAST(closing_balance - opening_balance - coalesce(credits, 0) + coalesce(debits, 0) AS DECIMAL(30,2)) AS unexplained
FROM balances b LEFT JOIN moved m ON b.account_id = m.account_id AND b.month = m.month
"""
