"""Jobs over the current tables: activity, merchants, top-k, alerts and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import activity as ops
from ledgerlake.plans.current import (
    current_accounts,
    current_customers,
    current_transactions,
    with_silver,
)


def daily_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transaction count and turnover per event day and transaction type."""
    return ops.daily_transaction_summary(current_transactions(spark, data_dir))


def monthly_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: count, turnover, mean, largest amount and accounts used."""
    return ops.monthly_customer_activity(current_transactions(spark, data_dir))


def merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, case and outer spaces ignored: count, turnover, mean, customers."""
    return ops.merchant_summary(current_transactions(spark, data_dir))


def top_merchants_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty merchants with the highest valid turnover."""
    return ops.top_merchants_by_turnover(current_transactions(spark, data_dir), 20)


def top_customers_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the highest valid turnover, with their names."""
    return ops.top_customers_by_turnover(
        current_transactions(spark, data_dir), current_customers(spark, data_dir), 100
    )


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transaction count and turnover by hour of day and type."""
    return ops.hourly_activity_profile(current_transactions(spark, data_dir))


def customer_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last transaction time, active days and count per customer."""
    return ops.customer_activity_span(current_transactions(spark, data_dir))


def customer_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in minus money out per customer."""
    return ops.customer_net_flow(current_transactions(spark, data_dir))


def rolling_7day_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and active day: turnover over the seven days ending that day."""
    return ops.rolling_7day_turnover(current_transactions(spark, data_dir))


def velocity_alerts(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Account-hours with at least ``threshold`` valid transactions."""
    return ops.velocity_alerts(current_transactions(spark, data_dir), threshold)


def large_transactions(
    spark: SparkSession, data_dir: str, threshold: str = "10000.00"
) -> DataFrame:
    """Valid transactions at or above ``threshold`` with the customer's name."""
    return ops.large_transactions(
        current_transactions(spark, data_dir), current_customers(spark, data_dir), threshold
    )


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts without a valid transaction in the last 30 days of activity."""
    return ops.dormant_accounts(
        current_accounts(spark, data_dir), current_transactions(spark, data_dir), 30
    )


def owner_mismatch_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions whose customer is not the current owner of their account."""
    return ops.owner_mismatch_transactions(
        current_transactions(spark, data_dir), current_accounts(spark, data_dir)
    )


def email_domain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per email domain."""
    return ops.email_domain_distribution(current_customers(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first transacted in a given week, how many are active in each later week."""
    return ops.customer_retention_cohorts(current_transactions(spark, data_dir))


def turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard extract: turnover by month, city, account type and transaction type, with every subtotal."""
    return ops.turnover_cube(
        current_transactions(spark, data_dir), current_customers(spark, data_dir), current_accounts(spark, data_dir)
    )


# --- Result SQL (DuckDB) ----------------------------------------------------

DAILY_TRANSACTION_SUMMARY_SQL = with_silver("""
SELECT CAST(timestamp AS DATE) AS event_date, transaction_type,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM silver_transactions GROUP BY 1, 2
""")

MONTHLY_CUSTOMER_ACTIVITY_SQL = with_silver("""
SELECT customer_id, year, month, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
       max(amount) AS max_amount, count(DISTINCT account_id) AS accounts
FROM silver_transactions
WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3
""")

MERCHANT_SUMMARY_SQL = with_silver("""
SELECT lower(trim(merchant, ' ')) AS merchant_key, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
       count(DISTINCT customer_id) AS customers
FROM silver_transactions WHERE merchant IS NOT NULL GROUP BY 1
""")

TOP_MERCHANTS_BY_TURNOVER_SQL = with_silver("""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, merchant_key) AS INTEGER) AS rank,
       merchant_key, total_amount, transactions
FROM (
  SELECT lower(trim(merchant, ' ')) AS merchant_key,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS transactions
  FROM silver_transactions WHERE merchant IS NOT NULL GROUP BY 1
) QUALIFY rank <= 20
""")

TOP_CUSTOMERS_BY_TURNOVER_SQL = with_silver("""
SELECT r.rank, r.customer_id, r.total_amount, r.transactions, c.full_name
FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank,
         customer_id, total_amount, transactions
  FROM (
    SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
           count(*) AS transactions
    FROM silver_transactions WHERE customer_id IS NOT NULL GROUP BY 1
  ) QUALIFY rank <= 100
) r LEFT JOIN silver_customers c ON r.customer_id = c.customer_id
""")

HOURLY_ACTIVITY_PROFILE_SQL = with_silver("""
SELECT CAST(hour(timestamp) AS INTEGER) AS hour_of_day, transaction_type,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM silver_transactions WHERE timestamp IS NOT NULL GROUP BY 1, 2
""")

CUSTOMER_ACTIVITY_SPAN_SQL = with_silver("""
SELECT customer_id, count(*) AS transactions,
       min(timestamp) AS first_transaction_at, max(timestamp) AS last_transaction_at,
       count(DISTINCT CAST(timestamp AS DATE)) AS active_days
FROM silver_transactions WHERE customer_id IS NOT NULL GROUP BY 1
""")

CUSTOMER_NET_FLOW_SQL = with_silver("""
SELECT customer_id,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(transaction_type) = 'credit'), 0)
            AS DECIMAL(28,2)) AS credits,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(transaction_type) = 'debit'), 0)
            AS DECIMAL(28,2)) AS debits,
       CAST(credits - debits AS DECIMAL(29,2)) AS net_flow
FROM silver_transactions
WHERE customer_id IS NOT NULL AND lower(transaction_type) IN ('credit', 'debit')
GROUP BY 1
""")

ROLLING_7DAY_TURNOVER_SQL = with_silver("""
WITH daily AS (
  SELECT account_id, CAST(timestamp AS DATE) AS event_date, count(*) AS day_transactions,
         CAST(sum(amount) AS DECIMAL(28,2)) AS day_amount
  FROM silver_transactions WHERE timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT d.account_id, d.event_date, d.day_transactions, d.day_amount,
       (SELECT sum(w.day_transactions) FROM daily w
         WHERE w.account_id IS NOT DISTINCT FROM d.account_id
           AND w.event_date BETWEEN d.event_date - 6 AND d.event_date) AS window_transactions,
       (SELECT CAST(sum(w.day_amount) AS DECIMAL(28,2)) FROM daily w
         WHERE w.account_id IS NOT DISTINCT FROM d.account_id
           AND w.event_date BETWEEN d.event_date - 6 AND d.event_date) AS window_amount
FROM daily d
""")

VELOCITY_ALERTS_SQL = with_silver("""
SELECT account_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM silver_transactions WHERE timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20
""")

LARGE_TRANSACTIONS_SQL = with_silver("""
SELECT t.transaction_id, t.account_id, t.customer_id, t.amount, t.transaction_type,
       t.timestamp, c.full_name
FROM silver_transactions t LEFT JOIN silver_customers c ON t.customer_id = c.customer_id
WHERE t.amount >= 10000.00
""")

DORMANT_ACCOUNTS_SQL = with_silver("""
WITH m AS (SELECT max(CAST(timestamp AS DATE)) AS last_day FROM silver_transactions),
per_account AS (
  SELECT account_id, max(timestamp) AS last_transaction_at,
         bool_or(coalesce(CAST(timestamp AS DATE) BETWEEN (SELECT last_day FROM m) - 29
                          AND (SELECT last_day FROM m), false)) AS recent
  FROM silver_transactions GROUP BY 1
)
SELECT a.account_id, a.customer_id, a.account_type, a.balance, a.account_status,
       p.last_transaction_at
FROM silver_accounts a LEFT JOIN per_account p ON a.account_id = p.account_id
WHERE NOT coalesce(p.recent, false)
""")

OWNER_MISMATCH_TRANSACTIONS_SQL = with_silver("""
SELECT t.transaction_id, t.account_id, t.customer_id AS transaction_customer_id,
       a.customer_id AS account_customer_id, t.amount
FROM silver_transactions t JOIN silver_accounts a ON t.account_id = a.account_id
WHERE t.customer_id IS NOT NULL AND a.customer_id IS DISTINCT FROM t.customer_id
""")

EMAIL_DOMAIN_DISTRIBUTION_SQL = with_silver("""
SELECT email_domain, count(*) AS customers FROM silver_customers GROUP BY 1
""")

CUSTOMER_RETENTION_COHORTS_SQL = with_silver("""
WITH weeks AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', timestamp) AS DATE) AS week
  FROM silver_transactions WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL),
firsts AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
cohorts AS (
  SELECT cohort_week, count(*) AS cohort_customers,
         unnest(range(0, CAST(((SELECT max(week) FROM weeks) - cohort_week) / 7 AS INTEGER) + 1)) AS weeks_later
  FROM firsts GROUP BY 1)
SELECT c.cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_customers,
       count(w.customer_id) AS active_customers, count(w.customer_id) / cohort_customers AS retention
FROM cohorts c
LEFT JOIN (firsts f JOIN weeks w ON f.customer_id = w.customer_id)
  ON f.cohort_week = c.cohort_week AND w.week = c.cohort_week + CAST(7 * weeks_later AS INTEGER)
GROUP BY 1, 2, 3
""")

TURNOVER_CUBE_SQL = with_silver("""
WITH facts AS (
  SELECT CAST(date_trunc('month', t.timestamp) AS DATE) AS month, lower(trim(c.city, ' ')) AS city,
         lower(trim(a.account_type, ' ')) AS account_type,
         lower(trim(t.transaction_type, ' ')) AS transaction_type, t.amount, t.customer_id
  FROM silver_transactions t
  LEFT JOIN silver_customers c ON t.customer_id = c.customer_id
  LEFT JOIN silver_accounts a ON t.account_id = a.account_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(city) = 0 THEN 'city' END,
                 CASE WHEN grouping(account_type) = 0 THEN 'account_type' END,
                 CASE WHEN grouping(transaction_type) = 0 THEN 'transaction_type' END) AS grouped_by,
       month, city, account_type, transaction_type, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(DISTINCT customer_id) AS customers
FROM facts GROUP BY CUBE (month, city, account_type, transaction_type)
""")
