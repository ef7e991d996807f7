"""The report jobs: read the feeds of a data folder, build the current tables,
write each report table and return it.

Orphans and the reconciliation check live here too, because they explain the
gaps between the reports: orphan accounts count in the balance report but
not in the customer view, and orphan transactions count in the type report
but not in the customer view.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import reports as ops
from ledgerlake.operators.joins import join_splitting_hot_keys
from ledgerlake.sources.tables import checkpoint
from ledgerlake.plans.current import (
    current_accounts,
    current_customers,
    current_transactions,
    publish,
    with_silver,
)


def account_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: accounts and balance statistics per account type and status."""
    return publish(
        ops.account_balance_summary(current_accounts(spark, data_dir)), "account_balance_summary"
    )


def account_balance_summary_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance report with case and outer spaces of the account type ignored."""
    return ops.account_balance_summary_folded(current_accounts(spark, data_dir))


def transaction_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: valid transactions and amount statistics per transaction type."""
    return publish(
        ops.transaction_type_summary(current_transactions(spark, data_dir)),
        "transaction_type_summary",
    )


def transaction_type_summary_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type report with case and outer spaces of the type ignored."""
    return ops.transaction_type_summary_folded(current_transactions(spark, data_dir))


def customer_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: activity per customer id seen in valid transactions, with identity."""
    return publish(
        ops.customer_transaction_summary(
            current_customers(spark, data_dir), current_transactions(spark, data_dir)
        ),
        "customer_transaction_summary",
    )


def customer_account_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: every current customer with account and transaction totals."""
    return publish(
        ops.customer_account_360(
            current_customers(spark, data_dir),
            current_accounts(spark, data_dir),
            current_transactions(spark, data_dir),
        ),
        "customer_account_360",
    )


def orphan_accounts_of(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts whose owner is NULL or not a current customer (exact text)."""
    return join_splitting_hot_keys(
        accounts, customers.select("customer_id"), "customer_id", "left_anti", ["account_id"]
    ).select(
        "account_id", "customer_id", "account_type", "balance", "account_status"
    )


def orphan_transactions_of(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose customer is NULL or not a current customer, with the reason."""
    known = customers.select("customer_id")
    return (
        join_splitting_hot_keys(transactions, known, "customer_id", "left_anti", ["transaction_id"])
        .withColumn(
            "reason",
            F.when(F.col("customer_id").isNull(), "null_customer").otherwise("unknown_customer"),
        )
        .select("transaction_id", "account_id", "customer_id", "amount", "process_date", "reason")
    )


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts whose owner is not a known current customer."""
    return orphan_accounts_of(current_accounts(spark, data_dir), current_customers(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid transactions whose customer is missing or unknown."""
    return orphan_transactions_of(
        current_transactions(spark, data_dir), current_customers(spark, data_dir)
    )


class ReconciliationError(AssertionError):
    """Report totals do not equal the customer view totals plus orphan totals."""


def reconcile(
    balance_report: DataFrame,
    type_report: DataFrame,
    view: DataFrame,
    orphan_accts: DataFrame,
    orphan_txns: DataFrame,
) -> DataFrame:
    """Two rows, 'balance' and 'transaction_amount': report, view and orphan totals
    and their difference, which is zero on correct reports."""
    money = "decimal(38,2)"
    parts = [
        ("balance", "report_total", balance_report, "total_balance"),
        ("balance", "view_total", view, "total_balance"),
        ("balance", "orphan_total", orphan_accts, "balance"),
        ("transaction_amount", "report_total", type_report, "total_amount"),
        ("transaction_amount", "view_total", view, "total_transaction_amount"),
        ("transaction_amount", "orphan_total", orphan_txns, "amount"),
    ]
    # Each part is a one-row global aggregate (partial sums per task, then one
    # final row); stacking them and pivoting by a conditional sum needs no join.
    stacked = None
    for measure, kind, df, c in parts:
        one = df.agg(F.sum(F.col(c).cast(money)).alias("value")).select(
            F.lit(measure).alias("measure"), F.lit(kind).alias("kind"), "value"
        )
        stacked = one if stacked is None else stacked.unionByName(one)

    def pick(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0)).cast(
            money
        )

    out = stacked.groupBy("measure").agg(
        pick("report_total").alias("report_total"),
        pick("view_total").alias("view_total"),
        pick("orphan_total").alias("orphan_total"),
    )
    return out.withColumn(
        "difference",
        (F.col("report_total") - F.col("view_total") - F.col("orphan_total")).cast(money),
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the reports and fail when a difference is not zero.

    Each side is a single-row global aggregate, so the result is two rows
    whatever the data size; it is collected only to run the check. The three
    current tables feed several sides each, so they are materialized once.
    """
    customers = checkpoint(current_customers(spark, data_dir))
    accounts = checkpoint(current_accounts(spark, data_dir))
    transactions = checkpoint(current_transactions(spark, data_dir))
    result = publish(
        reconcile(
            ops.account_balance_summary(accounts),
            ops.transaction_type_summary(transactions),
            ops.customer_account_360(customers, accounts, transactions),
            orphan_accounts_of(accounts, customers),
            orphan_transactions_of(transactions, customers),
        ),
        "report_reconciliation",
    )
    bad = [r for r in result.collect() if r["difference"] != Decimal("0.00")]
    if bad:
        raise ReconciliationError(f"reports do not reconcile: {bad}")
    return result


# --- Result SQL (DuckDB) ----------------------------------------------------

ACCOUNT_BALANCE_SUMMARY_SQL = with_silver("""
SELECT account_type, account_status,
       count(account_id) AS total_accounts,
       CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
       CAST(sum(balance) AS DOUBLE) / nullif(count(balance), 0) AS avg_balance,
       max(balance) AS max_balance, min(balance) AS min_balance
FROM silver_accounts GROUP BY account_type, account_status
""")

ACCOUNT_BALANCE_SUMMARY_FOLDED_SQL = with_silver("""
SELECT upper(trim(account_type, ' ')) AS account_type, account_status,
       count(account_id) AS total_accounts,
       CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
       CAST(sum(balance) AS DOUBLE) / nullif(count(balance), 0) AS avg_balance,
       max(balance) AS max_balance, min(balance) AS min_balance
FROM silver_accounts GROUP BY 1, 2
""")

TRANSACTION_TYPE_SUMMARY_SQL = with_silver("""
SELECT transaction_type,
       count(transaction_id) AS total_transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
       max(amount) AS max_amount
FROM silver_transactions GROUP BY transaction_type
""")

TRANSACTION_TYPE_SUMMARY_FOLDED_SQL = with_silver("""
SELECT lower(trim(transaction_type, ' ')) AS transaction_type,
       count(transaction_id) AS total_transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
       max(amount) AS max_amount
FROM silver_transactions GROUP BY 1
""")

CUSTOMER_TRANSACTION_SUMMARY_SQL = with_silver("""
SELECT t.customer_id, t.total_transactions, t.total_transaction_amount,
       t.avg_transaction_amount, t.max_transaction_amount,
       c.first_name, c.last_name, c.email, c.full_name
FROM (
  SELECT customer_id, count(transaction_id) AS total_transactions,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total_transaction_amount,
         CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_transaction_amount,
         max(amount) AS max_transaction_amount
  FROM silver_transactions GROUP BY customer_id
) t LEFT JOIN silver_customers c ON t.customer_id = c.customer_id
""")

CUSTOMER_ACCOUNT_360_SQL = with_silver("""
SELECT c.*, a.total_accounts, a.total_balance, a.avg_balance,
       t.total_transactions, t.total_transaction_amount, t.avg_transaction_amount
FROM silver_customers c
LEFT JOIN (
  SELECT customer_id, count(account_id) AS total_accounts,
         CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
         CAST(sum(balance) AS DOUBLE) / nullif(count(balance), 0) AS avg_balance
  FROM silver_accounts GROUP BY customer_id
) a ON c.customer_id = a.customer_id
LEFT JOIN (
  SELECT customer_id, count(transaction_id) AS total_transactions,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total_transaction_amount,
         CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_transaction_amount
  FROM silver_transactions GROUP BY customer_id
) t ON c.customer_id = t.customer_id
""")

ORPHAN_ACCOUNTS_SQL = with_silver("""
SELECT a.account_id, a.customer_id, a.account_type, a.balance, a.account_status
FROM silver_accounts a
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = a.customer_id)
""")

ORPHAN_TRANSACTIONS_SQL = with_silver("""
SELECT t.transaction_id, t.account_id, t.customer_id, t.amount, t.process_date,
       CASE WHEN t.customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM silver_transactions t
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = t.customer_id)
""")

REPORT_RECONCILIATION_SQL = with_silver("""
SELECT 'balance' AS measure,
       CAST(coalesce((SELECT sum(balance) FROM silver_accounts), 0) AS DECIMAL(38,2)) AS report_total,
       CAST(coalesce((SELECT sum(a.balance) FROM silver_accounts a
                      WHERE a.customer_id IN (SELECT customer_id FROM silver_customers)), 0)
            AS DECIMAL(38,2)) AS view_total,
       CAST(coalesce((SELECT sum(a.balance) FROM silver_accounts a
                      WHERE a.customer_id IS NULL OR a.customer_id NOT IN
                        (SELECT customer_id FROM silver_customers)), 0)
            AS DECIMAL(38,2)) AS orphan_total,
       CAST(0 AS DECIMAL(38,2)) AS difference
UNION ALL
SELECT 'transaction_amount',
       CAST(coalesce((SELECT sum(amount) FROM silver_transactions), 0) AS DECIMAL(38,2)),
       CAST(coalesce((SELECT sum(t.amount) FROM silver_transactions t
                      WHERE t.customer_id IN (SELECT customer_id FROM silver_customers)), 0)
            AS DECIMAL(38,2)),
       CAST(coalesce((SELECT sum(t.amount) FROM silver_transactions t
                      WHERE t.customer_id IS NULL OR t.customer_id NOT IN
                        (SELECT customer_id FROM silver_customers)), 0) AS DECIMAL(38,2)),
       CAST(0 AS DECIMAL(38,2))
""")
