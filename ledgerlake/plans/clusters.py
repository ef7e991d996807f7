"""Jobs: find current customers that are probably one person, and merge them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import clusters as ops
from ledgerlake.operators.reports import customer_account_360
from ledgerlake.plans.current import (
    current_accounts,
    current_customers,
    current_transactions,
    publish,
    with_silver,
)


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked by a shared email or phone, directly or through others."""
    return ops.duplicate_customer_clusters(current_customers(spark, data_dir))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person, with the accounts and transactions of all their customer ids.

    Writes the table that maps every customer_id to its person_id.
    """
    customers = publish(current_customers(spark, data_dir), "silver_customers")
    persons = publish(ops.customer_persons(customers, ops.duplicate_customer_clusters(customers)), "customer_persons")
    view = customer_account_360(customers, current_accounts(spark, data_dir), current_transactions(spark, data_dir))
    return ops.merge_customers(view, persons)


# --- Result SQL (DuckDB): reachability by recursion, fine for small tables --------

DUPLICATE_CUSTOMER_CLUSTERS_SQL = "WITH RECURSIVE " + with_silver("""
WITH contacts AS (
  SELECT customer_id, 'e:' || email AS contact FROM silver_customers WHERE email LIKE '%@%'
  UNION
  SELECT customer_id, 'p:' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10)
  FROM silver_customers WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
),
edges AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
  FROM contacts a JOIN contacts b ON a.contact = b.contact
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS customer_id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2
""")[len("WITH "):]

_LATEST_SQL = ", ".join(
    f"first({c} ORDER BY process_date DESC, updated_at DESC NULLS LAST, v.customer_id) FILTER ({c} IS NOT NULL) AS {c}"
    for c in ops.IDENTITY
)

MERGE_DUPLICATE_CUSTOMERS_SQL = DUPLICATE_CUSTOMER_CLUSTERS_SQL.replace("SELECT src AS customer_id", """,
clusters AS (SELECT src AS customer_id""") + f"""),
accounts AS (SELECT customer_id, count(*) AS n, sum(balance) AS total FROM silver_accounts GROUP BY 1),
transactions AS (SELECT customer_id, count(*) AS n, sum(amount) AS total FROM silver_transactions GROUP BY 1)
SELECT coalesce(cluster_id, v.customer_id) AS person_id, count(*) AS customers, {_LATEST_SQL},
       CAST(sum(a.n) AS BIGINT) AS total_accounts, CAST(sum(a.total) AS DECIMAL(28,2)) AS total_balance,
       CAST(sum(t.n) AS BIGINT) AS total_transactions, CAST(sum(t.total) AS DECIMAL(28,2)) AS total_transaction_amount
FROM silver_customers v LEFT JOIN clusters c ON v.customer_id = c.customer_id
LEFT JOIN accounts a ON v.customer_id = a.customer_id
LEFT JOIN transactions t ON v.customer_id = t.customer_id
GROUP BY 1
"""
