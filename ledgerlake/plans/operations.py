"""Jobs that audit landed files and the operational logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.entities import ENTITIES, TRANSACTIONS
from ledgerlake.operators import integrity as ops
from ledgerlake.plans.current import (
    EVENT_TIME_SQL,
    MONEY_SQL,
    SILVER_ACCOUNTS_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_TRANSACTIONS_SQL,
    current_accounts,
    current_customers,
    current_transactions,
    publish,
)
from ledgerlake.sources.feeds import read_feed, read_landed_files, read_loaded_batches
from ledgerlake.sources.tables import read_table, write_partitions
from ledgerlake.sources.workspace import new_workspace


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, data_dir, e) for name, e in ENTITIES.items()}


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return quality figures for every landing file of the three feeds."""
    out = None
    for e in ENTITIES.values():
        part = ops.file_quality(read_feed(spark, data_dir, e), e)
        out = part if out is None else out.unionByName(part)
    return publish(out, "file_quality_report")


def quarantine_invalid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected landed transaction rows, by batch day, and return them."""
    rows = ops.quarantine_invalid(read_feed(spark, data_dir, TRANSACTIONS))
    path = new_workspace(spark, "quarantine_transactions")
    write_partitions(rows, path)
    return read_table(spark, path, rows.schema).select(*rows.columns)


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered again unchanged on more than one batch day."""
    return ops.resent_transactions(read_feed(spark, data_dir, TRANSACTIONS))


def colliding_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids that carry different transactions."""
    return ops.colliding_transaction_ids(read_feed(spark, data_dir, TRANSACTIONS))


def late_posting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed transactions per batch day and posting lag in days."""
    return ops.late_posting_summary(read_feed(spark, data_dir, TRANSACTIONS))


def file_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each landing file first arrived relative to its batch day."""
    return ops.file_arrival_delays(read_landed_files(spark, data_dir))


def empty_or_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced files without rows, and feed files never announced."""
    return ops.empty_or_missing_files(read_landed_files(spark, data_dir), _feeds(spark, data_dir))


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files not yet loaded into history, with their row counts."""
    return ops.unloaded_files(
        read_landed_files(spark, data_dir),
        read_loaded_batches(spark, data_dir),
        _feeds(spark, data_dir),
    )


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files loaded into history more than once."""
    return ops.duplicate_loads(read_loaded_batches(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed, staged, rejected and current per entity and batch day."""
    current = {
        "customers": current_customers,
        "accounts": current_accounts,
        "transactions": current_transactions,
    }
    out = None
    for name, e in ENTITIES.items():
        part = ops.layer_row_counts(
            read_feed(spark, data_dir, e), current[name](spark, data_dir), e
        )
        out = part if out is None else out.unionByName(part)
    return out


def new_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers first sent on each batch day."""
    return ops.new_customers_per_day(read_feed(spark, data_dir, ENTITIES["customers"]))


# --- Result SQL (DuckDB) ----------------------------------------------------

_TX_BAD = (
    f"NOT coalesce({MONEY_SQL.format(c='amount')} > 0, false) "
    f"OR {EVENT_TIME_SQL.format(c='transaction_date')} IS NULL"
)


def _quality_sql(entity: str, table: str, key: str, bad: str) -> str:
    return f"""
SELECT '{entity}' AS entity, file_name, any_value(process_date) AS process_date,
       count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} d
                                         WHERE d.file_name = f.file_name)) AS exact_repeats,
       count(*) FILTER (WHERE {key} IS NULL) AS null_keys,
       count({key}) - count(DISTINCT {key}) AS repeated_keys,
       count(*) FILTER (WHERE {bad}) AS bad_values
FROM {table} f GROUP BY file_name"""


FILE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        _quality_sql(
            "customers", "customer_feed", "customer_id",
            f"{EVENT_TIME_SQL.format(c='updated_at')} IS NULL",
        ),
        _quality_sql(
            "accounts", "account_feed", "account_id", f"{MONEY_SQL.format(c='balance')} IS NULL"
        ),
        _quality_sql("transactions", "transaction_feed", "transaction_id", _TX_BAD),
    ]
)

QUARANTINE_INVALID_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id, customer_id, amount, transaction_type, merchant,
       transaction_date, process_date, file_name,
       CASE WHEN transaction_id IS NULL THEN 'null_id'
            WHEN {MONEY_SQL.format(c='amount')} IS NULL THEN 'bad_amount'
            ELSE 'non_positive_amount' END AS reason
FROM transaction_feed
WHERE transaction_id IS NULL OR NOT coalesce({MONEY_SQL.format(c='amount')} > 0, false)
"""

RESENT_TRANSACTIONS_SQL = """
SELECT transaction_id, amount, transaction_date,
       min(process_date) AS first_process_date, max(process_date) AS last_process_date,
       count(DISTINCT process_date) AS process_days
FROM transaction_feed WHERE transaction_id IS NOT NULL
GROUP BY transaction_id, account_id, customer_id, amount, transaction_type, merchant,
         transaction_date
HAVING count(DISTINCT process_date) >= 2
"""

COLLIDING_TRANSACTION_IDS_SQL = """
SELECT transaction_id,
       count(DISTINCT (account_id, customer_id, amount, transaction_type, merchant,
                       transaction_date)) AS versions,
       count(*) AS rows, min(process_date) AS first_process_date,
       max(process_date) AS last_process_date
FROM transaction_feed WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING versions >= 2
"""

LATE_POSTING_SUMMARY_SQL = f"""
SELECT process_date,
       CAST(process_date - CAST({EVENT_TIME_SQL.format(c='transaction_date')} AS DATE) AS INTEGER)
         AS lag_days,
       count(*) AS rows
FROM (SELECT DISTINCT * FROM transaction_feed)
WHERE {EVENT_TIME_SQL.format(c='transaction_date')} IS NOT NULL
GROUP BY 1, 2
"""

FILE_ARRIVAL_DELAYS_SQL = """
SELECT file_name, any_value(entity) AS entity, any_value(process_date) AS process_date,
       min(arrived_at) AS first_arrived_at, count(*) AS notices,
       (epoch_us(min(arrived_at)) - epoch_us(CAST(any_value(process_date) + 1 AS TIMESTAMP)))
         / 3.6e9 AS delay_hours,
       (epoch_us(min(arrived_at)) - epoch_us(CAST(any_value(process_date) + 1 AS TIMESTAMP)))
         / 3.6e9 > 24 AS late
FROM landed_files GROUP BY file_name
"""

_FEED_FILES_SQL = """
SELECT file_name, 'customers' AS entity, any_value(process_date) AS process_date,
       count(*) AS rows FROM customer_feed GROUP BY file_name
UNION ALL
SELECT file_name, 'accounts', any_value(process_date), count(*) FROM account_feed
GROUP BY file_name
UNION ALL
SELECT file_name, 'transactions', any_value(process_date), count(*) FROM transaction_feed
GROUP BY file_name
"""

EMPTY_OR_MISSING_FILES_SQL = f"""
WITH feed_files AS ({_FEED_FILES_SQL}),
announced AS (SELECT file_name, any_value(entity) AS entity,
                     any_value(process_date) AS process_date
              FROM landed_files GROUP BY file_name)
SELECT a.file_name, a.entity, a.process_date, 'empty' AS status FROM announced a
WHERE NOT EXISTS (SELECT 1 FROM feed_files f
                  WHERE f.file_name = a.file_name AND f.entity = a.entity)
UNION ALL
SELECT f.file_name, f.entity, f.process_date, 'unannounced' FROM feed_files f
WHERE NOT EXISTS (SELECT 1 FROM announced a WHERE a.file_name = f.file_name)
"""

UNLOADED_FILES_SQL = f"""
WITH feed_files AS ({_FEED_FILES_SQL}),
announced AS (SELECT file_name, any_value(entity) AS entity,
                     any_value(process_date) AS process_date
              FROM landed_files GROUP BY file_name)
SELECT coalesce(a.file_name, f.file_name) AS file_name,
       coalesce(a.entity, f.entity) AS entity,
       coalesce(a.process_date, f.process_date) AS process_date,
       coalesce(f.rows, 0) AS rows,
       a.file_name IS NOT NULL AS announced
FROM announced a FULL OUTER JOIN feed_files f ON a.file_name = f.file_name
WHERE coalesce(a.file_name, f.file_name) NOT IN (SELECT file_name FROM loaded_batches)
"""

DUPLICATE_LOADS_SQL = """
SELECT file_name, any_value(entity) AS entity, any_value(process_date) AS process_date,
       count(*) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM loaded_batches GROUP BY file_name HAVING count(*) >= 2
"""

NEW_CUSTOMERS_PER_DAY_SQL = """
SELECT d.process_date, count(f.customer_id) AS new_customers
FROM (SELECT DISTINCT process_date FROM customer_feed) d
LEFT JOIN (SELECT customer_id, min(process_date) AS first_day FROM customer_feed
           WHERE customer_id IS NOT NULL GROUP BY 1) f ON f.first_day = d.process_date
GROUP BY 1
"""


def _layer_sql(entity: str, table: str, key: str, silver: str, bad: str) -> str:
    return f"""
SELECT '{entity}' AS entity, f.process_date, f.landed_rows, f.staged_rows, f.rejected_rows,
       coalesce(s.current_rows, 0) AS current_rows
FROM (SELECT process_date, count(*) AS landed_rows,
             count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) AS staged_rows,
             count(*) FILTER (WHERE {bad}) AS rejected_rows
      FROM {table} GROUP BY process_date) f
LEFT JOIN (SELECT process_date, count(*) AS current_rows FROM ({silver}) GROUP BY 1) s
  ON f.process_date = s.process_date"""


LAYER_ROW_COUNTS_SQL = " UNION ALL ".join(
    [
        _layer_sql("customers", "customer_feed", "customer_id", SILVER_CUSTOMERS_SQL,
                   "customer_id IS NULL"),
        _layer_sql("accounts", "account_feed", "account_id", SILVER_ACCOUNTS_SQL,
                   "account_id IS NULL"),
        _layer_sql("transactions", "transaction_feed", "transaction_id", SILVER_TRANSACTIONS_SQL,
                   f"transaction_id IS NULL OR NOT coalesce({MONEY_SQL.format(c='amount')} > 0, false)"),
    ]
)
