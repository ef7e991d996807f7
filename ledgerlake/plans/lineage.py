"""The customer 360 view over time and back to its sources.

``publish_customer_changes`` gives what changed in the view between two batch days,
for systems that keep a copy of it; ``trace_customer_view`` names the landing files
behind every customer's row, to see whom a bad file affects.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity
from ledgerlake.operators.clean import SILVER_BUILDERS, stamp_load_time, valid_transactions
from ledgerlake.operators.dedup import across_days_order, keep_first
from ledgerlake.operators.reports import customer_account_360
from ledgerlake.plans.current import (
    ACCOUNT_ORDER_SQL,
    CUSTOMER_ORDER_SQL,
    MONEY_SQL,
    TRANSACTION_ORDER_SQL,
    publish,
)
from ledgerlake.plans.reports import CUSTOMER_ACCOUNT_360_SQL
from ledgerlake.sources.feeds import read_feed


def customer_view_as_of(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """The customer 360 view from the rows of batch days up to ``day`` only."""

    def current(entity: Entity) -> DataFrame:
        rows = read_feed(spark, data_dir, entity).filter(F.col("process_date") <= F.lit(day))
        return SILVER_BUILDERS[entity.name](stamp_load_time(rows.drop("file_name")))

    return customer_account_360(current(CUSTOMERS), current(ACCOUNTS), current(TRANSACTIONS))


def customer_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows to insert, update and delete that turn the view ``before`` into ``after``.

    Both have one row per customer_id. The load time is no part of the comparison or
    of the result; NULL equals NULL. A deleted customer keeps its last values.
    """
    columns = [c for c in after.columns if c != "ingestion_timestamp"]
    old = before.select("customer_id", F.struct(*columns).alias("old"))
    new = after.select("customer_id", F.struct(*columns).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(~F.col("old").eqNullSafe(F.col("new")), "update")
    )
    return (
        old.join(new, "customer_id", "full")
        .select(change.alias("change"), F.coalesce("new", "old").alias("row"))
        .filter(F.col("change").isNotNull())
        .select("change", "row.*")
    )


def publish_customer_changes(
    spark: SparkSession, data_dir: str, since: date = date(2024, 4, 23), until: date = date(2024, 4, 30)
) -> DataFrame:
    """Write and return what changed in the customer 360 view between two batch days."""
    before, after = (customer_view_as_of(spark, data_dir, day) for day in (since, until))
    return publish(customer_changes(before, after), "customer_changes")


def current_row_files(rows: DataFrame, entity: Entity) -> DataFrame:
    """(customer_id, file_name) of every current row of ``entity``, from landed ``rows``.

    Rows tie in the order of survivors only when all their columns are equal; the
    first file name then decides, so one pass finds both the row and its file.
    """
    rows = valid_transactions(rows) if entity is TRANSACTIONS else rows.filter(F.col(entity.key).isNotNull())
    order = [*across_days_order(entity), F.col("file_name")]
    return keep_first(rows, [entity.key], order).select("customer_id", "file_name")


def trace_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer of the 360 view, entity and landing file: the current rows that come from the file."""
    feeds = {name: read_feed(spark, data_dir, entity) for name, entity in ENTITIES.items()}
    known = feeds[CUSTOMERS.name].select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()

    def files(entity: Entity) -> DataFrame:
        # Counted before the join: a customer with very many transactions has few files.
        counted = current_row_files(feeds[entity.name], entity).groupBy("customer_id", "file_name").agg(
            F.count(F.lit(1)).alias("rows")
        )
        return counted.select("customer_id", F.lit(entity.name).alias("entity"), "file_name", "rows")

    found = reduce(DataFrame.unionByName, map(files, ENTITIES.values()))
    return found.join(known, "customer_id", "left_semi")


# --- Result SQL (DuckDB) ----------------------------------------------------


def _view_as_of_sql(day: str) -> str:
    sql = CUSTOMER_ACCOUNT_360_SQL
    for entity in ENTITIES.values():
        feed = entity.feed_table
        sql = sql.replace(f"FROM {feed}", f"FROM (SELECT * FROM {feed} WHERE process_date <= DATE '{day}')")
    return f"SELECT * EXCLUDE (ingestion_timestamp) FROM ({sql})"


PUBLISH_CUSTOMER_CHANGES_SQL = f"""
WITH a AS ({_view_as_of_sql('2024-04-23')}), b AS ({_view_as_of_sql('2024-04-30')}),
added AS (SELECT * FROM b EXCEPT SELECT * FROM a), gone AS (SELECT * FROM a EXCEPT SELECT * FROM b)
SELECT CASE WHEN customer_id IN (SELECT customer_id FROM a) THEN 'update' ELSE 'insert' END AS change, *
FROM added
UNION ALL
SELECT 'delete', * FROM gone WHERE customer_id NOT IN (SELECT customer_id FROM b)
"""


def _files_sql(entity: Entity, order: str, valid: str) -> str:
    columns = ", ".join(entity.columns)
    same = " AND ".join(f"k.{c} IS NOT DISTINCT FROM f.{c}" for c in (*entity.columns, "process_date"))
    return f"""
SELECT k.customer_id, '{entity.name}' AS entity, f.file_name
FROM (SELECT *, row_number() OVER (PARTITION BY {entity.key} ORDER BY process_date DESC, {order}) AS rn
      FROM {entity.feed_table} WHERE {entity.key} IS NOT NULL AND {valid}) k
JOIN (SELECT {columns}, process_date, min(file_name) AS file_name
      FROM {entity.feed_table} GROUP BY ALL) f ON {same}
WHERE k.rn = 1"""


TRACE_CUSTOMER_VIEW_SQL = f"""
SELECT customer_id, entity, file_name, count(*) AS rows
FROM ({_files_sql(CUSTOMERS, CUSTOMER_ORDER_SQL, 'true')}
      UNION ALL {_files_sql(ACCOUNTS, ACCOUNT_ORDER_SQL, 'true')}
      UNION ALL {_files_sql(TRANSACTIONS, TRANSACTION_ORDER_SQL, MONEY_SQL.format(c='amount') + ' > 0')})
WHERE customer_id IN (SELECT customer_id FROM customer_feed)
GROUP BY 1, 2, 3
"""
