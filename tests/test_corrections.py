"""Corrected days, erased customers and merged registrations."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators import activity, clusters, snapshots
from ledgerlake.plans import clusters as cluster_jobs
from tests.support import compare_with_sql, data_dir

DAYS = [date(2024, 3, 1), date(2024, 3, 2)]


def _same(a, b):
    a, b = a.drop("ingestion_timestamp"), b.drop("ingestion_timestamp")
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_customers_match_result_sql(spark, scale):
    merged = cluster_jobs.merge_duplicate_customers(spark, data_dir(scale))
    compare_with_sql(merged, cluster_jobs.MERGE_DUPLICATE_CUSTOMERS_SQL, data_dir(scale))


def test_each_field_comes_from_the_latest_member_that_has_it(spark):
    # Made-up registrations of one person and of another customer.
    rows = [
        ("C1", "Ada", None, "a@x", None, "Oslo", "NO", date(2024, 3, 1), None, 1, 5.0, None, None),
        ("C2", "A.", "Byron", None, None, None, "NO", date(2024, 3, 2), datetime(2024, 3, 2, 8), None, None, 2, 7.5),
        ("C10", "Ada L.", "King", None, None, None, "GB", date(2024, 3, 2), datetime(2024, 3, 2, 9), 2, None, 1, 1.0),
        ("C3", None, None, None, None, None, None, date(2024, 3, 1), None, None, None, None, None),
    ]
    view = spark.createDataFrame(
        rows,
        "customer_id string, first_name string, last_name string, email string, phone string, city string, country string,"
        " process_date date, updated_at timestamp_ntz, total_accounts long, total_balance double, total_transactions long,"
        " total_transaction_amount double",
    )
    found = spark.createDataFrame([(c, "C1", 3) for c in ("C1", "C2", "C10")], "customer_id string, cluster_id string, cluster_size int")
    merged = clusters.merge_customers(view, clusters.customer_persons(view, found))
    assert {tuple(r) for r in merged.collect()} == {
        ("C1", 3, "Ada L.", "King", "a@x", None, "Oslo", "GB", 3, 5.0, 3, 8.5),
        ("C3", 1, None, None, None, None, None, None, None, None, None, None),
    }


def test_statements_of_quiet_and_busy_months(spark):
    held = spark.sql(
        """SELECT 'A' account_id, day process_date, CAST(balance AS DECIMAL(18,2)) balance FROM VALUES
           (DATE'2024-01-10', 5), (DATE'2024-01-31', 9), (DATE'2024-04-01', 4) t(day, balance)"""
    )
    moved = spark.sql(
        """SELECT 'A' account_id, CAST(amount AS DECIMAL(18,2)) amount, kind transaction_type, at timestamp FROM VALUES
           (3, 'DEBIT', TIMESTAMP_NTZ'2024-04-30 23:59:59'), (1, 'credit', TIMESTAMP_NTZ'2024-04-01 00:00:00'),
           (7, NULL, TIMESTAMP_NTZ'2024-02-01 00:00:00'), (8, 'credit', NULL) t(amount, kind, at)"""
    )
    rows = snapshots.monthly_account_statements(held, moved, F.lit("2024-05-02").cast("date")).orderBy("month").collect()
    assert [[r["month"].month, *[None if x is None else int(x) for x in r[2:]]] for r in rows] == [
        [1, None, 9, 0, 0, 0, None],
        [2, 9, 9, 1, 0, 0, 0],
        [3, 9, 9, 0, 0, 0, 0],
        [4, 9, 4, 2, 1, 3, -3],
        [5, 4, 4, 0, 0, 0, 0],
    ]


def test_weeks_without_activity_have_a_row(spark):
    rows = spark.sql(
        """SELECT customer customer_id, at timestamp FROM VALUES
           ('A', TIMESTAMP_NTZ'2024-03-03 23:59:59'), ('B', TIMESTAMP_NTZ'2024-02-26 00:00:00'),
           ('A', TIMESTAMP_NTZ'2024-03-18 10:00:00'), ('A', TIMESTAMP_NTZ'2024-03-18 11:00:00'),
           ('C', TIMESTAMP_NTZ'2024-03-11 00:00:00'), (NULL, TIMESTAMP_NTZ'2024-04-11 00:00:00'), ('D', NULL) t(customer, at)"""
    )
    got = [tuple(r) for r in activity.customer_retention_cohorts(rows).orderBy("cohort_week", "weeks_later").collect()]
    first, second = date(2024, 2, 26), date(2024, 3, 11)
    assert got == [
        (first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 0, 0.0), (first, 3, 2, 1, 0.5),
        (second, 0, 1, 1, 1.0), (second, 1, 1, 0, 0.0),
    ]
