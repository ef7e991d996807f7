"""Snapshot histories compared with their result SQL."""

import os

import pytest

from ledgerlake.plans import snapshots
from tests.support import compare_rows, compare_with_sql, data_dir

NAMES = [
    "account_balance_history",
    "account_status_transitions",
    "account_owner_changes",
    "daily_balance_series",
    "customer_history_scd2",
    "accounts_as_of",
    "daily_balance_summary",
    "monthly_account_statements",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job = getattr(snapshots, name)
    sql = getattr(snapshots, f"{name.upper()}_SQL")
    compare_with_sql(job(spark, folder), sql, folder)


def test_as_of_last_day_equals_current_table(spark):
    from ledgerlake.plans.current import current_accounts
    from tests.support import compare_rows

    folder = data_dir("sf0.001")
    later = snapshots.accounts_as_of(spark, folder, __import__("datetime").date(2030, 1, 1))
    now = current_accounts(spark, folder)
    cols = [c for c in now.columns if c != "ingestion_timestamp"]
    compare_rows(later.select(cols).collect(), now.select(cols).collect(), cols)


def test_daily_summary_equals_report_as_of_each_day(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from ledgerlake.operators.reports import account_balance_summary

    folder = data_dir("sf0.001")
    daily = snapshots.daily_balance_summary(spark, folder).cache()
    for day in (dt.date(2024, 3, 1), dt.date(2024, 3, 17), dt.date(2024, 4, 30)):
        expected = account_balance_summary(snapshots.accounts_as_of(spark, folder, day))
        got = daily.filter(F.col("balance_date") == F.lit(day)).drop("balance_date")
        cols = expected.columns
        compare_rows(got.select(cols).collect(), expected.collect(), cols)
