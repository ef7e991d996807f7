"""Analyses of the current tables compared with their result SQL."""

import os

import pytest

from ledgerlake.plans import activity
from tests.support import compare_with_sql, data_dir

NAMES = [
    "daily_transaction_summary",
    "monthly_customer_activity",
    "merchant_summary",
    "top_merchants_by_turnover",
    "top_customers_by_turnover",
    "hourly_activity_profile",
    "customer_activity_span",
    "customer_net_flow",
    "rolling_7day_turnover",
    "velocity_alerts",
    "large_transactions",
    "dormant_accounts",
    "owner_mismatch_transactions",
    "email_domain_distribution",
    "customer_retention_cohorts",
    "turnover_cube",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job = getattr(activity, name)
    sql = getattr(activity, f"{name.upper()}_SQL")
    compare_with_sql(job(spark, folder), sql, folder)
