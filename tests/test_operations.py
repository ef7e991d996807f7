"""Audits of landed files and logs compared with their result SQL."""

import os

import pytest

from ledgerlake.plans import operations
from tests.support import compare_with_sql, data_dir

NAMES = [
    "file_quality_report",
    "quarantine_invalid_transactions",
    "resent_transactions",
    "colliding_transaction_ids",
    "late_posting_summary",
    "file_arrival_delays",
    "empty_or_missing_files",
    "unloaded_files",
    "duplicate_loads",
    "new_customers_per_day",
    "layer_row_counts",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job = getattr(operations, name)
    sql = getattr(operations, f"{name.upper()}_SQL")
    compare_with_sql(job(spark, folder), sql, folder)
