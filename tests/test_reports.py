"""Current tables and reports compared with their result SQL over the feed tables."""

import pytest

from ledgerlake.plans import current, reports
from tests.support import compare_with_sql, data_dir

CASES = [
    (current.silver_customers, current.SILVER_CUSTOMERS_SQL),
    (current.silver_accounts, current.SILVER_ACCOUNTS_SQL),
    (current.silver_transactions, current.SILVER_TRANSACTIONS_SQL),
    (reports.account_balance_summary, reports.ACCOUNT_BALANCE_SUMMARY_SQL),
    (reports.account_balance_summary_folded, reports.ACCOUNT_BALANCE_SUMMARY_FOLDED_SQL),
    (reports.transaction_type_summary, reports.TRANSACTION_TYPE_SUMMARY_SQL),
    (reports.transaction_type_summary_folded, reports.TRANSACTION_TYPE_SUMMARY_FOLDED_SQL),
    (reports.customer_transaction_summary, reports.CUSTOMER_TRANSACTION_SUMMARY_SQL),
    (reports.customer_account_360, reports.CUSTOMER_ACCOUNT_360_SQL),
    (reports.orphan_accounts, reports.ORPHAN_ACCOUNTS_SQL),
    (reports.orphan_transactions, reports.ORPHAN_TRANSACTIONS_SQL),
    (reports.report_reconciliation, reports.REPORT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    compare_with_sql(job(spark, folder), sql, folder)


@pytest.mark.parametrize("job,sql", CASES[:9], ids=[c[0].__name__ for c in CASES[:9]])
def test_same_results_with_ansi_mode_off(spark, job, sql):
    folder = data_dir("odd")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        compare_with_sql(job(spark, folder), sql, folder)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
