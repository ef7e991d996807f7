"""Properties over random dirty rows, and the shuffle count of the customer view.

Rows are generated by Hypothesis; ids, amounts and times are made up for the tests.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.entities import TRANSACTIONS
from ledgerlake.operators import clean, reports

AMOUNTS = ["10.00", "10", "9.5", "0.00", "-3.00", "n/a", "3000000000.00", None, "1e2"]
TIMES = ["2024-03-01 3:7:00", "2024-03-01 13:59:00", "unknown", None, "2024-02-30 1:1:1"]
TYPES = ["debit", "DEBIT", "credit", None]
DAYS = [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)]

row = st.tuples(
    st.sampled_from(["T1", "T2", "T3", None]),
    st.sampled_from(["A1", "A2"]),
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from(AMOUNTS),
    st.sampled_from(TYPES),
    st.sampled_from(["Shop", " shop ", None]),
    st.sampled_from(TIMES),
    st.sampled_from(DAYS),
)

SCHEMA = ", ".join(f"{c} string" for c in TRANSACTIONS.columns) + ", process_date date"


def as_set(df):
    cols = [c for c in df.columns if c != "ingestion_timestamp"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_current_table_one_shuffle_equals_staging_then_current(spark, data):
    feed = spark.createDataFrame(data, SCHEMA)
    direct = clean.silver_transactions(clean.stamp_load_time(feed))
    via_staging = clean.silver_transactions(
        clean.stamp_load_time(clean.stage(feed, TRANSACTIONS))
    )
    reordered = clean.silver_transactions(
        clean.stamp_load_time(spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(3))
    )
    assert as_set(direct) == as_set(via_staging) == as_set(reordered)
    ids = [r.transaction_id for r in direct.collect()]
    assert None not in ids and len(ids) == len(set(ids))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_type_totals_equal_customer_totals(spark, data):
    silver = clean.silver_transactions(clean.stamp_load_time(spark.createDataFrame(data, SCHEMA)))
    by_type = reports.transaction_type_summary(silver).agg(F.sum("total_amount")).first()[0]
    by_customer = reports.transaction_rollup_by_customer(silver).agg(
        F.sum("total_transaction_amount")
    ).first()[0]
    assert by_type == by_customer


def test_customer_view_from_current_tables_uses_at_most_three_shuffles(spark, tmp_path):
    from tests.support import data_dir

    from ledgerlake.plans.current import current_accounts, current_customers, current_transactions

    folder = data_dir("sf0.001")
    paths = {}
    for name, build in (
        ("c", current_customers),
        ("a", current_accounts),
        ("t", current_transactions),
    ):
        paths[name] = str(tmp_path / name)
        build(spark, folder).write.parquet(paths[name])
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        view = reports.customer_account_360(
            spark.read.parquet(paths["c"]), spark.read.parquet(paths["a"]), spark.read.parquet(paths["t"])
        )
        plan = view._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("Exchange hashpartitioning") <= 3
