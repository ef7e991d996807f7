"""Edge cases of parsing, cleaning, survivor choice and reports on small rows built here.

All names, emails, phone numbers and amounts in these rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerlake.functions import (
    account_status,
    clean_email,
    email_domain,
    full_name,
    is_positive_money,
    parse_event_time,
    parse_money,
    phone_key,
    trim_spaces,
)
from ledgerlake.operators import clean, reports

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def rows(spark, entity, data, extra="process_date date"):
    cols = ", ".join(f"{c} string" for c in entity.columns)
    return spark.createDataFrame(data, f"{cols}, {extra}")


def test_names_and_full_name(spark):
    df = spark.createDataFrame(
        [(" Ada ", " Lee"), (None, "Lee"), (None, None), ("\tTab", "x")], "f string, l string"
    )
    out = df.select(
        full_name(trim_spaces("f"), trim_spaces("l")).alias("n"), trim_spaces("f").alias("t")
    ).collect()
    assert [r.n for r in out] == ["Ada Lee", "Lee", "", "\tTab x"]
    assert out[3].t == "\tTab"


def test_email_and_domain(spark):
    df = spark.createDataFrame(
        [(" A@X.Example ",), ("plain",), ("a@",), ("a@b@c",), (None,)], "e string"
    )
    out = df.select(email_domain(clean_email("e")).alias("d")).collect()
    assert [r.d for r in out] == ["x.example", None, "", "b", None]


def test_event_time(spark):
    df = spark.createDataFrame(
        [("2024-02-01 3:7:00",), ("junk",), ("2024-02-30 1:1:1",), ("2024-02-01",), (None,)],
        "s string",
    )
    out = df.select(parse_event_time("s").alias("t")).collect()
    assert out[0].t == dt.datetime(2024, 2, 1, 3, 7)
    assert [r.t for r in out[1:]] == [None, None, None, None]


def test_money_and_positive(spark):
    df = spark.createDataFrame(
        [("0.50",), ("3000000000.00",), ("0.00",), ("-1",), ("abc",), (None,), ("2301.4",)],
        "a string",
    )
    out = df.select(parse_money("a").alias("m"), is_positive_money("a").alias("p")).collect()
    assert [r.p for r in out] == [True, True, False, False, False, False, True]
    assert out[6].m == Decimal("2301.40")


def test_status(spark):
    df = spark.createDataFrame([("-0.50",), ("0",), ("abc",), (None,)], "b string")
    out = df.select(account_status(parse_money("b")).alias("s")).collect()
    assert [r.s for r in out] == ["OVERDRAWN", "ACTIVE", "ACTIVE", "ACTIVE"]


def test_phone_key(spark):
    df = spark.createDataFrame([("+47 1234567890",), ("12345",), ("(123) 456-7890",)], "p string")
    assert [r.k for r in df.select(phone_key("p").alias("k")).collect()] == [
        "1234567890",
        None,
        "1234567890",
    ]


def test_balance_summary_group(spark):
    accounts = rows(
        spark,
        ACCOUNTS,
        [
            ("A1", "C1", "SAVINGS", "9.50", "2020-01-01", D1),
            ("A2", "C1", "SAVINGS", "100.25", "2020-01-01", D1),
            ("A3", "C2", "SAVINGS", None, "2020-01-01", D1),
        ],
    )
    silver = clean.silver_accounts(clean.stamp_load_time(accounts))
    r = reports.account_balance_summary(silver).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.total_accounts, r.total_balance, r.max_balance, r.min_balance) == (
        3,
        Decimal("109.75"),
        Decimal("100.25"),
        Decimal("9.50"),
    )
    assert abs(r.avg_balance - 54.875) < 1e-9


def test_null_keys_collapse_in_staging_and_vanish_in_silver(spark):
    data = [
        (None, "A1", "C1", "5.00", "debit", "m1", "2024-03-01 1:2:00", D1),
        (None, "A2", "C2", "6.00", "debit", "m2", "2024-03-01 1:2:00", D1),
        (None, "A3", "C3", "7.00", "debit", "m3", "2024-03-01 1:2:00", D1),
    ]
    staged = clean.stage(rows(spark, TRANSACTIONS, data), TRANSACTIONS)
    assert staged.count() == 1
    assert clean.silver_transactions(clean.stamp_load_time(staged)).count() == 0


def test_valid_row_survives_staging(spark):
    data = [
        ("T1", "A1", "C1", "n/a", "debit", "m", "2024-03-01 1:2:00", D1),
        ("T1", "A1", "C1", "5.00", "debit", "m", "2024-03-01 1:2:00", D1),
    ]
    staged = clean.stage(rows(spark, TRANSACTIONS, data), TRANSACTIONS).collect()
    assert [r.amount for r in staged] == ["5.00"]


def test_newest_snapshot_wins_in_any_load_order(spark):
    a = [("A1", "C1", "SAVINGS", "-10", "2020-01-01", D1)]
    b = [("A1", "C1", "SAVINGS", "20", "2020-01-01", D2)]
    for first, second in ((a, b), (b, a)):
        hist = clean.stamp_load_time(
            rows(spark, ACCOUNTS, first).unionByName(rows(spark, ACCOUNTS, second))
        )
        r = clean.silver_accounts(hist).collect()
        assert [(x.balance, x.account_status) for x in r] == [(Decimal("20.00"), "ACTIVE")]


def test_newer_invalid_row_never_hides_older_valid(spark):
    data = [
        ("T1", "A1", "C1", "10", "debit", "m", "2024-03-01 1:2:00", D1),
        ("T1", "A1", "C1", "-5", "debit", "m", "2024-03-02 1:2:00", D2),
    ]
    r = clean.silver_transactions(clean.stamp_load_time(rows(spark, TRANSACTIONS, data))).collect()
    assert [(x.amount, x.process_date) for x in r] == [(Decimal("10.00"), D1)]


def test_customer_survivor_prefers_latest_update_time(spark):
    data = [
        ("C1", "Old", "X", "a@b", "1", "c", "n", "2024-03-01 9:00:00", D1),
        ("C1", "New", "X", "a@b", "1", "c", "n", "2024-03-01 10:00:00", D1),
        ("C1", "Zzz", "X", "a@b", "1", "c", "n", "bad", D1),
    ]
    staged = clean.stage(rows(spark, CUSTOMERS, data), CUSTOMERS).collect()
    assert [r.first_name for r in staged] == ["New"]


def test_type_groups_are_case_sensitive(spark):
    data = [
        ("T1", "A1", "C1", "1", "debit", None, None, D1),
        ("T2", "A1", "C1", "2", "DEBIT", None, None, D1),
        ("T3", "A1", "C1", "3", None, None, None, D1),
    ]
    silver = clean.silver_transactions(clean.stamp_load_time(rows(spark, TRANSACTIONS, data)))
    assert reports.transaction_type_summary(silver).count() == 3
    assert reports.transaction_type_summary_folded(silver).count() == 2


def _silver(spark):
    customers = rows(
        spark,
        CUSTOMERS,
        [
            ("C1", "A", "B", "a@x", "1", "c", "n", "2024-03-01 1:00:00", D1),
            ("C2", "No", "Facts", None, "2", "c", "n", "2024-03-01 1:00:00", D1),
        ],
    )
    accounts = rows(
        spark,
        ACCOUNTS,
        [
            ("A1", "C1", "SAVINGS", "10", "2020-01-01", D1),
            ("A2", "C1", "CURRENT", "20", "2020-01-01", D1),
        ],
    )
    transactions = rows(
        spark,
        TRANSACTIONS,
        [
            ("T1", "A1", "C1", "1", "debit", None, "2024-03-01 1:0:0", D1),
            ("T2", "A2", "C1", "2", "debit", None, "2024-03-01 1:0:0", D1),
            ("T3", "A2", "C1", "3", "credit", None, "2024-03-01 1:0:0", D1),
            ("T4", "A9", "C9", "4", "credit", None, "2024-03-01 1:0:0", D1),
        ],
    )
    return (
        clean.silver_customers(clean.stamp_load_time(customers)),
        clean.silver_accounts(clean.stamp_load_time(accounts)),
        clean.silver_transactions(clean.stamp_load_time(transactions)),
    )


def test_360_no_fan_out_and_no_zero_fill(spark):
    c, a, t = _silver(spark)
    view = {r.customer_id: r for r in reports.customer_account_360(c, a, t).collect()}
    assert set(view) == {"C1", "C2"}
    one = view["C1"]
    assert (one.total_accounts, one.total_balance) == (2, Decimal("30.00"))
    assert (one.total_transactions, one.total_transaction_amount) == (3, Decimal("6.00"))
    none = view["C2"]
    assert [none.total_accounts, none.total_balance, none.avg_balance] == [None] * 3
    assert [none.total_transactions, none.total_transaction_amount] == [None, None]


def test_unknown_customer_kept_in_summary_with_null_identity(spark):
    c, a, t = _silver(spark)
    summary = {r.customer_id: r for r in reports.customer_transaction_summary(c, t).collect()}
    assert summary["C9"].full_name is None and summary["C9"].total_transactions == 1
    assert summary["C1"].full_name == "A B"


def test_results_ignore_partition_count(spark):
    c, a, t = _silver(spark)
    base = sorted(map(tuple, reports.customer_account_360(c, a, t).drop("ingestion_timestamp").collect()))
    moved = reports.customer_account_360(c.repartition(7), a.repartition(3), t.repartition(5))
    assert sorted(map(tuple, moved.drop("ingestion_timestamp").collect())) == base


def test_current_table_keys_unique_and_present(spark):
    from tests.support import data_dir
    from ledgerlake.plans.current import current_transactions

    t = current_transactions(spark, data_dir("sf0.001"))
    assert t.filter(F.col("transaction_id").isNull()).count() == 0
    assert t.count() == t.select("transaction_id").distinct().count()
    assert t.filter(F.col("amount") <= 0).count() == 0


def test_ids_restarting_daily_can_be_kept_per_day(spark):
    data = [
        ("T1", "A1", "C1", "10", "debit", None, "2024-03-01 1:0:0", D1),
        ("T1", "A2", "C2", "20", "debit", None, "2024-03-02 1:0:0", D2),
    ]
    hist = clean.stamp_load_time(rows(spark, TRANSACTIONS, data))
    assert clean.silver_transactions(hist).count() == 1
    assert clean.silver_transactions(hist, per_day=True).count() == 2
