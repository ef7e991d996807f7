"""Changes of the customer 360 view, the files behind it, and expectations of the current tables."""

from datetime import date

import pytest

from ledgerlake.entities import ENTITIES
from ledgerlake.operators.activity import turnover_cube
from ledgerlake.plans import lineage
from tests.support import data_dir


def test_changes_between_two_views(spark):
    schema = "customer_id string, city string, total_accounts long, ingestion_timestamp string"
    before = spark.createDataFrame([("A", "Oslo", None, "1"), ("B", None, 2, "1"), ("C", "Rome", 1, "1"), ("D", "Bonn", 1, "1")], schema)
    after = spark.createDataFrame([("A", "Oslo", None, "2"), ("B", "Oslo", 2, "2"), ("C", "Rome", None, "2"), ("E", None, None, "2")], schema)

    def changes(a, b):
        return {tuple(r) for r in lineage.customer_changes(a, b).collect()}

    assert changes(before, after) == {
        ("update", "B", "Oslo", 2), ("update", "C", "Rome", None), ("delete", "D", "Bonn", 1), ("insert", "E", None, None),
    }
    assert {r[:2] for r in changes(after, before)} == {("update", "B"), ("update", "C"), ("insert", "D"), ("delete", "E")}
    assert not changes(before, before)


def test_the_file_behind_a_row_is_the_first_that_holds_it(spark):
    rows = spark.sql(
        """SELECT account_id, customer_id, 'S' account_type, balance, '2024-01-01' created_at, day process_date, file file_name FROM VALUES
           ('A1', 'C1', '5', DATE'2024-03-02', 'b.csv'), ('A1', 'C1', '5', DATE'2024-03-02', 'a.csv'),
           ('A1', 'C1', '5', DATE'2024-03-01', '0.csv'), ('A1', 'C2', '4', DATE'2024-03-02', '0.csv'),
           ('A2', NULL, NULL, DATE'2024-03-01', 'a.csv'), (NULL, 'C1', '1', DATE'2024-03-02', 'a.csv')
           t(account_id, customer_id, balance, day, file)"""
    )
    found = lineage.current_row_files(rows, ENTITIES["accounts"]).collect()
    # Customer ids compare as text, descending: C2's row of 2 March is A1's current one.
    assert {tuple(r) for r in found} == {("C2", "0.csv"), (None, "a.csv")}
    found = lineage.current_row_files(rows.filter("customer_id IS DISTINCT FROM 'C2'"), ENTITIES["accounts"]).collect()
    assert {tuple(r) for r in found} == {("C1", "a.csv"), (None, "a.csv")}


def test_every_subtotal_adds_up_to_the_same_total(spark):
    transactions = spark.sql(
        """SELECT id transaction_id, account account_id, customer customer_id, CAST(amount AS DECIMAL(18,2)) amount,
                  kind transaction_type, at timestamp FROM VALUES
           ('1', 'A', 'C1', 1, ' Debit', TIMESTAMP_NTZ'2024-03-31 23:59:59'), ('2', 'A', 'C2', 2, 'debit', TIMESTAMP_NTZ'2024-03-01 00:00:00'),
           ('3', 'B', 'C1', 4, NULL, NULL), ('4', NULL, NULL, 8, 'credit', TIMESTAMP_NTZ'2024-04-01 00:00:00')
           t(id, account, customer, amount, kind, at)"""
    )
    customers = spark.createDataFrame([("C1", "OSLO "), ("C2", "oslo")], "customer_id string, city string")
    accounts = spark.createDataFrame([("A", "Savings")], "account_id string, account_type string")
    rows = turnover_cube(transactions, customers, accounts).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["grouped_by"], []).append((*[r[c] for c in r["grouped_by"].split(",") if c], r["transactions"], int(r["total_amount"]), r["customers"]))
    assert len(groups) == 16
    assert all(sum(g[-2] for g in found) == 15 and sum(g[-3] for g in found) == 4 for found in groups.values())
    assert groups[""] == [(4, 15, 2)]
    assert sorted(groups["city"], key=str) == [("oslo", 3, 7, 2), (None, 1, 8, 0)]
    assert set(groups["month,account_type"]) == {(date(2024, 3, 1), "savings", 2, 3, 2), (None, None, 1, 4, 1), (date(2024, 4, 1), None, 1, 8, 0)}
