"""Laws of the batch and stream jobs, on small landing files written by the tests.

All names, ids and amounts below are made up for the tests.
"""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerlake.operators.clean import DAY_PARTS
from ledgerlake.plans import batch
from ledgerlake.sources.tables import EmptyBatch, SchemaMismatch, append_partitions, read_table

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


def write_csv(folder, name, header, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for line in lines:
            f.write(line + "\n")
    return path


TX_HEADER = ",".join(TRANSACTIONS.columns)
AC_HEADER = ",".join(ACCOUNTS.columns)
CU_HEADER = ",".join(CUSTOMERS.columns)


def landing(tmp_path):
    root = str(tmp_path / f"landing-{uuid.uuid4().hex}")
    os.makedirs(root)
    write_csv(root, "transactions_2024-03-01_000-00.csv", TX_HEADER, [
        "T1,A1,C1,10.00,debit, Shop ,2024-03-01 9:5:00",
        "T1,A1,C1,10.00,debit, Shop ,2024-03-01 9:5:00",
        "T2,A1,C1,n/a,credit,,2024-03-01 10:0:00",
        ",A2,C2,5.00,debit,Shop,unknown",
        ",A3,C3,6.00,debit,Shop,unknown",
    ])
    write_csv(root, "transactions_2024-03-01_000-01.csv", TX_HEADER, [
        "T2,A1,C1,7.50,credit,,2024-03-01 10:0:00",
    ])
    write_csv(root, "transactions_2024-03-02_000-00.csv", TX_HEADER, [
        "T1,A1,C1,-3.00,debit,Shop,2024-03-02 1:0:00",
        'T3,A2,C9,"1,5",DEBIT,"Shop, Inc",2024-03-02 23:59:00',
        'T4,A2,C2,3.25,debit,"",2024-03-02 2:2:2',
    ])
    write_csv(root, "accounts_2024-03-01_000-00.csv", AC_HEADER, [
        "A1,C1,SAVINGS,-10,2020-01-01", "A2,C2,savings,N/A,2020-01-02",
    ])
    write_csv(root, "accounts_2024-03-02_000-00.csv", AC_HEADER, ["A1,C1,SAVINGS,20,2020-01-01"])
    write_csv(root, "customers_2024-03-01_000-00.csv", CU_HEADER, [
        "C1, Ada , Lee , A@X.Example ,0123456789,Oslo,NO,2024-03-01 10:11:00",
        "C2,Bo,,plain,+47 0123456789,,NO,2024-03-01 10:12:00",
    ])
    write_csv(root, "customers_2024-03-02_000-00.csv", CU_HEADER, [
        "C1,Ada,Lee,a@x.example,0123456789,Oslo,NO,2024-03-02 10:11:00",
    ])
    return root


def tuples(df, cols=None):
    cols = cols or [c for c in df.columns if c != "ingestion_timestamp"]
    return sorted(
        (tuple(r) for r in df.select(*cols).collect()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def test_empty_day_refused(spark, tmp_path):
    root = landing(tmp_path)
    write_csv(root, "accounts_2024-03-03_000-00.csv", AC_HEADER, [])
    with pytest.raises(EmptyBatch):
        batch.stage_landing(spark, root, ACCOUNTS, [D3], str(tmp_path / "staging"))


def test_staging_rerun_replaces_only_that_day(spark, tmp_path):
    root = landing(tmp_path)
    path = str(tmp_path / "staging_tx")
    batch.stage_landing(spark, root, TRANSACTIONS, [D1, D2], path)
    first = tuples(batch.read_staged(spark, path, TRANSACTIONS))
    assert len([r for r in first if r[-1] == D1]) == 3  # T1 once, T2 valid, one NULL id
    assert ("T2", "A1", "C1", "7.50") == [r for r in first if r[0] == "T2"][0][:4]
    batch.stage_landing(spark, root, TRANSACTIONS, [D1], path)
    assert tuples(batch.read_staged(spark, path, TRANSACTIONS)) == first


def test_history_loads_each_day_once(spark, tmp_path):
    root = landing(tmp_path)
    staging, history = str(tmp_path / "stg"), str(tmp_path / "hist")
    batch.stage_landing(spark, root, ACCOUNTS, [D1], staging)
    assert batch.load_history(spark, batch.read_staged(spark, staging, ACCOUNTS), ACCOUNTS, history) == {D1}
    before = tuples(batch.read_history(spark, history, ACCOUNTS), None)
    assert batch.load_history(spark, batch.read_staged(spark, staging, ACCOUNTS), ACCOUNTS, history) == set()
    assert tuples(batch.read_history(spark, history, ACCOUNTS), None) == before
    batch.stage_landing(spark, root, ACCOUNTS, [D2], staging)
    assert batch.load_history(spark, batch.read_staged(spark, staging, ACCOUNTS), ACCOUNTS, history) == {D2}
    assert batch.read_history(spark, history, ACCOUNTS).count() == 3


def test_append_with_other_schema_refused(spark, tmp_path):
    path = str(tmp_path / "t")
    append_partitions(spark.createDataFrame([("a", D1)], "x string, process_date date"), path)
    with pytest.raises(SchemaMismatch):
        append_partitions(spark.createDataFrame([(1, D1)], "x int, process_date date"), path)


def test_incremental_refresh_equals_rebuild_in_any_day_order(spark, tmp_path):
    root = landing(tmp_path)
    full = tuples(batch.refresh_reports(spark, root, str(tmp_path / "full")))
    for order in ([D1], [D2]), ([D2], [D1]):
        table_root = str(tmp_path / f"inc-{order[0][0].day}")
        for days in order:
            view = batch.refresh_reports(spark, root, table_root, days, incremental=True)
        assert tuples(view) == full
        for entity in (CUSTOMERS, ACCOUNTS, TRANSACTIONS):
            silver = read_table(spark, batch.layer_path(table_root, batch.SILVER, entity.name))
            rebuilt = batch.SILVER_BUILDERS[entity.name](
                batch.read_history(spark, batch.layer_path(table_root, batch.BRONZE, entity.name), entity)
            )
            assert tuples(silver) == tuples(rebuilt.select(*silver.columns))


def _two_waves(root, stream_root, late):
    """Link the landing files into ``stream_root``: all but ``late`` now, ``late`` later."""
    os.makedirs(stream_root)
    first = [f for f in sorted(os.listdir(root)) if f != late]
    for i, name in enumerate(first):
        os.link(os.path.join(root, name), os.path.join(stream_root, name))
        os.utime(os.path.join(stream_root, name), (1_700_000_000 + i, 1_700_000_000 + i))

    def land_late():
        os.link(os.path.join(root, late), os.path.join(stream_root, late))
        os.utime(os.path.join(stream_root, late), (1_700_000_500, 1_700_000_500))

    return land_late


def test_history_replace_rewrites_only_the_named_day(spark, tmp_path):
    root = landing(tmp_path)
    staging, history = str(tmp_path / "stg"), str(tmp_path / "hist")
    batch.stage_landing(spark, root, TRANSACTIONS, [D1, D2], staging)
    staged = batch.read_staged(spark, staging, TRANSACTIONS)
    assert batch.load_history(spark, staged, TRANSACTIONS, history) == {D1, D2}
    before = batch.read_history(spark, history, TRANSACTIONS)
    d2_before = tuples(before.filter(F.col("process_date") == D2), None)
    written = batch.load_history(spark, staged, TRANSACTIONS, history, replace=[D1])
    assert written == {D1}
    after = batch.read_history(spark, history, TRANSACTIONS)
    assert tuples(after.filter(F.col("process_date") == D2), None) == d2_before
    assert tuples(after.filter(F.col("process_date") == D1)) == tuples(
        staged.filter(F.col("process_date") == D1)
    )


def test_pipeline_runs_on_synthesized_landing_files(spark, tmp_path):
    landing_root = str(tmp_path / "synth")
    batch.synthesize_landing(spark, landing_root, 200, [D1, D2], seed=3)
    view = batch.refresh_reports(spark, landing_root, str(tmp_path / "lake"))
    customers = view.count()
    assert customers == view.select("customer_id").distinct().count() > 150
    assert view.filter("total_transactions IS NOT NULL").count() > 0


def test_merge_by_day_empties_a_day_whose_rows_all_moved(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in TRANSACTIONS.columns) + ", process_date date"
    # Made-up rows: T9 alone on day 1, sent again (changed) on day 2.
    day1 = spark.createDataFrame([("T9", "A1", "C1", "5.00", "debit", None, "2024-03-01 1:0:0", D1)], schema)
    day2 = spark.createDataFrame(
        [("T9", "A1", "C1", "6.00", "debit", None, "2024-03-02 1:0:0", D2),
         ("T8", "A1", "C1", "7.00", "debit", None, "2024-03-02 2:0:0", D2)], schema
    )
    path = str(tmp_path / "cur")
    batch.upsert_current_by_day(spark, path, day1, TRANSACTIONS)
    out = batch.upsert_current_by_day(spark, path, day2, TRANSACTIONS)
    got = {(r.transaction_id, str(r.amount), r.process_date) for r in out.collect()}
    assert got == {("T9", "6.00", D2), ("T8", "7.00", D2)}


def test_merge_by_day_rewrites_only_touched_days(spark, tmp_path):
    D3, D4 = dt.date(2024, 3, 3), dt.date(2024, 3, 4)
    schema = ", ".join(f"{c} string" for c in TRANSACTIONS.columns) + ", process_date date"

    def day(rows, when):
        # Made-up transactions for the test.
        return spark.createDataFrame(
            [(t, "A1", "C1", a, "debit", None, f"{when} 1:0:0", when) for t, a in rows], schema
        )

    def files(path, d):
        folder = os.path.join(path, f"process_date={d.isoformat()}")
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    path = str(tmp_path / "cur")
    batch.upsert_current_by_day(spark, path, day([("T1", "1.00"), ("T2", "2.00")], D1), TRANSACTIONS)
    batch.upsert_current_by_day(spark, path, day([("T3", "3.00")], D2), TRANSACTIONS)
    before = {d: files(path, d) for d in (D1, D2)}
    # A new day with new ids touches no existing day.
    batch.upsert_current_by_day(spark, path, day([("T4", "4.00")], D3), TRANSACTIONS)
    assert {d: files(path, d) for d in (D1, D2)} == before
    # T1 arrives again: only day 1 (where it lived) and the new day are written.
    out = batch.upsert_current_by_day(spark, path, day([("T1", "9.00")], D4), TRANSACTIONS)
    assert files(path, D2) == before[D2]
    assert files(path, D1) != before[D1]
    got = {(r.transaction_id, str(r.amount), r.process_date) for r in out.collect()}
    assert got == {("T1", "9.00", D4), ("T2", "2.00", D1), ("T3", "3.00", D2), ("T4", "4.00", D3)}


def test_merges_keep_their_copy_of_the_table_as_parquet(spark, tmp_path, monkeypatch):
    # Checkpointed rows are not compressed and take several times the table's size.
    copies = []
    frame = type(spark.range(0))
    original = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, eager=True: copies.append(df) or original(df, eager))
    rows = _one_day(spark)
    for merge in (batch.upsert_current, batch.upsert_current_by_day):
        path = str(tmp_path / merge.__name__)
        merge(spark, path, rows, TRANSACTIONS)
        again = rows.withColumn("process_date", F.date_add("process_date", 1)).limit(10)
        assert merge(spark, path, again, TRANSACTIONS).count() == 2000
    assert not copies


def _jobs(spark, work):
    """Spark jobs that ``work`` runs: one for every shuffle, and one for each result."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "count jobs")
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def _one_day(spark):
    values = [F.lit("1.00").alias(c) for c in TRANSACTIONS.values]
    rows = spark.range(2000).select("id", F.concat(F.lit("T"), "id").alias("transaction_id"), *values)
    return rows.withColumn("process_date", F.expr("date_add(DATE '2024-03-01', cast(id div 2000 AS int))")).drop("id")


def test_a_staged_day_lies_in_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        staged = batch.stage(_one_day(spark), TRANSACTIONS).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in staged) == 2000
    assert 1 < len(staged) <= DAY_PARTS


def test_staged_rows_are_shuffled_once(spark, tmp_path):
    # Finding the days takes a shuffle and a result, and so does the write.
    assert _jobs(spark, lambda: batch.write_staged(_one_day(spark), TRANSACTIONS, [D1], str(tmp_path / "staging"))) == 4
    assert read_table(spark, str(tmp_path / "staging")).count() == 2000
