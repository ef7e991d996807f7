"""Runs that stopped half-way, clean days, and names that only look like card descriptors."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators import models
from ledgerlake.operators.components import connected_components
from ledgerlake.plans import batch

DAYS = [date(2024, 3, 1), date(2024, 3, 2)]


def test_a_day_lost_between_history_and_current_tables_is_merged_later(spark, tmp_path, monkeypatch):
    landing, root, other = (str(tmp_path / name) for name in ("landing", "lake", "undisturbed"))
    batch.synthesize_landing(spark, landing, 40, DAYS)
    batch.refresh_reports(spark, landing, root, days=DAYS[:1])
    with monkeypatch.context() as stopped:
        for merge in ("merge_current", "merge_current_by_day"):
            stopped.setattr(batch, merge, lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            batch.refresh_reports(spark, landing, root, days=DAYS[1:], incremental=True)
    # The load time is the clock of the run; everything else has to agree.
    resumed = batch.refresh_reports(spark, landing, root, days=DAYS[1:], incremental=True).drop("ingestion_timestamp")
    whole = batch.refresh_reports(spark, landing, other, days=DAYS).drop("ingestion_timestamp")
    assert resumed.exceptAll(whole).count() == whole.exceptAll(resumed).count() == 0


@pytest.mark.parametrize("incremental", [False, True])
def test_a_corrected_day_is_loaded_again(spark, tmp_path, incremental):
    first, corrected, root, other = (str(tmp_path / name) for name in ("first", "corrected", "lake", "fresh"))
    batch.synthesize_landing(spark, first, 40, DAYS)
    batch.synthesize_landing(spark, corrected, 30, DAYS[:1], seed=8)
    batch.synthesize_landing(spark, corrected, 40, DAYS[1:], seed=2)
    batch.refresh_reports(spark, first, root, incremental=incremental)
    again = batch.refresh_reports(spark, corrected, root, DAYS[1:], incremental, replace=DAYS[:1]).drop("ingestion_timestamp")
    fresh = batch.refresh_reports(spark, corrected, other).drop("ingestion_timestamp")
    assert again.exceptAll(fresh).count() == fresh.exceptAll(again).count() == 0


def test_later_transactions_leave_earlier_risk_features_alone(spark):
    snapshots = spark.sql(
        """SELECT 'A' account_id, 'C' customer_id, 'SAVINGS' account_type, process_date,
                  CAST(5 AS DECIMAL(18,2)) balance, 'ACTIVE' account_status
           FROM VALUES (DATE'2024-03-01'), (DATE'2024-04-01') t(process_date)"""
    )
    sent = spark.sql(
        """SELECT 'A' account_id, CAST(7 AS DECIMAL(18,2)) amount, timestamp, DATE(timestamp) process_date
           FROM VALUES (TIMESTAMP'2024-02-20 10:00:00'), (TIMESTAMP'2024-03-15 10:00:00') t(timestamp)"""
    )
    counts = models.account_risk_features(snapshots, sent).orderBy("process_date").selectExpr("round(exp(f_transactions) - 1)")
    assert [r[0] for r in counts.collect()] == [1.0, 2.0]


@pytest.mark.parametrize("stopped_mode", [False, True])
def test_current_tables_are_built_again_after_a_stopped_update(spark, tmp_path, monkeypatch, stopped_mode):
    landing, root, other = (str(tmp_path / name) for name in ("landing", "lake", "undisturbed"))
    days = [date(2024, 3, d) for d in (1, 2, 3)]
    batch.synthesize_landing(spark, landing, 40, days)
    for day in days[:2]:
        batch.refresh_reports(spark, landing, root, [day], incremental=True)
    write = batch.overwrite_table

    def stop(rows, target):
        if target.endswith("silver/customers"):
            # The state in which a killed overwrite leaves a table.
            rows.limit(0).write.mode("overwrite").parquet(target)
            raise RuntimeError("stopped")
        write(rows, target)

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(batch, "overwrite_table", stop)
        batch.refresh_reports(spark, landing, root, days, incremental=stopped_mode)
    resumed = batch.refresh_reports(spark, landing, root, days, incremental=True).drop("ingestion_timestamp")
    whole = batch.refresh_reports(spark, landing, other, days).drop("ingestion_timestamp")
    assert resumed.count() and resumed.exceptAll(whole).count() == whole.exceptAll(resumed).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    rows = connected_components(chain).groupBy("component").count().collect()
    assert [tuple(r) for r in rows] == [(0, 1001)]


def test_distinct_merchant_names_stay_apart(spark):
    names = ["Airport Terminal Cafe", "Airport Ref Books", "POS Systems Ltd", "Systems Ltd", "POS Corner Shop REF 0123", "corner shop"]
    rows = spark.createDataFrame([(n,) for n in names], "merchant string")
    keys = [r[0] for r in rows.select(models.resolved_merchant_key("merchant")).collect()]
    assert len(set(keys[:4])) == 4 and keys[4] == keys[5]
