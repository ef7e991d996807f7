"""Streams write only what a micro-batch changes, and count files that arrive in parts once."""

import os
import uuid
from datetime import date

from pyspark.sql import functions as F

from ledgerlake.entities import TRANSACTIONS
from ledgerlake.sources.buckets import read_buckets, update_buckets
from ledgerlake.sources.steps import add_step, read_steps


def _files(path):
    return {f"{folder}/{f}" for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def _newest(existing, changed):
    rows = changed if existing is None else changed.unionByName(existing)
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def test_updates_leave_other_buckets_alone_and_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(500).select(F.concat(F.lit("k"), "id").alias("key"), F.col("id").alias("value"))
    update_buckets(rows, path, "key", 0, _newest)
    before = _files(path)
    one = spark.createDataFrame([("k7", 1000)], "key string, value long")
    update_buckets(one, path, "key", 1, _newest)
    added = _files(path) - before
    # One bucket's other folder is new; no file of the table was touched.
    assert before <= _files(path) and len({os.path.dirname(f) for f in added}) == 1
    assert {r[0]: r[1] for r in read_buckets(spark, path).collect()} == {**{f"k{i}": i for i in range(500)}, "k7": 1000}
    for value, version in ((1001, 1), (1002, 2), (1003, 3)):
        update_buckets(one.withColumn("value", F.lit(value)), path, "key", version, _newest)
        table = read_buckets(spark, path)
        assert table.count() == 500 and table.filter("key = 'k7'").first()["value"] == value
    update_buckets(one.filter("false"), path, "key", 4, _newest)
    assert read_buckets(spark, path).count() == 500


def _sum(merged, added):
    rows = added.select("key", "value")
    return (rows if merged is None else rows.unionByName(merged)).groupBy("key").agg(F.sum("value").alias("value"))


def test_steps_write_their_own_rows_and_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "table")
    for step in range(7):
        before = _files(path)
        for _ in range(2):
            add_step(spark.createDataFrame([("all", 1), (f"k{step}", 10)], "key string, value long"), path, step, _sum)
        expected = {"all": step + 1, **{f"k{i}": 10 for i in range(step + 1)}}
        assert {r["key"]: r["value"] for r in read_steps(spark, path, _sum).collect()} == expected
        if step in (3, 5, 6):
            assert {os.path.basename(os.path.dirname(f)) for f in _files(path) - before} == {f"_step={step}"}


def _land(root, days):
    for i, day in enumerate(days):
        folder = root / f"file_name=transactions_{day}_{i:03d}-00.csv"
        folder.mkdir(parents=True)
        # Made-up row.
        (folder / "part-0.csv").write_text(",".join(TRANSACTIONS.columns) + f"\nT{i},A1,C1,5.00,debit,Shop,{day} 1:0:0\n")
        os.utime(folder / "part-0.csv", (1_700_000_000 + i, 1_700_000_000 + i))
