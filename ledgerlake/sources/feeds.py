"""Access to landed feed rows and operational logs kept as Parquet tables.

A data folder holds one Parquet table per name (``customer_feed.parquet``,
``landed_files.parquet`` ...). The feed tables hold the text of the landing
files exactly as read, plus ``process_date`` (the batch date from the file
name) and ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.entities import Entity


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Landed rows of one feed: the feed columns, ``process_date`` and ``file_name``."""
    return read_table(spark, data_dir, entity.feed_table)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival notices: file_name, entity, process_date, arrived_at."""
    return read_table(spark, data_dir, "landed_files")


def read_loaded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log: one row per load of a landing file into history."""
    return read_table(spark, data_dir, "loaded_batches")
