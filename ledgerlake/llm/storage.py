"""Intermediate tables in shared storage and small tables of constants."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import stored

__all__ = ["constant_table", "stored"]


def constant_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """A table of a few thousand rows at most that the plan itself carries."""
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))
    )
