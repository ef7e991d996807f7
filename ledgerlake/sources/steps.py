"""Tables of one row per key that a stream builds in many steps.

A step writes only the rows that it brings, in a folder of its own. Before the steps
1, 2, 4, 8 and so on, all earlier rows are merged into one table, and a reader merges
the steps since then. A row is so rewritten a few times, however many steps follow.

Merged tables lie in two folders by turns, so the one that a merge reads stays whole.
A stopped step can be repeated under its number and gives the same table.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import overwrite_table, read_table

STEP = "_step"
# Gets the merged rows (None at first) and those of later steps, told apart by _step; returns one row per key.
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def _after(spark: SparkSession, path: str, last: int, merge: Merge) -> DataFrame:
    """The table as the steps 0 to ``last`` left it."""
    merges = last.bit_length()
    merged = read_table(spark, f"{path}/merged-{merges % 2}") if merges else None
    first = 1 << merges - 1 if merges else 0
    return merge(merged, read_table(spark, f"{path}/steps").filter(F.col(STEP).between(first, last)))


def add_step(rows: DataFrame, path: str, step: int, merge: Merge) -> None:
    """Add ``rows`` to the table at ``path`` as its step ``step``: 0, 1, 2 and so on, without gaps."""
    if step and step & (step - 1) == 0:
        merged = _after(rows.sparkSession, path, step - 1, merge)
        overwrite_table(merged, f"{path}/merged-{step.bit_length() % 2}")
    overwrite_table(rows, f"{path}/steps/{STEP}={step}")


def read_steps(spark: SparkSession, path: str, merge: Merge) -> DataFrame:
    """The table as its latest step left it."""
    files = read_table(spark, f"{path}/steps").inputFiles()
    return _after(spark, path, max(int(re.search(rf"/{STEP}=(\d+)/", f).group(1)) for f in files), merge)
