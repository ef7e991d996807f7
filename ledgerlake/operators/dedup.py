"""Deterministic survivor selection.

Landed feeds repeat keys: exact repeats within a file, several versions of a
key on one day, and new snapshots on later days. Every deduplication in the
library keeps the first row of its group under a total order, so reruns,
partition counts and arrival order never change which row survives.

The order for one entity, each term descending with NULLs last:

* customers: ``updated_at`` parsed as an event time, then the raw value columns;
* accounts: the raw value columns;
* transactions: whether the amount is positive money (valid rows first), then
  the raw value columns.

Raw columns compare as text by code point, so two rows tie only when every
feed column is equal, and then either may survive.

Plan shape: ``row_number() == 1`` over a window partitioned by the group keys
is planned with a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards only its local survivor per key. A key that holds a third of all
rows therefore ships a handful of rows, not a third of the table. Staging gives up
this step: it shuffles by day first, so that its rows can be written as they come.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.entities import CUSTOMERS, TRANSACTIONS, Entity
from ledgerlake.functions.parsing import is_positive_money, parse_event_time


def within_day_order(entity: Entity) -> list[Column]:
    """Survivor order among rows of one key on one batch day."""
    raw = [F.col(c).desc_nulls_last() for c in entity.values]
    if entity.name == CUSTOMERS.name:
        return [parse_event_time("updated_at").desc_nulls_last(), *raw]
    if entity is TRANSACTIONS:
        return [is_positive_money("amount").desc_nulls_last(), *raw]
    return raw


def across_days_order(entity: Entity) -> list[Column]:
    """Survivor order among rows of one key over all days: newest batch first.

    Current transactions are chosen among valid rows only, so the validity
    term of the within-day order is constant there and left out.
    """
    same_day = within_day_order(entity)
    if entity is TRANSACTIONS:
        same_day = [F.col(c).desc_nulls_last() for c in entity.values]
    return [F.col("process_date").desc_nulls_last(), *same_day]


def keep_first(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``by`` group: the first under ``order``. NULL keys form one group."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_survivor_rank", rank).filter("_survivor_rank = 1").drop(
        "_survivor_rank"
    )
