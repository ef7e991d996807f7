"""Merchants that share customers.

Customers are reduced to the set of merchants they buy from. Tasks count how often
two merchants meet in such sets and pass on one row per pair of merchants, however
many customers share them; a customer of very many merchants is counted in steps of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.models import resolved_merchant_key
from ledgerlake.sources.tables import checkpoint

# Pairs that a task holds before it adds them up and passes them on.
HELD_PAIRS = 4_000_000


def _count_pairs(batches: Iterator[pd.DataFrame], held_pairs: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = batch["merchants"]
        customer = np.repeat(np.arange(len(sets)), sets.map(len))
        codes, names = pd.factorize(np.concatenate(sets.to_numpy()))
        held: list[np.ndarray] = []

        def added_up() -> pd.DataFrame:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"a": names[pairs // len(names)], "b": names[pairs % len(names)], "n": n})

        for gap in range(1, len(codes)):
            at = np.flatnonzero(customer[:-gap] == customer[gap:])
            if not len(at):
                break
            # Sets are sorted, so a pair of merchants always comes in the same order.
            held.append(codes[at] * len(names) + codes[at + gap])
            if sum(map(len, held)) > held_pairs:
                yield added_up()
                held.clear()
        if held:
            yield added_up()


def related_merchants(transactions: DataFrame, k: int = 10, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """For each merchant the ``k`` others whose customers overlap most with its own.

    ``similarity`` is the share of customers in common among the customers of either;
    ties go to the smaller key. Rows without merchant or customer do not count, nor
    does how often somebody buys. Merchants without shared customers have no row.
    """
    bought = checkpoint(
        transactions.filter(F.col("merchant").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", resolved_merchant_key("merchant").alias("merchant_key"))
        .distinct()
    )
    sizes = checkpoint(bought.groupBy("merchant_key").agg(F.count(F.lit(1)).alias("customers")))
    sets = bought.groupBy("customer_id").agg(F.array_sort(F.collect_list("merchant_key")).alias("merchants"))
    pairs = (
        sets.filter(F.size("merchants") > 1)
        .select("merchants")
        .mapInPandas(lambda batches: _count_pairs(batches, held_pairs), "a string, b string, n long")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("shared_customers"))
        .join(sizes.toDF("a", "of_a"), "a")
        .join(sizes.toDF("b", "of_b"), "b")
    )
    similarity = F.col("shared_customers") / (F.col("of_a") + F.col("of_b") - F.col("shared_customers"))
    ways = [F.struct(F.col(x).alias("merchant_key"), F.col(y).alias("related_key")) for x, y in ("ab", "ba")]
    ranked = pairs.select(F.explode(F.array(*ways)).alias("of"), "shared_customers", similarity.alias("similarity")).select(
        "of.*", "shared_customers", "similarity"
    )
    best = Window.partitionBy("merchant_key").orderBy(F.col("similarity").desc(), "related_key")
    return (
        ranked.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("merchant_key", "rank", "related_key", "shared_customers", "similarity")
    )
