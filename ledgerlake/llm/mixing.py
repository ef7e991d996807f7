"""Mix sources to target weights that change over the course of training.

A schedule gives a source's weight over training time 0 to 1 as phases
``(end, weight)``. Its integral is the source's overall weight; all words of
the corpus are shared out by these weights, but a source is never repeated
more than ``max_repeats`` times, and what it cannot take goes to the others.

Within a source, documents follow one another in hash order, pass after pass,
until the source's target is reached; the last document is taken in part. A
document that begins after a certain number of words is due at the time when
the schedule has asked for that many: the inverse of the cumulative demand.
Sorting by that time gives the training order.

A source may hold most of the rows, so running word counts are taken in two
steps: within hash buckets, whose number grows with the square root of the
rows, and over the buckets' sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Schedule = Sequence[tuple[float, float]]

WORD = r"[^\x20\x09-\x0D]+"

# Overall weights 1, 2 and 3: the first fades out, the last grows towards the end.
CURRICULUM: tuple[Schedule, ...] = (
    ((0.2, 1.5), (0.8, 1.0), (1.0, 0.5)),
    ((1.0, 2.0),),
    ((0.2, 1.5), (0.8, 3.0), (1.0, 4.5)),
)


def integral(schedule: Schedule) -> float:
    """The schedule's weight accumulated from time 0 to 1."""
    starts = [0.0, *(end for end, _ in schedule)]
    return sum((end - start) * weight for start, (end, weight) in zip(starts, schedule))


def due_time(share: Column, schedule: Schedule) -> Column:
    """Training time at which ``share`` (0 to 1) of the source's demand has accumulated."""
    area = share * integral(schedule)
    start, before, found = 0.0, 0.0, None
    for end, weight in schedule:
        after = before + (end - start) * weight
        if weight > 0:
            time = F.lit(start) + (area - before) / weight
            found = F.when(area <= after, time) if found is None else found.when(area <= after, time)
        start, before = end, after
    return F.least(found.otherwise(F.lit(1.0)), F.lit(1.0))


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], max_repeats: int) -> DataFrame:
    """Per source (source, source_size): its schedule's number and its target in words.

    Sources take the schedules in turn, by code point, NULL last. A source is at
    its limit when its fair share exceeds ``max_repeats`` times its size; with
    sources ordered by limit over weight, those at their limit come first.
    """
    if not all(integral(s) > 0 for s in schedules):
        raise ValueError("every schedule needs a weight above 0")
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*[F.lit(float(integral(s))) for s in schedules])
    numbered = sizes.withColumn("schedule", (F.row_number().over(by_name) - 1) % len(schedules))
    numbered = numbered.withColumn("weight", F.get(weights, "schedule")).withColumn(
        "limit", max_repeats * F.col("source_size").cast("double")
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    others = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limited = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shared = numbered.withColumn(
        "rate",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(limited), F.lit(0.0)))
        / F.sum("weight").over(others),
    )
    fits = F.col("rate") * F.col("weight") <= F.col("limit")
    return shared.withColumn("rate", F.max(F.when(fits, F.col("rate"))).over(everything)).select(
        "source",
        "source_size",
        "schedule",
        F.least("limit", F.coalesce("rate", F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def plan_mix(
    rows: DataFrame, schedules: Sequence[Schedule] = CURRICULUM, max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """``rows`` (doc_id, source, size, anything else) with what the mix takes of each.

    Added: source_size, target, taken (words, repeats counted) and ``places``,
    one (time, words) per repeat that is taken. Rows without words are never
    taken. Reruns agree; rows repeating a doc_id are separate documents.
    """
    buckets = max(1, math.isqrt(rows.count()))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = rows.withColumn("bucket", F.pmod(order, F.lit(buckets)))
    parts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("part"))
    sizes = parts.groupBy("source").agg(F.sum("part").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part").over(earlier), F.lit(0)))
    targets = source_targets(sizes, schedules, max_repeats).withColumnRenamed("source", "of")
    offsets = parts.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("bucket").alias("in"), "before", "source_size", "schedule", "target"
    )
    within = (
        Window.partitionBy("source", "bucket")
        .orderBy(order, "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in"))
    )
    begin = F.col("before") + F.col("inside")
    words = F.round("target").cast("bigint")

    def place(turn: Column) -> Column:
        start = begin + turn * F.col("source_size")
        taken = F.greatest(F.lit(0), F.least(F.col("size"), words - start)).cast("bigint")
        share = F.when(words > 0, (start + taken / 2) / F.greatest(words, F.lit(1)))
        time = F.lit(None).cast("double")
        for number, schedule in enumerate(schedules):
            time = F.when(F.col("schedule") == number, due_time(share, schedule)).otherwise(time)
        return F.struct(time.alias("time"), taken.alias("words"))

    turns = F.transform(F.sequence(F.lit(0), F.lit(max_repeats)), place)
    placed = placed.withColumn("places", F.filter(turns, lambda x: x["words"] > 0))
    total = F.aggregate("places", F.lit(0).cast("bigint"), lambda n, x: n + x["words"])
    return placed.withColumn("taken", total).drop(
        "bucket", "of", "in", "before", "inside", "schedule"
    )


def mix_documents(
    docs: DataFrame, schedules: Sequence[Schedule] = CURRICULUM, max_repeats: int = 3
) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source, more) in training order, repeats included.

    A document that a source's target cuts keeps its first words only. Rows the
    mix does not take, among them those without words, are left out.
    """
    rows = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.struct("*").alias("row"),
    )
    mixed = (
        plan_mix(rows, schedules, max_repeats)
        .select("row", "size", F.explode("places").alias("place"))
        .repartitionByRange("place.time")
        .sortWithinPartitions("place.time")
    )
    # Each piece is a word with the white space before it.
    pieces = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("place.words") >= F.col("size"), F.col("row.text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), F.col("place.words").cast("int")), "")
    )
    return mixed.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
