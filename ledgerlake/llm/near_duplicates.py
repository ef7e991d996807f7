"""Near duplicates by min-max hashing, with every link confirmed on full sets.

A document is the set of its word shingles. Under each of a number of hash
permutations both the smallest and the largest value are kept, which gives two
independent samples of the set for one evaluation; documents share a value with
the probability of their Jaccard similarity. Values are grouped into bands, and
documents that agree on a band fall into one bucket and are candidates.

Documents with the same set are one before anything else happens. The buckets
with the same smallest document form a group, so a document comes to a few groups,
not to all its buckets, and no pair of a bucket is lost. Groups are compared inside
tasks, first by one bit of every hash value: a document stays when its bits differ
from another's no more than those of similar sets do. Only texts that stay are read
again, and their full sets decide. A group passes on one row per linked document,
never its pairs. Groups of many documents are dealt to several tasks in blocks, so
that every two blocks meet.

The bits of two linked documents differ by more than the limit with a probability
below one in a hundred thousand, less than that of sharing no bucket.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import mix, shingle_hashes, word_hashes
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import join_splitting_hot_keys, shuffle_partitions

BANDS = 36
ROWS = 6
PERMUTATIONS = BANDS * ROWS // 2
# Bits of similar sets may differ by this share more than expected: five standard deviations.
MARGIN = 0.09
# Documents of a group that one task compares with each other.
GROUP_ROWS = 4096
# Slots of the bitmap that spares texts of no pair the shuffle; it never grows.
SLOTS = 1 << 20


def _signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Smallest and largest value under each permutation."""
    low = np.full(len(factors), 2**32 - 1, np.uint32)
    high = np.zeros(len(factors), np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for part in range(0, len(short), 4096):
        values = factors[:, None] * short[None, part : part + 4096] + shifts[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def signatures(docs: DataFrame, words: int = 5) -> DataFrame:
    """doc_id, n_shingles, set_id (16 bytes that name the set), bands and bits.

    Texts without words have no set_id, bands or bits.
    """
    schema = "doc_id long, n_shingles long, set_id binary, bands array<long>, bits array<long>"
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, PERMUTATIONS, np.uint32)
    shuffled = random.permutation(2 * PERMUTATIONS)
    salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, rows = [], [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(word_hashes(text.as_py()), words)
                counts.append(len(shingles))
                if len(shingles):
                    sums = np.array([shingles.sum(), mix(shingles).sum()], np.uint64)
                    names.append(sums.tobytes())
                    rows.append(_signature(shingles, factors, shifts)[shuffled])
                else:
                    names.append(None)
            values = np.array(rows, np.uint32).reshape(-1, BANDS, ROWS)
            keys = np.repeat(salts[None], len(values), axis=0)
            for k in range(ROWS):
                keys = mix(keys + values[:, :, k])
            single = (mix(values.reshape(-1, BANDS * ROWS).astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
            packed = np.packbits(np.pad(single, ((0, 0), (0, -single.shape[1] % 64))), axis=1)
            bits, keys = iter(packed.view(np.int64)), iter(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.array([next(keys) if n else None for n in counts], pa.list_(pa.int64())),
                    pa.array([next(bits) if n else None for n in counts], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_id", "bands", "bits"],
            )

    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(rep, shingles) of the documents in ``wanted``."""

    @F.pandas_udf("array<long>")
    def full(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(word_hashes(t), words).view(np.int64) for t in texts], dtype=object)

    slot = F.pmod(F.xxhash64("rep"), F.lit(SLOTS))
    word, bit = F.floor(slot / 64).cast("int"), (slot % 64).cast("int")
    used = [0] * (SLOTS // 64)
    marks = wanted.select(word.alias("word"), F.expr("1L").alias("one"), bit.alias("bit"))
    shifted = F.expr("bit_or(shiftleft(one, bit))").alias("bits")
    for row in marks.groupBy("word").agg(shifted).collect():
        used[row["word"]] = row["bits"]
    bitmap = F.from_json(F.lit(json.dumps(used)), "array<bigint>")
    rows = docs.select(F.col("doc_id").alias("rep"), "text")
    rows = rows.filter(F.getbit(F.get(bitmap, word), bit) == 1).join(wanted, "rep", "left_semi")
    return rows.dropDuplicates(["rep"]).select("rep", full("text").alias("shingles"))


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` (group, rep, ...) in tasks of whole groups, sorted by the added column ``task``.

    A group of more than GROUP_ROWS documents is cut into blocks, and each two blocks
    form a task group of their own.
    """
    # Of GROUP_ROWS rows at most one begins such a group.
    large = members.groupBy("group").count().filter(F.col("count") > GROUP_ROWS).select(
        "group", F.ceil(2 * F.col("count") / GROUP_ROWS).cast("int").alias("blocks")
    )
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("rep", F.lit(1)), blocks).cast("int")
    pair = F.struct(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return (
        members.join(F.broadcast(large), "group", "left")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("task", F.xxhash64("group", pair))
        .repartition(shuffle_partitions(members), "task")
        .sortWithinPartitions("task")
        .select("task", *members.columns)
    )


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """(group, reps, arrays of ``column``) of every task group; batches are sorted by task."""

    def whole(table: pa.Table) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        lists = table[column].combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))[:-1]
        values = np.split(lists.flatten().to_numpy(zero_copy_only=False), ends)
        group, rep, task = (table[c].to_numpy() for c in ("group", "rep", "task"))
        edges = [0, *(np.flatnonzero(np.diff(task)) + 1), len(task)]
        for start, end in zip(edges, edges[1:]):
            if end - start > 1:
                yield int(group[start]), rep[start:end], values[start:end]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and held[0]["task"][0] != batch["task"][-1]:
            first = int(np.searchsorted(batch["task"].to_numpy(), batch["task"][-1].as_py()))
            yield from whole(pa.Table.from_batches([*held, batch.slice(0, first)]))
            held = [batch.slice(first)]
        else:
            held.append(batch)
    if held:
        yield from whole(pa.Table.from_batches(held))


def _pairs_batch(first: list[np.ndarray], second: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(c) if c else np.empty(0, np.int64) for c in (first, second)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _likely(members: DataFrame, percent: int) -> DataFrame:
    """(group, rep) of the members (group, rep, bits) that may be similar to another of their group."""
    limit = ((100 - percent) / 200 + MARGIN) * BANDS * ROWS

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, reps = [], []
        for group, rep, values in _groups(batches, "bits"):
            bits = np.stack(values).view(np.uint64)
            found = np.zeros(len(rep), bool)
            for at in range(0, len(rep), 256):
                part = bits[at : at + 256]
                close = np.bitwise_count(part[:, None] ^ bits[None]).sum(axis=2, dtype=np.int16) <= limit
                close[np.arange(len(part)), at + np.arange(len(part))] = False
                found[at : at + 256] = close.any(axis=1)
            groups.append(np.full(found.sum(), group))
            reps.append(rep[found])
        yield _pairs_batch(groups, reps, ["group", "rep"])

    return _dealt(members).mapInArrow(near, "group long, rep long").distinct()


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of distinct values, the first set that links lead to.

    The values that several sets have are the columns of a matrix of zeros and ones;
    its product with itself counts what every two sets share.
    """
    sizes = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    several = count[column] > 1
    row, column = row[several], (np.cumsum(count > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        low, high = np.searchsorted(column, [start, start + 2048])
        has = np.zeros((len(sets), min(2048, int(column[-1]) + 1 - start)), np.float32)
        has[row[low:high], column[low:high] - start] = 1
        shared += has @ has.T
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        reached = [i] if first[i] < 0 else []
        while len(reached):
            first[reached] = i
            # At most 64 rows at a time, each row once.
            rows, later = reached[:64], reached[64:]
            open_ = np.flatnonzero(first < 0)
            linked = (100 + percent) * shared[np.ix_(rows, open_)].astype(np.int64) >= percent * (
                sizes[rows][:, None] + sizes[open_]
            )
            found = open_[linked.any(axis=0)]
            first[found] = i
            reached = [*later, *found]
    return first


def _links(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect the similar members (group, rep, shingles) of every group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, others = [], []
        for _, rep, sets in _groups(batches, "shingles"):
            first = linked_sets(sets, percent)
            joined = first != np.arange(len(rep))
            ends.append(rep[first[joined]])
            others.append(rep[joined])
        yield _pairs_batch(ends, others, ["a", "b"])

    return _dealt(members).mapInArrow(compare, "a long, b long").distinct()


def _representatives(described: DataFrame) -> DataFrame:
    """One row per different set: its smallest doc_id, with bands and bits."""
    return described.filter("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("bits").alias("bits")
    )


def _components(reps: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """(rep, into): the smallest document that links lead to, for representatives that have links."""
    entries = reps.select("rep", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("rep").alias("group")).filter("n > 1")
    entries = join_splitting_hot_keys(entries, shared.select("bucket", "group"), "bucket", "inner", ["rep"])
    members = entries.select("group", "rep").distinct().join(reps.select("rep", "bits"), "rep")
    likely = stored(_likely(stored(members, "near-duplicate-groups"), percent), "near-duplicate-candidates")
    sets = stored(_shingle_sets(docs, likely.select("rep").distinct(), words), "near-duplicate-sets")
    links = stored(_links(likely.join(sets, "rep"), percent), "near-duplicate-links")
    return connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).toDF("rep", "into")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents whose sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` per cent are linked; ``component_id`` is the smallest
    doc_id that links lead to, and its document is kept. A text of fewer words is
    one shingle; NULL, empty and blank texts are linked with nothing. Rows that
    repeat a doc_id share its component; a row without doc_id is never linked
    with others, has no component and is kept.
    """
    described = stored(signatures(docs, words), "near-duplicate-signatures")
    reps = stored(_representatives(described), "near-duplicate-representatives")
    labels = _components(reps, docs, percent, words)
    named = reps.join(labels, "rep", "left").select("set_id", F.coalesce("into", "rep").alias("rep"))
    placed = join_splitting_hot_keys(
        described.select("doc_id", "n_shingles", "set_id"), named, "set_id", "left", ["doc_id"]
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("rep", "doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The rows of ``docs`` without those whose near duplicate with a smaller doc_id stays."""
    dropped = near_duplicates(docs, percent, words).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
