"""Near-duplicate lines across documents by an exact set-similarity join.

A line is the set of its words. Lines with the same set are one before anything
is joined. Words are put in order of rarity, counted over all documents; two
lines can only be as similar as asked if they share a word among the rarest few
of each (the prefix), if their lengths are close, and if enough words can still
follow the shared one (its position). Lines are dealt out by prefix word, and
each task compares neighbours of one word with these filters and with a bitmap
of the words, whose differing bits bound the differing words from below.

A line needs one similar earlier line to go, so each word proposes at most one
partner per line, not all pairs, and the nearest of a line's partners is
compared in full first. Only lines that this does not settle, though they had
more candidates, are joined again with all of theirs. Bitmaps of fixed size say
which lines and words that takes; a place that two of them share costs work, not
results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import mix, texts_together, words_in_lines

SLOTS = 1 << 16
MARKS = 1 << 25
# A word is known by the rank of its slot (16 bits) and 28 more bits of its hash; line numbers take the rest.
WORD_BITS = 44
_LINE = "doc_id long, digest long, line int, set_id long, size int, bits long, prefix array<int>"
_PAIR = "later long, later_line int, earlier long, earlier_line int, differ int, more boolean"
_POSTING = "word int, size int, place int, bits long, doc long, line int, asks boolean"
_LATER, _EARLIER = ["later", "later_line"], ["earlier", "earlier_line"]


def _least_shared(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Words that sets of sizes ``a`` and ``b`` must share."""
    return -(-percent * (a + b) // (100 + percent))


def _word_ranks(docs: DataFrame) -> np.ndarray:
    """Ranks of words by how often they occur, by a slot of their hash: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, _, text in texts_together(batch.column("text")):
                words = words_in_lines(text)[0]
                total += np.bincount((words & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": used.astype(np.int32), "n": total[used]})

    parts = docs.select("text").mapInArrow(count, "slot int, n long")
    counts = np.zeros(SLOTS, np.int64)
    for row in parts.groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[row["slot"]] = row["n"]
    ranks = np.empty(SLOTS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(SLOTS, dtype=np.uint64)
    return ranks


def _line_sets(text: str, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Distinct words of lines, rarest first, where each line begins, its number and its set's name."""
    words, line = words_in_lines(text)
    words = ranks[(words & np.uint64(SLOTS - 1)).astype(np.int64)] << np.uint64(28) | words >> np.uint64(36)
    # Line and word fit one number, which sorts far faster than two; more lines than fit go in turns.
    most = 1 << (64 - WORD_BITS)
    for low in range(0, int(line[-1]) + 1 if len(line) else 0, most):
        begin, end = np.searchsorted(line, [low, low + most])
        both = np.sort((line[begin:end] - low).astype(np.uint64) << np.uint64(WORD_BITS) | words[begin:end])
        if not len(both):
            continue
        new = np.ones(len(both), bool)
        new[1:] = both[1:] != both[:-1]
        both = both[new]
        own = (both >> np.uint64(WORD_BITS)).astype(np.int64)
        both &= np.uint64((1 << WORD_BITS) - 1)
        first = np.flatnonzero(np.diff(own, prepend=-1))
        yield both, first, own[first] + low, np.add.reduceat(mix(both), first).view(np.int64)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def describe_lines(docs: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """One row per line with words: its text's digest, its set's name, size, bitmap and prefix words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            digests = batch.column("digest").to_numpy(zero_copy_only=False)
            for rows, starts, text in texts_together(batch.column("text")):
                for words, first, line, name in _line_sets(text, ranks):
                    size = np.diff(first, append=len(words))
                    place = np.arange(len(words)) - np.repeat(first, size)
                    kept = size - -(-percent * size // 100) + 1
                    bits = np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(22) & np.uint64(63)), first)
                    prefix = words[place < np.repeat(kept, size)].astype(np.uint32).view(np.int32)
                    of = np.searchsorted(starts, line, side="right") - 1
                    columns = [ids[rows[of]], digests[rows[of]], (line - starts[of]).astype(np.int32), name, size.astype(np.int32), bits.view(np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, columns), _lists(prefix, kept)],
                        names=["doc_id", "digest", "line", "set_id", "size", "bits", "prefix"],
                    )

    return docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(describe, _LINE)


def _neighbours(rows: dict[str, np.ndarray], fresh: int, percent: int, every: bool) -> Iterator[tuple]:
    """Pairs of rows with the same word that pass all filters; at least one is a new row.

    Rows are sorted by word and size; only those that ask get partners. Without
    ``every``, a later line gets only the partner whose bitmap is nearest, marked
    when there were more.
    """
    word, size, place, doc, line, asks = (rows[k] for k in ("word", "size", "place", "doc", "line", "asks"))
    bits = rows["bits"].view(np.uint64)
    found = []
    at = np.arange(len(word))
    for gap in range(1, len(word)):
        at = at[at < len(word) - gap]
        at = at[(word[at] == word[at + gap]) & (100 * size[at] >= percent * size[at + gap])]
        if not len(at):
            break
        a = at[at + gap >= fresh]
        b = a + gap
        spare = size[a] + size[b] - 2 * _least_shared(size[a], size[b], percent)
        differ = np.bitwise_count(bits[a] ^ bits[b])
        near = differ <= spare
        a, b, spare, differ = a[near], b[near], spare[near], differ[near]
        # Rows that repeat a doc_id can have two sets in one place; neither is earlier.
        apart = (doc[a] != doc[b]) | (line[a] != line[b])
        good = apart & (2 * np.minimum(size[a] - place[a], size[b] - place[b]) >= size[a] + size[b] - spare)
        a, b, differ = a[good], b[good], differ[good]
        first = (doc[a] < doc[b]) | ((doc[a] == doc[b]) & (line[a] < line[b]))
        later, earlier = np.where(first, b, a), np.where(first, a, b)
        found.append((later[asks[later]], earlier[asks[later]], differ[asks[later]]))
    if found:
        later, earlier, differ = map(np.concatenate, zip(*found))
        more = np.bincount(later, minlength=len(word))[later] > 1
        if not every:
            order = np.lexsort((differ, later))
            best = order[np.diff(later[order], prepend=-1) > 0]
            later, earlier, differ, more = later[best], earlier[best], differ[best], more[best]
        yield doc[later], line[later], doc[earlier], line[earlier], differ.astype(np.int32), more


def _proposed(postings: DataFrame, percent: int, every: bool) -> DataFrame:
    """Places of a later and an earlier set that share a prefix word and pass the filters."""
    names = ("word", "size", "place", "bits", "doc", "line", "asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = {k: batch.column(i).to_numpy(zero_copy_only=False) for i, k in enumerate(names)}
            rows = new if held is None else {k: np.concatenate([held[k], new[k]]) for k in names}
            for found in _neighbours(rows, 0 if held is None else len(held["word"]), percent, every):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=[*_LATER, *_EARLIER, "differ", "more"])
            # What may still meet a row to come: the last word's lines of nearly its last size.
            open_rows = (rows["word"] == rows["word"][-1]) & (100 * rows["size"] >= percent * rows["size"][-1])
            held = {k: v[open_rows] for k, v in rows.items()}

    return postings.select(*names).repartition("word").sortWithinPartitions("word", "size").mapInArrow(compare, _PAIR)


def _slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Place of two numbers in a bitmap of fixed size."""
    return (mix(a.astype(np.int64).view(np.uint64) + mix(b.astype(np.int64).view(np.uint64))) % np.uint64(MARKS)).astype(np.int64)


def _has(marks: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (marks[slot >> 6] >> (slot & 63)) & 1 == 1


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """Bitmap of a table of two numbers: it spares most other rows the shuffle and never grows."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_slot(*(c.to_numpy() for c in batch.columns))))], names=["slot"])

    bits = F.expr("bit_or(shiftleft(1L, cast(slot % 64 AS int)))")
    found = pairs.mapInArrow(slots, "slot long").groupBy(F.expr("slot div 64").alias("at")).agg(bits.alias("bits")).toPandas()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return marks


def _confirmed(pairs: DataFrame, docs: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """(later, later_line, name) of the later sets of ``pairs`` that are similar enough to the earlier one."""
    ends = pairs.select(*_LATER).union(pairs.select(*_EARLIER)).toDF("doc", "line")
    # Line -1 stands for the document, so that others are not read.
    marks = _bitmap(ends.select("doc", F.explode(F.array("line", F.lit(-1))).alias("line")))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            wanted = np.flatnonzero(_has(marks, _slot(ids, np.full(len(ids), -1))))
            ids = ids[wanted]
            for rows, starts, text in texts_together(batch.column("text").take(pa.array(wanted))):
                for words, first, line, name in _line_sets(text, ranks):
                    of = np.searchsorted(starts, line, side="right") - 1
                    doc, line = ids[rows[of]], (line - starts[of]).astype(np.int32)
                    chosen = _has(marks, _slot(doc, line))
                    size = np.diff(first, append=len(words))
                    yield pa.RecordBatch.from_arrays(
                        [
                            *[pa.array(column[chosen]) for column in (doc, line, name)],
                            _lists(words[np.repeat(chosen, size)].view(np.int64), size[chosen]),
                        ],
                        names=["doc", "line", "name", "words"],
                    )

    sets = docs.select("doc_id", "text").mapInArrow(full, "doc long, line int, name long, words array<long>")
    # Rows that repeat a doc_id and its text give the same set again. One shuffle serves both joins.
    sets = stored(sets, "line-words").repartition("doc", "line").dropDuplicates(["doc", "line", "name"])
    both = pairs.select(*_LATER, *_EARLIER).join(sets.toDF(*_LATER, "name", "a"), _LATER)
    both = both.join(sets.drop("name").toDF(*_EARLIER, "b"), _EARLIER)
    shared = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - shared
    return both.filter(100 * shared >= percent * union).select(*_LATER, "name").distinct()


def _all_postings(sets: DataFrame, open_sets: DataFrame, percent: int) -> DataFrame:
    """Postings of the words and sizes that lines of ``open_sets`` have in their prefix; these lines ask."""
    asking = _bitmap(open_sets)
    # Similar sizes differ by one step of this scale at most.
    scale = math.log(100 / percent) + 0.01

    def postings(marks: np.ndarray | None):
        def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc, line, size, bits = (batch.column(i).to_numpy() for i in range(4))
                asks, step = _has(asking, _slot(doc, line)), (np.log(size) / scale).astype(np.int64)
                prefix = batch.column(4)
                row, word = prefix.value_parent_indices().to_numpy(), prefix.flatten().to_numpy()
                if marks is None:
                    row, word = row[asks[row]], word[asks[row]]
                    near = [pa.RecordBatch.from_arrays([pa.array(word), pa.array(step[row] + d)], names=["word", "step"]) for d in (-1, 0, 1)]
                    yield from near
                    continue
                place = np.arange(len(row)) - np.searchsorted(row, row)
                kept = _has(marks, _slot(word, step[row]))
                row, word, place = row[kept], word[kept], place[kept].astype(np.int32)
                columns = [word, size[row], place, bits[row], doc[row], line[row], asks[row]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["word", "size", "place", "bits", "doc", "line", "asks"])

        return post

    sets = sets.select("doc", "line", "size", "bits", "prefix")
    return sets.mapInArrow(postings(_bitmap(sets.mapInArrow(postings(None), "word int, step long"))), _POSTING)


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, digest, lines): numbers from 0 of the lines that are similar to an earlier line.

    Lines end at line feeds. Earlier means a smaller doc_id, or the same and a
    smaller number. Lines without words are never reported, nor are lines of
    rows without doc_id. Documents without such lines have no row. ``digest`` is the
    text's ``xxhash64``; it tells rows apart that repeat a doc_id with other texts.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    ranks = _word_ranks(docs)
    lines = stored(describe_lines(docs, ranks, percent), "lines")
    first = F.min(F.struct("doc_id", "line")).alias("first")
    sets = stored(
        lines.groupBy("set_id")
        .agg(first, *[F.first(c).alias(c) for c in ("size", "bits", "prefix")])
        .select(F.col("set_id").alias("name"), F.col("first.doc_id").alias("doc"), "first.line", "size", "bits", "prefix"),
        "line-sets",
    )
    postings = sets.select("doc", "line", "size", "bits", F.posexplode("prefix").alias("place", "word"), F.lit(True).alias("asks"))
    partner = F.struct("differ", *_EARLIER)
    nearest = stored(
        _proposed(postings, percent, every=False)
        .groupBy(*_LATER)
        .agg(
            F.min(partner).alias("nearest"),
            (F.max("more") | (F.min(F.struct(*_EARLIER)) != F.max(F.struct(*_EARLIER)))).alias("more"),
        )
        .select(*_LATER, "nearest.earlier", "nearest.earlier_line", "more"),
        "nearest-lines",
    )
    gone = stored(_confirmed(nearest, docs, ranks, percent), "similar-lines")
    open_sets = stored(nearest.filter("more").join(gone, _LATER, "left_anti").select(*_LATER), "open-lines")
    if not open_sets.isEmpty():
        again = _proposed(_all_postings(sets, open_sets, percent), percent, every=True).select(*_LATER, *_EARLIER).distinct()
        gone = gone.union(_confirmed(stored(again, "line-pairs"), docs, ranks, percent))
    similar = gone.select(F.col("name").alias("set_id"), F.lit(True).alias("similar")).distinct()
    firsts = sets.select(F.col("name").alias("set_id"), "doc", F.col("line").alias("at"))
    marked = lines.select("doc_id", "digest", "line", "set_id").join(firsts.join(similar, "set_id", "left"), "set_id")
    copy = (F.col("doc_id") != F.col("doc")) | (F.col("line") != F.col("at"))
    found = marked.filter(copy | F.col("similar")).groupBy("doc_id", "digest")
    return found.agg(F.array_sort(F.collect_set("line")).alias("lines"))


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as doc_id, n_lines, removed_lines and the text that is left."""
    same = (F.col("doc_id") == F.col("of")) & (F.xxhash64("text") == F.col("digest"))
    joined = docs.select("doc_id", "text").join(removed.toDF("of", "digest", "gone"), same, "left")
    gone, lines = F.coalesce("gone", F.array().cast("array<int>")), F.split("text", "\n")
    kept = F.filter(lines, lambda x, i: ~F.array_contains(F.col("gone"), i))
    return joined.select(
        "doc_id",
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        gone.alias("removed_lines"),
        F.when(F.size(gone) > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
    )
