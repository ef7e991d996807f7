"""Spelling variants: words one letter apart, each led back to its most frequent form.

The vocabulary is sorted, so words with a common beginning stand together. The
comparison of a word with the list goes down these common beginnings: the rows
of the edit matrix, of which one edit needs only the three cells around the
diagonal, are computed once for each beginning and serve all words that share
it. When every cell is above one, the whole range of words is skipped.

Two words of six letters or more that are one edit apart agree in their first
three or in their last three letters. So the list is sorted twice, by the words
and by the reversed words, and dealt to tasks by these three letters. A group
with very many words is compared by several tasks, each of which answers for a
part of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.operators.joins import shuffle_partitions

SHARED = 3
SHORTEST = 2 * SHARED
#: Words of one group that a single task answers for.
GROUP_PART = 50_000
#: Distinct words that a task adds up before it passes them on.
KEPT_COUNTS = 200_000
#: Words that are compared with the list together.
TOGETHER = 4096

_WORD = re.compile(f"[A-Za-zÀ-ÿ]{{{SHORTEST},}}")
_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def _count_batches(batches: Iterable[pa.RecordBatch], slip: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        words, n = pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())
        return pa.RecordBatch.from_arrays([words, n], schema=_COUNTS)

    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            begun = crc32(f"{doc.as_py()}:".encode())
            # Lowering bytes changes A-Z only.
            lowered = (text.as_py() or "").encode("utf-8", "replace").lower().decode()
            for word, n in Counter(_WORD.findall(lowered)).items():
                if slip:
                    drawn = crc32(word.encode(), begun)
                    if drawn % slip == 0:
                        gone = drawn % len(word)
                        word = word[:gone] + word[gone + 1 :]
                        if len(word) < SHORTEST:
                            continue
                counts[word] += n
            if len(counts) >= KEPT_COUNTS:
                yield passed_on()
                counts.clear()
    yield passed_on()


def count_words(docs: DataFrame, at_least: int = 5, slip: int = 0) -> DataFrame:
    """(word, n): runs of the letters A-Z, a-z and U+00C0 to U+00FF, only A-Z lowered.

    Words of fewer than six letters or ``at_least`` occurrences are left out. With
    ``slip``, about one in so many (document, word) pairs loses a letter, by a
    checksum of both, to imitate typing errors. NULL texts have no words; repeated
    rows count again.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("text").cast("string"))
    counted = rows.mapInArrow(lambda batches: _count_batches(batches, slip), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= at_least)


class SortedWords:
    """A sorted list of distinct words (latin-1 bytes) as ranges of common beginnings.

    ``list_id`` parts lists that stand one after the other.
    """

    def __init__(self, words: np.ndarray, list_id: np.ndarray):
        self.letters = np.zeros((words.size, words.itemsize + 3), np.uint8)
        self.letters[:, :-3] = words.view(np.uint8).reshape(words.size, -1)
        self.length = np.char.str_len(words)
        differ = self.letters[1:] != self.letters[:-1]
        common = np.where(list_id[1:] != list_id[:-1], 0, differ.argmax(1))
        self.common = np.concatenate([[0], common])

    def ranges(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last place (exclusive) of the words that share ``depth`` letters."""
        starts = np.flatnonzero(self.common < depth)
        ends = np.append(starts[1:], self.length.size)
        long_enough = self.length[starts] >= depth
        return starts[long_enough], ends[long_enough]

    def one_edit_apart(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked place, other place) with one edit between them after three shared letters."""
        starts, ends = self.ranges(SHARED)
        word, node = asked, np.searchsorted(starts, asked, "right") - 1
        # Edit distances between the beginning and as many letters of the word less one, as many, and one more.
        less, same, more = (np.full(word.size, x, np.int8) for x in (1, 0, 1))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        depth = SHARED
        while word.size:
            place = starts[node]
            beyond = self.length[word] - depth
            distance = np.select([beyond == -1, beyond == 0, beyond == 1], [less, same, more], 2)
            hit = (self.length[place] == depth) & (distance == 1)
            found.append((word[hit], place[hit]))

            longer, longer_ends = self.ranges(depth + 1)
            low, high = np.searchsorted(longer, starts)[node], np.searchsorted(longer, ends)[node]
            count = high - low
            parent = np.repeat(np.arange(word.size), count)
            child = np.arange(parent.size) - np.repeat(np.cumsum(count) - count, count) + low[parent]
            letter, asker = self.letters[longer[child], depth], word[parent]
            differs = [self.letters[asker, depth + i] != letter for i in (-1, 0, 1)]
            less, same, more = less[parent], same[parent], more[parent]
            new_less = np.minimum(less + differs[0], same + 1)
            new_same = np.minimum(np.minimum(same + differs[1], more + 1), new_less + 1)
            new_more = np.minimum(more + differs[2], new_same + 1)
            alive = np.minimum(np.minimum(new_less, new_same), new_more) <= 1
            word, node = asker[alive], child[alive]
            less, same, more = (x[alive].astype(np.int8) for x in (new_less, new_same, new_more))
            starts, ends = longer, longer_ends
            depth += 1
        asked, other = zip(*found) if found else ((), ())
        return np.concatenate(asked or [asked]), np.concatenate(other or [other])


def _near_in_lists(rows: pd.DataFrame) -> pd.DataFrame:
    """Nearest words of the rows that ask; ``rows`` holds whole groups in sorted order."""
    words = rows["spelled"].to_numpy().astype("S")
    reverse = rows["reverse"].to_numpy()
    n = rows["n"].to_numpy()
    lists = SortedWords(words, rows["part"].to_numpy() * 2 + reverse)
    plain = np.array([w[::-1] if r else w for w, r in zip(words, reverse)])
    order = np.empty(len(rows), np.int64)
    order[np.argsort(plain, kind="stable")] = np.arange(len(rows))
    head = plain.astype(f"S{SHARED}")
    asking = np.flatnonzero(rows["asks"].to_numpy())
    out = []
    for at in range(0, asking.size, TOGETHER):
        word, near = lists.one_edit_apart(asking[at : at + TOGETHER])
        # Words that also agree at the beginning were found in the list that is sorted by it.
        once = ~(reverse[word].astype(bool) & (head[word] == head[near]))
        word, near = word[once], near[once]
        best = np.lexsort((order[near], -n[near], word))
        word, near = word[best], near[best]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out.append((plain[word[first]], np.diff(np.append(first, word.size)), plain[near[first]], n[near[first]]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, "S"), *[np.empty(0, np.int64)] * 3]
    word, near = (np.array([w.decode("latin-1") for w in columns[i].astype("S")], object) for i in (0, 2))
    # Without pairs, pandas' own text type would not convert back to Arrow.
    word, near = pd.Series(word, dtype=object), pd.Series(near, dtype=object)
    return pd.DataFrame({"word": word, "n_near": columns[1], "near": near, "near_n": columns[3]})


def _near_in_task(batches: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Work through a task's sorted rows, about ``size`` at a time, always with whole groups together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < size:
            continue
        rows = pd.concat(held, ignore_index=True)
        head = rows["spelled"].to_numpy().astype(f"S{SHARED}")
        same = (rows[["reverse", "part"]] == rows[["reverse", "part"]].iloc[-1]).all(axis=1) & (head == head[-1])
        ended = int((~same).sum())
        if ended:
            yield _near_in_lists(rows.iloc[:ended].reset_index(drop=True))
        held = [rows.iloc[ended:]]
    if held:
        yield _near_in_lists(pd.concat(held, ignore_index=True))


def near_words(words: DataFrame, group_part: int = GROUP_PART) -> DataFrame:
    """word, n_near, near, near_n: how many words are one edit away, and the most frequent one.

    ``words`` has distinct words of six letters or more, as ``count_words`` gives
    them. Words without a near one are left out; of equally frequent ones the
    first in code-point order is taken. A single task answers for about ``group_part``
    words of one group.
    """
    spelled = F.when(F.col("reverse") == 1, F.reverse("word")).otherwise(F.col("word"))
    lists = (
        words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("reverse"))
        .withColumn("spelled", F.encode(spelled, "ISO-8859-1"))
        .withColumn("group", F.substring("spelled", 1, SHARED))
    )
    sizes = lists.groupBy("reverse", "group").count()
    # Of ``group_part`` words at most one begins such a group.
    large = sizes.filter(F.col("count") > group_part).select(
        "reverse", "group", F.ceil(F.col("count") / group_part).cast("int").alias("parts")
    )
    parts = F.coalesce("parts", F.lit(1))
    dealt = (
        lists.join(F.broadcast(large), ["reverse", "group"], "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("asks", F.pmod(F.xxhash64("word"), parts) == F.col("part"))
        .repartition(shuffle_partitions(words), "reverse", "group", "part")
        .sortWithinPartitions("reverse", "part", "spelled")
        .select("reverse", "part", "spelled", "n", "asks")
    )
    near = dealt.mapInPandas(
        lambda rows: _near_in_task(rows, group_part), "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return (
        near.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every row (word, form), where a form may have a form itself."""
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the steps taken. A form is several times as frequent as its
        # word, so even long chains end after a few rounds.
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(
            found.join(ahead, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ),
            "spelling-roots",
        )
        found = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return found


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every row of ``words`` (word, n).

    ``form`` is the most frequent word one edit away, if it occurs at least ``ratio``
    times as often; ``root`` is where following the forms ends, the word itself if it
    has none. An empty vocabulary gives an empty result.
    """
    words = words.select("word", "n")
    near = words.join(near_words(words), "word", "left")
    taken = F.col("near_n") >= ratio * F.col("n")
    judged = stored(
        near.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(taken, F.col("near")).alias("form"),
            F.when(taken, F.col("near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.filter(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
