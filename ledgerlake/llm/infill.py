"""Fill-in-middle rearrangement of texts: train on what comes before and after a gap.

A text is cut at two places drawn from its id, and the middle part moves to the
end, behind marks that name the parts. Cuts are counted in words or in code
points, while texts are spliced as UTF-8 bytes. To convert between the two, only
the characters of several bytes are indexed: their places and how many bytes
each has beyond one. A binary search in that index corrects a cut; between two
such characters, and throughout ASCII text, a code point is a byte.

The cuts are found with numpy over many texts at once; splicing, marks and
restoring are Spark functions. Texts are never cut short, and every row stands
for itself, so repeated ids and copies need no care.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts of about this many bytes are worked on together.
TOGETHER = 1 << 22

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class ExceptionIndex:
    """Converts between byte and code-point places in UTF-8 ``data``."""

    def __init__(self, data: np.ndarray):
        lead = np.flatnonzero(data >= 0xC0)
        # A first byte from 0xC0, 0xE0 or 0xF0 on is followed by one, two or three more.
        extra = 1 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.bytes = lead
        self.chars = lead - self.excess[:-1]

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        """Code points before each byte place (which must begin a character)."""
        return places - self.excess[np.searchsorted(self.bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each code-point place."""
        return places + self.excess[np.searchsorted(self.chars, places)]


def _cut(data: np.ndarray, ends: np.ndarray, draws: list[np.ndarray], words: bool) -> list[np.ndarray]:
    """n, bytes and code points of prefix and middle of successive texts in ``data``."""
    starts = np.concatenate([[0], ends[:-1]])
    index = ExceptionIndex(data)
    if words:
        letter = _LETTER[data]
        goes_on = letter[1:] & letter[:-1]
        begins = (data & 0xC0) != 0x80
        begins[1:] &= ~goes_on
        begins[starts[starts < data.size]] = True
        units = np.append(np.flatnonzero(begins), data.size)
        first = np.searchsorted(units, np.append(starts, data.size))
    else:
        first = index.to_chars(np.append(starts, data.size))
    n = np.diff(first)
    places = np.sort([draw % (n + 1) for draw in draws], axis=0) + first[:-1]
    cuts = units[places] if words else index.to_bytes(places)
    before = index.to_chars(np.stack([starts, *cuts]))
    return [n, *np.diff(np.stack([starts, *cuts]), axis=0), *np.diff(before, axis=0)]


_CUTS = ("n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars")


def _cuts(text: Column, first: Column, second: Column, words: bool) -> Column:
    @F.arrow_udf(", ".join(f"{name} long" for name in _CUTS))
    def cut(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in parts:
            texts = texts.cast(pa.large_binary())
            draws = [draw.to_numpy(zero_copy_only=False) for draw in draws]
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            # Groups of texts that begin within the same stretch of bytes.
            group = (offsets[:-1] - offsets[0]) // TOGETHER
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
            found = [
                _cut(data[offsets[a] : offsets[b]], offsets[a + 1 : b + 1] - offsets[a], [d[a:b] for d in draws], words)
                for a, b in zip(edges, edges[1:])
                if a < b
            ]
            columns = [np.concatenate(column) for column in zip(*found)] or [np.empty(0, np.int64)] * len(_CUTS)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(_CUTS))

    return cut(text, first, second)


def fill_in_middle(
    docs: DataFrame, epoch: int = 1, percent: int = 90, suffix_first_percent: int = 20, words: bool = True
) -> DataFrame:
    """doc_id, text, n, form, prefix_chars, middle_chars and output of every row of ``docs``.

    ``n`` counts the units that a text may be cut between: runs of the letters A-Z and
    a-z and every other character, or with ``words=False`` all code points. All
    choices follow from ``epoch`` and doc_id. About ``percent`` of the texts are
    rearranged, ``suffix_first_percent`` of these with the suffix in front (form
    ``spm``), the others with the prefix (``psm``). Texts that are empty or have one
    of the marks in them stay as they are (``plain``, lengths NULL). A NULL text
    counts as empty, a NULL doc_id as an empty one. Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), *[d.alias(f"draw{i}") for i, d in enumerate(draw)])
    rows = rows.withColumn("cut", _cuts(F.col("text"), F.col("draw0"), F.col("draw1"), words))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= percent), "plain")
        .when(F.col("draw3") % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    data, first, second = F.encode("text", "UTF-8"), F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")

    def part(start: Column, length: Column) -> Column:
        return F.decode(F.substring(data, (start + 1).cast("int"), length.cast("int")), "UTF-8")

    prefix, middle = part(F.lit(0), first), part(first, second)
    suffix = part(first + second, F.octet_length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    moved = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id",
        "text",
        "cut.n",
        "form",
        F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    # Both forms begin with a mark, so the first part is empty.
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]))
    second, third, fourth = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(second, fourth, third))
        .when(form == "spm", F.concat(third, fourth, second))
        .otherwise(output)
    )
