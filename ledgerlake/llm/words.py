"""Words and word shingles of a text as 64-bit hashes, computed with numpy.

Words are runs of bytes other than the ASCII white space characters (space,
tab, line feed, vertical tab, form feed, carriage return); A-Z are lowered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LETTER = np.ones(256, bool)
_LETTER[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
# Powers of an odd number by position in the word; they repeat after 65,536 bytes.
_POWERS = np.cumprod(np.full(1 << 16, 0x5851F42D4C957F2D, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_in_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, in order, and the line it is in, counted by line feeds from 0."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    letter = _LETTER[data]
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not lengths.size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.cumsum(lengths) - lengths
    body = data[letter]
    place = np.arange(body.size) - np.repeat(first, lengths)
    sums = np.add.reduceat((_LOWER[body] + np.uint64(1)) * _POWERS[place & 0xFFFF], first)
    return mix(sums + lengths.astype(np.uint64)), np.cumsum(data == 10)[edges[::2]]


def texts_together(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
    """Successive texts joined by line feeds until they have ``size`` characters.

    Comes with the row of each text and the line it begins at; NULL and empty
    texts are left out. Numpy then works on long arrays, not on many short ones.
    """
    rows, starts, parts, length, line = [], [], [], 0, 0
    for row, text in enumerate(texts):
        text = text.as_py()
        if text:
            rows.append(row)
            starts.append(line)
            parts.append(text)
            length += len(text)
            line += text.count("\n") + 1
        if length >= size:
            yield np.array(rows), np.array(starts), "\n".join(parts)
            rows, starts, parts, length, line = [], [], [], 0, 0
    if parts:
        yield np.array(rows), np.array(starts), "\n".join(parts)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; none for NULL or a text without words."""
    return words_in_lines(text)[0]


def shingle_hashes(words: np.ndarray, length: int = 5) -> np.ndarray:
    """Distinct hashes of ``length`` successive words, sorted; a shorter text is one shingle."""
    if not words.size:
        return words
    length = min(length, words.size)
    total = np.full(words.size - length + 1, length, np.uint64)
    for k in range(length):
        total = mix(total + words[k : words.size - length + 1 + k])
    return np.unique(total)
