"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The model is compiled into a transducer: the normaliser (a space is written as
a visible mark, one is put in front) feeds arcs that each read one piece, with
arcs for single bytes where a character has no piece. An arc may follow
another only if merging both surfaces by the model's merge order gives back
just these two pieces; every other continuation has infinite weight. A text's
encoding is the shortest path of the composed machine in the tropical semiring
(weights add along a path, the smallest sum wins), with weight 1 per piece. By
the way pairs are admitted, it is the model's own byte-pair encoding.

No piece reaches across the start of a word, so the path of a text is the
chain of its words' paths, and these are kept between texts.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
KEPT_WORDS = 600_000


class PieceTransducer:
    """Compiled byte-pair model with byte fallback; small enough to send to every task."""

    def __init__(self, pieces: Iterable[str], scores: Iterable[float], byte_ids: Iterable[int], prefix: bool):
        self.pieces, self.scores, self.byte_ids = list(pieces), list(scores), list(byte_ids)
        self.prefix = prefix
        self._prepare()

    @classmethod
    def from_model(cls, path: str) -> PieceTransducer:
        """Compile a ``.model`` file; raises ValueError for models of another kind."""
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules, kinds = model.normalizer_spec, [p.type for p in model.pieces]
        known = type(model.pieces[0])
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or kinds.count(known.BYTE) != 256
        ):
            raise ValueError("only byte-pair models with byte fallback and plain normalisation are supported")
        plain = [p.piece if kind == known.NORMAL else "" for p, kind in zip(model.pieces, kinds)]
        byte_ids = [i for i, kind in enumerate(kinds) if kind == known.BYTE]
        return cls(plain, (p.score for p in model.pieces), byte_ids, rules.add_dummy_prefix)

    def _prepare(self) -> None:
        self.ids = {p: i for i, p in enumerate(self.pieces) if p}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("pieces that reach across the start of a word are not supported")
        line = "" if any("\n" in p for p in self.ids) else "\n"
        self.units = re.compile(f"{MARK}*[^{MARK}{line}]+|{MARK}+" + f"|{line}" * bool(line))
        # Length of the longest piece by its first three characters.
        self.reach: dict[str, int] = {}
        for p in self.ids:
            self.reach[p[:3]] = max(len(p), self.reach.get(p[:3], 0))
        # Neighbouring characters inside any piece; no piece reaches across others.
        self.joined = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.follows: defaultdict[int, dict[int, bool]] = defaultdict(dict)
        self.judged = 0
        self.ends: dict[int, tuple[list, list] | None] = {}
        self.paths: dict[str, bytes] = {}
        self.surfaces = [p.replace(MARK, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([value])

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("pieces", "scores", "byte_ids", "prefix")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _edges(self, piece: int) -> tuple[list, list] | None:
        """How merging builds a piece: the parts that stood at its left and right end in turn.

        Each comes with the score of the merge that ended it. None when merging
        the piece's characters does not lead to the piece.
        """
        if piece in self.ends:
            return self.ends[piece]
        parts, left, right = list(self.pieces[piece]), [], []
        while len(parts) > 1:
            joined = [
                (-self.scores[self.ids[a + b]], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids
            ]
            if not joined:
                break
            cost, at = min(joined)
            if at == 0:
                left.append((parts[0], -cost))
            if at == len(parts) - 2:
                right.append((parts[-1], -cost))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        last = (parts[0], float("-inf"))
        self.ends[piece] = ([*left, last], [*right, last]) if len(parts) == 1 else None
        return self.ends[piece]

    def _admits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` (-1: the start, or a character without a piece).

        It may unless some part at the end of the one and some part at the
        beginning of the other would have merged while both stood there.
        """
        after = self._edges(right)
        before = self._edges(left)[1] if left >= 0 and after else []
        found = after is not None and not any(
            (i := self.ids.get(x + y)) and self.scores[i] > end_x and self.scores[i] >= end_y
            for x, end_x in before
            for y, end_y in after[0]
        )
        self.judged += 1
        if self.judged % (2 * KEPT_WORDS) == 0:
            self.follows.clear()
        self.follows[left][right] = found
        return found

    def _shortest(self, unit: str) -> list[int]:
        """Ids along the shortest path that reads ``unit``.

        At most one admitted path leads to each place in the text, so the search
        follows the longest admitted piece, steps back where none continues, and
        the first path that reaches the end is the shortest.
        """
        n, get, pieces, reach, closed = len(unit), self.ids.get, self.ids, self.reach.get, set()
        ends, path, last = [0], [], -1
        while (at := ends[-1]) < n:
            follows = self.follows[last]
            for end in range(min(n, at + reach(unit[at : at + 3], 2)), at, -1):
                piece = get(unit[at:end])
                if piece and end not in closed:
                    admitted = follows.get(piece)
                    if self._admits(last, piece) if admitted is None else admitted:
                        break
            else:
                piece, end = -1, at + 1
                if unit[at] in pieces or end in closed:
                    closed.add(ends.pop())
                    path.pop()
                    last = path[-1] if path else -1
                    continue
            ends.append(end)
            path.append(piece)
            last = piece
        if -1 in path:
            starts = zip(path, ends)
            return [
                i
                for piece, at in starts
                for i in ([piece] if piece >= 0 else [self.byte_ids[b] for b in unit[at].encode("utf-8", "surrogatepass")])
            ]
        return path

    def _path(self, unit: str) -> bytes:
        """Ids of a unit not met before, as bytes; marks at its end are looked up apart from the word."""
        if unit[-1:].isalnum():
            return array("i", self._shortest(unit)).tobytes()
        for at in range(len(unit) - 1, 0, -1):
            if unit[at - 1 : at + 1] not in self.joined:
                word, rest = unit[:at], unit[at:]
                for part in (word, rest):
                    if part not in self.paths:
                        self.paths[part] = array("i", self._shortest(part)).tobytes()
                return self.paths[word] + self.paths[rest]
        return array("i", self._shortest(unit)).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; none for NULL and the empty text."""
        if not text:
            return np.empty(0, np.int32)
        units = self.units.findall(MARK * self.prefix + text.replace(" ", MARK))
        if len(self.paths) > KEPT_WORDS:
            self.paths.clear()
        for unit in set(units):
            if unit not in self.paths:
                self.paths[unit] = self._path(unit)
        return np.frombuffer(b"".join(map(self.paths.__getitem__, units)), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; control pieces have none, bytes that are no text become U+FFFD."""
        data = b"".join(map(self.surfaces.__getitem__, ids))
        return (data[1:] if self.prefix and data[:1] == b" " else data).decode("utf-8", "replace")


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    """All rows in one Arrow array, without an object per value."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))


def encoded(text: Column, model: PieceTransducer) -> Column:
    """Piece ids of a text column as array<int>; empty for NULL."""

    @F.arrow_udf("array<int>")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield _lists([model.encode(text.as_py()) for text in texts])

    return encode(text)


def decoded(ids: Column, model: PieceTransducer) -> Column:
    """Text of a column of piece ids; NULL ids give an empty text."""

    @F.arrow_udf("string")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in parts:
            yield pa.array([model.decode(row.as_py() or []) for row in rows], pa.string())

    return decode(ids)


def round_trip(text: Column, model: PieceTransducer) -> Column:
    """Struct of ``token_ids`` and ``decoded``, the text they decode to; each text is encoded once."""

    @F.arrow_udf("token_ids array<int>, decoded string")
    def both(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            ids = [model.encode(text.as_py()) for text in texts]
            back = pa.array([model.decode(row.tolist()) for row in ids], pa.string())
            yield pa.StructArray.from_arrays([_lists(ids), back], names=["token_ids", "decoded"])

    return both(text)
