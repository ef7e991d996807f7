"""Secrets in texts, told from copied examples by who else has them.

Three patterns find what is written like a secret: an assignment to a name such
as ``password``, an access key, a long hexadecimal number. Every other long run
of letters and digits is a candidate. Of all of them only a fingerprint of the
value leaves the text. Over the whole corpus, each fingerprint is counted by the
distinct repositories and owners that have it. A value that many share comes
from documentation or a template; one that a single owner has looks live. A
candidate is reported as a ``token`` when its value looks live and is either as
irregular as a generated key or assigned to a secret's name somewhere else.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.operators.joins import join_splitting_hot_keys

#: Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "token")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

_FINDING = "kind int, start long, end long, value long, irregular boolean"
_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.int32(), "start": pa.int64(), "end": pa.int64(), "value": pa.int64(), "irregular": pa.bool_()}
    )
)


def _fingerprint(value: str) -> int:
    return int.from_bytes(blake2b(value.strip(".=").encode(), digest_size=8).digest(), "big", signed=True)


def _irregular(value: str) -> bool:
    """Letters and digits mixed with at least three bits of entropy a character, as generated keys are."""
    if value.isalpha() or not any(c.isdigit() for c in value) or not any(c.isalpha() for c in value):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= 3


def find_candidates(text: str) -> list[tuple[int, int, int, int, bool]]:
    """(kind, start, end, fingerprint, irregular) of everything in ``text`` that may be a secret.

    Places are code points, ``end`` exclusive. Runs that touch a finding of the
    first three kinds are not repeated as tokens.
    """
    found = [(0, m.start(), m.end(), m.group(2)) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 12]
    found += [(1, *m.span(), m.group()) for m in _ACCESS.finditer(text)]
    found += [(2, *m.span(), m.group()) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for m in _RUN.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            found.append((3, *m.span(), m.group()))
    found.sort(key=lambda f: (f[1], f[0]))
    return [(kind, start, end, _fingerprint(value), _irregular(value)) for kind, start, end, value in found]


def _candidates(text: Column) -> Column:
    names = [field.name for field in _TYPE.value_type]

    @F.arrow_udf(f"array<struct<{_FINDING}>>")
    def found(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            candidates = [find_candidates(text.as_py() or "") for text in texts]
            yield pa.array([[dict(zip(names, f)) for f in row] for row in candidates], _TYPE)

    return found(text)


def value_owners(found: DataFrame) -> DataFrame:
    """value, n_repositories, n_owners and whether it is ever ``assigned``, over rows (value, repository, owner, kind).

    Rows are reduced to distinct triples before they are counted, so a value that
    is copied everywhere reaches the last step as a few partial counts.
    """
    triples = found.groupBy("value", "repository", "owner").agg(F.max(F.col("kind") == 0).alias("assigned"))
    return triples.groupBy("value").agg(
        F.count_distinct("repository").alias("n_repositories"),
        F.count_distinct("owner").alias("n_owners"),
        F.max("assigned").alias("assigned"),
    )


def scan(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", live_owners: int = 1, live_repositories: int = 3
) -> DataFrame:
    """doc_id and ``findings`` of every row of ``docs``, ordered by place, then kind.

    A finding has a ``kind``, ``start`` and ``end`` in code points, the fingerprint
    ``value``, in how many repositories and with how many owners the value occurs,
    and whether it looks ``live``: at most ``live_owners`` and ``live_repositories``
    have it. Findings of the kinds ``assign``, ``access`` and ``hex`` are listed
    either way, tokens only if they look live. ``repository`` and ``owner`` name the
    columns that say where a text comes from; rows where one is NULL count as one
    unknown repository or owner. NULL and empty texts have no findings. Repeated rows
    are answered one by one.
    """
    unknown = F.lit("")
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.coalesce(F.col(repository).cast("string"), unknown).alias("repository"),
            F.coalesce(F.col(owner).cast("string"), unknown).alias("owner"),
            _candidates(F.col("text").cast("string")).alias("candidates"),
        ),
        "secret-candidates",
    )
    found = rows.select("row", "repository", "owner", F.inline("candidates"))
    judged = join_splitting_hot_keys(found, value_owners(found), "value", "inner", ["row", "start"])
    live = (F.col("n_owners") <= live_owners) & (F.col("n_repositories") <= live_repositories)
    finding = F.struct(
        "start", "kind", "end", "value", "n_repositories", "n_owners", live.alias("live")
    )
    findings = (
        judged.filter((F.col("kind") < 3) | (live & (F.col("irregular") | F.col("assigned"))))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(finding)).alias("findings"))
    )

    numbers = ("start", "end", "value", "n_repositories", "n_owners")

    def named(f: Column) -> Column:
        kind = F.element_at(F.array(*[F.lit(k) for k in KINDS]), f["kind"] + 1)
        return F.struct(kind.alias("kind"), *[f[c].alias(c) for c in numbers], f["live"].alias("live"))

    fields = ", ".join(f"{c}: long" for c in numbers)
    nothing = F.array().cast(f"array<struct<kind: string, {fields}, live: boolean>>")
    return (
        rows.select("row", "doc_id")
        .join(findings, "row", "left")
        .select("doc_id", F.coalesce(F.transform("findings", named), nothing).alias("findings"))
    )
