"""Exact top-k search by inner product with a table of pivot distances.

Every vector stores its distances to a few fixed pivots. By the triangle
inequality, the largest difference between a query's and a candidate's pivot
distances is a lower bound of their distance, and with both norms it gives an
upper bound of their inner product. Candidates are evaluated in the order of
that bound, until it falls below the k-th best score: the rest cannot enter.

Vectors are dealt into blocks of bounded size; each task searches one block of
candidates for one block of queries, and the best of all blocks are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CANDIDATES = 16_384
BLOCK_QUERIES = 4_096
PIVOTS = 16


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal length; shorter vectors are filled with zeros."""
    if len(vectors) and len(set(map(len, vectors))) == 1:
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(rows.shape[1], pivots.shape[1])
    rows, pivots = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (rows, pivots))
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> Iterator[tuple]:
    """(query_id, vec_id, score) of each query's best in this block."""
    ids = candidates["vec_id"].to_numpy()
    rows, wanted = _matrix(candidates["vector"]), _matrix(queries["vector"])
    width = max(rows.shape[1], wanted.shape[1])
    rows, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (rows, wanted))
    far, near = (np.stack(f["distances"].to_numpy()).astype(np.float32) for f in (candidates, queries))
    largest = np.abs(rows).max(initial=0) * np.abs(wanted).max(initial=0) * max(width, 1)
    # Whole numbers stay exact in floats up to these sizes, in Python integers beyond.
    exact = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object
    norms, sizes = (rows**2).sum(axis=1), (wanted**2).sum(axis=1)
    if exact is object:
        rows, wanted = (np.frompyfunc(int, 1, 1)(m) for m in (rows, wanted))
    rows, wanted = rows.astype(exact), wanted.astype(exact)
    for query, vector, size, to_pivots in zip(queries["vec_id"], wanted, sizes, near):
        gap = np.zeros(len(ids), np.float32)
        for p in range(far.shape[1]):
            np.maximum(gap, np.abs(far[:, p] - to_pivots[p]), out=gap)
        # The margin covers rounding in the stored distances.
        gap = np.maximum(gap - 1e-5 * (1 + far.max(initial=0) + to_pivots.max(initial=0)), 0)
        bound = (size + norms - gap.astype(np.float64) ** 2) / 2
        order = np.argsort(-bound)
        best_ids, best = np.empty(0, ids.dtype), np.empty(0, object if exact is object else np.int64)
        done, step = 0, 512
        while done < len(order) and (len(best) < k or bound[order[done]] * (1 + 1e-9) + 1 >= best[-1]):
            part = order[done : done + step]
            part = part[ids[part] != query]
            scores = rows[part] @ vector
            if len(best) == k:
                part, scores = part[scores >= best[-1]], scores[scores >= best[-1]]
            best_ids = np.concatenate([best_ids, ids[part]])
            best = np.concatenate([best, scores if exact is object else scores.astype(np.int64)])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            done, step = done + step, step * 4
        yield from zip([query] * len(best), best_ids, best)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """For each query row of ``vectors`` (vec_id, vector of whole numbers): its k best others.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id. Vectors that are NULL or hold NULL, NaN or infinite components, and
    rows without vec_id, take no part; missing components of shorter vectors
    count as zero; a row is never its own result, nor are rows of the same id. Of
    rows that repeat an id, the one with the smallest vector asks.
    Scores beyond a long's range are held at its ends.
    """
    whole = vectors.select(
        "vec_id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks")
    ).filter(
        F.col("vec_id").isNotNull()
        & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    )
    # As many pivots at any size of the table; equal vectors would add nothing.
    first = whole.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(pivots).collect()
    table = _matrix(pd.Series([row["vector"] for row in first], dtype=object))

    @F.pandas_udf("array<float>")
    def pivot_distances(rows: pd.Series) -> pd.Series:
        return pd.Series(list(_distances(_matrix(rows), table)))

    counts = whole.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    across, down = (max(1, -(-n // size)) for n, size in zip(counts, (BLOCK_CANDIDATES, BLOCK_QUERIES)))
    prepared = whole.withColumn("distances", pivot_distances("vector"))
    queries = prepared.filter("asks").groupBy("vec_id").agg(F.min(F.struct("vector", "distances")).alias("q"))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return rows.select("vec_id", "vector", "distances", block.alias(own), every.alias(other))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(_search(queries, candidates, k), columns=["query_id", "vec_id", "score"])
        found["score"] = [int(min(max(s, -(2**63)), 2**63 - 1)) for s in found["score"]]
        return found.astype("int64")

    found = (
        dealt(queries.select("vec_id", "q.*"), "down", down, "across", across)
        .groupBy("across", "down")
        .cogroup(dealt(prepared, "across", across, "down", down).groupBy("across", "down"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
