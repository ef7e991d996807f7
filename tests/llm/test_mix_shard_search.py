"""Mixing, sharding and vector search on small made-up tables, checked against plain Python."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import mixing, nearest, queries, sharding


def test_due_time_inverts_accumulated_demand(spark):
    schedule = mixing.CURRICULUM[2]
    shares = spark.range(0, 101).select((F.col("id") / 100).alias("share"))
    for row in shares.select("share", mixing.due_time(F.col("share"), schedule).alias("time")).collect():
        before = [0.0, *(end for end, _ in schedule)]
        spent = sum(max(0.0, min(end, row["time"]) - b) * w for b, (end, w) in zip(before, schedule))
        assert spent / mixing.integral(schedule) == pytest.approx(row["share"])


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    names = ["a", "b", "c", None, "tiny"]
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(names[:4]), "x") for i in range(600)]
    rows += [(600, "one two three", "tiny", "x"), (601, None, "none", "x"), (602, "last", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0)).cast("long").alias("size"))
    plan = mixing.plan_mix(sizes).collect()
    total = sum(r["size"] for r in plan)
    targets, taken, size = {}, Counter(), Counter()
    for r in plan:
        assert r["taken"] <= 3 * r["size"]
        assert r["taken"] == sum(p["words"] for p in r["places"])
        targets[r["source"]] = r["target"]
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
    assert sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    # By code point, NULL last: a, b, c, none, tiny, NULL weigh 1, 2, 3, 1, 2, 3.
    assert targets["tiny"] == 3 * size["tiny"] and targets["none"] == 0
    rate = targets["a"]
    assert [targets[s] / rate for s in ("b", "c", None)] == pytest.approx([2, 3, 3])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len(r["text"].split())
    assert words == +taken
    assert mixing.mix_documents(docs.filter("false")).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "é" * (i % 7)) for i in range(1003)] + [(5, "again"), (None, None), (None, None)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    counts = [len(s) for s in slots.values()]
    assert len(placed) == len(rows) and len(slots) == 8 and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_more_shard_moves_few_cells():
    cells = dict.fromkeys(range(sharding.CELLS), 10)
    where = []
    for shards in (8, 9):
        pieces = sharding.walk(cells, sharding.ring(shards), shards)
        where.append({p["cell"]: p["shard"] for p in pieces})
    moved = sum(where[0][c] != where[1][c] for c in cells) / len(cells)
    assert moved < 0.3


@pytest.mark.parametrize("scale", [1, 2**25, 2**40])
def test_top_k_is_exact(spark, scale, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_CANDIDATES", 100)
    rng = random.Random(scale)
    rows = [(i, [float(rng.randint(-9, 9) * scale) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 360)]
    odd = [(400, None), (420, [1.0, None]), (440, [float("nan")]), (None, [1.0]), (460, [3.0 * scale])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = defaultdict(list)
    for r in nearest.top_k(table, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    rows.append(odd[-1])
    for q, vector in rows:
        if q % 20 == 0:
            scores = [(sum(int(a) * int(b) for a, b in zip(vector, v)), i) for i, v in rows if i != q]
            best = sorted(scores, key=lambda s: (-max(min(s[0], 2**63 - 1), -(2**63)), s[1]))[:20]
            assert [s for _, s in got[q]] == [max(min(s, 2**63 - 1), -(2**63)) for s, _ in best]
            if scale < 2**40:
                assert [i for i, _ in got[q]] == [i for _, i in best]
    assert len(got) == sum(i % 20 == 0 for i, _ in rows)


def test_vectors_that_are_not_finite_take_no_part(spark, tmp_path):
    # Made-up vectors, some deliberately broken.
    rows = [(i, [i / 64, 1.0]) for i in range(1, 41)]
    broken = [[float("inf"), 1.0], [float("-inf"), 1.0], [float("nan"), 1.0], [None, 1.0], None]
    rows += [(60 + 20 * i, vector) for i, vector in enumerate(broken)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = defaultdict(list)
    for r in queries.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert got == {q: [(i, i * q + 64 * 64) for i in range(40, 0, -1) if i != q][:20] for q in (20, 40)}
