"""Exact copies, near duplicates and repeated lines against brute force on small made-up texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerlake.llm import exact_duplicates, lines, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, content string, digest string, row int"


def corpus(seed=3, size=120):
    """Made-up texts: families of edited copies, exact copies, blanks and repeated passages."""
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(300)] + ["É", "漢字", "A-b"]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "One  TWO"), (5, "x" * 70_000)]
    while len(rows) < size:
        base = [rng.choice(words) for _ in range(rng.choice([4, 30, 80, 200]))]
        for _ in range(rng.choice([1, 1, 3, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), "".join(w + rng.choice([" ", " ", "  ", "\n"]) for w in copy)))
    return [(i, t, "clash", "clash", 7) for i, t in rows]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    words = WORD.findall(lowered(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a, b, percent):
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def test_exact_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "MIN_HOT_COPIES", 5)
    rows = corpus() + [(1000 + i, "many\tcopies of this", "", "", 0) for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    texts = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(text, []).append(doc_id)
    got = {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates.find_copies(docs).collect()}
    assert got == {
        i: (min(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()
    }
    kept = exact_duplicates.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_repeated_and_missing_ids_leave_one_row_per_text(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a  b"), (None, "c"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_duplicates.drop_copies(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "c"), (1, "a b")]
    assert exact_duplicates.find_copies(docs).filter("keep_id = 1 AND group_size = 3").count() == 3


def test_large_groups_of_near_copies_match_brute_force(spark, monkeypatch):
    # Made-up copies with one to ten words changed: many are linked only through others, some not at all.
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 100)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        copy = list(base)
        for at in rng.sample(range(150), rng.randint(1, 10)):
            copy[at] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(copy)))
    sets = [shingles(text) for _, text in rows]
    lead = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if lead[a] != lead[b] and similar(sets[a], sets[b], 85):
                low, high = sorted((lead[a], lead[b]))
                lead = [low if x == high else x for x in lead]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(lead))
    assert len(rows) > len(set(lead)) > 10


def test_near_duplicates_match_brute_force(spark):
    rows = corpus()
    sets = {r[0]: shingles(r[1]) for r in rows}
    lead = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and lead[a] != lead[b] and similar(sets[a], sets[b], 85):
                    low, high = sorted((lead[a], lead[b]))
                    lead = {i: low if c == high else c for i, c in lead.items()}
        break
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), lead[i], lead[i] == i) for i, s in sets.items()
    }


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(50))
    docs = spark.createDataFrame(
        [(7, text), (7, text), (None, text), (3, text + " end"), (9, None)], "doc_id long, text string"
    )
    got = sorted((r["doc_id"] or -1, r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs, 80).collect())
    assert got == [(-1, None, True), (3, 3, True), (7, 3, False), (7, 3, False), (9, 9, True)]
    kept = near_duplicates.drop_near_duplicates(docs, 80)
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 3, 9]


def test_repeated_lines_match_brute_force(spark):
    rows = corpus(seed=5)
    expected, earlier = {}, []
    for doc_id, text, *_ in rows:
        for number, line in enumerate((text or "").split("\n")):
            words = set(WORD.findall(lowered(line)))
            if any(similar(words, other, 80) for other in earlier):
                expected.setdefault(doc_id, []).append(number)
            earlier.append(words)
    docs = spark.createDataFrame(rows, DOCS)
    removed = lines.repeated_lines(docs, percent=80)
    assert {r["doc_id"]: r["lines"] for r in removed.collect()} == expected
    for row in lines.without_lines(docs, removed).collect():
        text = rows[row["doc_id"]][1]
        gone = expected.get(row["doc_id"], [])
        left = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
        assert (row["removed_lines"], row["text"]) == (gone, left)


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    # Made-up rows: one id stands for two texts.
    first, second = "a b c d\na b c d\nown words here", "quite unique words\nother unique text\na b c d"
    docs = spark.createDataFrame([(1, first), (1, second), (2, "a b c d")], "doc_id long, text string")
    left = lines.without_lines(docs, lines.repeated_lines(docs)).collect()
    texts = [r["text"] for r in left if r["doc_id"] == 1]
    assert sorted(texts) == ["a b c d\nown words here", "quite unique words\nother unique text"]
    assert [r["text"] for r in left if r["doc_id"] == 2] == [""]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates.find_copies(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert lines.without_lines(docs, lines.repeated_lines(docs)).count() == 0
    assert exact_duplicates.drop_copies(docs.withColumn("x", F.lit(1))).columns == ["doc_id", "text", "x"]
