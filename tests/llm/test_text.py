"""Tokenization against the reference library and licence places against a plain search."""

import os
import random
import re

import sentencepiece
from pyspark.sql import functions as F

from ledgerlake.llm import licenses, pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_is_the_librarys_and_decodes_to_the_text():
    model, library = pieces.PieceTransducer.from_model(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(2)
    letters = "  aeéßtheing12.,\n\t😀漢　QzA"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)] + ["</s><0x0A>", "a" * 30_000]
    for text in texts:
        ids = model.encode(text).tolist()
        assert ids == library.encode(text)
        assert model.decode(ids) == text


def test_columns_of_odd_texts(spark):
    model = pieces.PieceTransducer.from_model(MODEL)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " two  words ")], "doc_id long, text string")
    ids = docs.select("doc_id", "text", pieces.encoded(F.col("text"), model).alias("ids"))
    rows = ids.withColumn("back", pieces.decoded(F.col("ids"), model)).orderBy("doc_id").collect()
    assert [r["back"] for r in rows] == ["", "", " two  words "]
    assert rows[0]["ids"] == rows[1]["ids"] == []
    both = docs.select("doc_id", pieces.round_trip(F.col("text"), model).alias("both")).orderBy("doc_id").collect()
    assert [(r["both"]["token_ids"], r["both"]["decoded"]) for r in both] == [(r["ids"], r["back"]) for r in rows]


def test_licence_places(spark):
    texts = {
        1: "Released UNDER the MIT-License. Again: under the mit license",
        2: "CC BY-NC 4.0, and under the MIT  licence",
        3: None,
        4: "hereby granted, free of charge, to any person obtaining a copy",
        5: "x, Permission is hereby granted, free of charge, to any person obtaining a copy of it",
        6: "İ apache license version 2 apache license version 20",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {
        r["doc_id"]: sorted((n["label"], n["start"], n["short"]) for n in r["notices"]) for r in licenses.scan(docs).collect()
    }
    assert found == {
        1: [("mit", 1, True), ("mit", 6, True)],
        2: [("cc-by-nc", 0, True)],
        3: [],
        4: [],
        5: [("mit", 1, False)],
        6: [("apache-2", 1, True)],
    }
    assert licenses.scan(docs.filter("false")).count() == 0


def test_licence_places_match_brute_force(spark):
    # Made-up texts of licence words in any order, whole key phrases, odd separators and long texts.
    rng = random.Random(4)
    words = sorted({w for t in licenses.TEMPLATES for w in t.words}) + ["É", "漢", "x"]
    texts = {0: None, 1: "", 2: "x " * 50_000 + "cc by nc", 3: "cc by nc cc by nc"}
    for i in range(4, 150):
        parts = [rng.choice([rng.choice(words), rng.choice(licenses.TEMPLATES).key.upper()]) for _ in range(rng.randint(1, 30))]
        texts[i] = "".join(p + rng.choice([" ", "-", "\n", "\x00", ", "]) for p in parts)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [*texts.items(), (3, texts[3])]], "doc_id long, text string, words string")
    rows = licenses.scan(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row["doc_id"]] or "").lower())
        expected = [
            (t.label, i - t.key_start, t.short)
            for t in licenses.TEMPLATES
            for i in range(len(found))
            if found[i : i + len(t.key.split())] == t.key.split()
        ]
        assert sorted((n["label"], n["start"], n["short"]) for n in row["notices"]) == sorted(expected)
        assert row["n_words"] == len(found) and all(0 < n["score"] <= 1 for n in row["notices"])
