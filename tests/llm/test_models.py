"""Held-out accuracy of the classifiers, and their scores of odd texts."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import queries, quality, toxicity
from tests.support import data_dir


def accuracy(spark, scored, label):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    judged = scored.filter("held_out").join(labels, "doc_id")
    return judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_on_documents_not_learnt_from(spark):
    assert accuracy(spark, queries.quality_documents(spark, data_dir("sf0.1")), "quality") > 0.98


def test_toxicity_on_documents_not_learnt_from(spark):
    scored = queries.toxic_documents(spark, data_dir("sf0.1")).filter("held_out")
    judged = scored.join(spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet"), "doc_id")
    hit = F.sum((F.col("toxic") * F.col("predicted")).cast("int"))
    recall, precision = judged.agg(hit / F.sum("toxic"), hit / F.sum("predicted")).first()
    assert recall > 0.8 and precision > 0.85


def test_most_toxic_sentence_of_a_text():
    # Made-up training words; the first stands for an insult.
    model = toxicity.train(["grumfel"], ["andre", "thely", "stomat"])
    assert model.sentence("Andre thely stomat GRUMFEL! andre thely stomat") == "thely stomat grumfel! andre thely"
    assert (model.sentence(""), model.sentence(" \n"), model.sentence("Grumfel")) == ("", "", "grumfel")


def test_insults_with_inserted_characters():
    # Made-up training words; the first kind stands for insults.
    harmless = [a + b for a in ("the", "ing", "and", "ver", "sto") for b in ("re", "on", "ly", "mat", "pel", "dus")]
    model = toxicity.train(["grumfel", "snotrag", "blorpat"] * 3, harmless)
    plain, marked, spaced, extra, clean = model.documents(
        ["you grumfel", "you g.r.u.m.f.e.l!", "you g r u m f e l", "you grumxfel", "you andmat"]
    )
    assert plain == marked == spaced > extra > clean


def test_insults_that_some_clean_documents_have_are_learnt(spark):
    # Made-up texts; three words stand for insults, and each is in a few clean documents too.
    insults = ["grumfel", "snotrag", "blorpat"]
    plain = [a + b for a in ("the", "ing", "and", "ver", "sto") for b in ("re", "on", "ly", "mat", "pel", "dus")]
    texts = []
    for i in range(1600):
        words = [plain[(i * 7 + j * (i % 11 + 1)) % 30] for j in range(12)]
        if i % 8 == 0 or i % 100 == 1:
            words.insert(i % 12, insults[i % 3])
        texts.append((i, " ".join(words), int(i % 8 == 0)))
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    scores = model.probability(model.documents([*insults, *plain]))
    assert min(scores[:3]) > 0.5 > 0.1 > max(scores[3:])


def test_long_text_is_read_whole(monkeypatch):
    monkeypatch.setattr(toxicity, "PIECE", 1000)
    model = toxicity.train(["grumfel"], ["andre", "thely", "stomat"])
    assert model.documents(["andre " * 5000 + "grumfel"]) == model.documents(["grumfel"])


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_every_text_gets_a_score_even_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (4, "x" * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (
        quality.quality_score(F.col("text"), quality.fit_quality(docs, labels)),
        toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(docs, labels)),
    ):
        assert docs.filter(score.between(0, 1)).count() == 4
