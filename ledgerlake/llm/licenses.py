"""Licence notices found through a positional index of their rarest words.

Every licence text is a short list of words. How many documents contain each
of these words is counted over the whole corpus; the rarest two words of a text's
key phrase are its entries in the index, with their places in the text. A
document's words are looked up in the index once, for all licences: where both
entries say that a text begins at one place, the notice is reported if its key
phrase stands there word by word. Its score is the share of the text's words that are in their places,
weighted by rarity.

Only built-in functions on the document's own row are used, so nothing but the
word counts is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A licence text in lower-case words; ``key`` is the phrase in it that must stand as it is."""

    label: str
    text: str
    key: str
    short: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_start(self) -> int:
        key, words = self.key.split(), self.words
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


def _short(label: str, phrase: str) -> Template:
    return Template(label, phrase, phrase, short=True)


# Short notices are complete phrases; the others are the openings of the licences' own texts.
TEMPLATES = (
    _short("mit", "under the mit license"),
    _short("apache-2", "apache license version 2"),
    _short("cc-by-nc", "cc by nc"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files",
        "permission is hereby granted free of charge",
    ),
    Template("gpl", "is licensed under the gnu general public license", "gnu general public license"),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license v 2 0",
    ),
    Template(
        "cc-by-sa",
        "licensed under a creative commons attribution sharealike",
        "creative commons attribution sharealike",
    ),
)


def word_list(text: Column) -> Column:
    """Words of ASCII letters and digits and of all characters beyond ASCII, in lower case.

    Lowering letters beyond ASCII never joins or parts words.
    """
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def word_rarity(docs: DataFrame, words: set[str]) -> dict[str, float]:
    """Inverse document frequency of each of ``words`` over all ``docs``."""
    known = F.array(*[F.lit(w) for w in sorted(words)])
    found = docs.select(F.explode(F.array_intersect(word_list(F.col("text")), known)).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 0.5)) for w in words}


def _entries(template: Template, rarity: dict[str, float]) -> list[int]:
    """Places in the text of its two rarest key words; both come from the key phrase, which every notice has in full."""
    words, first = template.words, template.key_start
    places = range(first, first + len(template.key.split()))
    rarest = sorted(places, key=lambda i: (-rarity[words[i]], i))
    return [rarest[0], rarest[min(1, len(rarest) - 1)]]


def _postings(words: Column, at: Column, entries: list[tuple[str, int, int]]) -> Column:
    """(template, start) for every index word at the places ``at``; ``entries`` are word, template and place."""
    known = sorted({word for word, _, _ in entries})
    posted = [
        F.array(*[F.struct(F.lit(t).alias("template"), F.lit(p).alias("place")) for w, t, p in entries if w == word])
        for word in known
    ]
    index = F.map_from_arrays(F.array(*[F.lit(w) for w in known]), F.array(*posted))

    def of_word(i: Column) -> Column:
        begin = F.transform(
            F.try_element_at(index, F.get(words, i)),
            lambda p: F.struct(p["template"].alias("template"), (i - p["place"]).alias("start")),
        )
        return F.coalesce(begin, F.array().cast("array<struct<template: int, start: int>>"))

    return F.flatten(F.transform(at, of_word))


def _notices(words: Column, begins: Column, number: int, template: Template, rarity: dict[str, float]) -> Column:
    """Those of ``begins`` where the template's key phrase stands, as structs of label, start, short and score."""
    text = template.words
    key, first = template.key.split(), template.key_start
    phrase = F.array(*[F.lit(w) for w in key])

    def stands(begin: Column) -> Column:
        return F.slice(words, F.greatest(begin["start"] + first, F.lit(0)) + 1, len(key)) == phrase

    found = F.filter(begins, lambda b: (b["template"] == number) & stands(b))
    weight = sum(max(rarity[w], 0.01) for w in text)

    def notice(begin: Column) -> Column:
        start, share = begin["start"], F.lit(0.0)
        for place, word in enumerate(text):
            here = F.when(start + place >= 0, F.get(words, start + place)) == word
            share = share + F.when(here, max(rarity[word], 0.01) / weight).otherwise(0.0)
        return F.struct(
            F.lit(template.label).alias("label"),
            start.cast("bigint").alias("start"),
            F.lit(template.short).alias("short"),
            F.least(share, F.lit(1.0)).alias("score"),
        )

    return F.transform(found, notice)


def scan(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words and ``notices``.

    A notice has a label, the number of its first word (from 0; below 0 when the
    document begins inside the licence text), whether it is a short one, and a
    score from 0 to 1. Every place is reported, in no order; NULL and empty texts have none.
    """
    rarity = word_rarity(docs, {w for t in templates for w in t.words})
    # The index: from a word to the templates that have it as their rarest, or second rarest, and where.
    rarest, second = (
        [(t.words[place], number, place) for number, t in enumerate(templates) for place in [_entries(t, rarity)[k]]]
        for k in (0, 1)
    )
    words = F.col("words")
    split = docs.select("doc_id", word_list(F.col("text")).alias("words"))
    known = [F.lit(w) for w in sorted({w for w, _, _ in [*rarest, *second]})]
    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*known), i)), lambda i: i.isNotNull())
    indexed = F.arrays_overlap(words, F.array(*[F.lit(w) for w in sorted({w for w, _, _ in rarest})]))
    looked_up = split.withColumn("at", F.when(indexed, places))
    begun = looked_up.withColumn(
        "begins", F.array_intersect(_postings(words, F.col("at"), rarest), _postings(words, F.col("at"), second))
    )
    found = F.flatten(F.array(*[_notices(words, F.col("begins"), n, t, rarity) for n, t in enumerate(templates)]))
    nothing = F.array().cast("array<struct<label: string, start: bigint, short: boolean, score: double>>")
    return begun.select(
        "doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        F.when(F.size("begins") > 0, found).otherwise(nothing).alias("notices"),
    )
