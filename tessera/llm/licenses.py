"""Licence notices in texts, found by a positional index of rare words.

Every licence is a template: a short passage with positions. The index holds each template's
rarest words (by inverse document frequency over the templates) with their positions. A file's
occurrences of those words propose places where the template would start; the other indexed words
must stand at the right distance, and the key phrases of the licence must occur there.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

# Words are runs of digits, letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
INDEXED_WORDS = 6
MATCH_FROM = 0.6
# Words by which an edited passage may be shorter or longer than its template.
SLACK = 6


class Template(NamedTuple):
    """A licence notice. ``exact`` templates are names: every word must stand in its place."""

    label: str
    text: str
    phrases: tuple[str, ...]
    exact: bool = False


# Names by which texts mention a licence, then sentences that only the licence itself contains.
TEMPLATES = (
    Template("mit", "mit license", (), True),
    Template("apache", "apache license", (), True),
    Template("gpl", "general public license", (), True),
    Template("bsd", "bsd license", (), True),
    Template("mpl", "mozilla public license", (), True),
    Template("cc", "creative commons attribution", (), True),
    Template("unlicense", "released into the public domain", (), True),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        ("hereby granted free of charge", "obtaining a copy"),
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        ("in compliance with the license",),
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
        ("free software foundation", "redistribute it"),
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ("source and binary forms", "following conditions are met"),
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license",
        ("source code form is subject",),
    ),
)


class Entry(NamedTuple):
    """One template in the index: its rarest words as (word, position, weight), rarest first."""

    template: Template
    words: list[str]
    rare: list[tuple[str, int, float]]


def build_index(templates: tuple[Template, ...] = TEMPLATES) -> list[Entry]:
    """Positional index of the rarest words of each template.

    Weights are inverse document frequencies over the templates; of equally rare words the longer
    one comes first. Words too common to tell templates apart are left out by their rank.
    """
    split = [t.text.split() for t in templates]
    frequency = Counter(w for words in split for w in set(words))
    index = []
    for template, words in zip(templates, split):
        weight = {w: math.log(1 + len(templates) / frequency[w]) for w in words}
        ranked = sorted(set(words), key=lambda w: (-weight[w], -len(w), w))[:INDEXED_WORDS]
        index.append(Entry(template, words, [(w, words.index(w), weight[w]) for w in ranked]))
    return index


def _starts(words: Column, hits: Column, entry: Entry) -> Column:
    """Places (start, share of weight found) at which a template matches."""

    def at(place: Column) -> Column:
        return F.get(words, place)

    if entry.template.exact:
        # The rarest word of a name proposes all its places; the other words must follow suit.
        anchor, offset, _ = entry.rare[0]
        begins = F.transform(F.filter(hits, lambda h: h["word"] == anchor), lambda h: h["at"] - offset)
        full = F.filter(begins, lambda s: (s >= 0) & _all_of(at(s + i) == w for i, w in enumerate(entry.words)))
        return F.transform(full, lambda s: F.struct(s.alias("start"), F.lit(1.0).alias("score")))

    # Any of the three rarest words may propose a place, so one edited word hides nothing.
    anchors = entry.rare[:3]
    total = sum(weight for _, _, weight in entry.rare)
    begins = F.array_distinct(F.flatten(F.array(*(
        F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - position) for word, position, _ in map(tuple, anchors)
    ))))

    def score(start: Column) -> Column:
        found = F.lit(0.0)
        for word, position, weight in entry.rare:
            near = F.array_contains(F.slice(words, F.greatest(start + position - 1, F.lit(0)) + 1, F.lit(3)), word)
            found = found + F.when(near, F.lit(weight)).otherwise(F.lit(0.0))
        return found / total

    def confirmed(start: Column) -> Column:
        around = F.slice(words, F.greatest(start - SLACK, F.lit(0)) + 1, F.lit(len(entry.words) + 2 * SLACK))
        passage = F.concat(F.lit(" "), F.array_join(around, " "), F.lit(" "))
        return _all_of(F.contains(passage, F.lit(f" {phrase} ")) for phrase in entry.template.phrases)

    scored = F.transform(begins, lambda s: F.struct(F.greatest(s, F.lit(0)).alias("start"), score(s).alias("score")))
    return F.filter(scored, lambda x: (x["score"] >= MATCH_FROM) & confirmed(x["start"]))


def _all_of(conditions) -> Column:
    """Conjunction of conditions; true if there are none."""
    result = F.lit(True)
    for condition in conditions:
        result = result & condition
    return F.coalesce(result, F.lit(False))


def license_notices(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Licence notices of every document.

    Returns the columns ``keep`` and ``n_words, notices``; ``notices`` is an array of structs
    ``label, named, start, score``, where ``named`` tells a licence's name from its own wording and
    ``start`` counts words from 0. A null or empty text has no words and no notices. Long texts are
    searched whole; the work grows with the occurrences of indexed words.
    """
    index = build_index()
    wanted = sorted({w for entry in index for w, _, _ in (entry.rare[:1] if entry.template.exact else entry.rare[:3])})
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    split = docs.select(*keep, F.transform(words, F.lower).alias("_words"))
    places = F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda i: F.get("_words", i).isin(wanted))
    hits = F.when(F.arrays_overlap("_words", F.lit(wanted)), F.transform(places, lambda i: F.struct(i.alias("at"), F.get("_words", i).alias("word"))))
    located = split.withColumn("_hits", F.coalesce(hits, F.array().cast("array<struct<at:int,word:string>>")))

    def notices(entry: Entry) -> Column:
        return F.transform(
            _starts(F.col("_words"), F.col("_hits"), entry),
            lambda x: F.struct(
                F.lit(entry.template.label).alias("label"), F.lit(entry.template.exact).alias("named"), x["start"].cast("long").alias("start"), x["score"].alias("score")
            ),
        )

    found = F.concat(*(notices(entry) for entry in index))
    nothing = F.array().cast("array<struct<label:string,named:boolean,start:long,score:double>>")
    result = F.when(F.size("_hits") > 0, found).otherwise(nothing)
    return located.select(*keep, F.size("_words").cast("long").alias("n_words"), result.alias("notices"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in each text of ``documents``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the names of the MIT,
    Apache and GNU licences; ``labels`` and ``score`` (of the best notice) cover every template.
    """
    base = ("mit", "apache", "gpl")
    found = license_notices(read_table(spark, sf_dir, "documents"), ["doc_id"])
    named = found.withColumn("_base", F.filter("notices", lambda x: x["named"] & x["label"].isin(*base)))

    def labels(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(notices)["label"])), ",")

    return named.select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min(F.col("_base")["start"]).alias("first_word"), F.array_max(F.col("_base")["start"]).alias("last_word"),
        labels("_base").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"),
    )
