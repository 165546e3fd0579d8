"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from corpus_rows import ODD, prose, table

from tessera.llm import ranked_search
from tessera.llm.ranked_search import benchmark_search, ranked_documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def expected(docs, items, k=10):
    """Every document scored for every item."""
    counted = [(i, Counter(TERMS.findall((text or "").translate(LOWER)))) for i, text in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        terms = set(TERMS.findall((text or "").translate(LOWER)))
        scores = []
        for i, c in counted:
            m = 100 - 90 + 90 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, items):
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in ranked_documents(table(spark, docs), items).collect()), key=str)


def test_rows_equal_those_of_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK", 7)
    draw = random.Random(5)
    words = prose(1, 300).split()
    common = words[:12]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60)) + draw.choices(common, k=20))) for i in range(300)]
    docs += [(1000 + i, docs[i][1]) for i in range(0, 90, 3)]  # ties
    items = [(i, ", ".join(draw.sample(words, draw.randint(1, 40)) + common[:3]).upper()) for i in range(12)]
    items += [(50, " ".join(words)), (51, None), (52, "...!"), (53, "unheard of"), (53, common[0]), (None, words[40])]
    assert found(spark, docs + ODD, items) == expected(docs + ODD, items)


def test_very_long_text_and_empty_tables(spark):
    docs = [(i, prose(i, 50)) for i in range(20)] + [(99, prose(99, 400_000)), (98, "z" * 5_000_000)]
    items = [(1, prose(3, 30)), (2, prose(99, 30)), (3, "z" * 5_000_000)]
    assert found(spark, docs, items) == expected(docs, items)
    assert found(spark, [], items) == found(spark, docs, []) == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_ranks(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{path}/{t}.parquet").select(key, "text").collect()] for t, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted((tuple(r) for r in benchmark_search(spark, path).collect()), key=str) == expected(docs, items)
