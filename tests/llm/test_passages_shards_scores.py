"""Repeated passages, shards, quality scores and the building blocks below them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from corpus_rows import ODD, prose, table

from tessera.llm.quality_classifier import score_quality
from tessera.llm.sharding import contiguous_shards
from tessera.llm.staging import connected_components
from tessera.llm.wordhash import SPACED, hash_words


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.range(5000, numPartitions=7).selectExpr("if(id % 3 = 0, null, id) doc_id", "id place", "10 + id % 50 size")
    found = contiguous_shards(rows, 8).toPandas().sort_values("place")
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * 60
    assert found["shard"].is_monotonic_increasing
    assert all(g["slot"].tolist() == list(range(len(g))) for _, g in found.groupby("shard"))
    assert contiguous_shards(rows.limit(0), 8).count() == 0


def test_scores_separate_held_out_texts(spark):
    good = [(i, prose(i, 80)) for i in range(150)]
    bad = [(i, " ".join(f"{w}###" for w in prose(i, 80).split())) for i in range(150, 300)]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 5], "doc_id long, label int")
    docs = table(spark, [*good, *bad, *[(i and i + 1000, t) for i, t in ODD]])
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert all((scores[i] > 0.5) == (i < 150) for i in range(0, 300, 5))
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_components_follow_long_chains(spark):
    links = [(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(300)] + [(5000 + i, 5000) for i in range(50)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[a] for a, _ in links[:300]}) == 1 and {found[a] for a, _ in links[300:]} == {5000}


def test_word_hashes_do_not_depend_on_place_or_block():
    long = "x" * 3_000_000
    words = hash_words(pa.array([f"ab {long}", None, f"{prose(1, 50)} AB  {long} ab"]), SPACED)
    h = words.hashes
    assert words.first.tolist() == [0, 2, 2, 55]
    assert h[0] == h[52] == h[54] and h[1] == h[53] and len(set(h.tolist())) > 40
