"""Newsgroup jobs: SQL-checked parsing, vocabulary, counts and group model; mixture laws."""

from __future__ import annotations

import math
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sql_checks import check_against_sql
from tessera.functions.random import keyed_uniform, keyed_uniforms
from tessera.operators import mixture
from tessera.operators.mixture import _pack, _round_counts, _round_parts, fit_document_mixture, mixture_posteriors, word_distributions
from tessera.plans import news as N

CASES = [
    ("news_parse_docs", N.news_parse_docs, N.PARSE_DOCS_SQL),
    ("news_vocabulary", N.news_vocabulary, N.VOCABULARY_SQL),
    ("news_term_counts", N.news_term_counts, N.TERM_COUNTS_SQL),
    ("news_group_sizes", N.news_group_sizes, N.GROUP_SIZES_SQL),
    ("news_group_word_counts", N.news_group_word_counts, N.GROUP_WORD_COUNTS_SQL),
    ("news_top_group_words", N.news_top_group_words, N.TOP_GROUP_WORDS_SQL),
    ("news_group_posteriors", N.news_group_posteriors, N.GROUP_POSTERIORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_news_jobs_match_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, ["news_lines"], rel=1e-8, abs_tol=1e-12)


def test_posterior_golden(spark):
    counts = spark.createDataFrame([(1, 0, 2), (1, 1, 1)], "doc long, pos int, count long")
    docs = spark.createDataFrame([(1,), (2,)], "doc long")
    log_pi = spark.createDataFrame([(0, math.log(0.5)), (1, math.log(0.5))], "cluster int, log_pi double")
    log_mu = spark.createDataFrame(
        [(0, 0, math.log(0.8)), (0, 1, math.log(0.2)), (1, 0, math.log(0.2)), (1, 1, math.log(0.8))],
        "cluster int, pos int, log_mu double",
    )
    got = {(r.doc, r.cluster): r.prob for r in mixture_posteriors(counts, docs, log_pi, log_mu).collect()}
    assert math.isclose(got[(1, 0)], 0.8) and math.isclose(got[(1, 1)], 0.2)
    assert math.isclose(got[(2, 0)], 0.5) and math.isclose(got[(2, 1)], 0.5)


def test_document_mixture_laws(spark, sf001):
    out = N.news_document_mixture(spark, sf001, k=4, rounds=3).toPandas()
    assert all(len(set(words)) == 100 for words in out["top_words"])
    lines = spark.read.parquet(f"{sf001}/news_lines.parquet").count()
    assert len(out) == lines
    assert out.cluster.between(0, 3).all()
    sizes = out.groupby("cluster").size()
    assert (out.groupby("cluster").cluster_size.first() == sizes).all()


def test_mixture_recovers_planted_clusters(spark):
    # two made-up vocabularies: documents 0-19 use words 0-4, documents 20-39 use words 5-9
    rows = [(d, (d // 20) * 5 + w, 3) for d in range(40) for w in range(5)]
    counts = spark.createDataFrame(rows, "doc long, pos int, count long")
    docs = spark.createDataFrame([(d,) for d in range(40)], "doc long")
    model = fit_document_mixture(counts, docs, 10, k=2, rounds=10, seed=3)
    vocab = spark.createDataFrame([(i, f"word{i}") for i in range(10)], "pos int, word string")
    words = word_distributions(model, vocab).toPandas()
    assert len(words) == 20 and all(abs(p - 1) < 1e-6 for p in words.groupby("cluster")["prob"].sum())
    got = {r.doc: r.cluster for r in model.assignments.collect()}
    first = {got[d] for d in range(20)}
    second = {got[d] for d in range(20, 40)}
    assert len(first) == 1 and len(second) == 1 and first != second


def test_log_likelihood_of_the_first_round_and_sizes_of_all(spark):
    draw = np.random.default_rng(1)
    words = [(d, int(w), int(draw.integers(1, 4))) for d in range(50) for w in draw.choice(12, draw.integers(0, 6), replace=False)]
    docs = spark.range(50).select(F.col("id").alias("doc"))
    model = fit_document_mixture(spark.createDataFrame(words, "doc long, pos int, count long"), docs, 12, k=3, rounds=4, seed=9)
    start = np.random.default_rng(9)
    pi, mu = start.dirichlet(np.full(3, 0.1)), start.dirichlet(np.full(12, 0.1), size=3)
    expected = 0.0
    for d in range(50):
        scores = [np.log(max(p, 1e-300)) + sum(c * np.log(max(m[w], 1e-300)) for i, w, c in words if i == d) for p, m in zip(pi, mu)]
        expected += max(scores) + np.log(sum(np.exp(s - max(scores)) for s in scores))
    assert np.isclose(model.history[0][1], expected)
    assert [(r, len(sizes), sum(sizes)) for r, _, sizes in model.history] == [(r, 3, 50) for r in range(1, 5)]


def test_a_round_returns_one_row_for_each_cluster_from_a_task():
    docs = pa.RecordBatch.from_pydict({"pos": [[0, 4], [], [2]], "cnt": [[3, 1], [], [2]], "u": [0.1, 0.5, 0.9]})
    state = SimpleNamespace(value=(np.log([0.5, 0.5]), np.full((2, 5), np.log(0.2))))
    (out,) = _round_counts(state)(iter([docs, docs]))
    assert out.column("cluster").to_pylist() == [0, 1]
    counts = sum(np.frombuffer(row, np.int64) for row in out.column("counts").to_pylist())
    assert counts.tolist() == [6, 6, 0, 4, 0, 2]


def test_a_task_sends_only_words_that_occur():
    docs = pa.RecordBatch.from_pydict({"doc": [5, -6, 7], "pos": pa.array([[0, 4], [], [2]], pa.list_(pa.int32())), "cnt": [[3, 1], [], [2]]})
    (packed,) = _pack([docs])
    blocks = list(zip(*(column.to_pylist() for column in packed.columns)))
    state = SimpleNamespace(value=(np.log([0.5, 0.5]), np.full((2, 20_000), np.log(0.2))))
    parts = dict(_round_parts(state, "1:1")(blocks))
    assert sorted(parts) == [0, 1] and sum(len(slots) for slots, *_ in parts.values()) <= 5
    found = sorted((int(slot), int(n)) for slots, counts, _ in parts.values() for slot, n in zip(slots, counts) if slot)
    assert found == [(1, 3), (3, 2), (5, 1)] and sum(counts[slots == 0].sum() for slots, counts, _ in parts.values()) == 3


def test_rounds_run_in_one_stage_and_add_up_alike_with_many_tasks(spark, monkeypatch):
    draw = np.random.default_rng(2)
    words = [(d, int(w), int(draw.integers(1, 4))) for d in range(60) for w in draw.choice(30, draw.integers(0, 9), replace=False)]
    counts = spark.createDataFrame(words, "doc long, pos int, count long")
    docs = spark.range(60).select(F.col("id").alias("doc"))
    tracker, found = spark.sparkContext.statusTracker(), []
    for name, most in (("direct", 64), ("shuffled", 0)):
        monkeypatch.setattr(mixture, "DIRECT_TASKS", most)
        stages = []
        for rounds in (1, 6):
            spark.sparkContext.setJobGroup(f"{name}-{rounds}", "a fit")
            model = fit_document_mixture(counts, docs, 30, k=3, rounds=rounds, seed=4)
            stages.append(sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(f"{name}-{rounds}")))
        found.append((stages[1] - stages[0], model))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    (stages, direct), (_, shuffled) = found
    assert stages == 5
    assert [sizes for *_, sizes in direct.history] == [sizes for *_, sizes in shuffled.history]
    assert np.allclose([v for _, v, _ in direct.history], [v for _, v, _ in shuffled.history])
    assert np.array_equal(direct.log_mu, shuffled.log_mu)


def test_word_distributions_of_a_large_vocabulary_take_seconds(spark):
    model = SimpleNamespace(log_mu=np.log(np.full((40, 20_000), 1 / 20_000)))
    vocab = spark.range(20_000).selectExpr("cast(id as int) pos", "concat('word', id) word")
    start = time.monotonic()
    words = word_distributions(model, vocab)
    assert time.monotonic() - start < 8
    assert words.count() == 800_000 and words.dtypes == [("cluster", "int"), ("word", "string"), ("prob", "double")]


def test_draws_in_tasks_equal_those_of_the_column(spark):
    keys = [0, 7, -3, 2**62]
    drawn = spark.createDataFrame([(k,) for k in keys], "k long").select("k", keyed_uniform("k", "9:1").alias("u")).collect()
    assert [{r.k: r.u for r in drawn}[k] for k in keys] == keyed_uniforms(np.array(keys), "9:1").tolist()


def test_topics_and_saved_clusters(spark, odd, tmp_path):
    path = str(tmp_path / "topics")
    rows = N.news_mixture_topics(spark, odd, k=4, rounds=3, output_path=path).collect()
    by_cluster = {c: sorted((r for r in rows if r["cluster"] == c), key=lambda r: r["rank"]) for c in range(4)}
    for own in by_cluster.values():
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1)) and len({r["word"] for r in own}) == len(own)
        assert all(a["prob"] >= b["prob"] for a, b in zip(own, own[1:]))
    for c in range(4):
        (file,) = (tmp_path / "topics" / "words" / f"cluster={c}").glob("part-*")
        assert file.read_text().split("\n")[:-1] == [r["word"] for r in by_cluster[c]]
    saved = [line for f in sorted((tmp_path / "topics" / "posts").glob("part-*")) for line in f.read_text().split("\n")[:-1]]
    assert len(saved) == N.posts(spark, odd).count()
    assert [line.split(",")[0] for line in saved] == sorted(line.split(",")[0] for line in saved)
