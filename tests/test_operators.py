"""Small operators checked against brute-force Python on rows the tests build."""

from __future__ import annotations

import math
import time

import numpy as np
from pyspark.sql import functions as F

from tessera.functions import vectors as V
from tessera.operators.aggregate import merge_count_maps, sum_vectors
from tessera.operators.mixture import validate_mixture
from tessera.operators.ranking import exact_quantiles, row_index
from tessera.operators.text_features import dense_line


def test_vector_functions(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0, 6.0]), ([0.0, 0.0, 0.0], [1.0, 1.0, 1.0])], "a array<double>, b array<double>")
    rows = df.select(
        V.dot("a", "b").alias("d"), V.cosine("a", "b").alias("c"), V.scale_vector("a", "b").alias("s"), V.softmax("a").alias("p")
    ).collect()
    assert rows[0].d == 32.0 and math.isclose(rows[0].c, 32 / math.sqrt(14 * 77))
    assert rows[0].s == [4.0, 10.0, 18.0]
    e = np.exp(np.array([1.0, 2.0, 3.0]) - 3)
    assert np.allclose(rows[0].p, e / e.sum())
    assert rows[1].c is None


def test_logistic_loss_is_stable(spark):
    df = spark.createDataFrame([(1000.0, 0.0), (-1000.0, 1.0), (0.0, 1.0)], "z double, y double")
    out = [r.l for r in df.select(V.logistic_loss("z", "y").alias("l")).collect()]
    assert math.isclose(out[0], 1000.0) and math.isclose(out[1], 1000.0) and math.isclose(out[2], math.log(2))


def test_exact_quantiles_match_brute_force(spark):
    rng = np.random.default_rng(1)
    values = list(rng.integers(0, 50, 500)) + [7] * 300  # made-up values with one hot value
    df = spark.createDataFrame([(int(v),) for v in values] + [(None,)], "v long")
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.75, 1.0], buckets=8).first()
    s = sorted(values)
    for q, name in zip([0.25, 0.5, 0.75, 1.0], ["q0", "q1", "q2", "q3"]):
        expected = s[math.ceil(q * len(s)) - 1]
        assert got[name] == expected


def test_row_index_is_consecutive(spark):
    df = spark.createDataFrame([(i * 7 % 101, i) for i in range(300)], "a long, b long")
    got = row_index(df, ["a", "b"], buckets=5).orderBy("index").collect()
    assert [r["index"] for r in got] == list(range(300))
    assert [(r.a, r.b) for r in got] == sorted((i * 7 % 101, i) for i in range(300))


def test_sum_vectors_and_merge_maps(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0]), (1, [1.0, 2.0, 3.0, 4.0]), (2, [1.0, 2.0, 3.0, 4.0]), (4, [1.0, 2.0, 3.0, 4.0])], "k long, v array<double>")
    total = {r.pos: r.value for r in sum_vectors(df, "v").collect()}
    assert total == {0: 4.0, 1: 8.0, 2: 12.0, 3: 16.0}
    per_key = {(r.k, r.pos): r.value for r in sum_vectors(df, "v", ["k"]).collect()}
    assert per_key[(1, 3)] == 8.0 and per_key[(4, 0)] == 1.0
    maps = spark.createDataFrame([({1: 2, 3: 1},), ({1: 1, 5: 4},)], "m map<int,bigint>")
    merged = merge_count_maps(maps, "m").first().m
    assert merged == {1: 3, 3: 1, 5: 4}


def test_validate_mixture(spark):
    log_pi = spark.createDataFrame([(0, math.log(0.5)), (1, math.log(0.5))], "cluster int, log_pi double")
    log_mu = spark.createDataFrame(
        [(0, 0, math.log(0.8)), (0, 1, math.log(0.2)), (1, 0, math.log(0.3)), (1, 1, math.log(0.3))],
        "cluster int, pos int, log_mu double",
    )
    ok = {r.cluster: r.ok for r in validate_mixture(log_pi, log_mu, 2).collect()}
    assert ok == {0: True, 1: False}


def test_ordered_codes_across_ranges(spark):
    from pyspark.sql import functions as F

    from tessera.operators.features import ordered_codes

    # made-up values: two groups with many distinct values and repeated counts
    rows = [("a", f"v{i:04d}", i % 7) for i in range(500)] + [("b", f"w{i:03d}", i % 3) for i in range(90)]
    df = spark.createDataFrame(rows, "column string, value string, n long")
    got = ordered_codes(df, "column", [F.col("n").desc(), F.col("value").asc()], partitions=6).collect()
    codes = {(r.column, r.value): r.code for r in got}
    for group in ("a", "b"):
        ordered = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1]))
        assert [codes[(group, r[1])] for r in ordered] == list(range(len(ordered)))


def test_dense_line_costs_no_search_for_each_position(spark):
    rows = [(0, []), (1, [(0, 0.5)]), (2, [(1, 2.0), (4, 1e-5)]), (3, [(3, -1.0)])]
    docs = spark.createDataFrame(rows, "id int, entries array<struct<pos:int,value:double>>")
    got = {r["id"]: r["line"] for r in docs.select("id", dense_line(F.col("entries"), 5).alias("line")).collect()}
    assert got == {0: "0.0,0.0,0.0,0.0,0.0", 1: "0.5,0.0,0.0,0.0,0.0", 2: "0.0,2.0,0.0,0.0,1.0E-5", 3: "0.0,0.0,0.0,-1.0,0.0"}
    # Made-up documents with 2,000 of 20,000 words each: a search for every position would take minutes.
    wide = spark.range(400).select(F.transform(F.sequence(F.lit(0), F.lit(1999)), lambda w: F.struct((w * 10).cast("int").alias("pos"), F.lit(1.5).alias("value"))).alias("entries"))
    start = time.monotonic()
    assert wide.select(F.length(dense_line(F.col("entries"), 20_000)).alias("n")).agg(F.min("n"), F.max("n")).first() == (79_999, 79_999)
    assert time.monotonic() - start < 20
