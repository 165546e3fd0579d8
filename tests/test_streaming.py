"""Streaming jobs: results after stops and restarts equal the batch results, with no loss
and no double counting."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tessera.functions.numeric import parse_numeric
from tessera.operators.cleaning import TRIP_VALUES, clean_predicate, clean_trips
from tessera.plans.wiki import wiki_word_counts
from tessera.streaming import jobs as S
from tessera.sources.trips import TRIP_FIELDS


def _split_table(src: str, folder: str, parts: int, prefix: str) -> list[str]:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"{prefix}-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_clean_append_survives_restarts(spark, sf01):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    source = tempfile.mkdtemp(prefix="stream-in-")
    files = _split_table(os.path.join(sf01, "trips.parquet"), staging, 3, "trips")
    paths = S.StreamPaths(tempfile.mkdtemp(prefix="stream-out-"))
    os.link(files[0], os.path.join(source, "trips-0.parquet"))
    os.link(files[1], os.path.join(source, "trips-1.parquet"))
    S.clean_append_stream(spark, source, paths, name_glob="trips-*.parquet", max_files=1)
    os.link(files[2], os.path.join(source, "trips-2.parquet"))
    S.clean_append_stream(spark, source, paths, name_glob="trips-*.parquet", max_files=1)
    S.clean_append_stream(spark, source, paths, name_glob="trips-*.parquet", max_files=1)
    everything = spark.read.parquet(os.path.join(sf01, "trips.parquet"))
    got = spark.read.parquet(paths.path("clean"))
    assert _multiset(got) == _multiset(clean_trips(everything))
    quarantine = spark.read.parquet(paths.path("quarantine")).select(*TRIP_FIELDS)
    assert got.count() + quarantine.count() == everything.count()
    parsed = [parse_numeric(F.col(f)).alias(n) for n, f in TRIP_VALUES.items()]
    rejected = everything.select(*TRIP_FIELDS, *parsed).where(~clean_predicate()).select(*TRIP_FIELDS)
    assert _multiset(quarantine) == _multiset(rejected)


def test_vehicle_counts_survive_restarts(spark, sf01):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    source = tempfile.mkdtemp(prefix="stream-in-")
    files = _split_table(os.path.join(sf01, "trips.parquet"), staging, 3, "trips")
    paths = S.StreamPaths(tempfile.mkdtemp(prefix="stream-out-"))
    os.link(files[0], os.path.join(source, "trips-0.parquet"))
    S.vehicle_count_stream(spark, source, paths, name_glob="trips-*.parquet", max_files=1)
    for f in files[1:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    S.vehicle_count_stream(spark, source, paths, name_glob="trips-*.parquet", max_files=1)
    S.vehicle_count_stream(spark, source, paths, name_glob="trips-*.parquet", max_files=1)
    got = S.latest_values(spark, paths.path("counts"), ["medallion"], "trips")
    expected = clean_trips(spark.read.parquet(os.path.join(sf01, "trips.parquet"))).groupBy("medallion").count()
    assert _multiset(got) == _multiset(expected)


def test_registered_stream_jobs_equal_batch(spark, sf01):
    words = S.wiki_stream_word_counts(spark, sf01)
    assert _multiset(words) == _multiset(wiki_word_counts(spark, sf01))
    clean = S.trip_stream_clean_append(spark, sf01)
    assert _multiset(clean) == _multiset(clean_trips(spark.read.parquet(os.path.join(sf01, "trips.parquet"))))


def test_streams_read_tables_of_several_files(spark, sf01):
    folder = tempfile.mkdtemp(prefix="stream-table-")
    for name in ("trips", "wiki_lines"):
        os.mkdir(os.path.join(folder, f"{name}.parquet"))
        _split_table(os.path.join(sf01, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"), 3, "part")
    for job in (S.trip_stream_clean_append, S.trip_stream_vehicle_counts, S.wiki_stream_word_counts):
        assert _multiset(job(spark, folder)) == _multiset(job(spark, sf01))
