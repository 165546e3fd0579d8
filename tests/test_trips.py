"""Trip jobs against DuckDB statements, small hand-made cases and the odd tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import Row

from sql_checks import check_against_sql, duck
from tessera.operators.cleaning import clean_trips
from tessera.plans import trips as P
from tessera.sources.trips import TRIP_FIELDS, TRIP_SCHEMA

CASES = [
    ("trip_clean", P.trip_clean, P.CLEAN_TRIPS_SQL),
    ("trip_clean_bounded", P.trip_clean_bounded, P.CLEAN_BOUNDED_SQL),
    ("trip_cleaning_audit", P.trip_cleaning_audit, P.CLEANING_AUDIT_SQL),
    ("trip_top_vehicles", P.trip_top_vehicles, P.TOP_VEHICLES_SQL),
    ("trip_top_vehicle_drivers", P.trip_top_vehicle_drivers, P.TOP_VEHICLE_DRIVERS_SQL),
    ("trip_driver_totals", P.trip_driver_totals, P.DRIVER_TOTALS_SQL),
    ("trip_top_drivers_by_rate", P.trip_top_drivers_by_rate, P.TOP_DRIVERS_BY_RATE_SQL),
    ("trip_vehicle_daily_counts", P.trip_vehicle_daily_counts, P.VEHICLE_DAILY_COUNTS_SQL),
    ("trip_vehicle_trip_stats", P.trip_vehicle_trip_stats, P.VEHICLE_TRIP_STATS_SQL),
    ("trip_total_histogram", P.trip_total_histogram, P.TOTAL_HISTOGRAM_SQL),
    ("trip_least_squares_step", P.trip_least_squares_step, P.LEAST_SQUARES_STEP_SQL),
    ("trip_feature_correlation", P.trip_feature_correlation, P.FEATURE_CORRELATION_SQL),
    ("trip_numeric_profile", P.trip_numeric_profile, P.NUMERIC_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_trip_jobs_match_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, ["trips"], rel=1e-9, abs_tol=1e-6)


def _trip(vehicle, driver, seconds, distance, fare, total, extra="0.5"):
    values = {f: "0" for f in TRIP_FIELDS}
    values.update(
        medallion=vehicle,
        hack_license=driver,
        trip_time_in_secs=seconds,
        trip_distance=distance,
        fare_amount=fare,
        total_amount=total,
        surcharge=extra,
    )
    return Row(**{f: values[f] for f in TRIP_FIELDS})


def test_cleaning_golden_cases(spark):
    rows = [
        _trip("v1", "d1", "600", "2", "8", "10"),
        _trip("v1", "d1", "1200", "5", "25", "30"),
        _trip("v2", "d2", "1800", "9", "590", "600"),
        _trip("v2", "d2", "60", "1", "4", "5"),
        _trip("v3", "d3", "300", "x", "4", "5"),
        _trip("v3", "d3", "300", "nan", "4", "5"),
        _trip("v3", "d3", "x", "1", "4", "5"),
        _trip("v4", "d4", " 12.5e2", "1,204.00", "4", "5"),
        _trip("v5", "d5", "700", "inf", "4", "5"),
        _trip("v6", "d6", "700", "1.5.1", "4", "5"),
        _trip("v7", "d7", "700", "3", "4", "5", extra="x"),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    out = clean_trips(df).toPandas()
    assert sorted(out["medallion"]) == ["v1", "v1", "v2", "v7"]
    assert out.loc[out.medallion == "v7", "extra"].isna().all()
    per_vehicle = out.groupby("medallion").size().to_dict()
    assert per_vehicle == {"v1": 2, "v2": 1, "v7": 1}


def test_gradient_descent_matches_numpy(spark, sf01):
    got = P.trip_fare_regression_gd(spark, sf01).orderBy("iteration").toPandas()
    rows = duck(
        "SELECT seconds, distance, fare, extra, 1.0 AS intercept, total FROM ("
        + P.CLEAN_BOUNDED_SQL
        + ") WHERE extra IS NOT NULL",
        sf01,
        ["trips"],
    )
    x = rows[["seconds", "distance", "fare", "extra", "intercept"]].to_numpy()
    y = rows["total"].to_numpy()
    w = np.zeros(5)
    a, prev = 1e-7, None
    for i in range(10):
        r = y - x @ w
        cost = float(r @ r)
        if prev is not None:
            a = a * 1.15 if cost < prev else a / 2
        w = w + a * (2 / len(y)) * (x.T @ r)
        prev = cost
        assert got.loc[i, "iteration"] == i + 1
        assert np.isclose(got.loc[i, "cost"], cost, rtol=1e-9)
        assert np.isclose(got.loc[i, "rate"], a, rtol=1e-12)
        assert np.allclose(got.loc[i, ["w_seconds", "w_distance", "w_fare", "w_extra", "w_intercept"]].to_numpy(float), w, rtol=1e-7)


def test_quantiles_within_rank_error(spark, sf01):
    got = P.trip_total_quantiles_approx(spark, sf01).toPandas().set_index("q")["value"]
    totals = np.sort(duck("SELECT total FROM (" + P.CLEAN_TRIPS_SQL + ")", sf01, ["trips"])["total"].to_numpy())
    n = len(totals)
    for q in (0.25, 0.5, 0.75):
        positions = np.nonzero(totals == got[q])[0]
        assert len(positions) > 0
        assert np.min(np.abs(positions + 1 - q * n)) <= 0.01 * n + 1


def test_trip_files_are_loaded_and_rejects_kept_as_they_are(spark, tmp_path):
    def record(vehicle, driver="d", seconds="61", distance="1.5", fare="5", total="7", extra="0.5"):
        return f"{vehicle},{driver},,,{seconds},{distance},0,0,0,0,CRD,{fare},{extra},0,0,0,{total}"

    lines = {  # made up for this test
        "clean": [record("v1"), record("v1"), record('"v,2"', '"say ""d"""'), record("v3", driver="", extra="x"), record("v4") + ",more"],
        "short": ["v5", record("v6").rsplit(",", 1)[0], record('"v,,,,7"').rsplit(",", 1)[0], ""],
        "not_numeric": [record("v8", seconds="nan"), record("v9", fare=""), record("v9", total='""')],
        "duration": [record("v10", seconds="60", distance="0")],
        "distance": [record("v11", distance="-1")],
        "fare": [record("v12", fare="0", total="0")],
        "total": [record("v13", total=" 0 ")],
    }
    for i, part in enumerate((0, 1)):
        (tmp_path / f"trips{i}.csv").write_text("".join(f"{line}\n" for own in lines.values() for line in own[part::2]))
    clean, rejected = str(tmp_path / "clean"), str(tmp_path / "rejected")
    report = P.load_trip_files(spark, str(tmp_path / "trips*.csv"), clean, rejected)
    assert {r["outcome"]: r["records"] for r in report.collect()} == {o: len(own) for o, own in lines.items()}
    table = spark.read.parquet(clean)
    assert table.schema.names == P.trip_clean(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").schema.names
    found = sorted((r["medallion"], r["hack_license"] or "", r["extra"] or 0) for r in table.collect())
    assert found == [("v,2", 'say "d"', 0.5), ("v1", "d", 0.5), ("v1", "d", 0.5), ("v3", "", 0), ("v4", "d", 0.5)]
    kept = sorted((r["outcome"], r["record"]) for r in spark.read.parquet(rejected).collect())
    assert kept == sorted((o, line) for o, own in lines.items() if o != "clean" for line in own)
