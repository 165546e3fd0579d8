"""Trip analytics: clean raw trip records, audit the cleaning, rank vehicles and drivers,
profile the numbers and fit the fare regression.

Every job takes ``(spark, data_dir)`` and reads ``trips`` with the declared 17-field
string schema. Cleaning is a projection plus one filter fused into the scan's
code-generated stage; each ranking is one aggregate (map-side combined, so a vehicle
holding a tenth of all rows costs one partial row per task) followed by a top-k.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import parse_numeric
from tessera.operators.aggregate import group_size_stats
from tessera.operators.cleaning import (
    CLEAN_TRIP_COLUMNS,
    TRIP_OUTCOMES,
    TRIP_VALUES,
    clean_predicate,
    clean_trips,
    clean_trips_bounded,
    cleaning_audit,
    trip_outcome,
)
from tessera.operators.descent import fit_linear_gd, least_squares_step
from tessera.operators.profile import correlation_matrix, describe_numeric, fixed_histogram
from tessera.operators.ranking import approx_quantiles, top_k
from tessera.session import table_path
from tessera.sources.trips import TRIP_FIELDS, read_trip_records, read_trip_table

log = logging.getLogger(__name__)

REGRESSION_FEATURES = ["seconds", "distance", "fare", "extra", "intercept"]

# Pickup times as written: YYYY-MM-DD HH:MM:SS.
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_table(spark, table_path(data_dir, "trips"))


def load_trip_files(spark: SparkSession, files: str, clean_path: str, rejected_path: str) -> DataFrame:
    """Load raw trip files into a table of clean trips and report what became of every record.

    Clean trips are written as Parquet to ``clean_path``, with the columns of ``trip_clean``. Every
    other record is written to ``rejected_path`` as it stands in the file, in one folder for each
    reason. The report has a row for each outcome, also for those without records. Its counts are
    those of the written tables, so they hold after lost executors and repeated tasks too.
    """
    numbers = {name: parse_numeric(F.col(field)) for name, field in TRIP_VALUES.items()}
    records = read_trip_records(spark, files).withColumns(numbers).withColumn("outcome", trip_outcome(len(TRIP_FIELDS)))
    records.where("outcome = 'clean'").select(*CLEAN_TRIP_COLUMNS).write.mode("error").parquet(clean_path)
    rejected = records.where("outcome <> 'clean'").select("outcome", "record")
    rejected.write.mode("error").partitionBy("outcome").parquet(rejected_path)

    written = spark.read.schema(rejected.schema).parquet(rejected_path).select("outcome")
    written = written.unionByName(spark.read.parquet(clean_path).select(F.lit("clean").alias("outcome")))
    counts = written.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))
    outcomes = spark.createDataFrame([(o,) for o in TRIP_OUTCOMES], "outcome string")
    return outcomes.join(counts, "outcome", "left").select("outcome", F.coalesce("records", F.lit(0)).alias("records"))


def regression_rows(trips: DataFrame) -> DataFrame:
    """Bounded clean trips with a numeric surcharge, plus a constant 1 for the intercept."""
    return (
        clean_trips_bounded(trips)
        .where(F.col("extra").isNotNull())
        .withColumn("intercept", F.lit(1.0))
    )


def trip_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with typed duration, distance and amounts; repeats kept."""
    return clean_trips(load_trips(spark, data_dir))


def trip_clean_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with 1 < total < 600, the input of the fare regression."""
    return clean_trips_bounded(load_trips(spark, data_dir))


def trip_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before cleaning, after cleaning, dropped and within the bounded total range."""
    return cleaning_audit(load_trips(spark, data_dir))


def counted_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trips; logs the row counts before and after cleaning."""
    trips = load_trips(spark, data_dir)
    # Counted on their own: a session that has observed a query can no longer write checkpoints.
    log.info("trips before cleaning: %(rows_read)d, after cleaning: %(rows_clean)d", cleaning_audit(trips).first().asDict())
    return clean_trips(trips)


def trip_top_vehicles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most clean trips, ties by medallion."""
    counts = counted_clean_trips(spark, data_dir).groupBy("medallion").agg(F.count(F.lit(1)).alias("trips"))
    return top_k(counts, k, [F.col("trips").desc(), F.col("medallion").asc()]).select(
        "medallion", "trips", F.col("rank").cast("int")
    )


def trip_vehicle_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per vehicle and pickup day.

    The day is the date as written, whatever the session's time zone; a pickup time that is
    missing or no valid date and time counts under a null day.
    """
    written = F.when(F.col("pickup_datetime").rlike(PICKUP_PATTERN), F.col("pickup_datetime"))
    values = {name: parse_numeric(F.col(field)) for name, field in TRIP_VALUES.items()}
    clean = load_trips(spark, data_dir).withColumns(values).where(clean_predicate())
    day = written.try_cast("timestamp_ntz").cast("date").alias("pickup_day")
    return clean.groupBy("medallion", day).agg(F.count(F.lit(1)).alias("trips"))


def trip_top_vehicle_drivers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (vehicle, driver) pairs; a null driver sorts after all ids."""
    order = [F.col("trips").desc(), F.col("medallion").asc(), F.col("hack_license").asc_nulls_last()]
    counts = counted_clean_trips(spark, data_dir).groupBy("medallion", "hack_license").agg(F.count(F.lit(1)).alias("trips"))
    return top_k(counts, k, order).select("medallion", "hack_license", "trips", F.col("rank").cast("int"))


def driver_totals(clean: DataFrame) -> DataFrame:
    """Per driver: trips, minutes, amount and both ratios of the sums."""
    return (
        clean.groupBy("hack_license")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.col("seconds") / 60.0).alias("minutes"),
            F.sum("total").alias("amount"),
        )
        .withColumn("minutes_per_dollar", F.try_divide(F.col("minutes"), F.col("amount")))
        .withColumn("dollars_per_minute", F.try_divide(F.col("amount"), F.col("minutes")))
    )


def trip_driver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, total minutes, total amount, minutes per dollar and dollars per minute."""
    return driver_totals(clean_trips(load_trips(spark, data_dir)))


def trip_top_drivers_by_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the most driving minutes per dollar (ratio of sums).

    Ratios are compared after rounding to 9 decimals so float noise cannot reorder ties,
    which then go to the smaller driver id.
    """
    order = [F.round("minutes_per_dollar", 9).desc_nulls_last(), F.col("hack_license").asc_nulls_last()]
    return top_k(driver_totals(counted_clean_trips(spark, data_dir)), k, order).select(
        "hack_license", "minutes", "amount", "minutes_per_dollar", F.col("rank").cast("int")
    )


def trip_vehicle_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean trips vehicles make: vehicle count, mean, max, deviation and median."""
    counts = clean_trips(load_trips(spark, data_dir)).groupBy("medallion").agg(F.count(F.lit(1)).alias("trips"))
    return group_size_stats(counts, "trips", "trips", "vehicles").select(
        "vehicles", "mean_trips", "max_trips", "stddev_trips", "median_trips"
    )


def trip_total_histogram(spark: SparkSession, data_dir: str, bins: int = 20, lo: float = 1.0, hi: float = 600.0) -> DataFrame:
    """Bounded clean trips counted in equal-width total bins between ``lo`` and ``hi``."""
    width = (hi - lo) / bins
    bounded = clean_trips_bounded(load_trips(spark, data_dir), lo, hi)
    return fixed_histogram(bounded, "total", lo, width, bins).select(
        "bin", "bin_low", F.col("n").alias("trips")
    )


def trip_total_quantiles_approx(spark: SparkSession, data_dir: str, rel_error: float = 0.01) -> DataFrame:
    """Quartiles of the clean trip total within a rank error of ``rel_error`` * n, one pass."""
    qs = [0.25, 0.5, 0.75]
    approx = approx_quantiles(clean_trips(load_trips(spark, data_dir)), "total", qs, rel_error)
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
    return approx.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").alias("value")
    )


def trip_least_squares_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual sums and cost of the fare regression at zero weights."""
    rows = regression_rows(load_trips(spark, data_dir))
    return least_squares_step(rows, REGRESSION_FEATURES, "total", [0.0] * len(REGRESSION_FEATURES))


def trip_fare_regression_gd(spark: SparkSession, data_dir: str, iterations: int = 10, rate: float = 1e-7) -> DataFrame:
    """Fit total ~ seconds + distance + fare + extra + 1 by batch gradient descent."""
    rows = regression_rows(load_trips(spark, data_dir))
    return fit_linear_gd(rows, REGRESSION_FEATURES, "total", iterations=iterations, rate=rate)


def trip_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of regression variables over the regression rows."""
    rows = regression_rows(load_trips(spark, data_dir))
    return correlation_matrix(rows, ["seconds", "distance", "fare", "extra", "total"])


def trip_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the clean trip numbers."""
    clean = clean_trips(load_trips(spark, data_dir))
    return describe_numeric(clean, ["seconds", "distance", "fare", "extra", "total"])


# DuckDB statements over a view named ``trips`` that state what the jobs above return.


def _num(field: str) -> str:
    pattern = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN regexp_full_match(trim({field}), '{pattern}') "
        f"THEN CAST(trim({field}) AS DOUBLE) END"
    )


CLEAN_TRIPS_SQL = f"""
SELECT medallion, hack_license, seconds, distance, fare, extra, total FROM (
  SELECT medallion, hack_license,
         {_num('trip_time_in_secs')} AS seconds, {_num('trip_distance')} AS distance,
         {_num('fare_amount')} AS fare, {_num('surcharge')} AS extra, {_num('total_amount')} AS total
  FROM trips)
WHERE seconds > 60 AND distance > 0 AND fare > 0 AND total > 0
"""

CLEAN_BOUNDED_SQL = f"SELECT * FROM ({CLEAN_TRIPS_SQL}) WHERE total > 1 AND total < 600"

CLEANING_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM trips) AS rows_read,
       (SELECT count(*) FROM ({CLEAN_TRIPS_SQL})) AS rows_clean,
       (SELECT count(*) FROM trips) - (SELECT count(*) FROM ({CLEAN_TRIPS_SQL})) AS rows_dropped,
       (SELECT count(*) FROM ({CLEAN_BOUNDED_SQL})) AS rows_bounded
"""

VEHICLE_DAILY_COUNTS_SQL = f"""
SELECT medallion,
       CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN CAST(TRY_CAST(pickup_datetime AS TIMESTAMP) AS DATE) END AS pickup_day,
       count(*) AS trips
FROM trips
WHERE {_num('trip_time_in_secs')} > 60 AND {_num('trip_distance')} > 0 AND {_num('fare_amount')} > 0 AND {_num('total_amount')} > 0
GROUP BY ALL
"""

VEHICLE_COUNTS_SQL = f"SELECT medallion, count(*) AS trips FROM ({CLEAN_TRIPS_SQL}) GROUP BY medallion"

TOP_VEHICLES_SQL = f"""
SELECT medallion, trips, CAST(row_number() OVER (ORDER BY trips DESC, medallion) AS INTEGER) AS rank
FROM (SELECT medallion, count(*) AS trips FROM ({CLEAN_TRIPS_SQL}) GROUP BY medallion)
ORDER BY trips DESC, medallion LIMIT 10
"""

TOP_VEHICLE_DRIVERS_SQL = f"""
SELECT medallion, hack_license, trips,
       CAST(row_number() OVER (ORDER BY trips DESC, medallion, hack_license NULLS LAST) AS INTEGER) AS rank
FROM (SELECT medallion, hack_license, count(*) AS trips FROM ({CLEAN_TRIPS_SQL}) GROUP BY ALL)
ORDER BY trips DESC, medallion, hack_license NULLS LAST LIMIT 10
"""

DRIVER_TOTALS_SQL = f"""
SELECT hack_license, count(*) AS trips, sum(seconds / 60.0) AS minutes, sum(total) AS amount,
       sum(seconds / 60.0) / sum(total) AS minutes_per_dollar,
       sum(total) / sum(seconds / 60.0) AS dollars_per_minute
FROM ({CLEAN_TRIPS_SQL}) GROUP BY hack_license
"""

TOP_DRIVERS_BY_RATE_SQL = f"""
SELECT hack_license, minutes, amount, minutes_per_dollar,
       CAST(row_number() OVER (ORDER BY round(minutes_per_dollar, 9) DESC, hack_license NULLS LAST) AS INTEGER) AS rank
FROM ({DRIVER_TOTALS_SQL})
ORDER BY round(minutes_per_dollar, 9) DESC, hack_license NULLS LAST LIMIT 10
"""

VEHICLE_TRIP_STATS_SQL = f"""
SELECT count(*) AS vehicles, avg(trips) AS mean_trips, max(trips) AS max_trips,
       stddev_samp(trips) AS stddev_trips,
       CAST(quantile_disc(trips, 0.5) AS BIGINT) AS median_trips
FROM (SELECT medallion, count(*) AS trips FROM ({CLEAN_TRIPS_SQL}) GROUP BY medallion)
"""

TOTAL_HISTOGRAM_SQL = f"""
WITH b AS (SELECT CAST(least(floor((total - 1) / 29.95), 19) AS INTEGER) AS bin, count(*) AS n
           FROM ({CLEAN_BOUNDED_SQL}) GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, 1 + 29.95 * g.bin AS bin_low, coalesce(b.n, 0) AS trips
FROM range(20) g(bin) LEFT JOIN b ON b.bin = g.bin
"""

_REGRESSION_ROWS_SQL = f"SELECT *, 1.0 AS intercept FROM ({CLEAN_BOUNDED_SQL}) WHERE extra IS NOT NULL"

LEAST_SQUARES_STEP_SQL = f"""
SELECT count(*) AS n, sum(total * total) AS cost, sum(seconds * total) AS g_seconds,
       sum(distance * total) AS g_distance, sum(fare * total) AS g_fare,
       sum(extra * total) AS g_extra, sum(intercept * total) AS g_intercept
FROM ({_REGRESSION_ROWS_SQL})
"""

_VARS = ["seconds", "distance", "fare", "extra", "total"]
FEATURE_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, "
    f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS corr FROM ({_REGRESSION_ROWS_SQL})"
    for a in _VARS
    for b in _VARS
)

NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{v}' AS variable, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
    f"min({v}) AS min, quantile_disc({v}, 0.25) AS q25, quantile_disc({v}, 0.5) AS q50, "
    f"quantile_disc({v}, 0.75) AS q75, max({v}) AS max FROM ({CLEAN_TRIPS_SQL})"
    for v in _VARS
)
