"""Validation of raw trip records and of other positional text tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import parse_numeric

# Output columns of clean trips, with the raw field each number is parsed from.
TRIP_VALUES = {
    "seconds": "trip_time_in_secs",
    "distance": "trip_distance",
    "fare": "fare_amount",
    "extra": "surcharge",
    "total": "total_amount",
}
CLEAN_TRIP_COLUMNS = ["medallion", "hack_license", "seconds", "distance", "fare", "extra", "total"]


def parsed_trips(trips: DataFrame) -> DataFrame:
    """Ids as stored plus parsed numbers (null when a field is not numeric)."""
    parsed = [parse_numeric(raw).alias(name) for name, raw in TRIP_VALUES.items()]
    return trips.select("medallion", "hack_license", *parsed)


def clean_predicate(min_seconds: float = 60.0) -> Column:
    """Required numbers present with seconds above ``min_seconds`` and positive distance, fare and total.

    Parsing already rejects 'nan' and 'inf', so the comparisons never see NaN.
    """
    return F.coalesce(
        (F.col("seconds") > min_seconds) & (F.col("distance") > 0) & (F.col("fare") > 0) & (F.col("total") > 0),
        F.lit(False),
    )


# What can become of a trip record, in the order in which the reasons apply.
TRIP_OUTCOMES = ["clean", "short", "not_numeric", "duration", "distance", "fare", "total"]


def trip_outcome(width: int) -> Column:
    """The first reason to reject a record with parsed numbers and its ``width``, or 'clean'."""
    missing = F.greatest(*(F.col(c).isNull() for c in ("seconds", "distance", "fare", "total")))
    return (
        F.when(F.col("width") < width, "short")
        .when(missing, "not_numeric")
        .when(F.col("seconds") <= 60, "duration")
        .when(F.col("distance") <= 0, "distance")
        .when(F.col("fare") <= 0, "fare")
        .when(F.col("total") <= 0, "total")
        .otherwise("clean")
    )


def bounded_predicate(lo: float = 1.0, hi: float = 600.0) -> Column:
    """Total strictly between ``lo`` and ``hi``."""
    return (F.col("total") > lo) & (F.col("total") < hi)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Clean trips: one row per valid input row, repeats kept, typed numbers."""
    return parsed_trips(trips).where(clean_predicate()).select(*CLEAN_TRIP_COLUMNS)


def clean_trips_bounded(trips: DataFrame, lo: float = 1.0, hi: float = 600.0) -> DataFrame:
    """Clean trips whose total lies strictly between ``lo`` and ``hi``."""
    return clean_trips(trips).where(bounded_predicate(lo, hi))


def cleaning_audit(trips: DataFrame, lo: float = 1.0, hi: float = 600.0) -> DataFrame:
    """Rows read, kept, dropped and within the bounded range, all in one scan."""
    p = parsed_trips(trips)
    clean = clean_predicate()
    return p.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(clean).alias("rows_clean"),
        (F.count(F.lit(1)) - F.count_if(clean)).alias("rows_dropped"),
        F.count_if(clean & bounded_predicate(lo, hi)).alias("rows_bounded"),
    )
