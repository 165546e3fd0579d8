"""Taxi trip records: 17 positional string fields, as in the headerless trip CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field names in file order (positions 0 to 16).
TRIP_FIELDS = [
    "medallion",
    "hack_license",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_time_in_secs",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]

TRIP_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in TRIP_FIELDS])


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-separated trip records, one per line: the 17 fields, ``record`` and ``width``.

    Fields may be quoted, with quotes inside them doubled. An empty field without quotes is null.
    ``record`` is the line as it stands in the file and ``width`` its number of fields; fields that
    a short record lacks are null, and those after the 17th are left out.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "record")
    fields = F.from_csv("record", TRIP_SCHEMA.simpleString()[7:-1].replace(":", " "), {"quote": '"', "escape": '"'})
    outside_quotes = F.regexp_replace("record", '"(?:[^"]|"")*"', "")
    parsed = lines.select("record", (F.regexp_count(outside_quotes, F.lit(",")) + 1).alias("width"), fields.alias("fields"))
    return parsed.select("fields.*", "record", "width")


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Read trip records already stored as a Parquet table with the same 17 string fields."""
    return spark.read.schema(TRIP_SCHEMA).parquet(path)
