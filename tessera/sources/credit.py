"""Credit card applications: 16 headerless fields plus submission id and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 16 fields of an application record, in file order.
APPLICATION_FIELDS = [
    "gender",
    "age",
    "debt",
    "marital_status",
    "bank_customer",
    "education",
    "ethnicity",
    "years_employed",
    "prior_default",
    "employed",
    "credit_score",
    "drivers_license",
    "citizen",
    "zip_code",
    "income",
    "class",
]

CODE_COLUMNS = [
    "gender",
    "marital_status",
    "bank_customer",
    "education",
    "ethnicity",
    "prior_default",
    "employed",
    "drivers_license",
    "citizen",
    "zip_code",
]
NUMERIC_COLUMNS = ["age", "debt", "years_employed", "credit_score", "income"]

RAW_FIELDS_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in APPLICATION_FIELDS])

SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("app_id", T.LongType(), True), T.StructField("received_at", T.TimestampType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in APPLICATION_FIELDS]
)


def read_application_csv(spark: SparkSession, path: str, missing: str | None = None) -> DataFrame:
    """Read the headerless 16-field application file with supplied names, all as text.

    ``missing`` names a marker (such as '?') that the reader turns into null.
    """
    reader = spark.read.schema(RAW_FIELDS_SCHEMA).option("header", False)
    if missing is not None:
        reader = reader.option("nullValue", missing)
    return reader.csv(path)


def read_submission_table(spark: SparkSession, path: str) -> DataFrame:
    """Application submissions stored as Parquet: id, receive time and the 16 raw fields."""
    return spark.read.schema(SUBMISSION_SCHEMA).parquet(path)
