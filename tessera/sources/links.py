"""Page-to-category links, read as a quoted headerless CSV with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINK_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.StringType(), True), T.StructField("category", T.StringType(), True)]
)


def read_link_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the quoted, headerless link file; quoted categories may contain commas."""
    return spark.read.schema(LINK_SCHEMA).option("header", False).option("quote", '"').option("escape", '"').csv(path)


def read_link_table(spark: SparkSession, path: str) -> DataFrame:
    """Links already stored as a Parquet table with the same two columns."""
    return spark.read.schema(LINK_SCHEMA).parquet(path)


def naive_split_links(lines: DataFrame, line: str = "line") -> DataFrame:
    """Links from raw lines split on every comma, keeping fields 0 and 1 and deleting quotes.

    This truncates quoted categories that hold commas; it exists to reproduce files that
    were split that way.
    """
    parts = F.split(F.col(line), ",", -1)
    return lines.select(
        F.regexp_replace(parts.getItem(0), '"', "").alias("doc_id"),
        F.regexp_replace(F.element_at(parts, 2), '"', "").alias("category"),
    )


def clean_links(links: DataFrame) -> DataFrame:
    """Distinct cleaned links.

    Rows with a null category are dropped; ids lose spaces and double quotes at both ends,
    categories lose spaces at both ends and keep their case and inner commas.
    """
    return (
        links.where(F.col("category").isNotNull())
        .select(
            F.btrim(F.col("doc_id"), F.lit(' "')).alias("doc_id"),
            F.btrim(F.col("category"), F.lit(" ")).alias("category"),
        )
        .distinct()
    )
