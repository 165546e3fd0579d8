"""Keyed counts, group-size summaries and ratio aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import exact_quantiles
from tessera.operators.scalars import attach_one


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per single or composite key (map-side combined before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_size_stats(sizes: DataFrame, size: str, prefix: str, count_name: str) -> DataFrame:
    """Count, mean, max, sample deviation and exact lower median of per-group sizes.

    ``sizes`` has one row per group. The median comes from the size-frequency table, which
    is tiny even when there are billions of groups.
    """
    stats = sizes.agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(size).cast("double").alias(f"mean_{prefix}"),
        F.max(size).alias(f"max_{prefix}"),
        F.stddev_samp(size).alias(f"stddev_{prefix}"),
    )
    median = exact_quantiles(sizes, size, [0.5], names=[f"median_{prefix}"])
    return attach_one(stats, median)


def ratio_totals(
    df: DataFrame, key: str, numerator: str, denominator: str, num_name: str, den_name: str
) -> DataFrame:
    """Per key, the two sums and their ratio of sums (not a mean of per-row ratios)."""
    return (
        df.groupBy(key)
        .agg(F.sum(numerator).alias(num_name), F.sum(denominator).alias(den_name))
        .withColumn(f"{num_name}_per_{den_name}", F.try_divide(F.col(num_name), F.col(den_name)))
    )


def sum_vectors(df: DataFrame, vector: str, keys: Sequence[str] = ()) -> DataFrame:
    """Element-wise sum of array vectors, globally or per key: ``(*keys, pos, value)``.

    Vectors are exploded with their positions and summed per (key, position), so the
    work is a map-side combined aggregate rather than arrays merged in one task.
    """
    exploded = df.select(*keys, F.posexplode(vector).alias("pos", "value"))
    return exploded.groupBy(*keys, "pos").agg(F.sum("value").alias("value"))


def merge_count_maps(df: DataFrame, counts: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``map<key, count>`` columns key by key, globally or per group: one merged map per group."""
    exploded = df.select(*keys, F.explode(counts).alias("k", "v"))
    summed = exploded.groupBy(*keys, "k").agg(F.sum("v").alias("v"))
    return summed.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias(counts))
