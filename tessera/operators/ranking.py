"""Top-k, per-group top-k, running row positions and exact quantiles.

Every ordering carries an ascending key as a tie-break so results do not depend on the
partitioning. Global top-k uses ``orderBy().limit()`` (a per-partition top-k merged in
one small task); per-group top-k uses ``row_number`` with a filter, which Spark turns
into a partial group limit before the shuffle, so a hot group never ships all its rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.scalars import attach_one

# Buckets used to split a sorted table so running counts never need one task for all rows.
DEFAULT_BUCKETS = 64


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k; fewer when the input is smaller."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k within the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Number a bounded table 0..n-1 by ``order`` (vocabularies, code books)."""
    return df.withColumn(pos_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def _bucketed(freq: DataFrame, groups: Sequence[str], value: str, buckets: int) -> DataFrame:
    """Attach a bucket id that grows with ``value`` inside each group.

    Bucket bounds are approximate quantiles of the distinct values, so buckets hold
    similar numbers of distinct values whatever the row skew.
    """
    if buckets <= 1:
        return freq.withColumn("_bucket", F.lit(0))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = freq.groupBy(*groups).agg(F.percentile_approx(value, fractions, 10000).alias("_bounds"))
    if list(groups) == ["_all"]:
        joined = attach_one(freq, bounds.drop("_all"))
    else:
        joined = freq.join(F.broadcast(bounds), list(groups))
    return joined.withColumn("_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value)))).drop(
        "_bounds"
    )


def running_counts(
    freq: DataFrame, groups: Sequence[str], value: str, weight: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Cumulative ``weight`` up to and including each value, in ascending value order.

    ``freq`` has one row per (groups, value). The sum is split into buckets: per-bucket
    totals give each bucket's offset, and a window inside each bucket adds the rest, so
    no single task ever sorts the whole table.
    """
    b = _bucketed(freq, groups, value, buckets)
    per_bucket = b.groupBy(*groups, "_bucket").agg(F.sum(weight).alias("_bucket_total"))
    offsets_w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(offsets_w), F.lit(0)))
    inner_w = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    within = b.withColumn("_inner", F.sum(weight).over(inner_w))
    return (
        within.join(offsets.select(*groups, "_bucket", "_offset"), [*groups, "_bucket"])
        .withColumn("cumulative", F.col("_offset") + F.col("_inner"))
        .drop("_bucket", "_offset", "_inner")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    quantiles: Sequence[float],
    groups: Sequence[str] = (),
    names: Sequence[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact lower quantiles: for each q, the smallest v with at least q of the values <= v.

    Null values are ignored. The work is one aggregate to a value-frequency table, a
    bucketed running count over it, and one final aggregate per group.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(quantiles))]
    keys = list(groups) or ["_all"]
    values = df.select(*groups, value).where(F.col(value).isNotNull())
    if not groups:
        values = values.withColumn("_all", F.lit(0))
    freq = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_counts(freq, keys, value, "_n", buckets)
    totals = freq.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    cum = cum.join(totals, keys) if groups else attach_one(cum, totals.drop("_all"))
    aggs = [
        F.min(F.when(F.col("cumulative") >= F.lit(q) * F.col("_total"), F.col(value))).alias(n)
        for q, n in zip(quantiles, names)
    ]
    out = cum.groupBy(*keys).agg(*aggs)
    return out if groups else out.drop("_all")


def approx_quantiles(
    df: DataFrame, value: str, quantiles: Sequence[float], rel_error: float, groups: Sequence[str] = ()
) -> DataFrame:
    """Approximate quantiles within a rank error of ``rel_error`` * n (one pass, bounded memory)."""
    accuracy = max(1, math.ceil(1.0 / rel_error))
    return df.groupBy(*groups).agg(F.percentile_approx(value, list(quantiles), accuracy).alias("values"))


def row_index(df: DataFrame, order: Sequence[str], index_col: str = "index", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Consecutive row numbers from 0 in ``order`` (ties broken by the later order columns).

    Rows are numbered inside range buckets of the first order column, and each bucket is
    offset by the sizes of the buckets before it, so no single task numbers every row.
    ``order`` must identify rows uniquely for the numbering to be reproducible.
    """
    first = order[0]
    with_all = df.withColumn("_all", F.lit(0))
    if buckets <= 1:
        bucketed = with_all.withColumn("_bucket", F.lit(0))
    else:
        fractions = [i / buckets for i in range(1, buckets)]
        bounds = df.agg(F.percentile_approx(first, fractions, 10000).alias("_bounds"))
        bucketed = attach_one(with_all, bounds).withColumn(
            "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(first)))
        ).drop("_bounds")
    sizes = bucketed.groupBy("_all", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("_all").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    inner = Window.partitionBy("_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_inner", F.row_number().over(inner) - 1)
    return (
        numbered.join(F.broadcast(offsets), ["_all", "_bucket"])
        .withColumn(index_col, (F.col("_offset") + F.col("_inner")).cast("long"))
        .drop("_all", "_bucket", "_offset", "_inner")
    )
