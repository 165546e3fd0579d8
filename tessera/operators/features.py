"""Tabular feature preparation with separate fit and apply steps.

Fitting reduces a column to a model-sized summary (means, modes, code books, scales) in
one aggregate; applying is a projection or a join with a bounded code book, so the
same fitted state serves train and test sets of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import parse_numeric
from tessera.session import BROADCAST_ROW_LIMIT, cut_lineage


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """For each key, the row with the greatest ``order`` value, all columns unchanged.

    ``max_by`` is a map-side combinable aggregate, so a key with millions of rows sends
    one partial row per task, not all its rows. Rows tied on (key, order) must be equal.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r")).select(key, "_r.*")


def upsert(current: DataFrame | None, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Merge a batch of rows into a keyed table: a later ``order`` value replaces an earlier one.

    Merging is idempotent and order-free: applying the same batch twice, or batches in any
    order, gives the same table.
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, key, order)


def sentinel_to_null(c: Column, sentinels: Sequence[str] = ("?", "")) -> Column:
    """Trim spaces; a sentinel marker or null becomes null, other values keep their case."""
    t = F.trim(c)
    return F.when(~t.isin(*sentinels), t)


def typed_numeric(c: Column) -> Column:
    """A plain decimal number as double; anything else (markers, bad text) is null."""
    return parse_numeric(c)


@dataclass
class Imputer:
    """Means of numeric columns and modes (ties to the smallest value) of code columns."""

    means: dict
    modes: dict

    @staticmethod
    def fit(df: DataFrame, numeric: Sequence[str], codes: Sequence[str]) -> Imputer:
        means = df.agg(*[F.avg(c).alias(c) for c in numeric]).first().asDict() if numeric else {}
        modes = {}
        if codes:
            long = df.select(*codes).unpivot([], list(codes), "column", "value").where(F.col("value").isNotNull())
            counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
            best = counts.groupBy("column").agg(
                F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("mode")
            )
            modes = {r["column"]: r["mode"] for r in best.collect()}
        return Imputer(means, modes)

    def apply(self, df: DataFrame) -> DataFrame:
        out = df
        for c, m in self.means.items():
            if m is not None:
                out = out.withColumn(c, F.coalesce(F.col(c), F.lit(float(m))))
        for c, m in self.modes.items():
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(m)))
        return out


def ordered_codes(rows: DataFrame, group: str, order: Sequence, partitions: int | None = None) -> DataFrame:
    """Number rows 0.. within ``group`` by ``order`` without one task per group.

    Rows are range-partitioned by (group, order); each range is numbered on its own and
    shifted by the number of rows of the same group in earlier ranges. The ranges are
    checkpointed: range bounds are sampled, and both uses must see the same ones.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(rows.repartitionByRange(n, F.col(group), *order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    within = ranged.withColumn("_within", F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1)
    return (
        within.join(F.broadcast(offsets), [group, "_range"])
        .withColumn("code", (F.col("_offset") + F.col("_within")).cast("int"))
        .drop("_range", "_offset", "_within")
    )


def alphabetical_codebook(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, code)``: each column's distinct present values coded 0.. in sorted order."""
    long = df.select(*columns).unpivot([], list(columns), "column", "value").where(F.col("value").isNotNull())
    return ordered_codes(long.distinct(), "column", [F.col("value").asc()])


def frequency_codebook(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, n, code)``: values coded 0.. by falling count, ties by value."""
    long = df.select(*columns).unpivot([], list(columns), "column", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return ordered_codes(counts, "column", [F.col("n").desc(), F.col("value").asc()])


def apply_codebook(df: DataFrame, codebook: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Replace each column by its code; unseen values get one extra code (the column's size).

    Code books are joined per column; they are broadcast when their size is checked to
    be small, otherwise the joins shuffle.
    """
    book = codebook.select("column", "value", "code")
    sizes = {r["column"]: r["size"] for r in book.groupBy("column").agg(F.count(F.lit(1)).alias("size")).collect()}
    small = sum(sizes.values()) <= BROADCAST_ROW_LIMIT
    out = df
    for c in columns:
        part = book.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        part = F.broadcast(part) if small else part
        out = out.join(part, out[c] == part[f"_v_{c}"], "left")
        code = F.coalesce(F.col(f"_c_{c}"), F.lit(int(sizes.get(c, 0))))
        out = out.withColumn(c + suffix, code.cast("int")).drop(f"_v_{c}", f"_c_{c}")
    return out


@dataclass
class Scaler:
    """Population mean and deviation per column: z = (x - mean) / sd, and 0 when sd is 0."""

    stats: dict

    @staticmethod
    def fit(df: DataFrame, columns: Sequence[str]) -> Scaler:
        aggs = []
        for c in columns:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        return Scaler({c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns})

    def expr(self, c: str) -> Column:
        mean, sd = self.stats[c]
        if mean is None or sd is None or sd == 0:
            return F.lit(0.0)
        return (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns({c + suffix: self.expr(c) for c in self.stats})


def class_weights(df: DataFrame, label: str, scheme: str) -> dict:
    """Weights of labels 0 and 1.

    ``opposite``: a class weighs the other class's share. ``scaled``: w0 = n0 / (2n) and
    w1 = 20 * n1 / n.
    """
    row = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")).first()
    n0, n1 = row["n0"], row["n1"]
    n = n0 + n1
    if n == 0:
        return {0: None, 1: None}
    if scheme == "opposite":
        return {0: n1 / n, 1: n0 / n}
    if scheme == "scaled":
        return {0: n0 / (2 * n), 1: 20 * n1 / n}
    raise ValueError(f"unknown weighting scheme {scheme}")


def weight_column(weights: dict, label: str = "label") -> Column:
    """A per-row weight taken from a {label: weight} mapping."""
    return F.when(F.col(label) == 1, F.lit(weights[1])).otherwise(F.lit(weights[0]))


def design_matrix(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """``(label, x)`` with the features cast to double and a trailing 1 for the intercept."""
    from tessera.functions.vectors import design_row

    return df.select(F.col(label).cast("double").alias("label"), design_row(features).alias("x"))


def name_labels(c: Column, positive_name: str = "denied", other_name: str = "approved", positive=1) -> Column:
    """Readable class names: ``positive`` becomes one name, anything else the other."""
    return F.when(c == F.lit(positive), F.lit(positive_name)).otherwise(F.lit(other_name))
