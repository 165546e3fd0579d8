"""Distributed building blocks shared by the corpus operators: staged tables, blocks of pairs
and connected components."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tessera
from tessera.session import scratch_path

_shipped: set[str] = set()


def _ship_package(context: SparkContext) -> None:
    """Give the executors this package, once per application, so it need not be installed there."""
    if context.applicationId in _shipped:
        return
    root = Path(tessera.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="tessera-package-")) / "tessera_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(root.rglob("*.py")):
            out.write(file, file.relative_to(root.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` for functions that use modules of this package on the executors."""
    _ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write rows once to the shared checkpoint folder and continue from the written table.

    The plan before it runs once however often the result is read, and survives lost executors.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, *apart: str) -> DataFrame:
    """The documents as the columns ``apart`` and ``row``, a struct of all others.

    So no column of theirs can clash with those of an operator, whatever its name.
    """
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in apart]
    return docs.select(F.struct(F.lit(0).alias("none"), *others).alias("row"), *apart)


def unpacked(names: list[str], *apart: str) -> list[Column]:
    """The columns ``names`` that ``packed`` was given, under their own names again."""
    return [F.col(c) if c in apart else F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(names)]


# One bit for each value of the leading bits of a hash: 8 MB, however many hashes there are.
FILTER_BITS = 26
_BUCKET_BITS = 32768
# Bytes that a part of a block of pairs may hold.
BLOCK_BYTES = 16 << 20


def bit_filter(rows: DataFrame, column: str) -> np.ndarray:
    """Bitmap of the leading bits of a column of 64-bit hashes.

    Its size is fixed, so it can be broadcast. It lets through every hash of the column and some
    others; a join decides. The more hashes, the more others pass.
    """
    bit = F.shiftrightunsigned(column, 64 - FILTER_BITS) + 1
    buckets = rows.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, bits in buckets.collect():
        start = (bucket - 1) * _BUCKET_BITS // 8
        bitmap[start : start + len(bits)] = np.frombuffer(bytes(bits), np.uint8)
    return bitmap


def in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the column that the bitmap was made from."""
    lead = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[lead >> 3] >> (lead & 7).astype(np.uint8) & 1).astype(bool)


def pair_blocks(rows: DataFrame, key: str, member: str, size: int, data: str | None = None) -> DataFrame:
    """Deal the members of each key into blocks so that every pair of a key meets in one block.

    A key with at most ``size`` members is one block. A larger one is cut into parts of about
    ``size`` members, and each two parts share a block, so no task ever holds a whole large
    group. If the members carry a binary column ``data``, parts also stay near ``BLOCK_BYTES`` of
    it. Adds ``block`` and ``part``; keys with a single member are dropped.
    """
    weight = F.sum(F.octet_length(data) / F.lit(BLOCK_BYTES)) if data else F.lit(0.0)
    counts = rows.groupBy(key).agg(F.count("*").alias("_n"), weight.alias("_weight")).where("_n > 1")
    parts = F.ceil(F.greatest(F.col("_n") / F.lit(size), F.col("_weight"))).cast("int")
    dealt = (
        rows.join(counts, key)
        .withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
    )
    block = F.xxhash64(key, F.least("part", "_other"), F.greatest("part", "_other"))
    return dealt.withColumn("block", block).drop("_n", "_weight", "_other", key)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no run of equal keys is cut.

    Yields a table and the row offsets at which its groups start, with the row count at the end.
    """
    held: list[pa.RecordBatch] = []

    def flush(parts):
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table[key].to_numpy()
        return table, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and held[0].column(key)[0].as_py() == keys[-1] and held[-1].column(key)[-1].as_py() == keys[0]:
            held.append(batch)
            continue
        cut = int(np.flatnonzero(keys == keys[-1])[0])
        if held or cut:
            yield flush([*held, batch.slice(0, cut)] if cut else held)
        held = [batch.slice(cut)]
    if held:
        yield flush(held)


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of n nodes, given links between them."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """Components of a graph given as links ``(a, b)``; returns ``(node, component)``.

    Each round points every node at its smallest neighbour and contracts the links to those
    targets, until no link is left. Node ids should be hashes: then few rounds are needed, as
    long chains of falling ids are unlikely. Links are aggregated before they are shuffled, so a
    node with very many links is no hot spot.
    """
    rounds = []
    while True:
        both = links.where("a != b").select("a", "b").union(links.where("a != b").select(F.col("b"), F.col("a")))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_low"))
        target = stage_table(near.select("node", F.least("node", "_low").alias("component")), "components")
        rounds.append(target)
        moved = (
            links.where("a != b")
            .join(target.select(F.col("node").alias("a"), F.col("component").alias("_a")), "a")
            .join(target.select(F.col("node").alias("b"), F.col("component").alias("_b")), "b")
        )
        links = moved.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).where("a != b")
        links = stage_table(links.distinct(), "links")
        if links.isEmpty():
            break

    def follow(labels: DataFrame, target: DataFrame) -> DataFrame:
        onward = target.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        return labels.join(onward, "component", "left").select("node", F.coalesce("_next", "component").alias("component"))

    return stage_table(reduce(follow, rounds), "components")
