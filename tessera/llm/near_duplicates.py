"""Near-duplicate documents by SetSketch registers.

Every text becomes the set of its word shingles. Texts with equal sets form one class, and each
class gets a SetSketch: registers that hold the smallest hash of the set under many hash
functions, on an exponential scale. Two sets agree in a register about as often as their Jaccard
similarity. Bands of registers bring similar classes together, a joint likelihood of the
registers and the known set sizes discards unlikely pairs, and the full sets decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import connected_components, local_components, map_batches, packed, pair_blocks, stage_table, unpacked, whole_groups
from tessera.llm.wordhash import SPACED, hash_words, mix, shingles, text_slices
from tessera.session import read_table

# 24 bands of 4 registers miss a pair of similarity 0.8 with probability 3e-6.
BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
# Register scale: 65,536 levels, each a factor 1.001 apart, for sets of up to 1e20 elements.
SCALE_BASE, SCALE_RATE, SCALE_TOP = 1.001, 20.0, 65535
# The likelihood estimate errs by about 0.04 at a similarity of 0.8; four such errors are allowed.
ESTIMATE_MARGIN = 0.16
SKETCH_BLOCK, TEXT_BLOCK, PAIR_CHUNK = 512, 256, 50_000

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; a shorter text is one shingle."""
    words = hash_words(texts, SPACED)
    runs, _ = shingles(words, width)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in words.hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _class_id(shingle_set: np.ndarray) -> int:
    """Identity of a set: equal for equal sets, whatever the order of the text."""
    return int(mix(mix(shingle_set).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingle_set))).view(np.int64)[0])


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers, one row of 16-bit values for each non-empty set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    smallest = np.empty((len(sets), REGISTERS), np.uint64)
    scratch = np.empty_like(joined)
    for i, factor in enumerate(_FACTORS):
        np.multiply(joined, factor, out=scratch)
        smallest[:, i] = np.minimum.reduceat(scratch, starts)
    share = (smallest.astype(np.float64) + 1.0) / 2.0**64
    levels = np.floor(1.0 - np.log(-np.log1p(-np.minimum(share, 1 - 1e-12)) / SCALE_RATE) / np.log(SCALE_BASE))
    return np.clip(levels, 0, SCALE_TOP).astype(np.uint16)


def joint_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from their registers and sizes.

    With shares u and v of the sizes, a register is larger in a with probability u - vJ, larger
    in b with v - uJ and equal with J; the likelihood of the three counts peaks at a root of a
    quadratic.
    """
    m = a.shape[1]
    equal, more = (a == b).sum(1), (a > b).sum(1)
    less = m - equal - more
    u = size_a / (size_a + size_b)
    v = 1 - u
    slope = u * u * (equal + less) + v * v * (equal + more)
    root = np.sqrt(np.maximum(slope * slope - 4 * (u * v) ** 2 * m * equal, 0))
    return (slope - root) / (2 * u * v * m)


def _pairs(bounds: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of one group, in chunks; in a block of two parts only those across."""
    size = np.diff(bounds)
    later = np.repeat(bounds[1:], size) - np.arange(bounds[-1]) - 1
    mixed = np.repeat(np.minimum.reduceat(part, bounds[:-1]) != np.maximum.reduceat(part, bounds[:-1]), size)
    total = np.r_[0, np.cumsum(later)]
    at = 0
    while at < len(later):
        upto = max(at + 1, int(np.searchsorted(total, total[at] + PAIR_CHUNK, side="right")) - 1)
        left = np.repeat(np.arange(at, upto), later[at:upto])
        right = left + 1 + np.arange(len(left)) - (total[left] - total[at])
        wanted = ~mixed[left] | (part[left] != part[right])
        yield left[wanted], right[wanted]
        at = upto


def _links(nodes: np.ndarray, left: list, right: list) -> pa.RecordBatch:
    """The links found in a batch of blocks, reduced to one link from each node to its root."""
    a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right))
    root = local_components(len(nodes), a, b)
    moved = np.flatnonzero(nodes[root] != nodes)
    return pa.RecordBatch.from_arrays([pa.array(nodes[root[moved]]), pa.array(nodes[moved])], ["a", "b"])


def shingle_classes(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_hash`` of each document with its class, set size and registers."""
    keep = ["doc_id", "text_hash"]

    def run(batches):
        for batch in text_slices(batches, "text"):
            sets = _shingle_sets(batch.column("text"), width)
            out = [batch.column(c) for c in keep]
            out += [pa.array([_class_id(s) if len(s) else None for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())]
            full = [s for s in sets if len(s)]
            rows = iter(sketch(full)) if full else iter(())
            out.append(pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()))
            yield pa.RecordBatch.from_arrays(out, [*keep, "_class", "_size", "_sketch"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return map_batches(texts, run, "doc_id long, text_hash long, _class long, _size long, _sketch binary")


def _candidate_links(classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs of classes that share a band and whose registers make the similarity likely."""

    def bands(batches):
        for batch in batches:
            regs = np.frombuffer(b"".join(batch.column("_sketch").to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)
            keys = np.zeros(regs.shape[:2], np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for r in range(ROWS):
                keys = mix(keys ^ regs[:, :, r].astype(np.uint64))
            nodes = np.repeat(batch.column("_class").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(nodes)], ["band", "_class"])

    def compare(batches):
        for table, bounds in whole_groups(batches, "block"):
            regs = np.frombuffer(b"".join(table["_sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            sizes, left, right = table["_size"].to_numpy(), [], []
            for a, b in _pairs(bounds, table["part"].to_numpy()):
                near = joint_similarity(regs[a], regs[b], sizes[a], sizes[b]) >= threshold - ESTIMATE_MARGIN
                left.append(a[near])
                right.append(b[near])
            yield _links(table["_class"].to_numpy(), left, right)

    banded = map_batches(classes.select("_class", "_sketch"), bands, "band long, _class long")
    blocks = pair_blocks(banded, "band", "_class", SKETCH_BLOCK).join(classes.select("_class", "_size", "_sketch"), "_class")
    return map_batches(blocks.repartition("block").sortWithinPartitions("block"), compare, "a long, b long")


def _confirmed_links(docs: DataFrame, clusters: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links between classes of a cluster whose full shingle sets are similar enough."""
    percent = round(threshold * 100)

    def read_sets(batches):
        for batch in text_slices(batches, "text"):
            sets = [s for s in _shingle_sets(batch.column("text"), width) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_class_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["_class", "_set"]
            )

    def compare(batches):
        for table, bounds in whole_groups(batches, "block"):
            part, packed = table["part"].to_numpy(), table["_set"]
            left, right = [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                sets = [np.frombuffer(packed[i].as_buffer(), np.uint64) for i in range(a, b)]
                sizes = np.array([len(s) for s in sets])
                owner = np.repeat(np.arange(b - a), sizes)
                kinds, code = np.unique(np.concatenate(sets), return_inverse=True)
                ends, sides = np.cumsum(sizes), part[a:b]
                across = sides.min() != sides.max()
                mark = np.zeros(len(kinds), bool)
                for i in range(b - a - 1):
                    own, rest = code[ends[i] - sizes[i] : ends[i]], slice(ends[i], None)
                    mark[own] = True
                    shared = np.bincount(owner[rest][mark[code[rest]]], minlength=b - a)
                    mark[own] = False
                    near = 100 * shared >= percent * (sizes + sizes[i] - shared)
                    near[: i + 1] = False
                    if across:
                        near &= sides != sides[i]
                    found = np.flatnonzero(near)
                    left.append(np.full(len(found), a + i))
                    right.append(a + found)
            yield _links(table["_class"].to_numpy(), left, right)

    wanted = docs.join(clusters.select("doc_id").distinct(), docs["doc_id"].eqNullSafe(clusters["doc_id"]), "left_semi")
    sets = map_batches(wanted.select("text"), read_sets, "_class long, _set binary").dropDuplicates(["_class"])
    members = sets.join(clusters.select("_class", "component"), "_class")
    blocks = pair_blocks(stage_table(members, "shingle-sets"), "component", "_class", TEXT_BLOCK, data="_set")
    return map_batches(blocks.repartition("block").sortWithinPartitions("block"), compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The group of every document: ``doc_id, text_hash, _class, n_shingles, component_id, kept``.

    Documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``threshold`` (in whole percent); groups follow links. ``component_id`` is the
    smallest doc_id of the group and ``kept`` marks that document. One row is returned for each
    input row, repeated rows included. A text without words (or null) is linked with nothing.
    Rows without a doc_id join groups; a group of such rows only has a null component_id and all
    of them are kept.
    """
    rows = stage_table(shingle_classes(docs, width), "sketches")
    grouped = rows.where("_class is not null").groupBy("_class")
    classes = stage_table(grouped.agg(F.min("doc_id").alias("doc_id"), F.first("_size").alias("_size"), F.first("_sketch").alias("_sketch")), "classes")
    candidates = connected_components(stage_table(_candidate_links(classes, threshold), "candidates"))
    clusters = candidates.withColumnRenamed("node", "_class").join(classes.select("_class", "doc_id"), "_class")
    links = stage_table(_confirmed_links(docs, clusters, width, threshold), "links")
    found = connected_components(links).withColumnRenamed("node", "_class")
    named = classes.select("_class", "doc_id").join(found, "_class")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("_lowest"))
    moved = named.join(smallest, "component").select("_class", "_lowest")
    labels = classes.select("_class", "doc_id").join(moved, "_class", "left")
    # Written first, so that the join reads plain shuffles and Spark can split a class of many copies.
    labels = stage_table(labels.select("_class", F.coalesce("_lowest", "doc_id").alias("_lowest")), "labels")
    component = F.when(F.col("_class").isNull(), F.col("doc_id")).otherwise(F.col("_lowest"))
    return rows.join(labels, "_class", "left").select(
        "doc_id", "text_hash", "_class", F.col("_size").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates, with its own columns.

    Rows that repeat both the doc_id and the shingles of a kept document are dropped as well;
    texts without words are all kept.
    """
    groups = near_duplicate_groups(docs, width, threshold).where("kept and _class is not null")
    keepers = groups.groupBy("doc_id", "_class").agg(F.min("text_hash").alias("text_hash")).select("doc_id", "text_hash").distinct()
    # Rows are found again by id and text, so the texts need not go through Python a second time.
    rows = packed(docs, "doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    first = Window.partitionBy("doc_id", "text_hash").orderBy("text_hash")
    single = rows.withColumn("copy", F.row_number().over(first)).where("copy = 1").drop("copy")
    same = single["doc_id"].eqNullSafe(keepers["doc_id"]) & (single["text_hash"] == keepers["text_hash"])
    with_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = single.where(with_words).join(keepers, same, "left_semi").unionByName(rows.where(~with_words))
    return kept.select(*unpacked(docs.columns, "doc_id", "text"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies in ``documents``: four-word shingles, similarity 0.8 or more."""
    found = near_duplicate_groups(read_table(spark, sf_dir, "documents"), width=4, threshold=0.8)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
