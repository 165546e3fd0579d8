"""Removal of lines that many documents repeat, such as menus, notices and footers.

The hashes of all lines seen so far are kept in sorted runs on levels. Documents arrive in batches,
those with the largest ids first. A batch merge-anti-joins the runs: what is left are the lines
that no later document has, and these become a run of their own. Once a level holds a few runs they
are merged into one run of the next level, so a batch meets few runs however many came before it.
A line stays where it was first met in this order; its other places are repeats.
"""

from __future__ import annotations

import uuid
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import map_batches, packed, stage_table, unpacked
from tessera.llm.wordhash import split_lines, text_slices
from tessera.session import read_table, scratch_path

MIN_DOCUMENTS = 3
MIN_CHARS = 20
BATCHES = 4
# Runs that a level holds before they are merged.
FANOUT = 2

# A line is known by two independent 64-bit hashes: one alone confuses a few lines of a large corpus.
LINE_KEY = ["line_hash", "line_check"]
_CHECK_SALT = 1


class SortedRuns:
    """Lines met so far and the document of each, in sorted runs without common lines.

    Runs are tables bucketed and sorted by line in the shared checkpoint folder, so joins between
    them, and the merging of runs, shuffle nothing but the new batch.
    """

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = lines.write.bucketBy(self.buckets, *LINE_KEY).sortBy(*LINE_KEY)
        writer.option("path", scratch_path(self.spark, "line-run")).saveAsTable(name)
        return name

    def runs(self) -> list[DataFrame]:
        """The runs, largest first."""
        return [self.spark.table(name) for level in reversed(self.levels) for name in level]

    def add(self, batch: DataFrame) -> None:
        """Add the lines of a batch that no run has, each with the largest doc_id that holds it."""
        fresh = batch.groupBy(*LINE_KEY).agg(F.max("doc_id").alias("doc_id"))
        for run in self.runs():
            fresh = fresh.join(run.select(*LINE_KEY), LINE_KEY, "left_anti")
        name, level = self._write(fresh.repartition(self.buckets, *LINE_KEY)), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(name)
            if len(self.levels[level]) < self.fanout:
                return
            name = self._merge(self.levels[level])
            self.levels[level] = []
            level += 1

    def _merge(self, names: list[str]) -> str:
        merged = self.spark.table(names[0])
        for name in names[1:]:
            other = self.spark.table(name).withColumnRenamed("doc_id", "_other")
            merged = merged.join(other, LINE_KEY, "full_outer").select(*LINE_KEY, F.coalesce("doc_id", "_other").alias("doc_id"))
        written = self._write(merged)
        self._forget(names)
        return written

    def _forget(self, names: list[str]) -> None:
        """Take runs out of the catalog; their files stay in the checkpoint folder."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        self._forget([name for level in self.levels for name in level])
        self.levels = []


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, line_hash, line_check`` for the distinct lines of ``min_chars`` characters or more."""

    def run(batches):
        for batch in text_slices(batches, "text"):
            lines = split_lines(batch.column("text"))
            long = np.flatnonzero(lines.chars >= min_chars)
            owner = np.searchsorted(lines.first, long, side="right") - 1
            hashes, checks = lines.hashes(long), lines.hashes(long, _CHECK_SALT)
            order = np.lexsort((checks, hashes, owner))
            columns = [owner[order], hashes[order], checks[order]]
            new = np.ones(len(order), bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            owner, hashes, checks = (c[new] for c in columns)
            ids = batch.column("doc_id").take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64)), pa.array(checks.view(np.int64))], ["doc_id", *LINE_KEY])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, line_hash long, line_check long")


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """Lines to drop, as ``doc_id`` and the array ``repeated`` of their hashes.

    A line counts as repeated if at least ``min_documents`` documents hold it; it is not listed for
    the one with the largest doc_id. Rows of one doc_id are one document, rows without a doc_id
    are together one that comes before all others.
    """
    spark = docs.sparkSession
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)), reverse=True)
    number = F.lit(0)
    for cut in cuts:
        number = number + F.when(F.col("doc_id") > int(cut), 0).otherwise(1)
    path = scratch_path(spark, "lines")
    document_lines(docs, min_chars).withColumn("batch", number).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("doc_id long, line_hash long, line_check long, batch int").parquet(path)
    runs = SortedRuns(spark)
    for batch in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == batch).drop("batch"))
    again = lines.drop("batch")
    for run in runs.runs():
        kept = run.select(*(F.col(c).alias(f"_{c}") for c in run.columns))
        again = again.join(kept, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in run.columns], "left_anti")
    again = stage_table(again.distinct(), "line-repeats")
    runs.close()
    frequent = again.groupBy(*LINE_KEY).count().where(F.col("count") >= min_documents - 1)
    # Written first, so that the join reads plain shuffles and Spark can split a very common line.
    frequent = stage_table(frequent, "frequent-lines")
    return again.join(frequent, LINE_KEY, "left_semi").groupBy("doc_id").agg(F.collect_list("line_hash").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """The documents without repeated lines, plus ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at their ends and without the case of A-Z. Those of at
    least ``min_chars`` characters that stand in ``min_documents`` documents or more stay only in
    the document with the largest doc_id. All rows and other columns stay, whatever their names,
    except that columns called like the two counts are replaced. A null or empty text has one empty
    line and stays as it is.
    """
    repeated = repeated_lines(docs, min_documents, min_chars, batches)
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = packed(docs.select(*(F.col(f"`{c}`") for c in names)), "doc_id", "text")
    joined = rows.join(repeated, rows["doc_id"].eqNullSafe(repeated["doc_id"]), "left").select("row", rows["doc_id"], "text", "repeated")

    def run(batches):
        for batch in text_slices(batches, "text"):
            texts, repeated = batch.column("text").to_pylist(), batch.column("repeated")
            total = [(t or "").count("\n") + 1 for t in texts]
            dropped = [0] * len(texts)
            touched = np.array([i for i, t in enumerate(texts) if t and repeated[i].is_valid], np.int64)
            lines = split_lines(batch.column("text").take(pa.array(touched)))
            hashes = lines.hashes(np.arange(len(lines.starts))).view(np.int64)
            for at, begin, end in zip(touched.tolist(), lines.first[:-1], lines.first[1:]):
                stays = ~np.isin(hashes[begin:end], repeated[at].values.to_numpy()) | (lines.chars[begin:end] < min_chars)
                dropped[at] = int(len(stays) - stays.sum())
                texts[at] = "\n".join(compress(texts[at].split("\n"), stays))
            counts = (pa.array(c, pa.int64()) for c in (total, dropped))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(texts, pa.string()), *counts], ["row", "doc_id", "text", "n_lines", "n_dropped"])

    schema = f"row {joined.schema['row'].dataType.simpleString()}, doc_id long, text string, n_lines long, n_dropped long"
    return map_batches(joined, run, schema).select(*unpacked(names, "doc_id", "text"), "n_lines", "n_dropped")


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each text of ``documents`` has and loses, and the digest of what stays."""
    deduped = drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return deduped.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
