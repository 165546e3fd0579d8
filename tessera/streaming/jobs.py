"""Restartable Structured Streaming jobs over arriving trip records and wiki lines.

Every job keeps its progress in a checkpoint folder, so stopping and starting it again
with the same folders resumes where it left off: files already committed are not read
again, and micro-batches that were cut short are replayed into the same places.

* Clean appends go to Parquet file sinks, whose commit log makes each micro-batch
  visible exactly once; rejected rows go unchanged to a quarantine sink.
* Running counts keep their totals in the streaming state store; each micro-batch writes
  the keys it changed into its own batch folder (overwritten if the batch is replayed),
  and the current table is the latest written value per key.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import letter_tokens
from tessera.functions.numeric import parse_numeric
from tessera.operators.cleaning import CLEAN_TRIP_COLUMNS, TRIP_VALUES, clean_predicate, parsed_trips
from tessera.session import scratch_path, table_path
from tessera.sources.tagged import LINE_SCHEMA, tagged_doc_columns
from tessera.sources.trips import TRIP_FIELDS, TRIP_SCHEMA


@dataclass
class StreamPaths:
    """Folders of one streaming job: outputs and their checkpoints."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)


def _source(spark: SparkSession, folder: str, schema, name_glob: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def clean_append_stream(
    spark: SparkSession,
    source_folder: str,
    paths: StreamPaths,
    name_glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Validate trip records as files arrive; append clean rows and quarantine the rest.

    Clean rows have the typed clean-trip columns; rejected rows keep all 17 raw fields.
    Runs until the files present now are processed; call again to pick up new files.
    """
    raw = _source(spark, source_folder, TRIP_SCHEMA, name_glob, max_files)
    parsed = [parse_numeric(F.col(field)).alias(name) for name, field in TRIP_VALUES.items()]
    checked = raw.select(*TRIP_FIELDS, *parsed)
    ok = clean_predicate()
    clean = checked.where(ok).select(*CLEAN_TRIP_COLUMNS)
    rejects = checked.where(~ok).select(*TRIP_FIELDS)
    _run(
        clean.writeStream.format("parquet")
        .option("path", paths.path("clean"))
        .option("checkpointLocation", paths.path("clean_checkpoint"))
        .outputMode("append")
    )
    _run(
        rejects.writeStream.format("parquet")
        .option("path", paths.path("quarantine"))
        .option("checkpointLocation", paths.path("quarantine_checkpoint"))
        .outputMode("append")
    )


def _batch_writer(folder: str):
    """foreachBatch sink: each micro-batch's changed keys go to their own batch folder.

    A replayed batch overwrites its folder, so reruns never duplicate rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))

    return write


def latest_values(spark: SparkSession, folder: str, keys, value: str) -> DataFrame:
    """The current table of a running count: each key's value from its latest batch."""
    updates = spark.read.parquet(folder)
    return updates.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def vehicle_count_stream(
    spark: SparkSession,
    source_folder: str,
    paths: StreamPaths,
    name_glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Maintain per-vehicle counts of clean trips in restartable streaming state."""
    raw = _source(spark, source_folder, TRIP_SCHEMA, name_glob, max_files)
    clean = parsed_trips(raw).where(clean_predicate())
    counts = clean.groupBy("medallion").agg(F.count(F.lit(1)).alias("trips"))
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.path("counts_checkpoint"))
        .foreachBatch(_batch_writer(paths.path("counts")))
    )


def word_count_stream(
    spark: SparkSession,
    source_folder: str,
    paths: StreamPaths,
    name_glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Maintain corpus-wide letter-token counts of tagged wiki lines in streaming state."""
    raw = _source(spark, source_folder, LINE_SCHEMA, name_glob, max_files)
    valid, _, text = tagged_doc_columns("line")
    words = raw.where(valid).select(F.explode(letter_tokens(text)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.path("counts_checkpoint"))
        .foreachBatch(_batch_writer(paths.path("counts")))
    )


def _table_source(data_dir: str, name: str) -> str:
    """Path under which a stream finds a table stored as one file or as a folder of part files.

    A stream takes a single file only by a pattern; this one matches just the table's own path.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def trip_stream_clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips table through validation into a fresh clean table; return it."""
    paths = StreamPaths(scratch_path(spark, "trip-clean-append"))
    clean_append_stream(spark, _table_source(data_dir, "trips"), paths)
    return spark.read.parquet(paths.path("clean")).select(*CLEAN_TRIP_COLUMNS)


def trip_stream_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips table into running per-vehicle clean-trip counts; return the table."""
    paths = StreamPaths(scratch_path(spark, "trip-vehicle-counts"))
    vehicle_count_stream(spark, _table_source(data_dir, "trips"), paths)
    return latest_values(spark, paths.path("counts"), ["medallion"], "trips")


def wiki_stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wiki lines into running corpus-wide word counts; return the table."""
    paths = StreamPaths(scratch_path(spark, "wiki-word-counts"))
    word_count_stream(spark, _table_source(data_dir, "wiki_lines"), paths)
    return latest_values(spark, paths.path("counts"), ["word"], "count")
