"""Balanced contiguous shards by global prefix sums of row sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stage_table
from tessera.session import read_table

SHARDS = 24
# Bytes a row takes besides its text: the document id.
ROW_BYTES = 8
# Rows that are summed in one group; a partition is cut into blocks of so many rows.
BLOCK_ROWS = 50_000


def contiguous_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` and ``slot`` to rows with a positive ``size``.

    Rows keep the order in which they are stored. Each block of rows is summed, the totals are
    summed up over the blocks, and a row goes to the shard in whose equal part of all bytes it
    starts. So shards are contiguous and differ in size by less than the two rows at their edges;
    one row larger than a shard leaves shards empty. ``slot`` counts the rows of a shard from 0.
    Nothing depends on keys: repeated or null ids are rows like any other.
    """
    place = F.monotonically_increasing_id()
    # The upper bits of the id are the partition, the lower 33 the row in it.
    numbered = rows.withColumn("_place", place).withColumn(
        "_block", F.struct(F.shiftright("_place", 33).alias("part"), F.floor(F.col("_place").bitwiseAND((1 << 33) - 1) / BLOCK_ROWS).alias("piece"))
    )
    numbered = stage_table(numbered, "sizes")
    totals = numbered.groupBy("_block").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_block",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everything).alias("_all_bytes"),
    )
    inside = Window.partitionBy("_block").orderBy("_place")
    start = F.col("_bytes_before") + F.sum("size").over(inside) - F.col("size")
    placed = numbered.join(offsets, "_block").select(
        *rows.columns,
        F.floor(start / F.col("_all_bytes") * shards).cast("int").alias("shard"),
        (F.col("_rows_before") + F.row_number().over(inside) - 1).alias("_row"),
    )
    placed = stage_table(placed, "shards")
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, in shards of nearly equal bytes."""
    docs = read_table(spark, sf_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return contiguous_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
