"""Parsers for one-document-per-line corpora (wiki pages, labelled cases, newsgroup posts).

All parsing is done with string expressions over the line column, so malformed lines are
flagged and counted in the same scan rather than raising inside a Python function.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of plain text files, in a column named ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_line_table(spark: SparkSession, path: str, schema=LINE_SCHEMA) -> DataFrame:
    """Lines stored as a Parquet table with a ``line`` column (and any declared extras)."""
    return spark.read.schema(schema).parquet(path)


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Attach a stable row key right after a file scan.

    Repeated lines must stay separate documents, so ids from the text cannot serve as keys. The
    key is a 64-bit hash of a row's file and its place in that file, so two scans give a row the
    same key however the files are split over tasks.
    """
    return df.withColumn(name, F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def tagged_doc_columns(line: str = "line"):
    """Validity, id and text of a ``<doc id="ID" url="..." ...>TEXT</doc>`` line.

    A line is a document when it holds 'id="', a later '" url=' and '">'. The id lies
    between the first 'id="' and the next '" url='; the text is everything after the
    first '">' without its last six characters (the closing tag).
    """
    id_at = F.instr(F.col(line), 'id="')
    url_at = F.expr(f"locate('\" url=', `{line}`, instr(`{line}`, 'id=\"') + 4)")
    body_at = F.instr(F.col(line), '">')
    valid = F.coalesce((id_at > 0) & (url_at > 0) & (body_at > 0), F.lit(False))
    doc_id = F.expr(
        f"substring(`{line}`, instr(`{line}`, 'id=\"') + 4, "
        f"locate('\" url=', `{line}`, instr(`{line}`, 'id=\"') + 4) - instr(`{line}`, 'id=\"') - 4)"
    )
    text = F.expr(
        f"substring(substring(`{line}`, instr(`{line}`, '\">') + 2), 1, "
        f"greatest(length(substring(`{line}`, instr(`{line}`, '\">') + 2)) - 6, 0))"
    )
    return valid, doc_id, text


def parse_tagged_docs(lines: DataFrame, line: str = "line", keep=()) -> DataFrame:
    """Keep well-formed tagged lines and split them into ``doc_id`` and ``text``.

    ``keep`` names extra input columns to carry along (for example a row key or split).
    """
    valid, doc_id, text = tagged_doc_columns(line)
    return lines.where(valid).select(*keep, doc_id.alias("doc_id"), text.alias("text"))


def tagged_line_audit(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: lines read, documents kept and malformed lines skipped, in one scan."""
    valid, _, _ = tagged_doc_columns(line)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("documents"),
        F.count_if(~valid).alias("skipped"),
    )


def log_skipped_lines(lines: DataFrame, line: str = "line") -> None:
    """Log how many lines were read, kept as documents and skipped as malformed."""
    log.info("%(lines)d lines read, %(documents)d documents kept, %(skipped)d malformed lines skipped", tagged_line_audit(lines, line).first().asDict())


def header_body_columns(line: str = "line"):
    """Header, group and body of a newsgroup line.

    The header is the first ``<...>`` tag ('' if none). The body runs from the first '>'
    (included) to just before the first '</doc>'; without '</doc>' it stops before the
    last character, and without '>' it is empty. The group is the text between 'id="' and
    the next '/' inside the header, or null.
    """
    c = F.col(line)
    header = F.regexp_extract(c, "<[^>]+>", 0)
    body = F.when(F.instr(c, ">") == 0, F.lit("")).otherwise(
        F.expr(
            f"substring(`{line}`, instr(`{line}`, '>'), "
            f"greatest(if(instr(`{line}`, '</doc>') > 0, instr(`{line}`, '</doc>') - 1, length(`{line}`) - 1)"
            f" - (instr(`{line}`, '>') - 1), 0))"
        )
    )
    group = F.regexp_extract(header, 'id="([^/]*)/', 1)
    has_group = header.rlike('id="[^/]*/')
    return header, F.when(has_group, group), body


def parse_header_body(lines: DataFrame, line: str = "line", keep=()) -> DataFrame:
    """Every line becomes a post with ``header``, ``group`` and ``body``."""
    header, group, body = header_body_columns(line)
    return lines.select(*keep, header.alias("header"), group.alias("group"), body.alias("body"))
