"""Removal of repeated lines against a plain count of all lines."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from corpus_rows import ODD, prose, table
from pyspark.sql import functions as F

from tessera.llm.line_dedup import document_line_dedup, drop_repeated_lines

BLANK = "\t\n\x0b\x0c\r "
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def expected(rows):
    """Kept text, lines and dropped lines of each row, by a dictionary of all lines."""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(BLANK).translate(LOWER)].add(-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(BLANK).translate(LOWER) for line in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == (-1 if i is None else i)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def found(docs):
    return sorted(((r["doc_id"], r["text"] or "", r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(docs).collect()), key=str)


def test_lines_equal_those_of_a_plain_count(spark):
    draw = random.Random(3)
    pool = [prose(i, 5) for i in range(30)] + ["short line", "", "  ", "É" * 19, "É" * 20, " É" * 10, "x" * 19 + "\t", "\x00" * 25]
    rows = []
    for i in range(150):
        lines = [draw.choice(pool) for _ in range(draw.randint(0, 12))] + [prose(1000 + i, 6)]
        rows.append((i, "\n".join(draw.choice([str, str.upper, lambda x: f" \t{x}\r"])(x) for x in lines)))
    rows += [(3, rows[0][1]), (3, rows[0][1]), (None, rows[1][1]), (None, rows[1][1]), *ODD]
    assert found(table(spark, rows)) == expected(rows)


def test_very_long_text_and_hot_line(spark):
    hot = "this line stands in every document"
    rows = [(i, f"{hot}\n{prose(i, 4)}") for i in range(60)]
    rows.append((99, "\n".join([hot, *(f"line {i} of a very long text" for i in range(150_000)), "y" * 3_000_000])))
    rows += [(i, f"{'Y' * 3_000_000}\nline 777 of a very long text") for i in (100, 101)]
    assert found(table(spark, rows)) == expected(rows)


def test_other_columns_stay_and_empty_tables_work(spark):
    docs = table(spark, ODD).withColumns({"a.b": F.lit(1), "row": F.lit("r"), "repeated": F.lit(2), "c0": F.lit(3)})
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {(r["a.b"], r["row"], r["repeated"], r["c0"], r["lang"]) for r in result.collect()} == {(1, "r", 2, 3, "en")}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_digests(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    digests = sorted((tuple(r) for r in document_line_dedup(spark, path).collect()), key=str)
    assert digests == sorted(((i, n, d, sha256(t.encode()).hexdigest()) for i, t, n, d in expected(rows)), key=str)
