"""Operators that return whole documents leave other columns alone, whatever their names."""

from __future__ import annotations

import os

import pytest
from corpus_rows import ODD, prose, table
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.personal_data import redact_documents
from tessera.llm.quality_rules import keep_good_documents
from tessera.llm.subword_dropout import encode_documents

NAMES = ["_class", "_text", "_id", "_spans", "a.b", "row", "text_hash", "spans", "c0", "_signals", "copy", "repeated"]
STEPS = {
    "rules": keep_good_documents,
    "duplicates": drop_near_duplicates,
    "contamination": lambda docs: drop_contaminated(docs, docs.sparkSession.createDataFrame([(1, prose(5, 40))], "item_id long, text string")),
    "personal data": redact_documents,
    "subwords": lambda docs: encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    "lines": drop_repeated_lines,
}


@pytest.mark.parametrize("step", STEPS)
def test_clashing_names(spark, step):
    docs = table(spark, [*ODD, *((100 + i, prose(i, 50)) for i in range(5))]).withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in NAMES})
    result = STEPS[step](docs)
    assert result.columns[: len(docs.columns)] == docs.columns
    rows = result.collect()
    assert {100, 101, 102, 103, 104} <= {r["doc_id"] for r in rows}
    assert all(r[n] == (None if r["doc_id"] is None else f"{n}{r['doc_id']}") for r in rows for n in NAMES)
