"""Alignment of two tokenizers against the tokenizers' own output and plain loops."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers
from corpus_rows import ODD, prose, table

from tessera.llm import token_alignment
from tessera.llm.token_alignment import ByteLevelEncoder, align_tokens, document_token_alignment, link_documents, link_support
from tessera.llm.token_prefixes import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")]


def expected(rows):
    """Every text by plain loops over the bytes of its tokens."""
    first = tokenizers.Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    second, letters, groups = sentencepiece.SentencePieceProcessor(model_file=PATHS[1]), byte_letters(), []
    for _, text in rows:
        groups.append([])
        if not text:
            continue
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            continue
        at_a = at_b = 0
        group = ([], [])
        while a or b:
            side = 0 if at_a <= at_b and a else 1
            token, data = (a, b)[side].pop(0)
            group[side].append(token)
            at_a, at_b = (at_a + len(data), at_b) if not side else (at_a, at_b + len(data))
            if at_a == at_b:
                groups[-1].append(group)
                group = ([], [])
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    counts = Counter(pair for found in links for pair in set(found))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    out = []
    for (i, _), g, found in zip(rows, groups, links):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in g)
        out.append((
            i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(found), sum(counts[p] == highest[p[0]] for p in found),
            sum(counts[p] for p in found), sha256(text.encode()).hexdigest() if text else "",
        ))
    return sorted(out, key=str)


def _texts():
    draw = random.Random(11)
    letters = "aeinrst  \n'é漢字😀▁ñ<>|_-0123  \t\x00ß"
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(150)]
    return [*enumerate(texts), (900, "<|endoftext|> <s> </s> <unk> <0x41>"), (901, " leading"), (902, "é ﬁ Å"), *((1000 + i, prose(i, 40)) for i in range(40))]


@pytest.mark.parametrize("limit", [token_alignment.LINK_TABLE, 50])
def test_rows_equal_those_of_plain_loops(spark, monkeypatch, limit):
    monkeypatch.setattr(token_alignment, "LINK_TABLE", limit)
    rows = _texts() + ODD
    aligned = align_tokens(table(spark, rows), *PATHS).cache()
    assert sorted((tuple(r) for r in link_support(aligned, link_documents(aligned)).collect()), key=str) == expected(rows)


def test_very_long_texts_and_empty_table(spark):
    rows = [(1, prose(1, 150_000)), (2, "a" * 300_000), (3, " " * 5_000)]
    aligned = align_tokens(table(spark, rows), *PATHS).cache()
    result = link_support(aligned, link_documents(aligned)).collect()
    assert sorted(r["doc_id"] for r in result) == [1, 2, 3]
    assert all(r["n_groups"] for r in result if r["doc_id"] < 3)
    empty = align_tokens(table(spark, []), *PATHS)
    assert link_support(empty, link_documents(empty)).count() == 0


def test_both_byte_level_libraries_agree():
    encoder = ByteLevelEncoder(PATHS[0])
    for _, text in _texts():
        assert encoder.encode(text) == encoder.exact.encode(text, add_special_tokens=False).ids


def test_table_digests(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in document_token_alignment(spark, odd).collect()), key=str) == expected(rows)
