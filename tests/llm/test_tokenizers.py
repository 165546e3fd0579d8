"""Token counts and merge-dropout against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
import unicodedata

import pytest
import sentencepiece
from corpus_rows import ODD, prose, table
from tokenizers import Tokenizer

from tessera.llm.subword_dropout import DropoutCodec, encode_documents
from tessera.llm.token_prefixes import PrefixCounter, count_tokens

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def scrambled():
    """Random strings, made up from characters that tokenizers treat in different ways."""
    draw = random.Random(2)
    texts = ["".join(draw.choices("ab'sre tlvmd<|>!._1é中½\n İΣ́😀", k=draw.randint(1, 25))) for _ in range(400)]
    return [*texts, "", "  a  b\t\n", "Don't we'll I'RE 'r x'", "a!!<|endoftext|>b <|startoftext|><|endoftext|>", "x" * 300]


def test_every_prefix_has_the_count_of_its_own_encoding(scrambled):
    library, counter = Tokenizer.from_file(WORDS), PrefixCounter(WORDS)
    for text in scrambled:
        text = unicodedata.normalize("NFC", text)
        expected = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == expected
        words, totals = counter.words(text)
        assert counter.longest_within(text, words, totals, 3) == max(i for i, n in enumerate(expected) if n <= 3)


def test_counts_of_documents(spark):
    rows = count_tokens(table(spark, [*ODD, (9, prose(9, 3000))]), WORDS, budget=100, keep_prefixes=True).collect()
    assert len(rows) == len(ODD) + 1
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (1, 2, 3)} == {0}
    for r in rows:
        assert r["prefix_tokens"][-1] == r["n_tokens"] and r["prefix_tokens"][r["fitting_chars"]] <= 100


def test_without_dropout_pieces_are_those_of_the_model(scrambled):
    model, codec = sentencepiece.SentencePieceProcessor(model_file=PIECES), DropoutCodec(PIECES, 0, 0)
    assert all(codec.encode(t).tolist() == model.encode(t) for t in scrambled)


def test_dropout_varies_by_seed_and_loses_nothing(scrambled):
    first, again, other = DropoutCodec(PIECES, 0.1, 1), DropoutCodec(PIECES, 0.1, 1), DropoutCodec(PIECES, 0.1, 2)
    text = prose(1, 300)
    assert first.encode(text).tolist() == again.encode(text).tolist() != other.encode(text).tolist()
    assert all(first.decode(first.encode(t)) == t for t in [*scrambled, "▁ literal▁ \x00"])


def test_dropout_varies_every_word_by_text_and_place(monkeypatch):
    codec = DropoutCodec(PIECES, 0.1, 1)

    def ways(texts):
        """Different splits of the last word of each text."""
        found = set()
        for text in texts:
            pieces = [codec.bytes_of[i] for i in codec.encode(text)]
            found.add(tuple(pieces[max(i for i, p in enumerate(pieces) if p.startswith(b" ")) :]))
        return len(found)

    texts = [f"{prose(i, 5)} {word}" for word in ("understanding", "water") for i in range(300)]
    assert ways(texts[:300]) > 20 and ways(texts[300:]) > 4
    assert len(set(codec.encode("understanding " * 50).tolist())) > 10
    # What is remembered changes no result.
    encoded = [codec.encode(t).tolist() for t in texts]
    monkeypatch.setattr("tessera.llm.subword_dropout.REMEMBERED_CHARS", 0)
    assert [codec.encode(t).tolist() for t in texts] == encoded


def test_short_words_are_merged_as_numbers(monkeypatch):
    codec, text = DropoutCodec(PIECES, 0.1, 1), prose(3, 400)
    expected = DropoutCodec(PIECES, 0.1, 1).encode(text).tolist()
    # Only characters are looked up as strings, not what they are merged to.
    monkeypatch.setattr(codec, "order", {word: rank for word, rank in codec.order.items() if len(word) == 1})
    assert codec.encode(text).tolist() == expected


def test_share_of_skipped_merges():
    codec = DropoutCodec(PIECES, 0.1, 1)
    skips = codec._skips("text")
    assert 0.095 < 1 / (1 + sum(next(skips) for _ in range(50_000)) / 50_000) < 0.105
    assert len(DropoutCodec(PIECES, 1, 1).encode("water")) == len(" water")


def test_encoded_documents(spark):
    docs = table(spark, ODD)
    rows = encode_documents(docs, PIECES).collect()
    assert len(rows) == len(ODD) and all(r["lossless"] for r in rows)
    assert {r["doc_id"]: r["piece_ids"] for r in rows if r["doc_id"] in (1, 2)} == {1: None, 2: []}
    assert encode_documents(docs.limit(0), PIECES).columns == [*docs.columns, "piece_ids", "lossless"]
