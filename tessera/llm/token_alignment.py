"""Alignment of two tokenizers on the same text, and how often their tokens stand for each other.

Both tokenizers cut a text into pieces of bytes. Wherever a piece of each ends at the same byte,
the text is cut; between two cuts stand a few tokens of one and of the other, a group. Two tokens
of a group are linked. Over a corpus the number of documents that link two tokens tells which token
of one vocabulary best renders a token of the other.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import map_batches, stage_table
from tessera.llm.token_prefixes import byte_letters
from tessera.llm.wordhash import text_slices
from tessera.session import read_table

# Links that a task looks up at a time in its memory; more are looked up in several passes.
LINK_TABLE = 6_000_000
# Parts of texts whose alignment a task remembers, and the longest that it remembers.
REMEMBERED, REMEMBERED_CHARS = 500_000, 40
# Bytes of text whose links are sorted at a time.
TEXT_SLICE = 2 << 20

# A link is one 32-bit number: the first token's id in the upper half, the second's in the lower.
_HALF = 16

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts of these characters are split alike by both libraries for byte-level vocabularies. The
# faster one takes too long for very long stretches without or of white space.
_COMMON = re.compile("[\t\n\r -~¡-±´-¸º»¿-įı-ɏ‐-‧€]*")
_LONG_RUN = re.compile(r"\S{2000}|\s{2000}")

# Parts of a text that can be aligned on their own: no token of either side holds a space that
# follows another character but white space.
_PARTS = re.compile(r" \s*(?:\S+[^\S ]\s*)*\S*")
_JOINED = re.compile(r"\S ")


class ByteLevelEncoder:
    """Token ids of a byte-level vocabulary, and the bytes of each token."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.exact = tokenizers.Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        special = self.exact.get_added_tokens_decoder()
        ranks = {token: i for token, i in ranks.items() if i not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = [b""] * self.exact.get_vocab_size()
        for token, i in ranks.items():
            self.bytes_of[i] = token
        self.lengths = np.array([len(t) for t in self.bytes_of])

    def encode(self, text: str) -> list[int]:
        if _COMMON.fullmatch(text) and not _LONG_RUN.search(text):
            return self.fast.encode_ordinary(text)
        return self.exact.encode(text, add_special_tokens=False).ids

    def encode_parts(self, parts: list[str]) -> tuple[list[str], list[int]]:
        """The ids of many parts one after the other, and the order in which the parts were taken.

        Parts that end with a word can be encoded in one go: no token reaches into the next part.
        """
        joined, single = [], []
        for part in parts:
            (single if part[-1].isspace() or len(part) > REMEMBERED_CHARS else joined).append(part)
        ids = self.encode("".join(joined))
        for part in single:
            ids += self.encode(part)
        return joined + single, ids


class PieceEncoder:
    """Piece ids of a SentencePiece model, and the bytes of each piece."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size())]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.lengths = np.array([len(t) for t in self.bytes_of])
        self.space = [self.model.piece_to_id("▁")]

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        """Ids of each part. Parts start with a space, which the model adds itself."""
        ids = self.model.encode([p[1:] for p in parts], num_threads=1)
        return [i if len(p) > 1 else self.space for p, i in zip(parts, ids)]


# The alignment of a part of a text: tokens of both sides, groups, the groups as text, packed links.
Part = tuple[int, int, int, str, bytes]


class Aligner:
    """Groups and links of texts under both tokenizers, with the parts seen so far."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.a, self.b = ByteLevelEncoder(byte_level_path), PieceEncoder(piece_path)
        if max(len(self.a.bytes_of), len(self.b.bytes_of)) > 1 << _HALF:
            raise ValueError(f"vocabularies of more than {1 << _HALF} tokens are not supported")
        self.parts = _PARTS if not any(_JOINED.search(t.decode(errors="ignore")) for t in self.a.bytes_of + self.b.bytes_of) else re.compile("(?s).+")
        self.known: dict[str, Part | None] = {}
        self.names = [f"{i}{mark}" for i in range(1 << _HALF) for mark in ",|;"]

    def _learn(self, parts: list[str]) -> None:
        """Aligns parts that are not known yet, all at once."""
        for part, ids in zip(parts, self.b.encode_parts(parts)):
            self.known[part] = ids if b"".join(map(self.b.bytes_of.__getitem__, ids)) == part.encode() else None
        parts, a_ids = self.a.encode_parts([p for p in parts if self.known[p] is not None])
        if not parts:
            return
        a_ids, b_ids = np.array(a_ids), np.array([i for p in parts for i in self.known[p]])
        a_ends, b_ends = (np.cumsum(e.lengths[i]).tolist() for e, i in ((self.a, a_ids), (self.b, b_ids)))
        ends = np.cumsum([len(p.encode()) for p in parts])
        a_index, b_index = dict(zip(a_ends, count(1))), dict(zip(b_ends, count(1)))
        common = sorted(a_index.keys() & b_index.keys())
        a_cut, b_cut = (np.array([0, *map(index.__getitem__, common)]) for index in (a_index, b_index))
        a_size, b_size = np.diff(a_cut), np.diff(b_cut)
        last = np.searchsorted(common, ends) + 1  # groups up to the end of each part

        # Every link: each token of the first side with all of the second side in its group.
        each = np.repeat(b_size, a_size)
        first = np.cumsum(each) - each
        other = np.arange(each.sum()) - np.repeat(first - np.repeat(b_cut[:-1], a_size), each)
        links = (np.repeat(a_ids, each) << _HALF | b_ids[other]).astype(np.uint32).tobytes()
        link_ends = 4 * np.r_[0, np.cumsum(a_size * b_size)][last]

        # Tokens in the order of the text form, each with the mark behind it.
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        order[np.arange(len(a_ids)) + np.repeat(b_cut[:-1], a_size)] = 3 * a_ids
        order[np.arange(len(b_ids)) + np.repeat(a_cut[1:], b_size)] = 3 * b_ids
        order[a_cut[1:] + b_cut[:-1] - 1] += 1
        order[a_cut[1:] + b_cut[1:] - 1] += 2
        tokens = list(map(self.names.__getitem__, order.tolist()))
        token_ends = (a_cut + b_cut)[last]

        counts = (np.diff(c, prepend=0).tolist() for c in (a_cut[last], b_cut[last], last))
        spans = [zip([0, *e[:-1].tolist()], e.tolist()) for e in (token_ends, link_ends)]
        texts, packed = ["".join(tokens[i:j]) for i, j in spans[0]], [links[i:j] for i, j in spans[1]]
        self.known.update(zip(parts, zip(*counts, texts, packed)))

    def align(self, texts: list[str | None]) -> list[list[Part]]:
        """The parts of each text; none if it is empty or not given back by a tokenizer."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.parts.findall(" " + text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        self._learn(new)
        found = [list(map(self.known.__getitem__, parts)) for parts in split]
        for part in new:
            if len(part) > REMEMBERED_CHARS:
                del self.known[part]
        return [[] if None in parts else parts for parts in found]


@lru_cache(maxsize=2)
def load_aligner(byte_level_path: str, piece_path: str) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(byte_level_path, piece_path)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of 32-bit numbers, cut at the given ends."""
    offsets = pa.py_buffer((4 * ends).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(values.astype(np.uint32))])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a packed column and the end of each row."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint32), np.cumsum([0, *map(len, rows)]) // 4


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, keep_groups: bool = False) -> DataFrame:
    """The groups and links of each text under both tokenizers.

    Returns ``row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256``, the distinct ``links`` with
    their ``times`` in the text as packed 32-bit numbers and, if asked for, the ``groups``
    themselves, written as ``a1,a2|b1;a3|b2,b3``. ``row`` tells repeated rows apart. No special
    tokens are added, and their names inside a text are ordinary text. Null and empty texts, and
    texts that a tokenizer does not give back byte for byte, have no tokens.
    """
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times", *["groups"] * keep_groups]

    def run(batches):
        aligner = load_aligner(byte_level_path, piece_path)
        for batch in text_slices(batches, "text", TEXT_SLICE):
            numbers, texts, links = [], [], []
            for parts in aligner.align(batch.column("text").to_pylist()):
                *counts, groups, packed = zip(*parts) if parts else [()] * 5
                numbers.append([sum(c) for c in counts])
                texts.append("".join(groups)[:-1])
                links.append(b"".join(packed))
            n_links = np.array([len(packed) // 4 for packed in links])
            every = np.repeat(np.arange(batch.num_rows, dtype=np.uint64) << np.uint64(32), n_links) | np.frombuffer(b"".join(links), np.uint32)
            distinct, times = np.unique(every, return_counts=True)
            ends = np.searchsorted(distinct, np.arange(batch.num_rows + 1, dtype=np.uint64) << np.uint64(32))
            columns = [pa.array(c, pa.int64()) for c in (*zip(*numbers), n_links)]
            digests = pa.array([sha256(t.encode()).hexdigest() if t else "" for t in texts], pa.string())
            packed = [_packed(distinct & np.uint64(0xFFFFFFFF), ends), _packed(times, ends)]
            shown = [pa.array(texts, pa.string())] * keep_groups
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *columns, digests, *packed, *shown], names)

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, times binary"
    return map_batches(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), run, schema + ", groups string" * keep_groups)


def link_documents(aligned: DataFrame) -> DataFrame:
    """How many documents link two tokens: ``a_id, b_id, documents``."""

    def run(batches):
        for batch in batches:
            links, documents = np.unique(_unpacked(batch.column("links"))[0], return_counts=True)
            ids = (pa.array(v.astype(np.int32)) for v in (links >> _HALF, links & ((1 << _HALF) - 1)))
            yield pa.RecordBatch.from_arrays([*ids, pa.array(documents)], ["a_id", "b_id", "documents"])

    found = map_batches(aligned.select("links"), run, "a_id int, b_id int, documents long")
    return found.groupBy("a_id", "b_id").agg(F.sum("documents").alias("documents"))


def link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """How well the corpus supports the links of each text.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. The count of
    a link is the number of documents with it, and a best link has the highest count of its first
    token.
    """
    context = aligned.sparkSession.sparkContext
    # One row for each token of the vocabulary. Links of a single document need no place in memory:
    # a link that is not found has the count 1.
    highest, frequent = np.ones(1 << _HALF, np.int64), np.zeros(1 << _HALF, np.int64)
    for row in counts.where("documents > 1").groupBy("a_id").agg(F.max("documents").alias("highest"), F.count("*").alias("frequent")).collect():
        highest[row["a_id"]], frequent[row["a_id"]] = row["highest"], row["frequent"]
    block_of = (np.cumsum(frequent) - frequent) // LINK_TABLE
    sums = []
    for block in np.unique(block_of).tolist():
        first, last = np.flatnonzero(block_of == block)[[0, -1]].tolist()
        table = counts.where(F.col("a_id").between(first, last) & (F.col("documents") > 1)).toArrow()
        links = table["a_id"].to_numpy().astype(np.uint32) << _HALF | table["b_id"].to_numpy().astype(np.uint32)
        order = np.argsort(links)
        lookup = context.broadcast((links[order], table["documents"].to_numpy()[order], highest))
        sums.append(_block_support(aligned, lookup, first, last))
    result = sums[0]
    if len(sums) > 1:
        others = [c for c in result.columns if c not in ("n_best", "count_sum")]
        result = reduce(DataFrame.unionByName, sums).groupBy(*others).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _block_support(aligned: DataFrame, lookup: Broadcast, first: int, last: int) -> DataFrame:
    """The texts with the sums over those links whose first token lies in a range."""
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def run(batches):
        known, documents, highest = lookup.value
        for batch in batches:
            (links, ends), (times, _) = (_unpacked(batch.column(c)) for c in ("links", "times"))
            tokens = links >> _HALF
            count = np.ones(len(links), np.int64)
            if len(known):
                place = np.minimum(np.searchsorted(known, links), len(known) - 1)
                count = np.where(known[place] == links, documents[place], 1)
            times = np.where((tokens >= first) & (tokens <= last), times, 0).astype(np.int64)
            sums = (np.diff(np.r_[0, np.cumsum(v)][ends]) for v in (times * (count == highest[tokens]), times * count))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return map_batches(aligned.select(*kept, "links", "times"), run, schema)


def document_token_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece tokenizer on every text of ``documents``.

    ``tokenizer_dir`` holds byte_bpe_50k.json and piece_bpe_32k.model and defaults to the
    environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = stage_table(align_tokens(read_table(spark, sf_dir, "documents"), *paths), "aligned-tokens")
    return link_support(aligned, stage_table(link_documents(aligned), "token-links"))
