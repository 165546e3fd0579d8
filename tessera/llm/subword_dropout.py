"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A merge-type model joins neighbouring symbols in the order of its scores. With dropout each
candidate merge may be skipped when its turn on the agenda comes, which splits words in varied
ways and makes a language model robust to segmentation. Which merges of a text are skipped follows
from a keyed hash of seed, text and place, not from a random draw: the same seed always gives the
same pieces, on any layout and after any retry.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from heapq import heapify, heappop, heappush
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import map_batches, packed, unpacked
from tessera.llm.wordhash import mix, text_slices
from tessera.session import read_table

DROPOUT = 0.1
SEED = 17
# Segmentations that a task remembers, without and with skipped merges each, and the longest parts
# of a text it remembers them for.
REMEMBERED, REMEMBERED_CHARS = 600_000, 24
# Skips drawn at a time, and a number of merges that no text has.
DRAWS, NEVER = 256, 1 << 60

# Parts that can be segmented on their own: no piece goes past a line break or the end of a word.
# In most models no piece joins Latin letters to other characters either, which gives fewer
# different parts; a model is checked for that when it is loaded.
_WORDS = re.compile(r"\n| *[^ \n]+| +")
_FINE_WORDS = re.compile(r"\n| *[A-Za-zÀ-ɏ]+| *[^ \nA-Za-zÀ-ɏ]+| +")


class DropoutCodec:
    """Encoder and decoder for one merge-type SentencePiece model."""

    def __init__(self, model_path: str, dropout: float, seed: int):
        with open(model_path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        words = {i: model.id_to_piece(i).replace("▁", " ") for i in plain}
        self.ids = {word: i for i, word in words.items()}
        self.order = {words[i]: rank for rank, i in enumerate(sorted(plain, key=lambda i: -model.get_score(i)))}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.parts = _FINE_WORDS if all(_FINE_WORDS.fullmatch(w) for w in self.ids) else _WORDS
        self.bytes_of = [words[i].encode() if i in words else b"" for i in ids]
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        # Short parts are merged as numbers, the places of their pieces in the order: ``joined[a][b]``
        # is the piece made of a and b.
        self.joined: list[dict[int, int]] = [{} for _ in self.order]
        self.coded = [b""] * len(self.order)
        for word, rank in self.order.items():
            self.coded[rank] = self._ids(word)
            for cut in range(1, len(word)):
                left, right = self.order.get(word[:cut]), self.order.get(word[cut:])
                if left is not None and right is not None:
                    self.joined[left][right] = rank
        self.dropout, self.seed = dropout, seed
        # Piece ids by part and skipped merges, with the number of merges after the last skipped
        # one. They hold for any text: only which merges are skipped depends on it.
        self.known: dict[str, tuple[bytes, int]] = {}
        self.varied: dict[tuple, tuple[bytes, int]] = {}

    def _skips(self, text: str) -> Iterator[int]:
        """How many merges of a text are made before each skipped one.

        Skipping each merge with the same probability leaves geometrically distributed runs.
        """
        if not self.dropout:
            yield from repeat(NEVER)
        key = np.frombuffer(blake2b(f"{self.seed} {text}".encode(), digest_size=8).digest(), np.uint64)
        with np.errstate(divide="ignore"):
            kept = np.log1p(-np.float64(self.dropout))
        for start in count(0, DRAWS):
            draws = mix(np.arange(start, start + DRAWS, dtype=np.uint64) + key)
            share = ((draws >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
            yield from np.minimum(np.log(share) / kept, NEVER).astype(np.int64).tolist()

    def segment(self, part: str, skips: Iterator[int]) -> tuple[list[str], int]:
        """Pieces of one part of a text, merged from single characters.

        ``skips`` tells how many merges to make before each skipped one; what is left of the last
        number is returned for the next part.
        """
        until = next(skips)
        symbols: list[str | None] = list(part)
        n, order = len(symbols), self.order
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []
        for i in range(n - 1):
            rank = order.get(symbols[i] + symbols[i + 1])
            if rank is not None:
                agenda.append((rank, i, 2))
        heapify(agenda)
        while agenda:
            rank, i, length = heappop(agenda)
            left, j = symbols[i], after[i]
            if left is None or j >= n or len(left) + len(symbols[j]) != length:
                continue  # one side has been merged since
            if not until:
                until = next(skips)
                continue
            until -= 1
            symbols[i] = joined = left + symbols[j]
            symbols[j] = None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                rank = order.get(joined + symbols[k])
                if rank is not None:
                    heappush(agenda, (rank, i, length + len(symbols[k])))
            h = before[i]
            if h >= 0:
                rank = order.get(symbols[h] + joined)
                if rank is not None:
                    heappush(agenda, (rank, h, length + len(symbols[h])))
        return [s for s in symbols if s is not None], until

    def _ids(self, piece: str) -> bytes:
        known = self.ids.get(piece)
        return array("i", [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]).tobytes()

    def _part_ids(self, part: str, skips: Iterator[int]) -> tuple[bytes, int]:
        """Piece ids of a part, and what is left of the last number of ``skips``.

        In a short part, looking through all pairs is faster than an agenda. Characters that are no
        pieces have no numbers.
        """
        symbols = list(map(self.order.get, part))
        if len(part) > REMEMBERED_CHARS or None in symbols:
            pieces, until = self.segment(part, skips)
            return b"".join(map(self._ids, pieces)), until
        joined, none, until = self.joined, len(self.joined), next(skips)
        ranks = [joined[a].get(b, none) for a, b in zip(symbols, symbols[1:])]
        while ranks and (rank := min(ranks)) < none:
            i = ranks.index(rank)
            if not until:
                until = next(skips)
                ranks[i] = none
                continue
            until -= 1
            symbols[i] = rank
            del symbols[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = joined[rank].get(symbols[i + 1], none)
            if i:
                ranks[i - 1] = joined[symbols[i - 1]].get(rank, none)
        return b"".join(map(self.coded.__getitem__, symbols)), until

    def _remember(self, key: str | tuple) -> tuple[bytes, int]:
        """Adds a part, or ``(key, merges before the next skipped one)``, to the known ones."""
        part, skips = key, [NEVER]
        while isinstance(part, tuple):
            part, until = part
            skips.insert(0, until)
        ids, until = self._part_ids(part, iter(skips))
        seen = self.known if key is part else self.varied
        if len(seen) >= REMEMBERED:
            seen.clear()
        seen[key] = found = ids, NEVER - until
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text, which gets a leading space as in the model's own encoder."""
        if not text:
            return np.empty(0, np.int32)
        skips, known, varied, out = self._skips(text), self.known, self.varied, []
        until = next(skips)
        for part in self.parts.findall(" " + text):
            if len(part) > REMEMBERED_CHARS:
                ids, until = self._part_ids(part, chain((until,), skips))
                out.append(ids)
                continue
            ids, merges = known.get(part) or self._remember(part)
            while until < merges:
                part = part, until
                until = next(skips)
                ids, merges = varied.get(part) or self._remember(part)
            until -= merges
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, character for character."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=2)
def load_codec(model_path: str, dropout: float, seed: int) -> DropoutCodec:
    """One codec for each Python worker, with the words it has segmented so far."""
    return DropoutCodec(model_path, dropout, seed)


def encode_documents(docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """Adds ``piece_ids`` and ``lossless`` to the documents; all rows and columns stay.

    ``lossless`` tells that decoding the ids gives back the text. A null text has null ids, an
    empty text none; equal texts get equal ids. Columns of these names are replaced.
    ``model_path`` must exist on every executor.
    """
    kept = [c for c in docs.columns if c not in ("piece_ids", "lossless")]

    def run(batches):
        codec = load_codec(model_path, dropout, seed)
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            ids = [codec.encode(t or "") for t in texts]
            same = pa.array([t is None or codec.decode(i) == t for t, i in zip(texts, ids)])
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            nulls = pa.array([t is None for t in texts])
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=nulls)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), lists, same], ["row", "text", "piece_ids", "lossless"])

    rows = packed(docs.select(*(F.col(f"`{c}`") for c in kept)), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, piece_ids array<int>, lossless boolean"
    return map_batches(rows, run, schema).select(*unpacked(kept, "text"), "piece_ids", "lossless")


def document_subwords(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every text of ``documents`` under merge-dropout, checked by decoding them.

    ``tokenizer_dir`` holds piece_bpe_32k.model and defaults to the environment's TOKENIZER_DIR.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"), model)
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "lossless")
