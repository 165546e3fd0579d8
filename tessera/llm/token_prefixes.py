"""Token counts for every prefix of a text, by dynamic programming.

A merge-type tokenizer has one encoding for each word, and cutting its last token off leaves the
encoding of a shorter prefix. So the last token of every prefix follows from those of shorter
prefixes, and one pass over a word gives the exact token count of all its prefixes. Strung
together they answer how long a text is, and where to cut it for a budget, without encoding again.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import map_batches
from tessera.llm.wordhash import text_slices
from tessera.session import read_table

TOKEN_LIMIT = 2048
# Words whose prefix counts a task remembers.
REMEMBERED = 400_000

_NEVER = 1 << 60
_SINGLE = (-1, b"", b"")

_SHORT = "'s|'t|'re|'ve|'m|'ll|'d"
# Words as the tokenizer splits them, each with the white space behind it.
_WORDS = regex.compile(rf"(?:{_SHORT}|\p{{L}}+|\p{{N}}|[^\p{{White_Space}}\p{{L}}\p{{N}}]+)\p{{White_Space}}*")
_SPACE_END = regex.compile(r"\p{White_Space}+\Z")
# Texts of these characters need no normalisation but lower case, and the faster pattern below
# splits them in the same way.
_COMMON = re.compile("[\t\n\r -~¡-±´-¸º»¿-įı-ɏ‐-‧€]*")
_COMMON_WORDS = re.compile(rf"(?:{_SHORT}|[^\W\d_]+|\d|(?:[^\w\s]|_)+)\s*")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Prefix token counts for a byte-level vocabulary with word-end tokens."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, end = byte_letters(), spec["model"]["end_of_word_suffix"]

        def symbol(token: str) -> bytes:
            """Bytes of a token; a word-end token gets a final byte that UTF-8 never uses."""
            closing = token.endswith(end)
            return bytes(letters[c] for c in (token[: -len(end)] if closing else token)) + b"\xff" * closing

        self.special = [t["content"] for t in spec["added_tokens"]]
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(symbol(a), symbol(b)): rank for rank, (a, b) in enumerate(merges)}
        # Of several merges with one result only the first whose parts stay apart until then applies.
        self.built: dict[bytes, tuple[int, bytes, bytes]] = {}
        for (a, b), rank in self.ranks.items():
            if a + b not in self.built and self._apart(a, b, 2 * rank):
                self.built[a + b] = (rank, a, b)
        singles = {symbol(t) for t in spec["model"]["vocab"] if t not in self.special}
        tokens = {t for t in singles if len(t.rstrip(b"\xff")) == 1} | set(self.built)
        # Every start of a token, and whether it is one.
        self.openings = {t[:n]: False for t in tokens for n in range(1, len(t) + 1)} | dict.fromkeys(tokens, True)
        self.longest = max(map(len, tokens))
        self.splits = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.followers: dict[bytes, dict[bytes, bool]] = {}
        self.n_followers = 0
        self.known: dict[str, int] = {}

    def _apart(self, left: bytes, right: bytes, limit: int = _NEVER) -> bool:
        """Whether two tokens stay apart when their text is encoded, up to the merge ``limit``.

        Walks back through the merges that built both tokens. At each stage the two symbols that
        touch must not merge earlier than the next merge that changes one of them. Times are twice
        the merge ranks, plus one for merges to the right of the touching pair, as the leftmost of
        equal merges comes first.
        """
        while True:
            if 2 * self.ranks.get((left, right), _NEVER) < limit:
                return False
            left_rank, _, left_edge = self.built.get(left, _SINGLE)
            right_rank, right_edge, _ = self.built.get(right, _SINGLE)
            if left_rank < 0 and right_rank < 0:
                return True
            if right_rank >= left_rank:
                limit, right = 2 * right_rank + 1, right_edge
            else:
                limit, left = 2 * left_rank, left_edge

    def _follower(self, last: bytes, token: bytes) -> bool:
        """Whether ``token`` can come after ``last``, remembered; an empty ``last`` is a word start."""
        if self.n_followers >= REMEMBERED:
            self.followers, self.n_followers = {}, 0
        self.n_followers += 1
        known = self.followers.setdefault(last, {})[token] = not last or self._apart(last, token)
        return known

    def _inside(self, data: bytes) -> tuple[list[bytes], list[int]]:
        """Last token and token count of every prefix of a word that goes on behind it."""
        last: list[bytes | None] = [b"", *[None] * len(data)]
        count = [0] * (len(data) + 1)
        for start in range(len(data)):
            before, n = last[start], count[start] + 1
            after = self.followers.get(before, {})
            for upto in range(start + 1, len(data) + 1):
                token = data[start:upto]
                whole = self.openings.get(token)
                if whole is None:
                    break
                if whole and last[upto] is None:
                    fits = after.get(token)
                    if fits or fits is None and self._follower(before, token):
                        last[upto], count[upto] = token, n
        return last, count

    def _ended(self, data: bytes, upto: int, last: list[bytes], count: list[int]) -> int:
        """Token count of a prefix at which the word ends."""
        for start in range(max(0, upto - self.longest), upto):
            token = data[start:upto] + b"\xff"
            if self.openings.get(token):
                fits = self.followers.get(last[start], {}).get(token)
                if fits or fits is None and self._follower(last[start], token):
                    return count[start] + 1
        raise ValueError(f"no encoding for {data[:50]!r}")

    def _word(self, piece: str) -> int:
        """Token count of a word, given with the white space behind it."""
        if piece in self.special:
            return 1
        data = _SPACE_END.sub("", piece).encode()
        return self._ended(data, len(data), *self._inside(data)) if data else 0

    def _word_prefixes(self, piece: str, before: str) -> list[int]:
        """Token count of each prefix of a word, on top of the words before it."""
        if piece in self.special:  # ordinary text until it is complete
            opened = self.prefixes(before + piece[:-1])[len(before) :]
            return [*(int(n - opened[0]) for n in opened[1:]), 1]
        word = _SPACE_END.sub("", piece)
        data = word.encode()
        if len(word) > 1 and re.fullmatch(_SHORT, word):  # a contraction only with its last letter
            counts = [1, *(1 + n for n in self._word_prefixes(word[1:], "")[:-1]), self._word(word)]
        else:
            states = self._inside(data)
            counts = [self._ended(data, i, *states) for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]
        return counts + (counts[-1:] or [0]) * (len(piece) - len(counts))

    def words(self, text: str) -> tuple[list[str], np.ndarray]:
        """The text in words with the white space behind them, and the token count of each."""
        words = []
        for number, part in enumerate(self.splits.split(text) if "<|" in text else [text]):
            if number % 2:
                words.append(part)
            elif part:
                common = _COMMON.fullmatch(part)
                part = part.lower() if common else "".join(c.lower() for c in part)
                found = (_COMMON_WORDS if common else _WORDS).findall(part)
                blank = len(part) - sum(map(len, found))
                words += [part[:blank], *found] if blank else found
        known, totals = self.known, []
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[word] = self._word(word)
            totals.append(n)
        return words, np.array(totals, np.int64)

    def prefixes(self, text: str) -> np.ndarray:
        """Token count of ``text[:i]`` for i from 0 to its length, for a text in normal form C."""
        words, totals = self.words(text)
        counts = [0]
        for word, before, start in zip(words, ["", *words], np.cumsum(totals) - totals):
            counts += [int(start) + n for n in self._word_prefixes(word, before)]
        if len(counts) > len(text) + 1:  # a capital with more than one small letter
            return np.array(counts)[np.cumsum([0, *(len(c.lower()) for c in text)])]
        return np.array(counts)

    def longest_within(self, text: str, words: list[str], totals: np.ndarray, budget: int) -> int:
        """Length of the longest prefix with at most ``budget`` tokens.

        Only the words around the cut are looked into: later ones start beyond the budget.
        """
        lengths, starts = np.cumsum([0, *map(len, words)]), np.cumsum(totals) - totals
        if lengths[-1] != len(text):
            return int(np.flatnonzero(self.prefixes(text) <= budget)[-1])
        for i in range(int(np.searchsorted(starts, budget, side="right")) - 1, -1, -1):
            inner = starts[i] + np.array(self._word_prefixes(words[i], words[i - 1] if i else ""))
            fitting = np.flatnonzero(inner <= budget)
            if len(fitting):
                return int(lengths[i] + fitting[-1] + 1)
        return 0


@lru_cache(maxsize=2)
def load_counter(tokenizer_path: str) -> PrefixCounter:
    """One counter for each Python worker, with the words it has seen so far."""
    return PrefixCounter(tokenizer_path)


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int = TOKEN_LIMIT, keep_prefixes: bool = False) -> DataFrame:
    """Token count of every document and the cut that fits a budget.

    Returns ``doc_id, n_bytes, n_tokens, fitting_chars`` and, if asked for, ``prefix_tokens``:
    the counts of all prefixes, in which ``prefix_tokens[i]`` belongs to the first i characters.
    Characters are those of the text in normal form C, which nearly all texts are in.
    No special tokens are added; those spelled out in a text count as one, as in the tokenizer's
    own default. A null or empty text has no tokens. One row is returned for each input row.
    """

    def run(batches):
        counter = load_counter(tokenizer_path)
        for batch in text_slices(batches, "text"):
            sizes, total, fits, tables = [], [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                sizes.append(len(text.encode()))
                if not _COMMON.fullmatch(text):
                    text = unicodedata.normalize("NFC", text)
                words, counts = counter.words(text)
                total.append(int(counts.sum()))
                fits.append(len(text) if total[-1] <= budget else counter.longest_within(text, words, counts, budget))
                if keep_prefixes:
                    tables.append(counter.prefixes(text))
            out = [batch.column("doc_id"), *(pa.array(v, pa.int64()) for v in (sizes, total, fits))]
            if keep_prefixes:
                out.append(pa.array(tables, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(out, names)

    names = ["doc_id", "n_bytes", "n_tokens", "fitting_chars", *["prefix_tokens"] * keep_prefixes]
    schema = "doc_id long, n_bytes long, n_tokens long, fitting_chars long" + ", prefix_tokens array<int>" * keep_prefixes
    return map_batches(docs.select("doc_id", "text"), run, schema)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every text of ``documents``, and whether they exceed the limit.

    ``tokenizer_dir`` holds word_bpe_49k.json and defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, sf_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT).select("doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars")
