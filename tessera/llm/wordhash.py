"""Whole-column word hashing: turns an Arrow text column into NumPy arrays, one entry per word.

The text operators of this package compare words, never characters. Hashing every word of a
batch at once keeps that work in NumPy and its memory bounded: bytes are hashed in blocks, and
``text_slices`` hands out half a megabyte of text at a time, whatever the batch size. Arrays of an
entry per word take many times the bytes of their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def byte_classes(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """Map of the 256 byte values: separators to 0, the rest to themselves, A-Z to lower case if asked.

    Byte 0 maps to 255, which UTF-8 never uses, as 0 marks separators.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if fold_case:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


# Words between ASCII white space (without and with case), and words of digits, letters and
# non-ASCII characters.
SPACED = byte_classes(b"\t\n\x0b\x0c\r ")
SPACED_CASED = byte_classes(b"\t\n\x0b\x0c\r ", fold_case=False)
LINES = byte_classes(b"\n", fold_case=False)
FOLDED = byte_classes(b"")
LETTERED = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Words of a text column in reading order.

    ``hashes``, ``starts`` and ``ends`` (byte offsets into ``data``) have one entry per word;
    the words of text i are ``first[i]:first[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that any of their bits can be used."""
    v = values ^ (values >> np.uint64(32))
    v = v * np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    return v ^ (v >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES)


def _hash_spans(mapped: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of every span of bytes, block by block."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        upto = int(np.searchsorted(ends, begin + BLOCK_BYTES, side="right"))
        if upto <= at:  # one word longer than a block: hash it by parts
            total = 0
            for i in range(int(begin), int(ends[at]), BLOCK_BYTES):
                part = mapped[i : min(i + BLOCK_BYTES, int(ends[at]))]
                value = int((part * _UP[: len(part)]).sum(dtype=np.uint64))
                total = (total * 0x2545F4914F6CDD1D + value) & _MASK
            out[at] = total
            at += 1
            continue
        block = mapped[begin : ends[upto - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * _UP[: len(block)], out=sums[1:])
        s, e = starts[at:upto] - begin, ends[at:upto] - begin
        out[at:upto] = (sums[e] - sums[s]) * _DOWN[s]
        at = upto
    return mix(out)


def _utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each text in them."""
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + n + 1]
    return np.frombuffer(buffers[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, classes: np.ndarray = SPACED) -> Words:
    """Hash every word of a text column; null texts have no words."""
    data, offsets = _utf8(texts)
    mapped = classes[data]
    inside = mapped != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(_hash_spans(mapped, starts, ends), starts, ends, np.searchsorted(starts, offsets), data, offsets)


class Lines(NamedTuple):
    """Lines of a text column in reading order, empty ones included.

    ``starts`` and ``ends`` are byte offsets of the lines without white space at their ends,
    ``chars`` their lengths in code points, and the lines of text i are ``first[i]:first[i + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    chars: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def hashes(self, chosen: np.ndarray, salt: int = 0) -> np.ndarray:
        """Hashes of the chosen lines, with A-Z in lower case; each salt gives other hashes."""
        table = FOLDED if not salt else np.random.default_rng(salt).permutation(256).astype(np.uint8)[FOLDED]
        return _hash_spans(table[self.data], self.starts[chosen], self.ends[chosen])


def split_lines(texts: pa.Array) -> Lines:
    """The lines of every text of a column; null and empty texts have one empty line."""
    data, offsets = _utf8(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    solid = np.flatnonzero(SPACED[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = high > low
    starts, ends = starts.copy(), np.where(filled, ends, starts)
    starts[filled], ends[filled] = solid[low[filled]], solid[high[filled] - 1] + 1
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    return Lines(starts, ends, letters[ends] - letters[starts], first, data)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive offsets: one total for each text."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words within one text.

    Returns the hash at every word (the last ``width - 1`` words of a text have none, see the
    mask) and the mask of words at which a run starts.
    """
    n = len(words.hashes)
    valid = np.zeros(n, bool)
    out = np.zeros(n, np.uint64)
    if n >= width:
        runs = out[: n - width + 1]
        for k in range(width):
            runs *= np.uint64(0x9FB21C651E98DF25)
            runs += words.hashes[k : n - width + 1 + k]
        out[: n - width + 1] = mix(runs)
        left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
        valid = left >= width
    return out, valid


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
