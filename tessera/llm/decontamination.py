"""Benchmark decontamination by spaced-seed hashing.

A spaced seed is a mask over consecutive words: it hashes the words at its set positions and
ignores the others, so a passage still matches where single words were replaced. Documents are
hashed at every word under a few masks and joined with the hashes of the benchmark items. Around
every hit the passage is then compared word by word, tolerating substitutions.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import bit_filter, in_filter, map_batches, stage_table
from tessera.llm.wordhash import LETTERED, Words, hash_words, mix, text_slices
from tessera.session import read_table

# Each mask reads 6 of 9 words. Whichever two words of a run of 13 are replaced, one mask still
# hits, so no passage that passes the word-by-word test is missed.
MASKS = ("101011101", "101111001", "100101111")
# A passage counts if this share of its words agrees over a stretch of this length.
STRETCH = 13
AGREE = 0.8


# Items with fewer words must agree in every word.
EXACT_BELOW = 9


def words_needed(n_words: int) -> float:
    """Words that must agree for an item of this length."""
    return n_words if n_words < EXACT_BELOW else AGREE * min(STRETCH, n_words)


def masks_for(n_words: int) -> tuple[str, ...]:
    """Masks of which one hits an item of this length whichever words are replaced, as far as allowed.

    An item shorter than a stretch is cut into two groups more than it may have replaced words.
    Each mask covers the whole item and ignores as many groups as there may be such words.
    """
    if n_words >= STRETCH:
        return MASKS
    replaced = n_words - ceil(words_needed(n_words))
    group = [i * (replaced + 2) // n_words for i in range(n_words)]
    ignored = combinations(range(replaced + 2), replaced)
    return tuple("".join("0" if g in some else "1" for g in group) for some in ignored)


def _seed_hashes(words: Words, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of all masks that fit into a text."""
    n = len(words.hashes)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    places, found = [], []
    for mask in masks:
        at, size = np.flatnonzero(left >= len(mask)), max(n - len(mask) + 1, 0)
        total = np.full(size, int(f"1{mask}", 2), np.uint64)
        for k in (i for i, bit in enumerate(mask) if bit == "1"):
            total *= np.uint64(0x9FB21C651E98DF25)
            total += words.hashes[k : k + size]
        places.append(at)
        found.append(mix(total[at]))
    return np.concatenate(places), np.concatenate(found)


def _owners(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, at, side="right") - 1


def _seeds(batches):
    """Rows (key, seed, length) for the items of a batch; lengths from a stretch on count as one."""
    for batch in text_slices(batches, "text"):
        words = hash_words(batch.column("text"), LETTERED)
        lengths = np.minimum(np.diff(words.first), STRETCH)
        for length in np.unique(lengths[lengths > 0]).tolist():
            at, hashes = _seed_hashes(words, masks_for(length))
            owner = _owners(words, at)
            own = lengths[owner] == length
            keys, seeds = batch.column("key").take(pa.array(owner[own])), pa.array(hashes[own].view(np.int64))
            yield pa.RecordBatch.from_arrays([keys, seeds, pa.array(np.full(len(seeds), length, np.int32))], ["key", "seed", "length"])


def seed_hits(batches, masks: tuple[str, ...], bitmap: np.ndarray):
    """Rows (doc_id, text_hash, seed) of the places in texts whose hash passes the filter.

    One mask is hashed at a time, so memory does not grow with their number.
    """
    for batch in text_slices(batches, "text"):
        words = hash_words(batch.column("text"), LETTERED)
        for mask in masks:
            at, hashes = _seed_hashes(words, (mask,))
            hit = np.flatnonzero(in_filter(bitmap, hashes))
            owner = pa.array(_owners(words, at[hit]))
            columns = [batch.column("doc_id").take(owner), batch.column("text_hash").take(owner), pa.array(hashes[hit].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "seed"])


def aligned_overlap(text: np.ndarray, item: np.ndarray, shift: int, stretch: int) -> tuple[int, int, int]:
    """Best stretch of an item laid over a text at a shift: words that agree, text start, length."""
    begin, end = max(0, -shift), min(len(item), len(text) - shift)
    same = np.r_[0, np.cumsum(text[begin + shift : end + shift] == item[begin:end])]
    length = min(stretch, len(item))
    if end - begin < length:
        return 0, 0, length
    totals = same[length:] - same[:-length]
    best = int(totals.argmax())
    return int(totals[best]), begin + shift + best, length


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns ``doc_id, text_hash, item_id, first_word, matched_words, stretch``: one row for each
    document and item, with the best stretch of ``STRETCH`` words, of which at least the share
    ``AGREE`` agrees at equal distances. Case and punctuation do not count. Items under 9 words
    match only whole and unchanged; null and empty texts match nothing.
    Repeated rows give repeated results once each: rows are told apart by doc_id and text hash.
    """
    items = benchmark.select(F.col("item_id").alias("key"), F.lower("text").alias("text")).where("text is not null")
    seeds = stage_table(map_batches(items, _seeds, "key long, seed long, length int").distinct(), "benchmark-seeds")
    lengths = sorted(row["length"] for row in seeds.select("length").distinct().collect())
    masks = tuple(mask for length in lengths for mask in masks_for(length)) or MASKS
    bitmap = docs.sparkSession.sparkContext.broadcast(bit_filter(seeds, "seed"))

    def verify(batches):
        for batch in text_slices(batches, "text"):
            texts, items = (hash_words(batch.column(c), LETTERED) for c in ("text", "item_text"))
            rows = []
            for i in range(batch.num_rows):
                text, item = (w.hashes[w.first[i] : w.first[i + 1]] for w in (texts, items))
                order = np.argsort(item, kind="stable")
                sorted_item = item[order]
                low, high = np.searchsorted(sorted_item, text, "left"), np.searchsorted(sorted_item, text, "right")
                count = high - low
                where = np.repeat(np.arange(len(text)), count)
                rank = np.arange(len(where)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                shifts, votes = np.unique(where - order[rank], return_counts=True)
                needed = words_needed(len(item))
                best = max((aligned_overlap(text, item, int(s), STRETCH) for s in shifts[votes >= needed]), default=(0, 0, 1))
                rows.append(best if best[0] >= needed else None)
            found = [i for i, r in enumerate(rows) if r]
            kept = batch.select(["doc_id", "text_hash", "item_id"]).take(pa.array(found, pa.int64()))
            extra = [pa.array([rows[i][k] for i in found], pa.int64()) for k in (1, 0, 2)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *extra], ["doc_id", "text_hash", "item_id", "first_word", "matched_words", "stretch"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text")).where("text is not null")
    hits = map_batches(texts, lambda b: seed_hits(b, masks, bitmap.value), "doc_id long, text_hash long, seed long")
    pairs = stage_table(hits.join(seeds, "seed").select("doc_id", "text_hash", F.col("key").alias("item_id")).distinct(), "contaminated-pairs")
    same = texts["text_hash"].eqNullSafe(pairs["text_hash"]) & texts["doc_id"].eqNullSafe(pairs["doc_id"])
    suspects = texts.join(pairs, same).select(pairs["doc_id"], pairs["text_hash"], "item_id", "text")
    passages = benchmark.select("item_id", F.lower("text").alias("item_text"))
    compared = suspects.join(passages, "item_id")
    schema = "doc_id long, text_hash long, item_id long, first_word long, matched_words long, stretch long"
    return map_batches(compared, verify, schema).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    found = stage_table(contaminated_passages(docs, benchmark).select("doc_id", "text_hash").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of ``benchmark``, and where."""
    found = contaminated_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "item_id", "first_word", "matched_words", "stretch")
