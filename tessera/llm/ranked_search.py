"""Ranked lexical search: the best documents of a large corpus for each text of a set of items.

Scores are sums over the words of an item, weighted by rarity and damped by frequency and document
length. Every task keeps its documents as postings. For an item it sets one bit in a document's mask
for each matched word, groups equal masks, and bounds the score of each group by the highest share of
its words. Groups are scored from the highest bound on, until no bound left reaches the best
documents found so far. So most documents are ruled out by their mask alone, and none by a guess.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import map_batches, stage_table
from tessera.llm.wordhash import LETTERED, hash_words, text_slices
from tessera.operators.ranking import top_k_per_group
from tessera.session import read_table

TOP = 10
# Items that are searched for in one pass over the documents.
ITEM_BLOCK = 2000
# Parts in which the best documents of all tasks are merged before the last merge.
MERGE_PARTS = 64

_POSTINGS = "doc_id long, n_words long, terms array<int>, counts array<int>"


class Best(NamedTuple):
    """The best documents found for an item so far, best first."""

    scores: np.ndarray
    ids: np.ndarray
    missing: np.ndarray

    def merged(self, other: Best, k: int) -> Best:
        scores, ids, missing = (np.concatenate(pair) for pair in zip(self, other))
        order = np.lexsort((ids, missing, -scores))[:k]
        return Best(scores[order], ids[order], missing[order])


_NONE = Best(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))


def item_terms(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted word hashes of all items, and for each item the places of its words in them."""
    words = hash_words(pa.array(texts, pa.string()), LETTERED)
    known, place = np.unique(words.hashes, return_inverse=True)
    return known, [np.unique(place[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]


def postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Number of words of each document that has any, and how often the known words occur in it."""

    def run(batches):
        for batch in text_slices(batches, "text"):
            words = hash_words(batch.column("text"), LETTERED)
            n_words = np.diff(words.first)
            place = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
            hit = np.flatnonzero(known[place] == words.hashes) if len(known) else np.empty(0, np.int64)
            owner = np.repeat(np.arange(batch.num_rows), n_words)[hit]
            pairs, counts = np.unique(owner * max(len(known), 1) + place[hit], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * max(len(known), 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, v.astype(np.int32)) for v in (pairs % max(len(known), 1), counts)]
            full = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), *lists], ["doc_id", "n_words", "terms", "counts"])
            yield full.filter(pa.array(n_words > 0))

    return map_batches(docs.select("doc_id", "text"), run, _POSTINGS)


def group_masks(columns: list[np.ndarray], n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group documents by which of the given posting lists hold them.

    Returns the documents in order of their masks, the offset at which each group starts (and the
    end), and one row of 0 and 1 for each group. Documents in none of the lists are left out.
    """
    masks = np.zeros((len(columns) // 64 + 1, n_docs), np.uint64)
    for i, docs in enumerate(columns):
        masks[i // 64, docs] |= np.uint64(1 << i % 64)
    found = np.flatnonzero(masks.any(0))
    order = found[np.lexsort(masks[:, found])]
    sorted_masks = masks[:, order]
    starts = np.flatnonzero(np.r_[True, (sorted_masks[:, 1:] != sorted_masks[:, :-1]).any(0)]) if len(order) else np.empty(0, np.int64)
    distinct = np.ascontiguousarray(sorted_masks[:, starts].T.astype("<u8"))
    bits = np.unpackbits(distinct.view(np.uint8), axis=1, bitorder="little")[:, : len(columns)]
    return order, np.r_[starts, len(order)], bits


def best_of_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, missing: np.ndarray, best: Best, k: int) -> Best:
    """The ``k`` best documents of a block and of those found before.

    ``lists`` has the documents of each word of the item, ascending, with the word's share of their score.
    """
    order, bounds, bits = group_masks([docs for docs, _ in lists], len(ids))
    highest = bits @ np.array([shares.max() for _, shares in lists], np.float64)
    ranked = np.argsort(-highest, kind="stable")
    sizes = np.diff(bounds)
    at, step = 0, k
    while at < len(ranked) and (len(best.scores) < k or highest[ranked[at]] >= best.scores[-1]):
        upto = at + 1 + int(np.searchsorted(np.cumsum(sizes[ranked[at:]]), step))
        docs = np.sort(np.concatenate([order[bounds[g] : bounds[g + 1]] for g in ranked[at:upto]]))
        scores = np.zeros(len(docs), np.int64)
        for holders, shares in lists:
            place = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            scores += np.where(holders[place] == docs, shares[place], 0)
        best = best.merged(Best(scores, ids[docs], missing[docs]), k)
        at, step = upto, step * 4
    return best


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``item, doc_id, score, rank`` for the items at the given places of ``texts``."""
    known, items = item_terms(texts)
    index = stage_table(postings(docs, known), "postings")
    n_docs, n_words = index.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    weights = np.zeros(len(known), np.int64)
    for term, holders in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_NONE] * len(items)
        for batch in batches:
            ids, lengths, terms, counts = batch.columns
            owner = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            norm = 10 + 90 * lengths.to_numpy() * n_docs // n_words
            shares = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[owner]))
            order = np.flatnonzero(shares)
            order = order[np.argsort(terms[order], kind="stable")]
            owner, shares = owner[order], shares[order]
            ends = np.searchsorted(terms[order], np.arange(len(known) + 1))
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            for i, places in enumerate(items):
                lists = [(owner[ends[t] : ends[t + 1]], shares[ends[t] : ends[t + 1]]) for t in places if ends[t + 1] > ends[t]]
                if lists:
                    best[i] = best_of_block(lists, ids, missing, best[i], k)
        item = np.repeat(np.arange(len(items), dtype=np.int32), [len(b.scores) for b in best])
        scores, ids, missing = (np.concatenate(column) for column in zip(_NONE, *best))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=missing), pa.array(scores)], ["item", "doc_id", "score"])

    found = map_batches(index, run, "item int, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    parts = found.withColumn("part", F.spark_partition_id() % MERGE_PARTS)
    return top_k_per_group(top_k_per_group(parts, ["item", "part"], k, order).drop("rank"), ["item"], k, order).drop("part")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` documents of highest score for each item: ``item_id, rank, doc_id, score``.

    Words are runs of digits, ASCII letters and non-ASCII characters, without the case of A-Z. Only
    scores above 0 count, so an item without such words or matches gives no rows. Equal scores rank
    by ascending doc_id, documents without one last. Every row of ``docs`` is a document of its
    own and every row of ``items`` an item, repeated ones included.
    """
    spark, results = docs.sparkSession, []
    for rows in batched(items.select("item_id", "text").toLocalIterator(), ITEM_BLOCK):
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(_search_block(docs, [row["text"] for row in rows], k).join(names, "item"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents of ``documents`` for every item of ``benchmark``."""
    return ranked_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
