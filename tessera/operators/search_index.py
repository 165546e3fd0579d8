"""A TF-IDF search index on disk that answers one text at a time.

The postings of the corpus are cut into parts by word and sorted inside them, so a search reads
only the parts that hold its words, and of those only the row groups with them. Nothing but the
index is read: neither the corpus nor the postings of other words.
"""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import letter_tokens
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.search import vote_categories

# Folders for the postings and for the links of documents.
INDEX_PARTS = 64
# Most documents that a search can ask for.
LARGEST_K = 1000

_POSTINGS = "row_key bigint, doc_id string, pos int, tfidf double, norm double, part int"
_FIRST = "row_key bigint, doc_id string, score double"


def _part(column: str):
    return F.pmod(F.xxhash64(column), F.lit(INDEX_PARTS)).cast("int")


def save_search_index(docs: DataFrame, idf: DataFrame, tfidf: DataFrame, links: DataFrame, path: str) -> None:
    """Write the index of a corpus to a new folder.

    ``docs`` has ``row_key, doc_id`` for every document, ``idf`` the ``word, pos, idf`` of the
    vocabulary, ``tfidf`` the ``row_key, doc_id, pos, tfidf`` of the documents and ``links`` their
    ``doc_id, category``.
    """
    idf.select("word", "pos", "idf").repartitionByRange(1, "word").sortWithinPartitions("word").write.parquet(os.path.join(path, "words"))

    norm = F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf")).over(Window.partitionBy("row_key")))
    postings = tfidf.select("row_key", "doc_id", "pos", "tfidf").withColumn("norm", norm).withColumn("part", _part("pos"))
    # Ranges of rows, not of words: the postings of a word that most documents have go to several tasks.
    ranges = postings.repartitionByRange("part", "pos", "row_key").sortWithinPartitions("part", "pos")
    ranges.write.partitionBy("part").parquet(os.path.join(path, "postings"))

    # Documents without any word of a text fill up its list in the order of their ids, those with
    # vocabulary words first. They are among the first of each kind whatever the text.
    known = tfidf.select("row_key").distinct().withColumn("known", F.lit(True))
    kinds = docs.select("row_key", "doc_id").join(known, "row_key", "left").withColumn("score", F.when(F.col("known"), 0.0))
    first = top_k_per_group(kinds, ["score"], LARGEST_K, [F.col("doc_id").asc(), F.col("row_key").asc()])
    first.select("row_key", "doc_id", "score").coalesce(1).write.parquet(os.path.join(path, "first"))

    linked = links.select("doc_id", "category").withColumn("part", _part("doc_id"))
    linked.repartitionByRange("part", "doc_id", "category").sortWithinPartitions("part", "doc_id").write.partitionBy("part").parquet(os.path.join(path, "links"))


class SavedIndex:
    """Searches in the index of a folder written by ``save_search_index``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.words = spark.read.schema("word string, pos int, idf double").parquet(os.path.join(path, "words"))
        self.postings = spark.read.schema(_POSTINGS).parquet(os.path.join(path, "postings"))
        self.first = spark.read.schema(_FIRST).parquet(os.path.join(path, "first"))
        self.links = spark.read.schema("doc_id string, category string, part int").parquet(os.path.join(path, "links"))

    def _rows(self, **columns: list) -> DataFrame:
        """A small table of literals, which needs no Python worker."""
        return self.spark.range(1).select(F.inline(F.arrays_zip(*(F.lit(values).alias(name) for name, values in columns.items()))))

    def _parts(self, column: str, values: list) -> list[int]:
        return sorted({row[0] for row in self._rows(**{column: values}).select(_part(column)).collect()})

    def _weights(self, text: str) -> dict[int, float]:
        """TF-IDF weight of each vocabulary word of a text, by position."""
        tokens = self.spark.range(1).select(F.lit(text).alias("text")).select(letter_tokens("text")).first()[0]
        counts = Counter(tokens)
        rows = self.words.where(F.col("word").isin(list(counts))).collect() if counts else []
        total = sum(counts[r["word"]] for r in rows)
        return {r["pos"]: counts[r["word"]] / total * r["idf"] for r in rows}

    def nearest(self, text: str, k: int = 10) -> DataFrame | None:
        """The ``k`` documents of highest cosine similarity, best first: ``rank, doc_id, score``.

        None if the text has no vocabulary word. Scores compare after rounding to 9 decimals, then
        by doc_id.
        """
        if k > LARGEST_K:
            raise ValueError(f"a search returns at most {LARGEST_K} documents")
        weights = self._weights(text)
        if not weights:
            return None
        length = math.sqrt(sum(w * w for w in weights.values()))
        places = list(weights)
        wanted = self.postings.where(F.col("part").isin(self._parts("pos", places)) & F.col("pos").isin(places))
        query = F.broadcast(self._rows(pos=places, weight=list(weights.values())))
        dots = wanted.join(query, "pos").groupBy("row_key", "doc_id").agg(F.sum(F.col("tfidf") * F.col("weight")).alias("dot"), F.first("norm").alias("norm"))
        scored = dots.select("row_key", "doc_id", F.try_divide("dot", F.col("norm") * length).alias("score"))
        order = [F.round("score", 9).desc_nulls_last(), F.col("doc_id").asc(), F.col("row_key").asc()]
        best = scored.orderBy(*order).limit(k).unionByName(self.first)
        merged = best.groupBy("row_key", "doc_id").agg(F.max("score").alias("score"))
        return top_k(merged, k, order).select(F.col("rank").cast("int"), "doc_id", "score")

    def predict_categories(self, text: str, k: int = 10) -> DataFrame:
        """Up to ``k`` categories of a text, by votes of its ``k`` nearest documents.

        Returns ``text, category, votes, rank``; no rows if the text has no vocabulary word.
        """
        found = self.nearest(text, k)
        hits = [row["doc_id"] for row in found.collect()] if found is not None else []
        if not hits:
            return self.links.select(F.lit(text).alias("text"), "category", F.lit(0).cast("long").alias("votes"), F.lit(0).alias("rank")).limit(0)
        links = self.links.where(F.col("part").isin(self._parts("doc_id", hits)) & F.col("doc_id").isin(hits))
        votes = vote_categories(self._rows(doc_id=hits).withColumn("query_id", F.lit(0)), links, k)
        return votes.select(F.lit(text).alias("text"), "category", "votes", "rank")
