"""Approximate cosine search through the strongest documents of each word.

A document that resembles a short text has an outstanding weight for at least one of its words. So
for each word of the texts only the documents with the highest share of it in their vectors are
looked at, and these get their exact cosine. How many that are does not grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group


def champion_documents(docs: DataFrame, words: DataFrame, champions: int) -> DataFrame:
    """``(item, pos)``: for each of the given words the documents in whose vectors it weighs most."""
    wanted = docs.join(words.select("pos").distinct(), "pos", "left_semi")
    order = [(F.col("value") / F.col("norm")).desc_nulls_last(), F.col("doc_id").asc(), F.col("item").asc()]
    return top_k_per_group(wanted, ["pos"], champions, order).select("item", "pos")


def approximate_cosine_top_k(docs: DataFrame, queries: DataFrame, k: int = 10, champions: int = 100) -> DataFrame:
    """Approximate top ``k`` documents per query by cosine similarity.

    ``docs``: postings ``(item, doc_id, pos, value, norm)`` with a unique document key and the length
    of its vector; ``queries``: postings ``(item, pos, value)`` keyed by query id. Returns
    ``(query_id, rank, doc_id, score)`` with exact cosines. Documents without a common word are
    never found.
    """
    query = queries.select(F.col("item").alias("query_id"), "pos", F.col("value").alias("weight"))
    length = query.groupBy("query_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    pairs = champion_documents(docs, query, champions).join(query.select("query_id", "pos"), "pos").select("query_id", "item").distinct()
    dots = (
        docs.join(pairs, "item")
        .join(query, ["query_id", "pos"])
        .groupBy("query_id", "item", "doc_id")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("dot"), F.first("norm").alias("norm"))
    )
    scored = dots.join(length, "query_id").withColumn("score", F.try_divide(F.col("dot"), F.col("length") * F.col("norm")))
    order = [F.round("score", 9).desc_nulls_last(), F.col("doc_id").asc(), F.col("item").asc()]
    return top_k_per_group(scored, ["query_id"], k, order).select("query_id", F.col("rank").cast("int"), "doc_id", "score")
