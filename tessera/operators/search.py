"""Exact TF-IDF search: query vectors, cosine top-k and category voting.

Scoring joins the (small) query postings to the document postings on ``pos`` and sums
products per (query, document), so only documents sharing a word with a query are ever
touched. Documents that share no word score 0 (or null without any vocabulary word) and
may still belong in a top-k; they are added from a bounded candidate list:

    If a non-sharing document d is in a query's top k, every document that orders before
    it by id also scores >= 0 and so ranks above it. Hence d is among the k documents
    with the smallest ids overall, a list of k rows that does not depend on the query.

So the exact top k is always inside (top k of the sharing documents) + (k smallest ids
with vocabulary words) + (k smallest ids without), at most 3k rows per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group
from tessera.session import bounded_rows


def query_vectors(queries: DataFrame, vocab: DataFrame, idf: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``(query_id, pos, word, tfidf)``: qtf = count / in-vocabulary query tokens, times idf.

    Queries without a vocabulary word get no rows.
    """
    occ = queries.select("query_id", F.explode(tokens).alias("word")).join(
        F.broadcast(vocab.select("word", "pos")), "word"
    )
    counts = occ.groupBy("query_id", "pos", "word").agg(F.count(F.lit(1)).alias("n"))
    qlen = Window.partitionBy("query_id")
    return (
        counts.withColumn("qtf", F.col("n") / F.sum("n").over(qlen))
        .join(F.broadcast(idf.select("pos", "idf")), "pos")
        .select("query_id", "pos", "word", (F.col("qtf") * F.col("idf")).alias("tfidf"))
    )


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a query-side table only when its row count is checked to be small."""
    return F.broadcast(df) if bounded_rows(df) else df


def _literal_candidates(rows, key_cols, score) -> Column:
    """An array literal of candidate structs collected from a bounded list."""
    structs = []
    for r in rows:
        fields = [F.lit(r[c]).cast("bigint" if c == "row_key" else "string").alias(c) for c in key_cols]
        structs.append(F.struct(*fields, score.alias("score")))
    if not structs:
        return F.array().cast(
            "array<struct<" + ",".join(f"{c}:{'bigint' if c == 'row_key' else 'string'}" for c in key_cols) + ",score:double>>"
        )
    return F.array(*structs)


def nearest_documents(
    doc_vectors: DataFrame,
    all_docs: DataFrame,
    qvec: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Each query's ``k`` documents of highest TF-IDF cosine similarity.

    ``doc_vectors``: ``(row_key, doc_id, pos, tfidf)``; ``all_docs``: ``(row_key, doc_id)``
    for every document; ``qvec``: ``(query_id, pos, tfidf)``. Scores compare after rounding
    to 9 decimals, ties by doc_id; documents without vocabulary words score null and rank
    last. Returns ``(query_id, rank, doc_id, score)``.
    """
    q = qvec.select("query_id", "pos", F.col("tfidf").alias("qw"))
    qnorm = q.groupBy("query_id").agg(F.sqrt(F.sum(F.col("qw") * F.col("qw"))).alias("qn"))
    dnorm = doc_vectors.groupBy("row_key", "doc_id").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("dn"))
    dots = (
        doc_vectors.join(_maybe_broadcast(q), "pos")
        .groupBy("query_id", "row_key", "doc_id")
        .agg(F.sum(F.col("tfidf") * F.col("qw")).alias("dot"))
    )
    shared = (
        dots.join(dnorm.select("row_key", "dn"), "row_key")
        .join(qnorm, "query_id")
        .select("query_id", "row_key", "doc_id", F.try_divide(F.col("dot"), F.col("qn") * F.col("dn")).alias("score"))
    )
    order = [F.round("score", 9).desc_nulls_last(), F.col("doc_id").asc(), F.col("row_key").asc()]
    shared_top = top_k_per_group(shared, ["query_id"], k, order).drop("rank")

    id_order = [F.col("doc_id").asc(), F.col("row_key").asc()]
    flagged = all_docs.join(dnorm.select("row_key", F.lit(True).alias("has_words")), "row_key", "left").withColumn(
        "has_words", F.coalesce(F.col("has_words"), F.lit(False))
    )
    lowest = top_k_per_group(flagged, ["has_words"], k, id_order).collect()
    with_words = sorted((r for r in lowest if r["has_words"]), key=lambda r: r["rank"])
    without_words = sorted((r for r in lowest if not r["has_words"]), key=lambda r: r["rank"])
    fill = F.concat(
        _literal_candidates(with_words, ["row_key", "doc_id"], F.lit(0.0)),
        _literal_candidates(without_words, ["row_key", "doc_id"], F.lit(None).cast("double")),
    )
    filled = qnorm.select("query_id", F.explode(fill).alias("c")).select(
        "query_id", "c.row_key", "c.doc_id", "c.score"
    )
    candidates = shared_top.unionByName(filled).groupBy("query_id", "row_key", "doc_id").agg(F.max("score").alias("score"))
    ranked = top_k_per_group(candidates, ["query_id"], k, order)
    return ranked.select("query_id", F.col("rank").cast("int"), "doc_id", "score")


def vote_categories(hits: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """Each hit document votes once for every category linked to its id; top ``k`` per query.

    ``hits`` has k rows for each query; Spark broadcasts it if its measured size allows.
    """
    votes = (
        links.join(hits.select("query_id", "doc_id"), "doc_id")
        .groupBy("query_id", "category")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    ranked = top_k_per_group(votes, ["query_id"], k, [F.col("votes").desc(), F.col("category").asc()])
    return ranked.select("query_id", "category", "votes", F.col("rank").cast("int"))


def category_pairs_by_dot(
    tf: DataFrame,
    doc_ids: DataFrame,
    qvec: DataFrame,
    links: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Top ``k`` (category, document) pairs per query scored by document TF . query TF-IDF.

    ``tf``: ``(row_key, doc_id, pos, tf)``; ``doc_ids``: ids of all documents; ``links``:
    distinct ``(doc_id, category)``. Candidates are links whose id is a document; a pair
    scores its document's dot product (0 when nothing is shared). Order: rounded score
    descending, then doc_id, then category. Returns ``(query_id, doc_id, category, score)``.
    """
    q = qvec.select("query_id", "pos", F.col("tfidf").alias("qw"))
    doc_scores = (
        tf.join(_maybe_broadcast(q), "pos")
        .groupBy("query_id", "row_key", "doc_id")
        .agg(F.sum(F.col("tf") * F.col("qw")).alias("score"))
        .groupBy("query_id", "doc_id")
        .agg(F.max("score").alias("score"))
    )
    candidates = links.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    order = [F.round("score", 9).desc_nulls_last(), F.col("doc_id").asc(), F.col("category").asc()]
    shared_top = top_k_per_group(doc_scores.join(candidates, "doc_id"), ["query_id"], k, order).drop("rank")
    lowest = candidates.orderBy("doc_id", "category").limit(k).collect()
    structs = [F.struct(F.lit(r["doc_id"]).alias("doc_id"), F.lit(r["category"]).alias("category"), F.lit(0.0).alias("score")) for r in lowest]
    fill = F.array(*structs) if structs else F.array().cast("array<struct<doc_id:string,category:string,score:double>>")
    valid = q.select("query_id").distinct()
    filled = valid.select("query_id", F.explode(fill).alias("c")).select("query_id", "c.doc_id", "c.category", "c.score")
    merged = (
        shared_top.select("query_id", "doc_id", "category", "score")
        .unionByName(filled)
        .groupBy("query_id", "doc_id", "category")
        .agg(F.max("score").alias("score"))
    )
    return top_k_per_group(merged, ["query_id"], k, order).drop("rank")


def vote_pairs(pairs: DataFrame) -> DataFrame:
    """Votes per category from scored pairs, ranked by votes then category."""
    votes = pairs.groupBy("query_id", "category").agg(F.count(F.lit(1)).alias("votes"))
    w = Window.partitionBy("query_id").orderBy(F.col("votes").desc(), F.col("category").asc())
    return votes.withColumn("rank", F.row_number().over(w).cast("int")).select("query_id", "category", "votes", "rank")


def category_features(links: DataFrame, postings: DataFrame) -> DataFrame:
    """One copy of each document's postings per linked category: ``(category, doc_id, pos, value)``."""
    return links.join(postings, "doc_id")
