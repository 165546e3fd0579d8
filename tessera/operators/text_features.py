"""Vocabularies, sparse term counts, term frequency, document frequency and TF-IDF.

Documents are identified by a row key so that repeated lines stay separate documents.
Vectors are sparse *postings* ``(key, pos, value)`` rather than dense arrays: a document
costs rows in proportion to its distinct words, not to the vocabulary size.

Scale notes: token explosion never shuffles raw tokens. Tokens are matched against the
vocabulary with a broadcast hash join (the vocabulary holds at most ``size`` rows, a
bound fixed by the caller), then counted per (document, position) with a map-side
partial aggregate, so common words such as 'the' never concentrate on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import dense_positions


def word_counts(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Occurrences of every token over all documents: ``(word, count)``."""
    return docs.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def build_vocabulary(counts: DataFrame, size: int, word: str = "word", freq: str = "count") -> DataFrame:
    """The ``size`` most frequent words numbered 0.. by falling frequency, ties by word.

    The cut is a top-k (per-partition heaps merged in one task of at most ``size`` rows
    per partition), so the result is bounded by ``size`` and safe to broadcast.
    """
    order = [F.col(freq).desc(), F.col(word).asc()]
    top = counts.orderBy(*order).limit(size)
    return dense_positions(top, order).select(F.col(word).alias("word"), "pos", F.col(freq).cast("long").alias("freq"))


def encode_tokens(docs: DataFrame, keys: Sequence[str], vocab: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One row per in-vocabulary token occurrence: ``(*keys, pos)``; unknown words drop out."""
    exploded = docs.select(*keys, F.explode(tokens).alias("word"))
    return exploded.join(F.broadcast(vocab.select("word", "pos")), "word").select(*keys, "pos")


def term_counts(docs: DataFrame, keys: Sequence[str], vocab: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Postings ``(*keys, pos, count)`` plus ``doc_len``, the document's in-vocabulary tokens.

    Documents without vocabulary tokens give no rows.
    """
    occ = encode_tokens(docs, keys, vocab, tokens)
    counts = occ.groupBy(*keys, "pos").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*keys)
    return counts.withColumn("doc_len", F.sum("count").over(w))


def term_frequency(counts: DataFrame) -> DataFrame:
    """``tf = count / doc_len``: sums to 1 over each document."""
    return counts.withColumn("tf", F.col("count") / F.col("doc_len"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Documents containing each position: ``(pos, df)``."""
    return counts.groupBy("pos").agg(F.count(F.lit(1)).alias("df"))


def unsmoothed_idf(df_table: DataFrame, n_docs: Column) -> DataFrame:
    """``idf = ln(N / df)`` with the natural log and no smoothing."""
    return df_table.withColumn("idf", F.log(n_docs.cast("double") / F.col("df")))


def tf_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``tfidf = tf * idf`` per posting (idf is vocabulary-sized, so it is broadcast)."""
    return tf.join(F.broadcast(idf.select("pos", "idf")), "pos").withColumn("tfidf", F.col("tf") * F.col("idf"))


def sorted_positions(docs: DataFrame, keys: Sequence[str], vocab: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Per document, its in-vocabulary positions in ascending order with repeats."""
    occ = encode_tokens(docs, keys, vocab, tokens)
    return occ.groupBy(*keys).agg(F.sort_array(F.collect_list("pos")).alias("positions"))


def dense_line(entries: Column, size: int) -> Column:
    """``size`` comma-separated values: ``entries`` are (pos, value) in order of pos, all other values 0.0.

    Gaps between entries are filled as a whole, so the work grows with the entries and the text.
    """

    def with_gap(entry: Column, i: Column) -> Column:
        before = F.coalesce(F.get(entries, i - 1)["pos"], F.lit(-1))
        return F.concat(F.repeat(F.lit(",0.0"), entry["pos"] - before - 1), F.lit(","), entry["value"].cast("string"))

    last = F.coalesce(F.get(entries, F.size(entries) - 1)["pos"], F.lit(-1))
    line = F.concat(F.array_join(F.transform(entries, with_gap), ""), F.repeat(F.lit(",0.0"), F.lit(size - 1) - last))
    return F.substr(line, F.lit(2))
