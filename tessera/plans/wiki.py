"""Wiki search: parse tagged pages, build the letter-token vocabulary and TF-IDF index,
answer free-text queries by cosine similarity and vote the categories of the hits.

The index is a set of DataFrames built from ``wiki_lines``; every query in the
``search_queries`` table is answered by the same plan, so the vocabulary and idf are
computed once per run for all queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import letter_tokens
from tessera.operators.champions import approximate_cosine_top_k
from tessera.operators.ranking import top_k
from tessera.operators.search import (
    category_pairs_by_dot,
    nearest_documents,
    query_vectors,
    vote_categories,
    vote_pairs,
)
from tessera.operators.search_index import SavedIndex, save_search_index
from tessera.operators.text_features import (
    build_vocabulary,
    dense_line,
    document_frequency,
    sorted_positions,
    term_frequency,
    tf_idf,
    unsmoothed_idf,
    word_counts,
)
from tessera.session import cut_lineage, scratch_path, table_path
from tessera.sources.links import clean_links, read_link_table
from tessera.sources.sinks import write_text
from tessera.sources.tagged import log_skipped_lines, parse_tagged_docs, read_line_table, with_row_key

VOCABULARY_SIZE = 20_000
EXAMPLE_TEXTS = (
    "Sport Basketball Volleyball Soccer",
    "What is the capital city of Australia?",
    "How many goals Vancouver score last year?",
)


@dataclass
class WikiIndex:
    """The parts of a TF-IDF index over a tagged corpus."""

    lines: DataFrame
    docs: DataFrame
    vocab: DataFrame
    counts: DataFrame
    tf: DataFrame
    idf: DataFrame
    tfidf: DataFrame


def wiki_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_row_key(read_line_table(spark, table_path(data_dir, "wiki_lines")))


def wiki_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents ``(row_key, doc_id, text, tokens)``; repeated lines stay separate rows."""
    docs = parse_tagged_docs(wiki_lines(spark, data_dir), keep=["row_key"])
    return docs.withColumn("tokens", letter_tokens("text"))


def build_index(lines: DataFrame, docs: DataFrame, size: int = VOCABULARY_SIZE) -> WikiIndex:
    """Vocabulary, postings, tf, unsmoothed idf (N = all lines) and tf-idf.

    The corpus is tokenized once, into per-document word counts held while the index is
    built; the vocabulary is summed from them and the postings are the rows whose word is
    in the vocabulary. Both are checkpointed, so every later use (tf, df, norms, scoring)
    reads materialised rows instead of re-tokenizing the text.
    """
    keys = ["row_key", "doc_id"]
    doc_words = (
        docs.select(*keys, F.explode("tokens").alias("word")).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))
    ).persist()
    try:
        totals = doc_words.groupBy("word").agg(F.sum("count").alias("count"))
        vocab = cut_lineage(build_vocabulary(totals, size))
        joined = doc_words.join(F.broadcast(vocab.select("word", "pos")), "word").select(*keys, "pos", "count")
        counts = cut_lineage(joined.withColumn("doc_len", F.sum("count").over(Window.partitionBy(*keys))))
    finally:
        doc_words.unpersist()
    tf = term_frequency(counts)
    n_lines = lines.count()
    idf = unsmoothed_idf(document_frequency(counts), F.lit(n_lines)).join(
        F.broadcast(vocab.select("pos", "word")), "pos"
    )
    return WikiIndex(lines, docs, vocab, counts, tf, idf, tf_idf(tf, idf))


def wiki_index(spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE) -> WikiIndex:
    return build_index(wiki_lines(spark, data_dir), wiki_docs(spark, data_dir), size)


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    queries = spark.read.schema("query_id bigint, text string").parquet(table_path(data_dir, "search_queries"))
    return queries.withColumn("tokens", letter_tokens("text"))


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_links(read_link_table(spark, table_path(data_dir, "wiki_categories")))


def wiki_parse_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines split into page id and text; logs how many lines are skipped."""
    lines = wiki_lines(spark, data_dir)
    log_skipped_lines(lines)
    return parse_tagged_docs(lines)


def wiki_doc_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its letter tokens and distinct letter tokens (no shuffle)."""
    docs = wiki_docs(spark, data_dir)
    return docs.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.size(F.array_distinct("tokens")).cast("long").alias("n_distinct"),
    )


def wiki_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every letter token over the whole corpus."""
    return word_counts(wiki_docs(spark, data_dir)).select("word", F.col("count").cast("long"))


def wiki_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent letter tokens, ties by word."""
    counts = word_counts(wiki_docs(spark, data_dir))
    return top_k(counts, k, [F.col("count").desc(), F.col("word").asc()]).select(
        "word", F.col("count").cast("long"), F.col("rank").cast("int")
    )


def wiki_vocabulary(spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent tokens numbered from 0 by falling frequency."""
    return build_vocabulary(word_counts(wiki_docs(spark, data_dir)), size).select("word", "pos", "freq")


def wiki_vocabulary_tail(spark: SparkSession, data_dir: str, k: int = 20, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` vocabulary words at the highest positions, showing where the cut falls."""
    vocab = build_vocabulary(word_counts(wiki_docs(spark, data_dir)), size)
    return vocab.orderBy(F.col("pos").desc()).limit(k).select("word", "pos", "freq")


def wiki_doc_positions(spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Per document with vocabulary words, its sorted vocabulary positions with repeats."""
    docs = wiki_docs(spark, data_dir)
    vocab = build_vocabulary(word_counts(docs), size)
    return sorted_positions(docs, ["row_key", "doc_id"], vocab).select("doc_id", "positions")


def wiki_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, pos, count, tf)`` with tf normalised by in-vocabulary length."""
    return wiki_index(spark, data_dir).tf.select("doc_id", "pos", F.col("count").cast("long"), "tf")


def wiki_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vocabulary word, the number of documents containing it."""
    idx = wiki_index(spark, data_dir)
    return idx.idf.select("pos", "word", F.col("df").cast("long"))


def wiki_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vocabulary word, df and idf = ln(N / df) with N all lines of the corpus file."""
    return wiki_index(spark, data_dir).idf.select("pos", "word", F.col("df").cast("long"), "idf")


def wiki_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every (document, vocabulary word) pair."""
    return wiki_index(spark, data_dir).tfidf.select("doc_id", "pos", "tfidf")


def wiki_doc_vectors_sparse(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every document's TF-IDF vector as the positions of its words and their weights.

    Positions ascend; a document without vocabulary words has two empty arrays. The vectors are
    written as Parquet, to ``output_path`` or else to a fresh folder under the checkpoint folder,
    and read back. They grow with the distinct words of a document, not with the vocabulary.
    """
    idx = wiki_index(spark, data_dir)
    entries = F.array_sort(F.collect_list(F.struct("pos", "tfidf"))).alias("entries")
    vectors = idx.docs.select("row_key", "doc_id").join(idx.tfidf.groupBy("row_key").agg(entries), "row_key", "left")
    positions = F.coalesce(F.col("entries")["pos"], F.array().cast("array<int>")).cast("array<int>")
    weights = F.coalesce(F.col("entries")["tfidf"], F.array().cast("array<double>"))
    path = output_path or scratch_path(spark, "sparse-vectors")
    vectors.select("doc_id", positions.alias("positions"), weights.alias("weights")).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def wiki_query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors of the search queries under the corpus vocabulary and idf."""
    idx = wiki_index(spark, data_dir)
    return query_vectors(search_queries(spark, data_dir), idx.vocab, idx.idf)


def _nearest(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    idx = wiki_index(spark, data_dir)
    qvec = query_vectors(search_queries(spark, data_dir), idx.vocab, idx.idf)
    vectors = idx.tfidf.select("row_key", "doc_id", "pos", "tfidf")
    return nearest_documents(vectors, idx.docs.select("row_key", "doc_id"), qvec, k)


def wiki_nearest_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each query's ``k`` documents of highest cosine similarity."""
    return _nearest(spark, data_dir, k)


def wiki_category_search(spark: SparkSession, data_dir: str, k: int = 10, output_path: str | None = None) -> DataFrame:
    """Whole search job: index, nearest documents, category votes.

    The answer is also written as one text file, to ``output_path`` or else to a fresh folder
    under the checkpoint folder.
    """
    hits = _nearest(spark, data_dir, k)
    answer = vote_categories(hits, category_links(spark, data_dir), k)
    answer = cut_lineage(answer)
    write_text(answer, output_path or scratch_path(spark, "category-search"), single_file=True, order=["query_id", "rank"])
    return answer


def save_wiki_index(spark: SparkSession, data_dir: str, path: str) -> None:
    """Build the search index of the wiki corpus and its categories and save it to a new folder."""
    idx = wiki_index(spark, data_dir)
    save_search_index(idx.docs, idx.idf, idx.tfidf, category_links(spark, data_dir), path)


def wiki_saved_index_search(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = EXAMPLE_TEXTS, k: int = 10, index_path: str | None = None
) -> DataFrame:
    """Build and save the index once, then predict the categories of one text after the other.

    The answers come from the saved index alone; ``SavedIndex`` opens it again at any later time.
    """
    path = index_path or scratch_path(spark, "wiki-index")
    save_wiki_index(spark, data_dir, path)
    index = SavedIndex(spark, path)
    return reduce(DataFrame.unionByName, [index.predict_categories(text, k) for text in texts])


def wiki_category_search_dot(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Variant: top ``k`` (category, document) pairs by document TF . query TF-IDF, then votes."""
    idx = wiki_index(spark, data_dir)
    qvec = query_vectors(search_queries(spark, data_dir), idx.vocab, idx.idf)
    tf = idx.tf.select("row_key", "doc_id", "pos", "tf")
    pairs = category_pairs_by_dot(tf, idx.docs.select("doc_id"), qvec, category_links(spark, data_dir), k)
    return vote_pairs(pairs)


def wiki_export_vectors(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every document's dense TF-IDF vector as one text line: id, then comma-separated weights.

    Documents without vocabulary words get all-zero vectors. The vector width is the
    vocabulary size, a bound set by the caller.
    """
    idx = wiki_index(spark, data_dir)
    width = idx.vocab.count()
    entry = F.struct("pos", F.col("tfidf").alias("value"))
    weights = idx.tfidf.groupBy("row_key").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    docs = idx.docs.select("row_key", "doc_id").join(weights, "row_key", "left")
    entries = F.coalesce(F.col("entries"), F.array().cast("array<struct<pos:int,value:double>>"))
    lines = docs.select("doc_id", F.concat_ws(",", "doc_id", dense_line(entries, int(width))).alias("line"))
    if output_path is not None:
        lines.select(F.col("line").alias("value")).write.mode("error").text(output_path)
    return lines


def wiki_nearest_documents_approx(spark: SparkSession, data_dir: str, k: int = 10, champions: int = 100) -> DataFrame:
    """Each query's ``k`` nearest documents by cosine, found among the strongest ones of its words.

    For every word of a query only the ``champions`` documents are scored in whose vectors it weighs
    most, which is what makes the search approximate.
    """
    idx = wiki_index(spark, data_dir)
    qvec = query_vectors(search_queries(spark, data_dir), idx.vocab, idx.idf)
    norm = F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf")).over(Window.partitionBy("row_key")))
    docs = idx.tfidf.select(F.col("row_key").alias("item"), "doc_id", "pos", F.col("tfidf").alias("value"), norm.alias("norm"))
    return approximate_cosine_top_k(docs, qvec.select(F.col("query_id").alias("item"), "pos", F.col("tfidf").alias("value")), k, champions)


# DuckDB statements over views ``wiki_lines``, ``wiki_categories`` and ``search_queries``.

_DOCS_SQL = """
WITH raw AS (
  SELECT row_number() OVER () AS rk, line, strpos(line, 'id="') AS i, strpos(line, '">') AS b FROM wiki_lines),
docs AS (
  SELECT rk, substr(line, i + 4, strpos(substr(line, i + 4), '" url=') - 1) AS doc_id,
         substr(substr(line, b + 2), 1, greatest(length(substr(line, b + 2)) - 6, 0)) AS text
  FROM raw WHERE i > 0 AND b > 0 AND strpos(substr(line, i + 4), '" url=') > 0),
toks AS (
  SELECT rk, doc_id, list_transform(regexp_extract_all(text, '[a-zA-Z]+'), lambda x: lower(x)) AS tokens FROM docs),
occ AS (SELECT rk, doc_id, unnest(tokens) AS word FROM toks),
wc AS (SELECT word, count(*) AS freq FROM occ GROUP BY word),
vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY freq DESC, word) - 1 AS INTEGER) AS pos, freq
  FROM wc ORDER BY freq DESC, word LIMIT 20000),
postings AS (
  SELECT rk, doc_id, pos, count(*) AS cnt FROM occ JOIN vocab USING (word) GROUP BY rk, doc_id, pos),
tf AS (SELECT *, cnt / sum(cnt) OVER (PARTITION BY rk) AS tf FROM postings),
dfreq AS (SELECT pos, count(*) AS df FROM postings GROUP BY pos),
idf AS (SELECT pos, word, df, ln((SELECT count(*) FROM wiki_lines) / df) AS idf FROM dfreq JOIN vocab USING (pos)),
tfidf AS (SELECT rk, doc_id, pos, tf * idf AS tfidf FROM tf JOIN idf USING (pos)),
queries AS (
  SELECT query_id, unnest(list_transform(regexp_extract_all(text, '[a-zA-Z]+'), lambda x: lower(x))) AS word
  FROM search_queries),
qcounts AS (SELECT query_id, pos, word, count(*) AS n FROM queries JOIN vocab USING (word) GROUP BY ALL),
qvec AS (
  SELECT query_id, pos, word, n / sum(n) OVER (PARTITION BY query_id) * idf AS tfidf
  FROM qcounts JOIN idf USING (pos, word)),
links AS (
  SELECT DISTINCT trim(doc_id, ' "') AS doc_id, trim(category, ' ') AS category
  FROM wiki_categories WHERE category IS NOT NULL)
"""

PARSE_DOCS_SQL = _DOCS_SQL + "SELECT doc_id, text FROM docs"
DOC_TOKEN_COUNTS_SQL = _DOCS_SQL + (
    "SELECT doc_id, CAST(len(tokens) AS BIGINT) AS n_tokens, CAST(len(list_distinct(tokens)) AS BIGINT) AS n_distinct FROM toks"
)
WORD_COUNTS_SQL = _DOCS_SQL + "SELECT word, freq AS count FROM wc"
TOP_WORDS_SQL = _DOCS_SQL + (
    "SELECT word, freq AS count, CAST(row_number() OVER (ORDER BY freq DESC, word) AS INTEGER) AS rank "
    "FROM wc ORDER BY freq DESC, word LIMIT 10"
)
VOCABULARY_SQL = _DOCS_SQL + "SELECT word, pos, freq FROM vocab"
VOCABULARY_TAIL_SQL = _DOCS_SQL + "SELECT word, pos, freq FROM vocab ORDER BY pos DESC LIMIT 20"
DOC_POSITIONS_SQL = _DOCS_SQL + (
    "SELECT doc_id, list_sort(list(pos)) AS positions FROM occ JOIN vocab USING (word) GROUP BY rk, doc_id"
)
TERM_FREQUENCY_SQL = _DOCS_SQL + "SELECT doc_id, pos, cnt AS count, tf FROM tf"
DOCUMENT_FREQUENCY_SQL = _DOCS_SQL + "SELECT pos, word, df FROM idf"
IDF_SQL = _DOCS_SQL + "SELECT pos, word, df, idf FROM idf"
TF_IDF_SQL = _DOCS_SQL + "SELECT doc_id, pos, tfidf FROM tfidf"
QUERY_VECTORS_SQL = _DOCS_SQL + "SELECT query_id, pos, word, tfidf FROM qvec"

_NEAREST_CTE = """,
qn AS (SELECT query_id, sqrt(sum(tfidf * tfidf)) AS qn FROM qvec GROUP BY query_id),
dn AS (SELECT rk, doc_id, sqrt(sum(tfidf * tfidf)) AS dn FROM tfidf GROUP BY rk, doc_id),
dots AS (
  SELECT q.query_id, d.rk, sum(d.tfidf * q.tfidf) AS dot FROM tfidf d JOIN qvec q USING (pos) GROUP BY ALL),
scored AS (
  SELECT qn.query_id, docs.rk, docs.doc_id,
         CASE WHEN dn.dn IS NULL THEN NULL ELSE coalesce(dots.dot, 0) / (qn.qn * dn.dn) END AS score
  FROM qn CROSS JOIN docs LEFT JOIN dn ON dn.rk = docs.rk
  LEFT JOIN dots ON dots.rk = docs.rk AND dots.query_id = qn.query_id),
nearest AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC NULLS LAST, doc_id, rk) AS INTEGER) AS rank,
         doc_id, score
  FROM scored QUALIFY rank <= 10)
"""

NEAREST_DOCUMENTS_SQL = _DOCS_SQL + _NEAREST_CTE + "SELECT query_id, rank, doc_id, score FROM nearest"

CATEGORY_SEARCH_SQL = _DOCS_SQL + _NEAREST_CTE + """,
votes AS (SELECT n.query_id, l.category, count(*) AS votes FROM nearest n JOIN links l USING (doc_id) GROUP BY ALL)
SELECT query_id, category, votes,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, category) AS INTEGER) AS rank
FROM votes QUALIFY rank <= 10
"""

SAVED_INDEX_SEARCH_SQL = (
    "WITH search_queries AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{text}')" for i, text in enumerate(EXAMPLE_TEXTS))
    + ") t(query_id, text)) SELECT q.text, r.category, r.votes, r.rank FROM ("
    + CATEGORY_SEARCH_SQL
    + ") r JOIN search_queries q USING (query_id)"
)

CATEGORY_SEARCH_DOT_SQL = _DOCS_SQL + """,
dscore AS (
  SELECT q.query_id, t.doc_id, max(s) AS score FROM (
    SELECT q.query_id, t.rk, t.doc_id, sum(t.tf * q.tfidf) AS s FROM tf t JOIN qvec q USING (pos) GROUP BY ALL) t
  JOIN (SELECT DISTINCT query_id FROM qvec) q USING (query_id) GROUP BY ALL),
cand AS (SELECT * FROM links WHERE doc_id IN (SELECT doc_id FROM docs)),
pairs AS (
  SELECT v.query_id, c.doc_id, c.category, coalesce(d.score, 0) AS score
  FROM (SELECT DISTINCT query_id FROM qvec) v CROSS JOIN cand c
  LEFT JOIN dscore d ON d.query_id = v.query_id AND d.doc_id = c.doc_id),
top AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id, category) <= 10),
votes AS (SELECT query_id, category, count(*) AS votes FROM top GROUP BY ALL)
SELECT query_id, category, votes,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, category) AS INTEGER) AS rank
FROM votes
"""
