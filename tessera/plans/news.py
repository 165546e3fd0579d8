"""Newsgroup clustering: parse posts, build the trimmed-word vocabulary and sparse word
counts, build the mixture model implied by the true groups, and fit a multinomial
mixture by Gibbs sampling.

Posts keep a row key so repeated lines stay separate documents. The group-based model
uses the same update formulas as one Gibbs round with assignments set to the groups.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import trimmed_tokens, wordlike_tokens
from tessera.operators.mixture import (
    MixtureModel,
    cluster_sizes,
    cluster_word_counts,
    fit_document_mixture,
    group_clusters,
    smoothed_posteriors,
    word_distributions,
)
from tessera.operators.ranking import top_k_per_group
from tessera.operators.text_features import build_vocabulary, term_counts, word_counts
from tessera.session import cut_lineage, scratch_path, table_path
from tessera.sources.sinks import write_assignments
from tessera.sources.tagged import parse_header_body, read_line_table, with_row_key

VOCABULARY_SIZE = 20_000
ALPHA = 0.1
BETA = 0.1


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_key, header, group, body)`` for every line."""
    lines = with_row_key(read_line_table(spark, table_path(data_dir, "news_lines")))
    return parse_header_body(lines, keep=["row_key"])


def news_parse_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into header, true group and body, exactly as cut."""
    return posts(spark, data_dir).select("header", "group", "body")


def vocabulary(docs: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    return build_vocabulary(word_counts(docs.withColumn("tokens", trimmed_tokens("body"))), size)


def news_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20,000 most frequent trimmed words, numbered by falling frequency."""
    return vocabulary(posts(spark, data_dir)).select("word", "pos", "freq")


def counted_words(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(doc, pos, count, doc_len)`` of word-like tokens that are in the vocabulary."""
    counts = term_counts(docs.withColumn("tokens", wordlike_tokens("body")), ["row_key"], vocab)
    return counts.select(F.col("row_key").alias("doc"), "pos", "count", "doc_len")


def news_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse counted-word counts of every post with its in-vocabulary length."""
    docs = posts(spark, data_dir)
    counts = counted_words(docs, vocabulary(docs))
    return counts.join(docs.select(F.col("row_key").alias("doc"), "header"), "doc").select(
        "header", "pos", F.col("count").cast("long"), F.col("doc_len").cast("long")
    )


def _group_model(spark: SparkSession, data_dir: str):
    """Posts, vocabulary, clusters from the true groups, assignments and counted words.

    The vocabulary, the cluster list and the counted words are checkpointed: each is read
    several times by the model, and recomputing them would re-tokenize every post.
    """
    docs = posts(spark, data_dir)
    vocab = cut_lineage(vocabulary(docs))
    size = int(vocab.count())
    clusters = cut_lineage(group_clusters(docs))
    assignments = docs.join(F.broadcast(clusters), "group").select(F.col("row_key").alias("doc"), "cluster")
    counts = cut_lineage(counted_words(docs, vocab))
    return docs, vocab, size, clusters, assignments, counts


def news_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.1 + documents of each true group, as the mixture's size update computes it."""
    _, _, _, clusters, assignments, _ = _group_model(spark, data_dir)
    return cluster_sizes(assignments, clusters, ALPHA).join(clusters, "cluster").select("cluster", "group", "size")


def news_group_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.1 + occurrences of each vocabulary word in each true group, zeros included."""
    _, _, size, clusters, assignments, counts = _group_model(spark, data_dir)
    return cluster_word_counts(counts, assignments, clusters, size, BETA).select(
        "cluster", F.col("pos").cast("int"), "weight"
    )


def news_top_group_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most probable words of each true group under the smoothed word model."""
    _, vocab, size, clusters, assignments, counts = _group_model(spark, data_dir)
    weights = cluster_word_counts(counts, assignments, clusters, size, BETA).join(
        F.broadcast(vocab.select("pos", "word")), "pos"
    )
    ranked = top_k_per_group(weights, ["cluster"], k, [F.col("weight").desc(), F.col("word").asc()])
    return ranked.select("cluster", F.col("rank").cast("int"), "word", "weight")


def news_group_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior cluster probabilities of every post under the group-based mixture.

    Only the sparse per-group word counts are joined to the posts' postings; the smoothed
    k x V word table is never materialised (see ``smoothed_posteriors``).
    """
    docs, _, size, clusters, assignments, counts = _group_model(spark, data_dir)
    sizes = cluster_sizes(assignments, clusters, ALPHA)
    word_sums = cut_lineage(counts.join(assignments, "doc").groupBy("cluster", "pos").agg(F.sum("count").alias("n")))
    post = smoothed_posteriors(
        counts.select("doc", "pos", "count"), docs.select(F.col("row_key").alias("doc")), sizes, word_sums, size, BETA
    )
    return post.join(docs.select(F.col("row_key").alias("doc"), "header"), "doc").select(
        "header", F.col("cluster").cast("int"), "prob"
    )


@dataclass
class FittedPosts:
    """A mixture fitted to newsgroup posts, with the posts and the vocabulary."""

    docs: DataFrame
    vocab: DataFrame
    model: MixtureModel


def fit_posts(spark: SparkSession, data_dir: str, k: int, rounds: int, seed: int) -> FittedPosts:
    docs = posts(spark, data_dir)
    vocab = cut_lineage(vocabulary(docs))
    counts = counted_words(docs, vocab).select("doc", "pos", "count")
    keys = docs.select(F.col("row_key").alias("doc"))
    return FittedPosts(docs, vocab, fit_document_mixture(counts, keys, int(vocab.count()), k, rounds, ALPHA, BETA, seed))


def news_mixture_convergence(spark: SparkSession, data_dir: str, k: int = 20, rounds: int = 200, seed: int = 777) -> DataFrame:
    """Log-likelihood and cluster sizes of every sampling round: when they level off, it has settled."""
    history = fit_posts(spark, data_dir, k, rounds, seed).model.history
    return spark.createDataFrame(history, "round int, log_likelihood double, sizes array<bigint>")


def news_mixture_topics(
    spark: SparkSession, data_dir: str, k: int = 20, rounds: int = 200, seed: int = 777, output_path: str | None = None
) -> DataFrame:
    """The hundred most probable words of each fitted cluster; the clusters of all posts are saved.

    Under ``output_path``, or else a fresh folder under the checkpoint folder, ``words`` gets a
    folder with one text file for each cluster, and ``posts`` a line with cluster and header for
    every post, sorted by cluster.
    """
    fitted = fit_posts(spark, data_dir, k, rounds, seed)
    path = output_path or scratch_path(spark, "mixture-topics")
    order = [F.col("prob").desc(), F.col("word").asc()]
    topics = cut_lineage(top_k_per_group(word_distributions(fitted.model, fitted.vocab), ["cluster"], 100, order))
    lines = topics.repartition("cluster").sortWithinPartitions("cluster", "rank")
    lines.select("cluster", "word").write.mode("error").partitionBy("cluster").text(os.path.join(path, "words"))
    keyed = fitted.docs.select(F.col("row_key").alias("doc"), "header")
    write_assignments(fitted.model.assignments.join(keyed, "doc"), os.path.join(path, "posts"))
    return topics.select("cluster", F.col("rank").cast("int"), "word", "prob")


def news_document_mixture(spark: SparkSession, data_dir: str, k: int = 20, rounds: int = 200, seed: int = 777) -> DataFrame:
    """Fit a k-cluster multinomial mixture by Gibbs sampling; each post with its cluster.

    The returned rows are ``(header, group, cluster, cluster_size, top_words)``: every post,
    its sampled cluster after the last round, how many posts share that cluster and the
    cluster's 100 most probable words. The whole word distributions are written as a table
    ``mixture-words-*`` in the checkpoint folder.
    """
    fitted = fit_posts(spark, data_dir, k, rounds, seed)
    docs, vocab, model = fitted.docs, fitted.vocab, fitted.model
    assigned = model.assignments.join(docs.select(F.col("row_key").alias("doc"), "header", "group"), "doc")
    sizes = model.assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    path = scratch_path(spark, "mixture-words")
    word_distributions(model, vocab).write.parquet(path)
    ranked = top_k_per_group(spark.read.parquet(path), ["cluster"], 100, [F.col("prob").desc(), F.col("word").asc()])
    words = ranked.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("rank", "word")))["word"].alias("top_words"))
    clusters = sizes.join(words, "cluster")
    return assigned.join(F.broadcast(clusters), "cluster").select("header", "group", "cluster", "cluster_size", "top_words")


# DuckDB statements over a view named ``news_lines`` that state what the jobs above return.

_NEWS_SQL = r"""
WITH raw AS (SELECT row_number() OVER () AS rk, line FROM news_lines),
docs AS (
  SELECT rk,
         coalesce(regexp_extract(line, '<[^>]+>', 0), '') AS header,
         CASE WHEN strpos(line, '>') = 0 THEN ''
              ELSE substr(line, strpos(line, '>'),
                          greatest(CASE WHEN strpos(line, '</doc>') > 0 THEN strpos(line, '</doc>') - 1
                                        ELSE length(line) - 1 END - (strpos(line, '>') - 1), 0)) END AS body
  FROM raw),
parsed AS (
  SELECT rk, header, body,
         CASE WHEN regexp_matches(header, 'id="[^/]*/') THEN regexp_extract(header, 'id="([^/]*)/', 1) END AS grp
  FROM docs),
vtok AS (
  SELECT unnest(list_filter(list_transform(list_filter(regexp_split_to_array(body, '[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+'), lambda t: t <> ''),
                                           lambda t: trim(lower(t), '.,<>()-[]:;?!')), lambda t: length(t) > 1)) AS word
  FROM parsed),
wc AS (SELECT word, count(*) AS freq FROM vtok GROUP BY word),
vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY freq DESC, word) - 1 AS INTEGER) AS pos, freq
  FROM wc ORDER BY freq DESC, word LIMIT 20000),
ctok AS (
  SELECT rk, unnest(list_filter(list_transform(list_filter(string_split(body, ' '), lambda t: regexp_matches(t, '[A-Za-z][\p{L}\p{N}_]')),
                                               lambda t: trim(lower(t), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~')),
                                lambda t: length(t) > 2)) AS word
  FROM parsed),
counts AS (SELECT rk, pos, count(*) AS cnt FROM ctok JOIN vocab USING (word) GROUP BY rk, pos),
counted AS (SELECT rk, pos, cnt, sum(cnt) OVER (PARTITION BY rk) AS doc_len FROM counts),
clusters AS (
  SELECT CAST(row_number() OVER (ORDER BY grp) - 1 AS INTEGER) AS cluster, grp
  FROM (SELECT DISTINCT grp FROM parsed WHERE grp IS NOT NULL)),
assigned AS (SELECT p.rk, c.cluster FROM parsed p JOIN clusters c USING (grp)),
sizes AS (
  SELECT c.cluster, c.grp, 0.1 + count(a.rk) AS size FROM clusters c LEFT JOIN assigned a USING (cluster) GROUP BY ALL),
wsum AS (SELECT a.cluster, x.pos, sum(x.cnt) AS n FROM counted x JOIN assigned a USING (rk) GROUP BY ALL),
weights AS (
  SELECT c.cluster, v.pos, 0.1 + coalesce(w.n, 0) AS weight
  FROM clusters c CROSS JOIN vocab v LEFT JOIN wsum w ON w.cluster = c.cluster AND w.pos = v.pos)
"""

PARSE_DOCS_SQL = _NEWS_SQL + 'SELECT header, grp AS "group", body FROM parsed'
VOCABULARY_SQL = _NEWS_SQL + "SELECT word, pos, freq FROM vocab"
TERM_COUNTS_SQL = _NEWS_SQL + "SELECT p.header, c.pos, c.cnt AS count, c.doc_len FROM counted c JOIN parsed p USING (rk)"
GROUP_SIZES_SQL = _NEWS_SQL + 'SELECT cluster, grp AS "group", size FROM sizes'
GROUP_WORD_COUNTS_SQL = _NEWS_SQL + "SELECT cluster, pos, weight FROM weights"
TOP_GROUP_WORDS_SQL = _NEWS_SQL + """
SELECT w.cluster, CAST(row_number() OVER (PARTITION BY w.cluster ORDER BY w.weight DESC, v.word) AS INTEGER) AS rank,
       v.word, w.weight
FROM weights w JOIN vocab v USING (pos) QUALIFY rank <= 100
"""
GROUP_POSTERIORS_SQL = _NEWS_SQL + """,
logpi AS (SELECT cluster, ln(size / (SELECT sum(size) FROM sizes)) AS log_pi FROM sizes),
logmu AS (SELECT cluster, pos, ln(weight / sum(weight) OVER (PARTITION BY cluster)) AS log_mu FROM weights),
ll AS (SELECT x.rk, m.cluster, sum(x.cnt * m.log_mu) AS ll FROM counted x JOIN logmu m USING (pos) GROUP BY ALL),
scored AS (
  SELECT p.rk, p.header, l.cluster, l.log_pi + coalesce(ll.ll, 0) AS s
  FROM parsed p CROSS JOIN logpi l LEFT JOIN ll ON ll.rk = p.rk AND ll.cluster = l.cluster),
mx AS (SELECT *, max(s) OVER (PARTITION BY rk) AS m FROM scored)
SELECT header, cluster, exp(s - m) / sum(exp(s - m)) OVER (PARTITION BY rk) AS prob FROM mx
"""
