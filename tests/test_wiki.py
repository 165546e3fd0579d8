"""Wiki search jobs against DuckDB statements and a hand-checked three-document corpus."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sql_checks import check_against_sql
from tessera.functions.text import letter_tokens
from tessera.operators.search import nearest_documents, query_vectors
from tessera.operators.search_index import SavedIndex
from tessera.plans import wiki as W

TABLES = ["wiki_lines", "wiki_categories", "search_queries"]

CASES = [
    ("wiki_parse_docs", W.wiki_parse_docs, W.PARSE_DOCS_SQL),
    ("wiki_doc_token_counts", W.wiki_doc_token_counts, W.DOC_TOKEN_COUNTS_SQL),
    ("wiki_word_counts", W.wiki_word_counts, W.WORD_COUNTS_SQL),
    ("wiki_top_words", W.wiki_top_words, W.TOP_WORDS_SQL),
    ("wiki_vocabulary", W.wiki_vocabulary, W.VOCABULARY_SQL),
    ("wiki_vocabulary_tail", W.wiki_vocabulary_tail, W.VOCABULARY_TAIL_SQL),
    ("wiki_term_frequency", W.wiki_term_frequency, W.TERM_FREQUENCY_SQL),
    ("wiki_document_frequency", W.wiki_document_frequency, W.DOCUMENT_FREQUENCY_SQL),
    ("wiki_idf", W.wiki_idf, W.IDF_SQL),
    ("wiki_tf_idf", W.wiki_tf_idf, W.TF_IDF_SQL),
    ("wiki_query_vectors", W.wiki_query_vectors, W.QUERY_VECTORS_SQL),
    ("wiki_nearest_documents", W.wiki_nearest_documents, W.NEAREST_DOCUMENTS_SQL),
    ("wiki_category_search", W.wiki_category_search, W.CATEGORY_SEARCH_SQL),
    ("wiki_category_search_dot", W.wiki_category_search_dot, W.CATEGORY_SEARCH_DOT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_wiki_jobs_match_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, TABLES, rel=1e-9, abs_tol=1e-12)


def test_doc_positions_match_sql(spark, sf01):
    got = W.wiki_doc_positions(spark, sf01).toPandas()
    from sql_checks import duck

    exp = duck(W.DOC_POSITIONS_SQL, sf01, TABLES)
    norm = lambda df: sorted((r.doc_id, tuple(int(x) for x in r.positions)) for r in df.itertuples())
    assert norm(got) == norm(exp)


def test_golden_three_documents(spark):
    lines = spark.createDataFrame(
        [
            ('<doc id="1" url="u" title="t">Ant ant, bee!</doc>',),
            ('<doc id="2" url="u" title="t">bee cat</doc>',),
            ('<doc id="3" url="u" title="t">ant cat9dog</doc>',),
        ],
        "line string",
    ).withColumn("row_key", F.monotonically_increasing_id())
    docs = W.parse_tagged_docs(lines, keep=["row_key"]).withColumn("tokens", letter_tokens("text"))
    idx = W.build_index(lines, docs)
    vocab = {r.word: r.pos for r in idx.vocab.collect()}
    assert vocab == {"ant": 0, "bee": 1, "cat": 2, "dog": 3}
    idf = {r.word: r.idf for r in idx.idf.collect()}
    assert math.isclose(idf["ant"], 0.405465, abs_tol=1e-6)
    assert math.isclose(idf["dog"], 1.098612, abs_tol=1e-6)
    queries = spark.createDataFrame([(1, "ant cat")], "query_id bigint, text string").withColumn(
        "tokens", letter_tokens("text")
    )
    qvec = query_vectors(queries, idx.vocab, idx.idf)
    hits = nearest_documents(
        idx.tfidf.select("row_key", "doc_id", "pos", "tfidf"), idx.docs.select("row_key", "doc_id"), qvec, 10
    ).orderBy("rank").collect()
    assert [h.doc_id for h in hits] == ["1", "2", "3"]
    for h, expected in zip(hits, [0.632456, 0.5, 0.462709]):
        assert math.isclose(h.score, expected, abs_tol=1e-6)


def test_approximate_search_finds_nine_of_ten_hits(spark, sf01):
    exact = W.wiki_nearest_documents(spark, sf01).where("score > 0").collect()
    approx = W.wiki_nearest_documents_approx(spark, sf01, champions=20).collect()
    ranks = {(r["query_id"], r["rank"]) for r in approx}
    assert len(ranks) == len(approx) and all(1 <= rank <= 10 for _, rank in ranks)
    # Hits are compared by score: copies of a document are as good as each other.
    found = {(r["query_id"], round(r["score"], 9)) for r in approx if r["score"]}
    assert sum((r["query_id"], round(r["score"], 9)) in found for r in exact) >= 0.9 * len(exact)


def test_search_answer_written_as_one_text_file(spark, sf01):
    import os
    import tempfile

    out = os.path.join(tempfile.mkdtemp(prefix="search-out-"), "answer")
    answer = W.wiki_category_search(spark, sf01, output_path=out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        lines = fh.read().splitlines()
    assert len(lines) == answer.count()
    first = answer.orderBy("query_id", "rank").first()
    assert lines[0] == f"{first.query_id},{first.category},{first.votes},{first.rank}"


def test_sparse_vectors_hold_the_tf_idf_rows(spark, odd):
    vectors = W.wiki_doc_vectors_sparse(spark, odd).toPandas()
    assert len(vectors) == W.wiki_parse_docs(spark, odd).count()
    pairs = sorted((v.doc_id, int(p), round(w, 12)) for v in vectors.itertuples() for p, w in zip(v.positions, v.weights, strict=True))
    assert pairs == sorted((r["doc_id"], r["pos"], round(r["tfidf"], 12)) for r in W.wiki_tf_idf(spark, odd).collect())
    assert all(list(v) == sorted(v) for v in vectors.positions)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_saved_index_answers_as_the_whole_search(spark, request, tmp_path, folder):
    data_dir, path = request.getfixturevalue(folder), str(tmp_path / "index")
    check_against_sql(W.wiki_saved_index_search(spark, data_dir, index_path=path), W.SAVED_INDEX_SEARCH_SQL, data_dir, TABLES)
    index = SavedIndex(spark, path)

    def answer(text):
        return [(r["category"], r["votes"]) for r in index.predict_categories(text).orderBy("rank").collect()]

    for text in reversed(W.EXAMPLE_TEXTS):
        assert answer(text) == answer(text.upper().replace(" ", " 42, "))
    assert index.predict_categories("qqqqzzzz 123 !").count() == 0


def test_saved_index_reads_only_the_words_of_a_text(spark, sf001, tmp_path):
    W.save_wiki_index(spark, sf001, str(tmp_path / "index"))
    index = SavedIndex(spark, str(tmp_path / "index"))
    word = index.words.orderBy("pos").first()["word"]
    plan = index.nearest(word)._jdf.queryExecution().toString()
    assert "wiki_lines" not in plan
    assert "PartitionFilters: [isnotnull(part" in plan or "PartitionFilters: [(part" in plan
