"""Tests for the positional index and benchmark contamination detection."""

import random

import pyarrow as pa
import pytest

from tests.llm import brute_force, corpus
from tests.support import assert_matches_sql, assert_rows
from tillflow.llm import queries, queries_sql
from tillflow.llm.decontamination import contamination
from tillflow.llm.phrase_index import PhraseIndex


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)

    def generate_text(max_words):
        return ", ".join(
            rng.choices("aAbcé1", [6, 2, 4, 2, 1, 1], k=rng.randint(0, max_words))
        )

    docs = [*((i, generate_text(25)) for i in range(60)), (None, "a b"), (60, None)]
    phrases = {generate_text(5) for _ in range(50)} | {None, "a unknown"}
    PhraseIndex.build(
        corpus.documents(spark, docs), f"{tmp_path}/index", segment_bytes=300
    )
    phrases_df = spark.createDataFrame(pa.table({"phrase": 2 * list(phrases)}))
    result_df = PhraseIndex.open(spark, f"{tmp_path}/index").search(phrases_df, slop)
    expected = [
        (doc_id, phrase, *span)
        for doc_id, text in docs
        for phrase in phrases
        for span in brute_force.find_phrase_matches(text, phrase, slop)
    ]
    assert_rows(result_df.select("doc_id", "phrase", "start", "end"), expected)


def test_edge_case_documents_and_benchmark_items_match_brute_force(spark):
    ngram = corpus.generate_prose(50, 13)
    docs = [
        *corpus.make_edge_case_documents(),
        (40, f"{ngram} {corpus.generate_prose(51, 247)}"),
        (41, f"{ngram} {corpus.generate_prose(51, 248)}"),
        (42, ngram.rsplit(maxsplit=1)[0]),
    ]
    items = [
        (10, corpus.generate_prose(2, 90)),
        (9, corpus.generate_prose(2, 90)),
        (9, "TWO; words"),
        (3, ngram),
    ]
    items += [(3, ngram), (4, None), (5, "?!"), (None, "it's")]
    benchmark_df = spark.createDataFrame(
        corpus.table(items, item_id=pa.int64(), text=pa.string())
    )
    result_df = contamination(corpus.documents(spark, docs), benchmark_df)
    expected = brute_force.compute_contamination(docs, items)
    assert [row[-1] for row in expected[-3:]] == [True, False, False]
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_report_matches_reference_sql(spark, small_corpus, empty_corpus):
    for corpus_dir in (small_corpus, empty_corpus):
        result_df = queries.benchmark_contamination(spark, corpus_dir)
        assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION, corpus_dir)
