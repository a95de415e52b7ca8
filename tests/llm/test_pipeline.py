"""Tests for the corpus pipeline on documents with injected defects. The credential is synthetic."""

import corpus_pipeline
from tests.llm import corpus
from tests.support import assert_rows
from tillflow.llm.tables import read_corpus_table
from tillflow.operators.layout import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    def to_expected_rows(docs):
        return [
            (doc_id, text, len(text), *corpus.CONFLICTING_COLUMNS)
            for doc_id, text in docs
        ]

    clean = [(i or None, corpus.generate_prose(i, 80 + 3 * i)) for i in range(60)]
    low_quality = [(i, corpus.generate_low_quality_text(i)) for i in range(100, 145)]
    benchmark_text = corpus.generate_prose(200, 30)
    longest = clean[-1][1]
    duplicates = [
        (300, longest),
        (301, corpus.replace_random_words(longest, 0, 2)),
        clean[5],
        (None, clean[6][1]),
    ]
    contaminated = (302, f"{corpus.generate_prose(302, 100)} {benchmark_text}")
    with_secret = (303, f"{corpus.generate_prose(303, 250)} password: madeupvalue")
    redacted = (303, with_secret[1].replace("madeupvalue", "<SECRET>"))
    high_quality = [*clean, *duplicates, contaminated, with_secret]
    labels = [
        *((doc_id, 1, 0) for doc_id, _ in high_quality),
        *((doc_id, 0, 0) for doc_id, _ in low_quality),
    ]
    corpus_dir = corpus.write_corpus(
        tmp_path, [*high_quality, *low_quality], labels, [(1, benchmark_text)]
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    expected = [
        high_quality,
        [*clean, contaminated, with_secret],
        [*clean, with_secret],
        [*clean, redacted],
    ]
    for (_, stage), expected_docs in zip(corpus_pipeline.STAGES, expected):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert_rows(docs_df, to_expected_rows(expected_docs))
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert_rows(packed_df.select("doc_id"), [(doc_id,) for doc_id, _ in expected[-1]])


def test_edge_case_documents_pass_through_all_stages(spark, tmp_path):
    docs = corpus.make_edge_case_documents()
    packed_df = corpus_pipeline.run(spark, corpus.write_corpus(tmp_path, docs))
    expected_ids = [doc_id for doc_id, _ in docs]
    for duplicate_id in (20, 21, None, 29):
        expected_ids.remove(duplicate_id)
    assert_rows(
        packed_df.where("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in expected_ids],
    )


def test_empty_corpus_returns_no_chunks(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
