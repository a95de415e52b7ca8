"""Tests for the rule ensemble and the quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import assert_rows, collect_rows
from tillflow.llm import queries
from tillflow.llm.rule_ensemble import RuleEnsemble
from tillflow.llm.text_statistics import STATISTICS, text_statistics


def test_sparse_ensemble_recovers_conjunction_as_spark_column(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 4000))))
    labels = (features["a"] > 0.5) & (features["b"] <= 0.4)
    noisy_labels = labels ^ (rng.random(4000) < 0.02)
    model = RuleEnsemble.fit(
        {name: x[:3000] for name, x in features.items()}, noisy_labels[:3000] * 1.0
    )
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition.feature for condition in top_rule} == {"a", "b"}
    assert len(model.weights) < 25 and " and " in str(model)
    held_out_df = spark.createDataFrame(pa.table({**features, "truth": labels})[3000:])
    is_correct = (model.probability(F.struct(*features)) > 0.5) == F.col("truth")
    assert held_out_df.where(is_correct).count() > 980


def test_text_statistics_are_independent_of_adjacent_rows(spark):
    texts = ["Go go GO! 1#\ngo go", "go", None, "", " \n"]
    docs_df = corpus.documents(spark, list(enumerate(texts))).coalesce(1)
    stats_by_id = dict(collect_rows(docs_df.select("doc_id", text_statistics(docs_df))))
    word_stats = [6, 13 / 6, 3, 3 / 6, 4 / 6, 2 / 6, 1 / 6]
    assert stats_by_id[0] == pytest.approx(
        [*word_stats, 3 / 13, 1 / 13, 0, 0, 1 / 13, 1 / 13]
    )
    assert stats_by_id[1] == (1, 2, 1, 1, 1, *[0] * 8)
    assert stats_by_id[2] == stats_by_id[3] == stats_by_id[4] == (0,) * len(STATISTICS)


def test_report_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = dict(corpus.stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(queries.document_quality(spark, sample_dir).where("held_out"))
    for label in (0, 1):
        predictions = [
            predicted for doc_id, _, _, predicted in rows if labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= (0.85, 0.98)[label] * len(predictions) > 0


def test_training_ignores_held_out_and_invalid_labels(spark, tmp_path, empty_corpus):
    docs = corpus.make_edge_case_documents()
    held_out_ids = [
        n for n, _ in docs if n is not None and zlib.crc32(str(n).encode()) % 5 == 0
    ]
    labels = [
        *((n, 0, 0) for n in held_out_ids),
        (None, 0, 0),
        (1, None, 0),
        (2, 7, 0),
        (1001, 0, 0),
    ]
    result_df = queries.document_quality(
        spark, corpus.write_corpus(tmp_path, docs, labels)
    )
    assert_rows(
        result_df, [(doc_id, doc_id in held_out_ids, 0.5, 1) for doc_id, _ in docs]
    )
    assert queries.document_quality(spark, empty_corpus).isEmpty()
