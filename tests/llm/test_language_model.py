"""Tests for the attention model and the unigram baseline."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force, corpus
from tests.support import assert_rows, collect_rows
from tillflow.llm import queries
from tillflow.llm.attention import Adam, AttentionModel, ModelConfig
from tillflow.llm.language_model import EncodedCorpus
from tillflow.llm.subwords import default_tokenizer
from tillflow.llm.tables import read_corpus_table
from tillflow.llm.unigrams import unigram_scores

TINY_CONFIG = ModelConfig(window=6, stride=4, width=8, classes=16, embeddings=16)
BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens")


def make_random_model():
    model = AttentionModel(np.arange(11) ** 2, TINY_CONFIG)
    model.weights = np.random.default_rng(0).normal(0, 0.4, len(model.weights))
    return model


def make_window_batch(model, ids):
    (batch,) = model.windows(np.array(ids, int), np.array([0, len(ids)]))
    return batch


def token_scores(model, ids):
    batch = make_window_batch(model, ids)
    return model.token_scores(batch)[batch.real]


def assert_baseline(result_df, docs, train_docs):
    expected = brute_force.compute_unigram_scores(docs, train_docs)
    rounded = [(*counts, round(score, 5)) for *counts, score in expected]
    assert_rows(result_df.select(*BASELINE_COLUMNS, F.round("base_score", 5)), rounded)


@pytest.mark.parametrize("length", [0, 1, 3, 4, 5, 21])
def test_windows_overlap_and_predict_each_token_once(length):
    model = make_random_model()
    ids = [i % 10 for i in range(length)]
    batch = make_window_batch(model, ids)
    assert batch.targets[batch.real].tolist() == [*ids, model.end]
    assert (batch.inputs[1:, :2] == batch.inputs[:-1, -2:]).all()


def test_model_is_causal_and_probabilities_sum_to_one():
    model = make_random_model()
    prefix = [3, 1, 4, 1, 5, 9]
    scores = [token_scores(model, [*prefix, next_token, 2]) for next_token in range(11)]
    assert all(np.allclose(row[:6], scores[0][:6]) for row in scores)
    assert sum(10 ** row[6] for row in scores) == pytest.approx(1)


def test_scores_are_independent_of_batching():
    model = make_random_model()
    ids = np.arange(3000) % 7
    batched = model.log10_probabilities(ids, np.array([0, 5, 5, 3000]))
    unbatched = [
        model.log10_probabilities(t, np.array([0, len(t)]))
        for t in np.split(ids, [5, 5])
    ]
    assert np.allclose(batched, np.concatenate(unbatched))


def test_gradient_matches_finite_differences():
    model = make_random_model()
    batch = make_window_batch(model, [3, 1, 4, 1, 5, 9, 2, 6, 5, 3])
    numerical_gradient = []
    for index, weight in enumerate(model.weights.copy()):
        losses = []
        for value in (weight + 1e-5, weight - 1e-5, weight):
            model.weights[index] = value
            losses.append(
                -math.log(10) * model.token_scores(batch).sum() / batch.real.sum()
            )
        numerical_gradient.append((losses[0] - losses[1]) / 2e-5)
    assert np.allclose(model.gradient(batch), numerical_gradient, atol=1e-6)


def test_attention_learns_non_adjacent_token_dependency():
    choices = np.random.default_rng(0).integers(1, 3, 250)
    ids = np.column_stack([choices, np.zeros_like(choices), choices + 2]).ravel()
    model = AttentionModel(np.bincount(ids, minlength=6), TINY_CONFIG)
    optimizer = Adam(model.weights, 0.02)
    for _ in range(200):
        optimizer.step(model.gradient(make_window_batch(model, ids)))
    assert 10 ** token_scores(model, [2, 0, 4, 1, 0, 3, 1, 0, 3])[2::3].min() > 0.9


def test_trained_model_beats_subword_frequency_baseline_on_held_out_documents(
    spark, sample_dir
):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    encoded = EncodedCorpus.encode(docs_df, default_tokenizer())
    held_out = F.expr("doc_id % 7 = 0")
    baseline_df, trained_df = (
        encoded.where(held_out).score(encoded.where(~held_out).train(epochs=epochs))
        for epochs in (0, 1)
    )
    assert (
        trained_df.agg(F.sum("score")).first()[0]
        > 0.97 * baseline_df.agg(F.sum("score")).first()[0]
    )


@pytest.mark.parametrize(("common_words", "training_rows"), [(20, 25), (0, 0)])
def test_baseline_is_independent_of_common_word_cutoff(
    spark, common_words, training_rows
):
    docs = corpus.make_edge_case_documents()
    train_df = corpus.documents(spark, docs[:training_rows])
    result_df = unigram_scores(corpus.documents(spark, docs), train_df, common_words)
    assert_baseline(result_df, docs, docs[:training_rows])


def test_report_excludes_held_out_documents_from_training(
    spark, tmp_path, empty_corpus
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    docs = corpus.make_edge_case_documents()
    result_df = queries.language_model_scores(
        spark, corpus.write_corpus(tmp_path, docs)
    )
    assert_baseline(result_df, docs, [row for row in docs if not is_held_out(row[0])])
    for doc_id, held_out, score in collect_rows(
        result_df.select("doc_id", "held_out", "score")
    ):
        assert held_out == is_held_out(doc_id) and -math.inf < score < 0
    assert queries.language_model_scores(spark, empty_corpus).isEmpty()
