"""Tests for exact top-k search in M-trees."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, corpus
from tests.support import assert_matches_sql, assert_rows
from tillflow.llm import metric_tree, queries, queries_sql
from tillflow.llm.vector_search import VectorIndex


def search_single_tree(vectors, query_ids, k):
    max_norm = np.linalg.norm(vectors, axis=1).max()
    extra_dim = np.sqrt(np.maximum(max_norm**2 - np.square(vectors).sum(axis=1), 0))
    pages = metric_tree.build(
        np.arange(len(vectors)), np.column_stack([vectors, extra_dim]), max_norm, 8
    )
    top_k = metric_tree.TopKNeighbours(
        k, query_ids, np.full(len(query_ids), -np.inf), np.zeros_like(query_ids)
    )
    metric_tree.search(
        pages, np.pad(vectors[query_ids], [(0, 0), (0, 1)]), max_norm, top_k
    )
    return top_k


@pytest.mark.parametrize("spread", [0, 1, 3, 1000])
def test_single_tree_matches_brute_force_with_ties(spread):
    vectors = (
        np.random.default_rng(spread)
        .integers(-spread, spread + 1, (600, 4))
        .astype(float)
    )
    rows = list(enumerate(vectors))
    query_ids = np.arange(0, 600, 30)
    query_indices, ids, scores = search_single_tree(vectors, query_ids, 7).best()
    expected = brute_force.top_k(rows, rows[::30], 7)
    assert list(zip(query_ids[query_indices], ids, scores)) == [
        (q, i, score) for q, _, i, score in expected
    ]


def test_bounds_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(0, 100, (40, 6)), 100, axis=0) + rng.normal(
        size=(4000, 6)
    )
    assert (
        search_single_tree(vectors, np.arange(0, 4000, 200), 5).scored < 0.2 * 20 * 4000
    )


def test_multi_tree_index_matches_brute_force_on_skewed_vectors(spark):
    vectors = np.random.default_rng(1).integers(-9, 10, (450, 5)).astype(float)
    vectors[::3] = 9
    rows = [
        *enumerate(vectors.tolist()),
        (1, vectors[1].tolist()),
        (10, vectors[10].tolist()),
    ]
    df = spark.createDataFrame(
        corpus.table(rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )
    index = VectorIndex.build(df, tree_size=50, page_size=8)
    assert max(index.tree_counts) >= 3
    expected = brute_force.top_k(rows, [row for row in rows if row[0] % 10 == 0], 6)
    assert_rows(index.search(df.where("vec_id % 10 = 0"), k=6, block_size=16), expected)


def test_excludes_invalid_vectors_and_pads_short_vectors(spark, tmp_path):
    valid = [(0, [1.0, -0.01]), (1, [0.5, 1.0]), (2, [-1.0]), (3, [])]
    invalid = [
        (20, None),
        (40, [1.0, None]),
        (60, [np.nan, 1.0]),
        (4, [-np.inf]),
        (None, [1.0]),
    ]
    result_df = queries.nearest_vectors(
        spark, corpus.write_corpus(tmp_path, vectors=valid + invalid)
    )
    assert_rows(result_df, [(0, 1, 1, 64 * 32 - 64), (0, 2, 3, 0), (0, 3, 2, -64 * 64)])


def test_report_matches_sql(spark, small_corpus, empty_corpus):
    for data_dir in (small_corpus, empty_corpus):
        result_df = queries.nearest_vectors(spark, data_dir)
        assert_matches_sql(result_df, queries_sql.NEAREST_NEIGHBORS, data_dir)
