"""Tests for the Jaccard similarity join and its incidence matrix product."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm import brute_force, corpus
from tests.support import assert_matches_sql, assert_rows
from tillflow.llm import queries, queries_sql
from tillflow.llm.arrays import lengths_to_offsets
from tillflow.llm.column_totals import MESSAGE_SCHEMA, Butterfly
from tillflow.llm.incidence import Block, count_shared_shingles
from tillflow.llm.near_duplicates import cluster_near_duplicates

CLUSTER_COLUMNS = ("doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize("heights", [(70, 50), (1, 1), (3, 0)])
def test_matrix_product_counts_rare_and_common_shared_shingles(heights):
    rng = np.random.default_rng(0)
    sides = [
        [np.unique(rng.zipf(1.2, row)) for row in range(n_rows)] for n_rows in heights
    ]
    left, right = (
        Block(
            np.concatenate([np.zeros(0, int), *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )
        for rows in sides
    )
    expected = [
        [len(set(left_row) & set(right_row)) for right_row in sides[1]]
        for left_row in sides[0]
    ]
    assert count_shared_shingles(left, right).tolist() == expected


@pytest.mark.parametrize(
    ("blocks", "hops"), [(1, 1), (8192, 1), (8193, 2), (16_000_000, 2)]
)
def test_butterfly_fan_out_is_bounded(blocks, hops):
    exchange = Butterfly.between(blocks, 8192)
    assert exchange.hops == hops and exchange.fan_out <= 8192
    assert blocks <= exchange.fan_out**hops <= 1.1 * blocks


@pytest.mark.parametrize(("most_receivers", "hops"), [(7, 1), (3, 2), (2, 3)])
def test_column_totals_are_independent_of_hop_count(spark, most_receivers, hops):
    rng = np.random.default_rng(0)
    exchange = Butterfly.between(7, most_receivers)
    columns = rng.integers(0, 2**64, 900, np.uint64)
    blocks = [
        rng.choice(columns, n_entries) for n_entries in (300, 0, 1, 300, 50, 300, 300)
    ]
    payloads = [
        exchange.send(pa.scalar(block_id), block)
        for block_id, block in enumerate(blocks)
    ]
    assert (
        exchange.hops == hops
        and max(len(payload[0]) for payload in payloads) <= most_receivers
    )

    field_names = ["block", "band", "columns", "counts"]
    messages = pa.concat_tables(
        pa.table(list(payload), field_names) for payload in payloads
    ).combine_chunks()
    replies = exchange.replies(
        spark.createDataFrame(messages, MESSAGE_SCHEMA)
    ).toArrow()
    expected = Counter(np.concatenate(blocks).tolist())
    for block_id, block in enumerate(blocks):
        totals = exchange.totals(block, replies.filter(pc.field("block") == block_id))
        assert totals.tolist() == [expected[column] for column in block.tolist()]


@pytest.mark.parametrize("most_receivers", [8192, 3])
def test_edge_case_documents_match_brute_force(spark, most_receivers):
    def make_numbered_text(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    at_threshold = [(50, make_numbered_text(0, 23)), (51, make_numbered_text(0, 20))]
    below_threshold = [
        (52, make_numbered_text(100, 123)),
        (53, make_numbered_text(100, 119)),
    ]
    docs = [*corpus.make_edge_case_documents(), *at_threshold, *below_threshold]
    expected = brute_force.cluster_by_jaccard(docs, 4, 0.85)
    assert [row[2] for row in expected[-4:]] == [50, 50, 52, 53]
    result_df = cluster_near_duplicates(
        corpus.documents(spark, docs),
        4,
        0.85,
        block_bytes=40_000,
        most_receivers=most_receivers,
    )
    assert_rows(result_df.select(*CLUSTER_COLUMNS), expected)


def test_clusters_spanning_multiple_tiles_stay_connected(spark):
    original = corpus.generate_prose(70, 160)
    words = corpus.generate_prose(71, 400).split()
    variants = [
        corpus.replace_random_words(original, seed, 1 + seed % 5) for seed in range(60)
    ]
    derived_variants = [
        corpus.replace_random_words(text, 0, 2) for text in variants[::2]
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 160, 8)]
    docs = list(enumerate([*chain[::2], *variants, *derived_variants, *chain[1::2]]))
    expected = brute_force.cluster_by_jaccard(docs, 5, 0.8)
    assert 5 < len({row[2] for row in expected}) < 50
    result_df = cluster_near_duplicates(corpus.documents(spark, docs), tile_rows=8)
    assert_rows(result_df.select(*CLUSTER_COLUMNS), expected)


def test_report_matches_reference_sql(spark, small_corpus, empty_corpus):
    for corpus_dir in (small_corpus, empty_corpus):
        result_df = queries.jaccard_components(spark, corpus_dir)
        assert_matches_sql(result_df, queries_sql.JACCARD_COMPONENTS, corpus_dir)
