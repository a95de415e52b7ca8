"""Tests for connected components computed with sharded union-find."""

import random
from collections import defaultdict

import pytest

from tillflow.llm.components import label_components

EDGE_SCHEMA = "source long, target long"


def brute_force_components(edges):
    groups = {}
    for source, target in edges:
        if None not in (source, target) and source != target:
            merged = groups.get(source, {source}) | groups.get(target, {target})
            groups.update(dict.fromkeys(merged, merged))
    return sorted(sorted(group) for node, group in groups.items() if node == min(group))


def collect_components(labels_df):
    groups = defaultdict(list)
    for node, component in labels_df.collect():
        groups[component].append(node)
    assert all(component in nodes for component, nodes in groups.items())
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("links_per_shard", [40, 10**6])
def test_chain_random_and_degenerate_edges_match_brute_force(
    spark, tmp_path, links_per_shard
):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(1000, 1400)]
    random_edges = [
        (rng.randrange(-400, 400), rng.randrange(-400, 400)) for _ in range(450)
    ]
    corner_cases = [
        (2000, 2000),
        (None, 2001),
        (2002, 2003),
        (2003, 2002),
        (-(2**63), 2**63 - 1),
    ]
    edges = [*chain_edges, *random_edges, *corner_cases, *corner_cases]
    labels_df = label_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), str(tmp_path), links_per_shard
    )
    assert collect_components(labels_df) == brute_force_components(edges)


def test_empty_edge_list_returns_no_nodes(spark, tmp_path):
    assert label_components(
        spark.createDataFrame([], EDGE_SCHEMA), str(tmp_path)
    ).isEmpty()


def test_high_degree_node_does_not_skew_shards(spark, tmp_path):
    star_df = spark.range(1, 40_001, numPartitions=4).selectExpr(
        "id AS source", "0L AS target"
    )
    labels_df = label_components(star_df, str(tmp_path), links_per_shard=2000)
    assert [
        row["count"] for row in labels_df.groupBy("component").count().collect()
    ] == [40_001]
    steps_df = (
        spark.read.schema("shard int").parquet(*map(str, tmp_path.iterdir())).dropna()
    )
    shard_sizes_df = steps_df.groupBy("_metadata.file_path", "shard").count()
    assert max(row["count"] for row in shard_sizes_df.collect()) < 4000
