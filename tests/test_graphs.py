"""Check the graph operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.support import assert_rows, collect_rows
from tillflow.operators.graphs import (
    find_cooccurrence_edges,
    connected_components,
    page_rank,
)
from tillflow.sources.inline import create_inline_dataframe

EDGE_SCHEMA = "source bigint, target bigint"
BASKET_SCHEMA = "owner int, items array<int>"


def brute_force_components(edges) -> dict:
    """Map each node to the smallest node in its component, omitting the smallest node itself."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(999, leaf) for leaf in range(900, 999)] * 2
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)]
    edges += [(700, 700)]
    edges_df = create_inline_dataframe(spark, [*edges, (None, 1)], EDGE_SCHEMA)
    assert_rows(connected_components(edges_df), brute_force_components(edges).items())


@pytest.mark.parametrize("seed", range(3))
def test_cooccurrence_edges_yield_same_components_as_all_pairs(spark, tmp_path, seed):
    rng = random.Random(seed)
    baskets = [
        (rng.randrange(4), [100 * group_id + rng.randrange(25) for _ in range(size)])
        for group_id in range(60)
        for size in rng.choices([0, 1, 2, 2, 3, 4, 12], k=rng.randint(2, 25))
    ]
    baskets += [(rng.randrange(4), items) for _, items in baskets[::25]]
    owners_by_pair = defaultdict(set)
    for owner, items in baskets:
        for pair in combinations(sorted(set(items)), 2):
            owners_by_pair[pair].add(owner)
    expected = brute_force_components(
        pair for pair, owners in owners_by_pair.items() if len(owners) > 1
    )
    baskets_df = create_inline_dataframe(spark, [*baskets, (1, None)], BASKET_SCHEMA)
    edges = collect_rows(find_cooccurrence_edges(baskets_df, str(tmp_path)))
    assert brute_force_components(edges) == expected


def test_large_baskets_and_frequent_items_produce_few_edges(spark, tmp_path):
    baskets = [(1, list(range(20_000))), (2, list(range(10_000, 30_000)))]
    baskets += [(owner, [-1, owner]) for owner in range(3, 20_000)]
    edges = collect_rows(
        find_cooccurrence_edges(
            create_inline_dataframe(spark, baskets, BASKET_SCHEMA), str(tmp_path)
        )
    )
    assert sorted(edges) == [(10_000, item) for item in range(10_000, 20_000)]


def test_page_rank_handles_dangling_nodes_duplicate_edges_and_sharded_source(spark):
    rng = random.Random(2)
    edges = [(0, target) for target in range(1, 40)]
    edges += [(rng.randrange(25), rng.randrange(50)) for _ in range(60)] * 2
    nodes = {node for edge in edges for node in edge}
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*set(edges)))
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in set(edges):
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    ranks_df = page_rank(
        create_inline_dataframe(spark, edges, EDGE_SCHEMA),
        iterations=4,
        links_per_shard=5,
    )
    assert_rows(ranks_df, [(node, in_degree[node], scores[node]) for node in nodes])
