"""Connected components using per-shard union-find, with one shuffle per iteration.

Each node is owned by a home shard, which receives all its edges and replaces them with a spanning
forest. As in Park, Park, Myaeng and Kang, "Partition Aware Connected Component Computation in
Distributed Systems" (2016), the forest connects nodes of the same shard to each other and only one
of them to the root. A component of any size therefore stays distributed across all shards: its root
receives at most one edge per pair of shards. Roots are chosen by hash, so long chains shrink
geometrically regardless of node numbering.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import Columns, map_batches, map_groups
from tillflow.operators.layout import materialize

_FOREST_SCHEMA = "source long, target long, source_home int, target_home int, root long, moved boolean"
# Shifts and multipliers of the SplitMix64 finalizer, which is bijective.
_SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def label_components(
    links: DataFrame, scratch_dir: str, links_per_shard: int = 2**19
) -> DataFrame:
    """Label each non-isolated ``node`` with the root node of its ``component``.

    ``links`` is an edge list with long ``source`` and ``target`` columns. Self-loops, duplicates
    and edges with a null endpoint are ignored. Each iteration is materialized under
    ``scratch_dir``, and the result reads from the last one. ``links_per_shard`` controls task size
    and does not affect the result.
    """
    links = links.where("source != target").select("source", "target").distinct()
    links = materialize(links, scratch_dir)
    cores = links.sparkSession.sparkContext.defaultParallelism
    shards = max(cores, -(-links.count() // links_per_shard))
    forest = map_batches(
        links, partial(_merge_batches, shards, links_per_shard), _FOREST_SCHEMA
    )
    shard_col = F.explode(
        F.array_distinct(F.array("source_home", "target_home"))
    ).alias("shard")
    merge = partial(_merge_shard, shards)
    while True:
        sharded_links = forest.where("source != target").select(
            "source", "target", shard_col
        )
        forest = materialize(
            map_groups(sharded_links, ["shard"], merge, f"{_FOREST_SCHEMA}, shard int"),
            scratch_dir,
        )
        if not forest.agg(F.bool_or("moved")).first()[0]:
            owned_nodes = forest.where("source_home = shard")
            return owned_nodes.select("source", "root").toDF("node", "component")


def find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := sources != targets).any():
        sources = sources[unmerged]
        targets = targets[unmerged]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        sources, targets = roots[sources], roots[targets]
    return roots


def _merge_batches(
    shards: int, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Merge edges map-side, so that a high-degree node's edges are not all shuffled to one shard."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= most:
            yield _build_spanning_forest(shards, pa.Table.from_batches(buffer))
            buffer, n_rows = [], 0
    if n_rows:
        yield _build_spanning_forest(shards, pa.Table.from_batches(buffer))


def _merge_shard(shards: int, links: pa.Table) -> Columns:
    forest = _build_spanning_forest(shards, links)
    return *forest, pa.repeat(links["shard"][0], len(forest[0]))


def _build_spanning_forest(shards: int, links: pa.Table) -> Columns:
    """Link each node to its local root, and each local root to the component root.

    A local root is a component's lowest-hash node in a given home shard. A node is flagged as
    ``moved`` if its cross-shard edge did not point to the root. Once no node is flagged, both
    shards of every edge agree on its root.
    """
    endpoints = np.concatenate([links["source"].to_numpy(), links["target"].to_numpy()])
    hashes, first_indices, node_indices = np.unique(
        _hash_nodes(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    shard_ids = (hashes % np.uint64(shards)).astype(np.int32)
    lower, upper = np.sort(node_indices.reshape(2, -1), axis=0)
    roots = find_component_roots(len(nodes), lower, upper)
    moved = np.zeros(len(nodes), bool)
    moved[upper[(shard_ids[lower] != shard_ids[upper]) & (roots[lower] != lower)]] = (
        True
    )
    _, local_roots, groups = np.unique(
        roots * shards + shard_ids, return_index=True, return_inverse=True
    )
    parents = local_roots[groups]
    parents[local_roots] = roots[local_roots]
    return nodes, nodes[parents], shard_ids, shard_ids[parents], nodes[roots], moved


def _hash_nodes(nodes: np.ndarray) -> np.ndarray:
    hashes = nodes.astype(np.uint64)
    for shift, multiplier in _SPLITMIX64_STEPS:
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return hashes
