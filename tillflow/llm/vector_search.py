"""Exact top-k maximum inner product search over a forest of paged M-trees.

An extra dimension lifts all vectors onto a sphere, reducing the problem to metric search. A root
page of bounded size partitions them into regions, and each region is split into as many trees of
bounded size as needed, so dense clusters and duplicates do not cause task skew. A query first
searches one tree in its nearest (home) region. Those results give a lower bound on the score for
all other trees, which prunes whole regions before the query is shuffled to them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.llm import metric_tree
from tillflow.llm.arrays import lengths_to_offsets, offsets_to_row_indices, ranges
from tillflow.llm.batches import (
    ArrowColumn,
    Columns,
    flatten,
    map_batches,
    map_cogroups,
    map_groups,
    to_list_array,
    pack,
    unpack,
)
from tillflow.llm.metric_tree import (
    TopKNeighbours,
    Page,
    scores_to_distances,
    compute_search_radii,
)
from tillflow.operators.joins import broadcast_if_small, count_by
from tillflow.operators.layout import materialize

_MAX_REGIONS = 1024
_MIN_TREE_SIZE = 1024
_MAX_COMPONENT_VALUE = 1e150
_NO_LOWER_BOUND = {"floor": -np.inf, "floor_id": 0}
_TREE_KEYS = ["region", "tree"]
_ASSIGNED_VECTORS_SCHEMA = "vec_id long, vector binary, region int, distance double"
_PAGES_SCHEMA = (
    "region int, tree int, page int, leaf boolean, "
    "refs binary, vectors binary, radii binary, parent_distances binary"
)
_ROUTED_QUERIES_SCHEMA = (
    "query_no long, query_id long, vector binary, floor double, floor_id long, "
    "home int, regions array<int>"
)
_HITS_SCHEMA = "query_no long, query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An index of materialized M-tree pages and the root page that routes queries to them."""

    pages: DataFrame
    sphere: float
    pivots: np.ndarray
    radii: np.ndarray
    tree_counts: list[int]

    @classmethod
    def build(
        cls, rows: DataFrame, tree_size: int = 32_768, page_size: int = 128
    ) -> "VectorIndex":
        """Index (``vec_id``, ``embedding``) rows in trees of up to roughly ``tree_size`` vectors.

        A row is skipped if its id or vector is null, or a component is null, non-finite or too
        large to square. Shorter vectors are zero-padded. Duplicate rows are indexed separately.
        """
        spark = rows.sparkSession
        vectors = _filter_valid_vectors(rows)
        squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
        stats = vectors.agg(
            F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
        )
        count, n_dims, sphere = (value or 0 for value in stats.first())
        balanced_size = count // (2 * spark.sparkContext.defaultParallelism)
        tree_size = min(tree_size, max(_MIN_TREE_SIZE, balanced_size))
        sample = vectors.orderBy(F.xxhash64("vec_id", "embedding"))
        sample = sample.limit(min(_MAX_REGIONS, count // tree_size + 1)).toArrow()[
            "embedding"
        ]
        pivots = _lift_to_sphere(sample, n_dims, sphere) if count else np.zeros((1, 1))

        with filesystem.scratch_folder(spark, "vector-index") as scratch_dir:
            assigned = map_batches(
                vectors,
                partial(_assign_regions, pivots, sphere),
                _ASSIGNED_VECTORS_SCHEMA,
            )
            assigned = materialize(
                assigned.withColumn("row", F.monotonically_increasing_id()), scratch_dir
            )
            radii = np.zeros(len(pivots))
            tree_counts = [1] * len(pivots)
            region_stats = assigned.groupBy("region").agg(
                F.max("distance"), F.count("*")
            )
            for region, radius, size in region_stats.collect():
                radii[region], tree_counts[region] = radius, -(-size // tree_size)
            tree_id = F.pmod(F.hash("row"), F.lit(tree_counts)[F.col("region")])
            tree_vectors = assigned.select(
                "region", tree_id.alias("tree"), "vec_id", "vector"
            )
            pages = map_groups(
                tree_vectors,
                _TREE_KEYS,
                partial(_build_tree, sphere, page_size),
                _PAGES_SCHEMA,
            )
            return cls(materialize(pages), sphere, pivots, radii, tree_counts)

    def search(self, queries: DataFrame, k: int, block_size: int = 2048) -> DataFrame:
        """Find each query's top ``k`` vectors by inner product, excluding its own ``vec_id``.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
        Queries follow the same rules as indexed rows, and duplicates are answered separately.
        Scores are doubles, so integer scores are exact as long as they stay below 2**53.
        """
        with filesystem.scratch_folder(
            queries.sparkSession, "vector-search"
        ) as scratch_dir:
            queries = _filter_valid_vectors(queries).withColumn(
                "query_no", F.monotonically_increasing_id()
            )
            queries = materialize(queries, scratch_dir)
            unbounded = queries.withColumns(
                {name: F.lit(value) for name, value in _NO_LOWER_BOUND.items()}
            )
            initial_hits = materialize(
                self._visit(unbounded, True, k, block_size, scratch_dir), scratch_dir
            )
            kth_hits = (
                _rank_hits(initial_hits)
                .where(F.col("rank") == k)
                .select("query_no", "score", "vec_id")
            )
            lower_bounds = kth_hits.toDF("query_no", *_NO_LOWER_BOUND)
            bounded = queries.join(lower_bounds, "query_no", "left").fillna(
                _NO_LOWER_BOUND
            )
            hits = initial_hits.union(
                self._visit(bounded, False, k, block_size, scratch_dir)
            )
            top_hits = _rank_hits(hits).where(F.col("rank") <= k)
            return materialize(top_hits.select("query_id", "rank", "vec_id", "score"))

    def _visit(
        self,
        queries: DataFrame,
        at_home: bool,
        k: int,
        block_size: int,
        scratch_dir: str,
    ) -> DataFrame:
        """Search each query's first tree if ``at_home``, else all others not pruned by its bound."""
        route_fn = partial(
            _route_queries, self.pivots, self.radii, self.sphere, at_home
        )
        routed = materialize(
            map_batches(queries, route_fn, _ROUTED_QUERIES_SCHEMA), scratch_dir
        )
        tree_count = F.lit(self.tree_counts)[F.col("region")]
        first_tree = F.pmod(F.hash("query_no"), tree_count)
        visits = routed.withColumn("region", F.explode("regions")).drop("regions")
        if at_home:
            visits = visits.withColumn("tree", first_tree)
        else:
            visits = visits.withColumn(
                "tree", F.explode(F.sequence(F.lit(0), tree_count - 1))
            )
            visits = visits.where(
                F.expr("region != home") | (F.col("tree") != first_tree)
            )

        query_counts = broadcast_if_small(
            materialize(count_by(visits, _TREE_KEYS, "visitors"), scratch_dir)
        )
        n_blocks = F.ceil(F.col("visitors") / block_size)
        visits = visits.join(query_counts, _TREE_KEYS)
        pages = self.pages.join(query_counts, _TREE_KEYS)
        visits = visits.withColumn("block", F.pmod(F.xxhash64("query_no"), n_blocks))
        pages = pages.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        search_fn = partial(_search_tree, self.sphere, k)
        group_keys = [*_TREE_KEYS, "block"]
        return map_cogroups(
            pages.drop("visitors"),
            visits.drop("visitors"),
            group_keys,
            search_fn,
            _HITS_SCHEMA,
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_in_range = F.forall("embedding", lambda x: F.abs(x) < _MAX_COMPONENT_VALUE)
    return vectors.where(F.col("vec_id").isNotNull() & is_in_range)


def _rank_hits(hits: DataFrame) -> DataFrame:
    score_window = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(score_window))


def _pad_vectors(embeddings: ArrowColumn, n_dims: int) -> np.ndarray:
    """Return a matrix of vectors padded or truncated to ``n_dims``, plus a trailing zero column."""
    values, offsets = flatten(embeddings)
    columns = ranges(0, np.diff(offsets))
    matrix = np.zeros((len(embeddings), n_dims + 1))
    in_bounds = columns < n_dims
    matrix[offsets_to_row_indices(offsets)[in_bounds], columns[in_bounds]] = (
        values.to_numpy()[in_bounds]
    )
    return matrix


def _lift_to_sphere(embeddings: ArrowColumn, n_dims: int, sphere: float) -> np.ndarray:
    matrix = _pad_vectors(embeddings, n_dims)
    matrix[:, -1] = np.sqrt(np.maximum(sphere**2 - np.square(matrix).sum(axis=1), 0))
    return matrix


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_matrix(column: ArrowColumn) -> np.ndarray:
    return unpack(column, "<f8")[0].reshape(len(column), -1)


def _assign_regions(
    pivots: np.ndarray, sphere: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        vectors = _lift_to_sphere(batch["embedding"], pivots.shape[1] - 1, sphere)
        scores = vectors @ pivots.T
        distances = scores_to_distances(scores.max(axis=1), sphere, sphere)
        yield batch["vec_id"], _pack_matrix(vectors), scores.argmax(axis=1), distances


def _build_tree(sphere: float, page_size: int, rows: pa.Table) -> Columns:
    pages = metric_tree.build(
        rows["vec_id"].to_numpy(), _unpack_matrix(rows["vector"]), sphere, page_size
    )
    leaf_flags, *fields = zip(*pages)
    return (
        *(pa.repeat(rows[name][0], len(pages)) for name in _TREE_KEYS),
        np.arange(len(pages)),
        list(leaf_flags),
        *([values.tobytes() for values in field] for field in fields),
    )


def _route_queries(
    pivots: np.ndarray,
    radii: np.ndarray,
    sphere: float,
    at_home: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        queries = _pad_vectors(batch["embedding"], pivots.shape[1] - 1)
        norms = np.linalg.norm(queries, axis=1)
        scores = queries @ pivots.T
        home_regions = scores.argmax(axis=1)
        if at_home:
            region_mask = home_regions[:, None] == np.arange(len(pivots))
        else:
            search_radii = compute_search_radii(
                batch["floor"].to_numpy(), norms, sphere
            )
            region_mask = (
                scores_to_distances(scores, norms[:, None], sphere) - radii
                <= search_radii[:, None]
            )
        regions = to_list_array(
            np.nonzero(region_mask)[1], lengths_to_offsets(region_mask.sum(axis=1))
        )
        lower_bounds = batch["floor"], batch["floor_id"]
        yield batch["query_no"], batch["vec_id"], _pack_matrix(
            queries
        ), *lower_bounds, home_regions, regions


def _search_tree(sphere: float, k: int, pages: pa.Table, visits: pa.Table) -> Columns:
    top_k = TopKNeighbours(
        k, *(visits[name].to_numpy() for name in ("query_id", "floor", "floor_id"))
    )
    if visits.num_rows:
        metric_tree.search(
            _read_pages(pages), _unpack_matrix(visits["vector"]), sphere, top_k
        )
    query_indices, ids, scores = top_k.best()
    return (
        visits["query_no"].take(query_indices),
        visits["query_id"].take(query_indices),
        ids,
        scores,
    )


def _read_pages(rows: pa.Table) -> list[Page]:
    rows = rows.sort_by("page")
    refs, offsets = unpack(rows["refs"], "<i8")
    vectors, radii, parent_distances = (
        unpack(rows[name], "<f8")[0] for name in Page._fields[2:]
    )
    vectors = vectors.reshape(len(refs), -1)
    return [
        Page(
            is_leaf,
            refs[start:end],
            vectors[start:end],
            radii[start:end],
            parent_distances[start:end],
        )
        for is_leaf, (start, end) in zip(rows["leaf"].to_pylist(), pairwise(offsets))
    ]
