"""Exact Jaccard similarity join on word shingles, using blocked matrix multiplication.

Intersection sizes are the cells of A times its transpose, where the incidence matrix A has a row
per document and a column per shingle. Bounds derived from set sizes prune almost all of that work:

1. Row blocks and column bands exchange counts to compute each shingle's document frequency.
2. Rows with too many unique shingles to match anything are pruned. Identical rows are deduplicated.
3. Prefix filtering: matching rows must share one of their few rarest shingles (Bayardo, Ma and
   Srikant, 2007). Joining on those makes the matrix block-diagonal, with one candidate group
   (``family``) per diagonal block.
4. Each group is multiplied in tiles of bounded size. A tile computes its overlaps, discards cells
   below their threshold, and emits a spanning forest of the matches instead of every pair.

A large group first multiplies only its diagonal tiles, each including the group's most typical row
(``leader``). Rows connected to the leader need no further comparison with each other, so a large
cluster of near duplicates takes linear time. Only the remaining rows are compared with the whole
group.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillflow import filesystem
from tillflow.llm.arrays import lengths_to_offsets, ranges, row_sums
from tillflow.llm.batches import (
    Columns,
    map_cogroups,
    map_groups,
    pack,
    compute_shard_count,
    spread,
    unpack,
)
from tillflow.llm.column_totals import MESSAGE_SCHEMA, Butterfly
from tillflow.llm.components import label_components, find_component_roots
from tillflow.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    semi_join_keys,
    anti_join_keys,
)
from tillflow.llm.incidence import Block, count_shared_shingles
from tillflow.operators.joins import null_safe_left_join, broadcast_if_small, count_by
from tillflow.operators.layout import materialize

_MATRIX_ROW_SCHEMA = (
    "doc_id long, key_id long, key_hash long, n_shingles long, node long, digest binary, "
    "oddity double, rarest array<long>, shingles binary"
)
_EDGE_SCHEMA = "source long, target long, settled boolean"
_SHINGLES_PER_TILE_ROW = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = 6 * 2**20,
    tile_rows: int = 1024,
    most_receivers: int = 8192,
) -> DataFrame:
    """Cluster documents into connected components of pairs with Jaccard index >= ``similarity``.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns each row's ``doc_id``, row key,
    ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``first`` (whether it has
    the cluster's smallest row key). Text that is null or has no words matches nothing. Rows with a
    null id match normally, but ``component_id`` is null only if the cluster has no other id.
    Repeated rows are treated as duplicates.

    ``block_bytes`` and ``tile_rows`` limit the work per task, and ``most_receivers`` limits how
    many messages a block's counts are split into. None of the three affects the result.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    with filesystem.scratch_folder(docs.sparkSession, "near-duplicates") as scratch_dir:
        matrix_rows = _build_matrix_rows(
            docs, shingle_words, threshold, block_bytes, most_receivers
        )
        matrix_rows = materialize(matrix_rows, scratch_dir)
        candidates = matrix_rows.where("oddity IS NOT NULL")
        shingle_sets = candidates.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.min(F.struct(*ROW_KEY, "doc_id")).alias("head"),
        )
        shingle_sets = materialize(shingle_sets, scratch_dir)
        canonical_nodes = broadcast_if_small(shingle_sets.select("node"))
        distinct_rows = candidates.join(canonical_nodes, "node", "left_semi")
        members = _find_candidate_groups(distinct_rows, tile_rows, scratch_dir)
        edges = _find_similarity_edges(members, threshold, tile_rows, scratch_dir)
        return materialize(
            _classes(matrix_rows, shingle_sets, label_components(edges, scratch_dir))
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by `cluster_near_duplicates`.

    All columns are preserved. Ties between rows with the same id and text are broken arbitrarily.
    Rows without words are always kept.
    """
    clusters = cluster_near_duplicates(docs, **options).where("n_shingles > 0")
    key_counts = count_by(clusters, [*ROW_KEY, "first"], "rows")
    duplicate_keys = materialize(key_counts.where("rows > 1 OR NOT first"))
    unique_docs = anti_join_keys(docs, duplicate_keys)
    tied_keys = duplicate_keys.where("first")
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_keys(docs, tied_keys).dropDuplicates(["doc_id", "text"])
    )


def _build_matrix_rows(
    docs: DataFrame, words: int, least: Fraction, block_bytes: int, most_receivers: int
) -> DataFrame:
    """Build one matrix row per document, storing shingles only for match candidates."""
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    n_blocks = compute_shard_count(docs, total_bytes, block_bytes)
    texts = select_keyed_texts(docs).withColumn(
        "block", F.pmod(F.hash(*ROW_KEY), n_blocks)
    )
    blocks = spread(texts, n_blocks, "block")
    exchange = Butterfly.between(n_blocks, most_receivers)
    messages = map_groups(
        blocks,
        ["block"],
        partial(_count_block_shingles, words, exchange),
        MESSAGE_SCHEMA,
    )
    replies = spread(exchange.replies(messages), n_blocks, "block")
    features_fn = partial(_compute_block_features, words, exchange, least)
    return map_cogroups(blocks, replies, ["block"], features_fn, _MATRIX_ROW_SCHEMA)


def _find_candidate_groups(
    distinct_rows: DataFrame, tile_rows: int, scratch_dir: str
) -> DataFrame:
    """Return rows sharing a prefix shingle, with their ``family``, ``leader`` and ``blocks`` count."""
    prefixes = distinct_rows.select(
        F.col("node").alias("source"), F.explode("rarest").alias("column")
    )
    min_nodes = prefixes.groupBy("column").agg(F.min("source").alias("target"))
    group_labels = label_components(
        null_safe_left_join(prefixes, min_nodes, ["column"]), scratch_dir
    ).toDF("node", "family")
    members = distinct_rows.select("node", "n_shingles", "oddity").join(
        group_labels, "node"
    )
    groups = members.groupBy("family").agg(
        F.min(F.struct("oddity", "node"))["node"].alias("leader"),
        _block_count(tile_rows).alias("blocks"),
    )
    members = materialize(
        null_safe_left_join(members.drop("oddity"), groups, ["family"]), scratch_dir
    )
    return distinct_rows.select("node", "shingles").join(
        broadcast_if_small(members), "node"
    )


def _block_count(tile_rows: int) -> Column:
    weight = F.greatest(F.count("*"), F.sum("n_shingles") / _SHINGLES_PER_TILE_ROW)
    return F.ceil(weight / tile_rows)


def _find_similarity_edges(
    members: DataFrame, least: Fraction, tile_rows: int, scratch_dir: str
) -> DataFrame:
    """Return a reduced edge set with the same connected components as the full similarity graph."""

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_col)

    def list_blocks(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    base_cols = ["family", "node", "shingles"]
    is_leader = F.col("node") == F.col("leader")
    tiles = F.explode(
        F.when(is_leader, list_blocks("blocks")).otherwise(
            F.array(assign_block("blocks"))
        )
    )
    diagonal = members.select(*base_cols, is_leader.alias("leads"), tiles.alias("tile"))
    edges = map_groups(
        diagonal, ["family", "tile"], partial(_match_diagonal_tile, least), _EDGE_SCHEMA
    )
    edges = materialize(edges, scratch_dir)

    large_groups = members.where("blocks > 1")
    unresolved_nodes = edges.where("NOT settled").select(F.col("source").alias("node"))
    unresolved_rows = materialize(
        large_groups.join(unresolved_nodes, "node", "left_semi"), scratch_dir
    )
    if unresolved_rows.isEmpty():
        return edges
    block_counts = materialize(
        unresolved_rows.groupBy("family").agg(_block_count(tile_rows).alias("open")),
        scratch_dir,
    )
    left = unresolved_rows.join(block_counts, "family").select(
        *base_cols,
        F.lit(True).alias("left"),
        assign_block("open").alias("i"),
        F.explode(list_blocks("blocks")).alias("j"),
    )
    right = large_groups.join(block_counts, "family").select(
        *base_cols, F.lit(False), F.explode(list_blocks("open")), assign_block("blocks")
    )
    match_fn = partial(_match_off_diagonal_tile, least)
    return edges.union(
        map_groups(left.union(right), ["family", "i", "j"], match_fn, _EDGE_SCHEMA)
    )


def _classes(
    matrix_rows: DataFrame, shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    shingle_sets = shingle_sets.join(components, "node", "left")
    shingle_sets = shingle_sets.withColumn("component", F.coalesce("component", "node"))
    min_keys = shingle_sets.groupBy("component").agg(F.min("head").alias("head"))
    min_keys = null_safe_left_join(
        shingle_sets.select("digest", "component"), min_keys, ["component"]
    )
    min_key = F.coalesce("head", F.struct(*ROW_KEY, "doc_id"))
    is_first = (min_key["key_id"] == F.col("key_id")) & (
        min_key["key_hash"] == F.col("key_hash")
    )
    return matrix_rows.join(min_keys, "digest", "left").select(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        min_key["doc_id"].alias("component_id"),
        is_first.alias("first"),
    )


def _count_block_shingles(words: int, exchange: Butterfly, texts: pa.Table) -> Columns:
    return exchange.send(
        texts["block"][0], Block.of_texts(texts["text"], words).columns
    )


def _compute_block_features(
    words: int, exchange: Butterfly, least: Fraction, texts: pa.Table, replies: pa.Table
) -> Columns:
    block = Block.of_texts(texts["text"], words)
    doc_freqs = exchange.totals(block.columns, replies)
    # A matching document can be missing at most this many of a row's shingles.
    max_missing = (
        block.sizes * (least.denominator - least.numerator) // least.denominator
    )
    n_singletons = row_sums(doc_freqs == 1, block.bounds)
    is_candidate = (n_singletons <= max_missing) & (block.sizes > 0)
    rarity_scores = [None] * len(texts)
    prefixes = [None] * len(texts)
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(block.bounds[row], block.bounds[row + 1])
        by_rarity = np.argsort(doc_freqs[row_slice], kind="stable")
        prefixes[row] = block.columns[row_slice][
            by_rarity[n_singletons[row] : max_missing[row] + 1]
        ].view(np.int64)
        rarity_scores[row] = np.mean(1 / doc_freqs[row_slice])
    output_sizes = block.sizes * is_candidate
    return (
        *texts.select(["doc_id", *ROW_KEY]).columns,
        block.sizes,
        (texts["block"][0].as_py() << 32) + np.arange(len(texts)),
        [
            xxh3_128_digest(block.columns[start:end])
            for start, end in pairwise(block.bounds.tolist())
        ],
        rarity_scores,
        prefixes,
        pack(
            block.columns[ranges(block.bounds[:-1], output_sizes)],
            lengths_to_offsets(output_sizes),
        ),
    )


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, least: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of pairs with Jaccard similarity >= ``least``."""
    left_block = Block(*unpack(left["shingles"], "<u8"))
    right_block = Block(*unpack(right["shingles"], "<u8"))
    scaled_min_overlap = least.numerator * (
        left_block.sizes[:, None] + right_block.sizes
    )
    return np.nonzero(
        count_shared_shingles(left_block, right_block)
        * (least.numerator + least.denominator)
        >= scaled_min_overlap
    )


def _match_diagonal_tile(least: Fraction, tile: pa.Table) -> Columns:
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    sources, targets = _find_similar_pairs(tile, tile, least)
    roots = find_component_roots(
        len(nodes), node_indices[sources], node_indices[targets]
    )
    return nodes, nodes[roots], roots == roots[node_indices[tile["leads"].to_numpy()]]


def _match_off_diagonal_tile(least: Fraction, tile: pa.Table) -> Columns:
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    is_left = tile["left"].to_numpy()
    sources, targets = _find_similar_pairs(
        tile.filter(is_left), tile.filter(~is_left), least
    )
    roots = find_component_roots(
        len(nodes), node_indices[is_left][sources], node_indices[~is_left][targets]
    )
    is_non_root = roots != np.arange(len(nodes))
    return (
        nodes[is_non_root],
        nodes[roots[is_non_root]],
        np.ones(is_non_root.sum(), bool),
    )
