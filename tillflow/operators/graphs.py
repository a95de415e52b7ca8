"""Graph algorithms on edge lists with ``source`` and ``target`` columns.

Every iteration is checkpointed to shared storage, so query plans stay short and losing an executor
costs at most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.operators.joins import null_safe_left_join, count_by
from tillflow.operators.layout import cached, materialize, estimate_task_count


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    links_per_shard: int = 10_000,
) -> DataFrame:
    """Compute PageRank, returning ``node``, ``in_degree`` and ``score`` for every node.

    Edges are deduplicated. Dangling nodes distribute their score evenly across all nodes, so the
    scores sum to 1. Edges are partitioned once, by source and shard, and each iteration shuffles
    only scores. Sources with a high out-degree are split across multiple shards.
    """
    spark = edges.sparkSession
    with filesystem.scratch_folder(spark, "page-rank") as scratch_dir:
        edges = materialize(edges.select("source", "target").distinct(), scratch_dir)
        nodes = materialize(_compute_degrees(edges), scratch_dir)
        node_count = max(nodes.count(), 1)
        num_shards = F.ceil(F.col("out_degree") / links_per_shard)
        out_degrees = nodes.select(F.col("node").alias("source"), "out_degree")
        sharded_edges = (
            null_safe_left_join(edges, out_degrees, ["source"])
            .select(
                "source",
                F.pmod(F.xxhash64("target"), num_shards).alias("shard"),
                "target",
            )
            .repartition(estimate_task_count(edges), "source", "shard")
            .sortWithinPartitions("source", "shard")
        )
        ranks = nodes.withColumn("score", F.lit(1 / node_count))
        with cached(sharded_edges):
            for iteration in range(1, iterations + 1):
                source_contribs = ranks.where("out_degree > 0").select(
                    F.col("node").alias("source"),
                    F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
                    (F.col("score") / F.col("out_degree")).alias("share"),
                )
                contribs = sharded_edges.join(source_contribs, ["source", "shard"])
                ranks = _update_ranks(ranks, contribs, node_count, damping)
                ranks = (
                    materialize(ranks, scratch_dir) if iteration < iterations else ranks
                )
            return materialize(ranks.select("node", "in_degree", "score"))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot([], ["source", "target"], "side", "node")
    return endpoints.groupBy("node").agg(
        F.count_if(F.col("side") == "source").alias("out_degree"),
        F.count_if(F.col("side") == "target").alias("in_degree"),
    )


def _update_ranks(
    ranks: DataFrame, contribs: DataFrame, node_count: int, damping: float
) -> DataFrame:
    dangling_mass = (
        ranks.where("out_degree = 0")
        .agg(F.coalesce(F.sum("score"), F.lit(0.0)))
        .scalar()
    )
    incoming = contribs.select(F.col("target").alias("node"), "share")
    total_contrib = F.coalesce("received", F.lit(0.0)) + dangling_mass / node_count
    return (
        ranks.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("out_degree").alias("out_degree"),
            F.max("in_degree").alias("in_degree"),
            F.sum("share").alias("received"),
        )
        .withColumn("score", (1 - damping) / node_count + damping * total_contrib)
        .drop("received")
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting those root nodes.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, long chains shrink geometrically,
    and a node's adjacency list is never collected in one task.
    """
    edges = input_edges.where("source != target").select(
        F.greatest("source", "target").alias("child"),
        F.least("source", "target").alias("parent"),
    )
    with filesystem.scratch_folder(
        input_edges.sparkSession, "components"
    ) as scratch_dir:
        edges = materialize(edges.distinct(), scratch_dir)
        while not _is_forest_of_stars(edges):
            edges = materialize(_small_star(_large_star(edges)), scratch_dir)
        return materialize(edges.toDF("node", "component"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    degrees = _compute_degrees(edges.toDF("source", "target"))
    return degrees.where(
        "out_degree > 1 OR (out_degree = 1 AND in_degree > 0)"
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    min_parents = edges.groupBy("child").agg(F.min("parent")).toDF("parent", "least")
    joined = null_safe_left_join(edges, min_parents, ["parent"])
    return joined.select("child", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to the child's minimum parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = null_safe_left_join(edges, min_parents, ["child"])
    return joined.select(
        child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def find_cooccurrence_edges(baskets: DataFrame, scratch_dir: str) -> DataFrame:
    """Return edges connecting ``items`` that co-occur in baskets of at least two distinct owners.

    The edges yield the same connected components as the full set of such pairs, without
    enumerating the pairs in a large basket or the baskets of a popular item. Two items in two
    baskets form a 4-cycle in the bipartite basket-item graph. Following Chiba and Nishizeki,
    "Arboricity and Subgraph Listing Algorithms" (1985), each cycle is found from its
    highest-degree vertex, so the search only fans out through the lower-degree end of a
    basket-item edge. The result reads from tables under ``scratch_dir``.
    """
    unique_baskets = materialize(
        baskets.select("owner", F.sort_array(F.array_distinct("items")).alias("items"))
        .where(F.size("items") > 1)
        .groupBy("items")
        .agg(
            F.min("owner").alias("owner"),
            (F.min("owner") != F.max("owner")).alias("shared"),
        )
        .withColumn("basket", F.monotonically_increasing_id()),
        scratch_dir,
    )
    basket_items = unique_baskets.where("NOT shared").select(
        "basket",
        "owner",
        F.size("items").alias("size"),
        F.explode("items").alias("item"),
    )
    basket_items = null_safe_left_join(
        basket_items, count_by(basket_items, ["item"], "uses"), ["item"]
    )
    basket_items = materialize(basket_items.where("uses > 1"), scratch_dir)
    return (
        _build_star_edges(unique_baskets.where("shared"))
        .union(_find_cycle_edges_by_item(basket_items))
        .union(_find_cycle_edges_by_basket(basket_items))
    )


def _build_star_edges(itemsets: DataFrame) -> DataFrame:
    with_source = itemsets.select(F.array_min("items").alias("source"), "items")
    return with_source.select("source", F.explode("items").alias("target"))


def _find_cycle_edges_by_item(basket_items: DataFrame) -> DataFrame:
    has_lower_rank = F.expr("(other.uses, other.item) < (lead.uses, lead.item)")
    return (
        basket_items.where("uses >= size")
        .alias("lead")
        .join(basket_items.alias("other"), "basket")
        .where(has_lower_rank)
        .groupBy(
            F.col("lead.item").alias("source"), F.col("other.item").alias("target")
        )
        .agg((F.min("lead.owner") != F.max("lead.owner")).alias("shared"))
        .where("shared")
        .select("source", "target")
    )


def _find_cycle_edges_by_basket(basket_items: DataFrame) -> DataFrame:
    has_lower_rank = F.expr("(other.size, other.basket) < (lead.size, lead.basket)")
    # Drop items too frequent for any basket to outrank, which also keeps hot keys out of the join.
    rare_items = basket_items.where(
        F.col("uses") < basket_items.agg(F.max("size")).scalar()
    )
    common_items = (
        basket_items.where("uses < size")
        .alias("lead")
        .join(rare_items.alias("other"), "item")
        .where(has_lower_rank & (F.col("lead.owner") != F.col("other.owner")))
        .groupBy("lead.basket", "other.basket")
        .agg(F.collect_list("item").alias("items"))
    )
    return _build_star_edges(common_items.where(F.size("items") > 1))
