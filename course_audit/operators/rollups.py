"""Hierarchical sums over parent links, to any depth, without building every node-ancestor pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from course_audit.operators.ancestry import AncestorIndex
from course_audit.operators.hierarchy import (
    find_ancestors,
    compute_transitive_closure,
    find_cycle_nodes,
)
from course_audit.operators.joins import semi_join, anti_join, skew_join
from course_audit.workspace import materialize, materialize_flagged


def compute_subtree_totals(forest: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Return the forest's rows with each of `sum_cols` summed over the `node` and all its descendants.

    The input `height` is the height of the row's own content; the output `height` covers the whole subtree.
    Totals propagate up the segments of an `AncestorIndex`, with one join and one aggregation per level.
    """
    forest = materialize(forest)
    return forest.drop("height", *sum_cols).join(
        _aggregate_subtrees(forest, AncestorIndex.build(forest), sum_cols), "node"
    )


def _aggregate_subtrees(
    forest: DataFrame, index: AncestorIndex, sum_cols: Sequence[str]
) -> DataFrame:
    def aggregate_by_ancestor(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in sum_cols]
        height = F.max(F.col("height") + F.col("distance")).cast("int").alias("height")
        return df.groupBy(F.col("ancestor").alias("node")).agg(height, *sums)

    def propagate_totals(ancestor_index: AncestorIndex) -> DataFrame:
        totals = forest
        for level in reversed(range(len(ancestor_index.levels))):
            seeds = totals.selectExpr(
                "node AS ancestor", "0 AS distance", "height", *sum_cols
            )
            totals = aggregate_by_ancestor(ancestor_index.landings(seeds, level))
        return totals

    # A single segment lists each node of a cycle once, but consecutive segments could traverse the cycle again.
    if len(index.levels) == 1 or (cycle_nodes := find_cycle_nodes(forest)).isEmpty():
        return propagate_totals(index)
    acyclic_forest = anti_join(forest, cycle_nodes, "node").unionByName(
        cycle_nodes, allowMissingColumns=True
    )
    acyclic_totals = materialize(
        propagate_totals(
            AncestorIndex.build(materialize(acyclic_forest.select("node", "parent")))
        )
    )
    cycle_contributions = skew_join(
        find_ancestors(semi_join(forest, cycle_nodes, "node")), acyclic_totals, "node"
    )
    return anti_join(acyclic_totals, cycle_nodes, "node").unionByName(
        aggregate_by_ancestor(cycle_contributions)
    )


def compute_distinct_descendant_totals(
    graph: DataFrame, values: DataFrame
) -> DataFrame:
    """Sum the non-key columns of `values` over each `node` of a graph and its distinct descendants.

    A node may have several rows in `graph`, and so several parents, but it counts only once per ancestor.
    Detaching these shared nodes from their parents leaves a forest. Only the shared nodes are then paired
    with their ancestors to propagate their subtree totals. Both steps use the same index of that forest.
    """
    sum_cols = values.drop("node").columns
    graph = materialize(graph.select("node", "parent").distinct())
    is_shared = F.count("parent") > 1
    forest = graph.groupBy("node").agg(
        F.when(~is_shared, F.max("parent")).alias("parent"), is_shared.alias("shared")
    )
    forest = materialize(
        forest.join(values, "node", "left").withColumn("height", F.lit(0))
    )
    index = AncestorIndex.build(forest)
    subtree_totals = materialize(_aggregate_subtrees(forest, index, sum_cols))
    ancestor_pairs = _find_shared_node_ancestors(
        graph, forest.filter("shared").select("node"), index
    )
    # Avoid double counting: a node that is an ancestor of its own tree's root gets the whole tree's total from that root.
    own_totals = anti_join(
        subtree_totals,
        ancestor_pairs.filter("node = top").selectExpr("ancestor AS node"),
        "node",
    ).select("node", *sum_cols)
    shared_totals = skew_join(ancestor_pairs, subtree_totals, "node").selectExpr(
        "ancestor AS node", *sum_cols
    )
    return (
        own_totals.unionByName(shared_totals)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def _find_shared_node_ancestors(
    graph: DataFrame, shared_nodes: DataFrame, index: AncestorIndex
) -> DataFrame:
    """Pair each shared `node` with every `ancestor`. `top` is the root of the ancestor's tree, if that root is shared."""
    shared_edges = skew_join(graph, shared_nodes, "node", "left_semi")
    parent_chains = index.chains(shared_edges.selectExpr("parent AS node")).selectExpr(
        "node AS parent", "keys"
    )
    paths = skew_join(shared_edges, parent_chains, "parent").withColumn(
        "root", F.element_at("keys", -1)
    )
    paths = skew_join(
        paths, shared_nodes.selectExpr("node AS root", "node AS top"), "root", "left"
    )
    direct_pairs = paths.select(
        "node", "top", F.explode("keys").alias("ancestor")
    ).distinct()
    direct_pairs, has_nested = materialize_flagged(
        direct_pairs.withColumn("nested", F.isnotnull("top")), "nested"
    )
    if not has_nested:
        return direct_pairs
    shared_closure = compute_transitive_closure(
        direct_pairs.selectExpr("node", "top AS parent")
    ).selectExpr("node", "ancestor AS via")
    return materialize(
        skew_join(shared_closure, direct_pairs.withColumnRenamed("node", "via"), "via")
        .drop("via")
        .distinct()
    )
