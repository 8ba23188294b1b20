"""Connected components and shortest paths for graphs stored as edge lists of `tail` and `head`."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from course_audit.operators.frames import union_all
from course_audit.operators.hierarchy import resolve_roots
from course_audit.operators.joins import anti_join, skew_join
from course_audit.workspace import materialize

# Number of hops `find_nearest_source` takes between materializations.
HOPS_PER_PASS = 4
# Number of passes after which it is worth building shortcut edges for long chains.
PASSES_BEFORE_SHORTCUTS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `leader`, the smallest node in its component. The leaders themselves are omitted.

    Edges are treated as undirected. Each pass links every node to its smallest neighbour and contracts
    the resulting trees to their roots. The number of remaining nodes at least halves every two passes,
    and no step collects a whole component, or all of a node's neighbours, in one task.
    """
    remaining_edges = _deduplicate_undirected_edges(edges)
    leaders = remaining_edges.toDF("node", "leader").limit(0)
    while not remaining_edges.isEmpty():
        forest = (
            _to_parent_links(remaining_edges, child="tail", parent="head")
            .groupBy("node")
            .agg(F.min("parent").alias("parent"))
        )
        merged = (
            resolve_roots(forest)
            .filter(F.col("depth") > 0)
            .select("node", F.col("root").alias("leader"))
        )
        leaders = _relabel_merged_nodes(leaders, "leader", merged).unionByName(merged)
        remaining_edges = _deduplicate_undirected_edges(
            _relabel_merged_nodes(
                _relabel_merged_nodes(remaining_edges, "tail", merged), "head", merged
            )
        )
    return leaders


def _deduplicate_undirected_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and return each edge once, directed from its larger to its smaller endpoint."""
    canonical_edges = edges.filter("tail != head").selectExpr(
        "greatest(tail, head) AS tail", "least(tail, head) AS head"
    )
    return materialize(canonical_edges.distinct(), narrow=True)


def _to_parent_links(edges: DataFrame, child: str, parent: str) -> DataFrame:
    """Convert edges to `node` and `parent` rows, and give each parent its own row with a null `parent`."""
    return edges.select(
        F.col(child).alias("node"), F.col(parent).alias("parent")
    ).unionByName(edges.select(F.col(parent).alias("node")), allowMissingColumns=True)


def _relabel_merged_nodes(df: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """Replace every merged node in `column` with its leader."""
    joined = skew_join(df, merged.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def find_nearest_source(
    edges: DataFrame, sources: DataFrame, last_edges: DataFrame | None = None
) -> DataFrame:
    """Return each `node` reachable from the `node`s in `sources`, with its nearest `source` and distance in `steps`.

    Ties go to the lowest source. The search is breadth-first, and each pass materializes only the
    nodes whose path is new or improved. If it takes many passes, shortcut edges are added to every
    unbranched chain, so that chain length no longer adds passes.

    A path may end with one of the `last_edges`. These are read once, whereas `edges` are read in every pass,
    so edges that lead to dead ends belong in `last_edges`.
    """
    sources = materialize(sources.select("node").distinct())
    weighted_edges = materialize(_to_unit_weight_edges(edges))
    frontier = sources.select(
        "node", F.lit(0).alias("steps"), F.col("node").alias("source")
    )
    visited = [frontier]
    not_improved = F.expr(
        "node = known_node AND (steps > known_steps OR steps = known_steps AND source >= known_source)"
    )
    for pass_number in count(1):
        candidate_paths = []
        for hop in range(1, HOPS_PER_PASS + 1):
            frontier = _expand_frontier(frontier, weighted_edges)
            candidate_paths.append(
                frontier.withColumn("unexplored", F.lit(hop == HOPS_PER_PASS))
            )
        known_paths = union_all(visited).toDF(
            "known_node", "known_steps", "known_source"
        )
        improved = materialize(
            _select_shortest_paths(union_all(candidate_paths)).join(
                known_paths, not_improved, "left_anti"
            )
        )
        visited.append(improved.drop("unexplored"))
        frontier = improved.filter("unexplored")
        if frontier.isEmpty():
            break
        if pass_number == PASSES_BEFORE_SHORTCUTS:
            weighted_edges = weighted_edges.unionByName(
                materialize(_build_shortcut_edges(weighted_edges, sources))
            )
            frontier = union_all(visited)
    if last_edges is not None:
        visited.append(
            _expand_frontier(union_all(visited), _to_unit_weight_edges(last_edges))
        )
    return _select_shortest_paths(union_all(visited))


def _to_unit_weight_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("tail") != F.col("head")).select(
        "tail", "head", F.lit(1).alias("length")
    )


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    # Spark infers this not-null filter only when another hop follows. Making it explicit gives every use of a hop
    # the same plan, so the hop is computed once.
    next_hops = skew_join(
        edges.filter(F.col("head").isNotNull()),
        frontier.withColumnRenamed("node", "tail"),
        "tail",
    )
    return _select_shortest_paths(
        next_hops.selectExpr("head AS node", "steps + length AS steps", "source")
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Return the minimum path for each node, comparing the columns after `node` in order."""
    return (
        paths.groupBy("node")
        .agg(F.min(F.struct(*paths.columns[1:])).alias("route"))
        .select("node", "route.*")
    )


def _build_shortcut_edges(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Build a direct edge to each node with a single predecessor, from the nearest upstream merge point or source."""
    incoming_edges = anti_join(edges, sources.toDF("head"), "head")
    sole_predecessor = F.when(F.min("parent") == F.max("parent"), F.min("parent"))
    chains = (
        _to_parent_links(incoming_edges, child="head", parent="tail")
        .groupBy("node")
        .agg(sole_predecessor.alias("parent"))
    )
    return (
        resolve_roots(chains)
        .filter(F.col("depth") > 1)
        .selectExpr("root AS tail", "node AS head", "depth AS length")
    )
