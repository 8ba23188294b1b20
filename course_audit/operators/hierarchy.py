"""Traverse parent links to any depth for all nodes at once, tolerating cycles and missing parents.

A full traversal multiplies the distance covered in each pass (pointer jumping), so the number of
passes is logarithmic in the depth. Only internal nodes (folders) need to be traversed; the far more
numerous leaves are attached with one join at the end. Inputs have the columns `node` and `parent`.
A parent without a row of its own ends a chain just as a null does. Traversals from a few seed nodes
are delegated to `ancestry`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from course_audit.operators.ancestry import (
    AncestorIndex,
    chains,
    has_cycle,
    with_values,
)
from course_audit.operators.frames import union_all
from course_audit.operators.joins import semi_join, skew_join
from course_audit.workspace import materialize

# Number of pointer jumps per pass over a forest, chosen so that two passes cover 36 levels.
JUMPS_PER_PASS = 5


def filter_internal_nodes(tree: DataFrame) -> DataFrame:
    """Return the rows of nodes that have at least one child."""
    return semi_join(tree, tree.select(F.col("parent").alias("node")), "node")


def resolve_roots(
    forest: DataFrame, root_by: str = "node", seeds: DataFrame | None = None
) -> DataFrame:
    """Return the `root` and `depth` of each `node`, or only of those in `seeds`. Both are null on or below a cycle.

    Each node has one row, and `root` is the root row's value in the column `root_by`. If the input
    has a `label` column, the result also has a `trail`: the labels from the root down to the node itself.
    """
    if seeds is not None:
        output_cols = {
            "root": F.element_at("values", -1)[root_by],
            "depth": F.size("keys") - 1,
        }
        output_cols |= (
            {"trail": F.reverse("values.label")} if "label" in forest.columns else {}
        )
        chains_df = with_values(
            chains(forest, seeds), forest.selectExpr("node", "struct(*) AS value")
        )
        return chains_df.select(
            "node",
            *(
                F.when(~has_cycle(), expr).alias(name)
                for name, expr in output_cols.items()
            ),
        )
    paths = _walk_to_roots(forest.withColumn("root", F.col(root_by)))
    return paths.select(
        "node",
        *(
            F.when(F.isnull("next"), F.col(name)).alias(name)
            for name in paths.columns[2:]
        ),
    )


def find_ancestors(forest: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Pair each `node` of a forest, or only those in `seeds`, with itself and once with each `ancestor`."""
    if seeds is None:
        chains_df = AncestorIndex.build(
            materialize(forest.select("node", "parent"))
        ).chains()
    else:
        chains_df = chains(forest, seeds)
    return explode_ancestor_chains(chains_df)


def explode_ancestor_chains(chains_df: DataFrame) -> DataFrame:
    """Explode chains into rows of `node`, `ancestor` and `distance`."""
    pairs = chains_df.select("node", F.posexplode("keys").alias("distance", "ancestor"))
    return pairs.select("node", "ancestor", "distance")


def _walk_to_roots(forest: DataFrame) -> DataFrame:
    """Traverse upwards from each node, returning the highest reached node's `root` value and its parent as `next`."""
    has_label = "label" in forest.columns
    reached_root = F.col("next").isNull()

    def needs_another_pass(paths: DataFrame, span: int) -> bool:
        # A chain longer than the span contains a node whose path only just fits within it (counting a missing
        # parent as one more node). If there is no such node, all remaining open paths lead into cycles.
        boundary_paths = paths.filter(reached_root & (F.col("depth") >= span - 2))
        return (
            not boundary_paths.isEmpty() and not paths.filter(~reached_root).isEmpty()
        )

    initial_exprs = [
        "node",
        "parent AS next",
        "root",
        "0 AS depth",
        *(["array(label) AS trail"] if has_label else []),
    ]
    paths, completed, span = (
        materialize(forest.selectExpr(*initial_exprs), narrow=not has_label),
        [],
        1,
    )
    while span == 1 or needs_another_pass(paths, span):
        known_paths = union_all([*completed, paths])
        completed.append(paths.filter(reached_root))
        paths = paths.filter(~reached_root)
        for _ in range(JUMPS_PER_PASS):
            paths = _jump_pointers(paths, known_paths, has_label)
        paths, span = materialize(paths, narrow=not has_label), span * (
            JUMPS_PER_PASS + 1
        )
    return union_all([*completed, paths])


def _jump_pointers(
    paths: DataFrame, known_paths: DataFrame, has_label: bool
) -> DataFrame:
    """Extend each open path with the known path that starts at its `next` node."""
    # A completed path joins on its own node, so that null pointers don't skew one partition.
    join_condition = F.expr(
        "coalesce(walk.next, walk.node) = above.node AND walk.next IS NOT NULL"
    )
    return (
        paths.alias("walk")
        .join(known_paths.alias("above"), join_condition, "left")
        .selectExpr(
            "walk.node",
            "above.next",
            "coalesce(above.root, walk.root) AS root",
            "walk.depth + coalesce(above.depth + 1, 0) AS depth",
            *(
                ["concat(coalesce(above.trail, array()), walk.trail) AS trail"]
                if has_label
                else []
            ),
        )
    )


def with_hierarchy_position(df: DataFrame, folders: DataFrame) -> DataFrame:
    """Add `root`, `depth` and the `trail` of ancestor labels to rows that have `node` and `parent` columns.

    `folders` is the output of `resolve_roots` for the forest's labelled internal nodes. The three new
    columns are null on or below a cycle.
    """
    positions = folders.select(
        F.col("node").alias("parent"),
        F.struct("root", (F.col("depth") + 1).alias("depth"), "trail").alias("place"),
    )
    root_position = F.struct(
        F.col("node").alias("root"), F.lit(0).alias("depth"), F.array().alias("trail")
    )
    joined = skew_join(df, positions, "parent", "left").withColumn(
        "place", F.coalesce("place", root_position)
    )
    return joined.select(*df.columns, "place.*")


def find_cycle_nodes(forest: DataFrame) -> DataFrame:
    """Return the `node`s of a forest that lie on a cycle.

    Following enough parent pointers from any node either terminates or enters a cycle, and every node of a
    cycle remains a pointer target. The set of targets stops shrinking exactly when only cycle nodes are left.
    """
    pointers = materialize(forest.select("node", "parent"))
    previous_count = 0
    while (node_count := pointers.count()) != previous_count:
        doubled = skew_join(
            filter_internal_nodes(pointers),
            pointers.toDF("parent", "further"),
            "parent",
        )
        pointers = materialize(doubled.selectExpr("node", "further AS parent"))
        previous_count = node_count
    return pointers.select("node")


def compute_transitive_closure(graph: DataFrame) -> DataFrame:
    """Like `find_ancestors`, but a node may have several rows, one per parent. Returns shortest distances.

    Each pass extends the pairs that are exactly `span` apart with the pairs known so far, and materializes
    only the new ones. A graph that turns out to be a forest uses the faster `find_ancestors`.
    """
    graph = materialize(graph.select("node", "parent").distinct())
    if graph.groupBy("node").count().filter("count > 1").isEmpty():
        return find_ancestors(graph)
    pairs = frontier = graph.filter("node != parent").selectExpr(
        "node", "parent AS ancestor", "1 AS distance"
    )
    span = 1
    while not frontier.isEmpty():
        new_pairs = materialize(
            skew_join(
                frontier.selectExpr("node", "ancestor AS via"),
                pairs.withColumnRenamed("node", "via"),
                "via",
            )
            .filter("node != ancestor")
            .groupBy("node", "ancestor")
            .agg((F.min("distance") + span).alias("distance"))
            .join(pairs, ["node", "ancestor"], "left_anti")
        )
        span *= 2
        pairs = pairs.unionByName(new_pairs)
        frontier = new_pairs.filter(F.col("distance") == span)
    self_pairs = graph.selectExpr(
        "node", "node AS ancestor", "0 AS distance"
    ).distinct()
    return self_pairs.unionByName(semi_join(pairs, self_pairs, "ancestor"))
