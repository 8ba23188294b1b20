"""Content hierarchy audits: item paths, effective visibility, subtree totals and structural defects.

All traversals follow `parent_pk1` to any depth and across courses, and stop at a missing parent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import YES
from course_audit.functions.text import breadcrumb, byte_length, replace_labels
from course_audit.operators.ancestry import (
    AncestorIndex,
    chains,
    has_cycle,
    with_values,
)
from course_audit.operators.frames import ensure_parallelism
from course_audit.operators.hierarchy import (
    explode_ancestor_chains,
    find_ancestors,
    resolve_roots,
    find_cycle_nodes,
    filter_internal_nodes,
    with_hierarchy_position,
)
from course_audit.operators.joins import semi_join, skew_join
from course_audit.operators.links import find_first_hardlinks, with_links
from course_audit.operators.rollups import compute_subtree_totals
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import materialize

_ITEM_TO_NODE_COLUMNS = {"item_pk1": "node", "parent_pk1": "parent"}
_NODE_TO_ITEM_COLUMNS = {
    "node": "item_pk1",
    "parent": "parent_pk1",
    "root": "root_pk1",
    "ancestor": "ancestor_pk1",
}


def display_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Return every item with its parent and its display title, in which label keys are replaced by their text."""
    site = open_site(spark, source)
    title = replace_labels(F.col("title"), site.policy.content.labels)
    return site.items.select("item_pk1", "parent_pk1", title.alias("display_title"))


def _get_item_edges(site: Site) -> DataFrame:
    return site.items.selectExpr("item_pk1 AS node", "parent_pk1 AS parent")


def get_folder_edges(site: Site) -> DataFrame:
    """Return the items that have children, as a forest of `node` and `parent` edges."""
    return filter_internal_nodes(_get_item_edges(site))


def _get_traversal_edges(site: Site) -> DataFrame:
    """Return the edges to traverse, dropping leaves unless all partitions can be read in one wave of tasks.

    A traversal scans the edges once per level, so dropping leaves pays off on large inputs. Filtering them
    shuffles every item, so the folder edges are materialized and reused across iterations.
    """
    edges = _get_item_edges(site)
    is_large = edges.rdd.getNumPartitions() > site.spark.sparkContext.defaultParallelism
    return materialize(filter_internal_nodes(edges)) if is_large else edges


def _find_ancestor_index(site: Site) -> AncestorIndex | None:
    index_folder = site.content_index_folder()
    if index_folder and site.has_one_term and site.store.borrows:
        return AncestorIndex.find_part(
            site.spark, site.store.term_indexes_folder, site.store.term
        )
    return AncestorIndex.find(site.spark, index_folder) if index_folder else None


def get_folder_chains(site: Site, seeds: DataFrame) -> DataFrame:
    """Return the ancestor chain of each folder `node` in `seeds`, from the site's stored index or else by traversal."""
    index = _find_ancestor_index(site)
    return index.chains(seeds) if index else chains(_get_traversal_edges(site), seeds)


def _build_folder_breadcrumbs(site: Site) -> DataFrame:
    return resolve_roots(
        filter_internal_nodes(
            display_titles(site.spark, site).toDF("node", "parent", "label")
        )
    )


def with_ancestry(site: Site, df: DataFrame) -> DataFrame:
    """Add `ancestor_pk1s` (nearest first), `breadcrumb` and `chain_end` to rows with `item_pk1` and `parent_pk1`.

    `chain_end` is `top`, `missing_parent` or `cycle`; the breadcrumb is null for a cycle.
    Ancestor keys come from the site's stored index, or else from a traversal that starts at the rows'
    parents. Titles are then looked up for those keys only.
    """
    df = materialize(df)
    parent_chains = get_folder_chains(site, df.selectExpr("parent_pk1 AS node"))
    chains_with_titles = with_values(
        parent_chains,
        display_titles(site.spark, site).selectExpr(
            "item_pk1 AS node", "display_title AS value"
        ),
    )

    last_parent = F.when(F.isnull("keys"), F.col("parent_pk1")).otherwise(
        F.col("last_parent")
    )
    chain_end = (
        F.when(has_cycle(), "cycle")
        .when(last_parent.isNull(), "top")
        .otherwise("missing_parent")
    )
    # Both sides are shuffled before their sizes are known, so a runtime switch to broadcast would only add a step.
    return skew_join(
        df,
        chains_with_titles.withColumnRenamed("node", "parent_pk1").hint("merge"),
        "parent_pk1",
        "left",
    ).select(
        *df.columns,
        # Exclude the item itself, which appears among its parent's ancestors when it is in a cycle.
        F.array_remove(F.coalesce("keys", F.array()), F.col("item_pk1")).alias(
            "ancestor_pk1s"
        ),
        F.when(
            ~has_cycle(), breadcrumb(F.reverse(F.coalesce("values", F.array())))
        ).alias("breadcrumb"),
        chain_end.alias("chain_end"),
    )


def content_breadcrumbs(spark: SparkSession, source: Source) -> DataFrame:
    """Return every item's root, depth and breadcrumb. All three are null for items in or below a cycle."""
    site = open_site(spark, source)
    positions = with_hierarchy_position(
        _get_item_edges(site), site.shared(_build_folder_breadcrumbs)
    ).withColumnsRenamed(_NODE_TO_ITEM_COLUMNS)
    return positions.select(
        "item_pk1", "root_pk1", "depth", breadcrumb(F.col("trail")).alias("breadcrumb")
    )


def folder_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return every item that has children, with its root and its `path` of titles, including its own."""
    folders = (
        open_site(spark, source)
        .shared(_build_folder_breadcrumbs)
        .withColumnsRenamed(_NODE_TO_ITEM_COLUMNS)
    )
    return folders.select(
        "item_pk1", "root_pk1", "depth", breadcrumb(F.col("trail")).alias("path")
    )


def folder_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Pair every item that has children with itself and with each of its ancestors."""
    site = open_site(spark, source)
    index = _find_ancestor_index(site)
    return (
        explode_ancestor_chains(index.chains())
        if index
        else find_ancestors(get_folder_edges(site))
    ).withColumnsRenamed(_NODE_TO_ITEM_COLUMNS)


def content_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Pair every item with itself, at `distance` 0, and once with each of its ancestors."""
    site = open_site(spark, source)
    parent_ancestors = folder_ancestors(spark, site).withColumnRenamed(
        "item_pk1", "parent_pk1"
    )
    # Exclude the item itself, which appears among its parent's ancestors when it is in a cycle.
    ancestors = skew_join(site.items, parent_ancestors, "parent_pk1").filter(
        F.col("ancestor_pk1") != F.col("item_pk1")
    )
    return site.items.selectExpr(
        "item_pk1", "item_pk1 AS ancestor_pk1", "0 AS distance"
    ).unionByName(
        ancestors.selectExpr("item_pk1", "ancestor_pk1", "distance + 1 AS distance")
    )


def content_tree_defects(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per item and defect: `missing_parent`, `other_course`, `on_cycle` or `below_cycle`."""
    site = open_site(spark, source)
    edges = site.items.select(
        "item_pk1", "parent_pk1", "course_pk1"
    ).withColumnsRenamed(_ITEM_TO_NODE_COLUMNS)

    parents = edges.selectExpr(
        "node AS parent", "course_pk1 AS parent_course", "true AS found"
    )
    parent_defect = F.when(F.col("found").isNull(), "missing_parent").when(
        F.col("parent_course") != F.col("course_pk1"), "other_course"
    )
    items_with_parents = skew_join(
        edges.filter(F.col("parent").isNotNull()), parents, "parent", "left"
    )

    rootless_folders = (
        resolve_roots(filter_internal_nodes(edges))
        .filter(F.col("root").isNull())
        .select(F.col("node").alias("parent"))
    )
    rootless_items = semi_join(edges, rootless_folders, "parent")
    cycle_nodes = find_cycle_nodes(rootless_items).withColumn(
        "defect", F.lit("on_cycle")
    )
    cycle_defects = rootless_items.join(cycle_nodes, "node", "left").fillna(
        "below_cycle", "defect"
    )

    defects = items_with_parents.withColumn("defect", parent_defect).unionByName(
        cycle_defects, allowMissingColumns=True
    )
    return (
        defects.filter(F.col("defect").isNotNull())
        .withColumnsRenamed(_NODE_TO_ITEM_COLUMNS)
        .select("item_pk1", "defect", "parent_pk1", "course_pk1")
    )


def content_effective_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether each item is visible to students and, if not, its nearest hidden ancestor, itself included."""
    site = open_site(spark, source)
    is_available = F.col("available").eqNullSafe(YES)
    # Detaching each hidden item from its parent makes it the root of the subtree that it hides.
    forest = site.items.select(
        F.col("item_pk1").alias("node"),
        F.when(is_available, F.col("parent_pk1")).alias("parent"),
        F.when(~is_available, F.col("item_pk1")).alias("key_if_hidden"),
    )
    folder_roots = resolve_roots(
        filter_internal_nodes(forest), root_by="key_if_hidden"
    ).selectExpr("node AS parent", "root")
    hidden_by = F.coalesce("key_if_hidden", "root")
    return skew_join(forest, folder_roots, "parent", "left").select(
        F.col("node").alias("item_pk1"),
        hidden_by.isNull().alias("visible"),
        hidden_by.alias("hidden_by_pk1"),
    )


def content_subtree_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each non-leaf item's height and its descendants' count, count with hard links, and total body bytes."""
    site = open_site(spark, source)
    folders = site.items.selectExpr(
        "parent_pk1 AS item_pk1", "true AS is_folder"
    ).distinct()
    items_with_size = ensure_parallelism(site.items).withColumn(
        "body_bytes", byte_length(F.col("body"))
    )
    items = find_first_hardlinks(
        with_links(items_with_size), site.policy.links, keep_clean=True
    ).join(folders, "item_pk1", "left")

    # Pre-aggregate each folder with its leaf children before rolling totals up the hierarchy.
    is_folder = F.col("is_folder").isNotNull()
    partial_totals = items.groupBy(
        F.when(is_folder, F.col("item_pk1"))
        .otherwise(F.col("parent_pk1"))
        .alias("node")
    ).agg(
        F.bool_or(is_folder).alias("exists"),
        F.max(F.when(is_folder, F.col("parent_pk1"))).alias("parent"),
        F.max((~is_folder).cast("int")).alias("height"),
        F.count("*").alias("items"),
        F.count("hardlink").alias("flagged"),
        F.sum("body_bytes").alias("bytes"),
        F.count(F.when(is_folder, F.col("hardlink"))).alias("own_flagged"),
        F.sum(F.when(is_folder, F.col("body_bytes"))).alias("own_bytes"),
    )
    totals = compute_subtree_totals(
        partial_totals.filter(F.col("exists")), ["items", "flagged", "bytes"]
    )
    return totals.filter(F.col("items") > 1).selectExpr(
        "node AS item_pk1",
        "items - 1 AS descendant_count",
        "flagged - own_flagged AS hardlink_items",
        "bytes - own_bytes AS body_bytes",
        "height",
    )
