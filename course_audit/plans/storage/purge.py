"""Determine which unowned store entries are safe to delete, based on links from existing courses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.urls import extract_linked_path, managed_file_id
from course_audit.operators.graphs import find_nearest_source
from course_audit.operators.joins import semi_join, anti_join, skew_join, only
from course_audit.plans.links.extraction import get_classified_item_links
from course_audit.plans.links.file_links import is_file_hardlink
from course_audit.plans.storage.cleanup import (
    folder_ids,
    orphan_contents,
    find_unowned_files,
    subfolders,
)
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import materialize


def storage_purge_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return each deletion candidate with its action: `purged`, or `held` if it is still referenced.

    Candidates are files that are trashed, have no path or belong only to deleted courses, plus the contents
    of orphaned folders, excluding entries that also have a parent elsewhere and their descendants. A candidate
    is held if an item in an existing course links to it or to a descendant candidate, even if that item is hidden
    from students. `freed_bytes` counts only purged leaves, since a folder's size is the sum of its contents.
    """
    site = open_site(spark, source)
    # Reuse the folder tree for both traversals: down from the orphans and up from the referenced entries.
    cached_site = site.for_many_audits()
    unowned_files = materialize(find_unowned_files(site).select("file_id"))
    # distinct() lets the optimizer eliminate the join that looks up file sizes.
    orphan_entries = materialize(
        orphan_contents(spark, cached_site)
        .select("file_id", "filed_elsewhere")
        .distinct()
    )
    # Apart from the folder tree, later steps need only the paths of these entries.
    paths = materialize(
        only(
            site.paths.drop("file_name"),
            unowned_files.union(orphan_entries.select("file_id")),
            "file_id",
        )
    )
    edges = paths.select("file_id", "parent_id").dropna()
    candidates = materialize(
        unowned_files.union(
            _find_files_only_in_orphans(orphan_entries, edges)
        ).distinct()
    )
    reference_counts = materialize(_count_referencing_items(site, candidates, paths))
    folders = cached_site.shared(folder_ids).withColumn("is_folder", F.lit(True))

    upward_edges = (
        cached_site.shared(subfolders)
        .unionByName(semi_join(edges, reference_counts, "file_id"))
        .toDF("tail", "head")
    )
    held = find_nearest_source(
        upward_edges, reference_counts.selectExpr("file_id AS node")
    ).selectExpr("node AS file_id", "'held' AS action")
    is_purged_leaf = F.isnull("action") & F.isnull("is_folder")
    for lookup in (reference_counts, held, folders, site.files):
        candidates = candidates.join(lookup, "file_id", "left")
    return candidates.select(
        "file_id",
        F.coalesce("action", F.lit("purged")).alias("action"),
        "using_items",
        F.when(is_purged_leaf, F.col("file_size")).alias("freed_bytes"),
    ).fillna(0)


def _find_files_only_in_orphans(
    orphan_entries: DataFrame, edges: DataFrame
) -> DataFrame:
    orphan_edges = semi_join(
        edges, orphan_entries.selectExpr("file_id AS parent_id"), "parent_id"
    )
    retained = find_nearest_source(
        orphan_edges.selectExpr("parent_id AS tail", "file_id AS head"),
        orphan_entries.filter("filed_elsewhere").selectExpr("file_id AS node"),
    )
    return anti_join(
        orphan_entries.select("file_id"),
        retained.selectExpr("node AS file_id"),
        "file_id",
    )


def _count_referencing_items(
    site: Site, candidates: DataFrame, paths: DataFrame
) -> DataFrame:
    """Return `file_id` and the `using_items` count for candidates that existing courses link to by id or path."""
    url = F.col("url")
    link_targets = get_classified_item_links(site).select(
        "item_pk1",
        "course_pk1",
        F.when(F.col("rule") == "managed_file", managed_file_id(url)).alias("file_id"),
        F.when(is_file_hardlink(), extract_linked_path(url)).alias("path"),
    )
    links = materialize(
        semi_join(
            link_targets.dropna(how="all", subset=["file_id", "path"]),
            site.courses,
            "course_pk1",
        )
    )
    paths = (
        semi_join(paths, candidates, "file_id")
        .select("file_id", F.lower("full_path").alias("path"))
        .distinct()
    )
    id_matches = semi_join(links.select("file_id", "item_pk1"), candidates, "file_id")
    path_matches = skew_join(links.select("path", "item_pk1"), paths, "path").drop(
        "path"
    )
    return (
        id_matches.unionByName(path_matches)
        .groupBy("file_id")
        .agg(F.count_distinct("item_pk1").alias("using_items"))
    )
