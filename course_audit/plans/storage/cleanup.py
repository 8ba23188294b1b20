"""Find reclaimable storage. These plans only list candidates and never delete anything."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import TRASH, UPLOAD_ROOT
from course_audit.functions.files import course_folder, size_mb
from course_audit.operators.graphs import find_nearest_source
from course_audit.operators.joins import (
    semi_join,
    anti_join,
    skew_join,
    null_aware_anti_join,
)
from course_audit.operators.ranking import sort_deterministically
from course_audit.plans.courses.activity import get_course_staleness
from course_audit.policy import DEFAULT_AS_OF, MEGABYTE, STALE_AFTER_DAYS
from course_audit.sources.schemas import SourceError
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import materialize


def folder_entries(
    spark: SparkSession, source: Source, folder: str = UPLOAD_ROOT
) -> DataFrame:
    """Return a folder's direct children, or no rows if it is missing. Raise if multiple ids share its path."""
    paths = open_site(spark, source).paths
    matching_folders = paths.filter(
        (F.col("full_path") == folder) & F.col("file_id").isNotNull()
    )
    min_id, max_id = matching_folders.agg(F.min("file_id"), F.max("file_id")).first()
    if min_id != max_id:
        raise SourceError(
            f"several folders have the path {folder}, among them {min_id} and {max_id}"
        )
    return paths.filter(F.col("parent_id") == F.lit(min_id))


def orphaned_entries(
    spark: SparkSession, source: Source, root: str = UPLOAD_ROOT
) -> DataFrame:
    """Return the entries directly under `root` whose name matches no course id, with their sizes.

    The result is empty if any course id is null, since that course could own any entry. This is the
    safe behaviour for a list of deletion candidates.
    """
    site = open_site(spark, source)
    course_ids = site.courses.select(F.col("course_id").alias("file_name"))
    unmatched_entries = null_aware_anti_join(
        folder_entries(spark, site, root), course_ids, "file_name"
    )
    return skew_join(unmatched_entries, site.files, "file_id").select(
        "file_id", "file_name", "full_path", "file_size"
    )


def orphaned_folders(
    spark: SparkSession,
    source: Source,
    root: str = UPLOAD_ROOT,
    in_terabytes: bool | None = None,
) -> DataFrame:
    """Build the orphan report: upload folders of deleted courses, sorted by stored size descending.

    `in_terabytes` reports the size as whole megabytes divided by a million, for comparison
    with legacy spreadsheets that use that format. It defaults to the site's policy.
    """
    site = open_site(spark, source)
    in_terabytes = (
        site.policy.orphans.in_terabytes if in_terabytes is None else in_terabytes
    )
    size = F.expr(f"file_size DIV {MEGABYTE}") if in_terabytes else F.col("file_size")
    return sort_deterministically(
        orphaned_entries(spark, site, root), "file_size", descending=True
    ).select(
        F.col("file_name").alias("course_id"),
        size_mb(size).alias("size_mb"),
        F.col("full_path").alias("path"),
    )


def folder_ids(site: Site) -> DataFrame:
    """Return the distinct parent ids of all paths as `file_id`."""
    return site.paths.selectExpr("parent_id AS file_id").distinct()


def subfolders(site: Site) -> DataFrame:
    """Return `file_id` and `parent_id` for every path of a folder nested in another folder."""
    return semi_join(
        site.paths.select("file_id", "parent_id").dropna(),
        site.shared(folder_ids),
        "file_id",
    )


def orphan_contents(
    spark: SparkSession, source: Source, root: str = UPLOAD_ROOT
) -> DataFrame:
    """Return each orphaned folder and its descendants, with the nearest orphan and the `depth` below it.

    `filed_elsewhere` flags entries that also have a parent outside the orphaned trees and must not be deleted.
    """
    site = open_site(spark, source)
    edges = site.paths.filter(
        F.col("parent_id").isNotNull() & F.col("file_id").isNotNull()
    )
    orphans = orphaned_entries(spark, site, root).selectExpr("file_id AS node")
    # Traverse folders only. Files are far more numerous, so they are added with a single join at the end.
    edge_exprs = ("parent_id AS tail", "file_id AS head")
    reachable = find_nearest_source(
        site.shared(subfolders).selectExpr(*edge_exprs),
        orphans,
        edges.selectExpr(*edge_exprs),
    )
    candidates = materialize(
        reachable.selectExpr("node AS file_id", "source AS orphan_id", "steps AS depth")
    )
    descendant_edges = semi_join(
        edges, candidates.filter(F.col("depth") > 0), "file_id"
    )
    external_edges = anti_join(
        descendant_edges, candidates.selectExpr("file_id AS parent_id"), "parent_id"
    )
    return (
        candidates.join(
            external_edges.selectExpr("file_id", "true AS filed_elsewhere").distinct(),
            "file_id",
            "left",
        )
        .join(site.files.select("file_id", "file_size"), "file_id", "left")
        .select(*candidates.columns, "file_size", "filed_elsewhere")
        .fillna(False, "filed_elsewhere")
    )


def reclaimable_storage(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return the files whose space could be reclaimed, each with the first matching `reason`.

    The reasons, in order, are `trash`, `no_path`, `deleted_course` (all paths are in folders of deleted
    courses) and `stale_course` (all paths are in folders of deleted or stale courses).
    """
    site = open_site(spark, source)
    return _find_reclaimable_files(site, get_course_staleness(site, as_of, days))


def find_unowned_files(site: Site) -> DataFrame:
    """Return the rows of `reclaimable_storage` that don't depend on course staleness."""
    return _find_reclaimable_files(site, site.courses.withColumn("stale", F.lit(False)))


def _find_reclaimable_files(site: Site, courses: DataFrame) -> DataFrame:
    staleness = courses.groupBy("course_id").agg(F.bool_and("stale").alias("stale"))
    paths = skew_join(
        site.paths.withColumn("course_id", course_folder(F.col("full_path"))),
        staleness,
        "course_id",
        "left",
    )
    is_orphaned = F.col("course_id").isNotNull() & F.col("stale").isNull()
    file_flags = paths.groupBy("file_id").agg(
        F.bool_and(is_orphaned).alias("all_deleted"),
        F.bool_and(F.coalesce("stale", is_orphaned)).alias("all_unused"),
    )
    reason = (
        F.when(F.col("mime_type") == TRASH, "trash")
        .when(F.col("all_deleted").isNull(), "no_path")
        .when(F.col("all_deleted"), "deleted_course")
        .when(F.col("all_unused"), "stale_course")
    )
    return (
        site.files.filter(F.col("mime_type") != "")
        .join(file_flags, "file_id", "left")
        .select("file_id", reason.alias("reason"), "file_size")
        .dropna(subset="reason")
    )
