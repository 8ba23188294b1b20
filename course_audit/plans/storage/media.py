"""Find media files that should be streamed, and other files that exceed the download size threshold."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import CONTENT_ROOT
from course_audit.functions.courses import in_term
from course_audit.functions.files import (
    exceeds_mb,
    extract_child_folder,
    has_extension,
    is_too_large,
    size_mb,
)
from course_audit.functions.urls import extract_linked_path, managed_file_id
from course_audit.operators.frames import create_small_df
from course_audit.operators.joins import anti_join, skew_join
from course_audit.plans.links.extraction import get_classified_item_links
from course_audit.plans.links.file_links import is_file_hardlink
from course_audit.plans.storage.files import live_files, live_paths
from course_audit.policy import DEFAULT_TERM, MEGABYTE, Policy
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import materialize


def media_named_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return every path whose file name has a media extension, regardless of size."""
    site = open_site(spark, source)
    return site.paths.filter(
        has_extension(F.col("file_name"), site.policy.media.extensions)
    )


def _is_reported(policy: Policy, term: str | None = None) -> Column:
    in_course_folder = in_term(
        F.col("full_path"), term, policy.courses, under=CONTENT_ROOT + "/"
    )
    return in_course_folder & is_too_large(
        F.col("file_name"), F.col("file_size"), policy.media
    )


def oversized_paths(
    spark: SparkSession, source: Source, term: str | None = None
) -> DataFrame:
    """Return the course folder paths of live files that exceed the site's size limits, optionally for one term."""
    site = open_site(spark, source).for_term(term)
    return live_paths(spark, site).filter(_is_reported(site.policy, term))


def media_files(
    spark: SparkSession, source: Source, term: str | None = DEFAULT_TERM
) -> DataFrame:
    """Build the media report: one row per oversized path, whether or not anything links to the file."""
    return oversized_paths(spark, source, term).select(
        F.col("full_path").alias("file_path"),
        "file_name",
        size_mb(F.col("file_size")).alias("size_mb"),
        "mime_type",
    )


def large_file_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return oversized files across all terms, deduplicated to one row per file and path."""
    return (
        oversized_paths(spark, source)
        .select("file_id", "full_path", "file_size", "mime_type")
        .distinct()
    )


def media_threshold_sweep(
    spark: SparkSession,
    source: Source,
    thresholds: Sequence[int] = (10, 25, 50, 100, 250, 1000),
) -> DataFrame:
    """Compute the size of the all-terms media report at each threshold, with and without mp4 as a media format.

    Path counts are aggregated once per file and extension category, then reused for every parameter combination.
    """
    site = open_site(spark, source)
    rules = site.policy.media
    name = F.col("file_name")
    size = F.col("file_size")
    thresholds = sorted(set(thresholds))
    path_counts = (
        site.paths.filter(F.col("full_path").startswith(CONTENT_ROOT + "/"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("paths"),
            F.count_if(has_extension(name, rules.extensions)).alias("media_paths"),
            F.count_if(has_extension(name, (*rules.extensions, "mp4"))).alias(
                "media_or_mp4_paths"
            ),
        )
    )
    files = live_files(spark, site).filter(
        exceeds_mb(size, min(rules.media_floor_mb, *thresholds))
    )
    reported_path_count = (
        F.when(size > F.col("mb_threshold").cast("long") * MEGABYTE, F.col("paths"))
        .when(~exceeds_mb(size, rules.media_floor_mb), 0)
        .when(F.col("with_mp4"), F.col("media_or_mp4_paths"))
        .otherwise(F.col("media_paths"))
    )
    totals = (
        path_counts.join(files, "file_id")
        .withColumn("mb_threshold", F.explode(F.lit(thresholds)))
        .withColumn("with_mp4", F.explode(F.lit([False, True])))
        .filter(reported_path_count > 0)
        .groupBy("mb_threshold", "with_mp4")
        .agg(
            F.sum(reported_path_count).alias("row_count"),
            F.count("*").alias("file_count"),
            F.sum(size).alias("total_bytes"),
        )
    )
    param_grid = create_small_df(
        spark, product(thresholds, (False, True)), "mb_threshold int, with_mp4 boolean"
    )
    return param_grid.join(totals, param_grid.columns, "left").fillna(0)


def unreferenced_media_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the files in the all-terms media report that no content links to or attaches, with their first path."""
    site = open_site(spark, source)
    # A file may be referenced through any of its paths, including paths that are not in the report.
    min_size_mb = min(site.policy.media.media_floor_mb, site.policy.media.mb_threshold)
    paths = materialize(
        live_paths(spark, site).filter(exceeds_mb(F.col("file_size"), min_size_mb))
    )
    reported_files = (
        paths.filter(_is_reported(site.policy))
        .groupBy("file_id", "file_size")
        .agg(F.min("full_path").alias("full_path"))
    )
    referenced_files = _find_linked_files(site, paths).unionByName(
        _find_attached_files(site, paths)
    )
    return anti_join(reported_files, referenced_files, "file_id")


def _find_linked_files(site: Site, paths: DataFrame) -> DataFrame:
    """Return the `file_id`s referenced by a managed link, or by a hard link to one of `paths`."""
    is_managed = F.col("rule") == "managed_file"
    url = F.col("url")
    link_targets = (
        get_classified_item_links(site)
        .filter(is_managed | is_file_hardlink())
        .select(
            F.when(is_managed, managed_file_id(url)).alias("named_id"),
            F.when(~is_managed, extract_linked_path(url)).alias("target_path"),
        )
        .distinct()
    )
    path_lookup = paths.select(
        "file_id", F.lower("full_path").alias("target_path")
    ).distinct()
    return skew_join(link_targets, path_lookup, "target_path", "left").select(
        F.coalesce("named_id", "file_id").alias("file_id")
    )


def _find_attached_files(site: Site, paths: DataFrame) -> DataFrame:
    """Return the `file_id`s in `paths` that are in a course's folder and match one of its attachment names.

    Attachments have no foreign key to the file store, so they can only be matched by name.
    """
    attachments = skew_join(
        skew_join(site.item_attachments, site.attachments, "file_pk1"),
        site.items,
        "item_pk1",
    )
    attachment_names = (
        skew_join(attachments, site.courses, "course_pk1")
        .selectExpr("course_id", "link_name AS file_name")
        .distinct()
    )
    course_paths = paths.withColumn(
        "course_id", extract_child_folder(F.col("full_path"), CONTENT_ROOT)
    )
    return skew_join(
        course_paths, attachment_names, ["course_id", "file_name"], "left_semi"
    ).select("file_id")
