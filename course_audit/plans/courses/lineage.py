"""Course copy lineage, inferred from the files that courses share.

Copying a course duplicates its files under new ids, so files are matched on name, size and MIME type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import CONTENT_ROOT
from course_audit.functions.files import extract_child_folder
from course_audit.operators.frames import union_all
from course_audit.operators.hierarchy import resolve_roots
from course_audit.operators.joins import fan_out, skew_join
from course_audit.operators.overlaps import (
    find_best_earlier_overlap,
    set_digest,
    compute_overlap_weights,
)
from course_audit.plans.links.course_graph import cross_course_links
from course_audit.plans.storage.files import live_paths
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import materialize


def course_copy_lineage(
    spark: SparkSession, source: Source, popular_from: int = 32
) -> DataFrame:
    """Return each course's likely source and its master copy, where one hard link fix covers all later copies.

    The source is the earlier course with the most shared files. Ties are broken by the highest link
    count, then by the earliest course. Courses without a creation date sort last.

    Only rare files are self-joined to pair courses. A file in at least `popular_from` courses, such
    as a template, is popular. Courses with identical popular files share a profile, and
    `find_best_earlier_overlap` searches the profiles without comparing all pairs. The threshold
    affects performance only, never the result.
    """
    site = open_site(spark, source)
    courses = site.courses.select(
        "course_id",
        F.struct(
            F.isnull("date_created").alias("undated"), "date_created", "course_pk1"
        ).alias("course"),
    )
    course_files = materialize(_get_course_files(site, courses, popular_from))
    rare_files = course_files.filter("NOT popular").drop("popular")
    popular_files = course_files.filter("popular").drop("popular")
    profiles = materialize(_build_file_profiles(popular_files))
    weighted_sets = materialize(_build_weighted_sets(popular_files, profiles))

    rare_file_pairs = fan_out(
        rare_files, rare_files.withColumnRenamed("course", "source"), "file"
    )
    candidate_dfs = [
        rare_file_pairs.selectExpr(
            "course", "source", "1L AS rare_files", "0L AS links"
        ),
        _count_cross_course_links(site, courses).selectExpr(
            "course", "source", "0L AS rare_files", "link_count AS links"
        ),
        _find_best_source_by_profile(profiles, weighted_sets).selectExpr(
            "course", "source", "0L AS rare_files", "0L AS links"
        ),
    ]
    candidates = (
        union_all(candidate_dfs)
        .filter("source < course")
        .groupBy("course", "source")
        .agg(F.sum("rare_files").alias("rare_files"), F.sum("links").alias("links"))
    )
    candidates = skew_join(candidates, profiles, "course", "left")
    candidates = materialize(
        skew_join(candidates, profiles.toDF("source", "other"), "source", "left")
    )
    shared_count = F.col("rare_files") + F.coalesce("shared", F.lit(0))
    best_sources = (
        skew_join(
            candidates,
            compute_overlap_weights(candidates.select("owner", "other"), weighted_sets),
            ["owner", "other"],
            "left",
        )
        .filter(shared_count > 0)
        .groupBy("course.course_pk1")
        .agg(
            F.min_by(
                "source.course_pk1", F.struct(-shared_count, -F.col("links"), "source")
            ).alias("source_pk1"),
            F.max(shared_count).alias("shared_files"),
        )
    )
    course_ids = site.courses.select("course_pk1", "course_id")
    lineage = materialize(
        course_ids.join(best_sources, "course_pk1", "left").fillna(0, "shared_files")
    )
    masters = resolve_roots(
        lineage.selectExpr("course_pk1 AS node", "source_pk1 AS parent")
    )
    return (
        skew_join(
            lineage,
            course_ids.toDF("source_pk1", "source_course_id"),
            "source_pk1",
            "left",
        )
        .join(masters.toDF("course_pk1", "master_pk1", "generation"), "course_pk1")
        .select(
            "course_pk1",
            "course_id",
            "source_pk1",
            "source_course_id",
            "shared_files",
            "master_pk1",
            "generation",
        )
    )


def _get_course_files(site: Site, courses: DataFrame, popular_from: int) -> DataFrame:
    """Return one row per `course` and distinct `file` in its folder, with a `popular` flag."""
    content_files = (
        live_paths(site.spark, site)
        .filter(
            F.col("full_path").startswith(CONTENT_ROOT + "/")
            & F.isnotnull("file_name")
            & (F.col("file_size") > 0)
        )
        .select(
            extract_child_folder(F.col("full_path"), CONTENT_ROOT).alias("course_id"),
            F.struct("file_name", "file_size", "mime_type").alias("file"),
        )
    )
    course_files = materialize(
        skew_join(content_files.distinct(), courses, "course_id").select(
            "file", "course"
        )
    )
    return skew_join(
        course_files,
        course_files.groupBy("file").agg(
            (F.count("*") >= popular_from).alias("popular")
        ),
        "file",
    )


def _build_file_profiles(popular_files: DataFrame) -> DataFrame:
    """Map each `course` with popular files to its profile's `owner`, the earliest course with the same set of them."""
    digests = popular_files.groupBy("course").agg(set_digest("file").alias("profile"))
    owners = digests.groupBy("profile").agg(F.min("course").alias("owner"))
    return skew_join(digests, owners, "profile").select("course", "owner")


def _build_weighted_sets(popular_files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Convert profiles to weighted sets. Files that always co-occur form one `element`, with their count as `weight`."""
    owner_files = skew_join(popular_files, profiles.filter("course = owner"), "course")
    file_elements = owner_files.groupBy("file").agg(
        set_digest("owner").alias("element")
    )
    return (
        skew_join(owner_files, file_elements, "file")
        .groupBy("owner", "element")
        .agg(F.count("*").alias("weight"))
    )


def _find_best_source_by_profile(
    profiles: DataFrame, weighted_sets: DataFrame
) -> DataFrame:
    """For each `course`, find the earlier `source` sharing the most popular files. Ties go to the earliest."""
    queries = profiles.withColumn("inclusive", F.col("course") != F.col("owner"))
    best_matches = find_best_earlier_overlap(
        materialize(queries.select("owner", "inclusive").distinct()), weighted_sets
    )
    return skew_join(queries, best_matches, ["owner", "inclusive"]).selectExpr(
        "course", "other AS source"
    )


def _count_cross_course_links(site: Site, courses: DataFrame) -> DataFrame:
    """Return the `link_count` from each `course` to each `source` whose files it links to."""
    course_lookup = courses.select(F.lower("course_id"), "course")
    outgoing_links = skew_join(
        cross_course_links(site.spark, site),
        course_lookup.toDF("from_course", "course"),
        "from_course",
    )
    return skew_join(
        outgoing_links, course_lookup.toDF("to_course", "source"), "to_course"
    )
