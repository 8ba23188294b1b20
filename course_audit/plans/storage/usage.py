"""Storage usage reports. A file counts once in each total, even if it has multiple paths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import CONTENT_ROOT, UPLOAD_ROOT
from course_audit.functions.courses import term_label
from course_audit.functions.files import course_folder, extract_child_folder
from course_audit.functions.text import text_after
from course_audit.operators.joins import skew_join
from course_audit.operators.ranking import top_per_key
from course_audit.plans.storage.files import live_files, live_paths
from course_audit.sources.site import Source, open_site


def _is_under_root(root: str) -> Column:
    return F.col("full_path").startswith(root + "/")


def storage_by_course(spark: SparkSession, source: Source) -> DataFrame:
    """Return every course with the count and total bytes of live files in its content and upload folders."""
    site = open_site(spark, source)
    course_files = (
        site.paths.filter(_is_under_root(CONTENT_ROOT) | _is_under_root(UPLOAD_ROOT))
        .groupBy("file_id", course_folder(F.col("full_path")).alias("course_id"))
        .agg(
            F.bool_or(_is_under_root(CONTENT_ROOT)).alias("is_content"),
            F.bool_or(_is_under_root(UPLOAD_ROOT)).alias("is_upload"),
        )
    )
    totals = (
        skew_join(course_files, live_files(spark, site), "file_id")
        .groupBy("course_id")
        .agg(
            F.count_if("is_content").alias("content_files"),
            F.sum(F.when(F.col("is_content"), F.col("file_size"))).alias(
                "content_bytes"
            ),
            F.count_if("is_upload").alias("internal_files"),
            F.sum(F.when(F.col("is_upload"), F.col("file_size"))).alias(
                "internal_bytes"
            ),
            F.sum("file_size").alias("total_bytes"),
        )
    )
    return (
        skew_join(site.courses, totals, "course_id", "left")
        .select("course_pk1", *totals.columns)
        .fillna(0)
    )


def storage_by_term_and_type(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate live course content by term and MIME type. A null in either column marks a subtotal over that column."""
    site = open_site(spark, source)
    term = term_label(
        text_after(F.col("full_path"), CONTENT_ROOT + "/"), site.policy.courses
    )
    # collect_set stays small because the term pattern allows only a few hundred codes.
    file_terms = (
        site.paths.filter(_is_under_root(CONTENT_ROOT))
        .groupBy("file_id")
        .agg(F.collect_set(term).alias("terms"))
    )
    # Each file has one row per term and exactly one with a null term, so subtotals never double-count it.
    return (
        file_terms.join(live_files(spark, site), "file_id")
        .withColumn(
            "term", F.explode(F.array_append("terms", F.lit(None).cast("string")))
        )
        .groupingSets([["term", "mime_type"], ["term"]], "term", "mime_type")
        .agg(
            F.count("*").alias("file_count"),
            F.coalesce(F.sum("file_size"), F.lit(0)).alias("total_bytes"),
        )
    )


def largest_files_per_course(
    spark: SparkSession, source: Source, per_course: int = 5
) -> DataFrame:
    """Return the largest live files in each course's content folder, breaking ties by lowest file id."""
    files = (
        live_paths(spark, source)
        .filter(_is_under_root(CONTENT_ROOT) & F.col("file_size").isNotNull())
        .groupBy(
            extract_child_folder(F.col("full_path"), CONTENT_ROOT).alias(
                "course_folder"
            ),
            "file_id",
            "file_size",
        )
        .agg(F.min("full_path").alias("full_path"))
        .dropna(subset="course_folder")
    )
    top_files = top_per_key(
        files,
        "course_folder",
        [F.desc("file_size"), F.asc("file_id")],
        per_course,
        "size_rank",
    )
    return top_files.select(
        "course_folder", "size_rank", "file_id", "file_size", "full_path"
    )


def copied_file_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate course files by name, size and MIME type, with the bytes that deduplication would free."""
    return (
        live_paths(spark, source)
        .filter(
            _is_under_root(CONTENT_ROOT)
            & F.col("file_name").isNotNull()
            & (F.col("file_size") > 0)
        )
        .groupBy("file_name", "file_size", "mime_type")
        .agg(
            F.count_distinct("file_id").alias("copies"),
            F.min("file_id").alias("first_file_id"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("spare_bytes", F.col("file_size") * (F.col("copies") - 1))
    )
