"""Publish results as Parquet tables for downstream tools. Each run replaces the previous version."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.plans.links.file_links import (
    split_by_file_hardlinks,
    with_managed_links,
)
from course_audit.plans.overview.quality import (
    summarize_foreign_keys,
    count_foreign_key_values,
    offending_rows,
)
from course_audit.plans.overview.scorecard import course_findings
from course_audit.plans.storage.cleanup import orphan_contents
from course_audit.policy import DEFAULT_AS_OF
from course_audit.sinks.versions import publish
from course_audit.sources.site import Source, open_site
from course_audit.workspace import JobFolder, job_folder, materialize


def course_audit_scorecard(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    folder: JobFolder = None,
) -> DataFrame:
    """Publish and return the scorecard: the findings of all audits, one row per course."""
    return publish(
        course_findings(spark, source, as_of), job_folder(spark, folder, "scorecard")
    )


def orphan_deletion_manifest(
    spark: SparkSession, source: Source, folder: JobFolder = None
) -> DataFrame:
    """Publish and return a recursive listing of the orphaned upload folders. Nothing is deleted."""
    return publish(
        orphan_contents(spark, source), job_folder(spark, folder, "orphan-manifest")
    )


def check_references(
    spark: SparkSession, source: Source, folder: JobFolder = None
) -> DataFrame:
    """Count each foreign key's null and dangling values, and publish the offending rows to `folder`."""
    site = open_site(spark, source)
    value_counts = materialize(count_foreign_key_values(site))
    publish(
        offending_rows(site, value_counts), job_folder(spark, folder, "offending-rows")
    )
    return summarize_foreign_keys(value_counts)


def repair_file_hardlinks(
    spark: SparkSession, source: Source, folder: JobFolder = None
) -> DataFrame:
    """Publish a copy of `course_contents` with resolvable file hard links rewritten as managed links.

    Returns the changed items with their repair count and new body. The source is not modified.
    Most bodies contain no such link and are copied without a join. All other columns are copied
    unchanged, including those that are not in the declared schema.
    """
    site = open_site(spark, source)
    contents = site.whole_rows("course_contents")
    body_field = next(
        name
        for name in contents.schema["row"].dataType.names
        if name.lower() == "main_data"
    )
    row_without_body = F.col("row").withField(body_field, F.lit("")).alias("row")
    items = contents.select(
        F.col("pk1").alias("item_pk1"),
        F.col("main_data").alias("body"),
        row_without_body,
    )
    affected, unaffected = split_by_file_hardlinks(site, items)
    rewritten = materialize(with_managed_links(site, materialize(affected)))
    merged = unaffected.unionByName(rewritten.drop("repaired_links"))
    repaired_contents = merged.select(
        F.col("row").withField(body_field, F.col("body")).alias("row")
    ).select("row.*")
    publish(repaired_contents, job_folder(spark, folder, "repaired-content"))
    return rewritten.filter(F.col("repaired_links") > 0).selectExpr(
        "item_pk1", "repaired_links", "body AS new_body"
    )
