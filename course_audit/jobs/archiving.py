"""Archive report runs, read their history, and diff one run against another."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.jobs.parallel import side_by_side
from course_audit.jobs.reports import REPORTS, Request
from course_audit.plans.courses.activity import stale_courses
from course_audit.plans.storage.media import media_files
from course_audit.policy import DEFAULT_RUN_AT, DEFAULT_TERM
from course_audit.sinks.archive import Archive
from course_audit.sources.site import Source, open_site
from course_audit.workspace import JobFolder, job_folder

# Standard reports tracked for changes, keyed by their name in the archive.
TRACKED_REPORTS = {
    "report_stale_courses": "stale-courses",
    "report_force_completion": "force-completion",
    "report_hardlinks_greedy": "hardlinks",
    "report_media_files": "mediafiles",
    "report_orphaned_folders": "orphaned-internal",
}


def archive_media_report(
    spark: SparkSession,
    source: Source,
    term: str | None = DEFAULT_TERM,
    run_at: datetime = DEFAULT_RUN_AT,
    folder: JobFolder = None,
) -> DataFrame:
    """Store one run of the media report in the archive at `folder`, and return that report's history."""
    archive = Archive(spark, job_folder(spark, folder, "archive"))
    archive.store(media_files(spark, source, term), "mediafiles", term, run_at)
    return archive.history("mediafiles")


def archive_stale_report(
    spark: SparkSession,
    source: Source,
    run_at: datetime = DEFAULT_RUN_AT,
    folder: JobFolder = None,
) -> DataFrame:
    """Store one run of the stale-course report in the archive at `folder`, and return that report's history."""
    archive = Archive(spark, job_folder(spark, folder, "archive"))
    archive.store(
        stale_courses(spark, source, run_at.date()), "stale-courses", None, run_at
    )
    return archive.history("stale-courses")


def changes_since_last_run(
    spark: SparkSession,
    source: Source,
    term: str = DEFAULT_TERM,
    run_at: datetime = DEFAULT_RUN_AT,
    folder: JobFolder = None,
) -> DataFrame:
    """Archive a run of every standard report, and return the findings that changed since the previous run.

    The first run returns no changes. The output schema is the union of all report schemas, with nulls
    for columns that a row's report lacks.
    """
    site = open_site(spark, source)
    archive = Archive(spark, job_folder(spark, folder, "archive"))

    def archive_and_diff(name: str) -> DataFrame:
        request = Request(TRACKED_REPORTS[name], term, greedy=True)
        archive.store(
            REPORTS[request.report].rows(site, request, run_at.date()),
            name,
            term,
            run_at,
        )
        previous_run_times = [
            time
            for time in archive.run_times(name, term)
            if time < run_at.replace(microsecond=0, tzinfo=None)
        ]
        return diff_runs(
            archive, name, term, max(previous_run_times, default=run_at), run_at
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    changes_df = reduce(
        union_by_name, side_by_side(spark, archive_and_diff, TRACKED_REPORTS)
    )
    leading_columns = [
        "report",
        "change",
        "rows_before",
        "rows_after",
        "course_id",
        "course_name",
    ]
    return changes_df.select(
        *leading_columns, *changes_df.drop(*leading_columns).columns
    )


def diff_runs(
    archive: Archive, report: str, term: str | None, before: datetime, after: datetime
) -> DataFrame:
    """Return the distinct rows whose counts differ between two archived runs of a report.

    The `change` column is `appeared`, `disappeared` or `recounted`. Row comparison is null-safe.
    """
    before_df = archive.run(report, term, before)
    after_df = archive.run(report, term, after)
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    change = (
        F.when(rows_before == 0, "appeared")
        .when(rows_after == 0, "disappeared")
        .otherwise("recounted")
    )
    return (
        before_df.withColumn("_is_later", F.lit(False))
        .unionByName(after_df.withColumn("_is_later", F.lit(True)))
        .groupBy(*after_df.columns)
        .agg(
            F.count_if(~F.col("_is_later")).alias("rows_before"),
            F.count_if("_is_later").alias("rows_after"),
        )
        .filter(rows_before != rows_after)
        .select(
            F.lit(report).alias("report"),
            change.alias("change"),
            rows_before,
            rows_after,
            *after_df.columns
        )
    )
