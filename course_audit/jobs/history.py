"""Maintain a persistent table that tracks stale-course findings as new, open or resolved across runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import cutoff_timestamp
from course_audit.operators.frames import create_small_df
from course_audit.plans.courses.activity import get_course_staleness
from course_audit.policy import DEFAULT_AS_OF, STALE_AFTER_DAYS
from course_audit.sinks.versions import get_current_version_paths, publish
from course_audit.sources.site import Source, open_site
from course_audit.workspace import JobFolder, job_folder

FINDINGS_SCHEMA = "course_pk1 bigint, course_id string, status string, first_found date, last_found date, last_access timestamp_ntz"


def merge_stale_findings(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
    folder: JobFolder = None,
) -> DataFrame:
    """Upsert one stale-course run into the findings table at `folder` by course key, and return the table.

    Each run writes a separate snapshot built from the previous one, so rerunning the latest merge is
    idempotent and an interruption leaves the previous snapshot readable. Out-of-order runs are rejected.
    """
    site = open_site(spark, source)
    run_date = f"{as_of:%Y-%m-%d}"
    folder = job_folder(spark, folder, "stale-findings")
    snapshot_paths = get_current_version_paths(spark, folder, "as_of")
    if max(snapshot_paths, default=run_date) > run_date:
        raise ValueError(
            f"the findings in {folder} already include the later run of {max(snapshot_paths)}"
        )
    previous_date = max(
        (snapshot_date for snapshot_date in snapshot_paths if snapshot_date < run_date),
        default=None,
    )
    previous_df = (
        spark.read.schema(FINDINGS_SCHEMA).parquet(snapshot_paths[previous_date])
        if previous_date
        else create_small_df(spark, [], FINDINGS_SCHEMA)
    )

    stale_df = (
        get_course_staleness(site, as_of, days)
        .filter("stale")
        .withColumn("day", cutoff_timestamp(as_of).cast("date"))
    )
    status = (
        F.when(F.isnull("run.day"), "resolved")
        .when(F.isnull("known.status"), "new")
        .otherwise("open")
    )
    joined_df = previous_df.alias("known").join(
        stale_df.alias("run"), "course_pk1", "full"
    )
    return publish(
        joined_df.select(
            "course_pk1",
            F.coalesce("run.course_id", "known.course_id").alias("course_id"),
            status.alias("status"),
            F.coalesce("known.first_found", "run.day").alias("first_found"),
            F.coalesce("run.day", "known.last_found").alias("last_found"),
            F.coalesce("run.last_access", "known.last_access").alias("last_access"),
        ),
        f"{folder}/as_of={run_date}",
    )


def read_stale_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed snapshot of the findings table."""
    snapshot_paths = get_current_version_paths(spark, folder, "as_of")
    return (
        spark.read.schema(FINDINGS_SCHEMA).parquet(snapshot_paths[max(snapshot_paths)])
        if snapshot_paths
        else create_small_df(spark, [], FINDINGS_SCHEMA)
    )
