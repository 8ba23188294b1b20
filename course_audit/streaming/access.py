"""Course activity metrics, updated incrementally from a stream of enrolment rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import NO_TERM
from course_audit.plans.courses.activity import is_stale, last_access_by_course
from course_audit.plans.courses.catalog import course_terms
from course_audit.policy import DEFAULT_AS_OF, STALE_AFTER_DAYS
from course_audit.sinks.batch_tables import UpsertTable
from course_audit.sources.site import Source, open_site
from course_audit.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    with_streaming_table,
)
from course_audit.workspace import JobFolder, job_folder

_LAST_ACCESS_SCHEMA = (
    "course_pk1 bigint, course_id string, last_access timestamp_ntz, stale boolean"
)


def stream_course_last_access(
    spark: SparkSession,
    source: Source,
    folder: JobFolder = None,
    files_per_batch: int = FILES_PER_BATCH,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Update and return the last access time and stale flag of each existing course.

    The state is the maximum timestamp per course, so late or duplicate rows cannot lower it. A course goes
    stale precisely when no rows arrive for it, so each run also recomputes the stored flags for its `as_of`.
    """
    site = open_site(spark, source)
    folder = job_folder(spark, folder, "last-access")
    table = UpsertTable(spark, f"{folder}/table", _LAST_ACCESS_SCHEMA, ["course_pk1"])
    stale_expr = is_stale(site.policy.courses, as_of, days)
    columns = ["course_pk1", "course_id", "last_access", stale_expr.alias("stale")]

    def upsert_batch(last_access_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            last_access_df.join(site.courses, "course_pk1").select(*columns), batch_id
        )

    process_available_batches(
        last_access_by_course(
            spark, with_streaming_table(site, "course_users", files_per_batch)
        ),
        folder,
        upsert_batch,
        "update",
    )
    current_df = table.read().drop("course_id").join(site.courses, "course_pk1")
    table.amend(current_df.filter(F.col("stale") != stale_expr).select(*columns))
    return table.read()


def stream_daily_access(
    spark: SparkSession,
    source: Source,
    folder: JobFolder = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return the count of distinct enrolments by last access date and term.

    There is no watermark because late data must always be counted. The state store deduplicates on
    enrolment and date, so each micro-batch adds only previously unseen pairs.
    """
    site = open_site(spark, source)
    folder = job_folder(spark, folder, "daily-access")
    key_columns = ["access_date", "term"]
    table = UpsertTable(
        spark,
        f"{folder}/table",
        "access_date date, term string, enrolment_count bigint",
        key_columns,
    )

    def increment_counts(new_visits_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            new_visits_df.groupBy("course_pk1", "access_date")
            .count()
            .join(course_terms(site), "course_pk1", "left")
            .fillna(NO_TERM, "term")
            .groupBy(*key_columns)
            .agg(F.sum("count").alias("added"))
        )
        total = F.coalesce("enrolment_count", F.lit(0)) + F.col("added")
        table.upsert(
            increments_df.join(table.read(batch_id), key_columns, "left").select(
                *key_columns, total.alias("enrolment_count")
            ),
            batch_id,
        )

    visits_df = with_streaming_table(
        site, "course_users", files_per_batch
    ).enrolments.select(
        "course_pk1", "user_pk1", F.col("last_access").cast("date").alias("access_date")
    )
    process_available_batches(
        visits_df.dropna().dropDuplicates(), folder, increment_counts, "append"
    )
    return table.read()
