"""Streaming alerts, each emitted once when its triggering row arrives.

Each micro-batch runs the regular batch plan, so its joins get adaptive query execution and skewed
keys are split. The alerts table is the only state needed: new alerts are deduplicated against it,
however late a duplicate row arrives.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from course_audit.plans.content.assessments import force_completion_alerts
from course_audit.plans.storage.media import large_file_alerts
from course_audit.sinks.batch_tables import AppendTable
from course_audit.sources.site import Site, Source, open_site
from course_audit.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    with_streaming_table,
)
from course_audit.workspace import JobFolder, job_folder

_LARGE_FILES_SCHEMA = (
    "file_id bigint, full_path string, file_size bigint, mime_type string"
)
_FORCED_TESTS_SCHEMA = "test_pk1 bigint, item_pk1 bigint, user_pk1 bigint, course_id string, email string, test_name string"


def stream_large_file_alerts(
    spark: SparkSession,
    source: Source,
    folder: JobFolder = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert per file and path when a media or oversized file appears in a course folder."""
    folder = job_folder(spark, folder, "large-file-alerts")
    alerts_table = AppendTable(
        spark, f"{folder}/table", _LARGE_FILES_SCHEMA, ["file_id", "full_path"]
    )
    return _run_alert_stream(
        open_site(spark, source),
        "xyf_urls",
        large_file_alerts,
        alerts_table,
        folder,
        files_per_batch,
    )


def stream_force_completion_alerts(
    spark: SparkSession,
    source: Source,
    folder: JobFolder = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert per test, item and instructor when a test with force completion enabled is deployed."""
    folder = job_folder(spark, folder, "force-completion-alerts")
    alerts_table = AppendTable(
        spark,
        f"{folder}/table",
        _FORCED_TESTS_SCHEMA,
        ["test_pk1", "item_pk1", "user_pk1"],
    )
    site = open_site(spark, source)
    return _run_alert_stream(
        site,
        "content_link",
        force_completion_alerts,
        alerts_table,
        folder,
        files_per_batch,
    )


def _run_alert_stream(
    site: Site,
    source_table: str,
    plan: Callable[[SparkSession, Site], DataFrame],
    alerts_table: AppendTable,
    folder: str,
    files_per_batch: int,
) -> DataFrame:
    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.append_new(
            plan(site.spark, site.with_table(source_table, batch_df)), batch_id
        )

    process_available_batches(
        with_streaming_table(site, source_table, files_per_batch).table(source_table),
        folder,
        append_alerts,
        "append",
    )
    return alerts_table.read()
