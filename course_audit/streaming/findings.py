"""Hard-link findings, updated incrementally from a stream of content items."""

from pyspark.sql import DataFrame, SparkSession

from course_audit.plans.links.hardlinks import (
    aggregate_findings_by_course_key,
    with_course_ids,
)
from course_audit.sinks.batch_tables import UpsertTable
from course_audit.sources.site import Source, open_site
from course_audit.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    with_streaming_table,
)
from course_audit.workspace import JobFolder, job_folder

_FINDINGS_SCHEMA = "course_pk1 bigint, course_id string, flagged_items bigint, item_pk1 bigint, link_found string"


def stream_hardlink_findings(
    spark: SparkSession,
    source: Source,
    folder: JobFolder = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return the flagged item count and an example item for each existing course with hard links.

    Each item body is parsed once, on arrival. The state is one count and one example per course. The
    example is the flagged item with the lowest key, so a later item with a lower key replaces it.
    """
    site = open_site(spark, source)
    folder = job_folder(spark, folder, "hardlink-findings")
    table = UpsertTable(spark, f"{folder}/table", _FINDINGS_SCHEMA, ["course_pk1"])

    def upsert_batch(findings_df: DataFrame, batch_id: int) -> None:
        table.upsert(with_course_ids(site, findings_df), batch_id)

    process_available_batches(
        aggregate_findings_by_course_key(
            with_streaming_table(site, "course_contents", files_per_batch)
        ),
        folder,
        upsert_batch,
        "update",
    )
    return table.read()
