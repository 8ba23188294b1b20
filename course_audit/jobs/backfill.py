"""Resumable backfill of the hard-link report for all terms.

    <folder>/reports/version=<n>/term=<term>    one report per term
    <folder>/finished/version=<n>               manifest of completed terms and the version storing each

The manifest is committed after the reports it references, so partial output from an interrupted
run is never read and the affected terms are simply reprocessed.
"""

import logging
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import term_of
from course_audit.operators.frames import create_small_df
from course_audit.plans.links.hardlinks import find_hardlinks_for_terms
from course_audit.sinks.versions import get_current_version_path, write_version
from course_audit.sources.site import Source, open_site
from course_audit.workspace import JobFolder, job_folder

log = logging.getLogger(__name__)

_REPORTS_SCHEMA = "term string, course_id string, link_found string"
_COMPLETED_TERMS_SCHEMA = "term string, stored_in string"


def get_completed_terms(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each completed term, including those with no findings, to its version subfolder under `reports`."""
    path = get_current_version_path(spark, f"{folder}/finished")
    return (
        dict(spark.read.schema(_COMPLETED_TERMS_SCHEMA).parquet(path).collect())
        if path
        else {}
    )


def backfill_hardlinks_all_terms(
    spark: SparkSession,
    source: Source,
    folder: JobFolder = None,
    terms_per_pass: int = 16,
) -> DataFrame:
    """Write the non-greedy hard-link report for each pending term, and return the reports for all terms.

    Each pass scans the content once for a batch of `terms_per_pass` terms. Smaller batches lose less
    work if the job is interrupted, but require more scans.
    """
    site = open_site(spark, source)
    folder = job_folder(spark, folder, "hardlink-backfill")
    term = term_of(F.col("course_id"), site.policy.courses).alias("term")
    # Safe to collect: the term pattern allows only a few hundred distinct codes.
    all_terms = {
        row.term for row in site.courses.select(term).dropna().distinct().collect()
    }
    completed_terms = get_completed_terms(spark, folder)

    for term_batch in batched(
        sorted(all_terms - completed_terms.keys()), terms_per_pass
    ):
        batch_df = find_hardlinks_for_terms(site, term_batch).select(
            term, "course_id", "link_found"
        )
        path = write_version(batch_df, f"{folder}/reports", partition_by=["term"])
        completed_terms |= dict.fromkeys(term_batch, path.rpartition("/")[2])
        write_version(
            create_small_df(
                spark, completed_terms.items(), _COMPLETED_TERMS_SCHEMA
            ).coalesce(1),
            f"{folder}/finished",
        )
        log.info("finished terms %s", ", ".join(term_batch))

    paths = sorted(
        {f"{folder}/reports/{subfolder}" for subfolder in completed_terms.values()}
    )
    if not paths:
        return create_small_df(spark, [], _REPORTS_SCHEMA)
    reports_df = (
        spark.read.schema(_REPORTS_SCHEMA)
        .option("basePath", f"{folder}/reports")
        .parquet(*paths)
    )
    return reports_df.select("term", "course_id", "link_found")
