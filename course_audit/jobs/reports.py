"""Standard reports: validate a request, run the requested report, and write the output under its run name."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from course_audit.functions.courses import ALL_TERMS
from course_audit.jobs.parallel import side_by_side
from course_audit.operators.frames import create_small_df
from course_audit.plans.content.assessments import force_completion
from course_audit.plans.courses.activity import stale_courses
from course_audit.plans.links.hardlinks import hardlinks_greedy, hardlinks_lazy
from course_audit.plans.storage.cleanup import orphaned_folders
from course_audit.plans.storage.media import media_files
from course_audit.policy import DEFAULT_RUN_AT, DEFAULT_TERM, CourseRules, OrphanRules
from course_audit.settings import Settings
from course_audit.sinks.archive import format_run_timestamp
from course_audit.sinks.folders import require_new_folder
from course_audit.sinks.report_files import NOT_AVAILABLE, write_report
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import OutputFolder, checkpoint_reliably, new_temp_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Request:
    """A request to run a report. `greedy` applies only to the `hardlinks` report."""

    report: str
    term: str | None = None
    greedy: bool = False

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a request of the form `report[:term][:greedy]`."""
        report, _, term = text.removesuffix(":greedy").partition(":")
        return cls(report, term or None, text.endswith(":greedy"))


class InvalidRequestError(ValueError):
    """Raised when a request fails validation. `status` is `unknown_report`, `invalid_term` or `term_required`."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class ReportDefinition:
    """A report's query, column headers and output naming options."""

    rows: Callable[[Site, Request, date], DataFrame]
    labels: Mapping[str, str]
    null_as: str = ""
    needs_term: bool = False
    named_by_term: bool = True
    named_by_mode: bool = False


class ReportRun(NamedTuple):
    name: str
    folder: str
    rows: DataFrame


def _compute_hardlinks(site: Site, request: Request, _: date) -> DataFrame:
    return (hardlinks_greedy if request.greedy else hardlinks_lazy)(
        site.spark, site, request.term
    )


# The standard reports, with the names and column headers that their consumers expect.
REPORTS = {
    "stale-courses": ReportDefinition(
        lambda site, _, today: stale_courses(site.spark, site, today),
        {
            "last_access": "last access",
            "date_created": "date created",
            "course_id": "course id",
            "course_name": "course name",
        },
        null_as=NOT_AVAILABLE,
    ),
    "force-completion": ReportDefinition(
        lambda site, request, _: force_completion(site.spark, site, request.term),
        {
            "pi_uid": "PI UID",
            "pi_first_name": "PI First Name",
            "pi_last_name": "PI Last Name",
            "pi_email": "PI Email",
            "course_id": "Course ID",
            "course_name": "Course Name",
            "test_name": "Test Name",
            "path_to_test": "Path to Test",
        },
        null_as=NOT_AVAILABLE,
    ),
    "hardlinks": ReportDefinition(
        _compute_hardlinks,
        {"course_id": "course id", "link_found": "link found"},
        needs_term=True,
        named_by_mode=True,
    ),
    "mediafiles": ReportDefinition(
        lambda site, request, _: media_files(site.spark, site, request.term),
        {
            "file_path": "file path",
            "file_name": "file name",
            "size_mb": "size (mb)",
            "mime_type": "mime type",
        },
    ),
    "orphaned-internal": ReportDefinition(
        lambda site, *_: orphaned_folders(site.spark, site),
        {"course_id": "course id", "size_mb": "size (mb)", "path": "path"},
        named_by_term=False,
    ),
}


def validate_request(request: Request, rules: CourseRules) -> ReportDefinition:
    """Return the requested report's definition, or raise `InvalidRequestError` on the first failed check."""
    if request.report not in REPORTS:
        raise InvalidRequestError(
            "unknown_report",
            f"unknown report {request.report!r}; choose from {', '.join(REPORTS)}",
        )
    if request.term is not None and not rules.is_term(request.term):
        raise InvalidRequestError(
            "invalid_term",
            f"invalid term {request.term!r}: it must match {rules.term_pattern}",
        )
    if request.term is None and REPORTS[request.report].needs_term:
        raise InvalidRequestError(
            "term_required", f"the {request.report} report needs a term"
        )
    return REPORTS[request.report]


def output_name(request: Request, run_at: datetime) -> str:
    """Build the output name from the report name, its mode and term where applicable, and the run timestamp."""
    report = REPORTS[request.report]
    mode = ["greedy" if request.greedy else "lazy"] if report.named_by_mode else []
    term = [request.term or ALL_TERMS] if report.named_by_term else []
    return "-".join([request.report, *mode, *term, format_run_timestamp(run_at)])


def run_report(
    spark: SparkSession,
    settings: Settings,
    request: Request,
    run_at: datetime | None = None,
) -> ReportRun:
    """Run one report as of `run_at` (default: now) and write it to a new subfolder of the report folder.

    The rows are checkpointed before any output is written, so an invalid request or failed query leaves no output.
    """
    report = validate_request(request, settings.policy.courses)
    run_at = run_at or datetime.now()
    name = output_name(request, run_at)
    folder = f"{settings.report_folder}/{name}"
    require_new_folder(spark, folder)
    log.info("running %s", name)
    rows = checkpoint_reliably(
        report.rows(settings.site(spark), request, run_at.date())
    )
    write_report(rows, folder, report.labels, report.null_as)
    log.info("wrote %s", folder)
    return ReportRun(name, folder, rows)


def _build_settings(
    spark: SparkSession, source: Source, folder: OutputFolder
) -> Settings:
    site = open_site(spark, source)
    return Settings(
        site, new_temp_path(spark, "reports") if folder is None else folder, site.policy
    )


def run_report_requests(
    spark: SparkSession,
    settings: Settings,
    requests: Sequence[Request],
    run_at: datetime | None = None,
) -> DataFrame:
    """Run a batch of requests and return each one's `status`, output name and row count.

    An invalid request doesn't stop the others. Requests are deduplicated by output name, so each report runs once.
    """
    run_at = run_at or datetime.now()
    outcomes, valid_requests = [], {}
    for request in requests:
        try:
            validate_request(request, settings.policy.courses)
        except InvalidRequestError as error:
            log.warning("refused: %s", error)
            outcomes.append((error.status, None))
        else:
            outcomes.append(("written", output_name(request, run_at)))
            valid_requests[output_name(request, run_at)] = request

    def write_and_count(request: Request) -> tuple[str, int]:
        run = run_report(spark, settings, request, run_at)
        return run.name, run.rows.count()

    row_counts = dict(side_by_side(spark, write_and_count, valid_requests.values()))
    return create_small_df(
        spark,
        [
            (request_no, status, name, row_counts.get(name))
            for request_no, (status, name) in enumerate(outcomes, start=1)
        ],
        "request_no int, status string, output_name string, row_count bigint",
    )


def report_stale_courses(
    spark: SparkSession,
    source: Source,
    term: str | None = None,
    folder: OutputFolder = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Write and return the non-credit courses not accessed for a year. `term` affects only the output name."""
    return run_report(
        spark,
        _build_settings(spark, source, folder),
        Request("stale-courses", term),
        run_at,
    ).rows


def report_force_completion(
    spark: SparkSession,
    source: Source,
    term: str | None = DEFAULT_TERM,
    folder: OutputFolder = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Write and return a term's force-completion tests per instructor, with the path to each test."""
    return run_report(
        spark,
        _build_settings(spark, source, folder),
        Request("force-completion", term),
        run_at,
    ).rows


def report_force_completion_all_terms(
    spark: SparkSession,
    source: Source,
    folder: OutputFolder = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Write and return the force-completion report for every course, also those outside any term."""
    return report_force_completion(spark, source, None, folder, run_at)


def report_hardlinks_lazy(
    spark: SparkSession,
    source: Source,
    term: str = DEFAULT_TERM,
    folder: OutputFolder = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Write and return a term's courses whose HTML contains a hard link, with one example link per course."""
    return run_report(
        spark,
        _build_settings(spark, source, folder),
        Request("hardlinks", term),
        run_at,
    ).rows


def report_hardlinks_greedy(
    spark: SparkSession,
    source: Source,
    term: str = DEFAULT_TERM,
    folder: OutputFolder = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Write and return a term's courses that contain a hard link or deploy an HTML file."""
    return run_report(
        spark,
        _build_settings(spark, source, folder),
        Request("hardlinks", term, greedy=True),
        run_at,
    ).rows


def report_media_files(
    spark: SparkSession,
    source: Source,
    term: str | None = DEFAULT_TERM,
    folder: OutputFolder = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Write and return a term's media files and other files above the site's size threshold."""
    return run_report(
        spark,
        _build_settings(spark, source, folder),
        Request("mediafiles", term),
        run_at,
    ).rows


def report_media_files_all_terms(
    spark: SparkSession,
    source: Source,
    folder: OutputFolder = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Write and return the media report for the content folders of all courses."""
    return report_media_files(spark, source, None, folder, run_at)


def report_orphaned_folders(
    spark: SparkSession,
    source: Source,
    folder: OutputFolder = None,
    run_at: datetime = DEFAULT_RUN_AT,
    in_terabytes: bool | None = None,
) -> DataFrame:
    """Write and return the upload folders whose course no longer exists, largest first.

    `in_terabytes` overrides the policy setting of the same name.
    """
    settings = _build_settings(spark, source, folder)
    if in_terabytes is not None:
        settings = replace(
            settings, policy=replace(settings.policy, orphans=OrphanRules(in_terabytes))
        )
    return run_report(spark, settings, Request("orphaned-internal"), run_at).rows
