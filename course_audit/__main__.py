"""Command-line interface. Run `python -m course_audit --help` to list the commands."""

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from itertools import groupby
from typing import Any

from course_audit.directory import discover_audits
from course_audit.jobs.extracts import extract_database
from course_audit.jobs.reports import (
    REPORTS,
    Request,
    validate_request,
    run_report,
    run_report_requests,
)
from course_audit.session import build_session
from course_audit.settings import Settings, SettingsError, load_settings
from course_audit.sinks.archive import format_run_timestamp
from course_audit.sinks.folders import require_new_folder
from course_audit.sinks.report_files import write_report
from course_audit.sources.database import Database
from course_audit.workspace import JobFolder, OutputFolder


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid settings, requests or sources, print an error and return exit code 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("course_audit").setLevel(logging.INFO)
    try:
        options.command(options)
    except (OSError, ValueError) as error:
        print(f"{parser.prog}: error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--settings",
        required=True,
        metavar="FILE",
        help="source, report folder and policy, as TOML",
    )
    run_at_parser = argparse.ArgumentParser(add_help=False)
    run_at_parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        metavar="TIME",
        help="audit as of then",
    )
    scope_parser = argparse.ArgumentParser(add_help=False, parents=[run_at_parser])
    scope_parser.add_argument(
        "--term", help="audit one term, such as 1157, instead of all"
    )

    parser = argparse.ArgumentParser(
        prog="course-audit", description="Audit an LMS and its file store."
    )
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser(
        "report",
        parents=[settings_parser, scope_parser],
        help="write a standing report as CSV",
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--greedy",
        action="store_true",
        help="hardlinks: also list courses that deploy an HTML file",
    )
    report_parser.set_defaults(command=_report)

    batch_parser = subparsers.add_parser(
        "batch",
        parents=[settings_parser, run_at_parser],
        help="write several standing reports side by side",
    )
    batch_parser.add_argument(
        "requests", nargs="+", type=Request.parse, metavar="REPORT[:TERM][:greedy]"
    )
    batch_parser.set_defaults(command=_batch)

    run_parser = subparsers.add_parser(
        "run",
        parents=[settings_parser, scope_parser],
        help="run any audits or jobs and write their results",
    )
    run_parser.add_argument(
        "names",
        nargs="+",
        metavar="name",
        help="as the list command shows it; several share their work",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="may be repeated",
    )
    run_parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    run_parser.set_defaults(command=_run)

    extract_parser = subparsers.add_parser(
        "extract", parents=[settings_parser], help="copy the database to a new snapshot"
    )
    extract_parser.add_argument("folder")
    extract_parser.set_defaults(command=_extract)

    subparsers.add_parser("list", help="show every audit and job").set_defaults(
        command=_list
    )
    return parser


def _report(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings)
    request = Request(options.name, options.term, options.greedy)
    validate_request(request, settings.policy.courses)
    print(run_report(build_session(), settings, request, options.run_at).folder)


def _batch(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings)
    results = run_report_requests(
        build_session(), settings, options.requests, options.run_at
    ).collect()
    for result in results:
        print(
            f"{settings.report_folder}/{result.output_name}"
            if result.output_name
            else result.status
        )
    if rejected := [
        str(result.request_no) for result in results if result.output_name is None
    ]:
        raise ValueError(f"refused request {', '.join(rejected)}")


def _run(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings)
    available_audits = discover_audits()
    if unknown_audits := [
        name for name in options.names if name not in available_audits
    ]:
        raise ValueError(
            f"unknown audit {', '.join(unknown_audits)}; the list command shows all"
        )
    selected_audits = {name: available_audits[name] for name in options.names}

    overrides = dict(setting.partition("=")[::2] for setting in options.set)
    if options.term is not None:
        overrides["term"] = options.term
    valid_params = sorted(
        {
            name
            for audit in selected_audits.values()
            for name in _get_audit_parameters(audit)
        }
    )
    if unknown_params := sorted(overrides.keys() - valid_params):
        raise ValueError(
            f"no parameter {', '.join(unknown_params)}; choose from: {', '.join(valid_params) or 'none'}"
        )
    audit_kwargs = {
        name: _resolve_arguments(audit, overrides, options.run_at)
        for name, audit in selected_audits.items()
    }

    spark = build_session()
    site = settings.site(spark)
    site = site.for_many_audits() if len(selected_audits) > 1 else site
    for name, audit in selected_audits.items():
        run_name = "-".join(
            filter(
                None,
                [
                    name,
                    audit_kwargs[name].get("term"),
                    format_run_timestamp(options.run_at),
                ],
            )
        )
        folder = f"{settings.report_folder}/{run_name}"
        require_new_folder(spark, folder)
        result_df = audit(
            spark,
            site,
            **audit_kwargs[name],
            **_resolve_output_folders(audit, overrides, settings, run_name),
        )
        if options.format == "csv":
            write_report(
                result_df, folder, {column: column for column in result_df.columns}
            )
        else:
            result_df.write.parquet(folder)
        print(folder)


def _get_audit_parameters(audit: Callable) -> dict[str, inspect.Parameter]:
    """Return the audit's parameters, excluding the leading `spark` and `source`."""
    return dict(list(inspect.signature(audit).parameters.items())[2:])


def _resolve_arguments(
    audit: Callable, overrides: Mapping[str, str], run_at: datetime
) -> dict[str, Any]:
    """Build the audit's keyword arguments from the overrides, parsing non-string values as TOML.

    Unless overridden, `term` defaults to all terms, and `run_at` and `as_of` to this run's timestamp and date.
    """
    run_defaults = {"term": None, "run_at": run_at, "as_of": run_at.date()}
    kwargs = {}
    for name, parameter in _get_audit_parameters(audit).items():
        if parameter.annotation in (JobFolder, OutputFolder):
            continue
        if name in overrides:
            is_string = parameter.annotation in (str, str | None)
            kwargs[name] = (
                overrides[name]
                if is_string
                else tomllib.loads(f"value = {overrides[name]}")["value"]
            )
        elif name in run_defaults:
            kwargs[name] = run_defaults[name]
    if (
        "term" in kwargs
        and kwargs["term"] is None
        and _get_audit_parameters(audit)["term"].annotation is str
    ):
        raise ValueError(f"{audit.__name__} needs a term")
    return kwargs


def _resolve_output_folders(
    job: Callable, overrides: Mapping[str, str], settings: Settings, run_name: str
) -> dict[str, str]:
    """Resolve a job's output folders. An override is treated as a root under which each job gets a subfolder."""
    folders = {}
    for name, parameter in _get_audit_parameters(job).items():
        if parameter.annotation is JobFolder:
            folders[name] = (
                f"{overrides[name]}/{job.__name__}"
                if name in overrides
                else settings.job_folder(job.__name__)
            )
        elif parameter.annotation is OutputFolder:
            folders[name] = (
                f"{overrides.get(name, settings.report_folder)}/{run_name}-files"
            )
    return folders


def _extract(options: argparse.Namespace) -> None:
    database = load_settings(options.settings).source
    if not isinstance(database, Database):
        raise SettingsError("the settings name no [database] to extract")
    extract_database(build_session(), database, options.folder).show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    for module, audits in groupby(
        discover_audits().values(), key=lambda audit: audit.__module__
    ):
        print(module)
        for audit in audits:
            print(f"  {audit.__name__}: {inspect.getdoc(audit).splitlines()[0]}")


if __name__ == "__main__":
    sys.exit(main())
