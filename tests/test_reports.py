"""Tests for the standard reports: edge cases and written output."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from course_audit import Policy
from course_audit.jobs.reports import (
    Request,
    InvalidRequestError,
    report_orphaned_folders,
    run_report,
    run_report_requests,
)
from course_audit.plans.content.assessments import force_completion
from course_audit.plans.courses.activity import stale_courses
from course_audit.plans.links.hardlinks import (
    hardlink_blind_spots,
    hardlinks_greedy,
    hardlinks_lazy,
)
from course_audit.plans.storage.cleanup import orphaned_folders
from course_audit.policy import DEFAULT_RUN_AT, CourseRules, MediaRules, OrphanRules
from course_audit.settings import Settings
from course_audit.sources.schemas import SourceError
from course_audit.statements import statement
from tests.support import (
    CREATED_AT,
    TEST_HANDLER,
    anchor,
    to_multiset,
    course,
    read_csv_files,
    connect_duckdb,
    item,
    path,
    rows,
    make_site,
    stored_tables,
    user,
)

CUTOFF = datetime(2015, 3, 2)
BATCH_REQUESTS = [
    Request("stale-courses"),
    Request("force-completion", "1157"),
    Request("hardlinks", "1157"),
    Request("hardlinks", "1157", greedy=True),
    Request("mediafiles", greedy=True),
    Request("orphaned-internal", "1157"),
    Request("hardlinks"),
    Request("mediafiles", "1152"),
    Request("stale-courses", "1157%"),
    Request("grades", "1157"),
]
RUN_TIMESTAMP = "2016-03-01_060000"
ANY_INITIAL_POLICY = Policy(courses=CourseRules(letter_initials_only=False))
UPLOAD_PATHS = [
    path(1, "/internal/courses"),
    path(2, "/internal/courses/A", 1),
    path(3, "/internal/courses/a ", 1),
]
UPLOAD_SIZES = [(2, 10, None), (3, 2_500_000_000, None)]


def test_stale_courses_edge_cases(spark):
    access_times = {
        "on the cutoff": [CUTOFF],
        "just after": [CUTOFF + timedelta(microseconds=1)],
        "tied": [CUTOFF, CUTOFF, CREATED_AT, None],
        "old and recent": [CUTOFF, datetime(2016, 1, 1)],
        "never": [None],
        "only at creation": [CREATED_AT],
        "x.UNI-SIS": [CUTOFF],
        "x.CONTENT": [CUTOFF],
        None: [CUTOFF],
    }
    site = make_site(
        spark,
        course_main=[
            course(pk1, course_id) for pk1, course_id in enumerate(access_times)
        ],
        course_users=[
            (pk1, 1, "S", time)
            for pk1, times in enumerate(access_times.values())
            for time in times
        ],
    )
    assert [row.course_id for row in stale_courses(spark, site).collect()] == [
        "on the cutoff",
        "tied",
        "tied",
    ]
    assert rows(stale_courses(spark, site, as_of=date(2016, 2, 29))) == []


def make_forced_test_site(spark, items, logins=("abc",), policy=Policy()):
    return make_site(
        spark,
        policy,
        course_main=[course(1)],
        lms_users=[user(pk1, login) for pk1, login in enumerate(logins)],
        course_users=[(1, pk1, "P", None) for pk1 in range(len(logins))] * 2,
        course_assessment=[(1, 1, "Y")],
        course_contents=items,
        content_link=[(row[0], "COURSE_ASSESSMENT", 1) for row in items] * 2,
    )


def test_force_completion_builds_breadcrumb_paths(spark):
    folders = [
        item(1, title="VISTA_ORGANIZER_PAGES.label"),
        item(2, 1, title=None),
        item(3, 2, title="a><b"),
    ]
    folders += [item(4, parent=999, title="Unit"), item(5, parent=5)]
    tests = [
        item(10 + n, parent, course=2, handler=TEST_HANDLER)
        for n, parent in enumerate([3, 3, 4, None, 999])
    ]
    report_df = force_completion(spark, make_forced_test_site(spark, folders + tests))
    assert to_multiset(report_df.select("path_to_test")) == to_multiset(
        zip(["Course Content >  > a><b"] * 2 + ["Unit", "", ""])
    )


def test_force_completion_traverses_only_ancestors_of_reported_tests(spark):
    chain = [
        item(pk1, parent=pk1 - 1, course=2, title=str(pk1)) for pk1 in range(100, 2100)
    ]
    with stored_tables(spark, "*") as tables:
        report_df = force_completion(
            spark,
            make_forced_test_site(
                spark, [*chain, item(1), item(2, 1, handler=TEST_HANDLER)]
            ),
        )
        assert rows(report_df.select("path_to_test")) == [("Item",)]
    # Only the test, its ancestor chain, and the finding and its instructor are materialized.
    assert sorted(map(len, tables)) == [1, 1, 2]
    report_df = force_completion(
        spark,
        make_forced_test_site(spark, [*chain, item(2, 2099, handler=TEST_HANDLER)]),
    )
    assert rows(report_df.select("path_to_test")) == [
        (" > ".join(map(str, range(100, 2100))),)
    ]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [(Policy(), ["abc"]), (ANY_INITIAL_POLICY, ["1bc", "Abc", "abc", None])],
)
def test_force_completion_filters_to_lowercase_logins_by_default(
    spark, policy, expected
):
    site = make_forced_test_site(
        spark,
        [item(1, handler=TEST_HANDLER)],
        ["abc", "abc", "Abc", "1bc", None],
        policy,
    )
    assert [row.pi_uid for row in force_completion(spark, site).collect()] == expected


def test_cycle_fails_report_only_in_ancestors_of_reported_test(spark, tmp_path):
    items = [
        item(1, parent=2),
        item(2, parent=1),
        item(3, parent=2, handler=TEST_HANDLER),
    ]
    with pytest.raises(Exception, match="content item 3 lies on or below a cycle"):
        run_report(
            spark,
            Settings(make_forced_test_site(spark, items), str(tmp_path)),
            Request("force-completion"),
        )
    assert list(tmp_path.iterdir()) == []
    assert (
        rows(
            force_completion(spark, make_forced_test_site(spark, items, logins=["Abc"]))
        )
        == []
    )


def test_hardlink_reports_and_blind_spots(spark):
    course_ids = [
        "1157-UNI00-A",
        "1157-UNI00-A",
        "1157-UNI00-B",
        "1157-UNI00-9",
        "1161-UNI00-A",
    ]
    tables = {
        "course_main": [
            course(pk1, course_id) for pk1, course_id in enumerate(course_ids)
        ],
        "course_contents": [
            item(9, course=0, body=anchor("later.pdf")),
            item(
                5,
                course=1,
                body='<img src="a.png">' + anchor("#top") + anchor("B.pdf"),
                available="N",
            ),
            item(1, course=1, body='<img src="unread.png">'),
            item(2, course=2, body='<A HREF="unread.pdf">'),
            item(3, course=3, body=anchor("digit.pdf")),
            item(4, course=4, body=anchor("next-term.pdf")),
            *(
                item(10 + pk1, course=pk1, handler="resource/x-bb-file")
                for pk1 in range(5)
            ),
        ],
        "attached_files": [(1, "index.html"), (2, "unit12_a.html")],
        "course_contents_files": [(10, 1), (11, 1), (12, 2), (13, 1), (14, 1)],
    }
    site = make_site(spark, **tables)
    assert to_multiset(hardlinks_greedy(spark, site)) == to_multiset(
        [(course_ids[0], "b.pdf"), (course_ids[0], "HTML FILE")]
    )
    assert to_multiset(hardlink_blind_spots(spark, site)) == to_multiset(
        [
            (course_ids[2], "no_anchor_text", 1, "unread.pdf"),
            (course_ids[3], "initial", 1, "digit.pdf"),
        ]
    )
    assert to_multiset(
        hardlinks_lazy(spark, make_site(spark, ANY_INITIAL_POLICY, **tables))
    ) == to_multiset([(course_ids[0], "b.pdf"), (course_ids[3], "digit.pdf")])


@pytest.mark.parametrize("report", [hardlinks_lazy, hardlinks_greedy])
@pytest.mark.parametrize(
    ("term", "problem"), [(None, "needs a term"), ("1157%", "invalid term")]
)
def test_hardlink_reports_require_valid_term(spark, report, term, problem):
    with pytest.raises(ValueError, match=problem):
        report(spark, make_site(spark), term)


def test_orphaned_folder_sizes(spark):
    site = make_site(
        spark,
        xyf_urls=UPLOAD_PATHS + UPLOAD_PATHS[:1],
        xyf_files=UPLOAD_SIZES,
        course_main=[course(1, "A")],
    )
    assert rows(orphaned_folders(spark, site)) == [
        ("a ", 2500.0, "/internal/courses/a ")
    ]
    assert rows(orphaned_folders(spark, site, in_terabytes=True)) == [
        ("a ", 0.0, "/internal/courses/a ")
    ]


@pytest.mark.parametrize(
    ("by_policy", "asked", "size"),
    [
        (False, None, 1150000.9),
        (True, None, 1.1),
        (False, True, 1.1),
        (True, False, 1150000.9),
    ],
)
def test_orphaned_folders_report_supports_terabytes(
    spark, tmp_path, by_policy, asked, size
):
    # The size must be truncated to whole megabytes before conversion to get 1.1 rather than 1.2.
    policy = Policy(orphans=OrphanRules(in_terabytes=by_policy))
    site = make_site(
        spark, policy, xyf_urls=UPLOAD_PATHS, xyf_files=[(2, 1_150_000_900_000, None)]
    )
    report_df = report_orphaned_folders(spark, site, str(tmp_path), in_terabytes=asked)
    assert rows(report_df) == [("A", size, "/internal/courses/A")]
    assert read_csv_files(tmp_path / f"orphaned-internal-{RUN_TIMESTAMP}")[0][1:] == [
        ["A", str(size), "/internal/courses/A"]
    ]


@pytest.mark.parametrize(
    ("paths", "course_id"), [(UPLOAD_PATHS, None), (UPLOAD_PATHS[1:], "A")]
)
def test_null_course_id_or_missing_root_returns_no_orphans(spark, paths, course_id):
    site = make_site(
        spark,
        xyf_urls=paths,
        xyf_files=UPLOAD_SIZES,
        course_main=[course(1, course_id)],
    )
    assert rows(orphaned_folders(spark, site)) == []


def test_multiple_upload_roots_raise_source_error(spark):
    with pytest.raises(SourceError, match="several folders"):
        orphaned_folders(
            spark,
            make_site(spark, xyf_urls=[*UPLOAD_PATHS, path(9, "/internal/courses")]),
        )


def test_written_report_preserves_order_across_files_and_fills_nulls(
    spark, tmp_path, large_cluster
):
    course_ids = [f"ORG-{number:04}" for number in range(2000)]
    site = make_site(
        spark,
        course_main=[
            course(pk1, course_id, name=None)
            for pk1, course_id in enumerate(reversed(course_ids))
        ],
        course_users=[(pk1, 1, "S", CUTOFF) for pk1 in range(len(course_ids))],
    )
    run = run_report(
        spark,
        Settings(site, str(tmp_path)),
        Request("stale-courses", "1161"),
        DEFAULT_RUN_AT,
    )
    files = read_csv_files(tmp_path / f"stale-courses-1161-{RUN_TIMESTAMP}")
    assert len(files) > 1
    assert [line for lines in files for line in lines[1:]] == [
        ["2015-03-02 00:00:00.000000", "2010-01-01 00:00:00.000000", course_id, "N/A"]
        for course_id in course_ids
    ]
    assert rows(run.rows) == [
        (CUTOFF, CREATED_AT, course_id, None) for course_id in course_ids
    ]


def test_media_report_uses_configured_threshold_and_extensions(spark, tmp_path):
    file_names = ["a.mp3", "b.mp4", "c.pdf"]
    site = make_site(
        spark,
        xyf_urls=[path(n, f"/courses/ORG/{name}") for n, name in enumerate(file_names)],
        xyf_files=[(0, 2_000_000, "x"), (1, 2_000_000, "x"), (2, 2_500_001, "x")],
    )
    settings = Settings(
        site,
        str(tmp_path),
        Policy(media=MediaRules(mb_threshold=2.5, extensions=("mp4",))),
    )
    assert to_multiset(
        run_report(spark, settings, Request("mediafiles")).rows.select("file_name")
    ) == to_multiset(zip(file_names[1:]))


def test_empty_reports_are_written_with_header_and_output_name(spark, tmp_path):
    force_completion_header = "PI UID,PI First Name,PI Last Name,PI Email,Course ID,Course Name,Test Name,Path to Test"
    run_report_requests(
        spark, Settings(make_site(spark), str(tmp_path)), BATCH_REQUESTS, DEFAULT_RUN_AT
    )
    assert {folder.name: read_csv_files(folder) for folder in tmp_path.iterdir()} == {
        f"stale-courses-all-{RUN_TIMESTAMP}": [
            [["last access", "date created", "course id", "course name"]]
        ],
        f"force-completion-1157-{RUN_TIMESTAMP}": [
            [force_completion_header.split(",")]
        ],
        f"hardlinks-lazy-1157-{RUN_TIMESTAMP}": [[["course id", "link found"]]],
        f"hardlinks-greedy-1157-{RUN_TIMESTAMP}": [[["course id", "link found"]]],
        f"mediafiles-all-{RUN_TIMESTAMP}": [
            [["file path", "file name", "size (mb)", "mime type"]]
        ],
        f"orphaned-internal-{RUN_TIMESTAMP}": [[["course id", "size (mb)", "path"]]],
    }


def test_batch_returns_row_counts_and_rejection_reasons(spark, data_dir, tmp_path):
    outcomes = rows(
        run_report_requests(
            spark,
            Settings(data_dir / "sf0.001", str(tmp_path)),
            BATCH_REQUESTS,
            DEFAULT_RUN_AT,
        )
    )
    connection = connect_duckdb(data_dir / "sf0.001")
    report_names = "stale_courses force_completion hardlinks_lazy hardlinks_greedy media_files_all_terms orphaned_folders"
    for (_, status, output_name, row_count), report_name in zip(
        outcomes, report_names.split()
    ):
        assert status == "written"
        assert row_count == sum(
            len(lines) - 1 for lines in read_csv_files(tmp_path / output_name)
        )
        assert row_count == len(connection.sql(statement(report_name)).fetchall())
    assert outcomes[6:] == [
        (7, "term_required", None, None),
        (8, "invalid_term", None, None),
        (9, "invalid_term", None, None),
        (10, "unknown_report", None, None),
    ]


def test_requests_for_same_output_share_one_run(spark, tmp_path):
    request = Request("mediafiles")
    settings = Settings(make_site(spark), str(tmp_path))
    outcomes = run_report_requests(
        spark, settings, [request, replace(request, greedy=True)], DEFAULT_RUN_AT
    )
    assert rows(outcomes) == [
        (number, "written", f"mediafiles-all-{RUN_TIMESTAMP}", 0) for number in (1, 2)
    ]


def test_invalid_request_writes_no_output(spark, tmp_path):
    with pytest.raises(InvalidRequestError) as exc_info:
        run_report(
            spark, Settings(make_site(spark), str(tmp_path)), Request("grades", "1152")
        )
    assert exc_info.value.status == "unknown_report"
    assert list(tmp_path.iterdir()) == []
