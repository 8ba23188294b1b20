"""Tests for term-partitioned snapshots: partition assignment, partition pruning and overwrites."""

from collections import Counter
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from course_audit import Policy, open_site
from course_audit.jobs import layouts
from course_audit.jobs.layouts import partition_snapshot_by_term
from course_audit.jobs.reports import (
    report_hardlinks_greedy,
    report_hardlinks_lazy,
    report_media_files,
)
from course_audit.plans.content.assessments import (
    force_completion,
    force_completion_student_exposure,
)
from course_audit.plans.content.borrowing import borrowed_items
from course_audit.plans.content.services import (
    content_by_embedded_url,
    files_by_name_pattern,
)
from course_audit.plans.content.tree import folder_ancestors
from course_audit.plans.courses.catalog import term_courses
from course_audit.plans.links.hardlinks import (
    hardlink_blind_spots,
    hardlink_worklist,
    hardlinks_greedy,
)
from course_audit.plans.storage.media import media_files
from course_audit.plans.storage.usage import storage_by_course
from course_audit.policy import CourseRules
from course_audit.sources.schemas import LMS_TABLES, SourceError
from course_audit.sources.term_layout import TermLayout
from course_audit.statements import statement
from tests.messy_site import generate_messy_tables
from tests.support import (
    TEST_HANDLER,
    anchor,
    assert_rows,
    to_multiset,
    course,
    connect_duckdb,
    item,
    jobs_started,
    path,
    rows,
    make_site,
    user,
    with_extra_columns,
    write_snapshot,
)

ONE_TERM_REPORTS = {
    "hardlinks_lazy": report_hardlinks_lazy,
    "hardlinks_greedy": report_hardlinks_greedy,
    "content_by_embedded_url": content_by_embedded_url,
    "media_files": report_media_files,
    "files_by_name_pattern": files_by_name_pattern,
    "hardlink_blind_spots": hardlink_blind_spots,
    "hardlink_worklist": hardlink_worklist,
    "force_completion": force_completion,
    "force_completion_student_exposure": force_completion_student_exposure,
}


@pytest.fixture(scope="module")
def flat(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("flat"), **generate_messy_tables(seed=3)
    )


@pytest.fixture(scope="module")
def layout(spark, flat, tmp_path_factory):
    layout_dir = tmp_path_factory.mktemp("layout")
    partition_snapshot_by_term(spark, flat, str(layout_dir))
    return layout_dir


@pytest.fixture(scope="module")
def only_1157_readable(layout, tmp_path_factory):
    return corrupt_other_terms(
        copytree(layout, tmp_path_factory.mktemp("spoilt") / "layout")
    )


def corrupt_other_terms(layout_dir):
    """Corrupt the site-wide index and the partitions of every term except 1157, so that reading them fails."""
    for file in layout_dir.rglob("*.parquet"):
        if not {"layout_term=1157", "layout_term=all", "part=1157"} & set(file.parts):
            file.write_bytes(b"not a table")
    return layout_dir


def test_rows_are_partitioned_by_term_with_all_columns(spark, tmp_path):
    shared_file = (1, 5, "x")
    shared_attachment = (1, "shared")
    expected_partitions = {
        "course_main": {
            "1157": [course(1)],
            "1161": [course(2, "1161-UNI00-")],
            "none": [course(3, "1152-UNI00-A")],
        },
        "lms_users": {"all": [user(1)]},
        "course_users": {
            "1157": [(1, 1, "P", None)] * 2,
            "none": [(key, 1, "S", None) for key in (3, 9, None)],
        },
        "course_contents": {
            "1157": [item(1)],
            "1161": [item(2, 1, course=2)],
            "none": [item(3, course=None)],
        },
        "course_assessment": {"1161": [(1, 2, "Y")]},
        "content_link": {
            "1157": [(1, "COURSE_ASSESSMENT", 1)],
            "none": [(3, "FORUM", 1), (9, None, None)],
        },
        "attached_files": {
            "1157": [shared_attachment],
            "none": [shared_attachment, (2, "unnamed")],
        },
        "course_contents_files": {
            "1157": [(1, 1), (1, 1), (1, None)],
            "none": [(None, 1), (3, 1)],
        },
        "xyf_urls": {
            "1157": [
                path(1, "/courses/1157-UNI00-GONE/a"),
                path(2, "/internal/courses/1157-UNI00-"),
            ],
            "1161": [path(1, "/courses/1161-UNI00-A/a")],
            "none": [
                path(3, "/Courses/1157-UNI00-A/a"),
                path(3, "/courses/x/1157-UNI00-A"),
                (None, None, None, None),
            ],
        },
        "xyf_files": {
            "1157": [shared_file, (2, 0, None)],
            "1161": [shared_file],
            "none": [(3, 1, "x"), (4, 1, "x")],
        },
        "domain_course_coll": {"1157": [(7, 1)]},
        "domain_admin": {},
    }
    tables = {
        table: [row for term_rows in terms.values() for row in term_rows]
        for table, terms in expected_partitions.items()
    }
    tables |= {
        table: list(dict.fromkeys(tables[table]))
        for table in ("attached_files", "xyf_files")
    }

    counts_df = partition_snapshot_by_term(
        spark, with_extra_columns(make_site(spark, **tables)), str(tmp_path)
    )

    assert_rows(
        counts_df,
        *(
            (table, term, len(term_rows))
            for table, terms in expected_partitions.items()
            for term, term_rows in terms.items()
        ),
    )
    site = open_site(spark, tmp_path)
    for table, terms in expected_partitions.items():
        for term, term_rows in terms.items():
            partition = pq.read_table(
                tmp_path / "version=1" / table / f"layout_term={term}",
                partitioning=None,
            )
            assert to_multiset(
                row.values() for row in partition.to_pylist()
            ) == to_multiset((*row, *"abcd") for row in term_rows)
        assert to_multiset(site.table(table)) == to_multiset(tables[table])


@pytest.mark.parametrize("name", ONE_TERM_REPORTS)
def test_report_prunes_other_terms_and_matches_flat_snapshot(
    spark, flat, only_1157_readable, name
):
    expected = connect_duckdb(flat).sql(statement(name)).fetchall()
    assert expected and to_multiset(
        ONE_TERM_REPORTS[name](spark, only_1157_readable)
    ) == to_multiset(expected)


def test_greedy_report_prunes_partitions_in_both_branches(spark, layout):
    partitions = {
        Path(file).parts[-4:-2]
        for file in hardlinks_greedy(spark, layout, "1161").inputFiles()
    }
    tables = [
        "course_main",
        "course_contents",
        "course_contents_files",
        "attached_files",
    ]
    assert partitions == {(table, "layout_term=1161") for table in tables}


def test_term_partition_includes_cross_term_tests_and_ancestors(spark, tmp_path):
    # Assign 40 nested folders round-robin to three courses; the last folder belongs to term 1157.
    folders = [
        item(pk1, pk1 - 1, course=1 + pk1 % 3, title=str(pk1)) for pk1 in range(40)
    ]
    site = make_site(
        spark,
        course_main=[course(1), course(2, "1161-UNI00-ART-1"), course(3, "SANDBOX")],
        lms_users=[user(1)],
        course_users=[(1, 1, "P", None)],
        course_assessment=[(1, 1, "Y")],
        content_link=[(51, "COURSE_ASSESSMENT", 1)] * 2 + [(52, "FORUM", 1)],
        course_contents=[
            *folders,
            item(50, 39, course=2, title="50"),
            item(51, 50, course=2, handler=TEST_HANDLER, body=anchor("foreign.pdf")),
            item(52, 50, course=2, handler=TEST_HANDLER),
            item(60, 61, body=anchor("own.pdf")),
            item(61, 62, course=3),
            item(62, 61, course=None),
        ],
    )
    ancestor_terms = {
        pk1: "1161" if pk1 % 3 == 1 else "none" for pk1 in range(40) if pk1 % 3
    }
    ancestor_terms |= {50: "1161", 61: "none", 62: "none"}
    assert_rows(
        borrowed_items(spark, site).filter("term = '1157'").drop("term"),
        (51, "1161", "test"),
        *(
            (pk1, source_term, "ancestor")
            for pk1, source_term in ancestor_terms.items()
        ),
    )

    partition_snapshot_by_term(spark, with_extra_columns(site), str(tmp_path))
    corrupt_other_terms(tmp_path)
    breadcrumb = " > ".join(map(str, [*range(40), 50]))
    assert rows(force_completion(spark, tmp_path).select("path_to_test")) == [
        (breadcrumb,)
    ]
    assert rows(
        hardlink_worklist(spark, tmp_path).select("item_pk1", "url", "breadcrumb")
    ) == [(60, "own.pdf", None)]


def test_write_coalesces_small_terms_and_splits_large_terms(
    spark, tmp_path, session_conf
):
    session_conf({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"})
    term_expr = "if(id % 100 = 0, '1161', '1157') AS term"
    skewed_df = spark.range(40_000, numPartitions=20).selectExpr(
        "struct(id, sha2(string(id), 256) AS body) row", term_expr
    )
    TermLayout(str(tmp_path), "", "", {}).write(skewed_df, "items")
    file_counts = Counter(file.parts[-3] for file in tmp_path.rglob("*.parquet"))
    assert file_counts["layout_term=1161"] == 1 and file_counts["layout_term=1157"] >= 8


def test_empty_term_returns_no_rows_and_invalid_term_raises(spark, layout):
    assert rows(force_completion(spark, layout, "1994")) == []
    assert (
        rows(hardlinks_greedy(spark, layout, "1994"))
        == rows(media_files(spark, layout, "1994"))
        == []
    )
    with pytest.raises(ValueError, match="invalid term"):
        media_files(spark, layout, "../1157")


def test_different_term_pattern_falls_back_to_full_scan(spark, layout):
    site = open_site(
        spark, layout, Policy(courses=CourseRules(term_pattern="[0-9]{4}"))
    )
    assert {row.course_id for row in term_courses(spark, site, "1152").collect()} == {
        "1152-UNI00-BIO-1"
    }


@pytest.mark.parametrize("source", ["flat", "layout"])
def test_embedded_url_report_has_bounded_job_count(spark, request, source):
    source_dir = request.getfixturevalue(source)
    with jobs_started(spark) as jobs:
        content_by_embedded_url(spark, source_dir).collect()
    assert len(jobs) <= 18


def test_rewrite_replaces_layout_only_on_success(spark, layout, tmp_path, monkeypatch):
    layout_dir = str(copytree(layout, tmp_path / "layout"))
    updated_site = make_site(spark, course_main=[course(77)])
    original_courses = to_multiset(open_site(spark, layout_dir).courses)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.setattr(layouts, "AncestorIndex", None)
        partition_snapshot_by_term(spark, updated_site, layout_dir)
    assert to_multiset(open_site(spark, layout_dir).courses) == original_courses
    assert_rows(
        partition_snapshot_by_term(spark, updated_site, layout_dir),
        ("course_main", "1157", 1),
    )
    assert [
        open_site(spark, layout_dir).table(table).count() for table in LMS_TABLES
    ] == [1] + [0] * 11


def test_term_assignment_spreads_skewed_course_across_tasks(
    spark, tmp_path, shuffled_joins, monkeypatch
):
    site = make_site(
        spark,
        course_main=[course(1)],
        course_contents=[item(pk1) for pk1 in range(40_000)],
    )
    original_write = TermLayout.write
    partition_sizes = []

    def write_and_count(self, assigned_df, table):
        if table == "course_contents":
            partition_sizes.extend(
                size
                for _, size in rows(
                    assigned_df.groupBy(F.spark_partition_id()).agg(F.count("term"))
                )
            )
        original_write(self, assigned_df, table)

    monkeypatch.setattr(TermLayout, "write", write_and_count)
    counts_df = partition_snapshot_by_term(spark, site, str(tmp_path))
    assert_rows(
        counts_df, ("course_main", "1157", 1), ("course_contents", "1157", 40_000)
    )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 40_000 / 3


def test_rejects_column_conflicting_with_partition_column(spark, tmp_path):
    site = make_site(spark)
    conflicting_site = site.with_table(
        "lms_users", site.table("lms_users").withColumn("Layout_Term", F.lit(1))
    )
    with pytest.raises(SourceError, match="lms_users.Layout_Term"):
        partition_snapshot_by_term(spark, conflicting_site, str(tmp_path))
    assert list(tmp_path.iterdir()) == []
