"""Tests for the content audits on small synthetic sites, with hand-computed expected rows."""

import pytest

from course_audit.plans.content import assessments, attachments, services, tree
from tests.support import (
    TEST_HANDLER,
    anchor,
    assert_rows,
    course,
    item,
    path,
    rows,
    make_site,
    user,
)

BIO, ART = "1157-UNI00-BIO", "1161-UNI00-ART"
INTEGRATION = "resource/x-bbgs-nbc-contentintegration"
PLAYER = "https://media.example.edu/~video/mediaPlayer"


@pytest.fixture(scope="module")
def trees(spark):
    """Site with a chain (1 > 2 > 3), an orphan (4), a cycle (5 and 6, with 7 under 6) and a self-loop (8)."""
    items = [
        item(1, title="VISTA_ORGANIZER_PAGES.label", body="not counted"),
        item(2, 1, title=None, available="y", body="é"),
        item(3, 2, course=2, body=anchor("a")),
        item(4, 99),
        item(5, 6, available=None),
        item(6, 5, course=None, body="abc"),
        item(7, 6),
        item(8, 8),
    ]
    return make_site(spark, course_contents=items)


def test_content_ancestors(spark, trees):
    ancestor_chains = [[1], [2, 1], [3, 2, 1], [4], [5, 6], [6, 5], [7, 6, 5], [8]]
    expected = [
        (chain[0], ancestor, distance)
        for chain in ancestor_chains
        for distance, ancestor in enumerate(chain)
    ]
    assert_rows(tree.content_ancestors(spark, trees), *expected)


def test_content_breadcrumbs(spark, trees):
    acyclic_rows = [
        (1, 1, 0, ""),
        (2, 1, 1, "Course Content"),
        (3, 1, 2, "Course Content > "),
        (4, 4, 0, ""),
    ]
    assert_rows(
        tree.content_breadcrumbs(spark, trees),
        *acyclic_rows,
        *((pk1, None, None, None) for pk1 in (5, 6, 7, 8)),
    )


def test_content_tree_defects(spark, trees):
    assert_rows(
        tree.content_tree_defects(spark, trees),
        (3, "other_course", 2, 2),
        (4, "missing_parent", 99, 1),
        (5, "on_cycle", 6, 1),
        (6, "on_cycle", 5, None),
        (7, "below_cycle", 6, 1),
        (8, "on_cycle", 8, 1),
    )


def test_content_effective_availability(spark, trees):
    hidden_by = {1: None, 2: 2, 3: 2, 4: None, 5: 5, 6: 5, 7: 5, 8: None}
    expected = [
        (pk1, hidden_by_pk1 is None, hidden_by_pk1)
        for pk1, hidden_by_pk1 in hidden_by.items()
    ]
    assert_rows(tree.content_effective_availability(spark, trees), *expected)


def test_content_subtree_totals(spark, trees):
    expected = [(1, 2, 1, 22, 2), (2, 1, 1, 20, 1), (5, 2, 0, 3, 2), (6, 2, 0, 0, 1)]
    assert_rows(tree.content_subtree_totals(spark, trees), *expected)


@pytest.fixture(scope="module")
def retiring(spark):
    file_names = [
        "VT12_a.html",
        "VT12_a.html",
        "vt12_a.html",
        "T1_a.html",
        "VT12_a.html.bak",
        "VT12_a.html\n",
    ]
    return make_site(
        spark,
        course_main=[course(1, BIO), course(2, ART), course(3, None)],
        lms_users=[user(1, "zed", None), user(2, None, "x@example.edu")],
        course_users=[
            (1, 1, "P", None),
            (1, 1, "P", None),
            (2, 1, "P", None),
            (2, 2, "P", None),
            (1, 2, "p", None),
        ]
        + [
            (1, 9, "P", None),
            (1, 9, "S", None),
            (1, 9, "S", None),
            (1, None, "S", None),
        ],
        course_contents=[
            item(1, title="b", handler=INTEGRATION, body=f"<!-- {PLAYER} -->"),
            item(2, 1, title="b", handler=INTEGRATION, available="N"),
            item(3, 2, title=None, handler=None, body=PLAYER),
            item(4, 99, title="C", handler=None, body=PLAYER),
            item(5, 6, title="other case", handler=None, body=PLAYER.lower()),
            item(6, 5, course=2, title=None, handler=INTEGRATION, body=PLAYER),
            item(7, 4, course=9, title="no course", handler=INTEGRATION),
        ],
        xyf_urls=[
            *(path(1, f"/courses/{BIO}/{name}") for name in file_names),
            path(2, f"/courses/{ART}/T10_b.html"),
        ],
    )


def test_content_by_handler(spark, retiring):
    expected = [
        ("zed", None, BIO, "b"),
        ("zed", None, ART, None),
        (None, "x@example.edu", ART, None),
    ]
    assert rows(services.content_by_handler(spark, retiring)) == expected


def test_content_by_embedded_url(spark, retiring):
    assert_rows(
        services.items_mentioning(spark, retiring),
        (1, 1, "b"),
        (3, 1, None),
        (4, 1, "C"),
        (6, 2, None),
    )
    expected = [("zed", None, BIO, title) for title in ("C", "b", None)]
    assert rows(services.content_by_embedded_url(spark, retiring)) == expected


def test_files_by_name_pattern(spark, retiring):
    assert_rows(
        services.files_by_name_pattern(spark, retiring),
        ("VT12_a.html", f"/courses/{BIO}/VT12_a.html"),
    )


def test_retired_service_exposure(spark, retiring):
    assert_rows(
        services.retired_service_exposure(spark, retiring),
        (1, "integration", BIO, 2, 1),
        (1, "player", BIO, 3, 1),
        (1, "reserves", BIO, 1, 1),
        *((2, service, ART, 1, 0) for service in ("integration", "player", "reserves")),
    )


def test_retired_service_worklist(spark, retiring):
    assert_rows(
        services.retired_service_worklist(spark, retiring),
        (1, "integration", BIO, "b", [], "", "top"),
        (1, "player", BIO, "b", [], "", "top"),
        (2, "integration", BIO, "b", [1], "b", "top"),
        (3, "player", BIO, None, [2, 1], "b > b", "top"),
        (4, "player", BIO, "C", [], "", "missing_parent"),
        (6, "integration", ART, None, [5], None, "cycle"),
        (6, "player", ART, None, [5], None, "cycle"),
        (7, "integration", None, "no course", [4], "C", "missing_parent"),
    )


def test_handler_usage_by_term(spark, retiring):
    assert_rows(
        services.handler_usage_by_term(spark, retiring),
        ("1157", INTEGRATION, 2, 1, 1, 1.0),
        ("1157", "(none)", 3, 3, 1, 1.0),
        ("1161", INTEGRATION, 1, 1, 1, 1.0),
        ("all", INTEGRATION, 3, 2, 2, 2 / 3),
        ("all", "(none)", 3, 3, 1, 1 / 3),
    )


def test_deployed_html_files(spark):
    file_names = ["DVD12_a.html", "test12_notes.html", "a.htm.zip", "A.HTML", None]
    file_handler = "resource/x-bb-file"
    site = make_site(
        spark,
        course_main=[course(1, None)],
        course_contents=[
            item(1, handler=file_handler),
            item(2, handler=file_handler, available="y"),
            item(3),
        ]
        + [item(4, course=9, handler=file_handler)],
        attached_files=list(enumerate(file_names)),
        course_contents_files=[
            (item_pk1, file_pk1)
            for item_pk1 in (1, 1, 2, 3, 4, None)
            for file_pk1 in range(6)
        ],
    )
    expected = [
        (1, i, 1, None, file_names[i], category)
        for i, category in enumerate(["reserve", "hidden", "reported"])
    ]
    assert_rows(attachments.deployed_html_files(spark, site), *expected)


@pytest.fixture(scope="module")
def forced(spark):
    placements = [(1, 1), (1, 1), (2, 1), (3, 2), (4, 3), (1, 4), (3, 5), (3, 6)]
    return make_site(
        spark,
        course_main=[course(1, BIO), course(2, ART), course(3, BIO)],
        lms_users=[user(1, "Abc"), user(2, None), user(3, "abc")],
        course_users=[
            (1, 1, "P", None),
            (1, 2, "P", None),
            (2, 9, "P", None),
            (3, 3, "P", None),
            (3, 1, "P", None),
        ]
        + [
            (1, 2, "S", None),
            (1, 2, "S", None),
            (3, 2, "S", None),
            (2, 3, "S", None),
            (1, 9, "S", None),
        ],
        course_assessment=[
            (1, 1, "Y"),
            (2, 1, "y"),
            (3, 1, "Y"),
            (4, 2, "Y"),
            (5, 3, "Y"),
            (6, 3, "Y"),
        ],
        course_contents=[
            item(pk1, course=course_pk1, handler=TEST_HANDLER)
            for pk1, course_pk1 in [(1, 1), (2, 2), (3, None)]
        ]
        + [item(4)],
        content_link=[
            (item_pk1, "COURSE_ASSESSMENT", test_pk1)
            for item_pk1, test_pk1 in placements
        ]
        + [(1, "FORUM", 3)],
    )


def test_assessment_placements(spark, forced):
    assert_rows(
        assessments.assessment_placements(spark, forced),
        (1, 1, True, 2, 1),
        (2, 1, False, 1, 0),
        (3, 1, True, 0, 0),
        (4, 2, True, 1, 1),
        (5, 3, True, 1, 0),
        (6, 3, True, 1, 0),
    )


def test_force_completion_student_exposure(spark, forced):
    assert_rows(
        assessments.force_completion_student_exposure(spark, forced), (2, None, 2, 3)
    )


def test_force_completion_blind_spots(spark, forced):
    blind_spots_df = assessments.force_completion_blind_spots(spark, forced)
    assert_rows(blind_spots_df, (1, BIO, "initial", 1), (2, ART, "no_instructor", 1))
