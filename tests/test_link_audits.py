"""Tests for the link audits, using small synthetic sites and hand-computed expected rows."""

from datetime import datetime

from course_audit.plans.links import (
    course_graph,
    extraction,
    file_links,
    hardlinks,
    triage,
    tuning,
)
from tests.support import anchor, assert_rows, course, item, rows, make_site

BIO = "1157-UNI00-BIO-1"


def make_item_with_links(pk1, course_pk1, *urls, **columns):
    return item(pk1, course=course_pk1, body="".join(map(anchor, urls)), **columns)


def file_of(course_id):
    return f"/bbcswebdav/courses/{course_id}/notes.pdf"


def test_first_hardlink_per_item(spark):
    bodies = [
        '<img src="a.png"><a href="B.pdf">',
        "",
        None,
        '<IMG SRC="C.png">',
        f"<!-- {anchor('d.pdf')} -->",
    ]
    site = make_site(
        spark, course_contents=[item(pk1, body=body) for pk1, body in enumerate(bodies)]
    )
    assert_rows(
        extraction.first_hardlink_per_item(spark, site),
        (0, "b.pdf"),
        (1, None),
        (3, "c.png"),
        (4, None),
    )


def test_audit_fetched_html_files(spark):
    html = "".join(map(anchor, ["http://x.org/", " ", "X.pdf", "x.pdf"]))
    site = make_site(spark, pages=[(1, "same", html), (2, "same", None)])
    assert_rows(
        extraction.audit_fetched_html_files(spark, site),
        (1, "same", 3, 2, "x.pdf"),
        (2, "same", 0, 0, None),
    )


def test_hardlink_worklist_and_examples(spark):
    duplicate_link_body = anchor("A.pdf") + '<img src="a.pdf">' + anchor("#top")
    items = [
        item(1, title="Unit"),
        item(2, 1, title=None, body=duplicate_link_body),
        make_item_with_links(3, 1, "b.pdf", parent=3),
    ]
    items += [
        make_item_with_links(4, 2, "c.pdf"),
        make_item_with_links(5, None, "d.pdf"),
    ]
    site = make_site(
        spark,
        course_main=[course(1), course(2, "1161-UNI00-ART")],
        course_contents=items,
    )
    assert_rows(
        hardlinks.hardlink_worklist(spark, site),
        (2, "a.pdf", BIO, None, "Unit", "relative", 2),
        (3, "b.pdf", BIO, "Item", None, "relative", 1),
    )
    assert_rows(
        hardlinks.hardlink_examples(spark, site),
        (1, 2, "a.pdf", None, duplicate_link_body),
        (2, 4, "c.pdf", "Item", anchor("c.pdf")),
    )


def test_link_rule_summary(spark):
    items = [
        make_item_with_links(1, 1, "a.pdf", "A.pdf", "b.pdf", "http://x.org"),
        make_item_with_links(2, 2, "a.pdf"),
        make_item_with_links(3, 9, "a.pdf"),
    ]
    site = make_site(
        spark, course_main=[course(1), course(2, None)], course_contents=items
    )
    assert_rows(
        tuning.link_rule_summary(spark, site),
        ("1157", "relative", 3, 2, 1, 1, 0.75),
        ("1157", "external", 1, 1, 1, 1, 0.25),
        ("none", "relative", 2, 1, 2, 1, 1.0),
    )


def test_link_exemption_impact(spark):
    items = [
        make_item_with_links(1, 1, "/webapps/login", "/webapps/login"),
        make_item_with_links(2, 2, "/webapps/login", "already-flagged.pdf"),
        make_item_with_links(
            3, 3, "/webapps/login/webapps/portal", "http://x.org/webapps/login"
        ),
        make_item_with_links(4, None, "/bbcswebdav/institution/logo.png"),
    ]
    impact_rows = rows(
        tuning.link_exemption_impact(spark, make_site(spark, course_contents=items))
    )
    expected_nonzero_rows = {
        ("webapps/login", 5, 3, 1),
        ("webapps/portal", 1, 0, 0),
        ("/institution/", 1, 0, 0),
    }
    assert (
        len(impact_rows) == 9
        and {row for row in impact_rows if any(row[1:])} == expected_nonzero_rows
    )


def test_external_host_inventory(spark):
    items = [
        make_item_with_links(
            1, 1, "HTTP://me@WWW.x.org:80/a", "http://www.x.org?b", "http://www.x.org?b"
        ),
        make_item_with_links(
            2,
            None,
            "http://www.x.org?b",
            "http:///no-host",
            "https://x.org",
            "local.pdf",
        ),
    ]
    inventory_df = tuning.external_host_inventory(
        spark, make_site(spark, course_contents=items)
    )
    assert_rows(inventory_df, ("www.x.org", 4, 2, 2, 1), ("x.org", 1, 1, 1, 0))


def test_link_review_sample(spark):
    # The SHA-256 digests of c, b and a start with 2e, 3e and ca.
    site = make_site(
        spark,
        course_contents=[
            make_item_with_links(5, 1, *"aaab"),
            make_item_with_links(3, 1, *"Bc#"),
        ],
    )
    sample_df = tuning.link_review_sample(spark, site, per_rule=2)
    assert_rows(
        sample_df,
        ("relative", 1, "c", 1, 3),
        ("relative", 2, "b", 2, 3),
        ("other", 1, "#", 1, 3),
    )


def test_frequent_flagged_urls(spark):
    urls = ["a.pdf", " A.pdf"] * 1498 + ["b.pdf"] * 3 + ["c.pdf"] + ["#"] * 50
    frequent_urls_df = tuning.frequent_flagged_urls(
        spark, make_site(spark, course_contents=[make_item_with_links(1, 1, *urls)])
    )
    assert_rows(
        frequent_urls_df,
        ("a.pdf", "relative", 2996, 3000),
        ("b.pdf", "relative", 3, 3000),
    )


def test_broken_managed_links(spark):
    urls = [
        f"/bbcswebdav/{name}"
        for name in ("xid-1_1", "XID-1_2?v", "xid-2_1", "xid-3_1", "xid-4_1", "xid-")
    ]
    files = [(1, 5, "trash"), (2, 5, None), (3, 5, "Trash")]
    site = make_site(
        spark, course_contents=[make_item_with_links(1, None, *urls)], xyf_files=files
    )
    assert_rows(
        file_links.broken_managed_links(spark, site),
        (1, 1, None, "trash", 2),
        (1, 4, None, "missing", 1),
    )


def test_cross_course_links_and_course_link_groups(spark):
    targets_by_course = [
        ["B%20b", "B%20b", "A"],
        ["b%20B"],
        [""],
        ["B b", "Gone"],
        ["Gone"],
        ["D"],
    ]
    site = make_site(
        spark,
        course_main=[
            course(pk1, course_id)
            for pk1, course_id in enumerate(["A", "a", "B b", "C", "D", None])
        ],
        course_contents=[
            make_item_with_links(pk1, pk1, *map(file_of, target_ids))
            for pk1, target_ids in enumerate(targets_by_course)
        ],
    )
    assert_rows(
        course_graph.cross_course_links(spark, site),
        ("a", "b b", 3, 2, True),
        ("c", "b b", 1, 1, True),
        ("c", "gone", 1, 1, False),
        ("d", "gone", 1, 1, False),
    )
    groups_df = course_graph.course_link_groups(spark, site)
    assert_rows(groups_df, ("a", "a", 3), ("b b", "a", 3), ("c", "a", 3), ("d", "d", 1))


def test_stale_course_deletion_plan(spark):
    course_ids = ["LIVE", "S1", "S2", "S3", "S4", "twin", "TWIN"]
    active_ids = {"LIVE", "TWIN"}
    links = [(0, "S1"), (1, "S2"), (3, "S4"), (4, "S3"), (3, "S2")]
    site = make_site(
        spark,
        course_main=[
            course(pk1, course_id) for pk1, course_id in enumerate(course_ids)
        ],
        course_users=[
            (pk1, 1, "S", datetime(2016 if course_id in active_ids else 2012, 1, 1))
            for pk1, course_id in enumerate(course_ids)
        ],
        course_contents=[
            make_item_with_links(pk1, source_pk1, file_of(target_id))
            for pk1, (source_pk1, target_id) in enumerate(links)
        ],
    )
    plan_df = course_graph.stale_course_deletion_plan(spark, site)
    assert_rows(
        plan_df,
        ("s1", "keep", 1),
        ("s2", "keep", 2),
        ("s3", "delete", None),
        ("s4", "delete", None),
    )


def test_mail_redirect_targets(spark):
    redirect_url = "https://MAIL.example.edu/owa/redir.aspx"
    items = [
        make_item_with_links(
            1,
            7,
            "a.pdf",
            f"{redirect_url}?C=1&amp;URL=http%3a%2f%2fx.org%2fA+b",
            redirect_url,
        )
    ]
    targets_df = triage.mail_redirect_targets(
        spark, make_site(spark, course_contents=items)
    )
    assert_rows(targets_df, (1, 1, 7, "http://x.org/A+b"), (1, 2, 7, None))


def test_course_page_links(spark):
    own_url, other_url, deleted_url = (
        f"/webapps/content/list?course_id=_{pk1}_1" for pk1 in (1, 2, 3)
    )
    items = [
        make_item_with_links(1, 1, own_url, own_url, other_url, deleted_url),
        make_item_with_links(2, None, own_url),
    ]
    assert_rows(
        triage.course_page_links(
            spark,
            make_site(spark, course_main=[course(1), course(2)], course_contents=items),
        ),
        (1, 1, "own_course", 2),
        (1, 2, "other_course", 1),
        (1, 3, "deleted_course", 1),
        (None, 1, "existing_course", 1),
    )


def test_hardlink_priorities_are_sorted_by_exposure_descending(spark):
    site = make_site(
        spark,
        course_main=[course(pk1, course_id) for pk1, course_id in enumerate("ABCD")],
        course_users=[
            (0, 1, "S", None),
            (1, 1, "P", None),
            (2, 1, "S", None),
            (2, 1, "S", None),
            (2, 2, "S", None),
        ],
        course_contents=[
            item(9, available="N"),
            make_item_with_links(0, 0, "a", parent=9),
            make_item_with_links(1, 1, "a"),
            make_item_with_links(2, 2, "a"),
        ],
    )
    expected = [(2, "C", 1, 1, 2, 2), (0, "A", 1, 0, 1, 0), (1, "B", 1, 1, 0, 0)]
    assert rows(triage.hardlink_priorities(spark, site)) == expected
