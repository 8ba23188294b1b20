"""Tests for the initial load and incremental refresh of the persisted link index."""

import pytest
from pyspark.sql import functions as F

from course_audit import Policy
from course_audit.jobs import link_index
from course_audit.jobs.link_index import read_link_index, refresh_link_index
from course_audit.plans.links.extraction import classify_links
from course_audit.policy import LinkRules
from course_audit.statements import statement
from tests.support import (
    anchor,
    assert_rows,
    to_multiset,
    with_read_counter,
    connect_duckdb,
    item,
    rows,
    make_site,
)

HARD, SAFE = anchor("notes.pdf"), anchor("#top")
OLD_BODIES = {
    1: HARD + anchor(" ") + SAFE,
    2: HARD * 2,
    3: HARD,
    4: "no links",
    5: None,
    6: HARD,
    7: "é",
    9: None,
}
NEW_BODIES = {
    1: OLD_BODIES[1],
    2: HARD + SAFE * 2,
    4: "No links",
    5: "",
    6: None,
    7: "é",
    8: HARD,
    9: None,
}


def make_site_with_bodies(spark, bodies, policy=Policy()):
    return make_site(
        spark,
        policy,
        course_contents=[item(pk1, body=body) for pk1, body in bodies.items()],
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Build an index from `OLD_BODIES` and return its directory."""
    assert rows(read_link_index(spark, str(tmp_path))) == []
    refresh_link_index(spark, make_site_with_bodies(spark, OLD_BODIES), str(tmp_path))
    return str(tmp_path)


@pytest.fixture
def audited(folder, monkeypatch):
    """Record the keys of the items whose HTML is parsed after the initial load."""
    item_keys = []
    original_with_links = link_index.with_links

    def with_links_spy(bodies_df):
        item_keys.extend(row.item_pk1 for row in bodies_df.collect())
        return original_with_links(bodies_df)

    monkeypatch.setattr(link_index, "with_links", with_links_spy)
    return item_keys


def test_initial_load_indexes_all_classified_links(spark, data_dir, tmp_path):
    summary_df = refresh_link_index(spark, data_dir / "sf0.01", str(tmp_path))
    expected = (
        connect_duckdb(data_dir / "sf0.01").sql(statement("classify_links")).fetchall()
    )
    assert to_multiset(read_link_index(spark, str(tmp_path))) == to_multiset(expected)
    totals_df = summary_df.groupBy("change").sum(
        "links_before", "links_after", "flagged_after"
    )
    assert rows(totals_df) == [
        ("added", 0, len(expected), sum(row[-1] for row in expected))
    ]


def test_initial_load_reads_each_body_once(spark, tmp_path):
    site = make_site_with_bodies(spark, OLD_BODIES)
    contents_df, read_counter = with_read_counter(site.table("course_contents"))
    assert (
        len(
            rows(
                refresh_link_index(
                    spark,
                    site.with_table("course_contents", contents_df),
                    str(tmp_path),
                )
            )
        )
        == 6
    )
    assert read_counter.value == len(OLD_BODIES)


def test_initial_load_handles_null_keys_duplicate_keys_and_empty_input(spark):
    contents = [
        item(None, body=HARD),
        *[item(1, body=HARD + SAFE)] * 2,
        item(2, body=""),
        item(3),
    ]
    assert_rows(
        refresh_link_index(spark, make_site(spark, course_contents=contents)),
        (0, "added", 0, 0, 0, 0),
        *[(1, "added", 0, 2, 0, 1)] * 4,
        (2, "added", 0, 0, 0, 0),
    )
    assert_rows(refresh_link_index(spark, make_site_with_bodies(spark, {})))


def test_refresh_parses_only_added_and_edited_bodies(spark, folder, audited):
    updated_site = make_site_with_bodies(spark, NEW_BODIES)
    assert_rows(
        refresh_link_index(spark, updated_site, folder),
        (1, "unchanged", 2, 2, 1, 1),
        (2, "edited", 2, 3, 2, 1),
        (3, "removed", 1, 0, 1, 0),
        (4, "edited", 0, 0, 0, 0),
        (5, "added", 0, 0, 0, 0),
        (6, "removed", 1, 0, 1, 0),
        (7, "edited", 0, 0, 0, 0),
        (8, "added", 0, 1, 0, 1),
    )
    assert sorted(audited) == [2, 4, 5, 7, 8]
    assert to_multiset(read_link_index(spark, folder)) == to_multiset(
        classify_links(spark, updated_site)
    )


def test_unchanged_snapshot_writes_no_new_version(spark, folder, audited, tmp_path):
    assert to_multiset(
        refresh_link_index(
            spark, make_site_with_bodies(spark, OLD_BODIES), folder
        ).select("change")
    ) == to_multiset([("unchanged",)] * 6)
    assert audited == [] and [
        version.name for version in tmp_path.glob("version=*")
    ] == ["version=1"]


def test_rule_change_reclassifies_all_bodies(spark, folder):
    lenient_site = make_site_with_bodies(
        spark, OLD_BODIES, Policy(links=LinkRules(safe_substrings=(".pdf",)))
    )
    totals_df = (
        refresh_link_index(spark, lenient_site, folder)
        .groupBy("change")
        .sum("flagged_before", "flagged_after")
    )
    assert rows(totals_df) == [("unchanged", 5, 0)]


def test_empty_snapshot_clears_the_index(spark, folder):
    assert to_multiset(
        refresh_link_index(spark, make_site_with_bodies(spark, {}), folder).select(
            "change"
        )
    ) == to_multiset([("removed",)] * 6)
    assert rows(read_link_index(spark, folder)) == []


def test_failed_refresh_leaves_previous_index_readable(spark, folder, monkeypatch):
    previous_rows = to_multiset(read_link_index(spark, folder))
    original_with_links = link_index.with_links
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        failing_filter = F.assert_true(F.col("item_pk1") != 8, "stopped").isNull()
        patch.setattr(
            link_index,
            "with_links",
            lambda bodies_df: original_with_links(bodies_df.filter(failing_filter)),
        )
        refresh_link_index(spark, make_site_with_bodies(spark, NEW_BODIES), folder)
    assert to_multiset(read_link_index(spark, folder)) == previous_rows
    refresh_link_index(spark, make_site_with_bodies(spark, NEW_BODIES), folder)
    assert to_multiset(read_link_index(spark, folder)) == to_multiset(
        classify_links(spark, make_site_with_bodies(spark, NEW_BODIES))
    )
