"""Tests for the storage purge: which entries are removed or retained, and that removed rows stay recoverable."""

import pyarrow.parquet as pq

from course_audit.jobs.retirement import purge_unused_storage
from tests.support import (
    anchor,
    assert_rows,
    to_multiset,
    with_read_counter,
    course,
    item,
    path,
    make_site,
    with_extra_columns,
)

GONE = "/internal/courses/GONE"


def test_purges_unused_entries_and_retains_linked_entries_with_their_folders(
    spark, tmp_path
):
    kept_paths = [
        path(1, "/internal/courses"),
        path(2, "/courses/LIVE"),
        path(10, GONE, 1),
        path(11, f"{GONE}/used", 10),
        path(12, f"{GONE}/used/a.pdf", 11),
        # A folder shared with an existing course, and its contents.
        path(15, f"{GONE}/shared", 10),
        path(15, "/courses/LIVE/shared", 2),
        path(16, "/courses/LIVE/shared/c.pdf", 15),
        path(20, "/courses/DELETED/My Notes.pdf"),
        (None, None, None, None),
    ]
    removed_paths = [
        path(13, f"{GONE}/idle", 10),
        *[path(14, f"{GONE}/idle/b.pdf", 13)] * 2,
        (None, 13, "no id", None),
        path(21, "/courses/LIVE/binned.pdf", 2),
        path(23, "/courses/LIVE/binned.pdf/stray", 21),
        path(17, f"{GONE}/no row", 10),
    ]
    kept_files = [
        (10, 900, None),
        (11, 100, None),
        (12, 100, "x"),
        (16, 7, "x"),
        (20, 50, "trash"),
        (23, 1, "x"),
    ]
    removed_files = [
        (13, 800, None),
        (14, 800, "x"),
        (21, 60, "trash"),
        (22, None, "x"),
    ]
    site = make_site(
        spark,
        course_main=[course(1, "LIVE")],
        course_contents=[
            item(
                1,
                body=anchor("/bbcswebdav/xid-12_1") * 2
                + anchor("/bbcswebdav/xid-20_1"),
                available="N",
            ),
            item(
                2,
                body=anchor("/bbcswebdav/courses/deleted/my%20notes.PDF?v=1")
                + anchor("/bbcswebdav/xid-20_1"),
            ),
            item(3, course=9, body=anchor("/bbcswebdav/xid-14_1")),
            item(4, body=anchor("/bbcswebdav/xid-23_1")),
        ],
        xyf_urls=kept_paths + removed_paths,
        xyf_files=kept_files + removed_files,
    )

    plan_df = purge_unused_storage(spark, with_extra_columns(site), str(tmp_path))

    assert_rows(
        plan_df,
        (10, "held", 0, 0),
        (11, "held", 0, 0),
        (12, "held", 1, 0),
        (13, "purged", 0, 0),
        (14, "purged", 0, 800),
        (17, "purged", 0, 0),
        (20, "held", 2, 0),
        (21, "purged", 0, 0),
        (22, "purged", 0, 0),
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/plan")) == to_multiset(plan_df)
    expected_outputs = {
        "kept": (kept_paths, kept_files),
        "removed": (removed_paths, removed_files),
    }
    for subdir, expected_tables in expected_outputs.items():
        for table_name, expected_rows in zip(
            ("xyf_urls", "xyf_files"), expected_tables
        ):
            actual_rows = pq.read_table(
                tmp_path / subdir / f"{table_name}.parquet"
            ).to_pylist()
            assert to_multiset(row.values() for row in actual_rows) == to_multiset(
                (*row, *"abcd") for row in expected_rows
            )


def test_malformed_and_duplicate_rows_are_written_to_exactly_one_output(
    spark, tmp_path
):
    kept_paths = [
        path(1, "/internal/courses"),
        path(30, "/loop", 30),
        (None, 1, "no id", None),
        (None, None, None, None),
    ]
    removed_paths = [
        *[path(10, GONE, 1)] * 2,
        # A folder with a self-loop that also forms a cycle with its parent.
        path(11, f"{GONE}/loop", 10),
        *[path(11, f"{GONE}/loop/loop", 11)] * 2,
        path(10, f"{GONE}/loop/back", 11),
        # A folder whose children all have null IDs.
        (12, 11, None, None),
        *[(None, 12, None, None)] * 2,
        path(13, f"{GONE}/a.pdf", 10),
        path(13, "/unfiled.pdf"),
    ]
    files = [(10, 9, None), (12, 5, "x"), (13, 7, "x"), (13, 7, "x")]
    site = make_site(
        spark,
        course_main=[course(1, "LIVE")],
        xyf_urls=kept_paths + removed_paths,
        xyf_files=files,
    )

    plan_df = purge_unused_storage(spark, site, str(tmp_path))

    assert_rows(
        plan_df,
        *((file_id, "purged", 0, 0) for file_id in (10, 11, 12)),
        *[(13, "purged", 0, 7)] * 2,
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/kept/xyf_urls.parquet"), *kept_paths)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/removed/xyf_urls.parquet"), *removed_paths
    )


def test_empty_storage_has_nothing_to_purge(spark, tmp_path):
    assert_rows(purge_unused_storage(spark, make_site(spark), str(tmp_path)))
    assert_rows(spark.read.parquet(f"{tmp_path}/removed/xyf_urls.parquet"))


def test_purge_steps_reuse_storage_table_scans(spark, tmp_path):
    paths = [
        path(1, "/internal/courses"),
        path(10, GONE, 1),
        path(11, f"{GONE}/a", 10),
        path(12, f"{GONE}/b", 10),
    ]
    files = [(10, 3, None), (11, 1, "x"), (12, 2, "x")]
    contents = [item(1, body=anchor("/bbcswebdav/xid-11_1"))]
    site = make_site(
        spark,
        course_main=[course(1)],
        course_contents=contents,
        xyf_urls=paths,
        xyf_files=files,
    )
    paths_df, path_read_counter = with_read_counter(site.table("xyf_urls"))
    files_df, file_read_counter = with_read_counter(site.table("xyf_files"))
    site = site.with_table("xyf_urls", paths_df).with_table("xyf_files", files_df)

    plan_df = purge_unused_storage(spark, site, str(tmp_path))

    assert_rows(plan_df, (10, "held", 0, 0), (11, "held", 1, 0), (12, "purged", 0, 2))
    assert path_read_counter.value <= 11 * len(
        paths
    ) and file_read_counter.value <= 6 * len(files)
