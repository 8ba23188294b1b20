"""Tests for ancestor chains with and without a persisted index, and for how much data a traversal materializes."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from course_audit import open_site
from course_audit.jobs.layouts import index_content_tree
from course_audit.jobs.reports import report_force_completion
from course_audit.operators import ancestry
from course_audit.operators.ancestry import (
    SPAN,
    AncestorIndex,
    chains,
    has_cycle,
    with_values,
)
from course_audit.operators.frames import create_small_df
from course_audit.operators.rollups import compute_subtree_totals
from course_audit.plans.content.assessments import (
    assessment_breadcrumbs,
    force_completion,
)
from course_audit.plans.content.services import retired_service_worklist
from course_audit.plans.content.tree import folder_ancestors, get_folder_chains
from course_audit.sources.schemas import SourceError
from course_audit.statements import statement
from tests.support import (
    TEST_HANDLER,
    assert_rows,
    to_multiset,
    with_read_counter,
    course,
    connect_duckdb,
    item,
    jobs_started,
    rows,
    make_site,
    stored_tables,
    user,
    write_snapshot,
    write_table,
)
from tests.test_hierarchy import (
    MISSING_PARENT,
    make_chain,
    make_forest_df,
    make_forest_with_cycles,
)

INTEGRATION_HANDLER = "resource/x-bbgs-nbc-contentintegration"


def reference_chains(parents, nodes):
    for start in set(nodes) & parents.keys():
        visited, node = {}, start
        while node in parents and node not in visited:
            visited[node], node = None, parents[node]
        yield start, list(visited), node in visited, None if node in visited else node


def normalize_chains(chains_df):
    """Return the chains as a multiset, ignoring last_parent for cyclic chains, where it can be any of their keys."""
    return to_multiset(
        chains_df.select(
            "node", "keys", has_cycle(), F.when(~has_cycle(), F.col("last_parent"))
        )
    )


def make_nodes_df(spark, keys):
    return create_small_df(spark, zip(keys), "node bigint")


def make_boundary_forest():
    """Build a forest of chains and cycles with lengths at and around the SPAN boundary."""
    parents = make_forest_with_cycles()
    for i, length in enumerate((SPAN - 1, SPAN, SPAN + 1, 2 * SPAN, 41)):
        first_key = 10_000 + 1000 * i
        parents |= make_chain(first_key, length) | make_chain(
            first_key + 200, length, MISSING_PARENT
        )
        parents |= make_chain(first_key + 400, length, top=first_key + 400 + length - 1)
    return parents


def test_reloaded_index_returns_all_chains(spark, tmp_path):
    parents = make_boundary_forest()
    assert AncestorIndex.find(spark, str(tmp_path)) is None
    AncestorIndex.build(make_forest_df(spark, parents), str(tmp_path))
    assert normalize_chains(
        AncestorIndex.find(spark, str(tmp_path)).chains()
    ) == to_multiset(reference_chains(parents, parents))


def test_deep_forest_index_has_few_levels_of_linear_size(spark):
    parents = make_chain(0, 3000, MISSING_PARENT) | make_chain(5000, 1400, top=6399)
    seeds = [
        0,
        SPAN - 1,
        SPAN,
        SPAN**2 - 1,
        SPAN**2,
        2999,
        2999,
        5000,
        None,
        MISSING_PARENT,
    ]
    index = AncestorIndex.build(make_forest_df(spark, parents))
    assert len(index.levels) == 3 and all(
        level.count() <= len(parents) for level in index.levels
    )
    assert normalize_chains(index.chains(make_nodes_df(spark, seeds))) == to_multiset(
        reference_chains(parents, seeds)
    )


def test_traversal_without_index_matches_reference(spark):
    parents = make_boundary_forest() | make_chain(20_000, 150)
    seeds = [*list(parents)[::3], 20_149, None, MISSING_PARENT]
    assert normalize_chains(
        chains(make_forest_df(spark, parents), make_nodes_df(spark, seeds))
    ) == to_multiset(reference_chains(parents, seeds))


def test_empty_forest_has_no_chains(spark):
    forest_df = make_forest_df(spark, {})
    assert (
        rows(AncestorIndex.build(forest_df).chains())
        == rows(chains(forest_df, make_nodes_df(spark, [1])))
        == []
    )


def test_with_values_preserves_key_order(spark):
    chains_df = create_small_df(
        spark,
        [(3, [3, 9, 1], None)],
        "node bigint, keys array<bigint>, last_parent bigint",
    )
    values_df = create_small_df(
        spark,
        [(1, "a"), (3, None), (9, "b"), (4, "unused")],
        "node bigint, value string",
    )
    assert rows(with_values(chains_df, values_df)) == [
        (3, [3, 9, 1], None, [None, "b", "a"])
    ]


def test_subtree_totals_handle_short_cycles_without_cycle_search(spark):
    forest_df = make_forest_df(
        spark, {1: 2, 2: 3, 3: 1, 4: 1, 5: 5, 6: MISSING_PARENT}
    ).selectExpr("*", "0 height", "node amount")
    with stored_tables(spark) as tables:
        totals_df = compute_subtree_totals(forest_df, ["amount"]).select(
            "node", "amount", "height"
        )
    assert_rows(
        totals_df, (1, 10, 2), (2, 10, 2), (3, 10, 3), (4, 4, 0), (5, 5, 0), (6, 6, 0)
    )
    assert len(tables) == 2


def make_site_tables(depth, unrelated_count=0):
    """Build tables with one force-completion test nested `depth` folders deep.

    A course in another term holds a chain of `unrelated_count` unrelated folders.
    """
    folders = [
        item(pk1, pk1 - 1 if pk1 else None, title=f"unit {pk1}") for pk1 in range(depth)
    ]
    unrelated_folders = [
        item(pk1, pk1 - 1, course=2, title="unrelated")
        for pk1 in range(1001, 1001 + unrelated_count)
    ]
    return {
        "course_main": [course(1), course(2, "1161-UNI00-ART-1")],
        "lms_users": [user(pk1) for pk1 in range(1 + unrelated_count)],
        "course_users": [
            (2 if pk1 else 1, pk1, "P", None) for pk1 in range(1 + unrelated_count)
        ],
        "course_assessment": [(1, 1, "Y")],
        "content_link": [(500, "COURSE_ASSESSMENT", 1)],
        "course_contents": [
            *folders,
            *unrelated_folders,
            item(500, depth - 1, handler=TEST_HANDLER),
            item(501, depth - 1, handler=INTEGRATION_HANDLER),
        ],
    }


def trail(depth):
    return " > ".join(f"unit {pk1}" for pk1 in range(depth))


@pytest.mark.parametrize(("depth", "indexed"), [(40, False), (3, True), (120, True)])
def test_unrelated_chain_is_not_materialized(spark, tmp_path, depth, indexed):
    def count_materialized_rows(unrelated_count):
        snapshot = write_snapshot(
            tmp_path / str(unrelated_count), **make_site_tables(depth, unrelated_count)
        )
        if indexed:
            index_content_tree(spark, snapshot, f"{tmp_path}/index")
        site = open_site(spark, snapshot, index_folder=f"{tmp_path}/index")
        with stored_tables(spark, "*") as tables:
            assert rows(force_completion(spark, site).select("path_to_test")) == [
                (trail(depth),)
            ]
            assert rows(retired_service_worklist(spark, site).select("breadcrumb")) == [
                (trail(depth),)
            ]
        assert "unrelated" not in str([table.to_pylist() for table in tables])
        return sum(map(len, tables))

    assert count_materialized_rows(2000) == count_materialized_rows(0)


def test_index_is_built_once_and_ignored_when_content_changes(
    spark, tmp_path, monkeypatch
):
    snapshot = write_snapshot(tmp_path / "snapshot", **make_site_tables(40))
    index_folder = f"{tmp_path}/index"
    assert_rows(
        index_content_tree(spark, snapshot, index_folder),
        (0, 36, 40, 4),
        (1, 1296, 4, 0),
    )
    with monkeypatch.context() as patch:
        patch.delattr(ancestry, "_extended")
        assert index_content_tree(spark, snapshot, index_folder).count() == 2
        site = open_site(spark, snapshot, index_folder=index_folder)
        assert rows(retired_service_worklist(spark, site).select("breadcrumb")) == [
            (trail(40),)
        ]
        assert folder_ancestors(spark, site).count() == 40 * 41 // 2

    moved_items = [item(39, title="moved"), item(501, 39, handler=INTEGRATION_HANDLER)]
    modified_site = site.with_table(
        "course_contents",
        make_site(spark, course_contents=moved_items).table("course_contents"),
    )
    assert rows(
        retired_service_worklist(spark, modified_site).select(
            "ancestor_pk1s", "chain_end"
        )
    ) == [([39], "top")]
    write_table(
        tmp_path / "snapshot" / "course_contents.parquet" / "part-0.parquet",
        "course_contents",
        moved_items,
    )
    assert rows(
        folder_ancestors(spark, open_site(spark, snapshot, index_folder=index_folder))
    ) == [(39, 39, 0)]
    with pytest.raises(SourceError, match="only the content of a snapshot"):
        index_content_tree(spark, modified_site, index_folder)


def make_multi_partition_site(spark, edges):
    """Return a site with more content partitions than cores, and an accumulator counting the content rows read."""
    site = make_site(spark, course_contents=[item(*edge) for edge in edges])
    repartitioned_df = site.table("course_contents").repartition(
        spark.sparkContext.defaultParallelism + 1
    )
    contents_df, rows_read = with_read_counter(repartitioned_df)
    return site.with_table("course_contents", contents_df), rows_read


def test_multi_pass_traversal_computes_folders_once(spark):
    seed = ancestry.DIRECT_SPANS[0] + 1
    parents = make_chain(0, seed + 2)
    site, rows_read = make_multi_partition_site(spark, parents.items())
    assert normalize_chains(
        get_folder_chains(site, make_nodes_df(spark, [seed]))
    ) == to_multiset(reference_chains(parents, [seed]))
    assert rows_read.value == 2 * len(parents)


def test_traversal_handles_null_and_duplicate_folders(spark):
    irregular_edges = [
        (0, None),
        (None, 3),
        (None, None),
        (20, 20),
        (21, MISSING_PARENT),
        (22, 21),
    ]
    site, _ = make_multi_partition_site(
        spark, [*make_chain(0, 11).items(), *irregular_edges]
    )
    chains_df = get_folder_chains(
        site, make_nodes_df(spark, [9, 9, 20, 21, MISSING_PARENT, None])
    )
    assert_rows(
        chains_df,
        *[(9, list(range(9, -1, -1)), None)] * 2,
        (20, [20], 20),
        (21, [21], MISSING_PARENT),
    )
    assert (
        rows(
            get_folder_chains(
                make_multi_partition_site(spark, [(1, None)])[0],
                make_nodes_df(spark, [MISSING_PARENT]),
            )
        )
        == []
    )


def test_traversal_returns_same_paths_without_broadcast_joins(
    spark, data_dir, large_cluster
):
    expected = (
        connect_duckdb(data_dir / "sf0.001")
        .sql(statement("assessment_breadcrumbs"))
        .fetchall()
    )
    assert to_multiset(
        assessment_breadcrumbs(spark, data_dir / "sf0.001")
    ) == to_multiset(expected)


def test_force_completion_report_job_count_is_bounded(spark, data_dir, tmp_path):
    with jobs_started(spark) as job_ids:
        report_force_completion(
            spark,
            data_dir / "sf0.01",
            folder=str(tmp_path),
            run_at=datetime(2016, 3, 1),
        )
    assert len(job_ids) <= 33
