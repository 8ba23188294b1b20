"""Tests for tree and graph traversals, checked against pure-Python reference implementations."""

from collections import defaultdict
from random import Random

import pytest

from course_audit.operators import graphs, hierarchy
from course_audit.operators.frames import create_small_df
from course_audit.operators.graphs import connected_components, find_nearest_source
from course_audit.operators.rollups import (
    compute_distinct_descendant_totals,
    compute_subtree_totals,
)
from tests.support import to_multiset, get_physical_plan, stored_tables

MISSING_PARENT = -1


def make_chain(first_node, length, top=None):
    return {first_node + n: first_node + n - 1 if n else top for n in range(length)}


def make_forest_with_cycles():
    """Build a parent map with random trees and cycles, a long chain, a long cycle with a long tail, and a self-loop."""
    rng = Random(0)
    parents = {
        node: rng.choice([None, MISSING_PARENT, *rng.sample(range(200), 25)])
        for node in range(200)
    }
    return (
        parents
        | make_chain(1000, 90)
        | make_chain(2000, 50, top=2049)
        | make_chain(3000, 45, top=2010)
        | {4000: 4000}
    )


def walk_up(parents, node):
    """Return `node` followed by its ancestors, and whether the traversal ended in a cycle."""
    visited = []
    while node in parents and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited, node in visited


def reference_distances(edges, start):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances and neighbor is not None:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def make_forest_df(spark, parents):
    nodes = [(node, parent, str(node)) for node, parent in parents.items()]
    return create_small_df(spark, nodes, "node bigint, parent bigint, label string")


def reference_roots(parents):
    for node in parents:
        visited, has_cycle = walk_up(parents, node)
        label_path = [str(ancestor) for ancestor in reversed(visited)]
        yield (
            (node, None, None, None)
            if has_cycle
            else (node, visited[-1], len(visited) - 1, label_path)
        )


def test_resolve_roots_matches_reference(spark):
    parents = make_forest_with_cycles()
    assert to_multiset(
        hierarchy.resolve_roots(make_forest_df(spark, parents))
    ) == to_multiset(reference_roots(parents))


@pytest.mark.parametrize(
    ("length", "top"),
    [
        (5, MISSING_PARENT),
        (6, MISSING_PARENT),
        (7, None),
        (36, MISSING_PARENT),
        (37, None),
    ],
)
def test_chain_at_iteration_boundary_is_not_reported_as_cycle(spark, length, top):
    parents = make_chain(0, length, top)
    assert to_multiset(
        hierarchy.resolve_roots(make_forest_df(spark, parents))
    ) == to_multiset(reference_roots(parents))


def test_iteration_count_is_logarithmic_in_depth(spark):
    with stored_tables(spark) as writes:
        depths_df = hierarchy.resolve_roots(
            make_forest_df(spark, make_chain(0, 5000)).drop("label")
        )
    assert to_multiset(depths_df) == to_multiset(
        (node, 0, node) for node in range(5000)
    )
    assert len(writes) <= 6


def test_with_hierarchy_position_excludes_node_from_its_own_path(spark):
    forest_df = make_forest_df(
        spark, {1: None, 2: 1, 3: 2, 4: MISSING_PARENT, 5: 5, 6: 5}
    )
    folders_df = hierarchy.resolve_roots(hierarchy.filter_internal_nodes(forest_df))
    assert to_multiset(
        hierarchy.with_hierarchy_position(forest_df, folders_df).select(
            "node", "root", "depth", "trail"
        )
    ) == to_multiset(
        [
            (1, 1, 0, []),
            (2, 1, 1, ["1"]),
            (3, 1, 2, ["1", "2"]),
            (4, 4, 0, []),
            (5, *[None] * 3),
            (6, *[None] * 3),
        ]
    )


def test_find_ancestors_matches_reference(spark):
    parents = make_forest_with_cycles()
    expected = [
        (node, ancestor, n)
        for node in parents
        for n, ancestor in enumerate(walk_up(parents, node)[0])
    ]
    assert to_multiset(
        hierarchy.find_ancestors(make_forest_df(spark, parents))
    ) == to_multiset(expected)


def test_traversals_from_seed_nodes(spark):
    parents = make_forest_with_cycles()
    seeds = [*range(0, 200, 9), 1040, 1040, 3020, 4000, MISSING_PARENT, None]
    forest_df = make_forest_df(spark, parents)
    seeds_df = create_small_df(spark, zip(seeds), "node bigint")
    assert to_multiset(
        hierarchy.resolve_roots(forest_df, seeds=seeds_df)
    ) == to_multiset(row for row in reference_roots(parents) if row[0] in seeds)
    expected = [
        (node, ancestor, n)
        for node in set(seeds)
        for n, ancestor in enumerate(walk_up(parents, node)[0])
    ]
    assert to_multiset(hierarchy.find_ancestors(forest_df, seeds_df)) == to_multiset(
        expected
    )


def test_subtree_totals(spark):
    parents = make_forest_with_cycles()
    descendants = defaultdict(dict)
    for node in parents:
        for distance, ancestor in enumerate(walk_up(parents, node)[0]):
            descendants[ancestor][node] = distance
    totals_df = compute_subtree_totals(
        make_forest_df(spark, parents).selectExpr("*", "0 height", "node amount"),
        ["amount"],
    )
    expected = [
        (node, sum(subtree), max(subtree.values()))
        for node, subtree in descendants.items()
    ]
    assert to_multiset(totals_df.select("node", "amount", "height")) == to_multiset(
        expected
    )


def test_distinct_totals_with_shared_nodes_and_cycles(spark):
    rng = Random(4)
    edges = [
        (node, rng.choice([None, *range(130)])) for node in [*range(120), *range(25)]
    ] * 2
    edges += [
        (200, 201),
        (201, 202),
        (202, 200),
        (202, 5),
        (203, 201),
        (300, 301),
        (301, 300),
        (3, 300),
    ]
    nodes = {node for node, _ in edges}
    reachable = {node: reference_distances(edges, node) for node in nodes}
    values_df = create_small_df(
        spark, [(node, node + 1) for node in nodes], "node bigint, amount bigint"
    )
    totals_df = compute_distinct_descendant_totals(
        create_small_df(spark, edges, "node bigint, parent bigint"), values_df
    )
    assert to_multiset(totals_df) == to_multiset(
        (ancestor, sum(node + 1 for node in nodes if ancestor in reachable[node]))
        for ancestor in nodes
    )


def test_distinct_totals_rows_written_scale_linearly_with_depth(spark):
    def count_rows_written(depth):
        graph_df = create_small_df(
            spark,
            [*make_chain(0, depth).items(), (-5, depth - 1), (-5, 3)],
            "node bigint, parent bigint",
        )
        with stored_tables(spark) as tables:
            totals_df = compute_distinct_descendant_totals(
                graph_df, graph_df.selectExpr("node", "1 amount").distinct()
            )
            assert totals_df.filter("node = 0").first().amount == depth + 1
        return sum(map(len, tables))

    assert count_rows_written(200) < 5 * count_rows_written(50)


def test_find_cycle_nodes_matches_reference(spark):
    parents = make_forest_with_cycles()
    rootless_parents = {
        node: parent for node, parent in parents.items() if walk_up(parents, node)[1]
    }
    expected = [
        (node,)
        for node, parent in rootless_parents.items()
        if node in walk_up(parents, parent)[0]
    ]
    assert to_multiset(
        hierarchy.find_cycle_nodes(make_forest_df(spark, rootless_parents))
    ) == to_multiset(expected)


def test_transitive_closure_with_multiple_parents(spark):
    rng = Random(1)
    edges = [(rng.randrange(60), rng.choice([None, *range(70)])) for _ in range(90)] * 2
    nodes = {node for node, _ in edges}
    expected = [
        (node, ancestor, n)
        for node in nodes
        for ancestor, n in reference_distances(edges, node).items()
        if ancestor in nodes
    ]
    assert to_multiset(
        hierarchy.compute_transitive_closure(
            create_small_df(spark, edges, "node bigint, parent bigint")
        )
    ) == to_multiset(expected)


def test_connected_components_match_reference(spark):
    rng = Random(2)
    shuffled_nodes = rng.sample(range(1000, 1060), 60)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    edges += [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2100, leaf) for leaf in range(2000, 2100)),
    ]
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    component_ids = {
        node: min(reference_distances(undirected_edges, node))
        for node, _ in undirected_edges
    }
    expected = [
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    ]
    assert to_multiset(
        connected_components(create_small_df(spark, edges, "tail bigint, head bigint"))
    ) == to_multiset(expected)


def test_nearest_source_with_ties_cycles_and_long_chains(spark):
    rng = Random(3)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(130)] + [
        (None, 1),
        (1, None),
    ]
    # Add a long chain with a source and an extra incoming edge partway along, and a second chain back into the graph.
    edges += [
        (parent, node)
        for node, parent in (
            make_chain(1000, 400, top=0) | make_chain(2000, 300, top=1399)
        ).items()
    ]
    edges += [(1, 1300), (2299, 40), (7, 500), (3, 500)]
    sources = [0, 1, 3, 7, 7, 1100, 9000]
    shortest_paths = sorted(
        (n, source, node)
        for source in sources
        for node, n in reference_distances(edges, source).items()
    )
    expected = {node: (node, n, source) for n, source, node in reversed(shortest_paths)}
    result_df = find_nearest_source(
        create_small_df(spark, edges, "tail bigint, head bigint"),
        create_small_df(spark, zip(sources), "node bigint"),
    )
    assert to_multiset(result_df) == to_multiset(expected.values())


def test_terminal_edges_end_a_path_and_can_shorten_it(spark):
    edges_df = create_small_df(
        spark, [(1, 2), (2, 3), (3, 4), (7, 8)], "tail bigint, head bigint"
    )
    terminal_edges = [
        (1, 4),
        (2, 5),
        (2, 5),
        (8, 5),
        (5, 6),
        (3, 7),
        (2, 2),
        (None, 9),
        (1, None),
    ]
    sources_df = create_small_df(spark, zip([1, 7]), "node bigint")
    result_df = find_nearest_source(
        edges_df,
        sources_df,
        create_small_df(spark, terminal_edges, "tail bigint, head bigint"),
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 1, 1), (5, 2, 1), (7, 0, 7), (8, 1, 7)]
    )


def test_hops_within_an_iteration_reuse_the_edge_shuffle(
    spark, shuffled_joins, session_conf, monkeypatch
):
    session_conf({"spark.sql.adaptive.enabled": "false"})
    plans = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    edges_df = create_small_df(spark, [(1, 2), (2, 3)], "tail bigint, head bigint")
    assert (
        find_nearest_source(
            edges_df, create_small_df(spark, [(1,)], "node bigint")
        ).count()
        == 3
    )
    assert plans[-1].count("FileScan parquet [tail") == 1
