"""Tests for the best earlier overlap search: correctness against a brute-force reference, and scaling."""

from random import Random

import pytest

from course_audit.operators import overlaps
from course_audit.operators.frames import create_small_df
from course_audit.plans.courses.lineage import course_copy_lineage
from tests.support import to_multiset, course, path, make_site, stored_tables


def reference_best_overlap(sets, weight_fn, set_id, inclusive=False):
    overlap_weights = {
        other_id: sum(map(weight_fn, sets[set_id] & sets[other_id]))
        for other_id in range(set_id + inclusive)
    }
    best_id = max(overlap_weights, key=overlap_weights.get, default=None)
    return (
        (best_id, overlap_weights[best_id])
        if overlap_weights.get(best_id)
        else (None, 0)
    )


@pytest.fixture
def pairs_made(monkeypatch):
    """Record the number of candidate set pairs that each search generates."""
    pair_counts = []
    original_fan_out = overlaps.fan_out

    def fan_out_spy(*args):
        pairs_df = original_fan_out(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(overlaps, "fan_out", fan_out_spy)
    return pair_counts


@pytest.mark.parametrize("tail_length", [1, 4])
def test_best_earlier_overlap_matches_brute_force_including_ties(spark, tail_length):
    def get_weight(element):
        return 1 + element % 3 // 2

    rng = Random(tail_length)
    sets = [
        {int(30 * rng.random() ** 2) for _ in range(rng.randint(1, 12))}
        for _ in range(150)
    ] + [{99}]
    members = [
        (set_id, element, get_weight(element))
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    queries = [
        (set_id, inclusive)
        for set_id in range(len(sets))
        for inclusive in (False, True)
    ]
    result_df = overlaps.find_best_earlier_overlap(
        create_small_df(spark, queries, "owner long, inclusive boolean"),
        create_small_df(spark, members, "owner long, element long, weight long"),
        tail_length,
    )
    expected = [
        (*query, *reference_best_overlap(sets, get_weight, *query)) for query in queries
    ]
    assert to_multiset(result_df) == to_multiset(row for row in expected if row[-1])


def assert_lineage_matches_reference(spark, file_sets):
    site = make_site(
        spark,
        course_main=[course(pk1, f"C{pk1}") for pk1 in range(len(file_sets))],
        xyf_urls=[
            path(1, f"/courses/C{pk1}/{name}")
            for pk1, names in enumerate(file_sets)
            for name in names
        ],
        xyf_files=[(1, 5, "x")],
    )
    lineage_df = course_copy_lineage(spark, site, popular_from=4).select(
        "course_pk1", "source_pk1", "shared_files"
    )
    assert to_multiset(lineage_df) == to_multiset(
        (pk1, *reference_best_overlap(file_sets, lambda _: 1, pk1))
        for pk1 in range(len(file_sets))
    )


def test_site_wide_template_and_popular_files_generate_no_candidate_pairs(
    spark, pairs_made
):
    def count_rows_written(n_courses):
        rng = Random(0)
        with stored_tables(spark) as tables:
            assert_lineage_matches_reference(
                spark,
                [
                    {"logo", "syllabus", *rng.sample(range(25), 3)}
                    for _ in range(n_courses)
                ],
            )
        return sum(map(len, tables))

    assert count_rows_written(1000) < 5 * count_rows_written(250)
    assert pairs_made == [0, 0]


def test_partial_copies_of_a_master_course_generate_no_candidate_pairs(
    spark, pairs_made
):
    rng = Random(0)
    assert_lineage_matches_reference(
        spark, [set(range(30)), *(set(rng.sample(range(30), 25)) for _ in range(120))]
    )
    assert pairs_made == [0]
