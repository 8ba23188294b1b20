"""Compare threshold-based top-k search with brute-force scoring on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from course_audit.llm import top_k
from course_audit.llm.top_k import top_k_search
from course_audit.llm.vectors import as_vectors
from tests.llm.support import vectors, with_conflicting_columns
from tests.support import assert_rows, to_multiset, rows


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id not in (None, query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        if query_id is not None:
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
            )


def random_vectors(count, low, high, dimensions=6, seed=0):
    rng = np.random.default_rng(seed)
    return list(
        zip(
            rng.permutation(count).tolist(),
            rng.integers(low, high, (count, dimensions)).tolist(),
        )
    )


@pytest.fixture
def entries_sent(monkeypatch):
    """Record the number of entries each search phase passes to `top_per_key`."""
    counts = []
    original_top_per_key = top_k.top_per_key

    def counting_top_per_key(entries, *args, **kwargs):
        counts.append(entries.count())
        return original_top_per_key(entries, *args, **kwargs)

    monkeypatch.setattr(top_k, "top_per_key", counting_top_per_key)
    return counts


@pytest.mark.parametrize(
    ("magnitude", "slices"), [(2, 2), (40, 1), (40, 3), (40, 9), (2**20, 2), (2**30, 2)]
)
def test_matches_brute_force_with_ties_and_large_scores(spark, magnitude, slices):
    data = random_vectors(400, -magnitude, magnitude)
    result_df = top_k_search(
        vectors(spark, data[:30]), vectors(spark, data).repartition(5), 7, slices
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(data[:30], data, 7))


def test_finds_best_match_that_is_not_top_ranked_in_any_slice(spark):
    skewed = [(n, [100, -90] if n % 2 else [-90, 100]) for n in range(1, 41)]
    result_df = top_k_search(
        vectors(spark, [(0, [1, 1])]),
        vectors(spark, [*skewed, (50, [6, 5]), (-1, [5, 5])]),
        3,
    )
    assert_rows(result_df, (0, 1, 50, 11), (0, 2, -1, 10), (0, 3, 1, 10))


@pytest.mark.parametrize("order", ["random", "rising", "falling"])
def test_selects_top_entries_across_tiles_in_any_order(order):
    scores = np.random.default_rng(0).integers(-500, 500, (2, 9, 4000))
    scores = {
        "random": scores,
        "rising": np.sort(scores),
        "falling": -np.sort(-scores),
    }[order]
    selector = top_k._TopEntrySelector(5)
    tiles = np.split(scores, [3, 8, *range(500, 4000, 500)], axis=2)
    selected = np.hstack([selector(0, tile, None) for tile in tiles])
    assert (
        np.sort(np.where(selected, scores, -999))[:, :, -5:]
        == np.sort(scores)[:, :, -5:]
    ).all()
    assert selected.sum() <= 2 * 5 * 2 * 9 * len(tiles)


def test_matches_brute_force_with_multiple_tiles_per_task(spark):
    count = (top_k._TILE_CANDIDATES + 3000) * spark.sparkContext.defaultParallelism
    matrix = np.random.default_rng(0).integers(-20, 20, (count, 4))
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(count), "vector": as_vectors(matrix)})
    )
    expected = []
    for query in range(top_k._TILE_QUERIES + 10):
        scores = matrix @ matrix[query]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:4].tolist()
            if vec_id != query
        ][:3]
        expected += [
            (query, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    assert to_multiset(
        top_k_search(df.filter(f"vec_id <= {query}"), df, 3)
    ) == to_multiset(expected)


def test_rejects_mismatched_vector_lengths(spark):
    df = vectors(spark, [(1, [1]), (2, [1, 2, 3])])
    with pytest.raises(ValueError, match="must have one length"):
        top_k_search(df, df, 1)


def test_handles_negative_cutoffs(spark):
    queries = random_vectors(10, 1, 30)
    candidates = random_vectors(200, -30, 0, seed=1)
    result_df = top_k_search(
        vectors(spark, queries), vectors(spark, candidates), 5, slices=4
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(queries, candidates, 5)
    )


def test_splits_queries_into_bounded_blocks_without_changing_results(
    spark, entries_sent
):
    data = random_vectors(700, -9, 9)
    result_df = top_k_search(
        vectors(spark, data),
        vectors(spark, data[:50]),
        2,
        block_bytes=300 * 8 * (6 + 3 * 2),
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(data, data[:50], 2))
    assert len(entries_sent) >= 2 * 3


def test_cutoff_prunes_hot_vector_duplicates_before_shuffle(
    spark, session_conf, entries_sent
):
    session_conf({"spark.sql.files.maxPartitionBytes": "1m"})
    data = [
        (vec_id, [30] * 6 if vec_id % 3 == 0 else vector)
        for vec_id, vector in random_vectors(9000, -30, 30)
    ]
    result_df = top_k_search(
        vectors(spark, data[:40]), vectors(spark, data).repartition(12), 10
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(data[:40], data, 10))
    first_phase_count, second_phase_count = entries_sent
    assert first_phase_count <= 40 * 12 * 4 and second_phase_count < 40 * 12 * 10


def test_edge_case_rows(spark):
    data = [
        (1, [1, 0]),
        (1, [1, 0]),
        (None, [9, 9]),
        (2, [0, 0]),
        (-3, [2, 1]),
        (2**62, [2, -1]),
        (2, [0, 5]),
    ]
    df = with_conflicting_columns(
        vectors(spark, data), "query", "number", "score", "rank"
    )
    result_df = top_k_search(df, df, 20)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(data, data, 20))


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_for_empty_input_or_self_match(spark, queries, candidates):
    assert (
        rows(top_k_search(vectors(spark, queries), vectors(spark, candidates), 3)) == []
    )


def test_null_vectors_and_elements(spark):
    df = vectors(spark, [(1, None), (2, [None, 3]), (3, [5, 4])])
    assert_rows(top_k_search(df, df, 5), (2, 1, 3, 12), (3, 1, 2, 12))


def test_rejects_scores_that_overflow_long(spark):
    df = vectors(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(Exception, match="may not fit into a long"):
        top_k_search(df, df, 1)
