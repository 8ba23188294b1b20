"""Compare whitening with exact integer arithmetic and an SVD reference on synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from course_audit.llm.queries import whitened_embeddings
from course_audit.llm.vectors import quantize_embeddings
from course_audit.llm.whitening import (
    WhiteningModel,
    bit_sliced_products,
    fit_whitening,
    with_whitened,
)
from tests.llm.support import embeddings, vectors, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan, rows


def make_correlated_vectors(count, dimensions=6, offset=0, seed=0):
    rng = np.random.default_rng(seed)
    correlated = rng.normal(size=(count, dimensions)) @ rng.normal(
        scale=40, size=(dimensions, dimensions)
    )
    return correlated.astype(np.int64) + offset


@pytest.mark.parametrize(
    ("count", "bits"),
    [(1, 1), (63, 3), (64, 8), (65, 9), (200, 27), (200, 28), (130, 62)],
)
def test_bit_sliced_products_are_exact(count, bits):
    values = np.random.default_rng(bits).integers(2**bits, size=(count, 5))
    values[:, 0], values[:, 1] = 0, 2**bits - 1
    assert (
        bit_sliced_products(values).tolist()
        == (values.astype(object).T @ values.astype(object)).tolist()
    )


def test_whitened_embeddings_match_svd_reference(spark, data_dir):
    data = pq.read_table(data_dir / "sf0.01" / "embeddings.parquet").to_pylist()
    quantized = {
        row["vec_id"]: tuple(
            math.floor(64 * entry) + 10**6 for entry in row["embedding"]
        )
        for row in data
    }
    distinct_vectors = np.array(sorted(set(quantized.values())))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    _, singular_values, components = np.linalg.svd(
        distinct_vectors - sums / n, full_matrices=False
    )
    components *= np.sign(
        components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
    )[:, None]

    result_df = whitened_embeddings(spark, data_dir / "sf0.01")
    actual = rows(result_df)
    assert sorted(row[:2] for row in actual) == [
        (vec_id, k) for vec_id in sorted(quantized) for k in range(1, 17)
    ]
    for (
        vec_id,
        k,
        count,
        deviation,
        whitened,
        explained,
        identity_error,
        wide_deviation,
    ) in actual:
        assert (count, deviation) == (
            n,
            sum(
                (n * entry - int(total)) ** 2
                for entry, total in zip(quantized[vec_id], sums)
            ),
        )
        assert whitened == pytest.approx(
            (quantized[vec_id] - sums / n)
            @ components[k - 1]
            * n**0.5
            / singular_values[k - 1],
            abs=1e-7,
        )
        assert explained == pytest.approx(
            singular_values[k - 1] ** 2 / (singular_values**2).sum()
        )
        assert 0 < identity_error < 1e-12 and wide_deviation == deviation
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
        "decimal(38,0)",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == expected_dtypes
    assert "Exchange" not in get_physical_plan(result_df)


def test_fit_is_invariant_to_offset_duplicates_and_partitioning(spark):
    baseline_model = fit_whitening(
        vectors(spark, enumerate(make_correlated_vectors(300).tolist())), 4
    )
    shifted_vectors = make_correlated_vectors(300, offset=2**39).tolist()
    shifted_model = fit_whitening(
        vectors(
            spark, enumerate(shifted_vectors + shifted_vectors[:1] * 150)
        ).repartition(7),
        4,
    )
    assert shifted_model.n == 300 and shifted_model.sums == tuple(
        total + 300 * 2**39 for total in baseline_model.sums
    )
    assert shifted_model.variances.tolist() == baseline_model.variances.tolist()
    assert shifted_model.components.tolist() == baseline_model.components.tolist()
    assert shifted_model.identity_error < 1e-12


def test_whitened_vectors_have_identity_covariance(spark):
    df = with_conflicting_columns(
        vectors(spark, enumerate(make_correlated_vectors(500, offset=-77).tolist())),
        "whitened",
        "row",
        "value",
    )
    result_df = with_whitened(df, fit_whitening(df, 16))
    assert result_df.columns == [*df.columns, "deviation"]
    whitened = np.array([row[0] for row in rows(result_df.select("whitened"))])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(6), abs=1e-9)


def test_drops_zero_variance_components(spark):
    collinear_df = vectors(
        spark,
        [
            (None, [None, 0, 7]),
            (1, [3, 4, 7]),
            (1, [3, 4, 7]),
            (2, [9, 12, 7]),
            (3, None),
        ],
    )
    model = fit_whitening(collinear_df, 16)
    assert model.variances == pytest.approx(
        [350 / 9]
    ) and model.explained == pytest.approx([1])
    scale = 350**-0.5
    result_df = with_whitened(collinear_df, model).selectExpr(
        "vec_id", "whitened[0]", "deviation"
    )
    assert_rows(
        result_df,
        (None, -20 * scale, 400),
        *[(1, -5 * scale, 25)] * 2,
        (2, 25 * scale, 625),
        (3, None, None)
    )


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ([], []),
        ([(1, None)], [(None, None)]),
        ([(1, [5, 6]), (2, [5, 6])], [([], 0)] * 2),
    ],
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, table, expected):
    model = fit_whitening(vectors(spark, table), 16)
    assert (len(model.components), model.identity_error) == (0, 0)
    assert (
        rows(
            with_whitened(vectors(spark, table), model).select("whitened", "deviation")
        )
        == expected
    )


@pytest.mark.parametrize(
    "distance", [math.isqrt(2**63 - 1), math.isqrt(2**63 - 1) + 1, 2**32 + 1]
)
def test_deviation_is_null_on_long_overflow_and_wide_deviation_is_exact(
    spark, tmp_path, distance
):
    table = pa.table({"vec_id": [1, 2], "embedding": [[0.0], [distance / 64]]})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = whitened_embeddings(spark, tmp_path).select(
        "deviation", "wide_deviation"
    )
    assert (
        rows(result_df)
        == [(distance**2 if distance**2 < 2**63 else None, distance**2)] * 2
    )


@pytest.mark.parametrize(
    ("n", "spread"), [(10**8, 100), (10**12 + 1, 100), (10**8, 2**36), (10**12, 2**39)]
)
def test_deviations_are_exact_to_38_digits_for_large_sample_sizes(n, spread):
    points = np.random.default_rng(0).integers(-spread, spread, (20, 5)) + 10**6
    sums = tuple(n * 10**6 + n // divisor for divisor in (-7, -2, 1, 3, 11))
    expected = [
        sum((n * entry - total) ** 2 for entry, total in zip(point, sums))
        for point in points.tolist()
    ]
    actual = WhiteningModel(n, sums, np.eye(5), np.ones(5), np.ones(5)).deviations(
        points
    )
    assert actual.to_pylist() == [
        value if value < 10**38 else None for value in expected
    ]


def test_quantization_drops_invalid_embeddings_and_pads_short_ones(spark):
    invalid = [None, [1.0, None], [math.nan, 0.0], [math.inf, 0.0], [0.0, -math.inf]]
    df = embeddings(
        spark,
        [*enumerate(invalid), (5, [-0.001, 0.99]), (None, [0.5]), (7, []), (7, [])],
    )
    assert_rows(
        quantize_embeddings(with_conflicting_columns(df, "vector"), 64, 10),
        (5, [9, 73]),
        (None, [42, 10]),
        *[(7, [10, 10])] * 2
    )
    assert rows(quantize_embeddings(embeddings(spark, []), 64)) == []
    with pytest.raises(Exception, match="entry 1.0E30 is too large"):
        quantize_embeddings(embeddings(spark, [(1, [1e30])]), 64).collect()
