"""PCA whitening for integer vectors, using a covariance matrix that is exact up to the final division."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from course_audit.llm.tasks import Columns, split_batches, map_to_struct, map_partitions
from course_audit.llm.vectors import as_matrix, as_vectors
from course_audit.operators.frames import evaluate_once
from course_audit.workspace import materialize

# Eigenvalues below this fraction of the largest are indistinguishable from zero in double precision.
_ZERO_VARIANCE_TOLERANCE = 1e-13
# Maximum precision of Spark's DecimalType.
_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on `n` distinct vectors with per-dimension totals `sums`.

    Each row of `components` is a unit eigenvector of the covariance matrix, in descending order of
    `variances`. `explained` holds the explained variance ratios. `identity_error` is the largest absolute
    difference between the covariance of the whitened training vectors and the identity matrix.
    """

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self._centred(vectors) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's exact squared distance from the mean times n^2, or null if it exceeds 38 digits."""
        quotient, remainder = self._mean()
        offsets = vectors - quotient
        max_offset = int(np.abs(offsets).max(initial=0))
        if max_offset * max(max_offset, self.n) * len(quotient) >= 2**63:
            offsets = offsets.astype(object)
        # Expand (n * offset - remainder)^2 so that n^2 multiplies one sum per vector instead of every entry.
        squares = (offsets * offsets).sum(axis=1).astype(object)
        cross_terms = (offsets @ remainder).astype(object)
        distances = (
            self.n**2 * squares
            - 2 * self.n * cross_terms
            + sum(r * r for r in remainder.tolist())
        )
        return pa.array(
            np.where(distances < 10**_DECIMAL_PRECISION, distances, None),
            pa.decimal128(_DECIMAL_PRECISION),
        )

    def _mean(self) -> np.ndarray:
        """Return each dimension's mean as the integer quotient and remainder of its sum divided by n."""
        return (
            np.array([divmod(total, self.n) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )

    def _centred(self, vectors: np.ndarray) -> np.ndarray:
        quotient, remainder = self._mean()
        return (vectors - quotient) - remainder / self.n


def fit_whitening(vectors: DataFrame, max_components: int) -> WhiteningModel:
    """Fit a whitening model on the distinct values of `vector`, so that duplicates don't bias the components.

    Vectors are equal-length arrays of longs, as returned by `quantize_embeddings`. Each task sums their
    cross-products exactly with `bit_sliced_products`. The covariance is centred in integer arithmetic, so a
    mean much larger than the spread loses no precision. Only that d x d matrix is collected to the driver.

    Zero-variance directions cannot be whitened and are dropped, so n vectors yield at most n - 1 components,
    and a single vector or empty input yields none. Each component's largest-magnitude entry is made positive.
    Null vectors and other columns are ignored, null entries count as 0, and unequal lengths raise an error.
    """
    distinct_vectors = materialize(vectors.select("vector").distinct()).dropna()
    moments = _sum_symmetric_matrices(
        distinct_vectors, _moments, f"decimal({_DECIMAL_PRECISION}, 0)", int
    )
    if not moments.size:
        return WhiteningModel(0, (), np.empty((0, 0)), np.empty(0), np.empty(0))
    n = moments[0, 0]
    sums = moments[0, 1:]
    products = moments[1:, 1:]
    covariance = ((n * products - np.outer(sums, sums)) / n**2).astype(np.float64)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(
        eigenvalues > _ZERO_VARIANCE_TOLERANCE * eigenvalues[-1]
    )[::-1][:max_components]
    components = eigenvectors.T[top_indices]
    variances = eigenvalues[top_indices]
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    model = WhiteningModel(
        n, tuple(sums), components * signs, variances, variances / covariance.trace()
    )
    return replace(model, identity_error=_identity_error(distinct_vectors, model))


def with_whitened(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add `whitened` (one value per component) and `deviation` (see `WhiteningModel.deviations`) for each `vector`.

    Both are null for a null vector. No shuffle is needed, duplicate rows are kept, and empty input produces empty
    output. Other columns pass through, except that existing `whitened` or `deviation` columns are overwritten.
    """
    schema = f"whitened array<double>, deviation decimal({_DECIMAL_PRECISION}, 0)"
    projected = map_to_struct(
        vectors.sparkSession, partial(_project_batch, model), schema, F.col("vector")
    )
    projected_df = vectors.withColumn("whitened", evaluate_once(projected))
    return projected_df.withColumns(
        {
            "deviation": F.col("whitened.deviation"),
            "whitened": F.col("whitened.whitened"),
        }
    )


def bit_sliced_products(values: np.ndarray) -> np.ndarray:
    """Compute `values.T @ values` exactly, as Python integers, for a matrix of non-negative longs.

    Bit plane k of a column packs bit k of every row into 64-bit words. For two columns, each row set in both
    plane k of one and plane l of the other adds 2^(k + l) to the product, so only ANDs and popcounts are needed.
    """
    num_rows, num_columns = values.shape
    bits = max(int(values.max()).bit_length(), 1)
    by_column = np.zeros(
        (num_columns, -(-num_rows // 64) * 64), np.min_scalar_type(2**bits - 1)
    )
    by_column[:, :num_rows] = values.T
    planes = np.stack(
        [
            np.packbits(by_column >> bit & 1, axis=1).view(np.uint64)
            for bit in range(bits)
        ],
        axis=1,
    )

    dtype = np.int64 if 2 * bits + num_rows.bit_length() < 64 else object
    weights = np.array(
        [
            1 << (left_bit + right_bit)
            for left_bit in range(bits)
            for right_bit in range(bits)
        ],
        dtype,
    )
    products = np.empty((num_columns, num_columns), object)
    for column, column_planes in enumerate(planes):
        counts = np.bitwise_count(planes[column:, :, None] & column_planes).sum(
            axis=-1, dtype=np.int64
        )
        products[column, column:] = products[column:, column] = (
            counts.reshape(-1, bits**2).astype(dtype) @ weights
        )
    return products


def _moments(vectors: np.ndarray) -> np.ndarray:
    """Return the cross-product matrix of the vectors with a 1 prepended, so row 0 holds the count and sums."""
    # Shift each dimension's minimum to zero, so that only the bit planes covering its range are needed.
    min_values = vectors.min(axis=0)
    shifted = bit_sliced_products(_prepend_ones(vectors - min_values))
    shift = np.append(0, min_values).astype(object)
    cross_terms = np.outer(shift, shifted[0])
    return shifted + cross_terms + cross_terms.T + len(vectors) * np.outer(shift, shift)


def _identity_error(distinct_vectors: DataFrame, model: WhiteningModel) -> float:
    means = (
        _sum_symmetric_matrices(
            distinct_vectors, partial(_whitened_moments, model), "double", float
        ).astype(np.float64)
        / model.n
    )
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _whitened_moments(model: WhiteningModel, vectors: np.ndarray) -> np.ndarray:
    whitened = _prepend_ones(model.whiten(vectors))
    return whitened.T @ whitened


def _prepend_ones(matrix: np.ndarray) -> np.ndarray:
    return np.insert(matrix, 0, 1, axis=1)


def _sum_symmetric_matrices(
    vectors: DataFrame,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    sql_type: str,
    python_type: type,
) -> np.ndarray:
    """Sum the symmetric matrices `batch_fn` returns per batch. Each task emits only its partial sum's upper triangle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(
            batch_fn(as_matrix(batch["vector"])) for batch in split_batches(batches)
        )
        if isinstance(total, np.ndarray):
            rows, columns = np.triu_indices(len(total))
            yield rows, columns, total[rows, columns].tolist()

    partial_sums = map_partitions(
        vectors, sum_partition, f"row long, column long, value {sql_type}"
    )
    cells = (
        partial_sums.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    rows = cells["row"].to_numpy()
    columns = cells["column"].to_numpy()
    matrix = np.empty((rows.max(initial=-1) + 1,) * 2, object)
    matrix[rows, columns] = matrix[columns, rows] = np.array(
        list(map(python_type, cells["value"].to_pylist())), object
    )
    return matrix


def _project_batch(model: WhiteningModel, column: pa.ListArray) -> Columns:
    vectors = as_matrix(column.fill_null([0] * len(model.sums)))
    results = as_vectors(model.whiten(vectors)), model.deviations(vectors)
    return [pc.if_else(column.is_valid(), result, None) for result in results]
