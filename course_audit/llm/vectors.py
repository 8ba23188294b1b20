"""Quantize embeddings to integer vectors so that sums and products are exact."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Products of entries below this limit can be summed over 10^13 rows without overflowing a 38-digit decimal.
ENTRY_LIMIT = 2**40


def quantize_embeddings(
    embeddings: DataFrame, scale: float, offset: int = 0
) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each entry c of `embedding` to the long floor(scale * c) + offset.

    Rows whose embedding is null or contains a null or non-finite entry are dropped. Short or empty embeddings
    are padded with c = 0 to the maximum length. A scaled entry whose magnitude reaches `ENTRY_LIMIT` raises an
    error. Duplicate rows and null ids are kept, other columns are ignored, and empty input produces empty output.
    """
    entries = F.col("embedding").cast("array<double>")
    dimensions = max(embeddings.agg(F.max(F.size(entries))).first()[0] or 0, 1)

    def quantize_entry(entry: Column) -> Column:
        range_error = F.raise_error(
            F.format_string("the embedding entry %s is too large", entry)
        )
        in_range = F.abs(entry * scale + offset) < ENTRY_LIMIT
        return F.when(in_range, F.floor(entry * scale) + offset).otherwise(range_error)

    is_finite = F.forall(entries, lambda entry: F.abs(entry) < float("inf"))
    padded = F.concat(entries, F.array_repeat(F.lit(0.0), dimensions - F.size(entries)))
    return embeddings.filter(is_finite).select(
        F.col("vec_id").cast("long"),
        F.transform(padded, quantize_entry).alias("vector"),
    )


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack one or more vectors as matrix rows. Null entries become 0, and unequal lengths raise a ValueError."""
    if len(lengths := vectors.value_lengths().unique()) > 1:
        raise ValueError(
            f"vectors must have one length, but there are both {lengths[0]} and {lengths[1]} entries"
        )
    return vectors.flatten().fill_null(0).to_numpy().reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
