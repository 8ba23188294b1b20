"""Sequence packing by best-fit decreasing, with lower bounds to measure the optimality gap."""

from bisect import bisect_left, insort
from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from course_audit.llm.tasks import Columns, map_groups
from course_audit.operators.frames import union_all
from course_audit.operators.joins import skew_join
from course_audit.workspace import materialize

_PLACEMENT_SCHEMA = "item long, length long, sequence_id long, key long, offset long, room long, gap long"
# Number of Fekete-Schepers step functions to evaluate for the lower bound.
_STEP_FUNCTIONS = 32


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 20_000,
    exchanges: int = 2,
    along: str | None = None,
    apart: str | None = None,
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` so that no sequence's total `length` exceeds `capacity`.

    Pieces are hash-partitioned into groups of about `partition_pieces`, each packed independently. A partition
    that meets its `bin_count_lower_bound` is provably optimal and is finalized. The others keep their full
    sequences, and their remaining sequences are repartitioned and repacked, up to `exchanges` times. A repacking
    is accepted only if it reduces the sequence count. `gap` is the number of sequences by which the piece's final
    partition exceeded its bound. Packing operates on lengths only, not on the row payloads.

    `along` names a column of evenly spaced positions starting at 0, such as the one `with_positions` adds. If set,
    the first round is range-partitioned on it, so that a sequence holds pieces from one contiguous range. Pieces
    with equal, non-null values in the integer column `apart` never share a sequence.

    Duplicate rows are treated as separate pieces. A null or negative length counts as 0, and a length above
    `capacity` raises an error. Existing columns named like the added ones are overwritten; other columns pass
    through. Empty input produces empty output.
    """
    indexed = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
        )
    )
    pending = indexed.select(
        "item",
        F.greatest("row.length", F.lit(0)).cast("long").alias("length"),
        F.col("item").alias("sequence_id"),
        (F.col("row")[apart] if apart else F.lit(None)).cast("long").alias("key"),
        (F.col("row")[along] if along else F.lit(0)).alias("place"),
    )
    finalized = []
    for iteration in count():
        num_partitions = max(1, -(-pending.count() // partition_pieces))
        partition = F.pmod(
            F.xxhash64("sequence_id", F.lit(iteration)), F.lit(num_partitions)
        )
        if along and not iteration:
            partition = F.floor(
                F.col("place")
                / ((pending.agg(F.max("place")).first()[0] or 0) + 1)
                * num_partitions
            )
        partitioned = pending.select(
            "item", "length", "sequence_id", "key", partition.alias("partition")
        )
        packed = materialize(
            map_groups(
                partitioned,
                ["partition"],
                partial(_repack, capacity),
                _PLACEMENT_SCHEMA,
            ),
            narrow=True,
        )
        if num_partitions == 1 or iteration >= exchanges:
            break
        finalized.append(packed.filter("gap = 0 OR room = 0"))
        pending = packed.filter("gap > 0 AND room > 0")
    row = F.col("row")
    for name in ("sequence_id", "offset", "gap"):
        row = row.withField(name, F.col(name))
    return (
        indexed.join(union_all([*finalized, packed]), "item")
        .select(row.alias("row"))
        .select("row.*")
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Add a zero-based `position` column, ordered by file path and row index within the file.

    This recovers the order in which Spark wrote the table, which is not preserved on read. Input that is not
    read directly from Parquet files is materialized first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.select(F.struct("*"), metadata.file_path, metadata.row_index).toDF(
            "row", "file", "place"
        )
    except AnalysisException:
        return with_positions(materialize(df))
    file_offset = F.sum("count").over(Window.orderBy("file")) - F.col("count")
    files = (
        indexed.groupBy("file")
        .count()
        .select(F.xxhash64("file").alias("file"), file_offset.alias("before"))
    )
    joined = skew_join(
        indexed.withColumn("file", F.xxhash64("file")), materialize(files), "file"
    )
    return joined.select(
        F.col("row").withField("position", F.expr("before + place")).alias("row")
    ).select("row.*")


def assemble_sequences(packed: DataFrame, *inherited_cols: str) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with concatenated `ids`, `doc_ids` and `offsets`.

    Values for `inherited_cols` come from the sequence's first piece, which is also its longest.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids", *inherited_cols))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            *(F.col("pieces")[0][name].alias(name) for name in inherited_cols),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int, keys: Sequence[int | None] | None = None
) -> np.ndarray:
    """Return each item's bin index. Items are placed longest first, in the tightest bin not containing their key."""
    bins = np.empty(len(lengths), np.int64)
    open_bins = []
    new_bin_ids = count()
    bin_keys = set()
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit = bisect_left(open_bins, (length, 0))
        key = keys[item] if keys else None
        while best_fit < len(open_bins) and (open_bins[best_fit][1], key) in bin_keys:
            best_fit += 1
        free_space, bin_id = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, next(new_bin_ids))
        )
        insort(open_bins, (free_space - length, bin_id))
        bins[item] = bin_id
        if key is not None:
            bin_keys.add((bin_id, key))
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    A dual-feasible function transforms lengths so that any items that fit in one bin still fit. The transformed
    total, measured in bins, is therefore a lower bound. See Fekete and Schepers, "New classes of fast lower
    bounds for bin packing problems", 2001, for the two function families used here.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    # Items below the threshold count as 0, and items above capacity minus the threshold count as a full bin.
    thresholds = np.append(0, sizes[2 * sizes <= capacity])
    low = sizes.searchsorted(thresholds)
    high = sizes.searchsorted(capacity - thresholds, side="right")
    cum_counts = np.append(0, np.cumsum(counts))
    cum_lengths = np.append(0, np.cumsum(counts * sizes))
    threshold_bounds = (
        len(lengths)
        - cum_counts[high]
        - (cum_lengths[low] - cum_lengths[high]) // capacity
    )
    # Round lengths down to multiples of 1/(k + 1) of a bin, then count each step as 1/k. Exact multiples are unchanged.
    k = np.arange(1, _STEP_FUNCTIONS + 1)[:, None]
    steps, remainders = np.divmod((k + 1) * sizes, capacity)
    step_bounds = -(
        -(np.where(remainders == 0, k * sizes, steps * capacity) @ counts)
        // (k.ravel() * capacity)
    )
    return int(max(threshold_bounds.max(), step_bounds.max(), min(len(lengths), 1)))


def _repack(capacity: int, *columns: pa.Array) -> Columns:
    item_order = np.argsort(columns[0].to_numpy())
    *numeric_columns, keys = (column.take(item_order) for column in columns)
    items, lengths, sequence_ids = (column.to_numpy() for column in numeric_columns)
    repacked = best_fit_decreasing(lengths, capacity, keys.to_pylist())
    bins = min(np.unique(sequence_ids, return_inverse=True)[1], repacked, key=np.max)
    order = np.lexsort((-lengths, bins))
    items = items[order]
    lengths = lengths[order]
    bins = bins[order]
    first_idx = np.flatnonzero(np.diff(bins, prepend=-1))
    starts = np.cumsum(lengths) - lengths
    slack = capacity - np.add.reduceat(lengths, first_idx)
    if slack.min() < 0:
        raise ValueError(
            f"a piece of {lengths.max()} tokens exceeds the capacity of {capacity}"
        )
    gaps = np.full(
        len(items), len(first_idx) - bin_count_lower_bound(lengths, capacity)
    )
    # Use the first item's id as the sequence id so that it is unique across partitions.
    return (
        items,
        lengths,
        items[first_idx][bins],
        keys.take(order),
        starts - starts[first_idx][bins],
        slack[bins],
        gaps,
    )
