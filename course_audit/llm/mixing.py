"""Interleave sources into one stream of blocks, in which every contiguous range approximates the target weights.

Tokens are counted as words here, but `mix_blocks` accepts any table of sizes.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from course_audit.llm.tasks import Columns, map_batches
from course_audit.llm.texts import word_count
from course_audit.operators.frames import create_small_df
from course_audit.workspace import materialize

# Weights and targets are held on the driver with one entry per source. Exceeding this limit raises an error.
MAX_SOURCES = 1_000_000
_SLOTS_PER_TASK = 4_000_000

Source = str | None


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return a materialized table of `doc_id`, `source` and `size` in words. Unrelated columns are not read.

    Null text has size 0, and a null source is treated as a regular source. Rows are deduplicated by `doc_id`,
    keeping the longest text. Rows with a null `doc_id` are dropped because no block could reference them.
    Empty input produces no rows, and therefore an empty mix.
    """
    size_struct = F.struct("source", word_count("text").alias("size"))
    return materialize(
        _deduplicate_by_id(documents, size_struct).select("doc_id", "row.*"),
        narrow=True,
    )


def compute_source_sizes(sizes: DataFrame) -> dict[Source, int]:
    """Return the token count per source, sorted by name in code point order with null last."""
    totals = (
        sizes.groupBy("source")
        .agg(F.coalesce(F.sum("size"), F.lit(0)))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources cannot be weighed one by one: group them first"
        )
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))


def allocate_source_targets(
    available: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate `total` tokens by weight, capping each source at `max_epochs` times its available tokens.

    The excess is redistributed among the remaining sources. A source without a weight gets a target of 0.
    """
    active_weights = {
        source: Fraction(weights[source])
        for source in available
        if weights.get(source, 0) > 0
    }
    tokens_left = Fraction(total)
    weight_left = sum(active_weights.values())
    targets = dict.fromkeys(available, 0.0)
    for source in sorted(
        active_weights, key=lambda source: available[source] / active_weights[source]
    ):
        allocation = min(
            tokens_left * active_weights[source] / weight_left,
            Fraction(max_epochs) * available[source],
        )
        targets[source] = float(allocation)
        tokens_left = tokens_left - allocation
        weight_left = weight_left - active_weights[source]
    return targets


def mix_blocks(
    sizes: DataFrame,
    targets: Mapping[Source, float],
    block_tokens: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Interleave the sources' blocks and return one row per document span.

    A span places `length` tokens of `doc_id`, beginning at token `start`, at `offset` in the block at `position`.

    Each `source` is a stream of its documents, reshuffled every `epoch`, truncated at its rounded target and
    split into blocks of `block_tokens`. Only a stream's last block may be shorter. Its n-th block is assigned
    the source's n-th slot from `build_slot_schedule`. The result is deterministic for a given `seed`, regardless
    of how `sizes` is partitioned. Empty documents and sources without a target are excluded.
    """
    spark = sizes.sparkSession
    available = compute_source_sizes(sizes)
    quotas = {
        source: quota
        for source, size in available.items()
        if size and (quota := round(targets.get(source, 0)))
    }
    stream_rows = [
        (
            source,
            stream_id,
            quota,
            -(-quota // available[source]),
            math.isqrt(available[source] // 100) + 1,
        )
        for stream_id, (source, quota) in enumerate(quotas.items())
    ]
    streams = create_small_df(
        spark,
        stream_rows,
        "name string, stream long, quota long, epochs int, buckets long",
    )
    documents = sizes.select("doc_id", "source", "size").filter("size > 0")
    shuffled = _build_shuffled_streams(
        documents.join(F.broadcast(streams), F.col("source").eqNullSafe(F.col("name"))),
        seed,
    )

    block_start = F.col("block") * block_tokens
    span_start = F.greatest("first_token", block_start)
    span_end = F.least("end_token", block_start + block_tokens)
    blocks = F.sequence(
        F.expr(f"first_token DIV {block_tokens:d}"),
        F.expr(f"(end_token - 1) DIV {block_tokens:d}"),
    )
    schedule = build_slot_schedule(
        spark, [-(-quota // block_tokens) for quota in quotas.values()]
    )
    return (
        shuffled.filter("first_token < quota")
        .withColumn("end_token", F.least(F.col("first_token") + F.col("size"), "quota"))
        .withColumn("block", F.explode(blocks))
        .join(schedule, ["stream", "block"])
        .select(
            "position",
            (span_start - block_start).alias("offset"),
            "source",
            "doc_id",
            "epoch",
            (span_start - F.col("first_token")).alias("start"),
            (span_end - span_start).alias("length"),
        )
    )


def build_slot_schedule(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Map each zero-based `position` to a `stream` and `block`, given the number of blocks in each stream.

    The van der Corput sequence is mapped through the cumulative block counts. Its first 2^k points cover all
    multiples of 2^-k, so each stream gets exactly one slot per block, and any contiguous range of slots has
    O(k) discrepancy. A slot's rank is computed directly from its index, so no sort or shuffle is needed.
    """
    bounds = np.cumsum([0, *block_counts], dtype=np.int64)
    bits = int(bounds[-1] - 1).bit_length()
    num_tasks = max(spark.sparkContext.defaultParallelism, 2**bits // _SLOTS_PER_TASK)
    rank_fn = partial(_rank_slots, bounds, bits)
    return map_batches(
        spark.range(2**bits, numPartitions=num_tasks),
        rank_fn,
        "position long, stream long, block long",
    )


def with_sampled_tokens(sizes: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's sampled token count (`taken`, including repeats) and its copies' start `positions`."""
    start_positions = F.sort_array(
        F.collect_list(F.when(F.col("start") == 0, F.col("position")))
    )
    sampled = spans.groupBy("doc_id").agg(
        F.sum("length").alias("taken"), start_positions.alias("positions")
    )
    joined = (
        sizes.drop("taken", "positions")
        .join(sampled, "doc_id", "left")
        .fillna(0, "taken")
    )
    return joined.withColumn("positions", F.coalesce("positions", F.array()))


def build_mixed_corpus(documents: DataFrame, sampled: DataFrame) -> DataFrame:
    """Return the rows of `documents` in mix order, repeated according to the output of `with_sampled_tokens`.

    Text is never truncated. If a source's target ends inside a document, that copy is kept or dropped whole,
    whichever is closer to the target. On a tie it is kept. Empty input produces empty output.
    """
    num_copies = F.expr("int((2 * taken + size) DIV nullif(2 * size, 0))")
    selected = sampled.filter(num_copies > 0).select(
        "doc_id", F.slice("positions", 1, num_copies).alias("positions")
    )
    rows = (
        _deduplicate_by_id(documents, F.struct("*"))
        .join(selected, "doc_id")
        .withColumn("position", F.explode("positions"))
    )
    return rows.orderBy("position", "doc_id").select("row.*")


def _deduplicate_by_id(documents: DataFrame, row: Column) -> DataFrame:
    rank_key = F.struct(F.octet_length("text"), F.xxhash64("text"), "source")
    rows = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", row.alias("row"), rank_key.alias("rank")
    )
    return rows.groupBy("doc_id").agg(F.max_by("row", "rank").alias("row"))


def _build_shuffled_streams(documents: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and `epoch`, with its token offset in the shuffled stream as `first_token`.

    The cumulative sum is computed in two stages: across buckets, then within each bucket. Both the bucket
    count and the largest window partition grow with the square root of the source's size.
    """
    bucketed = (
        documents.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        .withColumn(
            "bucket", F.col("epoch") * F.col("buckets") + F.pmod("draw", "buckets")
        )
    )
    bucket_start = F.sum("tokens").over(
        Window.partitionBy("stream").orderBy("bucket")
    ) - F.col("tokens")
    buckets = (
        bucketed.groupBy("stream", "bucket")
        .agg(F.sum("size").alias("tokens"))
        .withColumn("before", bucket_start)
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("stream", "bucket").orderBy("draw", "doc_id")
    ) - F.col("size")
    return bucketed.join(buckets, ["stream", "bucket"]).withColumn(
        "first_token", F.col("before") + local_offset
    )


def _rank_slots(bounds: np.ndarray, bits: int, numbers: pa.Array) -> Columns:
    slots = numbers.to_numpy()
    points = sum(
        (((slots >> bit) & 1) << (bits - 1 - bit) for bit in range(bits)),
        np.zeros_like(slots),
    )
    slots, points = slots[points < bounds[-1]], points[points < bounds[-1]]

    def count_earlier_below(limit: np.ndarray) -> np.ndarray:
        # Each set bit in a slot's index corresponds to a run of earlier slots whose points are evenly spaced.
        count = np.zeros_like(slots)
        for bit in range(bits):
            spacing = 1 << (bits - bit)
            min_point = points % (spacing // 2)
            count += ((slots >> bit) & 1) * (
                (limit - min_point + spacing - 1) // spacing
            )
        return count

    stream_ids = bounds.searchsorted(points, side="right") - 1
    ranks = count_earlier_below(bounds[stream_ids + 1]) - count_earlier_below(
        bounds[stream_ids]
    )
    return count_earlier_below(bounds[-1]), stream_ids, ranks
