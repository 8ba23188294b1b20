"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks", PODC 2004. The dimensions
are split into slices. Each slice yields one list of partial scores per query, and these sum to the full scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from course_audit.llm.tasks import Columns, split_batches, map_partitions
from course_audit.llm.vectors import as_matrix
from course_audit.operators.frames import create_small_df
from course_audit.operators.ranking import top_per_key
from course_audit.workspace import materialize, new_temp_path

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
# Tile size: a task holds partial scores for this many queries and candidates at a time.
_TILE_QUERIES, _TILE_CANDIDATES = 256, 8192
_NO_CUTOFF = np.iinfo(np.int64).min

# Returns a mask of the tile entries a phase selects, given the tile's first query index, its partial score lists
# (indexed by slice, query and candidate) and its queries' cutoffs.
type _Picker = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slices: int = 2,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Return up to `k` highest inner products per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `vector` (equal-length arrays of longs), as returned by `quantize_embeddings`.

    1. Each task reports the top entries of its local lists. The k-th best score among them is a safe cutoff.
    2. The cutoffs are broadcast. A score that reaches its cutoff has a partial score of at least cutoff / `slices`
       in some list, so only entries at or above that uniform threshold are needed.
    3. Their remaining partial scores are looked up, and the sums that reach the cutoff are ranked.

    Candidates are repartitioned once, with all slices of a vector co-located, so the lookups need no shuffle and
    few entries per query are shuffled. Queries are broadcast sequentially in blocks of at most `block_bytes`.
    `slices` and `block_bytes` affect performance only, never the result.

    Ties are broken by the smaller `vec_id`, and a candidate with the query's own id is skipped. Rows with a null
    id or vector are dropped, and null elements count as 0. Rows with duplicate ids are treated as separate
    queries or candidates. Other columns are not read, and the result is empty if either input is. Vectors of
    unequal length, or whose scores might overflow a long, raise an error.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be at least 1")
    spark = candidates.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, candidates.rdd.getNumPartitions()
    )
    candidates_df = materialize(
        _select_vector_columns(candidates).repartition(num_partitions)
    ).dropna()
    queries_df = materialize(
        _select_vector_columns(queries).withColumn(
            "number", F.monotonically_increasing_id()
        )
    ).dropna()
    # Repartitioning spreads each query's best candidates across tasks, so a few entries per task give a tight cutoff.
    limit_per_task = min(k, -(-4 * k // max(candidates_df.rdd.getNumPartitions(), 1)))
    result_paths = []
    for block in _iter_query_blocks(queries_df, k, block_bytes):
        cutoffs = np.full((len(block), 2), _NO_CUTOFF)
        ids = block["vec_id"].to_numpy()
        vectors = as_matrix(block["vector"].combine_chunks())
        search = _BlockSearch(
            candidates_df, spark.sparkContext.broadcast((ids, vectors)), k, slices
        )

        kth_best = (
            search.phase(_TopEntrySelector(k + 1), None, limit_per_task)
            .filter(F.col("rank") == k)
            .toArrow()
        )
        cutoffs[kth_best["query"].to_numpy()] = np.column_stack(
            [kth_best["score"].to_numpy(), kth_best["vec_id"].to_numpy()]
        )
        broadcast_cutoffs = spark.sparkContext.broadcast(cutoffs)
        result_paths.append(new_temp_path(spark, "top-k"))
        search.phase(_above_threshold, broadcast_cutoffs, k).drop(
            "query"
        ).write.parquet(result_paths[-1])
        broadcast_cutoffs.destroy()
        search.queries.destroy()
    return (
        spark.read.schema(_RESULT_SCHEMA).parquet(*result_paths)
        if result_paths
        else create_small_df(spark, [], _RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _BlockSearch:
    """Searches all `candidates` for one block of `queries`, broadcast as an (ids, matrix) pair."""

    candidates: DataFrame
    queries: Broadcast
    k: int
    slices: int

    def phase(
        self, pick: _Picker, cutoffs: Broadcast | None, limit_per_task: int
    ) -> DataFrame:
        """Return the top `k` selected entries per `query`. Each task emits at most `limit_per_task` per query."""
        scan = partial(_scan, self.queries, cutoffs, self.slices, pick, limit_per_task)
        entries_df = map_partitions(
            self.candidates, scan, "query_id long, query long, vec_id long, score long"
        )
        return top_per_key(
            entries_df,
            "query",
            [F.desc("score"), F.asc("vec_id")],
            self.k,
            rank_as="rank",
        )


def _select_vector_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("vec_id").cast("long"), "vector")


def _iter_query_blocks(
    queries_df: DataFrame, k: int, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the queries in ranges of `number`, sized so that each block and its results fit in `block_bytes`."""
    dimensions = queries_df.select(F.size("vector")).first()
    if dimensions is None:
        return
    limit = max(block_bytes // (8 * (dimensions[0] + 3 * k)), 1)
    buckets_df = queries_df.groupBy(F.expr(f"number DIV {limit:d}")).agg(
        F.min("number"), F.max("number"), F.count("*")
    )
    blocks = []
    for _, first, last, size in sorted(buckets_df.collect()):
        if blocks and blocks[-1][2] + size <= limit:
            first, _, previous_size = blocks.pop()
            size += previous_size
        blocks.append((first, last, size))
    for first, last, _ in blocks:
        yield queries_df.filter(F.col("number").between(first, last)).toArrow()


@dataclass(frozen=True)
class _TopEntrySelector:
    """Selects at least the top `depth` entries of each of a task's partial score lists, one tile at a time.

    Selecting a tile's top entries costs more than scoring it, so each list's `depth`-th highest score is cached as a
    lower bound in `floors`. Later tiles just return the entries above it, unless so many pass that it is recomputed.
    """

    depth: int
    floors: dict[int, np.ndarray] = field(default_factory=dict)

    def __call__(
        self, query_offset: int, lists: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        if (floors := self.floors.get(query_offset)) is not None:
            mask = (lists > floors).any(axis=0)
            if np.count_nonzero(mask) <= 2 * self.depth * floors.size:
                return mask
        pivot = lists.shape[2] - self.depth
        mask = np.full(lists.shape[1:], pivot < 0)
        if pivot >= 0:
            top_indices = lists.argpartition(pivot, axis=2)[:, :, pivot:]
            self.floors[query_offset] = np.take_along_axis(
                lists, top_indices[:, :, :1], axis=2
            )
            np.put_along_axis(mask, np.hstack(top_indices), True, axis=1)
        return mask


def _above_threshold(_: int, lists: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    quotients, remainders = np.divmod(cutoffs, len(lists))
    return (lists >= (quotients + (remainders > 0)).astype(lists.dtype)[:, None]).any(
        axis=0
    )


def _scan(
    queries: Broadcast,
    cutoffs: Broadcast | None,
    slices: int,
    pick: _Picker,
    limit: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the partition's top `limit` candidates per query that `pick` selects and that meet the cutoff."""
    query_ids, query_vectors = queries.value
    cutoff_scores, cutoff_ids = (
        cutoffs.value.T if cutoffs else np.full((2, len(query_ids)), _NO_CUTOFF)
    )
    top_by_tile = dict.fromkeys(
        range(0, len(query_ids), _TILE_QUERIES), np.empty((3, 0), np.int64)
    )
    for ids, vectors in _iter_candidate_tiles(batches):
        for query_offset, current_top in top_by_tile.items():
            tile = slice(query_offset, query_offset + _TILE_QUERIES)
            lists = _partial_scores(query_vectors[tile], vectors, slices)
            rows, columns = np.divmod(
                np.flatnonzero(pick(query_offset, lists, cutoff_scores[tile])), len(ids)
            )
            query = rows + query_offset
            vec_id = ids[columns]
            score = lists[:, rows, columns].sum(axis=0).astype(np.int64)
            # Break ties on the cutoff's id, so that many duplicates of one vector don't all qualify.
            meets_cutoff = (score > cutoff_scores[query]) | (
                score == cutoff_scores[query]
            ) & (vec_id <= cutoff_ids[query])
            entries = np.stack([query, vec_id, score])[
                :, meets_cutoff & (vec_id != query_ids[query])
            ]
            top_by_tile[query_offset] = _top_k_per_query(
                np.hstack([current_top, entries]), limit
            )
    for query, vec_id, score in top_by_tile.values():
        yield query_ids[query], query, vec_id, score


def _iter_candidate_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in split_batches(batches):
        for start in range(0, len(batch), _TILE_CANDIDATES):
            ids, vectors = batch[start : start + _TILE_CANDIDATES].columns
            yield ids.to_numpy(), as_matrix(vectors)


def _partial_scores(
    queries: np.ndarray, candidates: np.ndarray, slices: int
) -> np.ndarray:
    """Compute a tile's partial score lists, using the fastest dtype that represents every inner product exactly."""
    score_bound = int(np.abs(queries).sum(axis=1).max()) * int(np.abs(candidates).max())
    if score_bound >= 2**63:
        raise OverflowError(
            "the inner products of these vectors may not fit into a long"
        )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else np.int64
    )
    lists = np.empty((slices, len(queries), len(candidates)), dtype)
    for i, scores in enumerate(lists):
        np.matmul(
            queries[:, i::slices].astype(dtype),
            candidates[:, i::slices].astype(dtype).T,
            out=scores,
        )
    return lists


def _top_k_per_query(entries: np.ndarray, limit: int) -> np.ndarray:
    """Keep the top `limit` (query, id, score) entries per query, ordered by score descending, then id ascending."""
    query, vec_id, score = entries
    ranked = entries[:, np.lexsort((vec_id, -score, query))]
    return ranked[:, np.arange(len(query)) - ranked[0].searchsorted(ranked[0]) < limit]
