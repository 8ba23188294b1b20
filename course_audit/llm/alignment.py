"""Align the tokens of two tokenizers by byte offset, and count co-occurring token id pairs."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor, frame_content_size

from course_audit.llm.tasks import Columns, map_batches, map_partitions
from course_audit.llm.texts import to_utf8
from course_audit.llm.tokenizer_pair import (
    TokenizerPair,
    Vocabulary,
    load_byte_level_vocabulary,
    load_sentencepiece_vocabulary,
)
from course_audit.operators.joins import skew_join
from course_audit.workspace import materialize

_SUMMARY_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
# Approximate bytes of A ids to align per batch. Working arrays need about 100 times this much memory.
_ID_BYTES_PER_BATCH = 2**19
# A task merges its partial id pair counts once it has buffered this many.
_COUNTS_PER_MERGE = 2**21
# Separators that can follow an id in a document's serialized groups.
_SEPARATORS = (",", "|", ";", "")
_AFTER_A, _AFTER_GROUP, _AFTER_TEXT = 1, 2, 3


class TokenAlignment:
    """Aligns each text's tokens from a byte-level `tokenizers` file (A) and a SentencePiece model (B).

    Both encode the text with a leading space and no special tokens. Token boundaries shared by both split the
    text into *groups*. A *link* is a pair of an A and a B token whose byte ranges overlap. Texts are encoded
    once, and their ids are materialized in the shared folder. Only the driver needs the two tokenizer files.

    Null and empty texts have no tokens, nor do texts that either tokenizer would alter. Each row is treated as
    a separate document, even if its `doc_id` is null or duplicated, and long texts are not truncated.
    Only `doc_id` and `text` are read, and an empty table gives empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        a_file: str,
        b_file: str,
        broadcast_pairs: int = 2_000_000,
    ):
        sc = documents.sparkSession.sparkContext
        self._texts = documents.select(
            F.col("doc_id").cast("long"), to_utf8(F.try_validate_utf8("text"))
        )
        self._files = sc.broadcast(
            (Path(a_file).read_bytes(), Path(b_file).read_bytes())
        )
        self._broadcast_pairs = broadcast_pairs

    def groups(self) -> DataFrame:
        """Return one row per group with its `doc_id`, byte range [`start`, `end`), `a_ids` and `b_ids`."""
        schema = "doc_id long, start long, end long, a_ids array<int>, b_ids array<int>"
        return self._map_aligned(
            self._tokens.select("a", "b", "doc_id"), _build_group_columns, schema
        )

    def pair_counts(self) -> DataFrame:
        """Return the link `count` per (`a_id`, `b_id`) pair. `best` marks the highest count per B id, including ties."""
        return self._counts.selectExpr(
            "int(pair >> 32) AS a_id", "int(pair % (1L << 32)) AS b_id", "count", "best"
        )

    def documents(self) -> DataFrame:
        """Return `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best`, `count_sum` and `groups` per document.

        `n_best` counts the links whose pair is `best`, and `count_sum` sums the links' corpus-wide counts.
        `groups` is a string like `a1,a2|b1;a3|b2,b3`. Up to `broadcast_pairs` of the most frequent pairs are
        broadcast. Counts for the remaining pairs come from a join; those pairs are rare, so they create no hot keys.
        """
        histogram = sorted(
            self._counts.groupBy(F.length(F.bin("count"))).count().collect(),
            reverse=True,
        )
        cumulative_sizes = accumulate(size for _, size in histogram)
        rare_threshold = next(
            (
                2**bits
                for (bits, _), size in zip(histogram, cumulative_sizes)
                if size > self._broadcast_pairs
            ),
            0,
        )
        lookup_table = (
            self._counts.filter(F.col("count") >= rare_threshold)
            .toArrow()
            .sort_by("pair")
        )
        frequent = self._texts.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in lookup_table.columns]
        )

        tokens = self._tokens.withColumns({"n_best": F.lit(0), "count_sum": F.lit(0)})
        if rare_threshold:
            tokens = self._tokens.join(
                self._rare_totals(frequent), "row", "left"
            ).fillna(0, ["n_best", "count_sum"])
        summarize = partial(_summarize_alignments, frequent)
        return self._map_aligned(
            tokens.select("a", "b", "doc_id", "n_best", "count_sum"),
            summarize,
            _SUMMARY_SCHEMA,
        )

    @cached_property
    def _tokens(self) -> DataFrame:
        encoded = map_batches(
            self._texts,
            partial(_encode, self._files),
            "doc_id long, a binary, b binary",
        )
        return materialize(encoded.withColumn("row", F.monotonically_increasing_id()))

    @cached_property
    def _counts(self) -> DataFrame:
        count_pairs = partial(_count_pairs, self._files)
        partial_counts = map_partitions(
            self._tokens.select("a", "b"), count_pairs, "pair long, count long"
        )
        counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
        # Each B id's window partition is bounded by the size of A's vocabulary.
        max_count = F.max("count").over(Window.partitionBy(F.col("pair") % 2**32))
        return materialize(
            counts.withColumn("best", F.col("count") == max_count), narrow=True
        )

    def _rare_totals(self, frequent: Broadcast) -> DataFrame:
        extract_rare_links = partial(_extract_rare_links, frequent)
        rare_links = self._map_aligned(
            self._tokens.select("a", "b", "row"),
            extract_rare_links,
            "row long, pair long",
        )
        grouped = skew_join(rare_links, self._counts, "pair").groupBy("row")
        return grouped.agg(
            F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")
        )

    def _map_aligned(
        self, tokens: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Call `func` on each batch, passing `a` and `b` as an `AlignedBatch`, followed by the remaining columns."""
        align = partial(_align_batches, self._files)
        return map_partitions(
            tokens, lambda batches: (func(*batch) for batch in align(batches)), schema
        )


class AlignedBatch:
    """The groups and links for a batch of texts, concatenated into a single byte sequence.

    Tokens from both tokenizers are sorted by start offset. A new group begins where a start offset reaches the
    running maximum of the preceding end offsets. Each subsequent token in the group overlaps the most recent
    token from the other tokenizer.
    """

    def __init__(
        self,
        vocabularies: Sequence[Vocabulary],
        a_texts: Sequence[bytes],
        b_texts: Sequence[bytes],
    ):
        self._id_limit = max(len(vocabulary.lengths) for vocabulary in vocabularies)
        self.a, a_offsets, self.a_bounds = _flatten_tokens(vocabularies[0], a_texts)
        self.b, b_offsets, self.b_bounds = _flatten_tokens(vocabularies[1], b_texts)
        starts = np.concatenate((a_offsets[:-1], b_offsets[:-1]))
        ends = np.concatenate((a_offsets[1:], b_offsets[1:]))
        is_b = np.repeat([False, True], [len(self.a), len(self.b)])
        order = np.lexsort((is_b, starts))
        is_group_start = (
            starts[order] >= np.append(0, np.maximum.accumulate(ends[order]))[:-1]
        )
        b_prefix_counts = np.append(0, np.cumsum(is_b[order]))

        group_starts = np.append(np.flatnonzero(is_group_start), len(order))
        link_positions = np.flatnonzero(~is_group_start)
        # Start offset of each group in the A tokens, the B tokens and the bytes, plus the end offset of the last group.
        self.b_cuts = b_prefix_counts[group_starts]
        self.a_cuts = group_starts - self.b_cuts
        self.byte_cuts = a_offsets[self.a_cuts]
        b_indices = b_prefix_counts[link_positions + 1] - 1
        self.pairs = (
            self.a[link_positions - b_indices - 1].astype(np.int64) << 32
            | self.b[b_indices]
        )
        # Per-text start offsets into the groups and links, analogous to `a_bounds` and `b_bounds`.
        self.group_bounds = self.a_cuts.searchsorted(self.a_bounds)
        self.link_bounds = link_positions.searchsorted(self.a_bounds + self.b_bounds)

    def per_text(self, link_values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(link_values))[self.link_bounds])

    def as_text(self) -> pa.StringArray:
        """Serialize each text's groups as a delimited string of decimal token ids."""
        a_codes, b_codes = (
            ids.astype(np.int32) * len(_SEPARATORS) for ids in (self.a, self.b)
        )
        a_codes[self.a_cuts[1:] - 1] += _AFTER_A
        b_codes[self.b_cuts[1:] - 1] += _AFTER_GROUP
        b_codes[np.unique(self.b_bounds)[1:] - 1] += _AFTER_TEXT - _AFTER_GROUP
        run_lengths = np.column_stack(
            (np.diff(self.a_cuts), np.diff(self.b_cuts))
        ).ravel()
        is_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        codes = np.empty(len(is_a), np.int32)
        codes[is_a], codes[~is_a] = a_codes, b_codes
        _, offsets_buffer, data_buffer = (
            _build_id_strings(self._id_limit).take(codes).buffers()
        )
        bounds = np.frombuffer(offsets_buffer, np.int32, len(codes) + 1)[
            self.a_bounds + self.b_bounds
        ]
        return pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), data_buffer
        )


def _flatten_tokens(
    vocabulary: Vocabulary, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids, the byte offsets of the token boundaries, and each text's bounds in the ids."""
    ids = np.frombuffer(b"".join(texts), vocabulary.id_type)
    return (
        ids,
        np.append(0, np.cumsum(vocabulary.lengths[ids])),
        np.cumsum([0, *map(len, texts)]) // ids.itemsize,
    )


@lru_cache(maxsize=1)
def _build_id_strings(id_limit: int) -> pa.StringArray:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(id_limit)
            for separator in _SEPARATORS
        ]
    )


@lru_cache(maxsize=1)
def _load_tokenizer_pair(a_definition: bytes, b_model: bytes) -> TokenizerPair:
    return TokenizerPair(
        load_byte_level_vocabulary(a_definition), load_sentencepiece_vocabulary(b_model)
    )


def _encode(files: Broadcast, doc_ids: pa.Array, texts: pa.Array) -> Columns:
    compress = ZstdCompressor(level=1).compress
    return doc_ids, *(
        list(map(compress, encoded))
        for encoded in _load_tokenizer_pair(*files.value).encode(texts.to_pylist())
    )


def _align_batches(
    files: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Align batches in chunks based on uncompressed id size, since repetitive texts compress to a tiny fraction of it."""
    vocabularies = _load_tokenizer_pair(*files.value).sides
    decompress = ZstdDecompressor().decompress
    for batch in batches:
        a, b = (column.to_pylist() for column in batch.columns[:2])
        chunk_ids = np.cumsum(list(map(frame_content_size, a))) // _ID_BYTES_PER_BATCH
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            decompressed = (
                list(map(decompress, compressed[start:end])) for compressed in (a, b)
            )
            yield AlignedBatch(vocabularies, *decompressed), *batch[start:end].columns[
                2:
            ]


def _build_group_columns(texts: AlignedBatch, doc_ids: pa.Array) -> Columns:
    doc_indices = np.repeat(np.arange(len(doc_ids)), np.diff(texts.group_bounds))
    doc_offsets = texts.byte_cuts[texts.group_bounds][doc_indices]
    offsets_and_ids = (texts.a_cuts, texts.a), (texts.b_cuts, texts.b)
    id_lists = (
        pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
        for offsets, ids in offsets_and_ids
    )
    return (
        doc_ids.take(doc_indices),
        texts.byte_cuts[:-1] - doc_offsets,
        texts.byte_cuts[1:] - doc_offsets,
        *id_lists,
    )


def _count_pairs(
    files: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> Columns:
        grouped = pa.Table.from_struct_array(pa.chunked_array(partial_counts)).group_by(
            "values", use_threads=False
        )
        return [
            column.combine_chunks()
            for column in grouped.aggregate([("counts", "sum")]).columns
        ]

    pending = []
    for (texts,) in _align_batches(files, batches):
        pending.append(pc.value_counts(texts.pairs))
        if sum(map(len, pending)) >= _COUNTS_PER_MERGE:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)


def _lookup_frequent_counts(frequent: Broadcast, pairs: np.ndarray) -> np.ndarray:
    """Look up each pair's count and `best` flag in the broadcast table, returning zeros for missing pairs."""
    frequent_pairs, counts, is_best = frequent.value
    encoded = pa.array(pairs).dictionary_encode()
    distinct_pairs = encoded.dictionary.to_numpy()
    positions = frequent_pairs.searchsorted(distinct_pairs)
    found = frequent_pairs.searchsorted(distinct_pairs, side="right") > positions
    values = np.zeros((2, len(distinct_pairs)), np.int64)
    values[:, found] = counts[positions[found]], is_best[positions[found]]
    return values.take(encoded.indices.to_numpy(), axis=1)


def _extract_rare_links(
    frequent: Broadcast, texts: AlignedBatch, rows: pa.Array
) -> Columns:
    is_rare = _lookup_frequent_counts(frequent, texts.pairs)[0] == 0
    return (
        np.repeat(rows.to_numpy(), np.diff(texts.link_bounds))[is_rare],
        texts.pairs[is_rare],
    )


def _summarize_alignments(
    frequent: Broadcast, texts: AlignedBatch, *columns: pa.Array
) -> Columns:
    doc_ids, rare_n_best, rare_count_sum = columns
    counts, is_best = _lookup_frequent_counts(frequent, texts.pairs)
    return (
        doc_ids,
        *map(
            np.diff,
            (texts.a_bounds, texts.b_bounds, texts.group_bounds, texts.link_bounds),
        ),
        texts.per_text(is_best) + rare_n_best.to_numpy(),
        texts.per_text(counts) + rare_count_sum.to_numpy(),
        texts.as_text(),
    )
