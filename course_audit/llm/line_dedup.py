"""Deduplicate lines across documents, using Bloom filters to shuffle only the candidate duplicates."""

from collections.abc import Callable
from functools import partial, reduce
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from course_audit.llm.hashing import mix64
from course_audit.llm.tasks import (
    Columns,
    map_to_struct,
    map_batches,
    map_groups,
    iter_rows,
)
from course_audit.llm.texts import to_utf8
from course_audit.operators.frames import get_shuffle_partitions
from course_audit.operators.joins import skew_join, split_by_key_bitmap
from course_audit.workspace import materialize

# Each task builds the seen-once and seen-twice filter segments for roughly this many lines.
LINES_PER_SEGMENT = 1_000_000
# Every line is added to the seen-once filter, but few are added to the seen-twice filter.
ONCE_BITS_PER_LINE, TWICE_BITS_PER_LINE = 32, 4
_LINES_PER_INSERT = 4096


class BloomFilter:
    """Blocked Bloom filter over 64-bit hashes. Lookups may return false positives but never false negatives.

    Each row of `words` is a segment that can be built independently. Hashes are assigned to segments modulo
    the segment count, and each hash sets up to four bits in a single word.
    """

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def empty(cls, words_per_segment: int, segments: int = 1) -> Self:
        return cls(np.zeros((segments, words_per_segment), np.uint64))

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self._places(hashes))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        word_idx, bitmasks = self._places(hashes)
        return self.words[word_idx] & bitmasks == bitmasks

    def _places(
        self, hashes: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        segments, words_per_segment = self.words.shape
        mixed = mix64(hashes.view(np.uint64))
        bitmasks = reduce(
            np.bitwise_or, (1 << (mixed >> shift & 63) for shift in (0, 6, 12, 18))
        )
        return (
            hashes % segments,
            ((mixed >> 24) % words_per_segment).view(np.int64),
        ), bitmasks


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 2,
    keeper: Callable[[str], Column] = F.min,
    max_filter_bytes: int = 2**27,
) -> DataFrame:
    """Remove repeated lines from `text`, and add the counts `n_lines` (before removal) and `n_dropped`.

    A line's key is the line ASCII-lowercased and stripped of leading and trailing ASCII whitespace. If a key
    has at least `min_length` code points and occurs in at least `min_documents` documents, it is kept only in
    the document whose `doc_id` the `keeper` aggregate selects. Keys that match the seen-twice filter are
    counted by their full text, so the result is exact. The broadcast filter is capped at `max_filter_bytes`;
    the more saturated it is, the more false positives are shuffled.

    Null text is treated as one empty line. Rows that share a `doc_id` count as one document and are all
    returned. Rows with a null `doc_id` are not counted and keep all their lines. Other columns pass through
    unless their names collide with an added column. Empty input returns no rows.
    """
    if min_documents < 2:
        raise ValueError("a line is repeated only if at least two documents hold it")
    spark = documents.sparkSession
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    )
    hashes = materialize(
        map_batches(
            texts.select("text"), partial(_hash_batch_keys, min_length), "hash long"
        )
    )
    twice_seen = spark.sparkContext.broadcast(
        build_duplicate_filter(hashes, max_filter_bytes)
    )
    candidates = materialize(
        map_batches(
            texts,
            partial(_find_candidate_duplicates, min_length, twice_seen),
            "doc_id long, key binary",
        )
    )
    repeated_keys = (
        candidates.groupBy("key")
        .agg(
            F.count_distinct("doc_id").alias("holders"),
            keeper("doc_id").alias("keeper_id"),
        )
        .filter(F.col("holders") >= min_documents)
    )
    duplicates = skew_join(candidates, repeated_keys, "key").filter(
        "doc_id != keeper_id"
    )
    keys_to_drop = materialize(
        duplicates.groupBy("doc_id").agg(F.collect_set("key").alias("lost_keys")),
        narrow=True,
    )

    maybe_affected, unaffected = split_by_key_bitmap(
        documents.select("doc_id", F.struct("*").alias("row")), keys_to_drop, "doc_id"
    )
    rows = skew_join(maybe_affected, keys_to_drop, "doc_id", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    cleaned = map_to_struct(
        spark,
        _remove_lines,
        "text binary, n_lines long, n_dropped long",
        to_utf8("row.text"),
        F.col("lost_keys"),
    )
    result = (
        F.col("row")
        .withField("text", F.col("cut.text").cast("string"))
        .withField("n_lines", F.col("cut.n_lines"))
        .withField("n_dropped", F.col("cut.n_dropped"))
    )
    return rows.withColumn("cut", cleaned).select(result.alias("row")).select("row.*")


def build_duplicate_filter(hashes: DataFrame, max_bytes: int) -> BloomFilter:
    """Build a Bloom filter containing every duplicated `hash`, using at most `max_bytes` but at least one word."""
    count = hashes.count()
    words = max(1, min(count * TWICE_BITS_PER_LINE // 64, max_bytes // 8))
    segments = min(
        words, max(count // LINES_PER_SEGMENT, 4 * get_shuffle_partitions(hashes))
    )
    bloom_filter = BloomFilter.empty(words // segments, segments)
    segmented = hashes.withColumn("segment", F.pmod("hash", F.lit(segments)))
    build_segment = partial(
        _build_duplicate_filter_segment, segments, words // segments
    )
    segment_table = map_groups(
        segmented, ["segment"], build_segment, "segment long, words binary"
    ).toArrow()
    for segment, segment_bytes in iter_rows(*segment_table.columns):
        bloom_filter.words[segment] = np.frombuffer(segment_bytes, np.uint64)
    return bloom_filter


def _build_duplicate_filter_segment(
    segments: int, words: int, column: pa.Array
) -> Columns:
    hashes = column.to_numpy()
    once_seen = BloomFilter.empty(len(hashes) * ONCE_BITS_PER_LINE // 64 + 1)
    twice_seen = BloomFilter.empty(words)
    for start in range(0, len(hashes), _LINES_PER_INSERT):
        distinct, counts = np.unique(
            hashes[start : start + _LINES_PER_INSERT], return_counts=True
        )
        twice_seen.add(distinct[(counts > 1) | once_seen.holds(distinct)])
        once_seen.add(distinct)
    return [hashes[0] % segments], [twice_seen.words.tobytes()]


def _line_keys(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _distinct_long_keys(text: bytes, min_length: int) -> list[bytes]:
    """Return the distinct line keys with at least `min_length` code points.

    A code point takes at most 4 bytes in UTF-8, so keys of `4 * min_length` bytes or more skip decoding.
    """
    keys = dict.fromkeys(_line_keys(text))
    return [
        key
        for key in keys
        if len(key) >= 4 * min_length or len(key.decode(errors="replace")) >= min_length
    ]


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64).view(np.int64)


def _hash_batch_keys(min_length: int, texts: pa.Array) -> Columns:
    """Hash each document's line keys, emitting each hash at most twice per batch."""
    keys = [
        key
        for text in texts.to_pylist()
        for key in _distinct_long_keys(text, min_length)
    ]
    distinct, counts = np.unique(_hash_keys(keys), return_counts=True)
    return [np.repeat(distinct, np.minimum(counts, 2))]


def _find_candidate_duplicates(
    min_length: int, twice_seen: Broadcast, doc_ids: pa.Array, texts: pa.Array
) -> Columns:
    doc_keys = [
        (doc_id, key)
        for doc_id, text in iter_rows(doc_ids, texts)
        for key in _distinct_long_keys(text, min_length)
    ]
    return zip(
        *compress(
            doc_keys, twice_seen.value.holds(_hash_keys([key for _, key in doc_keys]))
        )
    )


def _remove_lines(texts: pa.Array, lost_keys: pa.Array) -> Columns:
    def filter_lines(text: bytes, keys_to_drop: set[bytes]) -> tuple[bytes, int, int]:
        if not keys_to_drop:
            return text, text.count(b"\n") + 1, 0
        keep_mask = [key not in keys_to_drop for key in _line_keys(text)]
        return (
            b"\n".join(compress(text.split(b"\n"), keep_mask)),
            len(keep_mask),
            keep_mask.count(False),
        )

    return zip(
        *(
            filter_lines(text, set(keys_to_drop or ()))
            for text, keys_to_drop in iter_rows(texts, lost_keys)
        )
    )
