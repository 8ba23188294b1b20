"""Vectorized 64-bit hashing of words and shingles over batches of texts."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = values.argsort()
    duplicate_positions = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_positions]] = mask[order[duplicate_positions + 1]] = True
    return mask


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words in order, and the offsets that delimit each text's hashes."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(joined, np.uint8)
    is_whitespace = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = (ends - starts).astype(np.uint64)
    # A word of up to 16 bytes is uniquely identified by its length and its first and last 8 bytes.
    uint64_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    prefixes = uint64_windows[starts] << (64 - 8 * np.minimum(lengths, 8))
    suffixes = uint64_windows[np.maximum(ends - 8, 0)] * (lengths > 8)
    hashes = mix64(mix64(prefixes) + lengths * _STEP + suffixes * _FIRST)
    is_long = lengths > 16
    spans = zip(starts[is_long].tolist(), ends[is_long].tolist(), strict=True)
    hashes[is_long] = np.fromiter(
        (xxh3_64_intdigest(joined[start:end]) for start, end in spans), np.uint64
    )
    return hashes, starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    word_hashes, offsets = hash_words(texts)
    shingle_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for position in range(width):
        shingle_hashes = (
            shingle_hashes * _STEP
            + word_hashes[position : position + len(shingle_hashes)]
        )
    shingle_hashes = mix64(shingle_hashes)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return np.array(
                [xxh3_64_intdigest(word_hashes[start:end])] if end > start else [],
                np.uint64,
            )
        sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
        return np.concatenate(
            (
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )

    return [get_shingles(start, end) for start, end in pairwise(offsets.tolist())]
