"""PartEnum signatures for Jaccard similarity joins, and exact verification of the candidate pairs.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006. Sets are represented as
sorted arrays of 64-bit hashes.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from course_audit.llm.hashing import is_duplicated, mix64


class PartEnum:
    """Signature scheme in which any two sets with Jaccard similarity of at least `threshold` share a signature.

    Sets are grouped into bands by size, and two similar sets both emit signatures for the larger set's band.
    Within that band they differ in at most k elements. The hash range is split into more than k / 2 partitions,
    so in some partition they differ in at most one element. Each partition is split into three cells, and each
    pair of cells yields a signature, so one of those signatures excludes the differing element.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._common, self._total = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._band_tops = [4]
        while self._band_tops[-1] * threshold < 2**32:
            self._band_tops.append(
                int(self._band_tops[-1] * max(threshold**-2, 1.25)) + 1
            )

    def reaches_threshold(self, intersection_size, union_size):
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return intersection_size * self._total >= union_size * self._common

    def max_union(self, intersection_size):
        """Return the largest union size, unrounded, that meets the threshold for this intersection size."""
        return intersection_size * self._total / self._common

    def max_difference(self, size, other_size):
        """Return the largest symmetric difference at which two sets of these sizes meet the threshold."""
        return (
            (size + other_size)
            * (self._total - self._common)
            // (self._total + self._common)
        )

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return the signatures for the set's size band, and for the next band if it could contain a match."""
        if not len(elements):
            return elements
        max_match_size = len(elements) * self._total // self._common
        band_limits = self._band_tops
        bands = band_limits[
            bisect_left(band_limits, len(elements)) : bisect_left(
                band_limits, max_match_size
            )
            + 1
        ]
        return np.concatenate(
            [
                self._in_band(elements, limit, min(limit, max_match_size))
                for limit in bands
            ]
        )

    def _in_band(
        self, elements: np.ndarray, band_limit: int, max_match_size: int
    ) -> np.ndarray:
        # A few extra partitions guarantee that similar sets share at least `min_shared` signatures, so each set can
        # drop `min_shared - 1`. Drop those covering the fewest elements, as they tend to collide for unrelated sets.
        num_parts = self.max_difference(band_limit, band_limit) * 17 // 32 + 2
        max_diff = self.max_difference(len(elements), max_match_size)
        min_shared = max(2 * num_parts - max_diff, 3 * num_parts - 2 * max_diff)

        cell_ids = ((elements >> 32) * (3 * num_parts) >> 32).view(np.int64)
        sums = np.zeros(3 * num_parts, np.uint64)
        np.add.at(sums, cell_ids, elements)
        counts = np.bincount(cell_ids, minlength=3 * num_parts)
        paired_cell = np.arange(1, 3 * num_parts + 1)
        paired_cell[2::3] -= 3
        selected = (counts + counts[paired_cell]).argsort(kind="stable")[
            min_shared - 1 :
        ]
        return mix64(
            (sums + sums[paired_cell])[selected]
            + selected.view(np.uint64)
            + (band_limit << 32) % 2**64
        )


class SimilarityVerifier:
    """Finds the similar pairs in a bounded list of sets, identifying each set by its index.

    Sets with too many elements that appear in no other set are pruned up front. The rest are compared by parity
    bitmap. The Hamming distance between two bitmaps never exceeds the size of the sets' symmetric difference,
    which cheaply filters out most dissimilar pairs. The remaining candidates are verified by exact intersection.
    """

    def __init__(self, scheme: PartEnum, sets: Sequence[np.ndarray]):
        self._scheme, self._sets = scheme, sets
        self._sizes = np.array([len(elements) for elements in sets], np.int64)
        num_bits = 64 * (int(self._sizes.max(initial=0)) // 16 + 1)
        bitmaps = (
            np.bincount((elements % num_bits).view(np.int64), minlength=num_bits) & 1
            for elements in sets
        )
        self._parities = np.array(
            [np.packbits(bitmap.astype(bool)).view(np.uint64) for bitmap in bitmaps]
        )
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)
        exclusive_counts = np.bincount(
            set_ids[~is_duplicated(np.concatenate(sets))], minlength=len(sets)
        )
        self._hopeful = scheme.reaches_threshold(
            self._sizes - exclusive_counts, self._sizes + exclusive_counts.min()
        )

    def links(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield the indices of every similar pair, with its intersection and union sizes."""
        candidates = np.flatnonzero(self._hopeful)
        for position, left in enumerate(candidates.tolist()):
            for right, overlap in self._partners(left, candidates[position + 1 :]):
                yield left, right, overlap, self._sizes[left] + self._sizes[
                    right
                ] - overlap

    def ties(self) -> Iterator[tuple[int, int]]:
        """Yield (root, member) pairs linking the first set of each connected component to its other members.

        Sets that are already connected are not compared.
        """
        unvisited = self._hopeful.copy()
        for root in range(len(self._sets)):
            component = [root] if unvisited[root] else []
            unvisited[root] = False
            for node in component:
                for neighbor, _ in self._partners(node, np.flatnonzero(unvisited)):
                    unvisited[neighbor] = False
                    component.append(neighbor)
                    yield root, neighbor

    def _partners(self, left: int, candidates: np.ndarray) -> Iterator[tuple[int, int]]:
        if not len(candidates):
            return
        max_diff = self._scheme.max_difference(
            self._sizes[left], self._sizes[candidates]
        )
        passes_filter = (
            np.bitwise_count(self._parities[candidates] ^ self._parities[left]).sum(
                axis=1
            )
            <= max_diff
        )
        for right in candidates[passes_filter].tolist():
            overlap = len(
                np.intersect1d(self._sets[left], self._sets[right], assume_unique=True)
            )
            if overlap and self._scheme.reaches_threshold(
                overlap, self._sizes[left] + self._sizes[right] - overlap
            ):
                yield right, overlap
