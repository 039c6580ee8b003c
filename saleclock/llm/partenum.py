"""Shingle sets, their PartEnum signatures (Arasu, Ganti and Kaushik, 2006), and exact overlaps.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from saleclock.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_equal_runs,
    concat_ranges,
)
from saleclock.llm.words import find_words, ngram_hashes

# The band for single-shingle signatures.
FINEST_BAND = -1
_MATRIX_COLUMNS = 2048


class ShingleSets(NamedTuple):
    """Sorted sets of shingle hashes, concatenated into one flat array."""

    shingles: np.ndarray
    sizes: np.ndarray


class Signatures(NamedTuple):
    """Signatures in columnar form: signature i has hash `values[i]` and entry `entries[i]`.

    Entry e represents set `rows[e]` in band `bands[e]`. Any similar set that must be matched in
    that band shares at least `needs[e]` of the entry's signatures.
    """

    values: np.ndarray
    entries: np.ndarray
    rows: np.ndarray
    bands: np.ndarray
    needs: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets of `width`-word shingles with a Jaccard threshold of `percent`.

    Band b covers pairs whose smaller set has a size in [2^b, 2^(b+1)), which bounds their Hamming
    distance. Each band partitions the shingle domain into groups, and each group into `parts`. A
    signature hashes a set's contents in all but `omitted` parts of a group. Every such combination
    is enumerated, so it takes more than `omitted` differences to change all of a group's
    signatures. There are `surplus` times as many groups as needed to guarantee one shared
    signature, so similar sets share many and each set can safely prune its most frequent ones.
    """

    percent: int = 75
    width: int = 5
    parts: int = 3
    omitted: int = 1
    surplus: float = 1.5

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.width > 0
            and 0 <= self.omitted < self.parts
        ):
            raise ValueError(f"These parameters are out of range: {self}")

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Return each text's distinct shingles. Texts of 1 to `width` words yield one shingle."""
        words = find_words(texts)
        n_words = np.diff(words.first)
        starts = lengths_to_offsets(n_words + self.width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = words.hashes
        counts = np.maximum(n_words - self.width + 1, n_words > 0)
        shingles = ngram_hashes(padded, self.width)[concat_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        distinct_idx, _ = find_equal_runs(shingles, lengths_to_run_ids(counts))
        return ShingleSets(
            shingles[distinct_idx], np.diff(np.searchsorted(distinct_idx, offsets))
        )

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Generate each set's signatures for every band in which it may have a match.

        Empty signatures would match unrelated sets, so they are dropped and excluded from the
        guaranteed overlap. A set left with no guaranteed overlap also emits its individual shingles
        as a fallback. A similar set then either has a guaranteed shared signature, which this set
        still emits, or uses the same fallback.
        """
        rows, bands, max_distances = self._entries(sets.sizes)
        sizes = sets.sizes[rows]
        starts = lengths_to_offsets(sets.sizes)[rows]
        band_max_distances = (2 << bands) * (100 - self.percent) // self.percent
        n_groups = np.ceil(
            self.surplus * (band_max_distances + 1) / (self.omitted + 1)
        ).astype(np.int64)
        part_sums = self._part_sums(
            sets.shingles[concat_ranges(starts, sizes)], sizes, n_groups
        )

        group_entries = lengths_to_run_ids(n_groups)
        values = []
        entries = []
        for subset_idx, subset in enumerate(
            combinations(part_sums, self.parts - self.omitted)
        ):
            subset_sums = sum(subset)
            nonempty_idx = np.flatnonzero(subset_sums)
            entries.append(group_entries[nonempty_idx])
            values.append(
                mix64(
                    subset_sums[nonempty_idx]
                    + mix64(bands + (subset_idx << 8))[entries[-1]]
                )
            )

        diffs_to_mismatch = np.minimum(
            np.count_nonzero(part_sums, axis=0), self.omitted + 1
        )
        min_overlaps = (
            np.bincount(group_entries, diffs_to_mismatch, len(rows)).astype(np.int64)
            - max_distances
        )
        fallback_rows = np.unique(rows[min_overlaps < 1])
        fallback_sizes = sets.sizes[fallback_rows]
        values.append(
            sets.shingles[
                concat_ranges(
                    lengths_to_offsets(sets.sizes)[fallback_rows], fallback_sizes
                )
            ]
        )
        entries.append(len(rows) + lengths_to_run_ids(fallback_sizes))
        return Signatures(
            np.concatenate(values),
            np.concatenate(entries),
            np.append(rows, fallback_rows),
            np.append(bands, np.full(len(fallback_rows), FINEST_BAND)),
            np.append(
                np.maximum(min_overlaps, 1), self._smallest_partner(fallback_sizes)
            ),
        )

    def similar(self, sets: ShingleSets) -> np.ndarray:
        """Return a boolean matrix of pairs whose exact Jaccard similarity meets the threshold."""
        overlaps = count_pairwise_overlaps(sets)
        return 100 * overlaps >= self.percent * (
            sets.sizes[:, None] + sets.sizes - overlaps
        )

    def _entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, band and maximum Hamming distance to a similar set for each entry."""
        nonempty_idx = np.flatnonzero(sizes)
        min_bands = _size_band(self._smallest_partner(sizes[nonempty_idx]))
        n_bands = _size_band(sizes[nonempty_idx]) - min_bands + 1
        rows = np.repeat(nonempty_idx, n_bands)
        bands = concat_ranges(min_bands, n_bands)
        set_sizes, band_end = sizes[rows], 2 << bands
        max_match_sizes = np.where(
            set_sizes < band_end, set_sizes * 100 // self.percent, band_end - 1
        )
        return (
            rows,
            bands,
            (set_sizes + max_match_sizes)
            * (100 - self.percent)
            // (100 + self.percent),
        )

    def _part_sums(
        self, shingles: np.ndarray, sizes: np.ndarray, n_groups: np.ndarray
    ) -> np.ndarray:
        """Sum the shingle hashes by part (row) and group (column). Empty parts sum to 0."""
        n_buckets = n_groups * self.parts
        offsets = lengths_to_offsets(n_buckets)
        bucket_ids = (
            (shingles >> 33).view(np.int64) * np.repeat(n_buckets, sizes)
        ) >> 31
        sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(sums, bucket_ids + np.repeat(offsets[:-1], sizes), shingles)
        return np.ascontiguousarray(sums.reshape(-1, self.parts).T)

    def _smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.percent // 100)


def count_pairwise_overlaps(sets: ShingleSets) -> np.ndarray:
    """Count the shingles shared by each pair of different sets using matrix multiplication.

    Shingles that occur in exactly the same sets collapse into one weighted column of the incidence
    matrix, so duplicates add almost no cost.
    """
    order = np.argsort(sets.shingles, kind="stable")
    set_ids = lengths_to_run_ids(sets.sizes)[order]
    starts, counts = find_equal_runs(sets.shingles[order])
    shared_runs = np.flatnonzero(counts > 1)
    membership_hashes = np.add.reduceat(mix64(set_ids), starts)[shared_runs]
    _, unique_idx, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )

    exact_dtype = np.float32 if sets.sizes.max() < 1 << 24 else np.float64
    overlaps = np.zeros((len(sets.sizes),) * 2, exact_dtype)
    for offset in range(0, len(unique_idx), _MATRIX_COLUMNS):
        runs = shared_runs[unique_idx[offset : offset + _MATRIX_COLUMNS]]
        incidence = np.zeros((len(sets.sizes), len(runs)), exact_dtype)
        incidence[
            set_ids[concat_ranges(starts[runs], counts[runs])],
            lengths_to_run_ids(counts[runs]),
        ] = 1
        overlaps += (
            incidence * weights[offset : offset + _MATRIX_COLUMNS].astype(exact_dtype)
        ) @ incidence.T
    return overlaps.astype(np.int64)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
