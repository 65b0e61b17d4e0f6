"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006), guaranteed to overlap for similar sets.

Sets are bucketed into bands by size. Two sets that meet the Jaccard threshold are compared in the
larger set's band, where their Hamming distance has a known upper bound. For each band, elements are
hashed into partitions, whose count exceeds half that bound, and each partition is split into three
parts. A signature is the hash of a set's elements in two of a partition's three parts, and all
three such subsets are enumerated. By the pigeonhole principle, some partition contains at most one
differing element, and the subset that excludes it is identical for both sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tallyard.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tallyard.llm.words import ODD_MULTIPLIER, mix64

_PARTS = 3
# Wider bands assign fewer sets to two bands, but generate more signatures for the smaller sets.
_BAND_RATIO = Fraction(3, 2)
# Extra partitions increase the overlap between similar sets, so frequent signatures can be dropped.
_PARTITIONS_PER_DIFFERENCE = 0.6
_MAX_SET_SIZE = 1 << 31


class Signatures(NamedTuple):
    """Signature ``keys``, with one row per (set, band) pair. Each set has one or two bands."""

    keys: Ragged
    sets: np.ndarray
    bands: np.ndarray
    # Minimum number of keys the row shares with any similar set in the band. Always at least 1.
    certain: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("A Jaccard threshold is above 0 and at most 1.")

    def signatures_per_element(self) -> float:
        """Estimate the number of signatures per set element, across both of the set's bands."""
        distance_per_element = 2 * (1 - self.threshold) / (1 + self.threshold)
        return 2 * _PARTS * _PARTITIONS_PER_DIFFERENCE * float(distance_per_element)

    def signatures(self, sets: Ragged) -> Signatures:
        """Compute signatures for rows of distinct 64-bit hashes. Empty sets have no signatures."""
        numerator, denominator = self.threshold.as_integer_ratio()
        band_max_sizes = self._band_tops()
        nonempty_rows = np.flatnonzero(sets.lengths)
        max_match_sizes = sets.lengths * denominator // numerator
        primary_bands = np.searchsorted(band_max_sizes, sets.lengths[nonempty_rows])
        needs_next_band = max_match_sizes[nonempty_rows] > band_max_sizes[primary_bands]
        rows = np.concatenate([nonempty_rows, nonempty_rows[needs_next_band]])
        bands = np.concatenate([primary_bands, primary_bands[needs_next_band] + 1])
        sizes = sets.lengths[rows]

        def max_hamming_distance(combined_sizes: np.ndarray) -> np.ndarray:
            return (
                combined_sizes * (denominator - numerator) // (denominator + numerator)
            )

        n_partitions = np.ceil(
            _PARTITIONS_PER_DIFFERENCE
            * (max_hamming_distance(2 * band_max_sizes[bands]) + 1)
        ).astype(np.int64)
        max_distances = max_hamming_distance(
            sizes + np.minimum(max_match_sizes[rows], band_max_sizes[bands])
        )
        # The first difference in a partition changes two signatures; a second can change the third.
        min_overlap = _PARTS * n_partitions - np.minimum(
            2 * max_distances, n_partitions + max_distances
        )

        signature_counts = _PARTS * n_partitions
        offsets = lengths_to_offsets(signature_counts)
        elements = sets.values[concat_ranges(sets.offsets[rows], sizes)]
        scaled_hashes = (elements >> np.uint64(32)) * np.repeat(
            signature_counts, sizes
        ).view(np.uint64)
        part_idx = np.repeat(offsets[:-1], sizes) + (
            scaled_hashes >> np.uint64(32)
        ).view(np.int64)
        part_sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(part_sums, part_idx, elements)
        part_sums = part_sums.reshape(-1, _PARTS)
        subset_sums = (part_sums.sum(axis=1, keepdims=True) - part_sums).ravel()
        salts = concat_ranges(bands << 40, signature_counts).view(np.uint64)
        keys = mix64(subset_sums + mix64(salts + ODD_MULTIPLIER))
        return Signatures(Ragged(keys, offsets), rows, bands, min_overlap)

    def _band_tops(self) -> np.ndarray:
        """Return each band's maximum set size. Similar sets are at most one band apart."""
        ratio = max(_BAND_RATIO, 1 / self.threshold)
        max_sizes = [1]
        while max_sizes[-1] < _MAX_SET_SIZE * ratio:
            max_sizes.append(math.ceil(max_sizes[-1] * ratio))
        return np.array(max_sizes)
