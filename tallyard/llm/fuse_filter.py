"""Binary fuse filters (Graf and Lemire, 2022): static sets of 64-bit keys at about 9 bits per key.

Each key hashes to one slot in each of three consecutive segments, and those slots XOR to the key's
8-bit fingerprint. There are no false negatives, and the false positive rate is 1/256.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

from tallyard.llm.words import mix64

_ARITY = 3


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    fingerprints: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from unsigned 64-bit keys. Duplicate keys are allowed."""
        keys = np.unique(keys)
        segment_length, n_slots = _compute_filter_size(len(keys))
        for seed in itertools.count():
            fuse_filter = cls(seed, segment_length, np.zeros(n_slots, np.uint8))
            if fuse_filter._fill(keys):
                return fuse_filter

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, expected = self._locate(keys)
        return np.bitwise_xor.reduce(self.fingerprints[slots], axis=0) == expected

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot indices (one column per key) and the key fingerprints."""
        hashes = mix64(keys + np.uint64(self.seed))
        n_segments = len(self.fingerprints) // self.segment_length - _ARITY + 1
        first_segment = (hashes >> np.uint64(32)) * np.uint64(n_segments) >> np.uint64(
            32
        )
        steps = np.arange(_ARITY, dtype=np.uint64)[:, None]
        offsets = mix64(hashes) >> np.uint64(21) * steps & np.uint64(
            self.segment_length - 1
        )
        slots = (first_segment + steps) * np.uint64(self.segment_length) + offsets
        return slots.astype(np.int64), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign fingerprints in reverse order.

        Return False if some keys cannot be peeled with this seed.
        """
        slots, expected = self._locate(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.fingerprints))
        key_index_sums = np.zeros(len(key_counts), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(len(keys)), _ARITY))
        rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            updated_slots = slots[:, peeled].ravel()
            np.subtract.at(key_counts, updated_slots, 1)
            np.subtract.at(key_index_sums, updated_slots, np.tile(peeled, _ARITY))
            singleton_slots = updated_slots[key_counts[updated_slots] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_slots in reversed(rounds):
            current_xor = np.bitwise_xor.reduce(
                self.fingerprints[slots[:, peeled]], axis=0
            )
            self.fingerprints[assigned_slots] = expected[peeled] ^ current_xor
        return True


def _compute_filter_size(n_keys: int) -> tuple[int, int]:
    """Return the segment length and slot count, using the paper's formulas for arity 3."""
    log_n = math.log(max(n_keys, 2))
    segment_length = 1 << min(int(log_n / math.log(3.33) + 2.25), 18)
    min_slots = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_n)
    return (
        segment_length,
        max(math.ceil(min_slots / segment_length), _ARITY) * segment_length,
    )
