"""Executor-side helpers that extract words, code points and window hashes from text batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyard.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Word delimiters: space and the control characters from tab to carriage return.
WHITESPACE = " \t\n\v\f\r"
# Estimated average word size. Used only to size tasks; it does not affect results.
BYTES_PER_WORD = 6

# The increment and the two multipliers of the SplitMix64 generator.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The words of a batch of texts. Text ``i`` starts at word index ``offsets[i]``."""

    spellings: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def marked(cls, texts: Ragged, mask: np.ndarray) -> "Words":
        """Extract the runs where ``mask`` is true, with their positions in ``texts.values``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[texts.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        words = Ragged(texts.values[mask], lengths_to_offsets(ends - starts)).binary()
        return cls(words, np.searchsorted(starts, texts.offsets), starts, ends)

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split each text into words on ``WHITESPACE``."""
        content = Ragged.of(texts)
        return cls.marked(content, ~is_whitespace(content.values))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text."""
        dict_encoded = self.spellings.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return Ragged(hashes[dict_encoded.indices.to_numpy()], self.offsets)


def is_whitespace(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are in ``WHITESPACE``."""
    return (content == ord(" ")) | ((content >= ord("\t")) & (content <= ord("\r")))


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    joined = Ragged.of(texts).values.tobytes().decode()
    lengths = pc.utf8_length(texts.cast(pa.large_string())).to_numpy()
    return Ragged(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: Ragged, width: int) -> Ragged:
    """Hash every sliding window of ``width`` values within each row, in order."""
    count = max(len(hashes.values) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined *= ODD_MULTIPLIER
        combined += hashes.values[shift : shift + count]
    window_counts = np.maximum(hashes.lengths - width + 1, 0)
    return Ragged(
        mix64(combined[concat_ranges(hashes.offsets[:-1], window_counts)]),
        lengths_to_offsets(window_counts),
    )
