"""Variable-length rows stored in a flat NumPy array, with zero-copy Arrow conversion."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> "Ragged":
        """View the bytes of a string or binary column as ``dtype``. It must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return Ragged(self.values[mask], self.offsets - dropped_before)

    def binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64, copy=False)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``limit``; an oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
