"""Stream VByte encoding (Lemire, Kurz and Rupp, 2018) of unsigned 32-bit integers.

Each integer takes one to four little-endian data bytes. Its width is stored separately, in two bits
of a control byte. One control byte therefore describes a group of four integers, and a single table
lookup locates all of the group's data bytes.
"""

import numpy as np

from tallyard.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_GROUP_SIZE = 4
_WIDTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# Lookup tables by control byte: the group's encoded size, and which of its 16 raw bytes are stored.
_GROUP_BYTES = _WIDTHS.sum(axis=1).astype(np.uint8)
_STORED_BYTE_MASK = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 4 * _GROUP_SIZE)


def count_control_bytes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each row length in ``counts``."""
    return (counts + _GROUP_SIZE - 1) // _GROUP_SIZE


def encode(numbers: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row as control bytes and data bytes, zero-padding its last group."""
    pad_indices = np.repeat(numbers.offsets[1:], -numbers.lengths % _GROUP_SIZE)
    values = np.insert(numbers.values.astype("<u4", copy=False), pad_indices, 0)
    extra_bytes = np.zeros(len(values), np.uint8)
    for bits in (8, 16, 24):
        extra_bytes += values >= 1 << bits
    control = np.zeros(len(values) // _GROUP_SIZE, np.uint8)
    for slot in range(_GROUP_SIZE):
        control |= extra_bytes[slot::_GROUP_SIZE] << 2 * slot
    data = np.compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel(), values.view(np.uint8)
    )
    group_offsets = lengths_to_offsets(count_control_bytes(numbers.lengths))
    return Ragged(control, group_offsets), Ragged(
        data, lengths_to_offsets(_GROUP_BYTES[control])[group_offsets]
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> Ragged:
    """Decode control and data bytes into consecutive rows with lengths given by ``counts``."""
    stored_mask = _STORED_BYTE_MASK.take(control, axis=0).ravel()
    raw_bytes = np.zeros(len(stored_mask), np.uint8)
    raw_bytes[np.flatnonzero(stored_mask)] = data
    values = raw_bytes.view("<u4")
    row_starts = _GROUP_SIZE * lengths_to_offsets(count_control_bytes(counts))[:-1]
    pad_indices = concat_ranges(row_starts + counts, -counts % _GROUP_SIZE)
    return Ragged(np.delete(values, pad_indices), lengths_to_offsets(counts))
