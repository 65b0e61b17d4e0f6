"""Find documents that share 64-bit keys, at a scale of roughly one key per word.

Keys are shuffled to bounded-size shards as packed arrays, costing little more than eight bytes
each. A document is linked to one earlier document with the same key, never to all of them. To limit
skew, only the first document in an input slice keeps the original key; the rest have it salted with
that document's id. Even a hot key found in a third of all documents therefore reaches its shard
only once per slice.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard.llm.corpus import slice_batches, limit_arrow_batch_size
from tallyard.llm.ragged import Ragged, lengths_to_offsets, is_run_start
from tallyard.llm.words import ODD_MULTIPLIER, mix64
from tallyard.operators.arrays import group_by_partition_id

KEYS_PER_SHARD = 1 << 20

_TYPES = (np.uint64, np.int64, np.int32)
_LINK_COLUMNS = ["doc_id", "part", "earlier_id", "earlier_part"]


class Postings(NamedTuple):
    """Parallel arrays of keys and the document id and part number where each key occurs."""

    keys: np.ndarray
    doc_ids: np.ndarray
    parts: np.ndarray

    def take(self, indices: np.ndarray) -> "Postings":
        return Postings(*(values[indices] for values in self))

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of duplicate keys and, for each, its key's first row index.

        Rows are ordered by key, document id and part.
        """
        order = np.argsort(self.keys)
        is_key_start = is_run_start(self.keys[order])
        rows = order[~(is_key_start & np.roll(is_key_start, -1))]
        rows = rows[np.lexsort(self.take(rows)[::-1])]
        is_key_start = is_run_start(self.keys[rows])
        return rows, rows[is_key_start][np.cumsum(is_key_start) - 1]


def link_to_earlier_documents(
    texts: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    expected_keys: float,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Link ``doc_id`` and ``part`` to an ``earlier_id`` and ``earlier_part`` with the same key.

    Returns one row for each key of a part that also occurs in a document with a smaller id.
    """
    num_shards = max(math.ceil(expected_keys / keys_per_shard), 1)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield _pack_postings(_salt_postings(extract_postings(batch)), num_shards)

    limit_arrow_batch_size(texts.sparkSession)
    # Sort so that a retried task produces the same slices, and therefore the same salts.
    sorted_df = texts.sortWithinPartitions("doc_id")
    packed_df = sorted_df.mapInArrow(
        pack_batches, "shard int, keys binary, doc_ids binary, parts binary"
    )
    schema = "doc_id long, part int, earlier_id long, earlier_part int"
    return group_by_partition_id(packed_df, "shard", num_shards).applyInArrow(
        _build_shard_links, schema
    )


def _salt_postings(postings: Postings) -> Postings:
    rows, first_rows = postings.repeats()
    is_distinct = is_run_start(*postings.take(rows))
    is_later = postings.doc_ids[rows] != postings.doc_ids[first_rows]
    is_unsalted = np.ones(len(postings.keys), bool)
    is_unsalted[rows] = is_distinct & ~is_later
    rows = rows[is_distinct & is_later]
    first_rows = first_rows[is_distinct & is_later]
    unique_first_rows = first_rows[is_run_start(first_rows)]
    unsalted_rows = np.flatnonzero(is_unsalted)
    result = postings.take(np.concatenate([unsalted_rows, rows, unique_first_rows]))
    salts = postings.doc_ids[np.concatenate([first_rows, unique_first_rows])].astype(
        np.uint64
    )
    result.keys[len(unsalted_rows) :] ^= mix64(salts + ODD_MULTIPLIER)
    return result


def _pack_postings(postings: Postings, num_shards: int) -> pa.RecordBatch:
    shard_ids = (postings.keys % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(shard_ids[order]))
    offsets = lengths_to_offsets(np.diff(starts, append=len(order)))
    arrays = {
        name: Ragged(values.astype(dtype, copy=False), offsets).binary()
        for name, values, dtype in zip(Postings._fields, postings.take(order), _TYPES)
    }
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int32), **arrays}
    )


def _build_shard_links(shard: pa.Table) -> pa.Table:
    postings = Postings(
        *(
            Ragged.of(shard[name], dtype).values
            for name, dtype in zip(Postings._fields, _TYPES)
        )
    )
    rows, first_rows = postings.repeats()
    is_later = postings.doc_ids[rows] != postings.doc_ids[first_rows]
    later = postings.take(rows[is_later])
    earlier = postings.take(first_rows[is_later])
    return pa.table(
        [later.doc_ids, later.parts, earlier.doc_ids, earlier.parts], _LINK_COLUMNS
    )
