"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the context window, into full-length chunks and a remainder.
Chunks are hash-partitioned into shards of bounded size, and each shard is packed independently:
longest chunk first, into the window with the least remaining capacity that fits it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyard.llm.corpus import map_texts, select_texts
from tallyard.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tallyard.llm.tokenizing import END_ID, BroadcastEncoder
from tallyard.operators.arrays import group_by_partition_id
from tallyard.runtime.staging import stage

WINDOW = 1024
# With thousands of chunks per shard, sharding adds negligible padding compared with global packing.
SHARD_TOKENS = 1 << 22

_CHUNK_FIELDS = ("doc_id", "start", "length", "doc_tokens")
_CHUNK_SCHEMA = ", ".join(f"{name} long" for name in _CHUNK_FIELDS)
_SEQUENCE_SCHEMA = f"""sequence_id long, n_tokens long, ids binary,
    pieces array<struct<{_CHUNK_SCHEMA}, offset long>>"""


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity in a segment tree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, remaining: int) -> None:
        self._by_room[remaining].append(window)
        self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` with its remaining capacity, or return None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._first_leaf
        window = self._by_room[remaining].pop()
        self._update(remaining)
        return window, remaining

    def _update(self, remaining: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        value = remaining if self._by_room[remaining] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def best_fit(lengths: list[int], capacity: int) -> np.ndarray:
    """Run best-fit bin packing in input order and return each chunk's 0-based window index."""
    open_windows = OpenWindows(capacity)
    n_windows = 0
    assignments = []
    for length in lengths:
        window, remaining = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows += window == n_windows
        if remaining > length:
            open_windows.add(window, remaining - length)
        assignments.append(window)
    return np.array(assignments, np.int64)


def pack_sequences(
    docs: DataFrame,
    window: int = WINDOW,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` is little-endian uint32, padded with ``end_id`` to ``window`` tokens unless ``n_tokens``
    is a power of two. ``pieces`` lists each chunk's ``doc_id``, ``start`` in the document,
    ``length``, document length (``doc_tokens``) and ``offset`` in the sequence. Sequence ids are
    unique but not consecutive, and depend only on the documents, not their order or partitioning.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many windows as
    needed. Chunks of equal length are ordered by id and start. Duplicate rows are each packed.
    Rows with a null id and all other columns are dropped, and an empty input returns no sequences.
    """
    if window < 1:
        raise ValueError("A window holds at least one token.")
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path, end_id)
    dtype = encoder.dtype

    def tokenize_and_chunk(batch: pa.RecordBatch) -> dict:
        return _split_into_chunks(
            batch["doc_id"].to_numpy(), encoder.encode(batch["text"]), window
        )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, n_shards, window, dtype, end_id)

    chunks = stage(
        map_texts(
            select_texts(docs), tokenize_and_chunk, f"{_CHUNK_SCHEMA}, ids binary"
        )
    )
    # Add a fixed per-chunk overhead so that shards of tiny chunks also stay bounded in size.
    total_weight = chunks.agg(F.sum(col("length") + 16)).first()[0] or 1
    n_shards = math.ceil(total_weight / shard_tokens)
    sharded = chunks.withColumn(
        "shard", expr(f"int(pmod(xxhash64(doc_id, start), {n_shards}))")
    )
    return group_by_partition_id(sharded, "shard", n_shards).applyInArrow(
        pack, _SEQUENCE_SCHEMA
    )


def _split_into_chunks(doc_ids: np.ndarray, token_ids: Ragged, window: int) -> dict:
    chunk_counts = -(-token_ids.lengths // window)
    starts = window * concat_ranges(0, chunk_counts)
    boundaries = np.append(
        np.repeat(token_ids.offsets[:-1], chunk_counts) + starts, token_ids.offsets[-1]
    )
    return {
        "doc_id": np.repeat(doc_ids, chunk_counts),
        "start": starts,
        "length": np.diff(boundaries),
        "doc_tokens": np.repeat(token_ids.lengths, chunk_counts),
        "ids": Ragged(token_ids.values, boundaries).binary(),
    }


def _pack_shard(
    shard: pa.Table, n_shards: int, window: int, dtype: np.dtype, pad_id: int
) -> pa.Table:
    doc_ids, starts, lengths, _ = (shard[name].to_numpy() for name in _CHUNK_FIELDS)
    longest_first = np.lexsort((starts, doc_ids, -lengths))
    window_idx = best_fit(lengths[longest_first].tolist(), window)
    packed = shard.take(longest_first[np.argsort(window_idx, kind="stable")])

    chunk_counts = np.bincount(window_idx)
    list_offsets = lengths_to_offsets(chunk_counts)
    tokens = Ragged.of(packed["ids"], dtype)
    boundaries = tokens.offsets[list_offsets]
    n_tokens = np.diff(boundaries)
    padding = np.where(n_tokens & (n_tokens - 1), window - n_tokens, 0)
    padded = np.insert(
        tokens.values, np.repeat(boundaries[1:], padding), pad_id
    ).astype("<u4")

    offsets = tokens.offsets[:-1] - np.repeat(boundaries[:-1], chunk_counts)
    fields = [*(packed[name].to_numpy() for name in _CHUNK_FIELDS), offsets]
    chunks = pa.StructArray.from_arrays(fields, [*_CHUNK_FIELDS, "offset"])
    return pa.table(
        {
            "sequence_id": np.arange(len(n_tokens)) * n_shards
            + shard["shard"][0].as_py(),
            "n_tokens": n_tokens,
            "ids": Ragged(padded, lengths_to_offsets(n_tokens + padding)).binary(),
            "pieces": pa.ListArray.from_arrays(list_offsets.astype(np.int32), chunks),
        }
    )
