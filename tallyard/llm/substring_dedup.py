"""Deduplicate substrings across documents using relative Lempel-Ziv parsing.

Documents are split into blocks that overlap by ``window - 1`` words, so each window falls in
exactly one block. A document's reference consists of the blocks of all documents with a smaller id.
An index of window hashes maps each window found there to one reference block containing it; other
blocks would cover no additional words. Each block is then greedily factorized against its candidate
reference blocks, comparing the actual words: a factor is the longest match in the reference from a
given start position.

A standard greedy parse resumes at the end of each factor and would miss windows that span that
boundary. The next factor may therefore start at any window not fully contained in the previous one.
Factors at least one window long are the duplicate spans.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct, xxhash64

from tallyard.llm.corpus import (
    slice_batches,
    map_texts,
    materialize_and_clean_up,
    hint_shuffle_join,
    total_text_bytes,
    select_texts,
)
from tallyard.llm.ragged import Ragged, concat_ranges
from tallyard.llm.shared_keys import Postings, link_to_earlier_documents
from tallyard.llm.words import BYTES_PER_WORD, Words, mix64, window_hashes
from tallyard.operators.joins import lookup_join
from tallyard.runtime.staging import stage

WINDOW_WORDS = 13
BLOCK_WINDOWS = 512

# Small enough that every distinct word in a batch can be assigned its own code point.
_PARSING_BYTES = 1 << 20
# The join key includes the text hash so spans are never applied to another text with the same id.
_TEXT_KEY = ["doc_id", "text_hash"]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and the remaining ``text``.

    A word is removed if it is part of ``window`` consecutive words that also occur in an input
    document with a smaller id. Words are split on ASCII whitespace and compared without
    normalization; the remaining words are joined with single spaces. Spans are zero-based word
    offsets with an exclusive ``end``.

    Repeats within a document are kept, so duplicate rows get identical results. Null or empty texts
    have no words, and long texts are parsed in full, block by block. Rows with a null id and extra
    columns are dropped. Empty input returns no rows.
    """
    if window < 1 or not 1 <= block_windows <= 1 << 16:
        raise ValueError(
            "A window has at least one word, and a block 1 to 65,536 windows."
        )
    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))

    def compute_factors() -> DataFrame:
        links_df = stage(_find_reference_blocks(texts, window, block_windows))
        blocks_df = stage(_blocks(texts, window, block_windows))
        reference_df = blocks_df.selectExpr(
            "doc_id AS earlier_id", "part AS earlier_part", "text AS reference"
        )
        # Stage between the joins so their two shuffles of all blocks are not retained at once.
        candidates_df = stage(
            lookup_join(links_df, reference_df, ["earlier_id", "earlier_part"], "inner")
        )
        pairs_df = hint_shuffle_join(candidates_df).join(blocks_df, ["doc_id", "part"])
        pairs_df = pairs_df.select(*_TEXT_KEY, "part", "text", "reference")
        factors_df = pairs_df.mapInArrow(
            lambda batches: _find_factors(batches, window, block_windows),
            "doc_id long, text_hash long, start long, end long",
        )
        return factors_df.groupBy(*_TEXT_KEY).agg(
            collect_set(struct("start", "end")).alias("factors")
        )

    doc_factors_df = materialize_and_clean_up(docs.sparkSession, compute_factors)
    annotated_df = texts.join(
        hint_shuffle_join(doc_factors_df), _TEXT_KEY, "left"
    ).drop("text_hash")
    schema = """doc_id long, n_words long, n_removed long,
        spans array<struct<start long, end long>>, text string"""
    return map_texts(annotated_df, _remove_factors, schema)


def _find_reference_blocks(
    texts: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Find candidate reference blocks for each block (``doc_id``, ``part``) by window hash."""

    def extract_postings(batch: pa.RecordBatch) -> Postings:
        windows = window_hashes(Words.of(batch["text"]).hashes(), window)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), windows.lengths)
        return Postings(
            windows.values, doc_ids, concat_ranges(0, windows.lengths) // block_windows
        )

    input_df = texts.select("doc_id", "text")
    links_df = link_to_earlier_documents(
        input_df, extract_postings, total_text_bytes(input_df) / BYTES_PER_WORD
    )
    return links_df.distinct()


def _blocks(texts: DataFrame, window: int, block_windows: int) -> DataFrame:
    def split_into_blocks(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        block_counts = -(
            -np.maximum(np.diff(words.offsets) - window + 1, 0) // block_windows
        )
        rows = np.repeat(np.arange(len(batch)), block_counts)
        parts = concat_ranges(0, block_counts)
        first_word = words.offsets[rows] + parts * block_windows
        last_word = (
            np.minimum(first_word + block_windows + window - 1, words.offsets[rows + 1])
            - 1
        )
        content = Ragged.of(batch["text"]).values.tobytes()
        byte_ranges = zip(
            words.starts[first_word].tolist(), words.ends[last_word].tolist()
        )
        return {
            **{name: batch[name].take(rows) for name in _TEXT_KEY},
            "part": parts.astype(np.int32),
            "text": pa.array(
                [content[start:end] for start, end in byte_ranges], pa.binary()
            ),
        }

    return map_texts(
        texts, split_into_blocks, "doc_id long, text_hash long, part int, text binary"
    )


def _find_factors(
    batches: Iterator[pa.RecordBatch], window: int, block_windows: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", "reference", limit=_PARSING_BYTES):
        words = Words.of(pa.concat_arrays([batch["text"], batch["reference"]]))
        word_ids = words.spellings.dictionary_encode().indices.to_numpy()
        hashes = window_hashes(
            Ragged(mix64(word_ids.astype(np.uint64)), words.offsets), window
        )
        # Encode each word as one character so substring search matches word sequences exactly.
        symbols = word_ids.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        offsets, factors = words.offsets.tolist(), []
        for row in range(len(batch)):
            target, reference = (
                symbols[offsets[i] : offsets[i + 1]] for i in (row, row + len(batch))
            )
            starts = _shared_positions(hashes.row(row), hashes.row(row + len(batch)))
            factors += [
                (row, *factor)
                for factor in greedy_factors(target, reference, starts, window)
            ]
        rows, starts, ends = np.array(factors, np.int64).reshape(-1, 3).T
        block_offsets = batch["part"].to_numpy()[rows].astype(np.int64) * block_windows
        keys = {name: batch[name].take(rows) for name in _TEXT_KEY}
        yield pa.record_batch(
            {**keys, "start": block_offsets + starts, "end": block_offsets + ends}
        )


def _shared_positions(hashes: np.ndarray, ref_hashes: np.ndarray) -> list[int]:
    ref_hashes = np.sort(ref_hashes)
    return np.flatnonzero(
        ref_hashes[np.searchsorted(ref_hashes[:-1], hashes)] == hashes
    ).tolist()


def greedy_factors(
    target: str, reference: str, starts: list[int], window: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each factor of at least ``window`` symbols.

    ``starts`` lists the candidate start positions in ascending order.
    """
    cursor = 0
    while cursor < len(starts):
        start = starts[cursor]
        ends = range(start + window, len(target) + 1)
        matched_windows = bisect_left(
            ends, True, key=lambda end: target[start:end] not in reference
        )
        if matched_windows:
            yield start, ends[matched_windows - 1]
        cursor = bisect_left(starts, start + max(matched_windows, 1))


def _remove_factors(batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    factors = batch["factors"]
    doc_offsets = words.offsets[pc.list_parent_indices(factors).to_numpy()]
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for bound, delta in (("start", 1), ("end", -1)):
        np.add.at(
            coverage_deltas,
            doc_offsets + factors.flatten().field(bound).to_numpy(),
            delta,
        )
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    word_indices = Ragged(np.arange(len(is_removed)), words.offsets)
    retained_indices = word_indices.where(~is_removed)
    removed_runs = Words.marked(word_indices, is_removed)
    doc_offsets = np.repeat(words.offsets[:-1], np.diff(removed_runs.offsets))
    spans = pa.StructArray.from_arrays(
        [removed_runs.starts - doc_offsets, removed_runs.ends - doc_offsets],
        ["start", "end"],
    )
    retained_words = pa.ListArray.from_arrays(
        retained_indices.offsets.astype(np.int32), words.spellings.filter(~is_removed)
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": word_indices.lengths,
        "n_removed": word_indices.lengths - retained_indices.lengths,
        "spans": pa.ListArray.from_arrays(removed_runs.offsets.astype(np.int32), spans),
        "text": pc.binary_join(retained_words, b" ").cast(pa.string()),
    }
