"""Encode and decode a corpus with a unigram or BPE SentencePiece model.

The ``sentencepiece`` library loads the vocabulary and applies the model's text normalisation.
Segmentation uses the batched Viterbi search in ``piece_lattice``, run once per distinct word.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor

from tallyard.llm.corpus import SLICE_BYTES, WorkerSingleton, map_texts, select_texts
from tallyard.llm.piece_lattice import UNKNOWN, PieceLattice
from tallyard.llm.ragged import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from tallyard.llm.tokenizing import WordCache, tokenizer_file
from tallyard.llm.words import code_points

PIECE_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_ID_TYPE = np.dtype("<i4")
# Field numbers and subword model type enum values from the SentencePiece model protobuf.
_TRAINER_SPEC_FIELD, _MODEL_TYPE_FIELD = 2, 3
_UNIGRAM, _BPE = 1, 2


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, the piece ``ids`` of its text, and whether the encoding ``round_trips``.

    The round trip fails when the model's normalisation is lossy, for example on a literal U+2581,
    the model's whitespace marker. Null or empty texts have no ids, and long texts are not
    truncated. Ties between unigram paths go to the one with the shorter last piece. Duplicate rows
    are preserved. Rows with a null id and all other columns are dropped. Empty input returns no
    rows.
    """
    shared_codec = _broadcast_codec(docs.sparkSession, model_path)

    def encode(batch: pa.RecordBatch) -> dict:
        codec = shared_codec.get()
        ids = codec.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": pa.ListArray.from_arrays(ids.offsets.astype(np.int32), ids.values),
            "round_trips": pc.equal(
                codec.decode(ids).binary(), batch["text"].cast(pa.binary())
            ),
        }

    return map_texts(
        select_texts(docs), encode, "doc_id long, ids array<int>, round_trips boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's piece ``ids``, returning ``doc_id`` and ``text``.

    Null or empty lists and control pieces decode to an empty string. Null or out-of-range ids map
    to the unknown piece, and invalid UTF-8 byte pieces become U+FFFD. Other columns are dropped.
    """
    shared_codec = _broadcast_codec(encoded.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for rows in bounded_slices(lengths, SLICE_BYTES // _ID_TYPE.itemsize):
                ids = batch["ids"][rows].flatten().fill_null(-1).to_numpy()
                content = shared_codec.get().decode(
                    Ragged(ids, lengths_to_offsets(lengths[rows]))
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "text": content.binary()}
                )

    typed = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(ids AS array<int>) AS ids"
    )
    decoded = typed.mapInArrow(decode, "doc_id long, text binary")
    return decoded.withColumn("text", expr("make_valid_utf8(string(text))"))


def _broadcast_codec(spark: SparkSession, model_path: str | None) -> WorkerSingleton:
    return WorkerSingleton(
        spark, PieceCodec, Path(model_path or tokenizer_file(PIECE_MODEL)).read_bytes()
    )


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = processor.is_byte, processor.is_control, processor.is_unknown
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(check(piece_id) for check in special_checks)
        }
        self._lattice = PieceLattice(
            {
                piece: processor.get_score(piece_id)
                for piece, piece_id in piece_to_id.items()
            },
            by_merging=_model_type(model) == _BPE,
        )
        self._piece_ids = np.array(
            [*map(piece_to_id.get, self._lattice.pieces), processor.unk_id()], _ID_TYPE
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._has_bytes = processor.unk_id() not in self._byte_ids
        self._spans_words = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in piece_to_id
        )
        self._memo = WordCache(_ID_TYPE)

        self._surfaces = pa.array(map(self._surface, range(len(pieces))), pa.binary())
        self._is_silent = pc.binary_length(self._surfaces).to_numpy() == 0
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARK)
        self._opens_with_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(_SPACE_MARK) for piece in pieces]
        )

    def _surface(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes.fromhex(piece[3:-1])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(_SPACE_MARK, " ").encode()

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as piece ids."""
        normalized = Ragged.of(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.large_string())
        )
        splits = (
            np.empty(0, np.int64)
            if self._spans_words
            else _word_starts(normalized.values)
        )
        return self._memo.encode(normalized, splits, self._encode_words)

    def _encode_words(self, words: pa.Array) -> Ragged:
        chars = code_points(words)
        starts, pieces = self._lattice.segment(chars)
        ids = Ragged(self._piece_ids[pieces], np.searchsorted(starts, chars.offsets))
        is_unknown = pieces == UNKNOWN
        if not is_unknown.any():
            return ids
        if not self._has_bytes:
            return ids.where(~is_unknown | is_run_start(is_unknown, ids.row_numbers()))

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 byte pieces.
        utf8_bytes = Ragged.of(words).values
        char_offsets = np.append(
            np.flatnonzero(utf8_bytes >> 6 != 0b10), len(utf8_bytes)
        )
        byte_starts = char_offsets[starts[is_unknown]]
        counts = np.ones(len(pieces), np.int64)
        counts[is_unknown] = char_offsets[starts[is_unknown] + 1] - byte_starts
        expanded_ids = np.repeat(ids.values, counts)
        fallback_bytes = utf8_bytes[concat_ranges(byte_starts, counts[is_unknown])]
        expanded_ids[np.repeat(is_unknown, counts)] = self._byte_ids[fallback_bytes]
        return Ragged(expanded_ids, lengths_to_offsets(counts)[ids.offsets])

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of piece ids to bytes."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        values = np.where(in_vocab, ids.values, self._model.unk_id())
        ids = Ragged(values, ids.offsets).where(~self._is_silent[values])
        piece_bytes = Ragged.of(self._surfaces.take(ids.values))
        first_pieces = ids.offsets[:-1][ids.lengths > 0]
        prefixed_pieces = first_pieces[
            self._opens_with_added_space[ids.values[first_pieces]]
        ]
        mask = np.ones(len(piece_bytes.values), bool)
        mask[piece_bytes.offsets[prefixed_pieces]] = False
        return Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets]).where(mask)


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each run of whitespace markers starts."""
    marker = _SPACE_MARK.encode()
    offsets = np.flatnonzero(content[: 1 - len(marker)] == marker[0])
    offsets = offsets[
        (content[offsets + 1] == marker[1]) & (content[offsets + 2] == marker[2])
    ]
    return offsets[np.diff(offsets, prepend=-2 * len(marker)) != len(marker)]


def _model_type(model: bytes) -> int:
    """Read the model type from the protobuf, since the library does not expose it."""
    spec = b"".join(
        value for field, value in _fields(model) if field == _TRAINER_SPEC_FIELD
    )
    model_type = dict(_fields(spec)).get(_MODEL_TYPE_FIELD, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    return model_type


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start, position = position, position + 1
        while message[position - 1] & 0x80:
            position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field, message[position - size : position]
