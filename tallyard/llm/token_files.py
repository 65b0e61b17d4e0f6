"""Read and write a corpus as binary files of token ids, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus-wide frequency rank, so the most frequent take a single byte,
and the ranks are encoded with Stream VByte. Each file is self-contained:

    header    8 magic bytes, then the rank count and document count, as int64
    ranks     the token id of each rank, as uint32
    index     the doc_id, token count and data byte count of each document, as int64
    control   the control bytes of all documents
    data      the data bytes of all documents

All integers are little-endian. The ``manifest`` Parquet table in the same directory lists each file
with the offset of its first token. It is written last and includes only files from successful
tasks, so orphaned files from a lost executor are never read.
"""

import struct
import uuid
from collections.abc import Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyard.llm import stream_vbyte
from tallyard.llm.corpus import (
    slice_batches,
    map_texts,
    releasing_shuffles,
    select_texts,
)
from tallyard.llm.ragged import Ragged, bounded_slices, lengths_to_offsets
from tallyard.llm.tokenizing import END_ID, BroadcastEncoder
from tallyard.operators.windows import assign_key_ranges, with_running_aggregates
from tallyard.runtime.files import SharedPath
from tallyard.runtime.sizing import get_shuffle_partitions
from tallyard.runtime.staging import stage, staging_scope

FILE_BYTES = 64 << 20

_MAGIC = b"TLYTOK01"
_HEADER = "<8sqq"
_INDEX = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("data_bytes", "<i8")])
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each document, append ``end_id``, and write token files to a new directory.

    A null or empty text is stored as just ``end_id``. Documents are never split across files, so a
    very long one makes its file exceed ``file_bytes``. Duplicate rows are all stored consecutively,
    and rows with a null id are dropped. Frequency ties are broken by ascending token id. Empty
    input produces an empty manifest, and extra columns are ignored.
    """
    spark = docs.sparkSession
    output_dir = SharedPath(spark, path)
    if output_dir.exists():
        raise FileExistsError(f"{path} exists already.")
    encoder = BroadcastEncoder(spark, tokenizer_path, end_id)
    base_uri = output_dir.uri()

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": encoder.encode(batch["text"]).binary(),
        }

    with releasing_shuffles(spark), staging_scope(spark):
        tokens_df = stage(
            map_texts(select_texts(docs), tokenize_batch, "doc_id long, ids binary")
        )
        ranked_ids = _ids_by_frequency(tokens_df, encoder.dtype)
        encoded_df = _encode_documents(
            assign_key_ranges(tokens_df, "doc_id"), encoder.dtype, ranked_ids
        )
        sorted_df = encoded_df.repartitionById(
            get_shuffle_partitions(spark), "_range"
        ).sortWithinPartitions("doc_id", "n_tokens", "data")
        files_df = sorted_df.mapInArrow(
            lambda batches: _write_files(batches, base_uri, ranked_ids, file_bytes),
            "_range int, file_no long, file string, n_docs long, n_tokens long",
        )
        offsets_df = with_running_aggregates(
            stage(files_df), ["file_no"], sums={"end": col("n_tokens")}
        )
        manifest_df = offsets_df.selectExpr(
            "file", "end - n_tokens AS start", "n_docs", "n_tokens"
        )
        manifest_df.hint("rebalance").write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` is little-endian uint32.
    """
    base_uri = SharedPath(spark, path).uri()
    manifest_df = spark.read.parquet(f"{path}/manifest").select("file", "start")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_token_file(
                    f"{base_uri}/{entry['file']}", entry["start"]
                )

    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_file(uri: str, start: int = 0) -> Iterator[pa.RecordBatch]:
    """Yield one file's documents in bounded-size batches. Does not require a Spark session."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        magic, n_ranks, n_docs = struct.unpack(
            _HEADER, file.read(struct.calcsize(_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token file.")
        ranked_ids = np.frombuffer(file.read(4 * n_ranks), "<u4")
        index = np.frombuffer(file.read(_INDEX.itemsize * n_docs), _INDEX)
        counts = index["n_tokens"]
        token_offsets = start + lengths_to_offsets(counts)
        control_offsets = file.tell() + lengths_to_offsets(
            stream_vbyte.count_control_bytes(counts)
        )
        data_offsets = control_offsets[-1] + lengths_to_offsets(index["data_bytes"])
        for rows in bounded_slices(counts, _TOKENS_PER_READ):
            control, data = (
                np.frombuffer(
                    file.read_at(
                        offsets[rows.stop] - offsets[rows.start], offsets[rows.start]
                    ),
                    np.uint8,
                )
                for offsets in (control_offsets, data_offsets)
            )
            ranks = stream_vbyte.decode(control, data, counts[rows])
            yield pa.record_batch(
                {
                    "doc_id": index["doc_id"][rows],
                    "start": token_offsets[rows],
                    "n_tokens": counts[rows],
                    "ids": Ragged(
                        ranked_ids.take(ranks.values), ranks.offsets
                    ).binary(),
                }
            )


def _ids_by_frequency(tokens_df: DataFrame, dtype: np.dtype) -> np.ndarray:
    """Collect distinct token ids, most frequent first. The vocabulary size bounds the result."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            counts = np.bincount(Ragged.of(batch["ids"], dtype).values)
            token_ids = np.flatnonzero(counts)
            yield pa.record_batch({"id": token_ids, "uses": counts[token_ids]})

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_tokens, "id long, uses long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ranked = totals.sort_by([("uses", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype("<u4")


def _encode_documents(
    tokens_df: DataFrame, dtype: np.dtype, ranked_ids: np.ndarray
) -> DataFrame:
    """Encode each document with Stream VByte before the shuffle, to minimize shuffle size."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_by_id = np.zeros(int(ranked_ids.max(initial=0)) + 1, "<u4")
        rank_by_id[ranked_ids] = np.arange(len(ranked_ids))
        for batch in slice_batches(batches, "ids", limit=_TOKENS_PER_READ):
            ids = Ragged.of(batch["ids"], dtype)
            control, data = stream_vbyte.encode(
                Ragged(rank_by_id.take(ids.values), ids.offsets)
            )
            yield pa.record_batch(
                {
                    "_range": batch["_range"],
                    "doc_id": batch["doc_id"],
                    "n_tokens": ids.lengths,
                    "control": control.binary(),
                    "data": data.binary(),
                }
            )

    schema = "_range int, doc_id long, n_tokens long, control binary, data binary"
    return tokens_df.mapInArrow(encode_batches, schema)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    base_uri: str,
    ranked_ids: np.ndarray,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write one range partition of documents, using file names unique to this task attempt."""
    for file_no, file_batches in enumerate(_group_batches_by_file(batches, file_bytes)):
        range_id = file_batches[0]["_range"][:1]
        file_name = (
            f"tokens-{range_id[0].as_py():05}-{file_no:04}-{uuid.uuid4().hex}.bin"
        )
        index = _write_file(f"{base_uri}/{file_name}", file_batches, ranked_ids)
        yield pa.record_batch(
            {
                "_range": range_id,
                "file_no": [file_no],
                "file": [file_name],
                "n_docs": [len(index)],
                "n_tokens": [index["n_tokens"].sum()],
            }
        )


def _group_batches_by_file(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer = []
    for batch in slice_batches(batches, "control", "data", limit=file_bytes // 16):
        buffer.append(batch)
        if sum(chunk.nbytes for chunk in buffer) >= file_bytes:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _write_file(
    uri: str, batches: list[pa.RecordBatch], ranked_ids: np.ndarray
) -> np.ndarray:
    control, data = (
        [Ragged.of(batch[name]) for batch in batches] for name in ("control", "data")
    )
    index = np.empty(sum(map(len, batches)), _INDEX)
    for name in ("doc_id", "n_tokens"):
        index[name] = np.concatenate([batch[name] for batch in batches])
    index["data_bytes"] = np.concatenate([chunk.lengths for chunk in data])
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(str(PurePosixPath(path).parent))
    with fs.open_output_stream(path) as file:
        file.write(struct.pack(_HEADER, _MAGIC, len(ranked_ids), len(index)))
        for section in (ranked_ids, index, *(chunk.values for chunk in control + data)):
            file.write(section.view(np.uint8))
    return index
