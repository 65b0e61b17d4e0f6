"""Read plain or gzipped web archives (WARC, ISO 28500) into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_to_timestamp
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.corpus import SLICE_BYTES

# Maps output columns to WARC header field names.
_WARC_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "fetched_at": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_SCHEMA = f"""source string, {", ".join(f"{name} string" for name in _WARC_FIELDS)}, status int,
    headers array<struct<name string, value string>>, payload binary, error string"""
_MAX_LINE_BYTES = 1 << 20
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\n]*")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from a file, directory or glob pattern.

    Each file is streamed by a single task. See ``parse_archives`` for the schema and error handling.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS source")
    )

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for source in batch["source"].to_pylist():
                fs, file_path = FileSystem.from_uri(source)
                with fs.open_input_stream(file_path, compression=None) as stream:
                    yield from _records(source, stream)

    return _records_to_dataframe(files_df, iter_records)


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse each row's binary ``content`` into WARC records, tagged with the row's ``source``.

    Each record has ``record_id``, ``warc_type``, ``target_uri``, ``fetched_at``, ``profile`` and
    ``truncated``. An HTTP response block is split into ``status``, ``headers`` (with lowercase
    names) and the raw ``payload``; any other block is returned in full as ``payload``.

    Corrupt input never fails the job. It produces a row with ``error`` set, and parsing resumes at
    the next record, or stops for that archive if decompression fails. Null or empty content yields
    no records, missing fields and unparseable dates are null, and extra columns are ignored.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for source, content in zip(batch["source"].to_pylist(), batch["content"]):
                yield from _records(source, io.BytesIO(content.as_py()))

    return _records_to_dataframe(
        archives.selectExpr("string(source) AS source", "binary(content) AS content"),
        iter_records,
    )


def _records_to_dataframe(input_df: DataFrame, iter_records) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))
    records_df = input_df.mapInArrow(
        lambda batches: _batch_records(iter_records(batches), schema), _SCHEMA
    )
    return records_df.withColumn("fetched_at", try_to_timestamp("fetched_at"))


def _batch_records(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += len(record.get("payload", b"")) + 1024
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _records(source: str, raw: BinaryIO) -> Iterator[dict]:
    stream = io.BufferedReader(raw)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    in_sync = True
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                record = _read_record(stream)
                in_sync = "error" not in record
                yield {"source": source, **record}
            elif in_sync and line.strip():
                in_sync = False
                yield {"source": source, "error": "bytes outside any record"}
    except (EOFError, zlib.error, gzip.BadGzipFile):
        yield {"source": source, "error": "broken compression"}


def _read_record(stream: BinaryIO) -> dict:
    lines = []
    while (line := stream.readline(_MAX_LINE_BYTES)).rstrip(b"\r\n"):
        lines.append(line)
    fields = dict(_parse_header_fields(b"".join(lines).decode(errors="replace")))
    record = {column: fields.get(name) for column, name in _WARC_FIELDS.items()}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return {**record, "error": "no content length"}
    block = _read_up_to(stream, int(length))
    if len(block) < int(length):
        record["error"] = "block cut short"
    status = _STATUS_LINE.match(block)
    if not status:
        return {**record, "payload": block}
    separator = _BLANK_LINE.search(block)
    header_end, payload_start = (
        separator.span() if separator else (len(block), len(block))
    )
    headers = _parse_header_fields(block[status.end() : header_end].decode("latin-1"))
    return {
        **record,
        "status": int(status[1]),
        "headers": headers,
        "payload": block[payload_start:],
    }


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, since a corrupt header may declare any length."""
    chunks = []
    while length and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_header_fields(header: str) -> list[tuple[str, str]]:
    fields = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", header).split("\n")
    )
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in fields if colon
    ]
