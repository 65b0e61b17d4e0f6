"""Test upload ingestion against a reference implementation built on Python's csv module."""

import csv
import io
import random
import re
from datetime import datetime

import pytest

from tallyard.plans.definitions import sql_definition
from tallyard.plans.orders import jobs, queries
from tallyard.plans.orders.uploads import (
    HEADER,
    LINE_COLUMNS,
    apply_uploads,
    open_merged_lines_table,
)
from tallyard.sources.csv_text import parse_csv_fields, split_csv_records
from tallyard.sources.tables import read_table
from tests.compare import assert_same_rows, index_by_key, records


def parse_date(text: str | None):
    try:
        return (
            datetime.strptime(text, "%m/%d/%y").date()
            if re.fullmatch("[0-9/]+", text)
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_record(fields: list[str]) -> dict | None:
    if len(fields) != len(LINE_COLUMNS):
        return None
    line = {
        name: None if text in ("", "NA") else text
        for name, text in zip(LINE_COLUMNS, fields)
    }
    for name in ("row_id", "quantity", "sales_amount", "discount", "profit"):
        is_integer = name in ("row_id", "quantity")
        if line[name] is None:
            continue
        if not re.fullmatch(
            "-?[0-9]+" if is_integer else r"-?[0-9]+(\.[0-9]+)?", line[name]
        ):
            return None
        line[name] = int(line[name]) if is_integer else float(line[name])
        if is_integer and not -(2**63) <= line[name] < 2**63:
            return None
    dates = {name: parse_date(line[name]) for name in ("order_date", "ship_date")}
    return None if line["row_id"] is None else line | dates


def parse_file(text: str | None) -> tuple[str, list[dict | None] | None]:
    text = (text or "").removeprefix("\ufeff").lstrip("\r\n")
    if not text:
        return "empty", None
    if re.split("\r?\n", text)[0] != HEADER:
        return "bad_header", None
    lines = [
        parse_record(row) for row in csv.reader(io.StringIO(text, newline="")) if row
    ][1:]
    return (
        "ok" if any(line and line["order_date"] for line in lines) else "no_dates"
    ), lines


@pytest.fixture(scope="module")
def files(odd_db) -> dict[int, tuple]:
    """Return each upload's status and records, ordered so later uploads override earlier ones."""
    uploads = odd_db.sql(
        "SELECT upload_id, csv_text FROM order_uploads ORDER BY uploaded_at, 1"
    )
    return {upload_id: parse_file(text) for upload_id, text in uploads.fetchall()}


@pytest.fixture(scope="module")
def accepted(files) -> list[dict]:
    return [
        {"upload_id": upload_id, "record_no": record_no} | line
        for upload_id, (status, lines) in files.items()
        if status == "ok"
        for record_no, line in enumerate(lines, 1)
        if line
    ]


@pytest.fixture(scope="module")
def merged(accepted, odd_db) -> list[dict]:
    stored_by_id = index_by_key(odd_db.sql(sql_definition("dated_lines")), "row_id")
    merged_by_id = {
        row_id: line | {"upload_id": None, "origin": "stored"}
        for row_id, line in stored_by_id.items()
    }
    for record in accepted:
        line = {name: value for name, value in record.items() if name != "record_no"}
        merged_by_id[line["row_id"]] = line | {
            "origin": "replaced" if line["row_id"] in stored_by_id else "added"
        }
    return list(merged_by_id.values())


def test_random_csv_parsing_matches_python_csv_reader(table):
    rng = random.Random(0)
    fragments = [",", ",", '"', '""', "\\", "\n", "\r\n", " ", "a", "é"]
    texts = [
        "h\n" + "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    texts.append('h\n"' + 'x""' * 30_000 + '"' + ",y" * 30_000)
    expected = [
        (file_no, record_no, row)
        for file_no, text in enumerate(texts)
        for record_no, row in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
        if record_no
    ]
    actual_df = split_csv_records(
        table("id int, text string", list(enumerate(texts))), "text", ["id"]
    )
    assert_same_rows(
        actual_df.withColumn("record", parse_csv_fields("record")), expected
    )


def test_upload_checks_report_status_counts_and_date_range(spark, odd_dir, files):
    expected = []
    for upload_id, (status, lines) in files.items():
        valid_lines = [line for line in lines or [] if line]
        order_dates = [line["order_date"] for line in valid_lines if line["order_date"]]
        counts = (
            [None] * 3
            if lines is None
            else [
                len(valid_lines),
                lines.count(None),
                len(valid_lines) - len(order_dates),
            ]
        )
        expected.append(
            (
                upload_id,
                status,
                *counts,
                min(order_dates, default=None),
                max(order_dates, default=None),
            )
        )
    assert {row[1] for row in expected} == {"ok", "empty", "bad_header", "no_dates"}
    assert_same_rows(queries.order_upload_checks(spark, odd_dir), expected)


def test_ingest_accounts_for_every_record_and_file(
    spark, odd_dir, files, accepted, tmp_path
):
    assert_same_rows(jobs.orders_csv_ingest(spark, odd_dir, tmp_path), accepted)
    quarantined = records(spark.read.parquet(f"{tmp_path}/quarantined_records"))
    assert all(row["reason"] and row["record"] for row in quarantined)
    assert len(quarantined) == sum(
        (lines or []).count(None) for _, lines in files.values()
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/refused_files").select(
        "upload_id", "reason"
    )
    assert_same_rows(
        rejected_df,
        [(upload_id, file[0]) for upload_id, file in files.items() if file[0] != "ok"],
    )


def test_merge_upserts_uploaded_lines(spark, odd_dir, merged):
    assert {line["origin"] for line in merged} == {"stored", "replaced", "added"}
    assert_same_rows(jobs.order_upload_merge(spark, odd_dir), merged)


def test_apply_uploads_is_order_independent_and_idempotent(
    spark, odd_dir, merged, tmp_path
):
    target_table = open_merged_lines_table(spark, str(tmp_path))
    stored_df, uploads_df = (
        read_table(spark, odd_dir, name) for name in ("order_lines", "order_uploads")
    )
    for batch_filter in ("upload_id % 3 <> 0", "upload_id % 3 <> 1"):
        actual_df = apply_uploads(
            target_table, stored_df, uploads_df.where(batch_filter)
        )
    assert_same_rows(actual_df, merged)
