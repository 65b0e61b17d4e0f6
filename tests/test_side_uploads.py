"""Test customer and returns CSV ingestion with synthetic files and hand-computed results."""

from datetime import datetime

import pyarrow.parquet as pq

from tallyard.plans.orders.jobs import ingest_customer_files, returns_csv_ingest
from tests.compare import assert_same_rows


def test_ingest_customer_files(spark, tmp_path):
    header = "Customer ID,Segment,Country,City,State,Postal Code,Region"
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f'{header}\nC1,NA,X," Two\nlines",S,007,\nC2,a\n,a,b,c,d,e,f\n'
    )
    reversed_header = ",".join(header.split(",")[::-1])
    (input_dir / "b.csv").write_text(f'{reversed_header}\r\n,007,S," Two\nlines",X,,C1')
    (input_dir / "c.csv").write_text(
        "Customer ID,Segment,Country,City,State\nC3,a,b,c,d\n"
    )

    for _ in range(2):
        customers = ingest_customer_files(spark, str(input_dir), output_dir)
    assert_same_rows(customers, [("C1", None, "X", " Two\nlines", "S", "007", None, 2)])

    def read_output(name: str, *columns: str):
        return pq.read_table(output_dir / name, columns=list(columns))

    quarantined = [
        (2, "wrong_field_count", "C2,a"),
        (3, "missing_customer_id", ",a,b,c,d,e,f"),
    ]
    assert_same_rows(
        read_output("quarantined_records", "record_no", "reason", "record"), quarantined
    )
    assert_same_rows(
        read_output("refused_files", "reason"), [("lacks Postal Code, Region",)]
    )
    report = read_output(
        "file_report", "accepted", "good_records", "bad_records", "missing_segment"
    )
    assert_same_rows(report, [(True, 1, 2, 1), (True, 1, 0, 1), (False, 0, 0, 0)])


def test_returns_csv_ingest(spark, data_dir_of, tmp_path):
    uploads = {
        1: (2, "﻿Returned,Order ID\r\nYes,A\r\n\r\nYes,B\r\nYes\r\nYes,NA\r\nNo,B"),
        2: (1, '"Order ID",Returned\nA,\nZ,Yes\n'),
        3: (1, "Order ID,Returned,Note\nB,Yes,x\n"),
        4: (1, None),
    }
    data_dir = data_dir_of(
        order_uploads=[
            {
                "upload_id": upload_id,
                "uploaded_at": datetime(2018, 1, day),
                "csv_text": text,
            }
            for upload_id, (day, text) in uploads.items()
        ],
        order_lines=[{"order_id": "A"}, {"order_id": "A"}, {"order_id": "B"}, {}],
        order_returns=[{"order_id": "A"}] * 2,
    )
    expected = [
        (1, 1, "A", "Yes", "repeat", True),
        (1, 2, "B", "Yes", "ok", False),
        (1, 3, None, None, "bad_fields", False),
        (1, 4, None, "Yes", "no_order_id", False),
        (1, 5, "B", "No", "repeat", False),
        (2, 1, "A", None, "ok", True),
        (2, 2, "Z", "Yes", "unknown_order", False),
    ]
    assert_same_rows(returns_csv_ingest(spark, data_dir, tmp_path), expected)
    assert_same_rows(
        pq.read_table(tmp_path / "order_returns"), [(key, "Yes") for key in "ABZ"]
    )
    quarantined = [(1, 3, "bad_fields", "Yes"), (1, 4, "no_order_id", "Yes,NA")]
    assert_same_rows(pq.read_table(tmp_path / "quarantined_records"), quarantined)
    report = [(1, None, True, 1, 1, 2, 0, 1), (2, None, True, 0, 0, 0, 1, 1)]
    report += [(upload_id, None, False, 0, 0, 0, 0, 0) for upload_id in (3, 4)]
    assert_same_rows(pq.read_table(tmp_path / "upload_report"), report)
