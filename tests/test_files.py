"""Test reading and writing CSV and text files."""

import csv
import random
from datetime import date

import pytest

from tallyard.operators.columns import cast_columns
from tallyard.plans.metro.gdp import parse_area_table, get_latest_fetches
from tallyard.plans.reviews.corpus import parse_export
from tallyard.sources.csv_files import read_csv, write_csv
from tallyard.sources.html_tables import extract_table_cells
from tallyard.sources.imports import read_table_from_csv, read_table_from_files
from tallyard.sources.records import read_lines
from tallyard.sources.tables import InputError
from tests.compare import assert_same_rows, settings


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    rng = random.Random(0)
    tokens = [
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "NA",
        "#",
        "é",
        "𝄞",
        "0",
    ]
    tokens += ["\ufeff", "\0", "\x1a", "\x85", "\u2028"]
    texts = tokens + [
        "".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(3000)
    ]
    rows = [
        (text, n, 1 / (n + 1e7), date(1998, 1, 5), texts[-n])
        for n, text in enumerate(texts)
    ]
    df = table(
        "a string, n int, x double, d date, b string",
        [*rows, ("", -1, None, None, None)],
    )
    write_csv(df, str(tmp_path))

    reloaded = read_csv(spark, str(tmp_path), df.schema, na_values=(), line_end="\n")
    assert_same_rows(reloaded, [*rows, (None, -1, None, None, None)], tolerance=0)
    written = {}
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            written |= {
                int(row["n"]): (row["a"], row["d"]) for row in csv.DictReader(file)
            }
    assert written == {n: (text, "1998-01-05") for n, text in enumerate(texts)} | {
        -1: ("", "")
    }


def test_schema_inference_handles_index_column_bom_and_missing_values(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_bytes('\ufeff"","name","n"\r\n1,"say ""hi""",NA\r\n2,NA,5'.encode())
    df = read_csv(spark, str(path), drop_index=True)
    assert df.dtypes == [("name", "string"), ("n", "int")]
    assert_same_rows(df, [('say "hi"', None), (None, 5)])


def test_csv_columns_are_mapped_to_schema_by_header(spark, tmp_path):
    path = tmp_path / "standings.csv"
    path.write_text(
        "Team Name,season,extra,Division,tier,position,points,"
        "goals_for,goals_against,Goal-Difference\n"
        "A Women,2019-2020,x,North,1,2.0,NA,3,oops,-1\n"
    )
    expected = [(1, "2019-2020", "North", 1, "A Women", 2, None, 3, None, -1)]
    assert_same_rows(
        read_table_from_csv(spark, str(path), "league_standings"), expected
    )
    with pytest.raises(InputError, match="order_id"):
        read_table_from_csv(spark, str(path), "order_returns")


def test_html_files_are_imported_as_fetches(spark, tmp_path):
    page = "<table class=wikitable><tr><th>Metropolitan area<th>2021<tr><td>Côte, XY<td>1,200"
    (tmp_path / "new.html").write_text(page, encoding="utf-8")
    (tmp_path / "old.html").write_text(page, encoding="latin-1")
    areas = parse_area_table(
        get_latest_fetches(read_table_from_files(spark, str(tmp_path), "metro_pages"))
    )
    assert_same_rows(areas.select("area", "gdp_2021"), [("Côte", 1200)] * 2)


@pytest.mark.usefixtures("either_size")
def test_multiline_records_span_splits_and_files(spark, tmp_path):
    # This synthetic export intentionally contains Latin-1 bytes.
    lines = []
    for n in range(200):
        lines += [
            b"product/productId: P%d" % n,
            b"review/text: caf\xe9",
            "thé".encode(),
            b"",
        ]
    (tmp_path / "a.txt").write_bytes(b"\r\n".join([b"review/score: 1.0", *lines[:102]]))
    (tmp_path / "b.txt").write_bytes(b"\n".join(lines[102:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        reviews = parse_export(read_lines(spark, str(tmp_path)))
        expected = [
            (n + 1, 4 * n + 2, f"P{n}", None, None, "café thé") for n in range(200)
        ]
        assert_same_rows(reviews, expected)


def test_csv_import_uses_per_file_headers_and_splits_large_files(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text("Order ID,Returned\n" + "A,Yes\n" * 2000)
    (tmp_path / "b.csv").write_text('Returned,Order ID\nYes,"B\nB"\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        returns = read_table_from_csv(spark, str(tmp_path), "order_returns")
        assert returns.rdd.getNumPartitions() >= 5
        assert_same_rows(returns, [("A", "Yes")] * 2000 + [("B\nB", "Yes")])


def test_bare_carriage_return_is_not_a_line_separator(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(
        b"product/productId: A\nreview/text: one\rproduct/productId: B"
    )
    reviews = parse_export(read_lines(spark, str(tmp_path))).select(
        "product_id", "review_text"
    )
    assert_same_rows(reviews, [("A", "one\rproduct/productId: B")])


def test_non_numeric_strings_are_cast_to_null(table):
    expected = {
        "5d": None,
        "4f": None,
        "NaN": None,
        "inf": None,
        " 5 ": 5.0,
        "-.5e1": -5.0,
    }
    df = table("text string, number string", [(text, text) for text in expected])
    assert dict(cast_columns(df, {"number": "double"}).collect()) == expected


def test_large_colspan_is_fully_expanded(table):
    page = "<table class=wide><tr><th colspan=1200>a<th>b<tr><td>1"
    cells = extract_table_cells(
        table("id int, html string", [(1, page)]), "html", "wide", ["id"]
    )
    assert cells.count() == 1201
