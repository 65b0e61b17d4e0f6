"""Test the metro GDP analyses against tables parsed with Python's built-in HTML parser."""

import re
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyard.plans.metro import queries
from tallyard.plans.metro.gdp import GDP_YEARS
from tallyard.plans.metro.jobs import metro_gdp_report
from tallyard.sources.html_tables import extract_table_rows
from tallyard.streaming.metro import stream_metro_page_refresh
from tests import brute_force
from tests.compare import assert_same_rows, records
from tests.test_curves import assert_loess

WHITESPACE = " \t\n\r\f\v\u00a0"


class FirstTableParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.rows = []
        self.cell = None
        self.depth = 0
        self.found = False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        is_target = (
            not self.found and "wikitable" in (dict(attrs).get("class") or "").split()
        )
        if tag == "table" and (self.depth or is_target):
            self.depth, self.found = self.depth + 1, True
        elif self.depth == 1 and tag == "tr":
            self.rows.append([])
            self.cell = None
        elif self.depth == 1 and tag in ("td", "th"):
            self.cell = dict(attrs) | {"text": ""}
            self.rows[-1].append(self.cell)

    def handle_endtag(self, tag):
        if self.depth == 1 and tag in ("td", "th", "tr", "table"):
            self.cell = None
        if self.depth and tag == "table":
            self.depth -= 1

    def handle_data(self, data):
        if self.cell:
            self.cell["text"] += data

    def grid(self) -> list[list[str | None]]:
        cells = {}
        for i, row in enumerate(self.rows):
            j = 0
            for cell in row:
                while (i, j) in cells:
                    j += 1
                spans = (
                    range(int(cell.get(name, 1))) for name in ("rowspan", "colspan")
                )
                for row_offset, col_offset in product(*spans):
                    cells.setdefault(
                        (i + row_offset, j + col_offset), cell["text"].strip(WHITESPACE)
                    )
        width = sum(i == 0 for i, _ in cells)
        return [
            [cells.get((i, j)) for j in range(width)] for i in range(len(self.rows))
        ]


def number(text: str | None) -> float | None:
    digits = (text or "").replace(",", "")
    return float(digits) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", digits) else None


def parse_typed_row(headers: list[str], cells: list[str | None]) -> dict:
    def find_cell(pattern: str) -> str | None:
        return next(
            (c for h, c in zip(headers, cells) if re.fullmatch(pattern, h, re.S)), None
        )

    area = find_cell("Metropolitan area")
    return {
        "list_rank": number(find_cell(".*rank")),
        "area": area and area.split(",")[0].strip(WHITESPACE),
        "states": find_cell(r"State\(s\)"),
        **{f"gdp_{year}": number(find_cell(str(year))) for year in GDP_YEARS},
        "population": number(find_cell("Population.*")),
    }


@pytest.fixture(scope="module")
def pages(odd_db) -> list[dict]:
    fetched = odd_db.sql(
        "FROM metro_pages WHERE html IS NOT NULL ORDER BY fetched_at, page_id"
    )
    return [
        page | {"grid": FirstTableParser(page["html"]).grid()}
        for page in records(fetched)
    ]


@pytest.fixture(scope="module")
def areas(pages) -> list[dict]:
    return [
        {"url": url, "row_no": row_no, "page_id": page["page_id"]}
        | parse_typed_row(page["grid"][0], cells)
        for url, page in {page["url"]: page for page in pages}.items()
        for row_no, cells in enumerate(page["grid"][1:], 1)
        if "Metropolitan area" in page["grid"][0]
    ]


@pytest.fixture(scope="module")
def figures(areas) -> dict[str, list[float | None]]:
    gdp_by_area = {}
    for row in areas:
        if row["area"] is not None:
            gdp_by_area.setdefault(row["area"], []).extend(
                row[f"gdp_{year}"] for year in GDP_YEARS
            )
    return gdp_by_area


def known(values: list[float | None]) -> np.ndarray:
    return np.array([value for value in values if value is not None])


def test_extract_table_rows_handles_spans_nested_tables_and_hidden_markup(table):
    page = """<!-- <table class=data> --><style><table class=data></style><table class=data-like>
        </table><TABLE CLASS="x data"><caption>no</caption><tr><th colspan=2>a<br>\nb<th>c
        <tr><td rowspan=5>&lt;i&gt;<td><table><tr><td>1<td>2</table>3<td>4<td>surplus
        <tr><td colspan=0>5<script>"</td>"</script>6</td>outside</TABLE><tr><td>after"""
    rows = extract_table_rows(
        table("id int, page string", [(1, page), (2, None)]), "page", "data", ["id"]
    )
    headers = ["a\nb", "a\nb", "c"]
    assert_same_rows(
        rows,
        [(1, 1, headers, ["<i>", "123", "4"]), (1, 2, headers, ["<i>", "56", None])],
    )


def test_extracts_cells_from_every_fetch(spark, odd_dir, pages):
    expected = [
        (page["page_id"], row_no, column_no, header, text)
        for page in pages
        for row_no, cells in enumerate(page["grid"][1:], 1)
        for column_no, (header, text) in enumerate(zip(page["grid"][0], cells), 1)
    ]
    assert_same_rows(queries.html_table_cells(spark, odd_dir), expected)


def test_gdp_table_in_wide_and_long_format(spark, odd_dir, areas):
    assert_same_rows(queries.metro_gdp_table(spark, odd_dir), areas)
    expected_by_year = [
        (row["url"], row["row_no"], year, row["area"], row[f"gdp_{year}"])
        for row, year in product(areas, GDP_YEARS)
    ]
    assert_same_rows(queries.metro_gdp_by_year(spark, odd_dir), expected_by_year)


def test_streaming_output_matches_batch_table(spark, odd_dir, pages, areas):
    fetch_times = {page["page_id"]: page["fetched_at"] for page in pages}
    columns = ("url", "row_no", "page_id", "area", "gdp_2023", "population")
    expected = [
        {c: row[c] for c in columns} | {"fetched_at": fetch_times[row["page_id"]]}
        for row in areas
    ]
    assert_same_rows(stream_metro_page_refresh(spark, odd_dir), expected)


@pytest.mark.usefixtures("either_size")
def test_gdp_summary_statistics(spark, odd_dir, figures):
    def sort_key(area: str) -> tuple:
        values = known(figures[area])
        return round(values.mean(), 6) if len(values) else np.inf, area

    expected = []
    for sort_no, area in enumerate(sorted(figures, key=sort_key), 1):
        values, stats = known(figures[area]), [None] * 8
        if len(values):
            bins = np.minimum(
                5 * (values - values.min()) // (np.ptp(values) or 1), 4
            ).astype(int)
            sd = values.std(ddof=1) if len(values) > 1 else None
            quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
            stats = [
                values.mean(),
                sd,
                *quantiles,
                np.bincount(bins, minlength=5).tolist(),
            ]
        null_count = figures[area].count(None)
        expected.append(
            (area, sort_no, null_count, len(values) / len(figures[area]), *stats)
        )
    assert_same_rows(queries.metro_gdp_skim(spark, odd_dir), expected)


def test_gdp_population_correlation_and_loess_curve(spark, odd_dir, areas):
    pdf = pd.DataFrame(areas).set_index("url")[["population", "gdp_2021"]]
    expected = []
    for url, rows in pdf.groupby("url"):
        x, y = rows.dropna().to_numpy().T
        expected.append(
            {"url": url, "n": len(x)}
            | brute_force.run_correlation_test(x, y, len(x) - 2)
        )
    assert_same_rows(
        queries.metro_gdp_population_correlation(spark, odd_dir), expected, 1e-7
    )
    curve = queries.metro_gdp_population_curve(spark, odd_dir).toPandas()
    assert_loess(curve, *pdf.dropna().to_numpy().T)


def test_gdp_report(spark, odd_dir, areas, figures, tmp_path):
    gdp_by_area = {area: known(gdp) for area, gdp in figures.items() if len(known(gdp))}
    means = np.array([round(gdp.mean(), 4) for gdp in gdp_by_area.values()])
    ranks = {
        area: 1 + int((means > round(gdp.mean(), 4)).sum())
        for area, gdp in gdp_by_area.items()
    }
    expected = [
        (area, ranks[area], len(gdp), gdp.mean(), gdp.std(ddof=1))
        for area, gdp in gdp_by_area.items()
        if ranks[area] <= 10
    ]
    assert_same_rows(metro_gdp_report(spark, odd_dir, tmp_path), expected)
    population = pd.read_parquet(tmp_path / "population_statistics")
    assert population["median"].tolist() == [
        np.median(known([row["population"] for row in areas]))
    ]
    assert len(pd.read_parquet(tmp_path / "gdp_by_year")) == 10 * len(areas)


def test_large_arrow_batch_is_parsed_in_chunks(table, monkeypatch):
    pages = table("id int, page string", [])
    captured_funcs = []
    map_in_arrow = type(pages).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(pages), "mapInArrow", spy_map_in_arrow)
    extract_table_rows(pages, "page", "data", ["id"])
    texts = [f"{i}{'x' * 100_000}" for i in range(50)]
    markup = [f"<table class=data><tr><th>a<tr><td>{text}</table>" for text in texts]
    batches = list(
        captured_funcs[0](iter([pa.record_batch({"id": range(50), "page": markup})]))
    )
    assert max(batch.nbytes for batch in batches) < 2 << 20
    expected = [{"id": i, "_grid": [["a"], [text]]} for i, text in enumerate(texts)]
    assert pa.Table.from_batches(batches).to_pylist() == expected
