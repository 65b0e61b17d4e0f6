"""Extract HTML tables from stored web pages.

Spark filters the pages and reshapes the result. Only the per-page tag parsing, which tracks
nesting depth and spans from earlier rows, runs in Python.
"""

import html
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructType

from tallyard.functions.names import column, quote
from tallyard.functions.strings import ASCII_SPACE, NO_BREAK_SPACE
from tallyard.runtime.sizing import repartition_if_needed

# The rest of a tag after its name; a quoted value may contain ">".
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Comments, scripts and style sheets, whose content is neither markup nor text.
_HIDDEN_MARKUP = (
    r"!--.*?(?:-->|\Z)|script\b.*?(?:</script\s*>|\Z)|style\b.*?(?:</style\s*>|\Z)"
)
_MARKUP = re.compile(
    rf"<(?:{_HIDDEN_MARKUP}|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z))",
    re.I | re.S | re.A,
)
# An attribute name and its double-quoted, single-quoted or unquoted value.
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.A
)
_SPAN = re.compile(r"\s*\+?([0-9]{1,9})")
_CELL_WHITESPACE = ASCII_SPACE + NO_BREAK_SPACE
_ROW_END_TAGS = {
    "/tr",
    "thead",
    "/thead",
    "tbody",
    "/tbody",
    "tfoot",
    "/tfoot",
    "caption",
}
# Cells use far more memory as Python objects than as HTML, so limit the bytes parsed at a time.
_SLICE_BYTES = 1 << 20

# A cell's attributes and text fragments.
_Cell = tuple[str, list[str]]


def extract_table_rows(
    pages_df: DataFrame, html_col: str, css_class: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Extract the rows of each page's first table with the given CSS class.

    Each row has a 1-based ``row_no`` and equal-length ``headers`` and ``cells`` arrays. A cell that
    spans multiple rows or columns is repeated in each, and missing cells are null.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, html_col):
            grids = [
                _grid(_parse_raw_rows(page.as_py(), css_class))
                for page in batch[html_col]
            ]
            grid_array = pa.array(grids, pa.list_(pa.list_(pa.string())))
            yield batch.select(keep_cols).append_column("_grid", grid_array)

    quoted_cols = [quote(name) for name in keep_cols]
    candidates_df = pages_df.where(column(html_col).contains(css_class)).selectExpr(
        *quoted_cols, quote(html_col)
    )
    schema = StructType([pages_df.schema[name] for name in keep_cols])
    schema.add("_grid", ArrayType(ArrayType(StringType())))
    tables_df = repartition_if_needed(candidates_df).mapInArrow(parse_batches, schema)
    rows_df = tables_df.selectExpr(
        *quoted_cols, "get(_grid, 0) AS headers", "_grid"
    ).selectExpr(*quoted_cols, "headers", "posexplode_outer(_grid) AS (row_no, cells)")
    return rows_df.where("row_no > 0").selectExpr(
        *quoted_cols, "row_no", "headers", "cells"
    )


def extract_table_cells(
    pages_df: DataFrame, html_col: str, css_class: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode ``extract_table_rows`` into ``row_no``, ``column_no``, ``header`` and ``cell_text``."""
    id_cols = [*map(quote, keep_cols), "row_no"]
    cells_df = extract_table_rows(pages_df, html_col, css_class, keep_cols).selectExpr(
        *id_cols, "headers", "posexplode(cells) AS (_place, cell_text)"
    )
    return cells_df.selectExpr(
        *id_cols, "_place + 1 AS column_no", "headers[_place] AS header", "cell_text"
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], html_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices, ending each once its total HTML size reaches ``_SLICE_BYTES``."""
    for batch in batches:
        start = slice_bytes = 0
        for end, page_bytes in enumerate(
            pc.binary_length(batch[html_col]).to_pylist(), 1
        ):
            slice_bytes += page_bytes
            if slice_bytes >= _SLICE_BYTES or end == len(batch):
                yield batch[start:end]
                start, slice_bytes = end, 0


def _get_attribute(attributes: str, target_name: str) -> str:
    values = (
        "".join(value)
        for name, *value in _ATTRIBUTE.findall(attributes)
        if name.lower() == target_name
    )
    return next(values, "")


def _parse_cell_spans(attributes: str) -> tuple[int, int]:
    """Return a cell's ``(rowspan, colspan)``."""
    matches = [
        _SPAN.match(_get_attribute(attributes, name)) for name in ("rowspan", "colspan")
    ]
    rowspan, colspan = (max(int(match[1]), 1) if match else 1 for match in matches)
    return rowspan, colspan


def _iter_tags(page: str) -> Iterator[tuple[str, str, str]]:
    """Iterate over each tag's name, attributes and trailing text. Hidden markup has an empty name."""
    parts = _MARKUP.split(page)
    return zip(
        [name.lower() if name else "" for name in parts[1::3]], parts[2::3], parts[3::3]
    )


def _parse_raw_rows(page: str, css_class: str) -> list[list[_Cell]]:
    """Parse the table into rows of cells. Nested tables only add their text to the enclosing cell."""
    tags = _iter_tags(page)
    for name, attributes, _ in tags:
        if name == "table" and css_class in _get_attribute(attributes, "class").split():
            break
    rows, row, cell, depth = [], None, None, 0
    for name, attributes, text in tags:
        if name == "table":
            depth += 1
        elif depth:
            depth -= name == "/table"
        elif name in ("/td", "/th"):
            cell = None
        elif name in ("td", "th"):
            if row is None:
                rows.append(row := [])
            row.append((attributes, cell := []))
        elif name == "tr":
            rows.append(row := [])
            cell = None
        elif name in _ROW_END_TAGS:
            row = cell = None
        elif name == "/table":
            break
        if text and cell is not None:
            cell.append(html.unescape(text))
    return rows


def _grid(rows: list[list[_Cell]]) -> list[list[str | None]]:
    """Expand cell spans into a grid. The first row sets the width, and extra cells are dropped."""
    if not rows:
        return []
    width = sum(_parse_cell_spans(attributes)[1] for attributes, _ in rows[0])
    grid = [[None] * width for _ in rows]
    for row_idx, (row, grid_row) in enumerate(zip(rows, grid)):
        empty_indices = (i for i in range(width) if grid_row[i] is None)
        for (attributes, fragments), col_idx in zip(row, empty_indices):
            grid_row[col_idx] = text = "".join(fragments).strip(_CELL_WHITESPACE)
            if attributes:
                rowspan, colspan = _parse_cell_spans(attributes)
                for spanned_row in grid[row_idx : row_idx + rowspan]:
                    col_slice = slice(col_idx, col_idx + colspan)
                    spanned_row[col_slice] = [
                        text if value is None else value
                        for value in spanned_row[col_slice]
                    ]
    return grid
