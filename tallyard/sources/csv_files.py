"""Read and write standard CSV: UTF-8, a header row, doubled quotes and literal backslashes."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyard.functions.names import named_sql_exprs
from tallyard.operators.columns import cast_columns, nullify
from tallyard.runtime.files import escape_glob_path

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # This defaults to the NUL character, which the reader would then drop next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a directory of CSV files. Nulls and empty strings become empty fields."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n", emptyValue="").csv(
        path
    )


def detect_csv_layouts(spark: SparkSession, path: str) -> list[tuple[list[str], bool]]:
    """Group files by header line and presence of multiline values, as ``(paths, multi_line)`` pairs.

    A line with an odd number of quotes indicates a multiline value. The detection scan is split
    across tasks.
    """
    lines_df = (
        spark.read.text(path)
        .where("value != ''")
        .selectExpr(
            "value",
            "_metadata.file_path AS file",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        )
    )
    quote_count_expr = "octet_length(value) - octet_length(replace(value, '\"'))"
    files_df = lines_df.groupBy("file").agg(
        *named_sql_exprs(
            header="min_by(value, place)",
            multi_line=f"any(({quote_count_expr}) % 2 = 1)",
        )
    )
    layouts_df = files_df.groupBy("header", "multi_line").agg(
        *named_sql_exprs(files="sort_array(collect_list(file))")
    )
    return sorted(
        ([escape_glob_path(unquote(file)) for file in layout.files], layout.multi_line)
        for layout in layouts_df.collect()
    )


def read_csv_header(
    spark: SparkSession, path: str, multi_line: bool = True
) -> list[str]:
    """Return the column names from the first file's header."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    *,
    na_values: Sequence[str] = ("NA",),
    drop_index: bool = False,
    multi_line: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with a header row. Empty fields and ``na_values`` become null.

    ``schema`` is applied by position, and values that cannot be cast become null; without it, an
    extra scan infers the types. ``drop_index`` drops a leading row index column, which the schema
    must omit. Disable ``multi_line`` if no value contains a line break, so that large files can be
    split across tasks. Set ``line_end`` when it is known; otherwise, line endings inside quoted
    values are normalized to LF.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    if line_end:
        reader = reader.option("lineSep", line_end)
    num_index_cols = int(drop_index)
    if schema is None:
        inferred_df = reader.csv(
            path, inferSchema=True, nullValue=na_values[0] if na_values else ""
        )
        fields = inferred_df.schema.fields[num_index_cols:]
    else:
        fields = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields
    col_names = ["_index"] * num_index_cols + [field.name for field in fields]
    string_schema = StructType([StructField(name, StringType()) for name in col_names])
    raw_df = reader.csv(path, schema=string_schema, nullValue="").drop("_index")
    target_types = {
        field.name: field.dataType.simpleString()
        for field in fields
        if field.dataType != StringType()
    }
    return cast_columns(
        nullify(raw_df, na_values) if na_values else raw_df, target_types
    )
