"""Ingest raw files and conform them to the input table schemas."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from tallyard.functions.strings import decode_text
from tallyard.sources.csv_files import read_csv_header, detect_csv_layouts, read_csv
from tallyard.sources.records import read_lines
from tallyard.sources.tables import SCHEMAS, InputError

# Maps source headers, in snake case, to their schema column names.
HEADER_ALIASES = {
    "date": "match_date",
    "division": "league_name",
    "position": "final_position",
    "region": "sales_region",
    "sales": "sales_amount",
    "state": "state_name",
    "week": "week_no",
}
# Columns that only record the order of a file's rows.
FILE_INDEX_COLUMNS = ("row_no", "match_no", "standing_no")


def read_table_from_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read files as the named input table: by line, by whole file or, for most tables, as CSV."""
    if table_name == "review_dump":
        return read_lines(spark, path)
    if table_name in ("order_uploads", "metro_pages"):
        return read_whole_files(spark, path).toDF(
            *StructType.fromDDL(SCHEMAS[table_name]).names
        )
    return read_table_from_csv(spark, path, table_name)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-empty file with its version ID, path, modification time and text."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        "path",
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        decode_text("content").alias("text"),
    )


def read_table_from_csv(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read CSV files as the named input table.

    Columns are matched by each file's header, ignoring order, case and punctuation; extra columns
    are dropped. If any file lacks the index column, the index is generated from row order. Large
    files are split across tasks unless they contain multiline values.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    dfs = [
        _read_csv_by_header(spark, *layout, schema)
        for layout in detect_csv_layouts(spark, path)
    ]
    if not dfs:
        raise InputError(f"{path} holds no CSV file with a header.")
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    for index_col in FILE_INDEX_COLUMNS:
        if index_col in schema.names and not all(index_col in df.columns for df in dfs):
            combined_df = combined_df.withColumn(
                index_col, monotonically_increasing_id() + 1
            )
    return combined_df.select(schema.names)


def _read_csv_by_header(
    spark: SparkSession, files: list[str], multi_line: bool, schema: StructType
) -> DataFrame:
    fields = []
    for position, header in enumerate(read_csv_header(spark, files[0], multi_line)):
        col_name = re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")
        col_name = (
            col_name if col_name in schema.names else HEADER_ALIASES.get(col_name)
        )
        is_first_match = col_name in schema.names and schema[col_name] not in fields
        fields.append(
            schema[col_name]
            if is_first_match
            else StructField(f"_other_{position}", StringType())
        )
    missing_cols = [
        field.name
        for field in schema
        if field not in fields and field.name not in FILE_INDEX_COLUMNS
    ]
    if missing_cols:
        raise InputError(f"{files[0]} has no header for the columns {missing_cols}.")
    return read_csv(spark, files, StructType(fields), multi_line=multi_line)
