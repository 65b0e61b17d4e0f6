"""Parse text exports in which each record is a sequence of ``key: value`` lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, expr, lit

from tallyard.functions.names import alias_columns, named_sql_exprs
from tallyard.functions.strings import decode_text, split_key_value, trim_space
from tallyard.operators.windows import (
    assign_key_ranges,
    with_row_number,
    with_running_aggregates,
)
from tallyard.runtime.sizing import repartition_if_needed
from tallyard.runtime.staging import stage


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``raw_line`` bytes, with ``line_no`` ordered by file path and position.

    Large files are split across tasks. The bytes are not decoded, so encodings may be mixed.
    Only LF terminates a line; carriage returns are preserved.
    """
    # Each split is read sequentially by one task, so IDs increase in line order within it.
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "binary(value) AS raw_line",
    )
    numbered_df = with_row_number(
        stage(lines_df), ["file", "split", "place"], name="line_no"
    )
    return numbered_df.select("line_no", "raw_line")


def parse_records(
    lines_df: DataFrame,
    key_pattern: str,
    start_key: str,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Return one row per record, with ``record_no``, ``first_line_no`` and the requested fields.

    ``lines_df`` has a unique ``line_no`` and a UTF-8 or Latin-1 ``raw_line``; ``column_mapping`` maps
    keys to column names. A line beginning with a key starts that field; other lines continue the
    current field. Each ``start_key`` begins a record. Repeated fields keep their first value.
    """
    selected_keys = list(dict.fromkeys([start_key, *column_mapping]))
    key, value = split_key_value("line", key_pattern)
    # Index 1 marks the start of a record; index 0 marks a key that was not requested.
    field_idx = array_position(lit(selected_keys), key)
    partitioned_df = repartition_if_needed(assign_key_ranges(lines_df, "line_no"))
    parsed_df = (
        partitioned_df.withColumn("line", trim_space(decode_text("raw_line")))
        .withColumns({"field": field_idx, "text": value})
        .withColumn("text", expr("if(field = 0, NULL, text)"))
    )
    record_lines_df = with_running_aggregates(
        parsed_df,
        ["line_no"],
        sums={"record_no": expr("if(field = 1, 1, 0)")},
        maxima={"opener": expr("if(field IS NULL, NULL, struct(line_no, field))")},
    )
    # collect_list only gathers the lines of a single value, which must fit in one row anyway.
    concat_expr = (
        "array_join(sort_array(collect_list(struct(line_no, text))).text, ' ')"
    )
    values_df = (
        record_lines_df.where(
            "record_no > 0 AND opener.field > 0 AND (field > 0 OR text <> '')"
        )
        .groupBy(
            "record_no",
            *named_sql_exprs(opened_at="opener.line_no", field="opener.field"),
        )
        .agg(trim_space(expr(concat_expr)).alias("value"))
    )
    first_value_exprs = {
        name: expr(
            f"min_by(value, if(field = {selected_keys.index(key) + 1}, opened_at, NULL))"
        )
        for key, name in column_mapping.items()
    }
    return values_df.groupBy("record_no").agg(
        *named_sql_exprs(first_line_no="min(opened_at)"),
        *alias_columns(first_value_exprs),
    )
