"""Reshaping between wide and long formats."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    raise_error,
    split,
    when,
)

from tallyard.functions.names import (
    column,
    columns,
    named_sql_exprs,
    sql_string_literal,
    quote,
)
from tallyard.functions.strings import trim_space


def pivot_longer(
    df: DataFrame,
    names: Sequence[str],
    names_to: str,
    values_to: str,
    *,
    keep: Sequence[str] | None = None,
    strip_prefix: str = "",
) -> DataFrame:
    """Unpivot the named columns into rows, including nulls. Other columns are kept by default."""
    id_cols = (
        [name for name in df.columns if name not in names] if keep is None else keep
    )
    value_cols = named_sql_exprs(
        **{name.removeprefix(strip_prefix): quote(name) for name in names}
    )
    return df.unpivot(columns(id_cols), value_cols, names_to, values_to)


def unpivot_expressions(
    df: DataFrame,
    exprs_by_label: Mapping[str, Sequence[str]],
    into: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot like ``pivot_longer``, with several SQL value expressions per label.

    ``into`` names the label column, followed by the value columns.
    """
    stack_args = ", ".join(
        f"{sql_string_literal(label)}, {', '.join(exprs)}"
        for label, exprs in exprs_by_label.items()
    )
    stack_expr = (
        f"stack({len(exprs_by_label)}, {stack_args}) AS ({', '.join(map(quote, into))})"
    )
    return df.selectExpr(*map(quote, keep), stack_expr)


def pivot_wider(
    df: DataFrame,
    index: Sequence[str],
    names_from: str,
    values_from: str,
    levels: Mapping[object, str],
    fill: object = None,
) -> DataFrame:
    """Pivot to one row per index and one column per level; ``levels`` maps values to column names.

    Other levels are ignored, missing cells are set to ``fill``, and duplicate rows for the same
    index and level raise an error.
    """

    def build_pivot_column(level: object, name: str):
        matches_level = column(names_from) == level
        match_count = count_if(matches_level)
        return (
            when(match_count == 1, F.max(when(matches_level, column(values_from))))
            .when(match_count == 0, lit(fill))
            .otherwise(raise_error(f"Several rows fill one cell of column {name}."))
            .alias(name)
        )

    return df.groupBy(*columns(index)).agg(
        *[build_pivot_column(level, name) for level, name in levels.items()]
    )


def union_with_label(label: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same schema, prepending a ``label`` column with each table's name."""
    labelled = [
        table.select(lit(name).alias(label), "*") for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def create_string_table(
    spark: SparkSession, **column_values: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from string lists, to give a result fixed rows even for empty input."""
    arrays = {
        name: pa.array(values, pa.string()) for name, values in column_values.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def split_to_rows(
    df: DataFrame, name: str, pattern: str, position_col: str = "part_no"
) -> DataFrame:
    """Split a string column into one row per trimmed, non-empty part.

    ``position_col`` holds the 1-based position among all parts, including empty ones.
    """
    exploded = df.select(
        "*", posexplode(split(column(name), pattern)).alias("_place", "_part")
    )
    trimmed = exploded.withColumns(
        {name: trim_space("_part"), position_col: expr("_place + 1")}
    )
    return trimmed.where(f"{quote(name)} <> ''").drop("_place", "_part")


def unnest(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode parallel array columns into one row per position. Shorter arrays are null-padded."""
    other_cols = [name for name in df.columns if name not in names]
    return df.select(
        *columns(other_cols), inline(arrays_zip(*columns(names))).alias(*names)
    )


def split_to_columns(
    df: DataFrame, name: str, into: Sequence[str], pattern: str
) -> DataFrame:
    """Replace a string column with its parts. Missing parts are null; the last holds the rest."""
    parts = split(column(name), pattern, len(into))
    split_df = df.withColumns(
        {output_col: get(parts, index) for index, output_col in enumerate(into)}
    )
    return split_df if name in into else split_df.drop(name)
