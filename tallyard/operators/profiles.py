"""Column profiling: summary statistics with one row per input column.

A profile lists every column, even when the table is empty.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, length, lit, sha2, struct, when
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegerType

from tallyard.functions.names import column, columns, named_sql_exprs, quote
from tallyard.functions.strings import trim_space
from tallyard.operators.aggregates import count_by
from tallyard.operators.columns import column_names
from tallyard.operators.joins import equi_join
from tallyard.operators.quantiles import (
    MEAN_SQL,
    quantile_sql,
    rank_value_counts,
    sample_stddev_sql,
)
from tallyard.operators.ranking import desc_key, top_k
from tallyard.operators.reshape import (
    pivot_longer,
    unpivot_expressions,
    create_string_table,
)
from tallyard.operators.summaries import summarize_numeric
from tallyard.runtime.sizing import repartition_if_needed
from tallyard.runtime.staging import stage

TOP_VALUES = 4

# A sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_QUARTILES = "array(0.25, 0.5, 0.75)"


def distinct_sketch(name: str) -> str:
    """Return aggregate SQL for a mergeable HyperLogLog sketch of non-null values of any type."""
    value = quote(name)
    return (
        f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {SKETCH_BITS})"
    )


def profile_columns(
    df: DataFrame,
    descriptions: Mapping[str, str] | None = None,
    numeric_stats: bool = True,
) -> DataFrame:
    """Return the type, description, and exact row, missing and distinct counts of every column.

    With ``numeric_stats``, numeric columns also get their min, max, mean, median and sample stddev.
    """
    numeric_cols = column_names(df, kind="numeric") if numeric_stats else []
    other_cols = column_names(df, exclude=numeric_cols)
    profiles = [_count_profile(df, other_cols)] if other_cols else []
    profiles += [_numeric_profile(df, numeric_cols)] if numeric_cols else []
    stats_df = reduce(
        lambda acc, profile: acc.unionByName(profile, allowMissingColumns=True),
        profiles,
    )
    metadata_df = create_string_table(
        df.sparkSession,
        column_name=df.columns,
        data_type=[field.dataType.simpleString() for field in df.schema],
        description=[(descriptions or {}).get(name, "") for name in df.columns],
    )
    count_cols = ("row_count", "missing_count", "distinct_count")
    stat_cols = (
        ("min_value", "max_value", "mean", "median", "sd") if numeric_stats else ()
    )
    return metadata_df.join(stats_df, "column_name", "left").select(
        *metadata_df.columns,
        *named_sql_exprs(**{name: f"coalesce({name}, 0)" for name in count_cols}),
        *named_sql_exprs(
            **{name: name if numeric_cols else "double(NULL)" for name in stat_cols}
        ),
    )


def _count_profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    def build_value_exprs(name: str) -> tuple[str, str]:
        """Cast to double where that is lossless, since casting to string is slow."""
        value = quote(name)
        data_type = df.schema[name].dataType
        if isinstance(data_type, DateType):
            return f"double(unix_date({value}))", "string(NULL)"
        if isinstance(data_type, DoubleType | FloatType | IntegerType):
            return f"nanvl(double({value}), NULL)", "string(NULL)"
        return "double(NULL)", f"string({value})"

    value_counts = _value_counts(df, {name: build_value_exprs(name) for name in names})
    return value_counts.groupBy("column_name").agg(
        *named_sql_exprs(
            row_count="sum(_rows)",
            missing_count="sum(if(_value IS NULL AND _text IS NULL, _rows, 0))",
            distinct_count="count(_value) + count(_text)",
        )
    )


def _value_counts(
    df: DataFrame, value_exprs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count ``_rows`` per column and value, given each column's ``_value`` and ``_text`` SQL."""
    keys = ["column_name", "_value", "_text"]
    return count_by(
        unpivot_expressions(repartition_if_needed(df), value_exprs, keys), keys, "_rows"
    )


def _numeric_profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    def build_value_exprs(name: str) -> tuple[str, str]:
        """Cast to double, and also to string where the double would lose precision."""
        value = quote(name)
        data_type = df.schema[name].dataType
        if isinstance(data_type, DoubleType | FloatType):
            return f"nanvl(double({value}), NULL)", "''"
        is_lossless = (
            f"try_cast(double({value}) AS {data_type.simpleString()}) <=> {value}"
        )
        return f"double({value})", f"if({is_lossless}, '', string({value}))"

    value_counts = _value_counts(df, {name: build_value_exprs(name) for name in names})
    return (
        rank_value_counts(value_counts, ["column_name"], ties=["_text"])
        .groupBy("column_name")
        .agg(
            *named_sql_exprs(
                row_count="sum(_rows)",
                missing_count="sum(_rows - _weight)",
                distinct_count="count(_value)",
                min_value="min(_value)",
                max_value="max(_value)",
                mean=f"max({MEAN_SQL})",
                median=quantile_sql(0.5),
                sd=sample_stddev_sql(),
            )
        )
    )


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and missing counts and approximate distinct counts and quartiles.

    The input is scanned once.
    """
    numeric_cols = column_names(df, kind="numeric")

    def build_summary(name: str):
        value = quote(name)
        quartiles = (
            f"percentile_approx(double({value}), {_QUARTILES}, {QUANTILE_ACCURACY})"
        )
        return struct(
            lit(name).alias("column_name"),
            *named_sql_exprs(
                row_count="count(*)",
                missing_count=f"count(*) - count({value})",
                distinct_count=f"hll_sketch_estimate({distinct_sketch(name)})",
                quartiles=(
                    quartiles if name in numeric_cols else "CAST(NULL AS ARRAY<DOUBLE>)"
                ),
            ),
        )

    summaries = df.agg(array(*map(build_summary, df.columns)).alias("summaries"))
    return (
        summaries.selectExpr("inline(summaries)")
        .select(
            "*",
            *named_sql_exprs(
                q1="quartiles[0]", median="quartiles[1]", q3="quartiles[2]"
            ),
        )
        .drop("quartiles")
    )


def summarize_table(
    df: DataFrame, by: Sequence[str] = (), free_text: Sequence[str] = ()
) -> DataFrame:
    """Return one summary row per group and text or numeric column, labelled with its ``kind``.

    Each row has the statistics of ``summarize_text_columns`` or ``summaries.summarize_numeric``,
    depending on the column's type; the other statistics are null.
    """
    keys = [*by, "column_name"]
    text_cols, numeric_cols = (
        column_names(df, kind=kind, exclude=by) for kind in ("text", "numeric")
    )
    if not text_cols and not numeric_cols:
        raise ValueError("The table has no text or numeric column to skim.")
    summaries = (
        {"text": _compute_text_stats(df, text_cols, free_text, by)} if text_cols else {}
    )
    if numeric_cols:
        double_exprs = {
            name: [f"nanvl(double({quote(name)}), NULL)"] for name in numeric_cols
        }
        long_df = unpivot_expressions(df, double_exprs, ["column_name", "_cell"], by)
        row_counts = count_by(long_df, keys, "row_count")
        summaries["numeric"] = equi_join(
            row_counts, summarize_numeric(long_df, "_cell", keys), keys, null_safe=True
        )
    labelled = [
        summary.select(
            *columns(keys), lit(kind).alias("kind"), *summary.columns[len(keys) :]
        )
        for kind, summary in summaries.items()
    ]
    return reduce(
        lambda acc, summary: acc.unionByName(summary, allowMissingColumns=True),
        labelled,
    )


def summarize_text_columns(
    df: DataFrame, names: Sequence[str], free_text: Sequence[str] = ()
) -> DataFrame:
    """Return the completeness, lengths, distinct count and most frequent values of text columns.

    Columns in ``free_text`` report no frequent values, so only a hash of each value is shuffled.
    """
    stats_df = _compute_text_stats(df, names, free_text, []).drop("row_count")
    summary_df = create_string_table(df.sparkSession, column_name=names).join(
        stats_df, "column_name", "left"
    )
    filled_df = summary_df.fillna(
        0, ["missing_count", "empty_count", "blank_count", "distinct_count"]
    )
    return filled_df.withColumns(
        {name: coalesce(name, array()) for name in ("top_values", "top_counts")}
    )


def _compute_text_stats(
    df: DataFrame, names: Sequence[str], free_text: Sequence[str], by: Sequence[str]
) -> DataFrame:
    keys = [*by, "column_name"]
    long_df = pivot_longer(
        repartition_if_needed(df), names, "column_name", "_cell", keep=by
    )
    text = column("_cell")
    is_free_text = column("column_name").isin(list(free_text))
    value_counts = stage(
        long_df.groupBy(
            *columns(keys),
            when(is_free_text, sha2(text, 256)).otherwise(text).alias("_value"),
            length(text).alias("_length"),
            (trim_space(text) == "").alias("_invisible"),
        ).agg(*named_sql_exprs(_n="count(*)"))
    )
    stats_df = value_counts.groupBy(*columns(keys)).agg(
        *named_sql_exprs(
            row_count="sum(_n)",
            missing_count="sum(if(_value IS NULL, _n, 0))",
            complete_rate="sum(if(_value IS NULL, 0, _n)) / sum(_n)",
            min_length="min(_length)",
            max_length="max(_length)",
            empty_count="sum(if(_length = 0, _n, 0))",
            blank_count="sum(if(_length > 0 AND _invisible, _n, 0))",
            distinct_count="count(_value)",
        )
    )
    candidates = value_counts.where(~is_free_text).where("_value IS NOT NULL")
    top_values_df = (
        top_k(candidates, TOP_VALUES, [desc_key("_n"), "_value"], keys)
        .groupBy(*columns(keys))
        .agg(
            *named_sql_exprs(
                _top="sort_array(collect_list(struct(rank_no, _value, _n)))"
            )
        )
    )
    return equi_join(stats_df, top_values_df, keys, "left", null_safe=True).select(
        *columns(stats_df.columns),
        *named_sql_exprs(
            top_values="coalesce(_top._value, array())",
            top_counts="coalesce(_top._n, array())",
        ),
    )
