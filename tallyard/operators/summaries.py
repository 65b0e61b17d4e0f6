"""Descriptive statistics for a column, overall or per group. Null values are ignored.

To describe several columns at once, unpivot them to long format with ``reshape.pivot_longer``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from tallyard.functions.labels import range_label
from tallyard.functions.names import column, columns, named_sql_exprs, quote
from tallyard.operators.quantiles import (
    MEAN_SQL,
    central_moment_sum_sql,
    quantile_sql,
    rank_distinct_values,
    sample_stddev_sql,
    trimmed_mean,
)
from tallyard.operators.reshape import unpivot_expressions, create_string_table
from tallyard.operators.windows import with_group_stats, with_running_aggregates
from tallyard.runtime.staging import stage

# Scales the median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE = 1.4826
TRIM_PERCENT = 10
SUMMARY_HISTOGRAM_BINS = 5


def build_summary_table(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and a ``[min-max]`` label."""
    value_sql = f"double({quote(value_col)})"
    stats = df.groupBy(*columns(by)).agg(
        *named_sql_exprs(
            n=f"count({value_sql})",
            missing_count=f"count(*) - count({value_sql})",
            mean=f"avg({value_sql})",
            sd=f"stddev_samp({value_sql})",
            min_value=f"min({value_sql})",
            max_value=f"max({value_sql})",
        )
    )
    return stats.withColumn("range_label", range_label("min_value", "max_value"))


def summarize_numeric(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute completeness, mean, sample stddev, five exact quantiles and a five-bin histogram."""
    ranked = with_group_stats(
        rank_distinct_values(df, value_col, by),
        by,
        _low="min(_value)",
        _high="max(_value)",
    )
    scaled_sql = f"coalesce(try_divide({SUMMARY_HISTOGRAM_BINS} * (_value - _low), _high - _low), 0)"
    binned = ranked.selectExpr(
        "*", f"least(floor({scaled_sql}), {SUMMARY_HISTOGRAM_BINS - 1}) AS _bin"
    )
    bin_counts_sql = ", ".join(
        f"sum(if(_bin = {index}, _weight, 0))"
        for index in range(SUMMARY_HISTOGRAM_BINS)
    )
    return binned.groupBy(*columns(by)).agg(
        *named_sql_exprs(
            missing_count="coalesce(sum(_rows - _weight), 0)",
            complete_rate="sum(_weight) / sum(_rows)",
            mean=f"max({MEAN_SQL})",
            sd=sample_stddev_sql(),
            **{
                f"p{percent}": quantile_sql(percent / 100)
                for percent in (0, 25, 50, 75, 100)
            },
            histogram=f"if(max(_n) > 0, array({bin_counts_sql}), NULL)",
        )
    )


def describe(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact location, dispersion and shape statistics for groups with non-null values.

    Skewness and kurtosis are the third and fourth central moments divided by the same power of the
    sample standard deviation. Kurtosis is reported as excess kurtosis (minus 3).
    """
    ranked = stage(rank_distinct_values(df, value_col, by).where("_weight > 0"))
    with_median = with_group_stats(ranked, by, _median=quantile_sql(0.5))
    deviations = with_median.selectExpr("*", "abs(_value - _median) AS _distance")
    ranked_deviations = with_running_aggregates(
        deviations, ["_distance", "_value"], by, sums={"_nearer": column("_weight")}
    )
    stats = ranked_deviations.groupBy(*columns(by)).agg(
        *named_sql_exprs(
            n="max(_n)",
            mean=f"max({MEAN_SQL})",
            sd=sample_stddev_sql(),
            median="max(_median)",
            trimmed_mean=trimmed_mean(TRIM_PERCENT),
            mad=f"{MAD_SCALE} * {quantile_sql(0.5, '_distance', '_nearer')}",
            min_value="min(_value)",
            max_value="max(_value)",
            _cubes=central_moment_sum_sql(3),
            _fourths=central_moment_sum_sql(4),
        )
    )
    derived_stats = named_sql_exprs(
        value_range="max_value - min_value",
        skew="try_divide(_cubes / n, pow(sd, 3))",
        kurtosis="try_divide(_fourths / n, pow(sd, 4)) - 3",
        se="sd / sqrt(n)",
    )
    return stats.where("n > 0").select("*", *derived_stats).drop("_cubes", "_fourths")


def build_balance_table(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute mean and stddev per numeric ``variable``, count and percent per category ``level``.

    Numeric variables use an empty string as their level. Percentages are relative to all rows in
    the group, including those with a null level.
    """
    variable_exprs = {
        **{name: ("''", f"double({quote(name)})") for name in numeric_cols},
        **{
            name: (f"string({quote(name)})", "double(NULL)")
            for name in categorical_cols
        },
    }
    unpivoted = unpivot_expressions(
        df, variable_exprs, ["variable", "level", "_figure"], keep=by
    )
    if not by:
        # Add null placeholders so each numeric variable gets a row even if the input is empty.
        placeholders = create_string_table(
            df.sparkSession, variable=numeric_cols
        ).selectExpr("*", "''", "NULL")
        unpivoted = unpivoted.union(placeholders)
    level_stats = unpivoted.groupBy(*columns(by), "variable", "level").agg(
        *named_sql_exprs(
            _rows="count(*)",
            _figures="count(_figure)",
            mean="avg(_figure)",
            sd="stddev_samp(_figure)",
        )
    )
    with_totals = with_group_stats(level_stats, [*by, "variable"], _all="sum(_rows)")
    is_numeric = column("variable").isin(list(numeric_cols))
    return with_totals.where("level IS NOT NULL").select(
        *columns([*by, "variable", "level"]),
        when(is_numeric, column("_figures")).otherwise(column("_rows")).alias("n"),
        when(~is_numeric, expr("100 * _rows / _all")).alias("percent"),
        *columns(["mean", "sd"]),
    )
