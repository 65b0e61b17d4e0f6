"""Summary tables for histograms, box plots, density plots and violin plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyard.functions.names import columns, named_sql_exprs, quote
from tallyard.operators.filters import drop_nulls
from tallyard.operators.joins import lookup_join
from tallyard.operators.quantiles import (
    MEAN_SQL,
    central_moment_sum_sql,
    quantile_sql,
    compute_quantiles,
    rank_distinct_values,
)
from tallyard.operators.windows import with_group_stats
from tallyard.runtime.sizing import repartition_if_needed
from tallyard.runtime.staging import stage

# Tukey's fences, with a tolerance so that rounding error does not make boundary values outliers.
_FENCE_LOW = "q1 - 1.5 * (q3 - q1)"
_FENCE_HIGH = "q3 + 1.5 * (q3 - q1)"
_TOLERANCE = "1e-9"

DENSITY_POINTS = 512
_CELLS_PER_BANDWIDTH = 16
_KERNEL_CUTOFF = 8


def histogram(
    df: DataFrame,
    value_col: str,
    bins: int | None = None,
    by: Sequence[str] = (),
    keep_empty: bool = True,
) -> DataFrame:
    """Count values in equal-width bins, numbered from 1, between each group's min and max.

    Bins include their lower edge, and the last also includes its upper edge. ``bins`` defaults to
    Sturges' rule. A group whose values are all equal gets a single bin.
    """
    if bins is not None and bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    keys = [quote(key) for key in by]
    values_df = stage(df.selectExpr(*keys, f"double({quote(value_col)}) AS _x"))
    stats_df = with_group_stats(
        values_df, by, _low="min(_x)", _high="max(_x)", _n="count(_x)"
    )
    # The bit length of n-1 equals ceil(log2(n)) and avoids floating-point error.
    num_bins_sql = bins or "length(bin(_n - 1)) + 1"
    with_num_bins_df = stats_df.where("_x IS NOT NULL").selectExpr(
        "*", f"if(_low = _high, 1, {num_bins_sql}) AS _bins"
    )
    bin_no_sql = (
        "least(1 + floor(try_divide(_bins * (_x - _low), _high - _low)), _bins)"
    )
    group_cols = [*keys, "_low", "_high", "_bins"]
    counts_df = with_num_bins_df.groupBy(
        *group_cols, *named_sql_exprs(bin_no=f"int({bin_no_sql})")
    ).agg(*named_sql_exprs(frequency="count(*)"))
    if keep_empty:
        frequency_map_df = counts_df.groupBy(*group_cols).agg(
            *named_sql_exprs(
                _filled="map_from_entries(collect_list(struct(bin_no, frequency)))"
            )
        )
        counts_df = frequency_map_df.selectExpr(
            "*", "explode(sequence(1, _bins)) AS bin_no"
        ).selectExpr("*", "coalesce(_filled[bin_no], 0) AS frequency")
    return counts_df.selectExpr(
        *keys,
        "bin_no",
        "_low + (_high - _low) * (bin_no - 1) / _bins AS bin_low",
        "if(bin_no = _bins, _high, _low + (_high - _low) * bin_no / _bins) AS bin_high",
        "frequency",
    )


def histogram_by_width(
    df: DataFrame, value_col: str, width: float, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in fixed-width bins, omitting empty bins. Bin 0 starts at 0."""
    if width <= 0:
        raise ValueError("The bin width must be positive.")
    width_sql = f"double({width})"
    counts_df = (
        drop_nulls(df, value_col)
        .groupBy(
            *columns(by),
            *named_sql_exprs(bin_no=f"floor({quote(value_col)} / {width_sql})"),
        )
        .agg(*named_sql_exprs(frequency="count(*)"))
    )
    edges = named_sql_exprs(
        bin_low=f"bin_no * {width_sql}", bin_high=f"(bin_no + 1) * {width_sql}"
    )
    return counts_df.select(*columns(by), "bin_no", *edges, "frequency")


def box_stats(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean, count, exact quartiles, whiskers and outlier count per non-empty group."""
    ranked_df = rank_distinct_values(df, value_col, by).where("_weight > 0")
    quartiles_df = with_group_stats(
        ranked_df, by, q1=quantile_sql(0.25), q3=quantile_sql(0.75)
    )
    is_inlier_sql = (
        f"_value BETWEEN {_FENCE_LOW} - {_TOLERANCE} AND {_FENCE_HIGH} + {_TOLERANCE}"
    )
    stats_df = quartiles_df.groupBy(*columns(by)).agg(
        *named_sql_exprs(
            mean=f"max({MEAN_SQL})",
            n="max(_n)",
            q1="max(q1)",
            median=quantile_sql(0.5),
            q3="max(q3)",
            whisker_low=f"min(if({is_inlier_sql}, _value, NULL))",
            whisker_high=f"max(if({is_inlier_sql}, _value, NULL))",
            outliers=f"sum(if({is_inlier_sql}, 0, _weight))",
        )
    )
    return stats_df.where("n > 0")


def box_outliers(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return rows outside their group's fences, with ``fence_low``, ``fence_high`` and ``side``."""
    fences_df = compute_quantiles(df, value_col, {"q1": 0.25, "q3": 0.75}, by).select(
        *columns(by), *named_sql_exprs(fence_low=_FENCE_LOW, fence_high=_FENCE_HIGH)
    )
    joined_df = lookup_join(df, stage(fences_df), by, "inner", null_safe=True)
    side_sql = f"""CASE WHEN {quote(value_col)} < fence_low - {_TOLERANCE} THEN 'low'
        WHEN {quote(value_col)} > fence_high + {_TOLERANCE} THEN 'high' END"""
    return joined_df.withColumn("side", expr(side_sql)).where("side IS NOT NULL")


def density(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    *,
    points: int = DENSITY_POINTS,
    shared_range: bool = False,
    min_span: float = 0.0,
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on a uniform grid, with Silverman's bandwidth.

    The grid covers the group's range, as in a violin plot, or the global range if ``shared_range``
    is set. Groups whose values are all equal or span less than ``min_span`` are excluded.
    """
    if points < 2:
        raise ValueError("A density curve needs at least two points.")
    keys = [quote(key) for key in by]
    values_df = _with_bandwidth(
        rank_distinct_values(df, value_col, by).where("_weight > 0"), by, min_span
    )
    if shared_range:
        values_df = with_group_stats(values_df, _from="min(_value)", _to="max(_value)")
    else:
        values_df = values_df.withColumnsRenamed({"_low": "_from", "_high": "_to"})
    group_cols = [*keys, "_n", "bandwidth", "_from", "_to"]
    last_idx = points - 1
    step_sql = f"((_to - _from) / {last_idx})"
    cutoff_sql = f"{_KERNEL_CUTOFF} * bandwidth"
    # Evaluate each bin only at nearby grid points. Bin 0 covers the full grid to prevent gaps.
    first_point_sql = f"if(_cell = 0, 0, greatest(floor((_centre - {cutoff_sql} - _from) / {step_sql}), 0))"
    last_point_sql = f"if(_cell = 0, {last_idx}, least(ceil((_centre + {cutoff_sql} - _from) / {step_sql}), {last_idx}))"
    exploded_df = repartition_if_needed(
        _bin_kernels(values_df, group_cols), *by, "_cell"
    ).selectExpr(
        "*",
        f"explode(sequence(int({first_point_sql}), int({last_point_sql}))) AS _point",
    )
    x = f"if(_point = {last_idx}, _to, _from + _point * {step_sql})"
    z = f"(({x} - _centre) / _width)"
    kernel_sums_df = exploded_df.groupBy(*group_cols, "_point").agg(
        *named_sql_exprs(_height=f"sum(_mass * exp(-0.5 * {z} * {z}) / _width)")
    )
    return kernel_sums_df.selectExpr(
        *keys,
        "_point + 1 AS point_no",
        "_n AS n",
        f"{x} AS x",
        "bandwidth",
        "_height / (_n * sqrt(2 * pi())) AS density",
    )


def _with_bandwidth(
    ranked_df: DataFrame, by: Sequence[str], min_span: float
) -> DataFrame:
    """Add each group's ``bandwidth`` and each value's ``_offset`` from the group minimum."""
    stats_df = with_group_stats(
        ranked_df,
        by,
        _low="min(_value)",
        _high="max(_value)",
        _q1=quantile_sql(0.25),
        _q3=quantile_sql(0.75),
        _squares=central_moment_sum_sql(2),
    )
    scale_sql = "least(sqrt(_squares / (_n - 1)), nullif(_q3 - _q1, 0) / 1.34)"
    return stats_df.where(
        f"_high > _low AND _high - _low >= double({min_span})"
    ).selectExpr(
        "*",
        f"0.9 * {scale_sql} * pow(_n, -0.2) AS bandwidth",
        "_value - _low AS _offset",
    )


def _bin_kernels(values_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge values in bins much narrower than the bandwidth into one kernel per bin.

    Kernels preserve mean and variance. This makes the cost of a density curve depend mainly on its
    shape rather than on the number of values.
    """
    bin_width_sql = f"(bandwidth / {_CELLS_PER_BANDWIDTH})"
    binned_df = values_df.selectExpr("*", f"floor(_offset / {bin_width_sql}) AS _cell")
    bin_offset_sql = f"(_offset - _cell * {bin_width_sql})"
    variance_sql = f"""sum(_weight * {bin_offset_sql} * {bin_offset_sql}) / sum(_weight)
        - pow(sum(_weight * {bin_offset_sql}) / sum(_weight), 2)"""
    return binned_df.groupBy(*group_cols, "_cell").agg(
        *named_sql_exprs(
            _mass="sum(_weight)",
            _centre="sum(_weight * _value) / sum(_weight)",
            _width=f"sqrt(bandwidth * bandwidth + greatest({variance_sql}, 0))",
        )
    )
