"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` collects all the values of a group in one buffer. This module instead
computes cumulative counts over the sorted values, which reduces a quantile, a trimmed mean or a
central moment to a sum. The SQL expressions below aggregate the output of ``rank_distinct_values``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyard.functions.names import columns, named_sql_exprs, quote
from tallyard.operators.windows import with_running_aggregates

MEAN_SQL = "try_divide(_sum, _n)"


def rank_distinct_values(
    df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct ``_value``, including null.

    ``_rows`` is the value's row count. ``_weight`` is the same, except that it is 0 for null.
    ``_upto`` is the cumulative weight up to and including the value. ``_n`` and ``_sum`` are the
    count and the sum of the group's non-null values.
    """
    counts = df.groupBy(*columns(by), expr(f"double({quote(value)}) AS _value")).agg(
        expr("count(*) AS _rows")
    )
    return rank_value_counts(counts, by)


def rank_value_counts(
    counts: DataFrame, by: Sequence[str], ties: Sequence[str] = ()
) -> DataFrame:
    """Rank values like ``rank_distinct_values``, given precomputed ``_value`` and ``_rows``."""
    weighted = counts.selectExpr("*", "if(_value IS NULL, 0, _rows) AS _weight")
    weight = expr("_weight")
    totals = {"_n": weight, "_sum": expr("_value * _weight")}
    return with_running_aggregates(
        weighted, ["_value", *ties], by, sums={"_upto": weight}, totals=totals
    )


def quantile_sql(p: float, value: str = "_value", cum_weight: str = "_upto") -> str:
    """Return a single SQL aggregate for the quantile, linearly interpolated at position (n-1)p."""
    position = f"(_n - 1) * double({p})"
    rank_distance = f"greatest({cum_weight} - _weight - {position}, {position} - ({cum_weight} - 1), 0)"
    return f"sum(if({rank_distance} < 1, {value} * (1 - {rank_distance}), NULL))"


def central_moment_sum_sql(power: int) -> str:
    """Return a single SQL aggregate summing each deviation from the mean raised to ``power``."""
    return f"sum(_weight * pow(_value - {MEAN_SQL}, {power}))"


def sample_stddev_sql() -> str:
    """Return SQL for the sample stddev: null for under two values, exactly 0 if all are equal."""
    return f"""CASE WHEN max(_n) < 2 THEN NULL WHEN count(_value) = 1 THEN 0
        ELSE sqrt({central_moment_sum_sql(2)} / (max(_n) - 1)) END"""


def trimmed_mean(percent: int) -> str:
    """Return SQL for the mean with ``percent`` of the values, rounded down, cut from each tail."""
    trim_count = f"(_n * {percent}) DIV 100"
    retained_weight = f"greatest(least(_upto, _n - {trim_count}) - greatest(_upto - _weight, {trim_count}), 0)"
    return f"try_divide(sum(_value * {retained_weight}), sum({retained_weight}))"


def compute_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with a quantile column per named probability. Nulls are ignored."""
    quantile_exprs = {name: quantile_sql(p) for name, p in probabilities.items()}
    return (
        rank_distinct_values(df, value, by)
        .groupBy(*columns(by))
        .agg(*named_sql_exprs(**quantile_exprs))
    )
