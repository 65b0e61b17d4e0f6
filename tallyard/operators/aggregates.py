"""Grouped aggregations. All use map-side partial aggregation, so hot keys shuffle few rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, when

from tallyard.functions.names import (
    alias_columns,
    column,
    columns,
    named_sql_exprs,
    quote,
)
from tallyard.functions.numbers import money_total
from tallyard.operators.filters import drop_nulls
from tallyard.operators.quantiles import MEAN_SQL, quantile_sql, rank_distinct_values
from tallyard.operators.reshape import pivot_longer
from tallyard.operators.windows import with_row_number

Aggregation = str | Callable[[Column], Column]

_ROW_AGGREGATES = {
    "sum": lambda value: coalesce(F.sum(value), lit(0)),
    "mean": avg,
    "count": F.count,
    "min": F.min,
    "max": F.max,
}
_RANKED_VALUE_AGGREGATES = {
    "sum": "coalesce(max(_sum), 0)",
    "mean": f"max({MEAN_SQL})",
    "count": "coalesce(max(_n), 0)",
    "min": "min(_value)",
    "max": "max(_value)",
    "median": quantile_sql(0.5),
}


def aggregate(value: Column, how: Aggregation) -> Column:
    """Apply a named or custom aggregation to the non-null values. An empty sum is 0."""
    if callable(how):
        return how(value)
    if how not in _ROW_AGGREGATES:
        raise ValueError(
            f"Unknown aggregation {how!r}; choose from {sorted(_ROW_AGGREGATES)}."
        )
    return _ROW_AGGREGATES[how](value)


def aggregate_where(condition: Column, value_col: str, how: Aggregation) -> Column:
    """Aggregate ``value_col`` over the rows that match ``condition``."""
    return aggregate(when(condition, column(value_col)), how)


def aggregate_by(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    agg_names: Sequence[str] = (),
    **custom_aggs: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate ``value_col`` by group, with one output column per aggregation.

    ``agg_names`` may include sum, mean, median, count, min and max. The median is exact.

    Each function in ``custom_aggs`` adds another aggregate. These need the raw rows, which the
    median collapses into value counts, so request the two in separate calls.
    """
    supported = _ROW_AGGREGATES if custom_aggs else _RANKED_VALUE_AGGREGATES
    unsupported = [how for how in agg_names if how not in supported]
    if unsupported:
        raise ValueError(
            f"Cannot compute {unsupported}; choose from {sorted(supported)}."
        )
    if "median" in agg_names:
        agg_exprs = named_sql_exprs(
            **{how: _RANKED_VALUE_AGGREGATES[how] for how in agg_names}
        )
        return (
            rank_distinct_values(df, value_col, by)
            .groupBy(*columns(by))
            .agg(*agg_exprs)
        )
    aggs = {how: how for how in agg_names} | custom_aggs
    agg_exprs = alias_columns(
        {name: aggregate(column(value_col), how) for name, how in aggs.items()}
    )
    return df.groupBy(*columns(by)).agg(*agg_exprs)


def aggregate_columns(
    df: DataFrame, value_cols: Sequence[str], how: Aggregation, by: Sequence[str] = ()
) -> DataFrame:
    """Apply the same aggregation to several columns, preserving their names."""
    agg_exprs = alias_columns(
        {name: aggregate(column(name), how) for name in value_cols}
    )
    return df.groupBy(*columns(by)).agg(*agg_exprs)


def count_by(df: DataFrame, by: Sequence[str], output_col: str = "n") -> DataFrame:
    """Count the rows in each group. Null keys form their own group."""
    return df.groupBy(*columns(by)).agg(*named_sql_exprs(**{output_col: "count(*)"}))


def count_unique(
    df: DataFrame, cols_by_alias: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct non-null values exactly. ``cols_by_alias`` maps output names to columns."""
    counts = {
        name: f"count(DISTINCT {quote(source)})"
        for name, source in cols_by_alias.items()
    }
    return df.groupBy(*columns(by)).agg(*named_sql_exprs(**counts))


def roll_up_by_key(
    df: DataFrame,
    key: str,
    order_by: str,
    *,
    firsts: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    count: str = "row_count",
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per non-null key.

    Each column in ``firsts`` takes its first non-null value, ordered by ``order_by``. ``sums`` maps
    output names to the amount columns to sum.
    """
    first_values = {
        name: f"min_by({quote(name)}, if({quote(name)} IS NULL, NULL, {quote(order_by)}))"
        for name in firsts
    }
    return (
        drop_nulls(df, key)
        .groupBy(column(key))
        .agg(
            *named_sql_exprs(**first_values),
            *alias_columns(
                {name: money_total(amount) for name, amount in (sums or {}).items()}
            ),
            *named_sql_exprs(
                **{count: "count(*)"},
                **{name: f"max({quote(name)})" for name in maxima},
            ),
        )
    )


def facet_domains(df: DataFrame, facet_cols: Sequence[str]) -> DataFrame:
    """List filter options: each facet's distinct non-null values as ``choice``, numbered in order."""
    values_df = pivot_longer(df, facet_cols, "facet", "choice", keep=[]).where(
        "choice IS NOT NULL"
    )
    choices_df = with_row_number(
        values_df.distinct(), ["choice"], ["facet"], "choice_no"
    )
    return choices_df.selectExpr("facet", "int(choice_no) AS choice_no", "choice")


def date_domain(df: DataFrame, date_col: str) -> DataFrame:
    """Return the minimum and maximum dates, using the same schema as ``facet_domains``."""
    bounds_df = df.selectExpr(
        f"posexplode(array(min({quote(date_col)}), max({quote(date_col)}))) AS (place, day)"
    )
    return bounds_df.where("day IS NOT NULL").select(
        lit(date_col).alias("facet"),
        *named_sql_exprs(choice_no="place + 1", choice="string(day)"),
    )


def quarter_spans(df: DataFrame, date_col: str, quarter: int = 4) -> DataFrame:
    """Return the first and last day of ``quarter`` for each year present in ``date_col``."""
    years_df = (
        drop_nulls(df, date_col)
        .selectExpr(f"year({quote(date_col)}) AS year")
        .distinct()
    )
    start_sql = f"make_date(year, {3 * quarter - 2}, 1)"
    return years_df.selectExpr(
        "year",
        f"{start_sql} AS span_start",
        f"last_day(add_months({start_sql}, 2)) AS span_end",
    )
