"""Row filters: date ranges, facet selections and outlier trimming."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyard.functions.names import column, quote
from tallyard.operators.windows import with_group_stats

_DAY = timedelta(days=1)


def _next_month(day: date) -> date:
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def drop_nulls(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any named column. Unlike ``dropna``, allows predicate pushdown."""
    if not names:
        return df
    return df.where(" AND ".join(f"{quote(name)} IS NOT NULL" for name in names))


def filter_dates(
    df: DataFrame,
    date_col: str,
    start: date | None,
    end: date | None,
    grain: str = "day",
) -> DataFrame:
    """Keep rows from ``start`` to ``end`` inclusive, dropping nulls. Either bound may be ``None``.

    At ``month`` grain, a row is kept if the first day of its month is in range. The bounds are
    adjusted instead of truncating the column, so that file skipping still applies.
    """
    if grain not in ("day", "month"):
        raise ValueError(f"The grain is 'day' or 'month', not {grain!r}.")
    if start is None and end is None:
        return drop_nulls(df, date_col)
    if start is not None:
        df = df.where(
            column(date_col) >= (start if grain == "day" else _next_month(start - _DAY))
        )
    if end is not None:
        df = df.where(
            column(date_col) < (end + _DAY if grain == "day" else _next_month(end))
        )
    return df


def filter_facets(
    df: DataFrame, selections: Mapping[str, Collection[str] | None]
) -> DataFrame:
    """Keep the rows that have a selected value in every facet.

    ``None`` selects every value and an empty collection selects none. Nulls are always dropped.
    """
    for name, values in selections.items():
        df = (
            drop_nulls(df, name)
            if values is None
            else df.where(column(name).isin(list(values)))
        )
    return df


def trim_outliers(
    df: DataFrame,
    value_col: str,
    num_stddevs: float,
    by: Sequence[str] = (),
    *,
    side: str = "both",
    strict: bool = False,
) -> DataFrame:
    """Keep rows within ``num_stddevs`` sample standard deviations of their group's mean.

    ``side`` is the tail to trim: ``both``, ``upper`` or ``lower``. Values exactly at the threshold,
    including a group's only value, are kept unless ``strict`` is set. Nulls are dropped.
    """
    x = quote(value_col)
    deviation_exprs = {
        "both": f"abs({x} - _mean)",
        "upper": f"{x} - _mean",
        "lower": f"_mean - {x}",
    }
    if side not in deviation_exprs:
        raise ValueError(f"The side is one of {sorted(deviation_exprs)}, not {side!r}.")
    agg_exprs = {
        "_mean": f"avg({x})",
        "_sd": f"stddev_samp({x})",
        "_low": f"min({x})",
        "_high": f"max({x})",
    }
    is_inlier_sql = (
        f"{deviation_exprs[side]} {'<' if strict else '<='} double({num_stddevs}) * _sd"
    )
    # Handle constant groups separately, since rounding error can shift their computed mean.
    predicate = f"{x} IS NOT NULL AND if(_low = _high, {not strict}, {is_inlier_sql})"
    return with_group_stats(df, by, **agg_exprs).where(predicate).drop(*agg_exprs)
