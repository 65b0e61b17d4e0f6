"""LOESS curves with a confidence band (Cleveland 1979).

Spark aggregates each curve's observations into a bounded number of bins along x, then a single
task fits local quadratics to those bins. When x has low cardinality, each distinct value gets its
own bin and the fit is exact.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyard.functions.names import column, columns, named_sql_exprs, quote
from tallyard.functions.numbers import t_critical_95
from tallyard.operators.filters import drop_nulls
from tallyard.operators.windows import with_group_stats, with_running_aggregates

CURVE_POINTS = 80
SPAN = 0.75
MIN_OBSERVATIONS = 10
# Effective degrees of freedom of a local quadratic fit at the default span.
MODEL_DEGREES_OF_FREEDOM = 5

_NUM_BINS = 1024
_RESIDUAL_KNOTS = 128


def fit_loess(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    *,
    span: float = SPAN,
    points: int = CURVE_POINTS,
) -> DataFrame:
    """Return the LOESS ``fit`` of y at evenly spaced ``x``, with its 95% confidence ``margin``.

    Each point uses a tricube-weighted quadratic fitted to the nearest ``span`` fraction of the
    observations. The fit is null with fewer than ten observations, or where fewer than three
    distinct x values have nonzero weight.
    """
    if not 0 < span <= 1:
        raise ValueError(
            "The span is a share of the observations, above 0 and at most 1."
        )
    schema = StructType([df.schema[key] for key in by]).toNullable()
    schema.add("point_no", "integer").add("n", "long")
    schema.add("x", "double").add("fit", "double").add("error", "double")

    def fit_group(bins: pa.Table) -> pa.Table:
        sorted_bins = bins.sort_by("_x")
        curve = _fit_curve(
            {name: sorted_bins[name].to_numpy() for name in _BIN_AGGREGATES},
            span,
            points,
        )
        key_arrays = {key: pa.repeat(bins[key][0], points) for key in by}
        curve_arrays = {
            name: pa.array(values, from_pandas=True) for name, values in curve.items()
        }
        return pa.table({**key_arrays, **curve_arrays})

    bins = _cells(df, x, y, by).withColumn("_curve", lit(True))
    curves = bins.groupBy("_curve", *columns(by)).applyInArrow(fit_group, schema)
    margin = column("error") * t_critical_95(column("n") - MODEL_DEGREES_OF_FREEDOM)
    return curves.withColumn("margin", margin).drop("error")


def _weighted_mean_sql(value_col: str) -> str:
    return f"sum(_rows * {value_col}) / sum(_rows)"


def _co_moment_sql(x_col: str, y_col: str) -> str:
    return f"sum(_rows * {x_col} * {y_col}) - sum(_rows * {x_col}) * {_weighted_mean_sql(y_col)}"


_BIN_AGGREGATES = {
    "_count": "sum(_rows)",
    "_first": "min(_at)",
    "_last": "max(_at)",
    "_x": f"if(count(*) = 1, min(_at), {_weighted_mean_sql('_at')})",
    "_y": _weighted_mean_sql("_level"),
    "_xx": _co_moment_sql("_dx", "_dx"),
    "_xy": _co_moment_sql("_dx", "_dy"),
    "_yy": f"sum(_scatter) + {_co_moment_sql('_dy', '_dy')}",
}


def _cells(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Aggregate each curve's observations into at most 3 * ``_NUM_BINS`` bins.

    Each bin covers a small fraction of the rows, of the distinct x values and of the x range.
    """
    stats_by_x = (
        drop_nulls(df, x, y)
        .groupBy(*columns(by), *named_sql_exprs(_at=f"double({quote(x)})"))
        .agg(
            *named_sql_exprs(
                _rows="count(*)",
                _level=f"avg(double({quote(y)}))",
                _scatter=f"var_pop({quote(y)}) * count(*)",
            )
        )
    )
    cumulative = with_running_aggregates(
        stats_by_x, ["_at"], by, sums={"_upto": column("_rows"), "_place": lit(1)}
    )
    with_stats = with_group_stats(
        cumulative,
        by,
        _n="sum(_rows)",
        _places="count(*)",
        _low="min(_at)",
        _high="max(_at)",
        _typical="avg(_level)",
    )
    bin_sql = f"""floor({_NUM_BINS} * (_upto - _rows / 2) / _n) + floor({_NUM_BINS} * _place / _places)
        + floor({_NUM_BINS} * coalesce(try_divide(_at - _low, _high - _low), 0))"""
    binned = with_stats.select(
        "*", *named_sql_exprs(_cell=bin_sql, _dx="_at - _low", _dy="_level - _typical")
    )
    return binned.groupBy(*columns(by), "_cell").agg(
        *named_sql_exprs(**_BIN_AGGREGATES)
    )


def _fit_curve(
    bins: dict[str, np.ndarray], span: float, points: int
) -> dict[str, np.ndarray]:
    """Compute the fit and its standard error on an evenly spaced grid, with NaN where undefined."""
    n = int(bins["_count"].sum())
    grid = np.linspace(bins["_first"][0], bins["_last"][-1], points)
    fit = std_error = np.full(points, np.nan)
    if n >= MIN_OBSERVATIONS:
        num_neighbors = max(int(span * n), 1)
        smoother, is_full_rank = _compute_smoother_matrix(
            grid, bins["_x"], bins["_count"], num_neighbors
        )
        variance = _residual_sum_of_squares(bins, num_neighbors) / (
            n - MODEL_DEGREES_OF_FREEDOM
        )
        fit = np.where(is_full_rank, smoother @ bins["_y"], np.nan)
        std_error = np.where(
            is_full_rank,
            np.sqrt(variance * (smoother**2 @ (1 / bins["_count"]))),
            np.nan,
        )
    point_no = np.arange(1, points + 1, dtype=np.int32)
    return {
        "point_no": point_no,
        "n": np.full(points, n),
        "x": grid,
        "fit": fit,
        "error": std_error,
    }


def _compute_smoother_matrix(
    targets: np.ndarray, x: np.ndarray, counts: np.ndarray, num_neighbors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin mean's weight at each target, and a mask of full-rank quadratic fits.

    The fit uses a polynomial basis that is orthogonal under the weights. This is numerically stable
    far from the data and falls back to a lower degree where too few bins have nonzero weight.
    """
    offset = x - targets[:, None]
    distance = np.abs(offset)
    rows = np.arange(len(targets))
    nearest_first = np.argsort(distance, axis=1, kind="stable")
    boundary_rank = (np.cumsum(counts[nearest_first], axis=1) < num_neighbors).sum(
        axis=1
    )
    bandwidth = distance[rows, nearest_first[rows, boundary_rank]][:, None]
    in_window = distance < bandwidth
    support_size = in_window.sum(axis=1, keepdims=True)
    scaled_offset = offset / np.where(bandwidth > 0, bandwidth, 1)
    tricube_base = np.where(in_window, 1 - np.abs(scaled_offset) * scaled_offset**2, 0)
    tricube = tricube_base * tricube_base**2
    weight = counts * np.where(support_size > 0, tricube, distance <= bandwidth)

    def inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (weight * left * right).sum(axis=1, keepdims=True)

    smoother = np.zeros_like(weight)
    basis = []
    poly = np.ones_like(weight)
    poly_at_target = np.ones_like(bandwidth)
    for degree in range(3):
        sq_norm = inner_product(poly, poly)
        sq_norm = np.where(
            (sq_norm > 0) & (np.maximum(support_size, 1) > degree), sq_norm, np.inf
        )
        smoother += weight * poly * poly_at_target / sq_norm
        basis.append((poly, poly_at_target, sq_norm))
        poly = poly * scaled_offset
        poly_at_target = np.zeros_like(bandwidth)
        for prev_poly, prev_at_target, prev_sq_norm in basis:
            coeff = inner_product(poly, prev_poly) / prev_sq_norm
            poly = poly - coeff * prev_poly
            poly_at_target = poly_at_target - coeff * prev_at_target
    return smoother, support_size[:, 0] >= 3


def _residual_sum_of_squares(bins: dict[str, np.ndarray], num_neighbors: int) -> float:
    """Sum the squared residuals, linearly interpolating the curve between closely spaced knots."""
    x, counts = bins["_x"], bins["_count"]
    uniform_indices = np.linspace(0, len(x) - 1, _RESIDUAL_KNOTS).round().astype(int)
    widest_gaps = np.diff(x).argsort(kind="stable")[-_RESIDUAL_KNOTS:]
    knots = np.unique(
        x[np.concatenate([uniform_indices, widest_gaps, widest_gaps + 1])]
    )
    knot_fits = (
        _compute_smoother_matrix(knots, x, counts, num_neighbors)[0] @ bins["_y"]
    )
    slope = (
        np.interp(x, knots, np.gradient(knot_fits, knots)) if len(knots) > 1 else 0.0
    )
    between_bin_ss = counts * (bins["_y"] - np.interp(x, knots, knot_fits)) ** 2
    within_bin_ss = bins["_yy"] - 2 * slope * bins["_xy"] + slope**2 * bins["_xx"]
    return max(float((between_bin_ss + within_bin_ss).sum()), 0.0)
