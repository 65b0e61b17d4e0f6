"""Compare density and LOESS curves with brute-force references computed over all observations."""

import numpy as np
import pandas as pd
import pytest

from tallyard.catalog import all_queries
from tallyard.operators.distributions import density
from tallyard.operators.smoothing import fit_loess
from tallyard.plans.definitions import sql_definition
from tests import brute_force

# Maps each density query to its grouping columns and the SQL selecting those columns and the values.
DENSITY_CASES = {
    "spend_density_by_category": (
        ["category"],
        "SELECT *, amount AS v FROM ({typical_spend})",
    ),
    "spend_violin_by_demographic": (
        ["dimension", "level"],
        "SELECT *, total_spend AS v FROM ({totals_by_level})",
    ),
    "habit_violins": (
        ["measure", "brand"],
        "SELECT *, value AS v FROM ({habit_values})",
    ),
    "length_violins": (
        ["score"],
        "SELECT *, word_count AS v FROM ({ordinary_lengths})",
    ),
    "sentiment_violins": (
        ["method", "score"],
        "SELECT *, sentiment AS v FROM ({sentiments}) JOIN food_reviews USING (review_id)",
    ),
}


class _SqlDefinitions(dict):
    __missing__ = staticmethod(sql_definition)


def assert_densities(
    curves: pd.DataFrame, values: pd.DataFrame, group_cols: list[str], shared: bool
):
    groups = {
        key: rows.v.to_numpy(float)
        for key, rows in values.dropna(subset="v").groupby(group_cols)
    }
    groups = {
        key: samples for key, samples in groups.items() if samples.min() < samples.max()
    }
    curves_by_group = dict(iter(curves.sort_values("point_no").groupby(group_cols)))
    assert curves_by_group.keys() == groups.keys() != set()
    for key, samples in groups.items():
        range_samples = np.concatenate(list(groups.values())) if shared else samples
        grid = np.linspace(range_samples.min(), range_samples.max(), 512)
        expected = brute_force.density(samples, grid)
        curve = curves_by_group[key]
        assert curve.point_no.tolist() == list(range(1, 513))
        assert set(curve.n) == {len(samples)}
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(curve.bandwidth, brute_force.bandwidth(samples))
        np.testing.assert_allclose(curve.density, expected, atol=1e-4 * expected.max())


def assert_loess(curve: pd.DataFrame, x: np.ndarray, y: np.ndarray):
    grid = np.linspace(x.min(), x.max(), 80)
    expected_fit, expected_margin = np.array(
        brute_force.loess(x, y, grid), dtype=float
    ).T
    curve = curve.sort_values("point_no")
    assert curve.point_no.tolist() == list(range(1, 81))
    assert set(curve.n) == {len(x)}
    np.testing.assert_allclose(curve.x, grid)
    np.testing.assert_allclose(
        curve.fit.astype(float), expected_fit, rtol=1e-3, atol=1e-3 * y.std()
    )
    np.testing.assert_allclose(curve.margin.astype(float), expected_margin, rtol=0.02)


@pytest.mark.parametrize("query", DENSITY_CASES)
def test_density_queries(spark, odd_dir, odd_db, query):
    group_cols, sql = DENSITY_CASES[query]
    curves = all_queries()[query](spark, odd_dir).toPandas()
    values = odd_db.sql(sql.format_map(_SqlDefinitions())).df()
    assert_densities(
        curves, values, group_cols, shared=query == "spend_density_by_category"
    )


@pytest.mark.usefixtures("either_size")
def test_density_handles_edge_case_groups(spark):
    rng = np.random.default_rng(1)
    groups = {
        "far outlier": [*rng.normal(100, 10, 500), 1e6],
        "no quartile range": [0.0] * 20 + [1.0],
        "two": [-1.0, 1.0],
        "flat": [3.0, 3.0],
    }
    values = pd.DataFrame(
        [(g, v) for g, samples in groups.items() for v in samples], columns=["g", "v"]
    )
    curves = density(spark.createDataFrame(values), "v", ["g"]).toPandas()
    assert_densities(curves, values, ["g"], shared=False)


@pytest.mark.usefixtures("either_size")
def test_loess_handles_edge_case_groups(spark):
    rng = np.random.default_rng(2)
    groups = {
        "long tail": rng.lognormal(12, 1.2, 4000).round(),
        "far outliers": np.append(rng.lognormal(12, 1, 600), [4e7, 5e7, 9e7, 3e8, 1e9]),
        "ties": rng.integers(0, 6, 200).astype(float),
        "two places": np.repeat([1.0, 2.0], 10),
        "one place": np.ones(12),
        "too few": np.arange(9.0),
    }
    points = pd.concat(
        pd.DataFrame({"g": g, "x": x, "y": np.sqrt(x + 1) * rng.normal(1, 0.1, len(x))})
        for g, x in groups.items()
    )
    curves = fit_loess(spark.createDataFrame(points), "x", "y", ["g"]).toPandas()
    for g, samples in points.groupby("g"):
        assert_loess(curves[curves.g == g], samples.x.to_numpy(), samples.y.to_numpy())


def test_sentiment_length_curve(spark, odd_dir, odd_db):
    sql = "FROM ({sentiments}) JOIN ({ordinary_lengths}) USING (review_id)"
    samples = (
        odd_db.sql(sql.format_map(_SqlDefinitions())).df().dropna(subset="sentiment")
    )
    curves = all_queries()["sentiment_length_curve"](spark, odd_dir).toPandas()
    for method in ("rule", "lexicon"):
        x, y = (
            samples[samples.method == method][["word_count", "sentiment"]]
            .to_numpy(float)
            .T
        )
        assert_loess(curves[curves.method == method], x, y)
