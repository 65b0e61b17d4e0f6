import numpy as np
import pytest

from tallyard.operators import correlation, distributions, quantiles, summaries
from tallyard.plans.league.jobs import league_attendance_report
from tests import brute_force
from tests.compare import assert_same_rows, index_by_key


@pytest.mark.usefixtures("either_size")
def test_quantile_interpolation_matches_numpy(table):
    rng = np.random.default_rng(0)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "ties": rng.integers(0, 4, 50),
        None: rng.normal(size=301),
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    df = table("g string, x double", [*rows, ("one", None), ("none", None)])
    probs = {"p0": 0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "p100": 1}
    expected = [
        (g, *np.quantile(xs, list(probs.values())).tolist()) for g, xs in groups.items()
    ]
    assert_same_rows(
        quantiles.compute_quantiles(df, "x", probs, ["g"]),
        [*expected, ("none", *[None] * 5)],
    )


def test_describe_matches_hand_computed_values(table):
    rows = (
        [("a", float(x)) for x in (1, 2, 3, 4, 10)]
        + [("flat", 0.1)] * 3
        + [("one", 7.0)]
    )
    stats = index_by_key(
        summaries.describe(
            table("g string, x double", [*rows, ("b", None)]), "x", ["g"]
        ),
        "g",
    )
    assert stats.keys() == {"a", "flat", "one"}
    assert stats["a"]["mad"] == pytest.approx(1.4826)
    assert stats["a"]["skew"] == pytest.approx(36 / 12.5**1.5)
    assert stats["a"]["kurtosis"] == pytest.approx(278.8 / 12.5**2 - 3)
    assert (stats["flat"]["sd"], stats["flat"]["skew"]) == (0, None)
    assert (stats["one"]["sd"], stats["one"]["se"], stats["one"]["trimmed_mean"]) == (
        None,
        None,
        7,
    )


def test_summarize_numeric_keeps_all_null_group(table):
    df = table(
        "g string, x int", [("a", 0), ("a", 2), ("a", 10), ("a", None), ("b", None)]
    )
    stats = index_by_key(summaries.summarize_numeric(df, "x", ["g"]), "g")
    assert (stats["a"]["complete_rate"], stats["a"]["histogram"]) == (
        0.75,
        [1, 1, 0, 0, 1],
    )
    assert (
        stats["b"]["missing_count"],
        stats["b"]["p50"],
        stats["b"]["histogram"],
    ) == (1, None, None)


def test_histogram_bin_edges(table):
    df = table(
        "g string, x int",
        [("a", 0), ("a", 3), ("a", 9), ("a", 9), ("b", 5), ("c", None)],
    )
    expected = [
        ("a", 1, 0, 3, 1),
        ("a", 2, 3, 6, 1),
        ("a", 3, 6, 9, 2),
        ("b", 1, 5, 5, 1),
    ]
    assert_same_rows(distributions.histogram(df, "x", by=["g"]), expected)
    by_width = distributions.histogram_by_width(
        table("x int", [(-1,), (5,), (9,)]), "x", 5
    )
    assert_same_rows(by_width, [(-1, -5, 0, 1), (1, 5, 10, 2)])


def test_value_equal_to_iqr_fence_is_not_an_outlier(table):
    df = table("g int, x double", [(1, x) for x in (-9.0, 0.1, 0.2, 0.3, 0.6)])
    stats = distributions.box_stats(df, "x").first()
    assert (stats.whisker_low, stats.whisker_high, stats.outliers) == (0.1, 0.6, 1)
    assert_same_rows(
        distributions.box_outliers(df, "x", ["g"]), [(1, -9, -0.2, 0.6, "low")]
    )


def test_correlation_test_handles_degenerate_groups(table):
    groups = {
        "plain": ([1, 2, 3, 4, 9], [2, 1, 5, 3, 7]),
        "three": ([1, 2, 4], [1, 3, 2]),
        "two": ([1, 2], [1, 3]),
        "flat": ([0.1] * 4, [1, 2, 3, 4]),
        "line": ([1, 2, 3, 4], [8, 6, 4, 2]),
        "none": ([], []),
    }
    rows = [
        (g, float(x), float(y))
        for g, (xs, ys) in groups.items()
        for x, y in zip(xs, ys)
    ]
    df = table(
        "g string, x double, y double",
        [*rows, ("none", 1.0, None), ("flat", 5.0, None)],
    )
    expected = [
        {"g": g, "n": len(xs), "df": len(xs) - 2}
        | brute_force.run_correlation_test(xs, ys, len(xs) - 2)
        for g, (xs, ys) in groups.items()
    ]
    assert_same_rows(correlation.correlation_test(df, "x", "y", ["g"]), expected, 1e-7)
