"""Test the window operators against native Spark windows, which process each group in one task."""

import random

import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from tallyard.operators import ranking, windows
from tests.compare import simulate_large_tables, assert_same_rows, settings

CUMULATIVE_WINDOW = "OVER (PARTITION BY g ORDER BY id DESC)"


@pytest.fixture(scope="module")
def frame(table):
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None] * 3 + ["a", "b", "z"]
    values = [None, None, *range(-4, 9)]
    rows = [
        (n, rng.choice(groups), rng.choice(values))
        for n in rng.sample(range(10**6), 400)
    ]
    return table("id int, g string, x bigint", [*rows, (-1, "only null", None)])


@pytest.mark.usefixtures("either_size")
def test_running_sums_maxima_and_totals(frame):
    x = col("x")
    actual_df = windows.with_running_aggregates(
        frame, [desc("id")], ["g"], sums={"s": x}, maxima={"m": x}, totals={"t": x}
    )
    total_expr = "sum(x) OVER (PARTITION BY g) AS t"
    assert_same_rows(
        actual_df,
        frame.selectExpr(
            "*",
            f"sum(x) {CUMULATIVE_WINDOW} s",
            f"max(x) {CUMULATIVE_WINDOW} m",
            total_expr,
        ),
    )


@pytest.mark.usefixtures("either_size")
def test_sort_position_and_running_count(frame):
    actual_df = windows.with_running_count(
        ranking.with_sort_position(frame, ["x", "id"]), col("x") > 5, ["id"]
    )
    expected_df = frame.selectExpr(
        "*",
        "row_number() OVER (ORDER BY x NULLS LAST, id) AS sort_no",
        "count_if(x > 5) OVER (ORDER BY id) AS marker_count",
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.usefixtures("either_size")
def test_lag_does_not_skip_nulls(frame):
    actual_df = windows.with_lag(frame, {"before": "x"}, ["g"], [desc("id")], offset=2)
    assert_same_rows(
        actual_df, frame.selectExpr("*", f"lag(x, 2) {CUMULATIVE_WINDOW} AS before")
    )


@pytest.mark.usefixtures("either_size")
def test_group_statistics_and_shares(frame):
    actual_df = windows.with_group_count(windows.share_within(frame, ["g"], "x"), [])
    share_expr = "try_divide(x, sum(x) OVER (PARTITION BY g)) AS share"
    assert_same_rows(
        actual_df, frame.selectExpr("*", share_expr, "count(*) OVER () AS n")
    )


def test_negative_values_stack_downward(table):
    df = table("id int, x int", [(1, 3), (2, -2), (3, 0), (4, 5), (5, -1), (6, None)])
    stacked_df = windows.with_stack_bounds(df, [], ["id"], "x").drop("x")
    expected = [
        (1, 0, 3),
        (2, -2, 0),
        (3, 3, 3),
        (4, 3, 8),
        (5, -3, -2),
        (6, None, None),
    ]
    assert_same_rows(stacked_df, expected)


def test_skewed_group_is_split_across_partitions(spark):
    skewed_df = spark.range(0, 20_000, 1, 4).selectExpr("id", "'hot' AS g")
    with simulate_large_tables(spark):
        running_sum_df = windows.with_running_aggregates(
            skewed_df, ["id"], ["g"], sums={"s": col("id")}
        )
        partition_counts = (
            running_sum_df.groupBy(spark_partition_id())
            .agg(count("s").alias("n"))
            .collect()
        )
    assert max(row.n for row in partition_counts) < 8_000


@pytest.mark.parametrize("limit", ["1000", "0"])
def test_top_k_with_and_without_ties(spark, frame, limit):
    def build_expected(rank_function: str, order_by: str):
        rank_expr = (
            f"{rank_function}() OVER (PARTITION BY g ORDER BY {order_by}) AS rank_no"
        )
        return frame.selectExpr("*", rank_expr).where("rank_no <= 5")

    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit}):
        top_k_df = ranking.top_k(frame, 5, [ranking.desc_key("x"), "id"], ["g"])
        assert_same_rows(top_k_df, build_expected("row_number", "x DESC, id"))
        assert_same_rows(
            ranking.top_k_with_ties(frame, 5, "x", ["g"]),
            build_expected("rank", "x DESC"),
        )


def test_levels_are_ordered_by_their_mean(table):
    df = table(
        "team string, x int", [("b", 1), ("b", 3), ("a", 2), ("none", None), ("c", 0)]
    )
    expected = [("c", 0, 1), ("a", 2, 2), ("b", 2, 3), ("none", None, 4)]
    assert_same_rows(ranking.rank_levels_by_mean(df, "team", "x"), expected)
