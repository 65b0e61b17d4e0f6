"""Build and analyze the team-by-season panel dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.labels import concat_label, plain_number
from tallyard.functions.names import column, named_sql_exprs
from tallyard.functions.numbers import round_half_even
from tallyard.functions.strings import strip_literals
from tallyard.operators.correlation import (
    correlation_test,
    repeated_measures_correlation,
)
from tallyard.operators.filters import drop_nulls
from tallyard.operators.joins import lookup_join, natural_join
from tallyard.operators.ranking import desc_key, rank_levels_by_mean, asc_key, top_k
from tallyard.operators.reshape import union_with_label
from tallyard.operators.smoothing import fit_loess
from tallyard.operators.windows import (
    with_row_number,
    with_stack_bounds,
    with_group_stats,
    with_lag,
)
from tallyard.runtime.staging import stage
from tallyard.sources.tables import read_table

# Optional suffixes, stripped to normalize team names.
TEAM_SUFFIXES = ("Women", "Ladies", "Belles")
SEASON_WITHOUT_SPECTATORS = "2020-2021"
TEAM_SEASON_KEYS = ("team_name", "season")


def filter_top_tier(df: DataFrame) -> DataFrame:
    """Keep rows from each league's highest division."""
    return df.where("tier = 1")


def filter_seasons_with_spectators(df: DataFrame) -> DataFrame:
    """Keep rows from seasons played with spectators."""
    return df.where(column("season") != SEASON_WITHOUT_SPECTATORS)


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read top-tier matches and add the normalized home team name as ``team_name``."""
    matches = filter_top_tier(read_table(spark, data_dir, "league_matches"))
    return matches.withColumn(
        "team_name", strip_literals("home_team_name", TEAM_SUFFIXES)
    )


def read_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read standings for all tiers, normalize names and keep the first row per team and season."""
    raw_standings = read_table(spark, data_dir, "league_standings")
    normalized = raw_standings.withColumn(
        "team_name", strip_literals("team_name", TEAM_SUFFIXES)
    )
    return top_k(normalized, 1, ["standing_no"], TEAM_SEASON_KEYS).drop("rank_no")


def compute_season_attendance(matches: DataFrame) -> DataFrame:
    """Compute home match counts and mean attendance per team and season."""
    agg_exprs = named_sql_exprs(
        matches="count(*)",
        counted_matches="count(attendance)",
        mean_attendance="avg(attendance)",
    )
    return matches.groupBy(*TEAM_SEASON_KEYS).agg(*agg_exprs)


def compute_labelled_attendance(matches: DataFrame) -> DataFrame:
    """Compute team attendance for seasons with spectators, adding a rounded mean and a tooltip."""
    team = column("team_name")
    attendance_text = plain_number("mean_attendance")
    return compute_season_attendance(
        filter_seasons_with_spectators(matches)
    ).withColumns(
        {
            "rounded_attendance": round_half_even("mean_attendance", 2),
            "label": concat_label(
                "Team: ", team, " <br>Average attendance: ", attendance_text
            ),
        }
    )


def with_season_mean_attendance(matches: DataFrame) -> DataFrame:
    """Return each match's attendance with the home team's season mean."""
    attendance = matches.selectExpr(
        "match_no", *TEAM_SEASON_KEYS, "match_date", "attendance"
    )
    return with_group_stats(
        attendance, TEAM_SEASON_KEYS, mean_attendance="avg(attendance)"
    )


def goal_difference_order(standings: DataFrame) -> DataFrame:
    """Rank top-tier teams by ascending goal difference, per season and by overall mean."""
    top_tier = stage(
        filter_top_tier(standings).selectExpr(
            "season", "team_name", "final_position", "goal_difference"
        )
    )
    sort_keys = [asc_key("goal_difference"), "team_name"]
    season_ranks = with_row_number(top_tier, sort_keys, ["season"], "season_order")
    overall_ranks = rank_levels_by_mean(
        top_tier, "team_name", "goal_difference"
    ).withColumnsRenamed({"mean": "mean_goal_difference", "level_no": "team_order"})
    return lookup_join(season_ranks, overall_ranks, "team_name", hot_keys_in=top_tier)


def points_stack(standings: DataFrame) -> DataFrame:
    """Stack top-tier teams' points per season, with the alphabetically first team on top."""
    points = drop_nulls(filter_top_tier(standings), "points").selectExpr(
        "season", "team_name", "points"
    )
    return with_stack_bounds(points, ["season"], [desc_key("team_name")], "points")


def final_positions(standings: DataFrame) -> DataFrame:
    """Return each top-tier team's final league position per season."""
    return filter_top_tier(standings).selectExpr(
        "season", "league_name", "team_name", "final_position"
    )


def join_attendance_with_points(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Join each team's mean season attendance to that season's points, where available."""
    attendance = compute_season_attendance(matches).selectExpr(
        *TEAM_SEASON_KEYS, "mean_attendance"
    )
    return natural_join(
        stage(attendance), standings.selectExpr(*TEAM_SEASON_KEYS, "points")
    )


def lagged_points(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Add each team's previous top-tier season and points to ``join_attendance_with_points``."""
    lag_cols = {"lagged_season": "season", "lagged_points": "points"}
    return with_lag(
        join_attendance_with_points(matches, standings),
        lag_cols,
        ["team_name"],
        ["season"],
    )


def attendance_curve(lagged: DataFrame) -> DataFrame:
    """Fit a LOESS curve of attendance against lagged points.

    The season without spectators contributes only its points, as lagged values.
    """
    return fit_loess(
        filter_seasons_with_spectators(lagged), "lagged_points", "mean_attendance"
    )


def attendance_tests(lagged: DataFrame) -> DataFrame:
    """Test the correlation of attendance with lagged points, within teams and across all teams."""
    x, y = "lagged_points", "mean_attendance"
    pairs = drop_nulls(lagged, x, y)
    within_team = repeated_measures_correlation(pairs, "team_name", x, y)
    team_count = pairs.selectExpr("count(DISTINCT team_name)").scalar()
    results_by_method = {
        "within_team": within_team.withColumnRenamed("subjects", "teams"),
        "pearson": correlation_test(pairs, x, y).withColumn("teams", team_count),
    }
    return union_with_label("method", results_by_method)
