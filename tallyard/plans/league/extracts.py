"""Intermediate results of the football analysis, for inspecting chart data."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.labels import concat_label
from tallyard.functions.names import columns
from tallyard.functions.strings import strip_literals
from tallyard.operators.ranking import desc_key, with_sort_position
from tallyard.plans.league import panel
from tallyard.plans.league.panel import read_matches, read_standings
from tallyard.sources.tables import read_table


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct team name in the standings to its normalized name."""
    standings = read_table(spark, data_dir, "league_standings")
    names = standings.selectExpr("team_name AS listed_name").distinct()
    return names.withColumn(
        "team_name", strip_literals("listed_name", panel.TEAM_SUFFIXES)
    )


def matches_with_crowds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-tier matches from seasons with spectators, as used in the attendance charts."""
    matches = panel.filter_seasons_with_spectators(read_matches(spark, data_dir))
    return matches.selectExpr(
        "match_no", "season", "team_name", "match_name", "attendance"
    )


def attendance_beside_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each top-tier team's mean season attendance to its points for the same season."""
    matches = read_matches(spark, data_dir)
    standings = read_standings(spark, data_dir)
    return panel.join_attendance_with_points(matches, standings)


def season_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-tier team's final position per season, for a bump chart."""
    return panel.final_positions(read_standings(spark, data_dir))


def goal_tooltips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tooltip text for each bar in the goal-difference chart."""
    team, scored, conceded = columns(["team_name", "goals_for", "goals_against"])
    label = concat_label(team, ": ", scored, " scored, ", conceded, " conceded").alias(
        "label"
    )
    return panel.filter_top_tier(read_standings(spark, data_dir)).select(
        "season", "team_name", label
    )


def best_seasons_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all top-tier team seasons by descending goal difference."""
    standings = panel.filter_top_tier(read_standings(spark, data_dir))
    sort_keys = [desc_key("goal_difference"), "season", "team_name"]
    return with_sort_position(
        standings.selectExpr("season", "team_name", "goal_difference"), sort_keys
    )
