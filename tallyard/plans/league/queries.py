"""Queries over the football league tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.league import panel
from tallyard.plans.league.panel import read_matches, read_standings


def team_season_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each top-tier team's mean home attendance for each season with spectators."""
    return panel.compute_labelled_attendance(read_matches(spark, data_dir))


def match_attendance_with_team_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-tier match's attendance with the home team's season mean."""
    return panel.with_season_mean_attendance(read_matches(spark, data_dir))


def season_goal_difference_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank top-tier teams by goal difference, per season and overall, with final positions."""
    return panel.goal_difference_order(read_standings(spark, data_dir))


def season_points_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each top-tier team's lower and upper bounds in a stacked chart of season points."""
    return panel.points_stack(read_standings(spark, data_dir))


def attendance_lagged_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-tier team's season attendance with its previous top-tier season's points."""
    return panel.lagged_points(
        read_matches(spark, data_dir), read_standings(spark, data_dir)
    )


def attendance_points_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of attendance against previous-season points, with a confidence band."""
    return panel.attendance_curve(attendance_lagged_points(spark, data_dir))
