"""League report job. Each run overwrites the previous output tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.league import panel
from tallyard.runtime.staging import releases_stages
from tallyard.sources.outputs import Outputs


@releases_stages
def league_attendance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all league report tables and return the attendance-points correlation tests."""
    matches = panel.read_matches(spark, data_dir)
    standings = panel.read_standings(spark, data_dir)
    outputs = Outputs.at(spark, output_dir, "league-report")
    lagged = outputs.write(
        "attendance_lagged_points", panel.lagged_points(matches, standings)
    )
    table_builders = {
        "attendance_tests": lambda: panel.attendance_tests(lagged),
        "attendance_curve": lambda: panel.attendance_curve(lagged),
        "team_season_attendance": lambda: panel.compute_labelled_attendance(matches),
        "goal_difference_order": lambda: panel.goal_difference_order(standings),
        "points_stack": lambda: panel.points_stack(standings),
        "final_positions": lambda: panel.final_positions(standings),
    }
    return outputs.write_all(table_builders)["attendance_tests"]
