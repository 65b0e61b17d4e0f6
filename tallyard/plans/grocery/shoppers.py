"""Shopper attributes and store traffic derived from visit records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallyard.functions.categories import level_index, restrict_to_levels
from tallyard.operators.aggregates import count_by
from tallyard.operators.distributions import box_stats
from tallyard.operators.filters import drop_nulls
from tallyard.operators.reshape import pivot_longer
from tallyard.operators.summaries import build_balance_table
from tallyard.operators.windows import share_within
from tallyard.runtime.staging import stage
from tallyard.sources.tables import read_table

# Levels of each ordinal column, in ascending order.
LEVELS = {
    "age_bins": ("18-29", "30-39", "40-49", "50-59", "60-69", "70+"),
    "educ": (
        "N/A or no schooling",
        "Less HS",
        "HS",
        "Some College",
        "College",
        "Grad School",
    ),
    "income_level": ("low", "lower-mid", "upper-mid", "high"),
}
LEVEL_ORDER_COLUMNS = {
    "age_bins": "age_no",
    "educ": "educ_no",
    "income_level": "income_no",
}
DEMOGRAPHIC_COLUMNS = ("age_bins", "gender", "educ", "income_level", "density_cat")
HABIT_COLUMNS = ("visits", "kids")


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the visit records in a data directory."""
    return clean_visits(read_table(spark, data_dir, "shopper_visits"))


def clean_visits(raw_visits: DataFrame) -> DataFrame:
    """Drop the source row index and set unrecognized levels to null."""
    level_exprs = {
        name: restrict_to_levels(name, levels) for name, levels in LEVELS.items()
    }
    return raw_visits.drop("row_no").withColumns(level_exprs)


def with_level_order(df: DataFrame, dimension_col: str) -> DataFrame:
    """Add the chart sort index ``level_no`` where ``dimension_col`` names an ordinal column."""
    index_exprs = [
        when(col(dimension_col) == name, level_index("level", levels))
        for name, levels in LEVELS.items()
    ]
    return df.withColumn("level_no", coalesce(*index_exprs))


def build_roster(visits: DataFrame) -> DataFrame:
    """Return distinct shopper records with sort indexes for age, education and income.

    A shopper whose attributes vary across visits has one row per version.
    """
    index_exprs = {
        index_col: level_index(name, LEVELS[name])
        for name, index_col in LEVEL_ORDER_COLUMNS.items()
    }
    return visits.drop("week_no", "store_choice").distinct().withColumns(index_exprs)


def shopper_summary(shoppers: DataFrame) -> DataFrame:
    """Summarize the roster with numeric means and demographic counts and percentages."""
    return build_balance_table(
        shoppers, [*HABIT_COLUMNS, "store1_dist", "store1_rtg"], DEMOGRAPHIC_COLUMNS
    )


def habit_values(visits: DataFrame) -> DataFrame:
    """Unpivot reported visits and kids, deduplicated by shopper, brand, measure and value."""
    habits = drop_nulls(visits, "brand").selectExpr("cust_id", "brand", *HABIT_COLUMNS)
    return drop_nulls(
        pivot_longer(habits, HABIT_COLUMNS, "measure", "value"), "value"
    ).distinct()


def compute_habit_box_stats(visits: DataFrame) -> DataFrame:
    """Compute box-plot statistics of ``habit_values`` per measure and brand."""
    return box_stats(habit_values(visits), "value", ["measure", "brand"]).drop("mean")


def compute_traffic_shares(visits: DataFrame) -> DataFrame:
    """Compute visit row counts and shares per half week for each brand and demographic level."""
    levels = pivot_longer(
        visits, ["brand", *DEMOGRAPHIC_COLUMNS], "dimension", "level", keep=["week_no"]
    )
    counts = count_by(levels, ["dimension", "week_no", "level"], "visit_rows")
    return share_within(stage(counts), ["dimension", "week_no"], "visit_rows")
