"""Six-month spend, per category and per demographic group."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.names import named_sql_exprs
from tallyard.functions.numbers import money_total, row_total
from tallyard.operators.columns import column_names, rename_columns, select_columns
from tallyard.operators.distributions import box_stats, density
from tallyard.operators.filters import drop_nulls, trim_outliers
from tallyard.operators.reshape import pivot_longer, create_string_table
from tallyard.operators.summaries import build_summary_table
from tallyard.sources.tables import SPEND_PREFIX, read_table

SPEND_DIMENSIONS = ("income_level", "gender", "age_bins", "educ")
# Amounts that differ by less than this tolerance (half a cent) are treated as equal.
MIN_AMOUNT = 0.005


def read_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the spend records in a data directory."""
    return clean_spend(read_table(spark, data_dir, "shopper_spend"))


def clean_spend(raw_spend: DataFrame) -> DataFrame:
    """Select ``cust_id`` and the category columns, stripping the spend prefix from their names."""
    spend_cols = column_names(raw_spend, prefix=SPEND_PREFIX)
    rename_map = {name: name.removeprefix(SPEND_PREFIX) for name in spend_cols}
    return rename_columns(
        select_columns(raw_spend, ["cust_id", *spend_cols]), rename_map
    )


def categories(spend: DataFrame) -> list[str]:
    """Return the category column names of the cleaned spend table."""
    return column_names(spend, exclude=["cust_id"])


def amounts(spend: DataFrame) -> DataFrame:
    """Unpivot the category columns into ``category`` and ``amount``."""
    return pivot_longer(spend, categories(spend), "category", "amount")


def filter_typical_amounts(spend: DataFrame) -> DataFrame:
    """Keep amounts strictly within one standard deviation of their category's mean."""
    return trim_outliers(amounts(spend), "amount", 1, ["category"], strict=True)


def summarize_categories(spend: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and range per category, including empty categories."""
    all_categories = create_string_table(spend.sparkSession, category=categories(spend))
    summary = build_summary_table(amounts(spend), "amount", ["category"])
    renamed = summary.withColumnsRenamed(
        {"min_value": "min_spend", "max_value": "max_spend"}
    )
    return all_categories.join(renamed, "category", "left").fillna(
        0, ["n", "missing_count"]
    )


def compute_category_densities(spend: DataFrame) -> DataFrame:
    """Estimate spend density per category over a shared range, excluding outliers."""
    return density(
        filter_typical_amounts(spend), "amount", ["category"], shared_range=True
    )


def compute_shopper_totals(spend: DataFrame) -> DataFrame:
    """Compute each shopper's ``total_spend`` across all categories and rows."""
    row_totals = spend.select("cust_id", row_total(categories(spend)).alias("amount"))
    return row_totals.groupBy("cust_id").agg(money_total("amount").alias("total_spend"))


def totals_by_level(spend: DataFrame, visits: DataFrame) -> DataFrame:
    """Return total spend with one row per shopper, demographic ``dimension`` and ``level``."""
    return _join_demographic_levels(compute_shopper_totals(spend), visits)


def compute_spend_points_by_level(spend: DataFrame, visits: DataFrame) -> DataFrame:
    """Return ``totals_by_level`` plus ``average_spend``, the shopper's mean non-null amount."""
    shopper_stats = (
        amounts(spend)
        .groupBy("cust_id")
        .agg(
            money_total("amount").alias("total_spend"),
            *named_sql_exprs(known="count(amount)"),
        )
    )
    return _join_demographic_levels(shopper_stats, visits).selectExpr(
        *("cust_id", "dimension", "level", "total_spend"),
        "try_divide(total_spend, known) AS average_spend",
    )


def _join_demographic_levels(shopper_stats: DataFrame, visits: DataFrame) -> DataFrame:
    demographics = visits.selectExpr("cust_id", *SPEND_DIMENSIONS).distinct()
    joined = demographics.join(shopper_stats, "cust_id")
    levels = pivot_longer(joined, SPEND_DIMENSIONS, "dimension", "level")
    return drop_nulls(levels, "level").distinct()


def compute_demographic_box_stats(totals: DataFrame) -> DataFrame:
    """Compute box-plot statistics of ``totals_by_level`` per demographic group."""
    return box_stats(totals, "total_spend", ["dimension", "level"])


def compute_demographic_densities(totals: DataFrame) -> DataFrame:
    """Estimate the density of ``totals_by_level`` per group, each over its own range."""
    return density(totals, "total_spend", ["dimension", "level"], min_span=MIN_AMOUNT)
