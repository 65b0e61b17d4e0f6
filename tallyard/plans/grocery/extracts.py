"""Intermediate results of the grocery analysis, for inspecting the data behind a chart."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.aggregates import aggregate_columns
from tallyard.operators.columns import map_columns
from tallyard.operators.distributions import density
from tallyard.operators.filters import drop_nulls
from tallyard.operators.joins import full_join
from tallyard.plans.grocery import shoppers, spend
from tallyard.plans.grocery.diet import DietFeatures
from tallyard.plans.grocery.shoppers import read_visits
from tallyard.plans.grocery.spend import read_spend
from tallyard.runtime.staging import stage


def spend_by_category_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend rows without the file index, using chart labels as column names."""
    return read_spend(spark, data_dir)


def spend_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend rows with null amounts filled with 0, as in the totals and shares."""
    return read_spend(spark, data_dir).fillna(0)


def spend_in_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot spend to one row per input row and category."""
    return spend.amounts(read_spend(spark, data_dir))


def typical_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density chart input: amounts within one standard deviation of the category mean."""
    return spend.filter_typical_amounts(read_spend(spark, data_dir))


def mean_spend_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the mean spend for each category."""
    purchases = read_spend(spark, data_dir)
    return aggregate_columns(purchases, spend.categories(purchases), "mean")


def diet_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of per-category spend shares for each shopper with any spend."""
    return DietFeatures(read_spend(spark, data_dir)).shares()


def diet_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's spend shares as percentages, for display."""
    diet_features = DietFeatures(read_spend(spark, data_dir))
    return map_columns(
        diet_features.shares(), diet_features.categories, lambda share: 100 * share
    )


def roster_with_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the roster to total spend, keeping shoppers with no spend or no visits."""
    roster = stage(shoppers.build_roster(read_visits(spark, data_dir)))
    totals = stage(spend.compute_shopper_totals(read_spend(spark, data_dir)))
    return full_join(roster, totals, "cust_id")


def fully_described_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster rows with no null demographics, which therefore appear in every chart."""
    return shoppers.build_roster(
        drop_nulls(read_visits(spark, data_dir), *shoppers.DEMOGRAPHIC_COLUMNS)
    )


def habit_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the densities of shoppers' visit counts and child counts, per store brand."""
    values = shoppers.habit_values(read_visits(spark, data_dir))
    return density(values, "value", ["measure", "brand"])
