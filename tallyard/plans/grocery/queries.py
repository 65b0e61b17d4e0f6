"""Queries over the grocery shopper tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.grocery import diet, shoppers, spend
from tallyard.plans.grocery.diet import DietFeatures
from tallyard.plans.grocery.shoppers import read_visits
from tallyard.plans.grocery.spend import read_spend
from tallyard.runtime.staging import stage


def shopper_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct shopper records with sort indexes for age, education and income."""
    return shoppers.build_roster(read_visits(spark, data_dir))


def shopper_balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shoppers with means for numeric columns and percentages for categorical ones."""
    return shoppers.shopper_summary(shopper_roster(spark, data_dir))


def shopper_habits_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of shoppers' visit and child counts per store brand."""
    return shoppers.compute_habit_box_stats(read_visits(spark, data_dir))


def weekly_traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store traffic per half week, broken down by brand and by each demographic."""
    return shoppers.compute_traffic_shares(read_visits(spark, data_dir))


def spend_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of spend per category."""
    return spend.summarize_categories(read_spend(spark, data_dir))


def spend_density_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend density per category over a shared range, excluding outliers."""
    return spend.compute_category_densities(read_spend(spark, data_dir))


def _load_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.totals_by_level(
        read_spend(spark, data_dir), read_visits(spark, data_dir)
    )


def spend_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of total spend by income, gender, age and education."""
    return spend.compute_demographic_box_stats(_load_totals_by_level(spark, data_dir))


def spend_violin_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of total spend per income, gender, age and education group."""
    return spend.compute_demographic_densities(_load_totals_by_level(spark, data_dir))


def shopper_spend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's total and mean spend by income, gender, age and education level."""
    return spend.compute_spend_points_by_level(
        read_spend(spark, data_dir), read_visits(spark, data_dir)
    )


def diet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's spend share per category, raw and standardized for clustering."""
    return DietFeatures(read_spend(spark, data_dir)).long_form()


def diet_nearest_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shopper's five nearest neighbours by diet."""
    return DietFeatures(read_spend(spark, data_dir)).nearest()


def diet_distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of pairwise diet distances to assess clustering tendency."""
    return DietFeatures(read_spend(spark, data_dir)).pair_distances()


def diet_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for 1 to 20 diet clusters."""
    return DietFeatures(read_spend(spark, data_dir)).elbow_curve()


def diet_silhouette_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score for 2 to 20 diet clusters and flag the best."""
    return DietFeatures(read_spend(spark, data_dir)).silhouette_curve()


def diet_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each shopper's diet features onto two dimensions."""
    features = DietFeatures(read_spend(spark, data_dir))
    return features.projected(features.points)


def diet_cluster_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each diet cluster's outline in the 2D projection to avoid plotting every shopper."""
    features = DietFeatures(read_spend(spark, data_dir))
    return features.outlines(features.projected(stage(features.clustered())))


def diet_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diet cluster's spend profile, scaled per category for a heat map."""
    features = DietFeatures(read_spend(spark, data_dir))
    return features.profile(features.clustered())


def diet_cluster_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each diet cluster by age, gender, education, income, home density and children."""
    clustered = DietFeatures(read_spend(spark, data_dir)).clustered()
    labels = stage(clustered.selectExpr("cust_id", "diet_cluster"))
    return diet.cluster_demographics(stage(shopper_roster(spark, data_dir)), labels)
