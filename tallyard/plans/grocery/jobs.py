"""Grocery jobs that write tables. Rerunning a job overwrites its previous output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyard.functions.names import named_sql_exprs
from tallyard.operators.joins import key_counts
from tallyard.operators.windows import with_group_stats
from tallyard.plans.grocery import diet, shoppers, spend
from tallyard.plans.grocery.shoppers import with_level_order
from tallyard.runtime.concurrency import run_concurrently
from tallyard.runtime.staging import releases_stages, stage
from tallyard.sources.outputs import Outputs

TOP_CATEGORIES = 3


@releases_stages
def diet_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment shoppers into seven diet clusters and return every known shopper with their label.

    Writes the cluster assignments, the labelled roster, and the cluster centroids and sizes.
    """
    purchases = spend.read_spend(spark, data_dir)
    visits = shoppers.read_visits(spark, data_dir)
    diet_features = diet.DietFeatures(purchases)
    outputs = Outputs.at(spark, output_dir, "diet-segmentation")
    clustered = outputs.write("diet_clusters", diet_features.clustered())
    roster = stage(shoppers.build_roster(visits))
    table_builders = {
        "labelled_roster": lambda: diet.labelled_roster(roster, clustered),
        "cluster_centres": lambda: diet_features.centres(clustered),
    }
    outputs.write_all(table_builders)
    return diet.get_all_shoppers(visits, purchases, clustered)


@releases_stages
def grocery_dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's spend, shopper, traffic and diet tables and return summary metrics."""
    purchases = spend.read_spend(spark, data_dir)
    visits = shoppers.read_visits(spark, data_dir)
    outputs = Outputs.at(spark, output_dir, "grocery-dashboard")
    roster = stage(shoppers.build_roster(visits))
    table_builders = {
        **_build_spend_tables(purchases, roster),
        "headlines": lambda: _compute_summary_metrics(purchases, visits),
        "spend_summary": lambda: spend.summarize_categories(purchases),
        "shopper_summary": lambda: with_level_order(
            shoppers.shopper_summary(roster), "variable"
        ),
        "habits_by_brand": lambda: shoppers.compute_habit_box_stats(roster),
        "weekly_traffic": lambda: with_level_order(
            shoppers.compute_traffic_shares(visits), "dimension"
        ),
    }
    _, written_tables = run_concurrently(
        spark,
        lambda: _write_diet_tables(outputs, purchases, roster),
        lambda: outputs.write_all(table_builders),
    )
    return written_tables["headlines"]


@releases_stages
def grocery_deck_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the slide deck's tables and return one summary row per cluster."""
    purchases = spend.read_spend(spark, data_dir)
    visits = shoppers.read_visits(spark, data_dir)
    outputs = Outputs.at(spark, output_dir, "grocery-deck")
    roster = stage(shoppers.build_roster(visits))
    written_tables, _ = run_concurrently(
        spark,
        lambda: _write_diet_tables(outputs, purchases, roster),
        lambda: outputs.write_all(_build_spend_tables(purchases, roster)),
    )
    return _build_cluster_summaries(
        written_tables["cluster_profile"], written_tables["cluster_demographics"]
    )


def _build_spend_tables(
    purchases: DataFrame, roster: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    totals = stage(spend.totals_by_level(purchases, roster).drop("cust_id"))
    return {
        "spend_densities": lambda: spend.compute_category_densities(purchases),
        "spend_violins": lambda: with_level_order(
            spend.compute_demographic_densities(totals), "dimension"
        ),
        "spend_boxes": lambda: with_level_order(
            spend.compute_demographic_box_stats(totals), "dimension"
        ),
    }


def _write_diet_tables(
    outputs: Outputs, purchases: DataFrame, roster: DataFrame
) -> dict[str, DataFrame]:
    """Fit the clusters once and write their assignments, projection, profile and demographics."""
    diet_features = diet.DietFeatures(purchases)
    clustered = outputs.write("diet_clusters", diet_features.clustered())
    return outputs.write_all(
        {
            "cluster_map": lambda: diet_features.projected(clustered),
            "cluster_profile": lambda: diet_features.profile(clustered),
            "cluster_demographics": lambda: with_level_order(
                diet.cluster_demographics(roster, clustered), "variable"
            ),
        }
    )


def _compute_summary_metrics(purchases: DataFrame, visits: DataFrame) -> DataFrame:
    week_count = visits.selectExpr("count(DISTINCT floor(week_no))")
    mean_total = spend.compute_shopper_totals(purchases).selectExpr("avg(total_spend)")
    category_means = (
        spend.amounts(purchases)
        .groupBy("category")
        .agg(*named_sql_exprs(mean="avg(amount)"))
    )
    top_categories = category_means.where("mean IS NOT NULL").selectExpr(
        f"slice(sort_array(collect_list(struct(-mean, category))).category, 1, {TOP_CATEGORIES})"
    )
    counts = key_counts(purchases, visits, "cust_id").agg(
        *named_sql_exprs(
            customer_count="count_if(left_rows > 0)",
            visitor_count="count_if(right_rows > 0)",
            matched_count="count_if(left_rows > 0 AND right_rows > 0)",
            visit_rows="coalesce(sum(right_rows), 0)",
        )
    )
    return counts.select(
        lit(len(spend.categories(purchases))).alias("category_count"),
        "*",
        week_count.scalar().alias("week_count"),
        mean_total.scalar().alias("mean_total_spend"),
        top_categories.scalar().alias("top_categories"),
    )


def _build_cluster_summaries(profile: DataFrame, demographics: DataFrame) -> DataFrame:
    def build_mode_expr(variable: str) -> str:
        return f"min_by(level, if(variable = '{variable}', struct(-n, level), NULL))"

    categories_by_z = (
        "sort_array(collect_list(struct(z IS NULL, -z, category))).category"
    )
    diet_summary = profile.groupBy("diet_cluster").agg(
        *named_sql_exprs(
            shoppers="max(shoppers)",
            top_categories=f"slice({categories_by_z}, 1, {TOP_CATEGORIES})",
        )
    )
    demographic_modes = demographics.groupBy("diet_cluster").agg(
        *named_sql_exprs(
            top_age=build_mode_expr("age_bins"),
            top_gender=build_mode_expr("gender"),
            top_income=build_mode_expr("income_level"),
        )
    )
    with_percent = with_group_stats(diet_summary, everyone="sum(shoppers)").selectExpr(
        "diet_cluster",
        "shoppers",
        "100 * shoppers / everyone AS percent",
        "top_categories",
    )
    return with_percent.join(demographic_modes, "diet_cluster", "left")
