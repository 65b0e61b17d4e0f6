"""Queries over the stored GDP pages in a data directory. No pages are downloaded."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.metro import gdp
from tallyard.sources.html_tables import extract_table_cells
from tallyard.sources.tables import read_table


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells and their headers from the first data table of each stored page."""
    pages = read_table(spark, data_dir, "metro_pages")
    return extract_table_cells(pages, "html", gdp.TABLE_CLASS, ["page_id"])


def metro_gdp_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest fetch of each URL into typed rows of area, yearly GDP and population."""
    return gdp.parse_area_table(
        gdp.get_latest_fetches(read_table(spark, data_dir, "metro_pages"))
    )


def metro_gdp_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the GDP table into a time series per area."""
    return gdp.unpivot_gdp_by_year(metro_gdp_table(spark, data_dir))


def metro_gdp_skim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each area's GDP: completeness, mean, spread, quantiles and a compact histogram."""
    return gdp.compute_area_stats(metro_gdp_by_year(spark, data_dir))


def metro_gdp_population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation between 2021 GDP and population for each source URL."""
    return gdp.correlate_gdp_with_population(metro_gdp_table(spark, data_dir))


def metro_gdp_population_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of 2021 GDP against population, with a confidence band."""
    return gdp.population_curve(metro_gdp_table(spark, data_dir))
