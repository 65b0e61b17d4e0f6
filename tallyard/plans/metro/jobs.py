"""Metro GDP report job. Each run overwrites the previous output tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.summaries import describe
from tallyard.plans.metro import gdp
from tallyard.runtime.staging import releases_stages
from tallyard.sources.outputs import Outputs
from tallyard.sources.tables import read_table


@releases_stages
def metro_gdp_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the stored pages, write the GDP table and statistics, and return the top ten areas."""
    outputs = Outputs.at(spark, output_dir, "metro-report")
    fetches = gdp.get_latest_fetches(read_table(spark, data_dir, "metro_pages"))
    areas = outputs.write("gdp_table", gdp.parse_area_table(fetches))
    yearly_gdp = gdp.unpivot_gdp_by_year(areas)
    table_builders = {
        "gdp_by_year": lambda: yearly_gdp,
        "gdp_statistics": lambda: gdp.compute_area_stats(yearly_gdp),
        "population_statistics": lambda: describe(areas, "population"),
        "population_correlation": lambda: gdp.correlate_gdp_with_population(areas),
        "population_curve": lambda: gdp.population_curve(areas),
        "top_areas": lambda: gdp.top_areas(yearly_gdp),
    }
    return outputs.write_all(table_builders)["top_areas"]
