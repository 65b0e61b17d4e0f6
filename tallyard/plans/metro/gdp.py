"""Parse fetched pages into a typed table of metro areas and compute GDP statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains

from tallyard.functions.names import named_sql_exprs
from tallyard.functions.numbers import round_half_even
from tallyard.functions.strings import first_field, parse_number
from tallyard.operators.columns import map_columns
from tallyard.operators.correlation import correlation_test
from tallyard.operators.filters import drop_nulls
from tallyard.operators.ranking import asc_key, with_sort_position, top_k_with_ties
from tallyard.operators.reshape import pivot_longer
from tallyard.operators.smoothing import fit_loess
from tallyard.operators.summaries import summarize_numeric
from tallyard.sources.html_tables import extract_table_rows

TABLE_CLASS = "wikitable"
AREA_HEADER = "Metropolitan area"
STATES_HEADER = "State(s)"
# Years reported in the source tables, which omit 2019 and 2020.
GDP_YEARS = (2012, 2013, 2014, 2015, 2016, 2017, 2018, 2021, 2022, 2023)
GDP_COLUMNS = tuple(f"gdp_{year}" for year in GDP_YEARS)
# The reported year closest to the population census.
CENSUS_GDP_COLUMN = "gdp_2021"
TOP_AREAS = 10


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each URL.

    Only IDs and timestamps are aggregated, which avoids grouping the page HTML by URL.
    """
    latest_id_expr = "max_by(page_id, struct(fetched_at, page_id))"
    latest_ids = (
        drop_nulls(pages, "html")
        .groupBy("url")
        .agg(*named_sql_exprs(page_id=latest_id_expr))
    )
    return pages.join(latest_ids.select("page_id"), "page_id", "left_semi")


def extract_raw_areas(fetches: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Extract each page's area rows as strings, matching columns by header in any order."""

    def get_cell_by_header(header: str) -> str:
        return f"get(cells, int(array_position(headers, '{header}')) - 1)"

    def get_cell_by_header_pattern(pattern: str) -> str:
        return (
            f"get(filter(cells, (cell, place) -> headers[place] LIKE '{pattern}'), 0)"
        )

    rows = extract_table_rows(
        fetches, "html", TABLE_CLASS, ["url", "page_id", *extra_cols]
    )
    cell_exprs = named_sql_exprs(
        list_rank=get_cell_by_header_pattern("%rank"),
        area=get_cell_by_header(AREA_HEADER),
        states=get_cell_by_header(STATES_HEADER),
        **{
            name: get_cell_by_header(str(year))
            for name, year in zip(GDP_COLUMNS, GDP_YEARS)
        },
        population=get_cell_by_header_pattern("Population%"),
    )
    area_rows = rows.where(array_contains("headers", AREA_HEADER))
    return area_rows.select("url", "row_no", "page_id", *extra_cols, *cell_exprs)


def parse_area_table(fetches: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Parse the numeric columns of ``extract_raw_areas`` and strip the state from area names."""
    areas = extract_raw_areas(fetches, extra_cols).withColumn(
        "area", first_field("area")
    )
    return map_columns(areas, ["list_rank", *GDP_COLUMNS, "population"], parse_number)


def unpivot_gdp_by_year(areas: DataFrame) -> DataFrame:
    """Unpivot each area row into one row per reported year, keeping null GDP values."""
    yearly_gdp = pivot_longer(
        areas, GDP_COLUMNS, "gdp_year", "gdp", strip_prefix="gdp_"
    )
    return yearly_gdp.selectExpr(
        "url", "row_no", "int(gdp_year) AS gdp_year", "area", "gdp"
    )


def compute_area_stats(yearly_gdp: DataFrame) -> DataFrame:
    """Summarize each area's GDP across all years and pages, with ``sort_no`` by ascending mean."""
    summary = summarize_numeric(drop_nulls(yearly_gdp, "area"), "gdp", ["area"])
    ordered = with_sort_position(summary, [asc_key(round_half_even("mean", 6)), "area"])
    return ordered.selectExpr("area", "sort_no", *summary.columns[1:])


def top_areas(yearly_gdp: DataFrame, top_n: int = TOP_AREAS) -> DataFrame:
    """Return the areas with the highest mean GDP. Ties may yield more than ``top_n`` rows."""
    area_stats = (
        drop_nulls(yearly_gdp, "area", "gdp")
        .groupBy("area")
        .agg(
            *named_sql_exprs(
                n="count(*)", mean_gdp="avg(gdp)", sd_gdp="stddev_samp(gdp)"
            )
        )
    )
    ranked = top_k_with_ties(area_stats, top_n, round_half_even("mean_gdp", 4))
    return ranked.selectExpr("area", "rank_no", "n", "mean_gdp", "sd_gdp")


def correlate_gdp_with_population(areas: DataFrame) -> DataFrame:
    """Test the correlation between GDP and population for each source URL."""
    return correlation_test(areas, "population", CENSUS_GDP_COLUMN, ["url"]).drop("df")


def population_curve(areas: DataFrame) -> DataFrame:
    """Fit a LOESS curve of GDP against population across all source tables."""
    return fit_loess(areas, "population", CENSUS_GDP_COLUMN)
