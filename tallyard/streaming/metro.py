"""Streaming updates to the metro area GDP table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyard.operators.filters import drop_nulls
from tallyard.operators.ranking import top_k_with_ties
from tallyard.operators.reshape import union_with_label
from tallyard.plans.metro.gdp import parse_area_table, get_latest_fetches
from tallyard.sources.current_table import CurrentTable
from tallyard.sources.outputs import Outputs
from tallyard.sources.tables import read_table_stream
from tallyard.streaming.live_table import MERGE_INTERVAL, LiveTable

_SCHEMA = """url string, row_no int, page_id bigint, fetched_at timestamp_ntz, area string,
    gdp_2023 double, population double"""


def live_gdp_table(
    pages: DataFrame,
    table_dir: str,
    buckets: int = 8,
    merge_every: int = MERGE_INTERVAL,
) -> LiveTable:
    """Maintain the rows of each URL's latest successful fetch. Raise ``buckets`` for large tables.

    Each URL also stores a marker row with a null ``row_no`` that identifies the fetch. This keeps
    late-arriving older fetches from being applied even if the latest has no usable area table.
    """
    table = CurrentTable(pages.sparkSession, table_dir, _SCHEMA, "url", buckets)
    stream = drop_nulls(pages, "html")
    return LiveTable(
        stream,
        table,
        _merge_latest_versions,
        _extract_page_versions,
        _filter_area_rows,
        merge_every=merge_every,
    )


def _extract_page_versions(batch: DataFrame) -> DataFrame:
    fetches = get_latest_fetches(batch)
    areas = parse_area_table(fetches, ["fetched_at"]).selectExpr(
        "url", "row_no", "page_id", "fetched_at", "area", "gdp_2023", "population"
    )
    return areas.unionByName(fetches.drop("html"), allowMissingColumns=True)


def _merge_latest_versions(
    stored: DataFrame, changes: DataFrame, batch_id: int
) -> DataFrame:
    """Keep the latest version of each URL. If both inputs contain it, the copies are equivalent."""
    versions = union_with_label(
        "side", {"stored": stored, "arrived": changes.distinct()}
    )
    latest = top_k_with_ties(
        versions, 1, struct("fetched_at", "page_id", "side"), ["url"]
    )
    return latest.drop("side", "rank_no")


def _filter_area_rows(stored: DataFrame) -> DataFrame:
    return drop_nulls(stored, "row_no")


def stream_metro_page_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the GDP table from new fetches, replacing all rows of each refreshed page."""
    table_dir = Outputs.at(spark, output_dir, "live-gdp").path("live_gdp_table")
    return live_gdp_table(
        read_table_stream(spark, data_dir, "metro_pages"), table_dir
    ).catch_up()
