"""Streaming aggregation of weekly store traffic."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.names import named_sql_exprs
from tallyard.operators.filters import drop_nulls
from tallyard.sources.current_table import CurrentTable
from tallyard.sources.outputs import Outputs
from tallyard.sources.tables import read_table_stream
from tallyard.streaming.distinct import deduplicate_stream
from tallyard.streaming.live_table import LiveTable, make_upsert_merge


def live_weekly_traffic(visits: DataFrame, table_dir: str) -> LiveTable:
    """Maintain exact row, distinct visit and distinct shopper counts per whole week and brand."""
    keys = ["whole_week", "brand"]
    schema = """whole_week bigint, brand string, visit_rows bigint, distinct_visits bigint,
        shoppers bigint"""
    valid_visits = drop_nulls(visits, "week_no", "brand").selectExpr(
        "*", "floor(week_no) AS whole_week"
    )
    # Emit two deduplication keys per row: one with half_week set, identifying a visit, and one
    # with a null half_week, identifying a shopper within the week.
    dedup_keys = valid_visits.selectExpr(
        *keys, "cust_id", "explode(array(week_no, NULL)) AS half_week"
    )
    events = valid_visits.selectExpr(*keys, "'row' AS event").union(
        deduplicate_stream(dedup_keys).selectExpr(
            *keys, "if(half_week IS NULL, 'shopper', 'visit')"
        )
    )
    counts = events.groupBy(*keys).agg(
        *named_sql_exprs(
            visit_rows="count_if(event = 'row')",
            distinct_visits="count_if(event = 'visit')",
            shoppers="count_if(event = 'shopper')",
        )
    )
    table = CurrentTable(
        visits.sparkSession, table_dir, schema, "whole_week DIV 13", buckets=16
    )
    return LiveTable(counts, table, make_upsert_merge(keys), output_mode="update")


def stream_weekly_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update visit and distinct shopper counts per week and brand."""
    table_dir = Outputs.at(spark, output_dir, "live-traffic").path(
        "live_weekly_traffic"
    )
    return live_weekly_traffic(
        read_table_stream(spark, data_dir, "shopper_visits"), table_dir
    ).catch_up()
