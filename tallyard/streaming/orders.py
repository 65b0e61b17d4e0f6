"""Streaming aggregation of sales and return rates."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.dates import month_start
from tallyard.functions.names import named_sql_exprs
from tallyard.functions.numbers import EXACT_SUM_TYPE, MONEY_DIGITS, exact_sum
from tallyard.operators.filters import drop_nulls
from tallyard.operators.joins import lookup_join
from tallyard.plans.orders.model import deduplicate_customers, with_parsed_dates
from tallyard.sources.current_table import CurrentTable
from tallyard.sources.outputs import Outputs
from tallyard.sources.tables import read_table, read_table_stream
from tallyard.streaming.distinct import deduplicate_stream
from tallyard.streaming.live_table import LiveTable, make_additive_merge


def live_monthly_sales(
    lines: DataFrame, customers: DataFrame, table_dir: str
) -> LiveTable:
    """Maintain running totals of order lines, sales and profit per month, region and category."""
    keys = ["month_start", "sales_region", "category"]
    totals = {
        "total_sales": exact_sum("sales_amount"),
        "total_profit": exact_sum("profit"),
    }
    schema = f"""month_start date, sales_region string, category string, line_count bigint,
        total_sales {EXACT_SUM_TYPE}, total_profit {EXACT_SUM_TYPE}, batch_id bigint"""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        regions = deduplicate_customers(customers, ["sales_region"])
        enriched = drop_nulls(
            lookup_join(batch, regions, "customer_id", "inner"), *keys
        )
        return enriched.groupBy(*keys).agg(
            *named_sql_exprs(line_count="count(*)", **totals)
        )

    def round_totals(stored: DataFrame) -> DataFrame:
        rounded = [
            f"double(round({name}, {MONEY_DIGITS})) AS {name}" for name in totals
        ]
        return stored.selectExpr(*keys, "line_count", *rounded)

    month = month_start("order_date").alias("month_start")
    stream = with_parsed_dates(lines).select(
        month, "customer_id", "category", "sales_amount", "profit"
    )
    table = CurrentTable(
        lines.sparkSession, table_dir, schema, "year(month_start)", buckets=16
    )
    return LiveTable(
        stream, table, make_additive_merge(keys), aggregate_batch, round_totals
    )


def live_return_rates(
    lines: DataFrame, returns: DataFrame, table_dir: str
) -> LiveTable:
    """Maintain order counts, returned order counts and return rates per sub-category.

    An order is counted on its first line in a sub-category. A stream-stream join counts it as
    returned once both that line and a return have arrived, in either order.
    """
    keys = ["category", "sub_category"]
    schema = """category string, sub_category string, order_count bigint, returned_orders bigint,
        batch_id bigint"""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(
            *named_sql_exprs(
                order_count="count_if(NOT is_return)",
                returned_orders="count_if(is_return)",
            )
        )

    def with_return_rate(stored: DataFrame) -> DataFrame:
        rate_expr = "returned_orders / order_count AS return_rate"
        return stored.drop("batch_id").selectExpr("*", rate_expr)

    orders = deduplicate_stream(
        drop_nulls(lines, "order_id", *keys).select("order_id", *keys)
    )
    returned_orders = orders.join(
        deduplicate_stream(returns.select("order_id")), "order_id"
    )
    events = orders.selectExpr(*keys, "false AS is_return").union(
        returned_orders.selectExpr(*keys, "true AS is_return")
    )
    table = CurrentTable(lines.sparkSession, table_dir, schema, "category", buckets=4)
    return LiveTable(
        events, table, make_additive_merge(keys), aggregate_batch, with_return_rate
    )


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly sales and profit by region and category from new order lines."""
    table_dir = Outputs.at(spark, output_dir, "live-sales").path("live_monthly_sales")
    lines = read_table_stream(spark, data_dir, "order_lines")
    customers = read_table(spark, data_dir, "order_customers")
    return live_monthly_sales(lines, customers, table_dir).catch_up()


def stream_return_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each sub-category's return rate from new order lines and returns."""
    table_dir = Outputs.at(spark, output_dir, "live-returns").path("live_return_rates")
    lines = read_table_stream(spark, data_dir, "order_lines")
    returns = read_table_stream(spark, data_dir, "order_returns")
    return live_return_rates(lines, returns, table_dir).catch_up()
