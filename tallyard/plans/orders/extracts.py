"""Intermediate results of the order analysis, for inspecting chart and metric data."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.names import column
from tallyard.operators.aggregates import (
    aggregate_by,
    aggregate_where,
    count_unique,
    quarter_spans,
)
from tallyard.operators.columns import select_columns
from tallyard.operators.filters import drop_nulls, filter_dates
from tallyard.operators.joins import anti_join
from tallyard.operators.ranking import desc_key, head, top_k
from tallyard.plans.orders import quality, sales
from tallyard.plans.orders.explore import ChartBuilder
from tallyard.plans.orders.jobs import (
    HEADLINE_SEGMENT,
    PREVIEW_LINES,
    STANDARD_EXPORT_FILTER,
)
from tallyard.plans.orders.kpis import key_metrics
from tallyard.plans.orders.model import (
    DEFAULT_FILTER,
    OrderData,
    roll_up_orders,
    with_return_flag,
)

TOP_ORDERS = 10


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the line model's numeric columns, which the chart builder offers as measures."""
    return select_columns(OrderData(spark, data_dir).model(), kind="numeric")


def focus_months_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with an order date from July 2016 through July 2017."""
    lines = OrderData(spark, data_dir).dated_lines
    return filter_dates(
        lines, "order_date", sales.FOCUS_START, sales.FOCUS_END, grain="month"
    )


def selected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines matching the standard export's date, segment, region and category filters."""
    return OrderData(spark, data_dir).model(STANDARD_EXPORT_FILTER)


def selection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs and their labels using the standard export filters."""
    return key_metrics(selected_lines(spark, data_dir))


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines matching the default filters, for the dashboard preview."""
    return head(
        OrderData(spark, data_dir).model(DEFAULT_FILTER), PREVIEW_LINES, ["row_id"]
    )


def lines_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's sales with its customer's region, or null for unmatched customers."""
    lines = OrderData(spark, data_dir).lines_with("sales_region")
    return lines.selectExpr("row_id", "customer_id", "sales_amount", "sales_region")


def lines_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with no matching customer, which segment and location analyses exclude."""
    data = OrderData(spark, data_dir)
    return anti_join(data.lines, data.customers, "customer_id")


def flagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each order with 1 if it was returned and 0 otherwise."""
    data = OrderData(spark, data_dir)
    orders = drop_nulls(data.lines, "order_id").select("order_id").distinct()
    return with_return_flag(orders, data.returns, data.lines)


def unreadable_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable order and ship date strings with their line counts."""
    return quality.unreadable_dates(OrderData(spark, data_dir).lines)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per month."""
    return sales.monthly_sales(
        sales.aggregate_daily_sales(OrderData(spark, data_dir).lines)
    )


def holiday_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the October 1 to December 31 date range for each year with orders."""
    return quarter_spans(
        sales.aggregate_daily_sales(OrderData(spark, data_dir).lines), "order_date"
    )


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of customers and orders per category."""
    lines = drop_nulls(OrderData(spark, data_dir).lines, "category")
    count_cols = {"customer_count": "customer_id", "order_count": "order_id"}
    return count_unique(lines, count_cols, ["category"])


def consumer_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total profit and mean sales per line for the Consumer segment."""
    is_consumer = column("segment") == HEADLINE_SEGMENT
    lines = OrderData(spark, data_dir).lines_with("segment")
    return lines.agg(
        aggregate_where(is_consumer, "profit", "sum").alias("total_profit"),
        aggregate_where(is_consumer, "sales_amount", "mean").alias("mean_line_sales"),
    )


def order_values_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, median, count and maximum of order totals per ship mode."""
    orders = drop_nulls(roll_up_orders(OrderData(spark, data_dir).lines), "ship_mode")
    aggregations = ["sum", "mean", "median", "count", "max"]
    return aggregate_by(orders, ["ship_mode"], "total_sales", aggregations)


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten orders by sales, which contribute most to average order value."""
    orders = roll_up_orders(OrderData(spark, data_dir).lines).select(
        "order_id", "total_sales"
    )
    return top_k(orders, TOP_ORDERS, [desc_key("total_sales"), "order_id"])


def order_profit_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scatter chart data of profit against sales per order, coloured by segment."""
    builder = ChartBuilder(
        OrderData(spark, data_dir).lines_with("segment", "sales_region"), "order"
    )
    return builder.scatter(
        "total_sales", "total_profit", "segment", ["customer_id", "sales_region"]
    )
