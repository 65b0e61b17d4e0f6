"""Analytical queries over the order tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.profiles import approx_profile_columns
from tallyard.plans.orders import kpis, quality, sales
from tallyard.plans.orders.explore import ChartBuilder, filter_choices
from tallyard.plans.orders.model import DEFAULT_FILTER, OrderData
from tallyard.plans.orders.uploads import ParsedUploads
from tallyard.sources.tables import read_table


def order_line_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with parsed dates, the return flag and customer details."""
    return OrderData(spark, data_dir).model()


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with its details, totals and return flag."""
    return OrderData(spark, data_dir).orders()


def order_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched row counts and duplicate join keys for lines, customers and returns."""
    return quality.audit_referential_integrity(OrderData(spark, data_dir))


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input column: type, description, null and distinct counts, and statistics."""
    return quality.profile_inputs(OrderData(spark, data_dir))


def approx_order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the order lines in a single scan, with approximate distinct counts and quartiles."""
    return approx_profile_columns(OrderData(spark, data_dir).lines)


def order_upload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file and count its invalid and undated records."""
    return ParsedUploads.of(read_table(spark, data_dir, "order_uploads")).checks()


def order_filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard filter options: segments, regions, categories and date range."""
    return filter_choices(OrderData(spark, data_dir))


def order_kpis_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI cube over year, segment, region and category."""
    return kpis.build_metrics_cube(OrderData(spark, data_dir).model(DEFAULT_FILTER))


def approx_monthly_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts, sales and approximate customer/order counts by month, year and overall."""
    return kpis.approx_period_metrics(OrderData(spark, data_dir).dated_lines)


def monthly_sales_window_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales from July 2016 to July 2017, with one column per category."""
    return sales.pivot_monthly_category_sales(
        sales.aggregate_daily_sales(OrderData(spark, data_dir).lines)
    )


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by order return rate, highest first."""
    data = OrderData(spark, data_dir)
    return sales.return_rates(data.lines, data.returns, "category")


def technology_return_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate and underlying order counts for each Technology sub-category."""
    data = OrderData(spark, data_dir)
    return sales.return_drilldown(data.lines, data.returns, "Technology")


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer regions by total sales, highest first."""
    return sales.aggregate_region_sales(
        OrderData(spark, data_dir).customer_totals("sales_region")
    )


def profit_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer segments by total profit, highest first."""
    return sales.aggregate_segment_profit(
        OrderData(spark, data_dir).customer_totals("segment")
    )


def average_order_value_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities and all states by average order value."""
    return sales.rank_places_by_order_value(
        OrderData(spark, data_dir).lines_with("city", "state_name")
    )


def profit_box_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for line-level profit in each category."""
    return (
        ChartBuilder(OrderData(spark, data_dir).lines)
        .boxes("profit", "category")
        .drop("mean")
    )


def explore_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: the top 25 products by sum, mean, median and count of line sales."""
    builder = ChartBuilder(OrderData(spark, data_dir).lines)
    return builder.bars(
        "product_name", "sales_amount", ["sum", "mean", "median", "count"]
    )


def explore_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histogram data: order totals in 30 equal-width bins."""
    return ChartBuilder(OrderData(spark, data_dir).lines, "order").histogram(
        "total_sales", 30
    )


def explore_line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data: sales per order line in date order, one series per category."""
    builder = ChartBuilder(OrderData(spark, data_dir).dated_lines)
    return builder.line("order_date", "sales_amount", "category", carry=["profit"])


def explore_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose sales are box plot outliers within their customer segment."""
    builder = ChartBuilder(OrderData(spark, data_dir).lines_with("segment"))
    return builder.outliers("sales_amount", "segment")
