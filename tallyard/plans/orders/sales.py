"""Sales, profit and return aggregations by month, product and location."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyard.functions.dates import in_quarter
from tallyard.functions.labels import format_measure
from tallyard.functions.names import named_sql_exprs
from tallyard.functions.numbers import MONEY_DIGITS, money_total, round_half_even
from tallyard.operators.columns import parse_dates
from tallyard.operators.filters import drop_nulls, filter_dates, filter_facets
from tallyard.operators.ranking import desc_key, with_rank
from tallyard.operators.reshape import pivot_longer, pivot_wider
from tallyard.operators.windows import with_group_stats
from tallyard.plans.orders.model import aggregate_by_month, with_return_flag
from tallyard.runtime.staging import stage

CATEGORIES = ("Furnishing", "Stationery", "Technology")
# Date range for the detailed analysis: one holiday season and the surrounding months.
FOCUS_START = date(2016, 7, 1)
FOCUS_END = date(2017, 7, 31)


def aggregate_daily_sales(raw_lines: DataFrame) -> DataFrame:
    """Pre-aggregate sales by order date and category, to use instead of lines in monthly totals.

    Grouping by the raw date string first means dates are parsed per group instead of per line.
    """
    grouped = raw_lines.groupBy("order_date", "category")
    totals = grouped.agg(*named_sql_exprs(sales_amount="sum(sales_amount)"))
    return stage(parse_dates(totals, ["order_date"]))


def monthly_sales(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return total sales by month, excluding lines with a null order date."""
    return aggregate_by_month(
        lines, group_cols, money_total("sales_amount").alias("total_sales")
    )


def aggregate_monthly_category_sales(lines: DataFrame) -> DataFrame:
    """Return sales by month and category, with monthly totals that include uncategorized lines."""
    category_sales = stage(monthly_sales(lines, ["category"]))
    with_month_totals = with_group_stats(
        category_sales, ["month_start"], month_sales="sum(total_sales)"
    )
    return drop_nulls(with_month_totals, "category").withColumns(
        {
            "month_sales": round_half_even("month_sales", MONEY_DIGITS),
            "in_q4": in_quarter("month_start", 4),
        }
    )


def pivot_monthly_category_sales(
    lines: DataFrame,
    start: date = FOCUS_START,
    end: date = FOCUS_END,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Pivot monthly sales in a date range by category; combinations with no lines are null."""
    date_filtered = filter_dates(lines, "order_date", start, end, "month")
    category_sales = monthly_sales(
        filter_facets(date_filtered, {"category": categories}), ["category"]
    )
    pivot_cols = {category: category.lower() for category in categories}
    return pivot_wider(
        category_sales, ["month_start"], "category", "total_sales", pivot_cols
    )


def return_rates(lines: DataFrame, returns: DataFrame, group_col: str) -> DataFrame:
    """Rank groups by return rate, highest first. An order counts once in each of its groups."""
    orders = (
        drop_nulls(lines, "order_id", group_col)
        .select("order_id", group_col)
        .distinct()
    )
    agg_exprs = named_sql_exprs(
        order_count="count(*)",
        returned_orders="sum(returned_flag)",
        return_rate="sum(returned_flag) / count(*)",
    )
    rates = with_return_flag(orders, returns, lines).groupBy(group_col).agg(*agg_exprs)
    return with_rank(rates, [desc_key("return_rate"), group_col])


def return_drilldown(lines: DataFrame, returns: DataFrame, category: str) -> DataFrame:
    """Compute return rates by sub-category within ``category``, with a percentage label."""
    rates = return_rates(
        filter_facets(lines, {"category": [category]}), returns, "sub_category"
    )
    label = format_measure("return_rate", "percent").alias("rate_label")
    return rates.select(*rates.columns[:-1], label, "rank_no")


def aggregate_region_sales(df: DataFrame) -> DataFrame:
    """Rank regions by total sales, from lines or customer totals, with a label in millions."""
    totals = (
        drop_nulls(df, "sales_region")
        .groupBy("sales_region")
        .agg(money_total("sales_amount").alias("total_sales"))
        .withColumn("sales_label", format_measure("total_sales", "millions"))
    )
    return with_rank(totals, [desc_key("total_sales"), "sales_region"])


def aggregate_segment_profit(customer_totals: DataFrame) -> DataFrame:
    """Return the line count and total profit of each customer segment, most profitable first."""
    totals = (
        drop_nulls(customer_totals, "segment")
        .groupBy("segment")
        .agg(
            *named_sql_exprs(line_count="sum(line_count)"),
            money_total("profit").alias("total_profit")
        )
    )
    return with_rank(totals, [desc_key("total_profit"), "segment"])


def rank_places_by_order_value(lines: DataFrame) -> DataFrame:
    """Rank cities and states by average order value. Cities sharing a name are grouped together."""
    orders = (
        drop_nulls(lines, "order_id", "city", "state_name")
        .groupBy("order_id", "city", *named_sql_exprs(state="state_name"))
        .agg(money_total("sales_amount").alias("order_value"))
    )
    places = (
        pivot_longer(
            orders, ["city", "state"], "place_kind", "place", keep=["order_value"]
        )
        .groupBy("place_kind", "place")
        .agg(
            *named_sql_exprs(
                order_count="count(*)", average_order_value="avg(order_value)"
            )
        )
    )
    sort_key = desc_key(round_half_even("average_order_value", MONEY_DIGITS))
    return with_rank(places, [sort_key, "place"], ["place_kind"])
