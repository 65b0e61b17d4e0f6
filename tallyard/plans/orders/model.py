"""Order data model at line and order grain, and the dashboard filters."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallyard.functions.dates import month_start
from tallyard.functions.names import named_sql_exprs
from tallyard.operators.aggregates import roll_up_by_key
from tallyard.operators.columns import column_names, parse_dates
from tallyard.operators.filters import filter_dates, filter_facets
from tallyard.operators.joins import flag_matches, lookup_join
from tallyard.sources.tables import read_checked_table, read_table

DATE_COLUMNS = ("order_date", "ship_date")
CUSTOMER_DETAIL_COLUMNS = (
    "segment",
    "country",
    "city",
    "state_name",
    "postal_code",
    "sales_region",
)
FACETS = ("segment", "sales_region", "category")
BUYER_DETAIL_COLUMNS = ("segment", "sales_region", "city", "state_name")
ORDER_DETAIL_COLUMNS = (
    "customer_id",
    *BUYER_DETAIL_COLUMNS,
    "ship_mode",
    *DATE_COLUMNS,
)


def with_parsed_dates(lines: DataFrame) -> DataFrame:
    """Parse the order and ship dates; unparseable values become null."""
    return parse_dates(lines, DATE_COLUMNS)


def deduplicate_customers(
    customers: DataFrame, detail_cols: Sequence[str] = CUSTOMER_DETAIL_COLUMNS
) -> DataFrame:
    """Drop duplicate customer rows so that they cannot fan out a join to the order lines."""
    return customers.selectExpr("customer_id", *detail_cols).distinct()


def with_return_flag(df: DataFrame, returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``returned_flag`` to rows derived from ``lines``: 1 if the order has a return, else 0."""
    return flag_matches(df, returns, "order_id", "returned_flag", hot_keys_in=lines)


def aggregate_by_month(
    lines: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate lines by ``month_start`` and ``group_cols``, excluding null order dates.

    Null dates are dropped after aggregation, since filtering first would parse each date twice.
    """
    month = month_start("order_date").alias("month_start")
    grouped = lines.select("*", month).groupBy("month_start", *group_cols)
    aggregated = grouped.agg(
        *agg_exprs, *named_sql_exprs(dated="count(month_start) > 0")
    )
    return aggregated.where("dated").drop("dated")


def roll_up_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines to order totals, keeping the detail columns and return flag if present.

    Each detail column takes its first non-null value in ``row_id`` order.
    """
    return roll_up_by_key(
        lines,
        "order_id",
        "row_id",
        firsts=column_names(lines, ORDER_DETAIL_COLUMNS),
        sums={"total_sales": "sales_amount", "total_profit": "profit"},
        count="line_count",
        maxima=column_names(lines, ["returned_flag"]),
    )


@dataclass(frozen=True)
class DashboardFilter:
    """Dashboard filters. ``None`` matches any non-null value; an empty collection matches nothing.

    Lines with a null date, category, segment or region are always excluded.
    """

    start: date | None = None
    end: date | None = None
    segments: Collection[str] | None = None
    regions: Collection[str] | None = None
    categories: Collection[str] | None = None

    def of_lines(self, df: DataFrame) -> DataFrame:
        """Apply the date and category filters."""
        date_filtered = filter_dates(df, "order_date", self.start, self.end)
        return filter_facets(date_filtered, {"category": self.categories})

    def of_customers(self, df: DataFrame) -> DataFrame:
        """Apply the segment and region filters."""
        return filter_facets(
            df, {"segment": self.segments, "sales_region": self.regions}
        )


DEFAULT_FILTER = DashboardFilter()


@dataclass(frozen=True)
class OrderData:
    """The three order tables in a data directory. With ``checked``, each is validated on read."""

    spark: SparkSession
    data_dir: str
    checked: bool = False

    def _read(self, name: str) -> DataFrame:
        return (read_checked_table if self.checked else read_table)(
            self.spark, self.data_dir, name
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The raw order lines, with dates as unparsed strings."""
        return self._read("order_lines")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("order_customers")

    @cached_property
    def returns(self) -> DataFrame:
        return self._read("order_returns")

    @cached_property
    def dated_lines(self) -> DataFrame:
        return with_parsed_dates(self.lines)

    def lines_with(self, *detail_cols: str) -> DataFrame:
        """Return lines with parsed dates, enriched with only the given customer columns."""
        customers = deduplicate_customers(self.customers, detail_cols)
        return lookup_join(self.dated_lines, customers, "customer_id")

    def customer_totals(self, *detail_cols: str) -> DataFrame:
        """Aggregate line count, sales and profit by customer and inner join the customer table."""
        totals = self.lines.groupBy("customer_id").agg(
            *named_sql_exprs(
                line_count="count(*)",
                sales_amount="sum(sales_amount)",
                profit="sum(profit)",
            )
        )
        return totals.join(
            deduplicate_customers(self.customers, detail_cols), "customer_id"
        )

    def model(self, selection: DashboardFilter | None = None) -> DataFrame:
        """Return lines with parsed dates, return flag and customer details, optionally filtered."""
        lines = self.dated_lines
        customers = deduplicate_customers(self.customers)
        how = "left"
        if selection is not None:
            lines = selection.of_lines(lines)
            customers = selection.of_customers(customers)
            how = "inner"
        enriched = lookup_join(
            lines, customers, "customer_id", how, hot_keys_in=self.lines
        )
        flagged = with_return_flag(enriched, self.returns, self.lines)
        return flagged.selectExpr(
            *lines.columns, "returned_flag", *CUSTOMER_DETAIL_COLUMNS
        )

    def orders(self) -> DataFrame:
        """Roll up the model to order grain. Returns are looked up per order, not per line."""
        totals = roll_up_orders(self.lines_with(*BUYER_DETAIL_COLUMNS))
        return with_return_flag(totals, self.returns, self.lines)
