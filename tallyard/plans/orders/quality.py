"""Data quality checks for the order tables."""

from pyspark.sql import DataFrame

from tallyard.functions.dates import parse_short_date
from tallyard.operators.aggregates import count_by
from tallyard.operators.filters import drop_nulls
from tallyard.operators.joins import audit_join
from tallyard.operators.profiles import profile_columns
from tallyard.operators.reshape import pivot_longer, union_with_label
from tallyard.plans.orders.model import DATE_COLUMNS, OrderData

COLUMN_DESCRIPTIONS = {
    "row_id": "Number of the line, in order of entry",
    "order_id": "The order, shared by its lines and its return",
    "order_date": "Day on which the customer ordered",
    "ship_date": "Day on which the goods left",
    "ship_mode": "Delivery service chosen",
    "customer_id": "The buyer",
    "product_id": "The article sold",
    "category": "Top level of the product range",
    "sub_category": "Second level of the product range",
    "product_name": "The article's catalogue title",
    "sales_amount": "What the line brought in, in dollars",
    "quantity": "Units on the line",
    "discount": "Share taken off the list price",
    "profit": "Gain or loss on the line, in dollars",
    "segment": "Kind of buyer",
    "country": "Country of the buyer's address",
    "city": "City of the buyer's address",
    "state_name": "State of the buyer's address",
    "postal_code": "Postal code of the buyer's address, as text",
    "sales_region": "Sales territory that serves the buyer",
    "returned": "Confirms that the order came back",
    "returned_flag": "1 if the order came back, else 0",
}


def profile_inputs(data: OrderData) -> DataFrame:
    """Profile every column of the three raw input tables."""
    profiles = {
        "order_lines": profile_columns(data.lines, COLUMN_DESCRIPTIONS),
        "order_customers": profile_columns(data.customers, COLUMN_DESCRIPTIONS),
        "order_returns": profile_columns(data.returns, COLUMN_DESCRIPTIONS),
    }
    return union_with_label("table_name", profiles)


def audit_referential_integrity(data: OrderData) -> DataFrame:
    """Audit the order lines' join keys against the customers and returns tables."""
    audits = {
        "customers": audit_join(data.lines, data.customers, "customer_id"),
        "returns": audit_join(data.lines, data.returns, "order_id"),
    }
    return union_with_label("link", audits)


def unreadable_dates(lines: DataFrame) -> DataFrame:
    """Return each non-null date string that fails to parse, with its line count per column."""
    date_strings = pivot_longer(
        lines, DATE_COLUMNS, "column_name", "date_text", keep=[]
    )
    invalid_dates = drop_nulls(date_strings, "date_text").where(
        parse_short_date("date_text").isNull()
    )
    return count_by(invalid_dates, ["column_name", "date_text"], "line_count")
