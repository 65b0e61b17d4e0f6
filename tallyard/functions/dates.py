"""Date parsing and bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from tallyard.functions.names import ColumnOrName, column, quote

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 69


def parse_short_date(col_name: str) -> Column:
    """Parse ``M/d/yy`` strings such as ``3/7/16``, returning null for anything else.

    Spark's ``yy`` pattern puts every year in the 2000s, so the parts are rearranged as an ISO date.
    """
    quoted = quote(col_name)
    return expr(
        rf"""CASE WHEN {quoted} RLIKE r'^[0-9][0-9]?/[0-9][0-9]?/[0-9][0-9]\z' THEN try_cast(concat(
            if(right({quoted}, 2) >= '{CENTURY_PIVOT}', '19', '20'), right({quoted}, 2), '-',
            replace(substring_index({quoted}, '/', 2), '/', '-')) AS DATE) END"""
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return trunc(column(date_col).cast("date"), "month")


def in_quarter(date_col: ColumnOrName, quarter: int) -> Column:
    """Check whether the date falls in the given calendar quarter."""
    return F.quarter(column(date_col)) == quarter
