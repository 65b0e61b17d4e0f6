"""Dashboard KPIs: for one selection, as a cube of all selections, and approximated by period."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyard.functions.labels import format_measure
from tallyard.functions.names import named_sql_exprs
from tallyard.functions.numbers import money_total
from tallyard.operators.filters import drop_nulls
from tallyard.operators.profiles import distinct_sketch
from tallyard.plans.orders.model import FACETS, aggregate_by_month
from tallyard.runtime.staging import stage

DIMENSIONS = ("order_year", *FACETS)
# Maximum cell count for which each customer's or order's cell set is collected into a single row.
MAX_CELL_SET_CELLS = 10_000

_CELL_STRUCT_SQL = f"struct({', '.join(DIMENSIONS)})"


def _totals() -> list[Column]:
    return [
        money_total("sales_amount").alias("total_sales"),
        money_total("profit").alias("total_profit"),
    ]


def _distinct_count_exprs() -> list[Column]:
    returned_orders = "count(DISTINCT if(returned_flag = 1, order_id, NULL))"
    return named_sql_exprs(
        customer_count="count(DISTINCT customer_id)",
        order_count="count(DISTINCT order_id)",
        return_rate=f"try_divide({returned_orders}, count(DISTINCT order_id))",
    )


def key_metrics(lines: DataFrame) -> DataFrame:
    """Return one row with totals, distinct counts, the order return rate and formatted labels."""
    coverage_exprs = named_sql_exprs(
        line_count="count(*)", first_date="min(order_date)", last_date="max(order_date)"
    )
    return lines.agg(*coverage_exprs, *_totals(), *_distinct_count_exprs()).withColumns(
        {
            "sales_label": format_measure("total_sales", "money"),
            "profit_label": format_measure("total_profit", "money"),
            "rate_label": format_measure("return_rate", "percent"),
        }
    )


def build_metrics_cube(
    filtered_lines: DataFrame, max_cells: int = MAX_CELL_SET_CELLS
) -> DataFrame:
    """Build a KPI cube over year, segment, region and category, where null means all values."""
    fact_cols = ("order_id", "customer_id", "sales_amount", "profit", "returned_flag")
    year_sql = "year(order_date) AS order_year"
    lines = stage(filtered_lines.selectExpr(year_sql, *FACETS, *fact_cols))
    cells = lines.groupBy(*DIMENSIONS).agg(
        *named_sql_exprs(sales_amount="sum(sales_amount)", profit="sum(profit)")
    )
    if cells.count() > max_cells:
        return lines.cube(*DIMENSIONS).agg(*_totals(), *_distinct_count_exprs())
    return _cube_by_cell_sets(lines, cells)


def _cube_by_cell_sets(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the cube without expanding each line into 64 rows.

    The groups that a customer or order counts toward depend only on its cell set: the cells in
    which it has lines. Most cell sets are shared by many customers or orders, so these are counted
    per cell set first and only the aggregated rows are expanded.
    """

    def count_by_cell_set(id_col: str, **aggregations: str) -> DataFrame:
        entity_exprs = named_sql_exprs(
            cells=f"sort_array(collect_set({_CELL_STRUCT_SQL}))",
            returned="max(returned_flag)",
        )
        entities = drop_nulls(lines, id_col).groupBy(id_col).agg(*entity_exprs)
        return entities.groupBy("cells").agg(*named_sql_exprs(**aggregations))

    partial_aggregates = (
        cells.selectExpr(
            f"array({_CELL_STRUCT_SQL}) AS cells", "sales_amount", "profit"
        )
        .unionByName(count_by_cell_set("customer_id", customers="count(*)"), True)
        .unionByName(
            count_by_cell_set("order_id", orders="count(*)", returned="sum(returned)"),
            True,
        )
    )
    dimension_options = [
        (f"cell.{name} AS {name}", f"NULL AS {name}") for name in DIMENSIONS
    ]
    grouping_keys_sql = ", ".join(
        f"array_distinct(transform(cells, cell -> struct({', '.join(grouping_set)})))"
        for grouping_set in product(*dimension_options)
    )
    count_exprs = named_sql_exprs(
        customer_count="coalesce(sum(customers), 0)",
        order_count="coalesce(sum(orders), 0)",
        return_rate="try_divide(sum(returned), sum(orders))",
    )
    expanded = partial_aggregates.selectExpr(
        "*", f"inline(concat({grouping_keys_sql}))"
    )
    return expanded.groupBy(*DIMENSIONS).agg(*_totals(), *count_exprs)


def approx_period_metrics(lines: DataFrame) -> DataFrame:
    """Return line counts, sales and approximate distinct counts by month, by year and for ``all``.

    Yearly and overall counts merge the monthly HLL sketches, so the data is scanned once and no
    IDs are shuffled.
    """
    agg_exprs = named_sql_exprs(
        lines="count(*)",
        sales="sum(sales_amount)",
        customers=distinct_sketch("customer_id"),
        orders=distinct_sketch("order_id"),
    )
    monthly_metrics = aggregate_by_month(lines, [], *agg_exprs).withColumnRenamed(
        "month_start", "month"
    )
    period_sql = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    return (
        monthly_metrics.withColumn("period", expr(period_sql))
        .groupBy("period")
        .agg(
            *named_sql_exprs(line_count="sum(lines)"),
            money_total("sales").alias("total_sales"),
            *named_sql_exprs(
                customer_count="hll_sketch_estimate(hll_union_agg(customers))",
                order_count="hll_sketch_estimate(hll_union_agg(orders))",
            ),
        )
    )
