"""Order jobs that write output tables. Rerunning a job overwrites its previous output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyard.operators.aggregates import aggregate_where, quarter_spans
from tallyard.operators.distributions import box_stats
from tallyard.operators.filters import drop_nulls
from tallyard.operators.profiles import profile_columns
from tallyard.operators.ranking import desc_key, head
from tallyard.operators.reshape import union_with_label
from tallyard.plans.orders import quality, sales, side_uploads
from tallyard.plans.orders.explore import ChartSpec, build_chart_marks, filter_choices
from tallyard.plans.orders.kpis import key_metrics
from tallyard.plans.orders.model import (
    DEFAULT_FILTER,
    OrderData,
    DashboardFilter,
    roll_up_orders,
)
from tallyard.plans.orders.quality import COLUMN_DESCRIPTIONS
from tallyard.plans.orders.uploads import (
    ParsedUploads,
    apply_uploads,
    open_merged_lines_table,
)
from tallyard.runtime.concurrency import run_concurrently
from tallyard.runtime.sizing import repartition_if_needed
from tallyard.runtime.staging import releases_stages, stage
from tallyard.sources.csv_files import read_csv, write_csv
from tallyard.sources.imports import read_whole_files
from tallyard.sources.outputs import Outputs
from tallyard.sources.tables import InputError, read_table

PREVIEW_LINES = 5
TOP_PLACES = 10
DRILLDOWN_CATEGORY = "Technology"
HEADLINE_SEGMENT = "Consumer"
STANDARD_EXPORT_FILTER = DashboardFilter(
    start=sales.FOCUS_START,
    end=sales.FOCUS_END,
    segments=("Consumer", "Corporate"),
    regions=("West", "East"),
    categories=("Furnishing", "Technology"),
)


@releases_stages
def orders_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: DashboardFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Write the table for each tab of the orders dashboard and return the key metrics.

    Nothing is written if an input cannot be read or if no line has a parseable order date.
    """
    data = OrderData(spark, data_dir, checked=True)
    filtered_lines = data.model(selection)
    if drop_nulls(data.dated_lines, "order_date").isEmpty():
        raise InputError("No order date is readable; dates are written like 3/7/16.")
    outputs = Outputs.at(spark, output_dir, "orders-dashboard")
    lines = stage(repartition_if_needed(filtered_lines))
    table_builders = {
        "column_summary": lambda: profile_columns(
            lines, COLUMN_DESCRIPTIONS, numeric_stats=False
        ),
        "order_totals": lambda: roll_up_orders(lines),
        "key_metrics": lambda: key_metrics(lines),
        "filter_choices": lambda: filter_choices(data),
        "monthly_sales_by_category": lambda: sales.aggregate_monthly_category_sales(
            lines
        ),
        "return_rate_by_category": lambda: sales.return_rates(
            lines, data.returns, "category"
        ),
        "sales_by_region": lambda: sales.aggregate_region_sales(lines),
        "first_lines": lambda: head(lines, PREVIEW_LINES, ["row_id"]),
    }
    written, _ = run_concurrently(
        spark,
        lambda: outputs.write_all(table_builders),
        lambda: write_csv(lines, outputs.path("filtered_lines_csv")),
    )
    return written["key_metrics"]


@releases_stages
def order_filtered_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: DashboardFilter = STANDARD_EXPORT_FILTER,
) -> DataFrame:
    """Export the filtered, enriched order lines to CSV and return the data read back from it."""
    lines = OrderData(spark, data_dir).model(selection)
    path = Outputs.at(spark, output_dir, "orders-export").path("filtered_lines_csv")
    write_csv(lines, path)
    return read_csv(spark, path, lines.schema, na_values=(), line_end="\n")


@releases_stages
def explore_filtered_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: DashboardFilter = STANDARD_EXPORT_FILTER,
) -> DataFrame:
    """Write each sales chart type for the selection and return the bar, histogram and box marks.

    For custom charts, see ``explore.build_filtered_chart``.
    """
    lines = stage(OrderData(spark, data_dir).model(selection))
    group_cols = {
        "scatter": "segment",
        "line": "segment",
        "bar": "city",
        "histogram": None,
    }
    group_cols |= {"box": "ship_mode", "outliers": "ship_mode"}
    measures = {"line": "sales_amount", "order": "total_sales"}
    charts = {
        f"{grain}_{kind}": ChartSpec(kind, measure, grain, "order_date", group_col)
        for grain, measure in measures.items()
        for kind, group_col in group_cols.items()
    }
    outputs = Outputs.at(spark, output_dir, "orders-charts")
    written = outputs.write_all(
        {name: partial(chart.of, lines) for name, chart in charts.items()}
    )

    def build_marks(grain: str) -> DataFrame:
        tables = {kind: written[f"{grain}_{kind}"] for kind in group_cols}
        return build_chart_marks(lines, charts[f"{grain}_bar"], tables)

    return outputs.write(
        "marks",
        union_with_label("grain", {grain: build_marks(grain) for grain in measures}),
    )


@releases_stages
def orders_full_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the full analysis of all order lines and return one row per key finding.

    Unparseable dates are reported in a table. With ``strict``, the job fails if there are any.
    """
    data = OrderData(spark, data_dir, checked=True)
    lines, returns = data.lines, data.returns
    outputs = Outputs.at(spark, output_dir, "orders-analysis")
    invalid_dates = quality.unreadable_dates(lines)
    if strict and not outputs.write("unreadable_dates", invalid_dates).isEmpty():
        raise InputError(
            f"Some dates are unreadable; see {outputs.path('unreadable_dates')}."
        )
    lines_with_location = data.lines_with("city", "state_name")
    customer_totals = stage(data.customer_totals("segment", "sales_region"))
    daily_sales = sales.aggregate_daily_sales(lines)
    table_builders = {
        "column_profiles": lambda: quality.profile_inputs(data),
        "unreadable_dates": lambda: invalid_dates,
        "join_audit": lambda: quality.audit_referential_integrity(data),
        "top_places": lambda: sales.rank_places_by_order_value(
            lines_with_location
        ).where(f"rank_no <= {TOP_PLACES}"),
        "profit_boxes": lambda: box_stats(
            drop_nulls(lines, "category"), "profit", ["category"]
        ),
        "return_rates": lambda: sales.return_rates(lines, returns, "category"),
        "return_drilldown": lambda: sales.return_drilldown(
            lines, returns, DRILLDOWN_CATEGORY
        ),
        "monthly_sales": lambda: sales.monthly_sales(daily_sales),
        "monthly_sales_by_category": lambda: sales.aggregate_monthly_category_sales(
            daily_sales
        ),
        "monthly_sales_window": lambda: sales.pivot_monthly_category_sales(daily_sales),
        "fourth_quarters": lambda: quarter_spans(daily_sales, "order_date"),
        "sales_by_region": lambda: sales.aggregate_region_sales(customer_totals),
        "profit_by_segment": lambda: sales.aggregate_segment_profit(customer_totals),
    }
    return _build_findings(outputs.write_all(table_builders))


def _build_findings(tables: dict[str, DataFrame]) -> DataFrame:
    def get_top_ranked(df: DataFrame, label_col: str, amount_col: str) -> DataFrame:
        return df.where("rank_no = 1").selectExpr(
            f"{label_col} AS label", f"{amount_col} AS amount"
        )

    def get_top_place(kind: str) -> DataFrame:
        places = tables["top_places"].where(f"place_kind = '{kind}'")
        return get_top_ranked(places, "place", "average_order_value")

    best_month = head(
        tables["monthly_sales"], 1, [desc_key("total_sales"), "month_start"]
    )
    segments = tables["profit_by_segment"]
    drilldown = tables["return_drilldown"]
    segment_profit = aggregate_where(
        col("segment") == HEADLINE_SEGMENT, "total_profit", "sum"
    )
    findings = {
        "best_month": best_month.selectExpr(
            "date_format(month_start, 'yyyy-MM') AS label", "total_sales AS amount"
        ),
        "most_returned_category": get_top_ranked(
            tables["return_rates"], "category", "return_rate"
        ),
        "most_returned_technology": get_top_ranked(
            drilldown, "sub_category", "return_rate"
        ),
        "top_region": get_top_ranked(
            tables["sales_by_region"], "sales_region", "total_sales"
        ),
        "top_segment": get_top_ranked(segments, "segment", "total_profit"),
        "top_city": get_top_place("city"),
        "top_state": get_top_place("state"),
        "consumer_profit": segments.agg(lit(HEADLINE_SEGMENT), segment_profit).toDF(
            "label", "amount"
        ),
    }
    return union_with_label("finding", findings)


@releases_stages
def monthly_sales_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return sales by month and category, along with each month's total.

    Also writes each year's Q4 date range (October 1 to December 31), which charts shade to mark
    the holiday season.
    """
    daily_sales = sales.aggregate_daily_sales(OrderData(spark, data_dir).lines)
    table_builders = {
        "monthly_sales_by_category": lambda: sales.aggregate_monthly_category_sales(
            daily_sales
        ),
        "fourth_quarters": lambda: quarter_spans(daily_sales, "order_date"),
    }
    written = Outputs.at(spark, output_dir, "monthly-sales").write_all(table_builders)
    return written["monthly_sales_by_category"]


@releases_stages
def orders_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV uploads as typed lines, quarantining invalid records and files with a reason."""
    uploads = ParsedUploads.of(read_table(spark, data_dir, "order_uploads")).staged()
    table_builders = {
        "uploaded_lines": lambda: uploads.accepted().drop("uploaded_at"),
        "quarantined_records": uploads.quarantined_records,
        "refused_files": uploads.refused_files,
    }
    return Outputs.at(spark, output_dir, "orders-ingest").write_all(table_builders)[
        "uploaded_lines"
    ]


@releases_stages
def returns_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the uploads that are returns files and assign each record a validation status.

    The ``order_returns`` output can be used in place of the source table. Invalid records are
    quarantined with a reason, and a report lists each upload's record counts by status.
    """
    files = read_table(spark, data_dir, "order_uploads")
    outputs = Outputs.at(spark, output_dir, "returns-ingest")
    records = outputs.write(
        "records", side_uploads.parse_return_records(files, OrderData(spark, data_dir))
    )
    outputs.write_all(side_uploads.build_return_tables(files, records))
    return records.drop("record")


@releases_stages
def ingest_customer_files(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files at ``path`` as one row per customer, with a ``records`` count.

    Invalid records and files missing a required column are quarantined with a reason. A report
    lists each file's valid and invalid record counts and its null count per column.
    """
    files = read_whole_files(spark, path).selectExpr("path AS file", "text AS csv_text")
    table_builders = side_uploads.build_customer_tables(files)
    return Outputs.at(spark, output_dir, "customers-ingest").write_all(table_builders)[
        "customers"
    ]


@releases_stages
def order_upload_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge uploads into the current lines table, keeping the latest version of each line.

    The first run initializes the table from the source lines; later runs upsert into it.
    """
    table_path = Outputs.at(spark, output_dir, "orders-merge").path("current_lines")
    source_lines = read_table(spark, data_dir, "order_lines")
    files = read_table(spark, data_dir, "order_uploads")
    return apply_uploads(
        open_merged_lines_table(spark, table_path), source_lines, files
    )
