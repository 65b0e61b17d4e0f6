"""Test job outputs, input validation and rerun behaviour."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyard import cli
from tallyard.catalog import all_queries
from tallyard.plans.definitions import sql_definition
from tallyard.plans.orders.explore import ChartBuilder
from tallyard.plans.orders.jobs import orders_dashboard_refresh, orders_full_analysis
from tallyard.plans.orders.kpis import build_metrics_cube
from tallyard.plans.orders.model import OrderData, DashboardFilter
from tallyard.plans.reviews.jobs import review_text_report
from tallyard.sources.tables import InputError
from tests.compare import (
    simulate_large_tables,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
)

# Expected row counts when every input table is empty. Unlisted queries return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "orders_full_analysis": 1,
    "order_join_audit": 2,
    "order_column_profile": 23,
    "approx_order_column_profile": 14,
    "review_table_skim": 4,
    "grocery_dashboard_refresh": 1,
    "shopper_balance_table": 4,
    "spend_summary_table": 13,
    "diet_distance_distribution": 24,
    "league_attendance_report": 2,
}


def test_dashboard_rerun_overwrites_all_outputs(spark, tiny_dir, tmp_path):
    def get_row_counts() -> dict[str, int]:
        exported = sum(len(pd.read_csv(part)) for part in tmp_path.glob("*_csv/*.csv"))
        tables = [path for path in tmp_path.iterdir() if not path.name.endswith("_csv")]
        return {path.name: len(pd.read_parquet(path)) for path in tables} | {
            "export": exported
        }

    west_filter = DashboardFilter(start=date(2016, 1, 1), regions=["West"])
    metrics = orders_dashboard_refresh(spark, tiny_dir, tmp_path, west_filter).first()
    before = get_row_counts()
    assert (before["export"], before["order_totals"]) == (
        metrics.line_count,
        metrics.order_count,
    )
    assert (
        before["sales_by_region"],
        before["first_lines"],
        metrics.first_date.year,
    ) == (1, 5, 2016)

    empty_metrics = orders_dashboard_refresh(
        spark, tiny_dir, tmp_path, DashboardFilter(segments=[])
    ).first()
    assert empty_metrics == (0, None, None, 0, 0, 0, 0, None, "$0", "$0", "—")
    unfiltered = ("filter_choices", "column_summary", "key_metrics")
    assert get_row_counts() == {
        name: count if name in unfiltered else 0 for name, count in before.items()
    }


def test_dashboard_fails_before_writing_on_invalid_input(spark, data_dir_of, tmp_path):
    data_dir = data_dir_of(order_lines=[{"order_date": "2016-01-05"}])
    with pytest.raises(InputError, match="No order date"):
        orders_dashboard_refresh(spark, data_dir, tmp_path)
    returns_path = Path(data_dir) / "order_returns.parquet"
    pd.DataFrame({"other": [1]}).to_parquet(returns_path)
    with pytest.raises(InputError, match="lacks the columns"):
        orders_dashboard_refresh(spark, data_dir, tmp_path)
    # Intentionally corrupt the Parquet file.
    returns_path.write_text("not a table")
    with pytest.raises(InputError, match="Cannot read order_returns"):
        orders_dashboard_refresh(spark, data_dir, tmp_path)
    assert not any(tmp_path.iterdir())


def test_strict_analysis_reports_unparseable_dates_and_fails(
    spark, data_dir_of, tmp_path
):
    data_dir = data_dir_of(
        order_lines=[{"order_date": "1/5/16", "ship_date": "2/30/16"}, {}]
    )
    with pytest.raises(InputError, match="unreadable"):
        orders_full_analysis(spark, data_dir, tmp_path, strict=True)
    assert pd.read_parquet(tmp_path / "unreadable_dates").values.tolist() == [
        ["ship_date", "2/30/16", 1]
    ]


def test_review_report_can_reuse_parsed_reviews(spark, tiny_dir, data_dir_of, tmp_path):
    conn = connect_duckdb(tiny_dir)
    review_text_report(spark, tiny_dir, tmp_path)
    saved_reviews = pd.read_parquet(tmp_path / "reviews")
    assert list(saved_reviews) == [
        "review_id",
        "product_code",
        "user_code",
        "score",
        "review_text",
    ]
    assert len(pd.read_parquet(tmp_path / "sentiment")) == len(saved_reviews)

    word_lists = conn.table("word_lists").arrow().read_all().to_pylist()
    report = review_text_report(
        spark, data_dir_of(word_lists=word_lists), tmp_path, reuse_parsed=True
    )
    assert_same_rows(report, conn.sql(sql_definition("review_text_report")))
    assert len(pd.read_parquet(tmp_path / "topics")) == 15 * 15


def test_falls_back_to_plain_cube_when_max_cells_is_exceeded(spark, tiny_dir):
    with simulate_large_tables(spark):
        cube = build_metrics_cube(
            OrderData(spark, tiny_dir).model(DashboardFilter()), max_cells=1
        )
    assert "collect_set" not in get_executed_plan(cube)
    assert_same_rows(
        cube, connect_duckdb(tiny_dir).sql(sql_definition("order_kpis_by_selection"))
    )


def test_charts_reject_invalid_column_types_and_arguments(spark, tiny_dir):
    charts = ChartBuilder(OrderData(spark, tiny_dir).dated_lines)
    for invalid_call in (
        lambda: charts.bars("quantity", "profit", ["sum"]),
        lambda: charts.bars("category", "ship_mode", ["sum"]),
        lambda: charts.line("category", "profit"),
        lambda: charts.line("order_date", "ship_date"),
        lambda: charts.histogram("order_date"),
        lambda: charts.outliers("profit", "order_date"),
    ):
        with pytest.raises(TypeError, match="must be"):
            invalid_call()
    with pytest.raises(ValueError, match="5 to 100"):
        charts.histogram("profit", 4)
    with pytest.raises(ValueError, match="grain"):
        ChartBuilder(charts.lines, "customer")


def test_jobs_and_queries_handle_empty_tables(spark, data_dir_of):
    data_dir = data_dir_of()
    names = [
        name
        for name, query in all_queries().items()
        if "extracts" not in query.__module__
    ]
    names.remove("orders_dashboard_refresh")
    with pytest.raises(InputError, match="No order date"):
        orders_dashboard_refresh(spark, data_dir)
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda name: len(all_queries()[name](spark, data_dir).collect()), names
        )
    assert {
        name: count for name, count in zip(names, row_counts) if count
    } == EMPTY_INPUT_ROW_COUNTS


def test_cli_import_list_and_run_commands(spark, tmp_path, capsys):
    (tmp_path / "export.txt").write_text("product/productId: P1\nreview/score: 5.0\n")
    cli.main(["import", "review_dump", f"{tmp_path}/export.txt", f"{tmp_path}/data"])
    cli.main(
        ["run", "export_key_counts", f"{tmp_path}/data", "--output", f"{tmp_path}/out"]
    )
    assert "review/score" in capsys.readouterr().out
    assert len(pd.read_parquet(tmp_path / "out" / "export_key_counts")) == 2
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    with pytest.raises(SystemExit):
        cli.main(["run", "export_key_counts", f"{tmp_path}/data", "--regions", "West"])
    assert "takes no selection" in capsys.readouterr().err


def test_chart_filters_lines_before_aggregating_to_orders(
    spark, data_dir_of, tmp_path, capsys
):
    line = {
        "order_id": "A",
        "order_date": "1/5/16",
        "customer_id": "C",
        "category": "Technology",
    }
    data_dir = data_dir_of(
        order_lines=[
            line | {"sales_amount": 1.0},
            line | {"sales_amount": 2.0},
            line | {"sales_amount": 40.0, "category": "Stationery"},
            line | {"sales_amount": 5.0, "order_id": "B"},
        ],
        order_customers=[
            {"customer_id": "C", "segment": "S", "sales_region": "R", "city": "Here"}
        ],
    )
    command = [
        "chart",
        "bar",
        "total_sales",
        data_dir,
        "--grain",
        "order",
        "--aggregation",
        "mean",
    ]
    cli.main(
        [
            *command,
            "--group",
            "city",
            "--output",
            str(tmp_path),
            "--categories",
            "Technology",
        ]
    )
    assert_same_rows(pq.read_table(tmp_path / "order_bar"), [("mean", 1, "Here", 4.0)])
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "needs its group" in capsys.readouterr().err


# Each job's output tables, mapped to the name of their SQL definition (None if there is none).
OUTPUT_TABLES = {
    "orders_full_analysis": {
        "column_profiles": None,
        "unreadable_dates": "unreadable_date_texts",
        "join_audit": "order_join_audit",
        "top_places": None,
        "profit_boxes": "profit_box_by_category",
        "return_rates": "return_rate_by_category",
        "return_drilldown": "technology_return_drilldown",
        "monthly_sales": "monthly_totals",
        "monthly_sales_by_category": "monthly_sales_by_category",
        "monthly_sales_window": "monthly_sales_window_wide",
        "fourth_quarters": "holiday_seasons",
        "sales_by_region": "sales_by_region",
        "profit_by_segment": "profit_by_segment",
    },
    "grocery_dashboard_refresh": {
        "headlines": "grocery_dashboard_refresh",
        "spend_summary": "spend_summary_table",
        "spend_boxes": "spend_by_demographic",
        "shopper_summary": "shopper_balance_table",
        "habits_by_brand": "shopper_habits_by_brand",
        "weekly_traffic": "weekly_traffic_mix",
        **dict.fromkeys(
            ["spend_densities", "spend_violins", "diet_clusters", "cluster_map"]
        ),
        **dict.fromkeys(["cluster_profile", "cluster_demographics"]),
    },
}
