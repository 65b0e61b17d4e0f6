"""Check every orders analysis and grocery dashboard table against hand-computed rows."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyard.plans.grocery.jobs import grocery_dashboard_refresh
from tallyard.plans.orders.jobs import orders_full_analysis
from tests import brute_force
from tests.compare import assert_same_rows


def make_records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def assert_output_matches(
    path: Path, expected: list[dict], **allowed_values: list
) -> None:
    """Assert that the expected columns match after filtering rows by ``allowed_values``."""
    filters = [(name, "in", values) for name, values in allowed_values.items()] or None
    assert_same_rows(
        pq.read_table(path, columns=list(expected[0]), filters=filters), expected
    )


ORDER_LINES = make_records(
    "order_id order_date customer_id category sub_category sales_amount profit",
    ("o1", "7/5/16", "A", "Technology", "Phones", 100, 10),
    ("o1", "7/5/16", "A", "Furnishing", "Chairs", 50, -5),
    ("o2", "11/2/16", "A", "Technology", "Phones", 300, 30),
    ("o3", "8/1/17", "B", "Technology", "Printers", 200, 50),
    ("o4", "2/30/16", "unknown", "Stationery", "Paper", 40, 4),
)
CUSTOMERS = make_records(
    "customer_id segment sales_region city state_name",
    *[("A", "Consumer", "West", "Avon", "Utah")] * 2,
    ("B", "Corporate", "East", "Bath", "Ohio"),
)
RETURNS = make_records("order_id returned", ("o1", "Yes"), ("o1", "Yes"), ("o9", "Yes"))
JULY = date(2016, 7, 1)
NOVEMBER = date(2016, 11, 1)
NEXT_AUGUST = date(2017, 8, 1)

ANALYSIS_TABLES = {
    "unreadable_dates": make_records(
        "column_name date_text line_count", ("order_date", "2/30/16", 1)
    ),
    "join_audit": make_records(
        "link left_keys repeated_right_keys unmatched_left_rows unmatched_right_keys joined_rows",
        ("customers", 3, 1, 1, 0, 8),
        ("returns", 4, 1, 3, 1, 7),
    ),
    "monthly_sales": make_records(
        "month_start total_sales", (JULY, 150), (NOVEMBER, 300), (NEXT_AUGUST, 200)
    ),
    "monthly_sales_by_category": make_records(
        "month_start category total_sales month_sales in_q4",
        (JULY, "Furnishing", 50, 150, False),
        (JULY, "Technology", 100, 150, False),
        (NOVEMBER, "Technology", 300, 300, True),
        (NEXT_AUGUST, "Technology", 200, 200, False),
    ),
    "monthly_sales_window": make_records(
        "month_start furnishing stationery technology",
        (JULY, 50, None, 100),
        (NOVEMBER, None, None, 300),
    ),
    "fourth_quarters": make_records(
        "span_start span_end",
        (date(2016, 10, 1), date(2016, 12, 31)),
        (date(2017, 10, 1), date(2017, 12, 31)),
    ),
    "profit_boxes": make_records(
        "category n whisker_low q1 median q3 whisker_high",
        ("Furnishing", 1, -5, -5, -5, -5, -5),
        ("Stationery", 1, 4, 4, 4, 4, 4),
        ("Technology", 3, 10, 20, 30, 40, 50),
    ),
    "return_rates": make_records(
        "rank_no category order_count returned_orders return_rate",
        (1, "Furnishing", 1, 1, 1),
        (2, "Technology", 3, 1, 1 / 3),
        (3, "Stationery", 1, 0, 0),
    ),
    "return_drilldown": make_records(
        "rank_no sub_category order_count returned_orders rate_label",
        (1, "Phones", 2, 1, "50.0%"),
        (2, "Printers", 1, 0, "0.0%"),
    ),
    "sales_by_region": make_records(
        "rank_no sales_region total_sales", (1, "West", 450), (2, "East", 200)
    ),
    "profit_by_segment": make_records(
        "rank_no segment line_count total_profit",
        (1, "Corporate", 1, 50),
        (2, "Consumer", 3, 35),
    ),
    "top_places": make_records(
        "place_kind rank_no place order_count average_order_value",
        ("city", 1, "Avon", 2, 225),
        ("city", 2, "Bath", 1, 200),
        ("state", 1, "Utah", 2, 225),
        ("state", 2, "Ohio", 1, 200),
    ),
}

# Shoppers a and b have the same spend shares by category; c has the shares reversed.
SPEND = make_records(
    "cust_id purch_beef purch_veg", ("a", 30, 10), ("b", 60, 20), ("c", 30, 90)
)
VISITS = make_records(
    "cust_id week_no brand gender age_bins educ income_level kids visits",
    ("a", 1.0, "x", "female", "18-29", "HS", "low", 0, 2),
    ("a", 1.5, "x", "female", "18-29", "HS", "low", 0, 2),
    ("b", 1.0, "x", "female", "30-39", "HS", "high", 4, 4),
    ("c", 1.0, "y", "male", "unlisted", "College", "high", 5, 6),
)
DASHBOARD_TABLES = {
    "headlines": make_records(
        "customer_count matched_count visit_rows week_count mean_total_spend top_categories",
        (3, 3, 4, 1, 80, ["beef", "veg"]),
    ),
    "spend_boxes": make_records(
        "dimension level level_no n q1 median",
        ("income_level", "low", 1, 1, 40, 40),
        ("income_level", "high", 4, 2, 90, 100),
        ("gender", "female", None, 2, 50, 60),
        ("gender", "male", None, 1, 120, 120),
        ("age_bins", "18-29", 1, 1, 40, 40),
        ("age_bins", "30-39", 2, 1, 80, 80),
        ("educ", "HS", 3, 2, 50, 60),
        ("educ", "College", 5, 1, 120, 120),
    ),
    "habits_by_brand": make_records(
        "measure brand n median",
        ("visits", "x", 2, 3),
        ("visits", "y", 1, 6),
        ("kids", "x", 2, 2),
        ("kids", "y", 1, 5),
    ),
}


@pytest.fixture(scope="module")
def analysis(spark, data_dir_of, tmp_path_factory) -> Path:
    """Return the output directory after a second run, which must fully overwrite the first."""
    output_dir = tmp_path_factory.mktemp("analysis")
    for lines in (ORDER_LINES[2:], ORDER_LINES):
        data_dir = data_dir_of(
            order_lines=lines, order_customers=CUSTOMERS, order_returns=RETURNS
        )
        orders_full_analysis(spark, data_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def dashboard(spark, data_dir_of, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("dashboard")
    data_dir = data_dir_of(shopper_spend=SPEND, shopper_visits=VISITS)
    grocery_dashboard_refresh(spark, data_dir, output_dir)
    return output_dir


@pytest.mark.parametrize("name", ANALYSIS_TABLES)
def test_analysis_table(analysis, name):
    assert_output_matches(analysis / name, ANALYSIS_TABLES[name])


def test_analysis_profiles_raw_input_tables(analysis):
    expected = make_records(
        "table_name column_name row_count missing_count distinct_count mean median",
        ("order_lines", "sales_amount", 5, 0, 5, 138, 100),
        ("order_lines", "ship_mode", 5, 5, 0, None, None),
        ("order_customers", "city", 3, 0, 2, None, None),
        ("order_returns", "returned", 3, 0, 1, None, None),
    )
    column_names = [row["column_name"] for row in expected]
    assert_output_matches(
        analysis / "column_profiles", expected, column_name=column_names
    )


@pytest.mark.parametrize("name", DASHBOARD_TABLES)
def test_dashboard_table(dashboard, name):
    assert_output_matches(dashboard / name, DASHBOARD_TABLES[name])


def test_dashboard_spend_shopper_and_traffic_summaries(dashboard):
    spend = make_records(
        "category n missing_count mean sd range_label",
        ("beef", 3, 0, 40, 300**0.5, "[30-60]"),
        ("veg", 3, 0, 40, 1900**0.5, "[10-90]"),
        ("fruit", 0, 3, None, None, None),
    )
    assert_output_matches(
        dashboard / "spend_summary", spend, category=["beef", "veg", "fruit"]
    )
    shoppers = make_records(
        "variable level level_no n percent mean",
        ("kids", "", None, 3, None, 3),
        ("age_bins", "18-29", 1, 1, 100 / 3, None),
        ("age_bins", "30-39", 2, 1, 100 / 3, None),
    )
    assert_output_matches(
        dashboard / "shopper_summary", shoppers, variable=["kids", "age_bins"]
    )
    traffic = make_records(
        "week_no level visit_rows share",
        (1, "x", 2, 2 / 3),
        (1, "y", 1, 1 / 3),
        (1.5, "x", 1, 1),
    )
    assert_output_matches(dashboard / "weekly_traffic", traffic, dimension=["brand"])


@pytest.mark.parametrize(
    ("name", "key", "amounts"),
    [
        ("spend_densities", "category", {"veg": [10, 20]}),
        (
            "spend_violins",
            "level",
            {"high": [80, 120], "female": [40, 80], "HS": [40, 80]},
        ),
    ],
)
def test_dashboard_density_curves(dashboard, name, key, amounts):
    curves = pd.read_parquet(dashboard / name).groupby(key)
    assert set(curves.groups) == set(amounts)
    for group, curve in curves:
        assert [curve.x.min(), curve.x.max()] == amounts[group]
        expected = brute_force.density(
            np.array(amounts[group], float), curve.x.to_numpy()
        )
        np.testing.assert_allclose(curve.density, expected, rtol=1e-6)


def test_dashboard_diet_clusters(dashboard):
    labels = (
        pd.read_parquet(dashboard / "diet_clusters").set_index("cust_id").diet_cluster
    )
    cluster_a, cluster_b, cluster_c = labels[["a", "b", "c"]].tolist()
    assert cluster_a == cluster_b != cluster_c and len(labels) == 3
    projection = pd.read_parquet(dashboard / "cluster_map").sort_values("cust_id")
    np.testing.assert_allclose(projection.pc1**2, [2 / 3, 2 / 3, 8 / 3])
    profile = make_records(
        "diet_cluster shoppers mean_share z",
        (cluster_a, 2, 0.75, 0.5**0.5),
        (cluster_c, 1, 0.25, -(0.5**0.5)),
    )
    assert_output_matches(dashboard / "cluster_profile", profile, category=["beef"])
    demographics = make_records(
        "diet_cluster level n percent",
        (cluster_a, "low", 1, 50),
        (cluster_a, "high", 1, 50),
        (cluster_c, "high", 1, 100),
    )
    assert_output_matches(
        dashboard / "cluster_demographics", demographics, variable=["income_level"]
    )
