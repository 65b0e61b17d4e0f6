import numpy as np
import pytest

from tallyard.operators.profiles import profile_columns
from tallyard.plans.definitions import sql_definition
from tallyard.plans.orders import queries
from tests.compare import assert_same_rows, index_by_key

STATS = ("min", "max", "avg", "median", "stddev_samp")


def is_within_sketch_error(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(2, 0.03 * exact) if exact else 0)


@pytest.mark.usefixtures("either_size")
def test_order_column_profile_matches_duckdb(spark, odd_dir, odd_db):
    expected = []
    for table in ("order_lines", "order_customers", "order_returns"):
        for name, dtype, *_ in odd_db.sql(f"DESCRIBE {table}").fetchall():
            dtype = dtype.lower().replace("varchar", "string")
            stats = ", ".join(
                "NULL" if dtype == "string" else f"{s}({name}::DOUBLE)" for s in STATS
            )
            counts = f"count(*), count(*) - count({name}), count(DISTINCT {name})"
            (metrics,) = odd_db.sql(f"SELECT {counts}, {stats} FROM {table}").fetchall()
            expected.append((table, name, dtype, *metrics))
    profile = queries.order_column_profile(spark, odd_dir).toArrow()
    assert all(profile["description"].to_pylist())
    assert_same_rows(profile.drop_columns("description"), expected)


def test_profile_distinct_count_preserves_bigint_precision(table):
    df = table(
        "id bigint, x double", [(2**62, 0.0), (2**62 + 1, -0.0), (2**63 - 1, None)]
    )
    profile = index_by_key(profile_columns(df), "column_name")
    assert (profile["id"]["distinct_count"], profile["x"]["distinct_count"]) == (3, 1)


def test_profile_of_empty_table_lists_all_columns(table):
    profile = profile_columns(
        table("a string, b int", []), {"a": "A"}, numeric_stats=False
    )
    assert_same_rows(
        profile, [("a", "string", "A", 0, 0, 0), ("b", "int", "", 0, 0, 0)]
    )


def test_approx_profile_is_within_error_bounds(spark, odd_dir, odd_db):
    lines = odd_db.table("order_lines").df()
    profile = index_by_key(
        queries.approx_order_column_profile(spark, odd_dir), "column_name"
    )
    assert list(profile) == list(lines)
    for name, row in profile.items():
        values = lines[name].dropna()
        assert (row["row_count"], row["missing_count"]) == (
            len(lines),
            len(lines) - len(values),
        )
        assert is_within_sketch_error(row["distinct_count"], values.nunique())
        for quartile, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            if values.dtype == object:
                assert row[quartile] is None
            else:
                assert np.mean(values < row[quartile]) <= p + 0.01
                assert np.mean(values <= row[quartile]) >= p - 0.01


def test_approx_period_metrics_are_within_error_bounds(spark, odd_dir, odd_db):
    exact = odd_db.sql(f"""
        SELECT period, count(*), coalesce(sum(sales_amount), 0),
            count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (
            SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all'])
                AS period
            FROM ({sql_definition("dated_lines")}) WHERE order_date IS NOT NULL)
        GROUP BY period""").fetchall()
    actual = index_by_key(queries.approx_monthly_order_kpis(spark, odd_dir), "period")
    assert len(actual) == len(exact)
    for period, line_count, total_sales, customer_count, order_count in exact:
        row = actual[period]
        assert (row["line_count"], row["total_sales"]) == (
            line_count,
            pytest.approx(total_sales),
        )
        assert is_within_sketch_error(row["customer_count"], customer_count)
        assert is_within_sketch_error(row["order_count"], order_count)
