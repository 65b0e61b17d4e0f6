from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, var_pop

from tallyard.operators import aggregates, columns, filters, reshape
from tallyard.sources.tables import read_table
from tests.compare import assert_same_rows, get_executed_plan


def test_selects_columns_by_name_prefix_position_and_type(table):
    df = table("id string, `p.a` int, p_b double, day date", [])
    assert columns.column_names(df, ["day", "absent", "id"]) == ["day", "id"]
    assert columns.column_names(df, prefix="p", exclude=["p_b"]) == ["p.a"]
    assert columns.column_names(df, positions=range(2, 4), kind="date") == ["day"]
    assert columns.select_columns(df, kind="numeric").columns == ["p.a", "p_b"]


def test_rename_columns_allows_swaps_and_rejects_missing_columns(table):
    df = table("a int, b int", [(1, 2)])
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {
        "b": 1,
        "a": 2,
    }
    with pytest.raises(ValueError, match="absent"):
        columns.rename_columns(df, {"absent": "c"})


def test_nullify_map_and_cast_columns(table):
    df = table("id int, a string, b string", [(1, "NULL", "5.0"), (2, "null", "five")])
    assert_same_rows(
        columns.nullify(df, ["NULL"]), [(1, None, "5.0"), (2, "null", "five")]
    )
    assert_same_rows(
        columns.map_columns(df, ["b"], length, keep=["id"]), [(1, 3), (2, 4)]
    )
    for dtype in ("double", "int"):
        assert_same_rows(
            columns.cast_columns(df, {"b": dtype}).drop("a"), [(1, 5), (2, None)]
        )


def test_ordered_category_assigns_labels_and_ordinals(table):
    df = table("size string", [("l",), ("xl",)])
    ordered = columns.ordered_category(
        df, "size", ["s", "l"], "size_no", ["small", "large"]
    )
    assert_same_rows(ordered, [("large", 2), (None, None)])


def test_strict_date_parsing_rejects_invalid_dates_but_allows_null(table):
    parsed = columns.parse_dates(
        table("d string", [("1/2/03",), (None,)]), ["d"], strict=True
    )
    assert_same_rows(parsed, [(date(2003, 1, 2),), (None,)])
    with pytest.raises(PySparkException, match="2/30/16"):
        columns.parse_dates(
            table("d string", [("2/30/16",)]), ["d"], strict=True
        ).collect()


def test_date_filters_include_entire_end_day_or_month(table):
    rows = [
        (1, datetime(2016, 11, 30)),
        (2, datetime(2016, 12, 1)),
        (3, datetime(2016, 12, 15, 23)),
    ]
    df = table(
        "id int, t timestamp_ntz", [*rows, (4, datetime(2016, 12, 31, 23)), (5, None)]
    )

    def get_matching_ids(*bounds):
        return sorted(
            row.id for row in filters.filter_dates(df, "t", *bounds).collect()
        )

    assert get_matching_ids(date(2016, 11, 30), date(2016, 12, 15)) == [1, 2, 3]
    assert get_matching_ids(date(2016, 11, 2), date(2016, 12, 1), "month") == [2, 3, 4]
    assert get_matching_ids(None, None) == [1, 2, 3, 4]


def test_facet_filter_drops_nulls_and_returns_no_rows_for_empty_selection(table):
    df = table("a string", [("x",), ("y",), (None,)])
    counts = [
        filters.filter_facets(df, {"a": values}).count() for values in (None, ["x"], [])
    ]
    assert counts == [2, 1, 0]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    matches = read_table(spark, tiny_dir, "league_matches")
    recent = filters.filter_dates(
        matches, "match_date", date(2020, 1, 15), None, "month"
    )
    plan = get_executed_plan(recent.select("attendance"))
    assert "GreaterThanOrEqual(match_date,2020-02-01)" in plan
    assert "struct<match_date:date,attendance:bigint>" in plan


@pytest.mark.usefixtures("either_size")
def test_trim_outliers_at_stddev_boundary(table):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 3.0),
        ("a", None),
        (None, 7.0),
        *[("flat", 0.1)] * 3,
    ]
    df = table("g string, x double", rows)
    assert_same_rows(
        filters.trim_outliers(df, "x", 1, ["g"], strict=True), [("a", 2.0)]
    )
    non_strict = filters.trim_outliers(df, "x", 0.5, ["g"], side="upper")
    assert_same_rows(
        non_strict, [row for row in rows if row not in (("a", 3.0), ("a", None))]
    )


def test_pivot_longer_and_wider_round_trip(table):
    wide = table("id int, y_1 double, `y_2.5` double", [(1, 1.0, None), (2, 3.0, 4.0)])
    long = reshape.pivot_longer(
        wide, ["y_1", "y_2.5"], "year", "gdp", strip_prefix="y_"
    )
    assert_same_rows(
        long, [(1, "1", 1.0), (1, "2.5", None), (2, "1", 3.0), (2, "2.5", 4.0)]
    )
    levels = {"1": "y_1", "2.5": "y_2.5"}
    assert_same_rows(reshape.pivot_wider(long, ["id"], "year", "gdp", levels), wide)
    filled = reshape.pivot_wider(long, ["id"], "year", "gdp", {"9": "y_9"}, fill=0.0)
    assert_same_rows(filled, [(1, 0.0), (2, 0.0)])
    with pytest.raises(PySparkException, match="Several rows"):
        reshape.pivot_wider(long.union(long), ["id"], "year", "gdp", levels).collect()


def test_splits_strings_and_unnests_arrays(table):
    df = table("id int, t string", [(1, "a;\t;b ;c"), (2, "z"), (3, None)])
    assert_same_rows(
        reshape.split_to_rows(df, "t", ";"),
        [(1, "a", 1), (1, "b", 3), (1, "c", 4), (2, "z", 1)],
    )
    assert_same_rows(
        reshape.split_to_columns(df, "t", ["head", "rest"], ";"),
        [(1, "a", "\t;b ;c"), (2, "z", None), (3, None, None)],
    )
    arrays_df = table("id int, a array<int>, b array<string>", [(1, [1, 2], ["x"])])
    assert_same_rows(reshape.unnest(arrays_df, ["a", "b"]), [(1, 1, "x"), (1, 2, None)])


@pytest.mark.parametrize("extra", [[], ["median"]])
def test_all_null_group_sums_to_zero(table, extra):
    df = table("g string, x double", [("a", 1.0), ("a", 4.0), ("a", None), ("b", None)])
    stats = aggregates.aggregate_by(
        df, ["g"], "x", ["sum", "count", "mean", "max", *extra]
    )
    assert_same_rows(stats.drop(*extra), [("a", 5, 2, 2.5, 4), ("b", 0, 0, None, None)])


def test_accepts_custom_aggregates_and_rejects_unsupported_ones(table):
    df = table("a int, b int", [(1, 10), (4, 30)])
    ranges = aggregates.aggregate_columns(df, ["a", "b"], lambda x: F.max(x) - F.min(x))
    assert_same_rows(ranges, [(3, 20)])
    assert_same_rows(
        aggregates.aggregate_by(df, [], "a", ["sum"], var=var_pop), [(5, 2.25)]
    )
    with pytest.raises(ValueError, match="median"):
        aggregates.aggregate_by(df, [], "a", ["median"], var=var_pop)
    with pytest.raises(ValueError, match="mode"):
        aggregates.aggregate_by(df, [], "a", ["mode"])


def test_roll_up_takes_first_non_null_value_per_column(table):
    rows = [
        ("o", 3, "late", "z", 0.1),
        ("o", 1, None, "x", 0.2),
        ("o", 2, "early", None, None),
    ]
    df = table(
        "k string, n int, a string, b string, x double",
        [*rows, (None, 4, "a", "b", 1.0)],
    )
    orders = aggregates.roll_up_by_key(
        df, "k", "n", firsts=["a", "b"], sums={"total": "x"}
    )
    assert orders.collect() == [("o", "early", "x", 0.3, 3)]
