import math
from datetime import date

import pytest
from pyspark.sql.functions import expr, length, lit, size

from tallyard.functions import categories, dates, numbers, strings, text
from tallyard.functions.names import column, sql_string_literal
from tests.brute_force import compute_t_p_value


@pytest.fixture
def evaluate(table):
    def evaluate_expression(expression, values, data_type="string"):
        return [
            row[0]
            for row in table(f"x {data_type}", [(v,) for v in values])
            .select(expression)
            .collect()
        ]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, cases: dict, data_type="string"):
        assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases

    return assert_cases


def test_special_characters_in_column_names_and_literals_are_escaped(table):
    df = table("x int", [(1,)]).toDF("2023\n`rank`.x")
    assert df.select(
        column(df.columns[0]), expr(sql_string_literal("it's \\n"))
    ).first() == (1, "it's \\n")


def test_parse_short_date_pivots_at_1969_and_returns_null_for_invalid_input(check):
    valid = {
        "3/7/16": date(2016, 3, 7),
        "03/07/16": date(2016, 3, 7),
        "12/31/68": date(2068, 12, 31),
        "1/1/69": date(1969, 1, 1),
        "2/29/00": date(2000, 2, 29),
    }
    invalid = [
        "2/30/16",
        "2/29/69",
        "13/1/16",
        "0/1/16",
        "1/5/2016",
        "1/5/6",
        "001/5/16",
    ]
    invalid += [" 1/5/16", "1/5/16\n", "+1/5/16", "1-5-16", "", None]
    check(dates.parse_short_date("x"), valid | dict.fromkeys(invalid))


def test_number_parsing_accepts_only_plain_decimal_notation(check):
    invalid = dict.fromkeys(
        ["1e5", "NaN", "12d", "1.", ".5", "+1", "1 ", "1\n", "12[3]", "", None]
    )
    check(strings.parse_number("x"), {"1,234.5": 1234.5, "-7": -7.0} | invalid)
    check(
        strings.parse_integer("x"),
        {"-007": -7, str(2**63): None, "1.0": None} | invalid,
    )


def test_invalid_utf8_is_read_as_latin1(check):
    check(
        strings.decode_text("x"),
        {"café".encode(): "café", b"caf\xe9": "café"},
        "binary",
    )


def test_string_splitting_and_stripping(check):
    check(
        strings.first_field("x"),
        {"\u00a0Aber, NY, US": "Aber", "Aber\n": "Aber", ",x": ""},
    )
    check(
        strings.strip_literals("x", ["Women", "Ladies"]),
        {"A LadWomenies\t": "A", "women": "women"},
    )
    key, value = strings.split_key_value("x", r"review/\w+")
    check(key, {"review/text: a: b": "review/text", "see review/text: a": None})
    check(
        value,
        {"review/text: a: b": " a: b", "see review/text: a": "see review/text: a"},
    )


def test_categorical_levels_and_case_labels(check):
    check(
        categories.level_index("x", ["low", "high"]),
        {"high": 2, "High": None, None: None},
    )
    check(
        categories.restrict_to_levels("x", ["a", "b"], ["A", "B"]),
        {"b": "B", "c": None},
    )
    sign = categories.label_cases({"positive": column("x") > 0}, default="negative")
    check(sign, {1: "positive", 0: "negative", None: None}, "int")


def test_cleaning_steps_run_in_order(check):
    cases = {
        " One<br />Two\n": "onetwo",
        "1,200.50 or 3, 4..5": " or , ..",
        "a <b\nc> d < e": "a  d < e",
        "<1>x": "x",
        "ΟΔΟΣ İ": "οδος i\u0307",
        "": "",
        None: None,
    }
    check(text.clean_text("x"), cases)
    check(text.clean_text("x", keep_apart=True), {"one<br />two": "one two"})
    check(text.strip_markup("x"), {"I <3 it<br/>:>": "I <3 it :>"})


def test_word_count_supports_unicode(check):
    check(
        text.word_count("x"),
        {"don't <b>": 3, "cafe\u0301 好 _ ٣ ½": 4, "": 0, None: None},
    )


def test_regex_patterns_handle_long_repetitive_input(evaluate):
    n = 300_000
    texts = ["<" * n, "1," * n + "1", "a." * n + "a"]
    assert evaluate(length(text.clean_text("x")), texts) == [n, 0, 2 * n + 1]
    assert evaluate(size(text.find_all("x", text.TOKEN)), texts) == [0, n + 1, 1]
    assert evaluate(size(text.find_all("x", text.BARE_TOKEN)), texts) == [0, 1, 1]


@pytest.mark.parametrize("freedom", [5, 30, 10_000])
def test_student_t_matches_numerical_integration(evaluate, freedom):
    p_values = evaluate(
        numbers.t_two_sided_p_value("x", lit(freedom)), [0.0, -1.3, 4.0, None], "double"
    )
    assert p_values[:3] == pytest.approx(
        [compute_t_p_value(t, freedom) for t in (0, 1.3, 4)], rel=1e-6
    )
    assert p_values[3] is None
    (critical_value,) = evaluate(numbers.t_critical_95("x"), [freedom], "int")
    assert math.isclose(compute_t_p_value(critical_value, freedom), 0.05, rel_tol=1e-3)
