"""Tests for the column expression helpers."""

import math
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, lit

from airtally.functions import labels, measures, parsing, predicates
from tests.builders import make_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def assert_maps_to_expected(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_parse_decimal_comma_accepts_sign_exponent_and_padding(spark):
    cases = {
        "1,5": 1.5,
        "1.5": 1.5,
        " 17,25 ": 17.25,
        "+,5": 0.5,
        "5.": 5.0,
        "-1,2E-03": -0.0012,
    }
    assert_maps_to_expected(spark, parsing.parse_decimal_comma, cases)


def test_parse_decimal_comma_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "",
        " ",
        ".",
        "abc",
        "1 234,5",
        "1,234,5",
        "12d",
        "1f",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
    ]
    assert set(
        evaluate(
            spark, parsing.parse_decimal_comma, [*invalid_inputs, "\t1", "1\n", "٣"]
        )
    ) == {None}


@few_examples
@given(
    texts=st.lists(st.text("0123456789.+-eE d", max_size=5), min_size=100, max_size=200)
)
def test_parse_number_matches_python_float(spark, texts):
    def parse_finite_float(text):
        try:
            return number if math.isfinite(number := float(text)) else None
        except ValueError:
            return None

    assert evaluate(spark, parsing.parse_number, texts) == [
        parse_finite_float(text) for text in texts
    ]


def test_parse_year_truncates_decimals_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "2020": 2020,
        "2020.0": 2020,
        " 2020.9 ": 2020,
        "-1.5": -1,
        "2147483647": 2**31 - 1,
    }
    invalid_cases = dict.fromkeys(
        ["2018,0", "1d", "", "2019-2020", "2147483648", "1e999"]
    )
    assert_maps_to_expected(spark, parsing.parse_year, valid_cases | invalid_cases)


def test_count_fields_ignores_quoted_separators(spark):
    cases = {
        "": 0,
        "  ": 0,
        "a": 1,
        ";": 2,
        'a;"b;c";d': 3,
        '"a"";""b";': 2,
        '"' + ";" * 9**5: 1,
    }
    assert_maps_to_expected(spark, lambda line: parsing.count_fields(line, ";"), cases)


def test_only_finite_positive_values_are_reportable(spark):
    values = [1e-300, 0.0, -1.0, math.inf, -math.inf, math.nan]
    assert (
        evaluate(spark, predicates.is_reportable, values, "double")
        == [True] + [False] * 5
    )


@few_examples
@given(grams=st.lists(st.integers(-(10**15), 10**15), min_size=1, max_size=200))
def test_exact_sum_matches_integer_arithmetic(spark, grams):
    values = [amount / 1e6 for amount in grams]
    assert evaluate(spark, measures.exact_sum, values, "double") == [
        sum(grams) * measures.GRAM
    ]


def test_exact_sum_supports_gram_totals_beyond_int64(spark):
    total = evaluate(spark, measures.exact_sum, [4e15, 4e15 + 0.5, 0.000001], "double")
    assert total == [Decimal("8000000000000000.500001")]


def test_exact_sum_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        evaluate(spark, measures.exact_sum, [1e300], "double")


def test_rounding_matches_numpy(spark):
    values = [0.125, 1.015, 0.545, 0.575, *(tie / 1000 for tie in range(5, 3000, 10))]
    rounded = evaluate(spark, lambda x: measures.round_scaled(x, 2), values, "double")
    assert rounded[:4] == [0.12, 1.01, 0.55, 0.57]
    assert rounded == list(np.round(values, 2))


def test_rounding_does_not_return_negative_zero(spark):
    (rounded,) = evaluate(
        spark, lambda x: measures.round_scaled(x, 1), [-0.01], "double"
    )
    assert math.copysign(1, rounded) == 1


def test_percent_change_is_zero_for_non_positive_base(spark):
    cases = {2.0: 50.0, 6.0: -50.0, 0.0: 0.0, -1.0: 0.0}
    assert_maps_to_expected(
        spark, lambda base: measures.percent_change(lit(3), base), cases, "double"
    )


def test_trend_label_matches_sign_of_change(spark):
    cases = {0.01: "Рост", -0.01: "Спад", 0.0: "Без изменений"}
    assert_maps_to_expected(spark, measures.trend_label, cases, "double")


@pytest.mark.parametrize(
    "label, expected",
    [
        (labels.substance_label_full, ["X", "X", "a", "X (a, b)", "X (a, b, c)"]),
        (labels.substance_label_short, ["X", "X", "a", "X (a, b)", "X (a, b...)"]),
        (
            labels.code_label,
            [*["X - (без расшифровки)"] * 2, "X - a", "X - a; b", "X - a; b..."],
        ),
    ],
)
def test_formats_labels_for_zero_one_and_multiple_names(spark, label, expected):
    name_lists = [None, [], ["a"], ["a", "b"], ["a", "b", "c"]]
    assert (
        evaluate(spark, partial(label, lit("X")), name_lists, "array<string>")
        == expected
    )


def test_section_key_is_prefix_before_first_title_separator(spark):
    assert_maps_to_expected(
        spark, labels.section_key, {"1 - Totals - all": "1", "1-2": "1-2"}
    )


def test_formats_kilotonnes_and_signed_percentages(spark):
    amounts = {1234.54: "1,234.5 тыс. тонн", 0.25: "0.2 тыс. тонн", None: None}
    assert_maps_to_expected(spark, labels.kilotonnes_text, amounts, "double")
    changes = {12.5: "+12.5%", -62.5: "-62.5%", 0.0: "+0.0%", None: None}
    assert_maps_to_expected(spark, labels.signed_percent_text, changes, "double")
