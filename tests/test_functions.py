from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.builders import ARROW_TYPES
from tests.by_hand import number
from tidysheets.functions.arrays import sorted_median
from tidysheets.functions.cells import (
    cast_measure,
    cast_year,
    parse_number,
    round_total,
)
from tidysheets.functions.labels import extract_unit, normalize_text, strip_unit
from tidysheets.functions.measures import (
    cyclic_shift,
    exceeds_tolerance,
    rotate_left,
    sum_non_null,
)
from tidysheets.functions.periods import (
    month_index_to_date,
    month_index,
    month_number,
    month_start,
    period_label,
)
from tidysheets.functions.text import quote


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates a SQL expression for each input value of column `x`."""

    def run(expression: str, data_type: str, values: list) -> list:
        df = spark.createDataFrame(
            pa.table({"x": pa.array(values, ARROW_TYPES[data_type])})
        )
        return [
            value for (value,) in df.repartition(1).selectExpr(expression).collect()
        ]

    return run


def assert_cases(evaluate, expression: str, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(expression, data_type, list(cases)))) == cases


def test_labels_are_split_by_position(evaluate):
    cases = {
        "ÓLEO DIESEL (m3)": ["ÓLEO DIESEL", "m3"],
        "DIESEL (OUTROS) (m3)": ["DIESEL (OUTROS)", "m3"],
        "GLP  (m3)": ["GLP ", "m3"],
        "GLP (kg/l)": ["GLP (", "/l"],
        "GLP 🛢🛢🛢🛢": ["GLP", "🛢🛢"],
        "GLP": ["", "GL"],
        "GL": ["", "G"],
        "": ["", ""],
        None: [None, None],
    }
    assert_cases(
        evaluate, f"array({strip_unit('x')}, {extract_unit('x')})", "string", cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_cells_return_null_in_either_ansi_mode(evaluate, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    years = {
        "2000.7": 2000,
        "2000.0": 2000,
        "-0.9": 0,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "x": None,
    }
    assert_cases(evaluate, cast_year("x"), "string", years)
    assert_cases(
        evaluate, cast_measure("x"), "string", {"1.5": 1.5, "1,5": None, None: None}
    )
    valid_numbers = {"-1.5": -1.5, ".5": 0.5, "2E3": 2000.0, " 12.5 ": 12.5, "5.": 5.0}
    invalid_numbers = [
        "",
        " ",
        "-",
        "1,5",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "\t1",
        "1\n",
        "٣",
        "1 2",
        None,
    ]
    assert_cases(
        evaluate,
        parse_number("x"),
        "string",
        valid_numbers | dict.fromkeys(invalid_numbers),
    )


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789.eE+- ,dfx\t", max_size=6), min_size=40, max_size=80)
)
def test_parse_number_accepts_only_finite_decimals(evaluate, texts):
    assert evaluate(parse_number("x"), "string", texts) == list(map(number, texts))


def test_round_total_rounds_shortest_decimal_repr_half_away_from_zero(evaluate):
    cases = {
        78.12345: 78.123,
        2.0625: 2.063,
        -2.0625: -2.063,
        0.5005: 0.501,
        1e300: 1e300,
        None: None,
    }
    assert_cases(evaluate, round_total("x"), "double", cases)


def test_tolerance_is_one_thousandth_after_rounding_to_six_decimals(evaluate):
    cases = {
        0.001: False,
        0.00100049: False,
        0.0010005: True,
        -0.0010005: True,
        -0.001: False,
        None: None,
    }
    assert_cases(evaluate, exceeds_tolerance("x", "0D"), "double", cases)


def test_sum_non_null_returns_null_when_all_inputs_are_null(evaluate):
    assert_cases(
        evaluate,
        sum_non_null(["x", "CAST(NULL AS DOUBLE)", "x"]),
        "double",
        {1.5: 3.0, 0.0: 0.0, None: None},
    )


def test_month_number_maps_lowercase_portuguese_abbreviations(evaluate):
    cases = {
        "jan": 1,
        "fev": 2,
        "set": 9,
        "out": 10,
        "dez": 12,
        "Jan": None,
        "feb": None,
        None: None,
    }
    assert_cases(evaluate, month_number("x"), "string", cases)


def test_only_month_start_requires_four_digit_year(evaluate):
    cases = {
        2020: date(2020, 3, 1),
        1000: date(1000, 3, 1),
        9999: date(9999, 3, 1),
        999: None,
        10000: None,
        None: None,
    }
    assert_cases(evaluate, month_start("x", "3"), "int", cases)
    assert_cases(
        evaluate,
        period_label("x", "3"),
        "int",
        {2020: "2020-3", 20: "20-3", None: None},
    )


def test_month_index_is_continuous_across_year_boundaries(evaluate):
    cases = {0: date(2020, 12, 1), 1: date(2021, 1, 1), -12: date(2019, 12, 1)}
    assert_cases(
        evaluate, month_index_to_date(f"{month_index('2020', '12')} + x"), "int", cases
    )


def test_shifts_cycle_from_one_to_thirteen(evaluate):
    assert_cases(
        evaluate,
        cyclic_shift("x"),
        "bigint",
        {0: 1, 11: 12, 12: 13, 13: 1, 13 * 2**40 + 1: 2},
    )


def test_rotate_left_wraps_around_and_preserves_nulls(evaluate):
    cases = {0: [1, None, 3], 1: [None, 3, 1], 3: [1, None, 3], -1: [3, 1, None]}
    assert_cases(evaluate, rotate_left("array(1, NULL, 3)", "x", width=3), "int", cases)


def test_median_of_sorted_array(evaluate):
    assert_cases(
        evaluate,
        sorted_median("slice(array(1D, 2D, 7D, 9D), 1, x)"),
        "int",
        {0: None, 1: 1.0, 3: 2.0, 4: 4.5},
    )


def test_quote_preserves_special_characters(evaluate):
    assert evaluate(quote("D'ALVORA \\n %"), "int", [1]) == ["D'ALVORA \\n %"]


def test_normalize_text_ignores_case_accents_and_extra_spaces():
    assert (
        normalize_text("  são   Verídio ")
        == normalize_text("SA\u0303O VERI\u0301DIO")
        == "SAO VERIDIO"
    )
    assert normalize_text("m³\t🛢") == "M³\t🛢"
