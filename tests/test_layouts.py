"""Tests for sheet layouts with non-monthly periods. All sheets and their rotations are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from tests.builders import make_cache_parts, make_df, make_workbook, zip_parts
from tests.compare import assert_same_rows, to_tuples
from tidysheets.model import DIESEL, IDENTIFIERS, MARKET_KEY, MONTHLY, OIL, Layout
from tidysheets.operators.layers import to_gold, to_silver
from tidysheets.operators.repair import sheet_rows_with_ordinal, to_bronze
from tidysheets.plans.periods import load_periods, periods_table, to_periods
from tidysheets.sources.inputs import read_input

QUARTERLY_LAYOUT = Layout(
    identifiers=("place", "fuel", "fiscal_year"),
    periods=("q1", "q2", "q3", "q4"),
    total="whole_year",
    label="fuel",
    year="fiscal_year",
    state="place",
    headers=(
        "UF",
        "PRODUTO",
        "EXERCÍCIO",
        "1º tri",
        "2º tri",
        "3º tri",
        "4º tri",
        "SOMA",
    ),
)

# Both rows are rotations of 10, 20, null and 40, with a total of 70. The diesel row follows the single oil row.
OIL_CELLS = ["ARUVÉ", "GÁS (m3)", "2020", "70", "10", "20", "n/d", "40"]
DIESEL_CELLS = ["ARUVÉ", "S10 (m3)", "20", "40", "70", "10", "20", None]


def make_quarterly_df(spark, input_kind: str):
    if input_kind == "workbooks":
        parts = make_cache_parts(1, [OIL_CELLS], QUARTERLY_LAYOUT.headers)
        parts |= make_cache_parts(
            2, [DIESEL_CELLS[::-1]], QUARTERLY_LAYOUT.headers[::-1]
        )
        return make_df(
            spark,
            "workbooks",
            [make_workbook(1, zip_parts(parts)), make_workbook(2, None)],
        )
    rows = [
        (1, OIL.sheet, 0, *OIL_CELLS),
        (1, OIL.sheet, 0, *OIL_CELLS),
        (1, DIESEL.sheet, 0, *DIESEL_CELLS),
    ]
    cell_schema = ", ".join(f"{name} string" for name in QUARTERLY_LAYOUT.columns)
    return spark.createDataFrame(
        rows, f"workbook_id bigint, sheet_name string, row_idx bigint, {cell_schema}"
    )


@pytest.mark.parametrize("kind", ["workbooks", "sheets"])
def test_quarterly_layout_is_repaired_and_unpivoted(spark, lake, kind):
    load_periods(make_quarterly_df(spark, kind), lake, QUARTERLY_LAYOUT)
    key = ("GÁS", "m3", "ARUVÉ", 2020)
    assert_same_rows(
        periods_table(lake, OIL).read(),
        [
            (1, 0, 1, 1, *key, date(2020, 1, 1), 70.0, 10.0, 70.0),
            (1, 0, 2, 1, *key, date(2020, 4, 1), 10.0, 20.0, 70.0),
            (1, 0, 3, 1, *key, date(2020, 7, 1), 20.0, None, 70.0),
            (1, 0, 4, 1, *key, date(2020, 10, 1), None, 40.0, 70.0),
        ],
    )
    assert_same_rows(
        periods_table(lake, DIESEL)
        .read()
        .select("period", "shift", "period_start", "volume"),
        [
            (1, 2, None, 10.0),
            (2, 2, None, 20.0),
            (3, 2, None, None),
            (4, 2, None, 40.0),
        ],
    )


@pytest.mark.parametrize("count", [1, 5, 52])
def test_rotation_width_follows_period_count(spark, count):
    layout = Layout(IDENTIFIERS, [f"p{i}" for i in range(count)], "whole")
    rows = []
    cells = [float(i) for i in range(1, count + 2)]
    for row_idx in range(60):
        cells = [cells[-1], *cells[:-1]]
        rows.append((1, OIL.sheet, row_idx, "GÁS (m3)", "2020", "SUL", "ARUVÉ", *cells))
    sheets_df = spark.createDataFrame(
        rows, ["workbook_id", "sheet_name", "row_idx", *layout.columns]
    )
    periods_df = to_periods(
        sheet_rows_with_ordinal(sheets_df, OIL, layout=layout), layout
    )
    checks = (
        "count(*)",
        f"bool_and(volume = period AND total = {count + 1})",
        "count(period_start)",
    )
    assert to_tuples(periods_df.selectExpr(*checks)) == [
        (60 * count, True, 60 if count == 1 else 0)
    ]


def test_monthly_layout_matches_gold(spark, awkward_dir):
    sheets_df = read_input(spark, awkward_dir, "sheet_rows")
    assert_same_rows(
        to_periods(sheet_rows_with_ordinal(sheets_df, DIESEL), MONTHLY).select(
            *MARKET_KEY, "volume", "period_start", "year"
        ),
        to_gold(to_silver(to_bronze(sheets_df, DIESEL))).drop("created_at"),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"periods": ()},
        {"total": "Q1"},
        {"total": "a b"},
        {"year": "ano"},
        {"headers": ("UF",)},
        {"first_months": (1,)},
    ],
)
def test_invalid_layout_is_rejected(change):
    with pytest.raises(ValueError):
        replace(QUARTERLY_LAYOUT, **change)
