"""Tests for the jobs that write tables, using small inputs with hand-computed results."""

from datetime import date

import pytest

from tests.builders import VALID_MEASURES, MONTHLY_VOLUMES, make_revision, row, sheet
from tests.compare import assert_same_rows
from tidysheets.model import DIESEL, OIL

MARKET_KEY = ("GÁS", "m3", "ARUVÉ")
VALID_ROW = ("GÁS (m3)", 2020.0, "SUL", "ARUVÉ", *VALID_MEASURES)
INVALID_YEAR_ROW = row(7) | {"ano": 3e10}


def test_silver_splits_label_and_rounds_only_total(run):
    input_row = row(2.0625, combustivel="DIESEL (OUTROS) (m3)") | {"ano": 2020.9}
    assert_same_rows(
        run("silver_diesel_load", bronze_diesel=[input_row] * 2),
        [
            (
                2.0625,
                *[None] * 11,
                2.063,
                "DIESEL (OUTROS)",
                "m3",
                2020,
                "ARUVÉ",
                "SUL",
                1,
            )
        ]
        * 2,
    )


@pytest.mark.parametrize(
    "name, table",
    [("gold_oil_load", "bronze_oil"), ("gold_diesel_load", "bronze_diesel")],
)
def test_gold_unpivots_to_twelve_rows_including_null_months_and_invalid_years(
    run, name, table
):
    dated = [
        (*MARKET_KEY, 5.0 if month == 2 else None, date(2020, month, 1), 2020)
        for month in range(1, 13)
    ]
    undated = [(*MARKET_KEY, 7.0, None, None), *[(*MARKET_KEY, None, None, None)] * 11]
    assert_same_rows(
        run(name, **{table: [row(None, 5), INVALID_YEAR_ROW]}).drop("created_at"),
        dated + undated,
    )


def test_every_stored_year_is_audited_and_queryable_by_table_name(run):
    tables = {
        "bronze_oil": [row(None, 1, 2, vol_total=9.0), row()],
        "bronze_diesel": [INVALID_YEAR_ROW],
    }
    assert_same_rows(
        run("layer_totals_audit", **tables),
        [
            (OIL.name, 2020, 2, 2, 24, 3.0, 3.0, 3.0, 9.0),
            (DIESEL.name, None, 1, 1, 12, 7.0, 7.0, 7.0, 7.0),
        ],
    )
    assert_same_rows(
        run("register_gold_tables", **tables),
        [
            (OIL.name, 2020, 24, 22, 3.0, date(2020, 2, 1), date(2020, 3, 1)),
            (DIESEL.name, None, 12, 11, 7.0, None, None),
        ],
    )


def test_period_bounds_are_inclusive(run):
    period_df = run(
        "query_gold_period",
        bronze_oil=[
            row(*MONTHLY_VOLUMES, year=2023),
            row(year=2024),
            row(1, year=2022),
        ],
    )
    reported = [(date(2023, month, 1), float(month), 1, 0) for month in range(7, 13)]
    missing = [(date(2024, month, 1), None, 0, 1) for month in range(1, 7)]
    assert_same_rows(
        period_df, [(OIL.name, *MARKET_KEY, *values) for values in reported + missing]
    )


def test_sheet_repair_deduplicates_rows_and_reports_use_latest_edition(run):
    rows = (
        sheet(OIL.sheet, 1) * 2
        + sheet(DIESEL.sheet, 1, 1)
        + sheet(OIL.sheet, 2, workbook_id=2)
    )
    row_keys = [
        (1, OIL.name, 0),
        (1, DIESEL.name, 0),
        (2, OIL.name, 0),
        (2, OIL.name, 1),
    ]
    assert_same_rows(
        run("repair_sheets_to_bronze", sheet_rows=rows),
        [(*key, *VALID_ROW) for key in row_keys],
    )
    assert_same_rows(
        run("bronze_from_newest_editions", sheet_rows=rows),
        [(OIL.name, 1, *VALID_ROW)] * 2,
    )
    assert_same_rows(
        run("state_reports_from_sheets", sheet_rows=rows),
        [(OIL.name, "ARUVÉ", "GÁS", "m3", 156.0, 1)],
    )
    restarted_df = (
        run("refresh_restart_after_stop", sheet_rows=rows)
        .groupBy("dataset")
        .sum("volume")
    )
    assert_same_rows(restarted_df, [(OIL.name, 234.0), (DIESEL.name, 78.0)])


def test_backfill_applies_only_target_year_revisions(run):
    tables = {
        "bronze_oil": [row(1), row(2, year=2024)],
        "oil_revisions": [make_revision(1), make_revision(2, ano=2024.0)],
    }
    stored_df = run("silver_backfill_year", **tables).select(
        "year", "total", "revision_id"
    )
    assert_same_rows(stored_df, [(2020, 1.0, None), (2024, 78.0, 2)])


def test_revised_rows_are_visible_only_after_completed_reload(run):
    old = [(2020, 24, 22, 3.0), (None, 12, 11, 7.0)]
    new = [(2020, 12, 0, 78.0), (2021, 12, 0, 78.0)]
    tables = {
        "bronze_oil": [row(1), row(2), INVALID_YEAR_ROW],
        "oil_revisions": [make_revision(1), make_revision(2, ano=2021.0)] * 2,
    }
    stages = {"loaded": old, "stopped": old, "reloaded": new, "rolled_back": old}
    assert_same_rows(
        run("publish_and_roll_back_gold", **tables),
        [
            (stage, access, *year)
            for stage, years in stages.items()
            for access in ("path", "name")
            for year in years
        ],
    )


def test_lookup_returns_all_years_of_series_and_flags_unmatched_keys(run):
    bronze = [
        row(1),
        row(1),
        INVALID_YEAR_ROW,
        row(2, source_id=2),
        row(3, estado="aruvé"),
    ]
    revisions = [
        make_revision(1),
        make_revision(2, ano=2019.0),
        make_revision(3, source_id=3),
        make_revision(4, source_id=2, ano=None),
    ]
    result_df = run("lookup_stored_series", bronze_oil=bronze, oil_revisions=revisions)
    assert_same_rows(
        result_df.select("source_id", "uf", "found", "year", "jan"),
        [
            *[(1, "ARUVÉ", True, 2020, 1.0)] * 2,
            (1, "ARUVÉ", True, None, 7.0),
            (3, "ARUVÉ", False, None, None),
        ],
    )
