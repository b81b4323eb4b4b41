"""Tests for data quality checks and reports, with hand-computed results. The misspellings are synthetic."""

from datetime import date

from tests.builders import (
    VALID_MEASURES,
    BASE_TIMESTAMP,
    shift_measures,
    row,
    sheet,
    make_sheet_row,
)
from tests.compare import assert_same_rows
from tidysheets.model import DIESEL, OIL

MARKET_KEY = ("GÁS", "m3", "ARUVÉ")
STATES = [
    {"estado": "ARUVÉ", "sigla": "AV", "regiao": "SUL", "population": 500},
    {"estado": "BELO", "sigla": "BE", "regiao": "NORTE", "population": 0},
    {"estado": "CIMA", "sigla": "CI", "regiao": "NORTE", "population": 1500},
]
FUELS = [{"product": name, "dataset": OIL.name} for name in ("GÁS", "GAZ")]


def test_row_rotation_is_inferred_only_when_exactly_one_candidate_balances(run):
    cells = [
        shift_measures(VALID_MEASURES, 3),
        [5, 5, *[None] * 11],
        [None] * 13,
        [1, 2, 4, *[0] * 10],
    ]
    assert_same_rows(
        run(
            "infer_row_rotation",
            sheet_rows=[
                make_sheet_row(*indexed_cells) for indexed_cells in enumerate(cells)
            ]
            * 2,
        ),
        [
            (1, OIL.name, 0, [4], "unique", 78.0),
            (1, OIL.name, 1, [1, 2], "ambiguous", None),
            (1, OIL.name, 2, list(range(1, 14)), "ambiguous", None),
            (1, OIL.name, 3, [], "none", None),
        ],
    )


def test_diesel_shift_reset_is_detected_and_repaired_from_totals(run):
    rows = sheet(OIL.sheet, 3) + sheet(DIESEL.sheet, 2)
    assert_same_rows(
        run("detect_sheet_shift", sheet_rows=rows),
        [(1, OIL.name, 3, 0, 0, 3, 3), (1, DIESEL.name, 2, 3, 0, 0, 2)],
    )
    for job_name in ("repair_with_detected_shift", "repair_without_carry"):
        assert_same_rows(
            run(job_name, sheet_rows=rows).select("vol_jan", "vol_total"),
            [(1.0, 78.0)] * 5,
        )


def test_unparseable_cells_map_to_original_month_and_decimal_commas_are_recovered(run):
    rows = [
        make_sheet_row(0, ["3.5", "1,5", " 2 ", *[None] * 10], ano="2020*"),
        make_sheet_row(0, ["", "9", "1,000", *[None] * 10], DIESEL.sheet),
    ]
    assert_same_rows(
        run("unreadable_cells_report", sheet_rows=rows),
        [
            (1, OIL.name, 0, "ano", "ano", "2020*"),
            (1, OIL.name, 0, "vol_fev", "vol_jan", "1,5"),
            (1, DIESEL.name, 0, "vol_jan", "vol_dez", ""),
            (1, DIESEL.name, 0, "vol_mar", "vol_jan", "1,000"),
        ],
    )
    assert_same_rows(
        run("recover_decimal_commas", sheet_rows=rows),
        [
            (1, OIL.name, 0, "vol_jan", "1,5", 1.5, True),
            (1, DIESEL.name, 0, "vol_jan", "1,000", 1.0, False),
        ],
    )


def test_missing_oil_row_flags_diesel_sheet_as_at_risk(run):
    first, _, third = sheet(OIL.sheet, 3)
    assert_same_rows(
        run(
            "sheet_delivery_report",
            sheet_rows=[first, third, third, *sheet(DIESEL.sheet, 1)],
        ),
        [
            (1, OIL.name, 2, 1, 1, BASE_TIMESTAMP, BASE_TIMESTAMP, False),
            (1, DIESEL.name, 1, 0, 0, BASE_TIMESTAMP, BASE_TIMESTAMP, True),
        ],
    )


def test_duplicate_keys_are_reported_with_version_counts_and_in_source_scorecard(run):
    rows = [
        row(1),
        row(1, regiao="NORTE"),
        row(1, 2),
        row(4, year=2021),
        *[row(-1, estado=None)] * 2,
    ]
    assert_same_rows(
        run("repeated_key_report", bronze_oil=rows),
        [(OIL.name, 1, *MARKET_KEY, 2020, 3, 2, 5.0)],
    )
    assert_same_rows(
        run("source_scorecard", bronze_oil=rows),
        [(OIL.name, 1, 6, 2, 3, 0, 0, 2, 0, 1 / 6)],
    )


def test_column_profile_treats_negative_zero_as_zero(run):
    profile_df = run(
        "profile_bronze_columns",
        bronze_oil=[row(volume) for volume in (0.0, -0.0, -2, 10, None)],
    )
    assert_same_rows(
        profile_df.filter("column_name = 'vol_jan'").drop("column_name"),
        [
            (OIL.name, 5, 1, 2, 1, 3, -2.0, 10.0, 2.0),
            (DIESEL.name, 0, 0, 0, 0, 0, None, None, None),
        ],
    )


def test_states_match_by_normalized_name_or_code(run):
    rows = [
        row(1, estado=" aruve"),
        row(2, estado="av", regiao=None),
        row(3, estado="av"),
        row(estado=None),
    ]
    assert_same_rows(
        run("conform_states", bronze_oil=rows, states=STATES),
        [
            (OIL.name, " aruve", "ARUVÉ", "AV", "SUL", 1, 0, 1.0),
            (OIL.name, "av", "ARUVÉ", "AV", "SUL", 2, 1, 5.0),
            (OIL.name, None, None, None, None, 1, None, None),
        ],
    )


def test_fuels_match_per_dataset_within_edit_distance_two_and_break_ties_by_name(run):
    oil = [
        row(volume, combustivel=f"{name} (m3)")
        for name, volume in (("gas", 1), ("GAX", 2), ("QUEROSENE", 4))
    ]
    tables = {
        "bronze_oil": [*oil, row(8, estado="av", source_id=2), row(16)],
        "bronze_diesel": [row(32)],
    }
    assert_same_rows(
        run("match_fuel_labels", fuels=FUELS, **tables),
        [
            (OIL.name, "GÁS", "GÁS", 0, 2, 2),
            (OIL.name, "gas", "GÁS", 0, 1, 1),
            (OIL.name, "GAX", "GAZ", 1, 1, 1),
            (OIL.name, "QUEROSENE", None, None, 1, 1),
            (DIESEL.name, "GÁS", None, None, 1, 1),
        ],
    )
    assert_same_rows(
        run("conformed_state_reports", fuels=FUELS, states=STATES, **tables).drop(
            "unit"
        ),
        [
            (OIL.name, "ARUVÉ", "GÁS", 25.0, 3),
            (OIL.name, "ARUVÉ", "GAZ", 2.0, 1),
            (OIL.name, "ARUVÉ", "QUEROSENE", 4.0, 1),
            (DIESEL.name, "ARUVÉ", "GÁS", 32.0, 1),
        ],
    )


def test_gaps_are_bounded_by_reported_values_and_span_missing_years(run):
    assert_same_rows(
        run(
            "reporting_gaps",
            bronze_oil=[row(None, 0, None, 1), row(None, -1, year=2022)],
        ),
        [
            (OIL.name, 1, *MARKET_KEY, date(2020, 3, 1), date(2020, 3, 1), 1),
            (OIL.name, 1, *MARKET_KEY, date(2020, 5, 1), date(2022, 1, 1), 21),
        ],
    )


def test_litre_to_cubic_metre_correction_requires_enough_reference_months(run):
    rows = [
        row(10, 12, 11_000, 8, vol_total=41.0),
        row(10, 10_000, year=2021),
        row(10, 10, 10, 900, year=2022),
    ]
    assert_same_rows(
        run("suggest_unit_corrections", bronze_oil=rows),
        [(OIL.name, 1, *MARKET_KEY, 2020, 3, 11_000.0, 11.0, 11.0, True)],
    )


def test_diesel_aggregate_is_kept_only_when_source_has_no_type_breakdown(run):
    aggregates = [
        row(5, 6, combustivel="DIESEL AGREGADO (m3)", source_id=source)
        for source in (1, 2)
    ]
    assert_same_rows(
        run("combined_fuel_series", bronze_oil=aggregates, bronze_diesel=[row(0)]).drop(
            "unit", "uf"
        ),
        [
            (DIESEL.name, "GÁS", date(2020, 1, 1), 0.0, 1),
            (OIL.name, "DIESEL AGREGADO", date(2020, 1, 1), 5.0, 1),
            (OIL.name, "DIESEL AGREGADO", date(2020, 2, 1), 12.0, 2),
        ],
    )


def test_top_five_states_break_ties_by_name_and_report_share_of_overall_total(run):
    rows = [
        row(volume, estado=state) for state, volume in zip("FEDCBA", (8, 4, 4, 2, 1, 1))
    ]
    assert_same_rows(
        run("top_states_per_product", bronze_oil=rows).select(
            "position", "uf", "volume", "share"
        ),
        [
            (1, "F", 8.0, 0.4),
            (2, "D", 4.0, 0.2),
            (3, "E", 4.0, 0.2),
            (4, "C", 2.0, 0.1),
            (5, "A", 1.0, 0.05),
        ],
    )


def test_diesel_mix_compares_with_previous_calendar_year_only(run):
    rows = [
        row(1),
        row(3, combustivel="S (10) (m3)"),
        row(2, year=2021),
        row(0, year=2023),
    ]
    assert_same_rows(
        run("diesel_type_mix", bronze_diesel=rows).drop("uf", "unit"),
        [
            (2020, "GÁS", 1.0, 0.25, None),
            (2020, "S (10)", 3.0, 0.75, None),
            (2021, "GÁS", 2.0, 1.0, 0.25),
            (2023, "GÁS", 0.0, None, None),
        ],
    )
    assert_same_rows(
        run("diesel_by_uf_type", bronze_diesel=[*rows, row(estado=None)]),
        [
            ("ARUVÉ", "GÁS", "m3", 3.0),
            ("ARUVÉ", "S (10)", "m3", 3.0),
            (None, "GÁS", "m3", None),
        ],
    )


def test_growth_is_decomposed_by_new_churned_and_retained_sources(run):
    rows = [
        row(1),
        row(2, source_id=2),
        row(4, year=2021),
        row(0, year=2021, source_id=3),
    ]
    assert_same_rows(
        run("growth_by_source_turnover", bronze_oil=rows),
        [
            (*MARKET_KEY, 2020, 2, 0, 0, 3.0, 0.0, 0.0, 0.0),
            (*MARKET_KEY, 2021, 1, 1, 1, 0.0, 2.0, 4.0, 1.0),
            (*MARKET_KEY, 2022, 0, 2, 0, 0.0, 4.0, 0.0, 0.0),
        ],
    )


def test_per_capita_is_null_for_zero_population_and_national_rate_includes_states_without_sales(
    run,
):
    assert_same_rows(
        run(
            "volume_per_capita",
            bronze_oil=[row(1, 2), row(1, estado="BELO"), row(9, estado="av")],
            states=STATES,
        ),
        [("GÁS", "ARUVÉ", 2020, 3.0, 6.0, 2.0), ("GÁS", "BELO", 2020, 1.0, None, 2.0)],
    )


def test_pivot_sums_across_sources_and_preserves_null_months(run):
    rows = [
        row(1, None, 2, vol_total=99.0),
        row(4, source_id=2),
        row(year=2021),
        row(1, year=20),
    ]
    assert_same_rows(
        run("monthly_pivot_report", bronze_oil=rows),
        [
            (OIL.name, *MARKET_KEY, 2020, 5.0, None, 2.0, *[None] * 9, 7.0, 2),
            (OIL.name, *MARKET_KEY, 2021, *[None] * 13, 0),
        ],
    )
