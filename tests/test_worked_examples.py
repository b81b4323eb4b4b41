"""Tests on small tables with hand-computed results, covering ties, nulls, missing years and division by zero."""

import math
from datetime import date, datetime

from tests.builders import (
    VALID_MEASURES,
    make_bronze_row,
    shift_measures,
    make_revision,
    row,
    sheet,
    make_sheet_row,
)
from tests.compare import assert_same_rows
from tidysheets.model import DIESEL, OIL

MARKET_KEY = ("GÁS", "m3", "ARUVÉ")
SERIES_KEY = (1, *MARKET_KEY)


def years(*volumes: float, start_year: int = 2020, **columns) -> list[dict]:
    return [
        row(*volumes[start : start + 12], year=start_year + start // 12, **columns)
        for start in range(0, len(volumes), 12)
    ]


def month(number: int, year: int = 2020) -> date:
    return date(year, number, 1)


def test_validation_counts_applicable_rows_per_rule(run):
    rows = [
        row(1),
        row(1),
        row(-1, estado=None),
        row(1, combustivel="GÁS (M3)", year=1999),
        row(1, combustivel=None),
    ]
    rows.append(row(1, vol_total=1.002, source_id=2) | {"ano": 2020.5})
    counts = {
        "keys_present": (6, 2),
        "keys_unique": (4, 1),
        "unit_suffix": (5, 1),
        "year_range": (6, 2),
        "volumes_not_negative": (6, 1),
        "total_balanced": (6, 1),
    }
    expected = [(OIL.name, rule, *rule_counts) for rule, rule_counts in counts.items()]
    expected += [(DIESEL.name, rule, 0, 0) for rule in counts]
    assert_same_rows(run("validate_source", bronze_oil=rows), expected)


def test_totals_reconcile_within_tolerance_and_shift_carries_into_diesel(run):
    at_tolerance = [*VALID_MEASURES[:12], 78.001]
    unparseable = [*VALID_MEASURES[:12], "n/d"]
    rows = [make_sheet_row(0, shift_measures(at_tolerance, 0))] * 2 + [
        make_sheet_row(1, [None] * 13)
    ]
    rows.append(make_sheet_row(0, shift_measures(unparseable, 2), DIESEL.sheet))
    assert_same_rows(
        run("reconcile_totals", sheet_rows=rows),
        [
            (1, OIL.name, 0, 1, 78.001, 78.0, 0.001, True, False),
            (1, OIL.name, 1, 2, None, 0.0, 0.0, True, True),
            (1, DIESEL.name, 0, 3, None, 78.0, -78.0, False, False),
        ],
    )


def test_diesel_cross_check_compares_types_to_aggregate_and_treats_zero_as_reported(
    run,
):
    oil = [row(5, 5, 0, None, combustivel="DIESEL AGREGADO (m3)"), row(9)]
    diesel = [
        row(2, 2, None, 0, combustivel="A (m3)"),
        row(3.001, 3.002, combustivel="B (m3)"),
        row(7, combustivel="C (kg)"),
    ]
    assert_same_rows(
        run("diesel_cross_check", bronze_oil=oil, bronze_diesel=diesel),
        [
            (1, "ARUVÉ", month(2), 5.0, 5.002, "mismatch"),
            (1, "ARUVÉ", month(3), 0.0, None, "only_oil"),
            (1, "ARUVÉ", month(4), None, 0.0, "only_diesel"),
        ],
    )


def test_outliers_require_twelve_values_and_nonzero_mad(run):
    rows = [
        row(*range(1, 12), 100),
        row(*[5] * 11, 100, source_id=2),
        row(*range(1, 11), 100, source_id=3),
    ]
    assert_same_rows(
        run("volume_outliers", bronze_oil=rows),
        [(OIL.name, *SERIES_KEY, month(12), 100.0, 6.5, 3.0, 0.6745 * 93.5 / 3)],
    )


def test_rollup_counts_distinct_sources_and_keeps_unmatched_states(run):
    states = [
        {"estado": name, "sigla": name[0], "regiao": "NORTE", "population": 1}
        for name in ("ARUVÉ", "BOTI")
    ]
    rows = [
        row(1, 2),
        row(4, estado="BOTI"),
        row(8, estado="aruvé", source_id=2),
        row(16, estado=None),
    ]
    levels = [
        ("state", "NORTE", "ARUVÉ", 3.0, 1),
        ("state", "NORTE", "BOTI", 4.0, 1),
        ("state", None, "aruvé", 8.0, 1),
        ("region", "NORTE", None, 7.0, 1),
        ("region", None, None, 8.0, 1),
        ("country", None, None, 15.0, 2),
    ]
    result_df = run("region_rollup", bronze_oil=rows, states=states)
    assert_same_rows(
        result_df, [(OIL.name, "GÁS", "m3", 2020, *level) for level in levels]
    )


def test_market_concentration_breaks_ties_by_lowest_id_and_excludes_sources_without_sales(
    run,
):
    volumes_by_source = {
        7: [3],
        4: [1, 2],
        5: [2],
        6: [1],
        8: [1],
        1: [5, -5],
        2: [None],
    }
    rows = [
        row(*volumes, source_id=source) for source, volumes in volumes_by_source.items()
    ] + [row(0, year=2021)]
    assert_same_rows(
        run("market_concentration", bronze_oil=rows),
        [(OIL.name, *MARKET_KEY, 2020, 5, 10.0, 0.24, 4, 0.9)],
    )


def test_correlation_is_minus_one_for_opposite_growth_and_null_for_constant_growth(run):
    rising = [1.0] * 12 + [2.0] * 12 + [8.0] * 12
    products = {
        "A": rising,
        "B": [1 / volume for volume in rising],
        "C": [3.0] * 36,
        "D": rising[:-1],
        "unlisted": rising,
    }
    rows = [
        record
        for name, volumes in products.items()
        for record in years(*volumes, combustivel=f"{name} (m3)")
    ]
    fuels = [{"product": name, "dataset": OIL.name} for name in "ABCD"]
    assert_same_rows(
        run("product_substitution", bronze_oil=rows, fuels=fuels),
        [
            ("ARUVÉ", "A", "B", 24, -1.0),
            ("ARUVÉ", "A", "C", 24, None),
            ("ARUVÉ", "B", "C", 24, None),
        ],
    )


def test_yoy_growth_is_null_when_prior_year_is_zero_or_missing(run):
    rows = [
        row(0, 4),
        row(3, None, 5, year=2021),
        row(1, year=2021, source_id=2),
        row(6, year=2023),
    ]
    months = [
        (month(1), 0.0, None, None, 0.0, None, None),
        (month(2), 4.0, None, None, 4.0, None, None),
        (month(1, 2021), 4.0, 0.0, None, 4.0, 0.0, None),
        (month(3, 2021), 5.0, None, None, 9.0, 4.0, 2.25),
        (month(1, 2023), 6.0, None, None, 6.0, None, None),
    ]
    assert_same_rows(
        run("year_over_year_growth", bronze_oil=rows),
        [(*MARKET_KEY, *values) for values in months],
    )


def test_rolling_window_spans_calendar_months_not_rows(run):
    rows = [row(1, 2), row(1), row(0, -8, year=2021), row(16, year=2023)]
    months = [
        (month(1), 2.0, 2.0, 1),
        (month(2), 2.0, 4.0, 2),
        (month(1, 2021), 0.0, 2.0, 2),
        (month(2, 2021), -8.0, -8.0, 2),
        (month(1, 2023), 16.0, 16.0, 1),
    ]
    assert_same_rows(
        run("rolling_twelve_months", bronze_oil=rows),
        [(OIL.name, *SERIES_KEY, *values) for values in months],
    )


def test_as_of_cutoff_is_exclusive_and_late_arriving_older_revision_is_ignored(run):
    revisions = [
        make_revision(
            2, [1.0] * 12, datetime(2025, 8, 20), received_at=datetime(2025, 9, 1)
        ),
        make_revision(
            9, [9.0] * 12, datetime(2025, 8, 10), received_at=datetime(2025, 10, 15)
        ),
        make_revision(
            3, [None] * 12, datetime(2025, 8, 20), received_at=datetime(2025, 11, 30)
        ),
    ]
    expected_values = [(10.0, 0), (10.0, 0), (12.0, 1), (12.0, 1), (None, 1), (None, 1)]
    dates = [*(month(number, 2025) for number in range(8, 13)), month(1, 2026)]
    result_df = run(
        "volumes_as_known_on", bronze_oil=[row(5), row(5)], oil_revisions=revisions
    )
    assert_same_rows(
        result_df,
        [
            (as_of, *MARKET_KEY, 2020, *values)
            for as_of, values in zip(dates, expected_values)
        ],
    )


def test_revision_size_compares_first_and_last_values_and_breaks_ties_by_id(run):
    volumes = {3: [-6.0, 5.0, None], 1: [-4.0, 0.0, 7.0], 2: [100.0, None, None]}
    revisions = [
        make_revision(revision_id, months + [None] * 9, ano=2025.0)
        for revision_id, months in volumes.items()
    ]
    assert_same_rows(
        run("revision_size_by_age", oil_revisions=revisions + revisions[1:2]),
        [("GÁS", "m3", 6, 1, 1, 4.0, 2.0, 0.5), ("GÁS", "m3", 5, 1, 1, 0.0, 5.0, None)],
    )


def test_stitch_editions_uses_latest_workbook_per_year(run):
    def make_edition(workbook_id: int, *year_cells: str) -> list[dict]:
        return [
            record | {"ano": year}
            for record, year in zip(
                sheet(OIL.sheet, len(year_cells), workbook_id=workbook_id), year_cells
            )
        ]

    rows = make_edition(1, "2019", "2020", "2020") + make_edition(
        2, "2020", "n/d", "2021"
    )
    assert_same_rows(
        run("stitch_editions", sheet_rows=rows).select(
            "workbook_id", "row_idx", "year", "jan", "total"
        ),
        [(1, 0, 2019, 1.0, 78.0), (2, 0, 2020, 1.0, 78.0), (2, 2, 2021, 1.0, 78.0)],
    )


def test_interpolates_three_month_gap_across_year_boundary_but_not_four_month_gap(run):
    rows = [
        row(*[None] * 5, 9, None, None, None, None, 0),
        row(None, None, -8, year=2021),
    ]
    months = [
        (month(6), 9.0, False),
        (month(11), 0.0, False),
        (month(12), -2.0, True),
        (month(1, 2021), -4.0, True),
        (month(2, 2021), -6.0, True),
        (month(3, 2021), -8.0, False),
    ]
    assert_same_rows(
        run("fill_short_gaps", bronze_oil=rows),
        [(*SERIES_KEY, *values) for values in months],
    )


def test_remainder_is_allocated_by_seasonal_weight_with_equal_split_fallback(run):
    withheld = [None, None, *[1.0] * 10]
    rows = [
        make_bronze_row(withheld, vol_total=18.0),
        row(1, 3, source_id=2),
        row(-5, source_id=3),
        make_bronze_row(withheld, vol_total=9.0, source_id=4),
        make_bronze_row(withheld, vol_total=None, source_id=5),
        make_bronze_row(withheld, vol_total=13.0, combustivel="NOVO (m3)"),
    ]
    assert_same_rows(
        run("allocate_withheld_months", bronze_oil=rows).select(
            "source_id", "product", "month", "remainder", "estimate"
        ),
        [
            (1, "GÁS", 1, 8.0, 2.0),
            (1, "GÁS", 2, 8.0, 6.0),
            (1, "NOVO", 1, 3.0, 1.5),
            (1, "NOVO", 2, 3.0, 1.5),
        ],
    )


def test_level_shift_ignores_gaps_and_breaks_ties_by_earliest_split(run):
    rows = (
        years(*[2] * 14, 0, *[8] * 13)
        + years(*[3] * 30, source_id=2)
        + years(*[3] * 23, source_id=3)
    )
    assert_same_rows(
        run("series_level_shifts", bronze_oil=rows),
        [
            (*SERIES_KEY, month(4, 2021), 14, 13, 2.0, 8.0, 4.0),
            (2, *MARKET_KEY, month(1, 2021), 12, 18, 3.0, 3.0, 1.0),
        ],
    )


def test_seasonal_adjustment_flattens_purely_seasonal_series(run):
    volumes = [5.0, 15.0] * 12
    expected = [
        (
            *SERIES_KEY,
            month(i % 12 + 1, 2020 + i // 12),
            volume,
            trend,
            volume / 10,
            10.0,
        )
        for i, (volume, trend) in enumerate(
            zip(volumes, [None] * 6 + [10.0] * 12 + [None] * 6)
        )
    ]
    assert_same_rows(
        run(
            "seasonally_adjusted_series",
            bronze_oil=years(*volumes) + years(*volumes[:23], source_id=2),
        ),
        expected,
    )


def test_smoothing_extrapolates_over_missing_month(run):
    # February: level 13, trend 0.3. March: level 13.27, trend 0.27. April: forecast 13.513, observed 0.
    level, trend = 0.7 * 13.513, 0.243 - 0.03 * 13.513
    assert_same_rows(
        run(
            "smooth_level_and_trend",
            bronze_diesel=[row(10, 20, None, 0), row(-1, source_id=2)],
        ),
        [
            (*SERIES_KEY, month(4), 3, level, trend, level + 0.9 * trend),
            (2, *MARKET_KEY, month(1), 1, -1.0, 0.0, -1.0),
        ],
    )


def test_trend_fit_counts_missing_year_as_elapsed_time(run):
    seasonal = [1.0, 3.0] * 6
    oscillating = [math.e**2, 1.0] * 6
    rows = [row(*seasonal), row(*(4 * volume for volume in seasonal), year=2022)]
    rows += [
        row(*[math.e] * 12, source_id=2),
        row(*oscillating, year=2021, source_id=2),
    ] + years(*[1] * 23, source_id=3)
    assert_same_rows(
        run("fit_series_trends", bronze_oil=rows),
        [
            (OIL.name, *SERIES_KEY, 24, 2.0, 1.0),
            (OIL.name, 2, *MARKET_KEY, 24, 1.0, math.exp(0.5)),
        ],
    )
