"""Checks on the converted sheets and their repair. All checks deduplicate redelivered rows."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.cells import parse_number
from tidysheets.functions.measures import (
    TOLERANCE,
    NUM_MEASURES,
    sum_nulls_as_zero,
    cyclic_shift,
    is_balanced,
    rotate_left,
)
from tidysheets.functions.text import array_of, comma_join, quote
from tidysheets.jobs import job
from tidysheets.model import MEASURES, MONTH_MEASURES, NUMBER_COLUMNS, POSITION_COLUMNS
from tidysheets.operators.combining import aggregate, join_lookup, top_per_group
from tidysheets.operators.phases import detect_phases, with_balancing_shifts
from tidysheets.operators.repair import (
    IS_DIESEL,
    count_oil_rows,
    all_rows_with_ordinal,
    parse_numeric_cells,
    with_ordinal,
    select_sheets,
    unrotate_measures,
)
from tidysheets.session import stage
from tidysheets.sources.inputs import read_input


def reconcile(df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Add `months_sum`, `diff` and `balanced` to rows with the thirteen measures, treating nulls as 0."""
    return df.selectExpr(
        "*", f"{sum_nulls_as_zero(MONTH_MEASURES)} AS months_sum"
    ).selectExpr(
        "*",
        "round(coalesce(vol_total, 0D) - months_sum, 6) AS diff",
        f"{is_balanced(months=['months_sum'], tolerance=tolerance)} AS balanced",
    )


@job
def reconcile_totals(
    spark: SparkSession, data_dir: str, *, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare each row's total with the sum of its months, before and after the repair.

    This check exposes the column rotation: before the repair, only about one row in thirteen balances.
    """
    unrepaired = all_rows_with_ordinal(read_input(spark, data_dir, "sheet_rows"))
    repaired = unrotate_measures(
        unrepaired.selectExpr(
            "*", f"{is_balanced(tolerance=tolerance)} AS balanced_before"
        )
    )
    return reconcile(repaired, tolerance).selectExpr(
        *POSITION_COLUMNS,
        f"{cyclic_shift('ordinal')} AS shift",
        "vol_total AS total",
        "months_sum",
        "diff",
        "balanced",
        "balanced_before",
    )


@job
def sheet_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's completeness: counts of distinct rows, duplicates (`copies`) and `missing` positions.

    The diesel repair depends on the oil row count, so a gap in the oil sheet corrupts every diesel row of the
    workbook, unless the number of missing rows is a multiple of thirteen. Affected diesel sheets are flagged `at_risk`.
    """
    rows = select_sheets(
        read_input(spark, data_dir, "sheet_rows"), keep=["received_at"]
    )
    positions = aggregate(
        rows,
        POSITION_COLUMNS,
        "count(*) AS deliveries",
        "min(received_at) AS received_at",
    )
    sheet_stats = aggregate(
        positions,
        ["workbook_id", "dataset"],
        "count(*) AS row_count",
        "sum(deliveries - 1) AS copies",
        "max(row_idx) - count(*) + 1 AS missing",
        "min(received_at) AS first_received",
        "max(received_at) AS last_received",
    )
    missing_oil_rows = (
        f"sum(if({IS_DIESEL}, 0, missing)) OVER (PARTITION BY workbook_id)"
    )
    return sheet_stats.selectExpr(
        "*", f"{IS_DIESEL} AND {missing_oil_rows} % {NUM_MEASURES} != 0 AS at_risk"
    )


@job
def detect_sheet_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sheet's actual rotation and whether the standard repair would fix or corrupt it.

    `phase` is the starting offset of the sheet's rotation, or -1 if it is not rotated. If it differs from
    `expected_phase`, the standard repair balances only `balanced_expected` rows instead of `balanced_best`.
    """
    return detect_phases(
        parse_numeric_cells(select_sheets(read_input(spark, data_dir, "sheet_rows")))
    )


@job
def infer_row_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each row's candidate shifts from its values alone, for use when row positions are unreliable.

    `shifts` lists every shift under which the row balances. `verdict` is `unique` for exactly one, in which case
    `total` is the row's true total. It is `ambiguous` for several, as in a blank row, and otherwise `none`.
    """
    rows = with_balancing_shifts(
        parse_numeric_cells(select_sheets(read_input(spark, data_dir, "sheet_rows")))
    )
    when_clauses = " ".join(
        f"WHEN {1 << idx} THEN {measure}" for idx, measure in enumerate(MEASURES)
    )
    distinct_rows = rows.selectExpr(
        *POSITION_COLUMNS, "balancing", f"CASE balancing {when_clauses} END AS total"
    ).distinct()
    return distinct_rows.selectExpr(
        *POSITION_COLUMNS,
        f"filter(sequence(1, {NUM_MEASURES}), shift -> bit_get(balancing, shift - 1) = 1) AS shifts",
        "CASE bit_count(balancing) WHEN 0 THEN 'none' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS verdict",
        "total",
    )


@job
def unreadable_cells_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year and volume cells that fail numeric parsing and become null, such as `1,5` or `n/d`.

    `found_in` is the cell's column before the repair, and `belongs_to` is its column after the repair.
    """
    sheet_rows = read_input(spark, data_dir, "sheet_rows")
    cells = select_sheets(sheet_rows).selectExpr(
        *POSITION_COLUMNS, f"posexplode({array_of(NUMBER_COLUMNS)}) AS (place, cell)"
    )
    unparseable = cells.filter(
        f"cell IS NOT NULL AND {parse_number('cell')} IS NULL"
    ).distinct()
    column_names = array_of(map(quote, NUMBER_COLUMNS))
    repaired_idx = f"if(place = 0, 0, pmod(place - 1 - {cyclic_shift('ordinal')}, {NUM_MEASURES}) + 1)"
    return with_ordinal(unparseable, count_oil_rows(sheet_rows)).selectExpr(
        *POSITION_COLUMNS,
        f"{column_names}[place] AS found_in",
        f"{column_names}[{repaired_idx}] AS belongs_to",
        "cell",
    )


@job
def recover_decimal_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the values of measures that failed to parse because of a decimal comma, such as `1,5`.

    A comma could also be a thousands separator, so a value is only `confirmed` if its repaired row balances with all
    of the row's commas parsed as decimal points. `measure` is the cell's column after the repair.
    """
    sheet_rows = read_input(spark, data_dir, "sheet_rows")
    rows = select_sheets(sheet_rows).filter(
        f"contains(concat_ws('', {comma_join(MEASURES)}), ',')"
    )
    numbered = with_ordinal(
        rows.selectExpr(*POSITION_COLUMNS, *MEASURES).distinct(),
        count_oil_rows(sheet_rows),
    )
    cells = numbered.selectExpr(
        *POSITION_COLUMNS,
        f"{rotate_left(array_of(MEASURES), cyclic_shift('ordinal'))} AS cells",
    )
    parse_expr = parse_number("replace(cell, ',', '.')")
    parsed = cells.selectExpr("*", f"transform(cells, cell -> {parse_expr}) AS numbers")
    *months, total = (f"numbers[{idx}]" for idx in range(NUM_MEASURES))
    recovered = parsed.selectExpr(
        "*",
        f"{is_balanced(total, months)} AS confirmed",
        "posexplode(cells) AS (place, cell)",
    )
    return recovered.filter(
        "contains(cell, ',') AND numbers[place] IS NOT NULL"
    ).selectExpr(
        *POSITION_COLUMNS,
        f"{array_of(map(quote, MEASURES))}[place] AS measure",
        "cell",
        "numbers[place] AS value",
        "confirmed",
    )


@job
def audit_sample_by_state(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of `size` repaired rows per dataset and state, to audit against workbooks.

    Rows are selected by a seeded hash of their position, so the sample is independent of input order. `weight` is
    the number of stratum rows that each sampled row represents. Only the sampled rows are parsed and repaired.
    """
    sheet_rows = read_input(spark, data_dir, "sheet_rows")
    stratum_cols = ["dataset", "uf"]
    rows = select_sheets(sheet_rows)
    positions = rows.selectExpr(*POSITION_COLUMNS, "estado AS uf").distinct()
    stratum_sizes = aggregate(positions, stratum_cols, "count(*) AS stratum_rows")
    hashed = positions.selectExpr(
        "*", f"xxhash64({seed:d}L, workbook_id, dataset, row_idx) AS lot"
    )
    sampled = stage(
        join_lookup(
            top_per_group(hashed, stratum_cols, "lot, workbook_id, row_idx", size),
            stratum_sizes,
            stratum_cols,
        )
    )
    parsed = parse_numeric_cells(
        join_lookup(
            rows.selectExpr(*POSITION_COLUMNS, *MEASURES), sampled, POSITION_COLUMNS
        )
    ).distinct()
    return unrotate_measures(
        with_ordinal(parsed, count_oil_rows(sheet_rows))
    ).selectExpr(
        *stratum_cols,
        "position AS pick",
        "workbook_id",
        "row_idx",
        "vol_total AS total",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {size:d}) AS weight",
    )
