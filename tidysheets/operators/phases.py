"""Infer the actual rotation of rows and sheets from their totals.

A sheet in phase `p` is repaired by rotating each row left by `(row_idx + p) mod 13 + 1` positions; phase -1
denotes an unrotated sheet. The standard repair assumes phase 0 for oil and the oil row count mod 13
for diesel.
"""

from pyspark.sql import DataFrame

from tidysheets.functions.measures import (
    NUM_MEASURES,
    sum_nulls_as_zero,
    cyclic_shift,
    exceeds_tolerance,
)
from tidysheets.functions.text import array_of
from tidysheets.model import MEASURES, POSITION_COLUMNS
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.repair import IS_DIESEL, rotate_measures

UNROTATED = -1


def with_balancing_shifts(df: DataFrame) -> DataFrame:
    """Add the bitmask `balancing`, in which bit `s - 1` is set if a shift of `s` positions balances the row.

    That shift makes measure `s - 1` the total, so the check is whether that cell equals the sum of the others.
    """
    cell_exprs = [sum_nulls_as_zero([measure]) for measure in MEASURES]
    bit_exprs = (
        f"if({exceeds_tolerance(cell, f'(_cell_sum - {cell})')}, 0, {1 << i})"
        for i, cell in enumerate(cell_exprs)
    )
    summed_df = df.selectExpr("*", f"{sum_nulls_as_zero(MEASURES)} AS _cell_sum")
    return summed_df.selectExpr(*df.columns, f"{' + '.join(bit_exprs)} AS balancing")


def shift_for_phase(phase_expr: str) -> str:
    """Return a SQL expression for the shift that repairs a row, given its sheet's phase."""
    return f"if({phase_expr} = {UNROTATED}, {NUM_MEASURES}, {cyclic_shift(f'row_idx % {NUM_MEASURES} + {phase_expr}')})"


def detect_phases(df: DataFrame) -> DataFrame:
    """Return the phase that balances the most rows of each sheet. Ties prefer the expected phase, then the lowest.

    `df` holds rotated rows with numeric cells parsed. Each row is reduced to its position and a 13-bit mask
    before deduplication, so the measures are never shuffled.
    """
    deduplicated_df = (
        with_balancing_shifts(df).selectExpr(*POSITION_COLUMNS, "balancing").distinct()
    )
    vote_exprs = (
        f"sum(bit_get(balancing, {shift_for_phase(str(phase))} - 1))"
        for phase in range(UNROTATED, NUM_MEASURES)
    )
    sheets_df = aggregate(
        deduplicated_df,
        ["workbook_id", "dataset"],
        "count(*) AS row_count",
        f"{array_of(vote_exprs)} AS votes",
    )
    oil_row_count = (
        f"sum(if({IS_DIESEL}, 0, row_count)) OVER (PARTITION BY workbook_id)"
    )
    scored_df = sheets_df.selectExpr(
        "*",
        f"if({IS_DIESEL}, CAST({oil_row_count} % {NUM_MEASURES} AS INT), 0) AS expected_phase",
    ).selectExpr(
        "*",
        "votes[expected_phase + 1] AS balanced_expected",
        "array_max(votes) AS balanced_best",
    )
    lowest_best_phase = "CAST(array_position(votes, balanced_best) AS INT) - 2"
    return scored_df.selectExpr(
        "workbook_id",
        "dataset",
        "row_count",
        "expected_phase",
        f"if(balanced_expected = balanced_best, expected_phase, {lowest_best_phase}) AS phase",
        "balanced_expected",
        "balanced_best",
    )


def unrotate_by_phase(df: DataFrame, phases_df: DataFrame) -> DataFrame:
    """Repair each row using its sheet's `phase`, which is added as a column."""
    join_keys = ["workbook_id", "dataset"]
    return rotate_measures(
        join_lookup(df, phases_df.select(*join_keys, "phase"), join_keys),
        shift_for_phase("phase"),
    )
