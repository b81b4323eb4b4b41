"""Rotate, sum and compare the 13 measures of a row."""

from collections.abc import Sequence
from decimal import Decimal

from tidysheets.functions.text import comma_join
from tidysheets.model import MEASURES, MONTH_MEASURES

NUM_MEASURES = len(MEASURES)
TOLERANCE = 0.001


def cyclic_shift(row_index: str, width: int = NUM_MEASURES) -> str:
    """Map row indices 0, 1, 2, ... to the repeating shifts 1, 2, ..., width, 1, ..."""
    return f"(CAST(pmod({row_index}, {width}) AS INT) + 1)"


def rotate_left(values: str, shift: str, width: int = NUM_MEASURES) -> str:
    """Rotate an array of `width` elements left by `shift` positions, including null elements."""
    return f"slice(concat({values}, {values}), pmod({shift}, {width}) + 1, {width})"


def sum_nulls_as_zero(values: Sequence[str]) -> str:
    """Sum the values, treating nulls as 0."""
    return f"({' + '.join(f'coalesce({value}, 0D)' for value in values)})"


def any_not_null(values: Sequence[str]) -> str:
    """Return true if at least one value is not null."""
    return f"({' OR '.join(f'{value} IS NOT NULL' for value in values)})"


def sum_non_null(values: Sequence[str]) -> str:
    """Sum the non-null values, or return null if all are null."""
    return f"CASE WHEN {any_not_null(values)} THEN {sum_nulls_as_zero(values)} END"


def any_negative(values: Sequence[str]) -> str:
    """Return true if any value is negative. Never returns null."""
    return f"coalesce(least({comma_join(values)}) < 0, false)"


def exceeds_tolerance(left: str, right: str, tolerance: float = TOLERANCE) -> str:
    """Return true if the absolute difference, rounded to 6 decimals, exceeds `tolerance`; null if either side is null.

    Adding 5e-7 to the threshold is equivalent to rounding and avoids a per-row decimal conversion.
    """
    return (
        f"(abs({left} - {right}) >= {Decimal(str(tolerance)) + Decimal('0.0000005')}D)"
    )


def is_balanced(
    total: str = "vol_total",
    months: Sequence[str] = MONTH_MEASURES,
    tolerance: float = TOLERANCE,
) -> str:
    """Return true if the reported total matches the sum of the months, treating nulls as 0. Never returns null."""
    return f"(NOT {exceeds_tolerance(sum_nulls_as_zero([total]), sum_nulls_as_zero(months), tolerance)})"
