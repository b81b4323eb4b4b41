"""Parse spreadsheet cells as numbers. These expressions never raise on invalid input, regardless of ANSI mode."""

import sys


def cast_measure(cell: str) -> str:
    """Cast a numeric or string measure to double. Nulls and non-numeric strings return null."""
    return f"try_cast({cell} AS DOUBLE)"


def parse_number(text: str) -> str:
    """Parse a finite decimal such as `-1.5`, `.5` or `2E3` as a double, ignoring leading and trailing spaces.

    A plain cast would also accept `NaN`, `Infinity`, `1d` and hexadecimal; these return null here.
    """
    number = cast_measure(text)
    max_double = f"{sys.float_info.max!r}D"
    is_finite = f"{number} >= -{max_double} AND {number} <= {max_double}"
    return (
        f"CASE WHEN {is_finite} AND {text} NOT RLIKE '[^0-9eE+. -]' THEN {number} END"
    )


def cast_year(cell: str) -> str:
    """Truncate a year to int, so `2000.7` and `'2000.0'` give 2000. Return null if non-numeric or beyond 32 bits."""
    return f"try_cast({cast_measure(cell)} AS INT)"


def round_total(total: str, scale: int = 3) -> str:
    """Round a reported total to remove floating-point noise. Ties round away from zero."""
    return f"round({total}, {scale})"
