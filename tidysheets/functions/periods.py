"""Convert between month names, numbers, dates and sequential indices."""

from tidysheets.functions.text import quote
from tidysheets.model import MONTHS

MIN_DATE_YEAR = 1000
MAX_DATE_YEAR = 9999


def is_four_digit_year(year: str) -> str:
    """Return true for four-digit years, the only ones that are converted to dates."""
    return f"({year} >= {MIN_DATE_YEAR} AND {year} <= {MAX_DATE_YEAR})"


def month_number(name: str) -> str:
    """Map the lowercase month names `jan` to `dez` to 1 to 12, and anything else to null."""
    when_clauses = " ".join(
        f"WHEN {quote(month)} THEN {number}"
        for number, month in enumerate(MONTHS, start=1)
    )
    return f"CASE {name} {when_clauses} END"


def period_label(year: str, month: str) -> str:
    """Format the year and unpadded month, e.g. `2020-3`. Return null if either is null."""
    return f"concat(CAST({year} AS STRING), '-', CAST({month} AS STRING))"


def month_start(year: str, month: str) -> str:
    """Return the first day of the month, or null unless the year has four digits."""
    return (
        f"CASE WHEN {is_four_digit_year(year)} THEN make_date({year}, {month}, 1) END"
    )


def month_index(year: str, month: str) -> str:
    """Return the months since January of year 0, so consecutive months differ by 1 across year boundaries."""
    return f"({year} * 12 + {month} - 1)"


def month_index_to_date(index: str) -> str:
    """Convert a `month_index` value to the first day of that month."""
    return f"make_date(CAST(({index}) DIV 12 AS INT), ({index}) % 12 + 1, 1)"
