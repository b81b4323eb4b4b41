"""Year-over-year growth and rolling twelve-month totals.

Each year's row is combined with the prior year's in wide format, which avoids shuffling or sorting monthly rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import sum_nulls_as_zero
from tidysheets.functions.periods import month_start
from tidysheets.functions.text import count_true
from tidysheets.jobs import job
from tidysheets.model import MARKET_KEY, OIL, SERIES_KEY
from tidysheets.operators.layers import to_silver
from tidysheets.operators.series import with_prior_year, aggregate_yearly_values
from tidysheets.sources.inputs import read_combined_bronze, read_bronze


def _values_with_context(silver: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per non-null monthly value, with `months`, `prior_months` and its zero-based index `place`."""
    yearly = with_prior_year(aggregate_yearly_values(silver, group_cols), group_cols)
    monthly = yearly.selectExpr("*", "posexplode(months) AS (place, volume)").filter(
        "volume IS NOT NULL"
    )
    return monthly.selectExpr("*", f"{month_start('year', 'place + 1')} AS year_month")


def _year_to_date_expr(months_col: str) -> str:
    ytd_values = f"array_compact(slice({months_col}, 1, place + 1))"
    return f"aggregate({ytd_values}, CAST(NULL AS DOUBLE), (total, volume) -> coalesce(total, 0D) + volume)"


@job
def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each oil market's monthly and year-to-date volume with the same period of the prior year.

    A ratio is null if the prior-year value is missing or 0; a missing year never falls back to an earlier one.
    """
    monthly = _values_with_context(
        to_silver(read_bronze(spark, data_dir, OIL)), MARKET_KEY
    ).selectExpr(
        *MARKET_KEY,
        "year_month",
        "volume",
        "prior_months[place] AS prior_volume",
        f"{_year_to_date_expr('months')} AS year_to_date",
        f"{_year_to_date_expr('prior_months')} AS prior_year_to_date",
    )
    return monthly.selectExpr(
        *MARKET_KEY,
        "year_month",
        "volume",
        "prior_volume",
        "try_divide(volume, prior_volume) AS month_ratio",
        "year_to_date",
        "prior_year_to_date",
        "try_divide(year_to_date, prior_year_to_date) AS year_to_date_ratio",
    )


@job
def rolling_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' trailing twelve-month volume at every reported month, which removes seasonality.

    `months_covered` counts the calendar months in the window that have a value; missing months do not extend it.
    """
    group_cols = ["dataset", *SERIES_KEY]
    window_values = [
        f"if(place >= {idx}, months[{idx}], prior_months[{idx}])" for idx in range(12)
    ]
    return _values_with_context(
        to_silver(read_combined_bronze(spark, data_dir)), group_cols
    ).selectExpr(
        *group_cols,
        "year_month",
        "volume",
        f"{sum_nulls_as_zero(window_values)} AS rolling_volume",
        f"{count_true(f'{value} IS NOT NULL' for value in window_values)} AS months_covered",
    )
