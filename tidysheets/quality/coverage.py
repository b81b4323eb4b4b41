"""Completeness checks: source freshness and gaps in time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.periods import (
    is_four_digit_year,
    month_index_to_date,
    month_index,
)
from tidysheets.functions.text import all_not_null, comma_join
from tidysheets.jobs import job
from tidysheets.model import MARKET_KEY, MONTHS, SERIES_KEY
from tidysheets.operators.combining import aggregate
from tidysheets.operators.layers import to_silver
from tidysheets.operators.series import (
    pair_consecutive_values,
    collect_histories,
    aggregate_yearly_values,
)
from tidysheets.sources.inputs import read_combined_bronze


@job
def source_freshness(
    spark: SparkSession, data_dir: str, *, reporting_month: date = date(2025, 6, 1)
) -> DataFrame:
    """Report how far each source lags behind the reporting month and how many of its series are up to date.

    Volumes after that month are ignored, so a mistyped future year cannot make a source look fresh.
    """
    cutoff_index = month_index(str(reporting_month.year), str(reporting_month.month))
    month_indexes = {
        month: month_index("year", str(month_num))
        for month_num, month in enumerate(MONTHS, start=1)
    }
    reported_indexes = comma_join(
        f"if({month} IS NOT NULL AND {index} <= {cutoff_index}, {index}, NULL)"
        for month, index in month_indexes.items()
    )
    latest_per_series = aggregate(
        to_silver(read_combined_bronze(spark, data_dir)),
        ["dataset", *SERIES_KEY],
        f"max(if({all_not_null(MARKET_KEY)} AND {is_four_digit_year('year')}, greatest({reported_indexes}), NULL)) AS latest",
    )
    return aggregate(
        latest_per_series,
        ["dataset", "source_id"],
        f"{month_index_to_date('max(latest)')} AS last_month",
        f"{cutoff_index} - max(latest) AS months_behind",
        "count(latest) AS series_count",
        f"count_if(latest = {cutoff_index}) AS current_series",
    )


@job
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing months within each series, whether caused by null cells or missing years."""
    group_cols = ["dataset", *SERIES_KEY]
    series = collect_histories(
        aggregate_yearly_values(
            to_silver(read_combined_bronze(spark, data_dir)), group_cols
        ),
        group_cols,
    )
    return (
        pair_consecutive_values(series, group_cols)
        .filter("next.t - point.t > 1")
        .selectExpr(
            *group_cols,
            f"{month_index_to_date('point.t + 1')} AS gap_start",
            f"{month_index_to_date('next.t - 1')} AS gap_end",
            "next.t - point.t - 1 AS months",
        )
    )
