"""Aggregate monthly values by series or market.

A volume is valid if it is non-null and its row has a product, a state and a four-digit year. A month's value is
the sum of its valid volumes. Rows stay in wide format (12 month columns) through every shuffle, and rows with the
same key are pre-aggregated before it. A series then has at most one row per four-digit year, which bounds the
size of every window and array over a series, regardless of the number of input rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidysheets.functions.measures import exceeds_tolerance, sum_non_null
from tidysheets.functions.periods import is_four_digit_year, month_index, month_start
from tidysheets.functions.text import all_not_null, array_of, comma_join, struct_of
from tidysheets.model import MARKET_KEY, MONTHS
from tidysheets.operators.combining import aggregate, rebalance_by_year


def filter_dated_rows(silver_df: DataFrame) -> DataFrame:
    """Return the silver rows that have a product, a state and a four-digit year.

    Rows without any volume are dropped downstream. A filter on all 12 months would be pushed down below the column
    renames, where the optimizer infers a variant of it for every combination of old and new names.
    """
    return silver_df.filter(
        f"{all_not_null(MARKET_KEY)} AND {is_four_digit_year('year')}"
    )


def sum_by_year(
    df: DataFrame, group_cols: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Sum each month column by group and `year`; a month without any volume is null."""
    return aggregate(
        df,
        [*group_cols, "year"],
        *(f"sum({month}) AS {month}" for month in MONTHS),
        *extra_aggs,
    )


def aggregate_yearly_values(
    silver_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and `year`, with the monthly values in columns `jan` to `dez`."""
    return sum_by_year(filter_dated_rows(silver_df), group_cols)


def sum_yearly_volume(silver_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the valid volumes by group and `year` into `volume`."""
    totals_df = aggregate(
        filter_dated_rows(silver_df),
        [*group_cols, "year"],
        f"sum({sum_non_null(MONTHS)}) AS volume",
    )
    return totals_df.filter("volume IS NOT NULL")


def with_prior_year(yearly_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pack the 12 values into a `months` array and add `prior_months` for the previous calendar year, or null."""
    lag_expr = f"lag(struct(year, months)) OVER (PARTITION BY {comma_join(group_cols)} ORDER BY year)"
    packed_df = yearly_df.selectExpr(
        *group_cols, "year", f"{array_of(MONTHS)} AS months"
    )
    return packed_df.selectExpr("*", f"{lag_expr} AS before").selectExpr(
        *packed_df.columns,
        "if(before.year = year - 1, before.months, NULL) AS prior_months",
    )


def unpivot_by_month(
    yearly_df: DataFrame, id_cols: Sequence[str], **value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot several sets of 12 monthly expressions at once, each starting with January.

    Returns 12 rows per input row, with `id_cols`, `year`, `month`, `year_month` and one column per set.
    """
    packed_df = yearly_df.selectExpr(
        *id_cols,
        "year",
        *(f"{array_of(exprs)} AS {name}" for name, exprs in value_cols.items()),
    )
    monthly_df = packed_df.selectExpr(
        "*", f"explode({array_of(map(str, range(1, 13)))}) AS month"
    )
    return monthly_df.selectExpr(
        *id_cols,
        "year",
        "month",
        f"{month_start('year', 'month')} AS year_month",
        *(f"{name}[month - 1] AS {name}" for name in value_cols),
    )


def aggregate_monthly_totals(
    yearly_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate one row per source, group and year into monthly `volume` and `sources` count, clustered by year."""
    totals_df = sum_by_year(
        yearly_df,
        group_cols,
        *(f"count({month}) AS sources_{month}" for month in MONTHS),
    )
    monthly_df = unpivot_by_month(
        rebalance_by_year(totals_df),
        group_cols,
        volume=MONTHS,
        sources=[f"sources_{month}" for month in MONTHS],
    )
    return monthly_df.drop("month")


def find_monthly_mismatches(
    df: DataFrame, group_cols: Sequence[str], is_right_expr: str
) -> DataFrame:
    """Return the months where `left_volume` and `right_volume` differ or only one of them is null.

    `is_right_expr` identifies each row's side, so a single aggregation replaces an outer join.
    """
    sides_df = aggregate(
        df,
        [*group_cols, "year"],
        f"{array_of(f'sum(if({is_right_expr}, NULL, {month}))' for month in MONTHS)} AS left_volume",
        f"{array_of(f'sum(if({is_right_expr}, {month}, NULL))' for month in MONTHS)} AS right_volume",
    )
    monthly_df = sides_df.selectExpr(
        *group_cols,
        "year",
        "posexplode(arrays_zip(left_volume, right_volume)) AS (place, both)",
    )
    comparison_df = monthly_df.selectExpr(
        *group_cols, f"{month_start('year', 'place + 1')} AS year_month", "both.*"
    )
    return comparison_df.filter(
        f"(left_volume IS NULL) != (right_volume IS NULL) OR {exceeds_tolerance('left_volume', 'right_volume')}"
    )


def to_monthly_values(yearly_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null monthly `volume`, with its `month_index` in `t`.

    Rows are partitioned and sorted while still in wide format, so windows over each group need no further shuffle.
    """
    sorted_df = yearly_df.repartition(*group_cols).sortWithinPartitions(
        *group_cols, "year"
    )
    monthly_df = unpivot_by_month(sorted_df, group_cols, volume=MONTHS).filter(
        "volume IS NOT NULL"
    )
    return monthly_df.selectExpr("*", f"{month_index('year', 'month')} AS t")


def collect_histories(yearly_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect each group's values into `history`, a time-ordered and possibly empty array of (`t`, `volume`)."""
    collected_df = aggregate(
        yearly_df,
        group_cols,
        f"sort_array(collect_list(struct(year, {comma_join(MONTHS)}))) AS years",
    )
    points_expr = array_of(
        struct_of(t=month_index("y.year", str(month_number)), volume=f"y.{month}")
        for month_number, month in enumerate(MONTHS, 1)
    )
    history_expr = f"filter(flatten(transform(years, y -> {points_expr})), point -> point.volume IS NOT NULL)"
    return collected_df.selectExpr(*group_cols, f"{history_expr} AS history")


def pair_consecutive_values(
    series_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Explode each history into one row per `point`, paired with the `next` point (null for the last one)."""
    pairs_df = series_df.selectExpr(
        *group_cols, "history AS point", "slice(history, 2, size(history)) AS next"
    )
    return pairs_df.selectExpr(*group_cols, "inline(arrays_zip(point, next))")
