"""Level, trend and seasonality of each series. Log-based methods use only positive values."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.periods import month_index_to_date
from tidysheets.functions.text import array_of, comma_join, struct_of
from tidysheets.jobs import job
from tidysheets.model import DIESEL, MONTHS, OIL, SERIES_KEY
from tidysheets.operators.combining import aggregate
from tidysheets.operators.layers import to_silver
from tidysheets.operators.series import (
    unpivot_by_month,
    collect_histories,
    to_monthly_values,
    aggregate_yearly_values,
)
from tidysheets.sources.inputs import read_combined_bronze, read_bronze

SERIES_WINDOW_SPEC = f"PARTITION BY {comma_join(SERIES_KEY)} ORDER BY t"
FULL_SERIES_WINDOW = f"OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def _read_positive_oil_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    yearly_df = aggregate_yearly_values(
        to_silver(read_bronze(spark, data_dir, OIL)), SERIES_KEY
    )
    return to_monthly_values(yearly_df, SERIES_KEY).filter("volume > 0")


@job
def series_level_shifts(
    spark: SparkSession, data_dir: str, *, min_run: int = 12
) -> DataFrame:
    """Detect the month of the strongest level shift in each oil series, e.g. after losing a customer.

    Each series is split into two segments of at least `min_run` values, minimizing the squared deviation of the
    log values from their segment mean. Ties go to the earliest change point. Levels are geometric means.
    Cumulative sums give the gain of every candidate split in a single pass.
    """
    log_volumes_df = _read_positive_oil_volumes(spark, data_dir).selectExpr(
        *SERIES_KEY, "t", "ln(volume) AS x"
    )
    cumulative_df = log_volumes_df.selectExpr(
        *SERIES_KEY,
        "t",
        f"row_number() OVER ({SERIES_WINDOW_SPEC}) - 1 AS months_before",
        f"sum(x) OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sum_before",
        f"count(*) {FULL_SERIES_WINDOW} AS n",
        f"sum(x) {FULL_SERIES_WINDOW} AS sum_all",
    ).filter(f"months_before >= {min_run:d} AND n - months_before >= {min_run:d}")
    splits_df = cumulative_df.selectExpr(
        *SERIES_KEY,
        "t",
        "months_before",
        "CAST(n - months_before AS INT) AS months_after",
        "sum_before / months_before AS mean_before",
        "(sum_all - sum_before) / (n - months_before) AS mean_after",
        "pow(sum_before - months_before * sum_all / n, 2) * n / (months_before * (n - months_before)) AS gain",
    )
    best_splits_df = splits_df.selectExpr(
        "*", f"max(gain) {FULL_SERIES_WINDOW} AS best_gain"
    ).filter("gain >= best_gain - 1e-9")
    change_points_df = aggregate(
        best_splits_df,
        SERIES_KEY,
        "min(struct(t, months_before, months_after, mean_before, mean_after)) AS split",
    )
    return change_points_df.selectExpr(
        *SERIES_KEY,
        f"{month_index_to_date('split.t')} AS shift_month",
        "split.months_before",
        "split.months_after",
        "exp(split.mean_before) AS level_before",
        "exp(split.mean_after) AS level_after",
        "exp(split.mean_after - split.mean_before) AS ratio",
    )


@job
def seasonally_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each oil series using classical multiplicative decomposition.

    `trend` is the centred moving average over 13 consecutive months, with both endpoints at half weight.
    `season_index` is a calendar month's mean ratio to the trend, normalized so that the 12 indices average 1.
    Series that are too short or too sparse to yield all 12 indices are dropped.
    """
    is_contiguous = f"lead(t, 6) OVER ({SERIES_WINDOW_SPEC}) - lag(t, 6) OVER ({SERIES_WINDOW_SPEC}) = 12"
    inner_sum = f"sum(volume) OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)"
    endpoint_sum = f"lag(volume, 6) OVER ({SERIES_WINDOW_SPEC}) + lead(volume, 6) OVER ({SERIES_WINDOW_SPEC})"
    trend_df = _read_positive_oil_volumes(spark, data_dir).selectExpr(
        "*",
        f"if({is_contiguous}, {inner_sum} / 12 + ({endpoint_sum}) / 24, NULL) AS trend",
    )

    seasonal_ratios = (
        f"avg(if(month = {month}, volume / trend, NULL)) {FULL_SERIES_WINDOW}"
        for month in range(1, 13)
    )
    raw_indices_df = trend_df.selectExpr("*", f"{array_of(seasonal_ratios)} AS raw")
    mean_index = f"({' + '.join(f'raw[{i}]' for i in range(12))}) / 12"
    seasonal_df = raw_indices_df.selectExpr(
        *SERIES_KEY,
        "year_month",
        "volume",
        "trend",
        f"raw[month - 1] / ({mean_index}) AS season_index",
    )
    return seasonal_df.filter("season_index IS NOT NULL").selectExpr(
        "*", "volume / season_index AS adjusted"
    )


@job
def smooth_level_and_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    level_gain: float = 0.3,
    trend_gain: float = 0.03,
    damping: float = 0.9,
) -> DataFrame:
    """Estimate each diesel series' current level, trend and next-month forecast by damped exponential smoothing.

    The level is initialized to the first value and the trend to 0. Each month's forecast error updates the level
    with weight `level_gain` and the trend with weight `trend_gain`. Across missing months the trend only decays,
    so its contribution is a geometric sum.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    decay = f"pow({damping}D, point.t - state.t)"
    prediction = (
        f"(state.level + state.trend * {damping}D * (1 - {decay}) / (1 - {damping}D))"
    )
    next_state = struct_of(
        t="point.t",
        level=f"{prediction} + {level_gain}D * (point.volume - {prediction})",
        trend=f"state.trend * {decay} + {trend_gain}D * (point.volume - {prediction})",
    )
    initial_state = struct_of(
        t="get(history, 0).t", level="get(history, 0).volume", trend="0D"
    )
    histories_df = collect_histories(
        aggregate_yearly_values(
            to_silver(read_bronze(spark, data_dir, DIESEL)), SERIES_KEY
        ),
        SERIES_KEY,
    )
    smoothed_df = histories_df.selectExpr(
        *SERIES_KEY,
        "size(history) AS months",
        f"aggregate(history, {initial_state}, (state, point) -> {next_state}) AS state",
    )
    return smoothed_df.filter("months > 0").selectExpr(
        *SERIES_KEY,
        f"{month_index_to_date('state.t')} AS last_month",
        "months",
        "state.level",
        "state.trend",
        f"state.level + {damping}D * state.trend AS outlook",
    )


@job
def fit_series_trends(
    spark: SparkSession, data_dir: str, *, min_months: int = 24
) -> DataFrame:
    """Estimate each series' seasonally adjusted annual growth; a `growth_factor` of 1.05 means 5% a year.

    Log values are fitted by least squares with a linear time trend and one intercept per calendar month. The slope
    equals the pooled within-month slope, so only per-month sums of squares are needed. `spread_factor` is the
    typical ratio between an observed and a fitted value.
    """
    group_cols = ["dataset", *SERIES_KEY]
    yearly_df = aggregate_yearly_values(
        to_silver(read_combined_bronze(spark, data_dir)), group_cols
    ).repartition(*group_cols)
    log_volumes_df = unpivot_by_month(
        yearly_df, group_cols, x=[f"ln({month})" for month in MONTHS]
    ).filter("x IS NOT NULL")
    monthly_stats_df = aggregate(
        log_volumes_df,
        [*group_cols, "month"],
        "count(*) AS n",
        *(f"regr_{stat}(x, year) AS {stat}" for stat in ("sxx", "sxy", "syy")),
    )
    fits_df = aggregate(
        monthly_stats_df,
        group_cols,
        "CAST(sum(n) AS INT) AS months",
        "try_divide(sum(sxy), sum(sxx)) AS slope",
        "sum(syy) - try_divide(pow(sum(sxy), 2), sum(sxx)) AS unexplained",
    )
    return fits_df.filter(f"months >= {min_months:d}").selectExpr(
        *group_cols,
        "months",
        "exp(slope) AS growth_factor",
        "exp(sqrt(greatest(unexplained, 0D) / months)) AS spread_factor",
    )
