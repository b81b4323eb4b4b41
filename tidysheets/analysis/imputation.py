"""Imputation of missing monthly volumes."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidysheets.functions.measures import sum_nulls_as_zero, is_balanced
from tidysheets.functions.periods import month_index_to_date, month_index
from tidysheets.functions.text import all_not_null, array_of, count_true
from tidysheets.jobs import job
from tidysheets.model import (
    RECORD_KEY,
    MARKET_KEY,
    MONTH_MEASURES,
    MONTHS,
    OIL,
    SERIES_KEY,
)
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.layers import HAS_COMPLETE_KEY, to_silver, with_key
from tidysheets.operators.series import (
    unpivot_by_month,
    pair_consecutive_values,
    collect_histories,
    aggregate_yearly_values,
)
from tidysheets.sources.inputs import read_combined_bronze, read_bronze

ALL_MONTHS_MASK = (1 << len(MONTHS)) - 1

# Raking fails unless fitted and observed monthly totals match within this relative tolerance by the iteration limit.
RAKING_TOLERANCE = 1e-9
MAX_NEWTON_STEPS = 500


@job
def fill_short_gaps(
    spark: SparkSession, data_dir: str, *, max_gap: int = 3
) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap` months in each oil series and flag the new rows as `filled`.

    Longer gaps are left unfilled. Zeros and negatives count as reported values and are never replaced.
    """
    series_df = collect_histories(
        aggregate_yearly_values(
            to_silver(read_bronze(spark, data_dir, OIL)), SERIES_KEY
        ),
        SERIES_KEY,
    )
    spans_df = pair_consecutive_values(series_df, SERIES_KEY).selectExpr(
        *SERIES_KEY,
        "point.*",
        "next.volume - point.volume AS rise",
        "next.t - point.t AS span",
    )
    steps_df = spans_df.selectExpr(
        "*", f"explode(sequence(0, if(span <= {max_gap + 1:d}, span - 1, 0))) AS step"
    )
    return steps_df.selectExpr(
        *SERIES_KEY,
        f"{month_index_to_date('t + step')} AS year_month",
        "if(step = 0, volume, volume + rise * step / span) AS volume",
        "step > 0 AS filled",
    )


@job
def allocate_withheld_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the excess of a row's reported total over its monthly sum to the row's null months.

    The `remainder` is split in proportion to the product's seasonal weights across all sources and years, or
    equally if the product has no sales in any of those months.
    """
    product_key = ["product", "unit"]
    keyed_df = with_key(read_bronze(spark, data_dir, OIL)).filter(HAS_COMPLETE_KEY)
    weights_df = aggregate(
        keyed_df,
        product_key,
        *(f"sum(greatest({month}, 0D)) AS weight_{month}" for month in MONTH_MEASURES),
    )
    months_sum = sum_nulls_as_zero(MONTH_MEASURES)
    withheld_df = keyed_df.filter(
        f"vol_total > {months_sum} AND NOT {is_balanced()} AND NOT {all_not_null(MONTH_MEASURES)}"
    )

    weight_exprs = [
        f"if({month} IS NULL, weight_{month}, NULL)" for month in MONTH_MEASURES
    ]
    exploded_df = join_lookup(withheld_df, weights_df, product_key).selectExpr(
        *RECORD_KEY,
        f"round(vol_total - {months_sum}, 6) AS remainder",
        f"{sum_nulls_as_zero(weight_exprs)} AS all_weights",
        f"{count_true(f'{month} IS NULL' for month in MONTH_MEASURES)} AS empty_months",
        f"posexplode({array_of(weight_exprs)}) AS (place, weight)",
    )
    return exploded_df.filter("weight IS NOT NULL").selectExpr(
        *RECORD_KEY,
        "place + 1 AS month",
        "remainder",
        "if(all_weights > 0, remainder * weight / all_weights, remainder / empty_months) AS estimate",
    )


@job
def provisional_market_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_month: date = date(2025, 6, 1),
    max_lag: int = 6,
) -> DataFrame:
    """Return each market's volume for the last `max_lag` months, including estimates for late-reporting sources.

    Reporting lag biases recent totals downward. If a source last reported at most `max_lag` months ago, the series
    it reported in that month count as `awaited` in later months. Each is estimated as its prior-year volume times
    `growth`, which is computed from the market's series that are positive in both years and defaults to 1.
    """
    series_key = ["dataset", *SERIES_KEY]
    source_key = ["dataset", "source_id"]
    current_month = month_index(str(reporting_month.year), str(reporting_month.month))
    cutoff_month = f"({current_month} - {max_lag:d})"
    silver_df = to_silver(read_combined_bronze(spark, data_dir))
    recent_df = silver_df.filter(
        f"year BETWEEN {cutoff_month} DIV 12 - 1 AND {reporting_month.year}"
    )
    series_df = collect_histories(
        aggregate_yearly_values(recent_df, series_key), series_key
    ).selectExpr(
        *series_key,
        "map_from_entries(history) AS volumes",
        f"array_max(filter(history.t, t -> t <= {current_month})) AS latest",
    )
    sources_df = aggregate(series_df, source_key, "max(latest) AS source_latest")
    monthly_df = (
        join_lookup(series_df, sources_df, source_key)
        .selectExpr("*", f"explode(sequence({cutoff_month} + 1, {current_month})) AS t")
        .selectExpr(
            "*",
            "try_element_at(volumes, t) AS volume",
            "try_element_at(volumes, t - 12) AS before",
        )
    )
    is_comparable = "volume > 0 AND before > 0"
    is_awaited = f"latest = source_latest AND latest >= {cutoff_month} AND t > latest AND before > 0"
    markets_df = aggregate(
        monthly_df,
        ["dataset", *MARKET_KEY, "t"],
        "count(volume) AS reporting",
        f"count_if({is_awaited}) AS awaited",
        "coalesce(sum(volume), 0D) AS reported_volume",
        f"coalesce(sum(if({is_comparable}, volume, NULL)) / sum(if({is_comparable}, before, NULL)), 1D) AS growth",
        f"sum(if({is_awaited}, before, 0D)) AS awaited_before",
    )
    return markets_df.filter("reporting + awaited > 0").selectExpr(
        "dataset",
        *MARKET_KEY,
        f"{month_index_to_date('t')} AS year_month",
        "reporting",
        "awaited",
        "reported_volume",
        "growth",
        "reported_volume + growth * awaited_before AS provisional_volume",
    )


def fit_month_factors(
    patterns: np.ndarray, pattern_totals: np.ndarray, month_totals: np.ndarray
) -> np.ndarray:
    """Fit month factors so that the fitted marginal totals match the observed ones, by pattern and by month.

    A pattern is a bitmask of reported months. The result is the limit of iterative proportional fitting, computed
    with damped Newton steps, which converge quickly even when the only complete series has very low volume.
    Raises `ArithmeticError` if the fit does not converge.
    """
    reported_mask = (patterns[:, None] >> np.arange(len(MONTHS))) & 1
    factors = month_totals / (
        (pattern_totals / reported_mask.sum(axis=1)) @ reported_mask
    )
    for _ in range(MAX_NEWTON_STEPS):
        shares = reported_mask * factors / (reported_mask @ factors)[:, None]
        fitted = pattern_totals @ shares
        hessian = np.diag(fitted) - (shares.T * pattern_totals) @ shares
        scale = np.sqrt(fitted)
        scaled_step, *_ = np.linalg.lstsq(
            hessian / np.outer(scale, scale), (month_totals - fitted) / scale, 1e-14
        )
        step = scaled_step / scale
        step_range = np.ptp(step)
        if step_range < 1e-11:
            break
        factors = factors * np.exp(
            (step - step.mean()) * np.log1p(step_range) / step_range
        )
    fitted = pattern_totals @ (
        reported_mask * factors / (reported_mask @ factors)[:, None]
    )
    if not np.allclose(fitted, month_totals, rtol=RAKING_TOLERANCE, atol=0):
        raise ArithmeticError(
            f"Raking did not converge: fits add up to {fitted}, and values to {month_totals}"
        )
    return factors


@F.arrow_udf(ArrayType(DoubleType()))
def _fit_month_factors_batch(
    patterns: pa.Array, pattern_totals: pa.Array, month_totals: pa.Array
) -> pa.Array:
    groups = zip(patterns, pattern_totals, month_totals)
    factors = [
        fit_month_factors(*(list_scalar.values.to_numpy() for list_scalar in group))
        for group in groups
    ]
    return pa.array(factors, pa.list_(pa.float64()))


@job
def rake_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a series' missing months from its level and the month factors of its product and year.

    Positive values are modelled as a series factor times a month factor. This requires at least one complete series
    per group; other groups produce no estimates. Series that report the same months are pre-aggregated, so the
    solver receives at most 4,095 rows per group regardless of the number of series.
    """
    group_key = ["product", "unit", "year"]
    volume_exprs = [f"if({month} > 0, {month}, 0D)" for month in MONTHS]
    pattern_expr = " + ".join(
        f"if({month} > 0, {1 << i}, 0)" for i, month in enumerate(MONTHS)
    )
    series_df = aggregate_yearly_values(
        to_silver(read_bronze(spark, data_dir, OIL)), SERIES_KEY
    ).selectExpr(
        "*",
        f"{pattern_expr} AS pattern",
        f"{' + '.join(volume_exprs)} AS sold",
        f"NOT {all_not_null(MONTHS)} AS has_gap",
    )
    patterns_df = aggregate(
        series_df,
        [*group_key, "pattern"],
        "sum(sold) AS sold",
        "bool_or(has_gap) AS has_gap",
        *(f"sum({expr}) AS {month}" for expr, month in zip(volume_exprs, MONTHS)),
    )
    groups_df = aggregate(
        patterns_df.filter("sold > 0"),
        group_key,
        "sort_array(collect_list(struct(pattern, sold))) AS patterns",
        f"{array_of(f'sum({month})' for month in MONTHS)} AS month_totals",
        f"max(pattern) = {ALL_MONTHS_MASK} AND bool_or(has_gap) AS wanted",
    ).filter("wanted")
    factors_df = groups_df.select(
        *group_key,
        _fit_month_factors_batch(
            "patterns.pattern", "patterns.sold", "month_totals"
        ).alias("factors"),
    )

    reported_factor_sum = " + ".join(
        f"if({month} > 0, factors[{i}], 0D)" for i, month in enumerate(MONTHS)
    )
    levels_df = join_lookup(
        series_df.filter("has_gap AND sold > 0"), factors_df, group_key, "left"
    ).selectExpr("*", f"sold / ({reported_factor_sum}) AS level")
    estimate_exprs = [
        f"if({month} IS NULL, level * factors[{i}], NULL)"
        for i, month in enumerate(MONTHS)
    ]
    return (
        unpivot_by_month(levels_df, SERIES_KEY, estimate=estimate_exprs)
        .filter("estimate IS NOT NULL")
        .drop("year", "month")
    )
