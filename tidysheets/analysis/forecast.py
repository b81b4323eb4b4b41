"""One-year forecasts per series, with prediction intervals calibrated by backtesting on the previous year."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tidysheets.functions.periods import month_start
from tidysheets.functions.text import array_of
from tidysheets.jobs import job
from tidysheets.model import MONTHS, OIL, SERIES_KEY
from tidysheets.operators.combining import aggregate
from tidysheets.operators.layers import to_silver
from tidysheets.operators.series import aggregate_yearly_values
from tidysheets.session import materialize
from tidysheets.sources.inputs import read_bronze

# Seasonality is estimated from all prior complete years and smoothed with 12-month and 6-month Fourier terms.
HARMONICS = 2

# Last year's growth is mostly noise, so it is clipped and damped before extrapolation.
MAX_GROWTH = 0.15
GROWTH_DAMPING = 0.3

# Expected level drift on the log scale, which applies even to a noise-free series.
LEVEL_DRIFT = 0.04

# The 10th and 90th percentiles of the standard normal, and their prior weight as a number of backtest errors.
NORMAL_QUANTILES = (-1.2816, 1.2816)
NORMAL_PRIOR_WEIGHT = 50

_FORECAST_SCHEMA = StructType(
    [StructField("centre", ArrayType(DoubleType())), StructField("scale", DoubleType())]
)


def forecast_log_volumes(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return next year's twelve log volumes and their error scale, given log volumes shaped (series, year, month).

    Years must be complete and sorted, and the last two must immediately precede the forecast year. Medians make the
    seasonality, level and growth estimates robust to a mistyped month.
    """
    angles = np.outer(np.arange(12), np.arange(1, HARMONICS + 1)) * 2 * np.pi / 12
    fourier_basis = np.hstack([np.cos(angles), np.sin(angles)])
    seasonality = (
        np.median(logs - np.median(logs, axis=2, keepdims=True), axis=1)
        @ fourier_basis
        @ fourier_basis.T
        / 6
    )

    prior_year = logs[:, -2] - seasonality
    last_year = logs[:, -1] - seasonality
    level = (np.median(last_year, axis=1) + np.median(last_year[:, 6:], axis=1)) / 2
    growth = np.clip(np.median(last_year - prior_year, axis=1), -MAX_GROWTH, MAX_GROWTH)
    noise = (
        1.4826
        * np.median(np.abs(np.diff(np.hstack([prior_year, last_year]))), axis=1)
        / np.sqrt(2)
    )
    return (level + GROWTH_DAMPING * growth)[:, None] + seasonality, np.hypot(
        noise, LEVEL_DRIFT
    )


@F.arrow_udf(_FORECAST_SCHEMA)
def _forecast_batch(logs: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(logs).to_numpy()
    centre = np.empty((len(logs), 12))
    scale = np.empty(len(logs))
    for size in np.unique(sizes):
        mask = sizes == size
        centre[mask], scale[mask] = forecast_log_volumes(
            logs.filter(mask).flatten().to_numpy().reshape(-1, size // 12, 12)
        )
    centre_array = pa.array(list(centre), pa.list_(pa.float64()))
    return pa.StructArray.from_arrays(
        [centre_array, pa.array(scale)], _FORECAST_SCHEMA.names
    )


def _values_for_year(year: str | int) -> str:
    return f"coalesce(try_element_at(years, {year}), array_repeat(CAST(NULL AS DOUBLE), 12))"


def _forecast_year(series_df: DataFrame, year: int) -> DataFrame:
    """Forecast each month of `year` from prior years only, for series whose previous 24 months are all positive."""
    recent_values = (
        f"concat({_values_for_year(year - 2)}, {_values_for_year(year - 1)})"
    )
    is_positive = "volume -> coalesce(volume > 0, false)"
    is_complete_prior_year = (
        f"entry -> entry.key < {year} AND forall(entry.value, {is_positive})"
    )
    history = f"flatten(filter(array_sort(map_entries(years)), {is_complete_prior_year}).value)"
    eligible_df = series_df.filter(
        f"forall({recent_values}, {is_positive})"
    ).selectExpr(
        *SERIES_KEY,
        f"transform({history}, volume -> ln(volume)) AS logs",
        f"{_values_for_year(year)} AS actual",
        f"{_values_for_year(year - 1)} AS baseline",
    )
    forecasts_df = eligible_df.withColumn("model", _forecast_batch("logs")).selectExpr(
        *SERIES_KEY, "actual", "baseline", "model.*"
    )
    return forecasts_df.selectExpr(
        *SERIES_KEY,
        "scale",
        "posexplode(arrays_zip(centre, actual, baseline)) AS (place, month)",
    )


def _calibrate_interval(backtest_df: DataFrame) -> tuple[float, float]:
    """Return the 10th and 90th percentiles of the scaled errors, shrunk toward normal quantiles for small samples.

    Rounding and clamping limit the number of distinct values that the exact percentile has to count.
    """
    scaled_error = "round(greatest(least((ln(month.actual) - month.centre) / scale, 10D), -10D), 2)"
    observed_df = backtest_df.filter("month.actual > 0")
    count, quantiles = observed_df.selectExpr(
        "count(*)", f"percentile({scaled_error}, array(0.1D, 0.9D))"
    ).first()
    return blend_interval(count, quantiles or NORMAL_QUANTILES)


def blend_interval(sample_size: int, quantiles: Sequence[float]) -> tuple[float, float]:
    """Return the weighted mean of the empirical and normal quantiles, widened if needed to contain the forecast."""
    low, high = np.average(
        [quantiles, NORMAL_QUANTILES],
        axis=0,
        weights=[sample_size, NORMAL_PRIOR_WEIGHT],
    ).tolist()
    return min(low, 0.0), max(high, 0.0)


@job
def forecast_monthly_volumes(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Forecast the twelve months of `year` for each oil series, with an 80% prediction interval from `low` to `high`.

    A series must have positive values in all 24 preceding months. The forecast combines its recent level, damped
    growth and smoothed seasonality. The interval is calibrated by backtesting the same model on the previous year.
    No data from `year` onward is used for fitting, so `actual` is a holdout value. `baseline` is the seasonal naive
    benchmark: the value twelve months earlier.
    """
    silver_df = to_silver(read_bronze(spark, data_dir, OIL)).filter(f"year <= {year:d}")
    year_map_expr = (
        f"map_from_entries(collect_list(struct(year, {array_of(MONTHS)}))) AS years"
    )
    series_df = materialize(
        aggregate(
            aggregate_yearly_values(silver_df, SERIES_KEY), SERIES_KEY, year_map_expr
        )
    )
    low, high = _calibrate_interval(_forecast_year(series_df, year - 1))
    return _forecast_year(series_df, year).selectExpr(
        *SERIES_KEY,
        f"{month_start(str(year), 'place + 1')} AS year_month",
        "exp(month.centre) AS forecast",
        f"exp(month.centre + scale * {low}D) AS low",
        f"exp(month.centre + scale * {high}D) AS high",
        "month.actual",
        "month.baseline",
    )
