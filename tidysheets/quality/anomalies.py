"""Unsupervised anomaly detection for monthly values and rows."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.arrays import sorted_median
from tidysheets.functions.measures import is_balanced
from tidysheets.functions.periods import is_four_digit_year, month_index_to_date
from tidysheets.functions.text import array_of
from tidysheets.jobs import job
from tidysheets.model import RECORD_KEY, MONTH_MEASURES, MONTHS, SERIES_KEY
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.layers import HAS_COMPLETE_KEY, to_silver, with_key
from tidysheets.operators.series import collect_histories, aggregate_yearly_values
from tidysheets.session import materialize
from tidysheets.sources.inputs import read_combined_bronze

# Z-score of the upper quartile of a normal distribution, which is also its MAD in standard deviations.
QUARTILE_Z_SCORE = 0.6745

# Lower bounds on the log-scale spread, so that a low-variance history does not inflate the scores of small changes.
MIN_LEVEL_SPREAD = 0.15
MIN_SHAPE_SPREAD = 0.08

# Smoothing prior: no seasonality and these spreads, weighted as PRIOR_ROWS pseudo-observations.
PRIOR_LEVEL_SPREAD = 0.3
PRIOR_SHAPE_SPREAD = 0.25
PRIOR_ROWS = 2


@job
def volume_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5, min_values: int = 12
) -> DataFrame:
    """Return monthly values that are outliers within their series, such as litres entered as cubic metres.

    `score` is the modified z-score of Iglewicz and Hoaglin: the deviation from the series' exact median, scaled
    by `mad`, the median absolute deviation. Series that are too short or nearly constant are excluded.
    """
    group_cols = ["dataset", *SERIES_KEY]
    series = collect_histories(
        aggregate_yearly_values(
            to_silver(read_combined_bronze(spark, data_dir)), group_cols
        ),
        group_cols,
    )
    medians = series.selectExpr(
        "*", "sort_array(history.volume) AS ascending"
    ).selectExpr(
        *group_cols,
        "history",
        f"if(size(history) >= {min_values:d}, {sorted_median('ascending')}, NULL) AS median_volume",
    )
    with_mad = medians.selectExpr(
        "*",
        "sort_array(transform(history.volume, volume -> abs(volume - median_volume))) AS distances",
    ).selectExpr(
        *group_cols, "history", "median_volume", f"{sorted_median('distances')} AS mad"
    )
    scored = with_mad.selectExpr(
        *group_cols, "median_volume", "mad", "inline_outer(history)"
    ).selectExpr(
        *group_cols,
        f"{month_index_to_date('t')} AS year_month",
        "volume",
        "median_volume",
        "mad",
        f"if(mad >= 1e-6, {QUARTILE_Z_SCORE}D * (volume - median_volume) / mad, NULL) AS score",
    )
    return scored.filter(f"abs(score) > {threshold}D")


@job
def suggest_unit_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = 1000.0,
    leeway: float = 3.0,
    min_months: int = 4,
) -> DataFrame:
    """Return monthly values that look like litres entered as cubic metres, each with a `suggested` correction.

    A value is flagged if dividing it by `factor` brings it within a factor of `leeway` of the median of its row's
    positive months. The row must have at least `min_months` positive months. `total_agrees` is true if the reported
    total matches the sum of the months after all corrections, which shows that only the months were mistyped.
    """
    rows = with_key(read_combined_bronze(spark, data_dir)).selectExpr(
        "dataset", *RECORD_KEY, "vol_total", f"{array_of(MONTH_MEASURES)} AS months"
    )
    medians = rows.selectExpr(
        "*", "sort_array(filter(months, volume -> volume > 0)) AS ascending"
    ).selectExpr(
        *rows.columns,
        f"if(size(ascending) >= {min_months:d}, {sorted_median('ascending')}, NULL) AS typical",
    )
    is_unit_error = (
        f"volume / {factor}D BETWEEN typical / {leeway}D AND typical * {leeway}D"
    )
    corrected = medians.selectExpr(
        "*",
        f"transform(months, volume -> if({is_unit_error}, volume / {factor}D, volume)) AS corrected",
    )
    corrections = corrected.selectExpr(
        "*", "posexplode(months) AS (place, volume)"
    ).filter("volume != corrected[place]")
    return corrections.selectExpr(
        "dataset",
        *RECORD_KEY,
        "place + 1 AS month",
        "volume",
        "corrected[place] AS suggested",
        "typical",
        f"{is_balanced(months=[f'corrected[{idx}]' for idx in range(len(MONTHS))])} AS total_agrees",
    )


def score_rows(silver: DataFrame) -> DataFrame:
    """Compute `history_score`, `peer_score` and their maximum, `score`, for silver rows with a `dataset` column.

    A row's level is the median log volume of its positive months, and its shape is each month's offset from that level.
    Both scores are robust z-scores: `history_score` compares the level with the rows of the same series, and
    `peer_score` is the largest deviation of any month from the same month across all rows of the product. The baseline
    shape and both spreads are shrunk toward a prior whose weight falls as rows are added, so one formula handles
    groups of any size. Both scores are null for a row without a level; `history_score` is null outside any series.
    """
    series_cols = ["dataset", *SERIES_KEY]
    product_cols = ["dataset", "product", "unit"]
    log_volumes = silver.selectExpr(
        "dataset",
        *RECORD_KEY,
        f"{array_of(f'ln({month})' for month in MONTHS)} AS logs",
    )
    sorted_logs = log_volumes.selectExpr(
        "*", "sort_array(array_compact(logs)) AS ascending"
    )
    rows = materialize(
        sorted_logs.selectExpr(
            *log_volumes.columns, f"{sorted_median('ascending')} AS level"
        )
    )

    level_stats = aggregate(
        rows.filter(f"{HAS_COMPLETE_KEY} AND {is_four_digit_year('year')}"),
        series_cols,
        f"{_quartiles_expr('level')} AS usual_level",
        "count(level) AS history",
    )
    shape_quartiles = array_of(
        _quartiles_expr(f"logs[{idx}] - level") for idx in range(len(MONTHS))
    )
    shape_stats = aggregate(
        rows, product_cols, f"{shape_quartiles} AS usual_shape", "count(level) AS peers"
    )
    level_spread = _smoothed_spread_expr(
        "usual_level", "history", PRIOR_LEVEL_SPREAD, MIN_LEVEL_SPREAD
    )
    shape_spread = _smoothed_spread_expr(
        "usual", "peers", PRIOR_SHAPE_SPREAD, MIN_SHAPE_SPREAD
    )
    month_z_score = (
        f"abs(x - level - usual[1] * peers / (peers + {PRIOR_ROWS})) / {shape_spread}"
    )
    scored = join_lookup(
        join_lookup(rows, level_stats, series_cols, "left"),
        shape_stats,
        product_cols,
        "left",
    ).selectExpr(
        "dataset",
        *RECORD_KEY,
        f"abs(level - usual_level[1]) / {level_spread} AS history_score",
        f"array_max(zip_with(logs, usual_shape, (x, usual) -> {month_z_score})) AS peer_score",
    )
    return scored.selectExpr(
        "*", "rint(100 * greatest(history_score, peer_score, 0D)) / 100 AS score"
    )


def _quartiles_expr(value: str) -> str:
    return f"approx_percentile({value}, array(0.25D, 0.5D, 0.75D), 1000)"


def _smoothed_spread_expr(
    quartiles: str, row_count: str, prior: float, min_spread: float
) -> str:
    observed = f"greatest(({quartiles}[2] - {quartiles}[0]) / {2 * QUARTILE_Z_SCORE}D, {min_spread}D)"
    return f"(({row_count} * {observed} + {PRIOR_ROWS * prior}D) / ({row_count} + {PRIOR_ROWS}))"


@job
def rank_unusual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every bronze row by its anomaly score against its own history and its peers; see `score_rows`.

    `position` is the rank within the dataset: 1 for the highest score, with ties sharing a rank. Scores have two
    decimals and a bounded range, so ranks are computed from their histogram, which avoids sorting the rows.
    """
    scored = materialize(score_rows(to_silver(read_combined_bronze(spark, data_dir))))
    higher_score_count = "sum(n) OVER (PARTITION BY dataset ORDER BY score DESC) - n"
    ranks = aggregate(scored, ["dataset", "score"], "count(*) AS n").selectExpr(
        "dataset", "score", f"{higher_score_count} + 1 AS position"
    )
    return join_lookup(scored, ranks, ["dataset", "score"])
