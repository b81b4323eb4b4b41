"""Approximate reports based on bounded-size sketches, trading a small, known error for lower cost."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.text import array_of, comma_join
from tidysheets.jobs import job
from tidysheets.model import MARKET_KEY, MONTHS, OIL
from tidysheets.operators.combining import aggregate
from tidysheets.operators.layers import to_silver
from tidysheets.operators.series import filter_dated_rows
from tidysheets.sources.inputs import read_combined_bronze, read_bronze
from tidysheets.sources.lake import Lake

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A sketch has at most 2 ** SKETCH_PRECISION registers, giving a standard error of 0.8% in at most 16 kB.
SKETCH_PRECISION = 14


@job
def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of monthly volumes per product and year, to set plausibility limits.

    Each estimate is an observed volume whose rank error is at most 0.1% of the group size.
    """
    group_cols = ["dataset", "product", "unit", "year"]
    volumes = filter_dated_rows(
        to_silver(read_combined_bronze(spark, data_dir))
    ).selectExpr(*group_cols, f"explode({array_of(MONTHS)}) AS volume")
    quantiles_expr = f"approx_percentile(volume, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY}) AS quantiles"
    return aggregate(
        volumes.filter("volume IS NOT NULL"),
        group_cols,
        "count(*) AS volumes",
        quantiles_expr,
    ).selectExpr(
        *group_cols,
        "volumes",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def sketch_active_sources(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the sources with a positive volume, per market and year."""
    active = filter_dated_rows(silver).filter(f"greatest({comma_join(MONTHS)}) > 0")
    return aggregate(
        active,
        [*MARKET_KEY, "year"],
        f"hll_sketch_agg(source_id, {SKETCH_PRECISION}) AS sketch",
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct `sources` per product at the `state_year`, `year` and `all` levels."""
    return sketches.sparkSession.sql(
        """
        SELECT product, unit,
               CASE WHEN grouping(uf) = 0 THEN 'state_year' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS level,
               uf, year, hll_sketch_estimate(hll_union_agg(sketch)) AS sources
        FROM {sketches}
        GROUP BY product, unit, ROLLUP(year, uf)
        """,
        sketches=sketches,
    )


@job
def approx_active_sources(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Estimate the number of distinct sources selling each oil product: per state and year, per year, and overall.

    Distinct counts are not additive, but sketches can be merged. One sketch per market and year is stored in
    `reports/active_source_sketches`, and every level is rolled up from those.
    """
    table = Lake(spark, out).table("reports", "active_source_sketches")
    table.replace(sketch_active_sources(to_silver(read_bronze(spark, data_dir, OIL))))
    return roll_up_sketches(table.read())
