"""Market reports: concentration, source turnover, product mix and year-over-year changes."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import sum_non_null
from tidysheets.functions.text import quote
from tidysheets.jobs import job
from tidysheets.model import CUBIC_METRES, DIESEL, MARKET_KEY, MONTHS, OIL, SERIES_KEY
from tidysheets.operators.combining import aggregate, join_lookup, top_per_group
from tidysheets.operators.layers import to_silver
from tidysheets.operators.series import (
    filter_dated_rows,
    with_prior_year,
    aggregate_yearly_values,
    sum_yearly_volume,
)
from tidysheets.sources.inputs import read_combined_bronze, read_bronze, read_input


@job
def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute concentration metrics and the leading source for each market and year.

    `hhi` is the Herfindahl-Hirschman index, the sum of squared market shares (1 for a single seller). Only sources
    with a positive yearly volume are included.
    """
    group_cols = ["dataset", *MARKET_KEY, "year"]
    yearly_df = sum_yearly_volume(
        to_silver(read_combined_bronze(spark, data_dir)), ["dataset", *SERIES_KEY]
    )
    sellers_df = yearly_df.selectExpr(
        *group_cols, "source_id", "round(volume, 6) AS sold"
    ).filter("sold > 0")
    totals_df = aggregate(
        sellers_df,
        group_cols,
        "count(*) AS sources",
        "sum(sold) AS volume",
        "sum(sold * sold) AS squares",
    )
    leaders_df = aggregate(
        top_per_group(sellers_df, group_cols, "sold DESC, source_id", 4),
        group_cols,
        "min_by(source_id, position) AS leader_id",
        "sum(sold) AS top_four",
    )
    return totals_df.join(leaders_df, group_cols).selectExpr(
        *group_cols,
        "sources",
        "volume",
        "least(squares / (volume * volume), 1D) AS hhi",
        "leader_id",
        "least(top_four / volume, 1D) AS top_four_share",
    )


@job
def growth_by_source_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each oil market's year-over-year change by new, churned and retained sources.

    Growth of `stayed_volume` over `stayed_prior_volume` reflects demand; the rest comes from changes in which sources
    report. Each row is emitted for its own year and as the next year's prior value, which avoids a self-join.
    """
    sales_df = filter_dated_rows(
        to_silver(read_bronze(spark, data_dir, OIL))
    ).selectExpr(*SERIES_KEY, "year", f"{sum_non_null(MONTHS)} AS sold")
    stacked_df = sales_df.selectExpr(
        *SERIES_KEY,
        "stack(2, year, sold, NULL, year + 1, NULL, sold) AS (year, now, before)",
    )
    sources_df = aggregate(
        stacked_df, [*SERIES_KEY, "year"], "sum(now) AS now", "sum(before) AS before"
    )
    is_retained = "now IS NOT NULL AND before IS NOT NULL"
    return aggregate(
        sources_df.filter("now IS NOT NULL OR before IS NOT NULL"),
        [*MARKET_KEY, "year"],
        "count_if(before IS NULL) AS entered",
        "count_if(now IS NULL) AS left_count",
        f"count_if({is_retained}) AS stayed",
        "sum(if(before IS NULL, now, 0D)) AS entered_volume",
        "sum(if(now IS NULL, before, 0D)) AS left_volume",
        f"sum(if({is_retained}, now, 0D)) AS stayed_volume",
        f"sum(if({is_retained}, before, 0D)) AS stayed_prior_volume",
    )


@job
def diesel_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each diesel type's share of its state's yearly diesel volume, along with its prior-year share."""
    group_cols = ["uf", "unit", "year"]
    yearly_df = sum_yearly_volume(
        to_silver(read_bronze(spark, data_dir, DIESEL)), MARKET_KEY
    )
    shares_df = join_lookup(
        yearly_df,
        aggregate(yearly_df, group_cols, "sum(volume) AS all_types"),
        group_cols,
    ).selectExpr(
        *group_cols,
        "product AS diesel_type",
        "volume",
        "try_divide(volume, all_types) AS share",
    )
    window = "OVER (PARTITION BY uf, unit, diesel_type ORDER BY year)"
    return shares_df.selectExpr(
        "*",
        f"if(lag(year) {window} = year - 1, lag(share) {window}, NULL) AS prior_share",
    )


@job
def product_substitution(
    spark: SparkSession, data_dir: str, *, min_observations: int = 24
) -> DataFrame:
    """Correlate the growth of official fuels in each state to find complements and substitutes.

    `correlation` is the Pearson correlation of two products' year-over-year log growth, across the sources and
    months where both are non-null. Products are paired only within a source, state and year, so the official fuel
    list bounds the number of pairs.
    """
    fuels_df = read_input(spark, data_dir, "fuels").select("product")
    oil_df = to_silver(read_bronze(spark, data_dir, OIL)).filter(
        f"unit = {quote(CUBIC_METRES)}"
    )
    keys = ["source_id", "product", "uf"]
    yearly_df = with_prior_year(
        aggregate_yearly_values(
            join_lookup(oil_df, fuels_df, ["product"], "left_semi"), keys
        ),
        keys,
    )
    growth_expr = "zip_with(months, prior_months, (now, before) -> if(now > 0 AND before > 0, ln(now / before), NULL))"
    baskets_df = aggregate(
        yearly_df.filter("prior_months IS NOT NULL").selectExpr(
            *keys, "year", f"{growth_expr} AS growth"
        ),
        ["source_id", "uf", "year"],
        "sort_array(collect_list(struct(product, growth))) AS basket",
    )
    pairs_df = baskets_df.selectExpr(
        "uf", "basket", "posexplode(basket) AS (place, a)"
    ).selectExpr("uf", "a", "explode(slice(basket, place + 2, size(basket))) AS b")
    observations_df = (
        pairs_df.selectExpr(
            "uf",
            "a.product AS product_a",
            "b.product AS product_b",
            "a.growth AS x",
            "b.growth AS y",
        )
        .selectExpr("uf", "product_a", "product_b", "inline(arrays_zip(x, y))")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    pearson_expr = "greatest(least(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), 1D), -1D)"
    return aggregate(
        observations_df,
        ["uf", "product_a", "product_b"],
        "count(*) AS observations",
        f"if(min(x) < max(x) AND min(y) < max(y), {pearson_expr}, NULL) AS correlation",
    ).filter(f"observations >= {min_observations:d}")
