"""Sales volume reports by state and product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import sum_non_null
from tidysheets.functions.periods import is_four_digit_year
from tidysheets.functions.text import count_true, quote
from tidysheets.jobs import job
from tidysheets.model import CUBIC_METRES, DIESEL, MARKET_KEY, MONTHS, OIL
from tidysheets.operators.combining import aggregate, join_lookup, top_per_group
from tidysheets.operators.layers import to_silver
from tidysheets.operators.matching import match_fuels, match_states
from tidysheets.operators.series import sum_by_year, sum_yearly_volume
from tidysheets.sources.inputs import read_combined_bronze, read_bronze, read_input


def volume_by_state(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum volume by `group_cols`, `uf`, `product` and `unit`. Accepts gold or silver rows; silver is 12x cheaper."""
    volume_expr = "volume" if "volume" in df.columns else sum_non_null(MONTHS)
    return aggregate(
        df, [*group_cols, "uf", "product", "unit"], f"sum({volume_expr}) AS volume"
    )


@job
def sales_by_uf_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum oil-derivative fuel sales by state and product, across all sources and years.

    Monthly values are included even if the year is missing or invalid; reported totals are ignored. A group whose
    months are all null has a null volume.
    """
    return volume_by_state(to_silver(read_bronze(spark, data_dir, OIL)))


@job
def diesel_by_uf_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum diesel sales by state and type, using the same rules as `sales_by_uf_product`."""
    return volume_by_state(
        to_silver(read_bronze(spark, data_dir, DIESEL))
    ).withColumnRenamed("product", "diesel_type")


@job
def conformed_state_reports(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Conform both state reports to the official state and fuel names, so misspellings do not split a group.

    Unmatched states and products, such as private brands, keep their original spelling, so no volume is dropped.
    `spellings` is the number of rows from the unconformed reports that were merged.
    """
    volumes_df = volume_by_state(
        to_silver(read_combined_bronze(spark, data_dir)), ["dataset"]
    )
    matched_df = match_fuels(
        match_states(volumes_df, read_input(spark, data_dir, "states")),
        read_input(spark, data_dir, "fuels"),
        max_distance,
    )
    conformed_df = matched_df.selectExpr(
        "dataset",
        "coalesce(state.estado, uf) AS uf",
        "coalesce(fuel.product, product) AS product",
        "unit",
        "volume",
    )
    return aggregate(
        conformed_df,
        ["dataset", "uf", "product", "unit"],
        "sum(volume) AS volume",
        "count(*) AS spellings",
    )


@job
def monthly_pivot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the workbook's pivot table across all sources: twelve months and a total per product, state and year.

    Equivalent to pivoting the monthly gold rows, but computed from silver to skip the unpivot. Months with no
    volume are null, and rows without a four-digit year are excluded.
    """
    silver_df = to_silver(read_combined_bronze(spark, data_dir)).filter(
        is_four_digit_year("year")
    )
    return sum_by_year(silver_df, ["dataset", *MARKET_KEY]).selectExpr(
        "*",
        f"{sum_non_null(MONTHS)} AS total",
        f"{count_true(f'{month} IS NOT NULL' for month in MONTHS)} AS months_reported",
    )


@job
def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each product's yearly volume and source count to the `state`, `region` and `country` levels.

    Regions come from the official state list, not the sales rows. Unlisted states are kept with a null region.
    """
    sales_df = sum_yearly_volume(
        to_silver(read_combined_bronze(spark, data_dir)),
        ["dataset", *MARKET_KEY, "source_id"],
    )
    regions_df = read_input(spark, data_dir, "states").selectExpr(
        "estado AS uf", "regiao"
    )
    return spark.sql(
        """
        SELECT dataset, product, unit, year,
               CASE WHEN grouping(uf) = 0 THEN 'state' WHEN grouping(regiao) = 0 THEN 'region' ELSE 'country' END
                   AS level,
               regiao, uf, sum(volume) AS volume, count(DISTINCT source_id) AS sources
        FROM {sales}
        GROUP BY dataset, product, unit, year, ROLLUP(regiao, uf)
        """,
        sales=join_lookup(sales_df, regions_df, ["uf"], "left"),
    )


@job
def top_states_per_product(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return the `top` states by volume for each product and year, with their share of the national total."""
    group_cols = ["dataset", "product", "unit", "year"]
    yearly_df = sum_yearly_volume(
        to_silver(read_combined_bronze(spark, data_dir)), ["dataset", *MARKET_KEY]
    )
    top_states_df = top_per_group(
        yearly_df, group_cols, "round(volume, 6) DESC, uf", top
    )
    return top_states_df.join(
        aggregate(yearly_df, group_cols, "sum(volume) AS country"), group_cols
    ).selectExpr(
        *group_cols, "position", "uf", "volume", "try_divide(volume, country) AS share"
    )


@job
def volume_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly litres per capita for each oil product, by state and nationally.

    Only rows with an official state spelling are included. The national population includes states with no sales.
    """
    oil_df = to_silver(read_bronze(spark, data_dir, OIL)).filter(
        f"unit = {quote(CUBIC_METRES)}"
    )
    # Each window partition has at most one row per official state.
    return spark.sql(
        """
        SELECT product, uf, year, volume,
               if(population > 0, 1000 * volume / population, NULL) AS litres_per_person,
               if(everyone > 0, 1000 * sum(volume) OVER (PARTITION BY product, year) / everyone, NULL)
                   AS country_litres_per_person
        FROM {sales}
        JOIN (SELECT estado AS uf, population, (SELECT sum(population) FROM {states}) AS everyone FROM {states})
            USING (uf)
        """,
        sales=sum_yearly_volume(oil_df, ["product", "uf"]),
        states=read_input(spark, data_dir, "states"),
    )
