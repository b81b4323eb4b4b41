"""Serving layer for gold: SQL table registration, period queries and a combined table of all fuels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.text import quote
from tidysheets.jobs import job
from tidysheets.model import (
    DATASETS,
    DIESEL,
    DIESEL_AGGREGATE,
    GOLD_COLUMNS,
    MARKET_KEY,
    MONTHS,
    OIL,
    SERIES_KEY,
    Dataset,
)
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.layers import to_silver
from tidysheets.operators.series import (
    aggregate_monthly_totals,
    aggregate_yearly_values,
)
from tidysheets.plans.loads import load_gold_directly
from tidysheets.session import for_each_dataset
from tidysheets.sources.inputs import read_bronze
from tidysheets.sources.lake import YEAR_PARTITION_COLUMNS, Lake, union_datasets


def _load_both_gold(data_dir: str, lake: Lake) -> Lake:
    def load_dataset(dataset: Dataset) -> None:
        load_gold_directly(read_bronze(lake.spark, data_dir, dataset), lake, dataset)

    for_each_dataset(lake.spark, load_dataset)
    return lake


def register_gold(lake: Lake, prefix: str = "gold_") -> dict[Dataset, str]:
    """Register both gold tables as `<prefix><dataset>` and return their names. The tables reflect all later writes."""
    table_names = {dataset: f"{prefix}{dataset.name}" for dataset in DATASETS}
    for_each_dataset(
        lake.spark, lambda dataset: lake.gold(dataset).register(table_names[dataset])
    )
    return table_names


def read_registered_tables(
    spark: SparkSession, table_names: dict[Dataset, str]
) -> DataFrame:
    """Query both registered tables through SQL and union their current contents with a `dataset` column."""
    return union_datasets(
        lambda dataset: spark.sql(
            "SELECT * FROM IDENTIFIER(:name)", {"name": table_names[dataset]}
        )
    )


def export_gold(lake: Lake, folder: str, fmt: str = "parquet") -> None:
    """Export published gold to new tables at `<folder>/<dataset>`, partitioned by year, for directory-based readers.

    `fmt` can be any format Spark can write, including `delta` if its JARs are installed.
    """

    def export_dataset(dataset: Dataset) -> None:
        lake.scan_gold(dataset).select(*GOLD_COLUMNS).write.save(
            f"{folder}/{dataset.name}", fmt, partitionBy="year"
        )

    for_each_dataset(lake.spark, export_dataset)


@job
def register_gold_tables(
    spark: SparkSession, data_dir: str, *, out: str | None = None, prefix: str = "gold_"
) -> DataFrame:
    """Write and register both gold tables, then query summary statistics per dataset and year through SQL.

    The default table names are `gold_sales_oil_fuels` and `gold_sales_diesel`. Registration is idempotent.
    """
    table_names = register_gold(_load_both_gold(data_dir, Lake(spark, out)), prefix)
    union_sql = " UNION ALL ".join(
        f"SELECT {quote(dataset.name)} AS dataset, * FROM {name}"
        for dataset, name in table_names.items()
    )
    return spark.sql(f"""
        SELECT dataset, year,
               count(*) AS row_count,
               count_if(volume IS NULL) AS null_volumes,
               sum(volume) AS volume,
               min(year_month) FILTER (WHERE volume IS NOT NULL) AS first_month,
               max(year_month) FILTER (WHERE volume IS NOT NULL) AS last_month
        FROM ({union_sql})
        GROUP BY dataset, year
    """)


def volumes_in_period(
    gold_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Aggregate volume per dataset, market and month from `first_month` to `last_month`, inclusive.

    Spark cannot infer the year partition from a date predicate, so both are filtered to enable partition pruning.
    """
    period_df = gold_df.filter(
        f"year BETWEEN {first_month.year} AND {last_month.year}"
        f" AND year_month BETWEEN DATE '{first_month.replace(day=1).isoformat()}' AND DATE '{last_month.isoformat()}'"
    )
    return aggregate(
        period_df,
        ["dataset", *MARKET_KEY, "year_month"],
        "sum(volume) AS volume",
        "count(volume) AS reported",
        "count_if(volume IS NULL) AS unreported",
    )


@job
def query_gold_period(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    first_month: date = date(2023, 7, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Write both gold tables and query one period, reading only the matching year partitions.

    `reported` counts the non-null volumes in each sum and `unreported` counts the nulls.
    """
    lake = _load_both_gold(data_dir, Lake(spark, out))
    years = range(first_month.year, last_month.year + 1)
    return volumes_in_period(
        union_datasets(lambda dataset: lake.scan_gold(dataset, years)),
        first_month,
        last_month,
    )


def combine_fuels(oil_df: DataFrame, diesel_df: DataFrame) -> DataFrame:
    """Compute monthly volume and source count per dataset and market from both silver tables.

    The oil dataset's diesel aggregate is excluded for months in which the same source reports any diesel type for
    that state and unit. The result is clustered by year.
    """
    coverage_key = ["source_id", "unit", "uf", "year"]
    diesel_yearly_df = aggregate_yearly_values(diesel_df, SERIES_KEY)
    coverage_df = aggregate(
        diesel_yearly_df,
        coverage_key,
        *(f"count({month}) > 0 AS split_{month}" for month in MONTHS),
    )
    oil_yearly_df = join_lookup(
        aggregate_yearly_values(oil_df, SERIES_KEY),
        coverage_df.selectExpr("*", f"{quote(DIESEL_AGGREGATE)} AS product"),
        [*coverage_key, "product"],
        "left",
    )
    masked_oil_df = oil_yearly_df.selectExpr(
        *SERIES_KEY,
        "year",
        *(f"if(split_{month}, NULL, {month}) AS {month}" for month in MONTHS),
    )
    totals_df = aggregate_monthly_totals(
        union_datasets({OIL: masked_oil_df, DIESEL: diesel_yearly_df}.get),
        ["dataset", *MARKET_KEY],
    )
    return totals_df.filter("sources > 0")


@job
def combined_fuel_series(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write one monthly table of all fuels, with diesel split by type where available and never double-counted."""
    table = Lake(spark, out).table("gold", "all_fuels", YEAR_PARTITION_COLUMNS)
    table.replace(
        combine_fuels(
            *(
                to_silver(read_bronze(spark, data_dir, dataset))
                for dataset in (OIL, DIESEL)
            )
        )
    )
    return table.read().drop("year")
