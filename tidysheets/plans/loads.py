"""Load the silver and gold layers from bronze."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import sum_non_null
from tidysheets.jobs import job
from tidysheets.model import (
    DIESEL,
    GOLD_COLUMNS,
    MONTH_MEASURES,
    MONTHS,
    OIL,
    SILVER_COLUMNS,
    Dataset,
)
from tidysheets.operators.combining import aggregate
from tidysheets.operators.layers import stored_gold, to_silver, with_key
from tidysheets.operators.revisions import filter_newer_than_stored, without_keys
from tidysheets.session import for_each_dataset, staged
from tidysheets.sources.inputs import read_combined_bronze, read_bronze
from tidysheets.sources.lake import Lake, union_datasets, revised_rows


def load_silver(
    bronze: DataFrame,
    lake: Lake,
    dataset: Dataset,
    run_id: str | None = None,
    keep_revisions: bool = False,
) -> None:
    """Overwrite a dataset's silver table from bronze, preserving revised keys if `keep_revisions` is set."""
    lake.write_silver(dataset, to_silver(bronze), run_id, keep_revisions)


def load_gold(
    lake: Lake,
    dataset: Dataset,
    run_id: str | None = None,
    as_of: datetime | None = None,
    keep_revisions: bool = False,
) -> None:
    """Overwrite a dataset's gold table with monthly rows from its silver table, shuffling before the unpivot.

    With `keep_revisions`, rows previously merged into gold are preserved with their load timestamps, unless silver
    has the same or a newer revision. The write is atomic, so readers never see the unrevised values.
    """
    silver = lake.silver(dataset)
    gold = lake.gold(dataset)
    base_version = gold.version() if keep_revisions else None
    silver_rows = silver.read()
    metadata = silver.facts()
    if (
        not base_version
        or (revised := revised_rows(gold, metadata.get("has_sources", True))) is None
    ):
        gold.replace(
            stored_gold(gold.clustered(silver_rows, copies=len(MONTHS)), as_of),
            run_id,
            base_version,
            **metadata,
        )
        return
    with staged(
        silver.with_bucket(filter_newer_than_stored(revised, silver_rows))
    ) as preserved_rows:
        reloaded_rows = gold.clustered(
            without_keys(silver_rows, preserved_rows.filter("month = 1")),
            like=silver_rows,
            copies=len(MONTHS),
        )
        merged = gold.in_file_order(
            stored_gold(reloaded_rows, as_of).unionByName(gold.gathered(preserved_rows))
        )
        gold.replace(merged, run_id, base_version, **metadata | {"has_revisions": True})


def load_gold_directly(bronze: DataFrame, lake: Lake, dataset: Dataset) -> None:
    """Overwrite a dataset's gold table from bronze without writing silver."""
    lake.write_gold(dataset, to_silver(bronze))


def _load_through_silver(data_dir: str, lake: Lake, dataset: Dataset) -> Lake:
    load_silver(read_bronze(lake.spark, data_dir, dataset), lake, dataset)
    return lake


def _load_through_gold(data_dir: str, lake: Lake, dataset: Dataset) -> Lake:
    load_gold(_load_through_silver(data_dir, lake, dataset), dataset)
    return lake


@job
def silver_oil_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load oil silver from bronze, partitioned by year, with product and unit split. Return the stored rows.

    Nothing is filtered: duplicates, blank rows and rows without a year are kept. The table is fully overwritten.
    """
    lake = _load_through_silver(data_dir, Lake(spark, out), OIL)
    return lake.scan_silver(OIL).select(*SILVER_COLUMNS, "source_id")


@job
def silver_diesel_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load diesel silver from bronze, partitioned by year, as `silver_oil_load` does for oil."""
    lake = _load_through_silver(data_dir, Lake(spark, out), DIESEL)
    return lake.scan_silver(DIESEL).select(*SILVER_COLUMNS, "source_id")


@job
def gold_oil_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load oil silver, then unpivot its monthly volumes into gold, partitioned by year. Return the stored rows.

    Every silver row produces exactly twelve gold rows, so an empty month is a row with a null volume.
    """
    return (
        _load_through_gold(data_dir, Lake(spark, out), OIL)
        .scan_gold(OIL)
        .select(*GOLD_COLUMNS)
    )


@job
def gold_diesel_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load diesel silver, then unpivot its monthly volumes into gold, as `gold_oil_load` does for oil."""
    return (
        _load_through_gold(data_dir, Lake(spark, out), DIESEL)
        .scan_gold(DIESEL)
        .select(*GOLD_COLUMNS)
    )


def audit_layers(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return each layer's row count and volume per `dataset` and `year`. A year missing from a layer shows 0 rows."""
    layer_volumes = (
        with_key(bronze)
        .selectExpr(
            "dataset",
            "year",
            "'bronze' AS layer",
            f"{sum_non_null(MONTH_MEASURES)} AS volume",
        )
        .unionByName(gold.selectExpr("dataset", "year", "'gold' AS layer", "volume"))
        .unionByName(
            silver.selectExpr(
                "dataset",
                "year",
                "'silver' AS layer",
                f"{sum_non_null(MONTHS)} AS volume",
                "total",
            ),
            allowMissingColumns=True,
        )
    )
    layers = ("bronze", "silver", "gold")
    return aggregate(
        layer_volumes,
        ["dataset", "year"],
        *(f"count_if(layer = '{layer}') AS {layer}_rows" for layer in layers),
        *(
            f"sum(volume) FILTER (WHERE layer = '{layer}') AS {layer}_volume"
            for layer in layers
        ),
        "sum(total) AS reported_total",
    )


@job
def layer_totals_audit(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load silver and gold, then reconcile row counts and volumes across the stored layers.

    Silver must have as many rows as bronze and gold twelve times as many, all with the same volume.
    `reported_total` sums the totals reported by the sources, which may differ.
    """
    lake = Lake(spark, out)
    for_each_dataset(spark, lambda dataset: _load_through_gold(data_dir, lake, dataset))
    return audit_layers(
        read_combined_bronze(spark, data_dir),
        union_datasets(lake.scan_silver),
        union_datasets(lake.scan_gold),
    )
