"""Reconcile the lake's layers with each other and with the workbook registry, per workbook.

Writes are atomic per table, but not across the lake's six tables. A single-table rollback or an interrupted ingestion
or withdrawal leaves a workbook in only some of them. The audit identifies those workbooks without decoding any.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.text import comma_join, quote
from tidysheets.jobs import job
from tidysheets.model import DATASETS, RECORD_KEY, Dataset
from tidysheets.operators.combining import aggregate, union_all
from tidysheets.operators.layers import (
    to_monthly_rows,
    select_silver_columns,
    to_silver,
)
from tidysheets.operators.revisions import without_keys
from tidysheets.plans.corrections import upsert_gold
from tidysheets.plans.intake import (
    WORKBOOK_KEY,
    get_registry_version,
    handled_workbooks,
    withdraw_workbooks,
    withdrawn_workbooks,
)
from tidysheets.plans.refresh import run_pipeline
from tidysheets.plans.upkeep import find_duplicate_downloads
from tidysheets.session import stage
from tidysheets.sources.inputs import read_input
from tidysheets.sources.lake import Lake, revised_rows
from tidysheets.sources.table import TableNotReadyError

LAYERS = ("bronze", "silver", "gold")

# Statuses that require no action.
HEALTHY_STATUSES = ("sound", "unreadable", "withdrawn")


def audit_workbooks(lake: Lake) -> DataFrame:
    """Return the monthly row count per layer and a `status` for each registered, withdrawn or stored workbook.

    - `sound`, `unreadable`, `withdrawn`: the tables are consistent.
    - `lingering`: the workbook was withdrawn but still has rows. Withdraw it again.
    - `unrecorded`: it has rows but is missing from the registry or marked unreadable. Rerun the ingestion.
    - `uneven`, `altered`: its row counts or its values, respectively, differ between layers. Reload it.

    Revised keys are excluded from all layers. Bronze and silver are only checked if the last refresh loaded them, so
    missing rows go undetected in a gold-only lake. Layers are compared by checksums that are partially aggregated
    within each task, so skew across workbooks is not a problem.
    """
    if not (registry_version := get_registry_version(lake)):
        raise TableNotReadyError(
            f"{lake.root} has no record of the workbooks in its gold tables"
        )
    checksums_df = union_all(
        df
        for dataset in DATASETS
        for df in _compute_month_checksums(lake, dataset, registry_version.run_id)
    )
    audit_df = checksums_df.unionByName(
        handled_workbooks(lake).read().select(*WORKBOOK_KEY, "readable"),
        allowMissingColumns=True,
    )
    if (withdrawn_table := withdrawn_workbooks(lake)).exists():
        withdrawn_df = withdrawn_table.read().selectExpr(
            *WORKBOOK_KEY, "'withdrawn' AS place"
        )
        audit_df = audit_df.unionByName(withdrawn_df, allowMissingColumns=True)
    workbooks_df = aggregate(
        audit_df,
        WORKBOOK_KEY,
        "bool_or(readable) AS readable",
        "bool_or(place <=> 'withdrawn') AS withdrawn",
        *(f"count_if(place = '{layer}') AS {layer}_months" for layer in LAYERS),
        *(
            f"sum(checksum) FILTER (WHERE place = '{layer}') AS {layer}_checksum"
            for layer in LAYERS
        ),
    )
    loaded_layers = [
        layer
        for layer in LAYERS[:-1]
        if _is_loaded(lake, layer, registry_version.run_id)
    ]

    def differs_from_gold(metric: str) -> str:
        return (
            " OR ".join(
                f"NOT {layer}_{metric} <=> gold_{metric}" for layer in loaded_layers
            )
            or "false"
        )

    has_rows = "bronze_months + silver_months + gold_months > 0"
    status_expr = f"""CASE
        WHEN withdrawn THEN if({has_rows}, 'lingering', 'withdrawn')
        WHEN readable IS NOT TRUE THEN if({has_rows}, 'unrecorded', 'unreadable')
        WHEN {differs_from_gold("months")} THEN 'uneven'
        WHEN {differs_from_gold("checksum")} THEN 'altered'
        ELSE 'sound' END AS status"""
    return workbooks_df.selectExpr(
        *WORKBOOK_KEY, *(f"{layer}_months" for layer in LAYERS), status_expr
    )


def _is_loaded(lake: Lake, layer: str, refresh_id: str | None) -> bool:
    return bool(refresh_id) and all(
        lake.table(layer, dataset.name).loaded_by(refresh_id) for dataset in DATASETS
    )


def _compute_month_checksums(
    lake: Lake, dataset: Dataset, refresh_id: str | None
) -> Iterator[DataFrame]:
    """Yield a DataFrame per layer with `workbook_id`, `place` (the layer) and a `checksum` per unrevised monthly row."""
    lineage_cols = ("source_id", "workbook_id", "row_idx")
    layer_dfs = {"gold": lake.scan_gold(dataset)}
    if _is_loaded(lake, "silver", refresh_id):
        layer_dfs["silver"] = lake.scan_silver(dataset)
    if _is_loaded(lake, "bronze", refresh_id):
        layer_dfs["bronze"] = select_silver_columns(
            to_silver(lake.scan_bronze(dataset))
        )
    revised_dfs = [
        df
        for df in map(revised_rows, (lake.silver(dataset), lake.gold(dataset)))
        if df is not None
    ]
    if revised_dfs:
        revised_keys_df = stage(
            union_all(df.select(*RECORD_KEY) for df in revised_dfs).distinct()
        )
        layer_dfs = {
            layer: without_keys(df, revised_keys_df) for layer, df in layer_dfs.items()
        }
    # xxhash64 skips nulls, so hash the null flags too. Casting to decimal keeps the sum of hashes from overflowing.
    hash_cols = (*RECORD_KEY, "row_idx", "month", "volume")
    hash_expr = f"xxhash64({quote(dataset.name)}, {comma_join(hash_cols)}, {comma_join(f'isnull({name})' for name in hash_cols)})"
    for layer, df in layer_dfs.items():
        monthly_df = (
            df if layer == "gold" else to_monthly_rows(df, lineage_cols)
        ).filter("workbook_id IS NOT NULL")
        yield monthly_df.selectExpr(
            *WORKBOOK_KEY,
            f"'{layer}' AS place",
            f"CAST({hash_expr} AS DECIMAL(28, 0)) AS checksum",
        )


@job
def audit_loaded_workbooks(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Refresh the lake, upsert the revisions and withdraw duplicate downloads, then audit the result.

    Returns one row per workbook, with each layer's monthly row count for unrevised keys and whether the layers agree.
    """
    lake = Lake(spark, out)
    workbooks_df = read_input(spark, data_dir, "workbooks")
    run_pipeline(workbooks_df, lake, max_unbalanced=None)
    upsert_gold(read_input(spark, data_dir, "oil_revisions"), lake)
    withdraw_workbooks(find_duplicate_downloads(workbooks_df), lake)
    return audit_workbooks(lake)
