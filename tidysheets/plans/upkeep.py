"""Maintenance of a live lake: rolling back loads, withdrawing or reloading workbooks, and looking up series."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import is_balanced, sum_non_null
from tidysheets.functions.text import quote
from tidysheets.jobs import job
from tidysheets.model import (
    DATASETS,
    MARKET_KEY,
    MONTH_MEASURES,
    MONTHS,
    OIL,
    POSITION_COLUMNS,
    SERIES_KEY,
    Dataset,
)
from tidysheets.operators.combining import (
    aggregate,
    hint_hash_join,
    join_lookup,
    union_all,
)
from tidysheets.operators.layers import HAS_COMPLETE_KEY, to_silver, with_key
from tidysheets.operators.revisions import (
    VERSION_COLUMNS,
    apply_revisions,
    filter_keyed_revisions,
)
from tidysheets.plans.extract import build_bronze_rows, decode_downloads, stored_bronze
from tidysheets.plans.intake import (
    WORKBOOK_KEY,
    handled_workbooks,
    reinstate_workbooks,
    reload_workbooks,
    withdraw_workbooks,
)
from tidysheets.plans.refresh import run_pipeline
from tidysheets.session import materialize, stage
from tidysheets.sources.inputs import read_bronze, read_input
from tidysheets.sources.lake import Lake, union_datasets


@job
def publish_and_roll_back_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    name: str = f"published_{OIL.name}",
) -> DataFrame:
    """Simulate reloading live oil gold: an initial load, an interrupted reload, a completed reload and a rollback.

    The reload uses the bronze rows with a complete key, with revisions applied. After each `stage`, per-year metrics
    are computed both from the table path and through its SQL `name`, which is registered only once. Reloads are
    atomic: both access methods return either all old rows or all new rows.
    """
    lake = Lake(spark, out)
    bronze_df = read_bronze(spark, data_dir, OIL)
    gold_table = lake.gold(OIL)
    revised_df = apply_revisions(
        bronze_df, read_input(spark, data_dir, "oil_revisions")
    ).filter(HAS_COMPLETE_KEY)

    def run_initial_load() -> None:
        lake.write_gold(OIL, to_silver(bronze_df))
        gold_table.register(name)

    stages = {
        "loaded": run_initial_load,
        "stopped": lambda: lake.draft_gold(OIL, revised_df),
        "reloaded": lambda: lake.write_gold(OIL, revised_df),
        "rolled_back": gold_table.roll_back,
    }
    metrics_dfs = []
    for stage_name, run_stage in stages.items():
        run_stage()
        dfs_by_access_method = {
            "path": gold_table.read(),
            "name": spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": name}),
        }
        snapshot_df = union_all(
            df.selectExpr(
                f"{quote(stage_name)} AS stage",
                f"{quote(access_method)} AS access",
                "year",
                "volume",
            )
            for access_method, df in dfs_by_access_method.items()
        )
        agg_exprs = (
            "count(*) AS row_count",
            "count_if(volume IS NULL) AS null_volumes",
            "sum(volume) AS volume",
        )
        metrics_dfs.append(
            materialize(aggregate(snapshot_df, ["stage", "access", "year"], *agg_exprs))
        )
    return union_all(metrics_dfs)


def create_workbook_ids_df(
    spark: SparkSession, workbook_ids: Sequence[int]
) -> DataFrame:
    """Create a DataFrame with a single `workbook_id` column from the given IDs."""
    return spark.createDataFrame(
        pa.table({"workbook_id": pa.array(workbook_ids, pa.int64())})
    )


def find_duplicate_downloads(workbooks_df: DataFrame) -> DataFrame:
    """Return the `workbook_id` of each download whose SHA-256 matches an earlier download from the same source."""
    hashed_df = workbooks_df.filter("content IS NOT NULL").selectExpr(
        "workbook_id", "source_id", "received_at", "sha2(content, 256) AS digest"
    )
    hashed_df = stage(hashed_df)
    dedup_key = ["source_id", "digest"]
    earliest_df = aggregate(
        hashed_df,
        dedup_key,
        "min(struct(received_at, workbook_id)).workbook_id AS first_id",
    )
    return (
        join_lookup(hashed_df, earliest_df, dedup_key)
        .filter("workbook_id != first_id")
        .select("workbook_id")
    )


def read_all_layers(lake: Lake) -> DataFrame:
    """Union all six stored tables as `dataset`, `layer`, `year`, `workbook_id` and `volume` (summed over a row's months)."""
    layers = {
        "bronze": (
            with_key(union_datasets(lake.scan_bronze)),
            sum_non_null(MONTH_MEASURES),
        ),
        "silver": (union_datasets(lake.scan_silver), sum_non_null(MONTHS)),
        "gold": (union_datasets(lake.scan_gold), "volume"),
    }
    return union_all(
        df.selectExpr(
            "dataset",
            f"{quote(layer)} AS layer",
            "year",
            "workbook_id",
            f"{volume_expr} AS volume",
        )
        for layer, (df, volume_expr) in layers.items()
    )


@job
def withdraw_loaded_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    workbook_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Refresh the lake, then remove the given workbooks from all layers without decoding or reloading anything.

    `workbook_ids` defaults to duplicate downloads from the same source. Returns, per stored table and year, the row
    counts before and after, and the remaining workbook count and volume.
    """
    lake = Lake(spark, out)
    workbooks_df = read_input(spark, data_dir, "workbooks")
    group_columns = ["dataset", "layer", "year"]
    reinstate_workbooks(lake)
    run_pipeline(workbooks_df, lake, max_unbalanced=None)
    before_df = materialize(
        aggregate(read_all_layers(lake), group_columns, "count(*) AS rows_before")
    )
    to_withdraw_df = (
        find_duplicate_downloads(workbooks_df)
        if workbook_ids is None
        else create_workbook_ids_df(spark, workbook_ids)
    )
    withdraw_workbooks(to_withdraw_df, lake)
    agg_exprs = (
        "count(*) AS rows_after",
        "count(DISTINCT workbook_id) AS workbooks_after",
        "sum(volume) AS volume_after",
    )
    after_df = aggregate(read_all_layers(lake), group_columns, *agg_exprs)
    return join_lookup(before_df, after_df, group_columns, "left").fillna(
        0, ["rows_after", "workbooks_after"]
    )


def find_wrongly_repaired_workbooks(workbooks_df: DataFrame, lake: Lake) -> DataFrame:
    """Return workbooks corrupted by the repair: most of their rows are balanced in the source but unbalanced in bronze.

    Only workbooks whose stored bronze rows are mostly unbalanced are decoded.
    """

    def filter_workbooks_by_majority(df: DataFrame, condition: str) -> DataFrame:
        majority_df = aggregate(
            df, WORKBOOK_KEY, f"2 * count_if({condition}) > count(*) AS most"
        )
        return join_lookup(
            workbooks_df,
            stage(majority_df.filter("most").select(*WORKBOOK_KEY)),
            WORKBOOK_KEY,
            "left_semi",
        )

    candidates_df = decode_downloads(
        filter_workbooks_by_majority(stored_bronze(lake), f"NOT {is_balanced()}")
    )
    return filter_workbooks_by_majority(
        union_all(
            build_bronze_rows(candidates_df, dataset, repair=False)
            for dataset in DATASETS
        ),
        is_balanced(),
    )


@job
def reload_unrotated_workbooks(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Refresh the lake, then find workbooks that were never rotated and reload them with repair disabled.

    Their rows are replaced in all layers; other rows are unchanged. Returns both stored gold tables with a
    `reloaded` flag for each row's workbook.
    """
    lake = Lake(spark, out)
    workbooks_df = read_input(spark, data_dir, "workbooks")
    run_pipeline(workbooks_df, lake, max_unbalanced=None)
    reload_workbooks(
        find_wrongly_repaired_workbooks(workbooks_df, lake), lake, repair=False
    )
    gold_df = union_datasets(lake.scan_gold).select(
        *POSITION_COLUMNS, "month", *MARKET_KEY, "volume", "year_month", "year"
    )
    registry_df = (
        handled_workbooks(lake)
        .read()
        .selectExpr(*WORKBOOK_KEY, "loaded_by = 'reload' AS reloaded")
    )
    return join_lookup(gold_df, hint_hash_join(registry_df), WORKBOOK_KEY)


def lookup_series_histories(
    lake: Lake, series_df: DataFrame, dataset: Dataset = OIL
) -> DataFrame:
    """Return all stored silver rows for each distinct series. An unmatched series yields one row with `found` false."""
    keys_df = stage(series_df.select(*SERIES_KEY).distinct())
    matched_df = lake.silver(dataset).lookup(keys_df)
    matched_df = matched_df.selectExpr(
        *SERIES_KEY, "true AS found", "year", "regiao", *MONTHS, "total"
    )
    unmatched_df = join_lookup(
        keys_df, matched_df.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_anti"
    )
    return matched_df.unionByName(
        unmatched_df.selectExpr("*", "false AS found"), allowMissingColumns=True
    )


@job
def lookup_stored_series(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    loads: int = 3,
    newest: int = 20,
) -> DataFrame:
    """Load oil silver from bronze in `loads` batches, then look up the history of the most recently revised series.

    The series come from the `newest` keyed revisions; the revisions themselves are not applied. Buckets split as the
    table grows, so a lookup reads a bounded amount of data per series and year.
    """
    if loads < 1:
        raise ValueError("loads must be at least 1")
    lake = Lake(spark, out)
    silver_df = to_silver(read_bronze(spark, data_dir, OIL))
    for batch_idx in range(loads):
        write_batch = lake.add_silver if batch_idx else lake.write_silver
        write_batch(
            OIL, silver_df.filter(f"pmod(xxhash64(source_id), {loads:d}) = {batch_idx}")
        )
    revisions_df = (
        filter_keyed_revisions(read_input(spark, data_dir, "oil_revisions"))
        .select(*VERSION_COLUMNS, *SERIES_KEY)
        .distinct()
    )
    return lookup_series_histories(
        lake, revisions_df.orderBy(*VERSION_COLUMNS, ascending=False).limit(newest)
    )
