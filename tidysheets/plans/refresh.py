"""Full refresh of the bronze, silver and gold layers for both datasets in a single resumable run."""

import logging
import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import is_balanced
from tidysheets.jobs import job
from tidysheets.model import DATASETS, GOLD_COLUMNS, OIL, SHEET_COLUMNS, Dataset
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.plans.corrections import upsert_gold
from tidysheets.plans.extract import (
    bronze_status_table,
    load_bronze_from_sheets,
    load_bronze_from_workbooks,
    stored_bronze,
)
from tidysheets.plans.intake import (
    add_workbooks,
    handled_workbooks,
    exclude_withdrawn,
    reset_registry,
)
from tidysheets.plans.loads import load_gold, load_gold_directly, load_silver
from tidysheets.plans.serving import read_registered_tables, register_gold
from tidysheets.session import for_each_dataset, stage
from tidysheets.sources.folders import (
    list_workbook_files,
    load_file_contents,
    write_workbook_files,
)
from tidysheets.sources.inputs import read_bronze, read_input
from tidysheets.sources.lake import Lake, union_datasets, require_no_revisions

log = logging.getLogger(__name__)

STAGES = (
    "bronze",
    *(
        f"{layer}/{dataset.name}"
        for layer in ("silver", "gold")
        for dataset in DATASETS
    ),
)


class BronzeValidationError(RuntimeError):
    """Raised when bronze fails validation and must not replace the published data."""


def validate_bronze(lake: Lake, max_unbalanced: float) -> None:
    """Raise if bronze is empty or the fraction of a dataset's rows not matching their totals exceeds `max_unbalanced`."""
    unbalanced_ratios = aggregate(
        stored_bronze(lake), ["dataset"], f"avg(if({is_balanced()}, 0D, 1D)) AS share"
    ).collect()
    if not unbalanced_ratios:
        raise BronzeValidationError("The source gave no rows at all.")
    for dataset, ratio in unbalanced_ratios:
        if ratio > max_unbalanced:
            raise BronzeValidationError(
                f"{ratio:.0%} of the rows of {dataset} do not add up. Are they rotated?"
            )


def run_pipeline(
    source: DataFrame,
    lake: Lake,
    *,
    run_id: str | None = None,
    stop_after: str | None = None,
    as_of: datetime | None = None,
    repair: bool = True,
    all_cell_kinds: bool = False,
    max_unbalanced: float | None = 0.5,
    keep_revisions: bool = False,
) -> list[str]:
    """Run all `STAGES` on `source`, a table of workbooks or converted sheet rows, and return the stages executed.

    Each layer reads the previous stored layer, and each table is fully overwritten. The run aborts on the first
    failure. Rerunning with the same `run_id` resumes from the first stage whose tables that run did not finish.
    Bronze is always rebuilt from the source, so no row can be rotated twice. At the end, the workbooks are
    recorded in the registry so that `add_workbooks` and the stream do not load them again. Workbooks withdrawn
    from this lake are excluded. With `keep_revisions`, keys revised in silver or gold keep their revised values
    regardless of the source; if any such keys exist, the source must have a `source_id` column.

    With `all_cell_kinds`, boolean, date and error cells are read as null; otherwise they make an `.xlsx` workbook
    unreadable.

    Repairing an unrotated source would corrupt it, so such a source requires `repair=False`. As a safeguard, silver
    and gold are left unchanged if bronze is empty or its fraction of unbalanced rows exceeds `max_unbalanced`.
    Pass `max_unbalanced=None` to disable this check.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {', '.join(STAGES)}")
    if keep_revisions and "source_id" not in source.columns:
        require_no_revisions(*lake.layers())
    run_id, source = run_id or uuid.uuid4().hex, exclude_withdrawn(source, lake)
    has_files = "content" in source.columns
    bronze_tables = [lake.bronze(dataset) for dataset in DATASETS]

    def run_silver_stage(dataset: Dataset) -> None:
        if dataset == DATASETS[0] and max_unbalanced is not None:
            validate_bronze(lake, max_unbalanced)
        load_silver(lake.scan_bronze(dataset), lake, dataset, run_id, keep_revisions)

    if has_files:
        load_bronze = partial(
            load_bronze_from_workbooks, source, lake, run_id, repair, all_cell_kinds
        )
        tasks = [(load_bronze, [*bronze_tables, bronze_status_table(lake)])]
    else:
        tasks = [
            (
                partial(load_bronze_from_sheets, source, lake, run_id, repair),
                bronze_tables,
            )
        ]
    tasks += [
        (partial(run_silver_stage, dataset), [lake.silver(dataset)])
        for dataset in DATASETS
    ]
    run_gold_stage = partial(
        load_gold, lake, run_id=run_id, as_of=as_of, keep_revisions=keep_revisions
    )
    tasks += [
        (partial(run_gold_stage, dataset), [lake.gold(dataset)]) for dataset in DATASETS
    ]

    executed_stages = []
    for stage_name, (run_stage, tables) in zip(STAGES, tasks, strict=True):
        if executed_stages or not all(table.loaded_by(run_id) for table in tables):
            log.info("Run %s loads %s", run_id, stage_name)
            run_stage()
            executed_stages.append(stage_name)
        if stage_name == stop_after:
            break
    if (
        has_files
        and stage_name == STAGES[-1]
        and (executed_stages or not handled_workbooks(lake).loaded_by(run_id))
    ):
        reset_registry(bronze_status_table(lake).read(), lake, run_id)
    return executed_stages


def refresh_folder(folder: str, lake: Lake, **options) -> list[str]:
    """Run the pipeline on all files under `folder`, both `.xls` and `.xlsx`, accepting all cell types by default."""
    workbooks_df = load_file_contents(list_workbook_files(lake.spark, folder), folder)
    return run_pipeline(workbooks_df, lake, **{"all_cell_kinds": True} | options)


@job
def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load all downloaded workbooks into bronze, silver and gold, and return both stored gold tables.

    All editions and duplicate files are loaded, whether balanced or not. Unreadable workbooks are listed in
    `rejected/unreadable_workbooks`. Pass the `run_id` of a failed run to resume it.
    """
    lake = Lake(spark, out)
    run_pipeline(
        read_input(spark, data_dir, "workbooks"),
        lake,
        run_id=run_id,
        max_unbalanced=None,
    )
    return union_datasets(lake.scan_gold).select("dataset", *GOLD_COLUMNS)


@job
def refresh_from_mixed_downloads(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write current and legacy downloads to one folder, refresh all layers from it, and return the stored gold tables.

    `file_format` is detected from the file content, never the file name. Every file is loaded, even if it shares an
    ID with another. Boolean, date and error cells are read as null. Unreadable files are listed by file name.
    """
    lake = Lake(spark, out)
    folder = f"{lake.root}/files/{uuid.uuid4().hex}"
    for table_name, suffix in (("workbooks", "xlsx"), ("legacy_workbooks", "xls")):
        write_workbook_files(read_input(spark, data_dir, table_name), folder, suffix)
    refresh_folder(folder, lake, max_unbalanced=None)
    return union_datasets(lake.scan_gold).select(
        "file_format", "workbook_id", "dataset", *GOLD_COLUMNS
    )


@job
def refresh_then_merge_revisions(
    spark: SparkSession, data_dir: str, *, out: str | None = None, parts: int = 2
) -> DataFrame:
    """Refresh the lake, upsert the revisions into oil gold in `parts` batches, and query both gold tables by name.

    The latest revision of a key replaces all its rows, even those from newer workbooks. `created_at` is the refresh
    time for unrevised rows and the merge time for rows with a `revision_id`.
    """
    lake = Lake(spark, out)
    revisions_df = read_input(spark, data_dir, "oil_revisions")
    run_pipeline(read_input(spark, data_dir, "workbooks"), lake, max_unbalanced=None)
    table_names = register_gold(lake)
    for batch_idx in range(parts):
        upsert_gold(
            revisions_df.filter(f"pmod(revision_id, {parts:d}) = {batch_idx}"), lake
        )
    return read_registered_tables(spark, table_names).select(
        "dataset", "source_id", *GOLD_COLUMNS, "revision_id"
    )


@job
def refresh_keeping_revisions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load oil gold from bronze, upsert the revisions, then refresh from the workbooks while preserving the revisions.

    The refresh reads the revised rows from gold itself, so the revisions input is no longer needed. Returns both
    stored gold tables: no rows from the initial load remain, and each revised key has only its latest revision.
    """
    lake = Lake(spark, out)
    load_gold_directly(read_bronze(spark, data_dir, OIL), lake, OIL)
    upsert_gold(read_input(spark, data_dir, "oil_revisions"), lake)
    run_pipeline(
        read_input(spark, data_dir, "workbooks"),
        lake,
        max_unbalanced=None,
        keep_revisions=True,
    )
    return union_datasets(lake.scan_gold).select(
        "dataset", "source_id", *GOLD_COLUMNS, "revision_id"
    )


@job
def interleave_downloads_and_revisions(
    spark: SparkSession, data_dir: str, *, out: str | None = None, parts: int = 2
) -> DataFrame:
    """Ingest workbooks and revisions alternately in `parts` batches, as in production. Return both stored gold tables.

    The first workbook batch is a full refresh and the rest are incremental loads. A workbook that arrives after a
    revision does not restore the superseded values, so gold matches the result of `refresh_then_merge_revisions`
    regardless of how the inputs are batched.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    lake = Lake(spark, out)
    workbooks_df, revisions_df = (
        read_input(spark, data_dir, name) for name in ("workbooks", "oil_revisions")
    )
    for batch_idx in range(parts):
        load_batch = (
            partial(add_workbooks, loaded_by="addition")
            if batch_idx
            else partial(run_pipeline, max_unbalanced=None)
        )
        load_batch(
            workbooks_df.filter(
                f"pmod(xxhash64(workbook_id), {parts:d}) = {batch_idx}"
            ),
            lake,
        )
        upsert_gold(
            revisions_df.filter(
                f"pmod(xxhash64(revision_id), {parts:d}) = {batch_idx}"
            ),
            lake,
        )
    return union_datasets(lake.scan_gold).select(
        "dataset", "source_id", *GOLD_COLUMNS, "revision_id"
    )


@job
def refresh_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    stop_after: str = STAGES[1],
) -> DataFrame:
    """Refresh from converted sheets, stopping after `stop_after` (oil silver by default), then resume to completion.

    Simulates recovery from an interrupted run. The resumed run relies only on state stored in the lake. Returns the
    stored gold tables, which match those of an uninterrupted run.
    """
    lake = Lake(spark, out)
    sheet_rows_df = read_input(spark, data_dir, "sheet_rows")
    run_id = uuid.uuid4().hex
    run_pipeline(
        sheet_rows_df, lake, run_id=run_id, stop_after=stop_after, max_unbalanced=None
    )
    run_pipeline(sheet_rows_df, lake, run_id=run_id, max_unbalanced=None)
    return union_datasets(lake.scan_gold).select("dataset", *GOLD_COLUMNS)


def publish_balanced(lake: Lake) -> DataFrame:
    """Load gold from stored bronze, including only workbooks in which every row is balanced.

    Unbalanced rows are written to `rejected/unbalanced_rows`. Returns one validation result per workbook, with its
    row count and volume in the stored gold tables.
    """
    bronze_df = stored_bronze(lake)
    counts_df = aggregate(
        bronze_df,
        ["workbook_id"],
        "count(*) AS row_count",
        f"count_if(NOT {is_balanced()}) AS unbalanced",
    )
    validation_df = stage(counts_df.selectExpr("*", "unbalanced = 0 AS published"))
    lake.table("rejected", "unbalanced_rows").replace(
        bronze_df.filter(f"NOT {is_balanced()}")
    )

    def publish_dataset(dataset: Dataset) -> None:
        dataset_df = lake.scan_bronze(dataset).selectExpr(
            "workbook_id", "row_idx", *SHEET_COLUMNS
        )
        valid_df = join_lookup(
            dataset_df,
            validation_df.filter("published").select("workbook_id"),
            ["workbook_id"],
        )
        load_gold_directly(valid_df, lake, dataset)

    for_each_dataset(lake.spark, publish_dataset)
    gold_stats_df = aggregate(
        union_datasets(lake.scan_gold),
        ["workbook_id"],
        "count(*) AS found",
        "sum(volume) AS gold_volume",
    )
    return validation_df.join(gold_stats_df, "workbook_id", "left").selectExpr(
        *validation_df.columns, "coalesce(found, 0) AS gold_rows", "gold_volume"
    )


@job
def refresh_with_balance_gate(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Repair the sheets and publish to gold only the workbooks whose totals all match their monthly sums.

    An unbalanced row indicates an incorrect repair, so it blocks both datasets of its workbook without affecting
    other workbooks. Returns one validation result per workbook.
    """
    lake = Lake(spark, out)
    load_bronze_from_sheets(read_input(spark, data_dir, "sheet_rows"), lake)
    return publish_balanced(lake)
