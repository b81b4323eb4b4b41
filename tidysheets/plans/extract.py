"""Extract workbooks or converted sheets into the bronze layer."""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidysheets.functions.measures import cyclic_shift, is_balanced
from tidysheets.jobs import job
from tidysheets.model import MONTHLY, POSITION_COLUMNS, SHEET_COLUMNS, Dataset, Layout
from tidysheets.operators.caches import (
    extract_cache_records,
    repair_cache,
    to_sheet_rows,
    unreadable_workbooks,
    get_workbook_statuses,
)
from tidysheets.operators.phases import detect_phases, unrotate_by_phase
from tidysheets.operators.repair import (
    deduplicate_sheet_rows,
    all_rows_with_ordinal,
    parse_numeric_cells,
    select_sheets,
    to_bronze,
    unrotate_measures,
)
from tidysheets.session import for_each_dataset, materialize, run_concurrently, stage
from tidysheets.sources.caches import OtherCellPolicy
from tidysheets.sources.folders import read_workbook_files, write_workbook_files
from tidysheets.sources.inputs import read_input
from tidysheets.sources.lake import Lake, union_datasets
from tidysheets.sources.table import Table
from tidysheets.sources.workbooks import decode_workbooks, read_caches
from tidysheets.sources.xlsx import read_xlsx_caches

log = logging.getLogger(__name__)

UNREADABLE_TABLE = "unreadable_workbooks"


def report_unreadable(unreadable: DataFrame, lake: Lake) -> None:
    """Store the id, file name and error of every unreadable workbook in `rejected/unreadable_workbooks`."""
    table = lake.table("rejected", UNREADABLE_TABLE)
    observation = Observation()
    table.replace(unreadable.observe(observation, F.expr("count(*) AS workbooks")))
    if count := observation.get.get("workbooks"):
        log.warning(
            "%d workbooks could not be read; they are listed in %s", count, table.path
        )


def decode_downloads(
    workbooks: DataFrame, all_cell_kinds: bool = False, layout: Layout = MONTHLY
) -> DataFrame:
    """Decode and materialize workbooks. With `all_cell_kinds`, boolean, date and error cells are accepted as null."""
    other_cell_policy = (
        OtherCellPolicy.EMPTY if all_cell_kinds else OtherCellPolicy.REFUSED
    )
    decoder = partial(
        read_caches, other_cells=other_cell_policy, text_headers=layout.text_headers
    )
    downloads = workbooks.select(
        *_existing_columns(workbooks, "source_id", "file_stamp"),
        "workbook_id",
        "file_name",
        "content",
    )
    return materialize(decode_workbooks(downloads, decoder=decoder))


def build_bronze_rows(
    decoded: DataFrame, dataset: Dataset, repair: bool = True
) -> DataFrame:
    """Return one dataset's rows with `file_format` and, if present, the `source_id` used to match revisions."""
    return repair_cache(
        decoded,
        dataset,
        repair,
        [*_existing_columns(decoded, "source_id"), "file_format"],
    )


def _existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]


def bronze_status_table(lake: Lake) -> Table:
    """Return the status table for the workbooks in the last bronze load, including those that produced no rows."""
    return lake.table("state", "bronze_workbooks")


def load_bronze_from_workbooks(
    workbooks: DataFrame,
    lake: Lake,
    run_id: str | None = None,
    repair: bool = True,
    all_cell_kinds: bool = False,
) -> None:
    """Decode every workbook once, report the unreadable ones and overwrite both bronze tables."""
    decoded = decode_downloads(workbooks, all_cell_kinds)

    def load_dataset(dataset: Dataset) -> None:
        lake.write_bronze(dataset, build_bronze_rows(decoded, dataset, repair), run_id)

    def report_statuses() -> None:
        report_unreadable(unreadable_workbooks(decoded), lake)
        bronze_status_table(lake).replace(
            get_workbook_statuses(decoded).hint("rebalance"), run_id
        )

    run_concurrently(
        lake.spark, lambda: for_each_dataset(lake.spark, load_dataset), report_statuses
    )


def load_bronze_from_sheets(
    sheet_rows: DataFrame, lake: Lake, run_id: str | None = None, repair: bool = True
) -> None:
    """Repair the converted sheets and overwrite both bronze tables."""

    def load_dataset(dataset: Dataset) -> None:
        rows = (
            to_bronze(sheet_rows, dataset)
            if repair
            else deduplicate_sheet_rows(sheet_rows, [dataset])
        )
        lake.write_bronze(dataset, rows, run_id)

    for_each_dataset(lake.spark, load_dataset)


def stored_bronze(lake: Lake) -> DataFrame:
    """Return the union of both bronze tables, with the position columns followed by the sheet columns."""
    return union_datasets(lake.scan_bronze).selectExpr(
        *POSITION_COLUMNS, *SHEET_COLUMNS
    )


def extract_to_bronze(
    workbooks: DataFrame, out: str | None = None, repair: bool = True
) -> DataFrame:
    """Load bronze from a DataFrame of `.xls` or `.xlsx` file contents and return the stored rows."""
    lake = Lake(workbooks.sparkSession, out)
    load_bronze_from_workbooks(workbooks, lake, repair=repair)
    return stored_bronze(lake)


@job
def extract_workbooks_to_bronze(
    spark: SparkSession, data_dir: str, *, out: str | None = None, repair: bool = True
) -> DataFrame:
    """Decode the downloaded workbooks, repair both pivot caches and write one bronze table per dataset.

    Returns the stored rows, one per record. Blank and duplicate records are kept, and identical downloads are not
    deduplicated. An unreadable workbook produces no rows and is listed in `rejected/unreadable_workbooks`.
    """
    return extract_to_bronze(read_input(spark, data_dir, "workbooks"), out, repair)


@job
def extract_legacy_xls_to_bronze(
    spark: SparkSession, data_dir: str, *, out: str | None = None, repair: bool = True
) -> DataFrame:
    """Like `extract_workbooks_to_bronze`, but for downloads in the legacy binary `.xls` format.

    Boolean, date and error cells become null, as do numbers in the label, region or state columns.
    """
    return extract_to_bronze(
        read_input(spark, data_dir, "legacy_workbooks"), out, repair
    )


@job
def scan_pivot_caches(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the workbooks to files and return every record of their pivot caches, unrepaired.

    Cells are returned as raw text alongside the cache's headers, including boolean, date and error cells.
    The files are kept in a new folder under `files/` for inspection in a spreadsheet application, and unreadable
    ones are reported under their original file names.
    """
    lake = Lake(spark, out)
    workbooks = read_input(spark, data_dir, "workbooks")
    folder = f"{lake.root}/files/{uuid.uuid4().hex}"
    write_workbook_files(workbooks, folder)
    decoder = partial(read_xlsx_caches, other_cells=OtherCellPolicy.TEXT)
    decoded = materialize(
        decode_workbooks(read_workbook_files(spark, folder), decoder=decoder)
    )
    failures = unreadable_workbooks(decoded).drop("file_name")
    report_unreadable(
        workbooks.select("workbook_id", "file_name").join(failures, "workbook_id"), lake
    )
    return extract_cache_records(decoded)


@job
def convert_workbooks_to_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the pivot caches of all readable workbooks to the `sheet_rows` schema.

    This replaces converting each file in a spreadsheet application, and lets sheet-based jobs such as
    `detect_sheet_shift` or `edition_changes` run on downloaded workbooks. Cell values are left unchanged.
    """
    decoded = decode_workbooks(
        read_input(spark, data_dir, "workbooks").drop("file_name")
    )
    return to_sheet_rows(
        decoded, ["workbook_id", "source_id", "published_at", "received_at"]
    )


@job
def repair_sheets_to_bronze(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Undo the column rotation in the converted oil and diesel sheets, and write one bronze table per dataset.

    Returns the stored rows. Redelivered rows are deduplicated, other sheets are ignored, and non-numeric year and
    volume cells become null.
    """
    lake = Lake(spark, out)
    load_bronze_from_sheets(read_input(spark, data_dir, "sheet_rows"), lake)
    return stored_bronze(lake)


@job
def repair_without_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the sheets assuming the rotation restarts at the top of each one, and include every row's `shift`.

    Under this alternative interpretation of the corruption, each row is repaired independently of the others.
    """
    rows = unrotate_measures(
        all_rows_with_ordinal(read_input(spark, data_dir, "sheet_rows"), carry=False)
    )
    return rows.selectExpr(
        *POSITION_COLUMNS, f"{cyclic_shift('ordinal')} AS shift", *SHEET_COLUMNS
    )


@job
def repair_with_detected_shift(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load bronze, inferring each sheet's rotation from its reported totals.

    The standard repair corrupts sheets whose rotation restarts or that are not rotated at all. Here each sheet
    gets the `phase` under which the most rows reconcile with their totals, and `balanced` flags the rows that do.
    """
    lake = Lake(spark, out)
    sheet_rows = read_input(spark, data_dir, "sheet_rows")
    phases = stage(detect_phases(parse_numeric_cells(select_sheets(sheet_rows))))

    def load_dataset(dataset: Dataset) -> None:
        rows = unrotate_by_phase(deduplicate_sheet_rows(sheet_rows, [dataset]), phases)
        lake.write_bronze(dataset, rows.selectExpr("*", f"{is_balanced()} AS balanced"))

    for_each_dataset(spark, load_dataset)
    return union_datasets(lake.scan_bronze).selectExpr(
        *POSITION_COLUMNS, "phase", *SHEET_COLUMNS, "balanced"
    )
