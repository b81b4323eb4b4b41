"""Jobs that select, compare or combine the workbook editions a source has published over time."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.cells import cast_year, parse_number
from tidysheets.functions.measures import sum_non_null
from tidysheets.functions.text import quote
from tidysheets.jobs import job
from tidysheets.model import (
    MARKET_KEY,
    MONTHS,
    POSITION_COLUMNS,
    SHEET_COLUMNS,
    SILVER_COLUMNS,
    Dataset,
)
from tidysheets.operators.combining import aggregate
from tidysheets.operators.editions import (
    get_first_editions,
    link_editions,
    get_latest_editions,
)
from tidysheets.operators.layers import to_silver
from tidysheets.operators.repair import (
    repair_workbooks,
    select_sheets,
    summarize_workbooks,
)
from tidysheets.operators.series import filter_dated_rows, find_monthly_mismatches
from tidysheets.plans.loads import load_gold_directly
from tidysheets.session import for_each_dataset, new_scratch_path, stage, staged_by
from tidysheets.sources.inputs import input_path, read_combined_bronze, read_input
from tidysheets.sources.lake import Lake, union_datasets


def load_gold_from_editions(
    sheet_rows: DataFrame, editions: DataFrame, lake: Lake
) -> None:
    """Overwrite both gold tables with the monthly rows of the given workbooks.

    A gold write scans its input several times to size its tasks, so both datasets are repaired once and staged first.
    """
    with staged_by(
        repair_workbooks(sheet_rows, editions.drop("published_at")), "dataset"
    ) as repaired:

        def load_dataset(dataset: Dataset) -> None:
            load_gold_directly(
                repaired.filter(f"dataset = {quote(dataset.name)}"), lake, dataset
            )

        for_each_dataset(lake.spark, load_dataset)


@job
def refresh_replacing_old_editions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load gold from each source's first workbook, refresh it from the latest and return the stored rows.

    The refresh is a full overwrite: years, keys and sheets missing from the latest workbook are removed.
    """
    lake = Lake(spark, out)
    sheet_rows = read_input(spark, data_dir, "sheet_rows")
    workbooks = stage(summarize_workbooks(sheet_rows))
    load_gold_from_editions(sheet_rows, get_first_editions(workbooks), lake)
    load_gold_from_editions(sheet_rows, get_latest_editions(workbooks), lake)
    return union_datasets(lake.scan_gold).select(
        "source_id",
        "workbook_id",
        "dataset",
        *MARKET_KEY,
        "volume",
        "year_month",
        "year",
    )


@job
def state_reports_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume per state and product for both datasets, directly from the raw sheets.

    Only each source's latest workbook is used, to avoid double counting across editions. `sources` is
    the number of those workbooks with a row in the group.
    """
    sheet_rows = read_input(spark, data_dir, "sheet_rows")
    latest_editions = get_latest_editions(summarize_workbooks(sheet_rows)).select(
        "workbook_id", "oil_rows"
    )
    return aggregate(
        to_silver(repair_workbooks(sheet_rows, latest_editions)),
        ["dataset", "uf", "product", "unit"],
        f"sum({sum_non_null(MONTHS)}) AS volume",
        "count(DISTINCT workbook_id) AS sources",
    )


@job
def bronze_from_newest_editions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the repaired rows of each source's latest workbook to `bronze_oil` and `bronze_diesel` in `out`.

    These are the input tables for the checks, reports and models, with one edition per source, so `out` can then
    serve as their data directory. The tables must not already exist. Returns the stored rows of both.
    """
    output_dir = out or new_scratch_path(spark, "inputs")
    sheet_rows = read_input(spark, data_dir, "sheet_rows")
    latest_editions = stage(
        get_latest_editions(summarize_workbooks(sheet_rows)).drop("published_at")
    )

    def write_dataset(dataset: Dataset) -> None:
        rows = repair_workbooks(sheet_rows, latest_editions, [dataset]).selectExpr(
            "source_id", *SHEET_COLUMNS
        )
        rows.write.parquet(input_path(output_dir, dataset.bronze_table))

    for_each_dataset(spark, write_dataset)
    return read_combined_bronze(spark, output_dir)


@job
def stitch_editions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write each source's full history to silver, taking every year from the latest workbook that contains it.

    Workbooks are never mixed within a year and dataset, and a year dropped by later editions is retained from
    the last one that had it. Rows without a year are excluded. Returns the stored rows of both silver tables.
    """
    lake = Lake(spark, out)
    sheet_rows = read_input(spark, data_dir, "sheet_rows")
    rows_with_year = sheet_rows.selectExpr(
        "*", f"{cast_year(parse_number('ano'))} AS sheet_year"
    )
    years = (
        select_sheets(rows_with_year, keep=["sheet_year"])
        .select("workbook_id", "dataset", "sheet_year")
        .dropna()
        .distinct()
    )
    candidates = years.join(summarize_workbooks(sheet_rows), "workbook_id")
    latest_per_year = stage(
        get_latest_editions(candidates, ["source_id", "dataset", "sheet_year"]).drop(
            "published_at"
        )
    )

    def load_dataset(dataset: Dataset) -> None:
        editions = latest_per_year.filter(f"dataset = {quote(dataset.name)}").drop(
            "dataset"
        )
        rows = repair_workbooks(
            rows_with_year, editions, [dataset], match_on=["sheet_year"]
        )
        lake.write_silver(dataset, to_silver(rows.drop("dataset", "sheet_year")))

    for_each_dataset(spark, load_dataset)
    return union_datasets(lake.scan_silver).selectExpr(
        *POSITION_COLUMNS, *SILVER_COLUMNS, "source_id"
    )


@job
def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly volumes each workbook `added`, `removed` or `changed` versus its source's previous edition.

    Non-null volumes are summed per workbook, dataset, market and month. Each row takes part in up to two
    comparisons, as the new and as the old side, so a single aggregation computes every diff without a self-join.
    """
    sheet_rows = read_input(spark, data_dir, "sheet_rows")
    linked_editions = link_editions(summarize_workbooks(sheet_rows)).filter(
        "previous_id IS NOT NULL OR next_id IS NOT NULL"
    )
    rows = filter_dated_rows(
        to_silver(repair_workbooks(sheet_rows, linked_editions.drop("published_at")))
    )
    comparison_rows = rows.selectExpr(
        "source_id",
        "dataset",
        *MARKET_KEY,
        "year",
        *MONTHS,
        "stack(2, workbook_id, previous_id, true, next_id, workbook_id, false) AS (workbook_id, previous_id, is_new)",
    ).filter("workbook_id IS NOT NULL AND previous_id IS NOT NULL")

    comparison_keys = [
        "source_id",
        "workbook_id",
        "previous_id",
        "dataset",
        *MARKET_KEY,
    ]
    return find_monthly_mismatches(
        comparison_rows, comparison_keys, "is_new"
    ).selectExpr(
        *comparison_keys,
        "year_month",
        "left_volume AS old_volume",
        "right_volume AS new_volume",
        "if(left_volume IS NULL, 'added', if(right_volume IS NULL, 'removed', 'changed')) AS change",
    )
