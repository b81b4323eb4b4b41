"""Debugging jobs that run individual pipeline steps to locate the cause of an incorrect load.

Each job applies a single step to an entire input table and returns that step's output.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.cells import cast_year, parse_number, round_total
from tidysheets.functions.labels import extract_unit, strip_unit
from tidysheets.functions.measures import cyclic_shift, rotate_left
from tidysheets.functions.periods import month_number, month_start, period_label
from tidysheets.functions.text import array_of, quote
from tidysheets.jobs import job
from tidysheets.model import (
    CUBIC_METRES,
    DATASETS,
    HEADERS,
    RECORD_KEY,
    MEASURES,
    MONTHS,
    OIL,
    POSITION_COLUMNS,
    SHEET_COLUMNS,
    SILVER_COLUMNS,
    Dataset,
)
from tidysheets.operators.caches import repair_cache
from tidysheets.operators.combining import aggregate, union_all
from tidysheets.operators.layers import (
    rename_columns,
    stamp_created_at,
    to_gold,
    to_silver,
    unpivot_months,
    with_key,
)
from tidysheets.operators.repair import (
    count_oil_rows,
    deduplicate_sheet_rows,
    map_measures,
    all_rows_with_ordinal,
    with_ordinal,
    select_sheets,
    to_bronze,
    unrotate_measures,
)
from tidysheets.plans.loads import load_gold_directly, load_silver
from tidysheets.plans.refresh import run_pipeline
from tidysheets.plans.serving import read_registered_tables, register_gold
from tidysheets.session import for_each_dataset
from tidysheets.sources.inputs import read_combined_bronze, read_bronze, read_input
from tidysheets.sources.lake import Lake, union_datasets
from tidysheets.sources.workbooks import decode_workbooks

LOAD_TIME = datetime(2026, 1, 1, tzinfo=UTC)


def _read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sheet_rows")


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(read_combined_bronze(spark, data_dir))


@job
def show_oil_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oil cache of every readable workbook as named, typed columns, before repair."""
    decoded_df = decode_workbooks(
        read_input(spark, data_dir, "workbooks").select("workbook_id", "content")
    )
    return repair_cache(decoded_df, OIL, repair=False)


@job
def show_read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sheet rows with the year and measures parsed as numbers, before repair."""
    return deduplicate_sheet_rows(_read_sheet_rows(spark, data_dir))


@job
def show_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's `ordinal`, numbered consecutively across its workbook's oil and diesel sheets."""
    sheet_rows_df = _read_sheet_rows(spark, data_dir)
    return with_ordinal(
        select_sheets(sheet_rows_df).select(*POSITION_COLUMNS).distinct(),
        count_oil_rows(sheet_rows_df),
    )


@job
def show_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per dataset and the `shift` applied by the repair."""
    shifts_df = show_ordinals(spark, data_dir).selectExpr(
        "dataset", f"{cyclic_shift('ordinal')} AS shift"
    )
    return aggregate(shifts_df, ["dataset", "shift"], "count(*) AS row_count")


@job
def show_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's thirteen measures before (`delivered`) and after (`rotated`) rotation."""
    df = all_rows_with_ordinal(_read_sheet_rows(spark, data_dir)).selectExpr(
        "*", f"{array_of(MEASURES)} AS delivered"
    )
    return df.selectExpr(
        *POSITION_COLUMNS,
        "delivered",
        f"{rotate_left('delivered', cyclic_shift('ordinal'))} AS rotated",
    )


@job
def show_unshifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired rows with the `ordinal` used to repair them."""
    return unrotate_measures(all_rows_with_ordinal(_read_sheet_rows(spark, data_dir)))


@job
def show_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows built from the sheets, without writing them."""
    return union_all(
        to_bronze(_read_sheet_rows(spark, data_dir), dataset) for dataset in DATASETS
    )


@job
def show_stored_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both input bronze tables as read."""
    return read_combined_bronze(spark, data_dir)


@job
def show_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both bronze tables with columns renamed to the original workbook headers."""
    return rename_columns(read_combined_bronze(spark, data_dir), SHEET_COLUMNS, HEADERS)


@job
def show_litres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows with all thirteen measures converted to litres, or null if not in cubic metres."""
    litres_expr = f"if(unit = {quote(CUBIC_METRES)}, 1000 * volume, NULL)"
    keyed_df = with_key(read_combined_bronze(spark, data_dir)).select(
        "dataset", *RECORD_KEY, *MEASURES
    )
    return map_measures(
        keyed_df, lambda measures: f"transform({measures}, volume -> {litres_expr})"
    )


@job
def show_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw year value in the sheets with its parsed `year` and row count."""
    year_counts_df = aggregate(
        select_sheets(_read_sheet_rows(spark, data_dir)),
        ["ano"],
        "count(*) AS row_count",
    )
    return year_counts_df.selectExpr(
        "ano", f"{cast_year(parse_number('ano'))} AS year", "row_count"
    )


@job
def show_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct bronze label with the `product` extracted from it."""
    label_counts_df = aggregate(
        read_combined_bronze(spark, data_dir), ["combustivel"], "count(*) AS row_count"
    )
    return label_counts_df.selectExpr(
        "combustivel", f"{strip_unit('combustivel')} AS product", "row_count"
    )


@job
def show_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per dataset and `unit` extracted from the bronze labels."""
    units_df = read_combined_bronze(spark, data_dir).selectExpr(
        "dataset", f"{extract_unit('combustivel')} AS unit"
    )
    return aggregate(units_df, ["dataset", "unit"], "count(*) AS row_count")


@job
def show_rounded_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's reported total before and after rounding."""
    keyed_df = with_key(read_combined_bronze(spark, data_dir))
    return keyed_df.selectExpr(
        "dataset", *RECORD_KEY, "vol_total", f"{round_total('vol_total')} AS total"
    )


@job
def show_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows of both datasets, without writing them."""
    return _build_silver(spark, data_dir)


@job
def show_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifier columns of silver, without the measures."""
    return _build_silver(spark, data_dir).drop(*MONTHS, "total")


@job
def show_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver columns that feed gold: the key and months, without total or region."""
    return _build_silver(spark, data_dir).select("dataset", *RECORD_KEY, *MONTHS)


@job
def show_unpivoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each silver row into twelve rows of month number and volume, before dates are derived."""
    return unpivot_months(_build_silver(spark, data_dir), ["dataset", *RECORD_KEY])


@job
def show_month_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total volume of each month column with the month number its name maps to."""
    totals_df = aggregate(
        _build_silver(spark, data_dir),
        ["dataset"],
        *(f"sum({month}) AS {month}" for month in MONTHS),
    )
    unpivoted_df = totals_df.unpivot("dataset", list(MONTHS), "name", "volume")
    return unpivoted_df.selectExpr(
        "dataset", "name", f"{month_number('name')} AS month", "volume"
    )


def _volume_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate(
        show_unpivoted(spark, data_dir),
        ["dataset", "year", "month"],
        "sum(volume) AS volume",
    )


@job
def show_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume per year and month with a label such as `2020-3`, even for invalid years."""
    return _volume_per_month(spark, data_dir).selectExpr(
        "*", f"{period_label('year', 'month')} AS period"
    )


@job
def show_month_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume per year and month with its start date, showing how much volume has a null date."""
    return _volume_per_month(spark, data_dir).selectExpr(
        "*", f"{month_start('year', 'month')} AS year_month"
    )


@job
def show_load_time(
    spark: SparkSession, data_dir: str, *, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Return the key of each silver row with a constant load timestamp."""
    return stamp_created_at(
        _build_silver(spark, data_dir).select("dataset", *RECORD_KEY), as_of
    )


@job
def show_gold(
    spark: SparkSession, data_dir: str, *, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Return the gold rows of both datasets, without writing them."""
    return to_gold(_build_silver(spark, data_dir), as_of, keep=["dataset"])


@job
def show_bronze_files(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write both bronze tables to the lake and return them as external tools see them, with accented headers."""
    lake = _run_load(
        Lake(spark, out),
        data_dir,
        lambda bronze_df, lake, dataset: lake.write_bronze(dataset, bronze_df),
    )
    return union_datasets(lambda dataset: lake.bronze(dataset).read().drop("segment"))


def _run_load(
    lake: Lake, data_dir: str, load_fn: Callable[[DataFrame, Lake, Dataset], None]
) -> Lake:
    for_each_dataset(
        lake.spark,
        lambda dataset: load_fn(
            read_bronze(lake.spark, data_dir, dataset), lake, dataset
        ),
    )
    return lake


@job
def show_silver_partitions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write both silver tables and count the rows in each year partition."""
    silver_df = union_datasets(
        _run_load(Lake(spark, out), data_dir, load_silver).scan_silver
    )
    return aggregate(silver_df, ["dataset", "year"], "count(*) AS row_count")


@job
def show_stored_silver(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write both silver tables and read them back, with the year taken from the partition directories."""
    silver_df = union_datasets(
        _run_load(Lake(spark, out), data_dir, load_silver).scan_silver
    )
    return silver_df.select("dataset", *SILVER_COLUMNS, "source_id")


@job
def show_gold_partitions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write both gold tables and count the rows in each year partition."""
    gold_df = union_datasets(
        _run_load(Lake(spark, out), data_dir, load_gold_directly).scan_gold
    )
    return aggregate(gold_df, ["dataset", "year"], "count(*) AS row_count")


@job
def show_registered_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    prefix: str = "shown_",
) -> DataFrame:
    """Write both gold tables, register them under `prefix`, and query the volume per state and product through SQL."""
    gold_df = read_registered_tables(
        spark,
        register_gold(
            _run_load(Lake(spark, out), data_dir, load_gold_directly), prefix
        ),
    )
    return aggregate(
        gold_df, ["dataset", "uf", "product", "unit"], "sum(volume) AS volume"
    )


@job
def show_pipeline_run(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Run a full refresh from the sheets and return the row count and volume of each gold year partition."""
    lake = Lake(spark, out)
    run_pipeline(_read_sheet_rows(spark, data_dir), lake, max_unbalanced=None)
    return aggregate(
        union_datasets(lake.scan_gold),
        ["dataset", "year"],
        "count(*) AS row_count",
        "sum(volume) AS volume",
    )
