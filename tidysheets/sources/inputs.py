"""Readers for the input tables in a data directory, each stored as `<name>.parquet` and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.text import comma_join, quote
from tidysheets.model import DATASETS, HEADERS, NUMBER_COLUMNS, SHEET_COLUMNS, Dataset
from tidysheets.operators.combining import union_all
from tidysheets.operators.layers import rename_columns

_TIMESTAMP_COLUMNS_DDL = "published_at timestamp_ntz, received_at timestamp_ntz"
_WORKBOOKS_DDL = f"workbook_id bigint, source_id bigint, file_name string, {_TIMESTAMP_COLUMNS_DDL}, content binary"
_TEXT_CELLS_DDL = comma_join(f"{column} string" for column in SHEET_COLUMNS)
_TYPED_CELLS_DDL = comma_join(
    f"{column} {'double' if column in NUMBER_COLUMNS else 'string'}"
    for column in SHEET_COLUMNS
)

SCHEMAS = {
    "workbooks": _WORKBOOKS_DDL,
    "legacy_workbooks": _WORKBOOKS_DDL,
    "sheet_rows": f"workbook_id bigint, source_id bigint, {_TIMESTAMP_COLUMNS_DDL}, sheet_name string, row_idx bigint, {_TEXT_CELLS_DDL}",
    "bronze_oil": f"source_id bigint, {_TYPED_CELLS_DDL}",
    "bronze_diesel": f"source_id bigint, {_TYPED_CELLS_DDL}",
    "oil_revisions": f"revision_id bigint, source_id bigint, {_TIMESTAMP_COLUMNS_DDL}, {_TYPED_CELLS_DDL}",
    "reviewed_rows": f"review_id bigint, source_id bigint, {_TYPED_CELLS_DDL}, faulty boolean",
    "states": "estado string, sigla string, regiao string, population bigint",
    "fuels": "product string, dataset string",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the dataset's bronze input table."""
    return read_input(spark, data_dir, dataset.bronze_table)


def read_bronze_files(spark: SparkSession, path: str) -> DataFrame:
    """Read repaired rows from Parquet written by another tool, renaming workbook headers and keeping the stored types."""
    return rename_columns(spark.read.parquet(path), HEADERS, SHEET_COLUMNS)


def read_combined_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both bronze input tables, adding a `dataset` column that identifies each row's dataset."""
    return union_all(
        read_bronze(spark, data_dir, dataset).selectExpr(
            f"{quote(dataset.name)} AS dataset", "*"
        )
        for dataset in DATASETS
    )
