"""A medallion data lake, laid out as `<root>/<layer>/<table>` on any file system that Spark supports."""

import logging
from collections.abc import Callable, Container
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.text import quote
from tidysheets.model import (
    DATASETS,
    HEADERS,
    RECORD_KEY,
    MONTHS,
    SERIES_KEY,
    SHEET_COLUMNS,
    Dataset,
)
from tidysheets.operators.combining import union_all
from tidysheets.operators.layers import (
    rename_columns,
    stored_gold,
    select_silver_columns,
)
from tidysheets.operators.revisions import without_keys
from tidysheets.session import new_scratch_path
from tidysheets.sources.buckets import BUCKET_BYTES, BucketedTable
from tidysheets.sources.files import qualify_path
from tidysheets.sources.segments import SegmentedTable
from tidysheets.sources.table import Table
from tidysheets.sources.versions import Version

log = logging.getLogger(__name__)

YEAR_PARTITION_COLUMNS = ("year",)
FILE_FORMATS = ("parquet", "orc", "json", "avro")

# Each task sorts all the rows it writes. A gold row takes about 240 bytes in the sort, and a tenth of that in a shuffle.
GOLD_TASK_ROWS = 1_000_000


class MissingSourceIdError(ValueError):
    """Raised when rows lack the `source_id` needed to match them with revisions."""


class Lake:
    """Bronze, silver and gold tables under one root, which defaults to a new path in the shared scratch directory.

    Bronze is always Parquet; `fmt` is the file format of the other layers. Every job uses the same layout for silver
    and for gold, so full loads, merges and streaming writes can target the same table in any order.
    `buckets` and `bucket_bytes` are passed to `BucketedTable`. The target bronze segment size is half of `bucket_bytes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fmt: str = "parquet",
        buckets: int | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        if fmt not in FILE_FORMATS:
            raise ValueError(
                f"fmt must be one of {', '.join(FILE_FORMATS)}; `export_gold` writes other formats"
            )
        self.spark = spark
        self.root = qualify_path(spark, root or new_scratch_path(spark, "lake"))
        self.fmt = fmt
        self.buckets = buckets
        self.bucket_bytes = bucket_bytes
        log.info("Tables lie under %s", self.root)

    def table(self, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> Table:
        """Return a handle to a table in the lake. The table need not exist yet."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", self.fmt, partition_by)

    def bucketed(
        self,
        layer: str,
        name: str,
        by: tuple[str, ...] = SERIES_KEY,
        within: tuple[str, ...] = YEAR_PARTITION_COLUMNS,
    ) -> BucketedTable:
        """Return a table bucketed on the `by` columns, for merges and lookups on that key."""
        path = f"{self.root}/{layer}/{name}"
        return BucketedTable(
            self.spark,
            path,
            self.fmt,
            (*within, "bucket"),
            by,
            self.buckets,
            self.bucket_bytes,
        )

    def bronze(self, dataset: Dataset) -> SegmentedTable:
        return SegmentedTable(
            self.spark,
            f"{self.root}/bronze/{dataset.name}",
            segment_bytes=self.bucket_bytes // 2,
        )

    def silver(self, dataset: Dataset) -> BucketedTable:
        return replace(
            self.bucketed("silver", dataset.name), bloom_by=("source_id", "product")
        )

    def gold(self, dataset: Dataset) -> BucketedTable:
        return replace(self.bucketed("gold", dataset.name), task_rows=GOLD_TASK_ROWS)

    def layers(self) -> list[Table]:
        """Return the gold, silver and bronze tables of both datasets, including any that do not exist yet."""
        return [
            get_table(dataset)
            for get_table in (self.gold, self.silver, self.bronze)
            for dataset in DATASETS
        ]

    def write_bronze(
        self, dataset: Dataset, df: DataFrame, run_id: str | None = None
    ) -> None:
        """Overwrite a bronze table with repaired rows, using the workbook's accented headers as column names."""
        table = self.bronze(dataset)
        table.replace(
            table.with_new_segments(
                rename_columns(df.drop("dataset"), SHEET_COLUMNS, HEADERS)
            ),
            run_id,
        )

    def add_bronze(self, dataset: Dataset, df: DataFrame, **options) -> None:
        """Append workbooks to an existing bronze table, conforming to its schema. See `Table.append` for options."""
        table = self.bronze(dataset).as_stored()
        df = rename_columns(
            df.hint("rebalance", "workbook_id"), SHEET_COLUMNS, HEADERS
        ).to(table.schema())
        table.append(table.with_segment(df) if table.partition_by else df, **options)

    def scan_bronze(self, dataset: Dataset) -> DataFrame:
        """Read a bronze table, renaming the workbook headers to normalized column names."""
        return rename_columns(
            self.bronze(dataset).read().drop("segment"), HEADERS, SHEET_COLUMNS
        )

    def write_silver(
        self,
        dataset: Dataset,
        df: DataFrame,
        run_id: str | None = None,
        keep_revisions: bool = False,
    ) -> None:
        """Overwrite a silver table, dropping years absent from `df`. Set `keep_revisions` to preserve revised rows."""
        table = self.silver(dataset)
        options = _build_source_id_metadata(df)
        output_df = select_silver_columns(df)
        if keep_revisions:
            options["base"] = table.version()
            if (
                revised_df := revised_rows(table, "source_id" in df.columns)
            ) is not None:
                output_df, options["has_revisions"] = (
                    without_keys(output_df, revised_df).unionByName(revised_df),
                    True,
                )
        table.replace(
            table.clustered(table.with_new_buckets(output_df)), run_id, **options
        )

    def add_silver(self, dataset: Dataset, df: DataFrame, **options) -> None:
        """Append to a silver table, creating it if needed. Rows whose key already has a revision are skipped."""
        table = self.silver(dataset)
        options = {"base": table.version()} | _build_source_id_metadata(df) | options
        table.append(
            prepare_silver_for_write(table, _exclude_revised_keys(table, df)), **options
        )

    def scan_silver(self, dataset: Dataset) -> DataFrame:
        """Read a silver table, including the `year` partition column and the lineage columns."""
        return self.silver(dataset).read().drop("bucket")

    def draft_gold(
        self,
        dataset: Dataset,
        silver: DataFrame,
        run_id: str | None = None,
        as_of: datetime | None = None,
    ) -> Version:
        """Write silver rows as a draft of monthly gold rows for `Table.publish`, shuffling before the unpivot."""
        table = self.gold(dataset)
        wide_df = table.with_new_buckets(select_silver_columns(silver))
        return table.draft(
            prepare_gold_for_write(table, wide_df, as_of),
            run_id,
            **_build_source_id_metadata(silver),
        )

    def write_gold(
        self,
        dataset: Dataset,
        silver: DataFrame,
        run_id: str | None = None,
        as_of: datetime | None = None,
    ) -> None:
        """Overwrite a gold table with the silver rows unpivoted to one row per month."""
        self.gold(dataset).publish(self.draft_gold(dataset, silver, run_id, as_of))

    def add_gold(self, dataset: Dataset, silver: DataFrame, **options) -> None:
        """Unpivot silver rows by month and append them to a gold table, with the same semantics as `add_silver`."""
        table = self.gold(dataset)
        options = (
            {"base": table.version()} | _build_source_id_metadata(silver) | options
        )
        wide_df = table.with_bucket(
            select_silver_columns(_exclude_revised_keys(table, silver))
        )
        table.append(
            prepare_gold_for_write(table, wide_df, like=select_silver_columns(silver)),
            **options,
        )

    def scan_gold(
        self, dataset: Dataset, years: Container[int | None] | None = None
    ) -> DataFrame:
        """Read a gold table with its lineage columns. Partitions outside `years` are pruned before file listing."""
        table = self.gold(dataset)
        partitions = (
            None
            if years is None
            else {partition for partition in table.sizes() if partition[0] in years}
        )
        return table.read(partitions).drop("bucket")


def prepare_silver_for_write(table: BucketedTable, silver: DataFrame) -> DataFrame:
    """Select the stored silver columns, assign rows to the table's existing buckets, and cluster them for writing."""
    return table.clustered(table.with_bucket(select_silver_columns(silver)))


def prepare_gold_for_write(
    gold: BucketedTable,
    wide_df: DataFrame,
    as_of: datetime | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Convert silver rows with a `bucket` column to gold rows, sizing tasks for twelve output rows per input row."""
    return stored_gold(gold.clustered(wide_df, like, copies=len(MONTHS)), as_of)


def revised_rows(table: Table, has_sources: bool = True) -> DataFrame | None:
    """Return the rows merged into a silver or gold table, without `bucket`, or None if it has no revisions.

    Raises if the table has revisions and `has_sources` is false, since a load without `source_id` would double-count them.
    """
    if not has_sources:
        require_no_revisions(table)
    return (
        table.read().filter("revision_id IS NOT NULL").drop("bucket")
        if table.facts().get("has_revisions")
        else None
    )


def require_no_revisions(*tables: Table) -> None:
    """Raise if any of the tables has merged revisions. Call this before loading rows without a `source_id`."""
    for table in tables:
        if table.facts().get("has_revisions"):
            raise MissingSourceIdError(
                f"{table.path} holds revisions, which rows without a source_id cannot take"
            )


def _exclude_revised_keys(table: BucketedTable, silver: DataFrame) -> DataFrame:
    """Drop rows with a revised key, as revisions also supersede late arrivals. Reads only the buckets of `silver`."""
    if not table.facts().get("has_revisions"):
        return silver
    incoming_df = select_silver_columns(silver)
    existing_df = table.read(table.partitions_of(table.with_bucket(incoming_df)))
    return without_keys(
        incoming_df,
        existing_df.filter("revision_id IS NOT NULL").select(*RECORD_KEY).distinct(),
    )


def _build_source_id_metadata(silver: DataFrame) -> dict:
    """Return table metadata that flags a load without `source_id`, which revisions need in order to match rows."""
    return {} if "source_id" in silver.columns else {"has_sources": False}


def union_datasets(read_dataset: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union both datasets, adding a leading `dataset` column that identifies each row's dataset."""
    return union_all(
        read_dataset(dataset).selectExpr(f"{quote(dataset.name)} AS dataset", "*")
        for dataset in DATASETS
    )
