"""Stream workbooks into the gold layer as they are downloaded."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidysheets.jobs import job
from tidysheets.model import MARKET_KEY, POSITION_COLUMNS, Dataset
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.repair import IS_DIESEL
from tidysheets.plans.extract import UNREADABLE_TABLE
from tidysheets.plans.intake import add_workbooks, handled_workbooks
from tidysheets.plans.refresh import run_pipeline
from tidysheets.plans.serving import read_registered_tables, register_gold
from tidysheets.session import for_each_dataset
from tidysheets.sources.compaction import (
    TARGET_FILE_BYTES,
    compact,
    get_partition_file_stats,
)
from tidysheets.sources.inputs import read_input
from tidysheets.sources.lake import Lake, union_datasets
from tidysheets.streaming.feeds import compact_periodically, replay_input, start_query


def follow_workbooks(
    workbooks: DataFrame,
    lake: Lake,
    interval: str | None = None,
    all_cell_kinds: bool = False,
    name: str = "workbooks",
) -> StreamingQuery:
    """Start a query that ingests workbooks not yet in the lake. Unreadable ones are recorded without failing the query.

    A new `name` uses a new checkpoint, so the query reprocesses the whole feed and backfills anything a refresh omitted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_workbooks(batch_df, lake, "stream", all_cell_kinds=all_cell_kinds)
        compact_periodically(
            batch_id,
            handled_workbooks(lake),
            lake.table("rejected", UNREADABLE_TABLE),
            *lake.layers(),
        )

    downloads_df = workbooks.select("workbook_id", "source_id", "file_name", "content")
    return start_query(downloads_df, process_batch, lake, name, interval)


@job
def stream_workbooks_to_gold(
    spark: SparkSession, data_dir: str, *, out: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Stream workbooks to gold in download order, restarting between deliveries, and return the stored gold rows.

    Each workbook is repaired independently, so existing rows are never rewritten. Workbooks already in the lake
    are skipped.
    """
    lake = Lake(spark, out)
    replay_input(
        data_dir,
        "workbooks",
        lake,
        lambda stream: follow_workbooks(stream, lake),
        deliveries,
    )
    return union_datasets(lake.scan_gold).select(
        *POSITION_COLUMNS, "month", *MARKET_KEY, "volume", "year_month", "year"
    )


@job
def refresh_then_follow_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    cut_off: datetime = datetime(2025, 4, 1),
    deliveries: int = 3,
) -> DataFrame:
    """Refresh the lake from workbooks received before `cut_off` (UTC), then stream all workbooks into it.

    Each batch mixes already loaded and new workbooks, and only the new ones are decoded. Returns the log of processed
    workbooks with their row counts and volume, queried through table names registered before the stream started.
    """
    lake = Lake(spark, out)
    workbooks = read_input(spark, data_dir, "workbooks")
    run_pipeline(
        workbooks.filter(f"received_at < TIMESTAMP_NTZ '{cut_off.isoformat()}'"),
        lake,
        max_unbalanced=None,
    )
    table_names = register_gold(lake)
    start_stream = partial(
        follow_workbooks, lake=lake, name=f"workbooks-{uuid.uuid4().hex}"
    )
    replay_input(
        data_dir, "workbooks", lake, start_stream, deliveries, mixed_by="workbook_id"
    )
    workbook_stats_df = aggregate(
        read_registered_tables(spark, table_names),
        ["workbook_id"],
        f"count_if(NOT {IS_DIESEL}) AS oil_rows",
        f"count_if({IS_DIESEL}) AS diesel_rows",
        "sum(volume) AS volume",
    )
    processed_df = (
        handled_workbooks(lake).read().select("workbook_id", "loaded_by", "readable")
    )
    return processed_df.join(workbook_stats_df, "workbook_id", "left").fillna(
        0, ["oil_rows", "diesel_rows"]
    )


@job
def compact_streamed_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    deliveries: int = 3,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Stream workbooks to gold, compact its small files, and return statistics per dataset and year.

    Row counts and volumes are queried through SQL after compaction and reported with file counts before and after.
    Compaction changes no rows, running it again is a no-op, and the stream can still resume from its checkpoint.
    """
    lake = Lake(spark, out)
    group_keys = ["dataset", "year"]
    replay_input(
        data_dir,
        "workbooks",
        lake,
        lambda stream: follow_workbooks(stream, lake),
        deliveries,
    )

    def get_file_stats() -> DataFrame:
        return union_datasets(
            lambda dataset: get_partition_file_stats(lake.gold(dataset))
        )

    def compact_dataset(dataset: Dataset) -> None:
        compact(lake.gold(dataset), target_bytes)
        lake.gold(dataset).expire()

    table_names = register_gold(lake)
    files_before_df = aggregate(
        get_file_stats(), group_keys, "sum(files) AS files_before"
    )
    for_each_dataset(spark, compact_dataset)
    files_after_df = aggregate(
        get_file_stats(),
        group_keys,
        "sum(files) AS files_after",
        "sum(bytes) AS bytes_after",
    )
    row_stats_df = aggregate(
        read_registered_tables(spark, table_names),
        group_keys,
        "count(*) AS row_count",
        "count(DISTINCT workbook_id) AS workbook_count",
        "count_if(volume IS NULL) AS null_volumes",
        "sum(volume) AS volume",
    )
    return join_lookup(
        join_lookup(row_stats_df, files_before_df, group_keys),
        files_after_df,
        group_keys,
    )
