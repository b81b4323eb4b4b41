"""Incrementally repair streaming sheet rows and write them to bronze.

A diesel row's shift depends on its workbook's oil row count, and oil rows may arrive late. Each row therefore stores
the `shift` applied to it, and its measures are rotated by the difference when the count changes.
Rows are appended to a `segment` partition until it is full, and a small index maps each workbook to its segments.
A batch reads only the segments that contain its workbooks and rewrites only those it invalidates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidysheets.functions.measures import cyclic_shift
from tidysheets.jobs import job
from tidysheets.model import DATASETS, DIESEL, HEADERS, OIL, SHEET_COLUMNS, Dataset
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.layers import rename_columns
from tidysheets.operators.repair import (
    IS_DIESEL,
    parse_numeric_cells,
    rotate_measures,
    with_ordinal,
    select_sheets,
    unrotate_measures,
)
from tidysheets.plans.extract import stored_bronze
from tidysheets.session import materialize
from tidysheets.sources.lake import Lake
from tidysheets.sources.segments import SEGMENT_BYTES
from tidysheets.sources.table import Table
from tidysheets.sources.versions import Version
from tidysheets.streaming.feeds import compact_periodically, replay_input, start_query


def follow_sheet_rows(
    sheet_rows: DataFrame,
    lake: Lake,
    interval: str | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> StreamingQuery:
    """Start a query that loads both bronze tables. After each batch, they match a full repair of all rows received."""
    process_batch = partial(add_sheet_rows, lake, segment_bytes=segment_bytes)
    return start_query(
        select_sheets(sheet_rows), process_batch, lake, "sheet_rows", interval
    )


def add_sheet_rows(
    lake: Lake, delivered: DataFrame, batch_id: int, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Apply one micro-batch to bronze. Every step is idempotent, so the batch can safely be retried."""
    index_table = lake.table("state", "workbook_segments")
    tables = {dataset: lake.bronze(dataset) for dataset in DATASETS}

    parsed_df = materialize(parse_numeric_cells(delivered).distinct())
    workbook_ids_df = parsed_df.select("workbook_id").distinct()
    segment = _get_active_segment(index_table, tables, segment_bytes)
    index_table.add_unseen(
        workbook_ids_df.selectExpr("*", f"{segment:d} AS segment"),
        ["workbook_id", "segment"],
    )
    affected_partitions = tables[OIL].partitions_of(
        index_table.read().join(workbook_ids_df, "workbook_id", "left_semi")
    )

    def read_existing_rows(dataset: Dataset) -> DataFrame:
        return rename_columns(
            tables[dataset].read(affected_partitions), HEADERS, SHEET_COLUMNS
        )

    def append_new_rows(dataset: Dataset, numbered_df: DataFrame) -> None:
        if base := tables[dataset].version():
            numbered_df = numbered_df.join(
                read_existing_rows(dataset), ["workbook_id", "row_idx"], "left_anti"
            ).select(numbered_df.columns)
        repaired_df = unrotate_measures(numbered_df).selectExpr(
            "*", f"{cyclic_shift('ordinal')} AS shift", f"{segment:d} AS segment"
        )
        tables[dataset].append(
            _rename_to_headers(repaired_df.drop("ordinal")), base=base
        )

    append_new_rows(
        OIL, parsed_df.filter(f"NOT {IS_DIESEL}").selectExpr("*", "row_idx AS ordinal")
    )
    oil_counts_df = aggregate(
        read_existing_rows(OIL), ["workbook_id"], "count(*) AS oil_rows"
    )
    oil_counts_df = materialize(
        oil_counts_df.join(workbook_ids_df, "workbook_id", "left_semi")
    )
    append_new_rows(DIESEL, with_ordinal(parsed_df.filter(IS_DIESEL), oil_counts_df))
    _correct_diesel(
        tables[DIESEL],
        tables[DIESEL].version(),
        read_existing_rows(DIESEL),
        oil_counts_df,
    )
    compact_periodically(batch_id, index_table, *tables.values())


def _get_active_segment(
    index_table: Table, tables: dict[Dataset, Table], segment_bytes: int
) -> int:
    """Return the latest segment number, or the next one if that segment has reached `segment_bytes`."""
    (latest_segment,) = (
        index_table.read().selectExpr("coalesce(max(segment), 0)").first()
        if index_table.exists()
        else (0,)
    )
    sizes = (
        size
        for table in tables.values()
        for partition, size in table.sizes().items()
        if partition == (latest_segment,)
    )
    return latest_segment + (sum(size.bytes for size in sizes) >= segment_bytes)


def _correct_diesel(
    table: Table, base: Version, existing_df: DataFrame, oil_counts_df: DataFrame
) -> None:
    with_new_shift_df = join_lookup(
        existing_df, oil_counts_df, ["workbook_id"], "left"
    ).selectExpr(
        "*", f"coalesce({cyclic_shift('row_idx + oil_rows')}, shift) AS new_shift"
    )
    if stale_partitions := table.partitions_of(
        with_new_shift_df.filter("new_shift != shift")
    ):
        stale_segments_df = with_new_shift_df.filter(
            with_new_shift_df["segment"].isin(
                [segment for (segment,) in stale_partitions]
            )
        )
        corrected_df = rotate_measures(
            stale_segments_df, "new_shift - shift"
        ).selectExpr(
            *(
                "new_shift AS shift" if name == "shift" else name
                for name in existing_df.columns
            )
        )
        table.overwrite(
            table.clustered(_rename_to_headers(corrected_df)), stale_partitions, base
        )


def _rename_to_headers(df: DataFrame) -> DataFrame:
    return rename_columns(df.drop("dataset"), SHEET_COLUMNS, HEADERS)


@job
def stream_repair_sheet_rows(
    spark: SparkSession, data_dir: str, *, out: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Stream sheet rows to bronze in arrival order, restarting between deliveries, and return the stored bronze rows.

    The result matches `repair_sheets_to_bronze` even when rows are duplicated or oil rows arrive after diesel rows.
    """
    lake = Lake(spark, out)
    replay_input(
        data_dir,
        "sheet_rows",
        lake,
        lambda stream: follow_sheet_rows(stream, lake),
        deliveries,
    )
    return stored_bronze(lake)
