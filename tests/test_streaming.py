"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries or crash timing."""

import inspect
import random
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests import by_hand
from tests.builders import (
    VALID_MEASURES,
    records,
    make_revision,
    sheet,
    make_workbook,
    write_inputs,
    write_table,
    xlsx,
)
from tests.compare import assert_same_rows, to_tuples
from tidysheets.jobs import Job
from tidysheets.model import DIESEL, MARKET_KEY, MEASURES, OIL, POSITION_COLUMNS
from tidysheets.plans.corrections import REVISED_SILVER_COLUMNS
from tidysheets.plans.extract import stored_bronze
from tidysheets.sources.lake import Lake, union_datasets
from tidysheets.streaming import downloads, feeds, monitoring, revisions, sheet_rows
from tidysheets.streaming.feeds import ChangedInputError, read_input_stream


@dataclass
class StreamCase:
    follow: Callable
    table: str
    read: Callable[[Lake], DataFrame]
    job: Job
    prepare: Callable[[DataFrame, Lake], None] = lambda bronze_df, lake: None


STREAM_CASES = {
    "sheet rows": StreamCase(
        sheet_rows.follow_sheet_rows,
        "sheet_rows",
        stored_bronze,
        sheet_rows.stream_repair_sheet_rows,
    ),
    "silver": StreamCase(
        revisions.follow_into_silver,
        "oil_revisions",
        lambda lake: lake.scan_silver(OIL).select(*REVISED_SILVER_COLUMNS),
        revisions.stream_upsert_revisions,
        revisions.prepare_silver,
    ),
    "totals": StreamCase(
        revisions.follow_state_totals,
        "oil_revisions",
        revisions.read_state_totals,
        revisions.stream_state_totals,
    ),
    "quality": StreamCase(
        monitoring.follow_daily_quality,
        "oil_revisions",
        monitoring.read_daily_quality,
        monitoring.stream_daily_quality,
    ),
    "alerts": StreamCase(
        monitoring.follow_restatements,
        "oil_revisions",
        monitoring.read_alerts,
        monitoring.stream_restatement_alerts,
        monitoring.prepare_baseline,
    ),
}


def run_stream_with_crash(
    start_stream: Callable,
    table: str,
    data_dir: str,
    lake: Lake,
    feed_dir,
    monkeypatch,
    again: int = 40,
) -> None:
    """Stream a table in three randomly ordered batches, redelivering `again` rows in the last one.

    The second batch fails after all its writes but before its commit, so it is applied twice. This is the failure
    point at which a non-idempotent sink would write duplicates.
    """
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(3).shuffle(rows)
    batches = [rows[0::3], rows[1::3], rows[2::3] + rows[:again]]
    module = inspect.getmodule(start_stream)
    start_query = module.start_query

    def start_failing_query(stream_df, process_batch, *args):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("crash before the commit")

        return start_query(stream_df, process_then_fail, *args)

    for batch_idx, batch_rows in enumerate(batches):
        write_table(feed_dir / f"{batch_idx}.parquet", table, batch_rows)
        if batch_idx == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crash before the commit"
            ):
                patch.setattr(module, "start_query", start_failing_query)
                start_stream(
                    read_input_stream(lake.spark, str(feed_dir), table), lake
                ).awaitTermination()
        else:
            start_stream(
                read_input_stream(lake.spark, str(feed_dir), table), lake
            ).awaitTermination()


def test_workbook_stream_recovers_from_crash_without_duplicates(
    awkward_dir, lake, tmp_path, monkeypatch
):
    run_stream_with_crash(
        downloads.follow_workbooks,
        "workbooks",
        awkward_dir,
        lake,
        tmp_path / "feed",
        monkeypatch,
        again=0,
    )
    gold_df = union_datasets(lake.scan_gold).select(
        *POSITION_COLUMNS, "month", *MARKET_KEY, "volume", "year_month", "year"
    )
    assert_same_rows(gold_df, by_hand.gold_rows(awkward_dir))
    unreadable_df = (
        lake.table("rejected", "unreadable_workbooks")
        .read()
        .select("workbook_id", "file_name")
    )
    assert_same_rows(unreadable_df, by_hand.unreadable(awkward_dir))


def test_late_oil_rows_correct_only_diesel_rows_from_same_workbook(
    spark, lake, tmp_path
):
    oil_rows = sheet(OIL.sheet, 5)
    feed_dir = tmp_path / "feed"
    batches = [
        sheet(DIESEL.sheet, 1, workbook_id=2),
        oil_rows[:2] + sheet(DIESEL.sheet, 2, first_ordinal=5),
        oil_rows[2:],
    ]
    snapshots = []
    for batch_idx, rows in enumerate(batches):
        write_table(feed_dir / f"{batch_idx}.parquet", "sheet_rows", rows)
        stream_df = read_input_stream(spark, str(feed_dir), "sheet_rows")
        sheet_rows.follow_sheet_rows(
            stream_df, lake, segment_bytes=1
        ).awaitTermination()
        unaffected_files = set(lake.bronze(DIESEL).read({(0,)}).inputFiles())
        snapshots.append(
            (
                unaffected_files,
                set(to_tuples(lake.scan_bronze(DIESEL).select(*MEASURES)))
                == {tuple(VALID_MEASURES)},
            )
        )
    assert [is_valid for _, is_valid in snapshots] == [True, False, True]
    assert snapshots[0][0] == snapshots[2][0] != set()


def test_replay_into_same_lake_is_idempotent(spark, awkward_dir, lake):
    first_run_rows = to_tuples(
        downloads.stream_workbooks_to_gold(
            spark, awkward_dir, out=lake.root, deliveries=2
        )
    )
    assert_same_rows(
        downloads.stream_workbooks_to_gold(
            spark, awkward_dir, out=lake.root, deliveries=2
        ),
        first_run_rows,
    )


def test_rerun_ingests_appended_rows_and_rejects_truncated_input(spark, lake, tmp_path):
    def stream_revision_counts(num_rows: int) -> list[tuple]:
        data_dir = write_inputs(
            tmp_path / str(num_rows),
            oil_revisions=[make_revision(i) for i in range(num_rows)],
        )
        return to_tuples(
            monitoring.stream_daily_quality(
                spark, data_dir, out=lake.root, deliveries=1
            ).select("revisions")
        )

    assert [stream_revision_counts(2), stream_revision_counts(5)] == [[(2,)], [(5,)]]
    with pytest.raises(ChangedInputError):
        stream_revision_counts(3)


@pytest.mark.parametrize("table", ["workbooks", "sheet_rows"])
def test_periodic_compaction_prevents_small_file_buildup(
    spark, lake, tmp_path, monkeypatch, table
):
    monkeypatch.setattr(feeds, "BATCHES_PER_COMPACTION", 2)
    start_stream, read_output = {
        "workbooks": (
            downloads.follow_workbooks,
            lambda: lake.scan_gold(OIL).filter("month = 1"),
        ),
        "sheet_rows": (sheet_rows.follow_sheet_rows, lambda: lake.scan_bronze(OIL)),
    }[table]
    for i in range(4):
        rows = (
            [make_workbook(i, xlsx(records(2)))]
            if table == "workbooks"
            else sheet(OIL.sheet, 2, workbook_id=i)
        )
        write_table(tmp_path / "feed" / f"{i}.parquet", table, rows)
        start_stream(
            read_input_stream(spark, str(tmp_path / "feed"), table), lake
        ).awaitTermination()
    assert (read_output().count(), len(read_output().inputFiles())) == (8, 1)
