"""Tests that workbooks are loaded into gold exactly once, regardless of ingestion path, and can be withdrawn."""

from collections import defaultdict
from datetime import datetime

import pytest

from tests import by_hand
from tests.builders import (
    make_bronze_row,
    make_df,
    records,
    sheet,
    make_workbook,
    write_inputs,
    write_table,
    xlsx,
)
from tests.compare import assert_same_rows, to_tuples
from tests.faults import inject_write_failure
from tidysheets.model import DATASETS, DIESEL, OIL
from tidysheets.plans import intake
from tidysheets.plans.intake import add_workbooks, handled_workbooks, withdraw_workbooks
from tidysheets.plans.loads import load_gold_directly
from tidysheets.plans.refresh import STAGES, run_pipeline
from tidysheets.plans.upkeep import (
    read_all_layers,
    withdraw_loaded_workbooks,
    create_workbook_ids_df,
)
from tidysheets.sources.lake import union_datasets
from tidysheets.streaming.downloads import (
    follow_workbooks,
    refresh_then_follow_downloads,
)
from tidysheets.streaming.feeds import read_input_stream

UNREADABLE_ID = 9


def make_workbooks(*ids: int) -> list[dict]:
    """Build workbooks with two oil rows and one diesel row, using a distinct year per workbook ID."""
    return [
        make_workbook(
            n,
            (
                None
                if n == UNREADABLE_ID
                else xlsx(records(2, year=2000 + n), records(1, 2, year=2000 + n))
            ),
        )
        for n in ids
    ]


def downloads(spark, *ids: int):
    return make_df(spark, "workbooks", make_workbooks(*ids))


def assert_loaded_exactly_once(lake, *ids: int) -> None:
    expected = [
        (dataset.name, n, row_count)
        for n in ids
        for dataset, row_count in ((OIL, 24), (DIESEL, 12))
    ]
    assert_same_rows(
        union_datasets(lake.scan_gold).groupBy("dataset", "workbook_id").count(),
        expected,
    )


def test_stream_after_refresh_decodes_and_loads_only_new_workbooks(
    spark, lake, tmp_path, monkeypatch
):
    run_pipeline(downloads(spark, 1, 2, UNREADABLE_ID), lake)
    decoded_ids = []
    original_decode = intake.decode_downloads

    def decode_spy(*args):
        df = original_decode(*args)
        decoded_ids.append(to_tuples(df.select("workbook_id").distinct()))
        return df

    monkeypatch.setattr(intake, "decode_downloads", decode_spy)
    for batch_id, ids in enumerate([(1, 3, 3), (2, UNREADABLE_ID), (3, 1, 4)]):
        write_table(
            tmp_path / "feed" / f"{batch_id}.parquet", "workbooks", make_workbooks(*ids)
        )
        follow_workbooks(
            read_input_stream(spark, str(tmp_path / "feed"), "workbooks"), lake
        ).awaitTermination()

    assert decoded_ids == [[(3,)], [(4,)]]
    assert_loaded_exactly_once(lake, 1, 2, 3, 4)
    assert_same_rows(
        handled_workbooks(lake).read().select("workbook_id", "loaded_by", "readable"),
        [
            (1, "refresh", True),
            (2, "refresh", True),
            (9, "refresh", False),
            (3, "stream", True),
            (4, "stream", True),
        ],
    )
    assert to_tuples(
        lake.table("rejected", "unreadable_workbooks").read().select("workbook_id")
    ) == [(UNREADABLE_ID,)]


def test_refresh_resets_ingestion_log_and_later_appends_skip_table_scans(
    spark, lake, monkeypatch
):
    add_workbooks(downloads(spark, 1, 2), lake, "stream")
    run_pipeline(downloads(spark, 2, 3), lake)
    with monkeypatch.context() as patch:
        patch.setattr(intake, "_stored_ids", None)
        assert [
            add_workbooks(downloads(spark, *ids), lake, "stream")
            for ids in ((1, 2, 3), (1, 4))
        ] == [1, 1]
    assert_loaded_exactly_once(lake, 1, 2, 3, 4)


@pytest.mark.parametrize(
    "broken",
    [lambda lake: lake.gold(DIESEL), handled_workbooks],
    ids=["gold", "record"],
)
def test_retry_completes_partial_append_without_duplicates(
    spark, lake, monkeypatch, broken
):
    add_workbooks(downloads(spark, 1), lake, "stream")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        inject_write_failure(patch, broken(lake))
        add_workbooks(downloads(spark, 2, UNREADABLE_ID), lake, "stream")
    for ids in ((3,), (2, UNREADABLE_ID)):
        add_workbooks(downloads(spark, *ids), lake, "stream")
    assert_loaded_exactly_once(lake, 1, 2, 3)
    assert lake.table("rejected", "unreadable_workbooks").read().count() == 1


def test_append_after_refresh_loads_all_layers_once_despite_crash(
    spark, lake, monkeypatch
):
    run_pipeline(downloads(spark, 1), lake)
    without_source_df = downloads(spark, 1, 2).drop("source_id")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        inject_write_failure(patch, lake.silver(DIESEL))
        add_workbooks(without_source_df, lake, "stream")
    add_workbooks(without_source_df, lake, "stream")
    expected = [
        (layer, n, count)
        for n in (1, 2)
        for layer, count in (("bronze", 3), ("silver", 3), ("gold", 36))
    ]
    assert_same_rows(
        read_all_layers(lake).groupBy("layer", "workbook_id").count(), expected
    )


def test_workbooks_ingested_as_sheet_rows_are_not_reloaded(spark, lake):
    run_pipeline(
        make_df(spark, "sheet_rows", sheet(OIL.sheet, 2) + sheet(DIESEL.sheet, 1, 2)),
        lake,
    )
    for workbook_id in (2, 1):
        add_workbooks(downloads(spark, workbook_id), lake, "stream")
    assert_loaded_exactly_once(lake, 1, 2)


def test_append_during_refresh_creates_no_duplicates(spark, lake):
    run_pipeline(downloads(spark, 1), lake, run_id="monday", stop_after=STAGES[-2])
    add_workbooks(downloads(spark, 2), lake, "stream")
    run_pipeline(downloads(spark, 1), lake, run_id="monday")
    add_workbooks(downloads(spark, 1, 2), lake, "stream")
    assert_loaded_exactly_once(lake, 1, 2)


def test_direct_gold_reload_invalidates_ingestion_log(spark, lake):
    add_workbooks(downloads(spark, 1), lake, "stream")
    load_gold_directly(
        make_df(spark, "bronze_oil", [make_bronze_row()]).limit(0), lake, OIL
    )
    assert add_workbooks(downloads(spark, 1), lake, "stream") == 1
    assert_loaded_exactly_once(lake, 1)


def test_withdrawal_is_retryable_skips_other_partitions_and_blocks_reingestion(
    spark, lake, monkeypatch
):
    run_pipeline(downloads(spark, 1, 2, UNREADABLE_ID), lake)
    tables = [lake.silver(OIL), lake.gold(DIESEL)]
    ids_df = create_workbook_ids_df(spark, [2, 2, UNREADABLE_ID, 77])
    untouched_files = [
        {file for file in table.read().inputFiles() if "year=2001" in file}
        for table in tables
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        inject_write_failure(patch, lake.silver(OIL))
        withdraw_workbooks(ids_df, lake)
    withdraw_workbooks(ids_df, lake)

    assert add_workbooks(downloads(spark, 2), lake, "stream") == 0
    assert [set(table.read().inputFiles()) for table in tables] == untouched_files
    remaining_df = read_all_layers(lake).groupBy("layer", "workbook_id").count()
    assert_same_rows(
        remaining_df, [("bronze", 1, 3), ("silver", 1, 3), ("gold", 1, 36)]
    )


def sum_or_none(volumes) -> float | None:
    non_null = [volume for volume in volumes if volume is not None]
    return sum(non_null) if non_null else None


def test_refresh_then_stream_processes_every_download(spark, sample_dir, lake):
    rows_by_workbook = defaultdict(list)
    for row in by_hand.gold_rows(sample_dir):
        rows_by_workbook[row[0]].append(row)
    expected = []
    for workbook in by_hand.workbooks(sample_dir):
        rows = rows_by_workbook[workbook["workbook_id"]]
        loaded_by = (
            "refresh" if workbook["received_at"] < datetime(2025, 4, 1) else "stream"
        )
        counts = (sum(row[1] == dataset.name for row in rows) for dataset in DATASETS)
        expected.append(
            (
                workbook["workbook_id"],
                loaded_by,
                bool(workbook["caches"]),
                *counts,
                sum_or_none(r[7] for r in rows),
            )
        )
    assert {row[1] for row in expected} == {"refresh", "stream"}
    assert_same_rows(
        refresh_then_follow_downloads(spark, sample_dir, out=lake.root), expected
    )


def test_stream_catches_up_after_second_refresh(spark, lake, tmp_path):
    early, late = make_workbooks(1, 2)
    data_dir = write_inputs(
        tmp_path, workbooks=[early | {"received_at": datetime(2025, 3, 31)}, late]
    )
    for _ in range(2):
        handled_df = refresh_then_follow_downloads(
            spark, data_dir, out=lake.root, deliveries=1
        )
    assert_same_rows(
        handled_df,
        [(1, "refresh", True, 24, 12, 234.0), (2, "stream", True, 24, 12, 234.0)],
    )


def test_duplicate_downloads_are_withdrawn_from_every_layer(spark, data_dir, lake):
    seen_downloads = set()
    duplicate_ids = set()
    rows_by_dataset_year = defaultdict(list)
    for workbook in sorted(
        by_hand.workbooks(data_dir),
        key=lambda wb: (wb["received_at"], wb["workbook_id"]),
    ):
        if (
            workbook["content"] is not None
            and (workbook["source_id"], workbook["content"]) in seen_downloads
        ):
            duplicate_ids.add(workbook["workbook_id"])
        seen_downloads.add((workbook["source_id"], workbook["content"]))
    for row in by_hand.gold_rows(data_dir):
        rows_by_dataset_year[row[1], row[-1]].append((row[0], row[7]))
    expected = []
    for (dataset, year), rows in rows_by_dataset_year.items():
        remaining = [row for row in rows if row[0] not in duplicate_ids]
        for layer, months_per_row in (("bronze", 12), ("silver", 12), ("gold", 1)):
            counts = (
                len(rows) // months_per_row,
                len(remaining) // months_per_row,
                len(dict(remaining)),
            )
            expected.append(
                (
                    dataset,
                    layer,
                    year,
                    *counts,
                    sum_or_none(volume for _, volume in remaining),
                )
            )
    assert_same_rows(
        withdraw_loaded_workbooks(spark, data_dir, out=lake.root), expected
    )
