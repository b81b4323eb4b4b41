from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import BASE_TIMESTAMP, make_bronze_row, make_df, make_revision
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    query_with_ctes,
    to_tuples,
)
from tidysheets.model import DATASETS, OIL
from tidysheets.operators.revisions import to_unrevised_silver
from tidysheets.plans.corrections import (
    StateReport,
    backfill_year,
    gold_upsert_revisions,
    state_report_incremental_update,
    upsert_gold,
)
from tidysheets.plans.history import build_volume_history
from tidysheets.plans.loads import load_gold_directly
from tidysheets.quality.rules import quarantine_bad_rows
from tidysheets.sources.inputs import read_bronze, read_input
from tidysheets.sources.lake import Lake
from tidysheets.sources.table import Table


def group_files_by_year(table: Table) -> dict[str, set]:
    files_by_year = defaultdict(set)
    for file in table.read().inputFiles():
        files_by_year[Path(file).parts[-3]].add(file)
    return files_by_year


def split_overlapping_batches(spark, data_dir):
    """Split the revisions into two overlapping batches, each with a mix of older and newer revisions."""
    revisions_df = read_input(spark, data_dir, "oil_revisions")
    return revisions_df.filter("revision_id % 3 != 0"), revisions_df.filter(
        "revision_id % 3 != 1"
    )


def test_gold_upsert_handles_overlapping_out_of_order_batches(spark, awkward_dir, lake):
    lake = Lake(spark, lake.root, buckets=3)
    load_gold_directly(read_bronze(spark, awkward_dir, OIL), lake, OIL)
    for batch_df in split_overlapping_batches(spark, awkward_dir):
        upsert_gold(batch_df, lake)
    gold_df = lake.scan_gold(OIL).select(
        "source_id",
        "product",
        "unit",
        "uf",
        "volume",
        "year_month",
        "year",
        "revision_id",
    )
    assert_matches_reference_sql(gold_upsert_revisions, gold_df, awkward_dir)


def test_upsert_rewrites_only_changed_years_and_is_idempotent(spark, lake):
    table = lake.gold(OIL)
    load_gold_directly(
        make_df(
            spark,
            "bronze_oil",
            [make_bronze_row(ano=2019.0), make_bronze_row(), make_bronze_row()],
        ),
        lake,
        OIL,
    )
    revisions_df = make_df(
        spark,
        "oil_revisions",
        [
            make_revision(1, [None] * 12),
            make_revision(2, estado=None),
            make_revision(2, estado=None),
        ],
    )
    files_before = group_files_by_year(table)
    upsert_gold(revisions_df, lake)
    files_after = group_files_by_year(table)
    upsert_gold(revisions_df, lake)

    assert files_after["year=2019"] == files_before["year=2019"]
    assert group_files_by_year(table) == files_after
    assert (
        to_tuples(
            lake.scan_gold(OIL).filter("year = 2020").select("volume", "revision_id")
        )
        == [(None, 1)] * 12
    )
    assert to_tuples(
        lake.table("rejected", "unkeyed_revisions").read().select("revision_id")
    ) == [(2,)]


def test_single_key_upsert_does_not_rewrite_other_buckets_in_same_year(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), buckets=8)
    load_gold_directly(
        make_df(
            spark,
            "bronze_oil",
            [make_bronze_row(source_id=source_id) for source_id in range(80)],
        ),
        lake,
        OIL,
    )
    files_before = group_files_by_year(lake.gold(OIL))["year=2020"]
    upsert_gold(
        make_df(spark, "oil_revisions", [make_revision(1, [2.0] * 12)]),
        Lake(spark, str(tmp_path)),
    )
    files_after = group_files_by_year(lake.gold(OIL))["year=2020"]
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        8,
        8,
        7,
    )
    assert to_tuples(lake.scan_gold(OIL).selectExpr("count(*)", "sum(volume)")) == [
        (960, 79 * 78.0 + 24)
    ]


def test_rejected_revisions_accumulate_across_upserts(spark, lake):
    load_gold_directly(make_df(spark, "bronze_oil", [make_bronze_row()]), lake, OIL)
    for revision_ids in ([1, 2], [2, 3], []):
        upsert_gold(
            make_df(
                spark,
                "oil_revisions",
                [
                    make_revision(revision_id, estado=None)
                    for revision_id in revision_ids
                ],
            ),
            lake,
        )
    assert_same_rows(
        lake.table("rejected", "unkeyed_revisions").read().select("revision_id"),
        [(1,), (2,), (3,)],
    )


def test_upsert_fails_on_table_without_source_id(spark, lake):
    load_gold_directly(
        make_df(spark, "bronze_oil", [make_bronze_row()]).drop("source_id"), lake, OIL
    )
    with pytest.raises(ValueError, match="without a source_id"):
        upsert_gold(make_df(spark, "oil_revisions", [make_revision(1)]), lake)


def test_backfill_rewrites_only_target_year(spark, lake):
    table = lake.silver(OIL)
    bronze_df = make_df(
        spark,
        "bronze_oil",
        [make_bronze_row(ano=year) for year in (2019.0, 2020.7, 2021.0, None)],
    )
    revisions_df = make_df(
        spark,
        "oil_revisions",
        [make_revision(1, [1.0] * 12), make_revision(2, [2.0] * 12, ano=2021.0)],
    )
    lake.write_silver(OIL, to_unrevised_silver(bronze_df))
    files_before = group_files_by_year(table)
    backfill_year(bronze_df, revisions_df, lake, 2020)

    assert [
        year
        for year, files in group_files_by_year(table).items()
        if files != files_before[year]
    ] == ["year=2020"]
    assert_same_rows(
        lake.scan_silver(OIL).select("year", "total"),
        [(2019, 78.0), (2020, 12.0), (2021, 78.0), (None, 78.0)],
    )


def test_state_report_update_is_incremental_and_idempotent(spark, awkward_dir, lake):
    report = StateReport(lake)
    bronze_df = read_bronze(spark, awkward_dir, OIL)
    report.build(bronze_df)
    first_df, second_df = split_overlapping_batches(spark, awkward_dir)
    for batch_df in (first_df, second_df, first_df):
        report.update(bronze_df, batch_df)
    assert_matches_reference_sql(
        state_report_incremental_update, report.read(), awkward_dir
    )


def test_state_report_rebuild_discards_applied_revisions(spark, lake):
    report = StateReport(lake)
    bronze_df = make_df(spark, "bronze_oil", [make_bronze_row()])
    for revisions, volume_after in (
        ([make_revision(1, [None] * 12)], None),
        ([], 78.0),
    ):
        report.build(bronze_df)
        report.update(bronze_df, make_df(spark, "oil_revisions", revisions))
        assert to_tuples(report.read()) == [
            ("ARUVÉ", "GÁS", "m3", 78.0, volume_after, len(revisions), 0)
        ]


def test_history_version_is_valid_until_volume_changes(spark):
    january_volumes = [None, 5.0, 5.0, None, 5.0]
    timestamps = [
        BASE_TIMESTAMP + timedelta(minutes=25 * step)
        for step in range(len(january_volumes))
    ]
    revisions = [
        make_revision(step, [volume] + [None] * 11, timestamps[step])
        for step, volume in enumerate(january_volumes)
    ]
    history_df = build_volume_history(make_df(spark, "oil_revisions", revisions))
    assert_same_rows(
        history_df.select("month", "valid_from", "valid_to", "volume"),
        [
            (1, timestamps[1], timestamps[3], 5.0),
            (1, timestamps[3], timestamps[4], None),
            (1, timestamps[4], None, 5.0),
        ],
    )


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_every_bronze_row_is_written_to_silver_or_quarantine(
    spark, awkward_dir, lake, dataset
):
    quarantine_df = quarantine_bad_rows(spark, awkward_dir, out=lake.root).filter(
        f"dataset = '{dataset.name}'"
    )
    combined_df = (
        lake.scan_silver(dataset)
        .select("source_id", "uf", "jan")
        .union(quarantine_df.select("source_id", "estado", "vol_jan"))
    )
    assert lake.scan_silver(dataset).count() > 0
    assert_same_rows(
        combined_df,
        query_with_ctes(
            awkward_dir,
            f"SELECT source_id, uf, jan FROM bronze WHERE dataset = '{dataset.name}'",
        ),
    )
