"""Tests for diffing the gold table before and after a write."""

import pyarrow.parquet as pq
import pytest

from tests.builders import MONTHLY_VOLUMES, make_bronze_row, make_df, make_revision
from tests.compare import assert_same_rows
from tidysheets.cli import main
from tidysheets.model import OIL
from tidysheets.operators.layers import to_silver
from tidysheets.plans.changes import (
    NoEarlierVersionError,
    diff_gold_versions,
    gold_changes_by_merge,
    diff_last_write,
)
from tidysheets.plans.corrections import upsert_gold
from tidysheets.sources.lake import Lake

CHANGE_COLUMNS = [
    "source_id",
    "month",
    "old_rows",
    "new_rows",
    "old_volume",
    "new_volume",
    "change",
]


def silver(spark, *rows: dict):
    return to_silver(make_df(spark, "bronze_oil", rows))


def test_merge_diff_contains_only_months_with_changed_volumes(run):
    revision = make_revision(7, [1.0005, None, 30.0, *MONTHLY_VOLUMES[3:]])
    changes_df = run(
        gold_changes_by_merge.__name__,
        bronze_oil=[make_bronze_row()],
        oil_revisions=[revision, revision],
    )
    assert_same_rows(
        changes_df.select(CHANGE_COLUMNS),
        [(1, 2, 1, 1, 2.0, None, "changed"), (1, 3, 1, 1, 3.0, 30.0, "changed")],
    )


def test_draft_with_different_bucketing_is_diffed_by_key(spark, lake):
    unchanged, removed, duplicated, added = (
        make_bronze_row(source_id=source_id) for source_id in (None, 2, 3, 4)
    )
    lake.write_gold(OIL, silver(spark, unchanged, removed, duplicated))
    draft = Lake(spark, lake.root, buckets=4).draft_gold(
        OIL, silver(spark, unchanged, duplicated, duplicated, added)
    )
    expected = []
    for month, volume in enumerate(MONTHLY_VOLUMES, start=1):
        expected += [
            (2, month, 1, 0, volume, None, "removed"),
            (4, month, 0, 1, None, volume, "added"),
        ]
        expected += [(3, month, 1, 2, volume, 2 * volume, "changed")]
    assert_same_rows(
        diff_gold_versions(lake.gold(OIL), lake.gold(OIL).version(), draft).select(
            CHANGE_COLUMNS
        ),
        expected,
    )


def test_last_write_diff_reads_only_changed_partitions_and_fails_after_rollback(
    spark, lake, tmp_path
):
    gold = lake.gold(OIL)
    lake.write_gold(
        OIL,
        silver(
            spark, *(make_bronze_row(ano=float(year)) for year in (2019, 2020, 2021))
        ),
    )
    upsert_gold(
        make_df(
            spark, "oil_revisions", [make_revision(7, [9.0, *MONTHLY_VOLUMES[1:]])]
        ),
        lake,
    )
    assert ["year=2020" in path for path in diff_last_write(gold).inputFiles()] == [
        True,
        True,
    ]
    main(
        ["changes", OIL.name, "--lake", lake.root, "--save", str(tmp_path / "changes")]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "changes", columns=CHANGE_COLUMNS),
        [(1, 1, 1, 1, 1.0, 9.0, "changed")],
    )
    gold.roll_back()
    with pytest.raises(NoEarlierVersionError):
        diff_last_write(gold)
