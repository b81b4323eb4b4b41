"""Tests that the audit detects workbooks that are inconsistent across lake tables. All files and faults are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import make_df, records, make_workbook, xlsx
from tests.compare import assert_same_rows, query_with_ctes, to_tuples
from tests.faults import inject_write_failure
from tidysheets.cli import main
from tidysheets.model import OIL
from tidysheets.plans.audit import audit_loaded_workbooks, audit_workbooks
from tidysheets.plans.intake import (
    add_workbooks,
    handled_workbooks,
    reload_workbooks,
    withdraw_workbooks,
)
from tidysheets.plans.refresh import run_pipeline
from tidysheets.plans.upkeep import create_workbook_ids_df
from tidysheets.sources.table import TableNotReadyError

UNREADABLE_ID = 9


def downloads(spark, *ids: int):
    return make_df(
        spark,
        "workbooks",
        [
            make_workbook(n, None if n == UNREADABLE_ID else xlsx(records(1)))
            for n in ids
        ],
    )


def get_audit_statuses(lake) -> dict[int, str]:
    return dict(to_tuples(audit_workbooks(lake).select("workbook_id", "status")))


def test_audit_reports_each_inconsistency_and_passes_after_repair(spark, lake):
    run_pipeline(downloads(spark, 1, 2, 3, UNREADABLE_ID), lake)
    add_workbooks(downloads(spark, 4), lake, "stream")
    gold = lake.gold(OIL)
    gold.roll_back()
    withdraw_workbooks(create_workbook_ids_df(spark, [2]), lake)
    lake.silver(OIL).roll_back()
    # Reverse one workbook's monthly volumes, which leaves its row count and sum unchanged.
    gold.overwrite(
        gold.read().withColumn(
            "volume", F.expr("if(workbook_id = 3, 13 - volume, volume)")
        ),
        gold.sizes(),
    )

    assert get_audit_statuses(lake) == {
        1: "sound",
        2: "lingering",
        3: "altered",
        4: "uneven",
        UNREADABLE_ID: "unreadable",
    }
    with pytest.raises(SystemExit, match="3 workbooks"):
        main(["audit", "--lake", lake.root])
    withdraw_workbooks(create_workbook_ids_df(spark, [2]), lake)
    reload_workbooks(downloads(spark, 3, 4), lake)
    main(["audit", "--lake", lake.root])


def test_gold_only_lake_is_reconciled_against_handled_workbooks(
    spark, lake, monkeypatch
):
    with pytest.raises(TableNotReadyError):
        audit_workbooks(lake)
    add_workbooks(downloads(spark, 1), lake, "stream")
    inject_write_failure(monkeypatch, handled_workbooks(lake))
    with pytest.raises(OSError, match="crash"):
        add_workbooks(downloads(spark, 2), lake, "stream")
    assert_same_rows(
        audit_workbooks(lake), [(1, 0, 0, 12, "sound"), (2, 0, 0, 12, "unrecorded")]
    )


def test_lake_is_consistent_after_refresh_merge_and_withdrawal(spark, sample_dir):
    workbooks = sorted(
        by_hand.workbooks(sample_dir),
        key=lambda row: (row["received_at"], row["workbook_id"]),
    )
    source_by_workbook = {row["workbook_id"]: row["source_id"] for row in workbooks}
    revised_keys = set(
        to_tuples(
            query_with_ctes(
                sample_dir,
                "SELECT dataset, source_id, product, unit, uf, year FROM winners",
            )
        )
    )
    month_counts = Counter(
        workbook_id
        for workbook_id, dataset, _, _, *market, _, _, year in by_hand.gold_rows(
            sample_dir
        )
        if (dataset, source_by_workbook[workbook_id], *market, year) not in revised_keys
    )
    unreadable_ids = {row[0] for row in by_hand.unreadable(sample_dir)}
    seen = set()
    expected = []
    for row in workbooks:
        workbook_id, dedup_key = row["workbook_id"], (row["source_id"], row["content"])
        if dedup_key in seen and row["content"] is not None:
            expected.append((workbook_id, 0, 0, 0, "withdrawn"))
        else:
            expected.append(
                (
                    workbook_id,
                    *[month_counts[workbook_id]] * 3,
                    "unreadable" if workbook_id in unreadable_ids else "sound",
                )
            )
        seen.add(dedup_key)
    assert_same_rows(audit_loaded_workbooks(spark, sample_dir), expected)
