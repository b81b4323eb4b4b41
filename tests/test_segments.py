"""Tests for partitioning bronze by segment, so deleting or replacing a workbook does not rewrite other segments."""

from tests.builders import make_df, records, make_workbook, xlsx
from tests.compare import assert_same_rows, to_tuples
from tidysheets.model import OIL
from tidysheets.plans.intake import add_workbooks, reload_workbooks, withdraw_workbooks
from tidysheets.plans.refresh import run_pipeline
from tidysheets.plans.upkeep import create_workbook_ids_df
from tidysheets.sources.compaction import compact
from tidysheets.sources.lake import Lake
from tidysheets.sources.segments import TASKS_PER_SEGMENT
from tidysheets.sources.table import MAX_PUSHDOWN_KEYS, Table


def downloads(spark, *ids: int, year: int = 2020):
    return make_df(
        spark, "workbooks", [make_workbook(n, xlsx(records(2, year=year))) for n in ids]
    )


def get_workbook_segments(lake) -> dict[int, int]:
    assignments = to_tuples(
        lake.bronze(OIL).read().select("workbook_id", "segment").distinct()
    )
    assert len(assignments) == len(
        dict(assignments)
    ), "a workbook lies in several segments"
    return dict(assignments)


def test_withdrawal_and_reload_do_not_rewrite_other_segments(spark, lake):
    run_pipeline(
        downloads(spark, *range(48)).repartition(4 * TASKS_PER_SEGMENT, "workbook_id"),
        lake,
    )
    segments = get_workbook_segments(lake)
    other_segments = {(segment,) for segment in segments.values()} - {
        (segments[1],),
        (segments[2],),
    }
    untouched_files = set(lake.bronze(OIL).read(other_segments).inputFiles())
    assert len(other_segments) >= 2

    withdraw_workbooks(create_workbook_ids_df(spark, [1]), lake)
    reload_workbooks(downloads(spark, 2, year=2021), lake)
    assert untouched_files <= set(lake.bronze(OIL).read().inputFiles())
    expected = [(n, 2021.0 if n == 2 else 2020.0) for n in range(48) if n != 1]
    assert_same_rows(lake.scan_bronze(OIL).select("workbook_id", "ano"), expected * 2)


def test_appends_share_segment_until_full_and_compaction_preserves_segments(
    spark, lake
):
    run_pipeline(downloads(spark, 1).coalesce(1), lake)
    add_workbooks(downloads(spark, 2, 3), lake, "stream")
    (segment_size,) = lake.bronze(OIL).sizes().values()
    add_workbooks(
        downloads(spark, 4),
        Lake(spark, lake.root, bucket_bytes=2 * segment_size.bytes),
        "stream",
    )
    compact(lake.bronze(OIL))
    assert get_workbook_segments(lake) == {1: 0, 2: 0, 3: 0, 4: 1}
    assert [size.files for size in lake.bronze(OIL).sizes().values()] == [1, 1]


def test_unsegmented_bronze_supports_appends_and_withdrawals(spark, lake):
    run_pipeline(downloads(spark, 1, 2), lake, run_id="first")
    Table(spark, lake.bronze(OIL).path).replace(
        lake.bronze(OIL).read().drop("segment"), "first"
    )
    add_workbooks(downloads(spark, 3), lake, "stream")
    withdraw_workbooks(create_workbook_ids_df(spark, [1]), lake)
    assert_same_rows(lake.scan_bronze(OIL).select("workbook_id"), [(2,), (3,)] * 2)


def test_matching_pushes_down_small_key_sets_and_handles_any_key_count(spark, lake):
    table = lake.table("state", "ids")
    table.replace(create_workbook_ids_df(spark, [None, *range(2 * MAX_PUSHDOWN_KEYS)]))
    for ids in ([], [7], [7, None], list(range(MAX_PUSHDOWN_KEYS + 5))):
        assert_same_rows(
            table.matching(create_workbook_ids_df(spark, ids)), [(n,) for n in ids]
        )
    plan = (
        table.matching(create_workbook_ids_df(spark, [7]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(workbook_id,7)" in plan
