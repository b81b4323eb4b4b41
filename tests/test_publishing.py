"""Tests that writes are atomic for reads by path and by view name, at any crash point and with no recovery step."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import make_bronze_row, make_df, make_revision
from tests.compare import assert_same_rows, to_tuples
from tests.faults import inject_concurrent_call
from tidysheets.model import OIL
from tidysheets.operators.layers import select_silver_columns
from tidysheets.operators.revisions import winning_revisions
from tidysheets.plans import corrections
from tidysheets.plans.corrections import upsert_gold
from tidysheets.plans.loads import load_gold_directly
from tidysheets.sources import files
from tidysheets.sources import table as tables
from tidysheets.sources.catalog import CatalogEntry
from tidysheets.sources.compaction import compact
from tidysheets.sources.lake import YEAR_PARTITION_COLUMNS, Lake
from tidysheets.sources.table import ConcurrentWriteError, Table

INITIAL_ROWS = [(1, 2020), (2, 2020), (3, 2021), (4, None)]


class SimulatedCrash(Exception):
    """A made-up crash."""


def values(spark, pairs):
    rows_sql = ", ".join(
        f"({value}, CAST({year or 'NULL'} AS INT))" for value, year in pairs
    )
    return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS rows(value, year)")


def create_registered_table(spark, root: Path, name: str) -> Table:
    table = Lake(spark, str(root)).table("gold", "values", YEAR_PARTITION_COLUMNS)
    table.replace(values(spark, INITIAL_ROWS[1:]))
    table.register(name)
    table.append(values(spark, INITIAL_ROWS[:1]))
    return table


def seen(table: Table, name: str) -> list[list[tuple]]:
    return [sorted(to_tuples(df)) for df in (table.read(), table.spark.table(name))]


def inject_crash_before_step(patch: pytest.MonkeyPatch, step: int) -> None:
    """Raise SimulatedCrash from the given step onward. Each file or catalog change counts as one step."""
    step_counter = count()

    def with_crash(func, is_step=lambda *args: True):
        def wrapper(*args):
            if is_step(*args) and next(step_counter) >= step:
                raise SimulatedCrash
            return func(*args)

        return wrapper

    for name in ("make_folder", "data_files", "publish_text", "remove_folder"):
        patch.setattr(files, name, with_crash(getattr(files, name)))
    patch.setattr(
        SparkSession,
        "sql",
        with_crash(SparkSession.sql, lambda _, sql: not sql.startswith(("SH", "SE"))),
    )


WRITE_CASES = {
    "reload": (
        lambda table: table.replace(values(table.spark, [(5, 2021), (6, 2022)])),
        [(5, 2021), (6, 2022)],
    ),
    "merge": (
        lambda table: table.overwrite(
            values(table.spark, [(5, 2020), (6, 2022)]), {(2020,), (2022,), (None,)}
        ),
        [(3, 2021), (5, 2020), (6, 2022)],
    ),
    "compaction": (lambda table: (compact(table), table.expire()), INITIAL_ROWS),
    "rollback": (Table.roll_back, INITIAL_ROWS[1:]),
}


@pytest.mark.parametrize("kind", WRITE_CASES)
def test_write_is_atomic_on_crash_at_any_step(spark, tmp_path, monkeypatch, kind):
    (write, new_rows), name = WRITE_CASES[kind], f"stopped_{kind}"
    for step in count():
        table = create_registered_table(spark, tmp_path / str(step), name)
        with monkeypatch.context() as patch:
            inject_crash_before_step(patch, step)
            try:
                write(table)
                break
            except SimulatedCrash:
                pass
        by_path, by_name = seen(table, name)
        assert by_path in (INITIAL_ROWS, new_rows) and by_name in (
            INITIAL_ROWS,
            new_rows,
        )
        if by_path != by_name:
            write(table)
            assert seen(table, name) == [new_rows, new_rows]
    assert step >= 3 and seen(table, name) == [new_rows, new_rows]


def test_failed_view_update_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = create_registered_table(spark, tmp_path, "unturned")
    original_sql = SparkSession.sql

    def fail_on_alter_view(session: SparkSession, statement: str):
        if statement.startswith("ALTER VIEW"):
            raise SimulatedCrash
        return original_sql(session, statement)

    with monkeypatch.context() as patch:
        patch.setattr(SparkSession, "sql", fail_on_alter_view)
        for write, _ in WRITE_CASES.values():
            with pytest.raises(SimulatedCrash):
                write(table)
            assert seen(table, "unturned") == [INITIAL_ROWS, INITIAL_ROWS]
    assert table.roll_back() and seen(table, "unturned") == [
        INITIAL_ROWS[1:],
        INITIAL_ROWS[1:],
    ]


def test_views_reflect_upserts_new_partitions_and_compactions_from_another_session(
    spark, lake
):
    load_gold_directly(
        make_df(spark, "bronze_oil", [make_bronze_row(), make_bronze_row(ano=None)]),
        lake,
        OIL,
    )
    for name in ("first_name", "second_name"):
        lake.gold(OIL).register(name)
    writer = Lake(spark.newSession(), lake.root)
    writes = [
        lambda: upsert_gold(
            make_df(
                writer.spark,
                "oil_revisions",
                [make_revision(1), make_revision(2, ano=2031.0)],
            ),
            writer,
        ),
        lambda: writer.gold(OIL).append(writer.gold(OIL).read()),
        lambda: (compact(writer.gold(OIL)), writer.gold(OIL).expire()),
    ]
    for write, expected_count in zip(writes, (36, 72, 72)):
        write()
        assert spark.table("second_name").count() == expected_count
        assert_same_rows(spark.table("first_name"), lake.gold(OIL).read())


def test_view_reflects_schema_changes_and_prunes_partitions(spark, tmp_path):
    table = create_registered_table(spark, tmp_path / "odd [name] é", "reshaped")
    table.replace(table.read().selectExpr("year", "string(value) AS `MÊS`"))
    for file in tmp_path.rglob("year=2020/*.parquet"):
        file.write_bytes(b"spoilt on purpose")
    assert to_tuples(spark.sql("SELECT * FROM reshaped WHERE year = 2021")) == [
        (2021, "3")
    ]


def test_draft_is_readable_before_publish_and_stale_after_another_write(
    spark, tmp_path
):
    table = create_registered_table(spark, tmp_path, "drafted")
    draft = table.draft(values(spark, [(9, 2020)]))
    assert to_tuples(table.read(version=draft)) == [(9, 2020)] and seen(
        table, "drafted"
    ) == [INITIAL_ROWS, INITIAL_ROWS]
    table.append(values(spark, [(5, 2020)]))
    with pytest.raises(ValueError, match="since this draft"):
        table.publish(draft)


@pytest.mark.parametrize("first", [0, 1])
def test_only_first_publish_of_concurrent_drafts_succeeds(spark, tmp_path, first):
    table = create_registered_table(spark, tmp_path, "drafted_twice")
    drafts = [table.draft(values(spark, [(value, 2020)])) for value in (0, 1)]
    table.publish(drafts[first])
    for draft in drafts:
        with pytest.raises(ConcurrentWriteError):
            table.publish(draft)
    assert seen(table, "drafted_twice") == [[(first, 2020)]] * 2


@pytest.mark.parametrize(
    "step", [(files, "make_folder"), (CatalogEntry, "_define"), (files, "publish_text")]
)
@pytest.mark.parametrize("kind", WRITE_CASES)
def test_conflicting_write_is_rejected_without_data_loss(
    spark, tmp_path, monkeypatch, kind, step
):
    table = create_registered_table(spark, tmp_path, "overtaken")
    inject_concurrent_call(
        monkeypatch, *step, lambda: table.append(values(spark, [(7, 2020)]))
    )
    with pytest.raises(ConcurrentWriteError):
        WRITE_CASES[kind][0](table)
    assert seen(table, "overtaken") == [[*INITIAL_ROWS, (7, 2020)]] * 2


def test_older_revision_does_not_overwrite_concurrently_merged_newer_revision(
    spark, lake, monkeypatch
):
    def merge(revision_id: int) -> None:
        corrections.merge_latest_revisions(
            lake.silver(OIL),
            select_silver_columns(
                winning_revisions(
                    make_df(spark, "oil_revisions", [make_revision(revision_id)])
                )
            ),
        )

    merge(1)
    inject_concurrent_call(monkeypatch, corrections, "without_keys", lambda: merge(3))
    with pytest.raises(ConcurrentWriteError):
        merge(2)
    merge(2)
    assert to_tuples(lake.scan_silver(OIL).select("revision_id")) == [(3,)]


def test_rollback_writes_no_data_files_skips_compaction_and_applies_once(
    spark, tmp_path
):
    table = create_registered_table(spark, tmp_path, "rolled_back")
    compact(table)
    files_before = set(tmp_path.rglob("*.parquet"))
    assert [table.roll_back(), table.roll_back()] == [True, False]
    assert seen(table, "rolled_back") == [INITIAL_ROWS[1:], INITIAL_ROWS[1:]]
    assert set(tmp_path.rglob("*.parquet")) <= files_before


def test_snapshot_stays_readable_after_next_write_and_old_files_expire(spark, tmp_path):
    table = create_registered_table(spark, tmp_path, "long_lived")
    snapshot_df = table.read()
    for value in range(4):
        table.replace(values(spark, [(value, 2020)]))
        assert value or sorted(to_tuples(snapshot_df)) == INITIAL_ROWS
    assert len(list(tmp_path.rglob("*.parquet"))) == 2
    table.expire()
    assert len(list(tmp_path.rglob("*.parquet"))) == 1 and table.unused_folders() == []


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(spark, tmp_path):
    table = create_registered_table(spark, tmp_path, "inherited")
    previous_files = set(tmp_path.rglob("*.parquet"))
    del tables._session_versions[table.path]
    table.overwrite(values(spark, [(5, 2020)]), {(2020,)})
    table.expire()
    assert previous_files < set(tmp_path.rglob("*.parquet"))
    assert table.unused_folders() == [
        f"{table.path}/load=1/year=2020",
        f"{table.path}/load=2",
    ]


def test_register_does_not_replace_unrelated_view(spark, tmp_path):
    spark.sql("CREATE VIEW handmade AS SELECT 1 AS value")
    with pytest.raises(ValueError, match="already taken"):
        create_registered_table(spark, tmp_path, "handmade")
    assert to_tuples(spark.table("handmade")) == [(1,)]
