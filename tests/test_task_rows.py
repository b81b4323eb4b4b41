"""Each task sorts the gold rows it writes, so rows per task must stay bounded as a year partition grows."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    VALID_MEASURES,
    BASE_TIMESTAMP,
    make_bronze_row,
    make_df,
    records,
    make_revision,
    sheet,
    make_workbook,
    write_inputs,
    xlsx,
)
from tests.compare import assert_matches_reference_sql, assert_same_rows, to_tuples
from tidysheets.jobs import get_all_jobs
from tidysheets.model import OIL
from tidysheets.operators.combining import count_with_heavy_hitters, number_duplicates
from tidysheets.operators.layers import to_silver
from tidysheets.sources import lake as lakes
from tidysheets.sources.compaction import compact
from tidysheets.sources.table import Table

TASK_ROWS = 1200

# Range partition boundaries are sampled, so task sizes are only approximately equal.
MAX_TASK_ROWS = 1.5 * TASK_ROWS


@pytest.fixture(scope="module")
def one_year_dir(tmp_path_factory) -> str:
    """Write synthetic inputs in which one year spans several tasks. Sheets and workbooks contain a single series."""
    unrotated_records = [
        ["GÁS (m3)", "2024", "SUL", "ARUVÉ", *map(str, VALID_MEASURES)]
    ] * 10
    files = [*[xlsx(records(100, year=2024))] * 4, xlsx(unrotated_records)]
    return write_inputs(
        tmp_path_factory.mktemp("one_year"),
        bronze_oil=[
            make_bronze_row(source_id=source_id, ano=2024.0) for source_id in range(400)
        ],
        oil_revisions=[
            make_revision(source_id, [2.0] * 12, source_id=source_id, ano=2024.0)
            for source_id in range(200, 500)
        ],
        sheet_rows=sheet(OIL.sheet, 400, ano="2024"),
        workbooks=[
            make_workbook(day, file, received_at=BASE_TIMESTAMP + timedelta(day))
            for day, file in enumerate(files)
        ],
    )


@pytest.fixture(scope="module")
def equal_rows_dir(tmp_path_factory) -> str:
    """Write skewed synthetic inputs in which duplicates of one keyed row and one blank row each span several tasks."""
    blank_row = dict.fromkeys(make_bronze_row()) | {"source_id": 7}
    rows = [
        make_bronze_row(source_id=source_id, ano=2024.0)
        for source_id in [*range(20), *[3] * 300]
    ] + [blank_row] * 200
    return write_inputs(
        tmp_path_factory.mktemp("equal_rows"),
        bronze_oil=rows,
        bronze_diesel=rows[10:],
        oil_revisions=[
            make_revision(source_id, [2.0] * 12, source_id=source_id, ano=2024.0)
            for source_id in range(15, 25)
        ],
    )


@pytest.fixture
def task_rows(monkeypatch) -> list[int]:
    """Lower the per-task row limit and record how many rows each task sorts when writing to gold."""
    counts, original_draft = [], Table.draft

    def spy_draft(table: Table, df, *args, **kwargs):
        if "/gold/" in table.path:
            counts.extend(
                count
                for _, count in df.groupBy(F.spark_partition_id()).count().collect()
            )
        return original_draft(table, df, *args, **kwargs)

    monkeypatch.setattr(lakes, "GOLD_TASK_ROWS", TASK_ROWS, raising=False)
    monkeypatch.setattr(Table, "draft", spy_draft)
    return counts


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_refresh_keeping_revisions_bounds_task_size(
    spark, one_year_dir, task_rows, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    gold_df = get_all_jobs()["refresh_keeping_revisions"](spark, one_year_dir)
    revised_counts = [(source_id, source_id, 12) for source_id in range(200, 500)]
    assert_same_rows(
        gold_df.groupBy("source_id", "revision_id").count(),
        [(1, None, 410 * 12), *revised_counts],
    )
    assert max(task_rows) <= MAX_TASK_ROWS


def test_reload_bounds_task_size_and_reads_without_sorting(
    spark, one_year_dir, task_rows, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    gold_df = get_all_jobs()["reload_unrotated_workbooks"](spark, one_year_dir)
    expected = [
        (reloaded, month, count)
        for reloaded, count in ((False, 400), (True, 10))
        for month in VALID_MEASURES[:12]
    ]
    assert_same_rows(
        gold_df.filter("month = volume").groupBy("reloaded", "volume").count(), expected
    )
    assert gold_df.count() == 410 * 12 and max(task_rows) <= MAX_TASK_ROWS
    assert "Sort" not in gold_df._jdf.queryExecution().executedPlan().toString()


def test_compaction_writes_one_sorted_file_per_partition_without_orphans(
    spark, lake, task_rows
):
    for offset in range(2):
        source_ids = range(offset, 300, 2)
        rows = [
            make_bronze_row(source_id=source_id, ano=year)
            for source_id in source_ids
            for year in (2024.0, None)
        ]
        lake.add_gold(
            OIL, to_silver(make_df(spark, "bronze_oil", [*rows, make_bronze_row()]))
        )
    gold_table = lake.gold(OIL)
    before = to_tuples(gold_table.read())
    compact(gold_table)
    gold_table.expire()
    assert_same_rows(gold_table.read(), before)
    paths = {Path(urlparse(file).path) for file in gold_table.read().inputFiles()}
    assert len(paths) == 3 and paths == set(
        Path(urlparse(gold_table.path).path).rglob("part-*")
    )
    for path in paths:
        source_ids = pq.ParquetFile(path).read()["source_id"].to_pylist()
        assert source_ids == sorted(source_ids)
    compacted_version = gold_table.version()
    compact(gold_table)
    assert gold_table.version() == compacted_version and max(task_rows) <= MAX_TASK_ROWS


@pytest.mark.parametrize(
    "name",
    [
        "refresh_with_balance_gate",
        "gold_upsert_revisions",
        "query_gold_period",
        "register_gold_tables",
        "show_registered_table",
        "show_gold_partitions",
        "publish_and_roll_back_gold",
        "refresh_replacing_old_editions",
    ],
)
def test_job_matches_reference_and_bounds_task_size_with_large_partition(
    spark, one_year_dir, task_rows, name
):
    job = get_all_jobs()[name]
    assert_matches_reference_sql(job, job(spark, one_year_dir), one_year_dir)
    assert max(task_rows) <= MAX_TASK_ROWS


@pytest.mark.parametrize(
    "name",
    [
        "gold_upsert_revisions",
        "query_gold_period",
        "register_gold_tables",
        "show_registered_table",
        "show_gold_partitions",
        "publish_and_roll_back_gold",
    ],
)
def test_job_matches_reference_and_bounds_task_size_with_duplicate_rows(
    spark, equal_rows_dir, task_rows, name
):
    job = get_all_jobs()[name]
    assert_matches_reference_sql(job, job(spark, equal_rows_dir), equal_rows_dir)
    assert max(task_rows) <= MAX_TASK_ROWS


def test_append_and_compaction_bound_task_size_with_duplicate_rows(
    spark, lake, task_rows
):
    bronze_df = make_df(spark, "bronze_oil", [make_bronze_row()] * 2000).coalesce(1)
    lake.add_gold(OIL, to_silver(bronze_df))
    compact(gold_table := lake.gold(OIL))
    assert_same_rows(
        gold_table.read().groupBy("month").count(),
        [(month, 2000) for month in range(1, 13)],
    )
    assert max(task_rows) <= MAX_TASK_ROWS


def test_number_duplicates_preserves_all_rows_and_values(spark):
    counts = {
        0.1 + 0.2: 7,
        -0.0: 4,
        float("nan"): 3,
        float("-inf"): 1,
        5e-324: 6,
        None: 2,
    }
    value_counts = [*counts.items(), (0.0, 5)]
    df = spark.createDataFrame(
        [("a", value) for value, count in value_counts for _ in range(count)],
        "uf string, x double",
    )
    actual = [
        (row.uf, repr(row.x), row["_copy"])
        for row in number_duplicates(df, block=3, tasks=2).collect()
    ]
    assert sorted(actual) == sorted(
        ("a", repr(value), copy_idx)
        for value, count in value_counts
        for copy_idx in range(count)
    )


def test_count_with_heavy_hitters_returns_exact_count_and_only_frequent_values(spark):
    skewed_key = F.expr("if(id < 5000, -1, id % 1000)")
    assert count_with_heavy_hitters(spark.range(50_000), skewed_key, least=1000) == (
        50_000,
        [-1],
    )
    assert count_with_heavy_hitters(spark.range(0), skewed_key, least=1000) == (0, [])
