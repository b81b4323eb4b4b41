"""Test workbook jobs against a plain Python reference implementation, since they cannot be expressed in SQL."""

import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.builders import (
    make_cache_parts,
    records,
    make_workbook,
    write_inputs,
    xlsx,
    zip_parts,
)
from tests.compare import assert_same_rows, query_with_ctes, to_tuples
from tidysheets.model import DATASETS, HEADERS, OIL
from tidysheets.operators.combining import union_all
from tidysheets.operators.repair import to_bronze
from tidysheets.plans.extract import (
    convert_workbooks_to_sheets,
    extract_legacy_xls_to_bronze,
    extract_workbooks_to_bronze,
    scan_pivot_caches,
)
from tidysheets.plans.refresh import (
    refresh_all_layers,
    refresh_from_mixed_downloads,
    refresh_then_merge_revisions,
)
from tidysheets.plans.steps import show_oil_cache
from tidysheets.quality.inventory import cache_header_drift, workbook_inventory
from tidysheets.sources.folders import list_workbook_files, read_workbook_files
from tidysheets.sources.inputs import read_input
from tidysheets.streaming.downloads import (
    compact_streamed_gold,
    stream_workbooks_to_gold,
)


def assert_unreadable_are_listed(lake, data_dir, table="workbooks"):
    rejected_df = (
        lake.table("rejected", "unreadable_workbooks")
        .read()
        .select("workbook_id", "file_name")
    )
    assert by_hand.unreadable(data_dir, table)
    assert_same_rows(rejected_df, by_hand.unreadable(data_dir, table))


def test_scan_returns_all_cache_records(spark, data_dir, lake):
    expected = [
        (workbook["workbook_id"], cache_idx, row_idx, headers, cells)
        for workbook in by_hand.workbooks(data_dir)
        for cache_idx, (headers, rows) in enumerate(workbook["caches"])
        for row_idx, cells in enumerate(rows)
    ]
    assert_same_rows(scan_pivot_caches(spark, data_dir, out=lake.root), expected)
    assert_unreadable_are_listed(lake, data_dir)


def test_rescan_returns_only_current_input_and_keeps_all_cell_types(
    spark, awkward_dir, lake, tmp_path
):
    scan_pivot_caches(spark, awkward_dir, out=lake.root)
    parts = make_cache_parts(
        1, [["shared", "1", "2020-01-31T00:00:00", "#REF!"]], headers="abcd"
    )
    for cell_type, value in (
        ("e", "shared"),
        ("b", "1"),
        ("d", "2020-01-31T00:00:00"),
        ("e", "#REF!"),
    ):
        parts = {
            name: text.replace(f'<s v="{value}"', f'<{cell_type} v="{value}"')
            for name, text in parts.items()
        }
    smaller_dir = write_inputs(
        tmp_path / "smaller", workbooks=[make_workbook(1, zip_parts(parts))]
    )
    cells = ["shared", "1", "2020-01-31T00:00:00", "#REF!"]
    assert to_tuples(scan_pivot_caches(spark, smaller_dir, out=lake.root)) == [
        (1, 0, 0, list("abcd"), cells)
    ]
    assert extract_workbooks_to_bronze(spark, smaller_dir).count() == 0


def test_legacy_xls_extraction_repairs_rows(spark, sample_dir, lake):
    bronze_df = extract_legacy_xls_to_bronze(spark, sample_dir, out=lake.root)
    assert_same_rows(
        bronze_df, by_hand.expected_bronze_rows(sample_dir, table="legacy_workbooks")
    )
    assert_unreadable_are_listed(lake, sample_dir, "legacy_workbooks")


def test_mixed_refresh_loads_xlsx_and_xls_into_same_gold_tables(
    spark, sample_dir, lake
):
    gold_df = refresh_from_mixed_downloads(spark, sample_dir, out=lake.root)
    expected_rows = []
    expected_unreadable = []
    for table, file_format in (("workbooks", "xlsx"), ("legacy_workbooks", "xls")):
        expected_rows += [
            (file_format, *row[:2], *row[4:])
            for row in by_hand.gold_rows(sample_dir, table)
        ]
        expected_unreadable += [
            (n, f"workbook_{n}.{file_format}")
            for n, _ in by_hand.unreadable(sample_dir, table)
        ]
    assert_same_rows(gold_df.drop("created_at"), expected_rows)
    assert_same_rows(
        lake.table("rejected", "unreadable_workbooks").read().drop("error"),
        expected_unreadable,
    )


def test_mixed_refresh_detects_format_by_content_keeps_duplicate_ids_and_nulls_unsupported_cells(
    spark, tmp_path
):
    parts = make_cache_parts(1, records(1))
    for cell_type, value in (("e", "GÁS (m3)"), ("b", "1.0"), ("d", "2.0")):
        parts = {
            name: text.replace(f'<s v="{value}"', f'<{cell_type} v="{value}"')
            for name, text in parts.items()
        }
    tables = {
        "workbooks": [make_workbook(1, zip_parts(parts))],
        "legacy_workbooks": [make_workbook(1, xlsx(records(1)))],
    }
    gold_df = refresh_from_mixed_downloads(spark, write_inputs(tmp_path, **tables))
    volumes_df = gold_df.groupBy("file_format", "workbook_id", "product").sum("volume")
    assert_same_rows(volumes_df, [("xlsx", 1, None, 75.0), ("xlsx", 1, "GÁS", 78.0)])


def test_refresh_then_merge_upserts_revisions_and_rejects_unkeyed_rows(
    spark, data_dir, lake
):
    gold_df = refresh_then_merge_revisions(spark, data_dir, out=lake.root)
    source_id_by_workbook = {
        row["workbook_id"]: row["source_id"] for row in by_hand.workbooks(data_dir)
    }
    columns = (
        "dataset, source_id, product, unit, uf, volume, year_month, year, revision_id"
    )
    revised_rows = to_tuples(
        query_with_ctes(
            data_dir,
            f"SELECT {columns} FROM monthly WHERE origin = 'current' AND revision_id NOTNULL",
        )
    )
    revised_keys = {(*row[:5], row[7]) for row in revised_rows}
    loaded_rows = [
        (row[1], source_id_by_workbook[row[0]], *row[4:], None)
        for row in by_hand.gold_rows(data_dir)
    ]
    assert_same_rows(
        gold_df.drop("created_at"),
        revised_rows
        + [row for row in loaded_rows if (*row[:5], row[7]) not in revised_keys],
    )

    load_times = to_tuples(
        gold_df.selectExpr(
            "dataset", "revision_id IS NOT NULL", "created_at"
        ).distinct()
    )
    refresh_times = [
        created_at for _, is_revised, created_at in load_times if not is_revised
    ]
    assert len(refresh_times) == len(DATASETS)
    assert min(
        created_at for _, is_revised, created_at in load_times if is_revised
    ) > max(refresh_times)
    rejected_df = (
        lake.table("rejected", "unkeyed_revisions").read().select("revision_id")
    )
    assert_same_rows(
        rejected_df,
        query_with_ctes(
            data_dir, "SELECT DISTINCT revision_id FROM revisions WHERE NOT keyed"
        ),
    )


def test_compaction_writes_one_file_per_year_and_preserves_streamed_rows(
    spark, sample_dir, lake
):
    rows_by_partition = defaultdict(list)
    for row in by_hand.gold_rows(sample_dir):
        rows_by_partition[row[1], row[-1]].append((row[0], row[7]))
    expected = []
    for partition_key, rows in rows_by_partition.items():
        volumes = [volume for _, volume in rows if volume is not None]
        expected.append(
            (
                *partition_key,
                len(rows),
                len(dict(rows)),
                len(rows) - len(volumes),
                sum(volumes) if volumes else None,
            )
        )
    report_df = compact_streamed_gold(spark, sample_dir, out=lake.root)
    assert_same_rows(
        report_df.drop("files_before", "files_after", "bytes_after"), expected
    )
    file_counts = Counter(to_tuples(report_df.select("files_before", "files_after")))
    assert {after for _, after in file_counts} == {1} and max(file_counts) > (1, 1)


def test_extraction_writes_repaired_rows_with_original_headers(
    spark, data_dir, lake, tmp_path
):
    assert_same_rows(
        extract_workbooks_to_bronze(spark, data_dir, out=lake.root),
        by_hand.expected_bronze_rows(data_dir),
    )
    assert_unreadable_are_listed(lake, data_dir)
    for dataset in DATASETS:
        assert pq.read_table(
            tmp_path / "lake" / "bronze" / dataset.name, partitioning=None
        ).column_names == [
            "source_id",
            "file_format",
            "workbook_id",
            "row_idx",
            *HEADERS,
        ]


def test_show_oil_cache_returns_unrepaired_rows(spark, data_dir):
    expected = [
        row
        for row in by_hand.expected_bronze_rows(data_dir, repair=False)
        if row[1] == OIL.name
    ]
    assert_same_rows(show_oil_cache(spark, data_dir), expected)


def test_converted_sheets_produce_same_bronze_rows(spark, data_dir):
    sheets_df = convert_workbooks_to_sheets(spark, data_dir)
    assert sheets_df.dtypes == read_input(spark, data_dir, "sheet_rows").dtypes
    assert_same_rows(
        union_all(to_bronze(sheets_df, dataset) for dataset in DATASETS),
        by_hand.expected_bronze_rows(data_dir),
    )


def test_refresh_loads_workbooks_into_gold(spark, data_dir, lake):
    gold_df = refresh_all_layers(spark, data_dir, out=lake.root)
    assert_same_rows(
        gold_df.drop("created_at"),
        [(row[1], *row[4:]) for row in by_hand.gold_rows(data_dir)],
    )
    load_times = to_tuples(gold_df.select("dataset", "created_at").distinct().dropna())
    assert sorted(dataset for dataset, _ in load_times) == sorted(
        dataset.name for dataset in DATASETS
    )
    assert_unreadable_are_listed(lake, data_dir)


def test_streaming_loads_workbooks_into_gold(spark, data_dir, lake):
    assert_same_rows(
        stream_workbooks_to_gold(spark, data_dir, out=lake.root),
        by_hand.gold_rows(data_dir),
    )
    assert_unreadable_are_listed(lake, data_dir)


def test_inventory_reports_metadata_for_every_workbook(spark, data_dir):
    workbooks = sorted(
        by_hand.workbooks(data_dir),
        key=lambda row: (row["received_at"], row["workbook_id"]),
    )
    expected = []
    for row in workbooks:
        content, cache_sizes = row["content"], [len(rows) for _, rows in row["caches"]]
        counts = (
            (len(cache_sizes), *(*cache_sizes, 0)[:2])
            if cache_sizes
            else (None, None, None)
        )
        first_copy_id = next(
            other["workbook_id"] for other in workbooks if other["content"] == content
        )
        size, first_copy_id = (
            (None, None) if content is None else (len(content), first_copy_id)
        )
        expected.append(
            (
                row["workbook_id"],
                row["file_name"],
                size,
                bool(cache_sizes),
                *counts,
                first_copy_id,
            )
        )
    inventory_df = workbook_inventory(spark, data_dir)
    assert_same_rows(inventory_df, expected)
    assert (
        inventory_df.inputFiles() == []
    ), "the contents are read once, before the first copies are sought"


def test_detects_header_drift(spark, data_dir):
    expected = []
    for workbook in by_hand.workbooks(data_dir):
        for dataset, (headers, rows) in zip(DATASETS, workbook["caches"]):
            if tuple(headers) != HEADERS:
                positions = [
                    HEADERS.index(header) for header in headers if header in HEADERS
                ]
                missing = [header for header in HEADERS if header not in headers]
                extra = [header for header in headers if header not in HEADERS]
                expected.append(
                    (
                        workbook["workbook_id"],
                        dataset.name,
                        missing,
                        extra,
                        positions != sorted(positions),
                        len(rows),
                    )
                )
    assert expected
    assert_same_rows(cache_header_drift(spark, data_dir), expected)


def test_reads_each_file_once_including_empty_files(spark, tmp_path: Path):
    files = {
        "declaração 100%.xlsx": xlsx(records(1)),
        "workbook_-7.xlsx": b"x",
        "vazio.xls": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = to_tuples(read_workbook_files(spark, str(tmp_path)))
    assert {name: content for _, name, content in rows} == files
    assert len({workbook_id for workbook_id, _, _ in rows}) == len(rows) == 3
    assert (-7, "workbook_-7.xlsx", b"x") in rows


def test_lists_large_directory_tree_in_bounded_driver_memory(spark, tmp_path: Path):
    for subdir in ("2024/07", "2025/07", "_unfinished", "empty"):
        (tmp_path / subdir).mkdir(parents=True)
    for i in range(30_000):
        (tmp_path / f"{2024 + i % 2}/07/{i // 2:0100}.xls").touch()
    for hidden_file in ("_unfinished/a.xls", "2024/.b.xls"):
        (tmp_path / hidden_file).touch()
    list_workbook_files(spark, str(tmp_path / "empty"))
    tracemalloc.start()
    manifest_df = list_workbook_files(spark, str(tmp_path))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert to_tuples(
        manifest_df.selectExpr("count(*)", "count(DISTINCT workbook_id)", "sum(size)")
    ) == [(30_000, 30_000, 0)]
    assert peak_bytes < 2**20
    with pytest.raises(FileNotFoundError):
        list_workbook_files(spark, str(tmp_path / "absent"))
