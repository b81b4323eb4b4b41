import inspect
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_bronze_row,
    make_cache_parts,
    records,
    make_revision,
    make_workbook,
    write_inputs,
    write_table,
    xlsx,
    zip_parts,
)
from tests.compare import assert_same_rows, to_tuples
from tidysheets.cli import main
from tidysheets.jobs import get_all_jobs
from tidysheets.model import DIESEL, HEADERS, OIL, SILVER_COLUMNS


def test_refresh_loads_workbook_directory_for_sql_queries(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    lake_root = str(tmp_path / "lake")
    output_path = str(tmp_path / "answer")
    downloads_dir.mkdir()
    (downloads_dir / "boletim.xlsx").write_bytes(
        xlsx(records(15), records(2, first_ordinal=15, year=2021))
    )
    (downloads_dir / "vazio.xls").write_bytes(b"")

    main(["refresh", str(downloads_dir), "--lake", lake_root])
    main(
        [
            "sql",
            "SELECT uf, year, sum(volume) AS volume FROM gold_sales_diesel GROUP BY ALL",
            "--lake",
            lake_root,
            "--save",
            output_path,
        ]
    )

    assert to_tuples(pq.read_table(output_path)) == [("ARUVÉ", 2021, 156.0)]
    assert pq.read_table(f"{lake_root}/rejected/unreadable_workbooks")[
        "file_name"
    ].to_pylist() == ["vazio.xls"]


def test_refresh_without_readable_workbooks_fails_before_writing_silver(
    lake, tmp_path, capsys
):
    (tmp_path / "downloads").mkdir()
    # Simulate an HTML error page saved in place of a workbook.
    (tmp_path / "downloads" / "boletim.xlsx").write_bytes(b"<html>Not found</html>")
    with pytest.raises(SystemExit, match="1"):
        main(["refresh", str(tmp_path / "downloads"), "--lake", lake.root])
    assert "no rows" in capsys.readouterr().err
    assert not lake.silver(OIL).exists()


def test_load_builds_silver_and_gold_from_external_bronze_file(lake, tmp_path):
    cells = ["GÁS (m3)", 2020, "SUL", "ARUVÉ", "1.5", "n/d", *range(10), 46.50049]
    pq.write_table(
        pa.table({header: [cell] for header, cell in zip(HEADERS, cells)}),
        tmp_path / "diesel.parquet",
    )
    main(["load", DIESEL.name, str(tmp_path / "diesel.parquet"), "--lake", lake.root])
    assert to_tuples(lake.scan_silver(DIESEL).select(*SILVER_COLUMNS)) == [
        (1.5, None, *range(10), 46.5, "GÁS", "m3", 2020, "ARUVÉ", "SUL")
    ]
    assert lake.scan_gold(DIESEL).count() == 12


def test_run_passes_command_line_options_to_job(spark, tmp_path):
    data_dir = write_inputs(tmp_path, bronze_oil=[make_bronze_row()])
    output_path = str(tmp_path / "answer")
    main(
        [
            "run",
            "source_freshness",
            data_dir,
            "--reporting-month",
            "2021-03-01",
            "--save",
            output_path,
        ]
    )
    assert pq.read_table(output_path)["months_behind"].to_pylist() == [3]


def test_follow_streams_revisions_on_top_of_bronze_baseline(lake, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data", bronze_oil=[make_bronze_row(), make_bronze_row(ano=2021.0)]
    )
    write_table(
        tmp_path / "feed" / "monday.parquet",
        "oil_revisions",
        [make_revision(7, [1.0] * 12)],
    )
    main(
        [
            "follow",
            "silver-revisions",
            str(tmp_path / "feed"),
            "--data",
            data_dir,
            "--lake",
            lake.root,
        ]
    )
    assert_same_rows(
        lake.scan_silver(OIL).select("year", "total", "revision_id"),
        [(2020, 12.0, 7), (2021, 78.0, None)],
    )


def test_streamed_workbooks_can_be_queried_compacted_and_revised(lake, tmp_path):
    feed_dir = tmp_path / "feed"
    lake_args = ["--lake", lake.root]
    for workbook_id in (1, 2):
        write_table(
            feed_dir / f"{workbook_id}.parquet",
            "workbooks",
            [make_workbook(workbook_id, xlsx(records(3), records(2, 3)))],
        )
        main(["follow", "workbooks", str(feed_dir), *lake_args])

    def query_row_counts(output_name: str) -> list[tuple]:
        count_exprs = ", ".join(
            f"(SELECT count(*) FROM gold_{dataset.name}) AS {dataset.name}"
            for dataset in (OIL, DIESEL)
        )
        main(
            [
                "sql",
                f"SELECT {count_exprs}",
                *lake_args,
                "--save",
                str(tmp_path / output_name),
            ]
        )
        return to_tuples(pq.read_table(tmp_path / output_name))

    assert query_row_counts("followed") == [(72, 48)]
    main(["compact", *lake_args])
    assert len(lake.scan_gold(OIL).inputFiles()) == 1
    write_table(tmp_path / "revisions.parquet", "oil_revisions", [make_revision(7)])
    main(["merge", str(tmp_path / "revisions.parquet"), *lake_args])
    assert query_row_counts("merged") == [(12, 48)]


def test_add_withdraw_rollback_and_export_workbooks(lake, tmp_path, capsys):
    downloads_dir = tmp_path / "downloads"
    lake_args = ["--lake", lake.root]
    downloads_dir.mkdir()
    (downloads_dir / "workbook_1.xlsx").write_bytes(xlsx(records(1)))
    main(["refresh", str(downloads_dir), *lake_args])
    (downloads_dir / "workbook_2.xlsx").write_bytes(xlsx(records(2)))
    commands = [
        ["add", str(downloads_dir)],
        ["add", str(downloads_dir)],
        ["withdraw", "1"],
        ["rollback", f"gold/{OIL.name}"],
    ]
    for command, expected_count in zip(commands, (36, 36, 24, 36)):
        main([*command, *lake_args])
        assert lake.scan_gold(OIL).count() == expected_count
    assert capsys.readouterr().out.splitlines()[:2] == [
        "1 new workbooks",
        "0 new workbooks",
    ]

    main(["unused", f"gold/{OIL.name}", *lake_args])
    assert capsys.readouterr().out.split() == [f"{lake.gold(OIL).path}/load=3"]
    main(["export", str(tmp_path / "plain"), *lake_args])
    assert pq.read_table(tmp_path / "plain" / OIL.name).num_rows == 36


def test_lookup_returns_requested_series(lake, tmp_path):
    data_dir = write_inputs(
        tmp_path, bronze_oil=[make_bronze_row(), make_bronze_row(source_id=2)]
    )
    output_path = tmp_path / "answer"
    main(["run", "silver_oil_load", data_dir, "--out", lake.root])
    main(
        [
            "lookup",
            OIL.name,
            "2",
            "GÁS",
            "m3",
            "ARUVÉ",
            "--lake",
            lake.root,
            "--save",
            str(output_path),
        ]
    )
    assert to_tuples(
        pq.read_table(output_path, columns=["source_id", "found", "total"])
    ) == [(2, True, 78.0)]


def test_workbooks_with_custom_layout_file_can_be_loaded_and_queried(lake, tmp_path):
    layout = {
        "identifiers": ["combustivel", "ano", "estado"],
        "periods": ["s1", "s2"],
        "total": "soma",
    }
    parts = make_cache_parts(
        1,
        [["GÁS (m3)", "2020", "ARUVÉ", "3", "1", "2"]],
        [*layout["identifiers"], "s1", "s2", "soma"],
    )
    (tmp_path / "layout.json").write_text(json.dumps(layout))
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads" / "semestres.xlsx").write_bytes(zip_parts(parts))
    main(
        [
            "periods",
            str(tmp_path / "downloads"),
            "--layout",
            str(tmp_path / "layout.json"),
            "--lake",
            lake.root,
        ]
    )
    statement = f"SELECT month(period_start) AS month, volume FROM periods_{OIL.name}"
    main(["sql", statement, "--lake", lake.root, "--save", str(tmp_path / "answer")])
    assert_same_rows(pq.read_table(tmp_path / "answer"), [(1, 1.0), (7, 2.0)])


@pytest.mark.parametrize("name", get_all_jobs())
def test_job_help_shows_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", name, "--help"])
    assert inspect.getdoc(get_all_jobs()[name]).split()[0] in capsys.readouterr().out
