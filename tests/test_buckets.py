"""Tests that buckets split as a table grows, keeping the I/O per key bounded."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_bronze_row,
    make_df,
    make_revision,
    write_inputs,
    write_table,
)
from tests.compare import assert_matches_reference_sql, assert_same_rows, to_tuples
from tidysheets.model import MEASURES, OIL, SERIES_KEY, SILVER_COLUMNS
from tidysheets.operators.layers import to_silver
from tidysheets.plans.corrections import upsert
from tidysheets.plans.upkeep import lookup_series_histories
from tidysheets.session import stage
from tidysheets.sources.buckets import MAX_DEPTH
from tidysheets.sources.inputs import read_bronze
from tidysheets.sources.lake import Lake
from tidysheets.sources.table import Table
from tidysheets.streaming import monitoring, revisions
from tidysheets.streaming.feeds import read_input_stream

BUCKET_BYTES = 60_000
SERIES_SCHEMA = "source_id bigint, product string, unit string, uf string"


def make_silver_df(spark, start: int, end: int, source: str = "id DIV 2"):
    """Build silver rows with one two-year series per source and incompressible volumes."""
    identifiers = [
        "'GÁS (m3)' AS combustivel",
        "2020D + id % 2 AS ano",
        "'SUL' AS regiao",
        "'ARUVÉ' AS estado",
    ]
    measures = (
        f"double(hash(id, {index})) AS {name}" for index, name in enumerate(MEASURES)
    )
    return to_silver(
        spark.range(start, end).selectExpr(
            f"{source} AS source_id", *identifiers, *measures
        )
    )


def get_input_files(table: Table) -> set[str]:
    return set(table.read().inputFiles())


def get_bucket_dirs(files) -> set[str]:
    return {Path(file).parts[-2] for file in files}


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory) -> tuple[Lake, list[dict]]:
    lake = Lake(spark, str(tmp_path_factory.mktemp("grown")), bucket_bytes=BUCKET_BYTES)
    sizes_per_load = []
    for start, end in ((0, 200), (200, 1600), (1600, 12_000)):
        lake.add_silver(OIL, make_silver_df(spark, start, end))
        sizes_per_load.append(lake.silver(OIL).sizes())
    return lake, sizes_per_load


def test_buckets_split_as_table_grows_without_changing_rows(spark, grown):
    lake, sizes_per_load = grown
    first_count, second_count, third_count = (
        len({bucket for _, bucket in sizes}) for sizes in sizes_per_load
    )
    assert 1 == first_count < second_count < third_count <= 32
    assert (
        max(size.bytes for sizes in sizes_per_load for size in sizes.values())
        <= BUCKET_BYTES
    )
    assert_same_rows(
        lake.scan_silver(OIL).select(*SILVER_COLUMNS, "source_id"),
        make_silver_df(spark, 0, 12_000),
    )


def test_series_lookup_reads_one_bucket_per_year_with_predicate_pushdown(spark, grown):
    result_df = (
        grown[0]
        .silver(OIL)
        .lookup(spark.createDataFrame([(77, "GÁS", "m3", "ARUVÉ")], SERIES_SCHEMA))
    )
    assert (
        len(result_df.inputFiles()) == 2
        and len(get_bucket_dirs(result_df.inputFiles())) == 1
    )
    assert "EqualTo(source_id,77)" in spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    assert_same_rows(result_df.select("source_id", "year"), [(77, 2020), (77, 2021)])


def test_lookup_finds_series_from_every_load(spark, grown):
    keys_df = make_silver_df(spark, 0, 12_002).select(*SERIES_KEY)
    counts_df = lookup_series_histories(grown[0], keys_df).groupBy("found").count()
    assert_same_rows(counts_df, [(True, 12_000), (False, 1)])


def test_single_key_upsert_rewrites_one_file_and_can_be_rolled_back(spark, grown):
    lake, table = grown[0], grown[0].silver(OIL)
    files_before = get_input_files(table)
    upsert(
        make_df(spark, "oil_revisions", [make_revision(1, source_id=77)]), lake, table
    )
    assert (
        len(files_before - get_input_files(table)) == 1
        and table.read().count() == 12_000
    )
    assert table.roll_back() and get_input_files(table) == files_before


def test_hot_key_is_isolated_and_not_split_again(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), bucket_bytes=BUCKET_BYTES)
    lake.add_silver(
        OIL, make_silver_df(spark, 0, 6000, source="if(id % 3 = 0, -1, id)")
    )
    table = lake.silver(OIL)
    hot_partitions = {
        partition
        for partition, size in table.sizes().items()
        if size.bytes > BUCKET_BYTES
    }
    assert {bucket.bit_length() for _, bucket in hot_partitions} == {
        MAX_DEPTH + 1
    } and len(table.sizes()) < 2 * (MAX_DEPTH + 8)
    files_before = set(table.read(hot_partitions).inputFiles())
    lake.add_silver(OIL, make_silver_df(spark, 0, 2, source="-1"))
    assert files_before < get_input_files(table) and table.read().count() == 6002


def test_small_year_partition_keeps_one_bucket_alongside_large_years(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), bucket_bytes=BUCKET_BYTES)
    silver_df = make_silver_df(spark, 0, 4000).withColumn(
        "year", F.expr("if(source_id < 30, 20, nullif(year, 2021))")
    )
    lake.write_silver(OIL, stage(silver_df))
    bucket_counts = Counter(year for year, _ in lake.silver(OIL).sizes())
    assert bucket_counts[20] == 1 and min(bucket_counts[2020], bucket_counts[None]) >= 4
    assert (
        lake.silver(OIL).version().number == 1
    ), "the load was sized well enough to need no split"
    assert (
        lake.silver(OIL).lookup(silver_df.filter("source_id IN (7, 77)")).count() == 4
    )


def test_lookup_matches_null_keys(spark, lake):
    lake.add_silver(
        OIL,
        to_silver(
            make_df(
                spark,
                "bronze_oil",
                [make_bronze_row(estado=None, ano=None), make_bronze_row()],
            )
        ),
    )
    result_df = lake.silver(OIL).lookup(
        spark.createDataFrame([(1, "GÁS", "m3", None)], SERIES_SCHEMA)
    )
    assert to_tuples(result_df.select("uf", "year")) == [(None, None)]


@pytest.mark.parametrize("open_writers", ["0", "4"])
def test_files_are_sorted_by_key_and_large_files_have_bloom_filters(
    spark, lake, settings, open_writers
):
    settings({"spark.sql.maxConcurrentOutputFileWriters": open_writers})
    table = replace(lake.bucketed("state", "many", by=("id",)), bloom_by=("id",))
    df = spark.range(60_000).selectExpr("xxhash64(id) AS id", "int(id % 6) AS year")
    table.replace(table.clustered(table.with_new_buckets(df)))
    for path in (urlparse(file).path for file in get_input_files(table)):
        ids = pq.ParquetFile(path).read()["id"].to_pylist()
        assert ids == sorted(ids)
        has_filter = duckdb.sql(
            "SELECT bloom_filter_length > 0 FROM parquet_metadata(?)", params=[path]
        )
        assert has_filter.fetchall() == [(True,)]


def make_revisions(revision_ids: range) -> list[dict]:
    return [
        make_revision(
            n, [(n * month) ** 0.5 for month in range(12)], combustivel=f"GÁS {n} (m3)"
        )
        for n in revision_ids
    ]


def test_streaming_tables_split_buckets_and_small_batch_reads_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"), bucket_bytes=30_000)
    feed_dir = tmp_path / "feed"
    batches = [
        make_revisions(range(20)),
        make_revisions(range(20, 900)),
        [make_revision(900, combustivel="GÁS 5 (m3)")],
    ]
    bronze_rows = [
        row | {"vol_jan": 0.5, "vol_fev": 0.25, "vol_mar": 0.1}
        for row in batches[0] + batches[1]
    ]
    data_dir = write_inputs(
        tmp_path / "data", bronze_oil=bronze_rows, oil_revisions=sum(batches, [])
    )
    monitoring.prepare_baseline(read_bronze(spark, data_dir, OIL), lake)

    files_read_by_table = {}
    original_read = Table.read

    def spy_read(table: Table, *args):
        df = original_read(table, *args)
        files_read_by_table.setdefault(table.path, set()).update(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        for batch_id, batch in enumerate(batches):
            files_read_by_table.clear()
            write_table(feed_dir / f"{batch_id}.parquet", "oil_revisions", batch)
            for start_query in (
                revisions.follow_state_totals,
                monitoring.follow_restatements,
            ):
                start_query(
                    read_input_stream(spark, str(feed_dir), "oil_revisions"), lake
                ).awaitTermination()

    assert [len(get_bucket_dirs(files)) for files in files_read_by_table.values()] == [
        1,
        1,
        1,
    ]
    assert all(
        len(get_bucket_dirs(get_input_files(Table(spark, path)))) > 1
        for path in files_read_by_table
    )
    assert_matches_reference_sql(
        revisions.stream_state_totals, revisions.read_state_totals(lake), data_dir
    )
    assert_matches_reference_sql(
        monitoring.stream_restatement_alerts, monitoring.read_alerts(lake), data_dir
    )
