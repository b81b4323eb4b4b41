from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import make_bronze_row, make_df
from tests.compare import assert_same_rows, to_tuples
from tidysheets.model import DIESEL, OIL, SILVER_COLUMNS
from tidysheets.operators.layers import to_silver
from tidysheets.plans.loads import load_gold, load_silver
from tidysheets.plans.serving import volumes_in_period
from tidysheets.session import new_scratch_path, get_shared_dir
from tidysheets.sources.compaction import compact, get_partition_file_stats
from tidysheets.sources.lake import YEAR_PARTITION_COLUMNS, Lake, union_datasets
from tidysheets.sources.table import TableNotReadyError


def bronze(spark, *years):
    return make_df(spark, "bronze_oil", [make_bronze_row(ano=year) for year in years])


def read_silver_rows(lake):
    return lake.scan_silver(OIL).select(*SILVER_COLUMNS, "source_id")


def make_failing_df(spark):
    return spark.range(2).selectExpr(
        "if(id = 1, raise_error('broken'), 5) AS value", "2020 AS year"
    )


def values(spark, *pairs):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS rows(value, year)"
    )


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_load_replaces_whole_table_in_dynamic_overwrite_mode(
    spark, tmp_path, settings, fmt
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    lake = Lake(spark, str(tmp_path), fmt)
    for years in ([2019.0, 2020.0], [2020.0, 2020.0, None]):
        load_silver(bronze(spark, *years), lake, OIL)
        load_gold(lake, OIL)
    assert_same_rows(
        read_silver_rows(lake), to_silver(bronze(spark, 2020.0, 2020.0, None))
    )
    assert_same_rows(
        lake.scan_gold(OIL).groupBy("year").count(), [(2020, 24), (None, 12)]
    )
    for layer in ("silver", "gold"):
        partition_dirs = {
            Path(file).parts[-3]
            for file in getattr(lake, layer)(OIL).read().inputFiles()
        }
        assert partition_dirs == {"year=2020", "year=__HIVE_DEFAULT_PARTITION__"}


def test_empty_table_preserves_schema(spark, lake):
    load_silver(bronze(spark), lake, OIL)
    assert read_silver_rows(lake).dtypes == to_silver(bronze(spark)).dtypes
    assert lake.scan_silver(OIL).count() == 0


def test_bronze_headers_round_trip_in_case_sensitive_session(spark, lake, settings):
    settings({"spark.sql.caseSensitive": "true"})
    lake.write_bronze(OIL, bronze(spark, 2020.0))
    assert lake.bronze(OIL).read().columns[1:6] == [
        "COMBUSTÍVEL",
        "ANO",
        "REGIÃO",
        "ESTADO",
        "Jan",
    ]
    assert lake.scan_bronze(OIL).collect() == bronze(spark, 2020.0).collect()


def test_failed_initial_load_leaves_table_not_ready(spark, lake):
    table = lake.table("silver", "values", YEAR_PARTITION_COLUMNS)
    with pytest.raises(Exception, match="broken"):
        table.replace(make_failing_df(spark), run_id="first")
    assert not table.loaded_by("first")
    with pytest.raises(TableNotReadyError):
        table.read()


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_failed_reload_keeps_previous_rows_readable_and_queryable(spark, lake, layer):
    table = getattr(lake, layer)(OIL)
    write = getattr(lake, f"write_{layer}")
    write(OIL, to_silver(bronze(spark, 2019.0)), "first")
    table.register("published")
    before = to_tuples(table.read())
    with pytest.raises(Exception, match="broken"):
        write(
            OIL,
            to_silver(bronze(spark, 2020.0)).withColumn(
                "jan", F.raise_error("broken").cast("double")
            ),
            "second",
        )
    assert table.loaded_by("first") and not table.loaded_by("second")
    assert (
        to_tuples(table.read())
        == to_tuples(spark.table("published").select(table.read().columns))
        == before
        != []
    )


def test_add_unseen_skips_existing_keys(spark, lake):
    table = lake.table("gold", "values", YEAR_PARTITION_COLUMNS)
    for pairs in (
        [(1, 2020)],
        [(2, 2020)],
        [(2, 2020), (3, 2021)],
        [(2, 2020), (3, 2021)],
    ):
        table.add_unseen(values(spark, *pairs), ["value"])
    assert_same_rows(table.read(), [(1, 2020), (2, 2020), (3, 2021)])


def make_fragmented_table(spark, lake, partition_by):
    table = lake.table("gold", "values", partition_by)
    df = spark.range(0, 60_000, numPartitions=20).selectExpr(
        "xxhash64(id) AS value", "nullif(int(id % 2), 1) AS year"
    )
    table.replace(df)
    return table, df


@pytest.mark.parametrize("partition_by", [YEAR_PARTITION_COLUMNS, ()])
def test_compaction_preserves_rows_meets_target_size_and_is_idempotent(
    spark, lake, partition_by
):
    table, expected_df = make_fragmented_table(spark, lake, partition_by)
    compact(table, target_bytes=100_000)
    assert_same_rows(table.read(), expected_df)
    assert all(
        1 <= stats.files <= 1 + stats.bytes / 50_000 < 20
        for stats in get_partition_file_stats(table).collect()
    )
    compacted_files = table.read().inputFiles()
    compact(table, target_bytes=100_000)
    assert table.read().inputFiles() == compacted_files


def test_failed_overwrite_leaves_partition_unchanged(spark, lake):
    table = lake.table("silver", "values", YEAR_PARTITION_COLUMNS)
    table.replace(values(spark, (1, 2020)))
    with pytest.raises(Exception, match="broken"):
        table.overwrite(make_failing_df(spark), {(2020,)})
    assert to_tuples(table.read()) == [(1, 2020)]


def test_overwrite_with_empty_df_clears_only_target_partition(spark, lake):
    table = lake.table("silver", "values", YEAR_PARTITION_COLUMNS)
    table.replace(values(spark, (1, 2020), (2, 2021)))
    table.overwrite(values(spark, (3, 2019)).limit(0), {(2021,)})
    assert to_tuples(table.read()) == [(1, 2020)]


@pytest.mark.parametrize("partition_by", [YEAR_PARTITION_COLUMNS, ()])
def test_overwrite_can_read_from_target_table(spark, lake, partition_by):
    table = lake.table("silver", "values", partition_by)
    table.replace(values(spark, (1, 2020), (2, 2021)))
    table.overwrite(
        table.read().selectExpr("value + 10 AS value", "year"), table.sizes()
    )
    assert_same_rows(table.read(), [(11, 2020), (12, 2021)])


def test_append_rejects_schema_mismatch(spark, lake):
    table = lake.table("gold", "values", YEAR_PARTITION_COLUMNS)
    table.replace(values(spark, (1, 2020)))
    with pytest.raises(ValueError, match="other columns"):
        table.append(values(spark, (2, 2020)).selectExpr("*", "0 AS other"))
    assert to_tuples(table.read()) == [(1, 2020)]


def test_reregistering_refreshes_partitions_and_preserves_data(spark, lake):
    for years in ([2019.0], [2020.0, None]):
        load_silver(bronze(spark, *years), lake, OIL)
        lake.silver(OIL).register("registered_silver")
    lake.silver(OIL).register("registered_silver")
    assert_same_rows(
        spark.sql("SELECT year, total FROM registered_silver"),
        [(2020, 78.0), (None, 78.0)],
    )


def test_register_does_not_drop_managed_table(spark, lake):
    values(spark, (1, 2020)).write.saveAsTable("owned_values")
    load_silver(bronze(spark, 2020.0), lake, OIL)
    with pytest.raises(ValueError, match="already taken"):
        lake.silver(OIL).register("owned_values")
    assert spark.table("owned_values").count() == 1


def test_period_query_prunes_other_year_partitions(spark, lake, tmp_path: Path):
    for dataset in (OIL, DIESEL):
        load_silver(bronze(spark, 2019.0, 2020.0, None), lake, dataset)
        load_gold(lake, dataset)
    pruned_files = [
        file
        for file in tmp_path.glob("lake/gold/*/load=*/year=*/*/*.parquet")
        if "year=2020" not in file.parts
    ]
    assert len(pruned_files) == 4
    for file in pruned_files:
        file.write_bytes(b"spoilt on purpose")
    period_df = volumes_in_period(
        union_datasets(lake.scan_gold), date(2020, 2, 15), date(2020, 3, 1)
    )
    assert sorted(volume for (volume,) in to_tuples(period_df.select("volume"))) == [
        2.0,
        2.0,
        3.0,
        3.0,
    ]


def mock_session_without_checkpoints(master: str, configured_dir: str | None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda key, default: configured_dir),
    )


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = mock_session_without_checkpoints("yarn", "hdfs:///scratch/")
    assert new_scratch_path(session, "lake").startswith(
        "hdfs:///scratch/tidysheets-lake-"
    )
    assert new_scratch_path(session, "lake") != new_scratch_path(session, "lake")


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        get_shared_dir(mock_session_without_checkpoints("local[2]", None))
    ).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(mock_session_without_checkpoints(master, None))
