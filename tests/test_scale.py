"""Tests for the properties that the library relies on to handle large and skewed data."""

import random
import re
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import BASE_TIMESTAMP
from tests.compare import assert_matches_reference_sql, assert_same_rows, to_tuples
from tidysheets.analysis.imputation import allocate_withheld_months, rake_missing_months
from tidysheets.functions.labels import normalize_text
from tidysheets.jobs import get_all_jobs
from tidysheets.model import DIESEL, MEASURES, OIL
from tidysheets.operators import neighbours
from tidysheets.operators.caches import repair_cache
from tidysheets.operators.components import connected_components
from tidysheets.operators.layers import to_gold, to_silver
from tidysheets.operators.neighbours import nearest_neighbours
from tidysheets.operators.ordering import with_lag_lead, with_segments
from tidysheets.operators.repair import to_bronze
from tidysheets.plans.editions import edition_changes
from tidysheets.plans.history import volume_history
from tidysheets.quality.anomalies import rank_unusual_rows
from tidysheets.quality.consistency import copied_months_report
from tidysheets.quality.rules import find_duplicate_keys, standard_rules, with_reasons
from tidysheets.quality.spellings import group_variants
from tidysheets.reports.states import sales_by_uf_product
from tidysheets.session import materialize, stage
from tidysheets.sources.inputs import read_bronze, read_input
from tidysheets.sources.workbooks import decode_workbooks

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Jobs that neither persist data nor fit a model are fully lazy, so their query plan shows all of their work.
MULTI_STEP_JOBS = {
    "audit_sample_by_state",
    "cluster_seasonal_profiles",
    "forecast_monthly_volumes",
    "label_variant_groups",
    "rank_unusual_rows",
    "similar_series_search",
    "workbook_inventory",
}
LAZY_JOBS = [
    name
    for name, job in get_all_jobs().items()
    if name not in MULTI_STEP_JOBS and "out" not in (job.__kwdefaults__ or {})
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cartesian_product_forced_broadcast_or_row_wise_udf(
    spark, awkward_dir, settings, name
):
    settings(NO_BROADCAST_CONF)
    plan = get_physical_plan(get_all_jobs()[name](spark, awkward_dir))
    assert not re.search("Cartesian|Broadcast|BatchEvalPython", plan)
    for line, next_line in zip(plan.splitlines(), plan.splitlines()[1:]):
        if "Exchange SinglePartition" in line:
            assert "Aggregate(keys=[]" in next_line


def test_silver_and_gold_avoid_shuffle_and_push_down_filters(spark, sample_dir):
    plan = get_physical_plan(
        to_gold(to_silver(read_bronze(spark, sample_dir, OIL))).where("uf = 'ARUVÉ'")
    )
    assert "Exchange" not in plan
    assert "EqualTo(estado,ARUVÉ)" in plan


def test_state_report_prunes_columns_and_shuffles_once(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(sales_by_uf_product(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("ano:|regiao:|source_id:|vol_total:", plan)


def test_oil_repair_avoids_join_and_workbook_repair_avoids_shuffle(spark, sample_dir):
    assert "Join" not in get_physical_plan(
        to_bronze(read_input(spark, sample_dir, "sheet_rows"), OIL)
    )
    decoded_df = materialize(
        decode_workbooks(read_input(spark, sample_dir, "workbooks"))
    )
    assert "Exchange" not in get_physical_plan(repair_cache(decoded_df, DIESEL))


def test_skewed_workbook_is_split_across_tasks(spark, settings):
    settings(NO_BROADCAST_CONF)
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id DIV 10) AS workbook_id",
        f"if(id % 10 = 0, '{OIL.sheet}', '{DIESEL.sheet}') AS sheet_name",
        "id AS row_idx",
        *(
            f"NULL AS {name}"
            for name in (
                "source_id",
                "published_at",
                "combustivel",
                "ano",
                "regiao",
                "estado",
            )
        ),
        *(
            f"CAST(hash(id, {i}) AS STRING) AS {name}"
            for i, name in enumerate(MEASURES)
        ),
    )
    rows = to_tuples(
        to_bronze(df, DIESEL)
        .selectExpr("spark_partition_id() AS task", "*")
        .drop("ano")
    )
    partition_sizes = np.unique([row[0] for row in rows], return_counts=True)[1]
    assert partition_sizes.sum() == 27_000
    assert partition_sizes.max() < 27_000 / 10


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory) -> str:
    """Write skewed bronze data: a third of the rows share a key, a third their volumes, and a third a product."""
    output_dir = tmp_path_factory.mktemp("hot")
    is_hot_key, has_copied_volumes, is_hot_product = (
        f"id % 3 = {remainder}" for remainder in range(3)
    )
    df = spark.range(0, 45_000, numPartitions=24).selectExpr(
        f"if({is_hot_key}, -1, id) AS source_id",
        f"concat(if({is_hot_key}, 'A', if({is_hot_product}, 'B', string(id % 5000))), ' (m3)') AS combustivel",
        "2020D AS ano",
        "'SUL' AS regiao",
        "'ARUVÉ' AS estado",
        *(
            f"if({has_copied_volumes}, {i + 1}, if({i} = id % 13, NULL, 1 + pmod(hash(id, {i}), 9999))) / 1D AS {name}"
            for i, name in enumerate(MEASURES[:-1])
        ),
        "1e6D AS vol_total",
    )
    df.write.parquet(str(output_dir / "bronze_oil.parquet"))
    df.limit(0).write.parquet(str(output_dir / "bronze_diesel.parquet"))
    return str(output_dir)


SKEWED_JOIN_JOBS = {
    "copied_months_report": copied_months_report,
    "allocate_withheld_months": allocate_withheld_months,
    "rake_missing_months": rake_missing_months,
    "rank_unusual_rows": rank_unusual_rows,
    "with_reasons": lambda spark, data_dir: with_reasons(
        bronze_df := read_bronze(spark, data_dir, OIL),
        stage(find_duplicate_keys(bronze_df)),
        standard_rules(2000, 2025),
    ),
}


@pytest.mark.parametrize("name", SKEWED_JOIN_JOBS)
def test_skewed_join_key_is_split_across_tasks(spark, hot_dir, settings, name):
    settings(NO_BROADCAST_CONF)
    settings(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    partition_ids = (
        SKEWED_JOIN_JOBS[name](spark, hot_dir)
        .selectExpr("spark_partition_id() AS task", "*")
        .toArrow()["task"]
    )
    partition_sizes = np.unique(partition_ids, return_counts=True)[1]
    assert partition_sizes.sum() >= 13_000 > 4 * partition_sizes.max()


def test_segmented_lag_lead_matches_single_window(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "60",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(2)
    minutes = [
        rng.choice([0, 0, 59, 60, rng.randrange(300), rng.randrange(10**6)])
        for _ in range(400)
    ]
    arrow_table = pa.table(
        {
            "id": range(400),
            "group": [rng.choice([1, 1, 1, 2, None, 100 + i]) for i in range(400)],
            "time": [BASE_TIMESTAMP + timedelta(minutes=minute) for minute in minutes],
            "value": [rng.choice([None, i]) for i in range(400)],
        }
    )
    df = spark.createDataFrame(
        arrow_table, "id long, group long, time timestamp_ntz, value long"
    )
    segmented_df = with_segments(df, ["group"], ["time", "id"])
    assert segmented_df.where("group = 1").select("segment").distinct().count() > 20
    actual_df = with_lag_lead(
        segmented_df, ["group"], ["time", "id"], {"before": "value"}, {"after": "value"}
    )
    window = "OVER (PARTITION BY group ORDER BY time, id)"
    expected_df = df.selectExpr(
        "*", f"lag(value) {window} AS before", f"lead(value) {window} AS after"
    )
    assert_same_rows(actual_df.drop("segment"), expected_df)


def test_history_and_edition_changes_match_reference_sql_with_many_segments(
    spark, awkward_dir, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for job in (volume_history, edition_changes):
        assert_matches_reference_sql(job, job(spark, awkward_dir), awkward_dir)


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1500)),
        (2000, 2000),
        (3001, 3000),
        (3000, 3001),
    ]
    actual_df = connected_components(
        spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    )
    assert_same_rows(
        actual_df,
        [
            *((node, 0) for node in range(1, 200)),
            *((node, 1000) for node in range(1001, 1501)),
            (3001, 3000),
        ],
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    left, right = sorted((left, right), key=len)
    diff_idx = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), len(left)
    )
    return right[diff_idx + 1 :] in (
        left[diff_idx:],
        left[diff_idx + 1 :] if len(left) == len(right) else None,
    )


def test_variant_groups_match_brute_force_pairwise_comparison(spark):
    # Generate spellings from a small alphabet so that transitive matches and near misses are common.
    rng = random.Random(6)
    long_prefix = "".join(random.Random(1).choices("xyz ", k=1500))
    products = {
        "".join(rng.choices("abÁé 🛢c", k=rng.randrange(9))) for _ in range(150)
    } | {long_prefix + "AB", long_prefix + "BA", long_prefix + "BC"}
    groups = {product: {product} for product in products}
    for left in products:
        for right in products:
            if is_one_edit_apart(normalize_text(left), normalize_text(right)):
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    counts_df = spark.createDataFrame(
        pa.table({"product": list(products), "row_count": [1] * len(products)})
    )
    assert_same_rows(
        group_variants(counts_df),
        [
            (product, 1, min(group), len(group), len(group))
            for product, group in groups.items()
        ],
    )


def make_points_df(spark, points: np.ndarray):
    return materialize(
        spark.createDataFrame(
            pa.table({"id": range(len(points)), "vector": list(points)})
        )
    )


def test_nearest_neighbours_stays_accurate_with_multiple_splits_and_duplicate_points(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_LEADERS", 16)
    monkeypatch.setattr(neighbours, "VISITS_PER_TASK", 500)
    points = np.random.default_rng(8).normal(size=(3000, 11))
    points[::3] = points[0]
    actual_pdf = (
        nearest_neighbours(make_points_df(spark, points), k=5, cell_size=100)
        .toArrow()
        .to_pandas()
    )

    assert (actual_pdf.id != actual_pdf.peer).all() and not actual_pdf.duplicated(
        ["id", "peer"]
    ).any()
    assert np.bincount(actual_pdf.id).tolist() == [5] * len(points)
    assert (actual_pdf.distance[actual_pdf.id % 3 == 0] == 0).all()
    exact_distance_sum = sum(
        np.sort(np.linalg.norm(points - point, axis=1))[:6].sum() for point in points
    )
    assert actual_pdf.distance.sum() <= 1.05 * exact_distance_sum


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark, count):
    actual_df = nearest_neighbours(make_points_df(spark, np.eye(count, 4)), k=5)
    assert_same_rows(
        actual_df.select("id", "peer"),
        [(a, b) for a in range(count) for b in range(count) if a != b],
    )
