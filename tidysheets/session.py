"""Spark session setup, checkpointing and staging on shared storage, and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidysheets.model import DATASETS, Dataset
from tidysheets.sources.files import remove_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings do not affect results; they only reduce run time, memory or disk usage.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse generated classes and Python workers across micro-batches and stream restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join keys, and large year partitions on write.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each wide row is unpivoted into twelve after a shuffle, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A task writes only a few year partitions, so it can skip the sort, and a table has only a few dozen to list.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the input, so keep it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying each recommended setting not already set by `settings` or the cluster."""
    builder = SparkSession.builder.appName("tidysheets").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tidysheets-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tidysheets-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, so the result is cheap to reuse and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table, for joining to a much larger table.

    The planner knows the actual size of a written table. If it is small, Spark broadcasts it and avoids shuffling
    the large side; otherwise both sides are shuffled.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but delete the staging directory on exit. Use this for work that runs repeatedly."""
    path = new_scratch_path(rows.sparkSession, "stage")
    staged_df = _write_and_reload(rows, path)
    try:
        yield staged_df
    finally:
        remove_folder(rows.sparkSession, path)


@contextmanager
def staged_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Like `staged`, but partitioned by `column`, so filters on it benefit from partition pruning."""
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.partitionBy(column).parquet(path)
    try:
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        remove_folder(rows.sparkSession, path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], None], at_most: int | None = None
) -> None:
    """Run independent actions concurrently, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(at_most or len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()


def for_each_dataset(spark: SparkSession, action: Callable[[Dataset], None]) -> None:
    """Run `action` for both datasets concurrently."""
    run_concurrently(spark, *(partial(action, dataset) for dataset in DATASETS))
