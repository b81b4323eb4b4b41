"""DataFrame helpers shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidysheets.llm.texts import iter_batch_slices
from tidysheets.session import new_scratch_path

# Document text as passed to tasks: never null and always valid UTF-8.
TEXT = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"

# Composite key that distinguishes rows with duplicate or null ids. Never null as a join key; null ids sort last.
ROW_KEY = "named_struct('no_id', doc_id IS NULL, 'doc_id', CAST(doc_id AS BIGINT), 'text_hash', xxhash64(text))"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(folds: int) -> Column:
    """Return a predicate that holds out one in `folds` documents by the CRC32 of `doc_id`. Null ids yield false."""
    return F.expr(
        f"coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {folds:d} = 0, false)"
    )


def with_text_fields(
    documents: DataFrame,
    compute_fn: Callable[..., dict],
    fields_ddl: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns declared in `fields_ddl` by applying `compute_fn` to the text, without a shuffle.

    `compute_fn` takes Arrow arrays of the text and of `extra_cols`, and returns a dict with one array per field. It
    receives a few megabytes of text per call, regardless of the Arrow batch size.
    """
    schema = StructType.fromDDL(fields_ddl)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        results = (
            compute_fn(*(array[batch_slice] for array in arrays))
            for batch_slice in iter_batch_slices(arrays[0])
        )
        columns = ([result[name] for name in schema.names] for result in results)
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(values, schema.names) for values in columns]
        )

    fields_struct = F.arrow_udf(compute_batch, schema)(F.expr(TEXT), *extra_cols)
    return documents.drop(*schema.names).select("*", F.inline(F.array(fields_struct)))


def persist_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as a new compressed Parquet table, clean up its shuffle files and return the table.

    `path` defaults to a new location in the shared scratch directory.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def persist_bucketed_table(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like `persist_table`, but bucketed by `key`. Tables with equal `num_buckets` group by `key` without a shuffle.

    Each task writes one file per bucket it has rows for, so repartition first if tasks hold many distinct keys.
    """
    spark = df.sparkSession
    table_name = f"tidysheets_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(num_buckets, key)
    with releasing_shuffles(spark):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, "corpus"),
            compression="zstd",
        )
    try:
        # Strip the table qualifier from the columns, otherwise a union loses their partitioning.
        return spark.table(table_name).toDF(*df.columns)
    finally:
        # Bucketing requires a catalog table. Dropping it keeps the files, and the DataFrame retains the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def estimate_num_partitions(df: DataFrame, partition_bytes: float) -> int:
    """Estimate one partition per `partition_bytes` of the source tables of `df`, ignoring tables of unknown size.

    The result is at least the number of shuffle partitions and is capped at Spark's maximum bucket count.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        int(str(node.stats().sizeInBytes()))
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )
    total_bytes = sum(size for size in sizes if size != conf.defaultSizeInBytes())
    return min(
        max(math.ceil(total_bytes / partition_bytes), conf.numShufflePartitions()),
        conf.bucketingMaxBuckets(),
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
