"""Compaction of the small files produced by appends into fewer, larger files."""

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidysheets.functions.text import array_of
from tidysheets.operators.combining import aggregate, join_lookup, union_all
from tidysheets.sources import files
from tidysheets.sources.buckets import BucketedTable
from tidysheets.sources.table import PartitionFrames, Table
from tidysheets.sources.versions import Partition, PartitionSize

TARGET_FILE_BYTES = 128 * 2**20

_SIZES_SCHEMA = pa.schema(
    {"_partition": pa.list_(pa.int32()), "files": pa.int64(), "bytes": pa.int64()}
)
_TASKS_SCHEMA = pa.schema(
    {"_partition": pa.list_(pa.int32()), "_first": pa.int32(), "_pieces": pa.int32()}
)


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the current file count (`files`) and total size (`bytes`) of each partition."""
    partition_exprs = (
        f"_partition[{i}] AS {name}" for i, name in enumerate(table.partition_by)
    )
    return _get_partition_sizes(table).selectExpr(*partition_exprs, "files", "bytes")


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite each partition that has more than `1 + 2 * bytes / target_bytes` files.

    Compaction is idempotent: rows are unchanged and other partitions keep their files. Readers see all rows
    throughout, even if it fails midway. `Table.expire` or the next write deletes the replaced files.
    """
    # Small files shrink when merged, so one pass can leave more files than the new size warrants.
    table, file_count = table.as_stored(), math.inf
    while base := table.version():
        sizes = base.sizes()
        fragmented = {
            part: size
            for part, size in sizes.items()
            if size.files > 1 + 2 * size.bytes / target_bytes
        }
        previous_file_count = file_count
        file_count = sum(size.files for size in fragmented.values())
        if not 0 < file_count < previous_file_count:
            return
        target_counts = {
            part: _pieces(size, target_bytes) for part, size in fragmented.items()
        }
        oversized = _find_oversized_partitions(table, target_counts)
        df = _sort_into_output_files(
            table,
            {
                part: count
                for part, count in target_counts.items()
                if part not in oversized
            },
        )
        table.rearrange(
            df,
            fragmented,
            base,
            _sort_in_runs(table, oversized, target_bytes) if oversized else None,
        )


def _pieces(size: PartitionSize, target_bytes: int) -> int:
    return max(size.bytes // target_bytes, 1)


def _find_oversized_partitions(
    table: Table, file_counts: dict[Partition, int]
) -> set[Partition]:
    """Return the partitions whose output files would each exceed the table's `task_rows` limit."""
    if not isinstance(table, BucketedTable) or not table.task_rows:
        return set()
    row_counts = aggregate(
        table.read(file_counts), table.partition_by, "count(*) AS row_count"
    ).collect()
    return {
        row[:-1]
        for row in row_counts
        if row.row_count > file_counts[row[:-1]] * table.task_rows
    }


def _sort_into_output_files(
    table: Table, file_counts: dict[Partition, int]
) -> DataFrame:
    """Read these partitions, repartition them to one task per output file, and apply the table's sort order."""
    df = table.read(file_counts)
    if not file_counts:
        return df
    offsets = accumulate(file_counts.values(), initial=0)
    records = [
        {"_partition": part, "_first": start, "_pieces": file_counts[part]}
        for part, start in zip(file_counts, offsets)
    ]
    tasks_df = table.spark.createDataFrame(pa.Table.from_pylist(records, _TASKS_SCHEMA))
    keyed_df = df.selectExpr(
        "*", f"CAST({array_of(table.partition_by)} AS ARRAY<INT>) AS _partition"
    )
    task_id = F.col("_first") + F.pmod(
        F.xxhash64(*(f"`{name}`" for name in df.columns)), "_pieces"
    ).cast("int")
    shuffled_df = join_lookup(keyed_df, tasks_df, ["_partition"]).repartitionById(
        sum(file_counts.values()), task_id
    )
    return table.in_file_order(shuffled_df.drop(*_TASKS_SCHEMA.names))


def _sort_in_runs(
    table: Table, partitions: set[Partition], target_bytes: int
) -> PartitionFrames:
    """Sort these partitions in task-sized runs and concatenate each partition's runs for writing to its output files.

    The runs are key ranges numbered in order, so the output files are sorted. They are stored in a draft version that
    is never published and is deleted once the new files are published.
    """
    draft = table.draft(table.clustered(table.read(partitions)))
    dfs_by_partition = {}
    schema = StructType(
        [field for field in draft.schema if field.name not in draft.partition_by]
    )
    for folder in draft.folders:
        paths = sorted(
            path
            for path, _ in files.data_files(
                table.spark, f"{table.path}/{draft.path_of(folder)}", 0
            )
        )
        run_dfs = (
            table.spark.read.load(files.escape_glob(path), draft.fmt, schema)
            for path in paths
        )
        dfs_by_partition[folder.partition] = union_all(run_dfs).coalesce(
            _pieces(folder.size, target_bytes)
        )
    return dfs_by_partition


def _get_partition_sizes(table: Table) -> DataFrame:
    records = [
        {"_partition": partition} | size._asdict()
        for partition, size in table.sizes().items()
    ]
    return table.spark.createDataFrame(pa.Table.from_pylist(records, _SIZES_SCHEMA))
