"""Read and write workbooks as individual files in a folder, the form in which they are downloaded.

Executors list the folder into a manifest and then read the files in it. This keeps per-file state off the driver,
includes zero-byte files, and lets callers filter the manifest before any workbook is opened.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tidysheets.operators.combining import union_all
from tidysheets.session import stage
from tidysheets.sources.files import qualify_path
from tidysheets.sources.workbooks import BATCH_BYTES, repartition_if_small

BYTES_PER_TASK = 32 * 2**20
NAMES_PER_BATCH = 10_000

# Parses the ID from files named by `write_workbook_files`. Other files fall back to a hash of their relative path.
_WORKBOOK_ID_EXPR = (
    "try_cast(regexp_extract(file_name, '^workbook_(-?[0-9]+)[.]xlsx?$', 1) AS BIGINT)"
)

# Parses the ID from the innermost directory named like `source_id=17` in the file's path.
_SOURCE_ID_EXPR = "try_cast(regexp_extract(file_name, '(?s)^(?:.*/)?source_id=(-?[0-9]+)/', 1) AS BIGINT)"

# Schema of a directory listing. `size` is null for directories, and `modified` is in nanoseconds.
_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)


def write_workbook_files(
    workbooks_df: DataFrame, folder: str, suffix: str = "xlsx"
) -> None:
    """Write each workbook's content to `workbook_<id>.<suffix>` in the folder, from the executors.

    The original file names are ignored because they are neither unique nor safe to use as paths. Each file is written
    to a hidden temporary path and then renamed, so a failed or retried task never exposes a partial file. Only the
    driver creates the folder, so tasks fail if it is not on shared storage.
    """
    folder = qualify_path(workbooks_df.sparkSession, folder)
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, target_path = _resolve_filesystem(folder)
        for batch in batches:
            for workbook_id, content in zip(batch["workbook_id"], batch["content"]):
                temp_path = f"{target_path}/.{uuid.uuid4().hex}"
                with target_fs.open_output_stream(temp_path) as file:
                    file.write(content.as_py() or b"")
                target_fs.move(
                    temp_path, f"{target_path}/workbook_{workbook_id.as_py()}.{suffix}"
                )
            yield batch.select(["workbook_id"])

    written_df = repartition_if_small(
        workbooks_df.select("workbook_id", "content")
    ).mapInArrow(write_partition, "workbook_id bigint")
    written_df.write.format("noop").mode("append").save()


def list_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the folder recursively into a manifest of `workbook_id`, `file_name`, `size` and `file_stamp`.

    `file_stamp` is a hash of the file's size and modification time. If any file is under a directory named like
    `source_id=17`, the manifest also has a `source_id` column, which is null for files outside such directories.

    Each directory level is listed in parallel. As in Spark, names that start with `.` or `_` are skipped.
    """
    folder = qualify_path(spark, folder)
    file_system, path = _resolve_filesystem(folder)
    if file_system.get_file_info(path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{folder} is not a folder")
    dirs_df = spark.sql("SELECT '' AS file_name")
    dir_count = 1
    file_dfs = []
    while dir_count:
        repartitioned_df = dirs_df.repartition(
            min(dir_count, 4 * spark.sparkContext.defaultParallelism)
        )
        entries_df = stage(
            repartitioned_df.mapInArrow(
                partial(_list_directories, folder), from_arrow_schema(_LISTING_SCHEMA)
            )
        )
        file_dfs.append(entries_df.where("size IS NOT NULL"))
        dirs_df = entries_df.where("size IS NULL").select("file_name")
        dir_count = dirs_df.count()
    manifest_df = union_all(file_dfs).selectExpr(
        f"coalesce({_WORKBOOK_ID_EXPR}, xxhash64(file_name)) AS workbook_id",
        "file_name",
        "size",
        "xxhash64(size, modified) AS file_stamp",
        f"{_SOURCE_ID_EXPR} AS source_id",
    )
    return (
        manifest_df.drop("source_id")
        if manifest_df.where("source_id IS NOT NULL").isEmpty()
        else manifest_df
    )


def load_file_contents(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Replace the manifest's `size` column with each file's `content`. The task count scales with total file size."""
    spark = manifest_df.sparkSession
    (total_bytes,) = manifest_df.selectExpr("coalesce(sum(size), 0)").first()
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK
    )
    read_partition = partial(_read_files, qualify_path(spark, folder))
    files_df = manifest_df.drop("size").repartition(num_partitions, "file_name")
    return files_df.mapInArrow(
        read_partition, files_df.schema.toNullable().add("content", "binary")
    )


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `workbook_id`, `file_name` and `content` for every file under the folder, including empty files."""
    return load_file_contents(list_workbook_files(spark, folder), folder).select(
        "workbook_id", "file_name", "content"
    )


def _list_directories(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(folder)
    entries = (
        (posixpath.join(parent, name), size, modified)
        for batch in batches
        for parent in batch["file_name"].to_pylist()
        for name, size, modified in _iter_directory_entries(
            file_system, posixpath.join(root, parent)
        )
        if name[0] not in "._"
    )
    for entry_batch in batched(entries, NAMES_PER_BATCH):
        yield pa.record_batch(list(zip(*entry_batch)), _LISTING_SCHEMA)


def _iter_directory_entries(
    file_system: fs.FileSystem, path: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield each entry's name, size and mtime. Local listings are streamed; Arrow loads other listings in full."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            for entry in entries:
                if entry.is_file():
                    yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns
                elif entry.is_dir(follow_symlinks=False):
                    yield entry.name, None, None
    else:
        for entry in file_system.get_file_info(fs.FileSelector(path)):
            yield entry.base_name, entry.size, entry.mtime_ns


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(folder)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, file_name in enumerate(batch["file_name"].to_pylist(), start=1):
            with file_system.open_input_file(f"{root}/{file_name}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BATCH_BYTES or end == batch.num_rows:
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
