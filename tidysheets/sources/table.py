"""A versioned table with atomic writes.

    <table>/load=7/year=2020/part-*.parquet
    <table>/load=7/_receipt.json

Every write goes to a new folder, and published files are immutable. The commit file (`_receipt.json`) is written last
and lists the folders that make up the table. Readers use the latest commit, so an interrupted write needs no recovery.
Concurrency control is optimistic: of two overlapping writes, the later commit is rejected to prevent a lost update.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidysheets.operators.combining import join_lookup
from tidysheets.session import run_concurrently
from tidysheets.sources import files
from tidysheets.sources.catalog import CatalogEntry
from tidysheets.sources.versions import (
    LOAD_COLUMN,
    PartitionFolder,
    Partition,
    PartitionSize,
    Version,
    sum_partition_sizes,
    build_partition_path,
    parse_partition_values,
    get_version_number,
)

# Lookups of up to this many keys are pushed down as a filter, so Parquet can use its statistics and Bloom filters.
MAX_PUSHDOWN_KEYS = 200

# One DataFrame per partition, without the partition columns. Each is written directly to its folder to avoid a sort.
PartitionFrames = Mapping[Partition, DataFrame]

# Table path -> folders created by this process -> load number. Only these folders are ever deleted.
_session_versions: dict[str, dict[str, int]] = defaultdict(dict)


class TableNotReadyError(RuntimeError):
    """Raised when the table does not exist or its first load did not finish."""


class ConcurrentWriteError(ValueError):
    """Raised when a write conflicts with another. The failed write has not changed the table and is safe to retry."""


@dataclass(frozen=True)
class Table:
    """A table in any of Spark's file formats, partitioned by integer columns.

    Any write may safely read its input from the same table.
    """

    spark: SparkSession
    path: str
    fmt: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def version(self) -> Version | None:
        """Return the published version, or None if there is none."""
        return self.last_versions()[0]

    def last_versions(self) -> tuple[Version | None, Version | None]:
        """Return the published version and the version that a rollback would restore."""
        for load_number in self._loads():
            if stamp := files.file_stamp(self.spark, self._receipt_path(load_number)):
                return _read_commit_metadata(
                    self.spark, self._receipt_path(load_number), stamp
                )
        return None, None

    def exists(self) -> bool:
        """Return True if the table has a published version."""
        return self.version() is not None

    def loaded_by(self, run_id: str) -> bool:
        """Return True if the latest full load was written by `run_id`."""
        return (version := self.version()) is not None and version.run_id == run_id

    def facts(self) -> dict:
        """Return the metadata recorded by the latest full load and subsequent writes."""
        return version.facts if (version := self.version()) else {}

    def schema(self) -> StructType:
        """Return the schema of the published version."""
        return self._published().schema

    def sizes(self) -> dict[Partition, PartitionSize]:
        """Return the file count and total bytes of each stored partition."""
        return version.sizes() if (version := self.version()) else {}

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read the published version or a given draft. Folders outside `partitions` are pruned before file listing."""
        version = version or self._published()
        selected_folders = (
            folder
            for folder in version.folders
            if partitions is None or folder.partition in partitions
        )
        paths = [
            files.escape_glob(f"{self.path}/{version.path_of(folder)}")
            for folder in selected_folders
        ]
        df = self.spark.read.load(
            paths, version.fmt, version.schema, basePath=self.path
        )
        return df.selectExpr(*(f"`{name}`" for name in version.schema.names))

    def matching(
        self, keys_df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Return the published rows that match `keys_df` on all of its columns, using a null-safe semi join."""
        df = self.read(partitions)
        if len(key_rows := keys_df.take(MAX_PUSHDOWN_KEYS + 1)) <= MAX_PUSHDOWN_KEYS:
            for index, name in enumerate(keys_df.columns):
                values = {key[index] for key in key_rows}
                predicate = F.col(name).isin(values - {None})
                df = df.filter(
                    predicate | F.isnull(name) if None in values else predicate
                )
        return join_lookup(df, keys_df, keys_df.columns, "left_semi")

    def as_stored(self) -> Self:
        """Return this table with its stored format and partitioning, for modifying a table created by another job."""
        version = self.version()
        return (
            replace(self, fmt=version.fmt, partition_by=version.partition_by)
            if version
            else self
        )

    def register(self, name: str) -> None:
        """Register the table for SQL queries. Every writer that shares the catalog then keeps `name` up to date."""
        CatalogEntry(self.spark, self.path).add_name(name, self._published())

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `df`."""
        return set(map(tuple, df.select(*self.partition_by).distinct().collect()))

    def clustered(
        self, df: DataFrame, like: DataFrame | None = None, copies: int = 1
    ) -> DataFrame:
        """Prepare rows for writing: repartition with `gathered`, then sort with `in_file_order`."""
        return self.in_file_order(self.gathered(df, like, copies))

    def gathered(
        self, df: DataFrame, like: DataFrame | None = None, copies: int = 1
    ) -> DataFrame:
        """Rebalance rows by the partition columns for writing, splitting partitions that are too large for one task.

        Tables that cap rows per task estimate the count from `like`, a cheaper DataFrame with at least as many rows.
        They also use `like` to detect skew, so it must have the same columns if heavily repeated rows are possible.
        `copies` is the number of output rows that each input row expands to.
        """
        return df.hint("rebalance", *self.partition_by)

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Sort rows within each task by the table's sort order, if it has one."""
        return df

    def draft(
        self,
        df: DataFrame,
        run_id: str | None = None,
        apart: PartitionFrames | None = None,
        **facts,
    ) -> Version:
        """Write a full load without publishing it, so that it can be read and validated first."""
        base = get_version_number(self.version())
        load_number = self._new_load()
        depth = len(self.partition_by)
        self._save(df, self._load_path(load_number), self.partition_by)
        if apart:
            paths = (
                f"{self.path}/{build_partition_path(load_number, self.partition_by, partition)}"
                for partition in apart
            )
            write_jobs = (
                partial(self._save, partition_df, path)
                for partition_df, path in zip(apart.values(), paths)
            )
            run_concurrently(
                self.spark,
                *write_jobs,
                at_most=self.spark.sparkContext.defaultParallelism,
            )
        data_files = files.data_files(self.spark, self._load_path(load_number), depth)
        sizes = sum_partition_sizes(
            (
                parse_partition_values(path.split("/")[-1 - depth : -1]),
                PartitionSize(1, size),
            )
            for path, size in data_files
        )
        folders = tuple(PartitionFolder(load_number, *item) for item in sizes.items())
        schema = df.schema.toNullable()
        draft = Version(
            load_number,
            load_number,
            run_id,
            facts,
            self.fmt,
            schema,
            self.partition_by,
            folders,
            base,
        )
        _session_versions[self.path] |= dict.fromkeys(self._paths(draft), load_number)
        return draft

    def publish(self, draft: Version) -> None:
        """Atomically commit a draft, retaining the previous version for `roll_back`."""
        current = self.version()
        self._switch(current, draft, previous=current)

    def replace(
        self,
        df: DataFrame,
        run_id: str | None = None,
        base: Version | None = None,
        **facts,
    ) -> None:
        """Overwrite the whole table, dropping partitions absent from `df`. See `overwrite` for `base`."""
        draft = self.draft(df, run_id, **facts)
        self.publish(replace(draft, base=base.number) if base else draft)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        base: Version | None = None,
        **facts,
    ) -> None:
        """Overwrite the given partitions with `df` and keep all others, creating the table if needed.

        If `df` is derived from the table, pass the version first read as `base` so that conflicts are detected.
        """
        self.publish(self._changed(base or self.version(), df, partitions, facts))

    def append(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        base: Version | None = None,
        **facts,
    ) -> None:
        """Append rows, creating the table if needed. Rows matching the `replacing` keys are deleted in the same commit."""
        base = base or self.version()
        affected_partitions = (
            self._holding(replacing) if base and replacing is not None else ()
        )
        if affected_partitions:
            # Sort after the union: it does not guarantee ordering, so presorted inputs would be sorted twice.
            df = self.in_file_order(
                df.unionByName(self._without(replacing, affected_partitions))
            )
        self.overwrite(df, affected_partitions, base, **facts)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows that match `keys_df` on all of its columns, rewriting only the affected partitions."""
        if (base := self.version()) and (affected_partitions := self._holding(keys_df)):
            self.overwrite(
                self.in_file_order(self._without(keys_df, affected_partitions)),
                affected_partitions,
                base,
            )

    def add_unseen(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table. This is idempotent, but scans all stored keys."""
        if base := self.version():
            df = join_lookup(
                df, self.read().select(*key_columns), key_columns, "left_anti"
            )
        self.append(self.clustered(df), base=base)

    def rearrange(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        base: Version,
        apart: PartitionFrames | None = None,
    ) -> None:
        """Like `overwrite`, but only changes the file layout. `roll_back` still reverts the preceding write."""
        self._switch(
            base,
            self._changed(base, df, partitions, {}, apart),
            previous=self.last_versions()[1],
        )

    def require_unchanged(self, base: int, ignoring: int | None = None) -> None:
        """Raise `ConcurrentWriteError` unless the latest commit, excluding load `ignoring`, is still version `base`."""
        other_loads = (
            load_number for load_number in self._loads() if load_number != ignoring
        )
        if (
            next(
                (
                    load_number
                    for load_number in other_loads
                    if files.file_stamp(self.spark, self._receipt_path(load_number))
                ),
                0,
            )
            != base
        ):
            raise ConcurrentWriteError(
                f"{self.path} has been written since this draft was begun. Run it again."
            )

    def roll_back(self) -> bool:
        """Revert the last write without rewriting data. Return False if there is none to revert, as after a rollback."""
        current, previous = self.last_versions()
        restored = previous or self._published()
        self._switch(
            current,
            replace(restored, number=self._new_load(), base=current.number),
            previous=None,
        )
        return previous is not None

    def expire(self) -> None:
        """Drop the rollback version and delete superseded files now, not on a later write. Their readers may fail."""
        current = self._published()
        self._switch(
            None,
            replace(current, number=self._new_load(), base=current.number),
            previous=None,
        )

    def unused_folders(self) -> list[str]:
        """List folders that neither readers nor `roll_back` need. Those from earlier runs require manual cleanup."""
        current, previous = self.last_versions()
        used_paths = self._paths(current, previous)
        unused_paths = set()
        for path in (
            self._load_path(load_number)
            for load_number in self._loads()
            if current and load_number < current.number
        ):
            data_files = files.data_files(self.spark, path, len(current.partition_by))
            unused_paths |= (
                {file.rpartition("/")[0] for file, _ in data_files} - used_paths
                if path in used_paths
                else {path}
            )
        return sorted(unused_paths)

    def _holding(self, keys_df: DataFrame) -> set[Partition]:
        return self.partitions_of(self.matching(keys_df))

    def _without(
        self, keys_df: DataFrame, partitions: Collection[Partition]
    ) -> DataFrame:
        existing_df = self.read(partitions)
        return self.gathered(
            join_lookup(existing_df, keys_df, keys_df.columns, "left_anti"),
            like=existing_df,
        )

    def _write_options(self) -> dict[str, object]:
        return {}

    def _save(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        writer = (
            df.write.format(self.fmt).options(**self._write_options()).mode("append")
        )
        (writer.partitionBy(*partition_by) if partition_by else writer).save(path)

    def _changed(
        self,
        current: Version | None,
        df: DataFrame,
        partitions: Collection[Partition],
        facts: dict,
        apart: PartitionFrames | None = None,
    ) -> Version:
        if current is None:
            return replace(self.draft(df, **facts), base=0)
        stored_layout = (
            current.schema.simpleString(),
            current.partition_by,
            current.fmt,
        )
        if stored_layout != (df.schema.simpleString(), self.partition_by, self.fmt):
            raise ValueError(
                f"{self.path} holds a table with other columns, partitions or format"
            )
        draft = self.draft(df, apart=apart)
        folders = (
            *(
                folder
                for folder in current.folders
                if folder.partition not in partitions
            ),
            *draft.folders,
        )
        return replace(
            current,
            number=draft.number,
            base=current.number,
            facts=current.facts | facts,
            folders=folders,
        )

    def _switch(
        self,
        old_version: Version | None,
        new_version: Version,
        previous: Version | None,
    ) -> None:
        """Commit `new_version` and clean up. Keep the files of later drafts, and of `old_version` for running queries."""
        self.require_unchanged(new_version.base)
        catalog_entry = CatalogEntry(self.spark, self.path)
        commit_path = self._receipt_path(new_version.number)
        catalog_update_sql = catalog_entry.exists() and catalog_entry.prepare(
            new_version
        )
        files.publish_text(
            self.spark,
            commit_path,
            json.dumps(
                [version and version.to_json() for version in (new_version, previous)]
            ),
        )
        try:
            # Two writers can both pass the first check. At least one of them will now see the other's commit file.
            self.require_unchanged(new_version.base, ignoring=new_version.number)
            if catalog_update_sql:
                self.spark.sql(catalog_update_sql)
        except BaseException as error:
            # Remove the commit file so that path-based readers do not see the failed write either.
            files.remove_file(self.spark, commit_path)
            if catalog_update_sql and isinstance(error, ConcurrentWriteError):
                # The other writer may have pointed the registered names at the catalog table this writer just changed.
                self.spark.sql(catalog_entry.prepare(self._published()))
            raise
        created_paths = _session_versions[self.path]
        retained_paths = self._paths(old_version, new_version, previous)
        for path, load_number in sorted(created_paths.items()):
            if (
                load_number < new_version.number
                and path not in retained_paths
                and created_paths.pop(path, None)
            ):
                files.remove_folder(self.spark, path)

    def _published(self) -> Version:
        if not (version := self.version()):
            raise TableNotReadyError(f"No finished table at {self.path}")
        return version

    def _loads(self) -> list[int]:
        """Return all load numbers, committed or not, in descending order."""
        return files.list_folder_numbers(self.spark, self.path, f"{LOAD_COLUMN}=")[::-1]

    def _new_load(self) -> int:
        load_number = max(self._loads(), default=0) + 1
        try:
            files.make_folder(self.spark, self._load_path(load_number))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another write to {self.path} began at the same time. Run it again."
            ) from error
        _session_versions[self.path][self._load_path(load_number)] = load_number
        return load_number

    def _load_path(self, load_number: int) -> str:
        return f"{self.path}/{LOAD_COLUMN}={load_number}"

    def _receipt_path(self, load_number: int) -> str:
        return f"{self._load_path(load_number)}/_receipt.json"

    def _paths(self, *versions: Version | None) -> set[str]:
        """Return the load and partition folders that contain the data and commit files of these versions."""
        paths = set()
        for version in filter(None, versions):
            paths.add(self._load_path(version.number))
            for folder in version.folders:
                paths |= {
                    self._load_path(folder.load),
                    f"{self.path}/{version.path_of(folder)}",
                }
        return paths


@lru_cache(maxsize=32)
def _read_commit_metadata(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> tuple[Version, Version | None]:
    """Parse a commit file. These can reach megabytes, so results are cached until the file's `stamp` changes."""
    return tuple(
        data and Version.from_json(data)
        for data in json.loads(files.read_text(spark, path))
    )
