"""Table version metadata: the schema and partition folders that make up a snapshot."""

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import StructType

# The values of a table's partition columns, which are all integers. An unpartitioned table has the single partition `()`.
Partition = tuple[int | None, ...]

LOAD_COLUMN = "load"

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PartitionSize(NamedTuple):
    files: int
    bytes: int


class PartitionFolder(NamedTuple):
    """The files written by one load for one partition."""

    load: int
    partition: Partition
    size: PartitionSize


@dataclass(frozen=True)
class Version:
    """A snapshot of the table after load `number`, derived from the full load `origin` written by run `run_id`.

    `base` is the version that was current when the write began, or 0 if none. It must still be current at commit time.
    """

    number: int
    origin: int
    run_id: str | None
    facts: dict
    fmt: str
    schema: StructType
    partition_by: tuple[str, ...]
    folders: tuple[PartitionFolder, ...]
    base: int = 0

    def path_of(self, folder: PartitionFolder) -> str:
        """Return the folder's path relative to the table root, such as `load=3/year=2020`."""
        return build_partition_path(folder.load, self.partition_by, folder.partition)

    def sizes(self) -> dict[Partition, PartitionSize]:
        """Return the file count and total bytes of each partition across all loads."""
        return sum_partition_sizes(
            (folder.partition, folder.size) for folder in self.folders
        )

    def to_json(self) -> dict:
        return vars(self) | {"schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: dict) -> "Version":
        folders = tuple(
            PartitionFolder(load, tuple(partition), PartitionSize(*size))
            for load, partition, size in data["folders"]
        )
        schema = StructType.fromJson(data["schema"])
        partition_by = tuple(data["partition_by"])
        return cls(
            **data
            | {"schema": schema, "partition_by": partition_by, "folders": folders}
        )


def get_version_number(version: Version | None) -> int:
    """Return the version number, or 0 if the table has no version yet."""
    return version.number if version else 0


def build_partition_path(
    load_number: int, partition_by: tuple[str, ...], partition: Partition
) -> str:
    """Build the path of a partition within a load, relative to the table root."""
    values = (
        NULL_PARTITION_VALUE if value is None else value
        for value in (load_number, *partition)
    )
    return posixpath.join(
        *(
            f"{name}={value}"
            for name, value in zip((LOAD_COLUMN, *partition_by), values)
        )
    )


def parse_partition_values(folder_names: Iterable[str]) -> tuple[int | None, ...]:
    """Parse partition values from Hive-style folder names such as `year=2020`."""
    raw_values = (name.partition("=")[2] for name in folder_names)
    return tuple(
        None if value == NULL_PARTITION_VALUE else int(value) for value in raw_values
    )


def sum_partition_sizes(
    partition_sizes: Iterable[tuple[Partition, PartitionSize]],
) -> dict[Partition, PartitionSize]:
    """Sum file counts and bytes by partition."""
    totals = {}
    for partition, size in partition_sizes:
        subtotal = totals.get(partition, PartitionSize(0, 0))
        totals[partition] = PartitionSize(
            subtotal.files + size.files, subtotal.bytes + size.bytes
        )
    return totals
