"""Catalog views that always expose a consistent version of a stored table.

Spark's catalog cannot update multiple partitions atomically, but it can redefine a view. Each table is therefore
registered twice, with a view selecting the active copy. A writer updates the partitions of the inactive copy and then
swaps the view. User-defined names are views on top of that view, so any number can exist without writers tracking them.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import SparkSession

from tidysheets.functions.text import comma_join, quote
from tidysheets.sources.versions import LOAD_COLUMN, Version, parse_partition_values

PARTITIONS_PER_STATEMENT = 1000

# View comment that distinguishes tidysheets views, which may be re-registered, from unrelated ones.
TABLE_MARKER = "A table of a tidysheets lake"


class CatalogEntry:
    """The view and two external tables registered for the table at `path`. None of them owns the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.view = (
            f"default.tidysheets_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.view)

    def prepare(self, version: Version) -> str:
        """Sync the inactive table to `version` and return the SQL statement that points the view at it."""
        view_ddl = (
            self.spark.sql(f"SHOW CREATE TABLE {self.view}").collect()[0][0]
            if self.exists()
            else ""
        )
        inactive_table = (
            f"{self.view}_b" if f"{self.view}_a" in view_ddl else f"{self.view}_a"
        )
        self._define(inactive_table, version)
        self._set_partitions(inactive_table, version)
        columns = comma_join(f"`{name}`" for name in version.schema.names)
        return f"{'ALTER' if view_ddl else 'CREATE'} VIEW {self.view} AS SELECT {columns} FROM {inactive_table}"

    def add_name(self, name: str, version: Version) -> None:
        """Register `name` as a view of this and all later versions, replacing any tidysheets view of that name."""
        name_exists = self.spark.catalog.tableExists(name)
        if (
            name_exists
            and self.spark.catalog.getTable(name).description != TABLE_MARKER
        ):
            raise ValueError(f"{name} is already taken by another table or view")
        self.spark.sql(self.prepare(version))
        verb, options = (
            ("ALTER", "")
            if name_exists
            else ("CREATE", f"COMMENT {quote(TABLE_MARKER)} WITH SCHEMA EVOLUTION")
        )
        self.spark.sql(
            f"{verb} VIEW IDENTIFIER({quote(name)}) {options} AS SELECT * FROM {self.view}"
        )

    def _define(self, table: str, version: Version) -> None:
        partitioning = (
            f"PARTITIONED BY ({comma_join((LOAD_COLUMN, *version.partition_by))})"
        )
        definition = f"({version.schema.toDDL()}, {LOAD_COLUMN} INT) USING {version.fmt} {partitioning}"
        checksum = hashlib.sha256(definition.encode()).hexdigest()
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).description == checksum:
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} {definition} COMMENT '{checksum}' LOCATION {quote(self.path)}"
        )

    def _set_partitions(self, table: str, version: Version) -> None:
        """Add and drop only the partitions that differ, so a small write needs few metastore calls."""

        def format_specs(partitions: Iterable[tuple]) -> Iterator[str]:
            for values in partitions:
                pairs = zip(
                    (LOAD_COLUMN, *version.partition_by),
                    ("NULL" if value is None else value for value in values),
                )
                yield f"PARTITION ({comma_join(f'{name} = {value}' for name, value in pairs)})"

        desired = {(folder.load, *folder.partition) for folder in version.folders}
        existing = {
            parse_partition_values(path.split("/"))
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        for batch in batched(existing - desired, PARTITIONS_PER_STATEMENT):
            self.spark.sql(
                f"ALTER TABLE {table} DROP {comma_join(format_specs(batch))}"
            )
        for batch in batched(desired - existing, PARTITIONS_PER_STATEMENT):
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(format_specs(batch))}")
