"""Tables that store rows in ingestion order, partitioned into numbered segments.

Each workbook is decoded by a single task, so its rows are already colocated. Assigning a segment to every few tasks
needs no shuffle, and deleting or replacing a workbook rewrites only its segment, regardless of table size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysheets.sources.table import Table

SEGMENT_BYTES = 256 * 2**20
TASKS_PER_SEGMENT = 4


@dataclass(frozen=True)
class SegmentedTable(Table):
    """A table whose small appends share the latest segment up to `segment_bytes`, so compaction can merge their files."""

    partition_by: tuple[str, ...] = ("segment",)
    segment_bytes: int = SEGMENT_BYTES

    def with_new_segments(self, df: DataFrame, first_segment: int = 0) -> DataFrame:
        """Add the `segment` column for a full load. A retried task may assign a different segment, which is harmless."""
        return df.withColumn(
            "segment",
            F.expr(
                f"int({first_segment:d} + spark_partition_id() DIV {TASKS_PER_SEGMENT})"
            ),
        )

    def with_segment(self, df: DataFrame) -> DataFrame:
        """Add the `segment` column for an append, using the latest segment unless it is full, plus new ones as needed."""
        if not (sizes := self.sizes()):
            return self.with_new_segments(df)
        latest_partition = max(sizes)
        return self.with_new_segments(
            df,
            latest_partition[0] + (sizes[latest_partition].bytes >= self.segment_bytes),
        )
