"""Bucketed tables for merges and key lookups, partitioned by year and then by key hash.

A year's buckets are the leaves of a binary tree over the hash bits, as in extendible hashing (Fagin et al., 1979).
Bucket 1 is the root and covers all keys; bucket `n` splits into `2n` and `2n + 1` when it grows too large. The
directory names therefore determine each key's bucket, a small year stays in a single bucket, and a merge or lookup
reads a bounded amount of data per key and year, regardless of table size.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysheets.functions.text import comma_join
from tidysheets.model import SERIES_KEY
from tidysheets.operators.combining import (
    aggregate,
    count_with_heavy_hitters,
    join_lookup,
    number_duplicates,
)
from tidysheets.session import staged
from tidysheets.sources.table import ConcurrentWriteError, Table
from tidysheets.sources.versions import Partition, PartitionSize, Version

BUCKET_BYTES = 512 * 2**20
MAX_DEPTH = 16

# Target fill factor of a bucket after a split or a full load.
MAX_FILL = 0.75

# Duplicate rows are written by the same task as long as they make up less than roughly this fraction of it.
MAX_DUPLICATE_SHARE = 0.125

# Parquet tries several candidate Bloom filter sizes, each half the previous one, and keeps the smallest sufficient one.
BLOOM_FILTER_BYTES = 2**18
BLOOM_FILTER_SIZES = 9

# The partition values that precede the bucket: a single year, or empty if the table is not partitioned by year.
YearPartition = tuple[int | None, ...]


@dataclass(frozen=True)
class BucketedTable(Table):
    """A hash-bucketed table that splits any bucket exceeding `bucket_bytes` after a write.

    A full load creates `buckets` buckets per year, rounded up to a power of two; if unset, the count is derived from
    the year's share of the input. Columns in `bloom_by` get Bloom filters. `task_rows` is an approximate row limit per
    write task, for tables that compress so well that their size on disk underestimates the cost of sorting.
    """

    partition_by: tuple[str, ...] = ("year", "bucket")
    bucket_by: tuple[str, ...] = SERIES_KEY
    buckets: int | None = None
    bucket_bytes: int = BUCKET_BYTES
    bloom_by: tuple[str, ...] = ()
    task_rows: int | None = None

    def with_new_buckets(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` column for a full load."""
        if self.buckets:
            return df.selectExpr(
                "*", f"{self._node(_depth_for_buckets(self.buckets))} AS bucket"
            )
        num_buckets = _input_bytes(df) / (self.bucket_bytes * MAX_FILL)
        counts = (
            aggregate(df, self.partition_by[:-1], "count(*) AS row_count").collect()
            if num_buckets > 1
            else []
        )
        buckets_per_row = num_buckets / max(sum(row.row_count for row in counts), 1)
        return self._by_year(
            df,
            {
                row[:-1]: self._node(
                    _depth_for_buckets(buckets_per_row * row.row_count)
                )
                for row in counts
            },
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` column according to the table's current bucket layout."""
        return (
            self._in_leaves(df, _get_ancestor_nodes(sizes))
            if (sizes := self.sizes())
            else self.with_new_buckets(df)
        )

    def gathered(
        self, df: DataFrame, like: DataFrame | None = None, copies: int = 1
    ) -> DataFrame:
        """Repartition for writing, by key range if the rows exceed `task_rows`. Skewed keys or rows span several tasks."""
        if not self.task_rows:
            return super().gathered(df)
        like = df if like is None else like
        max_duplicates = math.ceil(self.task_rows / copies * MAX_DUPLICATE_SHARE)
        row_count, heavy_hitters = count_with_heavy_hitters(
            like, _content_hash(like), max_duplicates
        )
        if (num_tasks := math.ceil(row_count * copies / self.task_rows)) <= 1:
            return super().gathered(df)
        range_cols = (
            *self.partition_by,
            *self.bucket_by,
            row_hash := _content_hash(df),
        )
        if not heavy_hitters:
            return df.repartitionByRange(num_tasks, *range_cols)
        salted_df = number_duplicates(
            df.filter(is_heavy_hitter := row_hash.isin(heavy_hitters)),
            max_duplicates,
            num_tasks,
        )
        combined_df = df.filter(~is_heavy_hitter).unionByName(
            salted_df, allowMissingColumns=True
        )
        return combined_df.repartitionByRange(num_tasks, *range_cols, "_copy").drop(
            "_copy"
        )

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Sort by key within partitions, so page statistics let a key lookup skip nearly all pages."""
        return df.sortWithinPartitions(*self.partition_by, *self.bucket_by)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows from all years whose `bucket_by` columns match `keys_df`, reading only the relevant buckets."""
        keys_df = keys_df.select(*self.bucket_by)
        deepest_nodes = keys_df.selectExpr(self._node(MAX_DEPTH)).distinct().collect()
        buckets = {
            node >> shift for (node,) in deepest_nodes for shift in range(MAX_DEPTH + 1)
        }
        return self.matching(
            keys_df,
            {partition for partition in self.sizes() if partition[-1] in buckets},
        )

    def add_unseen(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows with new keys, reading only the partitions of `df`. `key_cols` must determine year and bucket."""
        if not (base := self.version()):
            self.append(self.clustered(self.with_bucket(df)))
            return
        with staged(self.with_bucket(df)) as bucketed_df:
            existing_keys_df = self.read(self.partitions_of(bucketed_df)).select(
                *key_cols
            )
            self.append(
                self.clustered(
                    join_lookup(bucketed_df, existing_keys_df, key_cols, "left_anti")
                ),
                base=base,
            )

    def publish(self, draft: Version) -> None:
        super().publish(draft)
        # The write is already committed. If the split conflicts, the other writer will find the same oversized buckets.
        with suppress(ConcurrentWriteError):
            self._split_large(draft)

    def _split_large(self, base: Version) -> None:
        sizes = base.sizes()
        while oversized := {
            part
            for part, size in sizes.items()
            if size.bytes > self.bucket_bytes and part[-1] < 2**MAX_DEPTH
        }:
            split_nodes = (
                _get_ancestor_nodes(oversized)
                | oversized
                | self._overfull_nodes(oversized, sizes)
            )
            self.rearrange(
                self.clustered(self._in_leaves(self.read(oversized), split_nodes)),
                oversized,
                base,
            )
            base = self.version()
            sizes = base.sizes()

    def _overfull_nodes(
        self, oversized: set[Partition], sizes: dict[Partition, PartitionSize]
    ) -> set[Partition]:
        """Return the descendants of these buckets that would still be too large, estimated from their row counts.

        This usually makes one rewrite enough, however much data was added. A single oversized key ends up at
        `MAX_DEPTH`, where it is not split further, while neighbouring keys end up in normal-sized buckets.
        """
        year_cols = self.partition_by[:-1]
        deepest_df = self.read(oversized).selectExpr(
            *self.partition_by, f"{self._node(MAX_DEPTH)} AS finest"
        )
        with staged(
            aggregate(deepest_df, deepest_df.columns, "count(*) AS row_count")
        ) as counts_df:
            bytes_per_row = (
                sum(sizes[part].bytes for part in oversized)
                / counts_df.selectExpr("sum(row_count)").first()[0]
            )
            levels_df = counts_df.selectExpr(
                "*", f"explode(sequence(1, {MAX_DEPTH})) AS levels"
            )
            nodes_df = levels_df.selectExpr(
                "*", "shiftright(finest, levels) AS node"
            ).filter("node > bucket")
            estimates_df = aggregate(
                nodes_df,
                [*year_cols, "node"],
                f"sum(row_count) * {bytes_per_row}D AS bytes",
            )
            return {
                row[:-1]
                for row in estimates_df.filter(
                    f"bytes > {self.bucket_bytes * MAX_FILL}D"
                ).collect()
            }

    def _node(self, depth: int) -> str:
        hash_prefix = f"CAST(shiftrightunsigned(xxhash64({comma_join(self.bucket_by)}), {64 - depth}) AS INT)"
        return f"({2**depth} + {hash_prefix})" if depth else "1"

    def _leaf(self, split_nodes: Collection[int]) -> str:
        """Build a SQL expression for a key's leaf: the first node on its path from the root not in `split_nodes`.

        The hash directory stores one byte per node at the deepest level: the number of levels up to that node's leaf.
        """
        max_depth = max(split_nodes).bit_length()
        directory = [0]
        for depth in range(max_depth):
            level = enumerate(directory, start=2**depth)
            directory = [
                0 if node in split_nodes else shift + 1
                for node, shift in level
                for _ in range(2)
            ]
        entry_expr = f"substring(X'{bytes(directory).hex()}', {self._node(max_depth)} - {2**max_depth - 1}, 1)"
        return (
            f"shiftright({self._node(max_depth)}, ascii(CAST({entry_expr} AS STRING)))"
        )

    def _in_leaves(self, df: DataFrame, split_nodes: Iterable[Partition]) -> DataFrame:
        nodes_by_year = defaultdict(set)
        for node in split_nodes:
            nodes_by_year[node[:-1]].add(node[-1])
        return self._by_year(
            df, {year: self._leaf(nodes) for year, nodes in nodes_by_year.items()}
        )

    def _by_year(
        self, df: DataFrame, bucket_exprs: dict[YearPartition, str]
    ) -> DataFrame:
        """Set each row's `bucket` using the expression for its year. Years without one default to bucket 1."""
        cases = []
        for year, bucket_expr in bucket_exprs.items():
            values = ("NULL" if value is None else value for value in year)
            condition = " AND ".join(
                f"{name} <=> {value}" for name, value in zip(self.partition_by, values)
            )
            cases += (
                [f"WHEN {condition or 'true'} THEN {bucket_expr}"]
                if bucket_expr != self._node(0)
                else []
            )
        return df.withColumn(
            "bucket", F.expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")
        )

    def _write_options(self) -> dict[str, object]:
        """Return Bloom filter options. Parquet writes one only if a column outgrows its dictionary, which also filters."""
        settings = {"adaptive.enabled": True, "max.bytes": BLOOM_FILTER_BYTES}
        for name in self.bloom_by:
            settings |= {
                f"enabled#{name}": True,
                f"candidates.number#{name}": BLOOM_FILTER_SIZES,
            }
        return {f"parquet.bloom.filter.{key}": value for key, value in settings.items()}


def _content_hash(df: DataFrame) -> Column:
    """Hash all columns except `bucket`, so a row has the same hash before and after bucketing."""
    return F.xxhash64(*(f"`{name}`" for name in sorted(df.columns) if name != "bucket"))


def _depth_for_buckets(buckets: float) -> int:
    return min(math.ceil(math.log2(max(buckets, 1))), MAX_DEPTH)


def _get_ancestor_nodes(partitions: Iterable[Partition]) -> set[Partition]:
    """Return all ancestor nodes of these buckets, each prefixed with its year."""
    return {
        (*year, bucket >> shift)
        for *year, bucket in partitions
        for shift in range(1, bucket.bit_length())
    }


def _input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`, which Spark already knows from file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        int(str(leaf.stats().sizeInBytes()))
        for leaf in relations
        if leaf.nodeName() == "LogicalRelation"
    )
