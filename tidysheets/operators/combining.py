"""Unions, aggregations, joins and shuffles that tolerate heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysheets.functions.text import comma_join

# Sample occurrences needed to flag a heavy hitter. A value with twice the threshold row count is almost never missed.
SAMPLE_HITS = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the given columns and apply aggregations written as SQL expression strings."""
    return df.groupBy(*group_by).agg(*map(F.expr, agg_exprs))


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` with few rows per key, using null-safe equality.

    A lookup is usually an aggregate that is already partitioned by its keys, and adaptive query execution only
    splits a skewed partition when both sides come directly from a shuffle. The null-safe condition forces a
    separate shuffle of the lookup, so a hot key is spread across many tasks. There is no broadcast hint because
    lookups grow with the data; Spark broadcasts one only if it is small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffled hash join on a stored `lookup`, to avoid sorting the much larger streamed side of the join.

    Spark still broadcasts the lookup if it is small enough. Otherwise each task builds a hash table of its partition.
    """
    broadcast_threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return lookup if size_bytes <= broadcast_threshold else lookup.hint("shuffle_hash")


def count_with_heavy_hitters(
    df: DataFrame, value: Column, least: int
) -> tuple[int, list]:
    """Return the exact row count and the values estimated, by sampling, to occur in `least` or more rows."""
    min_hits = min(SAMPLE_HITS, least)
    sampled = df.select(F.when(F.rand(0) < min_hits / least, value).alias("value"))
    counts = aggregate(sampled, ["value"], "count(*) AS row_count")
    heavy_hitters = f"collect_list(value) FILTER (WHERE row_count >= {min_hits:d})"
    return tuple(
        counts.selectExpr("coalesce(sum(row_count), 0)", heavy_hitters).first()
    )


def number_duplicates(df: DataFrame, block: int, tasks: int) -> DataFrame:
    """Add `_copy`, a zero-based index among identical rows. Intended for a few rows with very many duplicates.

    Duplicates are counted and then regenerated in blocks, so no task has to hold them all. The numbering is
    independent of input order and deterministic across task retries.
    """
    # Group floating-point columns as strings, because grouping by the numeric value normalizes -0.0 to 0.0.
    float_dtypes = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    stringified = df.withColumns(
        {name: F.col(name).cast("string") for name in float_dtypes}
    )
    counts = aggregate(stringified, df.columns, "count(*) AS _copies")
    counts = counts.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in float_dtypes.items()}
    )
    blocks = counts.selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {block:d}L)) AS _first"
    ).repartition(tasks)
    numbered = blocks.selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + {block:d}, _copies) - 1)) AS _copy",
    )
    return numbered.drop("_copies", "_first")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a one-based row number in `position`.

    Spark applies the limit in every task before the shuffle, so a large group is never sent whole to one partition.
    """
    position_expr = f"row_number() OVER (PARTITION BY {comma_join(group_by)} ORDER BY {order}) AS position"
    return df.selectExpr("*", position_expr).filter(f"position <= {limit:d}")


def rebalance_by_year(df: DataFrame) -> DataFrame:
    """Rebalance partitions by year, so that a partitioned write produces a few large files per year.

    Unlike `repartition`, rebalancing splits a year that is too large for one task. Apply it to wide rows,
    before they are unpivoted; rows read from a table that is partitioned by year do not need it.
    """
    return df.hint("rebalance", "year")
