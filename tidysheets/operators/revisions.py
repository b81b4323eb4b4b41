"""Resolve and apply revisions. A revision replaces all data for a key, and the latest one per key takes precedence.

Revisions are ordered by `published_at`, then `revision_id`; arrival order is ignored. The latest is selected with
an aggregate that is partially computed before the shuffle, so a key may have any number of revisions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidysheets.functions.text import comma_join
from tidysheets.model import RECORD_KEY
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.layers import HAS_COMPLETE_KEY, to_silver, with_key

VERSION_COLUMNS = ("published_at", "revision_id")
VERSION = f"struct({comma_join(VERSION_COLUMNS)})"


def filter_keyed_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the revisions with a complete key, in the silver schema and without deduplicating."""
    return to_silver(revisions_df).filter(HAS_COMPLETE_KEY)


def unkeyed_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the distinct revisions that cannot be applied because their key is incomplete, in their original form."""
    return (
        with_key(revisions_df)
        .filter(f"NOT {HAS_COMPLETE_KEY}")
        .selectExpr(*revisions_df.columns)
        .distinct()
    )


def get_latest_per_group(
    df: DataFrame, group_cols: Sequence[str], version_expr: str = VERSION
) -> DataFrame:
    """Return the row with the highest `version_expr` in each group."""
    value_cols = comma_join(name for name in df.columns if name not in group_cols)
    latest_df = aggregate(
        df, group_cols, f"max_by(struct({value_cols}), {version_expr}) AS _newest"
    )
    return latest_df.selectExpr(
        *(name if name in group_cols else f"_newest.{name}" for name in df.columns)
    )


def winning_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision for each key, with the same columns as `to_unrevised_silver`."""
    return get_latest_per_group(
        filter_keyed_revisions(revisions_df).drop("received_at"), RECORD_KEY
    )


def to_unrevised_silver(bronze_df: DataFrame) -> DataFrame:
    """Convert bronze rows to the silver schema, with null `revision_id` and `published_at`."""
    null_version_exprs = (
        "CAST(NULL AS BIGINT) AS revision_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS published_at",
    )
    return to_silver(bronze_df).selectExpr("*", *null_version_exprs)


def filter_newer_than_stored(latest_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the revisions in `latest_df` whose key has no revision in `stored_df`, or only an older one."""
    applied_df = aggregate(
        stored_df.filter("revision_id IS NOT NULL"),
        RECORD_KEY,
        f"max({VERSION}) AS _applied",
    )
    return (
        latest_df.join(applied_df, list(RECORD_KEY), "left")
        .filter(f"_applied IS NULL OR {VERSION} > _applied")
        .drop("_applied")
    )


def without_keys(df: DataFrame, replacing: DataFrame) -> DataFrame:
    """Anti-join `df` on the record key against `replacing`, which must have one row per key."""
    return join_lookup(df, replacing.select(*RECORD_KEY), RECORD_KEY, "left_anti")


def apply_revisions(bronze_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision for each key plus all bronze rows of unrevised keys, in the silver schema."""
    latest_df = winning_revisions(revisions_df)
    return without_keys(to_unrevised_silver(bronze_df), latest_df).unionByName(
        latest_df
    )
