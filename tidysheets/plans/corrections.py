"""Apply revisions to stored tables incrementally, without a full reload."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import sum_non_null
from tidysheets.functions.text import count_true
from tidysheets.jobs import job
from tidysheets.model import RECORD_KEY, MARKET_KEY, MONTHS, OIL, SILVER_COLUMNS
from tidysheets.operators.combining import aggregate, hint_hash_join, join_lookup
from tidysheets.operators.layers import stored_gold, select_silver_columns, to_silver
from tidysheets.operators.revisions import (
    VERSION_COLUMNS,
    apply_revisions,
    filter_newer_than_stored,
    unkeyed_revisions,
    winning_revisions,
    without_keys,
)
from tidysheets.plans.loads import load_gold_directly, load_silver
from tidysheets.session import run_concurrently, stage, staged
from tidysheets.sources.buckets import BucketedTable
from tidysheets.sources.inputs import read_bronze, read_input
from tidysheets.sources.lake import Lake, MissingSourceIdError, prepare_silver_for_write
from tidysheets.sources.versions import Partition

RowTransform = Callable[[DataFrame], DataFrame]

REVISED_SILVER_COLUMNS = (*SILVER_COLUMNS, "source_id", "revision_id")
REJECTED_REVISIONS = "unkeyed_revisions"

_VOLUME_EXPR = sum_non_null(MONTHS)
_CELL_COUNT_EXPR = count_true(f"{month} IS NOT NULL" for month in MONTHS)


def merge_latest_revisions(
    table: BucketedTable,
    latest_revisions: DataFrame,
    transform: RowTransform = lambda df: df,
) -> set[Partition]:
    """Replace all rows of each revised key unless a newer revision is stored. Return the partitions the keys map to.

    `latest_revisions` has one row per key, and `transform` converts it to the table's schema. The table tracks the
    version of each key, so merges are idempotent and order-independent. Only buckets containing the incoming keys are
    read, and only those that change are rewritten.
    """
    if not table.facts().get("has_sources", True):
        raise MissingSourceIdError(
            f"{table.path} cannot take revisions, as it has rows without a source_id"
        )
    base_version = table.version()
    latest_revisions = table.with_bucket(latest_revisions)
    if not base_version:
        table.replace(
            transform(
                table.clustered(latest_revisions, like=transform(latest_revisions))
            ),
            has_revisions=True,
        )
        return set(table.sizes())
    target_partitions = table.partitions_of(latest_revisions)
    with staged(
        filter_newer_than_stored(latest_revisions, table.read(target_partitions))
    ) as newer_revisions:
        if changed_partitions := table.partitions_of(newer_revisions):
            existing = table.read(changed_partitions)
            updates = transform(newer_revisions)
            keys = newer_revisions.select(*RECORD_KEY)
            merged = without_keys(
                existing, hint_hash_join(keys) if table.task_rows else keys
            ).unionByName(updates)
            table.overwrite(
                table.clustered(merged, like=existing.unionByName(updates)),
                changed_partitions,
                base_version,
                has_revisions=True,
            )
    return target_partitions


def upsert(
    revisions: DataFrame,
    lake: Lake,
    table: BucketedTable,
    transform: RowTransform = lambda df: df,
) -> None:
    """Merge revisions into a silver or gold table, and quarantine those without a key under `rejected/`."""
    run_concurrently(
        lake.spark,
        lambda: merge_latest_revisions(
            table, select_silver_columns(winning_revisions(revisions)), transform
        ),
        lambda: lake.table("rejected", REJECTED_REVISIONS).add_unseen(
            unkeyed_revisions(revisions), ["revision_id"]
        ),
    )


def upsert_gold(revisions: DataFrame, lake: Lake) -> None:
    """Merge revisions into the oil gold table. Upserted rows are timestamped with the merge time."""
    upsert(revisions, lake, lake.gold(OIL), stored_gold)


@job
def gold_upsert_revisions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load oil gold from bronze, upsert the revisions and return the stored table.

    The twelve months of a key's latest revision, including null months, replace all of the key's rows, or are
    inserted if the key is new. `revision_id` is null for rows that were never revised.
    """
    lake = Lake(spark, out)
    load_gold_directly(read_bronze(spark, data_dir, OIL), lake, OIL)
    upsert_gold(read_input(spark, data_dir, "oil_revisions"), lake)
    return lake.scan_gold(OIL).select(
        "source_id", *MARKET_KEY, "volume", "year_month", "year", "revision_id"
    )


def backfill_year(
    bronze: DataFrame, revisions: DataFrame, lake: Lake, year: int
) -> None:
    """Rebuild one year of the oil silver table from bronze and its revisions, leaving other partitions untouched."""
    year_prefilter = f"ano > {year - 1:d} AND ano < {year + 1:d}"
    rows = apply_revisions(
        bronze.filter(year_prefilter), revisions.filter(year_prefilter)
    ).filter(f"year = {year:d}")
    silver = lake.silver(OIL)
    base_version = silver.version()
    stale_partitions = {
        partition for partition in silver.sizes() if partition[0] == year
    }
    silver.overwrite(
        prepare_silver_for_write(silver, rows),
        stale_partitions,
        base_version,
        has_revisions=True,
    )


@job
def silver_backfill_year(
    spark: SparkSession, data_dir: str, *, out: str | None = None, year: int = 2024
) -> DataFrame:
    """Load oil silver from bronze, backfill one year with its revisions and return the stored table.

    All other years keep their bronze values, even if they have revisions.
    """
    lake = Lake(spark, out)
    bronze = read_bronze(spark, data_dir, OIL)
    load_silver(bronze, lake, OIL)
    backfill_year(bronze, read_input(spark, data_dir, "oil_revisions"), lake, year)
    return lake.scan_silver(OIL).selectExpr(*REVISED_SILVER_COLUMNS)


class StateReport:
    """Incrementally maintained report of oil volume per state and product, before and after revisions.

    A companion ledger table has one row per revised key, with its bronze values and those of its latest revision.
    An update merges revisions into the ledger, then recomputes each total as its bronze value plus the ledger's
    deltas. Both steps are idempotent, and neither re-aggregates unrevised rows. Non-null cells are counted along
    with volumes to distinguish a group with no remaining values from one that sums to zero.
    """

    def __init__(self, lake: Lake):
        self._report = lake.table("reports", "sales_by_uf_product")
        self._ledger = lake.bucketed("reports", "sales_by_uf_product_ledger")

    def build(self, bronze: DataFrame) -> None:
        """Rebuild the report from bronze only and truncate the revision ledger."""
        if self._ledger.exists():
            self._ledger.replace(self._ledger.read(partitions=()))
        totals = aggregate(
            to_silver(bronze),
            MARKET_KEY,
            f"sum({_VOLUME_EXPR}) AS volume_before",
            f"sum({_CELL_COUNT_EXPR}) AS cells_before",
        )
        self._report.replace(
            totals.selectExpr(
                "*",
                "volume_before AS volume_after",
                "0L AS revised_keys",
                "0L AS new_keys",
            )
        )

    def update(self, bronze: DataFrame, revisions: DataFrame) -> None:
        """Apply revisions idempotently; `bronze` supplies the rows they replace."""
        latest_revisions = stage(
            winning_revisions(revisions).selectExpr(
                *RECORD_KEY,
                *VERSION_COLUMNS,
                f"{_VOLUME_EXPR} AS volume",
                f"{_CELL_COUNT_EXPR} AS cells",
            )
        )
        replaced_totals = aggregate(
            join_lookup(
                to_silver(bronze),
                latest_revisions.select(*RECORD_KEY),
                RECORD_KEY,
                "left_semi",
            ),
            RECORD_KEY,
            f"sum({_VOLUME_EXPR}) AS replaced_volume",
            f"sum({_CELL_COUNT_EXPR}) AS replaced_cells",
        )
        merge_latest_revisions(
            self._ledger,
            latest_revisions.join(replaced_totals, list(RECORD_KEY), "left"),
        )

        changes = aggregate(
            self._ledger.read(),
            MARKET_KEY,
            *(
                f"sum({name}) AS {name}"
                for name in ("volume", "replaced_volume", "replaced_cells")
            ),
            "count(*) AS revised_keys",
            "count_if(replaced_cells IS NULL) AS new_keys",
        )
        baseline = self._report.read().select(
            *MARKET_KEY, "volume_before", "cells_before"
        )
        unrevised_volume_expr = "if(cells_before > coalesce(replaced_cells, 0), volume_before - coalesce(replaced_volume, 0D), NULL)"
        self._report.replace(
            baseline.join(changes, list(MARKET_KEY), "full").selectExpr(
                *baseline.columns,
                f"{sum_non_null([unrevised_volume_expr, 'volume'])} AS volume_after",
                "coalesce(revised_keys, 0) AS revised_keys",
                "coalesce(new_keys, 0) AS new_keys",
            )
        )

    def read(self) -> DataFrame:
        """Return the stored report."""
        return self._report.read().select(
            "uf",
            "product",
            "unit",
            "volume_before",
            "volume_after",
            "revised_keys",
            "new_keys",
        )


@job
def state_report_incremental_update(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Build the state and product report from bronze, apply the revisions and return the stored report.

    `revised_keys` counts a group's keys that have a revision, and `new_keys` counts those missing from bronze.
    """
    report = StateReport(Lake(spark, out))
    bronze = read_bronze(spark, data_dir, OIL)
    report.build(bronze)
    report.update(bronze, read_input(spark, data_dir, "oil_revisions"))
    return report.read()
