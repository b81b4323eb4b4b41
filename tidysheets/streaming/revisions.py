"""Apply revisions as they arrive. An older revision that arrives late never overwrites a newer one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidysheets.functions.periods import is_four_digit_year
from tidysheets.jobs import job
from tidysheets.model import MARKET_KEY, OIL
from tidysheets.operators.revisions import winning_revisions
from tidysheets.operators.series import aggregate_monthly_totals
from tidysheets.plans.corrections import (
    REJECTED_REVISIONS,
    REVISED_SILVER_COLUMNS,
    merge_latest_revisions,
    upsert,
)
from tidysheets.plans.loads import load_silver
from tidysheets.sources.inputs import read_bronze
from tidysheets.sources.lake import Lake
from tidysheets.sources.table import Table
from tidysheets.streaming.feeds import compact_periodically, replay_input, start_query


def prepare_silver(bronze: DataFrame, lake: Lake) -> None:
    """Create the oil silver table from bronze if it does not exist."""
    if not lake.silver(OIL).exists():
        load_silver(bronze, lake, OIL)


def follow_into_silver(
    revisions: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each batch into oil silver and records revisions without a key under `rejected/`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(batch_df, lake, lake.silver(OIL))
        compact_periodically(batch_id, lake.table("rejected", REJECTED_REVISIONS))

    return start_query(revisions, process_batch, lake, "silver_revisions", interval)


@job
def stream_upsert_revisions(
    spark: SparkSession, data_dir: str, *, out: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Load oil silver from bronze, stream revisions into it, restarting between deliveries, and return the stored table.

    Each revised key ends up with one row, from its latest revision. `revision_id` is null for unrevised rows.
    """
    lake = Lake(spark, out)
    prepare_silver(read_bronze(spark, data_dir, OIL), lake)
    replay_input(
        data_dir,
        "oil_revisions",
        lake,
        lambda stream: follow_into_silver(stream, lake),
        deliveries,
    )
    return lake.scan_silver(OIL).selectExpr(*REVISED_SILVER_COLUMNS)


def _get_totals_table(lake: Lake) -> Table:
    return lake.table("reports", "revised_monthly_totals", ("year", "bucket"))


def follow_state_totals(
    revisions: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the latest revision per key and their monthly totals per market.

    The latest revisions are bucketed by market, and the totals mirror those buckets as they split. Totals for affected
    buckets are recomputed from the latest revisions, so superseded values leave no floating-point error. Months with
    no volume are stored with 0 sources.
    """
    latest_table = lake.bucketed("state", "winning_revisions", MARKET_KEY)
    totals_table = _get_totals_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = merge_latest_revisions(
            latest_table, winning_revisions(batch_df).filter(is_four_digit_year("year"))
        )
        base_version = totals_table.version()
        stale_partitions = affected_partitions | (
            latest_table.sizes().keys() ^ totals_table.sizes().keys()
        )
        totals_table.overwrite(
            aggregate_monthly_totals(
                latest_table.read(stale_partitions), [*MARKET_KEY, "bucket"]
            ),
            stale_partitions,
            base_version,
        )

    return start_query(revisions, process_batch, lake, "state_totals", interval)


def read_state_totals(lake: Lake) -> DataFrame:
    """Return the current monthly totals, excluding months with no volume."""
    return (
        _get_totals_table(lake)
        .read()
        .filter("sources > 0")
        .select(*MARKET_KEY, "year_month", "volume", "sources")
    )


@job
def stream_state_totals(
    spark: SparkSession, data_dir: str, *, out: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Stream revisions into monthly totals per state and product, restarting between deliveries.

    Only the latest revision per key counts. Superseded values are retracted even if the new value for that month is null.
    """
    lake = Lake(spark, out)
    replay_input(
        data_dir,
        "oil_revisions",
        lake,
        lambda stream: follow_state_totals(stream, lake),
        deliveries,
    )
    return read_state_totals(lake)
