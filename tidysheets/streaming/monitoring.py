"""Monitor the revision stream with daily data quality counts and alerts on restated years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidysheets.functions.measures import any_negative, exceeds_tolerance, is_balanced
from tidysheets.jobs import job
from tidysheets.model import RECORD_KEY, MEASURES, MONTHS, OIL, SERIES_KEY
from tidysheets.operators.combining import aggregate
from tidysheets.operators.layers import HAS_COMPLETE_KEY, to_silver, with_key
from tidysheets.operators.revisions import filter_keyed_revisions
from tidysheets.operators.series import unpivot_by_month, aggregate_yearly_values
from tidysheets.sources.buckets import BucketedTable
from tidysheets.sources.inputs import read_bronze
from tidysheets.sources.lake import Lake
from tidysheets.sources.table import Table, TableNotReadyError
from tidysheets.streaming.feeds import compact_periodically, replay_input, start_query

LATE_AFTER_HOURS = 48

QUALITY_CHECKS = {
    "late": f"received_at > published_at + INTERVAL {LATE_AFTER_HOURS} HOURS",
    "unkeyed": f"NOT {HAS_COMPLETE_KEY}",
    "unbalanced": f"NOT {is_balanced()}",
    "negative": any_negative(MEASURES),
}
DAILY_COUNT_COLUMNS = ("revisions", "sources", *QUALITY_CHECKS)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row only in the batch where it first arrives.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a very frequent row does not
    skew one task. A row is new if its first-seen and last-seen batch timestamps are equal.
    """
    flagged_df = aggregate(
        stream.selectExpr("*", "now() AS seen_at"),
        stream.columns,
        "min(seen_at) = max(seen_at) AS is_new",
    )
    return flagged_df.filter("is_new").drop("is_new")


def _get_daily_quality_table(lake: Lake) -> Table:
    return lake.table("reports", "daily_revision_quality")


def follow_daily_quality(
    revisions: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the `DAILY_COUNT_COLUMNS` per publication date.

    Each revision produces two events: one for the revision itself and one for its source publishing on that date.
    Events are deduplicated in streaming state, so a batch only increments the counts. Each date stores the last
    batch ID applied to it, which makes retries idempotent.
    """
    bitmask_expr = " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(QUALITY_CHECKS.values())
    )
    events_df = with_key(revisions).selectExpr(
        "CAST(published_at AS DATE) AS day",
        f"stack(2, true, revision_id, {bitmask_expr}, false, source_id, 0) AS (is_revision, id, problems)",
    )
    table = _get_daily_quality_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts_df = aggregate(
            batch_df,
            ["day"],
            "count_if(is_revision) AS revisions",
            "count_if(NOT is_revision) AS sources",
            *(
                f"sum(bit_get(problems, {bit})) AS {name}"
                for bit, name in enumerate(QUALITY_CHECKS)
            ),
            f"{batch_id:d}L AS batch",
        )
        if not table.exists():
            table.replace(daily_counts_df.hint("rebalance"))
            return
        is_new_batch = "coalesce(stored.batch < new.batch, stored.batch IS NULL)"
        updated_df = (
            table.read()
            .alias("stored")
            .join(daily_counts_df.alias("new"), "day", "full")
            .selectExpr(
                "day",
                *(
                    f"coalesce(stored.{name}, 0) + if({is_new_batch}, new.{name}, 0) AS {name}"
                    for name in DAILY_COUNT_COLUMNS
                ),
                "greatest(stored.batch, new.batch) AS batch",
            )
        )
        table.replace(updated_df.hint("rebalance"))

    return start_query(
        deduplicate_stream(events_df), process_batch, lake, "daily_quality", interval
    )


def read_daily_quality(lake: Lake) -> DataFrame:
    """Return the current daily data quality counts."""
    return _get_daily_quality_table(lake).read().drop("batch")


@job
def stream_daily_quality(
    spark: SparkSession, data_dir: str, *, out: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Stream revisions, restarting between deliveries, and count quality check failures per publication date.

    A revision is `late` if it arrived more than 48 hours after publication, and is still counted under its publication
    date. It may also be `unkeyed`, `unbalanced` or `negative`. Duplicate revisions are counted once.
    """
    lake = Lake(spark, out)
    replay_input(
        data_dir,
        "oil_revisions",
        lake,
        lambda stream: follow_daily_quality(stream, lake),
        deliveries,
    )
    return read_daily_quality(lake)


def _get_baseline_table(lake: Lake) -> BucketedTable:
    return lake.bucketed("state", "published_values")


def _get_alerts_table(lake: Lake) -> BucketedTable:
    return lake.bucketed("reports", "restatement_alerts", within=())


def prepare_baseline(bronze: DataFrame, lake: Lake) -> None:
    """Create the baseline of bronze values per key if it does not exist, so batches need not re-aggregate bronze."""
    baseline = _get_baseline_table(lake)
    if not baseline.exists():
        baseline.replace(
            baseline.clustered(
                baseline.with_new_buckets(
                    aggregate_yearly_values(to_silver(bronze), SERIES_KEY)
                )
            )
        )


def restatements(revisions: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the months where a revision to a closed year nulls a baseline value or changes it beyond the tolerance."""
    closed_year_df = filter_keyed_revisions(revisions).filter(
        "year < year(published_at)"
    )
    deduplicated_df = closed_year_df.selectExpr(
        "revision_id", *RECORD_KEY, *MONTHS
    ).distinct()
    joined_df = deduplicated_df.join(
        baseline.selectExpr(
            *RECORD_KEY, *(f"{month} AS old_{month}" for month in MONTHS)
        ),
        list(RECORD_KEY),
    )
    monthly_df = unpivot_by_month(
        joined_df,
        ["revision_id", *SERIES_KEY],
        old_volume=[f"old_{month}" for month in MONTHS],
        new_volume=MONTHS,
    )
    changed_df = monthly_df.filter(
        f"old_volume IS NOT NULL AND (new_volume IS NULL OR {exceeds_tolerance('old_volume', 'new_volume')})"
    )
    return changed_df.select(
        "revision_id", "year_month", *SERIES_KEY, "old_volume", "new_volume"
    )


def follow_restatements(
    revisions: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that idempotently appends restatement alerts to a table. Call `prepare_baseline` first.

    The baseline and alerts tables are bucketed by series, so each batch reads only the buckets it affects.
    """
    baseline = _get_baseline_table(lake)
    alerts = _get_alerts_table(lake)
    if not baseline.exists():
        raise TableNotReadyError(f"No baseline has been prepared at {baseline.path}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = baseline.partitions_of(
            baseline.with_bucket(filter_keyed_revisions(batch_df))
        )
        alerts.add_unseen(
            restatements(batch_df, baseline.read(affected_partitions)),
            ["revision_id", "year_month"],
        )
        compact_periodically(batch_id, alerts)

    return start_query(revisions, process_batch, lake, "restatements", interval)


def read_alerts(lake: Lake) -> DataFrame:
    """Return all stored restatement alerts."""
    return _get_alerts_table(lake).read().drop("bucket")


@job
def stream_restatement_alerts(
    spark: SparkSession, data_dir: str, *, out: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Stream revisions, restarting between deliveries, and alert on every change to a closed year in bronze.

    A year is closed if it ended before the revision was published. Late and superseded revisions also trigger alerts;
    new keys and months missing from bronze do not.
    """
    lake = Lake(spark, out)
    prepare_baseline(read_bronze(spark, data_dir, OIL), lake)
    replay_input(
        data_dir,
        "oil_revisions",
        lake,
        lambda stream: follow_restatements(stream, lake),
        deliveries,
    )
    return read_alerts(lake)
