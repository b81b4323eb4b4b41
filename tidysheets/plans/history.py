"""Revision history and point-in-time views of published volumes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import exceeds_tolerance, sum_non_null
from tidysheets.functions.periods import month_index
from tidysheets.functions.text import array_of, struct_of
from tidysheets.jobs import job
from tidysheets.model import RECORD_KEY, MARKET_KEY, MONTHS, OIL
from tidysheets.operators.combining import aggregate, rebalance_by_year
from tidysheets.operators.layers import HAS_COMPLETE_KEY, to_silver
from tidysheets.operators.ordering import with_lag_lead, with_segments
from tidysheets.operators.revisions import filter_keyed_revisions, get_latest_per_group
from tidysheets.operators.series import unpivot_by_month, filter_dated_rows
from tidysheets.sources.inputs import read_bronze, read_input
from tidysheets.sources.lake import YEAR_PARTITION_COLUMNS, Lake

MONTH_STARTS = (*(date(2025, month, 1) for month in range(8, 13)), date(2026, 1, 1))


def build_volume_history(revisions: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per change to a key's monthly volume, valid from publication until the next change."""
    rows = filter_keyed_revisions(revisions).selectExpr(
        *RECORD_KEY, "published_at", "revision_id", f"{array_of(MONTHS)} AS months"
    )
    deduplicated = with_segments(
        get_latest_per_group(rows, [*RECORD_KEY, "published_at"], "revision_id"),
        RECORD_KEY,
        ["published_at"],
    )
    with_previous = with_lag_lead(
        deduplicated, RECORD_KEY, ["published_at"], previous={"months_before": "months"}
    )
    monthly_rows = with_previous.selectExpr(
        "*", "posexplode(months) AS (place, volume)"
    )
    changes = monthly_rows.filter("NOT volume <=> months_before[place]").selectExpr(
        *RECORD_KEY,
        "place + 1 AS month",
        "published_at AS valid_from",
        "volume",
        "revision_id",
        "segment",
    )
    intervals = with_lag_lead(
        changes,
        [*RECORD_KEY, "month"],
        ["valid_from"],
        following={"valid_to": "valid_from"},
    )
    return intervals.selectExpr(
        *RECORD_KEY, "month", "valid_from", "valid_to", "volume", "revision_id"
    )


@job
def volume_history(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write every published version of each monthly volume with its validity interval, partitioned by year.

    A month that was never reported has no row, and a withdrawn one has a version with a null volume. If a key has
    several revisions with the same timestamp, only the highest id is used. Returns the stored table.
    """
    table = Lake(spark, out).table("history", "oil_volumes", YEAR_PARTITION_COLUMNS)
    table.replace(
        rebalance_by_year(
            build_volume_history(read_input(spark, data_dir, "oil_revisions"))
        )
    )
    return table.read()


@job
def volumes_as_known_on(
    spark: SparkSession, data_dir: str, *, dates: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Return yearly volume per market as of each date, using the revisions received before 00:00 UTC on that date.

    `revised_keys` counts the keys taken from a revision. A single pass finds each key's latest revision for all dates.
    """
    volume_expr = f"{sum_non_null(MONTHS)} AS volume"
    bronze = (
        to_silver(read_bronze(spark, data_dir, OIL))
        .filter(HAS_COMPLETE_KEY)
        .selectExpr(*RECORD_KEY, volume_expr)
    )
    revisions = filter_keyed_revisions(
        read_input(spark, data_dir, "oil_revisions")
    ).selectExpr(*RECORD_KEY, volume_expr, "received_at", "published_at", "revision_id")
    as_of_dates = sorted({day.isoformat() for day in dates})
    latest_revision_exprs = (
        struct_of(
            as_of=f"DATE '{day}'",
            winner=f"max(struct(published_at, revision_id, volume)) FILTER (WHERE received_at < TIMESTAMP_NTZ '{day}')",
        )
        for day in as_of_dates
    )
    snapshots_by_key = aggregate(
        bronze.unionByName(revisions, allowMissingColumns=True),
        RECORD_KEY,
        "bool_or(revision_id IS NULL) AS in_bronze",
        "sum(volume) FILTER (WHERE revision_id IS NULL) AS bronze_volume",
        f"{array_of(latest_revision_exprs)} AS winners",
    )
    return aggregate(
        snapshots_by_key.selectExpr("*", "inline(winners)").filter(
            "in_bronze OR winner IS NOT NULL"
        ),
        ["as_of", *MARKET_KEY, "year"],
        "sum(if(winner IS NULL, bronze_volume, winner.volume)) AS volume",
        "count(winner) AS revised_keys",
    )


@job
def revision_size_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much monthly volumes were later revised, grouped by the month's age at first publication.

    A month is included if at least two distinct revisions report it; its first and last volumes are compared.
    `change_ratio` is the total absolute change divided by the total absolute first volume.
    """

    def version_agg_expr(agg_func: str, month: str) -> str:
        version = struct_of(
            published_at="published_at", revision_id="revision_id", volume=month
        )
        return f"{agg_func}(if({month} IS NULL, NULL, {version})) AS {agg_func}_{month}"

    revisions = filter_dated_rows(
        to_silver(read_input(spark, data_dir, "oil_revisions"))
    )
    versions_by_key = aggregate(
        revisions,
        RECORD_KEY,
        *(
            version_agg_expr(agg_func, month)
            for agg_func in ("min", "max")
            for month in MONTHS
        ),
    )
    revised_months = unpivot_by_month(
        versions_by_key,
        ["product", "unit"],
        earliest=[f"min_{month}" for month in MONTHS],
        latest=[f"max_{month}" for month in MONTHS],
    ).filter("earliest.revision_id != latest.revision_id")
    published_month_expr = month_index(
        "year(earliest.published_at)", "month(earliest.published_at)"
    )
    stats_by_age = aggregate(
        revised_months.selectExpr(
            "*",
            f"{published_month_expr} - {month_index('year', 'month')} AS age_months",
        ),
        ["product", "unit", "age_months"],
        "count(*) AS figures",
        f"count_if({exceeds_tolerance('earliest.volume', 'latest.volume')}) AS corrected",
        "sum(abs(earliest.volume)) AS first_volume",
        "sum(abs(latest.volume - earliest.volume)) AS absolute_change",
    )
    return stats_by_age.selectExpr(
        "*", "try_divide(absolute_change, first_volume) AS change_ratio"
    )
