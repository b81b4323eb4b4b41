"""Consistency checks across bronze rows: duplicate keys, copied volumes and cross-dataset reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import sum_non_null
from tidysheets.functions.text import array_of, count_true, quote
from tidysheets.jobs import job
from tidysheets.model import (
    CUBIC_METRES,
    DIESEL_AGGREGATE,
    RECORD_KEY,
    MEASURES,
    MONTH_MEASURES,
    MONTHS,
)
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.layers import HAS_COMPLETE_KEY, to_silver, with_key
from tidysheets.operators.repair import IS_DIESEL
from tidysheets.operators.series import filter_dated_rows, find_monthly_mismatches
from tidysheets.sources.inputs import read_combined_bronze


@job
def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in bronze and whether their rows conflict.

    Loads do not deduplicate keys, so `volume` is the total that reports count for the key. `versions` is the number
    of distinct sets of measures, 1 for exact duplicates.
    """
    key_cols = ["dataset", *RECORD_KEY]
    rows = with_key(read_combined_bronze(spark, data_dir)).filter(HAS_COMPLETE_KEY)
    versions = aggregate(rows, [*key_cols, *MEASURES], "count(*) AS copies")
    key_stats = aggregate(
        versions,
        key_cols,
        "sum(copies) AS row_count",
        "count(*) AS versions",
        f"sum(copies * {sum_non_null(MONTH_MEASURES)}) AS volume",
    )
    return key_stats.filter("row_count > 1")


@job
def copied_months_report(
    spark: SparkSession, data_dir: str, *, min_months: int = 6
) -> DataFrame:
    """Report rows with identical monthly volumes under different keys, a sign of copy-paste or double reporting.

    Only rows with at least `min_months` positive months are compared, as sparse rows match by chance. Each key is
    listed once with its group size instead of pairwise, so the output stays linear in the size of the group.
    """
    has_min_months = (
        f"{count_true(f'{month} > 0' for month in MONTH_MEASURES)} >= {min_months:d}"
    )
    rows = with_key(read_combined_bronze(spark, data_dir)).filter(
        f"{HAS_COMPLETE_KEY} AND {has_min_months}"
    )
    distinct_rows = rows.selectExpr(
        "dataset", *RECORD_KEY, f"{array_of(MONTH_MEASURES)} AS volumes"
    ).distinct()
    group_cols = ["dataset", "volumes"]
    groups = aggregate(
        distinct_rows,
        group_cols,
        "count(*) AS key_count",
        "count(DISTINCT source_id) AS source_count",
    )
    return join_lookup(
        distinct_rows, groups.filter("key_count > 1"), group_cols
    ).selectExpr(
        "dataset",
        *RECORD_KEY,
        *(f"volumes[{idx}] AS {month}" for idx, month in enumerate(MONTHS)),
        "key_count",
        "source_count",
    )


@job
def diesel_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a source's diesel types do not sum to the diesel aggregate in its oil sheet.

    `status` is `mismatch` if both datasets have a value and they differ, otherwise `only_oil` or `only_diesel`.
    """
    group_cols = ["source_id", "uf"]
    rows = filter_dated_rows(to_silver(read_combined_bronze(spark, data_dir))).filter(
        f"unit = {quote(CUBIC_METRES)} AND ({IS_DIESEL} OR product = {quote(DIESEL_AGGREGATE)})"
    )
    return find_monthly_mismatches(rows, group_cols, IS_DIESEL).selectExpr(
        *group_cols,
        "year_month",
        "left_volume AS oil_volume",
        "right_volume AS types_volume",
        "if(right_volume IS NULL, 'only_oil', if(left_volume IS NULL, 'only_diesel', 'mismatch')) AS status",
    )
