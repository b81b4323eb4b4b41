"""Diff gold table versions, to review a draft before publishing it or a write before rolling it back."""

from pyspark.sql import DataFrame, SparkSession

from tidysheets.functions.measures import exceeds_tolerance
from tidysheets.jobs import job
from tidysheets.model import RECORD_KEY, OIL
from tidysheets.operators.combining import aggregate, union_all
from tidysheets.plans.corrections import upsert_gold
from tidysheets.plans.loads import load_gold_directly
from tidysheets.sources.inputs import read_bronze, read_input
from tidysheets.sources.lake import Lake
from tidysheets.sources.table import Table
from tidysheets.sources.versions import Version

MONTHLY_KEY = (*RECORD_KEY, "month")


class NoEarlierVersionError(LookupError):
    """Raised when a table was written only once, or has been rolled back or expired since its last write."""


def diff_gold_versions(
    gold_table: Table, old_version: Version, new_version: Version
) -> DataFrame:
    """Return each key and month whose volume or row count differs between two versions of a gold table.

    `change` is `added` or `removed` if only one version has rows for it, and `changed` otherwise. Key comparison is
    null-safe, and load timestamps and lineage are ignored. Partitions shared by both versions are skipped, so the
    cost scales with the size of the write rather than the size of the table.
    """
    changed_partitions = {
        folder.partition
        for folder in set(old_version.folders) ^ set(new_version.folders)
    }
    versions = {"old": old_version, "new": new_version}
    combined_df = union_all(
        gold_table.read(changed_partitions, version).selectExpr(
            *MONTHLY_KEY, "volume", f"'{side}' AS side"
        )
        for side, version in versions.items()
    )
    comparison_df = aggregate(
        combined_df,
        MONTHLY_KEY,
        *(f"count_if(side = '{side}') AS {side}_rows" for side in versions),
        *(
            f"sum(volume) FILTER (WHERE side = '{side}') AS {side}_volume"
            for side in versions
        ),
    )
    volumes_differ = f"coalesce({exceeds_tolerance('new_volume', 'old_volume')}, NOT new_volume <=> old_volume)"
    change_type_expr = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change"
    return comparison_df.filter(f"old_rows != new_rows OR {volumes_differ}").selectExpr(
        "*", change_type_expr
    )


def diff_last_write(gold_table: Table) -> DataFrame:
    """Run `diff_gold_versions` on the last write to show what a rollback would revert. Compactions are ignored."""
    current, previous = gold_table.last_versions()
    if previous is None:
        raise NoEarlierVersionError(
            f"{gold_table.path} keeps no earlier version to compare with"
        )
    return diff_gold_versions(gold_table, previous, current)


@job
def gold_changes_by_merge(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load the oil gold table from bronze, upsert the revisions and return the monthly values that changed.

    The diff is computed from the stored table alone, so revisions that match the existing values do not appear.
    """
    lake = Lake(spark, out)
    gold_table = lake.gold(OIL)
    load_gold_directly(read_bronze(spark, data_dir, OIL), lake, OIL)
    initial_version = gold_table.version()
    upsert_gold(read_input(spark, data_dir, "oil_revisions"), lake)
    return diff_gold_versions(gold_table, initial_version, gold_table.version())
