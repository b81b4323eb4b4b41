"""Select and link workbook editions. A source publishes a new edition when months are added or corrected.

Editions are ordered by `published_at`, then by `workbook_id`. The functions take the output of
`summarize_workbooks` and preserve its columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidysheets.operators.combining import aggregate
from tidysheets.operators.ordering import with_lag_lead, with_segments

_EDITION = "struct(published_at, workbook_id, oil_rows)"


def get_latest_editions(
    workbooks: DataFrame, group_by: Sequence[str] = ("source_id",)
) -> DataFrame:
    """Return the latest workbook for each `group_by` key (by default, each source)."""
    return aggregate(workbooks, group_by, f"max({_EDITION}) AS edition").selectExpr(
        *group_by, "edition.*"
    )


def get_first_editions(workbooks: DataFrame) -> DataFrame:
    """Return the earliest workbook for each source."""
    return aggregate(
        workbooks, ["source_id"], f"min({_EDITION}) AS edition"
    ).selectExpr("source_id", "edition.*")


def link_editions(workbooks: DataFrame) -> DataFrame:
    """Add `previous_id` and `next_id`, the IDs of the adjacent workbooks from the same source, or null if none."""
    partition_by = ["source_id"]
    order_by = ["published_at", "workbook_id"]
    linked = with_lag_lead(
        with_segments(workbooks, partition_by, order_by),
        partition_by,
        order_by,
        previous={"previous_id": "workbook_id"},
        following={"next_id": "workbook_id"},
    )
    return linked.drop("segment")
