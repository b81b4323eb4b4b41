"""Skew-resistant `lag` and `lead` for groups of any size.

A plain window would process a whole group in one task. Instead, each group is range-partitioned into task-sized
segments. A first window finds adjacent rows within each segment. A second window links the first and last rows of
the segments, so it holds at most two rows per segment of the group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidysheets.functions.text import comma_join


def with_segments(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `segment`, a range partition ID that is non-decreasing in each group's order. Boundaries adapt to skew."""
    return df.repartitionByRange(*group_cols, *order).selectExpr(
        "*", "spark_partition_id() AS segment"
    )


def with_lag_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    previous: dict[str, str] | None = None,
    following: dict[str, str] | None = None,
) -> DataFrame:
    """Add `lag` and `lead` columns. Requires a `segment` column and an `order` without ties.

    `previous` and `following` map each new column name to an expression evaluated on the previous or next row. The
    value is null at group boundaries.
    """
    column_specs = [("lag", *item) for item in (previous or {}).items()]
    column_specs += [("lead", *item) for item in (following or {}).items()]
    segment_window = f"OVER (PARTITION BY {comma_join(group_cols)}, segment ORDER BY {comma_join(order)})"
    boundary_window = f"OVER (PARTITION BY {comma_join(group_cols)}, if(_has_lag AND _has_lead, segment, NULL) ORDER BY {comma_join(order)})"
    windowed_df = df.selectExpr(
        "*",
        f"lag(true, 1, false) {segment_window} AS _has_lag",
        f"lead(true, 1, false) {segment_window} AS _has_lead",
        *(
            f"{func}({expr}) {segment_window} AS _{name}"
            for func, name, expr in column_specs
        ),
    )
    return windowed_df.selectExpr(
        *df.columns,
        *(
            f"if(_has_{func}, _{name}, {func}({expr}) {boundary_window}) AS {name}"
            for func, name, expr in column_specs
        ),
    )
