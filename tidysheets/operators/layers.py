"""Bronze-to-silver and silver-to-gold transformations. All are row-wise and need no shuffle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysheets.functions.cells import cast_measure, cast_year, round_total
from tidysheets.functions.labels import extract_unit, strip_unit
from tidysheets.functions.periods import month_start
from tidysheets.functions.text import all_not_null, array_of
from tidysheets.model import (
    GOLD_COLUMNS,
    RECORD_KEY,
    LINEAGE,
    MARKET_KEY,
    MONTH_MEASURES,
    MONTHLY,
    MONTHS,
    SHEET_COLUMNS,
    SILVER_COLUMNS,
    Layout,
)

HAS_COMPLETE_KEY = all_not_null(RECORD_KEY)


def key_column_exprs(layout: Layout = MONTHLY) -> tuple[str, ...]:
    """Return SQL expressions that derive `product`, `unit`, `year` and `uf` from a sheet's identifier columns."""
    return (
        f"{strip_unit(layout.label)} AS product",
        f"{extract_unit(layout.label)} AS unit",
        f"{cast_year(layout.year)} AS year",
        f"{layout.state} AS uf",
    )


def rename_columns(
    df: DataFrame, old_names: Sequence[str], new_names: Sequence[str]
) -> DataFrame:
    """Rename columns by exact name match, regardless of the session's case sensitivity."""
    name_mapping = dict(zip(old_names, new_names, strict=True))
    return df.toDF(*(name_mapping.get(name, name) for name in df.columns))


def with_key(bronze: DataFrame) -> DataFrame:
    """Add the key columns `product`, `unit`, `year` and `uf` to bronze rows."""
    return bronze.selectExpr("*", *key_column_exprs())


def to_silver(bronze: DataFrame) -> DataFrame:
    """Convert to the typed, wide silver schema: `jan` to `dez`, `total`, `product`, `unit`, `year`, `uf` and `regiao`.

    Produces one row per input row. Only the total is rounded. Non-sheet columns are appended unchanged.
    """
    return bronze.selectExpr(
        *(
            f"{cast_measure(measure)} AS {month}"
            for measure, month in zip(MONTH_MEASURES, MONTHS, strict=True)
        ),
        f"{round_total(cast_measure('vol_total'))} AS total",
        *key_column_exprs(),
        "regiao",
        *(f"`{name}`" for name in bronze.columns if name not in SHEET_COLUMNS),
    )


def unpivot_periods(
    wide_df: DataFrame,
    keep: Sequence[str],
    periods: Sequence[str],
    index_col: str = "period",
) -> DataFrame:
    """Unpivot the `periods` columns into rows of `keep`, a one-based `index_col` and `volume`, including nulls."""
    exploded = wide_df.selectExpr(
        *keep, f"posexplode({array_of(periods)}) AS ({index_col}, volume)"
    )
    return exploded.selectExpr(*keep, f"{index_col} + 1 AS {index_col}", "volume")


def unpivot_months(silver: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot each row into twelve rows of `keep`, `month` (1 to 12) and `volume`, including null volumes."""
    return unpivot_periods(silver, keep, MONTHS, "month")


def to_monthly_rows(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each silver row into twelve rows: `keep`, the market key, `year`, `month`, `volume` and `year_month`."""
    monthly_df = unpivot_months(silver, [*keep, *MARKET_KEY, "year"])
    return monthly_df.selectExpr("*", f"{month_start('year', 'month')} AS year_month")


def stamp_created_at(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add the same `created_at` load timestamp to all rows: `as_of` for reproducible runs, otherwise the query time."""
    return df.withColumn(
        "created_at", F.current_timestamp() if as_of is None else F.lit(as_of)
    )


def to_gold(
    silver: DataFrame, as_of: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert to monthly gold rows: `keep`, `product`, `unit`, `uf`, `volume`, `year_month`, `created_at`, `year`."""
    return stamp_created_at(to_monthly_rows(silver, keep), as_of).selectExpr(
        *keep, *GOLD_COLUMNS
    )


def select_silver_columns(silver: DataFrame) -> DataFrame:
    """Project to the stored silver schema: the silver columns, then the lineage columns (null if missing)."""
    lineage_exprs = (
        f"CAST({name if name in silver.columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in LINEAGE.items()
    )
    return silver.selectExpr(*SILVER_COLUMNS, *lineage_exprs)


def stored_gold(silver: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Convert stored silver rows, including their `bucket`, to the stored gold schema."""
    monthly_df = stamp_created_at(to_monthly_rows(silver, [*LINEAGE, "bucket"]), as_of)
    return monthly_df.selectExpr(*GOLD_COLUMNS, "month", *LINEAGE, "bucket")
