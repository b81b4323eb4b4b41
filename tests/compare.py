"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidysheets.jobs import Job, get_reference_sql, prepend_shared_ctes

RELATIVE_TOLERANCE = 1e-7
ABSOLUTE_TOLERANCE = 2e-6


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def query_with_ctes(data_dir: str | Path, sql: str) -> pa.Table:
    """Like `query`, but prepend the shared CTEs to the statement."""
    return query(data_dir, prepend_shared_ctes(sql))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table | list[tuple],
    expected: DataFrame | pa.Table | list[tuple],
) -> None:
    """Assert that both inputs contain the same rows, ignoring order but counting duplicates."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"got {actual_row} in place of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_matches_reference_sql(
    job: Job, result: DataFrame, data_dir: str | Path
) -> None:
    """Assert that a job's result matches the schema and rows of its reference SQL, which may omit `created_at`."""
    expected = query(data_dir, get_reference_sql(job))
    actual = (
        result if "created_at" in expected.column_names else result.drop("created_at")
    ).toArrow()
    assert [_describe_field(field) for field in actual.schema] == [
        _describe_field(field) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def _describe_field(field: pa.Field) -> tuple[str, str]:
    if pa.types.is_timestamp(field.type):
        return field.name, "instant" if field.type.tz else "local time"
    return field.name, (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows that differ in them."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (index, float(f"{value:.8g}"))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
