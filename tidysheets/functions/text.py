"""Helpers for writing expression text."""

from collections.abc import Iterable


def quote(value: str) -> str:
    """`value` as a string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def comma_join(expressions: Iterable[str]) -> str:
    """A comma-separated list."""
    return ", ".join(expressions)


def array_of(expressions: Iterable[str]) -> str:
    """An array with one item per expression."""
    return f"array({comma_join(expressions)})"


def struct_of(**fields: str) -> str:
    """A struct with the given field names."""
    return f"named_struct({comma_join(f'{quote(name)}, {value}' for name, value in fields.items())})"


def all_not_null(columns: Iterable[str]) -> str:
    """True if none of the columns is null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"


def count_true(conditions: Iterable[str]) -> str:
    """How many of the conditions hold; an unknown one does not."""
    return f"({' + '.join(f'if({condition}, 1, 0)' for condition in conditions)})"
