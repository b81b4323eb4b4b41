"""Fault injection helpers that simulate failures and concurrent writers at a specific point in a write."""

from collections.abc import Callable

import pytest

from tidysheets.sources.table import Table


def inject_write_failure(monkeypatch: pytest.MonkeyPatch, target_table: Table) -> None:
    """Make every write to `target_table` fail just before it is published."""
    original_publish = Table.publish

    def failing_publish(table: Table, draft) -> None:
        if table.path == target_table.path:
            raise OSError("made-up crash")
        original_publish(table, draft)

    monkeypatch.setattr(Table, "publish", failing_publish)


def inject_concurrent_call(
    monkeypatch: pytest.MonkeyPatch,
    module,
    name: str,
    concurrent_call: Callable[[], object],
) -> None:
    """Run `concurrent_call` to completion just before the next call to the function `name` in `module`."""
    original_function = getattr(module, name)

    def wrapper(*args, **kwargs):
        monkeypatch.setattr(module, name, original_function)
        concurrent_call()
        return original_function(*args, **kwargs)

    monkeypatch.setattr(module, name, wrapper)
