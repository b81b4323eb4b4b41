"""Types shared by the `.xls` and `.xlsx` readers: the pivot cache and the policy for non-numeric, non-text cells."""

from collections.abc import Iterable
from enum import Enum
from typing import NamedTuple

Cells = list[str | None]


class Cache(NamedTuple):
    """A pivot cache. `records` are parsed lazily and must be fully consumed before the next cache is read."""

    headers: list[str]
    records: Iterable[Cells]


class OtherCellPolicy(Enum):
    """How to handle boolean, date and error cells."""

    # Reject an `.xlsx` workbook that contains them. In `.xls`, where they are common, read them as empty.
    REFUSED = "refused"
    EMPTY = "empty"
    TEXT = "text"
