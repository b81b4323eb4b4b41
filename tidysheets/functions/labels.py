"""Parse and normalize fuel labels such as `GASOLINA AURORA (m3)`."""

import unicodedata

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidysheets.model import CUBIC_METRES

UNIT_SUFFIX = f" ({CUBIC_METRES})"


def strip_unit(label: str) -> str:
    """Return the product name: the label minus its last five characters, untrimmed, or empty if it is shorter.

    The split is positional, so parentheses inside a name are preserved. Labels without the expected suffix are
    still truncated; the `unit_suffix` validation rule reports them.
    """
    return f"substring({label}, 1, length({label}) - {len(UNIT_SUFFIX)})"


def extract_unit(label: str) -> str:
    """Extract the unit: up to two characters preceding the label's last character."""
    return f"substring({label}, -3, 2)"


def normalize_text(text: str) -> str:
    """Uppercase `text`, strip accents, trim outer spaces and collapse repeated spaces."""
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char)[0] != "M"
    )
    return " ".join(word for word in "".join(base_chars).upper().split(" ") if word)


@F.arrow_udf(StringType())
def fold(texts: pa.Array) -> pa.Array:
    """Arrow UDF for `normalize_text`. Spark has no native Unicode decomposition, so apply this to distinct values."""
    return pa.array(
        [None if text is None else normalize_text(text) for text in texts.to_pylist()],
        pa.string(),
    )
