"""Small test corpora. All texts, including the junk and edge cases, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion",
    "de": "sch ein ung ver ge lich keit ach ü ö tz pf",
    "fr": "eau ment oi ou é è que tre ier eux elle ai",
    "es": "ción ar os as ñ ll que ado ue ja rr ó",
}
STOPWORDS = {
    "en": "the of and to",
    "de": "der die und von",
    "fr": "le la et les",
    "es": "el los y con",
}

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "node",
    "first",
    "lines",
    "position",
    "fingerprint",
    "pool",
    "training",
    "a.b c",
)


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    stopwords = STOPWORDS[lang].split()
    tokens = [
        (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]
    return "".join(
        word + (".\n" if index % 12 == 11 else " ") for index, word in enumerate(tokens)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS\n",
    "ÉCOLE école İstanbul   no break   em　 \x85 next \x1c sep",
    "it's  'll \n\n  x. y,z <|endoftext|> a<|endoftext|>. \x00 🛢️ ▁mark 日本語のテキスト ① 12,5",
    "same line of text\r\nSAME LINE OF TEXT\n\nsame line of text\nsame line of text\n",
    "#*$%&|<> " * 9,
    "a" * 5000,
    " " * 300 + "far",
    "ha " * 400,
    generate_text(99, 40_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return `(doc_id, text)` rows covering edge-case texts, duplicate texts and rows, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed % 12) for seed in range(20))],
            start=-3,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], "another text under an id that is taken"),
        (None, generate_text(3)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from rows of `doc_id`, `text` and optionally `lang`."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(3)
    return (
        df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
        if clashing
        else df
    )


def read_stored_documents(data_dir: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / "documents.parquet").to_pylist()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in `range(num_nodes)`."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return components


def least(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
