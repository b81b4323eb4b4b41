"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and vantage-point tree search."""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidysheets.llm.frames import ROW_KEY, persist_table, with_text_fields
from tidysheets.llm.links import with_component_minimum
from tidysheets.llm.vantage import SHARD_SIZE, find_spanning_edges
from tidysheets.operators.combining import aggregate, join_lookup

HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed 64-bit integer: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle, and a text with no
    words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a `fingerprint` column containing the SimHash of each text."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {
            "fingerprint": pa.array(
                [fingerprint(text, shingle_words) for text in encoded], pa.int64()
            )
        }

    return with_text_fields(documents, compute_fingerprints, "fingerprint bigint")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. They are deduplicated before the
    search, so exact copies add no search cost. Null and blank texts have fingerprint 0 and are matched as usual.
    Duplicate rows are preserved. Rows with a null id are matched too; `component_id` is null only if every id in the
    component is null.
    """
    groups = _assign_groups(documents, shingle_words, max_distance, shard_size)
    return groups.selectExpr(
        "row.doc_id", "node AS fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the lowest id, with ties broken by the lowest text hash."""
    keep_keys = (
        _assign_groups(documents, shingle_words, max_distance, shard_size)
        .filter("row = first")
        .select("row")
    )
    # Matching key types let the join reuse the deduplication shuffle, so the texts are shuffled only once.
    join_key = F.expr(ROW_KEY).cast(keep_keys.schema["row"].dataType)
    keyed_docs = documents.select(
        join_key.alias("row"), F.struct("*").alias("document")
    )
    return (
        keyed_docs.dropDuplicates(["row"])
        .join(keep_keys, "row", "left_semi")
        .select("document.*")
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each document's key (`row`), its fingerprint (`node`) and the minimum key in its group (`first`)."""
    fingerprinted = with_fingerprints(documents.select("doc_id", "text"), shingle_words)
    rows = persist_table(
        fingerprinted.selectExpr(f"{ROW_KEY} AS row", "fingerprint AS node")
    )
    nodes = persist_table(aggregate(rows, ["node"], "min(row) AS first"))
    return join_lookup(
        rows,
        with_component_minimum(
            nodes, find_spanning_edges(nodes, max_distance, shard_size)
        ),
        ["node"],
    )
