"""Sequence packing with multiple window sizes, based on Hierarchical Balance Packing (Yao et al., 2025).

1. **Route.** Split each document into chunks of the largest window size. The remainder goes to the tier of the smallest
   window that fits it, so short documents train in short windows, where attention is cheap.
2. **Pack** each tier, largest window first, starting every sequence with the tier's longest piece.
3. **Fill** the remaining space with the longest pieces that fit, which mostly come from smaller tiers. A piece is split
   only when none fits, so that the sequence fills its window exactly.
4. **Balance.** Group sequences of the same tier and similar attention cost into steps with equal token counts, so that
   no device becomes a straggler.

Documents are hash-partitioned into fixed-size pools, which are packed independently. Only the last sequence of a pool
needs padding, and only the last step of each of its tiers can be incomplete.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysheets.llm.frames import TEXT
from tidysheets.llm.texts import (
    ROW_BYTES,
    lengths_to_offsets,
    pack_binary_array,
    rebatch,
)
from tidysheets.llm.tokens import BroadcastEncoder

WINDOW_SIZES = (512, 1024, 2048)
STEP_TOKENS = 16_384
POOL_TEXT_BYTES = 8 * 2**20

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, window bigint, step_id bigint, ids binary"
)


class Piece(NamedTuple):
    """A span of `length` tokens in a `document`, beginning at `start`. Pieces sort by length."""

    length: int
    document: int
    start: int


class TrainingStep(NamedTuple):
    """A training batch of sequences that share a window size."""

    window: int
    sequences: Sequence[list[Piece]]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    windows: Sequence[int] = WINDOW_SIZES,
    step_tokens: int = STEP_TOKENS,
    pool_text_bytes: int = POOL_TEXT_BYTES,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them. Every token is in exactly one returned piece.

    Each row is a piece covering `length` of its document's `doc_tokens` tokens from `start`, stored in `ids` as
    little-endian uint32. It is placed at `offset` in sequence `sequence_id`, which has size `window` and belongs to
    step `step_id`.

    A null or empty text is encoded as just `end_id`. Duplicate rows and rows with a null id are all packed. Ties in
    piece length are broken by document id, so the result does not depend on the input partitioning.
    """
    windows = sorted(set(windows))
    if not windows or windows[0] < 1 or step_tokens < windows[-1]:
        raise ValueError(
            "windows must be positive, and step_tokens must hold the longest one"
        )
    encoder = BroadcastEncoder(documents.sparkSession, tokenizer_path)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() << 32
        # Only duplicate rows can skew a pool. An oversized pool is packed in multiple batches.
        for batch in rebatch(batches, 2 * pool_text_bytes):
            batch = batch.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            token_ids, lengths = encoder.encode(batch["text"], end_id)
            steps = balance_steps(pack_tiers(lengths.tolist(), windows), step_tokens)
            pieces = _build_piece_batch(
                steps, batch["doc_id"], token_ids, lengths, next_id
            )
            next_id = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces

    texts = documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT} AS text")
    (total_bytes,) = documents.selectExpr(
        f"coalesce(sum(coalesce(octet_length(text), 0L) + {ROW_BYTES}), 0)"
    ).first()
    pooled_df = texts.withColumn(
        "pool",
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(total_bytes // pool_text_bytes + 1)),
    )
    return pooled_df.groupBy("pool").applyInArrow(pack_pool, PIECES_SCHEMA)


def build_padded_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with `ids` padded to the window size and `piece_lengths` for the attention mask."""
    sorted_parts = F.expr(
        "array_sort(collect_list(struct(offset, length, ids))) AS parts"
    )
    ids_sql = "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids))"
    padded_ids_sql = f"rpad({ids_sql}, CAST(4 * window AS INT), X'{pad_id.to_bytes(4, 'little').hex()}') AS ids"
    sequences = pieces.groupBy("sequence_id", "step_id", "window").agg(sorted_parts)
    return sequences.selectExpr(
        "sequence_id",
        "step_id",
        "window",
        "parts.length AS piece_lengths",
        padded_ids_sql,
    )


def pack_tiers(
    lengths: Sequence[int], windows: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into sequences, keyed by window size. `windows` must be sorted ascending."""
    tiers = {window: [] for window in windows}
    max_window, pending = windows[-1], []
    for doc_index, length in enumerate(lengths):
        num_full, remainder = divmod(length, max_window)
        tiers[max_window] += [
            [Piece(max_window, doc_index, i * max_window)] for i in range(num_full)
        ]
        if remainder:
            pending.append(Piece(remainder, doc_index, length - remainder))
    pending.sort()
    while pending:
        window = capacity = windows[bisect_left(windows, pending[-1].length)]
        sequence = []
        while capacity and pending:
            piece = pending.pop(max(bisect_left(pending, (capacity + 1,)) - 1, 0))
            if piece.length > capacity:
                insort(
                    pending,
                    Piece(
                        piece.length - capacity, piece.document, piece.start + capacity
                    ),
                )
                piece = piece._replace(length=capacity)
            sequence.append(piece)
            capacity -= piece.length
        tiers[window].append(sequence)
    return tiers


def balance_steps(
    tiers: dict[int, list[list[Piece]]], step_tokens: int
) -> list[TrainingStep]:
    """Group each tier's sequences into steps, in descending order of attention cost."""
    return [
        TrainingStep(window, sequences)
        for window, tier in tiers.items()
        for sequences in batched(
            sorted(tier, key=attention_cost, reverse=True), step_tokens // window
        )
    ]


def attention_cost(sequence: list[Piece]) -> int:
    """Return the sum of squared piece lengths, since tokens attend only within their own piece."""
    return sum(piece.length**2 for piece in sequence)


def _build_piece_batch(
    steps: list[TrainingStep],
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    first_id: int,
) -> pa.RecordBatch:
    """Build one row per piece. Sequence ids start at `first_id`, and each step uses the id of its first sequence."""
    rows, sequence_id = [], first_id
    for step in steps:
        step_id = sequence_id
        for sequence in step.sequences:
            offset = 0
            for piece in sequence:
                rows.append(
                    (
                        piece.document,
                        piece.start,
                        piece.length,
                        sequence_id,
                        offset,
                        step.window,
                        step_id,
                    )
                )
                offset += piece.length
            sequence_id += 1
    # Sorted by document and start, the pieces are consecutive spans of `token_ids`.
    doc_index, start, length, sequence_ids, offsets, window, step_ids = np.array(
        sorted(rows), np.int64
    ).T.copy()
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": lengths[doc_index],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "window": window,
            "step_id": step_ids,
            "ids": pack_binary_array(token_ids, lengths_to_offsets(length)),
        }
    )
