"""SentencePiece BPE merging with deterministic, hash-based BPE-dropout.

A text starts as single characters. Adjacent symbols that concatenate to a vocabulary piece are a merge candidate. A
priority queue yields the highest-scoring candidate first, breaking ties by leftmost position. The candidate is merged
unless the hash of the text's key, the position and the piece falls below the dropout rate (Provilkov et al., ACL 2020).
Dropped candidates are not retried, but their symbols can still take part in other merges.

No merge can span two characters that are never adjacent in any piece, so texts are split at those boundaries into
segments with independent queues. Segments of equal length are vectorized together, advancing all of their queues one
step at a time.
"""

import heapq
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from tidysheets.llm.texts import lengths_to_offsets, splitmix64

SPACE_MARK = "▁"

# The model's unknown piece id. Used for out-of-vocabulary characters and as the sentinel beyond either end.
NO_PIECE = 0
TOMBSTONE = -1

POSITION_BITS = 6
NO_CANDIDATE = 2**30
CELLS_PER_BATCH = 2**17


class MergeTable(NamedTuple):
    """BPE lookup tables. `slots[left] + right % widths[left]` is a pair's index into `rights` and `merged`."""

    characters: np.ndarray
    joinable: np.ndarray
    alphabet: np.ndarray
    ranks: np.ndarray
    slots: np.ndarray
    widths: np.ndarray
    rights: np.ndarray
    merged: np.ndarray

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of pieces, or `NO_PIECE` if there is none."""
        slot = self.slots.take(left) + right % self.widths.take(left)
        return self.merged.take(slot) * (self.rights.take(slot) == right)


def build_merge_table(model: SentencePieceProcessor) -> MergeTable:
    """Build the lookup tables from the model's non-special pieces.

    Space marks in pieces are replaced with plain spaces, so a literal space mark in a text is out of vocabulary.
    """
    vocab_size = model.get_piece_size()
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    vocab = {
        model.id_to_piece(n).replace(SPACE_MARK, " "): n
        for n in range(vocab_size)
        if not any(check(n) for check in special_checks)
    }
    characters = np.zeros(0x110000, np.int32)
    merges_by_left = [{} for _ in range(vocab_size)]
    for piece, piece_id in vocab.items():
        if len(piece) == 1:
            characters[ord(piece)] = piece_id
        for split in range(1, len(piece)):
            if piece[:split] in vocab and piece[split:] in vocab:
                merges_by_left[vocab[piece[:split]]][vocab[piece[split:]]] = piece_id

    bigrams = np.array(
        [(ord(a), ord(b)) for piece in vocab for a, b in zip(piece, piece[1:])]
    ).reshape(-1, 2)
    joinable_ids, codes = np.unique(characters[bigrams], return_inverse=True)
    alphabet = np.full(vocab_size, len(joinable_ids), np.int32)
    joinable = np.zeros((len(joinable_ids) + 1,) * 2, bool)
    alphabet[joinable_ids], joinable[codes[:, 0], codes[:, 1]] = (
        np.arange(len(joinable_ids)),
        True,
    )

    widths = np.ones(vocab_size, np.int32)
    for left, merges in enumerate(merges_by_left):
        while len({right % int(widths[left]) for right in merges}) < len(merges):
            widths[left] = max(len(merges), widths[left] * 5 // 4 + 1)
    slots = lengths_to_offsets(widths).astype(np.int32)
    rights, merged = np.zeros((2, slots[-1]), np.int32)
    for left, merges in enumerate(merges_by_left):
        indices = slots[left] + np.array(list(merges), np.int32) % widths[left]
        rights[indices], merged[indices] = list(merges), list(merges.values())

    _, indices = np.unique(
        [-model.get_score(n) for n in range(vocab_size)], return_inverse=True
    )
    ranks = indices.astype(np.int32) << POSITION_BITS
    ranks[NO_PIECE] = NO_CANDIDATE
    return MergeTable(
        characters, joinable, alphabet, ranks, slots, widths, rights, merged
    )


def apply_merges(
    table: MergeTable,
    symbols: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    dropout: float,
) -> None:
    """Merge `symbols` in place. `starts` holds each text's start offset and `keys` one random key per position."""
    codes = table.alphabet.take(symbols)
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~table.joinable.take(
        codes[:-1] * len(table.joinable) + codes[1:]
    )
    is_boundary[starts] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    threshold = np.uint64(min(int(dropout * 2**63), 2**63))
    for length in np.flatnonzero(np.bincount(lengths)).tolist():
        group_starts = segment_starts[lengths == length]
        if length >= 2**POSITION_BITS:
            for start in group_starts:
                _merge_with_heap(
                    table,
                    symbols[start : start + length],
                    keys[start : start + length],
                    threshold,
                )
        elif length > 1:
            for batch_starts in np.array_split(
                group_starts, len(group_starts) * length // CELLS_PER_BATCH + 1
            ):
                indices = batch_starts + np.arange(length)[:, None]
                symbols[indices] = _merge_vectorized(
                    table, symbols.take(indices), keys.take(indices).ravel(), threshold
                )


def _survives_dropout(
    keys: np.ndarray, pieces: np.ndarray, threshold: np.uint64
) -> np.ndarray:
    return splitmix64(keys ^ pieces.astype(np.uint64) << 40) >> 1 >= threshold


def _merge_vectorized(
    table: MergeTable, segments: np.ndarray, keys: np.ndarray, threshold: np.uint64
) -> np.ndarray:
    """Merge equal-length segments, one per column.

    Each segment is stored as a doubly linked list in flat arrays. An extra sentinel row marks both of its ends.
    """
    length, width = segments.shape
    symbols = np.append(segments, np.full(width, NO_PIECE, segments.dtype))
    cells = np.arange(len(symbols))
    rows = np.repeat(np.arange(length + 1, dtype=np.int32), width)
    next_idx = np.roll(cells, -width)
    prev_idx = np.roll(cells, width)
    pieces = table.merge(symbols, symbols.take(next_idx))
    priorities = table.ranks.take(pieces) | rows
    while len(
        columns := np.flatnonzero(
            (best := priorities.reshape(-1, width).min(axis=0)) < NO_CANDIDATE
        )
    ):
        left = (best.take(columns) & (2**POSITION_BITS - 1)) * width + columns
        priorities[left] = NO_CANDIDATE
        left = left.compress(
            _survives_dropout(keys.take(left), pieces.take(left), threshold)
        )
        piece = pieces.take(left)
        right = next_idx.take(left)
        previous = prev_idx.take(left)
        following = next_idx.take(right)
        symbols[left], symbols[right], priorities[right] = (
            piece,
            TOMBSTONE,
            NO_CANDIDATE,
        )
        next_idx[left], prev_idx[following] = following, left
        for idx, first, second in (
            (previous, symbols.take(previous), piece),
            (left, piece, symbols.take(following)),
        ):
            pieces[idx] = candidate = table.merge(first, second)
            priorities[idx] = table.ranks.take(candidate) | rows.take(idx)
    return symbols[:-width].reshape(length, width)


def _merge_with_heap(
    table: MergeTable, symbols: np.ndarray, keys: np.ndarray, threshold: np.uint64
) -> None:
    """Merge one segment in place using a heap. Used for rare long segments, where a scan per step would be slow."""
    end, heap = len(symbols), []
    next_idx = list(range(1, end + 1))
    prev_idx = list(range(-1, end))

    def push_candidates(lefts: list[int]) -> None:
        lefts = [left for left in lefts if left >= 0 and next_idx[left] < end]
        rights = [next_idx[left] for left in lefts]
        pieces = table.merge(symbols[lefts], symbols[rights])
        accepted = _survives_dropout(keys[lefts], pieces, threshold) & (
            pieces != NO_PIECE
        )
        for left, right, piece, is_accepted in zip(
            lefts, rights, pieces.tolist(), accepted.tolist()
        ):
            if is_accepted:
                heapq.heappush(
                    heap, (int(table.ranks[piece]), left, right, next_idx[right], piece)
                )

    push_candidates(list(range(end)))
    while heap:
        _, left, right, following, piece = heapq.heappop(heap)
        if (
            symbols[left] != TOMBSTONE
            and next_idx[left] == right
            and next_idx[right] == following
        ):
            symbols[left], symbols[right] = piece, TOMBSTONE
            next_idx[left], prev_idx[following] = following, left
            push_candidates([prev_idx[left], left])
