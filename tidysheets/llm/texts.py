"""Vectorized helpers for processing Arrow text arrays within a task, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 * 2**20

# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
ROW_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of several texts: word `i` is `vocabulary[codes[i]]`; text `t` has `counts[t]` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def iter_batch_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about `target_bytes` each. An oversized text is never split.

    After the last slice, release Arrow's unused memory, which the worker would otherwise retain between tasks.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_bytes)) + 1
    yield from (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split large batches and coalesce small ones so that each holds about `target_bytes` of `text`."""
    pending, pending_bytes = [], 0
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], max(target_bytes // 8, 1)):
            pending.append(batch[row_slice])
            pending_bytes += (
                pending[-1]["text"].nbytes + ROW_BYTES * pending[-1].num_rows
            )
            if pending_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if any(chunk.num_rows for chunk in pending):
        yield pa.concat_batches(pending)


def unpack_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to a flat array of `dtype` and the value offsets into it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack_binary_array(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per pair of adjacent offsets. Inverse of `unpack_binary_array`."""
    buffers = [
        None,
        pa.py_buffer((offsets * flat_values.itemsize).astype(np.int32)),
        pa.py_buffer(flat_values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans, followed by the end offset of the last span."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_span_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the span index of each element, given the lengths of consecutive spans."""
    return np.repeat(np.arange(len(lengths)), lengths)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space and the control characters from tab to carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    is_empty = codes == pc.index(encoded.dictionary, "").as_py()
    empty_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_empty), lengths_to_offsets(counts))
    )
    return TokenizedTexts(encoded.dictionary, codes[~is_empty], counts - empty_counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
