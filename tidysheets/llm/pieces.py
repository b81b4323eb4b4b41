"""SentencePiece encoding with seeded BPE-dropout, and decoding.

Dropout exposes a model to many segmentations of the same words. Here it depends only on the seed and the document ID,
so reruns and task retries produce the same piece IDs, and a new seed produces a new epoch.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidysheets.llm.frames import with_text_fields
from tidysheets.llm.merges import (
    TOMBSTONE,
    NO_PIECE,
    SPACE_MARK,
    MergeTable,
    apply_merges,
    build_merge_table,
)
from tidysheets.llm.texts import lengths_to_offsets, unpack_binary_array
from tidysheets.llm.tokens import resolve_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"

# A model that normalizes text or strips whitespace alters this string, and therefore cannot be lossless.
NORMALIZATION_PROBE = "  ﬁ①  A\tb\n"


class PieceVocabulary(NamedTuple):
    """Lookup tables: `texts` maps piece IDs to bytes, and `byte_ids` maps byte values to byte-fallback piece IDs."""

    texts: pa.Array
    byte_ids: np.ndarray


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Add a `piece_ids` column and a `lossless` flag indicating whether the IDs decode to the original text.

    The model must be a BPE model with byte fallback and no normalization. With `dropout` 0 the IDs match the
    `sentencepiece` library, and with 1 no characters are merged. Out-of-vocabulary characters fall back to bytes, as
    does a literal SentencePiece space marker, which the library would convert to a space.

    A null or empty text produces no IDs. Rows with the same `doc_id`, including null, use the same random draws, so
    duplicate rows are encoded identically. Texts are never shuffled.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    model = _load_model(model_path)
    # Broadcast a plain tuple so that executors can deserialize it without this package.
    merge_table_bc = documents.sparkSession.sparkContext.broadcast(
        tuple(build_merge_table(model))
    )
    vocab = _build_vocabulary(model)

    def encode(texts: pa.Array, rng_keys: pa.Array) -> dict:
        ids = segment(
            texts,
            rng_keys.to_numpy().view(np.uint64),
            MergeTable(*merge_table_bc.value),
            vocab,
            dropout,
        )
        return {
            "piece_ids": ids,
            "lossless": pc.equal(
                _decode_to_bytes(ids, vocab), texts.cast(pa.large_binary())
            ),
        }

    rng_key = F.xxhash64(F.lit(seed).cast("bigint"), F.col("doc_id").cast("bigint"))
    return with_text_fields(
        documents, encode, "piece_ids array<int>, lossless boolean", rng_key
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `piece_ids` into a `text` column.

    A null array decodes to null. Control pieces, null elements and out-of-range IDs are skipped, and invalid UTF-8
    bytes become the replacement character.
    """
    vocab = _build_vocabulary(_load_model(model_path))

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_to_bytes(ids, vocab).cast(pa.binary())

    decoded = F.make_valid_utf8(
        F.arrow_udf(decode, "binary")(F.col("piece_ids").cast("array<int>")).cast(
            "string"
        )
    )
    return df.withColumn("text", F.when(F.col("piece_ids").isNotNull(), decoded))


def segment(
    texts: pa.Array,
    rng_keys: np.ndarray,
    merge_table: MergeTable,
    vocab: PieceVocabulary,
    dropout: float,
) -> pa.Array:
    """Encode each text as a list of piece IDs, seeding dropout with its RNG key.

    As in `sentencepiece`, non-empty texts are prefixed with a space.
    """
    prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), np.uint32)
    lengths = np.array(list(map(len, prefixed_texts)), np.int64)
    offsets = lengths_to_offsets(lengths)
    symbols = merge_table.characters.take(code_points)
    position_keys = np.repeat(
        rng_keys - offsets[:-1].view(np.uint64), lengths
    ) + np.arange(len(code_points), dtype=np.uint64)
    apply_merges(merge_table, symbols, position_keys, offsets, dropout)

    piece_starts = np.flatnonzero(symbols != TOMBSTONE)
    ids = symbols.take(piece_starts)
    unknown_indices = np.flatnonzero(ids == NO_PIECE)
    unknown_code_points = code_points[piece_starts[unknown_indices]]
    id_counts = np.ones(len(ids), np.int64)
    id_counts[unknown_indices] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], unknown_code_points, side="right"
    )
    ids = np.repeat(ids, id_counts)
    ids[ids == NO_PIECE] = vocab.byte_ids[
        list(unknown_code_points.tobytes().decode("utf-32-le").encode())
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(id_counts)[np.searchsorted(piece_starts, offsets)].astype(
            np.int32
        ),
        ids,
    )


def _decode_to_bytes(ids: pa.Array, vocab: PieceVocabulary) -> pa.Array:
    """Decode each list of piece IDs to bytes, removing the leading space."""
    flat_ids = ids.flatten().fill_null(NO_PIECE).to_numpy()
    data, piece_offsets = unpack_binary_array(
        vocab.texts.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(vocab.texts)), flat_ids, NO_PIECE
            )
        )
    )
    text_offsets = piece_offsets[
        lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    ]
    texts = (
        data[start:end].tobytes().removeprefix(b" ")
        for start, end in zip(text_offsets, text_offsets[1:])
    )
    return pa.array(texts, pa.large_binary())


def _load_model(model_path: str | None) -> SentencePieceProcessor:
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(model_path, DEFAULT_MODEL))
    )
    preserves_text = model.normalize(
        NORMALIZATION_PROBE
    ) == f" {NORMALIZATION_PROBE}".replace(" ", SPACE_MARK)
    if not (
        preserves_text
        and model.unk_id() == NO_PIECE
        and model.is_byte(model.piece_to_id("<0x00>"))
    ):
        raise ValueError(
            "The model must have byte fallback and the unknown piece 0, and must not normalise text."
        )
    return model


def _build_vocabulary(model: SentencePieceProcessor) -> PieceVocabulary:
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte_value:02X}>") for byte_value in range(256)],
        np.int32,
    )
    texts = [
        (
            b""
            if model.is_control(piece_id) or model.is_unknown(piece_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for piece_id, piece in enumerate(
            model.id_to_piece(list(range(model.get_piece_size())))
        )
    ]
    for byte_value, piece_id in enumerate(byte_ids):
        texts[piece_id] = bytes([byte_value])
    return PieceVocabulary(pa.array(texts, pa.large_binary()), byte_ids)
