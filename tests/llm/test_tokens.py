"""Tests for encoding, token shards and packing, using whole-text output from the tokenizers library as the reference."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, to_records, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    read_stored_documents,
)
from tidysheets.llm import tokens, wavelet
from tidysheets.llm.packing import (
    attention_cost,
    balance_steps,
    pack_tiers,
    pack_documents,
    build_padded_sequences,
)
from tidysheets.llm.queries import packed_pieces, stored_token_ids
from tidysheets.llm.token_shards import TokenShards, write_token_shards
from tidysheets.llm.wavelet import WaveletMatrix


@cache
def definition(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return tokens.resolve_tokenizer_path(None, name).read_text(encoding="utf-8")


@cache
def library(name: str = tokens.DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


@cache
def encoder(name: str = tokens.DEFAULT_TOKENIZER) -> tokens.Encoder:
    return tokens.Encoder(definition(name))


def reference_token_ids(text: str | None, *end_ids: int) -> list[int]:
    return [*library().encode(text or "", add_special_tokens=False).ids, *end_ids]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference_tokenizer(
    texts: list[str], name: str = tokens.DEFAULT_TOKENIZER
) -> None:
    ids, lengths = encoder(name).encode(pa.array(texts, pa.string()))
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


TEXT_FRAGMENTS = [
    *"ab Z.,'\n\t\r1é日  　\x85\x1c🛢",
    " the",
    "'ll",
    "word",
    "  ",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    assert_matches_reference_tokenizer(texts)


def test_word_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 100)
    for _ in range(2):
        assert_matches_reference_tokenizer([text or "" for text in EDGE_CASE_TEXTS])


def test_other_tokenizer_type_falls_back_to_whole_text_encoding():
    assert encoder().by_word and not encoder("word_bpe_49k.json").by_word
    assert_matches_reference_tokenizer(
        [text or "" for text in EDGE_CASE_TEXTS[:-1]], "word_bpe_49k.json"
    )


@pytest.mark.parametrize(
    "size, alphabet", [(0, 1), (1, 1), (512, 2), (1023, 300), (5000, 70_000)]
)
def test_wavelet_matrix_queries_match_source_array(monkeypatch, size, alphabet):
    monkeypatch.setattr(wavelet, "SCAN_SYMBOLS", 256)
    monkeypatch.setattr(wavelet, "SELECTS_AT_ONCE", 100)
    symbols = (np.random.default_rng(size).zipf(1.3, size) % alphabet).astype(np.uint32)
    matrix = WaveletMatrix(WaveletMatrix.build(symbols), size)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == symbols.tolist()
    )
    for symbol in {*symbols[:20].tolist(), 0, alphabet - 1, 2**20, -1}:
        assert (
            matrix.occurrences(symbol).tolist()
            == np.flatnonzero(symbols == symbol).tolist()
        )
        assert (
            matrix.count(symbol, size // 3, size // 2)
            == (symbols[size // 3 : size // 2] == symbol).sum()
        )


def test_shards_store_all_documents_ordered_by_id(spark, sample_dir):
    expected, start = [], 0
    for row in sorted(read_stored_documents(sample_dir), key=lambda row: row["doc_id"]):
        ids = reference_token_ids(row["text"], 0)
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert_same_rows(stored_token_ids(spark, sample_dir), expected)


def test_edge_case_rows_can_be_read_counted_and_searched_across_shards(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = str(tmp_path / "tokens")
    write_token_shards(
        documents(spark, make_edge_case_rows(), clashing=True),
        path,
        end_id=7,
        shard_text_bytes=2000,
    )
    assert len(list(tmp_path.glob("tokens/shards/*.parquet"))) > 8
    shards = TokenShards(spark, path)
    stored_rows = to_tuples(shards.documents().orderBy("start"))
    assert Counter((row[0], row[3]) for row in stored_rows) == Counter(
        (doc_id, packed(reference_token_ids(text, 7)))
        for doc_id, text in make_edge_case_rows()
    )
    assert [row[0] for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in make_edge_case_rows()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )

    token_rows = [
        (row[0], offset, token)
        for row in stored_rows
        for offset, token in enumerate(np.frombuffer(row[3], "<u4").tolist())
    ]
    token_rows = [
        (position, *token_row) for position, token_row in enumerate(token_rows)
    ]
    assert_same_rows(
        shards.tokens(len(token_rows) - 3000, len(token_rows) + 5), token_rows[-3000:]
    )
    assert sum("/shards/" in file for file in shards.tokens(3, 13).inputFiles()) == 1
    assert_same_rows(shards.tokens(3, 13).union(shards.tokens(-9, 0)), token_rows[3:13])
    assert_same_rows(
        shards.occurrences(7),
        [token_row[:3] for token_row in token_rows if token_row[3] == 7],
    )
    token_counts = Counter(token_row[3] for token_row in token_rows)
    assert_same_rows(
        shards.counts([7, 262, 60_000]),
        [(7, token_counts[7]), (262, token_counts[262]), (60_000, 0)],
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(documents(spark, []), path)


def test_empty_input_produces_no_tokens_or_pieces(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path / "tokens"))
        .documents()
        .collect()
        == []
    )
    assert pack_documents(documents(spark, [])).collect() == []


@given(st.lists(st.integers(1, 200), max_size=80))
def test_at_most_one_sequence_needs_padding_and_each_token_is_packed_once(lengths):
    tiers = pack_tiers(lengths, [16, 32, 64])
    padding_lengths = [
        window - sum(piece.length for piece in sequence)
        for window, tier in tiers.items()
        for sequence in tier
    ]
    assert min(padding_lengths, default=0) >= 0 and sum(map(bool, padding_lengths)) <= 1
    pieces = [
        piece for tier in tiers.values() for sequence in tier for piece in sequence
    ]
    packed_positions = sorted(
        (piece.document, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    )
    assert packed_positions == [
        (document, offset)
        for document, length in enumerate(lengths)
        for offset in range(length)
    ]


def reference_packing(
    lengths: list[int], windows: list[int]
) -> list[tuple[int, list[int]]]:
    """Return each sequence's window and piece lengths, using greedy best fit with a full scan of the remaining pieces."""
    sequences = [(windows[-1], [windows[-1]])] * sum(
        length // windows[-1] for length in lengths
    )
    remaining = [remainder for length in lengths if (remainder := length % windows[-1])]
    while remaining:
        window = min(size for size in windows if size >= max(remaining))
        piece_lengths = []
        while remaining and (free_space := window - sum(piece_lengths)):
            best_fit = max(
                (length for length in remaining if length <= free_space),
                default=min(remaining),
            )
            remaining.remove(best_fit)
            remaining += [best_fit - free_space] * (best_fit > free_space)
            piece_lengths.append(min(best_fit, free_space))
        sequences.append((window, piece_lengths))
    return sorted(sequences)


def test_sequences_match_reference_packing(spark, sample_dir):
    lengths = [
        len(reference_token_ids(row["text"], 1))
        for row in read_stored_documents(sample_dir)
    ]
    sequences_df = build_padded_sequences(
        pack_documents(spark.read.parquet(f"{sample_dir}/documents.parquet")), pad_id=0
    )
    assert sorted(
        to_tuples(sequences_df.select("window", "piece_lengths"))
    ) == reference_packing(lengths, [512, 1024, 2048])


def test_long_windows_are_filled_with_pieces_from_shorter_tiers():
    tiers = pack_tiers([12, 4, 7, 1, 3, 1], [4, 8, 16])
    lengths = {
        window: [[piece.length for piece in sequence] for sequence in tier]
        for window, tier in tiers.items()
    }
    assert lengths == {16: [[12, 4]], 8: [[7, 1]], 4: [[3, 1]]}


def test_steps_have_equal_token_counts_and_balanced_attention_cost():
    lengths = np.random.default_rng(4).lognormal(5.5, 1, 4000).astype(int) + 1
    steps = balance_steps(pack_tiers(lengths.tolist(), [512, 1024, 2048]), 16_384)
    assert sum(step.window * len(step.sequences) != 16_384 for step in steps) <= 3
    costs = [list(map(attention_cost, step.sequences)) for step in steps]
    assert sum(map(sum, costs)) > 0.95 * sum(
        max(step_costs) * len(step_costs) for step_costs in costs
    )


def test_corpus_is_fully_packed_with_minimal_padding(spark, sample_dir):
    token_ids_by_doc = {
        row["doc_id"]: reference_token_ids(row["text"], 1)
        for row in read_stored_documents(sample_dir)
    }
    pieces = to_records(packed_pieces(spark, sample_dir))
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            packed(token_ids[piece["start"] :][: piece["length"]])
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert {piece["window"] for piece in pieces} == {512, 1024, 2048}
    assert (
        max(sequence_lengths.values()) == 2048
        and sum(length not in (512, 1024, 2048) for length in sequence_lengths.values())
        <= 1
    )


def test_edge_case_rows_are_fully_packed_independent_of_partitioning(spark):
    input_df = documents(spark, make_edge_case_rows(), clashing=True)
    options = {"windows": (64, 256), "pool_text_bytes": 200_000}
    pieces_df = pack_documents(input_df, **options)
    assert_same_rows(pieces_df, pack_documents(input_df.repartition(7), **options))
    sequences = to_records(build_padded_sequences(pieces_df, pad_id=60_000))
    assert all(len(row["ids"]) == 4 * row["window"] for row in sequences)
    token_counts = Counter(
        np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4").tolist()
    )
    assert token_counts.pop(60_000) < 2 * 256
    assert token_counts == Counter(
        token
        for _, text in make_edge_case_rows()
        for token in reference_token_ids(text, 1)
    )


def test_duplicate_rows_exceeding_pool_size_are_packed_without_overflow(spark):
    pieces_df = pack_documents(
        documents(spark, [(1, "one row " * 20)] * 300),
        windows=[64],
        pool_text_bytes=2000,
    )
    assert to_tuples(pieces_df.selectExpr("sum(length)")) == [
        (300 * len(reference_token_ids("one row " * 20, 1)),)
    ]
    assert (
        pieces_df.groupBy("sequence_id")
        .sum("length")
        .filter("`sum(length)` > 64")
        .isEmpty()
    )
