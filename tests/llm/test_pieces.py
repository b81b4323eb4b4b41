from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_documents,
)
from tidysheets.llm import merges, pieces
from tidysheets.llm.pieces import decode_pieces, encode_pieces
from tidysheets.llm.queries import dropout_segmentations


@cache
def loaded() -> tuple:
    model = pieces._load_model(None)
    return model, merges.build_merge_table(model), pieces._build_vocabulary(model)


def segment(texts: list[str], dropout: float, key: int = 5) -> list[list[int]]:
    keys = np.full(len(texts), key * 2**44, np.uint64)
    return pieces.segment(
        pa.array(texts, pa.string()), keys, *loaded()[1:], dropout
    ).to_pylist()


def reference_bpe_encode(text: str, dropout: float, key: int = 5) -> list[int]:
    """Encode the whole text by repeatedly applying the highest-scoring merge that survives hash-based dropout."""
    model = loaded()[0]
    threshold = np.uint64(int(dropout * 2**63))
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    while True:
        candidates = [
            (-model.get_score(piece_id), index)
            for index, ((start, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := model.piece_to_id(left + right))
            and merges._survives_dropout(
                np.array([key * 2**44 + start], np.uint64),
                np.array([piece_id]),
                threshold,
            )[0]
        ]
        if not candidates:
            return [model.piece_to_id(symbol) for _, symbol in symbols]
        index = min(candidates)[1]
        symbols[index : index + 2] = [
            (symbols[index][0], symbols[index][1] + symbols[index + 1][1])
        ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("the ring  \n.,'é日🛢1\x00") | st.characters(codec="utf-8")
        ),
        min_size=1,
        max_size=4,
    )
)
def test_matches_sentencepiece_without_dropout_and_round_trips_with_dropout(texts):
    texts = [text.replace("▁", "") for text in texts]
    assert segment(texts, 0.0) == loaded()[0].encode(texts)
    assert [loaded()[0].decode(ids) for ids in segment(texts, 0.3)] == texts


def test_edge_case_texts_and_long_spans_match_sentencepiece():
    texts = [(text or "").replace("▁", "") for text in EDGE_CASE_TEXTS] + [
        "thereinander" * 40
    ]
    assert segment(texts, 0.0) == loaded()[0].encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_bpe_on_short_and_long_spans(dropout):
    texts = [
        generate_text(1, 12).replace("\n", " "),
        "thereinander" * 7,
        " " * 70 + "x",
    ]
    assert segment(texts, dropout) == [
        reference_bpe_encode(text, dropout) for text in texts
    ]


def test_piece_count_grows_with_dropout_and_segmentation_depends_on_key():
    piece_counts = [
        len(segment([generate_text(1)], dropout)[0]) for dropout in (0, 0.1, 0.5, 1)
    ]
    assert (
        piece_counts == sorted(set(piece_counts))
        and piece_counts[-1] == len(generate_text(1)) + 1
    )
    assert segment([generate_text(1)], 0.1, key=1) != segment(
        [generate_text(1)], 0.1, key=2
    )


def test_encoded_corpus_decodes_losslessly_with_sentencepiece(spark, sample_dir):
    rows = to_tuples(dropout_segmentations(spark, sample_dir))
    decoded = [
        (doc_id, loaded()[0].decode(ids), n_pieces == len(ids) and lossless)
        for doc_id, ids, n_pieces, lossless in rows
    ]
    assert_same_rows(
        decoded,
        [
            (row["doc_id"], row["text"], True)
            for row in read_stored_documents(sample_dir)
        ],
    )


def test_edge_case_rows_round_trip_and_encoding_depends_on_seed_not_partitioning(spark):
    input_df = documents(spark, make_edge_case_rows(), clashing=True).selectExpr(
        "*", "'old' AS piece_ids"
    )
    encoded_df = encode_pieces(input_df, seed=1)
    decoded_df = decode_pieces(encoded_df.drop("text")).select(
        "doc_id", "text", "lossless"
    )
    assert_same_rows(
        decoded_df,
        [(doc_id, text or "", True) for doc_id, text in make_edge_case_rows()],
    )
    reencoded_dfs = [encode_pieces(input_df.coalesce(1), seed=seed) for seed in (1, 2)]
    ids = [
        sorted(to_tuples(df.select("piece_ids"))) for df in (encoded_df, *reencoded_dfs)
    ]
    assert ids[0] == ids[1] != ids[2]


def test_decode_handles_invalid_ids_and_empty_input(spark):
    input_df = spark.createDataFrame(
        [(None,), ([],), ([1, 272, None, -4, 10**6, 2],), ([258],)],
        "piece_ids array<int>",
    )
    assert to_tuples(decode_pieces(input_df).select("text")) == [
        (None,),
        ("",),
        ("the",),
        ("�",),
    ]
    assert decode_pieces(encode_pieces(documents(spark, []))).collect() == []
