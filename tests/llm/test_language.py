import random
import zlib
from string import ascii_lowercase

import numpy as np
import pytest

from tests.compare import assert_same_rows, to_records, to_tuples
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_documents,
)
from tidysheets.llm import language
from tidysheets.llm.language import (
    features,
    fit_language_model,
    fit_svm,
    identify_language,
    filter_by_language_score,
)
from tidysheets.llm.queries import language_predictions

LABELLED_DOCS = [
    (seed, generate_text(seed, 60, lang), lang)
    for seed, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (-1, None, "xx"),
        (-2, "12 34", "xx"),
        (-3, generate_text(1), None),
        LABELLED_DOCS[0],
    ]
    return fit_language_model(
        documents(spark, LABELLED_DOCS + edge_case_rows, clashing=True)
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_stored_documents(sample_dir)}
    rows = to_records(language_predictions(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_model_classifies_by_family_then_language(model):
    assert model.between.rivals == ["germanic", "romance"]
    assert {
        family: classifier.rivals for family, classifier in model.within.items()
    } == {"germanic": ["de", "en"], "romance": ["es", "fr"]}


def test_short_texts_are_classified_ignoring_existing_label(spark, model):
    rows = [
        (doc_id, generate_text(500 + doc_id, 6, lang), "wrong")
        for doc_id, lang in enumerate(list(SYLLABLES) * 5)
    ]
    predictions_df = identify_language(documents(spark, rows), model).select(
        "doc_id", "lang_pred"
    )
    assert_same_rows(predictions_df, list(enumerate(list(SYLLABLES) * 5)))


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    input_df = documents(spark, make_edge_case_rows(), clashing=True).selectExpr(
        "*", "'old' AS score"
    )
    rows = to_tuples(
        identify_language(input_df, model).select("text", "lang_pred", "score")
    )
    assert len(rows) == len(make_edge_case_rows())
    for text, lang, score in rows:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_filter_drops_texts_in_unknown_languages(spark, model):
    input_df = documents(
        spark,
        [
            (1, generate_text(901)),
            (2, "12 345 !"),
            (3, None),
            (4, "日本語のテキストです"),
        ],
        clashing=True,
    )
    filtered_df = filter_by_language_score(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes and to_tuples(
        filtered_df.select("doc_id")
    ) == [(1,)]


def test_bounded_training_sample_is_deterministic_and_allows_unknown_language_codes(
    spark,
):
    rows = [
        (doc_id, text, {"en": "tlh"}.get(lang, lang))
        for doc_id, text, lang in LABELLED_DOCS
    ] + [(99, generate_text(5), "rare")]
    forward_model, reversed_model = (
        fit_language_model(documents(spark, ordered_rows), 5)
        for ordered_rows in (rows, rows[::-1])
    )
    assert [classifier.rivals for classifier in forward_model.within.values()] == [
        ["de"],
        ["es", "fr"],
        ["rare", "tlh"],
    ]
    assert np.array_equal(forward_model.between.weights, reversed_model.between.weights)


def test_fits_all_seventy_languages_or_raises_on_model_size_limit(spark):
    # Synthetic languages, each with its own 12 random syllables.
    rng = random.Random(4)
    syllables = {
        f"x{n}": ["".join(rng.choices(ascii_lowercase, k=3)) for _ in range(12)]
        for n in range(70)
    }

    def make_rows(docs_per_lang: int) -> list[tuple]:
        return [
            (
                0,
                " ".join("".join(rng.choices(lang_syllables, k=2)) for _ in range(40)),
                lang,
            )
            for lang, lang_syllables in syllables.items()
            for _ in range(docs_per_lang)
        ]

    train_df = documents(spark, make_rows(3))
    predictions_df = identify_language(
        documents(spark, make_rows(1)), fit_language_model(train_df)
    )
    assert_same_rows(
        predictions_df.select("lang", "lang_pred"), [(lang, lang) for lang in syllables]
    )
    for n_svms in (10, 100):
        with pytest.raises(ValueError, match="max_model_bytes"):
            fit_language_model(train_df, max_model_bytes=n_svms * language.SVM_BYTES)


def test_predictions_match_full_margin_matrix_and_ties_pick_first_class(spark, model):
    def reference_predict(classifier, text: str) -> tuple[str, float]:
        vector = np.zeros(len(classifier.weights))
        margins = np.zeros((len(classifier.rivals),) * 2)
        np.put(vector, *features(text))
        margins[np.triu_indices(len(margins), 1)] = vector @ classifier.weights
        min_margins = (margins - margins.T + np.diag([np.inf] * len(margins))).min(
            axis=1
        )
        return classifier.rivals[min_margins.argmax()], 1 / (
            1 + np.exp(-language.MARGIN_SLOPE * min_margins.max())
        )

    mixed_lang_rows = [
        (0, f"{generate_text(700, 3, first)} {generate_text(701, 3, second)}")
        for first in SYLLABLES
        for second in SYLLABLES
    ]
    input_df = documents(spark, mixed_lang_rows)
    for row in to_records(identify_language(input_df, model)):
        family, family_score = reference_predict(model.between, row["text"])
        lang, lang_score = reference_predict(model.within[family], row["text"])
        assert (row["lang_pred"], row["score"]) == (
            lang,
            pytest.approx(family_score * lang_score, rel=1e-4),
        )

    def with_zero_weights(classifier):
        return classifier._replace(weights=0 * classifier.weights)

    tied_model = model._replace(
        between=with_zero_weights(model.between),
        within={n: with_zero_weights(c) for n, c in model.within.items()},
    )
    assert set(
        to_tuples(identify_language(input_df, tied_model).select("lang_pred", "score"))
    ) == {("de", 0.25)}


@pytest.mark.parametrize(
    "rows, answer", [([], ("und", 0.0)), (LABELLED_DOCS[:1], ("en", 1.0))]
)
def test_model_with_zero_or_one_language_predicts_a_constant(spark, rows, answer):
    model = fit_language_model(documents(spark, rows))
    input_df = documents(spark, [(1, "some words")])
    assert to_tuples(
        identify_language(input_df, model).select("lang_pred", "score")
    ) == [answer]
    assert filter_by_language_score(input_df, model).count() == 1
    assert identify_language(documents(spark, []), model).collect() == []


def test_features_are_normalized_and_independent_of_chunk_size(monkeypatch):
    expected = features(generate_text(1))
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 7)
    assert all(
        map(np.array_equal, features(generate_text(1)), expected)
    ) and np.linalg.norm(expected[1]) == pytest.approx(1)


def test_svm_converges_to_closed_form_solution_for_two_points():
    feature_values = np.ones(1, np.float32)
    weights = fit_svm(
        [(np.array([0]), feature_values), (np.array([1]), feature_values)],
        np.array([1, -1]),
    )
    assert weights[:2] == pytest.approx(
        np.array([1, -1]) * 2 * language.SVM_COST / (1 + 2 * language.SVM_COST)
    )
