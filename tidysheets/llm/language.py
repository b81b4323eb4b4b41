"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear SVMs on hashed byte n-grams of the whole text. The SVMs within a family are trained
only on closely related languages, so they learn the features that distinguish them. The SVMs are fitted in parallel,
one task each, by dual coordinate descent (Hsieh et al., ICML 2008).
"""

import math
from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysheets.llm.frames import TEXT, persist_table, with_text_fields
from tidysheets.operators.combining import aggregate, top_per_group

UNDETERMINED = "und"

# Families of closely related languages, by ISO 639-1 code. Unlisted languages are clustered by similarity.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az kk ky tk tr tt uz",
    "semitic": "am ar he mt",
    "iranian": "fa ku ps tg",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in LANGUAGE_FAMILIES.items()
    for code in codes.split()
}

MAX_EXAMPLES = 1000
MAX_MODEL_BYTES = 256 * 2**20
SLOTS_PER_EXAMPLE = 4

FEATURE_BITS = 15
SVM_BYTES = 4 * 2**FEATURE_BITS
PROFILE_SIZE = 2048
GOLDEN_RATIO_HASH = np.uint32(0x9E3779B1)
LONGEST_NGRAM = 4
BYTES_AT_ONCE = 2**20

# Each training example is augmented with excerpts of these word counts to improve accuracy on short texts.
EXCERPT_WORDS = (2, 10)

SVM_COST = 4.0
EPOCHS = 10

# Sigmoid slope that maps a margin to a confidence: 0.5 at the decision boundary, 0.98 at the target margin of 1.
MARGIN_SLOPE = 4.0

LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

Features = tuple[np.ndarray, np.ndarray]


class OneVsOneClassifier(NamedTuple):
    """A multiclass classifier over the class labels in `rivals`.

    Column `i` of `weights` is the SVM for class pair `i`. A positive margin favours the first class of the pair.
    """

    rivals: list[str]
    weights: np.ndarray


class LanguageModel(NamedTuple):
    """A family classifier (`between`) and one language classifier per family (`within`)."""

    between: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_model_bytes: int = MAX_MODEL_BYTES,
    family_by_lang: Mapping[str, str] = FAMILY_BY_LANGUAGE,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping rows with a null language or no letters.

    Every language is trained on at most `max_examples` distinct texts, sampled by hash. The same cap applies to each
    family across all of its languages. The model needs 128 kB per class pair, so the default `max_model_bytes` fits
    about 300 languages. If the model would exceed it, `ValueError` is raised before any SVM is fitted.
    """
    spark = labelled_df.sparkSession
    examples = labelled_df.selectExpr("CAST(lang AS STRING) AS lang", f"{TEXT} AS text")
    examples = examples.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").selectExpr(
        "*", "xxhash64(text) AS draw"
    )
    sample_keys = persist_table(_sample_examples(examples, max_examples))
    max_svms = max_model_bytes // SVM_BYTES
    train_langs = sorted(
        lang for (lang,) in sample_keys.select("lang").distinct().take(max_svms + 2)
    )
    _check_model_size(len(train_langs) - 1, max_svms)
    # Safe to broadcast: at most `max_examples` keys per language, and the language count was checked above.
    sample = examples.join(F.broadcast(sample_keys), ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )

    langs_by_family: dict[str, list[str]] = {}
    family_by_lang = {
        **_cluster_languages(
            sample, [lang for lang in train_langs if lang not in family_by_lang]
        ),
        **family_by_lang,
    }
    for lang in train_langs:
        langs_by_family.setdefault(family_by_lang[lang], []).append(lang)
    classes_by_classifier = {
        "": {family: langs_by_family[family] for family in sorted(langs_by_family)}
    }
    classes_by_classifier |= {
        family: {lang: [lang] for lang in langs}
        for family, langs in langs_by_family.items()
    }
    _check_model_size(
        sum(math.comb(len(classes), 2) for classes in classes_by_classifier.values()),
        max_svms,
    )
    assignments = [
        (lang, classifier_name, pair, sign)
        for classifier_name, classes in classes_by_classifier.items()
        for pair, class_names in enumerate(combinations(classes, 2))
        for sign, class_name in zip((1, -1), class_names)
        for lang in classes[class_name]
    ]
    svm_weights = {}
    if assignments:
        assignments = spark.createDataFrame(
            assignments, "lang string, contest string, pair int, sign int"
        )
        sample = top_per_group(
            sample.join(F.broadcast(assignments), "lang"),
            ["contest", "pair", "sign"],
            "draw",
            max_examples,
        )
        weights_df = sample.groupBy("contest", "pair").applyInArrow(
            _fit_pair_svm, "contest string, pair int, weights binary"
        )
        svm_weights = {
            (row.contest, row.pair): np.frombuffer(row.weights, np.float32)
            for row in weights_df.collect()
        }

    def build_classifier(name: str) -> OneVsOneClassifier:
        weights = [
            svm_weights[name, pair]
            for pair in range(math.comb(len(classes_by_classifier[name]), 2))
        ]
        return OneVsOneClassifier(
            list(classes_by_classifier[name]),
            np.array(weights, np.float32).reshape(-1, 2**FEATURE_BITS).T.copy(),
        )

    return LanguageModel(
        build_classifier(""),
        {family: build_classifier(family) for family in langs_by_family},
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, the product of both stages' confidences. Only `text` is read.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model is empty. Each stage picks
    the class with the highest minimum margin against the other classes. Ties are broken alphabetically.
    """
    # Use built-in containers so that executors can deserialize them without this package.
    classifiers = {
        name: tuple(classifier)
        for name, classifier in {"": model.between, **model.within}.items()
    }
    broadcast_classifiers = documents.sparkSession.sparkContext.broadcast(classifiers)

    def predict(texts: pa.Array) -> dict:
        predictions = [
            _predict_language(text, broadcast_classifiers.value)
            for text in texts.to_pylist()
        ]
        langs = [lang for lang, _ in predictions]
        scores = [score for _, score in predictions]
        return {
            "lang_pred": pa.array(langs, pa.string()),
            "score": pa.array(scores, pa.float64()),
        }

    return with_text_fields(documents, predict, "lang_pred string, score double")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents identified as a known language with a score of at least `min_score`, preserving the input schema.

    An empty model cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.within:
        return documents.filter(rf"{TEXT} RLIKE '\\p{{L}}'")
    scored_df = identify_language(
        documents.select("text", F.struct("*").alias("document")), model
    )
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("document.*")


def features(text: str) -> Features:
    """Return a sparse unit vector: hashed n-gram indices and the square roots of their relative frequencies."""
    text_bytes = np.frombuffer(
        f" {text.lower()} ".encode().translate(LETTERS_ONLY_TABLE), np.uint8
    )
    counts = np.zeros(2**FEATURE_BITS, np.int64)
    for start in range(0, len(text_bytes), BYTES_AT_ONCE):
        chunk = text_bytes[start : start + BYTES_AT_ONCE + LONGEST_NGRAM - 1].astype(
            np.uint32
        )
        ngrams = [chunk]
        for length in range(1, LONGEST_NGRAM):
            ngrams.append(ngrams[-1][:-1] << 8 | chunk[length:])
        hashes = (
            np.concatenate([codes[:BYTES_AT_ONCE] for codes in ngrams])
            * GOLDEN_RATIO_HASH
        )
        np.add.at(counts, hashes >> (32 - FEATURE_BITS), 1)
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices]
    return indices, np.sqrt(counts / counts.sum()).astype(np.float32)


def fit_svm(examples: list[Features], labels: np.ndarray) -> np.ndarray:
    """Return the weights that minimise squared hinge loss on unit vectors, using balanced class weights."""
    regularization = (
        np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0)) / SVM_COST
    )
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(labels)):
            indices, values = examples[i]
            gradient = (
                labels[i] * float(weights[indices] @ values)
                - 1
                + regularization[i] * duals[i]
            )
            if step := max(-gradient / (1 + regularization[i]), -duals[i]):
                duals[i] += step
                weights[indices] += np.float32(step * labels[i]) * values
    return weights


def _sample_examples(examples: DataFrame, max_examples: int) -> DataFrame:
    """Return the `lang` and `draw` (text hash) keys of the training sample.

    Texts are hashed into a fixed number of slots and only the minimum hash in each slot is kept, so no task has to
    process all rows of a language, however large it is.
    """
    slotted_df = examples.selectExpr(
        "lang", "draw", f"pmod(draw, {SLOTS_PER_EXAMPLE * max_examples:d}) AS slot"
    )
    min_hashes_df = aggregate(slotted_df, ["lang", "slot"], "min(draw) AS draw")
    return top_per_group(min_hashes_df, ["lang"], "draw", max_examples).select(
        "lang", "draw"
    )


def _check_model_size(num_svms: int, max_svms: int) -> None:
    if num_svms > max_svms:
        raise ValueError(
            f"These languages need {num_svms * SVM_BYTES} bytes or more. Raise max_model_bytes."
        )


def _cluster_languages(sample: DataFrame, langs: list[str]) -> dict[str, str]:
    """Cluster languages into families, most similar first, capped at the size that minimises the total SVM count."""
    if len(langs) < 2:
        return {lang: f"={lang}" for lang in langs}
    profiles_df = (
        sample.filter(F.col("lang").isin(langs))
        .groupBy("lang")
        .applyInArrow(_compute_language_profile, "lang string, sums binary")
    )
    profiles = {lang: np.frombuffer(sums) for lang, sums in profiles_df.collect()}
    max_size = round((2 * len(langs)) ** (1 / 3))
    clusters = {lang: {lang} for lang in langs}
    for first, second in sorted(
        combinations(langs, 2), key=lambda pair: -profiles[pair[0]] @ profiles[pair[1]]
    ):
        if len(merged := clusters[first] | clusters[second]) <= max_size:
            clusters.update(dict.fromkeys(merged, merged))
    return {lang: f"={min(clusters[lang])}" for lang in langs}


def _compute_language_profile(sample: pa.Table) -> pa.Table:
    """Return the L2-normalised sum of one language's feature vectors, reduced to `PROFILE_SIZE` dimensions."""
    sums = np.zeros(PROFILE_SIZE)
    for indices, values in map(features, sample.sort_by("draw")["text"].to_pylist()):
        sums += np.bincount(indices % PROFILE_SIZE, values, PROFILE_SIZE)
    return pa.table(
        {"lang": sample["lang"][:1], "sums": [(sums / np.linalg.norm(sums)).tobytes()]}
    )


def _fit_pair_svm(sample: pa.Table) -> pa.Table:
    sample, examples, labels = (
        sample.sort_by([("draw", "ascending"), ("sign", "ascending")]),
        [],
        [],
    )
    for text, text_hash, label in zip(
        *(sample[name].to_pylist() for name in ("text", "draw", "sign"))
    ):
        words = text.split()
        excerpts = [
            " ".join(words[text_hash % len(words) :][:size]) for size in EXCERPT_WORDS
        ]
        examples += map(features, [text, *excerpts])
        labels += [label] * (1 + len(excerpts))
    weights = fit_svm(examples, np.array(labels))
    return pa.table(
        {
            "contest": sample["contest"][:1],
            "pair": sample["pair"][:1],
            "weights": [weights.tobytes()],
        }
    )


def _predict_language(text: str, classifiers: dict[str, tuple]) -> tuple[str, float]:
    if len(classifiers) == 1 or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    vector = features(text)
    family, family_confidence = _predict_one_vs_one(vector, *classifiers[""])
    lang, confidence = _predict_one_vs_one(vector, *classifiers[family])
    return lang, family_confidence * confidence


def _predict_one_vs_one(
    vector: Features, classes: list[str], weights: np.ndarray
) -> tuple[str, float]:
    indices, values = vector
    min_margins = [math.inf] * len(classes)
    margins = (values @ weights.take(indices, axis=0)).tolist()
    for (first, second), margin in zip(combinations(range(len(classes)), 2), margins):
        min_margins[first], min_margins[second] = min(min_margins[first], margin), min(
            min_margins[second], -margin
        )
    return (
        classes[min_margins.index(max(min_margins))],
        (1 + math.tanh(MARGIN_SLOPE * max(min_margins) / 2)) / 2,
    )
