import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_records, to_tuples
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_documents,
    tokenize_words,
)
from tidysheets.llm import ngram_counts
from tidysheets.llm.interpolation import (
    expectation_maximisation,
    fit_interpolation_weights,
    score_documents,
)
from tidysheets.llm.queries import language_model_scores


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["\t"] * (order - 1) + tokenize_words(ascii_lower(text)) + ["\n"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceModel:
    def __init__(self, texts: list[str | None]):
        self.counts = Counter(
            gram
            for text in texts
            for order in (1, 2, 3)
            for gram in ngrams(text, order)
        )
        self.contexts = Counter(gram[:-1] for gram in self.counts.elements())
        self.distinct = sum(len(gram) == 1 for gram in self.counts)

    def base(self, text: str | None) -> tuple:
        counts = [self.counts[gram] for gram in ngrams(text, 1)]
        total = self.contexts[()]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (self.distinct + 1)))
            for count in counts
        )
        return len(counts), sum(map(bool, counts)), total, score

    def score(self, text: str | None, weights: np.ndarray) -> float:
        log_prob = 0.0
        for trigram in ngrams(text, 3):
            prob = 1 / (self.distinct + 1)
            for level, gram in enumerate((trigram[2:], trigram[1:], trigram)):
                if context_count := self.contexts[gram[:-1]]:
                    weight = weights[level, context_count.bit_length()]
                    prob = (
                        weight * self.counts[gram] / context_count + (1 - weight) * prob
                    )
            log_prob += math.log10(prob)
        return log_prob


def test_counts_are_exact_and_held_out_score_beats_baseline(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_stored_documents(sample_dir)}
    rows = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 10 == 0, text)
        for doc_id, text in texts.items()
    ]
    model = ReferenceModel([text for _, held_out, text in rows if not held_out])
    actual = to_records(language_model_scores(spark, sample_dir))
    assert_same_rows(
        [tuple(row.values())[:6] for row in actual],
        [(*row[:2], *model.base(row[2])) for row in rows],
    )
    held_out_rows = [row for row in actual if row["held_out"]]
    assert (
        sum(row["base_score"] for row in held_out_rows)
        < sum(row["score"] for row in held_out_rows)
        < 0
    )


def test_edge_case_scores_match_reference_across_many_blocks_and_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "BUCKET_KEYS", 5000)
    rows = make_edge_case_rows()
    is_training = F.expr("doc_id % 4 != 0")
    input_df = documents(spark, rows, clashing=True)
    weights = fit_interpolation_weights(
        ngram_counts.count_ngrams(input_df, is_training, 3, block_bytes=3000)
    )
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 4]
    )
    scores_df = score_documents(input_df, is_training, block_bytes=3000)
    assert_same_rows(
        scores_df.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
        ),
        [
            (doc_id, *model.base(text), model.score(text, weights))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scoring_pass_avoids_shuffle_and_leaves_no_catalog_tables(spark, order):
    tables_before = to_tuples(spark.sql("SHOW TABLES"))
    scores_df = score_documents(
        documents(spark, make_edge_case_rows()), F.lit(True), order, block_bytes=3000
    )
    assert len(scores_df.collect()) == len(make_edge_case_rows())
    assert "Exchange" not in scores_df._jdf.queryExecution().executedPlan().toString()
    assert to_tuples(spark.sql("SHOW TABLES")) == tables_before


@pytest.mark.parametrize(
    "setting",
    ["spark.sql.sources.bucketing.enabled", "spark.sql.unionOutputPartitioning"],
)
def test_null_and_duplicate_rows_match_reference_when_stored_partitioning_is_ignored(
    spark, settings, setting
):
    rows = [(1, "a b a"), (1, "a b a"), (1, "b c"), (None, "a c"), (2, None), (3, "")]
    settings({setting: "false"})
    scores_df = score_documents(documents(spark, rows), F.lit(True), block_bytes=1)
    model = ReferenceModel([text for _, text in rows])
    assert_same_rows(
        scores_df.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        [(doc_id, *model.base(text)) for doc_id, text in rows],
    )


def test_partition_count_scales_with_corpus_size(spark, tmp_path):
    partition_counts = []
    for num_docs in (40, 160):
        path = str(tmp_path / str(num_docs))
        documents(
            spark, [(seed, generate_text(seed)) for seed in range(num_docs)]
        ).write.parquet(path)
        corpus = ngram_counts.count_ngrams(
            spark.read.parquet(path), F.lit(True), 1, block_bytes=10_000
        )
        partition_counts.append(
            corpus.blocks.groupBy("block").count().rdd.getNumPartitions()
        )
    assert partition_counts[1] > 2 * partition_counts[0]


@pytest.mark.parametrize(("words", "width"), [(126, 1), (128, 2), (2**15, 4)])
def test_counts_use_narrowest_integer_width_without_overflow(spark, words, width):
    rows = [(1, "a " * words), (1, "a " * words), (None, None)]
    corpus = ngram_counts.count_ngrams(
        documents(spark, rows), F.lit(True), 1, block_bytes=1
    )
    assert_same_rows(
        corpus.answers.select(F.length("counts")),
        [(width,), (2 * width,), (2 * width,)],
    )
    counts_df = corpus.map_blocks(
        lambda _, lookups: pa.table({"count": next(lookups).counts}), "count bigint"
    )
    assert_same_rows(counts_df, [(2 * words,)] * 2 + [(3,)] * 3)


def test_weights_fit_markov_order_of_source_and_ignore_held_out_texts(spark):
    rng = random.Random(1)

    def generate_markov_text() -> str:
        words = [rng.randrange(20)]
        for _ in range(150):
            words.append((words[-1] * 7 + rng.randrange(2)) % 20)
        return " ".join(map(str, words))

    rows = [(doc_id, generate_markov_text()) for doc_id in range(60)] + [
        (-1, generate_markov_text())
    ]
    corpora = (
        documents(spark, rows + extra_rows)
        for extra_rows in ([], [(-2, "0 0 0 0 " * 500)])
    )
    scored_dfs = (
        score_documents(corpus, training=F.expr("doc_id >= 0")) for corpus in corpora
    )
    perplexities = [
        dict(to_tuples(df.select("doc_id", "perplexity"))) for df in scored_dfs
    ]
    assert (
        perplexities[0][-1] == pytest.approx(perplexities[1][-1])
        and 2 < perplexities[0][-1] < 2.3
    )


def test_binned_fit_matches_per_token_fit_on_leave_one_out_likelihood(spark):
    rng, texts = random.Random(2), []
    for _ in range(40):
        words = [0]
        for _ in range(80):
            words.append(
                (words[-1] * 7 + 1) % 60
                if rng.random() < 0.5
                else int(60 * rng.random() ** 3)
            )
        texts.append(" ".join(map(str, words)))

    token_stats = []
    for index, text in enumerate(texts):
        loo_model = ReferenceModel(texts[:index] + texts[index + 1 :])
        for trigram in ngrams(text, 3):
            loo_counts = [
                (loo_model.counts[gram], loo_model.contexts[gram[:-1]])
                for gram in (trigram[2:], trigram[1:], trigram)
            ]
            token_stats.append(
                [
                    (context_count.bit_length(), count / max(context_count, 1))
                    for count, context_count in loo_counts
                ]
            )
    buckets, estimates = np.array(token_stats).T
    buckets, uniform = buckets.astype(int), 1 / (ReferenceModel(texts).distinct + 1)

    def mixture_components(weights: np.ndarray) -> np.ndarray:
        """Return the contribution of the uniform distribution and each n-gram order to every token's probability."""
        level_weights = np.vstack(
            [np.ones(len(token_stats)), np.take_along_axis(weights, buckets, axis=1)]
        )
        backoff_mass = [
            np.prod(1 - level_weights[level + 1 :], axis=0) for level in range(4)
        ]
        return (
            level_weights
            * backoff_mass
            * np.vstack([np.full(len(token_stats), uniform), estimates])
        )

    exact_weights = np.tile(np.minimum(np.arange(64), 0.5), (3, 1))
    for _ in range(300):
        responsibilities = mixture_components(exact_weights) / mixture_components(
            exact_weights
        ).sum(axis=0)
        for level, bucket in enumerate(buckets):
            cumulative_mass = np.bincount(
                bucket, responsibilities[: level + 2].sum(axis=0), 64
            )
            exact_weights[level] = np.bincount(
                bucket, responsibilities[level + 1], 64
            ) / np.maximum(cumulative_mass, 1e-12)

    fitted_weights = fit_interpolation_weights(
        ngram_counts.count_ngrams(
            documents(spark, enumerate(texts)), F.lit(True), 3, 3000
        )
    )
    expected, actual = (
        np.log(mixture_components(weights).sum(axis=0)).mean()
        for weights in (exact_weights, fitted_weights)
    )
    assert actual == pytest.approx(expected, abs=0.01)


def test_expectation_maximisation_recovers_known_mixture_weight():
    estimates = np.array([0.7, 0.3, 0.0, 0.0])
    token_counts = 1e6 * (0.6 * estimates + 0.4 * 0.25)
    weights = expectation_maximisation(
        token_counts, [np.full(4, 3)], [estimates], uniform=0.25
    )
    assert weights[0, [0, 3, 40]] == pytest.approx([0, 0.6, 0.6], abs=1e-3)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_log_probability_is_zero_without_training_data(spark, rows):
    scores_df = score_documents(documents(spark, rows), F.lit(False), order=2)
    assert_same_rows(
        scores_df.select("doc_id", "n_known", "score"),
        [(doc_id, 0, 0.0) for doc_id, _ in rows],
    )
