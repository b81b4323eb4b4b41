"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_0(w) = 1 / (V + 1)
    P_n(w | h) = weight_n[bucket(h)] * c(h w) / c(h) + (1 - weight_n[bucket(h)]) * P_n-1(w | shorter h)

Contexts are bucketed by the bit length of their count, so frequent contexts can be weighted more heavily than rare
ones, and unseen contexts get zero weight. The weights maximise the leave-one-out likelihood: each training document is
held out in turn and predicted from all the others. Documents outside the training set never affect the model.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysheets.llm.frames import persist_table
from tidysheets.llm.ngram_counts import (
    BLOCK_BYTES,
    Block,
    CountedCorpus,
    NgramLookup,
    CorpusTotals,
    count_ngrams,
)
from tidysheets.llm.texts import lengths_to_offsets, lengths_to_span_indices

MAX_ORDER = 3
BUCKETS = 64
BASELINE_PSEUDOCOUNT = 0.1

# Expectation-maximisation (EM) converges when an iteration changes the per-token log likelihood by less than this.
TOLERANCE = 1e-8

SCORES_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = MAX_ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where `training` is true, then score all documents.

    Tokens are the words, with ASCII letters lowercased, plus an end-of-text token. Returns one row per document with:

    - `doc_id` and `training`;
    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (total training tokens in the corpus);
    - `base_score`, the baseline log10 probability under a unigram model with add-0.1 smoothing;
    - `score`, the log10 probability under the interpolated model, and the per-token `perplexity`.

    Null or blank text yields only the end-of-text token. Duplicate rows are counted and scored once per occurrence,
    with or without an id. A null in `training` is treated as false. With no training data, every token has
    probability 1.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    corpus = count_ngrams(documents, training, order, block_bytes)
    scores = corpus.map_blocks(
        partial(
            _score_block,
            totals=corpus.totals,
            weights=fit_interpolation_weights(corpus),
        ),
        SCORES_SCHEMA,
    )
    return scores.selectExpr(
        "*",
        f"{corpus.totals.tokens}L AS train_tokens",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def fit_interpolation_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the interpolation weight for each n-gram order (rows) and context bucket (columns).

    A single pass bins all held-out tokens into histogram cells by context bucket and by probability estimate, quantized
    to a factor of four. The number of cells is polylogarithmic in the corpus size, so EM runs on the driver without
    further passes over the data.
    """
    levels = range(corpus.order)
    estimate_cols = [f"estimate_{level}" for level in levels]
    schema = f"cell bigint, tokens bigint, {', '.join(f'{name} double' for name in estimate_cols)}"
    cells_df = corpus.map_blocks(
        partial(_aggregate_held_out_cells, totals=corpus.totals), schema
    )
    cells_df = cells_df.groupBy("cell").agg(
        *(F.sum(name).alias(name) for name in ["tokens", *estimate_cols])
    )
    histogram = persist_table(cells_df).toArrow().sort_by("cell")
    cell_ids = histogram["cell"].to_numpy()
    token_counts = histogram["tokens"].to_numpy()
    buckets = [
        cell_ids // BUCKETS ** (2 * (corpus.order - level) - 1) % BUCKETS
        for level in levels
    ]
    mean_estimates = [
        histogram[name].to_numpy() / token_counts for name in estimate_cols
    ]
    return expectation_maximisation(
        token_counts, buckets, mean_estimates, 1 / (corpus.totals.distinct + 1)
    )


def expectation_maximisation(
    token_counts: np.ndarray,
    buckets: list[np.ndarray],
    estimates: list[np.ndarray],
    uniform: float,
) -> np.ndarray:
    """Fit the interpolation weights by EM from each cell's token count and per-order bucket and probability estimate.

    A pseudocount of 0.5 for both mixture components keeps every weight below 1, so no text has zero probability. A
    bucket with no held-out tokens inherits the weight of the next lower bucket.
    """
    weights = np.full((len(buckets), BUCKETS), 0.5)
    log_likelihood = -np.inf
    weights[:, 0] = 0
    while True:
        probs = [uniform]
        for weight, bucket, estimate in zip(weights, buckets, estimates):
            probs.append(weight[bucket] * estimate + (1 - weight[bucket]) * probs[-1])
        prev_log_likelihood = log_likelihood
        log_likelihood = token_counts @ np.log(probs[-1]) / max(token_counts.sum(), 1)
        if abs(log_likelihood - prev_log_likelihood) < TOLERANCE:
            break
        remaining = token_counts.astype(float)
        for level in reversed(range(len(buckets))):
            bucket = buckets[level]
            expected = (
                remaining * weights[level, bucket] * estimates[level] / probs[level + 1]
            )
            new_weights = (np.bincount(bucket, expected, BUCKETS) + 0.5) / (
                np.bincount(bucket, remaining, BUCKETS) + 1
            )
            weights[level, 1:] = new_weights[1:]
            remaining -= expected
    for weight, bucket in zip(weights, buckets):
        for empty_bucket in np.setdiff1d(np.arange(2, BUCKETS), bucket):
            weight[empty_bucket] = weight[empty_bucket - 1]
    return weights


def _bucketize_counts(context_counts: np.ndarray) -> np.ndarray:
    return np.frexp(context_counts)[1]


def _aggregate_held_out_cells(
    block: Block, lookups: Iterator[NgramLookup], totals: CorpusTotals
) -> pa.Table:
    """Compute leave-one-document-out estimates for each training token and aggregate them by histogram cell."""
    is_training = np.repeat(block.training, block.lengths)
    doc_indices = lengths_to_span_indices(block.lengths)
    context_counts = totals.tokens - block.lengths[doc_indices]
    cell_ids = np.zeros(is_training.sum(), np.int64)
    estimates = []
    for slots, counts in lookups:
        _, doc_slots, in_doc_counts = np.unique(
            doc_indices << 32 | slots, return_inverse=True, return_counts=True
        )
        leave_one_out_counts = counts[slots] - in_doc_counts[doc_slots]
        estimates.append(
            leave_one_out_counts[is_training]
            / np.maximum(context_counts[is_training], 1)
        )
        estimate_bins = np.where(
            estimates[-1] > 0, (3 - np.frexp(estimates[-1])[1]) // 2, 0
        )
        cell_ids = (
            cell_ids * BUCKETS + _bucketize_counts(context_counts[is_training])
        ) * BUCKETS + estimate_bins
        context_counts = block.previous(leave_one_out_counts, totals.documents - 1)
    unique_cells, slots, token_counts = np.unique(
        cell_ids, return_inverse=True, return_counts=True
    )
    sums = {
        f"estimate_{level}": np.bincount(slots, values).astype(float)
        for level, values in enumerate(estimates)
    }
    return pa.table({"cell": unique_cells, "tokens": token_counts, **sums})


def _score_block(
    block: Block,
    lookups: Iterator[NgramLookup],
    totals: CorpusTotals,
    weights: np.ndarray,
) -> pa.Table:
    doc_offsets = lengths_to_offsets(block.lengths)[:-1]
    columns = {
        "doc_id": block.doc_ids,
        "training": block.training,
        "n_tokens": block.lengths,
    }
    probs = 1 / (totals.distinct + 1)
    context_counts = np.full(len(block.words), totals.tokens)
    for level, lookup in enumerate(lookups):
        counts = lookup.counts[lookup.slots]
        if level == 0:
            smoothed = (counts + BASELINE_PSEUDOCOUNT) / (
                totals.tokens + BASELINE_PSEUDOCOUNT * (totals.distinct + 1)
            )
            columns["n_known"] = np.add.reduceat(
                counts > 0, doc_offsets, dtype=np.int64
            )
            columns["base_score"] = np.add.reduceat(np.log10(smoothed), doc_offsets)
        weight = weights[level, _bucketize_counts(context_counts)]
        probs = weight * counts / np.maximum(context_counts, 1) + (1 - weight) * probs
        context_counts = block.previous(counts, totals.documents)
    return pa.table(columns | {"score": np.add.reduceat(np.log10(probs), doc_offsets)})
