"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(word | context) = weight * count(context, word) / count(context) + (1 - weight) * P_n-1

P_0 is uniform over the vocabulary plus one unknown word. Contexts are bucketed by frequency, with
one weight per bucket, and an unseen context has weight 0. To fit the weights, a subset of the
training texts (the deleted split) is excluded from the counts, and expectation-maximisation (EM)
maximises its likelihood. The final model then uses the counts of all training texts. No n-grams are
pruned, and the count tables stay distributed: each block of texts looks up only the counts of its
own n-grams, keyed by 64-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    log2,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from stopwise.llm.arrays import GOLDEN_RATIO_64, mix64, segment_sum
from stopwise.llm.blocks import map_blocks, store_blocks, select_texts
from stopwise.llm.counting import count_keys, union_counts, unpack_block_totals
from stopwise.llm.storage import drop_materialized, store
from stopwise.llm.words import LOWERCASE_TABLE, split_words

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1
# At two buckets per doubling of the context count, this is enough for any corpus.
N_BUCKETS = 128
# Before EM, deleted tokens are binned by likelihood ratio, with this many bins per doubling.
RATIO_STEPS = 16
EM_TOLERANCE = 1e-7

# Values of the `role` column: the kept, deleted and held-out splits.
_KEPT, _DELETED, _UNUSED = range(3)
# Sentinel fingerprints for the start-of-text and end-of-text markers.
_START, _END = np.uint64(1), np.uint64(2)
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-text scores, along with the model's summary statistics and mixture weights."""

    # One row per text: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), and
    # log10 probabilities under the smoothed unigram baseline (`base_score`) and the model (`score`).
    scores: DataFrame
    train_tokens: int
    vocabulary_size: int
    # Mixture weights, indexed by order (unigrams first) and context count bucket.
    weights: np.ndarray


def score_texts(
    docs: DataFrame, held_out: Column, order: int = 3, deleted_percent: int = 10
) -> ScoredCorpus:
    """Train on the documents for which `held_out` is not true, and score all documents.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end marker is appended; an empty
    or null text yields only that marker. Duplicate rows are counted and scored individually. With
    no training texts every probability is 1, and with an empty deleted split all weights are 0.5.
    """
    if order < 1:
        raise ValueError("The order of a model is at least 1")
    is_deleted = pmod(xxhash64("doc_id"), lit(100)) < deleted_percent
    role = when(held_out, _UNUSED).when(is_deleted, _DELETED).otherwise(_KEPT)
    blocks = store_blocks(select_texts(docs, role.alias("role")))
    # Count sequentially, so that only one order's n-grams are on disk at a time.
    counts_by_order = [
        count_keys(
            blocks.rows, partial(_count_ngrams, n), blocks.n_bytes * min(n, 4) // 24
        )
        for n in range(1, order + 1)
    ]
    counts = union_counts(*counts_by_order)
    vocabulary = counts_by_order[0].rows.agg(F.sum("n_distinct")).first()[0] or 0

    schema = "".join(f", count_{n} long, context_{n} long" for n in range(order))
    collect_stats = partial(_collect_token_stats, order)
    schema = f"role int, n long{schema}"
    stats = store(
        map_blocks(blocks.rows, collect_stats, schema, counts), "deleted-tokens"
    )
    sizes = (
        stats.rows.filter("role IS NOT NULL")
        .groupBy("role")
        .agg(F.count("*"), F.sum("n"))
    )
    sizes = {role: _CorpusSize(*size) for role, *size in sizes.collect()}
    kept_size, deleted_size = (
        sizes.get(role, _CorpusSize(0, 0)) for role in (_KEPT, _DELETED)
    )
    weights = _learn_weights(
        stats.rows.filter("role IS NULL"), order, kept_size, vocabulary
    )
    drop_materialized(stats)

    trained = _CorpusSize(
        kept_size.texts + deleted_size.texts, kept_size.tokens + deleted_size.tokens
    )
    scores = map_blocks(
        blocks.rows,
        partial(_score_block, weights, trained, vocabulary),
        _SCORES_SCHEMA,
        counts,
    )
    return ScoredCorpus(scores, trained.tokens, vocabulary, weights)


def fit_mixture_weights(
    bucket: np.ndarray, ratio: np.ndarray, n_tokens: np.ndarray
) -> np.ndarray:
    """Fit one weight per bucket with EM, maximising the likelihood of the binned deleted tokens.

    `ratio` is each bin's higher-order probability divided by its lower-order probability. A
    pseudocount of 0.5 for each component keeps the weights strictly between 0 and 1. Weights of
    empty buckets are interpolated from their neighbours.
    """
    totals = np.bincount(bucket, n_tokens, N_BUCKETS)
    weights, delta = np.full(N_BUCKETS, 0.5), 1.0
    while delta > EM_TOLERANCE:
        weighted_ratio = weights[bucket] * ratio
        expected_counts = (
            n_tokens * weighted_ratio / (weighted_ratio + 1 - weights[bucket])
        )
        updated = (np.bincount(bucket, expected_counts, N_BUCKETS) + 0.5) / (totals + 1)
        weights, delta = updated, np.abs(updated - weights).max()
    nonempty = np.flatnonzero(totals)
    return (
        np.interp(np.arange(N_BUCKETS), nonempty, weights[nonempty])
        if len(nonempty)
        else weights
    )


class _CorpusSize(NamedTuple):
    texts: int
    tokens: int


class _BlockTokens:
    """Token hashes, text offsets and per-token roles for one block."""

    def __init__(self, block: pa.Table) -> None:
        words = split_words(block["text"], LOWERCASE_TABLE)
        self.hashes = np.insert(words.hashes, words.offsets[1:], _END)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.roles = (
            block["role"].to_numpy().astype(np.int8).repeat(np.diff(self.offsets))
        )

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the fingerprints of the n-grams ending at each token, for n = 1, 2, ..."""
        ngrams = self.hashes
        while True:
            yield ngrams
            ngrams = mix64(
                self.previous(ngrams, _START) * GOLDEN_RATIO_64 + self.hashes
            )

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted


def _count_ngrams(n: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-grams and their counts in the kept and deleted splits."""
    tokens = _BlockTokens(block)
    ngrams = next(islice(tokens.grams(), n - 1, None))
    keys, total_counts = np.unique(ngrams, return_counts=True)
    deleted_counts, held_out_counts = (
        np.bincount(
            np.searchsorted(keys, np.sort(ngrams[tokens.roles == role])),
            None,
            len(keys),
        )
        for role in (_DELETED, _UNUSED)
    )
    return keys, np.column_stack(
        [total_counts - deleted_counts - held_out_counts, deleted_counts]
    )


def _collect_token_stats(order: int, block: pa.Table, counts: pa.Table) -> pa.Table:
    """Return one row per text (role and length) and one per deleted token (kept-split counts).

    Every token except the end marker has a successor, so a context's count equals the count of the
    (n-1)-gram ending at the previous token. The context count is null at the start of a text.
    """
    tokens = _BlockTokens(block)
    deleted_idx = np.flatnonzero(tokens.roles == _DELETED)
    is_first = tokens.previous(np.zeros(len(tokens.hashes), bool), True)[deleted_idx]
    columns = {}
    context_count = pa.nulls(len(deleted_idx), pa.int64())
    for n, ngrams in enumerate(islice(tokens.grams(), order)):
        keys = np.unique(ngrams, return_counts=True)[0]
        count = unpack_block_totals(counts, n)[
            2 * np.searchsorted(keys, ngrams[deleted_idx]) + _KEPT
        ]
        columns |= {f"count_{n}": count, f"context_{n}": context_count}
        context_count = pa.array(np.roll(count, 1), mask=is_first)
    text_stats = pa.table(
        {"role": block["role"].to_numpy(), "n": np.diff(tokens.offsets)}
    )
    return pa.concat_tables([text_stats, pa.table(columns)], promote_options="default")


def _learn_weights(
    deleted_tokens: DataFrame, order: int, kept_size: _CorpusSize, vocabulary: int
) -> np.ndarray:
    """Fit the weights one order at a time, holding the lower orders fixed.

    All deleted tokens are used. Spark aggregates them by bucket and log ratio, which yields a few
    thousand bins regardless of corpus size.
    """
    weights = []
    df = deleted_tokens.withColumn("lower", lit(1 / (vocabulary + 1)))
    for n in range(order):
        context_count = coalesce(
            f"context_{n}", lit(kept_size.texts if n else kept_size.tokens)
        )
        bucket = floor(2 * log2(context_count) + 0.5)
        mle = try_divide(f"count_{n}", context_count)
        df = df.withColumns({"bucket": bucket, "own": mle})
        ratio = expr("own / lower")
        bins = df.dropna(subset="own").groupBy(
            "bucket", floor(RATIO_STEPS * log2(ratio))
        )
        bins = bins.agg(avg(ratio).alias("ratio"), F.count("*").alias("size")).toArrow()
        weights.append(
            fit_mixture_weights(
                *(bins[c].to_numpy() for c in ("bucket", "ratio", "size"))
            )
        )
        weight = get(lit(weights[-1]), col("bucket").cast("int"))
        interpolated = weight * col("own") + (1 - weight) * col("lower")
        df = df.withColumn("lower", coalesce(interpolated, "lower"))
    return np.stack(weights)


def _score_block(
    weights: np.ndarray,
    trained: _CorpusSize,
    vocabulary: int,
    block: pa.Table,
    counts: pa.Table,
) -> pa.Table:
    tokens = _BlockTokens(block)
    probability = np.full(len(tokens.hashes), 1 / (vocabulary + 1))
    context_count = np.full(len(tokens.hashes), trained.tokens)
    for n, (bucket_weights, ngrams) in enumerate(zip(weights, tokens.grams())):
        totals = unpack_block_totals(counts, n)
        count = (totals[_KEPT::2] + totals[_DELETED::2])[
            np.unique(ngrams, return_inverse=True)[1]
        ]
        if n == 0:
            unigram_counts = count
        denominator = np.maximum(context_count, 1)
        weight = bucket_weights[(2 * np.log2(denominator) + 0.5).astype(np.int64)] * (
            context_count > 0
        )
        probability += weight * (count / denominator - probability)
        context_count = tokens.previous(count, trained.texts)
    smoothed_total = trained.tokens + BASELINE_SMOOTHING * (vocabulary + 1)
    baseline_probability = (unigram_counts + BASELINE_SMOOTHING) / smoothed_total
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["role"].to_numpy() == _UNUSED,
            "n_tokens": np.diff(tokens.offsets),
            "n_known": segment_sum(unigram_counts > 0, tokens.offsets),
            "base_score": segment_sum(np.log10(baseline_probability), tokens.offsets),
            "score": segment_sum(np.log10(probability), tokens.offsets),
        }
    )
