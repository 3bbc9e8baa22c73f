from collections import Counter
from math import floor, log2, log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stopwise.llm import jobs
from stopwise.llm.language_model import fit_mixture_weights, score_texts
from stopwise.sources.inputs import read_table
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_repetitive_documents,
    split_words,
)


class ReferenceLanguageModel:
    """In-memory reference implementation of the interpolated n-gram model."""

    def __init__(self, texts):
        self.counts = Counter(
            g for text in texts for ngrams in self.grams(text) for g in ngrams
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    @staticmethod
    def grams(text):
        tokens = (" start", " start", *split_words(lower_ascii(text)), " end")
        return [
            [tokens[end - n : end] for n in (1, 2, 3)]
            for end in range(3, len(tokens) + 1)
        ]

    def estimate(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        return floor(2 * log2(context_count) + 0.5), self.counts[ngram] / context_count

    def probability(self, ngrams, weights, vocab_size):
        prob = 1 / (vocab_size + 1)
        for ngram, bucket_weights in zip(ngrams, weights):
            if self.contexts[ngram[:-1]]:
                bucket, mle_prob = self.estimate(ngram)
                prob = (
                    bucket_weights[bucket] * mle_prob
                    + (1 - bucket_weights[bucket]) * prob
                )
        return prob

    def baseline(self, text):
        counts = [self.counts[ngrams[0]] for ngrams in self.grams(text)]
        total = self.contexts[()] + 0.1 * (self.vocabulary + 1)
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(log10((c + 0.1) / total) for c in counts),
        )


def test_scores_and_weights_match_reference_model(spark, small_blocks):
    rows = make_repetitive_documents()
    docs_df = documents(spark, rows)
    result = score_texts(docs_df, col("doc_id") % 7 == 0, deleted_percent=25)
    train_rows = [(doc_id, text) for doc_id, text in rows if doc_id % 7]
    model = ReferenceLanguageModel([text for _, text in train_rows])
    assert (result.train_tokens, result.vocabulary_size) == (
        model.contexts[()],
        model.vocabulary,
    )

    actual = sorted(result.scores.collect())
    for row, (doc_id, text) in zip(
        actual, sorted(rows, key=lambda row: row[0]), strict=True
    ):
        token_probs = [
            model.probability(g, result.weights, model.vocabulary)
            for g in model.grams(text)
        ]
        assert row[:2] == (doc_id, doc_id % 7 == 0)
        assert row[2:] == pytest.approx(
            (*model.baseline(text), sum(map(log10, token_probs)))
        )

    unigrams = [ngram for ngram in model.counts if len(ngram) == 1] + [(" unknown",)]
    for context in [(" start", " start"), ("ab", "ab"), ("never", "seen")]:
        continuations = (
            [word, context[1:] + word, context + word] for word in unigrams
        )
        total = sum(
            model.probability(ngrams, result.weights, model.vocabulary)
            for ngrams in continuations
        )
        assert total == pytest.approx(1)

    dev_ids = {
        row.doc_id
        for row in docs_df.filter("pmod(xxhash64(doc_id), 100) < 25").collect()
    }
    retained_model = ReferenceLanguageModel(
        [text for doc_id, text in train_rows if doc_id not in dev_ids]
    )
    dev_ngrams = [
        g
        for doc_id, text in train_rows
        if doc_id in dev_ids
        for g in retained_model.grams(text)
    ]
    for n in range(3):
        seen = [
            ngrams for ngrams in dev_ngrams if retained_model.contexts[ngrams[n][:-1]]
        ]
        buckets, mle_probs = map(
            np.array, zip(*(retained_model.estimate(ngrams[n]) for ngrams in seen))
        )
        lower_order_probs = [
            retained_model.probability(ngrams[:n], result.weights, model.vocabulary)
            for ngrams in seen
        ]
        expected_weights = fit_mixture_weights(
            buckets, mle_probs / lower_order_probs, np.ones(len(seen))
        )
        np.testing.assert_allclose(result.weights[n], expected_weights, atol=1e-3)


def test_em_finds_maximum_likelihood_weight():
    ratios = np.array([0, 0.5, 4, 30])
    counts = np.array([3000, 1000, 4000, 2000])
    grid = np.linspace(0.001, 0.999, 999)[:, None]
    best_weight = grid[np.argmax(np.log(grid * ratios + 1 - grid) @ counts), 0]
    assert fit_mixture_weights(np.full(4, 5), ratios, counts) == pytest.approx(
        best_weight, abs=1e-3
    )


def test_empty_training_set(spark):
    assert score_texts(documents(spark, []), lit(False), order=1).scores.count() == 0
    scores_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), lit(True), order=2
    ).scores
    assert sorted(scores_df.collect()) == [(1, True, 3, 0, 0, 0), (2, True, 1, 0, 0, 0)]


def test_job_outperforms_baseline_on_held_out_texts(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 10 == 0}
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    actual = jobs.language_model_scores(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    assert {row.train_tokens for row in actual} == {model.contexts[()]}
    held_out_rows = [row for row in actual if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    for row in held_out_rows:
        expected = model.baseline(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
