"""Hashed n-gram models whose likelihood ratios are used as importance weights.

Use `StyleModel` when the target differs from raw text throughout a document (e.g. prose vs. junk).
Use `MarkerModel` when it differs in only a few words (e.g. abusive language).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa

from stopwise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_to_parent_indices,
    assign_buckets,
    sorted_distinct,
)
from stopwise.llm.words import NORMALIZATION_TABLE, split_words, hash_word_prefixes


class Ngrams(NamedTuple):
    """Hashed n-grams for a batch of texts."""

    buckets: np.ndarray
    # Start offset of each text's n-grams in `buckets`.
    offsets: np.ndarray
    # Per-text factor that converts the sum of log ratios to a log weight.
    scale: np.ndarray


class NgramCounts(NamedTuple):
    """N-gram counts per bucket. `target` and `other` have one row per fold, with that fold held out."""

    raw: np.ndarray
    target: np.ndarray
    # Counts from negative examples, i.e. those labelled as not belonging to the target.
    other: np.ndarray


@dataclass(frozen=True)
class StyleModel:
    """Bag-of-words model over unigrams and bigrams, without text normalization."""

    # Split evenly between unigrams and bigrams.
    n_buckets: int = 1 << 18
    # Pseudocount that smooths the ratio of a rare bucket towards 1.
    prior_count: float = 3.0
    # Weights are normalized to a passage of this many words to avoid length bias.
    passage_words: int = 256
    # Use every bucket, regardless of the target's share of its count.
    min_share: ClassVar[float] = 0.0

    def grams(self, texts: pa.ChunkedArray) -> Ngrams:
        """Hash the unigrams and bigrams of each text into buckets.

        All repeated-word bigrams share one bucket, because each is too rare to learn individually.
        """
        words = split_words(texts)
        n_unigram_buckets = self.n_buckets // 2
        prev_hashes = np.append(np.uint64(0), words.hashes)
        prev_hashes[words.offsets] = 0
        bigram_hashes = mix64(prev_hashes[:-1] * GOLDEN_RATIO_64 + words.hashes) * (
            prev_hashes[:-1] != words.hashes
        )
        buckets = np.column_stack(
            [
                assign_buckets(words.hashes, n_unigram_buckets),
                n_unigram_buckets + assign_buckets(bigram_hashes, n_unigram_buckets),
            ]
        )
        scale = self.passage_words / np.maximum(np.diff(words.offsets), 1)
        return Ngrams(buckets.ravel(), 2 * words.offsets, scale)

    def log_ratios(self, counts: NgramCounts, totals: NgramCounts) -> np.ndarray:
        return _log_ratios(counts, totals, self.prior_count)


@dataclass(frozen=True)
class MarkerModel:
    """Bag-of-words model over each text's distinct words and prefixes, ignoring case and punctuation.

    The target model differs from the raw model only in marker buckets, which are common in positive
    examples and rare in negative ones. Otherwise, noise in the ratios of all remaining words would
    outweigh the few informative ones.
    """

    n_buckets: int = 1 << 20
    prior_count: float = 1.0
    # Word prefix lengths in bytes (at most 8). Prefixes let rare inflections share counts.
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7, 8)
    # Minimum fraction of the examples containing a marker that must belong to the target.
    min_share: float = 0.9
    # Minimum log-likelihood ratio of that fraction against the base rate.
    min_evidence: float = 8.0
    # Longer texts hit more false-positive markers, so their log weight is damped by sqrt(length).
    passage_words: int = 256
    # Log weights are divided by this so that a single marker outweighs the sampling noise.
    temperature: float = 0.125

    def grams(self, texts: pa.ChunkedArray) -> Ngrams:
        words = split_words(texts, NORMALIZATION_TABLE)
        base_indices = self.n_buckets * offsets_to_parent_indices(words.offsets)
        flat_indices = [base_indices + assign_buckets(words.hashes, self.n_buckets)]
        for prefix_length in self.stem_bytes:
            long_enough, prefix_hashes = hash_word_prefixes(words, prefix_length)
            flat_indices.append(
                base_indices[long_enough]
                + assign_buckets(prefix_hashes, self.n_buckets)
            )
        flat_indices = sorted_distinct(np.concatenate(flat_indices))
        offsets = np.searchsorted(
            flat_indices, self.n_buckets * np.arange(len(words.offsets))
        )
        n_passages = np.maximum(np.diff(words.offsets) / self.passage_words, 1)
        return Ngrams(
            flat_indices % self.n_buckets,
            offsets,
            1 / (self.temperature * np.sqrt(n_passages)),
        )

    def log_ratios(self, counts: NgramCounts, totals: NgramCounts) -> np.ndarray:
        n_labelled = np.maximum(counts.target + counts.other, 1)
        base_rate = (totals.target + 1) / (totals.target + totals.other + 2)
        log_likelihood_ratio = sum(
            count * np.log(np.maximum(count, 1) / (n_labelled * rate))
            for count, rate in [
                (counts.target, base_rate),
                (counts.other, 1 - base_rate),
            ]
        )
        is_marker = (counts.target >= self.min_share * n_labelled) & (
            log_likelihood_ratio >= self.min_evidence
        )
        return np.where(is_marker, _log_ratios(counts, totals, self.prior_count), 0)


NgramModel = StyleModel | MarkerModel


def _log_ratios(
    counts: NgramCounts, totals: NgramCounts, prior_count: float
) -> np.ndarray:
    """Return the smoothed log ratio of target to raw probability for each fold and bucket."""
    expected_counts = counts.raw * (totals.target / np.maximum(totals.raw, 1))
    return np.log((counts.target + prior_count) / (expected_counts + prior_count))
