"""Select documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

A generative bag-of-hashed-n-grams model is fitted to the target text and another to the raw text. A
document's importance weight is the ratio of its likelihoods under the two. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to their
weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from stopwise.llm.arrays import concat_ranges, rebatch_by_bytes, segment_sum
from stopwise.llm.blocks import get_block_bytes, select_texts
from stopwise.llm.ngram_models import NgramCounts, MarkerModel, NgramModel, StyleModel
from stopwise.llm.storage import drop_materialized, store
from stopwise.operators.quantiles import exact_quantile

# Each text is scored by a model fitted on the examples in the other folds, to avoid label leakage.
N_FOLDS = 4

# Each bucket has a count over all texts, plus per-fold counts for positive and negative examples.
_TARGET, _OTHER = (
    [f"{label}_{fold}" for fold in range(N_FOLDS)] for label in ("target", "other")
)
_COUNT_NAMES = ["raw", *_TARGET, *_OTHER]
# Sentinel bucket ID for the totals over all buckets. It sorts first.
_TOTALS_BUCKET = -1
# N-grams use many times the memory of their source text, and larger batches bring no benefit.
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for model fitting and document sampling."""

    good: NgramModel = StyleModel()
    toxic: NgramModel = MarkerModel()
    # Maximum number of labelled rows to use. This also limits the data broadcast and collected.
    max_examples: int = 500_000
    seed: int = 0


def importance_weights(
    docs: DataFrame,
    examples: DataFrame,
    targets: Mapping[str, NgramModel],
    max_examples: int = ResamplingConfig.max_examples,
) -> DataFrame:
    """Return each document's `doc_id` and one log importance weight column named after each target.

    `examples` has a `doc_id` and one nullable boolean column per target, indicating whether the
    text belongs to that target. `targets` maps each target name to its model. The raw model is
    fitted on all documents. The log weight is 0 for texts without words and for targets without
    examples.
    """
    spark = docs.sparkSession
    target_names = list(targets)
    models = list(targets.values())
    batch_bytes = min(get_block_bytes(spark), _BATCH_BYTES)
    texts_df = select_texts(docs).withColumn(
        "fold", pmod(xxhash64("text"), lit(N_FOLDS))
    )
    labels_df = _sample_examples(examples, target_names, max_examples).select(
        "doc_id", array(*target_names).alias("marks")
    )
    count_index_exprs = (
        F.expr(
            f"CASE marks[{i}] WHEN true THEN 1 WHEN false THEN {1 + N_FOLDS} END + fold"
        )
        for i in range(len(target_names))
    )
    labelled_df = texts_df.join(broadcast(labels_df), "doc_id", "left").select(
        "text",
        *(
            zeroifnull(expr).alias(f"tally_{i}")
            for i, expr in enumerate(count_index_exprs)
        ),
    )
    schema = ", ".join(f"{name} long" for name in ["model", "bucket", *_COUNT_NAMES])
    grouped_counts = labelled_df.mapInArrow(
        partial(_count_buckets, models, batch_bytes), schema
    ).groupBy("model", "bucket")
    bucket_counts = store(
        grouped_counts.agg(*(F.sum(name).alias(name) for name in _COUNT_NAMES)),
        "tallies",
    )
    log_ratios = [
        _fit_log_ratios(model, bucket_counts.rows.filter(f"model = {i}"))
        for i, model in enumerate(models)
    ]
    drop_materialized(bucket_counts)

    compute_weights = partial(
        _compute_log_weights,
        dict(targets),
        spark.sparkContext.broadcast(log_ratios),
        batch_bytes,
    )
    schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in target_names)])
    return texts_df.mapInArrow(compute_weights, schema)


def gumbel_key(log_weight_col: str, seed: int = 0) -> Column:
    """Add Gumbel noise to a log weight. The noise is hashed from `doc_id`, so retries are deterministic."""
    random_bits = shiftrightunsigned(
        xxhash64("doc_id", lit(f"{log_weight_col} {seed}")), 12
    )
    return col(log_weight_col) - log(-log((random_bits + 0.5) / (1 << 52)))


def is_in_top_k(df: DataFrame, key: Column, k: int) -> Column:
    """Return a predicate for rows with the `k` largest keys, including ties, without sorting."""
    n_rows = df.count()
    if not 0 < k < n_rows:
        return lit(k > 0)
    keys_df = df.select(key.alias("key"))
    return key >= exact_quantile(keys_df, "key", (n_rows - k - 0.5) / (n_rows - 1))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    rejection_cost: float = 4.0,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Flag documents to keep: those in the high-quality sample and not in the toxic sample.

    `labels` has `doc_id`, `quality` and `toxic`, with labels of 0, 1 or null for unknown. `k`
    documents are sampled with quality 1 as the target. By default, and always for the toxic sample,
    the sample size minimizes the misclassification cost on the labelled documents, where rejecting
    a good document costs `rejection_cost` times as much as keeping a bad one. Nothing is rejected
    unless both classes have labels.

    Returns `doc_id`, `log_weight`, `toxic_log_weight` and `keep` for each document. Duplicate rows
    get the same decision, and conflicting labels resolve to 1.
    """
    targets = {"log_weight": config.good, "toxic_log_weight": config.toxic}
    examples_df = labels.selectExpr("doc_id", "quality = 1", "toxic = 1").toDF(
        "doc_id", *targets
    )
    weights_df = store(
        importance_weights(docs, examples_df, targets, config.max_examples), "weights"
    ).rows
    quality_key, toxic_key = (gumbel_key(name, config.seed) for name in targets)
    labelled = _sample_examples(examples_df, list(targets), config.max_examples)
    labelled = broadcast(labelled.toDF("doc_id", "is_good", "is_toxic"))
    labelled = weights_df.join(labelled, "doc_id").groupBy(
        "doc_id", "is_good", "is_toxic"
    )
    labelled = labelled.agg(
        F.max(quality_key).alias("good"), F.max(-toxic_key).alias("harmless")
    )
    labelled = labelled.withColumn("is_harmless", ~col("is_toxic")).toArrow()

    quality_threshold = _find_best_threshold(
        labelled.select(["good", "is_good"]), rejection_cost
    )
    non_toxic_threshold = _find_best_threshold(
        labelled.select(["harmless", "is_harmless"]), rejection_cost
    )
    sample_sizes = weights_df.agg(
        count_if(quality_key > quality_threshold),
        count_if(-toxic_key <= non_toxic_threshold),
    ).first()
    in_quality_sample = is_in_top_k(
        weights_df, quality_key, sample_sizes[0] if k is None else k
    )
    return weights_df.withColumn(
        "keep", in_quality_sample & ~is_in_top_k(weights_df, toxic_key, sample_sizes[1])
    )


def _sample_examples(
    examples: DataFrame, label_cols: list[str], max_examples: int
) -> DataFrame:
    """Deduplicate examples by `doc_id` and return a deterministic sample of at most `max_examples`."""
    grouped = examples.dropna(subset="doc_id").groupBy("doc_id")
    deduplicated_df = grouped.agg(*(F.max(name).alias(name) for name in label_cols))
    return deduplicated_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)


def _find_best_threshold(labelled: pa.Table, rejection_cost: float) -> float:
    """Return the lowest-cost rejection threshold for a table of (key, should keep) rows.

    Keys at or below the threshold are rejected.
    """
    keys, should_keep = (column.to_numpy() for column in labelled.drop_null().columns)
    order = np.argsort(keys)
    gain = np.cumsum(np.where(should_keep[order], -rejection_cost, 1.0))
    if not should_keep.any() or gain.max() <= 0:
        return -np.inf
    best_idx = np.argmax(gain)
    return float(keys[order[best_idx : best_idx + 2]].mean())


def _fit_log_ratios(model: NgramModel, counts_df: DataFrame) -> np.ndarray:
    """Compute log ratios by fold and bucket, collecting only buckets that can have a non-zero one."""

    def meets_min_share(fold: int) -> Column:
        target, other = (
            sum(map(col, fold_cols)) - col(fold_cols[fold])
            for fold_cols in (_TARGET, _OTHER)
        )
        return target >= model.min_share * greatest(target + other, lit(1))

    should_collect = greatest(
        col("bucket") == _TOTALS_BUCKET, *map(meets_min_share, range(N_FOLDS))
    )
    collected = (
        counts_df.filter(should_collect).drop("model").toArrow().sort_by("bucket")
    )
    log_ratios = np.zeros((N_FOLDS, model.n_buckets), np.float32)
    totals = collected[:1]
    bucket_counts = collected[1:]
    log_ratios[:, bucket_counts["bucket"].to_numpy()] = model.log_ratios(
        _build_counts(bucket_counts), _build_counts(totals)
    )
    return log_ratios


def _build_counts(counts: pa.Table) -> NgramCounts:
    class_counts = (
        np.stack([counts[name].to_numpy() for name in fold_cols])
        for fold_cols in (_TARGET, _OTHER)
    )
    return NgramCounts(
        counts["raw"].to_numpy(),
        *(fold_counts.sum(axis=0) - fold_counts for fold_counts in class_counts),
    )


def _count_buckets(
    models: list[NgramModel], size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts for each non-empty bucket, plus a totals row per model."""
    model_counts = [
        np.zeros((len(_COUNT_NAMES), model.n_buckets), np.int64) for model in models
    ]
    for block in rebatch_by_bytes(batches, "text", size):
        for i, (model, counts) in enumerate(zip(models, model_counts)):
            buckets, offsets, _ = model.grams(block["text"])
            np.add.at(counts[0], buckets, 1)
            count_indices = block[f"tally_{i}"].to_numpy()
            labelled_sizes = np.diff(offsets) * (count_indices > 0)
            flat_indices = buckets[
                concat_ranges(offsets[:-1], labelled_sizes)
            ] + model.n_buckets * count_indices.repeat(labelled_sizes)
            np.add.at(counts.reshape(-1), flat_indices, 1)
    for i, counts in enumerate(model_counts):
        used_buckets = np.flatnonzero(counts[0])
        key_columns = [
            np.full(len(used_buckets) + 1, i),
            np.append(used_buckets, _TOTALS_BUCKET),
        ]
        count_columns = [
            np.append(row, row.sum()) for row in counts.take(used_buckets, axis=1)
        ]
        yield from pa.table(
            [*key_columns, *count_columns], ["model", "bucket", *_COUNT_NAMES]
        ).to_batches(1 << 16)


def _compute_log_weights(
    targets: dict[str, NgramModel],
    ratios: Broadcast,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, "text", size):
        columns = {"doc_id": block["doc_id"].to_numpy()}
        for (name, model), log_ratios in zip(targets.items(), ratios.value):
            buckets, offsets, scale = model.grams(block["text"])
            buckets += (model.n_buckets * block["fold"].to_numpy()).repeat(
                np.diff(offsets)
            )
            columns[name] = scale * segment_sum(log_ratios.take(buckets), offsets)
        yield pa.record_batch(columns)
