"""Mine hard negatives for contrastive training with the threshold algorithm (Fagin et al., 2001).

Rows are hash-partitioned into shards by id, so frequent labels or vectors do not cause skew. Each
task sorts its shard along every dimension. For each anchor, it scans these lists (descending where
the anchor's component is positive, ascending where negative) and scores every row it visits. The
values at the current depth give an upper bound on the score of all unseen rows, so the scan stops
once that threshold is strictly below the cutoff score of every window. The per-shard top-k results
are then merged.

Anchors are processed in groups, so task memory does not grow with the number of rows or anchors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from stopwise.llm.arrays import sorted_distinct, flatten_list_array
from stopwise.llm.storage import drop_materialized, store
from stopwise.session import parallelism

# Target number of vector components per shard and per anchor group. These do not affect results.
SHARD_VALUES = 1 << 21
GROUP_VALUES = 1 << 20
# Depth of the first round of sorted access. Each subsequent round doubles the depth.
_FIRST_DEPTH = 8
_MAX_SCORE = 1 << 62

_FOUND = ("anchor_id", "window", "id", "score")


@dataclass(frozen=True)
class MiningSettings:
    """Number of positives and negatives to mine, and the score range for a hard negative."""

    n_positives: int = 5
    n_negatives: int = 10
    # Bounds on a negative's score, as a percentage of the positive's. Rows above the upper bound
    # are likely mislabelled.
    min_percent: int = 30
    max_percent: int = 90
    # Each component x is quantized to the integer floor(scale * x).
    scale: int = 256


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """For each anchor-positive pair, find the top rows with another label within a score window.

    `embeddings` must have `vec_id`, `embedding` and an integer `label`. A row's score is its exact
    inner product with the anchor, and the positives are the top-scoring other rows with the
    anchor's label. Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`,
    `positive_score` and `negative_score`.

    Ties are broken by the smaller id. A positive that scores below zero has an empty window. A row
    is dropped if its id, label or vector is null, if a component is null or non-finite, or if its
    squared norm needs more than 62 bits. Shorter and empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the smallest label and vector. Other columns are ignored, and empty
    input yields an empty result.
    """
    quantized = store(
        _quantize_vectors(embeddings, is_anchor, settings.scale), "quantized-vectors"
    )
    grid = _PartitionGrid.over(quantized.rows)
    anchors = quantized.rows.filter("is_anchor").drop("is_anchor")
    positive_queries = anchors.withColumn("scores", lit(None).cast("array<long>"))
    positives = grid.search(
        positive_queries, settings, settings.n_positives
    ).selectExpr(
        "anchor_id",
        "rank - 1 AS window",
        "id AS positive_id",
        "score AS positive_score",
    )
    positives = store(positives, "positives")
    scores = sort_array(collect_list("positive_score"), asc=False).alias("scores")
    anchor_scores = positives.rows.groupBy(col("anchor_id").alias("id")).agg(scores)
    negatives = grid.search(
        anchors.join(anchor_scores, "id"), settings, settings.n_negatives
    )
    triples = negatives.join(positives.rows, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
    result = store(triples, "hard-negatives")
    drop_materialized(quantized, positives)
    return result.rows


class SortedLists:
    """The vectors of one shard, with a sorted index for each dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._vectors = vectors
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self,
        anchor: np.ndarray,
        is_allowed: np.ndarray,
        windows: Sequence[tuple[int, int]],
        k: int,
    ) -> list[np.ndarray]:
        """Return the top `k` allowed rows for each score window.

        Each result is a 2 x n array of row indices and scores. Ties are broken by the lower index.
        """
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, np.intp)
        directions = (anchor[dimensions] > 0).astype(np.intp)
        weights = anchor[dimensions].tolist()
        top_k = [np.zeros((2, 0), np.int64)] * len(windows)
        # For each active window, the minimum score a row needs to enter its top k.
        cutoffs = {
            window: low for window, (low, high) in enumerate(windows) if low <= high
        }
        is_unseen = is_allowed.copy()
        n_unseen = is_allowed.sum()
        depth = 0
        while cutoffs and n_unseen:
            batch = self._lists[
                directions, dimensions, depth : max(_FIRST_DEPTH, 2 * depth)
            ]
            new_rows = sorted_distinct(batch[is_unseen[batch]])
            is_unseen[new_rows], n_unseen, depth = (
                False,
                n_unseen - len(new_rows),
                depth + batch.shape[1],
            )
            scored = np.stack([new_rows, self.scores(new_rows, anchor)])
            for window, cutoff in cutoffs.items():
                in_window = scored[
                    :, (cutoff <= scored[1]) & (scored[1] <= windows[window][1])
                ]
                if in_window.size:
                    merged = np.hstack([top_k[window], in_window])
                    top_k[window] = merged[:, np.lexsort((merged[0], -merged[1]))[:k]]
                    cutoffs[window] = (
                        int(top_k[window][1, -1]) if merged.shape[1] >= k else cutoff
                    )
            threshold = sum(
                map(mul, weights, self._vectors[batch[:, -1], dimensions].tolist())
            )
            cutoffs = {
                window: cutoff
                for window, cutoff in cutoffs.items()
                if threshold >= cutoff
            }
        return top_k

    def scores(self, row_indices: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Return the inner product of each given row with the anchor (the random access step)."""
        return self._vectors.take(row_indices, axis=0) @ anchor


@dataclass(frozen=True)
class _PartitionGrid:
    """Partitioning scheme with one cell for each pair of anchor group and row shard."""

    rows: DataFrame
    width: int
    n_shards: int
    n_groups: int

    @classmethod
    def over(cls, rows: DataFrame) -> _PartitionGrid:
        stats = rows.selectExpr(
            "count(*)", "count_if(is_anchor)", "greatest(max(size(vector)), 1)"
        )
        n_rows, n_anchors, width = stats.first()
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_shards = max(n_cores, -(-n_rows * width // SHARD_VALUES))
        return cls(
            rows.drop("is_anchor"),
            width,
            n_shards,
            1 + n_anchors * width // GROUP_VALUES,
        )

    def search(self, anchors: DataFrame, settings: MiningSettings, k: int) -> DataFrame:
        """Return the top `k` rows per anchor and window, with their `rank`."""
        n_tasks = min(self.n_shards * self.n_groups, parallelism(anchors.sparkSession))

        def group_by_cell(df: DataFrame, shard: Column, group: Column):
            bucketed = df.withColumns({"shard": shard, "group": group})
            cell = expr(f"group * {self.n_shards}L + shard AS cell")
            # Both sides of the cogroup share a source, so Spark needs aliases to disambiguate them.
            columns = (col(name).alias(name) for name in df.columns)
            return (
                bucketed.select(*columns, cell)
                .repartition(n_tasks, "cell")
                .groupBy("cell")
            )

        shards = group_by_cell(
            self.rows, _hash_bucket(self.n_shards), _explode_buckets(self.n_groups)
        )
        groups = group_by_cell(
            anchors, _explode_buckets(self.n_shards), _hash_bucket(self.n_groups)
        )
        search_fn = partial(_search_cell, settings, k, self.width)
        candidates = shards.cogroup(groups).applyInArrow(
            lambda shard, group: search_fn(shard, group),
            ", ".join(f"{name} long" for name in _FOUND),
        )
        rank_spec = Window.partitionBy("anchor_id", "window").orderBy(
            desc("score"), "id"
        )
        return candidates.withColumn("rank", row_number().over(rank_spec)).filter(
            col("rank") <= k
        )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _quantize_vectors(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = embeddings.select(
        expr("bigint(vec_id) AS id"),
        expr("bigint(label) AS label"),
        expr(f"transform(embedding, x -> double(x) * {scale}) AS scaled"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    # A null, infinite or NaN component propagates to the sum, which then fails the limit check.
    is_finite = (
        f"aggregate(scaled, 0D, (sum, x) -> sum + pow(abs(x) + 1, 2)) < {_MAX_SCORE}"
    )
    valid_rows = scaled.dropna(subset=["id", "label"]).filter(is_finite)
    min_row = expr(
        "min(struct(label, transform(scaled, x -> int(floor(x))) AS vector, is_anchor))"
    )
    return valid_rows.groupBy("id").agg(min_row.alias("least")).select("id", "least.*")


def _search_cell(
    settings: MiningSettings, k: int, width: int, shard: pa.Table, anchors: pa.Table
) -> pa.Table:
    """Search a shard for each anchor's positives if `scores` is null, otherwise for negatives."""
    shard = shard.sort_by("id")
    results = [np.zeros((len(_FOUND), 0), np.int64)]
    ids = shard["id"].to_numpy()
    labels = shard["label"].to_numpy()
    index = SortedLists(_as_matrix(shard["vector"], width))
    metadata = (anchors[name].to_pylist() for name in ("id", "label", "scores"))
    for vector, anchor_id, label, scores in zip(
        _as_matrix(anchors["vector"], width), *metadata
    ):
        if scores is None:
            is_allowed = (labels == label) & (ids != anchor_id)
            windows = [(-_MAX_SCORE, _MAX_SCORE)]
        else:
            low, high = settings.min_percent, settings.max_percent
            is_allowed = labels != label
            windows = [
                (-(-score * low // 100), score * high // 100) for score in scores
            ]
        for window, (rows, top_scores) in enumerate(
            index.search(vector, is_allowed, windows, k)
        ):
            results.append(
                np.stack(np.broadcast_arrays(anchor_id, window, ids[rows], top_scores))
            )
    return pa.table(dict(zip(_FOUND, np.hstack(results))))


def _as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    (values, offsets), matrix = flatten_list_array(vectors), np.zeros(
        (len(vectors), width), np.int64
    )
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
