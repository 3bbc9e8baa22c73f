"""Save, load and score additive tree ensembles stored as node tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pandas_udf, struct

from stopwise.functions.numeric import log_to_seconds
from stopwise.models.levels import UpperLevels
from stopwise.models.saved import InvalidModelError, collect_model
from stopwise.settings import FEATURES
from stopwise.sources.schemas import to_ddl
from stopwise.sources.scratch import materialize
from stopwise.sources.tables import Table, publish

# Node 0 is a tree's root. A row goes left if its feature is below the threshold.
NODE_COLUMNS = {
    "tree_no": "int",
    "node_no": "int",
    "left_no": "int",
    "right_no": "int",
    "feature_name": "string",
    "threshold": "double",
    "null_goes_left": "boolean",
    "leaf_value": "double",
    "gain": "double",
}
NO_CHILD = -1
# Every task holds a full copy of the ensemble. This many nodes take about 400 MB.
MAX_NODES = 10_000_000
# Approximate memory limit for the bitsets (one per threshold) of each chunk of rows being scored.
MAX_SET_BYTES = 16 << 20


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree model whose output is the sum of one leaf value per tree."""

    nodes: pd.DataFrame
    features: tuple[str, ...]

    def __post_init__(self) -> None:
        split_features = self.nodes.feature_name[self.nodes.left_no != NO_CHILD]
        unknown_features = sorted(set(split_features) - set(self.features))
        if unknown_features:
            raise InvalidModelError(
                f"The model names unknown features: {', '.join(unknown_features)}"
            )

    @classmethod
    def from_table(
        cls, nodes: DataFrame, features: Sequence[str] = FEATURES
    ) -> TreeEnsemble:
        """Build an ensemble from a node table, whose rows may be in any order."""
        return cls(
            collect_model(nodes, NODE_COLUMNS, MAX_NODES).to_pandas(), tuple(features)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        nodes = Table(spark, path).read()
        return cls.from_table(
            nodes, nodes.schema["feature_name"].metadata["feature_order"]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        nodes = pa.Table.from_pandas(
            self.nodes[list(NODE_COLUMNS)], preserve_index=False
        )
        return spark.createDataFrame(nodes, to_ddl(NODE_COLUMNS))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the node table, storing the feature order as column metadata."""
        metadata = {"feature_order": list(self.features)}
        publish(self.to_table(spark).withMetadata("feature_name", metadata), path)

    def output(self) -> Column:
        """Return the raw model output: the sum of each row's leaf values.

        Hundreds of trees as CASE expressions would far exceed Spark's codegen limits, so a pandas
        UDF runs a vectorized traversal over each Arrow batch instead.
        """
        scorer = _FlatEnsemble(self)

        @pandas_udf("double")
        def sum_of_leaves(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(scorer.sum_of_leaves(batch.to_numpy(np.float64).T))

        return sum_of_leaves(struct(*self.features))

    def seconds(self) -> Column:
        """Return the prediction in seconds for a model trained on ln(1 + seconds)."""
        return log_to_seconds(self.output())


def with_tree_output(df: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """Add the raw model output, scoring trees in batches to support node tables of any size."""
    batch_starts, batch_size = [], MAX_NODES
    for tree_no, n_nodes in (
        nodes.groupBy("tree_no").count().orderBy("tree_no").toLocalIterator()
    ):
        batch_size += n_nodes
        if batch_size > MAX_NODES:
            batch_starts.append(tree_no)
            batch_size = n_nodes
    scored_df = df.withColumn(name, lit(0.0))
    remaining_nodes = nodes
    for next_start in batch_starts[1:]:
        ensemble = TreeEnsemble.from_table(
            remaining_nodes.where(col("tree_no") < next_start)
        )
        scored_df = materialize(
            scored_df.withColumn(name, col(name) + ensemble.output()), "scores"
        )
        remaining_nodes = nodes.where(col("tree_no") >= next_start)
    return scored_df.withColumn(
        name, col(name) + TreeEnsemble.from_table(remaining_nodes).output()
    )


def with_tree_seconds(df: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """Add the prediction in seconds from a node table trained on ln(1 + seconds)."""
    return with_tree_output(df, nodes, name).withColumn(name, log_to_seconds(col(name)))


def pick(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Gather values by flat index. Skips bounds checks for speed, so indices must be valid."""
    return values.take(positions, mode="wrap")


class _FlatEnsemble:
    """An ensemble stored as flat arrays, in which each leaf's child pointers refer to itself."""

    def __init__(self, model: TreeEnsemble) -> None:
        nodes = model.nodes
        node_index = pd.MultiIndex.from_arrays([nodes.tree_no, nodes.node_no])
        is_internal = nodes.left_no.to_numpy() != NO_CHILD
        child_indices = [
            node_index.get_indexer(pd.MultiIndex.from_arrays([nodes.tree_no, child]))
            for child in (nodes.left_no, nodes.right_no)
        ]
        self.children = np.where(
            is_internal, child_indices, np.arange(len(nodes))
        ).T.copy()
        if (self.children < 0).any():
            raise InvalidModelError("The model lacks nodes that others lead to.")
        feature_idx = pd.Index(model.features).get_indexer(nodes.feature_name).clip(0)
        self.column = np.where(
            nodes.null_goes_left, feature_idx, feature_idx + len(model.features)
        )
        self.threshold = nodes.threshold.to_numpy(np.float64)
        self.value = nodes.leaf_value.to_numpy(np.float64)
        roots = np.flatnonzero(nodes.node_no == 0)
        self.roots = roots[np.argsort(nodes.tree_no.to_numpy()[roots])]
        self.depths = [self._depth(root, is_internal) for root in self.roots]
        max_depth = max(self.depths, default=0)
        self.upper = UpperLevels(
            self.roots, self.children, self.column, self.threshold, max_depth
        )

    def _depth(self, root: int, is_internal: np.ndarray) -> int:
        frontier = np.array([root])
        for depth in range(len(is_internal)):
            frontier = np.unique(self.children[frontier[is_internal[frontier]]])
            if not frontier.size:
                return depth
        raise InvalidModelError("The model's nodes form a cycle.")

    def sum_of_leaves(self, columns: np.ndarray) -> np.ndarray:
        """Score an array of shape (n_features, n_rows), with NaN for missing values."""
        chunk_size = 8 * MAX_SET_BYTES // max(self.upper.n_sets, 8192)
        chunks = np.hsplit(columns, range(chunk_size, columns.shape[1], chunk_size))
        return np.concatenate([self._sum_of_leaves(chunk) for chunk in chunks])

    def _sum_of_leaves(self, columns: np.ndarray) -> np.ndarray:
        n_rows = columns.shape[1]
        # Duplicate each feature, filling missing values with -inf (go left) and +inf (go right).
        is_missing = np.isnan(columns)
        values = np.concatenate(
            [np.where(is_missing, fill, columns) for fill in (-np.inf, np.inf)]
        )
        values = np.ascontiguousarray(values)
        offsets = self.column * n_rows
        row_idx = np.arange(n_rows)
        total = np.zeros(n_rows)
        for end_nodes, path_idx, depth in zip(
            self.upper.ends, self.upper.turns(values), self.depths
        ):
            if depth <= self.upper.n_levels:
                total += pick(self.value[end_nodes], path_idx)
                continue
            node = pick(end_nodes, path_idx)
            for _ in range(self.upper.n_levels, depth):
                goes_right = pick(values, pick(offsets, node) + row_idx) >= pick(
                    self.threshold, node
                )
                node = pick(self.children, 2 * node + goes_right)
            total += pick(self.value, node)
        return total
