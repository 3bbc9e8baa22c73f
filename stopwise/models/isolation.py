"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from stopwise.models.trees import NO_CHILD, NODE_COLUMNS, TreeEnsemble
from stopwise.operators.windows import last_n_per_group
from stopwise.settings import SEED
from stopwise.sources.schemas import to_ddl

ISOLATION_FEATURES = (
    "baseline_segment_hour",
    "hour_sin",
    "hour_cos",
    "segment_volatility",
)


def expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_rows` rows."""
    harmonic = (1 / np.arange(1, n_rows)).sum()
    return float(2 * harmonic - 2 * (n_rows - 1) / n_rows) if n_rows else 0.0


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble whose leaf values sum to a row's mean path length. Missing features are 0."""

    paths: TreeEnsemble
    rows_per_tree: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = ISOLATION_FEATURES,
        n_trees: int = 100,
        rows_per_tree: int = 256,
        max_depth: int = 8,
        seed: int = SEED,
    ) -> IsolationForest:
        """Sample each tree's rows from the full training set and build the trees in parallel."""

        def build_tree(key: tuple, sample_pdf: pd.DataFrame) -> pd.DataFrame:
            values = sample_pdf[list(features)].fillna(0).to_numpy(float)
            nodes_pdf = _build_random_tree(
                values, max_depth, np.random.default_rng([seed, *key])
            )
            feature_names = (
                nodes_pdf.pop("column").map(dict(enumerate(features))).fillna("")
            )
            leaf_values = nodes_pdf.pop("path") / n_trees
            return nodes_pdf.assign(
                tree_no=key[0],
                feature_name=feature_names,
                leaf_value=leaf_values,
                gain=0.0,
            )

        n_rows = train_df.count()
        samples_df = _draw(
            train_df.select("row_id", *features), n_rows, n_trees, rows_per_tree, seed
        )
        nodes_df = samples_df.groupBy("tree_no").applyInPandas(
            build_tree, to_ddl(NODE_COLUMNS)
        )
        return cls(
            TreeEnsemble.from_table(nodes_df, features), min(n_rows, rows_per_tree)
        )

    def score(self) -> Column:
        """Return the anomaly score, from near 0 for a typical row to 1 for a clear outlier."""
        expected_length = expected_path_length(self.rows_per_tree) or 1.0
        return F.pow(lit(2.0), -self.paths.output() / expected_length)


def _draw(
    df: DataFrame, n_rows: int, n_trees: int, rows_per_tree: int, seed: int
) -> DataFrame:
    """Draw a uniform sample without replacement for each `tree_no`.

    Rows are replicated to just enough trees to give each one ample candidates. Each tree then
    keeps a random subset of `rows_per_tree` rows.
    """
    n_candidates = 2 * rows_per_tree + 64
    trees_per_row = min(n_trees, ceil(n_trees * n_candidates / max(n_rows, 1)))
    n_buckets = max(n_trees, n_rows // n_candidates)
    first_tree = pmod(xxhash64(lit(seed), "row_id"), lit(n_buckets))
    candidates_df = df.where(first_tree < n_trees).withColumn(
        "offer", explode(sequence(first_tree, first_tree + trees_per_row - 1))
    )
    keyed_df = candidates_df.withColumns(
        {
            "tree_no": (col("offer") % n_trees).cast("int"),
            "luck": xxhash64(lit(seed), "row_id", "offer"),
        }
    )
    return last_n_per_group(keyed_df, ["tree_no"], ["luck", "row_id"], rows_per_tree)


def _build_random_tree(
    values: np.ndarray, max_depth: int, rng: np.random.Generator
) -> pd.DataFrame:
    queue, nodes = [(values, 0)], []
    for rows, depth in queue:
        splittable_columns = np.flatnonzero((rows != rows[:1]).any(0))
        if depth == max_depth or not splittable_columns.size:
            nodes.append(
                (NO_CHILD, NO_CHILD, -1, 0.0, depth + expected_path_length(len(rows)))
            )
            continue
        column = rng.choice(splittable_columns)
        threshold = rng.uniform(rows[:, column].min(), rows[:, column].max())
        nodes.append((len(queue), len(queue) + 1, column, threshold, 0.0))
        goes_left = rows[:, column] < threshold
        queue += [(rows[goes_left], depth + 1), (rows[~goes_left], depth + 1)]
    nodes_pdf = pd.DataFrame(
        nodes, columns=["left_no", "right_no", "column", "threshold", "path"]
    )
    return nodes_pdf.assign(
        node_no=nodes_pdf.index, null_goes_left=nodes_pdf.threshold > 0
    )
