"""Helpers for embedding vectors in Spark DataFrames and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from stopwise.llm.arrays import flatten_list_array

# Approximate number of vector components that one block holds in memory.
BLOCK_VALUES = 1 << 24
# Blocks are hash-partitioned. Using several shuffle partitions per block reduces collisions.
PARTITIONS_PER_BLOCK = 2


def select_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` as `id` and `vector`, dropping invalid rows.

    A valid row has a non-null ID and a finite, non-zero vector.
    """
    element_type = (
        "float"
        if dict(embeddings_df.dtypes)["embedding"] == "array<float>"
        else "double"
    )
    vectors_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS array<{element_type}>) AS vector"
    )
    return vectors_df.filter(
        col("id").isNotNull()
        & forall("vector", lambda value: F.abs(value) < float("inf"))
        & exists("vector", lambda value: value != 0)
    )


def as_matrix(vectors: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding any shorter than `dim`."""
    values, offsets = flatten_list_array(vectors)
    if len(values) == len(vectors) * dim:
        return values.astype(np.float64).reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def n_blocks(spark: SparkSession, n_values: int) -> int:
    """Return the number of blocks to use for processing `n_values` vector components in total.

    Each block fetches a vector only once, so fewer blocks shuffle less data, while more blocks need
    less memory each.
    """
    return max(spark.sparkContext.defaultParallelism, -(-n_values // BLOCK_VALUES))
