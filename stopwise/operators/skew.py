"""Detect groups too large for one task and compute range boundaries to split them into slices.

Like Spark's range partitioning, this uses a small sample. The sample only determines how the work
is partitioned: every row is still processed, and results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from stopwise.session import parallelism
from stopwise.sources.scratch import estimate_size_bytes

MIN_SLICE_ROWS_OPTION = "spark.stopwise.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 2048
# Slices are hashed to shuffle partitions. Several per partition keep collisions from causing skew.
SLICES_PER_TASK = 16
SAMPLED_ROWS_PER_SLICE = 8
# Caps the sample at about half a million narrow rows, which bounds everything derived from it.
MAX_SLICES = 65536
# Smaller inputs cannot produce an oversized sample, so they skip the initial count.
SMALL_INPUT_BYTES = 128 * 1024 * 1024

GROUP = "_group"


@dataclass(frozen=True)
class HotGroups:
    """The slicing plan for skewed groups, which hold more than one task's share of all rows."""

    # Number of slices per group, keyed by `group_hash`.
    n_slices: dict[int, int]
    # Sorted slice boundaries as (group hash, order columns...). Each one starts a new slice.
    cuts: pa.Table
    # Guaranteed minimum number of rows per slice.
    rows_per_slice: int


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting further."""
    return int(spark.conf.get(MIN_SLICE_ROWS_OPTION, str(DEFAULT_MIN_SLICE_ROWS)))


def group_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the group key. Colliding groups just share slice boundaries."""
    return xxhash64(lit(0), *keys).alias(GROUP)


def find_hot_groups(
    df: DataFrame, groupings: Sequence[Sequence[str]], order_by: Sequence[str]
) -> list[HotGroups]:
    """Plan evenly sized slices for the hot groups of each grouping, using a single scan.

    `order_by` must uniquely identify the rows within a group.
    """
    n_tasks = parallelism(df.sparkSession)
    min_rows = min_slice_rows(df.sparkSession)
    max_slices = min(n_tasks * SLICES_PER_TASK, MAX_SLICES)
    min_samples = min(SAMPLED_ROWS_PER_SLICE, min_rows)
    sample = _sample_rows(
        df, groupings, order_by, min_rows // min_samples, max_slices * min_samples
    )
    samples_per_slice = max(min_samples, -(-sample.num_rows // max_slices))
    hot_threshold = max(2 * samples_per_slice, sample.num_rows / n_tasks)
    return [
        _plan_slices(
            sample.select(order_by).add_column(0, GROUP, hashes),
            samples_per_slice,
            hot_threshold,
        )
        for hashes in sample.columns[len(order_by) :]
    ]


def _sample_rows(
    df: DataFrame,
    groupings: Sequence[Sequence[str]],
    order_by: Sequence[str],
    stride: int,
    target_size: int,
) -> pa.Table:
    """Sample about one in `stride` rows, or about `target_size` rows if the input is large."""
    # Sampling on `row_id` alone lets Spark filter rows before parsing their timestamps.
    id_cols = ["row_id"] if "row_id" in order_by else list(chain(order_by, *groupings))
    hashes = [
        group_hash(keys).alias(f"{GROUP}_{i}") for i, keys in enumerate(groupings)
    ]

    def sample_by_hash(modulus: int) -> DataFrame:
        return df.filter(xxhash64(*id_cols) % modulus == 0).select(*order_by, *hashes)

    sample_df = sample_by_hash(stride)
    if estimate_size_bytes(sample_df) > SMALL_INPUT_BYTES:
        sample_df = sample_by_hash(stride * max(1, sample_df.count() // target_size))
    return sample_df.toArrow()


def _plan_slices(
    sample: pa.Table, samples_per_slice: int, hot_threshold: float
) -> HotGroups:
    sort_keys = [(name, "ascending") for name in sample.column_names]
    sample = sample.sort_by(sort_keys, null_placement="at_start")
    group_stats = np.unique(
        sample[GROUP].to_numpy(), return_index=True, return_counts=True
    )
    n_slices, boundary_indices = {}, []
    for group, start, size in zip(
        *(stat[group_stats[2] >= hot_threshold] for stat in group_stats)
    ):
        slice_count = n_slices[int(group)] = int(size // samples_per_slice)
        boundary_indices.extend(start + np.arange(1, slice_count) * size // slice_count)
    return HotGroups(
        n_slices, sample.take(pa.array(boundary_indices, pa.int64())), samples_per_slice
    )
