"""Compute corpus-wide counts for the keys of each block.

This is a grouped sum joined back to its input, for billions of 64-bit keys. Keys and counts are
shuffled as packed binary messages. Responses carry only counts, since each block already has its keys.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stopwise.llm.arrays import pack_binary, assign_buckets, segment_sum, unpack_binary
from stopwise.llm.blocks import repeat_block_id, map_blocks, n_groups, message_offsets
from stopwise.llm.storage import MaterializedTable, store

KEYS_PER_GROUP = 1 << 18
# Most counts fit in a byte. Counts at or above this value are marked with it and stored in `large`.
_OVERFLOW_MARKER = 255
_MESSAGE_SCHEMA = "block long, first long, small binary, large binary"

# Maps a block to its sorted distinct keys and one or more counts per key.
BlockCounter = Callable[..., tuple[np.ndarray, np.ndarray]]


def count_keys(
    blocks: DataFrame,
    count_fn: BlockCounter,
    expected_keys: int,
    prior_counts: DataFrame | None = None,
) -> MaterializedTable:
    """Sum per-block counts by key and route each total back to the blocks that contain the key.

    Use `unpack_block_totals` to decode one block's rows. Summing `n_distinct` over all rows gives
    the number of distinct keys with a positive count. `expected_keys` estimates the total number of
    keys emitted by all blocks and only affects partitioning. If `prior_counts`, the result of an
    earlier count, is provided, `count_fn` also receives the block's rows from it.
    """
    n_buckets = n_groups(blocks.sparkSession, expected_keys, KEYS_PER_GROUP)

    def build_requests(block: pa.Table, *prior_tables: pa.Table) -> pa.Table:
        keys, counts = count_fn(block, *prior_tables)
        bucket_ids = assign_buckets(keys, n_buckets)
        offsets = message_offsets(bucket_ids)
        starts = offsets[:-1]
        return pa.table(
            {
                "block": repeat_block_id(block, len(starts)),
                "first": starts,
                **_pack_counts(counts, offsets),
                "group": bucket_ids[starts],
                "keys": pack_binary(keys, offsets),
            }
        )

    requests = map_blocks(
        blocks,
        build_requests,
        f"{_MESSAGE_SCHEMA}, group long, keys binary",
        prior_counts,
    )
    responses = requests.groupBy("group").applyInArrow(
        _aggregate_counts, f"{_MESSAGE_SCHEMA}, n_distinct long"
    )
    return store(responses, "counts")


def union_counts(*counts: MaterializedTable) -> DataFrame:
    """Union several count results, tagging each with a zero-based `count_no`."""
    tagged_dfs = (
        table.rows.withColumn("count_no", lit(i)) for i, table in enumerate(counts)
    )
    return reduce(DataFrame.union, tagged_dfs)


def unpack_block_totals(responses: pa.Table, count_no: int | None = None) -> np.ndarray:
    """Return one block's corpus-wide counts as a flat array, in the order of its local counts."""
    if count_no is not None:
        responses = responses.filter(responses["count_no"].to_numpy() == count_no)
    return _unpack_counts(responses.sort_by("first"))


def _aggregate_counts(asked: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(asked["keys"], np.uint64)
    counts = _unpack_counts(asked).reshape(len(keys), -1)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.stack([np.bincount(inverse, column) for column in counts.T], 1).astype(
        np.int64
    )
    representative_idx = np.empty(len(distinct_keys), np.int64)
    representative_idx[inverse] = np.arange(len(keys))
    distinct_mask = np.zeros(len(keys), bool)
    distinct_mask[representative_idx] = totals.any(axis=1)
    return pa.table(
        {
            "block": asked["block"],
            "first": asked["first"],
            **_pack_counts(totals.take(inverse, axis=0), offsets),
            "n_distinct": segment_sum(distinct_mask, offsets),
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    flat_counts = counts.reshape(-1)
    offsets = offsets * int(np.prod(counts.shape[1:]))
    overflow_idx = np.flatnonzero(flat_counts >= _OVERFLOW_MARKER)
    return {
        "small": pack_binary(
            np.minimum(flat_counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": pack_binary(
            flat_counts[overflow_idx].astype(np.int64),
            np.searchsorted(overflow_idx, offsets),
        ),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = unpack_binary(messages["small"])[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = unpack_binary(messages["large"], np.int64)[0]
    return counts
