"""NumPy and Arrow helpers for vectorized processing within a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, which is bijective."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the bucket index of each hash. Sorted hashes map to sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.int64
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def rank_in_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    offsets = run_offsets(is_run_start)
    return np.arange(len(is_run_start)) - np.repeat(offsets[:-1], np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which avoids per-element overhead in Spark."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    byte_offsets = pa.array(offsets * row_bytes, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary or string column that has no nulls."""
    column = combine_chunks(column)
    dtype = np.dtype(dtype)
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values.view(dtype), (offsets - offsets[0]) // dtype.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a list column that has no nulls."""
    column = combine_chunks(column)
    sizes = pc.list_value_length(column).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, stays within `limit`."""
    bounds = run_offsets(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)).tolist()
    return map(slice, bounds, bounds[1:])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about `limit` bytes, measured on one string or binary column."""
    # Add a fixed overhead per row so that tables of empty values are bounded too.
    row_overhead = 16
    buffered, buffered_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + row_overhead
        )
        for row_slice in slice_by_size(sizes, max(1, limit // 8)):
            buffered.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
            if buffered_bytes >= limit:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)
