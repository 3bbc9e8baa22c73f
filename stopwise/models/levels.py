"""Bit-parallel traversal of the upper levels of a tree ensemble, 64 rows at a time.

Row sets are stored as bitsets. The rows that go right at a node are those that reach it and meet
its split condition, which costs one AND per 64 rows instead of several lookups per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# With one bit per level, a row's path through these levels fits in a byte.
MAX_LEVELS = 8
# Caps the node slots per level across all trees, so large ensembles use bitsets for fewer levels.
MAX_PLACES = 1 << 18

_WORD = np.dtype("<u8")
# Trees per vectorized operation, small enough for their bitsets to fit in the CPU cache.
_TREES_AT_ONCE = 4


class UpperLevels:
    """Traverses the upper levels of trees given as flat arrays, where leaves point to themselves."""

    def __init__(
        self,
        roots: np.ndarray,
        children: np.ndarray,
        column: np.ndarray,
        threshold: np.ndarray,
        depth: int,
    ) -> None:
        level_limit = (MAX_PLACES // max(len(roots), 1)).bit_length() - 1
        self.n_levels = max(0, min(depth, MAX_LEVELS, level_limit))
        levels = [roots[None]]
        is_split = np.zeros(len(children), bool)
        for _ in range(self.n_levels):
            level = levels[-1]
            is_split[level] = children[level, 0] != level
            levels.append(np.concatenate([children[level, 0], children[level, 1]]))
        # Per tree, the node reached by each path byte. The lowest bit is the branch at the root.
        self.ends = levels.pop().T.copy()

        # Each column has one bitset containing all rows, followed by one per threshold.
        self._columns = []
        self.n_sets = 0
        bitset_idx = np.zeros(len(children), np.intp)
        for column_idx in np.unique(column[is_split]).tolist():
            uses_column = is_split & (column == column_idx)
            thresholds, threshold_idx = np.unique(
                threshold[uses_column], return_inverse=True
            )
            bitset_idx[uses_column] = self.n_sets + 1 + threshold_idx
            self._columns.append((column_idx, self.n_sets, thresholds))
            self.n_sets += len(thresholds) + 1
        self._tests = [bitset_idx[level] for level in levels]

    def turns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's path byte per row. `values` has one NaN-free array per column."""
        bitsets = self._passing(values)
        n_rows = values.shape[1]
        for start in range(0, len(self.ends), _TREES_AT_ONCE):
            tree_slice = slice(start, start + _TREES_AT_ONCE)
            paths = np.zeros((len(self.ends[tree_slice]), n_rows), np.uint8)
            node_masks = np.empty(
                (1 << self.n_levels, len(paths), bitsets.shape[1]), _WORD
            )
            node_masks[0] = np.iinfo(_WORD).max
            for depth, bitset_idx in enumerate(self._tests):
                left = node_masks[: 1 << depth]
                right = node_masks[1 << depth : 2 << depth]
                bitsets.take(bitset_idx[:, tree_slice], 0, right, "clip")
                right &= left
                left ^= right
                bits = np.bitwise_or.reduce(right).view(np.uint8)
                paths += np.unpackbits(bits, 1, n_rows, "little") * np.uint8(1 << depth)
            yield from paths

    def _passing(self, values: np.ndarray) -> np.ndarray:
        """Return, for each threshold, the bitset of rows whose value is at or above it."""
        row_idx = np.arange(values.shape[1])
        n_words = -(-values.shape[1] // 64)
        word_idx = row_idx >> 6
        bit_masks = 1 << (row_idx & 63).astype(_WORD)
        bitsets = np.zeros((self.n_sets, n_words), _WORD)
        for column_idx, start, thresholds in self._columns:
            column_bitsets = bitsets[start : start + len(thresholds) + 1]
            bin_idx = thresholds.searchsorted(values[column_idx], "right")
            np.add.at(column_bitsets.ravel(), bin_idx * n_words + word_idx, bit_masks)
            np.bitwise_or.accumulate(column_bitsets[::-1], out=column_bitsets[::-1])
        return bitsets
