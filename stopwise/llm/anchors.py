"""Prune duplicate candidates among a corpus's windows without checking each window individually.

A window's anchor is its n-gram with the smallest hash (Schleimer et al., "Winnowing", 2003).
Identical windows have identical anchors, so a window whose anchor is selected nowhere else cannot
be a duplicate. Adjacent windows usually share an anchor, which leaves few anchors to count.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from stopwise.llm.arrays import run_start_mask

# Number of windows processed per chunk, sized to keep the arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share one occurrence of an anchor."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.anchors, return_counts=True)

    def spread(self, totals: np.ndarray) -> np.ndarray:
        """Map one value per distinct anchor, in `tally` order, to one value per run."""
        return totals[np.unique(self.anchors, return_inverse=True)[1]]

    def only(self, selector: np.ndarray | slice) -> AnchorRuns:
        return AnchorRuns(*(column[selector] for column in self))


def find_anchor_runs(
    symbols: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    hash_ngrams: Callable[[np.ndarray], np.ndarray],
) -> AnchorRuns:
    """Group windows into anchor runs, excluding windows that cross a document boundary.

    `hash_ngrams` returns the hash of every n-gram in an array of symbols. The n-gram length must
    not exceed `window_size`.
    """
    n_windows = max(0, len(symbols) - window_size + 1)
    start_limits = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    boundaries = np.sort(np.concatenate([offsets, start_limits]))
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        chunk_end = min(chunk_start + _CHUNK_SIZE, n_windows)
        hashes = hash_ngrams(symbols[chunk_start : chunk_end + window_size - 1])
        anchor_indices = _sliding_argmin(
            hashes, len(hashes) - (chunk_end - chunk_start) + 1
        )
        is_run_start = run_start_mask(anchor_indices)
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [chunk_start, chunk_end]))]
            - chunk_start
        ] = True
        starts.append(chunk_start + np.flatnonzero(is_run_start))
        anchors.append(hashes[anchor_indices[is_run_start]])
    starts = np.concatenate(starts)
    runs = AnchorRuns(
        starts, np.diff(starts, append=n_windows), np.concatenate(anchors)
    )
    return runs.only(
        starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
    )


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the argmin of each sliding window of `span` hashes, comparing their low 32 bits."""
    packed_minima = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    current_span = 1
    while current_span < span:
        step = min(current_span, span - current_span)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_span += step
    return packed_minima.astype(np.uint32)
