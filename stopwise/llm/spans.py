"""Merge and remove spans in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stopwise.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    run_start_mask,
    run_offsets,
    unpack_binary,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


class Spans(NamedTuple):
    """Sorted, non-overlapping spans, with positions relative to the concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray
    # Index of each text's first span in `starts` and `ends`.
    offsets: np.ndarray

    def per_text(self, text_offsets: np.ndarray) -> pa.Array:
        """Return a list of spans per text, with positions relative to the start of that text."""
        text_starts = text_offsets[offsets_to_parent_indices(self.offsets)]
        bounds = [self.starts - text_starts, self.ends - text_starts]
        return to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), self.offsets
        )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> Spans:
    """Merge overlapping or adjacent spans within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_run_start = run_start_mask(np.searchsorted(text_offsets, starts, "right"))
    is_run_start[1:] |= starts[1:] > running_max_end[:-1]
    starts = starts[is_run_start]
    return Spans(
        starts,
        running_max_end[run_offsets(is_run_start)[1:] - 1],
        np.searchsorted(starts, text_offsets),
    )


def remove_spans(texts: pa.ChunkedArray, spans: Spans) -> pa.Array:
    """Return the bytes of each text with the given spans removed."""
    data, text_offsets = unpack_binary(texts)
    boundaries = np.column_stack([spans.starts, spans.ends]).ravel()
    segment_sizes = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    return pack_binary(
        data[keep_mask],
        text_offsets - sizes_to_offsets(spans.ends - spans.starts)[spans.offsets],
    )
