"""Exact substring deduplication at the byte level, using suffix arrays.

Suffixes are partitioned by the anchor of their leading bytes, so equal substrings land in the same
group and adjacent suffixes are shuffled as one text segment. Each group sorts its suffixes by
bucket-pointer refinement (Schürmann and Stoye, 2007). Hashes are only used for partitioning;
equality is always checked on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopwise.llm.anchors import AnchorRuns, find_anchor_runs
from stopwise.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    concat_ranges,
    rebatch_by_bytes,
    run_start_mask,
    assign_buckets,
    slice_by_size,
    segment_sum,
    unpack_binary,
)
from stopwise.llm.blocks import (
    repeat_block_id,
    map_blocks,
    n_groups,
    store_blocks,
    select_texts,
)
from stopwise.llm.counting import count_keys, union_counts, unpack_block_totals
from stopwise.llm.spans import SPANS_TYPE, remove_spans, merge_spans
from stopwise.llm.storage import drop_materialized, store
from stopwise.llm.words import uint64_view, gram_hashes, window_starts

# The length of the q-grams that form the initial buckets.
Q = 8
# Batch size, in bytes, for extracting segments from a block.
_BATCH_BYTES = 1 << 21


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, group_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by position in the document. Substrings may overlap,
    never cross documents, and are matched against the original input. If rows share an id, one of
    them is treated as the earliest. Nothing is removed from null, empty or too short texts.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal `removed` spans of its UTF-8
    bytes, and the `kept` bytes, which are binary because a span may end inside a character.
    `group_bytes` roughly limits how much is sorted at once, and does not affect the result.
    """
    if min_bytes < Q:
        raise ValueError(f"Repeats must be at least {Q} bytes long")
    blocks = store_blocks(select_texts(docs))
    # Segments overlap: if all text is duplicated, they total four times the input size.
    group_count = n_groups(docs.sparkSession, 4 * blocks.n_bytes, group_bytes)
    search = _DuplicateSearch(min_bytes, group_count, group_bytes)
    n_anchors = 3 * blocks.n_bytes // min_bytes
    anchor_counts = count_keys(blocks.rows, search.tally_anchors, n_anchors)
    hot_counts = count_keys(
        blocks.rows, search.tally_crowded, n_anchors, anchor_counts.rows
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search.repeats(batches)

    schema = "group long, doc_id long, block long, start long, end long, bytes binary"
    segments_df = map_blocks(
        blocks.rows, search.stretches, schema, union_counts(anchor_counts, hot_counts)
    )
    spans_df = segments_df.groupBy("group").applyInArrow(
        find_duplicates, "block long, start long, end long"
    )
    repeats = store(spans_df, "repeats")
    drop_materialized(anchor_counts, hot_counts)
    schema = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"
    return map_blocks(blocks.rows, _remove_duplicate_spans, schema, repeats.rows)


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` by their first `depth` bytes. `depth` must be at least `Q`.

    Returns the suffix array and each suffix's bucket pointer: the first index in the array whose
    suffix has the same prefix. Uses prefix doubling: a bucket whose members share `prefix_len`
    bytes is sorted by the pointers of the suffixes that start that many bytes later, which were
    refined in the previous round. Singleton buckets are skipped in later rounds.
    """
    grams = uint64_view(np.append(data, np.zeros(Q - 1, np.uint8)), ">").astype(
        np.uint64
    )
    suffixes = np.argsort(grams)
    pointers = np.full(len(data) + depth, -1)
    ranks = np.arange(len(data))
    members = suffixes
    is_start = run_start_mask(grams[suffixes])
    prefix_len = Q
    while True:
        buckets = np.maximum.accumulate(ranks * is_start)
        pointers[members] = buckets
        tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        if prefix_len >= depth or not len(tied):
            return suffixes, pointers[: len(data)]
        ranks = ranks[tied]
        members = members[tied]
        offset = min(prefix_len, depth - prefix_len)
        keys = buckets[tied] * (len(data) + 1) + pointers[members + offset]
        order = np.argsort(keys, kind="stable")
        members = members[order]
        is_start = run_start_mask(keys[order])
        prefix_len = prefix_len + offset
        suffixes[ranks] = members


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side steps of the search. A window is a substring of the minimum match length."""

    window: int
    n_groups: int
    group_bytes: int

    def tally_anchors(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return self._runs(*unpack_binary(block["text"])).tally()

    def tally_crowded(
        self, block: pa.Table, anchor_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = unpack_binary(block["text"])
        return self._suspects(data, offsets, unpack_block_totals(anchor_counts))[
            1
        ].tally()

    def stretches(self, block: pa.Table, counts: pa.Table) -> pa.Table:
        """Return the text segments covered by runs of candidate windows, each with its group.

        A segment equal to one the block has just emitted is a duplicate regardless of the rest of
        the corpus. It is emitted without its bytes, and to an arbitrary group to avoid skew.
        """
        data, offsets = unpack_binary(block["text"])
        regular_runs, hot_windows, local_duplicates = self._suspects(
            data, offsets, unpack_block_totals(counts, 0)
        )
        hot_windows = hot_windows.only(
            hot_windows.spread(unpack_block_totals(counts, 1)) > 1
        )
        doc_ids = block["doc_id"].to_numpy()

        def build_segment_table(keys, starts, ends, text=None) -> pa.Table:
            return pa.table(
                {
                    "group": assign_buckets(keys, self.n_groups),
                    "doc_id": doc_ids[np.searchsorted(offsets, starts, "right") - 1],
                    "block": repeat_block_id(block, len(keys)),
                    "start": starts,
                    "end": ends,
                    "bytes": pa.repeat(b"", len(keys)) if text is None else text,
                }
            )

        def build_duplicate_table(runs: AnchorRuns) -> pa.Table:
            spans = merge_spans(
                runs.starts, runs.starts + runs.sizes + self.window - 1, offsets
            )
            scatter_keys = mix64(
                (spans.starts + repeat_block_id(block, 1)).view(np.uint64)
            )
            return build_segment_table(scatter_keys, spans.starts, spans.ends)

        tables = [build_duplicate_table(local_duplicates)]
        for candidates in (regular_runs, hot_windows):
            for runs, text, text_offsets in self._texts_under(data, candidates):
                is_first, distinct = _deduplicate_strings(text, text_offsets)
                starts, ends = runs.starts, runs.starts + np.diff(text_offsets)
                tables.append(
                    build_segment_table(
                        runs.anchors[is_first],
                        starts[is_first],
                        ends[is_first],
                        distinct,
                    )
                )
                tables.append(build_duplicate_table(runs.only(~is_first)))
        return pa.concat_tables(tables)

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the spans of a group's segments that are covered by duplicate windows.

        A substring that occurs in every block skews its group, so the group is processed in chunks.
        Only segments that contain a first occurrence are carried over to the next chunk.
        """
        carryover = []
        for chunk in rebatch_by_bytes(batches, "bytes", 2 * self.group_bytes):
            is_resolved = np.diff(unpack_binary(chunk["bytes"])[1]) == 0
            yield from chunk.filter(is_resolved).select(
                ["block", "start", "end"]
            ).to_batches()
            segments = pa.concat_tables(
                [*carryover, chunk.filter(~is_resolved)]
            ).sort_by([(name, "ascending") for name in ("doc_id", "block", "start")])
            data, offsets = unpack_binary(segments["bytes"])
            windows = window_starts(offsets, self.window)
            bucket = sort_suffixes(data, self.window)[1][windows]
            earliest = np.full(len(data), len(data))
            np.minimum.at(earliest, bucket, windows)
            is_first = earliest[bucket] == windows
            n_first = segment_sum(is_first, np.searchsorted(windows, offsets))
            carryover = [segments.filter(n_first > 0)]

            spans = merge_spans(
                windows[~is_first], windows[~is_first] + self.window, offsets
            )
            segment_indices = offsets_to_parent_indices(spans.offsets)
            shift = (segments["start"].to_numpy() - offsets[:-1])[segment_indices]
            yield pa.record_batch(
                {
                    "block": segments["block"].to_numpy()[segment_indices],
                    "start": spans.starts + shift,
                    "end": spans.ends + shift,
                }
            )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        gram_size = max(Q, self.window // 3 // Q * Q)
        return find_anchor_runs(
            data, offsets, self.window, lambda chunk: _hash_substrings(chunk, gram_size)
        )

    def _suspects(
        self, data: np.ndarray, offsets: np.ndarray, totals: np.ndarray
    ) -> tuple[AnchorRuns, AnchorRuns, AnchorRuns]:
        """Split runs with a repeated anchor into regular runs, hot windows and local duplicates.

        An anchor is hot if its segments would overflow a group. Its runs are deduplicated within
        the block, and each remaining window becomes its own run, keyed by a hash of all its bytes.
        """
        runs = self._runs(data, offsets)
        counts = runs.spread(totals)
        is_hot = counts > max(1, self.group_bytes // self.window)
        hot_runs = runs.only(is_hot)
        masks = (
            _deduplicate_strings(*batch[1:])[0]
            for batch in self._texts_under(data, hot_runs)
        )
        is_first = np.concatenate([np.zeros(0, bool), *masks])
        hot_runs, local_duplicates = hot_runs.only(is_first), hot_runs.only(~is_first)
        starts = concat_ranges(hot_runs.starts, hot_runs.sizes)
        hashes = [np.zeros(0, np.uint64)]
        for _, text, text_offsets in self._texts_under(data, hot_runs):
            windows = window_starts(text_offsets, self.window)
            hashes.append(_hash_substrings(text, self.window)[windows])
        hot_windows = AnchorRuns(starts, np.ones_like(starts), np.concatenate(hashes))
        return runs.only((counts > 1) & ~is_hot), hot_windows, local_duplicates

    def _texts_under(
        self, data: np.ndarray, runs: AnchorRuns
    ) -> Iterator[tuple[AnchorRuns, np.ndarray, np.ndarray]]:
        sizes = runs.sizes + self.window - 1
        for batch in slice_by_size(sizes, _BATCH_BYTES):
            text = data[concat_ranges(runs.starts[batch], sizes[batch])]
            yield runs.only(batch), text, sizes_to_offsets(sizes[batch])


def _deduplicate_strings(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of first occurrences, and the distinct strings in that order."""
    encoded = pack_binary(data, offsets).dictionary_encode()
    return (
        run_start_mask(np.maximum.accumulate(encoded.indices.to_numpy())),
        encoded.dictionary,
    )


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of `size` bytes. `size` must be at least 8."""
    grams = uint64_view(data).copy()
    grams ^= grams >> np.uint64(32)
    hashes = gram_hashes(grams, size // 8, step=8)
    return mix64(hashes[: -(size % 8)] + grams[size - 8 :]) if size % 8 else hashes


def _remove_duplicate_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    offsets = unpack_binary(block["text"])[1]
    spans = merge_spans(repeats["start"].to_numpy(), repeats["end"].to_numpy(), offsets)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": spans.per_text(offsets),
            "kept": remove_spans(block["text"], spans),
        }
    )
