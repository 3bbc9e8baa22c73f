"""Passage-level deduplication, using a suffix tree over words.

The tree is too large for one machine, so it is built as many subtrees (Mansour et al., "ERA",
2011). Each suffix is partitioned by its shortest prefix that is rare enough for the subtree to fit
in memory: one word for a rare prefix, more for a common one. The tree is truncated at the minimum
passage length. An internal node at that depth is a repeat, and all its leaves but the earliest are
duplicates. Overlapping duplicates are merged into the maximal spans that are removed.

Edges are labelled with phrases (word n-grams), a few per passage, which are compared by 64-bit
fingerprint. A false match is only possible if two passages differ solely in words or phrases whose
fingerprints collide.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct
from pyspark.sql.types import StructType

from stopwise.llm.anchors import AnchorRuns, find_anchor_runs
from stopwise.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    concat_ranges,
    rebatch_by_bytes,
    run_start_mask,
    assign_buckets,
    unpack_binary,
)
from stopwise.llm.blocks import (
    Blocks,
    get_block_bytes,
    repeat_block_id,
    map_blocks,
    n_groups,
    named,
    message_offsets,
    store_blocks,
    select_texts,
)
from stopwise.llm.counting import count_keys, unpack_block_totals
from stopwise.llm.spans import SPANS_TYPE, Spans, remove_spans, merge_spans
from stopwise.llm.storage import drop_materialized, store, materialize_bucketed
from stopwise.llm.words import Words, gram_hashes, split_words, window_starts

# Candidate prefix lengths, in words. If none is rare enough, the whole passage is the partition key.
PREFIX_LENGTHS = (1, 2, 4, 8)
# Minimum number of histogram cells per group of suffixes, for counting prefixes. A cell's count is
# an upper bound for each prefix in it, which is enough to choose a prefix.
CELLS_PER_GROUP = 16
# Maximum number of phrases in a suffix's label, regardless of the passage length.
N_PHRASES = 4
# Sentinel group for a suffix already identified as a duplicate within its own block.
_RESOLVED = -1
_SUFFIX_BATCH_SIZE = 1 << 18
# Limits the size of a task's histogram. Cell collisions only lead to longer prefixes being chosen.
_MAX_CELL_BITS = 23
# Words are shuffled in chunks of this size, each of which produces one packed row per group.
_CHUNK_BYTES = 4 << 20


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    carry: Sequence[str] = (),
    group_size: int = 1 << 17,
) -> DataFrame:
    """Remove every word covered by `min_words` consecutive words that also occur earlier.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by `doc_id`, then by position in the document. Passages never cross documents and are matched
    against the original input. If rows share an id, one of them is treated as the earliest.
    Nothing is removed from null, empty or too short texts.

    Returns one row per document with `doc_id`, `n_words`, the maximal `removed` word spans, the
    remaining `text` with its original whitespace, and a struct `carried` of the columns in `carry`,
    if any. `group_size`, the number of suffixes per group of subtrees, does not affect the result.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words")
    passthrough_cols = [struct(*map(named, carry)).alias("carried")] if carry else []
    blocks = store_blocks(select_texts(docs, *passthrough_cols))
    forest = _SuffixForest(min_words, group_size)
    base_schema = StructType.fromDDL(
        f"doc_id long, n_words long, removed {SPANS_TYPE}, text string"
    )
    schema = base_schema.add(blocks.rows.schema["carried"]) if carry else base_schema
    return map_blocks(
        blocks.rows,
        forest.without_copies,
        schema,
        _find_duplicate_positions(blocks, forest),
    )


def find_deep_nodes(labels: np.ndarray) -> np.ndarray:
    """Build the subtree for the given suffixes and return the terminal node of each.

    Each row of `labels` holds the leading symbols of one suffix. The tree is built top-down, one
    level at a time: a node's edge spans the longest common prefix of its suffixes, and it has a
    child for each distinct next symbol. Suffixes that match to the full depth share an internal
    node, and each of the others ends in a leaf. A node's id is the index of one of its rows.
    """
    n_rows, full_depth = labels.shape
    terminal_nodes = np.arange(n_rows)
    rows = np.arange(n_rows)
    is_start = np.arange(n_rows) == 0
    while len(rows):
        node_starts = np.flatnonzero(is_start)
        node = np.cumsum(is_start) - 1
        active_labels = labels.take(rows, axis=0)
        mismatch = np.ones((len(rows), full_depth + 1), bool)
        np.not_equal(active_labels[1:], active_labels[:-1], out=mismatch[1:, :-1])
        depth = np.minimum.reduceat(
            np.where(is_start, full_depth, mismatch.argmax(1)), node_starts
        )[node]
        is_full_depth = depth == full_depth
        terminal_nodes[rows[is_full_depth]] = rows[node_starts[node[is_full_depth]]]

        rows = rows[~is_full_depth]
        node = node[~is_full_depth]
        child_keys = (
            labels[rows, depth[~is_full_depth]] + node.view(np.uint64) * GOLDEN_RATIO_64
        )
        order = np.argsort(child_keys)
        is_start = run_start_mask(child_keys[order])
        is_internal = ~(is_start & np.roll(is_start, -1))
        rows = rows[order][is_internal]
        is_start = is_start[is_internal]
    return terminal_nodes


def _find_duplicate_positions(blocks: Blocks, forest: _SuffixForest) -> DataFrame:
    """Return the start positions of duplicate passages, as packed rows keyed by block."""
    spark = blocks.rows.sparkSession
    texts_df = blocks.rows.drop("carried")
    anchor_counts = count_keys(
        texts_df, forest.tally_anchors, blocks.n_bytes // (2 * forest.depth)
    )
    segment_schema = (
        "block long, row long, doc_id long, start long, n_suffixes long, words binary"
    )
    candidates = map_blocks(
        texts_df, forest.suspects, segment_schema, anchor_counts.rows
    )
    candidates = materialize_bucketed(candidates, "block", "suspects")
    n_suffixes = candidates.rows.agg(F.sum("n_suffixes")).first()[0] or 0

    group_count = n_groups(spark, n_suffixes, forest.group_size)
    n_blocks = n_groups(spark, blocks.n_bytes, get_block_bytes(spark))
    n_keys = min(2 * n_suffixes, n_blocks << _cell_bits(group_count))
    prefix_counts = count_keys(
        candidates.rows, partial(forest.tally_prefixes, group_count), n_keys
    )
    routed_schema = f"{segment_schema}, groups binary, starts binary"
    routed = map_blocks(
        candidates.rows,
        partial(forest.route, group_count),
        routed_schema,
        prefix_counts.rows,
    )
    routed = store(routed, "routed")
    n_to_shuffle = (
        n_suffixes - (routed.rows.agg(F.sum(length("starts"))).first()[0] or 0) // 8
    )
    drop_materialized(anchor_counts, candidates, prefix_counts)

    # A suffix record is larger than its first word, so the groups are processed in several passes.
    # No shuffle is then much larger than the corpus, and each is cleaned up before the next.
    suffix_bytes = 8 * (len(forest.phrase_starts) + 3)
    bytes_per_pass = max(blocks.n_bytes, 64 * forest.group_size * suffix_bytes)
    n_passes = -(-n_to_shuffle * suffix_bytes // bytes_per_pass)
    results = [
        store(
            routed.rows.filter("length(starts) > 0").select("block", "starts"), "copies"
        )
    ]

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return forest.copies(batches)

    for pass_index in range(n_passes):
        emit_suffixes = partial(forest.suffixes, pass_index, n_passes)
        suffixes_df = routed.rows.mapInArrow(
            emit_suffixes, "group long, labels binary, places binary"
        )
        duplicates_df = suffixes_df.groupBy("group").applyInArrow(
            find_duplicates, "block long, starts binary"
        )
        results.append(store(duplicates_df, "copies"))
    drop_materialized(routed)
    return reduce(DataFrame.union, (table.rows for table in results))


@dataclass(frozen=True)
class _SuffixForest:
    """Executor-side steps of the search.

    A suffix's label is the phrases that cover its first `depth` words. Its location (the `places`
    column) is its document, block and position in the block, and orders suffixes earliest first.
    """

    depth: int
    group_size: int

    @property
    def phrase_words(self) -> int:
        return -(-self.depth // N_PHRASES)

    @property
    def phrase_starts(self) -> np.ndarray:
        """Word offsets of a label's phrases. The last is right-aligned, so it may overlap."""
        size = self.phrase_words
        return np.minimum(np.arange(0, self.depth, size), self.depth - size)

    def tally_anchors(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return self._runs(split_words(block["text"])).tally()

    def suspects(self, block: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        """Return segments of consecutive candidate suffixes. All others are unique leaves."""
        words = split_words(block["text"])
        runs = self._runs(words)
        runs = runs.only(runs.spread(unpack_block_totals(anchor_counts)) > 1)
        suffixes = concat_ranges(runs.starts, runs.sizes)
        offsets = message_offsets(suffixes - np.arange(len(suffixes)))
        starts = suffixes[offsets[:-1]]
        sizes = np.diff(offsets) + self.depth - 1
        return pa.table(
            {
                "block": repeat_block_id(block, len(starts)),
                "row": np.arange(len(starts)),
                "doc_id": block["doc_id"].take(
                    np.searchsorted(words.offsets, starts, "right") - 1
                ),
                "start": starts,
                "n_suffixes": np.diff(offsets),
                "words": pack_binary(
                    words.hashes[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
                ),
            }
        )

    def tally_prefixes(
        self, n_groups: int, segments: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count prefixes per histogram cell, keyed by the leading bits of their fingerprints."""
        words, offsets = unpack_binary(segments["words"], np.uint64)
        prefixes = self._prefixes(words, window_starts(offsets, self.depth))
        counts = np.bincount(_assign_cells(prefixes, n_groups).ravel())
        nonempty_cells = np.flatnonzero(counts)
        return (
            nonempty_cells.astype(np.uint64) << np.uint64(64 - _cell_bits(n_groups)),
            counts[nonempty_cells],
        )

    def route(self, n_groups: int, segments: pa.Table, counts: pa.Table) -> pa.Table:
        """Assign each suffix to a group by choosing its prefix. Small subtrees share a group.

        No prefix can split up the duplicates of a very common passage. To limit skew, each block
        first deduplicates locally with small trees, and shuffles only each node's earliest leaf.
        """
        words, suffix_starts, locations = self._read(segments)
        prefixes = self._prefixes(words, suffix_starts)
        cells = _assign_cells(prefixes, n_groups)
        totals = np.bincount(cells.ravel())
        totals[totals > 0] = unpack_block_totals(counts)
        fits_in_group = (totals <= self.group_size)[cells]
        partition_keys = np.select(
            list(fits_in_group),
            list(prefixes),
            gram_hashes(words, self.depth)[suffix_starts],
        )
        group_ids = assign_buckets(partition_keys, n_groups).astype(np.int32)
        phrases = gram_hashes(words, self.phrase_words)
        for batch_start in range(0, len(suffix_starts), _SUFFIX_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SUFFIX_BATCH_SIZE)
            group_ids[batch][
                _flag_duplicates(
                    self._labels(phrases, suffix_starts[batch]), locations[batch]
                )
            ] = _RESOLVED
        resolved = np.flatnonzero(group_ids == _RESOLVED)
        offsets = sizes_to_offsets(segments["n_suffixes"].to_numpy())
        duplicate_starts = pack_binary(
            locations[resolved, 2], np.searchsorted(resolved, offsets)
        )
        routed = segments.append_column("groups", pack_binary(group_ids, offsets))
        return routed.append_column("starts", duplicate_starts)

    def suffixes(
        self, pass_index: int, n_passes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the suffixes of the groups in this pass, as packed rows keyed by group."""
        for segments in rebatch_by_bytes(batches, "words", _CHUNK_BYTES):
            words, suffix_starts, locations = self._read(segments)
            group_ids = unpack_binary(segments["groups"], np.int32)[0]
            selected = np.flatnonzero(
                (group_ids != _RESOLVED) & (group_ids % n_passes == pass_index)
            )
            selected = selected[np.argsort(group_ids[selected])]
            offsets = message_offsets(group_ids[selected])
            phrases = gram_hashes(words, self.phrase_words)
            yield pa.record_batch(
                {
                    "group": group_ids[selected[offsets[:-1]]].astype(np.int64),
                    "labels": pack_binary(
                        self._labels(phrases, suffix_starts[selected]), offsets
                    ),
                    "places": pack_binary(locations.take(selected, axis=0), offsets),
                }
            )

    def copies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the start positions of a group's duplicate suffixes, as packed rows keyed by block.

        A passage that occurs in every block skews its group, so the group is processed in chunks.
        Only the earliest leaf of each node is carried over to the next chunk.
        """
        width = len(self.phrase_starts)
        labels = np.zeros((0, width), np.uint64)
        locations = np.zeros((0, 3), np.int64)
        for chunk in rebatch_by_bytes(
            batches, "labels", 4 * self.group_size * 8 * width
        ):
            chunk_labels = unpack_binary(chunk["labels"], np.uint64)[0].reshape(
                -1, width
            )
            chunk_locations = unpack_binary(chunk["places"], np.int64)[0].reshape(-1, 3)
            labels = np.vstack([labels, chunk_labels])
            locations = np.vstack([locations, chunk_locations])
            is_duplicate = _flag_duplicates(labels, locations)
            block_ids = locations[is_duplicate, 1]
            starts = locations[is_duplicate, 2]
            order = np.argsort(block_ids)
            offsets = message_offsets(block_ids[order])
            packed_starts = pack_binary(starts[order], offsets)
            yield pa.record_batch(
                {"block": block_ids[order[offsets[:-1]]], "starts": packed_starts}
            )
            labels = labels.compress(~is_duplicate, 0)
            locations = locations.compress(~is_duplicate, 0)

    def without_copies(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        words = split_words(block["text"])
        starts = unpack_binary(duplicates["starts"], np.int64)[0]
        spans = merge_spans(starts, starts + self.depth, words.offsets)
        columns = {
            "doc_id": block["doc_id"],
            "n_words": np.diff(words.offsets),
            "removed": spans.per_text(words.offsets),
            "text": remove_spans(block["text"], _to_byte_spans(spans, words)).view(
                pa.string()
            ),
        }
        passthrough_cols = {
            name: block[name] for name in block.column_names if name == "carried"
        }
        return pa.table(columns | passthrough_cols)

    def _runs(self, words: Words) -> AnchorRuns:
        hash_grams = partial(gram_hashes, n=self.depth // 2)
        return find_anchor_runs(words.hashes, words.offsets, self.depth, hash_grams)

    def _read(self, segments: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack segments into word hashes, each suffix's start index in them, and its location."""
        words, offsets = unpack_binary(segments["words"], np.uint64)
        sizes = segments["n_suffixes"].to_numpy()
        doc_ids, block_ids = (
            segments[name].to_numpy().repeat(sizes) for name in ("doc_id", "block")
        )
        locations = np.column_stack(
            [doc_ids, block_ids, concat_ranges(segments["start"].to_numpy(), sizes)]
        )
        return words, window_starts(offsets, self.depth), locations

    def _prefixes(self, words: np.ndarray, suffix_starts: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                gram_hashes(words, n)[suffix_starts]
                for n in PREFIX_LENGTHS
                if n < self.depth
            ]
        )

    def _labels(self, phrases: np.ndarray, suffix_starts: np.ndarray) -> np.ndarray:
        return phrases[suffix_starts[:, None] + self.phrase_starts]


def _cell_bits(n_groups: int) -> int:
    return min((CELLS_PER_GROUP * n_groups - 1).bit_length(), _MAX_CELL_BITS)


def _assign_cells(prefixes: np.ndarray, n_groups: int) -> np.ndarray:
    return (prefixes >> np.uint64(64 - _cell_bits(n_groups))).view(np.int64)


def _flag_duplicates(labels: np.ndarray, locations: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that share a full-depth node with an earlier suffix."""
    node = find_deep_nodes(labels)
    earliest = np.arange(len(labels))
    for column in locations.T:
        node_min = np.full(len(node), np.iinfo(np.int64).max)
        np.minimum.at(node_min, node[earliest], column[earliest])
        earliest = earliest[column[earliest] == node_min[node[earliest]]]
    is_duplicate = np.ones(len(node), bool)
    is_duplicate[earliest] = False
    return is_duplicate


def _to_byte_spans(spans: Spans, words: Words) -> Spans:
    """Convert word spans to byte spans, with trailing whitespace (leading, at the end of a text)."""
    text_indices = offsets_to_parent_indices(spans.offsets)
    starts = words.starts[spans.starts]
    ends = words.ends[spans.ends - 1]
    has_next_word = spans.ends < words.offsets[text_indices + 1]
    ends[has_next_word] = words.starts[spans.ends[has_next_word]]
    extend_left = ~has_next_word & (spans.starts > words.offsets[text_indices])
    starts[extend_left] = words.ends[spans.starts[extend_left] - 1]
    return Spans(starts, ends, spans.offsets)
