"""Find benchmark items in a corpus, allowing for word insertions, deletions and substitutions.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, then advances or stays based on a random bit determined by the step and
the word. Walks over similar sequences tend to resynchronize, so a small edit distance maps to a
small Hamming distance. Sampling a few coordinates of the embedding gives a locality-sensitive hash
(LSH), and hash functions are added until the target recall is reached. Document windows that
collide with an item of the same length are verified by exact edit distance, so there are no false
positives.

Items are embedded on the executors. For a small benchmark, the item hashes are broadcast and the
corpus is only scanned. For a large one, they are joined with the window hashes, and each corpus
block receives its candidate items. Both strategies give the same result. Hashes sample more
coordinates as the number of items increases, so random collisions do not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    explode,
    monotonically_increasing_id,
    octet_length,
    sort_array,
)

from stopwise.llm.arrays import (
    mix64,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_bytes,
    run_start_mask,
    run_offsets,
    sorted_distinct,
    flatten_list_array,
)
from stopwise.llm.blocks import (
    get_block_bytes,
    repeat_block_id,
    map_blocks,
    store_blocks,
    select_texts,
)
from stopwise.llm.storage import drop_materialized, store
from stopwise.llm.words import NORMALIZATION_TABLE, Words, gram_hashes, split_words

# Longer items are split into parts for indexing. By the pigeonhole principle, in any occurrence at
# least one part has no more than its proportional share of the edits.
PART_WORDS = 64
# A hash samples two embedding coordinates, plus one for each of these thresholds exceeded by the
# number of parts of that length.
CROWDS = (300, 30_000)
# Number of edited items per length used to estimate recall, and hash functions added per step.
N_PROBES = 400
HASHES_PER_STEP = 16

_SCREEN_BITS = 22
_WINDOWS_AT_ONCE = 256
# A block deduplicates its hashes within batches of this many windows before the shuffle.
_WINDOWS_PER_BATCH = 4096
# Bytes of item text embedded per batch.
_ITEM_BYTES_AT_ONCE = 1 << 18
# Scans do not benefit from large blocks, and the arrays of small blocks fit in the CPU cache.
_SCANNED_BYTES_AT_ONCE = 1 << 20
_PART = "item long, length long, hashes array<long>, slots array<long>"
_WINDOW = "block long, length long, hash long, starts array<long>"
_MATCH = "doc_id long, item_id long, item_words long, edits long, end_word long"


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for deciding whether a document contains a benchmark item."""

    # Maximum number of edits, as a fraction of the item's word count.
    max_edit_rate: float = 0.2
    # Probability of finding an occurrence with the maximum edits. Exact copies are always found.
    target_recall: float = 0.99
    # Shorter items, such as "yes", can occur by chance. They must match exactly and are flagged.
    min_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        rates_valid = 0 <= self.max_edit_rate <= 0.3 and 0 < self.target_recall < 1
        if not (rates_valid and 1 <= self.min_words <= PART_WORDS // 2):
            raise ValueError(f"Out of range: {self}")

    def max_edits(self, n_words: int) -> int:
        return (
            int(self.max_edit_rate * n_words + 1e-9) if n_words >= self.min_words else 0
        )

    def piece_words(self, n_words: int) -> int:
        """Return the segment length that splits a sequence into more segments than allowed edits."""
        return n_words // (self.max_edits(n_words) + 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row for each document and benchmark item (`item_id`, `text`) it contains.

    Word comparison ignores ASCII case and punctuation. The output has `doc_id`, `item_id`,
    `item_words`, `edits` (the minimum edit distance), `end_word` (the number of document words up
    to the end of that match) and `is_short` (the item may have matched by chance). Null and empty
    texts never match, and items are deduplicated. The index is broadcast if neither the items' size
    in bytes nor their hash count exceeds `shard_bytes`; otherwise a join is used. The documents are
    read once.
    """
    items_df = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    items_df = (
        items_df.dropna().distinct().withColumn("item", monotonically_increasing_id())
    )
    items = store(items_df, "items")
    n_bytes = items.rows.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    lengths = items.rows.mapInArrow(_count_parts, "length long, n_parts long")
    part_counts = dict(lengths.groupBy("length").sum("n_parts").collect())
    functions = {
        length: calibrate_hashes(length, n, matching)
        for length, n in part_counts.items()
    }
    n_hashes = sum(
        n * functions[length].coins.shape[1] for length, n in part_counts.items()
    )

    repartitioned = items.rows.repartition(n_bytes // _ITEM_BYTES_AT_ONCE + 1)
    parts = store(
        repartitioned.mapInArrow(partial(_hash_items, matching, functions), _PART),
        "parts",
    )
    slot_bits = parts.rows.selectExpr(
        "explode(slots) AS slot", "shiftleft(1L, int(length) - 1) AS bit"
    )
    prefilter = slot_bits.groupBy("slot").agg(bit_or("bit").alias("lengths")).toArrow()
    hasher = _WindowHasher(
        matching,
        functions,
        prefilter["slot"].to_numpy(),
        prefilter["lengths"].to_numpy(),
    )
    find_matches = (
        _find_by_broadcast if max(n_bytes, n_hashes) <= shard_bytes else _find_by_join
    )
    matches = find_matches(select_texts(docs), items.rows, parts.rows, hasher)
    drop_materialized(items, parts)
    return matches.withColumn("is_short", col("item_words") < matching.min_words)


def _find_by_broadcast(
    texts: DataFrame, items: DataFrame, parts: DataFrame, windows: _WindowHasher
) -> DataFrame:
    spark = texts.sparkSession
    part_hashes = parts.drop("slots").toArrow()
    hash_indexes = {
        length: _HashIndex.of(
            part_hashes.filter(part_hashes["length"].to_numpy() == length), functions
        )
        for length, functions in windows.functions.items()
    }
    index = spark.sparkContext.broadcast((windows, hash_indexes, items.toArrow()))
    batch_bytes = min(get_block_bytes(spark), _SCANNED_BYTES_AT_ONCE)
    matches_df = texts.mapInArrow(partial(_scan_texts, index, batch_bytes), _MATCH)
    matches = store(matches_df, "contamination")
    index.destroy()
    return matches.rows


def _find_by_join(
    texts: DataFrame, items: DataFrame, parts: DataFrame, windows: _WindowHasher
) -> DataFrame:
    blocks = store_blocks(texts)
    matching = windows.matching
    broadcast_hasher = texts.sparkSession.sparkContext.broadcast(windows)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from broadcast_hasher.value.hashed(
            pa.Table.from_batches(batches).sort_by("row")
        )

    def verify_candidates(block: pa.Table, candidates: pa.Table) -> pa.Table:
        words = split_words(block["text"], NORMALIZATION_TABLE)
        return _BenchmarkItems(candidates, matching).matches(
            block, words, _group_collisions(candidates)
        )

    window_hashes = blocks.rows.groupBy("block").applyInArrow(hash_windows, _WINDOW)
    item_hashes = parts.selectExpr("item", "length", "explode(hashes) AS hash")
    candidates = window_hashes.join(item_hashes.hint("merge"), ["length", "hash"])
    candidates = candidates.withColumn("start", explode("starts")).groupBy(
        "block", "item", "length"
    )
    candidates = candidates.agg(sort_array(collect_set("start")).alias("starts")).join(
        items, "item"
    )
    matches = store(
        map_blocks(blocks.rows, verify_candidates, _MATCH, candidates), "contamination"
    )
    broadcast_hasher.destroy()
    drop_materialized(blocks)
    return matches.rows


class RandomWalkHashes(NamedTuple):
    """LSH functions for one sequence length, each a random walk with sampled coordinates."""

    # Shape (step, function): odd multiplier that maps a word to the bit that advances the walk.
    coins: np.ndarray
    # Shape (sample, function): the step whose word is included in the hash.
    sampled: np.ndarray

    @classmethod
    def draw(
        cls, length: int, n_samples: int, rng: np.random.Generator
    ) -> RandomWalkHashes:
        # A walk advances every other step on average, so later coordinates would mostly be padding.
        n_steps, n_functions = 2 * length, HASHES_PER_STEP
        multipliers = rng.integers(
            0, 1 << 64, (n_steps, n_functions), np.uint64
        ) | np.uint64(1)
        # Stratify the samples across the walk, since nearby steps would read the same word.
        positions = (
            np.arange(n_samples)[:, None] + rng.random((n_samples, n_functions)) / 2
        ) / n_samples
        return cls(multipliers, (positions * n_steps).astype(int))

    def __call__(self, sequences: np.ndarray) -> np.ndarray:
        """Return hashes with shape (function, row). Rows are zero-padded past their end."""
        n_rows, (n_steps, n_functions) = len(sequences), self.coins.shape
        padded = np.pad(sequences, ((0, 0), (0, n_steps - sequences.shape[1]))).ravel()
        positions = np.tile(np.arange(n_rows) * n_steps, (n_functions, 1))
        hashes = np.repeat(self.coins[0][:, None], n_rows, axis=1)
        for step, multipliers in enumerate(self.coins):
            step_hashes = padded.take(positions)
            step_hashes *= multipliers[:, None]
            function_idx = np.flatnonzero((self.sampled == step).any(axis=0))
            hashes[function_idx] += step_hashes[function_idx]
            positions += step_hashes.view(np.int64) < 0
        return hashes


def calibrate_hashes(
    length: int, n_parts: int, matching: MatchSettings
) -> RandomWalkHashes:
    """Draw hash functions until the target recall is reached on maximally edited sequences."""
    rng = np.random.default_rng([matching.seed, length])
    n_edits = matching.max_edits(length)
    n_samples = 2 + sum(n_parts > threshold for threshold in CROWDS)
    with_context = rng.integers(1, 1 << 64, (N_PROBES, length + n_edits), np.uint64)
    originals = with_context[:, :length]
    edited = _apply_random_edits(with_context, length, n_edits, rng)
    function_batches = []
    while len(originals) > (1 - matching.target_recall) * N_PROBES:
        function_batches.append(RandomWalkHashes.draw(length, n_samples, rng))
        original_hashes, edited_hashes = np.hsplit(
            function_batches[-1](np.vstack([originals, edited])), 2
        )
        missed = (original_hashes != edited_hashes).all(axis=0)
        originals = originals[missed]
        edited = edited[missed]
    return RandomWalkHashes(*map(np.hstack, zip(*function_batches)))


def find_best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `item` to any span of `text`, and the earliest such end.

    Uses Myers' bit-parallel algorithm (1999), which stores each column of the distance matrix as
    bit vectors of its positive and negative vertical deltas.
    """
    match_masks = {}
    for row, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << row
    last_row = len(item) - 1
    full_mask = (1 << len(item)) - 1
    v_pos, v_neg, distance = full_mask, 0, len(item)
    best = distance, 0
    for end, word in enumerate(text, 1):
        eq = match_masks.get(word, 0) | v_neg
        diag_zero = ((eq & v_pos) + v_pos ^ v_pos) | eq
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _Collisions(NamedTuple):
    """Candidate (item, window start) pairs for one window length, grouped by item."""

    length: int
    items: np.ndarray
    starts: np.ndarray


class _BenchmarkItems:
    """Tokenized benchmark items, keyed by surrogate key, used to verify LSH candidates."""

    def __init__(self, items: pa.Table, matching: MatchSettings) -> None:
        words = split_words(items["text"], NORMALIZATION_TABLE)
        item_keys = items["item"].to_pylist()
        self.matching = matching
        self.item_ids = dict(zip(item_keys, items["item_id"].to_pylist()))
        self.items = dict(zip(item_keys, np.split(words.hashes, words.offsets[1:-1])))

    def matches(
        self, block: pa.Table, words: Words, collisions: Iterable[_Collisions]
    ) -> pa.Table:
        """Return the best verified match for each (document, item) pair in a block."""
        best_matches = {}
        doc_ids = block["doc_id"].to_numpy()
        for doc_idx, item, low, high in self._regions(words, collisions):
            item_words = self.items[item]
            edits, end = find_best_match(
                item_words.tolist(), words.hashes[low:high].tolist()
            )
            if edits <= self.matching.max_edits(len(item_words)):
                match = edits, low + end - words.offsets[doc_idx]
                best_matches[doc_idx, item] = min(
                    best_matches.get((doc_idx, item), match), match
                )
        rows = [
            (doc_ids[doc_idx], self.item_ids[item], len(self.items[item]), *match)
            for (doc_idx, item), match in best_matches.items()
        ]
        column_names = [column.split()[0] for column in _MATCH.split(",")]
        return pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(column_names)).T),
            column_names,
        )

    def _regions(
        self, words: Words, collisions: Iterable[_Collisions]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the document index, item and word range around each run of colliding windows."""
        for length, items, starts in collisions:
            doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
            is_run_start = run_start_mask(items, doc_idx) | (
                np.diff(starts, prepend=0) > length
            )
            bounds = run_offsets(is_run_start)
            for first, last in zip(bounds[:-1], bounds[1:] - 1):
                item_length = len(self.items[items[first]])
                margin = item_length + self.matching.max_edits(item_length)
                low = max(starts[first] - margin, words.offsets[doc_idx[first]])
                high = min(
                    starts[last] + length + margin, words.offsets[doc_idx[first] + 1]
                )
                yield doc_idx[first], items[first], low, high


@dataclass(frozen=True)
class _WindowHasher:
    """Prefilters and hashes document windows. Its size is bounded regardless of benchmark size."""

    matching: MatchSettings
    functions: dict[int, RandomWalkHashes]
    # Filter slots of bigrams and segments, each with a bitmask of the part lengths that use it.
    slots: np.ndarray
    lengths: np.ndarray

    @cached_property
    def _screen(self) -> np.ndarray:
        prefilter = np.zeros(1 << _SCREEN_BITS, np.uint64)
        prefilter[self.slots] = self.lengths.view(np.uint64)
        return prefilter

    def chosen(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window length with the start positions of its candidate windows."""
        prefilter = self._screen
        length_masks = prefilter[_filter_slot(gram_hashes(words.hashes, 2))]
        bigram_hits = np.flatnonzero(length_masks)
        length_masks = length_masks[bigram_hits]
        for length in self.functions:
            length_bit = np.uint64(1 << length - 1)
            segment_length = self.matching.piece_words(length)
            shared = (
                bigram_hits[length_masks & length_bit != 0]
                if length > 1
                else np.arange(len(words.hashes))
            )
            segment_words = words.hashes.take(
                shared + np.arange(segment_length)[:, None], mode="clip"
            )
            first_slots, second_slots = _bloom_filter_slots(
                gram_hashes(segment_words, segment_length)[0]
            )
            segment_hits = shared[
                prefilter[first_slots] & prefilter[second_slots] & length_bit != 0
            ]
            is_exact = not self.matching.max_edits(length)
            yield length, (
                segment_hits
                if is_exact
                else self._starts(words, shared, segment_hits, length)
            )

    def hashed(self, block: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield a block's window hashes, each with the start positions of the matching windows."""
        words = split_words(block["text"], NORMALIZATION_TABLE)
        for length, starts in self.chosen(words):
            for batch_offset in range(0, len(starts), _WINDOWS_PER_BATCH):
                batch_starts = starts[batch_offset : batch_offset + _WINDOWS_PER_BATCH]
                hashes = _window_hashes(self.functions[length], words, batch_starts)
                order = np.argsort(hashes)
                offsets = run_offsets(run_start_mask(hashes[order]))
                distinct_hashes = hashes[order[offsets[:-1]]]
                yield pa.record_batch(
                    {
                        "block": repeat_block_id(block, len(distinct_hashes)),
                        "length": np.full(len(distinct_hashes), length),
                        "hash": distinct_hashes,
                        "starts": to_list_array(
                            batch_starts[order % len(batch_starts)], offsets
                        ),
                    }
                )

    def _starts(
        self, words: Words, shared: np.ndarray, segment_hits: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the start positions of windows that pass the bigram count and segment filters.

        An edit destroys at most two bigrams, so a match cannot start at a window with too few
        `shared` bigrams (those that occur in any part of this length). At least one segment must
        also survive the edits, so one of `segment_hits` must lie within range of the start.
        """
        min_shared = length - 1 - 2 * self.matching.max_edits(length)
        first = shared[: max(0, len(shared) - min_shared + 1)]
        last = shared[min_shared - 1 :]
        fits_window = last - first <= length - 2
        first = first[fits_window]
        last = last[fits_window]
        doc_idx = np.searchsorted(words.offsets, first, "right") - 1
        earliest = np.maximum(last + 2 - length, words.offsets[doc_idx])
        within_doc = last + 2 <= words.offsets[doc_idx + 1]
        starts = sorted_distinct(
            concat_ranges(earliest[within_doc], (first - earliest + 1)[within_doc])
        )
        max_offset = (
            length + self.matching.max_edits(length) - self.matching.piece_words(length)
        )
        return starts[
            segment_hits.searchsorted(starts)
            < segment_hits.searchsorted(starts + max_offset, "right")
        ]


class _HashIndex(NamedTuple):
    """Sorted index from hash to item for all parts of one length."""

    functions: RandomWalkHashes
    hashes: np.ndarray
    # For each hash, the index of its item in `items`.
    owners: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, parts: pa.Table, functions: RandomWalkHashes) -> _HashIndex:
        hashes, offsets = flatten_list_array(parts["hashes"])
        items, item_idx = np.unique(parts["item"].to_numpy(), return_inverse=True)
        order = np.argsort(hashes)
        return cls(
            functions,
            hashes[order],
            item_idx[offsets_to_parent_indices(offsets)[order]],
            items,
        )

    def collisions(
        self, words: Words, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (item, window start) pairs that share a hash."""
        pairs = [np.zeros(0, np.int64)]
        n_words = max(1, len(words.hashes))
        for batch_offset in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch_starts = starts[batch_offset : batch_offset + _WINDOWS_AT_ONCE]
            hashes = _window_hashes(self.functions, words, batch_starts)
            low = np.searchsorted(self.hashes, hashes)
            hits = np.flatnonzero(self.hashes.take(low, mode="clip") == hashes)
            n_items = np.searchsorted(self.hashes, hashes[hits], "right") - low[hits]
            item_idx = self.owners[concat_ranges(low[hits], n_items)]
            pairs.append(
                sorted_distinct(
                    item_idx * n_words
                    + batch_starts[hits % len(batch_starts)].repeat(n_items)
                )
            )
        item_idx, starts = np.divmod(np.sort(np.concatenate(pairs)), n_words)
        return self.items[item_idx], starts


def _window_hashes(
    functions: RandomWalkHashes, words: Words, starts: np.ndarray
) -> np.ndarray:
    """Hash the windows at `starts` and return a flat array ordered by function, then window."""
    positions = starts[:, None] + np.arange(len(functions.coins) // 2)
    doc_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
    windows = words.hashes.take(positions, mode="clip") * (
        positions < doc_ends[:, None]
    )
    return functions(windows).ravel().view(np.int64)


def _filter_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SCREEN_BITS)).view(np.int64)


def _bloom_filter_slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two filter slots per segment hash to reduce the false positive rate."""
    return _filter_slot(hashes), _filter_slot(hashes << np.uint64(_SCREEN_BITS))


def _apply_random_edits(
    rows: np.ndarray, length: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply `n_edits` random edits to each row and return its first `length` words."""
    positions = rng.random((len(rows), length)).argsort(axis=1)[:, :n_edits]
    # An edited word is repeated 0, 1 or 2 times: a deletion, a substitution or an insertion before it.
    repeats = np.ones(rows.shape, np.int64)
    is_edited = np.zeros(rows.shape, bool)
    np.put_along_axis(repeats, positions, rng.integers(0, 3, positions.shape), axis=1)
    np.put_along_axis(is_edited, positions, True, axis=1)
    source_idx = np.repeat(np.arange(rows.size), repeats.ravel())
    words = rows.ravel()[source_idx]
    words = np.where(
        is_edited.ravel()[source_idx] & run_start_mask(source_idx), mix64(words), words
    )
    row_starts = np.searchsorted(source_idx, np.arange(len(rows)) * rows.shape[1])
    return words[row_starts[:, None] + np.arange(length)]


def _parts(items: pa.Table) -> dict[int, list[tuple[int, np.ndarray]]]:
    """Split items into parts and return (item key, part) pairs grouped by part length."""
    words = split_words(items["text"], NORMALIZATION_TABLE)
    by_length = {}
    for item_key, item in zip(
        items["item"].to_pylist(), np.split(words.hashes, words.offsets[1:-1])
    ):
        if len(item):
            for part in np.array_split(item, -(-len(item) // PART_WORDS)):
                by_length.setdefault(len(part), []).append((item_key, part))
    return by_length


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items in rebatch_by_bytes(batches, "text", _ITEM_BYTES_AT_ONCE):
        for length, parts in _parts(items).items():
            yield pa.record_batch({"length": [length], "n_parts": [len(parts)]})


def _hash_items(
    matching: MatchSettings,
    functions: dict[int, RandomWalkHashes],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_list_column(matrix: np.ndarray) -> pa.ListArray:
        return to_list_array(
            matrix.ravel().view(np.int64),
            sizes_to_offsets(np.full(len(matrix), matrix.shape[1])),
        )

    for items in rebatch_by_bytes(batches, "text", _ITEM_BYTES_AT_ONCE):
        for length, keyed_parts in _parts(items).items():
            item_keys, parts = map(np.array, zip(*keyed_parts))
            segment_length = matching.piece_words(length)
            n_segments = matching.max_edits(length) + 1
            segment_hashes = gram_hashes(parts.T, segment_length)[::segment_length][
                :n_segments
            ]
            slots = np.vstack(
                [
                    _filter_slot(gram_hashes(parts.T, 2)),
                    *_bloom_filter_slots(segment_hashes),
                ]
            )
            yield pa.record_batch(
                {
                    "item": item_keys,
                    "length": np.full(len(parts), length),
                    "hashes": to_list_column(functions[length](parts).T),
                    "slots": to_list_column(slots.T),
                }
            )


def _group_collisions(candidates: pa.Table) -> Iterator[_Collisions]:
    starts, offsets = flatten_list_array(candidates["starts"])
    items, lengths = (
        candidates[name].to_numpy()[offsets_to_parent_indices(offsets)]
        for name in ("item", "length")
    )
    for length in np.unique(lengths):
        yield _Collisions(length, items[lengths == length], starts[lengths == length])


def _scan_texts(
    index: Broadcast, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher, hash_indexes, items_table = index.value
    items = _BenchmarkItems(items_table, hasher.matching)
    for block in rebatch_by_bytes(batches, "text", size):
        words = split_words(block["text"], NORMALIZATION_TABLE)
        collisions = (
            _Collisions(length, *hash_indexes[length].collisions(words, starts))
            for length, starts in hasher.chosen(words)
        )
        yield from items.matches(block, words, collisions).to_batches()
