"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

The join uses prefix filtering: under any global ordering of elements, the prefixes of two similar
sets must overlap. Candidates come from an inverted index of the prefixes under one ordering (rarest
shingle first) and must also overlap under several other orderings before they are verified (Rong et
al., "Efficient and Scalable Processing of String Similarity Join", 2013).

A group of a million near duplicates has too many edges to enumerate, but its connected component
only needs a spanning tree. Each document is therefore first compared with a single pivot, after
which only pairs from different components are considered. No edge that would merge two components
is missed.

Texts built from common paragraphs can share prefixes under every ordering without being similar.
Each index entry therefore includes a parity bitmap of its set (Sandes et al., "Bitmap Filter",
2020), which prunes such pairs inside the join, before they are shuffled or materialized.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from stopwise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    concat_ranges,
    sorted_distinct,
    segment_sum,
)
from stopwise.llm.blocks import map_blocks, store_blocks, select_texts
from stopwise.llm.components import connected_components
from stopwise.llm.counting import count_keys, unpack_block_totals
from stopwise.llm.storage import MaterializedTable, drop_materialized, store
from stopwise.llm.words import LOWERCASE_TABLE, gram_hashes, split_words, window_starts
from stopwise.operators.lookup import join_lookup
from stopwise.sources.literals import create_literal_df

log = logging.getLogger(__name__)

# Pivot rounds stop once the index has at most this many cross-component pairs per entry.
PAIRS_PER_ENTRY = 8
# Long posting lists are salted into cells of about this many entries, joined by different tasks.
CELL_SIZE = 512
# Bitmap size in 64-bit words. It can distinguish sets of up to about 100 shingles per word.
PARITY_WORDS = 16


@dataclass(frozen=True)
class JaccardConfig:
    """Jaccard threshold, shingle size and number of orderings used for prefix filtering."""

    percent: int = 75
    shingle_words: int = 5
    n_orders: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.n_orders) < 1:
            raise ValueError(f"Out of range: {self}")

    def suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap and sum of sizes meet the Jaccard threshold."""
        return overlap.cast("long") * (100 + self.percent) >= total_size * self.percent

    def may_suffice(self, a: Column, b: Column) -> Column:
        """Check whether two sets pass the bitmap filter and so could meet the threshold.

        Each differing bit implies a shingle that is in only one of the sets.
        """
        xor_words = (
            a["parity"][i].bitwiseXOR(b["parity"][i]) for i in range(PARITY_WORDS)
        )
        twice_max_overlap = (
            a["n_shared"] + b["n_shared"] - sum(map(bit_count, xor_words))
        )
        return self.suffices(twice_max_overlap, 2 * (a["size"] + b["size"]))

    def tally(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, shingle_indices, _ = self._sets(block)
        return shingles, np.bincount(shingle_indices, minlength=len(shingles))

    def describe(self, block: pa.Table, counts: pa.Table) -> pa.Table:
        """Compute each document's set size and, if it could have a match, its shared shingles and prefixes.

        Shingles unique to one document sort first under every ordering. They count towards the
        prefix length but need not be stored, and for most documents they fill the entire prefix.
        """
        shingles, shingle_indices, offsets = self._sets(block)
        doc_frequency = unpack_block_totals(counts)
        sizes = np.diff(offsets)
        is_shared = doc_frequency[shingle_indices] > 1
        n_shared = segment_sum(is_shared, offsets)
        prefix_lengths = np.clip(
            n_shared + (-sizes * self.percent // 100) + 1, 0, n_shared
        )
        is_candidate = prefix_lengths > 0
        packed_sets = pack_binary(shingles[shingle_indices], offsets).to_pylist()

        used_indices, shingle_indices = np.unique(
            shingle_indices[is_shared & is_candidate.repeat(sizes)], return_inverse=True
        )
        shingles = shingles[used_indices]
        doc_frequency = doc_frequency[used_indices]
        offsets = sizes_to_offsets(n_shared * is_candidate)
        mean_log_frequency = segment_sum(
            np.log(doc_frequency[shingle_indices]), offsets
        ) / np.maximum(sizes, 1)
        bit_positions = (shingles % np.uint64(64 * PARITY_WORDS)).view(np.int64)[
            shingle_indices
        ]
        parity = np.zeros((len(sizes), PARITY_WORDS), np.int64)
        np.bitwise_xor.at(
            parity,
            (offsets_to_parent_indices(offsets), bit_positions >> 6),
            1 << (bit_positions & 63),
        )
        columns = {
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(
                [blake2b(s).digest()[:16] for s in packed_sets],
                pa.binary(),
                ~is_candidate,
            ),
            "commonness": mean_log_frequency,
            "shared": to_list_array(shingles[shingle_indices].view(np.int64), offsets),
            "parity": to_list_array(
                parity[is_candidate].ravel(),
                sizes_to_offsets(is_candidate * PARITY_WORDS),
            ),
        }
        doc_keys = offsets_to_parent_indices(offsets) << 32
        prefix_positions = concat_ranges(offsets[:-1], prefix_lengths)
        for order, name in enumerate(self.prefix_names):
            sort_key = (
                mix64(shingles * GOLDEN_RATIO_64 + np.uint64(order))
                if order
                else doc_frequency
            )
            sorted_indices = np.argsort(sort_key, kind="stable")
            prefix_ranks = np.sort(
                doc_keys | np.argsort(sorted_indices)[shingle_indices]
            )[prefix_positions].astype(np.uint32)
            columns[name] = to_list_array(
                shingles[sorted_indices[prefix_ranks]].view(np.int64),
                sizes_to_offsets(prefix_lengths),
            )
        return pa.table(columns)

    @property
    def prefix_names(self) -> list[str]:
        return [f"prefix_{order}" for order in range(self.n_orders)]

    def _sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's sorted distinct shingles, each document's indices into them, and offsets."""
        words = split_words(block["text"], LOWERCASE_TABLE)
        n_words = np.diff(words.offsets)
        padding = np.maximum(self.shingle_words - n_words, 0) * (n_words > 0)
        padded_hashes = np.insert(words.hashes, words.offsets[1:].repeat(padding), 0)
        offsets = sizes_to_offsets(n_words + padding)
        starts = window_starts(offsets, self.shingle_words)
        shingle_hashes = gram_hashes(padded_hashes, self.shingle_words)[starts]
        shingles, shingle_indices = np.unique(shingle_hashes, return_inverse=True)
        doc_shingle_keys = sorted_distinct(
            offsets_to_parent_indices(np.searchsorted(starts, offsets)) << 32
            | shingle_indices
        )
        return (
            shingles,
            doc_shingle_keys & 0xFFFFFFFF,
            doc_shingle_keys.searchsorted(np.arange(len(offsets)) << 32),
        )


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus. Documents with identical sets are represented by their lowest ID."""

    # One row per similar pair of representatives: `doc_id`, a lower `other` ID and Jaccard `similarity`.
    pairs: DataFrame
    # Maps the `doc_id` of each duplicate to its representative, `original`.
    copies: DataFrame


def find_similar_pairs(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> SimilarPairs:
    """Find all similar pairs. See `find_near_duplicate_groups` for shingling and edge cases.

    A group of n near duplicates can produce n * (n - 1) / 2 pairs, so prefer that function when
    only the groups are needed.
    """
    distinct_sets, duplicates_df = _deduplicate_sets(
        _build_shingle_sets(docs, rule).rows
    )
    index = _build_prefix_index(distinct_sets.rows)
    shingle_stats = store(
        _find_cross_component_shingles(index.rows), "lists", index.rows
    )
    entries_df = join_lookup(
        index.rows, shingle_stats.rows, ["shingle"], "inner", "doc_id"
    )
    pairs_df = _verified(
        _find_cross_component_pairs(entries_df, distinct_sets.rows, rule),
        distinct_sets.rows,
        rule,
    )
    drop_materialized(index, shingle_stats)
    ordered_id_exprs = (
        "greatest(doc_id, other) AS doc_id",
        "least(doc_id, other) AS other",
    )
    return SimilarPairs(
        pairs_df.selectExpr(*ordered_id_exprs, "similarity").distinct(), duplicates_df
    )


def find_near_duplicate_groups(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the lowest ID in its group).

    Each document is represented as a set of 64-bit shingle fingerprints. Words are split on ASCII
    whitespace, and only A-Z are lowercased. A text shorter than one shingle counts as a single
    shingle. Null texts and texts without words have no shingles and match nothing. Rows with the
    same ID belong to the same component.
    """
    shingle_sets = _build_shingle_sets(docs, rule)
    distinct_sets, duplicates_df = _deduplicate_sets(shingle_sets.rows)
    components = connected_components(
        duplicates_df.union(_find_spanning_edges(distinct_sets.rows, rule)),
        shingle_sets.rows,
    )

    groups = shingle_sets.rows.join(
        components.rows, col("doc_id") == col("node"), "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(parent, doc_id) AS component_id"
    )
    groups = store(groups, "groups", shingle_sets.rows)
    drop_materialized(shingle_sets, distinct_sets, components)
    return groups.rows


def _build_shingle_sets(docs: DataFrame, rule: JaccardConfig) -> MaterializedTable:
    blocks = store_blocks(select_texts(docs))
    doc_frequencies = count_keys(blocks.rows, rule.tally, blocks.n_bytes // 8)
    array_fields = ", ".join(
        f"{name} array<long>" for name in ["shared", "parity", *rule.prefix_names]
    )
    schema = f"doc_id long, size long, digest binary, commonness double, {array_fields}"
    shingle_sets = store(
        map_blocks(blocks.rows, rule.describe, schema, doc_frequencies.rows), "sets"
    )
    drop_materialized(blocks, doc_frequencies)
    return shingle_sets


def _deduplicate_sets(sets: DataFrame) -> tuple[MaterializedTable, DataFrame]:
    """Return the distinct sets that could have a match, and each duplicate's `original` document."""
    candidates_df = sets.filter("digest IS NOT NULL")
    feature_cols = sets.drop("doc_id", "digest").columns
    distinct_sets = candidates_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        *(first(name).alias(name) for name in feature_cols),
    )
    distinct_sets = store(distinct_sets, "distinct-sets", sets)
    originals_df = distinct_sets.rows.selectExpr("digest", "doc_id AS original")
    mapping_df = join_lookup(
        candidates_df.select("doc_id", "digest"),
        originals_df,
        ["digest"],
        "inner",
        "doc_id",
    )
    return distinct_sets, mapping_df.filter("doc_id != original").drop("digest")


def _build_prefix_index(sets: DataFrame) -> MaterializedTable:
    """Build an inverted index with one entry per shingle of each prefix under the first ordering."""
    index_df = sets.select(
        "*", posexplode("prefix_0").alias("place", "shingle")
    ).selectExpr(
        "shingle",
        "doc_id",
        "size",
        "size(shared) - place AS rest",
        "commonness AS priority",
    )
    return store(index_df.withColumn("component", col("doc_id")), "index", sets)


def _find_spanning_edges(sets: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return edges with the same connected components as the full similarity graph of `sets`."""

    def verify_edges(pairs: DataFrame, orders: Sequence[str] = ()) -> DataFrame:
        return _verified(pairs, sets, rule, orders).drop("similarity")

    index = _build_prefix_index(sets)
    edges_df = create_literal_df(sets.sparkSession, "node long, parent long")
    prev_n_pairs = float("inf")
    for iteration in count(1):
        shingle_stats = store(
            _find_cross_component_shingles(index.rows), "lists", index.rows
        )
        n_entries, n_pairs = shingle_stats.rows.agg(
            F.sum("n_entries"), F.sum("n_pairs")
        ).first()
        log.info(
            "The index has %s entries with %s pairs across components",
            n_entries,
            n_pairs,
        )
        if not n_entries:
            break
        entries_df = join_lookup(
            index.rows,
            shingle_stats.rows.drop("n_pairs"),
            ["shingle"],
            "inner",
            "doc_id",
        )
        # If a pivot round fails to halve the cross-component pairs, most of them are not matches.
        if iteration > 1 and (
            n_pairs <= PAIRS_PER_ENTRY * n_entries or 2 * n_pairs > prev_n_pairs
        ):
            edges_df = edges_df.union(
                verify_edges(_find_cross_component_pairs(entries_df, sets, rule))
            )
            break
        pivot_edges_df = verify_edges(
            _find_pivot_pairs(entries_df, rule), rule.prefix_names[1:]
        )
        edges_df = connected_components(edges_df.union(pivot_edges_df), sets).rows
        prev_n_pairs = n_pairs
        relabelled_df = entries_df.join(
            edges_df, col("doc_id") == col("node"), "left"
        ).select(
            *("shingle", "doc_id", "size", "rest"),
            xxhash64("doc_id", lit(iteration)).alias("priority"),
            coalesce("parent", "doc_id").alias("component"),
        )
        prev_index = index
        index = store(relabelled_df, "index", index.rows)
        drop_materialized(prev_index, shingle_stats)
    drop_materialized(index, shingle_stats)
    return edges_df


def _find_cross_component_shingles(index_df: DataFrame) -> DataFrame:
    """Return the shingles that span multiple components, each with its largest component and a pivot.

    The pivot comes from the smallest component. Initially, when every document is its own
    component, it is the document with the most frequent shingles, which tends to be the one the
    others were copied from.
    """
    entry = struct("priority", "doc_id", "size", "rest", "component")
    component_stats_df = index_df.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.max(entry).alias("entry")
    )
    shingle_stats_df = component_stats_df.groupBy("shingle").agg(
        F.sum("n").alias("n_entries"),
        expr("(pow(sum(n), 2) - sum(pow(n, 2))) / 2 AS n_pairs"),
        F.max(struct("n", "component")).alias("largest"),
        F.max(struct(-col("n"), "entry"))["entry"].alias("pivot"),
    )
    return shingle_stats_df.filter("largest.n < n_entries")


def _find_pivot_pairs(entries_df: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Pair each document with the highest-priority pivot it could match in another component."""
    positional_filter = rule.suffices(
        least("rest", "pivot.rest"), col("size") + col("pivot.size")
    )
    candidates_df = entries_df.filter(
        positional_filter & (col("component") != col("pivot.component"))
    )
    return candidates_df.groupBy("doc_id").agg(
        max_by("pivot.doc_id", "pivot.priority").alias("other")
    )


def _find_cross_component_pairs(
    entries_df: DataFrame, sets: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Return the cross-component pairs that pass the bitmap filter and every prefix filter.

    `rest` is the number of shingles in a set from the entry onwards, so at the first common shingle
    it is an upper bound on the overlap of two sets. At least one document in each pair is outside
    the largest component of its posting list.
    """
    extra_prefix_cols = rule.prefix_names[1:]
    filters_df = sets.selectExpr(
        "doc_id", "parity", "size(shared) AS n_shared", *extra_prefix_cols
    )
    filters_df = filters_df.join(
        entries_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    filters_df = store(filters_df, "filters", sets).rows
    entries_df = join_lookup(
        entries_df, filters_df.drop(*extra_prefix_cols), ["doc_id"], "inner", "shingle"
    )
    n_cells = ceil(col("n_entries") / CELL_SIZE)
    entries_df = entries_df.withColumn(
        "inside", col("component") == col("largest.component")
    )
    entry = struct(
        "doc_id", "size", "rest", "component", "inside", "parity", "n_shared"
    )
    exploded_salt = explode(sequence(lit(0), n_cells - 1)).alias("cell")
    replicated_df = entries_df.filter("NOT inside").select(
        "shingle", exploded_salt, entry.alias("a")
    )
    salt = pmod(xxhash64("doc_id"), n_cells).alias("cell")
    salted_df = entries_df.select("shingle", salt, entry.alias("b"))
    pairs_df = replicated_df.join(salted_df, ["shingle", "cell"])
    positional_filter = rule.suffices(
        least("a.rest", "b.rest"), col("a.size") + col("b.size")
    )
    is_cross_component = expr(
        "a.component != b.component AND (b.inside OR a.doc_id < b.doc_id)"
    )
    pairs_df = pairs_df.filter(
        is_cross_component & positional_filter & rule.may_suffice(col("a"), col("b"))
    )
    pairs_df = pairs_df.selectExpr("b.doc_id", "a.doc_id AS other").distinct()
    if not extra_prefix_cols:
        return pairs_df
    for join_key, side in (("doc_id", "a"), ("other", "b")):
        prefixes_df = filters_df.select(
            col("doc_id").alias(join_key), struct(*extra_prefix_cols).alias(side)
        )
        pairs_df = pairs_df.join(prefixes_df, join_key)
    return pairs_df.filter(_prefixes_overlap(extra_prefix_cols)).select(
        "doc_id", "other"
    )


def _prefixes_overlap(orders: Sequence[str]) -> Column:
    return expr(" AND ".join(f"arrays_overlap(a.{name}, b.{name})" for name in orders))


def _verified(
    pairs: DataFrame, sets: DataFrame, rule: JaccardConfig, orders: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs that pass the remaining prefix filters in `orders` and meet the Jaccard threshold."""

    def filter_candidates(
        candidates: MaterializedTable,
        columns: list[str],
        condition: Column,
        *extra_cols: Column,
    ) -> MaterializedTable:
        joined_df = candidates.rows
        for join_key, side in (("doc_id", "a"), ("other", "b")):
            lookup_df = candidate_sets_df.select(
                col("doc_id").alias(join_key), struct(*columns).alias(side)
            )
            salt_col = "other" if join_key == "doc_id" else "doc_id"
            joined_df = join_lookup(
                joined_df,
                lookup_df,
                [join_key],
                "inner",
                salt_col,
                like=candidates.rows,
            )
        filtered = store(
            joined_df.filter(condition).select("doc_id", "other", *extra_cols),
            "pairs",
            sets,
        )
        drop_materialized(candidates)
        return filtered

    candidates = store(pairs, "pairs", sets)
    candidate_ids_df = candidates.rows.selectExpr(
        "explode(array(doc_id, other)) AS doc_id"
    ).distinct()
    candidate_sets_df = sets.join(
        store(candidate_ids_df, "paired-ids", candidates.rows).rows,
        "doc_id",
        "left_semi",
    )
    if orders:
        candidates = filter_candidates(
            candidates, list(orders), _prefixes_overlap(orders)
        )
    overlap = expr("size(array_intersect(a.shared, b.shared))")
    total_size = expr("a.size + b.size")
    similarity = (overlap / (total_size - overlap)).alias("similarity")
    return filter_candidates(
        candidates, ["size", "shared"], rule.suffices(overlap, total_size), similarity
    ).rows
