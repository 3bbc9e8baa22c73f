"""Build a k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Starting from random
neighbourhoods, each iteration combines the graph with its reverse to collect every node's
neighbourhood, joins in the vectors, and compares the members of each neighbourhood pairwise (the
local join). Each node keeps the nearest candidates found so far.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from stopwise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    to_list_array,
    offsets_to_parent_indices,
    pack_binary,
    rank_in_run,
    run_start_mask,
    flatten_list_array,
    unpack_binary,
)
from stopwise.llm.blocks import message_offsets
from stopwise.llm.neighbours.vectors import (
    PARTITIONS_PER_BLOCK,
    as_matrix,
    n_blocks,
    select_valid_vectors,
)
from stopwise.llm.storage import drop_materialized, store
from stopwise.operators.lookup import join_lookup
from stopwise.session import disable_adaptive_execution, limit_shuffle_partitions

log = logging.getLogger(__name__)

# Approximate size of the random cells used as initial neighbourhoods. Each node is assigned to two.
CELL_SIZE = 256
_DISTANCE_BATCH_SIZE = 1 << 17
_CANDIDATE_BATCH_SIZE = 1 << 20
_CANDIDATE_DTYPE = np.dtype(
    [("node", np.int64), ("other", np.int64), ("distance", np.float64)]
)


class NeighbourGraph(NamedTuple):
    """A vector index backed by ordinary DataFrames that can be saved and reloaded."""

    # One row per distinct vector: `node` (its smallest id), `vector`, `links` (its neighbours,
    # nearest first) and `edges` (the union of `links` and its nearest reverse neighbours).
    nodes: DataFrame
    # Maps each input `id` to its `node`.
    members: DataFrame
    width: int


def build_graph(
    df: DataFrame, degree: int = 24, tolerance: float = 0.1, max_steps: int = 30
) -> NeighbourGraph:
    """Index `df` (`vec_id`, `embedding`), linking each vector to `degree` approximate neighbours.

    NN-descent converges when the fraction of links changed by an iteration is at most `tolerance`.
    """
    vectors = select_valid_vectors(df)
    nodes = store(vectors.groupBy("vector").agg(F.min("id").alias("node")), "nodes")
    members = (
        join_lookup(vectors, nodes.rows, ["vector"], "inner", "id")
        .select("id", "node")
        .distinct()
    )
    members = store(members, "members").rows
    n_nodes, width = nodes.rows.agg(count("*"), F.max(size("vector"))).fillna(1).first()
    descent = _NNDescentStep(
        degree, width, n_blocks(df.sparkSession, n_nodes * 2 * degree * width)
    )

    graph = nodes.rows.selectExpr(
        *("node", "vector"),
        "CAST(array() AS array<long>) AS links",
        "CAST(array() AS array<double>) AS distances",
        "CAST(array() AS array<boolean>) AS fresh",
    )
    current_table = nodes
    neighbourhoods = _init_random_links(graph, n_nodes)
    n_partitions = PARTITIONS_PER_BLOCK * descent.n_blocks
    for step in range(max_steps):
        with disable_adaptive_execution(df.sparkSession), limit_shuffle_partitions(
            df.sparkSession, n_partitions
        ):
            previous_table, current_table = current_table, store(
                descent.step(graph, neighbourhoods), "graph"
            )
            graph = current_table.rows
            n_changed = (
                graph.selectExpr("sum(size(array_remove(fresh, false)))").first()[0]
                or 0
            )
        drop_materialized(previous_table)
        log.info("Step %d changed %d links of %d nodes", step, n_changed, n_nodes)
        if n_changed <= tolerance * n_nodes * degree:
            break
        reverse_links = _reverse_neighbours(
            graph, degree, f"xxhash64(node, link.links, {step})"
        )
        neighbourhoods = graph.select("node", "links", "fresh").union(reverse_links)

    reverse_links = _reverse_neighbours(graph, degree, "link.distances").selectExpr(
        "node", "links AS back"
    )
    edges_expr = "array_union(links, coalesce(back, array())) AS edges"
    graph = graph.join(reverse_links, "node", "left").selectExpr(
        "node", "vector", "links", edges_expr
    )
    final_table = store(graph, "graph")
    drop_materialized(current_table)
    return NeighbourGraph(final_table.rows, members, width)


def _init_random_links(graph: DataFrame, n_nodes: int) -> DataFrame:
    n_cells = max(1, -(-n_nodes // CELL_SIZE), min(8, n_nodes // 32))
    cells = (
        2 * pmod(xxhash64("node", lit(seed)), lit(n_cells)) + seed for seed in (0, 1)
    )
    assignments = graph.select(explode(array(*cells)), array("node"), array(lit(True)))
    return assignments.toDF("node", "links", "fresh")


def _reverse_neighbours(graph: DataFrame, degree: int, order_expr: str) -> DataFrame:
    """Return up to `degree` reverse neighbours per node. Spark limits hub nodes before the shuffle."""
    links = graph.selectExpr(
        "node", "explode(arrays_zip(links, distances, fresh)) AS link"
    )
    links = links.selectExpr(
        "link.links AS target", "node", "link.fresh", f"{order_expr} AS key"
    )
    row_number = F.row_number().over(
        Window.partitionBy("target").orderBy("key", "node")
    )
    top_links = (
        links.withColumn("place", row_number)
        .filter(col("place") <= degree)
        .groupBy("target")
    )
    reverse_links = top_links.agg(collect_list(struct("node", "fresh")).alias("back"))
    return reverse_links.select("target", "back.node", "back.fresh").toDF(
        "node", "links", "fresh"
    )


@dataclass(frozen=True)
class _NNDescentStep:
    """One NN-descent iteration. Distances are squared; `fresh` marks links added by the last one."""

    degree: int
    width: int
    n_blocks: int

    def step(self, graph: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
        """Return the updated graph. Neighbourhoods with no new link are skipped as already compared."""
        block = pmod(xxhash64("node"), lit(self.n_blocks))
        has_new_links = expr(
            "bool_or(array_contains(fresh, true)) OVER (PARTITION BY block, node)"
        )
        active = neighbourhoods.withColumn("block", block).repartition("block")
        active = (
            active.withColumn("has_news", has_new_links)
            .filter("has_news")
            .drop("has_news")
        )
        member_keys = active.selectExpr(
            "block AS host", "explode(links) AS node"
        ).distinct()
        radius = coalesce(get("distances", self.degree - 1), lit(np.inf)).alias(
            "radius"
        )
        node_attrs = graph.select("node", "vector", radius, block.alias("home"))
        member_attrs = member_keys.join(node_attrs.hint("merge"), "node")

        def generate_candidates(
            neighbourhoods: pa.Table, member_attrs: pa.Table
        ) -> pa.Table:
            return self._introduce(neighbourhoods, member_attrs.sort_by("node"))

        def update_links(nodes: pa.Table, messages: pa.Table) -> pa.Table:
            return self._update(
                nodes.sort_by("node"),
                unpack_binary(messages["proposals"], _CANDIDATE_DTYPE)[0],
            )

        join_groups = active.groupBy("block").cogroup(member_attrs.groupBy("host"))
        candidates = join_groups.applyInArrow(
            generate_candidates, "home long, proposals binary"
        )
        update_groups = (
            graph.withColumn("block", block)
            .groupBy("block")
            .cogroup(candidates.groupBy("home"))
        )
        return update_groups.applyInArrow(update_links, graph.schema.toNullable())

    def _introduce(self, neighbourhoods: pa.Table, member_attrs: pa.Table) -> pa.Table:
        """Run the local join: for each member, emit the others that are closer than its farthest link.

        Pairs in which neither member is new are skipped because they have already been compared.
        """
        nodes = member_attrs["node"].to_numpy()
        radius = member_attrs["radius"].to_numpy()
        vectors = as_matrix(member_attrs["vector"], self.width)
        members, is_new = self._members(neighbourhoods, nodes)
        chunks, batch_size = [], max(
            1, _DISTANCE_BATCH_SIZE // max(1, members.shape[1] ** 2)
        )
        off_diagonal = ~np.eye(members.shape[1], dtype=bool)
        for start in range(0, len(members), batch_size):
            batch = members[start : start + batch_size]
            batch_is_new = is_new[start : start + batch_size]
            # Centre on the first member to avoid losing precision when vectors are close together.
            points = vectors[batch] - vectors[batch[:, :1]]
            squared_norms = np.einsum("nij,nij->ni", points, points)
            squared_norms[batch < 0] = np.inf
            distances = points @ (-2 * points).transpose(0, 2, 1)
            distances += squared_norms[:, :, None]
            distances += squared_norms[:, None, :]
            is_closer = (distances < radius[batch][:, :, None]) & off_diagonal
            flat_idx = np.flatnonzero(
                is_closer & (batch_is_new[:, :, None] | batch_is_new[:, None, :])
            )
            row, column = np.divmod(flat_idx, batch.shape[1])
            pair = batch.ravel()[row], nodes[batch[row // batch.shape[1], column]]
            chunks.append((*pair, distances.ravel()[flat_idx]))
            if sum(len(chunk[0]) for chunk in chunks[1:]) > _CANDIDATE_BATCH_SIZE:
                chunks = [self._best_of(chunks)]
        source_idx, target_ids, distance = self._best_of(chunks)
        order = np.argsort(member_attrs["home"].to_numpy()[source_idx])
        dest_blocks = member_attrs["home"].to_numpy()[source_idx[order]]
        candidates = np.rec.fromarrays(
            [nodes[source_idx], target_ids, distance], _CANDIDATE_DTYPE
        ).take(order)
        offsets = message_offsets(dest_blocks)
        return pa.table(
            {
                "home": dest_blocks[offsets[:-1]],
                "proposals": pack_binary(candidates, offsets),
            }
        )

    def _update(self, graph: pa.Table, candidates: np.ndarray) -> pa.Table:
        (links, offsets), distances = (
            flatten_list_array(graph["links"]),
            flatten_list_array(graph["distances"])[0],
        )
        candidate_source_idx = np.searchsorted(
            graph["node"].to_numpy(), candidates["node"]
        )
        source_idx = np.append(offsets_to_parent_indices(offsets), candidate_source_idx)
        target_ids = np.append(links, candidates["other"])
        distance = np.append(distances, candidates["distance"])
        top_idx = self._closest(source_idx, target_ids, distance)
        offsets = np.searchsorted(source_idx[top_idx], np.arange(len(offsets)))
        return pa.table(
            {
                "node": graph["node"],
                "vector": graph["vector"],
                "links": to_list_array(target_ids[top_idx], offsets),
                "distances": to_list_array(distance[top_idx], offsets),
                "fresh": to_list_array(top_idx >= len(links), offsets),
            }
        )

    def _members(
        self, neighbourhoods: pa.Table, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each neighbourhood's indices into `nodes` (padded with -1) and a mask of new members."""
        links, offsets = flatten_list_array(neighbourhoods["links"])
        centres = neighbourhoods["node"].to_numpy()
        row = np.unique(centres, return_inverse=True)[1][
            offsets_to_parent_indices(offsets)
        ]
        is_old = ~flatten_list_array(neighbourhoods["fresh"])[0].astype(bool)
        packed_keys = np.sort(row << 33 | np.searchsorted(nodes, links) << 1 | is_old)
        packed_keys = packed_keys[run_start_mask(packed_keys >> 1)]
        coords = packed_keys >> 33, rank_in_run(run_start_mask(packed_keys >> 33))
        shape = [axis.max(initial=-1) + 1 for axis in coords]
        members = np.full(shape, -1)
        is_new = np.zeros(shape, bool)
        members[coords], is_new[coords] = (
            packed_keys >> 1 & 0xFFFFFFFF,
            packed_keys & 1 == 0,
        )
        return members, is_new

    def _best_of(self, chunks: list[tuple]) -> tuple[np.ndarray, ...]:
        empty_chunk = tuple(
            np.zeros(0, _CANDIDATE_DTYPE[name]) for name in _CANDIDATE_DTYPE.names
        )
        columns = list(map(np.concatenate, zip(empty_chunk, *chunks)))
        top_idx = self._closest(*columns)
        return tuple(column[top_idx] for column in columns)

    def _closest(
        self, source_idx: np.ndarray, target_ids: np.ndarray, distance: np.ndarray
    ) -> np.ndarray:
        """Return row indices of each source's nearest targets in order, keeping the first of duplicate pairs."""
        pair_hashes = (
            mix64(target_ids.view(np.uint64))
            + source_idx.view(np.uint64) * GOLDEN_RATIO_64
        )
        order = np.argsort(pair_hashes)
        row_idx = np.minimum.reduceat(
            order, np.flatnonzero(run_start_mask(pair_hashes[order]))
        )
        row_idx = row_idx[np.argsort(distance[row_idx])]
        ranked = np.sort(source_idx[row_idx] << 32 | np.arange(len(row_idx)))
        return row_idx[
            ranked[rank_in_run(run_start_mask(ranked >> 32)) < self.degree] & 0xFFFFFFFF
        ]
