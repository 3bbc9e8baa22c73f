"""Batched greedy beam search over a neighbour graph, with recall measurement.

Each query keeps a beam of the nearest nodes visited so far. Each step joins the nearest unexpanded
nodes with their edges, joins in the neighbours' vectors, and updates the beam. A query finishes
when every node in its beam is expanded. Neither the graph nor the queries are broadcast, and the
graph is bucketed by node, so each step shuffles only the subgraph that the queries have reached.

A large query set would fetch each vector many times. In that case the vectors are sharded and the
queries are sent to the shards instead: requests list candidates by id only, and responses contain
only the distances small enough to enter a beam.

The beam width needed for a given recall grows with table size, so `calibrated_neighbours` tunes it.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from stopwise.llm.arrays import (
    mix64,
    pack_binary,
    concat_ranges,
    assign_buckets,
    sorted_distinct,
    flatten_list_array,
    unpack_binary,
)
from stopwise.llm.blocks import message_offsets
from stopwise.llm.neighbours.graph import NeighbourGraph
from stopwise.llm.neighbours.vectors import (
    PARTITIONS_PER_BLOCK,
    as_matrix,
    n_blocks,
    select_valid_vectors,
)
from stopwise.llm.storage import (
    MaterializedTable,
    drop_materialized,
    store,
    materialize_bucketed,
)
from stopwise.operators.windows import OrderedGroups
from stopwise.session import (
    parallelism,
    disable_adaptive_execution,
    limit_shuffle_partitions,
)

log = logging.getLogger(__name__)

# Random entry points per query, and the number of entry point groups to spread queries over to avoid skew.
N_ENTRIES, N_GATES = 16, 64
# Wider beams get one entry point per this many slots, to cover regions that no edge leads to.
BEAM_PER_ENTRY = 16
# Number of queries sampled to calibrate the beam width.
RECALL_SAMPLE_SIZE = 1000

# Number of copies of its ids or vectors that a task holds in memory while processing them.
_COPIES = 4
# Array columns that hold the beam state, ordered nearest node first.
_BEAM_FIELDS = {"nodes": "long", "distances": "double", "expanded": "boolean"}
# A query's request to a shard, and the response: the nodes within its radius and their distances.
_REQUEST_SCHEMA = (
    "target long, home long, query long, point binary, radius double, wanted binary"
)
_RESPONSE_SCHEMA = "home long, query long, met binary, scores binary"


def calibrated_neighbours(
    graph: NeighbourGraph,
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 256,
    min_recall: float = 0.9,
) -> DataFrame:
    """Run `nearest_neighbours` on the graph of `corpus` with a beam wide enough for `min_recall`.

    `beam` is doubled until recall on a sample of the queries, measured against brute force, is three
    standard errors above `min_recall`. All queries are then run with that beam width.
    """
    if not 0 <= min_recall <= 1:
        raise ValueError(f"Out of range: min_recall={min_recall}")
    target_recall = min(
        1,
        min_recall + 3 * math.sqrt(min_recall * (1 - min_recall) / RECALL_SAMPLE_SIZE),
    )
    valid_queries = (
        select_valid_vectors(queries).dropDuplicates(["id"]).toDF("vec_id", "embedding")
    )
    sample = store(
        valid_queries.orderBy(xxhash64("vec_id")).limit(RECALL_SAMPLE_SIZE), "probes"
    )
    beam = max(beam, k + 1)
    n_nodes = graph.nodes.count()
    thresholds = store(
        _exact_knn_thresholds(corpus, sample.rows, k, RECALL_SAMPLE_SIZE), "true-limits"
    )
    while True:
        sample_results = store(
            nearest_neighbours(graph, sample.rows, k, beam), "neighbours"
        )
        recall = _compute_recall(thresholds.rows, sample_results.rows, k)
        log.info("A beam of %d has a recall of %.4f", beam, recall)
        # Once every node is an entry point, the search is exhaustive.
        if recall >= target_recall or beam // BEAM_PER_ENTRY >= n_nodes:
            break
        drop_materialized(sample_results)
        beam *= 2
    results = sample_results.rows
    if sample.rows.count() == RECALL_SAMPLE_SIZE:
        remaining_queries = valid_queries.join(
            sample.rows.select("vec_id"), "vec_id", "anti"
        )
        results = results.union(nearest_neighbours(graph, remaining_queries, k, beam))
    drop_materialized(sample, thresholds)
    return results


def nearest_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int = 10, beam: int = 256
) -> DataFrame:
    """Find `k` approximate nearest neighbours per query (`vec_id`, `embedding`), excluding its own id.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score` (the exact distance). Ties are broken
    by smaller id. A wider `beam` increases both recall and cost. If a query's id is in the index,
    that row's node is used as an additional entry point.
    """
    valid_queries = select_valid_vectors(queries).dropDuplicates(["id"])
    n_queries, width = (
        valid_queries.agg(count("*"), F.max(size("vector"))).fillna(1).first()
    )
    n_entries = max(N_ENTRIES, beam // BEAM_PER_ENTRY)
    entry_pool = store(_sample_entry_points(graph.nodes, n_entries), "entry-pool")
    n_entry_groups, max_degree = entry_pool.rows.selectExpr(
        "greatest(count(*), 1)", "max(n_edges)"
    ).first()
    spark = queries.sparkSession
    search = _BeamSearch(max(beam, k + 1), max(width, graph.width))
    n_candidates = n_queries * search.n_expanded * (max_degree or 0)
    n_query_blocks = n_blocks(spark, n_candidates * search.width)
    n_shards = 0
    if n_query_blocks > spark.sparkContext.defaultParallelism:
        n_query_blocks = n_blocks(spark, _COPIES * n_candidates)
        n_values = graph.nodes.count() * search.width
        n_shards = max(n_query_blocks, n_blocks(spark, _COPIES * n_values))
    block = pmod(xxhash64("id"), lit(n_query_blocks))

    entry_points = coalesce("entries", array())
    keyed_queries = valid_queries.withColumn(
        "gate", pmod(F.hash("id"), lit(n_entry_groups))
    )
    states = (
        keyed_queries.join(entry_pool.rows, "gate", "left")
        .join(graph.members, "id", "left")
        .select(
            *("id", "vector", block.alias("block")),
            array_compact(array_append(entry_points, col("node"))).alias("frontier"),
            *(
                array().cast(f"array<{dtype}>").alias(name)
                for name, dtype in _BEAM_FIELDS.items()
            ),
        )
    )
    with limit_shuffle_partitions(
        spark, PARTITIONS_PER_BLOCK * max(n_query_blocks, n_shards)
    ):
        states = _run_beam_search(search, store(states, "walks"), graph.nodes, n_shards)
    drop_materialized(entry_pool)

    # The k + 1 nearest rows are among the k + 1 smallest ids of each of the k + 1 nearest nodes.
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    top_members = graph.members.withColumn("place", row_number).filter(
        col("place") <= k + 1
    )
    candidates = states.rows.selectExpr(
        "id", f"inline(slice(arrays_zip(nodes, distances), 1, {k + 1}))"
    )
    candidates = candidates.toDF("query_id", "node", "score").join(top_members, "node")
    return _rank_top_k(candidates.withColumnRenamed("id", "vec_id"), k)


def measure_recall(
    corpus: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int = 10,
    n_queries: int = 500,
) -> float:
    """Return the recall@k of `results` on a sample of the queries.

    Ground truth is computed by brute force, comparing each sampled query with every row. Rows tied
    on distance are interchangeable. Recall is 1 if there are no true neighbours.
    """
    return _compute_recall(
        _exact_knn_thresholds(corpus, queries, k, n_queries), results, k
    )


def _run_beam_search(
    search: _BeamSearch, states: MaterializedTable, nodes: DataFrame, n_shards: int
) -> MaterializedTable:
    """Iterate until every beam is fully expanded. If `n_shards` is 0, shuffle vectors to the queries."""
    spark = nodes.sparkSession
    partitioned_nodes = nodes.select("node", "edges", "vector").repartition(
        parallelism(spark), "node"
    )
    with disable_adaptive_execution(spark):
        index = materialize_bucketed(partitioned_nodes, "node", "graph-by-node")
        shards = [_store_shards(index.rows, search.width, n_shards)] if n_shards else []
        nodes = index.rows.hint("merge")
        while n_active := states.rows.filter("size(frontier) > 0").count():
            log.info("%d queries are still walking", n_active)
            if shards:
                next_states = search.step_by_shards(
                    states.rows, nodes, shards[0].rows, n_shards
                )
            else:
                next_states = search.step(states.rows, nodes)
            previous_states, states = states, store(next_states, "walks")
            drop_materialized(previous_states)
    drop_materialized(index, *shards)
    return states


def _store_shards(nodes: DataFrame, width: int, n_shards: int) -> MaterializedTable:
    """Materialize node ids and vectors as packed binary chunks, bucketed by shard."""

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["node"].to_numpy()
            points = as_matrix(batch["vector"], width)
            order, offsets, shards = _group_by_shard(ids, n_shards)
            columns = {
                "ids": pack_binary(ids[order], offsets),
                "points": pack_binary(points[order], offsets),
            }
            yield pa.record_batch({"shard": shards, **columns})

    sharded = nodes.select("node", "vector").mapInArrow(
        pack_by_shard, "shard long, ids binary, points binary"
    )
    sharded = sharded.repartition(parallelism(nodes.sparkSession), "shard")
    return materialize_bucketed(sharded, "shard", "vector-shards")


def _group_by_shard(
    ids: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order that groups `ids` by shard, the group offsets, and each group's shard."""
    shard = assign_buckets(mix64(ids.view(np.uint64)), n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard, kind="stable")
    offsets = message_offsets(shard[order])
    return order, offsets, shard[order[offsets[:-1]]].astype(np.int64)


def _sample_entry_points(nodes: DataFrame, n_entries: int) -> DataFrame:
    """Sample disjoint groups of `n_entries` nodes, keyed by `gate`. A small graph forms one group."""
    n_nodes = nodes.count()
    sample_size = max(1, min(N_GATES, n_nodes // n_entries)) * n_entries
    sampled = nodes.selectExpr(
        "node", "size(edges) AS n_edges", "xxhash64(node) AS draw"
    )
    sampled = sampled.filter(pmod("draw", lit(max(1, n_nodes))) < 2 * sample_size)
    numbered = OrderedGroups.of(sampled, [], ["draw", "node"]).numbered("place").rows()
    entry_groups = numbered.filter(col("place") < sample_size).groupBy(
        expr(f"place DIV {n_entries} AS gate")
    )
    return entry_groups.agg(
        collect_list("node").alias("entries"), F.max("n_edges").alias("n_edges")
    )


def _exact_knn_thresholds(
    corpus: DataFrame, queries: DataFrame, k: int, n_queries: int
) -> DataFrame:
    """Return each sampled query's true neighbour count (`n`) and largest neighbour distance (`limit`)."""
    sample = (
        select_valid_vectors(queries)
        .dropDuplicates(["id"])
        .orderBy(xxhash64("id"))
        .limit(n_queries)
    )
    candidates = select_valid_vectors(corpus).distinct()
    sample_table = sample.toArrow()
    width = candidates.union(sample).agg(F.max(size("vector"))).first()[0] or 1
    query_points = list(
        zip(sample_table["id"].to_pylist(), as_matrix(sample_table["vector"], width))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = as_matrix(batch["vector"], width)
            for query_id, point in query_points:
                scores = _distances(vectors, point)
                top_idx = np.argpartition(scores, min(k, len(scores) - 1))[: k + 1]
                columns = {"vec_id": ids[top_idx], "score": scores[top_idx]}
                yield pa.record_batch(
                    {"query_id": np.full(len(top_idx), query_id), **columns}
                )

    ground_truth = _rank_top_k(
        candidates.mapInArrow(
            score_batches, "query_id long, vec_id long, score double"
        ),
        k,
    )
    return ground_truth.groupBy("query_id").agg(
        F.max("score").alias("limit"), count("*").alias("n")
    )


def _compute_recall(thresholds: DataFrame, results: DataFrame, k: int) -> float:
    hits = thresholds.join(
        results.filter(col("rank") <= k), "query_id", "left"
    ).groupBy("query_id", "n")
    hits = hits.agg(count_if(col("score") <= col("limit") * (1 + 1e-12)).alias("hits"))
    return hits.selectExpr("coalesce(sum(hits) / sum(n), 1D)").first()[0]


@dataclass(frozen=True)
class _BeamSearch:
    beam: int
    width: int

    @property
    def n_expanded(self) -> int:
        """Nodes expanded per query per step. Expanding one at a time would need a Spark job per node."""
        return -(-self.beam // 2)

    def step(self, states: DataFrame, nodes: DataFrame) -> DataFrame:
        """Run one search step. Node lookups are deduplicated per query block so hubs are not hot keys."""
        active = states.filter("size(frontier) > 0")
        frontier = _frontier_edges(active, nodes)
        candidates = frontier.selectExpr(
            "host", "explode(array_append(edges, node)) AS node"
        )
        candidates = (
            candidates.distinct()
            .join(nodes, "node")
            .select("host", "node", array(), "vector")
        )
        node_data = frontier.selectExpr(
            "host", "node", "edges", "array() AS point"
        ).union(candidates)

        def update_beams(states: pa.Table, node_data: pa.Table) -> pa.Table:
            has_point = pc.list_value_length(node_data["point"]).to_numpy() > 0
            tables = node_data.filter(~has_point), node_data.filter(has_point)
            return self._advance(states, *(table.sort_by("node") for table in tables))

        grouped = active.groupBy("block").cogroup(node_data.groupBy("host"))
        updated = grouped.applyInArrow(update_beams, states.schema.toNullable())
        return updated.union(states.filter("size(frontier) = 0"))

    def step_by_shards(
        self, states: DataFrame, nodes: DataFrame, shards: DataFrame, n_shards: int
    ) -> DataFrame:
        """Run one search step like `step`, but compute distances on the shards that hold the vectors."""

        def build_requests(states: pa.Table, frontier: pa.Table) -> pa.Table:
            return self._questions(states, frontier.sort_by("node"), n_shards)

        def build_responses(shard: pa.Table, requests: pa.Table) -> pa.Table:
            return self._answers(shard, requests)

        def update_beams(states: pa.Table, responses: pa.Table) -> pa.Table:
            states = states.sort_by("id")
            responses = responses.sort_by("query")
            candidate_ids, offsets = unpack_binary(responses["met"], np.int64)
            bounds = offsets[
                responses["query"].to_numpy().searchsorted(states["id"].to_numpy()[1:])
            ]
            columns = candidate_ids, unpack_binary(responses["scores"], np.float64)[0]
            return self._merged(
                states, zip(*(np.split(column, bounds) for column in columns))
            )

        active = states.filter("size(frontier) > 0")
        frontier = _frontier_edges(active, nodes).groupBy("host")
        requests = (
            active.groupBy("block")
            .cogroup(frontier)
            .applyInArrow(build_requests, _REQUEST_SCHEMA)
        )
        shard_groups = shards.groupBy("shard").cogroup(requests.groupBy("target"))
        responses = shard_groups.applyInArrow(
            build_responses, _RESPONSE_SCHEMA
        ).groupBy("home")
        grouped = active.groupBy("block").cogroup(responses)
        updated = grouped.applyInArrow(update_beams, states.schema.toNullable())
        return updated.union(states.filter("size(frontier) = 0"))

    def _advance(
        self, states: pa.Table, frontier: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        ids = candidates["node"].to_numpy()
        points = as_matrix(candidates["point"], self.width)
        per_query = zip(
            as_matrix(states["vector"], self.width), _iter_candidates(states, frontier)
        )
        scored = (
            (node_ids, _distances(points[ids.searchsorted(node_ids)], query))
            for query, node_ids in per_query
        )
        return self._merged(states, scored)

    def _questions(
        self, states: pa.Table, frontier: pa.Table, n_shards: int
    ) -> pa.Table:
        target_shards, requested_ids = [], []
        for candidate_ids in _iter_candidates(states, frontier):
            order, offsets, shards = _group_by_shard(candidate_ids, n_shards)
            target_shards.append(shards)
            requested_ids.append(pack_binary(candidate_ids[order], offsets))
        query_idx = np.arange(len(states)).repeat(list(map(len, target_shards)))
        beams = _lists(states["distances"])
        radius = np.array(
            [beam[-1] if len(beam) == self.beam else np.inf for beam in beams]
        )
        points = as_matrix(states["vector"], self.width)[query_idx]
        return pa.table(
            {
                "target": np.concatenate(target_shards),
                "home": states["block"].take(query_idx),
                "query": states["id"].take(query_idx),
                "point": pack_binary(points, np.arange(len(query_idx) + 1)),
                "radius": radius[query_idx],
                "wanted": pa.concat_arrays(requested_ids),
            }
        )

    def _answers(self, shard: pa.Table, requests: pa.Table) -> pa.Table:
        ids = unpack_binary(shard["ids"], np.int64)[0]
        points = unpack_binary(shard["points"], np.float64)[0].reshape(-1, self.width)
        queries = unpack_binary(requests["point"], np.float64)[0].reshape(
            -1, self.width
        )
        requested_ids, offsets = unpack_binary(requests["wanted"], np.int64)
        order = np.argsort(ids)
        scores = np.empty(len(requested_ids))
        row_idx = order[np.searchsorted(ids[order], requested_ids)]
        for query, start, end in zip(queries, offsets, offsets[1:]):
            scores[start:end] = _distances(points[row_idx[start:end]], query)
        in_radius_idx = np.flatnonzero(
            scores <= requests["radius"].to_numpy().repeat(np.diff(offsets))
        )
        offsets = np.searchsorted(in_radius_idx, offsets)
        responses = requests.select(["home", "query"])
        responses = responses.append_column(
            "met", pack_binary(requested_ids[in_radius_idx], offsets)
        )
        return responses.append_column(
            "scores", pack_binary(scores[in_radius_idx], offsets)
        )

    def _merged(
        self, states: pa.Table, scored: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> pa.Table:
        """Merge each query's scored candidates into its beam and select the next frontier."""
        state_columns = (_lists(states[name]) for name in ("frontier", *_BEAM_FIELDS))
        results = []
        for (candidate_ids, scores), frontier_ids, nodes, distances, expanded in zip(
            scored, *state_columns
        ):
            distances = np.append(distances, scores)
            expanded = np.append(expanded, np.isin(candidate_ids, frontier_ids)).astype(
                bool
            )
            nodes = np.append(nodes, candidate_ids)
            beam_idx = np.lexsort((nodes, distances))[: self.beam]
            next_frontier_idx = beam_idx[~expanded[beam_idx]][: self.n_expanded]
            expanded[next_frontier_idx] = True
            results.append(
                (
                    nodes[next_frontier_idx],
                    nodes[beam_idx],
                    distances[beam_idx],
                    expanded[beam_idx],
                )
            )
        updated = states.drop_columns(["frontier", *_BEAM_FIELDS])
        for name, column in zip(("frontier", *_BEAM_FIELDS), zip(*results)):
            updated = updated.append_column(name, pa.array(column, states[name].type))
        return updated


def _frontier_edges(active_states: DataFrame, nodes: DataFrame) -> DataFrame:
    frontier = active_states.selectExpr(
        "block AS host", "explode(frontier) AS node"
    ).distinct()
    return frontier.join(nodes.select("node", "edges"), "node")


def _iter_candidates(states: pa.Table, frontier: pa.Table) -> Iterator[np.ndarray]:
    """Yield each query's frontier nodes and their neighbours, excluding nodes already in its beam."""
    (edges, offsets), sources = (
        flatten_list_array(frontier["edges"]),
        frontier["node"].to_numpy(),
    )
    for frontier_ids, beam_ids in zip(
        _lists(states["frontier"]), _lists(states["nodes"])
    ):
        source_idx = np.searchsorted(sources, frontier_ids)
        candidate_ids = edges[
            concat_ranges(
                offsets[source_idx], offsets[source_idx + 1] - offsets[source_idx]
            )
        ]
        candidate_ids = sorted_distinct(np.append(candidate_ids, frontier_ids))
        yield candidate_ids[~np.isin(candidate_ids, beam_ids, assume_unique=True)]


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    values, offsets = flatten_list_array(column)
    return np.split(values, offsets[1:-1])


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = vectors - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = pairs.filter("query_id != vec_id").withColumn("rank", rank)
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
