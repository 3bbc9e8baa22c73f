"""Reconcile Viterbi costs and states across chunk boundaries, using only the row symbols."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from stopwise.llm.conversations.viterbi import EMPTY, EditCosts, Viterbi
from stopwise.llm.storage import drop_materialized, store
from stopwise.session import parallelism

# Where costs do not converge, e.g. over rows that must all be deleted, a correction would advance
# only one chunk per pass. Each pass therefore processes ranges of consecutive chunks sequentially,
# and the range size grows by this factor per pass.
STRETCH_GROWTH = 16
MAX_STRETCH = 1 << 16

_KEY = ["conv_id", "chunk_no"]
# Maps a chunk and the boundary value from one neighbour to the boundary value for the other.
_PassFunction = Callable[[Viterbi, dict, list[int]], list[int]]


def with_boundary_states(chunks: DataFrame, prices: EditCosts) -> DataFrame:
    """Add the exact `costs` after each chunk and its entry `state` on the optimal edit path."""
    symbols_df = chunks.select(*_KEY, "is_last", "symbols")
    costs_df = _propagate_until_converged(
        symbols_df, _run_backward, prices, list(Viterbi(prices).at_end), -1
    )
    states_df = _propagate_until_converged(
        costs_df.withColumnRenamed("given", "costs"), _run_forward, prices, [EMPTY], 1
    )
    return chunks.join(states_df.selectExpr(*_KEY, "costs", "given[0] AS state"), _KEY)


def _propagate_until_converged(
    chunks: DataFrame,
    run: _PassFunction,
    prices: EditCosts,
    initial_value: list[int],
    direction: int,
) -> DataFrame:
    """Add `given`, the boundary value each chunk receives from its predecessor in `direction`.

    Every chunk starts speculatively from `initial_value`, as if it had no predecessor. Fix-up
    passes then recompute chunks whose input differs from their predecessor's output, until none do.
    """
    initial_col = lit(initial_value)
    null_array = lit(None).cast("array<int>")
    df = chunks.withColumns(
        {"given": null_array, "handed": null_array, "due": initial_col}
    )
    checkpoints = []
    for iteration in count():
        range_id = expr(f"chunk_no DIV {min(STRETCH_GROWTH**iteration, MAX_STRETCH)}")
        partitioned = df.repartition(
            parallelism(chunks.sparkSession), "conv_id", range_id
        )
        ordered = partitioned.sortWithinPartitions(
            "conv_id", col("chunk_no") * direction
        )
        updated = ordered.mapInArrow(
            partial(_run_fixup_pass, run, prices, direction), ordered.schema
        )
        checkpoints.append(store(updated.drop("due"), "chunk-borders", like=chunks))
        current = checkpoints[-1].rows
        messages = current.selectExpr(
            "conv_id", f"chunk_no + {direction} AS chunk_no", "handed AS due"
        )
        df = current.join(messages, _KEY, "left").withColumn(
            "due", coalesce("due", initial_col)
        )
        if not df.filter("given != due").count():
            drop_materialized(*checkpoints[:-1])
            return current.drop("handed")


def _run_fixup_pass(
    run: _PassFunction,
    prices: EditCosts,
    direction: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    viterbi = Viterbi(prices)
    next_key = None
    prev_output = None
    for batch in batches:
        for sub_batch in (
            batch.slice(offset, 256) for offset in range(0, len(batch), 256)
        ):
            chunks = sub_batch.to_pylist()
            for chunk in chunks:
                incoming = (
                    prev_output
                    if next_key == (chunk["conv_id"], chunk["chunk_no"])
                    else chunk["due"]
                )
                if incoming != chunk["given"]:
                    chunk.update(handed=run(viterbi, chunk, incoming), given=incoming)
                next_key = chunk["conv_id"], chunk["chunk_no"] + direction
                prev_output = chunk["handed"]
            yield pa.RecordBatch.from_pylist(chunks, batch.schema)


def _run_backward(viterbi: Viterbi, chunk: dict, costs: list[int]) -> list[int]:
    assumed_costs = chunk["given"] and tuple(chunk["given"])
    return list(
        viterbi.costs_at_start(chunk["symbols"], tuple(costs), assumed_costs)
        or chunk["handed"]
    )


def _run_forward(viterbi: Viterbi, chunk: dict, state: list[int]) -> list[int]:
    edits = viterbi.trace(
        chunk["symbols"], state[0], tuple(chunk["costs"]), chunk["is_last"]
    )
    return [edits[-1].state]
