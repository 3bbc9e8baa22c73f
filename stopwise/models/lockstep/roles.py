"""Training protocols: a learner that updates the model, and a worker for each block of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, Protocol

import numpy as np

# Keyed by model index. A request contains only built-in values and arrays.
Requests = Mapping[int, Any]
Aggregates = dict[int, np.ndarray]


class Learner(Protocol):
    """Holds a model and updates it from aggregates, without accessing individual rows."""

    @property
    def is_finished(self) -> bool: ...

    @property
    def version(self) -> int:
        """The model version a worker has after applying the current request.

        Always 0 if the workers keep no state between steps.
        """

    def order(self, since: int) -> Any:
        """Build the next step's request for a worker that is at version `since`."""

    def learn(self, total: np.ndarray) -> None:
        """Update the model from the sum of all blocks' partial aggregates."""


class BlockWorker(Protocol):
    """Holds one model's training state for one block of rows."""

    def follow(self, request: Any) -> None: ...

    def tally(self, previous: BlockWorker | None) -> np.ndarray:
        """Return the block's partial aggregate. `previous` just aggregated the task's prior block."""


# One worker per model, all sharing the block's rows. A finished model's entry may be None.
Block = Sequence[BlockWorker | None]


def aggregate_blocks(requests: Requests, blocks: Iterable[Block]) -> Aggregates:
    """Aggregate a task's blocks for each request, needing at most two in memory at a time."""
    totals, previous_block = {}, None
    for block in blocks:
        for model_id, request in requests.items():
            block[model_id].follow(request)
            add_tallies(
                totals,
                {
                    model_id: block[model_id].tally(
                        previous_block and previous_block[model_id]
                    )
                },
            )
        previous_block = block
    return totals


def add_tallies(totals: Aggregates, more: Aggregates) -> Aggregates:
    """Merge `more` into `totals` in place and return `totals`."""
    for model_id, aggregate in more.items():
        if model_id in totals:
            totals[model_id] += aggregate
        else:
            totals[model_id] = aggregate
    return totals
