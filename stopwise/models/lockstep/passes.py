"""Run each training step as a Spark job over cached blocks.

The blocks are an RDD because they hold each model's state as arrays, and because planning a
DataFrame query for each of thousands of steps takes several times as long as the job itself.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import partial
from math import ceil, log2

from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from stopwise.models.lockstep.roles import (
    Block,
    Learner,
    Requests,
    Aggregates,
    add_tallies,
    aggregate_blocks,
)
from stopwise.sources.scratch import checkpoint_rdd

log = logging.getLogger(__name__)

# Approximate number of partial aggregates merged by one task or by the driver.
FAN_IN = 8
# Each cache refresh extends the lineage. A checkpoint truncates it after this many refreshes.
CACHES_PER_CHECKPOINT = 16


class CachedBlocks:
    """A snapshot of the blocks after a training step, cached on the executors.

    Each job replays the model updates made since the snapshot. A block lost with its executor is
    recomputed from the last checkpoint by replaying the requests in its lineage.
    """

    def __init__(self, spark: SparkSession, blocks: RDD[Block], n_models: int) -> None:
        self.rdd = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.versions = [0] * n_models
        self._spark = spark
        self._checkpoint = None
        self._n_caches = 0

    def step(self, learners: Sequence[Learner]) -> None:
        """Run one training step for all unfinished models in a single job."""
        partials_rdd = self.rdd.mapPartitions(
            partial(_aggregate_partition, self._orders(learners))
        )
        depth = max(1, ceil(log2(partials_rdd.getNumPartitions()) / log2(FAN_IN)))
        for model_id, total in partials_rdd.treeReduce(add_tallies, depth).items():
            learners[model_id].learn(total)

    def catch_up(self, learners: Sequence[Learner], checkpoint: bool = False) -> None:
        """Sync the cache with the unfinished models, periodically checkpointing to shared storage."""
        stale_rdd = self.rdd
        versions = [learner.version for learner in learners]
        if versions == self.versions:
            return
        log.info("The models are at %s", versions)
        self.rdd = stale_rdd.map(partial(_apply_requests, self._orders(learners)))
        self.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self.versions = versions
        self._n_caches += 1
        if checkpoint or self._n_caches >= CACHES_PER_CHECKPOINT:
            new_checkpoint = checkpoint_rdd(self._spark, self.rdd)
            self._remove_checkpoint()
            self._checkpoint, self._n_caches = new_checkpoint, 0
        else:
            self.rdd.count()
        stale_rdd.unpersist()

    def close(self) -> None:
        self.rdd.unpersist()
        self._remove_checkpoint()

    def _orders(self, learners: Sequence[Learner]) -> Requests:
        return {
            model_id: learner.order(self.versions[model_id])
            for model_id, learner in enumerate(learners)
            if not learner.is_finished
        }

    def _remove_checkpoint(self) -> None:
        if self._checkpoint:
            self._checkpoint.remove()


def _aggregate_partition(orders: Requests, blocks: Iterable[Block]) -> list[Aggregates]:
    return [aggregate_blocks(orders, blocks)]


def _apply_requests(orders: Requests, block: Block) -> Block:
    for model_id, request in orders.items():
        block[model_id].follow(request)
    return [
        worker if model_id in orders else None for model_id, worker in enumerate(block)
    ]
