"""The driver-side training loop."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark import RDD
from pyspark.sql import SparkSession

from stopwise.models.lockstep.gang import train_in_barrier_stage, max_gang_tasks
from stopwise.models.lockstep.passes import CachedBlocks
from stopwise.models.lockstep.roles import Block, Learner

# These settings only control how the work is divided. They do not affect the trained models.
MAX_TASK_BYTES = 256 << 20
# A barrier stage reads its blocks once rather than on every step, which justifies larger tasks.
MAX_GANG_LOAD = 2
STEPS_PER_CACHE = 8
MAX_FAILED_GANGS = 3


def choose_task_count(spark: SparkSession, n_bytes: int, worthwhile: int) -> int:
    """Choose the number of tasks for blocks totaling `n_bytes`.

    Use at least two tasks, and enough to bound per-task memory. Beyond that, use up to `worthwhile`
    tasks (the useful parallelism of a step), capped by the barrier task limit or else the cluster
    size. Tasks may hold up to `MAX_GANG_LOAD` times `MAX_TASK_BYTES` to fit in a barrier stage.
    """
    min_tasks = max(2, -(-n_bytes // MAX_TASK_BYTES))
    barrier_limit = max_gang_tasks(spark)
    if 2 <= barrier_limit < min_tasks <= barrier_limit * MAX_GANG_LOAD:
        return barrier_limit
    available_slots = (
        barrier_limit
        if min_tasks <= barrier_limit
        else spark.sparkContext.defaultParallelism
    )
    return max(min_tasks, min(worthwhile, available_slots))


def train_in_lockstep(
    spark: SparkSession, blocks: RDD[Block], learners: Sequence[Learner]
) -> Sequence[Learner]:
    """Train until all learners are finished and return them. `blocks` must not be empty."""
    n_failed_stages = 0
    with closing(CachedBlocks(spark, blocks, len(learners))) as cached_blocks:
        while True:
            barrier_result = None
            if (
                n_failed_stages < MAX_FAILED_GANGS
                and blocks.getNumPartitions() <= max_gang_tasks(spark)
            ):
                barrier_result = train_in_barrier_stage(spark, cached_blocks, learners)
                n_failed_stages += not barrier_result
            learners = barrier_result or _train_with_jobs(cached_blocks, learners)
            if _all_finished(learners):
                return learners
            cached_blocks.catch_up(learners, checkpoint=bool(barrier_result))


def _train_with_jobs(
    cached_blocks: CachedBlocks, learners: Sequence[Learner]
) -> Sequence[Learner]:
    for _ in range(STEPS_PER_CACHE):
        if not _all_finished(learners):
            cached_blocks.step(learners)
    return learners


def _all_finished(learners: Sequence[Learner]) -> bool:
    return all(learner.is_finished for learner in learners)
