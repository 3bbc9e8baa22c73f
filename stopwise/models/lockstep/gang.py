"""Run many training steps in one barrier stage, whose tasks keep their blocks in memory.

Each task aggregates its own blocks for all models and updates a subset of the models. Spark's
`allGather` takes a second per call, so requests and partial aggregates are exchanged through the
shared scratch directory. If a task fails, the whole stage is aborted, leaving the cached blocks
and the learners unchanged.
"""

from __future__ import annotations

import logging
import os
import pickle
import time
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import count
from typing import Any

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from stopwise.models.lockstep.passes import CachedBlocks
from stopwise.models.lockstep.roles import Block, Learner, add_tallies, aggregate_blocks
from stopwise.session import barrier_slots
from stopwise.sources.scratch import create_scratch_folder, is_scratch_local

log = logging.getLogger(__name__)

# Maximum tasks in a barrier stage, which also caps the partial aggregates a task merges per model.
# Set to 0 to run every step as a separate job.
MAX_TASKS_OPTION = "spark.stopwise.training.maxGangTasks"
DEFAULT_MAX_TASKS = 32
# Tasks return their models after this long, which limits the work lost to an executor failure.
STAGE_SECONDS = 600
# Timeout when waiting for a message from another task.
PATIENCE_SECONDS = 1800

# Busy-wait for this long first, as responses usually arrive before a sleeping process would wake.
_WAKEFUL_SECONDS = 0.01
# Spark error messages for a failed barrier task, or for executors lost before the stage started.
_SETBACKS = ("failed barrier ResultStage", "BarrierJobSlotsNumberCheckFailed")


def max_gang_tasks(spark: SparkSession) -> int:
    """Return the barrier task limit. Requires static executors and a mounted scratch directory."""
    configured_max = int(spark.conf.get(MAX_TASKS_OPTION, str(DEFAULT_MAX_TASKS)))
    return min(configured_max, barrier_slots(spark)) if is_scratch_local(spark) else 0


def train_in_barrier_stage(
    spark: SparkSession, blocks: CachedBlocks, learners: Sequence[Learner]
) -> list[Learner] | None:
    """Run one barrier stage and return the learners, or None if a task failed or had no slot."""
    exchange_dir = create_scratch_folder(spark, "exchange")
    learners_bc = spark.sparkContext.broadcast(
        cloudpickle.dumps(list(zip(learners, blocks.versions)))
    )
    run_task = partial(
        _run_barrier_task,
        learners_bc,
        exchange_dir.mounted_path,
        blocks.rdd.getNumPartitions(),
        STAGE_SECONDS,
    )
    try:
        updated_learners = (
            blocks.rdd.barrier().mapPartitionsWithIndex(run_task).collectAsMap()
        )
    except Py4JJavaError as error:
        if not any(pattern in str(error.java_exception) for pattern in _SETBACKS):
            raise
        log.warning("A training stage failed: %s", error.java_exception)
        return None
    finally:
        learners_bc.destroy()
        exchange_dir.remove()
    return [updated_learners[model_id] for model_id in range(len(learners))]


def _run_barrier_task(
    given: Broadcast,
    folder: str,
    n_tasks: int,
    seconds: float,
    task: int,
    blocks: Iterable[Block],
) -> Iterable[tuple[int, Learner]]:
    """Run steps until no task has any requests left, then return this task's learners."""
    # Freeing a buffer this large makes the allocator retain smaller allocations for reuse.
    np.empty(30 << 20, np.uint8)
    local_learners, versions = {}, {}
    for model_id, entry in list(enumerate(cloudpickle.loads(given.value)))[
        task::n_tasks
    ]:
        local_learners[model_id], versions[model_id] = entry
    blocks, deadline = list(blocks), time.monotonic() + seconds
    peers = active_peers = [(task + offset) % n_tasks for offset in range(1, n_tasks)]
    active_ids = [
        model_id
        for model_id, learner in local_learners.items()
        if not learner.is_finished
    ]
    has_signaled_done = False
    for mailbox in map(partial(_FileMailbox, folder), count()):
        requests = {
            model_id: local_learners[model_id].order(versions[model_id])
            for model_id in active_ids
        }
        if not has_signaled_done:
            mailbox.put(f"orders-{task}", requests)
            has_signaled_done = not requests
        active_peers = [
            peer
            for peer in active_peers
            if _serve_requests(mailbox, peer, task, blocks)
        ]
        if not requests and not active_peers:
            return local_learners.items()
        if requests:
            totals = aggregate_blocks(requests, blocks)
            for peer in peers:
                add_tallies(totals, mailbox.read(f"tallies-{task}-{peer}"))
            for model_id, total in totals.items():
                versions[model_id] = local_learners[model_id].version
                local_learners[model_id].learn(total)
            within_deadline = time.monotonic() < deadline
            active_ids = [
                model_id
                for model_id in active_ids
                if within_deadline and not local_learners[model_id].is_finished
            ]


def _serve_requests(
    mailbox: _FileMailbox, peer: int, task: int, blocks: Sequence[Block]
) -> bool:
    """Respond to a peer's requests. Return False if it has none, meaning it will send no more."""
    requests = mailbox.read(f"orders-{peer}")
    if requests:
        mailbox.put(f"tallies-{peer}-{task}", aggregate_blocks(requests, blocks))
    return bool(requests)


class _FileMailbox:
    """Exchanges one step's messages as files in a directory dedicated to the stage.

    A channel gets a new message only after the previous one was answered. Its file can therefore
    be overwritten, which is cheaper than creating a new one, and renamed with the step number.
    """

    def __init__(self, folder: str, step: int) -> None:
        self._folder, self._step = folder, step

    def put(self, channel: str, message: Any) -> None:
        previous_path = self._path(channel, self._step - 1)
        with open(previous_path, "r+b" if self._step else "wb") as file:
            pickle.dump(message, file, pickle.HIGHEST_PROTOCOL)
        os.rename(previous_path, self._path(channel, self._step))

    def read(self, channel: str) -> Any:
        path = self._path(channel, self._step)
        start_time = time.monotonic()
        while not os.access(path, os.F_OK):
            elapsed = time.monotonic() - start_time
            if elapsed > PATIENCE_SECONDS:
                raise TimeoutError(f"No task has written {path}")
            if elapsed < _WAKEFUL_SECONDS:
                os.sched_yield()
            else:
                time.sleep(min(elapsed / 20, 0.1))
                # Network file systems cache negative lookups until the directory is listed.
                os.listdir(self._folder)
        with open(path, "rb") as file:
            return pickle.load(file)

    def _path(self, channel: str, step: int) -> str:
        return os.path.join(self._folder, f"{channel}.{step}")
