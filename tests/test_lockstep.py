"""Tests for gang-scheduled and job-per-step training, using a model with a closed-form result."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD

from stopwise.models.lockstep import gang, passes, training
from stopwise.models.lockstep.gang import MAX_TASKS_OPTION
from stopwise.models.lockstep.training import choose_task_count, train_in_lockstep

VALUES = np.arange(64.0)


def train(spark, n_tasks, step_counts, fail_once_at=None):
    """Train one model per step count and return each model's updates.

    Each step subtracts half of the current mean from all values.
    """

    class HalfMeanLearner:
        def __init__(self, n_steps):
            self.length, self.taken = n_steps, []

        is_finished = property(lambda self: len(self.taken) == self.length)
        version = property(lambda self: len(self.taken))

        def order(self, since):
            return self.taken[since:]

        def learn(self, total):
            self.taken.append(float(total[0] / total[1] / 2))

    class ResidualWorker:
        def __init__(self, values):
            self.values, self.n_taken = values, 0

        def follow(self, updates):
            self.values, self.n_taken = self.values - sum(updates), self.n_taken + len(
                updates
            )
            if fail_once_at and self.n_taken == 2 and not os.path.exists(fail_once_at):
                Path(fail_once_at).touch()
                raise OSError("simulated loss of a task")

        def tally(self, before):
            return np.array([self.values.sum(), len(self.values)])

    blocks_rdd = spark.sparkContext.parallelize(np.split(VALUES, 32), n_tasks)
    workers_rdd = blocks_rdd.map(
        lambda values: [ResidualWorker(values) for _ in step_counts]
    )
    learners = train_in_lockstep(
        spark, workers_rdd, list(map(HalfMeanLearner, step_counts))
    )
    return [learner.taken for learner in learners]


def expected(step_counts):
    return [
        [VALUES.mean() / 2**step for step in range(1, n_steps + 1)]
        for n_steps in step_counts
    ]


@pytest.fixture
def jobs(spark, request):
    """Yield a function that lists the task count per stage for each job the test has started."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", request.node.name)

    def get_task_counts():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_infos = map(
            tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(request.node.name))
        )
        return [
            [
                tracker.getStageInfo(stage_id).numTasks
                for stage_id in sorted(job.stageIds)
            ]
            for job in job_infos
        ]

    yield get_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_gang_scheduling_trains_all_models_in_one_job(spark, jobs):
    assert train(spark, 2, [30, 1, 7]) == expected([30, 1, 7])
    assert jobs() == [[2]]


def test_each_step_is_one_single_stage_job_without_gang_scheduling(
    spark, set_options, jobs
):
    set_options({MAX_TASKS_OPTION: "0"})
    assert train(spark, 4, [5, 2]) == expected([5, 2])
    assert jobs() == [[4]] * 5


def test_many_partial_aggregates_use_tree_reduction(spark, monkeypatch, jobs):
    monkeypatch.setattr(passes, "FAN_IN", 4)
    assert train(spark, 48, [1]) == expected([1])
    assert jobs() == [[48, 12, 3]]


def test_checkpoints_are_infrequent_and_cleaned_up(spark, set_options, monkeypatch):
    set_options({MAX_TASKS_OPTION: "0"})
    monkeypatch.setattr(training, "STEPS_PER_CACHE", 2)
    monkeypatch.setattr(passes, "CACHES_PER_CHECKPOINT", 3)
    checkpointed = []
    original_checkpoint = RDD.checkpoint
    monkeypatch.setattr(
        RDD,
        "checkpoint",
        lambda rdd: (checkpointed.append(rdd), original_checkpoint(rdd)),
    )
    assert train(spark, 2, [14, 3]) == expected([14, 3])
    assert len(checkpointed) == 2
    assert not any(
        os.path.exists(rdd.getCheckpointFile().removeprefix("file:"))
        for rdd in checkpointed
    )


def test_finished_models_are_evicted_from_cache(spark, set_options, monkeypatch):
    set_options({MAX_TASKS_OPTION: "0"})
    monkeypatch.setattr(training, "STEPS_PER_CACHE", 2)
    cache_states = []
    original_catch_up = passes.CachedBlocks.catch_up

    def catch_up_spy(blocks, *args, **kwargs):
        original_catch_up(blocks, *args, **kwargs)
        cache_states.append(
            set(blocks.rdd.map(lambda block: tuple(map(bool, block))).collect())
        )

    monkeypatch.setattr(passes.CachedBlocks, "catch_up", catch_up_spy)
    assert train(spark, 2, [1, 5, 3]) == expected([1, 5, 3])
    assert cache_states == [{(False, True, True)}, {(False, True, False)}]


def test_training_resumes_in_new_gang_stage_after_time_limit(spark, monkeypatch):
    monkeypatch.setattr(gang, "STAGE_SECONDS", 0)
    assert train(spark, 2, [4, 2, 3]) == expected([4, 2, 3])


def test_training_recovers_from_gang_task_failure(spark, tmp_path):
    assert train(spark, 2, [12], fail_once_at=str(tmp_path / "failed")) == expected(
        [12]
    )
    assert (tmp_path / "failed").exists()


def test_training_recovers_from_executor_loss_before_gang_stage_starts(
    spark, monkeypatch
):
    n_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(training, "max_gang_tasks", lambda _: n_tasks)
    assert train(spark, n_tasks, [2]) == expected([2])


def test_task_count_is_at_least_two_and_bounds_task_memory(spark):
    assert choose_task_count(spark, n_bytes=10, worthwhile=0) == 2
    assert (
        choose_task_count(spark, 5000 * training.MAX_TASK_BYTES, worthwhile=10**9)
        == 5000
    )


@pytest.mark.parametrize(
    "slots, loads, n_tasks",
    [(12, 13, 12), (12, 24, 12), (12, 25, 25), (1, 2, 2), (0, 16, 16)],
)
def test_task_count_allows_bounded_overload_to_keep_gang_scheduling(
    spark, monkeypatch, slots, loads, n_tasks
):
    monkeypatch.setattr(training, "max_gang_tasks", lambda _: slots)
    assert (
        choose_task_count(spark, loads * training.MAX_TASK_BYTES, worthwhile=0)
        == n_tasks
    )
