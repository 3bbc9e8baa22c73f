"""SparkSession setup, temporary config overrides and concurrent execution of Spark actions."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down planning noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages. The default of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # No session adds its own jars, and compiling against a per-session class loader is slow.
    "spark.sql.artifact.isolation.enabled": "false",
    # Use a shuffled hash join, avoiding a sort, for lookups too large to broadcast whose
    # partitions fit within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
MAX_CONCURRENT_ACTIONS = 8
# Number of rows, at a few hundred bytes each, that one task can sort without spilling.
SORTED_ROWS_OPTION = "spark.stopwise.sortedRowsPerTask"
DEFAULT_SORTED_ROWS = 500_000

# Stack of values to restore per session and option. Threads may exit their overrides in any order.
_previous_option_values: dict[tuple[SparkSession, str], list[str]] = defaultdict(list)
_options_lock = threading.Lock()


def build_session(
    app_name: str = "stopwise",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def count_sort_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if needed to sort `n_rows` without spilling."""
    rows_per_task = int(spark.conf.get(SORTED_ROWS_OPTION, str(DEFAULT_SORTED_ROWS)))
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // rows_per_task)
    )


def barrier_slots(spark: SparkSession) -> int:
    """Return the number of tasks guaranteed to run concurrently, or 0 under dynamic allocation."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 0
    jvm_context = spark.sparkContext._jsc.sc()
    return jvm_context.maxNumConcurrentTasks(
        jvm_context.resourceProfileManager().defaultResourceProfile()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete each action's shuffle files as soon as the action completes."""
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def disable_adaptive_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable adaptive query execution for iterative jobs that balance their own load.

    Otherwise the driver would replan each iteration after every shuffle and retain those plans.
    """
    return _override_conf(spark, "spark.sql.adaptive.enabled", "false")


def allow_partial_key_copartitioning(
    spark: SparkSession,
) -> AbstractContextManager[None]:
    """Let joins skip the shuffle when inputs are already partitioned by a subset of the join keys."""
    return _override_conf(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def limit_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily cap the shuffle partition count to avoid empty partitions on small workloads."""
    name = "spark.sql.shuffle.partitions"
    return _override_conf(
        spark, name, str(min(int(spark.conf.get(name)), max_partitions))
    )


def size_shuffle_for_sort(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily use enough shuffle partitions to sort `n_rows` rows without spilling."""
    return _override_conf(
        spark, "spark.sql.shuffle.partitions", str(count_sort_partitions(spark, n_rows))
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _options_lock:
        _previous_option_values[spark, name].append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _options_lock:
            spark.conf.set(name, _previous_option_values[spark, name].pop())
