"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import threading
from uuid import uuid4

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from stopwise.sources.files import RDDCheckpoint, TemporaryFolder, is_local_path

_run_scratch_folders: dict[str, TemporaryFolder] = {}
_lock = threading.Lock()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopwise-"))
    return sc.getCheckpointDir()


def _get_or_create_run_folder(spark: SparkSession) -> str:
    with _lock:
        root = _get_checkpoint_root(spark)
        if root not in _run_scratch_folders:
            _run_scratch_folders[root] = TemporaryFolder(spark, root, "stopwise")
        return _run_scratch_folders[root].path


def release_scratch() -> None:
    """Delete this run's scratch tables early. Unsaved results become unreadable."""
    with _lock:
        while _run_scratch_folders:
            _run_scratch_folders.popitem()[1].remove()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted when the run ends."""
    return f"{_get_or_create_run_folder(spark)}/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create a scratch folder that an iterative job can delete once it is no longer needed."""
    return TemporaryFolder(spark, _get_or_create_run_folder(spark), prefix)


def is_scratch_local(spark: SparkSession) -> bool:
    """Return whether tasks can open scratch files directly, without going through Spark."""
    return is_local_path(spark, _get_or_create_run_folder(spark))


def checkpoint_rdd(spark: SparkSession, rdd: RDD) -> RDDCheckpoint:
    """Eagerly checkpoint an RDD to the shared folder. Call this before any job uses the RDD."""
    with _lock:
        root = _get_checkpoint_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    return RDDCheckpoint(spark, rdd)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates its lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning and have size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
