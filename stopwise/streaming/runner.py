"""Helpers for reading input tables as streams and running checkpointed, resumable queries.

No stream uses a watermark, because records can arrive days late and none may be dropped. The
resulting unbounded state is stored in RocksDB or in tables, never on the heap.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stopwise.sources import files
from stopwise.sources.inputs import table_path
from stopwise.sources.schemas import to_ddl

# Defaults, applied only where the session does not already set them.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_options_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Rate limit and trigger settings for a file stream."""

    # Maximum number of files per micro-batch, regardless of backlog size.
    max_files: int = 1000
    # Trigger interval, such as "1 minute". If unset, the query processes all available files and
    # then stops.
    interval: str | None = None


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    column_types: Mapping[str, str],
    pace: Pace,
) -> DataFrame:
    """Read an input table as a file stream with an explicit schema."""
    reader = spark.readStream.schema(to_ddl(column_types)).option(
        "maxFilesPerTrigger", pace.max_files
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    path = table_path(data_dir, name)
    # The file source requires a folder or a glob, so convert a single file's path to a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    folder: str,
    pace: Pace,
    mode: str = "append",
) -> None:
    """Call `write_batch` with each micro-batch and its label, checkpointing progress in `folder`.

    An interrupted batch is replayed with the same label, which tables use as an idempotency key.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"batch-{batch_id}")
    )
    _run_query(stream_df.sparkSession, writer.outputMode(mode), folder, pace)


def append_stream(
    stream_df: DataFrame, folder: str, name: str, pace: Pace
) -> DataFrame:
    """Append each row exactly once to the Parquet table `<folder>/<name>` and return the table."""
    spark = stream_df.sparkSession
    path = f"{folder}/{name}"
    _run_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        folder,
        pace,
    )
    return spark.read.schema(stream_df.schema).parquet(path)


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch so that it is computed exactly once, as state stores require."""
    batch.persist().count()
    try:
        yield batch
    finally:
        batch.unpersist()


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, pace: Pace
) -> None:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    options = dict(STATE_STORE_OPTIONS)
    sc = spark.sparkContext
    # Each shuffle partition gets its own state store, and the count is fixed by the checkpoint.
    # One per core is enough in local mode, whereas a cluster may scale up later.
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        options["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _apply_default_conf(spark, options):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset options. A query copies the session conf at startup."""
    with _options_lock:
        unset_keys = [key for key in options if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, options[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
