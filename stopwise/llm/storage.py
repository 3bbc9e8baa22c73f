"""Materialize an operator's intermediate results as scratch tables, freeing disk as early as possible.

Tables are written to the shared directory set by `spark.checkpoint.dir`, so losing an executor only
requires recomputing its part of the current step.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from stopwise.session import eager_shuffle_cleanup, parallelism
from stopwise.sources.files import TemporaryFolder
from stopwise.sources.scratch import estimate_size_bytes, create_scratch_folder

# Target number of bytes of a materialized table per task.
_BYTES_PER_TASK = 4 << 20
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Small row groups limit buffer memory for wide rows and keep large files splittable.
    "parquet.block.size": str(16 << 20),
}


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame and the temporary folder that this run created for it."""

    rows: DataFrame
    folder: TemporaryFolder


def drop_materialized(*tables: MaterializedTable) -> None:
    """Delete the files of the given tables, which must not be read afterwards."""
    for table in tables:
        table.folder.remove()


def store(
    rows: DataFrame, purpose: str, like: DataFrame | None = None
) -> MaterializedTable:
    """Materialize a DataFrame as a Parquet scratch table.

    Shuffle partitions are sized for the whole corpus. For a much smaller step, pass as `like` a
    materialized table whose size is proportional to the step's work. The output is then coalesced
    accordingly, which avoids writing one tiny file per shuffle partition.
    """
    spark = rows.sparkSession
    if like is not None:
        n_cores = spark.sparkContext.defaultParallelism
        rows = rows.coalesce(max(n_cores, estimate_size_bytes(like) // _BYTES_PER_TASK))
    folder = create_scratch_folder(spark, purpose)
    path = f"{folder.path}/rows"
    with eager_shuffle_cleanup(spark):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return MaterializedTable(spark.read.schema(rows.schema).parquet(path), folder)


def materialize_bucketed(
    rows: DataFrame, bucket_col: str, purpose: str
) -> MaterializedTable:
    """Materialize a DataFrame bucketed by `bucket_col`, so grouping or joining on it needs no shuffle.

    Each input partition should hold few distinct keys, since a task writes one file for every
    bucket it encounters.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    table_name = f"stopwise_{uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = rows.write.options(**_PARQUET_OPTIONS).bucketBy(
        min(parallelism(spark), max_buckets), bucket_col
    )
    try:
        with eager_shuffle_cleanup(spark):
            writer.saveAsTable(table_name, "parquet", path=f"{folder.path}/rows")
        return MaterializedTable(spark.table(table_name), folder)
    finally:
        # The DataFrame retains the bucketing spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
