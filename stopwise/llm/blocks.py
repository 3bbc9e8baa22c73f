"""Split a corpus into blocks: a few megabytes of whole documents that a task processes at once.

Several operators need a corpus-wide lookup for every word or n-gram of every text. Each block looks
up its distinct keys only once, which also reduces skew from hot keys, and the results are joined
back to the block. Materialized blocks are bucketed, so the texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import StructType

from stopwise.llm.arrays import rebatch_by_bytes, run_start_mask, run_offsets
from stopwise.llm.storage import MaterializedTable, materialize_bucketed
from stopwise.session import parallelism

BLOCK_BYTES_OPTION = "spark.stopwise.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 8 << 20
# Maximum values per message: one shuffle row packing values with the same source and destination.
MAX_MESSAGE_VALUES = 1024


@dataclass(frozen=True)
class Blocks(MaterializedTable):
    """Materialized texts with their `block` id and `row` index within it, in `doc_id` order."""

    n_bytes: int


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, dropping null ids and filling null texts."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.select(
        col("doc_id").cast("long").alias("doc_id"), text, *extra_cols
    )


def get_block_bytes(spark: SparkSession) -> int:
    """Return the target block size in bytes. It affects task memory use but not results."""
    return int(spark.conf.get(BLOCK_BYTES_OPTION, str(DEFAULT_BLOCK_BYTES)))


def n_groups(spark: SparkSession, total: int, group_size: int) -> int:
    """Return the number of groups needed for a target `group_size`, with at least one per task."""
    return max(parallelism(spark), -(-total // max(1, group_size)))


def iter_numbered_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Split a partition into `(block_id, block)` pairs. Ids are stable only once materialized."""
    return enumerate(
        rebatch_by_bytes(batches, "text", block_bytes),
        TaskContext.get().partitionId() << 32,
    )


def store_blocks(texts: DataFrame) -> Blocks:
    """Split the output of `select_texts` into blocks and materialize them."""
    block_bytes = get_block_bytes(texts.sparkSession)

    def assign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_numbered_blocks(batches, block_bytes):
            block = block.sort_by("doc_id").append_column(
                "row", pa.array(np.arange(len(block)))
            )
            yield from block.append_column(
                "block", [np.full(len(block), block_id)]
            ).to_batches()

    schema = StructType(list(texts.schema)).add("row", "long").add("block", "long")
    blocks = texts.mapInArrow(assign_blocks, schema).withColumn(
        "n_bytes", octet_length("text")
    )
    materialized = materialize_bucketed(blocks, "block", "blocks")
    return Blocks(
        materialized.rows,
        materialized.folder,
        materialized.rows.agg(F.sum("n_bytes")).first()[0] or 0,
    )


def map_blocks(
    blocks: DataFrame,
    func: Callable[..., pa.Table],
    schema: StructType | str,
    lookup_results: DataFrame | None = None,
) -> DataFrame:
    """Apply `func` to each block, sorted by `row` and cogrouped with `lookup_results` if given."""

    def apply_grouped(block: pa.Table) -> pa.Table:
        return func(block.sort_by("row"))

    def apply_cogrouped(block: pa.Table, block_results: pa.Table) -> pa.Table:
        return func(block.sort_by("row"), block_results)

    if lookup_results is None:
        return blocks.groupBy("block").applyInArrow(apply_grouped, schema)
    return (
        blocks.groupBy("block")
        .cogroup(lookup_results.groupBy("block"))
        .applyInArrow(apply_cogrouped, schema)
    )


def repeat_block_id(block: pa.Table, n_rows: int) -> np.ndarray:
    """Return an array with the block's id repeated `n_rows` times."""
    return np.full(n_rows, block["block"][0].as_py())


def message_offsets(destinations: np.ndarray) -> np.ndarray:
    """Return the offsets that split values, sorted by destination, into messages."""
    is_message_start = run_start_mask(destinations)
    is_message_start[::MAX_MESSAGE_VALUES] = True
    return run_offsets(is_message_start)
