"""Filter and deduplicate documents by id while avoiding a full shuffle of the text column."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, struct, to_json, when

from stopwise.llm.blocks import map_blocks, named, store_blocks, select_texts
from stopwise.llm.storage import store
from stopwise.operators.lookup import fits_broadcast
from stopwise.operators.windows import last_n_per_group


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `doc_id` is non-null and not in `rejected`.

    Uses a broadcast anti join if the rejected ids are small enough. Otherwise, each id is routed
    to the materialized blocks that contain its documents.
    """
    rejected_ids = store(rejected.select("doc_id"), "rejected-ids").rows
    if fits_broadcast(rejected_ids):
        filtered = docs.filter("doc_id IS NOT NULL").join(
            broadcast(rejected_ids), "doc_id", "anti"
        )
        return filtered.select(*map(named, docs.columns))

    def filter_block(block: pa.Table, excluded: pa.Table) -> pa.Table:
        return block.filter(pc.invert(pc.is_in(block["doc_id"], excluded["gone"])))

    passthrough = struct(
        isnull("text").alias("text"), *map(named, docs.drop("text").columns)
    )
    blocks = store_blocks(select_texts(docs, passthrough.alias("carried"))).rows
    block_index = blocks.selectExpr("block AS block", "doc_id AS gone").distinct()
    excluded = block_index.join(
        rejected_ids.selectExpr("doc_id AS gone"), "gone", "left_semi"
    )
    columns = {name: col("carried")[name] for name in docs.columns}
    columns["text"] = when(~columns["text"], col("text"))
    filtered = map_blocks(blocks, filter_block, blocks.schema, excluded)
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def exclude_and_deduplicate(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Apply `exclude_documents` and deduplicate by `doc_id`, keeping the text that sorts last.

    Duplicates are detected from the id column alone, and only their rows are shuffled. Ties on
    text are broken by the other columns.
    """
    id_counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = store(
        id_counts.filter("count > 1").select("doc_id"), "repeated-ids"
    ).rows
    if duplicate_ids.isEmpty():
        return exclude_documents(docs, rejected)
    rows = docs.select("doc_id", "text", struct(*map(named, docs.columns)).alias("row"))
    rows = rows.join(
        duplicate_ids.subtract(rejected.select("doc_id")), "doc_id", "left_semi"
    )
    deduped = last_n_per_group(
        rows.withColumn("all", to_json("row")), ["doc_id"], ["text", "all"]
    )
    unique_docs = exclude_documents(
        docs, rejected.select("doc_id").union(duplicate_ids)
    )
    return unique_docs.union(deduped.select("row.*"))
