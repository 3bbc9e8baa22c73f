"""Split conversations into ordered chunks of bounded size and flag each row's defect.

A chunk has `conv_id`, `chunk_no`, `is_last`, its `rows`, and one symbol per row in `symbols`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    right,
    rpad,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from stopwise.llm.conversations.viterbi import BLANK, DUPLICATE, SOUND, TRUNCATED
from stopwise.llm.storage import drop_materialized, store
from stopwise.operators.windows import OrderedGroups

SORT_COLUMNS = ("turn", "role", "text")
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def to_single_chunks(df: DataFrame) -> DataFrame:
    """Collect each conversation into a single chunk. Use only for short conversations."""
    grouped = df.repartition("conv_id").groupBy("conv_id")
    chunks = grouped.agg(sort_array(collect_list(struct(*SORT_COLUMNS))).alias("rows"))
    chunks = chunks.withColumn("said", expr("arrays_zip(rows.role, rows.text)"))

    def encode_row(row: Column, index: Column) -> Column:
        return _encode_symbol(row, array_position("said", get("said", index)) <= index)

    symbols = transform("rows", encode_row).alias("symbols")
    return chunks.select(
        "conv_id", expr("0L chunk_no"), expr("true is_last"), "rows", symbols
    )


def split_into_chunks(df: DataFrame, chunk_size: int) -> DataFrame:
    """Split conversations of any length into materialized chunks.

    Each input row must carry its conversation's row count in `n_rows`. To handle skew, identical
    rows are aggregated first, and a conversation that is still a hot key is numbered in slices.
    """
    row_counts = df.groupBy("conv_id", "n_rows", *SORT_COLUMNS).count()
    row_counts = store(
        row_counts.withColumn("opening", expr("left(text, 64)")), "distinct-turns"
    )
    sliced = OrderedGroups.of(row_counts.rows, ["conv_id"], ["turn", "role", "opening"])
    numbered = replace(sliced, order=SORT_COLUMNS).sums_before({"first": col("count")})
    row_ranges = store(
        numbered.rows().withColumn("last", expr("first + count - 1")), "placed-turns"
    )
    by_content = row_ranges.rows.groupBy("conv_id", "role", sha2("text", 256))
    first_occurrences = by_content.agg(F.min("first").alias("first"))
    first_occurrences = first_occurrences.selectExpr(
        "conv_id", "first", "first AS original"
    )

    chunk_no_expr = f"explode(sequence(first DIV {chunk_size}, last DIV {chunk_size}))"
    bounds = f"greatest(first, chunk_no * {chunk_size}), least(last, chunk_no * {chunk_size} + {chunk_size - 1})"
    exploded = (
        row_ranges.rows.join(first_occurrences, ["conv_id", "first"], "left")
        .withColumn("chunk_no", expr(chunk_no_expr))
        .repartition("conv_id", "chunk_no")
        .select(
            "*",
            expr(f"explode(sequence({bounds})) AS place"),
            struct(*SORT_COLUMNS).alias("row"),
        )
        .withColumn(
            "symbol", _encode_symbol(col("row"), expr("NOT place <=> original"))
        )
    )
    chunks = exploded.groupBy("conv_id", "chunk_no").agg(
        expr("bool_or(place + 1 = n_rows) AS is_last"),
        expr("sort_array(collect_list(struct(place, row, symbol))) AS placed"),
    )
    columns = (
        "conv_id",
        "chunk_no",
        "is_last",
        "placed.row AS rows",
        "placed.symbol AS symbols",
    )
    materialized = store(chunks.selectExpr(*columns), "conversation-chunks")
    drop_materialized(row_counts, row_ranges)
    return materialized.rows


def _encode_symbol(row: Column, is_duplicate: Column) -> Column:
    """Encode a row as its role's initial followed by the first matching fault code."""
    last_char = right(rtrim(row["text"], lit(_WHITE_SPACE)), lit(1))
    fault_code = when(last_char == "", BLANK).when(is_duplicate, DUPLICATE)
    fault_code = fault_code.when(last_char.isin(".", "!", "?"), SOUND).otherwise(
        TRUNCATED
    )
    return concat(rpad(row["role"], 1, " "), fault_code)
