"""Repair conversations and report the defects found and the edits applied."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, sha2, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from stopwise.llm.conversations.chunks import split_into_chunks, to_single_chunks
from stopwise.llm.conversations.stitching import with_boundary_states
from stopwise.llm.conversations.viterbi import (
    BLANK,
    DUPLICATE,
    EMPTY,
    TRUNCATED,
    EditCosts,
    Viterbi,
)
from stopwise.llm.storage import store
from stopwise.operators.lookup import join_lookup

FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
COUNT_COLUMNS = ("gaps", *FAULT_CODES, "illegal", "cost")
# Allowed transitions between consecutive rows, as pairs of role initials.
_VALID_TRANSITIONS = ("su", "ua", "au")


@dataclass(frozen=True)
class RepairResult:
    """Repaired chunks of single-chunk (`short`) and, if any, multi-chunk (`long`) conversations."""

    short: DataFrame
    long: DataFrame | None

    def turns(self) -> DataFrame:
        """Return each turn's repaired `role` and `text`. `chunk_no` and `position` give the order.

        `edit` is K for a kept row, R for a row with a reassigned role, and I for an inserted row,
        whose `turn` is null.
        """
        chunks = reduce(DataFrame.unionByName, filter(None, [self.short, self.long]))
        exploded = chunks.selectExpr(
            "conv_id", "chunk_no", "posexplode(repaired) AS (position, row)"
        )
        return exploded.select("conv_id", "chunk_no", "position", "row.*")

    def report(self) -> DataFrame:
        """Return each conversation's defect counts, edit `cost`, `audit` trail and new digest.

        `gaps` counts skipped turn numbers and `illegal` counts invalid role transitions.
        `repaired_sha256` is computed over the `role:text` lines. Partial digests cannot be merged,
        so all chunks of a long conversation are streamed through a single task.
        """
        digest = sha2("lines", 256).alias("repaired_sha256")
        report = _summarize_chunks(self.short).select(
            "conv_id", *COUNT_COLUMNS, "audit", digest
        )
        if self.long is None:
            return report
        summaries = _summarize_chunks(self.long).repartition("conv_id")
        schema = to_arrow_schema(report.schema)
        merged = summaries.sortWithinPartitions("conv_id", "chunk_no").mapInArrow(
            lambda batches: _merge_summaries(batches, schema), report.schema
        )
        return report.unionByName(merged)


def repair_conversations(
    turns: DataFrame, prices: EditCosts = EditCosts(), chunk_rows: int = 256
) -> RepairResult:
    """Edit rows (`conv_id`, `turn`, `role`, `text`) so that user and assistant turns alternate.

    A repaired conversation is either empty or ends with the assistant, and may start with a system
    row. Roles are identified by their initials. A row without visible text is blank, and a row that
    repeats an earlier role and text is a duplicate; both are always deleted. Any other row that
    does not end in `.`, `!` or `?` is truncated. Ties between equal-cost repairs are broken by the
    lexicographically smallest audit trail (the edits' initials).

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, rows with a null `conv_id` are dropped, and a repeated row counts as a duplicate. Texts
    are kept in full, other columns are ignored, and empty input produces empty output. Results do
    not depend on `chunk_rows`.
    """
    string_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    df = turns.selectExpr("conv_id", "bigint(turn) AS turn", *string_exprs).dropna(
        subset="conv_id"
    )
    sizes = df.groupBy("conv_id").agg(count("*").alias("n_rows"))
    sizes = store(sizes.where(col("n_rows") > chunk_rows), "long-conversations").rows
    long_df = None
    if not sizes.isEmpty():
        joined = join_lookup(df, sizes, ["conv_id"], spread_by="turn")
        chunks = split_into_chunks(joined.where("n_rows IS NOT NULL"), chunk_rows)
        df = joined.where("n_rows IS NULL")
        long_df = _apply_edits(with_boundary_states(chunks, prices), prices)
    boundary_columns = {"costs": lit(list(Viterbi(prices).at_end)), "state": lit(EMPTY)}
    return RepairResult(
        _apply_edits(to_single_chunks(df).withColumns(boundary_columns), prices),
        long_df,
    )


def _apply_edits(chunks: DataFrame, prices: EditCosts) -> DataFrame:
    """Decode each chunk's edits from its symbols and boundary values and apply them to its rows."""
    schema_ddl = (
        "audit string, cost long, kept array<struct<edit string, role string, row int>>"
    )
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def plan_edits_udf(chunk_structs: pa.Array) -> pa.Array:
        viterbi = Viterbi(prices)
        return pa.array(
            [_plan_edits(viterbi, **chunk) for chunk in chunk_structs.to_pylist()],
            arrow_type,
        )

    repaired_expr = """transform(kept, step -> struct(
        get(rows, step.row).turn AS turn,
        step.edit AS edit,
        coalesce(step.role, get(rows, step.row).role) AS role,
        coalesce(get(rows, step.row).text, '') AS text))"""
    planned = chunks.withColumn(
        "plan", plan_edits_udf(struct("symbols", "state", "costs", "is_last"))
    )
    planned = planned.select("conv_id", "chunk_no", "rows", "symbols", "plan.*")
    return planned.withColumn("repaired", expr(repaired_expr))


def _plan_edits(
    viterbi: Viterbi, symbols: list[str], state: int, costs: list[int], is_last: bool
) -> tuple[str, int, list[tuple]]:
    edits = viterbi.trace(symbols, state, tuple(costs), is_last)
    row_indices = iter(range(len(symbols)))
    steps = [
        (e.initial, e.role, None if e.initial == "I" else next(row_indices))
        for e in edits
    ]
    audit = "".join(edit.initial for edit in edits)
    cost = sum(edit.cost for edit in edits)
    return audit, cost, [step for step in steps if step[0] != "D"]


def _summarize_chunks(chunks: DataFrame) -> DataFrame:
    """Compute a partial report per chunk, with the boundary roles and turns needed for merging."""

    def count_symbols(condition: str, name: str) -> Column:
        return expr(
            f"bigint(size(filter(symbols, (symbol, at) -> {condition}))) AS {name}"
        )

    distinct_turns = expr("array_distinct(array_compact(rows.turn))")
    transition_expr = "left(symbols[at - 1], 1) || left(symbol, 1)"
    return chunks.withColumn("turns", distinct_turns).select(
        "conv_id",
        "chunk_no",
        expr(
            "coalesce(array_max(turns) - array_min(turns) + 1 - size(turns), 0) AS gaps"
        ),
        *(
            count_symbols(f"right(symbol, 1) = '{code}'", name)
            for name, code in FAULT_CODES.items()
        ),
        count_symbols(
            f"IF(at = 0, false, {transition_expr} NOT IN {_VALID_TRANSITIONS})",
            "illegal",
        ),
        "cost",
        "audit",
        expr(
            r"array_join(transform(repaired, row -> row.role || ':' || row.text), '\n') lines"
        ),
        expr("left(symbols[0], 1) || left(element_at(symbols, -1), 1) AS outer_roles"),
        expr("array_compact(array(array_min(turns), array_max(turns))) AS outer_turns"),
    )


def _merge_summaries(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for conv_id, chunks in groupby(rows, itemgetter("conv_id")):
        totals = dict.fromkeys(COUNT_COLUMNS, 0)
        audits = []
        digest = sha256()
        last_role, last_turn, separator = None, None, ""
        for chunk in chunks:
            for name in COUNT_COLUMNS:
                totals[name] += chunk[name]
            if (
                last_role
                and last_role + chunk["outer_roles"][0] not in _VALID_TRANSITIONS
            ):
                totals["illegal"] += 1
            last_role = chunk["outer_roles"][1]
            if chunk["outer_turns"]:
                if last_turn is not None:
                    totals["gaps"] += max(0, chunk["outer_turns"][0] - last_turn - 1)
                last_turn = chunk["outer_turns"][1]
            if chunk["lines"]:
                digest.update((separator + chunk["lines"]).encode())
                separator = "\n"
            audits.append(chunk["audit"])
        totals.update(
            conv_id=conv_id, audit="".join(audits), repaired_sha256=digest.hexdigest()
        )
        yield pa.RecordBatch.from_pylist([totals], schema)
