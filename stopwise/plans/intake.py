"""Dump ingestion jobs: validation, gap flags, outlier removal and the time-based split."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopwise.quality import loops
from stopwise.quality.cleaning import cleaning_report, drop_outliers
from stopwise.quality.validation import (
    InspectedRecords,
    require_valid,
    validation_report,
    with_verdict,
)
from stopwise.settings import MAX_TRAVEL_SEC, TEST_CUTOFF, VALIDATION_CUTOFF
from stopwise.sources.inputs import read_raw_traversals, read_traversals
from stopwise.sources.scratch import resolve_output_folder
from stopwise.sources.tables import publish


def ingest_tracking_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a dump and route each record to the accepted or the quarantine table.

    Returns the union of both tables, with each row's timing validation result in `verdict`.
    """
    validated = with_verdict(read_traversals(spark, data_dir))
    tables = InspectedRecords(
        spark, f"{resolve_output_folder(spark, output_dir)}/dump", validated.schema
    )
    tables.replace(validated)
    return tables.read()


def validate_tracking_dump(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report a dump's timing rule violation counts and summary statistics.

    With `strict`, an invalid dump raises an error that lists the violated rules.
    """
    report = validation_report(read_traversals(spark, data_dir))
    if strict:
        require_valid(report)
    return report


def loop_gap_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each raw record with its loop's size and whether the loop skips a stop."""
    records = read_raw_traversals(spark, data_dir)
    return loops.with_loop_columns(records, loops.loop_shapes(records)).select(
        "row_id", "no_do", "stop_sequence", "is_gap_suspected", "loop_n_segments"
    )


def outlier_removal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_sec: int = MAX_TRAVEL_SEC,
) -> DataFrame:
    """Write the records with a travel time of at most `max_sec` and report the number dropped."""
    records = read_raw_traversals(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/without_outliers"
    return cleaning_report(
        records, publish(drop_outliers(records, max_sec), path), max_sec
    )


def loop_time_split(
    spark: SparkSession,
    data_dir: str,
    validation_cut: date = VALIDATION_CUTOFF,
    test_cut: date = TEST_CUTOFF,
) -> DataFrame:
    """Assign each clean row a split and a fold by loop start time, keeping loops intact."""
    loop_start = col("loop_start")
    return loops.clean_loop_rows(read_traversals(spark, data_dir)).select(
        "row_id",
        "no_do",
        loop_start,
        loops.assign_split(loop_start, test_cut).alias("split"),
        loops.assign_fold(loop_start, validation_cut, test_cut).alias("fold"),
        loops.is_complete_loop().alias("is_sequence_ready"),
    )


def split_summary(
    spark: SparkSession, data_dir: str, test_cut: date = TEST_CUTOFF
) -> DataFrame:
    """Report row counts, loop counts and date ranges per split, and the train/test loop overlap."""
    df = loops.clean_loop_rows(read_traversals(spark, data_dir))
    split = loops.assign_split(col("loop_start"), test_cut)
    return loops.audit_split(df.withColumn("split", split))
