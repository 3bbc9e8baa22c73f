"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a session, the output of the previous stage, and the data directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve their input columns,
whatever their names. Rows with a null `doc_id` are dropped, null text is treated as empty, text is
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from stopwise.llm.blocks import select_texts
from stopwise.llm.byte_pairs import encode
from stopwise.llm.decontamination import find_contamination
from stopwise.llm.filtering import exclude_and_deduplicate, exclude_documents
from stopwise.llm.jobs import read_vocabulary
from stopwise.llm.resampling import classify_quality
from stopwise.llm.similarity import find_near_duplicate_groups
from stopwise.llm.storage import drop_materialized, store
from stopwise.llm.suffix_trees import remove_repeated_passages
from stopwise.sources.inputs import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that importance resampling classifies as low quality or toxic.

    Rows that share a `doc_id` are kept or dropped together.
    """
    decisions = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, decisions.filter("NOT keep"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the minimum `doc_id`, then the maximum `text`."""
    return exclude_and_deduplicate(
        docs, find_near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word passages that occurred earlier, and drop documents that are removed in full.

    Among duplicate rows, one is treated as the first occurrence.
    """
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    deduped_df = remove_repeated_passages(docs, carry=passthrough_cols)
    passthrough = col("carried")
    columns = {
        name: passthrough[name] if name in passthrough_cols else col(name)
        for name in docs.columns
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(size("removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    remaining_df = deduped_df.filter(
        "NOT exists(removed, span -> span.end - span.start = n_words)"
    )
    return remaining_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str, drop_for_short_items: bool = True
) -> DataFrame:
    """Drop documents that contain a benchmark item, either before or after passage removal.

    Passage removal can leave a fragment that is too short to match but still leaks the item, so the
    original texts are searched as well. Rows that share a `doc_id` are kept or dropped together.
    Items of only a few words can match by chance; disable `drop_for_short_items` for benchmarks
    that contain them.
    """
    all_texts = select_texts(docs).union(
        select_texts(read_table(spark, sf_dir, "documents"))
    )
    matches = find_contamination(all_texts, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(
        docs, matches if drop_for_short_items else matches.filter("NOT is_short")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, the token `ids` and `n_tokens`."""
    return encode(docs, read_vocabulary(spark)).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_text),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        result = store(stage(spark, docs, sf_dir), name)
        drop_materialized(*previous_outputs)
        docs, previous_outputs = result.rows, [result]
    return docs
