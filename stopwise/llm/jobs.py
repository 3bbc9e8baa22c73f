"""Jobs that run each operator on a full table in a data directory and return a compact report."""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    conv,
    crc32,
    expr,
    length,
    lit,
    lpad,
    regexp_replace,
    sha2,
    size,
    translate,
    trim,
)

from stopwise.llm.archives.reading import read_archives, resolve_revisits
from stopwise.llm.archives.writing import PAGE_ID_FIELD, write_archives
from stopwise.llm.arrays import flatten_list_array
from stopwise.llm.byte_pairs import Vocabulary, decode, encode
from stopwise.llm.conversations.repair import repair_conversations
from stopwise.llm.decontamination import find_contamination
from stopwise.llm.hard_negatives import MiningSettings, mine_hard_negatives
from stopwise.llm.language_model import score_texts
from stopwise.llm.licenses import scan_licenses
from stopwise.llm.neighbours.graph import build_graph
from stopwise.llm.neighbours.search import calibrated_neighbours
from stopwise.llm.resampling import classify_quality
from stopwise.llm.similarity import find_near_duplicate_groups
from stopwise.llm.suffix_array import remove_repeated_bytes
from stopwise.llm.suffix_trees import remove_repeated_passages
from stopwise.llm.token_automaton import coding
from stopwise.llm.token_automaton.automaton import TokenAutomaton
from stopwise.sources.inputs import read_table
from stopwise.sources.scratch import resolve_output_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with payload deduplication, then read them back and report on each page."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(
        pages, f"{resolve_output_folder(spark, output_dir)}/archives"
    )
    records = read_archives(archives).select(
        "headers",
        col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("size"),
        F.sha1("payload").alias("sha1"),
    )
    return resolve_revisits(records, "page_id", "size", "sha1").select(
        "page_id",
        col("original.size").alias("payload_bytes"),
        _base32(col("original.sha1")).alias("payload_digest"),
        "record_type",
        expr("IF(record_type = 'revisit', original.page_id, NULL) AS refers_to"),
    )


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report removed and retained content per document."""
    deduped = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    result = score_texts(read_table(spark, data_dir, "documents"), held_out)
    train_tokens = lit(result.train_tokens).cast("long").alias("train_tokens")
    return result.scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weights, learned from `labels`, and keep/drop decision."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(docs, read_table(spark, data_dir, "labels"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report removed and retained content per document."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    # Collapse whitespace runs. The pattern skips single spaces, which need no replacement.
    normalized = trim(
        regexp_replace("text", r"[ \x09-\x0D](?:[ \x09-\x0D]+|(?<! ))", " ")
    )
    return deduped.select(
        "doc_id", "n_words", _n_removed(), sha2(normalized, 256).alias("kept_sha256")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's confirmed licenses, best-matching notice and unconfirmed count."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id",
        "nullif(array_join(array_sort(filter(notices, n -> n.confirmed).license), ' AND '), '')"
        " AS license",
        "get(notices, 0).size_reduction AS size_reduction",
        "array_join(get(notices, 0).differences, ' ') AS differences",
        "size(filter(notices, n -> NOT n.confirmed)) AS n_unconfirmed",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard threshold of 0.75 on 5-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain an exact or near-exact match of a `benchmark` item."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = read_vocabulary(spark, tokenizer_dir)
    encoded = encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "*",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
    )
    decoded = decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100, beam: int = 256
) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of `query_every`.

    The beam width starts at `beam` and increases until the measured recall is safely above 0.9.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return calibrated_neighbours(
        build_graph(embeddings), embeddings, queries, beam=beam
    )


def hard_negative_triples(
    spark: SparkSession,
    data_dir: str,
    anchor_every: int = 100,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine positives and hard negatives for embeddings whose id is a multiple of `anchor_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0, settings)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make roles alternate."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns()


def automaton_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the token automaton and return digests of both."""
    automaton = TokenAutomaton.read(
        spark, _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    )

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(id_lists)
        buffers = (
            ids[start:end].astype("<u4") for start, end in zip(offsets, offsets[1:])
        )
        return pa.array([sha256(buffer).hexdigest() for buffer in buffers], pa.string())

    encoded = coding.encode(read_table(spark, data_dir, "documents"), automaton)
    return coding.decode(encoded, automaton).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the 50k byte-level vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Vocabulary.read(spark, _tokenizer_path(tokenizer_dir, RANK_FILE))


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def _n_removed() -> Column:
    return expr(
        "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
    )


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every 10 hex digits to 8 characters."""
    chunks = (
        lpad(conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(concat(*chunks), *alphabets)
