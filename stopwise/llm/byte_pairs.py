"""Byte-level BPE that encodes each distinct word of a corpus exactly once.

A word is one match of the split pattern. Each block of texts is dictionary-encoded: it is stored as
its distinct words plus a word index for every position. Only the distinct words are shuffled,
partitioned by hash so they can be deduplicated and encoded. Their token ids are then joined back to
the blocks and assembled by position. A block shuffles each word once, regardless of its frequency.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8, unbase64

from stopwise.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    assign_buckets,
    slice_by_size,
    flatten_list_array,
    unpack_binary,
)
from stopwise.llm.blocks import (
    get_block_bytes,
    map_blocks,
    n_groups,
    iter_numbered_blocks,
    message_offsets,
    select_texts,
)
from stopwise.llm.splitting import SPLIT_PATTERN, character_classes, word_offsets
from stopwise.llm.storage import store, materialize_bucketed
from stopwise.llm.words import hash_strings

# The vocabulary is broadcast to every executor. Published vocabularies are far below this limit.
MAX_VOCABULARY_BYTES = 64 << 20
WORDS_PER_GROUP = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. Token ids are also merge ranks: lower ids are merged first."""

    # `id` and `bytes` of each token.
    table: pa.Table
    ranks: dict[bytes, int]
    pattern: str

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a rank file with one base64-encoded token and its id per line."""
        lines = spark.read.csv(path, "token string, id int", sep=" ", mode="FAILFAST")
        tokens_df = lines.select("id", unbase64("token").alias("bytes"))
        if (
            tokens_df.agg(F.sum(length("bytes") + 8)).first()[0] or 0
        ) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        tokens = tokens_df.toArrow()
        ranks = dict(zip(tokens["bytes"].to_pylist(), tokens["id"].to_pylist()))
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks tokens for single bytes")
        if len(set(ranks.values())) < len(tokens):
            raise ValueError(f"{path} lists a token or an id twice")
        return cls(tokens.combine_chunks(), ranks, pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the token `ids` of each document, without special tokens.

    An empty or null text yields an empty list, and duplicate rows are preserved. Invalid UTF-8
    is read as the Unicode replacement character.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    classes = spark.sparkContext.broadcast(character_classes())
    pretokenize = partial(
        _pretokenize_blocks, vocabulary.pattern, classes, get_block_bytes(spark)
    )
    block_schema = "block long, row long, n_words long, doc_ids binary, sizes binary, content binary"
    blocks = materialize_bucketed(
        texts.mapInArrow(pretokenize, block_schema), "block", "split-texts"
    ).rows
    word_lists = blocks.filter("doc_ids IS NULL")
    layouts = blocks.filter("doc_ids IS NOT NULL")

    group_count = n_groups(
        spark, blocks.agg(F.sum("n_words")).first()[0] or 0, WORDS_PER_GROUP
    )
    ranks = spark.sparkContext.broadcast(vocabulary.ranks)
    id_type = np.min_scalar_type(max(vocabulary.ranks.values()))

    def encode_group(messages: pa.Table) -> pa.Table:
        return _encode_words(messages, ranks.value, id_type)

    message_schema = "block long, first long, sizes binary, content binary"
    word_messages = word_lists.mapInArrow(
        partial(_partition_words, group_count), f"group long, {message_schema}"
    )
    encoded = store(
        word_messages.groupBy("group").applyInArrow(encode_group, message_schema),
        "encoded-words",
    )
    assemble = partial(_assemble_token_ids, id_type)
    return map_blocks(layouts, assemble, "doc_id long, ids array<int>", encoded.rows)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `ids` with `decoded`, the concatenated token bytes. Other columns pass through.

    This is a broadcast hash join of the exploded ids with the table of token bytes. It runs on
    Arrow batches, which preserve token order, so no shuffle is needed to regroup the tokens.
    A null list is treated as empty. A null or unknown id decodes to the replacement character.
    """
    broadcast_table = encoded.sparkSession.sparkContext.broadcast(vocabulary.table)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        table = broadcast_table.value
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for row_slice in slice_by_size(sizes, 1 << 20):
            token_indices = pc.index_in(id_lists[row_slice].flatten(), table["id"])
            data, offsets = unpack_binary(
                table["bytes"].take(token_indices).fill_null("\ufffd".encode())
            )
            texts.append(pack_binary(data, offsets[sizes_to_offsets(sizes[row_slice])]))
        return pa.concat_arrays(texts)

    return encoded.withColumn("decoded", decode_ids("ids")).drop("ids")


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties.

    A heap of candidate merges keeps this O(n log n) for very long words.
    """
    get_rank, size = ranks.get, len(word)
    if (rank := get_rank(word)) is not None:
        return [rank]
    # Linked list indexed by token start: the token's end (0 once merged) and the previous start.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merges = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merges, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merges, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _pretokenize(
    texts: pa.ChunkedArray, pattern: str, classes: np.ndarray
) -> pa.ListArray:
    if pattern != SPLIT_PATTERN:
        matches = map(regex.compile(pattern).findall, texts.to_pylist())
        return pa.array(list(matches), pa.list_(pa.string()))
    data, text_offsets = unpack_binary(texts)
    offsets = word_offsets(data, text_offsets, classes)
    return to_list_array(pack_binary(data, offsets), offsets.searchsorted(text_offsets))


def _pretokenize_blocks(
    pattern: str, classes: Broadcast, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two rows per block: its distinct words, and its layout (the texts as word indices)."""
    for block_id, block in iter_numbered_blocks(batches, size):
        chunks = [
            _pretokenize(block["text"][row_slice], pattern, classes.value)
            for row_slice in slice_by_size(
                np.diff(unpack_binary(block["text"])[1]), 1 << 18
            )
        ]
        doc_words = pa.concat_arrays(chunks)
        dict_encoded = doc_words.flatten().dictionary_encode()
        order = _word_order(dict_encoded)
        word_indices = np.argsort(order)[dict_encoded.indices.to_numpy()]
        word_bytes, byte_offsets = unpack_binary(dict_encoded.dictionary.take(order))
        yield pa.record_batch(
            {
                "block": [block_id, block_id],
                "row": [0, 1],
                "n_words": [len(order), 0],
                "doc_ids": [None, block["doc_id"].to_numpy().tobytes()],
                "sizes": [
                    _to_byte_planes(np.diff(byte_offsets)),
                    _to_byte_planes(np.diff(doc_words.offsets)),
                ],
                "content": [word_bytes.tobytes(), _to_byte_planes(word_indices)],
            }
        )


def _word_order(dict_encoded: pa.DictionaryArray) -> np.ndarray:
    """Order words by hash for partitioning, with the most common first so indices compress well."""
    counts = np.bincount(
        dict_encoded.indices.to_numpy(), minlength=len(dict_encoded.dictionary)
    )
    is_common = np.zeros(len(counts), bool)
    is_common[np.argsort(-counts)[:256]] = True
    hash_order = np.argsort(hash_strings(dict_encoded.dictionary))
    return hash_order[np.argsort(~is_common[hash_order], kind="stable")]


def _partition_words(
    n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for word_list in (row for batch in batches for row in batch.to_pylist()):
        sizes = _from_byte_planes(word_list["sizes"])
        data = np.frombuffer(word_list["content"], np.uint8)
        byte_offsets = sizes_to_offsets(sizes)
        group_ids = assign_buckets(
            hash_strings(pack_binary(data, byte_offsets)), n_groups
        )
        offsets = message_offsets(group_ids)
        yield pa.record_batch(
            {
                "group": group_ids[offsets[:-1]],
                "block": np.full(len(offsets) - 1, word_list["block"]),
                "first": offsets[:-1],
                "sizes": _pack_sizes(sizes, offsets),
                "content": pack_binary(data, byte_offsets[offsets]),
            }
        )


def _encode_words(
    messages: pa.Table, ranks: dict[bytes, int], id_type: np.dtype
) -> pa.Table:
    """Replace the words in each message with their token ids, preserving order."""
    sizes, offsets = _unpack_sizes(messages["sizes"])
    dict_encoded = pack_binary(
        unpack_binary(messages["content"])[0], sizes_to_offsets(sizes)
    ).dictionary_encode()
    ids_per_word = [
        merge_pairs(word, ranks) for word in dict_encoded.dictionary.to_pylist()
    ]
    ids, id_offsets = flatten_list_array(
        pa.array(ids_per_word, pa.list_(pa.int32())).take(dict_encoded.indices)
    )
    return pa.table(
        {
            "block": messages["block"],
            "first": messages["first"],
            "sizes": _pack_sizes(np.diff(id_offsets), offsets),
            "content": pack_binary(ids.astype(id_type), id_offsets[offsets]),
        }
    )


def _assemble_token_ids(
    id_type: np.dtype, block: pa.Table, encoded: pa.Table
) -> pa.Table:
    (layout,), encoded = block.to_pylist(), encoded.sort_by("first")
    token_counts = _unpack_sizes(encoded["sizes"])[0]
    token_ids = unpack_binary(encoded["content"], id_type)[0]
    token_offsets = sizes_to_offsets(token_counts)
    word_indices = _from_byte_planes(layout["content"])
    doc_ids = np.frombuffer(layout["doc_ids"], np.int64)
    n_words = _from_byte_planes(layout["sizes"])
    text_offsets = sizes_to_offsets(n_words)
    tables = []
    for doc_slice in slice_by_size(n_words, 1 << 18):
        indices = word_indices[
            text_offsets[doc_slice.start] : text_offsets[doc_slice.stop]
        ]
        sizes = token_counts[indices]
        ids = token_ids[concat_ranges(token_offsets[indices], sizes)].astype(np.int32)
        ids = to_list_array(
            ids, sizes_to_offsets(sizes)[sizes_to_offsets(n_words[doc_slice])]
        )
        tables.append(pa.table({"doc_id": doc_ids[doc_slice], "ids": ids}))
    return pa.concat_tables(tables)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-stream-split 32-bit integers, least significant bytes first, for better compression."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes(), "<i4"
    )


def _pack_sizes(sizes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack sizes per message. Each is encoded as bytes that sum to it, only the last below 255."""
    byte_offsets = sizes_to_offsets(sizes // 255 + 1)
    data = np.full(byte_offsets[-1], 255, np.uint8)
    data[byte_offsets[1:] - 1] = sizes % 255
    return pack_binary(data, byte_offsets[offsets])


def _unpack_sizes(packed_sizes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binary(packed_sizes)
    last_byte_indices = np.flatnonzero(data < 255)
    return np.diff(
        sizes_to_offsets(data)[last_byte_indices + 1], prepend=0
    ), np.searchsorted(last_byte_indices, offsets)
