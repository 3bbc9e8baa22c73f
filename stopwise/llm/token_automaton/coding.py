"""Encode and decode documents with the automaton, without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stopwise.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    rebatch_by_bytes,
    slice_by_size,
    unpack_binary,
)
from stopwise.llm.blocks import get_block_bytes, select_texts
from stopwise.llm.splitting import character_classes, word_offsets
from stopwise.llm.token_automaton.automaton import TokenAutomaton

# Encoding needs about 40 bytes of memory per byte of text, so a batch is only a fraction of a block.
_PARTS_PER_BLOCK = 8
_TOKEN_BATCH_SIZE = 1 << 18


def encode(
    docs: DataFrame, automaton: TokenAutomaton, match_added: bool = True
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each document. No BOS or EOS tokens are inserted.

    Added tokens that appear in a text are encoded as their own ids, unless `match_added` is false.
    An empty or null text has no ids, texts and words are never truncated, and duplicate rows are
    each encoded. Invalid UTF-8 is read as the replacement character. Rows with a null id are
    dropped, as are all other columns. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    added_tokens = automaton.added if match_added else {}
    broadcast_tables = spark.sparkContext.broadcast((automaton, character_classes()))
    batch_bytes = get_block_bytes(spark) // _PARTS_PER_BLOCK

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", batch_bytes):
            ids = _encode_texts(batch["text"], *broadcast_tables.value, added_tokens)
            yield from pa.table({"doc_id": batch["doc_id"], "ids": ids}).to_batches()

    texts_df = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return texts_df.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, automaton: TokenAutomaton) -> DataFrame:
    """Decode the token `ids` into the text column `decoded`. Other columns pass through.

    A null list is treated as empty, and null or unknown ids are skipped. Invalid UTF-8 is decoded
    to replacement characters.
    """
    broadcast_labels = encoded_df.sparkSession.sparkContext.broadcast(automaton.labels)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for batch in slice_by_size(sizes, _TOKEN_BATCH_SIZE):
            ids = id_lists[batch].flatten().fill_null(-1).to_numpy()
            valid_ids = pa.array(
                ids, mask=(ids < 0) | (ids >= len(broadcast_labels.value))
            )
            data, offsets = unpack_binary(
                broadcast_labels.value.take(valid_ids).fill_null(b"")
            )
            texts.append(
                _decode_utf8(pack_binary(data, offsets[sizes_to_offsets(sizes[batch])]))
            )
        return pa.concat_arrays(texts)

    return encoded_df.withColumn("decoded", decode_ids("ids"))


def _encode_texts(
    texts: pa.ChunkedArray,
    automaton: TokenAutomaton,
    char_classes: np.ndarray,
    added_tokens: Mapping[bytes, int],
) -> pa.Array:
    data, text_offsets = unpack_binary(texts)
    starts, ends, added_ids = _find_added_tokens(
        data.tobytes(), text_offsets.tolist(), added_tokens
    ).T
    offsets = word_offsets(
        data, np.concatenate([text_offsets, starts, ends]), char_classes
    )
    first_interior = offsets.searchsorted(starts) + 1
    offsets = np.delete(
        offsets,
        concat_ranges(first_interior, offsets.searchsorted(ends) - first_interior),
    )

    words = pack_binary(data, offsets).dictionary_encode()
    tokens, path_offsets = automaton.paths(*unpack_binary(words.dictionary))
    word_indices = words.indices.to_numpy()
    path_starts = path_offsets[word_indices]
    sizes = np.diff(path_offsets)[word_indices]
    added_indices = offsets.searchsorted(starts)
    path_starts[added_indices], sizes[added_indices] = (
        len(tokens) + np.arange(len(added_indices)),
        1,
    )
    ids = np.append(tokens, added_ids.astype(np.int32))[
        concat_ranges(path_starts, sizes)
    ]
    return to_list_array(
        ids, sizes_to_offsets(sizes)[offsets.searchsorted(text_offsets)]
    )


def _find_added_tokens(
    data: bytes, text_offsets: list[int], added_tokens: Mapping[bytes, int]
) -> np.ndarray:
    """Return the start, end and id of each added token found, using leftmost-longest matching."""
    matches = []
    if any(token in data for token in added_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        )
        for bounds in zip(text_offsets, text_offsets[1:]):
            matches += [
                (*match.span(), added_tokens[match[0]])
                for match in pattern.finditer(data, *bounds)
            ]
    return np.array(matches, np.int64).reshape(-1, 3)


def _decode_utf8(byte_strings: pa.Array) -> pa.Array:
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings.to_pylist()]
        )
