"""Tokenize and hash a batch of texts without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stopwise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    unpack_binary,
)

# Byte translation tables applied before tokenization.
LOWERCASE_TABLE = bytes(range(256)).lower()
NORMALIZATION_TABLE = LOWERCASE_TABLE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in order as flat arrays."""

    # 64-bit hash of each word.
    hashes: np.ndarray
    # Start and end byte offsets of each word in `data`.
    starts: np.ndarray
    ends: np.ndarray
    # Index of each text's first word.
    offsets: np.ndarray
    # Translated bytes of all texts, padded with eight spaces.
    data: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data, text_offsets = unpack_binary(texts)
    padded = np.frombuffer(data.tobytes().translate(translation) + b" " * 8, np.uint8)
    is_word_byte = (padded != ord(" ")) & (
        padded - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    is_continuation = np.zeros(len(padded), bool)
    is_continuation[1:] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation)
    ends = np.flatnonzero(is_word_byte[:-1] & ~is_continuation[1:]) + 1
    hashes = _compute_fingerprints(padded, starts, ends - starts)
    return Words(hashes, starts, ends, np.searchsorted(starts, text_offsets), padded)


def hash_word_prefixes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and prefix hashes of words with at least `size` bytes (`size` <= 8)."""
    word_indices = np.flatnonzero(words.ends - words.starts >= size)
    return word_indices, mix64(
        uint64_view(words.data)[words.starts[word_indices]] & _LOW_BYTE_MASKS[size]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each whole string."""
    data, offsets = unpack_binary(strings)
    return _compute_fingerprints(
        np.append(data, np.zeros(8, np.uint8)), offsets[:-1], np.diff(offsets)
    )


def uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a strided view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(max(0, len(data) - 7), f"{byte_order}u8", data, strides=(1,))


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    chunks = uint64_view(data)
    hashes = (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    ) * GOLDEN_RATIO_64
    long_words = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_words] - 1) // 8
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    word_idx = np.repeat(long_words, n_tail_chunks)
    tail_chunks = (
        chunks[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - chunk_offsets, 8)]
    )
    tail_chunks = mix64(tail_chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_words] += np.add.reduceat(
        tail_chunks, sizes_to_offsets(n_tail_chunks)[:-1]
    )
    return mix64(hashes)


def gram_hashes(symbols: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """Hash every complete n-gram of the hashed `symbols`, taking its elements `step` apart."""
    n_grams = max(0, len(symbols) - (n - 1) * step)
    hashes = symbols[:n_grams].copy()
    for start in range(step, n * step, step):
        hashes *= GOLDEN_RATIO_64
        hashes += symbols[start : start + n_grams]
    return mix64(hashes)


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return the start index of each window of `size` elements that fits within one text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))
