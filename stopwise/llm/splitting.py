"""Pre-tokenization matching the word splits that the public 50k vocabularies were trained with.

This is a vectorized implementation of `SPLIT_PATTERN` over arrays of character classes. Letters and
numbers follow Unicode 16.0, the version that the tokenizer libraries support.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Code points of the letters and numbers added after Unicode 16.0.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


@cache
def character_classes() -> np.ndarray:
    """Return a uint8 lookup table from code point to character class."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    class_table = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    for bounds in (hex_range.split("-") for hex_range in _NEWER_UNICODE_RANGES.split()):
        class_table[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _OTHER
    return class_table


def word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each word in concatenated UTF-8 texts, plus the final end offset."""
    code_points = np.frombuffer(
        f"{data.tobytes().decode()}\0\0".encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_classes = class_table.take(code_points)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[byte_offsets.searchsorted(text_offsets)] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. A plain space becomes part of the word.
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:])
    is_word_start[last_spaces] = True
    is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return byte_offsets[is_word_start[: len(byte_offsets)]]
