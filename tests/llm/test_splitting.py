"""Test word splitting against its regex, and character classes against tiktoken and tokenizers."""

import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from stopwise.llm.arrays import pack_binary, unpack_binary
from stopwise.llm.splitting import SPLIT_PATTERN, character_classes, word_offsets


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.text("'' \n\xa0\0stlrevmdS1²!é漢🙂", max_size=12), max_size=4))
def test_word_offsets_match_split_pattern(texts):
    data, text_offsets = unpack_binary(pa.array(texts, pa.string()))
    words = pack_binary(
        data, word_offsets(data, text_offsets, character_classes())
    ).to_pylist()
    expected = [word for text in texts for word in regex.findall(SPLIT_PATTERN, text)]
    assert [word.decode() for word in words] == expected


@pytest.mark.parametrize(
    ("members", "example"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")]
)
def test_character_classes_match_libraries_for_all_code_points(members, example):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = character_classes()
    class_chars = "".join(map(chr, np.flatnonzero(classes == classes[ord(example)])))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=members, mergeable_ranks=ranks, special_tokens={}
    )
    assert bytes(encoding.encode_ordinary(all_chars)).decode() == class_chars
    pieces = Split(Regex(f"[^{members}]+"), "removed").pre_tokenize_str(all_chars)
    assert "".join(piece for piece, _ in pieces) == class_chars
