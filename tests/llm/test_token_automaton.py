"""Test the tokenization automaton against a reference BPE merge and the `tokenizers` library."""

import os
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopwise.llm import jobs
from stopwise.llm.arrays import to_list_array, unpack_binary
from stopwise.llm.token_automaton.automaton import TokenAutomaton
from stopwise.llm.token_automaton.coding import decode, encode
from stopwise.sources.inputs import read_table
from stopwise.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_repetitive_documents

AWKWARD = [
    "it's they'LL   don't\n\n\n x \r\n<|endoftext|>  's<|endoftext|><|endoftext|>'s <|endof",
    "text|> a\x1c\x1d b\x85\x85c\xa0  　d᠎​ e﻿ ²³Ⅷ 12345 é ՘'s",
    "z" * 20_001 + " " * 700 + "!?" * 255 + "-" * 333,
    "<|endoftext|>",
]


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def automaton(spark):
    return TokenAutomaton.read(spark, tokenizer_path())


@pytest.fixture
def library():
    return Tokenizer.from_file(tokenizer_path())


def reference_bpe_merge(word, merges):
    parts = [bytes([byte]) for byte in word]
    for pair in merges:
        i = 0
        while i < len(parts) - 1:
            if tuple(parts[i : i + 2]) == pair:
                parts[i : i + 2] = [b"".join(pair)]
            i += 1
    return parts


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_compiled_automaton_accepts_exactly_the_canonical_bpe_sequences(index_pairs):
    tokens, merges = [b"a", b"b"], []
    for indices in index_pairs:
        left, right = (tokens[index % len(tokens)] for index in indices)
        if left + right not in tokens and len(left + right) < 9:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = {
        text: i
        for i, text in enumerate([*(bytes([b]) for b in range(256)), *tokens[2:]])
    }
    compiled = TokenAutomaton.compile(vocab, merges, {})

    words = [
        bytes(word) for size in (1, 2, 5, 8) for word in product(b"ab", repeat=size)
    ]
    words.append(b"aab" * 9 + b"a" * 9)
    actual = to_list_array(*compiled.paths(*unpack_binary(pa.array(words)))).to_pylist()
    assert actual == [
        [vocab[part] for part in reference_bpe_merge(word, merges)] for word in words
    ]
    reachable = [
        token for token in tokens if reference_bpe_merge(token, merges) == [token]
    ]
    for first, second in product(reachable, repeat=2):
        state = compiled.transitions.targets[vocab[first]]
        is_canonical = reference_bpe_merge(first + second, merges) == [first, second]
        assert compiled.transitions.has_arc(state, vocab[second]) == is_canonical


def test_encode_matches_library_and_round_trips(
    spark, small_blocks, automaton, library
):
    random_ids = np.random.default_rng(1).integers(0, 50_256, (300, 100)).tolist()
    unspaced = [library.decode(ids).replace(" ", "") for ids in random_ids]
    rows = [
        *make_repetitive_documents(),
        *enumerate(AWKWARD + unspaced),
        (9, "1 2, " * 100_000),
    ]
    actual = decode(encode(documents(spark, rows), automaton), automaton).collect()
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert sorted(actual) == sorted(
        (doc_id, library.encode(text).ids, text) for doc_id, text in texts
    )


def test_added_tokens_can_be_encoded_as_plain_text(spark, automaton, library):
    library.encode_special_tokens = True
    row = encode(
        documents(spark, [(1, AWKWARD[0])]), automaton, match_added=False
    ).first()
    assert row.ids == library.encode(AWKWARD[0]).ids and 50_256 not in row.ids


def test_decode_matches_library_for_arbitrary_ids(spark, automaton, library):
    id_lists = np.random.default_rng(2).integers(100, 300, (50, 6)).tolist() + [
        [50_256, 10**6, 64]
    ]
    rows = enumerate([*id_lists, None, [], [None, -1, 64]])
    actual = decode(
        create_literal_df(spark, "no int, ids array<int>", rows), automaton
    ).collect()
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in sorted(actual)] == [*expected, "", "", "a"]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS[:2]])
def test_corpora_without_text_produce_no_ids(spark, automaton, texts):
    result_df = decode(
        encode(documents(spark, list(enumerate(texts))), automaton), automaton
    )
    assert sorted(result_df.collect()) == [
        (doc_id, [], "") for doc_id in range(len(texts))
    ]


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        TokenAutomaton.read(spark, tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="out of order"):
        TokenAutomaton.compile({}, [(b"ab", b"c"), (b"a", b"b")], {})


def test_job_reports_digests_without_a_shuffle(spark, small_dir, library):
    expected = []
    for row in read_table(spark, small_dir, "documents").collect():
        ids = library.encode(row.text).ids
        packed = b"".join(token.to_bytes(4, "little") for token in ids)
        digests = (sha256(data).hexdigest() for data in (packed, row.text.encode()))
        expected.append((row.doc_id, len(ids), *digests))
    report_df = jobs.automaton_round_trip(spark, small_dir)
    assert sorted(report_df.collect()) == sorted(expected)
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()
