import os
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm import jobs
from stopwise.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    merge_pairs,
)
from stopwise.sources.inputs import read_table
from stopwise.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_repetitive_documents

AWKWARD = [
    "it's they'LL   don't\n\n\n x \r\n<|endoftext|>  ",
    "a\x1c\x1d b\x1f\x1f\x85\x85c\xa0 \u2028\u3000\u3000d\u180e\u200b e\ufeff ²³Ⅷ 12345 e\u0301",
    "z" * 20_000 + " " * 700 + "!?" * 255,
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.read(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)
    )


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("aelnrstöж", min_size=1, max_size=60))
def test_merges_match_tiktoken(vocabulary, library, word):
    assert merge_pairs(word.encode(), vocabulary.ranks) == library.encode_ordinary(word)


def test_token_ids_match_tiktoken_and_round_trip(
    spark, small_blocks, vocabulary, library
):
    rows = [*make_repetitive_documents(), *enumerate(AWKWARD), (9, "1 2, " * 200_000)]
    encoded_df = encode(documents(spark, rows), vocabulary)
    actual = decode(
        encoded_df.selectExpr("*", "ids AS `position.id`"), vocabulary
    ).collect()
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in texts
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS[:2]])
def test_empty_or_null_texts_produce_no_tokens(spark, vocabulary, texts):
    encoded_df = encode(documents(spark, list(enumerate(texts))), vocabulary)
    actual = decode(encoded_df.selectExpr("*", "size(ids)"), vocabulary).collect()
    assert sorted(actual) == [(doc_id, 0, b"") for doc_id in range(len(texts))]


def test_unknown_ids_decode_to_replacement_characters(spark, vocabulary):
    rows = [(None,), ([],), ([vocabulary.ranks[b"a"], None, 10**6],)]
    actual = decode(
        create_literal_df(spark, "ids array<int>", rows), vocabulary
    ).collect()
    assert sorted(row.decoded for row in actual) == [b"", b"", "a\ufffd\ufffd".encode()]


def test_vocabulary_must_cover_all_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        Vocabulary.read(spark, str(tmp_path / "ranks"))


def test_job_reports_digests_of_ids_and_text(spark, small_dir, library):
    expected = []
    for row in read_table(spark, small_dir, "documents").collect():
        ids = library.encode_ordinary(row.text)
        texts = " ".join(map(str, ids)), row.text
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(jobs.token_round_trip(spark, small_dir).collect()) == sorted(expected)
