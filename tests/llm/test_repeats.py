"""Test byte-level and passage-level deduplication against a brute-force reference."""

from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm import jobs
from stopwise.llm.anchors import find_anchor_runs
from stopwise.llm.arrays import mix64, sizes_to_offsets, pack_binary, concat_ranges
from stopwise.llm.suffix_array import remove_repeated_bytes, sort_suffixes
from stopwise.llm.suffix_trees import (
    _SuffixForest,
    find_deep_nodes,
    remove_repeated_passages,
)
from stopwise.llm.words import gram_hashes, window_starts
from stopwise.sources.inputs import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_repetitive_documents,
    split_words,
)


def brute_force_remove_repeats(rows, tokenize, window):
    """Yield the document ID, length, removed spans and remaining symbols for each row."""
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        symbols = tokenize(text)
        mask = [False] * len(symbols)
        for start in range(len(symbols) - window + 1):
            if symbols[start : start + window] in seen:
                mask[start : start + window] = [True] * window
            seen.add(symbols[start : start + window])
        runs = [
            list(run)
            for masked, run in groupby(range(len(mask)), mask.__getitem__)
            if masked
        ]
        remaining = [symbol for symbol, masked in zip(symbols, mask) if not masked]
        yield doc_id, len(symbols), [(run[0], run[-1] + 1) for run in runs], remaining


def as_bytes(text):
    return (text or "").encode()


def as_words(text):
    return tuple(split_words(text))


def total_span_length(spans):
    return sum(end - start for start, end in spans)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 2), max_size=200), st.integers(8, 40))
def test_bucket_pointers_sort_and_group_suffixes(values, depth):
    data = bytes(values)
    suffixes, pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(prefixes)
    assert list(pointers[suffixes]) == [prefixes.index(prefix) for prefix in prefixes]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(1, 2)] * 5), max_size=60))
def test_equal_suffixes_share_a_deep_node(labels):
    nodes = find_deep_nodes(mix64(np.array(labels, np.uint64).reshape(-1, 5)))
    assert [labels[node] for node in nodes] == labels
    assert len(set(nodes)) == len(set(labels))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=30), max_size=8))
def test_anchor_filter_has_no_false_negatives(texts):
    symbols = mix64(np.array([symbol for text in texts for symbol in text], np.uint64))
    offsets = sizes_to_offsets(np.array([len(text) for text in texts], np.int64))
    runs = find_anchor_runs(symbols, offsets, 6, lambda chunk: gram_hashes(chunk, 4))
    assert list(concat_ranges(runs.starts, runs.sizes)) == list(
        window_starts(offsets, 6)
    )
    windows = [tuple(symbols[start : start + 6]) for start in window_starts(offsets, 6)]
    counts = runs.spread(runs.tally()[1]).repeat(runs.sizes)
    assert all(count >= windows.count(window) for window, count in zip(windows, counts))


@pytest.mark.parametrize("min_bytes, group_bytes", [(100, 1 << 19), (37, 300)])
def test_repeated_bytes_match_brute_force(spark, small_blocks, min_bytes, group_bytes):
    rows = make_repetitive_documents()
    actual = remove_repeated_bytes(
        documents(spark, rows), min_bytes, group_bytes
    ).collect()
    actual = [(row.doc_id, row.n_bytes, row.removed, list(row.kept)) for row in actual]
    assert sorted(actual) == sorted(
        brute_force_remove_repeats(rows, as_bytes, min_bytes)
    )


@pytest.mark.parametrize("min_words, group_size", [(20, 1 << 15), (7, 40)])
def test_repeated_passages_match_brute_force(
    spark, small_blocks, min_words, group_size
):
    rows = make_repetitive_documents()
    docs = documents(spark, rows)
    actual = remove_repeated_passages(
        docs, min_words, ["removed"], group_size
    ).collect()
    assert {row.carried.removed for row in actual} == {"x"}
    unchanged = {(row.doc_id, row.text) for row in actual if not row.removed}
    assert unchanged <= {(doc_id, text or "") for doc_id, text in rows}
    actual = [
        (row.doc_id, row.n_words, row.removed, split_words(row.text)) for row in actual
    ]
    assert sorted(actual) == sorted(
        brute_force_remove_repeats(rows, as_words, min_words)
    )


@pytest.mark.parametrize("depth", [20, 50])
def test_shuffle_bytes_per_suffix_are_bounded_regardless_of_depth(depth):
    n_suffixes = 1000
    words = mix64(np.arange(n_suffixes + depth - 1, dtype=np.uint64))
    columns = {
        **dict.fromkeys(["block", "doc_id", "start"], [0]),
        "n_suffixes": [n_suffixes],
        "words": pack_binary(words, np.array([0, len(words)])),
        "groups": pack_binary(
            np.zeros(n_suffixes, np.int32), np.array([0, n_suffixes])
        ),
    }
    (batch,) = _SuffixForest(depth, 100).suffixes(0, 1, [pa.record_batch(columns)])
    assert batch.nbytes <= 57 * n_suffixes


def test_prefix_counts_use_bounded_buckets_at_high_cardinality():
    words = mix64(np.arange(50_019, dtype=np.uint64))
    table = pa.table({"words": pack_binary(words, np.array([0, len(words)]))})
    keys, counts = _SuffixForest(20, 10_000).tally_prefixes(8, table)
    assert (
        len(keys) == 128 and (keys[1:] > keys[:-1]).all() and counts.sum() == 4 * 50_000
    )


def test_passage_removal_strips_whitespace_on_one_side(spark):
    rows = [(1, "a b c"), (2, "x\na b c y"), (3, "z\n\na b  c"), (4, "a b c\tw")]
    actual = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == ["a b c", "x\ny", "z", "w"]


@pytest.mark.parametrize("min_words", [5, 13, 20])
def test_passages_differing_by_one_word_are_not_duplicates(spark, min_words):
    words = [f"w{i}" for i in range(min_words)]
    variants = [[*words[:i], "other", *words[i + 1 :]] for i in range(min_words)]
    rows = list(enumerate(" ".join(text) for text in [words, *variants, words]))
    actual = remove_repeated_passages(documents(spark, rows), min_words).collect()
    assert [row.doc_id for row in actual if row.removed] == [min_words + 1]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS[:3]])
def test_removes_nothing_from_corpora_without_words(spark, operator, texts):
    actual = operator(documents(spark, list(enumerate(texts)))).collect()
    assert [row.removed for row in actual] == [[]] * len(texts)


def test_job_reports_match_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert sorted(jobs.repeated_byte_report(spark, small_dir).collect()) == [
        (
            doc_id,
            size,
            total_span_length(spans),
            len(spans),
            sha256(bytes(remaining)).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(
            rows, as_bytes, 100
        )
    ]
    assert sorted(jobs.repeated_passage_report(spark, small_dir).collect()) == [
        (
            doc_id,
            size,
            total_span_length(spans),
            sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(
            rows, as_words, 20
        )
    ]
