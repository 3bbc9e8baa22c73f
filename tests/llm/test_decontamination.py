import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm import decontamination, jobs
from stopwise.llm.decontamination import (
    MatchSettings,
    find_best_match,
    find_contamination,
)
from stopwise.sources.inputs import read_table
from stopwise.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents

ITEM_SCHEMA = "item_id long, text string"


def reference_substring_edit_distance(item, text):
    """Return the minimum substring edit distance and its earliest end offset, using full DP."""
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return min(row), row.index(min(row))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_reference(item, text):
    assert find_best_match(item, text) == reference_substring_edit_distance(item, text)


def test_finds_edited_items_without_false_positives(spark, small_blocks):
    text_gen = TextGenerator(4)
    match_settings = MatchSettings()
    items = [text_gen.text(size) for size in (5, 9, 14, 20, 33, 47, 64, 65, 150)]
    rows, expected = [], set()
    for doc_id in range(540):
        item_id = doc_id % 9
        item = items[doc_id % 9].split()
        limit = match_settings.max_edits(len(item))
        n_edits = (0, limit, limit, limit, limit, limit + 3)[doc_id // 9 % 6]
        padding = (text_gen.text(text_gen.random.choice([0, 40])) for _ in range(2))
        rows.append(
            (doc_id, f" {text_gen.edited(items[item_id], n_edits)} ".join(padding))
        )
        edits, end = reference_substring_edit_distance(item, rows[-1][1].split())
        if edits <= limit:
            expected.add((doc_id, item_id, len(item), edits, end, False))
    benchmark_df = create_literal_df(spark, ITEM_SCHEMA, enumerate(items))
    actual = set(
        find_contamination(
            documents(spark, rows), benchmark_df, shard_bytes=2000
        ).collect()
    )
    assert {match for match in expected if match[3] == 0} <= actual <= expected
    assert len(actual) >= match_settings.target_recall * len(expected)


def test_large_benchmark_returns_same_matches_in_single_scan(spark, small_blocks):
    text_gen = TextGenerator(8)
    rows_read = spark.sparkContext.accumulator(0)
    items = [text_gen.text(size) for size in (6, 12, 12, 128)]
    texts = [
        f"{text_gen.text(150)} {text_gen.edited(items[i % 4], i % 3)}"
        for i in range(60)
    ]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, text_gen.text(9000), text_gen.text(9000)]
        ),
        (0, texts[0]),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = create_literal_df(spark, ITEM_SCHEMA, enumerate(items))

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    joined_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df, shard_bytes=400
    )
    expected = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert len(expected) > 50 and sorted(joined_df.collect()) == expected
    assert rows_read.value == docs_df.count()


def test_collisions_stay_low_and_recall_high_with_many_items(spark, monkeypatch):
    text_gen = TextGenerator(11)
    hit_counts = []
    original_find_by_join = decontamination._find_by_join
    items = [
        " ".join(words)
        for words in np.reshape(text_gen.words(25 * 20_000), (-1, 25)).tolist()
    ]
    contaminated = [
        f"{text_gen.text(60)} {text_gen.edited(item, 5)} {text_gen.text(60)}"
        for item in items[:400]
    ]

    def find_by_join_spy(texts, listed_items, parts, windows):
        block = texts.selectExpr("text", "0L AS block").toArrow()
        item_hashes = np.sort(
            parts.selectExpr("explode(hashes)").toArrow()[0].to_numpy()
        )
        for doc_hashes in (batch["hash"].to_numpy() for batch in windows.hashed(block)):
            hit_counts.append(
                np.sum(
                    item_hashes.searchsorted(doc_hashes, "right")
                    - item_hashes.searchsorted(doc_hashes)
                )
            )
        return original_find_by_join(texts, listed_items, parts, windows)

    monkeypatch.setattr(decontamination, "_find_by_join", find_by_join_spy)
    docs_df = documents(spark, list(enumerate(contaminated)))
    matches_df = find_contamination(
        docs_df, create_literal_df(spark, ITEM_SCHEMA, enumerate(items)), shard_bytes=0
    )
    assert matches_df.filter("doc_id = item_id").count() >= 0.99 * len(contaminated)
    assert 0 < sum(hit_counts) < sum(len(text.split()) for text in contaminated)


@pytest.mark.parametrize("shard_bytes", [0, 4000])
def test_short_items_match_exactly_and_are_flagged(spark, shard_bytes):
    texts = [
        "It is Paris, France.",
        "Paris in France",
        "paris",
        "france 42",
        "one two six four",
    ]
    items_df = create_literal_df(
        spark, ITEM_SCHEMA, enumerate(["Paris France", "42", "one two three four", "?"])
    )
    docs_df = documents(spark, list(enumerate(texts)), 1)
    matches_df = find_contamination(
        docs_df, items_df, MatchSettings(max_edit_rate=0.3), shard_bytes
    )
    assert sorted(matches_df.collect()) == [
        (0, 0, 2, 0, 4, True),
        (3, 1, 1, 0, 2, True),
    ]


def test_edge_case_documents_and_items(spark):
    text_gen = TextGenerator(6)
    item = text_gen.text(20)
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    uppercased = item.encode().upper().decode().replace(" ", ",\n")
    texts = [
        f"{text_gen.text(100_000)} {item}",
        uppercased,
        f"{item} " * 3,
        *halves,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(texts))
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, item),
    ]
    matches_df = find_contamination(
        documents(spark, rows + rows[1:2], 1),
        create_literal_df(spark, ITEM_SCHEMA, items),
    )
    assert matches_df.filter("is_short").collect() == [
        (texts.index("one"), 5, 1, 0, 1, True)
    ]
    assert sorted(matches_df.filter("NOT is_short").collect()) == sorted(
        (doc_id, item_id, 20, 0, end, False)
        for doc_id, end in [(0, 100_020), (1, 20), (1, 20), (2, 20)]
        for item_id in (1, 2)
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_empty_tables(spark, rows, items):
    assert (
        find_contamination(
            documents(spark, rows), create_literal_df(spark, ITEM_SCHEMA, items)
        ).count()
        == 0
    )


def test_job_finds_every_verbatim_item(spark, medium_dir):
    docs, items = (
        read_table(spark, medium_dir, n).collect() for n in ("documents", "benchmark")
    )
    verbatim = {
        (doc.doc_id, item_id)
        for doc in docs
        for item_id, text in items
        if text in doc.text
    }
    actual = jobs.contamination_report(spark, medium_dir).collect()
    assert verbatim and verbatim <= {row[:2] for row in actual if row.edits == 0}
    assert len(actual) <= 1.2 * len(verbatim)
