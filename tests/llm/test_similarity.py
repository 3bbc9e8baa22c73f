import random
from itertools import combinations

import pytest

from stopwise.llm import jobs, similarity
from stopwise.llm.components import connected_components
from stopwise.llm.similarity import (
    JaccardConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from stopwise.sources.inputs import read_table
from stopwise.sources.literals import create_literal_df
from tests.llm.corpus import (
    TextGenerator,
    documents,
    lower_ascii,
    make_repetitive_documents,
    split_words,
)


def find_connected_components(nodes, edges):
    component = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component[src], component[dst]))
        if low != high:
            component = {
                node: low if root == high else root for node, root in component.items()
            }
    return component


def shingles(text, n=5):
    words = tuple(split_words(lower_ascii(text)))
    return frozenset(words[i : i + n] for i in range(max(1, len(words) - n + 1))) - {()}


def brute_force_near_duplicates(rows, threshold_pct=75, n=5):
    shingle_sets = [(doc_id, shingles(text, n)) for doc_id, text in rows]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if a and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    component = find_connected_components(dict(shingle_sets), edges)
    return sorted(
        (doc_id, len(shingle_set), component[doc_id])
        for doc_id, shingle_set in shingle_sets
    )


def make_near_duplicate_documents():
    """Build a corpus with similarity chains, borderline pairs, short texts and a large cluster."""
    generator = TextGenerator(5)
    words = [f"w{i}" for i in range(400)]
    base = generator.text(80)
    texts = [" ".join(words[start : start + 74]) for start in range(0, 200, 10)]
    texts += [" ".join(words[300 : 300 + size]) for size in (44, 34, 26)]
    texts += ["Two Words", "two\twords", "two words more", "É a", "é a"]
    texts += [
        generator.edited(base, generator.random.randint(1, 4)) for _ in range(150)
    ]
    generator.random.shuffle(texts)
    return [*make_repetitive_documents(), *enumerate(texts)]


def test_groups_match_brute_force(spark, small_blocks, as_if_large, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_ENTRY", 1)
    monkeypatch.setattr(similarity, "CELL_SIZE", 7)
    rows = make_near_duplicate_documents()
    assert sorted(
        find_near_duplicate_groups(documents(spark, rows)).collect()
    ) == brute_force_near_duplicates(rows)


def test_shared_paragraphs_produce_few_candidate_pairs(spark, monkeypatch):
    generator = TextGenerator(12)
    pair_counts = []
    original_verify = similarity._verified
    paragraphs = [generator.text(50) for _ in range(24)]
    rows = [
        (doc_id, " ".join(generator.random.sample(paragraphs, 6)))
        for doc_id in range(400)
    ]

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    shingle_sets = [shingles(text) for _, text in rows]
    n_edges = sum(
        4 * len(a & b) >= 3 * len(a | b) for a, b in combinations(set(shingle_sets), 2)
    )
    assert find_similar_pairs(documents(spark, rows)).pairs.count() == n_edges
    assert sum(pair_counts) < len(rows) / 2


def test_custom_threshold_and_shingle_size(spark):
    rows = make_near_duplicate_documents()
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), JaccardConfig(90, 2, n_orders=1)
    )
    assert sorted(groups_df.collect()) == brute_force_near_duplicates(rows, 90, 2)


def test_returns_all_similar_pairs_of_distinct_texts(spark):
    rows = sorted(make_near_duplicate_documents(), key=lambda row: -row[0])
    canonical = {shingles(text): doc_id for doc_id, text in rows if shingles(text)}
    pairs_df, duplicates_df = find_similar_pairs(documents(spark, rows))
    assert sorted(pairs_df.collect()) == sorted(
        (
            max(canonical[a], canonical[b]),
            min(canonical[a], canonical[b]),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(canonical, 2)
        if 7 * len(a & b) >= 3 * (len(a) + len(b))
    )
    id_pairs = {
        (doc_id, canonical.get(shingles(text), doc_id)) for doc_id, text in rows
    }
    assert set(duplicates_df.collect()) == {
        pair for pair in id_pairs if pair[0] != pair[1]
    }


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = similarity._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    generator = TextGenerator(8)
    base = generator.text(200)
    rows = [(doc_id, generator.edited(base, 1)) for doc_id in range(1500)]
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(pair_counts) < 2 * len(rows)


def test_connected_components_of_long_paths(spark):
    nodes = random.Random(2).sample(range(1000), 60)
    edges = [pair for pair in zip(nodes, nodes[1:]) if pair[0] != nodes[40]] + [
        (5000, 5000)
    ]
    components_df = connected_components(
        create_literal_df(spark, "a long, b long", edges * 2)
    ).rows
    expected = find_connected_components([*nodes, 5000], edges)
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None), (3, " ")]])
def test_texts_without_words_are_not_grouped(spark, rows):
    assert sorted(
        find_near_duplicate_groups(documents(spark, rows)).collect()
    ) == brute_force_near_duplicates(rows)


def test_job_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert sorted(
        jobs.near_duplicate_report(spark, small_dir).collect()
    ) == brute_force_near_duplicates(rows)
