"""Test hard-negative mining against brute-force pairwise scoring."""

from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stopwise.llm import hard_negatives, jobs
from stopwise.llm.hard_negatives import SortedLists, mine_hard_negatives
from stopwise.sources.inputs import read_table
from stopwise.sources.literals import create_literal_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_hard_negatives(rows, anchor_every):
    valid_rows = {
        vec_id: (label, [floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, label, vector)
        and None not in vector
        and all(map(isfinite, vector))
    }
    triples = []
    for anchor, (label, vector) in valid_rows.items():
        if anchor % anchor_every:
            continue
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, row[1]))
            for vec_id, row in valid_rows.items()
        }
        ranked = sorted(
            set(valid_rows) - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [vec_id for vec_id in ranked if valid_rows[vec_id][0] == label][
            :5
        ]:
            pos_score, negatives = scores[positive], [
                vec_id for vec_id in ranked if valid_rows[vec_id][0] != label
            ]
            in_window = [
                vec_id
                for vec_id in negatives
                if 30 * pos_score <= 100 * scores[vec_id] <= 90 * pos_score
            ]
            for rank, negative in enumerate(in_window[:10], 1):
                triples.append(
                    (anchor, positive, rank, negative, pos_score, scores[negative])
                )
    return sorted(triples)


def collect_hard_negatives(spark, rows, anchor_every):
    conflicting_cols = dict.fromkeys(
        ["id", "vector", "scaled", "cell", "rank", "is_anchor"], lit("x")
    )
    df = create_literal_df(spark, EMBEDDING_SCHEMA, rows).withColumns(conflicting_cols)
    return sorted(mine_hard_negatives(df, col("vec_id") % anchor_every == 0).collect())


def test_ties_and_edge_cases_across_shards_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", 200)
    monkeypatch.setattr(hard_negatives, "GROUP_VALUES", 100)
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-4, 5, (600, 4)) / 7).tolist()
    vectors[100:300] = [vectors[7]] * 200
    rows = list(
        zip(range(-50, 550), vectors, rng.choice([0, 0, 0, 1, 2], 600).tolist())
    )
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [0.5],
        [1.0, None],
        [nan, 1.0],
        [inf],
        [-inf],
        [0.1] * 6,
    ]
    rows += [(1000 + 10 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [(2000, [1.0], None), (None, [1.0], 1), (2010, [1.0], 8), (2011, [-1.0], 8)]
    rows += [(2020, [1.0], 9), rows[0], rows[60]]
    expected = brute_force_hard_negatives(rows, 10)
    assert len(expected) > 2000
    assert (
        collect_hard_negatives(spark, [*rows, (2030, [1e30], 1), (0, [9.0], 7)], 10)
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 2)]])
def test_returns_no_triples_without_anchors_or_candidates(spark, rows):
    assert collect_hard_negatives(spark, rows, 10) == []


def test_threshold_terminates_search_early():
    vectors = np.random.default_rng(4).integers(-256, 256, (20_000, 3))
    scored_counts = []

    class SortedListsSpy(SortedLists):
        def scores(self, rows, anchor):
            scored_counts.append(len(rows))
            return super().scores(rows, anchor)

    anchor = np.array([200, 0, -150])
    windows = [(0, 10**9), (20_000, 85_000)]
    actual = SortedListsSpy(vectors).search(anchor, np.ones(20_000, bool), windows, 10)
    scores = vectors @ anchor
    ranked = np.argsort(-scores, kind="stable")
    for (rows, _), (_, high) in zip(actual, windows):
        assert list(rows) == list(ranked[scores[ranked] <= high][:10])
    assert sum(scored_counts) < 2500


def test_search_continues_when_threshold_equals_kth_score():
    sorted_lists = SortedLists(np.ones((100, 2), np.int64))
    ((rows, _),) = sorted_lists.search(
        np.array([1, 1]), np.ones(100, bool), [(0, 9)], 3
    )
    assert list(rows) == [0, 1, 2]


def test_job_matches_brute_force_on_full_table(spark, medium_dir):
    embeddings_df = read_table(spark, medium_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    actual = jobs.hard_negative_triples(spark, medium_dir).collect()
    assert sorted(actual) == brute_force_hard_negatives(embeddings_df.collect(), 100)
