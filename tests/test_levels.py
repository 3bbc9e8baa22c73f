"""Compare bitset traversal of the upper tree levels against row-by-row traversal."""

import numpy as np
import pandas as pd
import pytest

from stopwise.models import levels, trees
from stopwise.models.trees import NO_CHILD, NODE_COLUMNS, TreeEnsemble
from tests import brute_force

FEATURE_NAMES = ("a", "b", "c")


def make_random_model(depths):
    rng, nodes = np.random.default_rng(3), []
    for tree_no, max_depth in enumerate(depths):
        node_depths = [0]
        for node_no, depth in enumerate(node_depths):
            if depth < max_depth and (
                node_no == len(node_depths) - 1 or rng.random() < 0.7
            ):
                split = (
                    rng.choice(FEATURE_NAMES),
                    float(rng.integers(20)),
                    rng.random() < 0.5,
                )
                nodes.append(
                    (
                        tree_no,
                        node_no,
                        len(node_depths),
                        len(node_depths) + 1,
                        *split,
                        0.0,
                        1.0,
                    )
                )
                node_depths += [depth + 1] * 2
            else:
                leaf = "", 0.0, False, rng.normal(), 0.0
                nodes.append((tree_no, node_no, NO_CHILD, NO_CHILD, *leaf))
    return TreeEnsemble(pd.DataFrame(nodes, columns=list(NODE_COLUMNS)), FEATURE_NAMES)


def make_random_rows(n_rows):
    choices = [*range(20), np.nan, np.inf, -np.inf]
    return pd.DataFrame(
        np.random.default_rng(4).choice(choices, (n_rows, 3)),
        columns=list(FEATURE_NAMES),
    )


@pytest.mark.parametrize("max_places", [1, 64, levels.MAX_PLACES])
@pytest.mark.parametrize("n_rows", [1, 64, 333])
def test_bitset_traversal_matches_brute_force_at_any_depth(
    monkeypatch, max_places, n_rows
):
    monkeypatch.setattr(levels, "MAX_PLACES", max_places)
    monkeypatch.setattr(trees, "MAX_SET_BYTES", 100 << 10)
    model = make_random_model([0, 1, 8, 12, 5, 9])
    features_pdf = make_random_rows(n_rows)
    actual = trees._FlatEnsemble(model).sum_of_leaves(features_pdf.to_numpy().T)
    np.testing.assert_allclose(
        actual, brute_force.predict_trees(model.nodes, features_pdf)
    )


def test_depth_eight_tree_needs_one_lookup_per_row(monkeypatch):
    original_pick, lookup_counts = trees.pick, []
    monkeypatch.setattr(
        trees,
        "pick",
        lambda *args: lookup_counts.append(len(args[1])) or original_pick(*args),
    )
    trees._FlatEnsemble(make_random_model([8] * 5)).sum_of_leaves(
        make_random_rows(100).to_numpy().T
    )
    assert sum(lookup_counts) == 5 * 100
