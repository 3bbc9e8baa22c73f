"""Tests for scoring with saved tree ensembles, permutation importance and the isolation forest."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from stopwise.evaluation import importance
from stopwise.evaluation.importance import with_permuted_columns
from stopwise.models import trees
from stopwise.models.saved import InvalidModelError
from stopwise.models.trees import NODE_COLUMNS, TreeEnsemble
from stopwise.settings import FEATURES
from tests import brute_force, samples
from tests.compare import assert_same_rows


@pytest.fixture
def nodes():
    return pd.DataFrame(samples.make_random_trees(random.Random(1)))


def collect_predictions(spark, model, features_pdf):
    return [
        row[0]
        for row in spark.createDataFrame(features_pdf).select(model.output()).collect()
    ]


def test_missing_values_and_exact_thresholds_follow_correct_branch(spark, nodes):
    choices = [*nodes.threshold, *[np.nan] * 30]
    features_pdf = pd.DataFrame(
        np.random.default_rng(1).choice(choices, (500, 17)), columns=list(FEATURES)
    )
    actual = collect_predictions(spark, TreeEnsemble(nodes, FEATURES), features_pdf)
    np.testing.assert_allclose(actual, brute_force.predict_trees(nodes, features_pdf))


def test_model_too_large_to_broadcast_is_scored_in_groups(spark, nodes, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 60)
    features_pdf = pd.DataFrame(
        np.random.default_rng(1).uniform(0, 40, (50, 17)), columns=list(FEATURES)
    )
    model_table = TreeEnsemble(nodes, FEATURES).to_table(spark)
    scored_pdf = trees.with_tree_output(
        spark.createDataFrame(features_pdf), model_table, "output"
    ).toPandas()
    np.testing.assert_allclose(
        scored_pdf.output, brute_force.predict_trees(nodes, scored_pdf)
    )


def test_scores_very_deep_tree(spark):
    node_rows = [(0, 3000, -1, -1, "", 0.0, False, -1.0, 0.0)]
    for depth in range(1500):
        node_rows.append(
            (
                0,
                2 * depth,
                2 * depth + 1,
                2 * depth + 2,
                "x",
                depth + 1.0,
                False,
                0.0,
                1.0,
            )
        )
        node_rows.append((0, 2 * depth + 1, -1, -1, "", 0.0, False, float(depth), 0.0))
    model = TreeEnsemble(pd.DataFrame(node_rows, columns=list(NODE_COLUMNS)), ("x",))
    assert collect_predictions(
        spark, model, pd.DataFrame({"x": [0.0, 1499.5, np.nan]})
    ) == [0, 1499, -1]


def test_save_and_load_preserve_feature_order(spark, nodes, tmp_path):
    TreeEnsemble(nodes, FEATURES[::-1]).save(spark, str(tmp_path))
    loaded = TreeEnsemble.load(spark, str(tmp_path))
    assert loaded.features == FEATURES[::-1]
    assert sorted(loaded.nodes.to_numpy().tolist()) == sorted(nodes.to_numpy().tolist())


def test_invalid_models_are_rejected(spark, nodes):
    with pytest.raises(InvalidModelError, match="rainfall"):
        TreeEnsemble(nodes.replace({"feature_name": {"hour": "rainfall"}}), FEATURES)
    with pytest.raises(InvalidModelError, match="lacks nodes"):
        TreeEnsemble(nodes[nodes.node_no != 2], FEATURES).output()
    with pytest.raises(InvalidModelError, match="cycle"):
        TreeEnsemble(nodes.replace({"left_no": {3: 0}}), FEATURES).output()


def test_permutation_uses_each_value_once_and_depends_only_on_seed(spark, as_if_large):
    def permute(n_partitions, seed):
        df = spark.range(2000, numPartitions=n_partitions).selectExpr(
            "id AS row_id", "id AS v"
        )
        return with_permuted_columns(df, ["v"], "other", seed).select(
            "row_id", "other.v"
        )

    permuted_pdf = permute(1, seed=42).toPandas().sort_values("row_id")
    assert sorted(permuted_pdf.v) == list(range(2000))
    assert abs(permuted_pdf.row_id.corr(permuted_pdf.v)) < 0.1
    assert_same_rows(permute(1, seed=42), permute(7, seed=42))
    assert list(permute(1, seed=43).toPandas().sort_values("row_id").v) != list(
        permuted_pdf.v
    )


def test_all_variants_of_a_loop_are_scored_in_one_partition(
    spark, nodes, set_options, monkeypatch
):
    set_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    feature_exprs = (
        f"double(id % {i + 2}) AS {name}" for i, name in enumerate(FEATURES)
    )
    df = spark.range(2000).selectExpr(
        "id AS row_id", "string(id % 200) AS no_do", "60D AS actual_sec", *feature_exprs
    )
    original_evaluate_each = importance.evaluate_each
    loop_partitions = []

    def evaluate_each_spy(scored_df, names):
        loop_partitions.extend(
            scored_df.select("no_do", spark_partition_id()).collect()
        )
        return original_evaluate_each(scored_df, names)

    monkeypatch.setattr(importance, "evaluate_each", evaluate_each_spy)
    importance.permutation_importance(df, TreeEnsemble(nodes, FEATURES).to_table(spark))
    assert len(loop_partitions) == 2000 * (len(FEATURES) + 1)
    assert len(set(loop_partitions)) == 200
    assert len({partition_id for _, partition_id in loop_partitions}) > 1
