"""Jobs that run inference with saved models and evaluate them without retraining.

Each job loads its model from the input folder, or from a training job's release at `model_path`.
A released model includes the encoders and scaler it was trained with.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stopwise.evaluation import importance, scores
from stopwise.evaluation.scores import MODEL_COLUMN, with_actual
from stopwise.features.foresight import as_of_loop_start
from stopwise.features.sequences import as_steps
from stopwise.functions.numeric import log_to_seconds
from stopwise.models.catalog import SequenceModel
from stopwise.models.recurrent.network import RecurrentNetwork
from stopwise.models.recurrent.scoring import predict_steps
from stopwise.models.trees import with_tree_output, with_tree_seconds
from stopwise.plans.baseline import fit_baseline
from stopwise.plans.common import (
    read_complete_loops_and_scaler,
    read_release_features,
    read_ordered_features_and_encoders,
)
from stopwise.quality.loops import common_test_set, is_complete_loop, with_loop_columns
from stopwise.settings import TEST_CUTOFF
from stopwise.sources.inputs import read_table
from stopwise.sources.releases import release_folder
from stopwise.sources.reports import publish_report, publish_reports
from stopwise.sources.scratch import materialize, resolve_output_folder
from stopwise.sources.tables import Table


def saved_tree_scoring(
    spark: SparkSession,
    data_dir: str,
    test_cut: date = TEST_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Score every clean traversal with the saved tree model, in log space and in seconds."""
    release_dir = release_folder(spark, model_path)
    nodes = _read_tree_nodes(spark, data_dir, release_dir)
    features = read_release_features(spark, data_dir, test_cut, release_dir)
    scored = with_tree_output(features, nodes, "pred_log")
    pred_sec = log_to_seconds(col("pred_log"))
    return scored.select(
        "row_id", "no_do", "split", "pred_log", pred_sec.alias("pred_sec")
    )


def saved_sequence_scoring(
    spark: SparkSession,
    data_dir: str,
    test_cut: date = TEST_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Score every traversal of each complete loop with the saved recurrent network."""
    if release_dir := release_folder(spark, model_path):
        model = SequenceModel.load(spark, release_dir)
        features = read_release_features(spark, data_dir, test_cut, release_dir).filter(
            is_complete_loop()
        )
    else:
        network = RecurrentNetwork.from_table(
            read_table(spark, data_dir, "sequence_weights")
        )
        features, scaler = read_complete_loops_and_scaler(
            spark, data_dir, test_cut=test_cut
        )
        model = SequenceModel(scaler, network)
    predictions = predict_steps(model.network, as_steps(features, model.scaler))
    return predictions.select("row_id", "no_do", "step_no", "pred_sec")


def saved_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_cut: date = TEST_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Compare the saved tree model with the baseline on the complete test loops.

    Also writes reports on the tree model's residuals, errors by hour and feature importance.
    """
    release_dir = release_folder(spark, model_path)
    nodes = _read_tree_nodes(spark, data_dir, release_dir)
    features = read_release_features(spark, data_dir, test_cut, release_dir)
    baseline_preds = fit_baseline(features, output_dir).predict(
        with_actual(common_test_set(features))
    )
    base_cols = ("row_id", "no_do", "hour", "actual_sec")
    preds = with_tree_seconds(
        baseline_preds.withColumn("baseline", col("pred_sec")), nodes, "trees"
    )
    preds = materialize(
        preds.selectExpr(*base_cols, "baseline", "trees AS saved_trees"), "scores"
    )
    tree_preds = preds.selectExpr(
        f"'saved_trees' AS {MODEL_COLUMN}", *base_cols, "saved_trees AS pred_sec"
    )
    metrics = scores.evaluate_columns(preds, ["baseline", "saved_trees"])
    reports = publish_reports(
        spark,
        resolve_output_folder(spark, output_dir),
        saved_model_scores=lambda: scores.with_lift(metrics, "baseline"),
        residuals=lambda: scores.with_error(tree_preds),
        residual_histogram=lambda: scores.residual_histogram(tree_preds),
        error_by_hour=lambda: scores.error_by_hour(tree_preds),
        gain_importance=lambda: importance.gain_importance(nodes),
    )
    return reports["saved_model_scores"]


def loop_start_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_cut: date = TEST_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Backtest the saved tree model on each complete test loop using features as of loop start.

    The standard evaluation uses traffic data up to each segment's own departure, which introduces
    look-ahead bias into a whole-loop forecast. Also writes the loop MAE of all three predictions.
    """
    folder = resolve_output_folder(spark, output_dir)
    release_dir = release_folder(spark, model_path)
    nodes = _read_tree_nodes(spark, data_dir, release_dir)
    features, encoders = read_ordered_features_and_encoders(
        spark, data_dir, test_cut, release_dir
    )
    test = with_actual(common_test_set(features.encoded(encoders)))
    loop_aggs = F.min("departure_time").alias("loop_start"), count("*").alias("n_rows")
    loops = common_test_set(features.rows).groupBy("no_do").agg(*loop_aggs)
    test = with_loop_columns(
        test, loops.filter(col("n_rows") >= scores.MIN_LOOP_ROWS), "inner"
    )
    test = fit_baseline(features.rows, folder).predict(test)
    test = with_tree_seconds(
        test.withColumnRenamed("pred_sec", "baseline"), nodes, "hindsight"
    )
    test = as_of_loop_start(materialize(test, "test-loops"), features.rows, encoders)
    test = with_tree_seconds(test, nodes, "forecast")

    pred_cols = ("baseline", "hindsight", "forecast")
    totals = test.groupBy(*loops.columns).agg(
        F.sum("actual_sec").alias("actual_sec"),
        *(F.sum(c).alias(f"{c}_sec") for c in pred_cols),
    )
    totals = publish_report(totals, folder, "loop_start_forecasts")
    mae_exprs = (f"avg(abs({c}_sec - actual_sec)) AS {c}_loop_mae_s" for c in pred_cols)
    publish_report(
        totals.selectExpr("count(*) AS n_loops", *mae_exprs),
        folder,
        "loop_start_errors",
    )
    return totals


def gain_feature_importance(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rank the features by their mean split gain in the saved tree model."""
    release_dir = release_folder(spark, model_path)
    return importance.gain_importance(_read_tree_nodes(spark, data_dir, release_dir))


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    test_cut: date = TEST_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Measure the increase in the saved tree model's loop error when each feature is permuted."""
    release_dir = release_folder(spark, model_path)
    nodes = _read_tree_nodes(spark, data_dir, release_dir)
    test = common_test_set(
        read_release_features(spark, data_dir, test_cut, release_dir)
    )
    return importance.permutation_importance(with_actual(test), nodes)


def _read_tree_nodes(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    return (
        Table(spark, path).read() if path else read_table(spark, data_dir, "tree_nodes")
    )
