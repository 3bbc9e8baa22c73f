"""Feature scaling, PCA, sequence packing and feature screening jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopwise.evaluation import screening
from stopwise.features.rowwise import interaction_names, with_interactions
from stopwise.features.scaling import (
    SKEWED_FEATURES,
    PrincipalComponents,
    QuantileScaler,
    Standardizer,
)
from stopwise.features.sequences import as_steps, pack_loops
from stopwise.plans.common import (
    read_complete_loops_and_scaler,
    encoder_folder,
    read_features,
)
from stopwise.quality.loops import filter_train
from stopwise.settings import FEATURES, TEST_CUTOFF


def standardized_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_cut: date = TEST_CUTOFF,
) -> DataFrame:
    """Scale the features of complete loops to zero mean and unit variance for the sequence model."""
    features_df, scaler = read_complete_loops_and_scaler(
        spark, data_dir, output_dir, test_cut
    )
    return scaler.apply(features_df).select("row_id", "no_do", "split", *FEATURES)


def packed_loop_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_cut: date = TEST_CUTOFF,
) -> DataFrame:
    """Pack each complete loop into zero-padded arrays of scaled features, labels and a mask."""
    features_df, scaler = read_complete_loops_and_scaler(
        spark, data_dir, output_dir, test_cut
    )
    return pack_loops(as_steps(features_df, scaler, keep=["split"]), by=["split"])


def principal_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_cut: date = TEST_CUTOFF,
    n_components: int = 15,
) -> DataFrame:
    """Project the standardized features onto the top principal components of the training set."""
    features_df = read_features(spark, data_dir, output_dir, test_cut)
    train_df = filter_train(features_df)
    path = f"{encoder_folder(spark, output_dir)}/component_scaling"
    scaler = Standardizer.fit(train_df, FEATURES, path)
    pca = PrincipalComponents.fit(train_df, scaler, n_components)
    return pca.apply(features_df).select("row_id", "split", *pca.names)


def quantile_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_cut: date = TEST_CUTOFF,
) -> DataFrame:
    """Quantile-transform the skewed features to uniform and normal scores, in long format."""
    features_df = read_features(spark, data_dir, output_dir, test_cut)
    path = f"{encoder_folder(spark, output_dir)}/feature_quantiles"
    scaled_df = QuantileScaler.fit(
        filter_train(features_df), SKEWED_FEATURES, path
    ).apply(features_df)
    stack_args = ", ".join(
        f"'{f}', {f}, {f}_uniform, {f}_normal" for f in SKEWED_FEATURES
    )
    return scaled_df.selectExpr(
        "row_id",
        f"stack({len(SKEWED_FEATURES)}, {stack_args})"
        " AS (feature, feature_value, uniform_score, normal_score)",
    )


def interaction_features(
    spark: SparkSession, data_dir: str, test_cut: date = TEST_CUTOFF
) -> DataFrame:
    """Compute the pairwise products of the top five features."""
    interactions_df = with_interactions(
        read_features(spark, data_dir, test_cut=test_cut)
    )
    return interactions_df.select("row_id", "split", *interaction_names())


def feature_target_correlation(
    spark: SparkSession, data_dir: str, test_cut: date = TEST_CUTOFF
) -> DataFrame:
    """Correlate each feature with travel time on the training set to check for target leakage."""
    train_df = filter_train(read_features(spark, data_dir, test_cut=test_cut))
    return screening.target_correlations(train_df)


def redundancy_screen(
    spark: SparkSession, data_dir: str, test_cut: date = TEST_CUTOFF
) -> DataFrame:
    """Reject candidate features that are highly correlated with an existing model feature."""
    features_df = read_features(spark, data_dir, test_cut=test_cut)
    return screening.screen_candidates(
        screening.with_candidates(features_df, filter_train(features_df))
    )
