"""Input readers and helpers shared by most jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopwise.features.scaling import Standardizer
from stopwise.features.table import FITTED_COLUMNS, FeatureEncoders, OrderedFeatures
from stopwise.models.trees import TreeEnsemble
from stopwise.quality.cleaning import clean_traversals
from stopwise.quality.loops import is_complete_loop, filter_train, with_split
from stopwise.session import run_concurrently
from stopwise.settings import FEATURES, TEST_CUTOFF
from stopwise.sources.inputs import read_table, read_traversals
from stopwise.sources.releases import ReleaseStore, release_folder
from stopwise.sources.scratch import resolve_output_folder
from stopwise.sources.tables import Table

TRAINING_TABLE = "training_table"

MODELLED_COLUMNS = (
    "row_id",
    "no_do",
    "bus_body_no",
    "segment_id",
    "trip_id",
    "stop_sequence",
    "departure_time",
    "arrival_time",
    "traveling_time_sec",
    "average_time_sec",
)


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the traversal records."""
    return clean_traversals(read_traversals(spark, data_dir))


def read_split(
    spark: SparkSession, data_dir: str, test_cut: date = TEST_CUTOFF
) -> DataFrame:
    """Read the cleaned records and add the train/test `split` column."""
    return with_split(read_clean(spark, data_dir), test_cut)


def read_modelled(
    spark: SparkSession, data_dir: str, time_format: str | None = None
) -> DataFrame:
    """Read the parsed traversals, selecting the columns needed to build features."""
    return read_traversals(spark, data_dir, time_format).select(*MODELLED_COLUMNS)


def read_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_cut: date = TEST_CUTOFF,
    features_dir: str | None = None,
) -> DataFrame:
    """Return the cleaned records with all model features, saving fitted encoders to `output_dir`.

    If `features_dir` is set, read the training table saved there instead. Its cutoff date must
    match `test_cut`.
    """
    if features_dir:
        training_table = Table(spark, f"{features_dir}/{TRAINING_TABLE}")
        features_df = training_table.read()
        if training_table.last_label() != cut_label(test_cut):
            raise ValueError(
                f"{training_table.path} has the {training_table.last_label()}, not {test_cut}."
            )
        return features_df
    ordered_features = OrderedFeatures.of(read_modelled(spark, data_dir), test_cut)
    return ordered_features.encoded(
        ordered_features.fit(encoder_folder(spark, output_dir))
    )


def read_release_features(
    spark: SparkSession, data_dir: str, test_cut: date, release_dir: str | None
) -> DataFrame:
    """Build features using the encoders saved with the model in `release_dir`."""
    ordered_features, encoders = read_ordered_features_and_encoders(
        spark, data_dir, test_cut, release_dir
    )
    return ordered_features.encoded(encoders)


def read_ordered_features_and_encoders(
    spark: SparkSession, data_dir: str, test_cut: date, release_dir: str | None
) -> tuple[OrderedFeatures, FeatureEncoders]:
    """Return the ordered features and a release's encoders.

    Without a release, the encoders are fitted on the input's training split.
    """
    traversals_df = read_modelled(spark, data_dir)
    if release_dir:
        encoders = FeatureEncoders.load(spark, f"{release_dir}/encoders")
        return (
            OrderedFeatures.of(traversals_df, test_cut, encoders.recent_rows),
            encoders,
        )
    ordered_features = OrderedFeatures.of(traversals_df, test_cut)
    return ordered_features, ordered_features.fit(encoder_folder(spark, None))


def read_saved_trees(
    spark: SparkSession, data_dir: str, test_cut: date, model_path: str | None
) -> tuple[DataFrame, FeatureEncoders]:
    """Return a released model's node table and encoders.

    Without a release, use the `tree_nodes` input table and fit encoders on the training split.
    """
    if release_dir := release_folder(spark, model_path):
        return Table(spark, release_dir).read(), FeatureEncoders.load(
            spark, f"{release_dir}/encoders"
        )
    ordered_features = OrderedFeatures.of(
        read_modelled(spark, data_dir), test_cut, columns=FITTED_COLUMNS
    )
    return read_table(spark, data_dir, "tree_nodes"), ordered_features.fit(
        encoder_folder(spark, None)
    )


def publish_trees(
    store: ReleaseStore, model: TreeEnsemble, encoders: FeatureEncoders
) -> None:
    """Publish a tree model and a copy of its feature encoders as a single release."""
    with store.publishing() as release_dir:
        run_concurrently(
            store.spark,
            lambda: model.save(store.spark, release_dir),
            lambda: encoders.save(f"{release_dir}/encoders"),
        )


def cut_label(test_cut: date) -> str:
    """Return the label for a training table saved with this cutoff date."""
    return f"cut-{test_cut}"


def read_complete_loops_and_scaler(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_cut: date = TEST_CUTOFF,
) -> tuple[DataFrame, Standardizer]:
    """Return the feature rows of complete loops and a scaler fitted on their training split."""
    features_df = read_features(spark, data_dir, output_dir, test_cut).filter(
        is_complete_loop()
    )
    scaler_path = f"{encoder_folder(spark, output_dir)}/sequence_scaling"
    return features_df, Standardizer.fit(
        filter_train(features_df), FEATURES, scaler_path
    )


def encoder_folder(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/encoders"


def model_folder(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/models"
