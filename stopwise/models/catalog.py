"""The models trained by the jobs, with a common training and scoring API per model type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stopwise.features.scaling import Standardizer
from stopwise.features.sequences import as_steps
from stopwise.models.boosting.losses import ABSOLUTE, PseudoHuber, Squared
from stopwise.models.boosting.settings import BoostingSettings
from stopwise.models.recurrent.network import RecurrentNetwork
from stopwise.models.recurrent.scoring import predict_steps
from stopwise.models.recurrent.training import RecurrentSettings, fit_recurrent_network
from stopwise.models.trees import TreeEnsemble
from stopwise.quality.loops import is_complete_loop
from stopwise.session import run_concurrently
from stopwise.settings import FEATURES
from stopwise.sources.literals import create_literal_df
from stopwise.sources.tables import publish

SQUARED_TREES = BoostingSettings(Squared())
HUBER_TREES = BoostingSettings(PseudoHuber(slope=0.5))
ABSOLUTE_TREES = BoostingSettings(ABSOLUTE)
LEAFWISE_TREES = BoostingSettings(
    n_trees=600, max_leaves=63, learning_rate=0.05, min_leaf_rows=30
)
# High quantiles need enough rows per leaf, or the model overfits and underpredicts on new data.
QUANTILE_TREES = BoostingSettings(n_trees=150, max_depth=5, min_leaf_rows=50)
COMPARED_TREES = {
    "trees_squared": SQUARED_TREES,
    "trees_huber": HUBER_TREES,
    "trees_absolute": ABSOLUTE_TREES,
    "trees_leafwise": LEAFWISE_TREES,
}


def with_predictions(df: DataFrame, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Add each model's prediction in seconds as a column named after the model."""
    return df.withColumns({name: model.seconds() for name, model in models.items()})


@dataclass(frozen=True)
class SequenceModel:
    """A recurrent network and its feature scaler."""

    scaler: Standardizer
    network: RecurrentNetwork

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        model_dir: str,
        features: Sequence[str] = FEATURES,
        settings: RecurrentSettings = RecurrentSettings(),
    ) -> SequenceModel:
        """Train on complete loops. Save the scaler, weights and per-epoch losses to `model_dir`."""
        spark = train_df.sparkSession
        complete_df = train_df.filter(is_complete_loop())
        scaler = Standardizer.fit(complete_df, features, f"{model_dir}/scaling")
        settings = replace(settings, n_inputs=len(features))
        network, losses = fit_recurrent_network(as_steps(complete_df, scaler), settings)
        losses_df = create_literal_df(
            spark, "pass_no int, train_loss double, held_out_loss double", losses
        )
        run_concurrently(
            spark,
            lambda: network.save(spark, f"{model_dir}/weights"),
            lambda: publish(losses_df, f"{model_dir}/losses"),
        )
        return cls(scaler, network)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SequenceModel:
        scaler = Standardizer.load(spark, f"{model_dir}/scaling")
        return cls(scaler, RecurrentNetwork.load(spark, f"{model_dir}/weights"))

    def predict(
        self,
        df: DataFrame,
        keep_columns: Sequence[str],
        output_column: str = "pred_sec",
    ) -> DataFrame:
        """Score the feature rows of whole loops, retaining the ID columns and `keep_columns`."""
        predictions_df = predict_steps(
            self.network, as_steps(df, self.scaler, keep_columns)
        )
        return predictions_df.selectExpr(
            "row_id", "no_do", *keep_columns, f"pred_sec AS {output_column}"
        )
