"""Feature transformers fitted on the training set. Each stores a small per-feature state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    avg,
    col,
    concat,
    expr,
    lit,
    pandas_udf,
    stddev_pop,
    when,
)

from stopwise.features.encoders import FittedModel
from stopwise.functions.statistics import is_non_constant
from stopwise.operators.summaries import limit_partitions_to_slots
from stopwise.sources.literals import create_literal_df
from stopwise.sources.tables import publish

QUANTILE_STEPS = 1000
QUANTILE_ACCURACY = 2000
# Ranks are clipped to at least this distance from 0 and 1 to keep normal scores finite.
NORMAL_TAIL = 1e-7
# Long-tailed features, which benefit most from quantile scaling.
SKEWED_FEATURES = (
    "baseline_segment_hour",
    "rolling_mean_segment_5",
    "segment_volatility",
    "time_since_prev_arrival_sec",
    "bus_encoded",
)


def _group_by_feature(df: DataFrame, features: Sequence[str]) -> GroupedData:
    casts_sql = ", ".join(f"double({name})" for name in features)
    unpivoted_df = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (feature_no, value)"
    )
    return unpivoted_df.groupBy("feature_no")


def _join_feature_names(stats_df: DataFrame, features: Sequence[str]) -> DataFrame:
    names_df = create_literal_df(
        stats_df.sparkSession, "feature_no int, feature string", enumerate(features)
    )
    return names_df.join(stats_df, "feature_no", "left")


def _sql_double(value: float | None) -> str:
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def sketch_quantiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Approximate evenly spaced `quantiles` per feature, with an exact minimum and maximum."""
    percentiles_sql = ", ".join(
        f"{step / QUANTILE_STEPS}D" for step in range(1, QUANTILE_STEPS)
    )
    quantiles = concat(
        array(F.min("value")),
        approx_percentile(
            "value", expr(f"array({percentiles_sql})"), QUANTILE_ACCURACY
        ),
        array(F.max("value")),
    )
    grouped = _group_by_feature(limit_partitions_to_slots(df), features)
    return _join_feature_names(grouped.agg(quantiles.alias("quantiles")), features)


class Standardizer(FittedModel):
    """Centres features and divides them by their population standard deviation."""

    def __init__(self, table: DataFrame) -> None:
        super().__init__(table)
        self.moments = {
            row.feature: (row.mean, row.scale) for row in sorted(table.collect())
        }

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], path: str
    ) -> Standardizer:
        """Fit each feature's mean and scale, ignoring nulls. Constant features get a scale of 1."""
        value = col("value")
        moments_df = _group_by_feature(train_df, features).agg(
            when(is_non_constant(value), avg(value))
            .otherwise(F.min(value))
            .alias("mean"),
            when(is_non_constant(value), stddev_pop(value))
            .otherwise(1.0)
            .alias("scale"),
        )
        return cls(publish(_join_feature_names(moments_df, features), path))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value, preserving nulls."""
        return df.withColumns({name: expr(self._scaled(name)) for name in self.moments})

    def vector(self) -> Column:
        """Assemble the scaled features into an array, imputing nulls with 0 (the scaled mean)."""
        scaled_exprs = (f"coalesce({self._scaled(name)}, 0D)" for name in self.moments)
        return expr(f"array({', '.join(scaled_exprs)})")

    def _scaled(self, name: str) -> str:
        mean, scale = map(_sql_double, self.moments[name])
        return f"(double({name}) - {mean}) / {scale}"


class QuantileScaler(FittedModel):
    """Maps values to their quantile rank in the training distribution, to within about 0.001."""

    def __init__(self, table: DataFrame) -> None:
        super().__init__(table)
        self.quantiles = {row.feature: row.quantiles for row in sorted(table.collect())}

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], path: str
    ) -> QuantileScaler:
        return cls(publish(sketch_quantiles(train_df, features), path))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `<feature>_uniform`, in [0, 1], and `<feature>_normal`, its normal quantile."""
        score_cols = {}
        for name, quantiles in self.quantiles.items():
            scores = _quantile_bucket_index(col(name), quantiles)
            score_cols[f"{name}_uniform"], score_cols[f"{name}_normal"] = (
                scores.uniform,
                scores.normal,
            )
        return df.withColumns(score_cols)


def _quantile_bucket_index(value: Column, quantiles: Sequence[float] | None) -> Column:
    """Return the uniform and normal scores of the value's quantile bucket.

    Each distinct quantile has its own bucket, as does each interval below, between and above them.
    """
    schema = "struct<uniform: double, normal: double>"
    if not quantiles:
        return lit(None).cast(schema)
    edges, first_indices, counts = np.unique(
        quantiles, return_index=True, return_counts=True
    )
    ranks = np.zeros(2 * edges.size + 1)
    ranks[1::2], ranks[2::2] = (
        first_indices + (counts - 1) / 2,
        first_indices + counts - 0.5,
    )
    uniform = pd.Series(ranks / QUANTILE_STEPS).clip(upper=1.0)
    normal = uniform.clip(NORMAL_TAIL, 1 - NORMAL_TAIL).map(NormalDist().inv_cdf)
    scores_pdf = pd.DataFrame({"uniform": uniform, "normal": normal})

    @pandas_udf(schema)
    def lookup_scores(values: pd.Series) -> pd.DataFrame:
        return scores_pdf.take(
            edges.searchsorted(values, "left") + edges.searchsorted(values, "right")
        )

    return when(value.isNotNull(), lookup_scores(value))


@dataclass(frozen=True)
class PrincipalComponents:
    """Projects standardized features onto the principal components of the training set."""

    scaler: Standardizer
    # None with fewer than two training rows: there is no variance, so any basis is valid.
    model: PCAModel | None
    # Per-component sign that makes its largest-magnitude loading positive.
    signs: Sequence[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, scaler: Standardizer, n_components: int
    ) -> PrincipalComponents:
        if len(train_df.select().head(2)) < 2:
            return cls(scaler, None, [1.0] * n_components)
        vectors_df = train_df.select(array_to_vector(scaler.vector()).alias("_scaled"))
        model = PCA(k=n_components, inputCol="_scaled", outputCol="_projected").fit(
            vectors_df
        )
        signs = [
            float(np.sign(max(loadings, key=abs))) for loadings in model.pc.toArray().T
        ]
        return cls(scaler, model, signs)

    @property
    def names(self) -> list[str]:
        return [f"pc_{i}" for i in range(1, len(self.signs) + 1)]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add one column per principal component, as listed in `names`."""
        projected = self.scaler.vector()
        if self.model:
            df = self.model.transform(
                df.withColumn("_scaled", array_to_vector(projected))
            )
            projected = vector_to_array(col("_projected"))
        component_cols = (
            col("_projected")[i] * sign for i, sign in enumerate(self.signs)
        )
        result_df = df.withColumn("_projected", projected).withColumns(
            dict(zip(self.names, component_cols))
        )
        return result_df.drop("_scaled", "_projected")
