"""Historical baseline model: mean travel time by segment and hour of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    transform,
    try_element_at,
    when,
)

from stopwise.features.encoders import (
    FittedModel,
    merge_totals,
    count_and_mean,
    travel_time_totals,
)
from stopwise.functions.numeric import double, smoothed_mean
from stopwise.operators.lookup import join_lookup, fits_broadcast
from stopwise.operators.summaries import tagged_union
from stopwise.settings import SMOOTHING_ROWS
from stopwise.sources.tables import publish

CELL_KEYS = ("segment_id", "hour")
# Array index, after hours 0 to 23, of the prediction used when the departure time is unknown.
UNKNOWN_HOUR = 24


class SegmentHourBaseline(FittedModel):
    """Predicts the smoothed segment-hour mean, falling back to the segment, then global mean.

    The model table has one row per segment, with up to 24 hourly entries in a map column, so a
    single join covers all three fallback levels.
    """

    def __init__(self, table: DataFrame, prior_rows: int = SMOOTHING_ROWS) -> None:
        super().__init__(table)
        self.prior_rows = prior_rows
        self.n_rows, self.overall_mean = count_and_mean(table)

    @classmethod
    def fit(cls, train_df: DataFrame, path: str) -> SegmentHourBaseline:
        """Fit the model on cleaned rows and save it to `path`."""
        return cls.from_totals(travel_time_totals(train_df, CELL_KEYS), path)

    @classmethod
    def from_totals(cls, totals_df: DataFrame, path: str) -> SegmentHourBaseline:
        """Build and save the model from `n_rows` and `total_sec` per segment and hour."""
        segments_df = totals_df.groupBy("segment_id").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total_sec").alias("total_sec"),
            expr(
                "map_from_entries(collect_list((hour, (n_rows, total_sec)))) AS hours"
            ),
        )
        return cls(publish(segments_df, path))

    def cells(self) -> DataFrame:
        """Return one row per segment and hour with its smoothed, segment and global means."""
        cells_df = self.table.select("*", explode("hours").alias("hour", "cell"))
        return cells_df.select(
            *CELL_KEYS,
            "cell.n_rows",
            self._smoothed(col("cell")).alias("mean_sec"),
            expr("total_sec / n_rows AS segment_mean_sec"),
            double(self.overall_mean).alias("global_mean_sec"),
        )

    def means(self) -> DataFrame:
        """Return all fitted means tagged by `level`. Inapplicable key columns hold '' or -1."""
        no_hour_expr = "-1 AS hour"
        mean_expr = "total_sec / n_rows AS mean_sec"
        global_df = merge_totals(self.table, []).dropna()
        means_by_level = {
            "segment_hour": self.cells().select(*CELL_KEYS, "n_rows", "mean_sec"),
            "segment": self.table.selectExpr(
                "segment_id", no_hour_expr, "n_rows", mean_expr
            ),
            "global": global_df.selectExpr(
                "'' AS segment_id", no_hour_expr, "n_rows", mean_expr
            ),
        }
        return tagged_union(means_by_level, "level")

    def predict(self, df: DataFrame, id_column: str = "row_id") -> DataFrame:
        """Add `pred_sec` and the fallback `level` used. `segment_id` and `hour` may be null."""
        cell = expr("try_element_at(_segment.hours, hour)")
        level = (
            when(cell.isNotNull(), "segment_hour")
            .when(isnotnull("_segment"), "segment")
            .otherwise("global")
        )
        prediction_columns = {"pred_sec": self._best_mean(cell), "level": level}
        return (
            self._with_segment(df, id_column)
            .withColumns(prediction_columns)
            .drop("_segment")
        )

    def predict_every_hour(
        self, df: DataFrame, id_column: str, together: str
    ) -> DataFrame:
        """Add `hourly_sec`, an array of the segment's predictions per hour and for `UNKNOWN_HOUR`.

        The result is partitioned by the column named in `together`. Where possible, the shuffle
        happens before the array widens the rows.
        """
        hourly_predictions = transform(
            expr(f"sequence(0, {UNKNOWN_HOUR})"),
            lambda hour: self._best_mean(try_element_at("_segment.hours", hour)),
        )
        lookup_df = self._segments().select(
            "segment_id", hourly_predictions.alias("hourly_sec")
        )
        fallback = array_repeat(double(self.overall_mean), UNKNOWN_HOUR + 1)
        if fits_broadcast(lookup_df):
            joined_df = df.repartition(together).join(
                broadcast(lookup_df), "segment_id", "left"
            )
        else:
            joined_df = join_lookup(
                df, lookup_df, ["segment_id"], spread_by=id_column
            ).repartition(together)
        return joined_df.withColumn("hourly_sec", coalesce("hourly_sec", fallback))

    def _segments(self) -> DataFrame:
        return self.table.selectExpr(
            "segment_id", "struct(n_rows, total_sec, hours) AS _segment"
        )

    def _with_segment(self, df: DataFrame, id_column: str) -> DataFrame:
        return join_lookup(df, self._segments(), ["segment_id"], spread_by=id_column)

    def _smoothed(self, cell: Column) -> Column:
        prior = double(self.overall_mean)
        return smoothed_mean(cell["total_sec"], cell["n_rows"], prior, self.prior_rows)

    def _best_mean(self, cell: Column) -> Column:
        segment_mean = expr("_segment.total_sec / _segment.n_rows")
        return coalesce(self._smoothed(cell), segment_mean, double(self.overall_mean))
