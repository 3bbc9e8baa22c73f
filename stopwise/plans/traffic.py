"""Traffic reports: rush hours, bottlenecks, anomalies, bus bunching and delays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopwise.features.history import EXPANDING_MEAN, with_history_features
from stopwise.plans.common import read_clean, read_split
from stopwise.quality.loops import loop_shapes, filter_train, with_loop_columns
from stopwise.session import run_concurrently
from stopwise.settings import STOP_ORDER, TEST_CUTOFF, TRAVEL_TIME
from stopwise.sources.inputs import read_raw_traversals
from stopwise.sources.reports import publish_reports
from stopwise.sources.scratch import materialize, resolve_output_folder
from stopwise.traffic import congestion, delays, headways


def congestion_anomaly_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each traversal's congestion index relative to free flow and flag slow anomalies.

    Also writes the rush hour, bottleneck, anomaly rate and indicator ranking reports.
    """
    required_cols = ("row_id", "no_do", "segment_id", "hour", TRAVEL_TIME)
    clean_df = materialize(read_clean(spark, data_dir).select(*required_cols), "clean")
    indicators_df = congestion.with_indicators(clean_df)
    publish_reports(
        spark,
        resolve_output_folder(spark, output_dir),
        rush_hours=lambda: congestion.compare_rush_hours(clean_df),
        bottlenecks=lambda: congestion.worst_bottlenecks(clean_df),
        anomaly_share=lambda: congestion.anomaly_share(indicators_df),
        indicator_ranking=lambda: _rank_indicators(indicators_df, data_dir),
    )
    return indicators_df.select(
        "row_id",
        "segment_id",
        "hour",
        "is_rush_hour",
        TRAVEL_TIME,
        "freeflow_median",
        "congestion_index",
        "segment_hour_mean",
        "segment_hour_std",
        "z_score_segment_hour",
        "is_anomaly_slow",
    )


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traversals that are anomalously slow for their segment and hour."""
    clean_df = read_clean(spark, data_dir)
    norms = materialize(congestion.segment_hour_norms(clean_df), "norms")
    return congestion.anomaly_share(congestion.with_anomalies(clean_df, norms))


def rush_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare travel times inside and outside rush hours."""
    return congestion.compare_rush_hours(read_clean(spark, data_dir))


def bottleneck_segments(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Find the segments with the largest rush-hour slowdown relative to free flow."""
    return congestion.worst_bottlenecks(read_clean(spark, data_dir), top)


def congestion_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rush, congestion, anomaly and gap indicators by correlation with log travel time."""
    return _rank_indicators(
        congestion.with_indicators(read_clean(spark, data_dir)), data_dir
    )


def offpeak_congestion_index(
    spark: SparkSession, data_dir: str, test_cut: date = TEST_CUTOFF
) -> DataFrame:
    """Divide each row's expanding segment-hour mean by the segment's off-peak (midday) mean."""
    history_df, offpeak_df = run_concurrently(
        spark,
        lambda: with_history_features(read_clean(spark, data_dir), [EXPANDING_MEAN]),
        lambda: congestion.offpeak_means(
            filter_train(read_split(spark, data_dir, test_cut))
        ),
    )
    congestion_df = congestion.with_offpeak_index(history_df, offpeak_df)
    return congestion_df.select(
        "row_id", "segment_id", "offpeak_mean_sec", "congestion_idx"
    )


def chronic_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each segment's mean travel time to the network-wide mean."""
    return congestion.chronic_indexes(read_clean(spark, data_dir))


def approx_freeflow_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rush-hour congestion per segment in one pass, using approximate free-flow medians."""
    return congestion.rush_hour_slowdown(read_clean(spark, data_dir))


def loop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headway between consecutive loops at each stop and flag bunching."""
    return headways.headways(read_clean(spark, data_dir))


def bunching_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize headways and the bunching rate per route variant and overall."""
    return headways.summarize_bunching(loop_headways(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the delay on each segment with the travel time of the next."""
    return delays.carry_over(_read_previous_delays(spark, data_dir))


def delay_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traversal's previous in-loop delay and a weighted mean of the previous three."""
    delays_df = _read_previous_delays(spark, data_dir)
    return delays_df.select("row_id", "no_do", "prev_deviation_sec", "momentum_sec")


def _rank_indicators(indicators_df: DataFrame, data_dir: str) -> DataFrame:
    shapes = loop_shapes(read_raw_traversals(indicators_df.sparkSession, data_dir))
    return congestion.rank_indicators(with_loop_columns(indicators_df, shapes))


def _read_previous_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = with_history_features(read_clean(spark, data_dir), [EXPANDING_MEAN])
    projected_df = history_df.select("no_do", *STOP_ORDER, TRAVEL_TIME, EXPANDING_MEAN)
    return delays.with_earlier_delays(materialize(projected_df, "history"))
