"""History features computed incrementally, one day at a time, from a small persisted state."""

from __future__ import annotations

from datetime import date, timedelta
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, to_date

from stopwise.features.history import (
    EXPANDING_MEAN,
    ROLLING_MEAN,
    with_incremental_history,
    update_history_state,
)
from stopwise.functions.statistics import checksum
from stopwise.session import run_concurrently
from stopwise.settings import TIME_ORDER, TRAVEL_TIME
from stopwise.sources.schemas import to_ddl
from stopwise.sources.scratch import materialize
from stopwise.sources.tables import Commit, Table

_FEATURE_COLUMNS = {
    "row_id": "bigint",
    "segment_id": "string",
    "departure_time": "timestamp_ntz",
    EXPANDING_MEAN: "double",
    ROLLING_MEAN: "double",
}


class _DayChecksum(NamedTuple):
    """A day and the cumulative checksum of all clean rows up to and including it."""

    day: date
    checksum: str

    @property
    def label(self) -> str:
        return f"{self.day}_{self.checksum}"


class DailyHistory:
    """A feature table with one commit per day, plus a history state snapshot after each day.

    A late or corrected record changes the checksums of its day and all later days. Those days are
    recomputed, and a day's new commit supersedes the existing commits from that day onward.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._features = Table(spark, f"{folder}/features", to_ddl(_FEATURE_COLUMNS))
        self._state = Table(spark, f"{folder}/state")

    def last_day(self) -> date | None:
        """Return the latest day with committed features."""
        return max((day for day, _ in self._parts()), default=None)

    def catch_up(self, clean_df: DataFrame, first_day: date) -> None:
        """Backfill missing or changed days from `first_day` onward. Earlier rows seed the state."""
        seed_day = first_day - timedelta(days=1)
        day_col = greatest(to_date("departure_time"), lit(seed_day)).alias("day")
        dated_df = clean_df.select(
            "segment_id", "hour", *TIME_ORDER, TRAVEL_TIME, day_col
        )
        committed = list(self._parts())
        seed, *checksums = _compute_day_checksums(
            dated_df, {seed_day, *(day for day, _ in committed if day > seed_day)}
        )
        n_unchanged = sum(
            expected == actual for expected, actual in zip(checksums, committed)
        )
        if n_unchanged == len(checksums):
            return
        last_unchanged = [seed, *checksums][n_unchanged]
        state_df, pending_df = run_concurrently(
            dated_df.sparkSession,
            lambda: self._state_after(last_unchanged, dated_df),
            lambda: materialize(
                dated_df.filter(col("day") > last_unchanged.day), "days", "day"
            ),
        )
        for position, day_checksum in enumerate(checksums[n_unchanged:], n_unchanged):
            day_df = pending_df.filter(col("day") == day_checksum.day).drop("day")
            label = f"{day_checksum.label}_{position}_{len(self._features.commits())}"
            self._features.append(
                with_incremental_history(day_df, state_df).select(*_FEATURE_COLUMNS),
                label,
            )
            state_df = self._state.replace(
                update_history_state(day_df, state_df), day_checksum.label
            )

    def read(self) -> DataFrame:
        return self._features.read(list(self._parts().values()))

    def _parts(self) -> dict[_DayChecksum, Commit]:
        """Return the feature table's active commits in day order."""
        active_commits = []
        for commit in self._features.commits():
            day, digest, position, _ = commit.label.split("_")
            active_commits[int(position) :] = [
                (_DayChecksum(date.fromisoformat(day), digest), commit)
            ]
        return dict(active_commits)

    def _state_after(
        self, day_checksum: _DayChecksum, dated_df: DataFrame
    ) -> DataFrame:
        """Load a day's state snapshot, or rebuild and save it from all rows through that day."""
        if snapshots := [
            commit
            for commit in self._state.commits()
            if commit.label == day_checksum.label
        ]:
            return self._state.read(snapshots[-1:])
        past_df = dated_df.filter(col("day") <= day_checksum.day).drop("day")
        return self._state.replace(update_history_state(past_df), day_checksum.label)


def _compute_day_checksums(df: DataFrame, extra_days: set[date]) -> list[_DayChecksum]:
    """Return cumulative checksums, in order, for the days in `df` and all `extra_days`."""
    checksums_df = df.groupBy("day").agg(
        checksum("segment_id", *TIME_ORDER, TRAVEL_TIME)
    )
    checksum_by_day = dict.fromkeys(extra_days, "") | dict(checksums_df.collect())
    hasher = sha256()
    cumulative = []
    for day in sorted(checksum_by_day):
        hasher.update(f"{day} {checksum_by_day[day]}".encode())
        cumulative.append(_DayChecksum(day, hasher.hexdigest()[:16]))
    return cumulative
