"""Merge-on-read tables with one row per key, supporting upserts without a full table scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from stopwise.operators.windows import last_n_per_group
from stopwise.sources.scratch import estimate_size_bytes
from stopwise.sources.tables import Table

# Pending upserts are merged on read. Above this count, they are compacted into one commit.
MAX_PENDING_UPSERTS = 64
# The base table is only rewritten once pending upserts reach this fraction of its size.
SETTLING_SHARE = 0.125
# Maximum clustering key ranges scanned per lookup, and the number of buckets used to find them.
MAX_RANGES, GRID_CELLS = 32, 4096
# Size above which a lookup applies a bitmap prefilter, and the bitmap's max size in 64-bit words.
MIN_SIFTED_BYTES, SIEVE_WORDS = 16 << 20, 1 << 19

_VERSION, _PLACE = "_version", "_place"


class KeyedTable:
    """A table that appends new row versions and returns the latest version of each key.

    `place` is the clustering key: an integer derived from the key that has similar values for rows
    that arrive together, such as a record number or a time in minutes. Files are sorted by it so
    that lookups can skip irrelevant data using Parquet statistics. Data skipping does not work on
    `timestamp_ntz` columns directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        place: Column | None = None,
    ) -> None:
        self.keys, self._place = list(keys), place
        storage_schema = f"{schema}, {_VERSION} int, {_PLACE} bigint"
        self._versions = Table(spark, path, storage_schema)
        self._settled = Table(spark, f"{path}/settled", storage_schema)

    def exists(self) -> bool:
        return self._versions.exists()

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self._versions.has(label)

    def labels(self) -> list[str]:
        return self._versions.labels()

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows with unique, non-null keys, unless the label is already committed."""
        if label is not None and self.has(label):
            return
        if len(self._versions.live_commits()) > MAX_PENDING_UPSERTS:
            self._compact()
        self._versions.append(
            self._as_next_version(df).sortWithinPartitions(_PLACE), label
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key.

        Base rows (the compacted base table, or else the first commit) need no sorting.
        """
        commits = self._versions.live_commits()
        if self._settled.exists():
            base_df = self._settled.read()
        else:
            base_df = self._versions.read(commits[:1])
            commits = commits[1:]
        base_df = base_df.drop(_VERSION, _PLACE)
        changes_df = self._versions.read(commits)
        if not commits:
            return base_df
        unchanged_df = base_df.join(
            changes_df.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        return self._latest(changes_df).unionByName(unchanged_df)

    def lookup(self, probe_df: DataFrame) -> DataFrame:
        """Return the latest rows whose keys appear in `probe_df`."""
        candidates_df = self._all_versions()
        keys_df = probe_df.select(*self.keys).distinct()
        if self._place is not None and self.exists():
            candidates_df = candidates_df.filter(
                _build_range_predicate(probe_df.select(self._place.alias(_PLACE)))
            )
        if estimate_size_bytes(candidates_df) > MIN_SIFTED_BYTES:
            candidates_df = _prefilter_by_keys(candidates_df, keys_df)
        return self._latest(candidates_df.join(keys_df, self.keys, "left_semi"))

    def lookup_from(
        self, min_cluster_key: int | None, probe_df: DataFrame, on: Column
    ) -> DataFrame:
        """Return the latest rows at or above `min_cluster_key` that match a row in `probe_df`.

        `on` is a join condition on key columns.
        """
        candidates_df = self._all_versions().filter(col(_PLACE) >= min_cluster_key)
        return self._latest(candidates_df.join(probe_df, on, "left_semi"))

    def upserted(self, label: str) -> DataFrame:
        """Return the rows written by the upsert with this label."""
        commits = [
            commit for commit in self._versions.commits() if commit.label == label
        ]
        return self._versions.read(commits).drop(_VERSION, _PLACE)

    def _compact(self) -> None:
        pending_df = self._versions.read()
        if estimate_size_bytes(pending_df) >= SETTLING_SHARE * estimate_size_bytes(
            self._settled.read()
        ):
            self._settled.replace(self._as_next_version(self.read()).orderBy(_PLACE))
            pending_df = self._versions.read([])
        self._versions.replace(
            self._as_next_version(self._latest(pending_df)).orderBy(_PLACE)
        )

    def _all_versions(self) -> DataFrame:
        return self._versions.read().unionByName(self._settled.read())

    def _as_next_version(self, df: DataFrame) -> DataFrame:
        last_version = max(
            (commit.number for commit in self._versions.commits()), default=0
        )
        cluster_key = (
            xxhash64(*self.keys) if self._place is None else self._place.cast("bigint")
        )
        return df.withColumns({_VERSION: lit(last_version + 1), _PLACE: cluster_key})

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return last_n_per_group(versions_df, self.keys, [_VERSION]).drop(
            _VERSION, _PLACE
        )


def _prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `df` with a broadcast bitmap of key hashes, without shuffling it.

    Keeps every matching row, plus a few false positives. Corrections to old records are spread
    across the whole table, so range pruning on the clustering key is not enough.
    """
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap_df), is_bit_set, "left_semi")


def _build_range_predicate(places: DataFrame) -> str:
    """Build a SQL predicate covering all clustering keys in `places`.

    Uses at most `MAX_RANGES` ranges, split at the widest gaps.
    """
    min_max_aggs = F.min(_PLACE), F.max(_PLACE)
    low, high = places.agg(*min_max_aggs).first()
    if low is None:
        return "false"
    buckets = [(low, high)]
    if high - low > GRID_CELLS:
        grouped = places.dropna().groupBy(
            expr(f"{_PLACE} DIV {(high - low) // GRID_CELLS + 1}")
        )
        buckets = sorted(row[1:] for row in grouped.agg(*min_max_aggs).collect())
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(buckets)]
    ranges = (
        (buckets[first][0], buckets[end - 1][1])
        for first, end in zip(splits, splits[1:])
    )
    return " OR ".join(
        f"{_PLACE} >= {start} AND {_PLACE} <= {end}" for start, end in ranges
    )
