"""Many-to-one joins that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit, pmod, sequence

from stopwise.operators.skew import GROUP, find_hot_groups, group_hash
from stopwise.sources.literals import create_literal_df
from stopwise.sources.scratch import estimate_size_bytes

# A stream cannot be sampled for skew in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 16
# Tables up to this size on disk skip the row count in the broadcast check.
TINY_TABLE_BYTES = 256 * 1024
# Per-row hash table overhead, excluding the values.
ROW_OVERHEAD_BYTES = 24
# Maximum hash table size per task. Larger lookup tables use a sort-merge join.
MAX_HASH_TABLE_BYTES = 64 << 20
# A table may be `MAX_STRETCH` times the broadcast threshold, up to `MAX_HASH_TABLE_BYTES`, if that
# avoids shuffling a join side at least `MIN_SPARED_RATIO` times its size.
MAX_STRETCH, MIN_SPARED_RATIO = 6, 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Size estimates come from compressed files, so all but tiny tables have their rows counted too.
    """
    threshold = _get_broadcast_threshold(df)
    size_bytes = estimate_size_bytes(df)
    if size_bytes > threshold:
        return False
    return size_bytes <= TINY_TABLE_BYTES or _estimate_hash_table_bytes(df) <= threshold


def is_worth_broadcasting(lookup_df: DataFrame, stored: DataFrame) -> bool:
    """Return whether `lookup_df` fits a relaxed broadcast limit and is far smaller than `stored`."""
    max_bytes = min(
        MAX_STRETCH * _get_broadcast_threshold(lookup_df), MAX_HASH_TABLE_BYTES
    )
    if estimate_size_bytes(lookup_df) > max_bytes:
        return False
    size_bytes = _estimate_hash_table_bytes(lookup_df)
    return (
        size_bytes <= max_bytes
        and MIN_SPARED_RATIO * size_bytes <= _estimate_hash_table_bytes(stored)
    )


def shuffled(lookup_df: DataFrame) -> DataFrame:
    """Add a shuffle hash or sort-merge join hint to a materialized table with unique keys.

    Spark would otherwise decide whether to broadcast from the file size, which can be a twentieth
    of the hash table the driver has to build. A shuffle hash join is preferred because it avoids
    sorting and spilling the other side.
    """
    n_partitions = int(lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_hash_join = (
        _estimate_hash_table_bytes(lookup_df) <= n_partitions * MAX_HASH_TABLE_BYTES
    )
    return lookup_df.hint("shuffle_hash" if fits_hash_join else "merge")


def with_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint a materialized table with unique keys for broadcast if it fits, else a shuffle join."""
    return broadcast(lookup_df) if fits_broadcast(lookup_df) else shuffled(lookup_df)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "row_id",
    like: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Join `lookup_df`, which has one row per join key, onto `df`. `how` is `left` or `inner`.

    The lookup table should be materialized so that its size is known. A small one is broadcast.
    Otherwise both sides are shuffled and hot keys are salted by `spread_by`, a column that
    distinguishes their rows. The matching lookup row is replicated for each salt value.
    If `df` is expensive to compute, pass `like`, a cheaper DataFrame with the same keys, for skew
    detection. If `df` comes from a `stored` table, its size can justify a somewhat larger broadcast.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df) or (
        stored is not None and is_worth_broadcasting(lookup_df, stored)
    ):
        return df.join(broadcast(lookup_df), keys, how)
    lookup_df = shuffled(lookup_df)
    if df.isStreaming:
        hot_key_buckets = {}
        default_buckets = STREAM_SALT_BUCKETS
    else:
        hot_groups = find_hot_groups(df if like is None else like, [keys], [spread_by])
        hot_key_buckets = hot_groups[0].n_slices
        default_buckets = 1
        if not hot_key_buckets:
            return df.join(lookup_df, keys, how)

    # One row per hot key; there are fewer hot keys than shuffle partitions.
    hot_keys_df = create_literal_df(
        df.sparkSession, f"{GROUP} bigint, _n_salts int", hot_key_buckets.items()
    )
    n_salts = coalesce("_n_salts", lit(default_buckets))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            broadcast(hot_keys_df), group_hash(keys) == col(GROUP), "left"
        )
        return joined_df.withColumn("_salt", salt).drop(GROUP, "_n_salts")

    salted_df = add_salt(df, pmod(F.hash(spread_by), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_hash_table_bytes(df: DataFrame) -> int:
    return df.count() * (ROW_OVERHEAD_BYTES + df._jdf.schema().defaultSize())
