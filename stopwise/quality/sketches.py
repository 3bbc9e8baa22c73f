"""Single-pass sketches with small, known errors, for datasets too large for exact aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
)

from stopwise.operators.summaries import limit_partitions_to_slots
from stopwise.settings import TRAVEL_TIME

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / TAIL_ACCURACY.
TAIL_ACCURACY = 20_000
TAIL_PER_MILLES = (500, 990, 995, 999)
SKETCHED_KEYS = {
    "n_loops": "no_do",
    "n_buses": "bus_body_no",
    "n_segments": "segment_id",
    "n_trips": "trip_id",
    "n_routes": "route_code",
}


def daily_cardinalities(traversals: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct counts per departure date and overall (`all`)."""
    # Hash the keys first because `hll_sketch_agg` ignores empty strings.
    sketch_exprs = (
        f"hll_sketch_agg(nvl2({key}, xxhash64({key}), NULL), {DISTINCT_SKETCH_BITS}) AS {name}"
        for name, key in SKETCHED_KEYS.items()
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in SKETCHED_KEYS
    )
    return (
        limit_partitions_to_slots(traversals)
        .groupBy(col("departure_time").cast("date").alias("day"))
        .agg(count("*").alias("n_rows"), *map(expr, sketch_exprs))
        .withColumn("period", expr("explode(array_compact(array(string(day), 'all')))"))
        .groupBy("period")
        .agg(F.sum("n_rows").alias("n_rows"), *map(expr, estimate_exprs))
    )


def tail_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of travel time per route and overall (`all`)."""
    quantiles = [per_mille / 1000 for per_mille in TAIL_PER_MILLES]
    estimates_df = (
        limit_partitions_to_slots(records.dropna(subset=[TRAVEL_TIME]))
        .rollup("route_code")
        .agg(
            expr("IF(grouping(route_code) = 1, 'all', 'route') AS scope"),
            count("*").alias("n_values"),
            approx_percentile(TRAVEL_TIME, quantiles, TAIL_ACCURACY).alias("estimates"),
        )
        .filter("scope = 'all' OR route_code IS NOT NULL")
    )
    return estimates_df.select(
        "*", posexplode("estimates").alias("index", "quantile_sec")
    ).select(
        "scope",
        expr("coalesce(route_code, '') AS route_code"),
        get(lit(list(TAIL_PER_MILLES)), "index").alias("per_mille"),
        "n_values",
        "quantile_sec",
    )
