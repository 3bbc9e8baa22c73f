"""Small input tables for tests. All records, including the invalid ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from stopwise.models.trees import NODE_COLUMNS
from stopwise.sources import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_SEGMENT_IDS = (
    "HUB",
    "HUB",
    "HUB",
    "S-1",
    "s-1",
    "S-1 ",
    "S‐1",
    "S-2",
    "Ｓ",
    "\U0001f68c",
)
_DIRTY_VALUES = {
    "bus_body_no": [None],
    "segment_id": [None, "RARE-1", "RARE-2", "RARE-3"],
    "route_code": [None, ""],
    "trip_id": [None, ""],
    "no_do": [None],
    "stop_sequence": [None],
    "traveling_time_sec": [
        None,
        math.nan,
        0.0,
        -1.0,
        -20.5,
        4.9,
        3600.0,
        3600.5,
        90000.0,
    ],
    "average_time_sec": [None, math.nan, 0.0],
    "from_arrival_time_str": [None, "", "2026-02-30 08:00:00", "2026-02-10", "no fix"],
    "arrival_time": [None, datetime(2026, 1, 1)],
}
_STOP_SEQUENCES = (
    *[range(1, 11)] * 6,
    range(60, 70),
    range(-2, 3),
    [1, 2, 3, 1, 2, 3],
    [1, 2, 4, 5],
    [62, 63, 65],
    [1, 2**31 - 1],
    [-1, 0],
    [7],
)


def record(departure: datetime, seconds: float, **overrides) -> dict:
    """Build a valid tracking record, with optional field overrides."""
    return {
        "bus_body_no": "B-1",
        "segment_id": "S-1",
        "route_code": "R-1",
        "trip_id": "T-1",
        "stop_sequence": 1,
        "traveling_time_sec": seconds,
        "from_arrival_time_str": str(departure),
        "arrival_time": departure + timedelta(seconds=seconds),
        "average_time_sec": (seconds + 100) / 2,
        "no_do": "L-1",
        **overrides,
    }


def make_loop_records(
    no_do: str, start: datetime, seconds: list, stops=None, **overrides
) -> list[dict]:
    """Build the records for one loop, with a 20-second dwell time at each stop."""
    records = []
    for stop, duration in zip(stops or range(1, len(seconds) + 1), seconds):
        stop_fields = {"no_do": no_do, "stop_sequence": stop, "segment_id": f"S-{stop}"}
        records.append(record(start, duration, **{**stop_fields, **overrides}))
        start += timedelta(seconds=round(duration) + 20)
    return records


def numbered(records: list[dict], first_id: int = 1) -> list[dict]:
    return [
        {"row_id": row_id, **fields} for row_id, fields in enumerate(records, first_id)
    ]


def make_feed_message(message_id: int, received_at: datetime, version: dict) -> dict:
    """Convert a record that has a row ID to the feed message format."""
    arrival = version["arrival_time"] and version["arrival_time"].isoformat()
    return dict(
        version, message_id=message_id, received_at=received_at, arrival_time=arrival
    )


def make_random_trees(
    rng: random.Random, n_trees: int = 5, n_splits: int = 12
) -> list[dict]:
    feature_max = {
        "hour": 23,
        "trip_progress": 1,
        "baseline_segment_hour": 300,
        "rolling_mean_segment_5": 300,
        "segment_id_code": 8,
        "time_since_prev_arrival_sec": 40,
    }
    nodes = []
    for tree_id in range(n_trees):
        for node_id in range(2 * n_splits + 1):
            feature = rng.choice(list(feature_max))
            split = (feature, rng.uniform(0, feature_max[feature]), rng.random() < 0.5)
            internal = (2 * node_id + 1, 2 * node_id + 2, *split, 0.0, rng.random())
            leaf = (-1, -1, "", 0.0, False, rng.uniform(4, 6) / n_trees, 0.0)
            nodes.append(
                dict(
                    zip(
                        NODE_COLUMNS,
                        (tree_id, node_id, *(internal if node_id < n_splits else leaf)),
                    )
                )
            )
    return rng.sample(nodes, len(nodes))


def _starts(
    rng: random.Random, first_day: datetime, n_days: int, count: int
) -> list[datetime]:
    hours = (5.95, 8, 8, 9.9, 12, 13.9, 17, 23.9)
    offsets = (
        timedelta(rng.randrange(n_days), hours=rng.choice(hours)) for _ in range(count)
    )
    return [first_day + offset for offset in offsets]


def _make_dirty_loops(rng: random.Random, start_times: list[datetime]) -> list[dict]:
    records = []
    for i, start in enumerate(start_times):
        stops = rng.choice(_STOP_SEQUENCES)
        seconds = [
            round(rng.lognormvariate(5, 0.6), rng.choice([-1, 3])) for _ in stops
        ]
        vehicle = {
            "bus_body_no": rng.choice(["B-1", "B-1", "b-1", f"B-{start:%m%d}"]),
            "trip_id": rng.choice(["T-1", "T-1", "T-2", f"T-{start:%W}"]),
            "route_code": rng.choice(["R-1", "R-2"]),
        }
        records += make_loop_records(
            f"L-{start.month}-{i}", start, seconds, stops, **vehicle
        )
    for fields in records:
        fields["segment_id"] = rng.choice(_SEGMENT_IDS)
        for column, dirty_values in _DIRTY_VALUES.items():
            if rng.random() < 0.006 * len(dirty_values):
                fields[column] = rng.choice(dirty_values)
    return records


def _make_dirty_feed(rng: random.Random, dump: list[dict]) -> list[dict]:
    inserts = numbered(
        _make_dirty_loops(rng, _starts(rng, datetime(2026, 2, 28), 4, 40)),
        len(dump) + 1,
    )
    to_update = rng.choices(dump[:40] + inserts[:40], k=120)
    versions = inserts + [
        {**rng.choice(inserts), "row_id": old["row_id"]} for old in to_update
    ]
    messages = [
        make_feed_message(message_id, datetime(2026, 3, rng.randint(1, 3), 12), version)
        for message_id, version in enumerate(versions)
    ]
    messages += rng.sample(messages, 30) + [messages[5]] * 100
    return rng.sample(messages, len(messages))


def _make_dirty_forecasts(rng: random.Random, dump: list[dict]) -> list[dict]:
    def sample_forecast() -> float | None:
        is_dirty = rng.random() < 0.03
        return (
            rng.choice([None, math.nan, -1.0, 20.0]) if is_dirty else rng.gauss(5, 0.4)
        )

    forecasts = [
        {"row_id": row_id, "model_name": name, "pred_log": sample_forecast()}
        for row_id in range(len(dump) + 20)
        for name in ("alder", "birch", 'Elm, the "new" one')
        if rng.random() < 0.95
    ]
    return forecasts + rng.sample(forecasts, 200)


def _make_dirty_timetable(rng: random.Random) -> list[dict]:
    start_times = [None, datetime(2026, 3, 8, 1, 50), datetime(2026, 3, 8, 2, 30)]
    legs = []
    for i, start in enumerate(start_times + _starts(rng, datetime(2026, 3, 8), 2, 12)):
        for leg_idx in range(rng.choice([1, 8, 40])):
            time = (
                start + timedelta(minutes=3 * leg_idx)
                if start and rng.random() < 0.9
                else None
            )
            segment = rng.choice([*_SEGMENT_IDS, None, "NEW"])
            bus_and_trip = (f"B-{i}", f"T-{i}") if i % 3 else (None, None)
            values = (
                1000 - len(legs),
                f"P-{i}",
                leg_idx // 2,
                segment,
                time,
                *bus_and_trip,
            )
            legs.append(dict(zip(schemas.PLANNED_LEG_COLUMNS, values)))
    return legs + rng.sample(legs, 20)
