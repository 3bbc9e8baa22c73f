"""Business rules and column constants shared by every job."""

from datetime import date

TRAVEL_TIME = "traveling_time_sec"
LOG_TRAVEL_TIME = "log_traveling_time"

# Deterministic sort orders, with row_id as the tiebreaker.
TIME_ORDER = ("departure_time", "row_id")
STOP_ORDER = ("stop_sequence", "row_id")

# Longer traversals indicate a parked bus or a sensor fault rather than traffic.
MAX_TRAVEL_SEC = 3600
# The timestamp interval and the measured travel time must differ by less than this.
TIMING_TOLERANCE_SEC = 2
# Dwell times are capped at one day.
MAX_DWELL_SEC = 86400
# Departure hours of the morning and evening peaks.
RUSH_HOURS = (6, 7, 8, 9, 16, 17, 18, 19)
# Number of most recent traversals per segment used to estimate current traffic.
ROLLING_WINDOW_ROWS = 5
# Weight of the global mean, in rows, when smoothing a group mean.
SMOOTHING_ROWS = 20
# Model outputs are clipped to [0, MAX_LOG_PREDICTION] before conversion to seconds.
MAX_LOG_PREDICTION = 11.0
SEED = 42

# Loops starting on or after these dates go to the validation and test splits, respectively.
VALIDATION_CUTOFF = date(2026, 2, 19)
TEST_CUTOFF = date(2026, 2, 22)
# First date whose records come from the feed instead of the dump.
FEED_START = date(2026, 3, 1)

# Model features, in the order that saved models expect.
FEATURES = (
    "hour",
    "day_of_week",
    "is_weekend",
    "is_rush_hour",
    "hour_sin",
    "hour_cos",
    "stop_sequence",
    "trip_progress",
    "loop_n_segments",
    "is_gap_suspected",
    "baseline_segment_hour",
    "rolling_mean_segment_5",
    "segment_volatility",
    "segment_id_code",
    "trip_id_code",
    "time_since_prev_arrival_sec",
    "bus_encoded",
)

# Columns that contain or leak the target (the row's travel time). Never use them as features.
LEAKING_COLUMNS = frozenset(
    {
        TRAVEL_TIME,
        LOG_TRAVEL_TIME,
        "average_time_sec",
        "arrival_time",
        "from_arrival_time_str",
        "deviation_ratio",
        "deviation_ratio_clean",
    }
)
