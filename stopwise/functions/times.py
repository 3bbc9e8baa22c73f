"""Wall-clock time expressions whose results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    lit,
    make_dt_interval,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

from stopwise.settings import RUSH_HOURS

# yyyy-MM-dd HH:mm:ss, allowing a T separator, up to six fractional digits and surrounding spaces.
TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})? *\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column, time_format: str | None = None) -> Column:
    """Parse a string as `timestamp_ntz`, returning null for malformed input or invalid dates.

    `time_format` overrides the default format with a Spark datetime pattern that has no time zone.
    """
    if time_format is None:
        return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    # Parse as UTC so that daylight saving in the session time zone cannot shift the result.
    instant = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{time_format} X"))
    return expr(_EPOCH) + unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")


def epoch_minutes(time: Column) -> Column:
    """Convert a wall-clock time to whole minutes since the epoch."""
    return floor(seconds_between(expr(_EPOCH), time) / 60)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`.

    Uses subtraction because `timestamp_diff` converts through the session time zone and is off
    by an hour for times that fall in a daylight saving gap.
    """
    return (end - start).cast("decimal(18,6)").cast("double")


def start_of_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour. Unlike `date_trunc`, this returns `timestamp_ntz`."""
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=F.hour(time))


def is_rush_hour(hour: Column) -> Column:
    """Check whether an hour of day falls in the morning or evening peak."""
    return hour.isin(*RUSH_HOURS)
