"""Column expressions derived from one trip row.

Every expression is a built-in Spark function, so it is evaluated inside whole-stage code
generation and behaves the same in batch and streaming plans. Timestamps are read as wall clock:
for ``timestamp_ntz`` input no session time zone takes part, so a daylight-saving change never
shifts a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
FARE = "fare_amount"
PASSENGERS = "passenger_count"
PICKUP_ZONE_ID = "PULocationID"
DROPOFF_ZONE_ID = "DOLocationID"

# Derived column names, in the order they are appended to a trip.
DURATION = "trip_duration_minutes"
FARE_PER_MILE = "fare_per_mile"
FARE_PER_MINUTE = "fare_per_minute"
PICKUP_HOUR = "pickup_hour"
PICKUP_DAY_OF_WEEK = "pickup_day_of_week"
IS_WEEKEND = "is_weekend"
DERIVED_COLUMNS = (DURATION, FARE_PER_MILE, FARE_PER_MINUTE, PICKUP_HOUR, PICKUP_DAY_OF_WEEK, IS_WEEKEND)

PICKUP_DATE = "pickup_date"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF) -> Column:
    """Signed minutes between two timestamps, each truncated to whole epoch seconds first.

    From 10:00:00.9 to 10:00:01.1 is one second. NULL when either side is NULL.
    """
    return (F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))) / F.lit(60)


def rounded_rate(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """numerator / denominator rounded half up on its shortest decimal form.

    A zero or NULL denominator gives NULL rather than an error, also under ANSI mode.
    """
    return F.round(F.try_divide(_col(numerator), _col(denominator)), scale)


def fare_per_mile(fare: Column | str = FARE, distance: Column | str = DISTANCE) -> Column:
    return rounded_rate(fare, distance)


def fare_per_minute(fare: Column | str = FARE, minutes: Column | str | None = None) -> Column:
    """Fare over the unrounded duration in minutes, rounded to cents."""
    return rounded_rate(fare, duration_minutes() if minutes is None else minutes)


def pickup_hour(pickup: Column | str = PICKUP) -> Column:
    return F.hour(_col(pickup))


def day_of_week(ts: Column | str = PICKUP) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(_col(ts))


def weekend_flag(day: Column | str) -> Column:
    """1 when the day of week is Saturday or Sunday, else 0 (also for an unknown day)."""
    return F.when(_col(day).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def pickup_date(pickup: Column | str = PICKUP) -> Column:
    """Calendar date of the pickup, wall clock."""
    return F.to_date(_col(pickup))


def hour_start(ts: Column | str = PICKUP) -> Column:
    """The start of the clock hour, wall clock."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def wall_micros(ts: Column | str = PICKUP) -> Column:
    """Microseconds since 1970 on the wall clock, whatever the session's time zone."""
    c = _col(ts)
    part = F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)
    return F.unix_timestamp(c) * F.lit(1_000_000) + part.cast("bigint") % F.lit(1_000_000)


# Raw-row expressions of the derived columns that cleaning rules test, for checks that run before
# (or without) deriving them.
RAW_EXPRESSIONS = {
    DURATION: lambda: duration_minutes(),
    FARE_PER_MILE: lambda: fare_per_mile(),
}


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime (or an ISO string), independent of any time zone.

    Going through text keeps the wall-clock value exactly; a Python datetime literal would be read
    in the local zone and converted in the session zone first.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
