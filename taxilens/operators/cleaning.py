"""Cleaning: validity filters, derived columns and the rules on derived values.

Every function here is a lazy ``DataFrame -> DataFrame`` transformation with no action and no
shuffle, so the whole cleaning step runs as one pipelined stage next to the scan and serves batch
and streaming plans alike. Filters on stored columns are plain comparisons and reach the Parquet
reader as pushed filters; the rules on derived values run right after the projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import columns as C
from taxilens.functions import rules as R


def apply_rules(trips: DataFrame, rules) -> DataFrame:
    """Keep rows passing every rule; NULL and NaN values fail."""
    return trips.where(R.conjunction(tuple(rules)))


def filter_distance(trips: DataFrame) -> DataFrame:
    """Keep 0 < trip_distance < 100."""
    return apply_rules(trips, [R.DISTANCE_RULE])


def filter_fare(trips: DataFrame) -> DataFrame:
    """Keep 0 < fare_amount < 1000."""
    return apply_rules(trips, [R.FARE_RULE])


def filter_passengers(trips: DataFrame) -> DataFrame:
    """Keep 0 < passenger_count <= 6."""
    return apply_rules(trips, [R.PASSENGER_RULE])


def valid_trips(trips: DataFrame, rules: R.CleaningRules = R.TRIP_RULES) -> DataFrame:
    """The validity filter: distance, fare and passenger rules together, before any derivation."""
    return apply_rules(trips, rules.validity)


def with_trip_duration(trips: DataFrame) -> DataFrame:
    return trips.withColumn(C.DURATION, C.duration_minutes())


def with_fare_per_mile(trips: DataFrame) -> DataFrame:
    return trips.withColumn(C.FARE_PER_MILE, C.fare_per_mile())


def with_fare_per_minute(trips: DataFrame) -> DataFrame:
    return trips.withColumn(C.FARE_PER_MINUTE, C.fare_per_minute())


def with_pickup_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn(C.PICKUP_HOUR, C.pickup_hour())


def with_pickup_day_of_week(trips: DataFrame) -> DataFrame:
    return trips.withColumn(C.PICKUP_DAY_OF_WEEK, C.day_of_week())


def with_weekend_flag(trips: DataFrame) -> DataFrame:
    return trips.withColumn(C.IS_WEEKEND, C.weekend_flag(C.day_of_week()))


def derive_metrics(trips: DataFrame) -> DataFrame:
    """Append the six derived columns, in order, keeping every input column.

    Two projection layers: the fare rate per minute reads the unrounded duration and the weekend
    flag reads the day of week. Catalyst collapses them into one projection.
    """
    return trips.withColumns(
        {
            C.DURATION: C.duration_minutes(),
            C.FARE_PER_MILE: C.fare_per_mile(),
        }
    ).withColumns(
        {
            C.FARE_PER_MINUTE: C.fare_per_minute(minutes=F.col(C.DURATION)),
            C.PICKUP_HOUR: C.pickup_hour(),
            C.PICKUP_DAY_OF_WEEK: C.day_of_week(),
        }
    ).withColumn(C.IS_WEEKEND, C.weekend_flag(F.col(C.PICKUP_DAY_OF_WEEK)))


def filter_duration(derived: DataFrame) -> DataFrame:
    """Keep 0 < trip_duration_minutes < 180 (a NULL timestamp fails)."""
    return apply_rules(derived, [R.DURATION_RULE])


def filter_fare_per_mile(derived: DataFrame) -> DataFrame:
    """Keep a rounded fare per mile below 50; there is no lower bound."""
    return apply_rules(derived, [R.FARE_PER_MILE_RULE])


def clean_trips(trips: DataFrame, rules: R.CleaningRules = R.TRIP_RULES) -> DataFrame:
    """Validity filter, the six derived columns, then the duration and fare-per-mile rules.

    Out-of-month and repeated trips stay. Cleaning is idempotent: cleaning the output again (after
    dropping the derived columns) keeps every row. ``rules`` replaces the preset bounds.
    """
    return apply_rules(derive_metrics(valid_trips(trips, rules)), rules.derived)


def project_metrics(kept: DataFrame) -> DataFrame:
    """The six metric columns of a cleaned trip."""
    return kept.select(C.DISTANCE, C.FARE, C.DURATION, C.FARE_PER_MILE, C.PICKUP_HOUR, C.IS_WEEKEND)

