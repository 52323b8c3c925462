"""Reference SQL shared by the jobs' own checks: DuckDB text over views named after the tables.

Each job module keeps the reference SQL of its queries as top-level constants next to the code;
this module holds the pieces they share. The expressions state the same semantics in DuckDB's
dialect: ``date_diff`` counts second boundaries like the difference of truncated epoch seconds,
DuckDB's Sunday is 0 rather than 1, and half-up rounding of the shortest decimal form needs a trip
through text and DECIMAL, because DuckDB rounds the binary value.
"""

from __future__ import annotations

TRIP_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee"
)


def round_half_up_2(expr: str) -> str:
    """DuckDB text for Spark's ``round(x, 2)`` on a double."""
    return (
        f"(CASE WHEN isfinite({expr}) AND abs({expr}) < 1e15 "
        f"THEN CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) "
        f"ELSE round({expr}, 2) END)"
    )


DURATION_SQL = "(CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60)"
FARE_PER_MILE_SQL = round_half_up_2("(fare_amount / nullif(trip_distance, 0))")
FARE_PER_MINUTE_SQL = round_half_up_2(f"(fare_amount / nullif({DURATION_SQL}, 0))")
PICKUP_HOUR_SQL = "CAST(hour(tpep_pickup_datetime) AS INTEGER)"
DAY_OF_WEEK_SQL = "CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER)"
WEEKEND_SQL = f"(CASE WHEN {DAY_OF_WEEK_SQL} IN (1, 7) THEN 1 ELSE 0 END)"

VALID_PREDICATE_SQL = (
    "trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 1000 "
    "AND passenger_count > 0 AND passenger_count <= 6"
)
KEPT_PREDICATE_SQL = "trip_duration_minutes > 0 AND trip_duration_minutes < 180 AND fare_per_mile < 50"

# trips with the six derived columns appended, then valid trips and kept trips, as CTEs.
DERIVED_TRIPS_CTE = f"""derived AS (
    SELECT {TRIP_COLUMNS},
           {DURATION_SQL} AS trip_duration_minutes,
           {FARE_PER_MILE_SQL} AS fare_per_mile,
           {FARE_PER_MINUTE_SQL} AS fare_per_minute,
           {PICKUP_HOUR_SQL} AS pickup_hour,
           {DAY_OF_WEEK_SQL} AS pickup_day_of_week,
           {WEEKEND_SQL} AS is_weekend
    FROM trips
)"""

KEPT_TRIPS_CTE = f"""{DERIVED_TRIPS_CTE},
valid AS (SELECT * FROM derived WHERE {VALID_PREDICATE_SQL}),
kept AS (SELECT * FROM valid WHERE {KEPT_PREDICATE_SQL})"""

# kept trips with the pickup borough (NULL on a zone miss).
KEPT_WITH_BOROUGH_CTE = f"""{KEPT_TRIPS_CTE},
kb AS (
    SELECT k.*, z.Borough AS pickup_borough
    FROM kept k LEFT JOIN zones z ON k.PULocationID = z.LocationID
)"""

ENRICHED_COLUMNS = (
    f"{TRIP_COLUMNS}, trip_duration_minutes, fare_per_mile, fare_per_minute, pickup_hour, pickup_day_of_week, "
    "is_weekend, pickup_zone_id, pickup_borough, pickup_zone, dropoff_zone_id, dropoff_borough, dropoff_zone"
)

ENRICHED_TRIPS_CTE = f"""{KEPT_TRIPS_CTE},
enriched AS (
    SELECT k.*,
           CAST(p.LocationID AS BIGINT) AS pickup_zone_id, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
           CAST(d.LocationID AS BIGINT) AS dropoff_zone_id, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone
    FROM kept k
    LEFT JOIN zones p ON k.PULocationID = p.LocationID
    LEFT JOIN zones d ON k.DOLocationID = d.LocationID
)"""
