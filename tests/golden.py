"""Hand-made trips and zones covering every bound of the cleaning rules (made up for the tests).

Zone id 999 is deliberately absent from the zones. Expected values follow from the rules: the
funnel is 21 -> 12 -> 7.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

ZONES = [
    (1, "North", "Harbor", "outer"),
    (2, "South", "Market", "inner"),
    (3, "South", "Market", "inner"),
    (4, "Unknown", "N/A", "N/A"),
    (5, "N/A", "Out of area", "N/A"),
]
ZONE_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


M = "2024-01-08 10:00:00"
M10 = "2024-01-08 10:10:00"
NAN = float("nan")

# trip_id, pickup, dropoff, passengers, distance, fare, pickup zone, dropoff zone, expected outcome
TRIPS = [
    (1, M, M10, 1, 2.0, 10.0, 1, 2, "kept"),
    (2, "2024-01-06 23:50:00", "2024-01-07 00:20:00", 6, 8.0, 1.0, 1, 999, "kept"),
    (3, "2024-01-07 00:00:00", "2024-01-07 02:59:59", 2, 99.9, 999.0, 2, 3, "kept"),
    (4, "2024-01-05 23:59:00", "2024-01-06 00:09:00", 1, 2.0, 2.01, 4, 5, "kept"),
    (5, "2024-01-08 10:00:00.900", "2024-01-08 10:00:01.100", 1, 1.0, 3.0, 5, 1, "kept"),
    (6, "2023-12-31 10:00:00", "2023-12-31 10:20:00", 1, 2.0, 99.98, 999, 1, "kept"),
    (7, M, M10, 1, 2.0, 10.0, 1, 2, "kept"),
    (8, M, M10, 1, 0.0, 10.0, 1, 2, "distance"),
    (9, M, M10, 1, 100.0, 10.0, 1, 2, "distance"),
    (10, M, M10, 1, NAN, 10.0, 1, 2, "distance"),
    (11, M, M10, 1, 2.0, 0.0, 1, 2, "fare"),
    (12, M, M10, 1, 2.0, -5.0, 1, 2, "fare"),
    (13, M, M10, 1, 50.0, 1000.0, 1, 2, "fare"),
    (14, M, M10, 0, 2.0, 10.0, 1, 2, "passengers"),
    (15, M, M10, 7, 2.0, 10.0, 1, 2, "passengers"),
    (16, M, M10, None, 2.0, 10.0, 1, 2, "passengers"),
    (17, M, M, 1, 2.0, 10.0, 1, 2, "duration"),
    (18, M, "2024-01-08 09:50:00", 1, 2.0, 10.0, 1, 2, "duration"),
    (19, M, "2024-01-08 13:00:00", 1, 2.0, 10.0, 1, 2, "duration"),
    (20, M, None, 1, 2.0, 10.0, 1, 2, "duration"),
    (21, M, M10, 1, 2.0, 99.99, 1, 2, "fare_per_mile"),
]
TRIP_SCHEMA = (
    "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, "
    "trip_distance double, fare_amount double, PULocationID int, DOLocationID int"
)

# trip_id -> duration, fare per mile, fare per minute, hour, day of week, weekend, pickup borough, dropoff borough
EXPECTED_DETAIL = {
    1: (10.0, 5.0, 1.0, 10, 2, 0, "North", "South"),
    2: (30.0, 0.13, 0.03, 23, 7, 1, "North", None),
    3: (179.983333, 10.0, 5.55, 0, 1, 1, "South", "South"),
    4: (10.0, 1.01, 0.2, 23, 6, 0, "Unknown", "N/A"),
    5: (0.016667, 3.0, 180.0, 10, 2, 0, "N/A", "North"),
    6: (20.0, 49.99, 5.0, 10, 1, 1, None, "North"),
    7: (10.0, 5.0, 1.0, 10, 2, 0, "North", "South"),
}

# In trip-count order, ties by borough with NULL first.
EXPECTED_BOROUGHS = [
    ("North", 3, 4.0, 7.0, 16.666667, 21.0, 10.0, 1.0),
    (None, 1, 2.0, 99.98, 20.0, 99.98, 99.98, 99.98),
    ("N/A", 1, 1.0, 3.0, 0.016667, 3.0, 3.0, 3.0),
    ("South", 1, 99.9, 999.0, 179.983333, 999.0, 999.0, 999.0),
    ("Unknown", 1, 2.0, 2.01, 10.0, 2.01, 2.01, 2.01),
]
EXPECTED_HOURLY = [(0, 1, 999.0, 99.9), (10, 4, 30.745, 1.75), (23, 2, 1.505, 5.0)]
EXPECTED_WEEKEND = [(0, 4, 6.2525, 1.75, 7.504167), (1, 3, 366.66, 36.633333, 76.661111)]


def trips(spark: SparkSession) -> DataFrame:
    rows = [(t[0], ts(t[1]), ts(t[2]), *t[3:8]) for t in TRIPS]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def zones(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ZONES, ZONE_SCHEMA)


def close(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def rows_close(actual, expected, tol: float = 1e-6) -> bool:
    return len(actual) == len(expected) and all(
        len(a) == len(e) and all(close(x, y, tol) for x, y in zip(a, e)) for a, e in zip(actual, expected)
    )
