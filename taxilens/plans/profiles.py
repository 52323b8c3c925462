"""Jobs for demand and revenue profiles of kept trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import cleaning as clean
from taxilens.operators import profiles as P
from taxilens.operators import zones as Z
from taxilens.plans import sql as S
from taxilens.sources.tables import TableFolder


def _kept(spark: SparkSession, tables: str) -> DataFrame:
    return clean.clean_trips(TableFolder(spark, tables).trips())


def _kept_and_lookup(spark: SparkSession, tables: str) -> tuple[DataFrame, Z.ZoneLookup]:
    folder = TableFolder(spark, tables)
    return clean.clean_trips(folder.trips()), Z.ZoneLookup.of(folder.zones())


_DATE = "CAST(tpep_pickup_datetime AS DATE)"


def daily_trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    return P.daily_trip_counts(_kept(spark, tables))


DAILY_TRIP_COUNTS_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT {_DATE} AS pickup_date, count(*) AS trip_count, sum(fare_amount) AS total_revenue,
       avg(trip_duration_minutes) AS avg_duration
FROM kept GROUP BY 1"""


def day_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    return P.day_hour_profile(_kept(spark, tables))


DAY_HOUR_PROFILE_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT pickup_day_of_week, pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM kept GROUP BY 1, 2"""


def hourly_share_of_day(spark: SparkSession, tables: str) -> DataFrame:
    return P.hourly_share_of_day(_kept(spark, tables))


HOURLY_SHARE_OF_DAY_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
h AS (SELECT {_DATE} AS pickup_date, pickup_hour, count(*) AS trip_count FROM kept GROUP BY 1, 2)
SELECT pickup_date, pickup_hour, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY pickup_date) AS share_of_day
FROM h"""


def daily_revenue_running(spark: SparkSession, tables: str) -> DataFrame:
    return P.daily_revenue_running(_kept(spark, tables))


DAILY_REVENUE_RUNNING_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
d AS (SELECT {_DATE} AS pickup_date, sum(fare_amount) AS revenue FROM kept GROUP BY 1)
SELECT pickup_date, revenue, sum(revenue) OVER (ORDER BY pickup_date) AS running_revenue FROM d"""


def duration_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return P.duration_histogram(_kept(spark, tables))


DURATION_HISTOGRAM_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT CAST(10 * floor(trip_duration_minutes / 10) AS INTEGER) AS bucket_start, count(*) AS trips,
       avg(fare_amount) AS avg_fare
FROM kept GROUP BY 1"""


def borough_hour_matrix(spark: SparkSession, tables: str) -> DataFrame:
    kept, lookup = _kept_and_lookup(spark, tables)
    return P.borough_hour_matrix(Z.attach_pickup_borough(kept, lookup))


BOROUGH_HOUR_MATRIX_SQL = f"""WITH {S.KEPT_WITH_BOROUGH_CTE}
SELECT pickup_borough, {", ".join(f"count(*) FILTER (WHERE pickup_hour = {h}) AS h{h:02d}" for h in range(24))}
FROM kb GROUP BY pickup_borough"""


def payment_mix(spark: SparkSession, tables: str) -> DataFrame:
    return P.payment_mix(_kept(spark, tables))


PAYMENT_MIX_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
p AS (SELECT payment_type, count(*) AS trips, sum(fare_amount) AS total_fare,
             sum(coalesce(tip_amount, 0)) AS total_tip FROM kept GROUP BY payment_type)
SELECT *, trips / sum(trips) OVER () AS share FROM p"""


def vendor_stats(spark: SparkSession, tables: str) -> DataFrame:
    return P.vendor_stats(_kept(spark, tables))


VENDOR_STATS_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT VendorID, count(*) AS trips, avg(fare_amount) AS avg_fare,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(*) AS held_share
FROM kept GROUP BY VendorID"""


def zone_pair_flows(spark: SparkSession, tables: str) -> DataFrame:
    return P.zone_pair_flows(_kept(spark, tables))


ZONE_PAIR_FLOWS_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT PULocationID, DOLocationID, count(*) AS trips, sum(fare_amount) AS total_fare,
       avg(trip_duration_minutes) AS avg_duration, avg(trip_distance) AS avg_distance
FROM kept GROUP BY 1, 2"""


def pickup_zone_stats(spark: SparkSession, tables: str) -> DataFrame:
    return P.pickup_zone_stats(*_kept_and_lookup(spark, tables))


PICKUP_ZONE_STATS_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
t AS (SELECT PULocationID, count(*) AS trips, sum(fare_amount) AS revenue, avg(fare_per_mile) AS avg_fare_per_mile
      FROM kept GROUP BY 1)
SELECT t.PULocationID, z.Borough AS pickup_borough, z.Zone AS pickup_zone, trips, revenue, avg_fare_per_mile,
       trips / sum(trips) OVER () AS share
FROM t LEFT JOIN zones z ON t.PULocationID = z.LocationID"""


def top_zones_per_borough(spark: SparkSession, tables: str) -> DataFrame:
    return P.top_zones_per_borough(*_kept_and_lookup(spark, tables))


TOP_ZONES_PER_BOROUGH_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
t AS (SELECT z.Borough AS pickup_borough, CAST(z.LocationID AS BIGINT) AS pickup_zone_id, z.Zone AS pickup_zone,
             count(*) AS trip_count
      FROM kept k JOIN zones z ON k.PULocationID = z.LocationID GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_borough ORDER BY trip_count DESC, pickup_zone_id) AS INTEGER) AS rank
      FROM t)
SELECT pickup_borough, rank, pickup_zone_id, pickup_zone, trip_count FROM r WHERE rank <= 3"""


def service_zone_stats(spark: SparkSession, tables: str) -> DataFrame:
    return P.service_zone_stats(*_kept_and_lookup(spark, tables))


SERVICE_ZONE_STATS_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT z.service_zone, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM kept k LEFT JOIN zones z ON k.PULocationID = z.LocationID GROUP BY 1"""


def airport_trip_stats(spark: SparkSession, tables: str) -> DataFrame:
    return P.airport_trip_stats(*_kept_and_lookup(spark, tables))


AIRPORT_TRIP_STATS_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
a AS (SELECT CAST(LocationID AS BIGINT) AS zone_id, Zone AS zone_name FROM zones WHERE service_zone = 'Airports'),
legs AS (SELECT PULocationID AS zone_id, 'from' AS direction, fare_amount, trip_duration_minutes FROM kept
         UNION ALL
         SELECT DOLocationID, 'to', fare_amount, trip_duration_minutes FROM kept)
SELECT a.zone_id, l.direction, a.zone_name, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_duration_minutes) AS avg_duration
FROM legs l JOIN a ON l.zone_id = a.zone_id GROUP BY 1, 2, 3"""


def speed_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return P.speed_by_hour(_kept(spark, tables))


SPEED_BY_HOUR_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT pickup_hour, count(*) AS trip_count, avg(trip_distance / (trip_duration_minutes / 60)) AS avg_mph,
       sum(trip_distance) / (sum(trip_duration_minutes) / 60) AS pooled_mph
FROM kept GROUP BY pickup_hour"""


def borough_flows(spark: SparkSession, tables: str) -> DataFrame:
    kept, lookup = _kept_and_lookup(spark, tables)
    return P.borough_flows(Z.enrich(kept, lookup))


BOROUGH_FLOWS_SQL = f"""WITH {S.ENRICHED_TRIPS_CTE}
SELECT pickup_borough, dropoff_borough, count(*) AS trip_count, sum(fare_amount) AS total_fare
FROM enriched GROUP BY 1, 2"""


def tip_rate_by_borough(spark: SparkSession, tables: str) -> DataFrame:
    kept, lookup = _kept_and_lookup(spark, tables)
    return P.tip_rate_by_borough(Z.attach_pickup_borough(kept, lookup))


TIP_RATE_BY_BOROUGH_SQL = f"""WITH {S.KEPT_WITH_BOROUGH_CTE}
SELECT pickup_borough, count(*) AS card_trips, sum(coalesce(tip_amount, 0)) AS total_tip, sum(fare_amount) AS total_fare,
       sum(coalesce(tip_amount, 0)) / sum(fare_amount) AS tip_rate
FROM kb WHERE payment_type = 1 GROUP BY pickup_borough"""


def rate_code_mix(spark: SparkSession, tables: str) -> DataFrame:
    return P.rate_code_mix(_kept(spark, tables))


RATE_CODE_MIX_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
r AS (SELECT RatecodeID, count(*) AS trips, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
             avg(fare_per_mile) AS avg_fare_per_mile FROM kept GROUP BY RatecodeID)
SELECT *, trips / sum(trips) OVER () AS share FROM r"""
