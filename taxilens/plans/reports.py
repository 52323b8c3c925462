"""Jobs for the three published reports, their ranked forms and the one-pass form.

A report reads only the zone columns it groups by. The borough report joins the pickup zone alone;
the hourly and weekend reports need no zone at all. With unique zone ids (checked by
``zone_key_check``) this equals grouping the full detail, and it keeps the per-trip work to one
broadcast probe at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import cleaning as clean
from taxilens.operators import reports as rep
from taxilens.operators import zones as Z
from taxilens.plans import sql as S
from taxilens.sources.tables import TableFolder


def kept_with_pickup_borough(spark: SparkSession, tables: str) -> DataFrame:
    folder = TableFolder(spark, tables)
    return Z.attach_pickup_borough(clean.clean_trips(folder.trips()), Z.ZoneLookup.of(folder.zones()))


def kept(spark: SparkSession, tables: str) -> DataFrame:
    return clean.clean_trips(TableFolder(spark, tables).trips())


def borough_stats(spark: SparkSession, tables: str) -> DataFrame:
    return rep.borough_report(kept_with_pickup_borough(spark, tables))


_BOROUGH_MEASURES_SQL = """count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare,
       avg(trip_duration_minutes) AS avg_duration, sum(fare_amount) AS total_revenue,
       max(fare_amount) AS max_fare, min(fare_amount) AS min_fare"""

BOROUGH_STATS_SQL = f"""WITH {S.KEPT_WITH_BOROUGH_CTE}
SELECT pickup_borough, {_BOROUGH_MEASURES_SQL}
FROM kb GROUP BY pickup_borough"""


def hourly_stats(spark: SparkSession, tables: str) -> DataFrame:
    return rep.hourly_report(kept(spark, tables))


HOURLY_STATS_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM kept GROUP BY pickup_hour"""


def weekend_stats(spark: SparkSession, tables: str) -> DataFrame:
    return rep.weekend_report(kept(spark, tables))


WEEKEND_STATS_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT is_weekend, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       avg(trip_duration_minutes) AS avg_duration
FROM kept GROUP BY is_weekend"""


def boroughs_by_volume(spark: SparkSession, tables: str) -> DataFrame:
    return rep.boroughs_by_volume(borough_stats(spark, tables))


BOROUGHS_BY_VOLUME_SQL = f"""WITH {S.KEPT_WITH_BOROUGH_CTE},
b AS (SELECT pickup_borough, {_BOROUGH_MEASURES_SQL} FROM kb GROUP BY pickup_borough)
SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, pickup_borough ASC NULLS FIRST) AS INTEGER) AS position, *
FROM b"""


def hours_in_order(spark: SparkSession, tables: str) -> DataFrame:
    return rep.hours_in_order(hourly_stats(spark, tables))


HOURS_IN_ORDER_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
h AS (SELECT pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
      FROM kept GROUP BY pickup_hour)
SELECT CAST(row_number() OVER (ORDER BY pickup_hour) AS INTEGER) AS position, * FROM h"""

PREVIEW_ROWS = 5


def preview_top_n(spark: SparkSession, tables: str, n: int = PREVIEW_ROWS) -> DataFrame:
    return rep.preview_top_n(kept(spark, tables), n)


PREVIEW_TOP_N_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY trip_duration_minutes DESC, fare_amount DESC, trip_distance DESC,
                                        fare_per_mile DESC, pickup_hour DESC, is_weekend DESC) AS INTEGER) AS rank,
       trip_distance, fare_amount, trip_duration_minutes, fare_per_mile, pickup_hour, is_weekend
FROM kept
ORDER BY rank LIMIT {PREVIEW_ROWS}"""


def all_reports(spark: SparkSession, tables: str) -> DataFrame:
    return rep.all_reports(kept_with_pickup_borough(spark, tables))


ALL_REPORTS_SQL = f"""WITH {S.KEPT_WITH_BOROUGH_CTE}
SELECT 'borough' AS report, pickup_borough, CAST(NULL AS INTEGER) AS pickup_hour, CAST(NULL AS INTEGER) AS is_weekend,
       count(*) AS trip_count, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
       avg(trip_duration_minutes) AS avg_duration, sum(fare_amount) AS total_revenue,
       max(fare_amount) AS max_fare, min(fare_amount) AS min_fare
FROM kb GROUP BY pickup_borough
UNION ALL
SELECT 'hourly', NULL, pickup_hour, NULL, count(*), avg(trip_distance), avg(fare_amount), NULL, NULL, NULL, NULL
FROM kb GROUP BY pickup_hour
UNION ALL
SELECT 'weekend', NULL, NULL, is_weekend, count(*), avg(trip_distance), avg(fare_amount), avg(trip_duration_minutes),
       NULL, NULL, NULL
FROM kb GROUP BY is_weekend"""


def dropoff_borough_stats(spark: SparkSession, tables: str) -> DataFrame:
    folder = TableFolder(spark, tables)
    lookup = Z.ZoneLookup.of(folder.zones())
    dim = lookup.dimension("dropoff", ["dropoff_zone_id", "dropoff_borough"])
    trips = clean.clean_trips(folder.trips())
    with_borough = trips.join(dim, trips["DOLocationID"] == dim["dropoff_zone_id"], "left")
    return rep.borough_report(with_borough, "dropoff_borough")


DROPOFF_BOROUGH_STATS_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT z.Borough AS dropoff_borough, {_BOROUGH_MEASURES_SQL}
FROM kept k LEFT JOIN zones z ON k.DOLocationID = z.LocationID GROUP BY 1"""
