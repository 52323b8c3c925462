"""Jobs on fleet, demand and open data: each takes a session and a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from taxilens.operators import cleaning as clean
from taxilens.operators import demand, fleet, regions, release
from taxilens.operators.quality import month_bounds
from taxilens.operators.zones import checked_lookup
from taxilens.plans import sql as S
from taxilens.plans.cleaning import DEFAULT_MONTH
from taxilens.session import run_folder
from taxilens.sinks.writers import write_dataset
from taxilens.sources.tables import TableFolder


def _kept(spark: SparkSession, tables: str) -> DataFrame:
    return clean.clean_trips(TableFolder(spark, tables).trips())


def fleet_in_use(spark: SparkSession, tables: str) -> DataFrame:
    """Most trips under way at once, and their mean number, in each hour."""
    return fleet.fleet_in_use(_kept(spark, tables))


FLEET_IN_USE_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
hours AS (
    SELECT tpep_pickup_datetime AS begun, tpep_dropoff_datetime AS ended,
           unnest(generate_series(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
    FROM kept),
parts AS (SELECT hour_start, greatest(begun, hour_start) AS a, least(ended, hour_start + INTERVAL 1 HOUR) AS b FROM hours WHERE greatest(begun, hour_start) < ended),
steps AS (SELECT hour_start, a AS moment, 1 AS step FROM parts UNION ALL SELECT hour_start, b, -1 FROM parts),
totals AS (SELECT hour_start, moment, sum(sum(step)) OVER (PARTITION BY hour_start ORDER BY moment) AS trips FROM steps GROUP BY 1, 2),
peaks AS (SELECT hour_start, max(trips) AS peak_trips, arg_min(moment, (-trips, moment)) AS peak_at FROM totals GROUP BY 1),
means AS (SELECT hour_start, sum(epoch_us(b) - epoch_us(a)) / 3600e6 AS avg_trips FROM parts GROUP BY 1)
SELECT hour_start, CAST(peak_trips AS BIGINT) AS peak_trips, peak_at, avg_trips FROM peaks JOIN means USING (hour_start)"""


def shareable_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Per pickup zone, the share of trips that could have shared a taxi with another one."""
    return fleet.shareable_trips(_kept(spark, tables), TableFolder(spark, tables).zones())


SHAREABLE_TRIPS_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
own AS (SELECT row_number() OVER () AS trip, * FROM (SELECT DISTINCT * FROM kept)),
placed AS (SELECT * FROM own WHERE PULocationID IN (SELECT LocationID FROM zones WHERE service_zone <> 'N/A')
           AND DOLocationID IN (SELECT LocationID FROM zones WHERE service_zone <> 'N/A')),
shared AS (
    SELECT DISTINCT a.trip FROM placed a JOIN placed b ON a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID AND a.trip <> b.trip
    AND a.passenger_count + b.passenger_count <= 6 AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 300000000)
SELECT PULocationID, count(*) AS trips, count(shared.trip) AS shareable, count(shared.trip) / count(*) AS share
FROM own LEFT JOIN shared USING (trip) GROUP BY 1"""


def zone_wait_times(spark: SparkSession, tables: str) -> DataFrame:
    """How long taxis wait for their next passenger, per zone and hour of the dropoff."""
    return demand.zone_wait_times(_kept(spark, tables), TableFolder(spark, tables).zones())


def demand_shifts(spark: SparkSession, tables: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """When each zone's demand moved to a new level within the month, and for how long."""
    return demand.demand_shifts(_kept(spark, tables), *month_bounds(month))


def driver_earnings_outlook(spark: SparkSession, tables: str) -> DataFrame:
    """What a driver can expect to earn until midnight from each zone and hour."""
    return demand.driver_earnings_outlook(_kept(spark, tables))


def travel_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Zones grouped into regions that most trips stay within."""
    return regions.travel_regions(_kept(spark, tables), TableFolder(spark, tables).zones())


@dataclass
class OpenRelease:
    path: str
    released: int
    withheld: int


def publish_open_trips(kept: DataFrame, zones: DataFrame, output: str) -> OpenRelease:
    """Write the open release of trips to ``output``, replacing an earlier one, and count what is withheld."""
    counts = Observation("open_release")
    trips = release.released_trips(kept, checked_lookup(zones)).observe(counts, F.count("level").alias("released"), F.count_if(F.col("level").isNull()).alias("withheld"))
    write_dataset(trips.where("level is not null"), output)
    return OpenRelease(output, **counts.get)


def open_trip_release(spark: SparkSession, tables: str) -> DataFrame:
    """Trips as they can be published without exposing a passenger, written and read back."""
    published = publish_open_trips(_kept(spark, tables), TableFolder(spark, tables).zones(), run_folder(spark, "open-trips"))
    return spark.read.parquet(published.path)


OPEN_TRIP_RELEASE_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
own AS (
    SELECT PULocationID, DOLocationID, p.Borough AS pb, d.Borough AS db, date_trunc('hour', tpep_pickup_datetime) AS h, CAST(tpep_pickup_datetime AS DATE) AS day, fare_amount
    FROM (SELECT DISTINCT * FROM kept) k LEFT JOIN zones p ON k.PULocationID = p.LocationID LEFT JOIN zones d ON k.DOLocationID = d.LocationID),
one AS (SELECT *, count(*) OVER (PARTITION BY PULocationID, DOLocationID, h) >= 10 AS first FROM own),
two AS (SELECT *, count(*) FILTER (NOT first) OVER (PARTITION BY pb, db, h) >= 10 AS second FROM one),
three AS (SELECT *, count(*) FILTER (NOT first AND NOT second) OVER (PARTITION BY pb, db, day) >= 10 AS third FROM two)
SELECT CASE WHEN first THEN 1 WHEN second THEN 2 ELSE 3 END AS level, CASE WHEN first THEN PULocationID END AS pickup_zone_id,
       CASE WHEN first THEN DOLocationID END AS dropoff_zone_id, pb AS pickup_borough, db AS dropoff_borough,
       CASE WHEN first OR second THEN h ELSE CAST(day AS TIMESTAMP) END AS pickup_time, fare_amount
FROM three WHERE first OR second OR third"""
