"""Jobs over the trip feed: what became of its messages, and the reports as they stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import feed
from taxilens.operators.zones import checked_lookup
from taxilens.plans import sql as S
from taxilens.sources.tables import TableFolder

_PUBLISHED_SQL = f"action <> 'cancel' AND coalesce({S.VALID_PREDICATE_SQL} AND {S.DURATION_SQL} > 0 AND {S.DURATION_SQL} < 180 AND {S.FARE_PER_MILE_SQL} < 50, false)"


def delivery_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivery and pickup date, how many messages were published, replaced, cancelled or rejected."""
    return feed.delivery_lineage(TableFolder(spark, tables).table("trip_feed"))


DELIVERY_LINEAGE_SQL = f"""WITH fates AS (
    SELECT delivery, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CASE WHEN message_id < max(message_id) OVER (PARTITION BY trip_id) THEN 'replaced'
                WHEN action = 'cancel' THEN 'cancelled' WHEN {_PUBLISHED_SQL} THEN 'published' ELSE 'rejected' END AS fate
    FROM trip_feed)
SELECT delivery, pickup_date, count(*) AS messages, count(*) FILTER (fate = 'published') AS published, count(*) FILTER (fate = 'replaced') AS replaced,
       count(*) FILTER (fate = 'cancelled') AS cancelled, count(*) FILTER (fate = 'rejected') AS rejected
FROM fates GROUP BY ALL"""


def borough_report_history(spark: SparkSession, tables: str) -> DataFrame:
    """The borough report as it stood after each delivery of the feed."""
    folder = TableFolder(spark, tables)
    return feed.borough_report_history(folder.table("trip_feed"), checked_lookup(folder.zones()))


BOROUGH_REPORT_HISTORY_SQL = f"""WITH known AS (
    SELECT d.delivery AS after, f.*, row_number() OVER (PARTITION BY d.delivery, trip_id ORDER BY message_id DESC) AS place
    FROM trip_feed f JOIN (SELECT DISTINCT delivery FROM trip_feed) d ON f.delivery <= d.delivery),
trips AS (SELECT *, {S.DURATION_SQL} AS minutes FROM known WHERE place = 1 AND {_PUBLISHED_SQL})
SELECT after AS delivery, Borough AS pickup_borough, count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare,
       avg(minutes) AS avg_duration, sum(fare_amount) AS total_revenue, max(fare_amount) AS max_fare, min(fare_amount) AS min_fare
FROM trips LEFT JOIN zones ON PULocationID = LocationID GROUP BY 1, 2"""
