"""Jobs for the predictive reports: next-day zone demand and a trip duration model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import cleaning as clean
from taxilens.operators import models as M
from taxilens.operators.quality import month_bounds
from taxilens.plans import sql as S
from taxilens.plans.cleaning import DEFAULT_MONTH
from taxilens.sources.tables import TableFolder


def demand_forecast(spark: SparkSession, tables: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips per pickup zone and hour forecast for the day after ``month``, with zone names."""
    folder = TableFolder(spark, tables)
    start, end = month_bounds(month)
    forecast = M.demand_forecast(clean.clean_trips(folder.trips()), start.date(), end.date())
    names = folder.zones().selectExpr("CAST(LocationID AS BIGINT) AS zone_id", "Borough AS pickup_borough", "Zone AS pickup_zone")
    joined = forecast.join(names, forecast["PULocationID"] == names["zone_id"], "left").drop("zone_id")
    return joined.select("PULocationID", "pickup_borough", "pickup_zone", "forecast_date", "pickup_hour", "forecast_trips", "all_days_mean", "history_days")


def duration_model(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy of a duration model against an hourly-mean baseline."""
    return M.duration_model(clean.clean_trips(TableFolder(spark, tables).trips()), spark)


def zone_hour_anomalies(spark: SparkSession, tables: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Zone-hours of the month whose kept-trip count is far from their usual same-weekday count."""
    start, end = month_bounds(month)
    return M.zone_hour_anomalies(clean.clean_trips(TableFolder(spark, tables).trips()), start.date(), end.date())


ZONE_HOUR_ANOMALIES_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
h AS (SELECT * FROM kept WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'),
c AS (SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_hour, count(*) AS trips FROM h GROUP BY 1, 2, 3),
z AS (SELECT DISTINCT PULocationID FROM h),
cells AS (SELECT z.PULocationID, CAST(t.cell AS DATE) AS pickup_date, CAST(hour(t.cell) AS INTEGER) AS pickup_hour,
                 dayofweek(t.cell) AS dow
          FROM z, (SELECT range AS cell FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 HOUR)) t),
g AS (SELECT cells.*, coalesce(c.trips, 0) AS trips FROM cells LEFT JOIN c USING (PULocationID, pickup_date, pickup_hour)),
s AS (SELECT *, count(*) OVER w AS n, sum(trips) OVER w AS total FROM g WINDOW w AS (PARTITION BY PULocationID, pickup_hour, dow)),
e AS (SELECT *, (total - trips) / (n - 1) AS expected_trips FROM s WHERE n > 1)
SELECT PULocationID, pickup_date, pickup_hour, CAST(trips AS BIGINT) AS trips, expected_trips,
       2 * (sqrt(trips + 0.375) - sqrt(expected_trips + 0.375)) AS deviation
FROM e WHERE abs(2 * (sqrt(trips + 0.375) - sqrt(expected_trips + 0.375))) > 3"""
