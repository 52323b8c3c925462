"""Jobs for statistics over kept trips: quantiles, distinct pairs, sampling, regression, outliers
and zone ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import cleaning as clean
from taxilens.operators import graph as G
from taxilens.operators import statistics as ST
from taxilens.operators import zones as Z
from taxilens.plans import sql as S
from taxilens.sources.tables import TableFolder


def _folder(spark: SparkSession, tables: str) -> TableFolder:
    return TableFolder(spark, tables)


def _kept_with_borough(spark: SparkSession, tables: str, sample_fraction: float | None = None, seed: int = 0) -> DataFrame:
    folder = _folder(spark, tables)
    trips = folder.trips()
    if sample_fraction is not None:
        trips = trips.sample(withReplacement=False, fraction=sample_fraction, seed=seed)
    return Z.attach_pickup_borough(clean.clean_trips(trips), Z.ZoneLookup.of(folder.zones()))


def approx_fare_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return ST.approx_fare_quantiles(_kept_with_borough(spark, tables))


def approx_distinct_zone_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return ST.approx_distinct_zone_pairs(_kept_with_borough(spark, tables))


SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240131


def sampled_borough_counts(spark: SparkSession, tables: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Estimated kept trips and revenue per borough from a Bernoulli sample of the trip rows.

    Every row enters the sample independently (repeated rows too) before cleaning, so the scan
    still reads every file but everything after it handles a tenth of the rows. The same seed over
    the same files gives the same sample.
    """
    return ST.scaled_sample_report(_kept_with_borough(spark, tables, fraction, seed), fraction)


def median_duration_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return ST.duration_quantiles_by_hour(clean.clean_trips(_folder(spark, tables).trips()))


MEDIAN_DURATION_BY_HOUR_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT pickup_hour, count(*) AS trips, quantile_cont(trip_duration_minutes, 0.5) AS median_duration,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_duration
FROM kept GROUP BY pickup_hour"""


def fare_linear_model(spark: SparkSession, tables: str) -> DataFrame:
    return ST.fare_linear_model(clean.clean_trips(_folder(spark, tables).trips()))


FARE_LINEAR_MODEL_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
m AS (SELECT count(*) AS n, avg(trip_distance) AS m1, avg(trip_duration_minutes) AS m2, avg(fare_amount) AS my,
             var_pop(trip_distance) AS s11, var_pop(trip_duration_minutes) AS s22,
             covar_pop(trip_distance, trip_duration_minutes) AS s12, covar_pop(trip_distance, fare_amount) AS s1y,
             covar_pop(trip_duration_minutes, fare_amount) AS s2y, var_pop(fare_amount) AS syy FROM kept),
c AS (SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
                (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM m),
r AS (SELECT k.fare_amount - (c.my - c.b1 * c.m1 - c.b2 * c.m2) - c.b1 * k.trip_distance - c.b2 * k.trip_duration_minutes AS e
      FROM kept k, c)
SELECT my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_distance, b2 AS coef_duration,
       (SELECT sqrt(avg(e * e)) FROM r) AS rmse,
       1 - (SELECT avg(e * e) FROM r) / syy AS r2,
       n
FROM c"""


def fare_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    trips = _folder(spark, tables).trips()
    return ST.fare_anomaly_scores(clean.clean_trips(trips), trips.columns)


FARE_ANOMALY_SCORES_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
s AS (SELECT PULocationID, avg(fare_per_mile) AS m, stddev_pop(fare_per_mile) AS sd FROM kept GROUP BY 1),
z AS (SELECT k.*, (k.fare_per_mile - s.m) / s.sd AS z FROM kept k JOIN s USING (PULocationID) WHERE s.sd > 0)
SELECT {S.TRIP_COLUMNS}, fare_per_mile, z FROM z WHERE abs(z) > 3"""


def zone_flow_rank(spark: SparkSession, tables: str, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of zones over kept trips from pickup to dropoff zone (both ends in zones).

    ``damping`` is the probability of following a trip rather than jumping to a random zone;
    iteration stops once the ranks change by less than ``tol`` in total.
    """
    folder = _folder(spark, tables)
    edges = G.flow_edges(clean.clean_trips(folder.trips()), folder.zones())
    return G.pagerank(edges, damping=damping, tol=tol)
