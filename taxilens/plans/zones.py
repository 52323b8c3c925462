"""Jobs that attach or check the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import cleaning as clean
from taxilens.operators import zones as Z
from taxilens.plans import sql as S
from taxilens.plans.cleaning import DERIVED_COLUMNS_SQL
from taxilens.sources.tables import TableFolder


def kept_and_lookup(spark: SparkSession, tables: str) -> tuple[DataFrame, Z.ZoneLookup]:
    folder = TableFolder(spark, tables)
    return clean.clean_trips(folder.trips()), Z.ZoneLookup.of(folder.zones())


def zone_roles(spark: SparkSession, tables: str, role: str = "pickup") -> DataFrame:
    return Z.zone_roles(TableFolder(spark, tables).zones(), role)


ZONE_ROLES_SQL = "SELECT CAST(LocationID AS BIGINT) AS pickup_zone_id, Borough AS pickup_borough, Zone AS pickup_zone FROM zones"


def join_pickup_zone(spark: SparkSession, tables: str) -> DataFrame:
    kept, lookup = kept_and_lookup(spark, tables)
    return Z.attach_pickup_zone(kept, lookup)


JOIN_PICKUP_ZONE_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT {DERIVED_COLUMNS_SQL}, CAST(z.LocationID AS BIGINT) AS pickup_zone_id, z.Borough AS pickup_borough, z.Zone AS pickup_zone
FROM kept k LEFT JOIN zones z ON k.PULocationID = z.LocationID"""


def join_dropoff_zone(spark: SparkSession, tables: str) -> DataFrame:
    kept, lookup = kept_and_lookup(spark, tables)
    return Z.attach_dropoff_zone(kept, lookup)


JOIN_DROPOFF_ZONE_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT {DERIVED_COLUMNS_SQL}, CAST(z.LocationID AS BIGINT) AS dropoff_zone_id, z.Borough AS dropoff_borough, z.Zone AS dropoff_zone
FROM kept k LEFT JOIN zones z ON k.DOLocationID = z.LocationID"""


def enriched_trips(spark: SparkSession, tables: str) -> DataFrame:
    """The published detail: kept trips with derived columns and both zones."""
    kept, lookup = kept_and_lookup(spark, tables)
    return Z.enrich(kept, lookup)


ENRICHED_TRIPS_SQL = f"WITH {S.ENRICHED_TRIPS_CTE} SELECT {S.ENRICHED_COLUMNS} FROM enriched"


def zone_key_check(spark: SparkSession, tables: str) -> DataFrame:
    return Z.zone_key_check(TableFolder(spark, tables).zones())


ZONE_KEY_CHECK_SQL = """SELECT CAST(LocationID AS BIGINT) AS LocationID, count(*) AS copies,
       list_sort(list_distinct(list(Zone))) AS names
FROM zones GROUP BY 1 HAVING count(*) > 1"""


def zone_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return Z.zone_name_collisions(TableFolder(spark, tables).zones())


ZONE_NAME_COLLISIONS_SQL = """SELECT Zone, list_sort(list_distinct(list(CAST(LocationID AS BIGINT)))) AS ids,
       CAST(count(DISTINCT LocationID) AS BIGINT) AS id_count
FROM zones GROUP BY Zone HAVING count(DISTINCT LocationID) > 1"""


def zone_misses(spark: SparkSession, tables: str) -> DataFrame:
    folder = TableFolder(spark, tables)
    return Z.zone_misses(clean.clean_trips(folder.trips()), folder.zones())


ZONE_MISSES_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT 'pickup' AS role, PULocationID AS location_id, count(*) AS trips FROM kept
WHERE PULocationID NOT IN (SELECT LocationID FROM zones) GROUP BY 2
UNION ALL
SELECT 'dropoff', DOLocationID, count(*) FROM kept
WHERE DOLocationID NOT IN (SELECT LocationID FROM zones) GROUP BY 2"""
