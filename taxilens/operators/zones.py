"""Zone enrichment: role-playing lookups of the zone dimension, and checks of the dimension.

The same zone table plays two roles, pickup and dropoff, through renamed projections. Trips join
it on the zone id with a left outer join, so a trip without a matching zone keeps NULLs. The zone
table is a small dimension: it is broadcast, which sends it once to every executor and never
shuffles the trips, but only after its row count has been checked against a bound. A dimension
over the bound falls back to a shuffle join, where adaptive execution splits skewed zone ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import columns as C

# Largest dimension, in rows, that is broadcast. Three narrow columns per zone keep this well
# under executor memory; a larger table is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 200_000

ROLE_KEYS = {"pickup": C.PICKUP_ZONE_ID, "dropoff": C.DROPOFF_ZONE_ID}


def zone_roles(zones: DataFrame, role: str) -> DataFrame:
    """Rename LocationID, Borough, Zone to ``<role>_zone_id``, ``<role>_borough``, ``<role>_zone``.

    The service zone is dropped. The id is widened to bigint whatever the source type.
    """
    return zones.select(
        F.col("LocationID").cast("bigint").alias(f"{role}_zone_id"),
        F.col("Borough").alias(f"{role}_borough"),
        F.col("Zone").alias(f"{role}_zone"),
    )


@dataclass
class ZoneLookup:
    """A zone dimension together with the outcome of its size check."""

    zones: DataFrame
    rows: int | None
    broadcast: bool
    unique_ids: bool | None = None

    @classmethod
    def of(cls, zones: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> "ZoneLookup":
        """Check the dimension's size and id uniqueness in one bounded job.

        The job reads at most ``row_limit + 1`` rows. Over the limit, neither the row count nor
        uniqueness is known, and the dimension is joined without a broadcast.
        """
        head = zones.limit(row_limit + 1).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("LocationID").alias("ids"))
        seen, ids = head.first()
        if seen > row_limit:
            return cls(zones, None, False, None)
        return cls(zones, seen, True, ids == seen)

    def dimension(self, role: str, columns=None) -> DataFrame:
        dim = zone_roles(self.zones, role)
        if columns is not None:
            dim = dim.select(*columns)
        return F.broadcast(dim) if self.broadcast else dim


def attach_zone(trips: DataFrame, lookup: ZoneLookup, role: str, key: str | None = None) -> DataFrame:
    """Left-join one role of the zone dimension onto trips by zone id; both ids are kept."""
    key = key or ROLE_KEYS[role]
    dim = lookup.dimension(role)
    return trips.join(dim, trips[key] == dim[f"{role}_zone_id"], "left")


def attach_pickup_zone(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    return attach_zone(trips, lookup, "pickup")


def attach_dropoff_zone(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    return attach_zone(trips, lookup, "dropoff")


def enrich(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Attach the pickup zone, then the dropoff zone."""
    return attach_dropoff_zone(attach_pickup_zone(trips, lookup), lookup)


def attach_pickup_borough(trips: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Only the pickup borough, for reports that read nothing else of the zone."""
    dim = lookup.dimension("pickup", ["pickup_zone_id", "pickup_borough"])
    return trips.join(dim, trips[C.PICKUP_ZONE_ID] == dim["pickup_zone_id"], "left").drop("pickup_zone_id")


def zone_key_check(zones: DataFrame) -> DataFrame:
    """Zone ids held by more than one row, with their copies and distinct names in byte order.

    A repeated id would multiply trips in every report.
    """
    return (
        zones.groupBy(F.col("LocationID").cast("bigint").alias("LocationID"))
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("Zone")).alias("names"))
        .where(F.col("copies") > 1)
    )


class DuplicateZoneError(ValueError):
    """The zone dimension holds a zone id more than once."""


def require_unique_zone_ids(zones: DataFrame) -> None:
    dupes = [r["LocationID"] for r in zone_key_check(zones).select("LocationID").collect()]
    if dupes:
        raise DuplicateZoneError(f"zone ids repeat in the zone dimension: {sorted(dupes, key=str)}")


def checked_lookup(zones: DataFrame) -> ZoneLookup:
    """The lookup of a dimension without repeated ids, which would multiply trips; raises otherwise."""
    lookup = ZoneLookup.of(zones)
    if not lookup.unique_ids:
        require_unique_zone_ids(zones)
    return lookup


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Zone names, compared exactly, held by two or more distinct zone ids."""
    return (
        zones.groupBy("Zone")
        .agg(F.array_sort(F.collect_set(F.col("LocationID").cast("bigint"))).alias("ids"))
        .withColumn("id_count", F.size("ids").cast("bigint"))
        .where(F.col("id_count") > 1)
    )


def zone_misses(kept: DataFrame, zones: DataFrame) -> DataFrame:
    """Per role and zone id, kept trips whose id matches no zone.

    Trips are first reduced to counts per (role, id) with map-side partial aggregation, so the
    anti-join runs over at most one row per distinct id, never over the trips themselves.
    """
    ids = zones.select(F.col("LocationID").cast("bigint").alias("zone_id")).distinct()
    per_role = kept.groupingSets(
        [[C.PICKUP_ZONE_ID], [C.DROPOFF_ZONE_ID]], C.PICKUP_ZONE_ID, C.DROPOFF_ZONE_ID
    ).agg(F.count(F.lit(1)).alias("trips"), F.grouping_id().alias("gid"))
    counted = per_role.select(
        F.when(F.col("gid") == 1, F.lit("pickup")).otherwise(F.lit("dropoff")).alias("role"),
        F.when(F.col("gid") == 1, F.col(C.PICKUP_ZONE_ID)).otherwise(F.col(C.DROPOFF_ZONE_ID)).alias("location_id"),
        "trips",
    )
    return counted.join(ids, counted["location_id"].cast("bigint") == ids["zone_id"], "left_anti")
