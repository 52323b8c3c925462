"""An open release of trips in which each one looks like at least nine others.

Place and time are made coarser step by step: zones and hour, boroughs and hour, boroughs and date. The
groups are counted on sums per pair of zones and hour, never on the trips themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import columns as C
from taxilens.operators.quality import rows_together
from taxilens.operators.zones import ZoneLookup

#: Fewest trips that have to look alike.
ALIKE = 10


def released_trips(kept: DataFrame, lookup: ZoneLookup, alike: int = ALIKE) -> DataFrame:
    """Every trip as it can be released; ``level`` is NULL for those that have to be withheld.

    Rows that are equal in every column are one trip. ``level`` 1 keeps the zones, 2 the boroughs and the
    hour, 3 the boroughs and the date. Boroughs are NULL for ids without a zone, and NULLs are alike.
    """
    keys = [C.PICKUP_ZONE_ID, C.DROPOFF_ZONE_ID, "hour"]
    trips = rows_together(kept).distinct().select(C.PICKUP_ZONE_ID, C.DROPOFF_ZONE_ID, C.hour_start().alias("hour"), C.FARE)
    cells = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    for role, key in (("pickup", C.PICKUP_ZONE_ID), ("dropoff", C.DROPOFF_ZONE_ID)):
        cells = cells.join(lookup.dimension(role, [f"{role}_zone_id", f"{role}_borough"]), F.col(key) == F.col(f"{role}_zone_id"), "left").drop(f"{role}_zone_id")
    boroughs, date = ["pickup_borough", "dropoff_borough"], F.to_date("hour")
    level = F.when(F.col("n") >= alike, 1)
    for number, time in ((2, F.col("hour")), (3, date)):
        cells = cells.withColumn("level", level)
        rest = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*boroughs, time))
        level = F.coalesce("level", F.when(rest >= alike, number))
    cells = cells.withColumn("level", level).drop("n")
    exact = F.col("level") == 1
    return trips.join(cells, keys).select(
        "level", F.when(exact, F.col(C.PICKUP_ZONE_ID)).alias("pickup_zone_id"), F.when(exact, F.col(C.DROPOFF_ZONE_ID)).alias("dropoff_zone_id"), *boroughs,
        F.when(F.col("level") == 3, date.cast("timestamp_ntz")).otherwise(F.col("hour")).alias("pickup_time"), C.FARE,
    )
