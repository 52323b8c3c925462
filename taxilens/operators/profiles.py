"""Demand and revenue profiles of kept trips: by date, hour, zone, payment, vendor and zone pair.

All of them aggregate the trips first, with partial aggregation in every scan task, and only then
join, rank or compute shares on the aggregated rows, whose number is bounded by the group keys
(dates, hours, zone ids, payment codes), never by the trips. Shares of the whole use a stored
aggregate and one total; the running daily total orders one row per calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import columns as C
from taxilens.operators.zones import ZoneLookup
from taxilens.session import checkpointed

def _count(name: str = "trip_count"):
    return F.count(F.lit(1)).alias(name)

def share_of_total(agg: DataFrame, count_col: str, name: str = "share", by: list[str] | None = None) -> DataFrame:
    """``count_col`` over its sum, per ``by`` group or over all rows of an aggregated table.

    Per group, a window partitioned by ``by`` does it. Over all rows, the aggregate is stored once
    with a reliable checkpoint and its total is read as one number, so no task ever has to hold
    every group, however many distinct keys the data has.
    """
    if by:
        return agg.withColumn(name, F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*by)))
    stored = checkpointed(agg)
    total = stored.agg(F.sum(count_col)).first()[0]
    return stored.withColumn(name, F.col(count_col) / F.lit(total))


def daily_trip_counts(kept: DataFrame) -> DataFrame:
    return kept.groupBy(C.pickup_date().alias(C.PICKUP_DATE)).agg(
        _count(), F.sum(C.FARE).alias("total_revenue"), F.avg(C.DURATION).alias("avg_duration")
    )

def day_hour_profile(kept: DataFrame) -> DataFrame:
    return kept.groupBy(C.PICKUP_DAY_OF_WEEK, C.PICKUP_HOUR).agg(_count(), F.avg(C.FARE).alias("avg_fare"))

def hourly_share_of_day(kept: DataFrame) -> DataFrame:
    agg = kept.groupBy(C.pickup_date().alias(C.PICKUP_DATE), C.PICKUP_HOUR).agg(_count())
    return share_of_total(agg, "trip_count", "share_of_day", by=[C.PICKUP_DATE])

def daily_revenue_running(kept: DataFrame) -> DataFrame:
    """Daily fare revenue with a running total in date order.

    The running window spans all dates, so it runs in one task over one row per calendar date.
    """
    daily = kept.groupBy(C.pickup_date().alias(C.PICKUP_DATE)).agg(F.sum(C.FARE).alias("revenue"))
    w = Window.orderBy(C.PICKUP_DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w))

def duration_histogram(kept: DataFrame, width_minutes: int = 10) -> DataFrame:
    bucket = (F.floor(F.col(C.DURATION) / width_minutes) * width_minutes).cast("int")
    return kept.groupBy(bucket.alias("bucket_start")).agg(_count("trips"), F.avg(C.FARE).alias("avg_fare"))

def borough_hour_matrix(with_borough: DataFrame, borough: str = "pickup_borough") -> DataFrame:
    """One row per borough, one trip count per hour of day (h00 to h23, 0 when none).

    Twenty-four conditional counts in one aggregation: a single pass with map-side combining, and
    no extra job to discover the pivot values.
    """
    hour = F.col(C.PICKUP_HOUR)
    return with_borough.groupBy(borough).agg(*[F.count_if(hour == h).alias(f"h{h:02d}") for h in range(24)])

def payment_mix(kept: DataFrame) -> DataFrame:
    agg = kept.groupBy("payment_type").agg(
        _count("trips"),
        F.sum(C.FARE).alias("total_fare"),
        F.sum(F.coalesce(F.col("tip_amount"), F.lit(0.0))).alias("total_tip"),
    )
    return share_of_total(agg, "trips")

def vendor_stats(kept: DataFrame) -> DataFrame:
    return kept.groupBy("VendorID").agg(
        _count("trips"),
        F.avg(C.FARE).alias("avg_fare"),
        (F.count_if(F.col("store_and_fwd_flag") == "Y") / F.count(F.lit(1))).alias("held_share"),
    )

def zone_pair_flows(kept: DataFrame) -> DataFrame:
    return kept.groupBy(C.PICKUP_ZONE_ID, C.DROPOFF_ZONE_ID).agg(
        _count("trips"),
        F.sum(C.FARE).alias("total_fare"),
        F.avg(C.DURATION).alias("avg_duration"),
        F.avg(C.DISTANCE).alias("avg_distance"),
    )

def pickup_zone_totals(kept: DataFrame) -> DataFrame:
    """Per pickup zone id: trips, revenue and mean rounded fare per mile."""
    return kept.groupBy(C.PICKUP_ZONE_ID).agg(
        _count("trips"), F.sum(C.FARE).alias("revenue"), F.avg(C.FARE_PER_MILE).alias("avg_fare_per_mile")
    )

def pickup_zone_stats(kept: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Per pickup zone id, with the zone's borough and name (NULL for ids missing from zones)."""
    totals = pickup_zone_totals(kept)
    dim = lookup.dimension("pickup")
    named = totals.join(dim, totals[C.PICKUP_ZONE_ID] == dim["pickup_zone_id"], "left")
    return share_of_total(
        named.select(C.PICKUP_ZONE_ID, "pickup_borough", "pickup_zone", "trips", "revenue", "avg_fare_per_mile"), "trips"
    )

def top_zones_per_borough(kept: DataFrame, lookup: ZoneLookup, top: int = 3) -> DataFrame:
    """The ``top`` busiest pickup zones of each borough; ties go to the lower zone id."""
    totals = kept.groupBy(C.PICKUP_ZONE_ID).agg(_count())
    dim = lookup.dimension("pickup")
    named = totals.join(dim, totals[C.PICKUP_ZONE_ID] == dim["pickup_zone_id"], "inner")
    w = Window.partitionBy("pickup_borough").orderBy(F.col("trip_count").desc(), F.col("pickup_zone_id").asc())
    ranked = named.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("pickup_borough", "rank", "pickup_zone_id", "pickup_zone", "trip_count")

def service_zone_stats(kept: DataFrame, lookup: ZoneLookup) -> DataFrame:
    """Kept trips by the pickup zone's service zone (NULL when the id matches no zone).

    Trips are first totalled per pickup zone id, so the join and the regrouping run over one row
    per id. Means are recombined from sums and counts.
    """
    totals = kept.groupBy(C.PICKUP_ZONE_ID).agg(
        _count("n"), F.sum(C.FARE).alias("fare_sum"), F.sum(C.DISTANCE).alias("distance_sum"),
        F.count(C.FARE).alias("fare_n"), F.count(C.DISTANCE).alias("distance_n"),
    )
    service = lookup.zones.select(F.col("LocationID").cast("bigint").alias("zone_id"), "service_zone")
    service = F.broadcast(service) if lookup.broadcast else service
    joined = totals.join(service, totals[C.PICKUP_ZONE_ID] == service["zone_id"], "left")
    return joined.groupBy("service_zone").agg(
        F.sum("n").alias("trip_count"),
        (F.sum("fare_sum") / F.sum("fare_n")).alias("avg_fare"),
        (F.sum("distance_sum") / F.sum("distance_n")).alias("avg_distance"),
    )

def airport_trip_stats(kept: DataFrame, lookup: ZoneLookup, service_zone: str = "Airports") -> DataFrame:
    """Kept trips from (pickup) or to (dropoff) airport zones, by zone and direction.

    One aggregation with two grouping sets, per pickup id and per dropoff id, reads the trips once;
    the airport zones are attached to the aggregated rows. An airport-to-airport trip counts in
    both directions.
    """
    per_id = kept.groupingSets([[C.PICKUP_ZONE_ID], [C.DROPOFF_ZONE_ID]], C.PICKUP_ZONE_ID, C.DROPOFF_ZONE_ID).agg(
        F.grouping_id().alias("gid"),
        _count("trips"),
        F.avg(C.FARE).alias("avg_fare"),
        F.avg(C.DURATION).alias("avg_duration"),
    )
    pickup_side = F.col("gid") == 1
    by_direction = per_id.select(
        F.when(pickup_side, F.col(C.PICKUP_ZONE_ID)).otherwise(F.col(C.DROPOFF_ZONE_ID)).cast("bigint").alias("zone_id"),
        F.when(pickup_side, F.lit("from")).otherwise(F.lit("to")).alias("direction"),
        "trips",
        "avg_fare",
        "avg_duration",
    )
    airports = lookup.zones.where(F.col("service_zone") == service_zone).select(
        F.col("LocationID").cast("bigint").alias("airport_id"), F.col("Zone").alias("zone_name")
    )
    airports = F.broadcast(airports) if lookup.broadcast else airports
    joined = by_direction.join(airports, by_direction["zone_id"] == airports["airport_id"], "inner")
    return joined.select("zone_id", "direction", "zone_name", "trips", "avg_fare", "avg_duration")


def speed_by_hour(kept: DataFrame) -> DataFrame:
    """Mean trip speed in miles per hour per pickup hour: a congestion profile of the day.

    ``avg_mph`` is the mean of each trip's own speed; ``pooled_mph`` is total miles over total
    hours, which weighs long trips more.
    """
    mph = F.col(C.DISTANCE) / (F.col(C.DURATION) / 60)
    return kept.groupBy(C.PICKUP_HOUR).agg(
        _count(),
        F.avg(mph).alias("avg_mph"),
        (F.sum(C.DISTANCE) / (F.sum(C.DURATION) / 60)).alias("pooled_mph"),
    )


def borough_flows(enriched: DataFrame) -> DataFrame:
    """Kept trips and fare revenue per (pickup borough, dropoff borough); NULL for zone misses."""
    return enriched.groupBy("pickup_borough", "dropoff_borough").agg(_count(), F.sum(C.FARE).alias("total_fare"))


def tip_rate_by_borough(with_borough: DataFrame, card_payment: int = 1) -> DataFrame:
    """Card-paid kept trips per pickup borough: tips over fares (tips are recorded for cards only)."""
    card = with_borough.where(F.col("payment_type") == card_payment)
    return card.groupBy("pickup_borough").agg(
        _count("card_trips"),
        F.sum(F.coalesce(F.col("tip_amount"), F.lit(0.0))).alias("total_tip"),
        F.sum(C.FARE).alias("total_fare"),
    ).withColumn("tip_rate", F.col("total_tip") / F.col("total_fare"))


def rate_code_mix(kept: DataFrame) -> DataFrame:
    """Per rate code (NULL its own group): kept trips, their share, mean fare, distance and fare per mile."""
    agg = kept.groupBy("RatecodeID").agg(
        _count("trips"),
        F.avg(C.FARE).alias("avg_fare"),
        F.avg(C.DISTANCE).alias("avg_distance"),
        F.avg(C.FARE_PER_MILE).alias("avg_fare_per_mile"),
    )
    return share_of_total(agg, "trips")
