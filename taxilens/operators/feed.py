"""Trips as a feed of messages that report, correct and cancel them after the fact.

Every message carries all values of its trip, so the one with the highest number stands for the trip,
whichever delivery brought it. A trip is published if that message is no cancellation and passes the
cleaning rules. Messages are reduced to one per trip by an aggregation that starts inside every scan
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import columns as C
from taxilens.functions import rules as R
from taxilens.operators.reports import BOROUGH
from taxilens.operators.zones import ROLE_KEYS, ZoneLookup

TRIP_ID, MESSAGE_ID, DELIVERY, ACTION = "trip_id", "message_id", "delivery", "action"
CANCEL = "cancel"


def latest_messages(messages: DataFrame) -> DataFrame:
    """The message with the highest number of each trip."""
    row = F.struct(*[F.col(f"`{c}`") for c in messages.columns])
    return messages.groupBy(TRIP_ID).agg(F.max_by(row, MESSAGE_ID).alias("latest")).select("latest.*")


def is_published(rules: R.CleaningRules = R.TRIP_RULES) -> Column:
    """Whether a trip whose latest message this is appears among the published trips; never NULL."""
    return (F.col(ACTION) != CANCEL) & R.all_of(rules.all, raw=True)


def published_trips(latest: DataFrame, lookup: ZoneLookup, rules: R.CleaningRules = R.TRIP_RULES, roles: Sequence[str] = ("pickup", "dropoff")) -> DataFrame:
    """Published trips with their duration and the boroughs of ``roles`` (NULL for ids without a zone)."""
    trips = latest.where(is_published(rules)).withColumn(C.DURATION, C.duration_minutes())
    for role in roles:
        key = ROLE_KEYS[role]
        trips = trips.join(lookup.dimension(role, [f"{role}_zone_id", f"{role}_borough"]), F.col(key) == F.col(f"{role}_zone_id"), "left").drop(f"{role}_zone_id")
    return trips


def delivery_lineage(messages: DataFrame, rules: R.CleaningRules = R.TRIP_RULES) -> DataFrame:
    """Per delivery and pickup date: messages, and how many were published, replaced, cancelled or rejected.

    Only the latest message of each trip needs its fate looked up; all others were replaced, so they are
    what the counts of messages leave over.
    """
    keys = [F.col(DELIVERY), C.pickup_date().alias(C.PICKUP_DATE)]
    fates = latest_messages(messages.select(TRIP_ID, MESSAGE_ID, DELIVERY, ACTION, C.PICKUP, C.DROPOFF, C.DISTANCE, C.FARE, C.PASSENGERS))
    cancelled, published = F.col(ACTION) == CANCEL, is_published(rules)
    final = fates.groupBy(*keys).agg(F.count_if(published).alias("published"), F.count_if(cancelled).alias("cancelled"), F.count_if(~cancelled & ~published).alias("rejected"))
    all_of_them = messages.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"))
    joined = all_of_them.join(final, [DELIVERY, C.PICKUP_DATE], "left").na.fill(0, ["published", "cancelled", "rejected"])
    replaced = F.col("messages") - F.col("published") - F.col("cancelled") - F.col("rejected")
    return joined.select(DELIVERY, C.PICKUP_DATE, "messages", "published", replaced.alias("replaced"), "cancelled", "rejected")


def borough_report_history(messages: DataFrame, lookup: ZoneLookup, rules: R.CleaningRules = R.TRIP_RULES) -> DataFrame:
    """The borough report as it stood after each delivery.

    A message counts from its own delivery until the first delivery with a later message about its trip.
    Trips are summed up per borough and such a span of deliveries; only those few sums are then repeated
    for every delivery they span.
    """
    needed = messages.select(TRIP_ID, MESSAGE_ID, DELIVERY, ACTION, C.PICKUP, C.DROPOFF, C.DISTANCE, C.FARE, C.PASSENGERS, C.PICKUP_ZONE_ID)
    later = Window.partitionBy(TRIP_ID).orderBy(F.desc(MESSAGE_ID)).rowsBetween(Window.unboundedPreceding, -1)
    spans = needed.withColumn("until", F.min(DELIVERY).over(later)).where(F.col("until").isNull() | (F.col("until") > F.col(DELIVERY)))
    trips = published_trips(spans, lookup, rules, ["pickup"])
    sums = trips.groupBy(BOROUGH, DELIVERY, "until").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"{c}_sum") for c in (C.DISTANCE, C.FARE, C.DURATION)], F.max(C.FARE).alias("high"), F.min(C.FARE).alias("low")
    )
    deliveries = messages.select(F.col(DELIVERY).alias("after")).distinct()
    held = sums.join(deliveries, (F.col("after") >= F.col(DELIVERY)) & (F.col("until").isNull() | (F.col("after") < F.col("until"))))
    n = F.sum("n")
    return held.groupBy(F.col("after").alias(DELIVERY), BOROUGH).agg(
        n.alias("total_trips"), (F.sum(f"{C.DISTANCE}_sum") / n).alias("avg_trip_distance"), (F.sum(f"{C.FARE}_sum") / n).alias("avg_fare"),
        (F.sum(f"{C.DURATION}_sum") / n).alias("avg_duration"), F.sum(f"{C.FARE}_sum").alias("total_revenue"), F.max("high").alias("max_fare"), F.min("low").alias("min_fare"),
    )
