"""Trips against time: how many are under way at once, and which ones could have shared a taxi.

Neither compares trips with each other. Trips are first summed up per instant, so what is sorted grows
with the time covered, not with the number of trips, and time is cut into hours that are worked on apart:
the busiest zone or hour is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import columns as C
from taxilens.operators.joins import small_side
from taxilens.operators.quality import rows_together

#: Two trips can share a taxi if they start within so many seconds and carry so many passengers at most.
SHARE_SECONDS, SHARE_PASSENGERS = 300, 6
NO_PLACE = "N/A"


def fleet_in_use(kept: DataFrame) -> DataFrame:
    """Per clock hour: most trips under way at once, the first instant of that, and their mean number.

    A trip is under way from its pickup until just before its dropoff. It is cut at full hours, so each
    hour starts anew from the trips that reach into it.
    """
    hour, begin, end = F.col("hour_start"), F.col(C.PICKUP), F.col(C.DROPOFF)
    next_hour = F.expr("hour_start + interval 1 hour")
    hours = F.sequence(C.hour_start(begin), C.hour_start(end), F.expr("interval 1 hour"))
    parts = kept.select(begin, end, F.explode(hours).alias("hour_start")).select(hour, F.greatest(begin, hour).alias("begin"), F.least(end, next_hour).alias("end")).where("begin < end")
    steps = parts.select(hour, F.inline(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))))
    changes = steps.groupBy(hour, "at").agg(F.sum("step").alias("change"))
    in_order = Window.partitionBy("hour_start").orderBy("at")
    running = changes.select(hour, "at", F.sum("change").over(in_order).alias("trips"), F.lead("at").over(in_order).alias("until"))
    seconds = F.col("trips") * (C.wall_micros("until") - C.wall_micros("at")) / 1_000_000
    peak = F.min(F.struct((-F.col("trips")).alias("less"), "at"))
    report = running.groupBy(hour).agg(peak.alias("peak"), F.coalesce(F.sum(seconds), F.lit(0.0)).alias("seconds"))
    return report.select(hour, (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at"), (F.col("seconds") / 3600).alias("avg_trips"))


def shareable_trips(kept: DataFrame, zones: DataFrame, seconds: int = SHARE_SECONDS, passengers: int = SHARE_PASSENGERS) -> DataFrame:
    """Per pickup zone: trips, and those with a partner from and to the same zones at nearly the same time.

    Rows that are equal in every column are one trip. Zones that name no place have no partners. Trips
    are counted per pair of zones, pickup instant and passengers. The nearest earlier and later pickup with
    few enough passengers then decide; one more than ``seconds`` away is no partner. Hours are searched
    apart, each with the trips of the ``seconds`` around it.
    """
    trips = rows_together(kept).distinct()
    places = small_side(zones.where(F.col("service_zone") != NO_PLACE).select(F.col("LocationID").cast("bigint").alias("place")).distinct())
    keys = [C.PICKUP_ZONE_ID, C.DROPOFF_ZONE_ID]
    cells = trips.groupBy(*keys, C.wall_micros().alias("at"), F.col(C.PASSENGERS).alias("riders")).agg(F.count(F.lit(1)).alias("n"))
    for key in keys:
        known = places.select(F.col("place").alias(f"{key}_place"))
        cells = cells.join(known, F.col(key) == F.col(f"{key}_place"), "left")
    placed = F.col(f"{keys[0]}_place").isNotNull() & F.col(f"{keys[1]}_place").isNotNull()
    cells = cells.select(*keys, "at", "riders", "n", placed.alias("placed"))

    near, length = seconds * 1_000_000, max(3600, seconds) * 1_000_000
    blocks = F.array_distinct(F.array(*[F.floor((F.col("at") + k * near) / length) for k in (0, -1, 1)]))
    around = cells.where("placed").select(*keys, "at", "riders", "n", F.floor(F.col("at") / length).alias("own"), F.explode(blocks).alias("block"))
    most = [F.when(F.col("riders") <= k, F.col("at")) for k in range(1, passengers)]
    order = Window.partitionBy(*keys, "block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.array(*[F.max(x).over(order.orderBy("at", "riders")) for x in most])
    after = F.array(*[F.min(x).over(order.orderBy(F.desc("at"), F.desc("riders"))) for x in most])
    room = (F.lit(passengers) - F.col("riders")).cast("int")
    found = around.select("*", before.alias("before"), after.alias("after")).where("own = block")
    own = (F.col("n") > 1) & (2 * F.col("riders") <= passengers)
    partner = F.when(room >= 1, (F.col("at") - F.get("before", room - 1) <= near) | (F.get("after", room - 1) - F.col("at") <= near))
    shared = found.where(own | F.coalesce(partner, F.lit(False))).groupBy(keys[0]).agg(F.sum("n").alias("shareable"))
    report = cells.groupBy(keys[0]).agg(F.sum("n").alias("trips")).join(shared, keys[0], "left").na.fill(0, ["shareable"])
    return report.select(keys[0], "trips", "shareable", (F.col("shareable") / F.col("trips")).alias("share"))
