"""Demand over time: waits between trips, shifts of a zone's level, and what a driver can expect to earn.

Each report first sums the trips up per zone and instant, hour or zone pair. What has to be worked on in
order (a queue of waiting taxis, the hours of a month) is streamed through the tasks zone by zone, in
Arrow batches of those sums.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import columns as C
from taxilens.session import checkpointed

#: Seconds after which a taxi that found no passenger leaves.
PATIENCE_SECONDS = 3600
#: What a further change of level must improve the fit by, in units of log-likelihood.
SHIFT_COST = 10.0
NO_PLACE = "N/A"


def zone_wait_times(kept: DataFrame, zones: DataFrame, patience: int = PATIENCE_SECONDS) -> DataFrame:
    """Per zone and hour of the dropoff: taxis that became free, taxis hired again, and how long those waited.

    Taxis queue up where they drop off, and a pickup takes the one that has waited longest. Dropoffs and
    pickups are counted per zone and second; a task keeps only the queue of the zone it is at.
    """
    ends = [(C.DROPOFF_ZONE_ID, C.DROPOFF, 1, 0), (C.PICKUP_ZONE_ID, C.PICKUP, 0, 1)]
    events = kept.select(F.inline(F.array(*[F.struct(F.col(zone).alias("zone_id"), F.unix_timestamp(at).alias("at"), F.lit(a).alias("free"), F.lit(b).alias("wanted")) for zone, at, a, b in ends])))
    places = zones.where(F.col("service_zone") != NO_PLACE).select(F.col("LocationID").cast("int").alias("zone_id")).distinct()
    seconds = events.groupBy("zone_id", "at").agg(F.sum("free").alias("free"), F.sum("wanted").alias("wanted")).join(places, "zone_id", "left_semi")

    def run(batches):
        from collections import deque

        names = ["zone_id", "dropoff_hour", "taxis", "hired", "waited", "longest"]
        zone, queue, totals = None, deque(), {}

        def report():
            rows = [(zone, hour, *own) for hour, own in totals.items()]
            kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

        for batch in batches:
            for own, at, free, wanted in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if own != zone:
                    if totals:
                        yield report()
                    zone, queue, totals = own, deque(), {}
                while queue and at - queue[0][0] > patience:
                    queue.popleft()
                if free:
                    hour = totals.setdefault(at // 3600 % 24, [0, 0, 0, None])
                    hour[0] += free
                    queue.append([at, free, hour])
                while wanted and queue:
                    since, waiting, hour = queue[0]
                    taken = min(wanted, waiting)
                    wanted -= taken
                    hour[1] += taken
                    hour[2] += taken * (at - since)
                    hour[3] = max(hour[3] or 0, at - since)
                    queue[0][1] -= taken
                    if taken == waiting:
                        queue.popleft()
        if totals:
            yield report()

    in_order = seconds.select("zone_id", "at", "free", "wanted").repartition("zone_id").sortWithinPartitions("zone_id", "at")
    found = in_order.mapInArrow(run, "zone_id int, dropoff_hour int, taxis bigint, hired bigint, waited bigint, longest bigint")
    wait = F.when(F.col("hired") > 0, F.col("waited") / F.col("hired") / 60)
    return found.select("zone_id", "dropoff_hour", "taxis", "hired", wait.alias("avg_wait"), (F.col("longest") / 60).alias("longest_wait"))


def demand_shifts(kept: DataFrame, month_start: dt.datetime, month_end: dt.datetime, cost: float = SHIFT_COST) -> DataFrame:
    """Runs of hours in which a zone's demand kept one level, relative to its usual trips at each hour of day.

    The division into runs has the largest sum of ``trips * ln(trips / expected)`` minus ``cost`` per run,
    found by dynamic programming over the hours of the month. Hours of day without any trips are left out.
    """
    hours = int((month_end - month_start).total_seconds()) // 3600
    lo, hi = C.wall_clock(month_start), C.wall_clock(month_end)
    hour = F.floor((F.unix_timestamp(C.PICKUP) - F.unix_timestamp(lo)) / 3600).cast("int")
    counts = kept.where((F.col(C.PICKUP) >= lo) & (F.col(C.PICKUP) < hi)).groupBy(C.PICKUP_ZONE_ID, hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))

    def run(batches):
        def runs(zone, trips):
            usual = np.tile(trips.reshape(-1, 24).mean(axis=0), hours // 24)
            used = np.flatnonzero(usual)
            s, e = (np.concatenate([[0.0], np.cumsum(x[used])]) for x in (trips, usual))
            best, begins = np.zeros(len(used) + 1), np.zeros(len(used) + 1, int)
            for end in range(1, len(used) + 1):
                own, expected = s[end] - s[:end], e[end] - e[:end]
                gain = best[:end] + own * np.log(np.where(own > 0, own, 1) / expected) - cost
                begins[end] = gain.argmax()
                best[end] = gain[begins[end]]
            end, found = len(used), []
            while end:
                begin = begins[end]
                found.append((zone, int(used[begin]), int(used[end - 1]), round(s[end] - s[begin]), (s[end] - s[begin]) / (e[end] - e[begin])))
                end = begin
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], kind) for k, kind in enumerate(kinds)], ["zone", "first", "last", "trips", "level"])

        zone, trips = None, np.zeros(hours)
        for batch in batches:
            for own, hour, n in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if own != zone:
                    if zone is not None:
                        yield runs(zone, trips)
                    zone, trips = own, np.zeros(hours)
                trips[hour] = n
        if zone is not None:
            yield runs(zone, trips)

    found = counts.repartition(C.PICKUP_ZONE_ID).sortWithinPartitions(C.PICKUP_ZONE_ID).mapInArrow(run, "zone int, first int, last int, trips bigint, level double")
    start = [(lo + F.make_dt_interval(hours=F.col(c))).alias(f"{c}_hour") for c in ("first", "last")]
    return found.select(F.col("zone").alias(C.PICKUP_ZONE_ID), *start, "trips", "level")


def driver_earnings_outlook(kept: DataFrame) -> DataFrame:
    """Per zone and hour of day, what a driver starting there can expect to earn until midnight.

    One trip an hour, each from where the last one ended: the mean fare of the trips there and then, plus
    the outlook of their dropoff zones an hour later. Trips are summed up per hour and pair of zones, then
    the hours are worked on from the last to the first.
    """
    flows = checkpointed(kept.groupBy(C.PICKUP_ZONE_ID, C.DROPOFF_ZONE_ID, C.PICKUP_HOUR).agg(F.count(F.lit(1)).alias("n"), F.sum(C.FARE).alias("fares")))
    zones = flows.select(C.PICKUP_ZONE_ID).distinct()
    later = zones.select(C.PICKUP_ZONE_ID, F.lit(0.0).alias("outlook"))
    hours = []
    for hour in reversed(range(24)):
        ahead = later.select(F.col(C.PICKUP_ZONE_ID).alias("next"), F.col("outlook").alias("ahead"))
        own = flows.where(F.col(C.PICKUP_HOUR) == hour).join(ahead, F.col(C.DROPOFF_ZONE_ID) == F.col("next"), "left")
        # where nobody ever picks up, a driver earns nothing more
        earned = F.sum(F.col("fares") + F.col("n") * F.coalesce("ahead", F.lit(0.0))) / F.sum("n")
        means = own.groupBy(C.PICKUP_ZONE_ID).agg(F.sum("n").alias("trips"), earned.alias("earned"))
        row = later.join(means, C.PICKUP_ZONE_ID, "left").select(C.PICKUP_ZONE_ID, F.lit(hour).alias(C.PICKUP_HOUR), F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips"), F.coalesce("earned", "outlook").alias("outlook"))
        hours.append(checkpointed(row))
        later = hours[-1].select(C.PICKUP_ZONE_ID, "outlook")
    report = hours[0]
    for row in hours[1:]:
        report = report.unionByName(row)
    return report
