"""Regions of zones that most trips stay within.

Spark sums the trips up per pair of zones. What is left is one small matrix, bounded by the zone table,
whatever the number of trips; on it zones move between regions, and regions merge, while that raises the
modularity: the share of trips within regions beyond what their starts and ends alone would give.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import columns as C

NO_PLACE = "N/A"
#: Most zones for which the matrix of trips between them is held in memory (8 bytes a pair).
MOST_ZONES = 5_000
#: A rise in modularity below this counts as none.
LEAST_GAIN = 1e-11


def modularity(flows: np.ndarray, region: np.ndarray) -> float:
    """``flows[a, b]``: trips from a to b; ``region``: the region of each zone."""
    total = flows.sum()
    member = np.eye(region.max() + 1)[region]
    inside = ((flows @ member) * member).sum()
    return float(inside / total - (flows.sum(1) @ member) @ (flows.sum(0) @ member) / total**2)


def divide(flows: np.ndarray, region: np.ndarray) -> np.ndarray:
    """Improve a division until no zone gains by moving and no two regions by merging."""
    share = flows / flows.sum()
    # what two zones add when they are in one region
    bond = share + share.T - np.outer(share.sum(1), share.sum(0)) - np.outer(share.sum(0), share.sum(1))
    own = np.diag(bond)
    size = len(region)
    region = np.unique(region, return_inverse=True)[1]
    while True:
        member = np.zeros((size, size + 1))  # one region is always empty
        member[np.arange(size), region] = 1
        moved = False
        for zone in range(size):
            pull = bond[zone] @ member
            pull[region[zone]] -= own[zone]
            best = int(pull.argmax())
            if pull[best] - pull[region[zone]] > LEAST_GAIN:
                member[zone, region[zone]], member[zone, best] = 0, 1
                region[zone], moved = best, True
        between = member.T @ bond @ member
        np.fill_diagonal(between, -1)
        one, other = np.unravel_index(between.argmax(), between.shape)
        if between[one, other] > LEAST_GAIN:
            region[region == other] = one
        elif not moved:
            return np.unique(region, return_inverse=True)[1]
        region = np.unique(region, return_inverse=True)[1]


def travel_regions(kept: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone that a trip between two real places touches, its region's lowest zone, and the modularity.

    The search starts from the boroughs, so its result is never worse than they are.
    """
    spark = kept.sparkSession
    places = zones.where(F.col("service_zone") != NO_PLACE).select(F.col("LocationID").cast("bigint").alias("zone"), "Borough")
    pairs = kept.groupBy(F.col(C.PICKUP_ZONE_ID).cast("bigint").alias("start"), F.col(C.DROPOFF_ZONE_ID).cast("bigint").alias("end")).agg(F.count(F.lit(1)).alias("n"))
    names = {r["zone"]: r["Borough"] for r in places.limit(MOST_ZONES + 1).collect()}
    if len(names) > MOST_ZONES:
        raise ValueError(f"more than {MOST_ZONES} zones")
    known = places.select("zone")
    pairs = pairs.join(F.broadcast(known), F.col("start") == F.col("zone"), "left_semi").join(F.broadcast(known), F.col("end") == F.col("zone"), "left_semi")
    rows = pairs.collect()
    schema = "zone_id bigint, region bigint, modularity double"
    if not rows:
        return spark.createDataFrame([], schema)
    ids = sorted({r[k] for r in rows for k in ("start", "end")})
    at = {zone: k for k, zone in enumerate(ids)}
    flows = np.zeros((len(ids), len(ids)))
    for r in rows:
        flows[at[r["start"]], at[r["end"]]] = r["n"]
    boroughs = np.unique([str(names[zone]) for zone in ids], return_inverse=True)[1]
    region = divide(flows, boroughs)
    lowest = {r: min(zone for zone, own in zip(ids, region, strict=True) if own == r) for r in set(region.tolist())}
    value = modularity(flows, region)
    return spark.createDataFrame([(zone, lowest[r], value) for zone, r in zip(ids, region.tolist(), strict=True)], schema)
