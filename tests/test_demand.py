"""Fleet, waiting, demand and region reports against step-by-step versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import golden
import numpy as np
import pytest

from taxilens.operators import demand, fleet, regions, release
from taxilens.operators.cleaning import clean_trips
from taxilens.operators.zones import ZoneLookup
from taxilens.plans import demand as jobs
from taxilens.sources.tables import TableFolder

START = dt.datetime(2024, 1, 1)


def make_trips(spark, rows):
    """(pickup seconds, dropoff seconds, from, to, passengers, fare) -> kept trips."""
    own = [(k, START + dt.timedelta(seconds=a), START + dt.timedelta(seconds=b), riders, 5.0, fare, start, end) for k, (a, b, start, end, riders, fare) in enumerate(rows)]
    return clean_trips(spark.createDataFrame(own, golden.TRIP_SCHEMA))


@pytest.fixture(scope="module")
def kept(spark, small):
    return clean_trips(TableFolder(spark, small).trips())


@pytest.fixture(scope="module")
def rows(kept):
    return kept.collect()


def test_fleet_across_hours(spark):
    found = fleet.fleet_in_use(make_trips(spark, [(3000, 3900, 1, 2, 1, 9.0), (3000.5, 3600, 1, 2, 1, 9.0), (3600, 7200, 1, 2, 1, 9.0)])).collect()
    expected = {0: (2, 3000.5, (600 + 599.5) / 3600), 1: (2, 3600, (300 + 3600) / 3600)}
    assert {r.hour_start.hour: (r.peak_trips, (r.peak_at - START).total_seconds(), round(r.avg_trips, 9)) for r in found} == {h: (n, at, round(mean, 9)) for h, (n, at, mean) in expected.items()}


@pytest.mark.parametrize("seed", range(3))
def test_shared_trips_in_a_busy_pair(spark, seed):
    own = random.Random(seed)
    trips = [(at := own.randrange(20_000), at + 600, own.choice([1, 2]), own.choice([2, 4]), own.randint(1, 6), 9.0 + own.random()) for _ in range(250)]
    expected = defaultdict(lambda: [0, 0])
    for i, a in enumerate(trips):
        expected[a[2]][0] += 1
        # zone 4 names no place
        expected[a[2]][1] += a[3] != 4 and any(i != j and a[2:4] == b[2:4] and abs(a[0] - b[0]) <= 300 and a[4] + b[4] <= 6 for j, b in enumerate(trips))
    found = fleet.shareable_trips(make_trips(spark, trips), golden.zones(spark)).collect()
    assert {r.PULocationID: [r.trips, r.shareable] for r in found} == expected


def test_waiting_taxis(spark, small, rows):
    places = {r.LocationID for r in TableFolder(spark, small).zones().collect() if r.service_zone != "N/A"}
    events = defaultdict(list)
    for r in rows:
        events[r.DOLocationID].append((r.tpep_dropoff_datetime, 0))
        events[r.PULocationID].append((r.tpep_pickup_datetime, 1))
    expected = defaultdict(lambda: [0, []])
    for zone in events.keys() & places:
        waiting = []
        for at, pickup in sorted(events[zone]):
            if not pickup:
                waiting.append(at)
                expected[zone, at.hour][0] += 1
                continue
            waiting = [x for x in waiting if at - x <= dt.timedelta(hours=1)]
            if waiting:
                since = waiting.pop(0)
                expected[zone, since.hour][1].append((at - since).total_seconds() / 60)
    found = {(r.zone_id, r.dropoff_hour): r for r in jobs.zone_wait_times(spark, small).collect()}
    assert found.keys() == expected.keys()
    for key, (taxis, waits) in expected.items():
        own = found[key]
        assert (own.taxis, own.hired) == (taxis, len(waits))
        assert golden.close(own.avg_wait, sum(waits) / len(waits) if waits else None) and golden.close(own.longest_wait, max(waits, default=None))


def value(runs):
    return sum(s * math.log(s / e) - 10 if s else -10 for s, e in runs)


def test_demand_shifts(spark):
    own = random.Random(3)
    steady = [(h * 3600 + own.randrange(3000), 1) for h in range(744) for _ in range(5)]
    level = [(h * 3600 + own.randrange(3000), 2) for h in range(744) for _ in range(12 if 200 <= h < 400 else 4)]
    night = [(d * 86400 + own.randrange(3000), 3) for d in range(31)]
    found = demand.demand_shifts(make_trips(spark, [(at, at + 300, zone, 1, 1, 9.0) for at, zone in steady + level + night]), START, dt.datetime(2024, 2, 1)).collect()
    by_zone = {zone: sorted((int((r.first_hour - START).total_seconds()) // 3600, int((r.last_hour - START).total_seconds()) // 3600, r.trips) for r in found if r.PULocationID == zone) for zone in (1, 2, 3)}
    assert by_zone == {1: [(0, 743, 3720)], 2: [(0, 199, 800), (200, 399, 2400), (400, 743, 1376)], 3: [(0, 720, 31)]}


def test_demand_shifts_are_the_best_division(spark, small, rows):
    january = [r for r in rows if r.tpep_pickup_datetime.year == 2024 and r.tpep_pickup_datetime.month == 1]
    found = defaultdict(list)
    for r in jobs.demand_shifts(spark, small).collect():
        found[r.PULocationID].append(r)
    assert found.keys() == {r.PULocationID for r in january}
    for zone in sorted(found)[::12]:
        counts = np.zeros(744)
        for r in january:
            if r.PULocationID == zone:
                counts[int((r.tpep_pickup_datetime - START).total_seconds()) // 3600] += 1
        usual = np.tile(counts.reshape(31, 24).sum(0) / 31, 31)
        best, used = [0.0], np.flatnonzero(usual)
        s, e = np.concatenate([[0], np.cumsum(counts[used])]), np.concatenate([[0], np.cumsum(usual[used])])
        for end in range(1, len(used) + 1):
            best.append(max(best[k] + value([(s[end] - s[k], e[end] - e[k])]) for k in range(end)))
        assert golden.close(value([(r.trips, r.trips / r.level if r.trips else 1.0) for r in found[zone]]), best[-1])


def test_earnings_outlook(spark, small, rows):
    there = defaultdict(list)
    for r in rows:
        there[r.PULocationID, r.pickup_hour].append((r.fare_amount, r.DOLocationID))
    zones = {r.PULocationID for r in rows}
    outlook = defaultdict(float)
    for hour in reversed(range(24)):
        now = {}
        for zone in {*zones, *(r.DOLocationID for r in rows)}:
            own = there[zone, hour]
            now[zone] = sum(fare + outlook[end] for fare, end in own) / len(own) if own else outlook[zone]
        outlook = defaultdict(float, now)
        there[hour] = now
    found = jobs.driver_earnings_outlook(spark, small).collect()
    assert len(found) == 24 * len(zones)
    assert all(r.trips == len(there[r.PULocationID, r.pickup_hour]) and golden.close(r.outlook, there[r.pickup_hour][r.PULocationID]) for r in found)


def test_planted_regions():
    own = np.random.default_rng(1)
    groups = np.repeat([0, 1, 2], [5, 7, 4])
    flows = own.integers(0, 3, (16, 16)) + 20 * (groups[:, None] == groups)
    found = regions.divide(flows.astype(float), own.integers(0, 4, 16))
    assert len({(a, b) for a, b in zip(groups, found, strict=True)}) == 3


def test_regions_cannot_be_improved(spark, small, rows):
    found = jobs.travel_regions(spark, small).collect()
    region, stated = {r.zone_id: r.region for r in found}, found[0].modularity
    zones = {r.LocationID: r for r in TableFolder(spark, small).zones().collect() if r.service_zone != "N/A"}
    used = [(r.PULocationID, r.DOLocationID) for r in rows if r.PULocationID in zones and r.DOLocationID in zones]
    ids = sorted({zone for pair in used for zone in pair})
    at = {zone: k for k, zone in enumerate(ids)}
    assert sorted(region) == ids and all(r == min(z for z in ids if region[z] == r) for r in region.values())
    flows = np.zeros((len(ids), len(ids)))
    for a, b in used:
        flows[at[a], at[b]] += 1

    def score(own):
        return regions.modularity(flows, np.unique(own, return_inverse=True)[1])

    own = np.array([region[z] for z in ids])
    assert golden.close(score(own), stated) and stated >= score([zones[z].Borough for z in ids])
    for other in set(own.tolist()):
        assert all(score(np.where(own == r, other, own)) <= stated + 1e-9 for r in set(own.tolist()))
    for k in range(0, len(ids), 5):
        for other in {*own.tolist(), -1}:
            moved = own.copy()
            moved[k] = other
            assert score(moved) <= stated + 1e-9


def test_open_release_hides_every_trip(spark):
    trips = [(60 * k, 60 * k + 600, 1, 2, 1, 10.0 + k) for k in range(10)] + [(3700 + k, 4700, 1 + k % 2, 2, 1, 30.0 + k) for k in range(9)] + [(7300, 8000, 999, 2, 1, 50.0)]
    found = release.released_trips(make_trips(spark, trips), ZoneLookup.of(golden.zones(spark))).collect()
    assert sorted((r.fare_amount, r.level) for r in found) == [(10.0 + k, 1) for k in range(10)] + [(30.0 + k, None) for k in range(9)] + [(50.0, None)]
    assert all((r.pickup_zone_id is None) == (r.level != 1) for r in found)
