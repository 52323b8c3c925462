"""Statistics checked against brute-force computations on the collected kept trips of the smallest scale."""

from __future__ import annotations

import math

import numpy as np
import pytest

from taxilens.operators import cleaning as clean
from taxilens.operators import graph as GR
from taxilens.operators import zones as Z
from taxilens.plans import statistics as ST
from taxilens.sources.tables import TableFolder


@pytest.fixture(scope="module")
def kept_rows(spark, small):
    folder = TableFolder(spark, small)
    kept = Z.attach_pickup_borough(clean.clean_trips(folder.trips()), Z.ZoneLookup.of(folder.zones()))
    return kept.select("pickup_borough", "PULocationID", "DOLocationID", "fare_amount", "trip_distance", "trip_duration_minutes").collect()


def by_borough(rows):
    out = {}
    for r in rows:
        out.setdefault(r.pickup_borough, []).append(r)
    return out


def test_approx_fare_quantiles_are_fares_within_one_percent_of_rank(spark, small, kept_rows):
    groups = by_borough(kept_rows)
    for r in ST.approx_fare_quantiles(spark, small).collect():
        fares = sorted(x.fare_amount for x in groups[r.pickup_borough])
        n = len(fares)
        assert r.trips == n and r.q50 <= r.q90 <= r.q99
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, f in enumerate(fares) if f == q]
            assert ranks, "quantile is an actual fare"
            slack = max(1, math.ceil(0.01 * n))
            assert min(abs(k - target) for k in ranks) <= slack


def test_approx_distinct_pairs_close_to_exact(spark, small, kept_rows):
    groups = by_borough(kept_rows)
    for r in ST.approx_distinct_zone_pairs(spark, small).collect():
        exact = len({(x.PULocationID, x.DOLocationID) for x in groups[r.pickup_borough]})
        assert r.trips == len(groups[r.pickup_borough])
        assert abs(r.distinct_pairs - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_sampled_counts_within_bound_and_repeatable(spark, small, kept_rows):
    groups = by_borough(kept_rows)
    f = ST.SAMPLE_FRACTION
    first = {r.pickup_borough: (r.est_trips, r.est_revenue) for r in ST.sampled_borough_counts(spark, small).collect()}
    again = {r.pickup_borough: (r.est_trips, r.est_revenue) for r in ST.sampled_borough_counts(spark, small).collect()}
    assert first == again
    for borough, rows in groups.items():
        n = len(rows)
        if borough not in first:
            assert n < 100
            continue
        assert abs(first[borough][0] - n) <= 4 * math.sqrt(n * (1 - f) / f) + 1 / f


def test_linear_model_matches_least_squares(spark, small, kept_rows):
    x = np.array([[1.0, r.trip_distance, r.trip_duration_minutes] for r in kept_rows])
    y = np.array([r.fare_amount for r in kept_rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    got = ST.fare_linear_model(spark, small).first()
    assert got.n == len(y)
    assert np.allclose([got.intercept, got.coef_distance, got.coef_duration], beta, rtol=1e-7, atol=1e-9)
    assert math.isclose(got.rmse, math.sqrt(np.mean(resid**2)), rel_tol=1e-7)
    assert math.isclose(got.r2, 1 - np.sum(resid**2) / np.sum((y - y.mean()) ** 2), rel_tol=1e-7)


def brute_pagerank(edges, d=0.85, iters=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _, w in edges:
        out[idx[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n + d * r[out == 0].sum() / n)
        for a, b, w in edges:
            new[idx[b]] += d * r[idx[a]] * w / out[idx[a]]
        r = new
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark, small):
    folder = TableFolder(spark, small)
    edges = GR.flow_edges(clean.clean_trips(folder.trips()), folder.zones())
    expected = brute_pagerank([(r.src, r.dst, r.w) for r in edges.collect()])
    got = {r.zone_id: r.rank for r in ST.zone_flow_rank(spark, small).collect()}
    assert set(got) == set(expected)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-10


def test_pagerank_spreads_dangling_rank(spark):
    # Made-up graph: 1 -> 2 -> 3, and 3 has no out-edge.
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0)], "src bigint, dst bigint, w double")
    got = {r.zone_id: r.rank for r in GR.pagerank(edges).collect()}
    expected = brute_pagerank([(1, 2, 1.0), (2, 3, 1.0)])
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-10


def test_median_duration_uses_linear_interpolation(spark):
    rows = [(10, float(v)) for v in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "pickup_hour int, trip_duration_minutes double")
    from taxilens.operators.statistics import duration_quantiles_by_hour

    r = duration_quantiles_by_hour(df).first()
    assert (r.trips, r.median_duration, r.p90_duration) == (4, 2.5, pytest.approx(3.7))


def test_anomalies_exceed_three_deviations(spark, small):
    rows = ST.fare_anomaly_scores(spark, small).select("z").collect()
    assert all(abs(r.z) > 3 for r in rows)
    assert ST.fare_anomaly_scores(spark, small).columns[-2:] == ["fare_per_mile", "z"]
