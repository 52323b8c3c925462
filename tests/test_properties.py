"""Property test: the kept trips and derived values equal a plain-Python reading of the rules on
randomly generated rows, including bounds, NULL, NaN and sub-second timestamps."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taxilens.operators import cleaning as clean

EPOCH = dt.datetime(1970, 1, 1)
BASE = dt.datetime(2024, 1, 31, 23, 0, 0)

SCHEMA = (
    "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, "
    "trip_distance double, fare_amount double, PULocationID int, DOLocationID int"
)

edge_numbers = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([0.0, -0.01, 0.01, 99.99, 100.0, 999.99, 1000.0, 49.995, 0.125]),
    st.floats(min_value=-5, max_value=1200, allow_nan=False, allow_infinity=False),
)
passengers = st.one_of(st.none(), st.integers(min_value=-1, max_value=9))
offsets = st.one_of(st.none(), st.integers(min_value=-600_000_000, max_value=12_000_000_000))  # microseconds


@st.composite
def trip(draw, trip_id: int):
    pickup = BASE + dt.timedelta(microseconds=draw(st.integers(min_value=0, max_value=7_200_000_000)))
    off = draw(offsets)
    dropoff = None if off is None else pickup + dt.timedelta(microseconds=off)
    return (trip_id, pickup, dropoff, draw(passengers), draw(edge_numbers), draw(edge_numbers), 1, 2)


trips_strategy = st.integers(min_value=1, max_value=25).flatmap(lambda n: st.tuples(*[trip(i) for i in range(n)]))


def whole_seconds(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(seconds=1)


def half_up(x: float) -> float:
    if math.isnan(x) or math.isinf(x):
        return x
    # Enough digits for any double, so huge rates (fare over a tiny distance) round exactly too.
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP, context=Context(prec=800)))


def between(x, lo, hi, hi_closed=False) -> bool:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return False
    return lo < x and (x <= hi if hi_closed else x < hi)


def expected_kept(rows):
    out = {}
    for tid, pu, do, pas, dist, fare, _, _ in rows:
        if not (between(dist, 0, 100) and between(fare, 0, 1000) and between(pas, 0, 6, hi_closed=True)):
            continue
        if do is None:
            continue
        d = (whole_seconds(do) - whole_seconds(pu)) / 60
        fpm = half_up(fare / dist)
        if between(d, 0, 180) and fpm < 50:
            out[tid] = (d, fpm, half_up(fare / d))
    return out


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=trips_strategy)
def test_kept_trips_match_the_rules(spark, rows):
    df = spark.createDataFrame(list(rows), SCHEMA)
    got = {r.trip_id: (r.trip_duration_minutes, r.fare_per_mile, r.fare_per_minute) for r in clean.clean_trips(df).collect()}
    want = expected_kept(rows)
    assert set(got) == set(want)
    for tid, (d, fpm, fpmin) in want.items():
        assert math.isclose(got[tid][0], d, rel_tol=0, abs_tol=1e-12)
        assert got[tid][1] == fpm and got[tid][2] == fpmin
