"""Demand forecast against a brute-force count, duration model against a baseline on held-out trips,
and late-trip accounting on hand-made arrivals."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import golden as G
from taxilens.operators import cleaning as clean
from taxilens.plans import models
from taxilens.sources.tables import TableFolder


def test_forecast_is_same_weekday_mean(spark, small):
    kept = clean.clean_trips(TableFolder(spark, small).trips()).select("PULocationID", "pickup_hour", "tpep_pickup_datetime").collect()
    thursdays = {dt.date(2024, 1, d) for d in (4, 11, 18, 25)}
    same = Counter((r.PULocationID, r.pickup_hour) for r in kept if r.tpep_pickup_datetime.date() in thursdays)
    month = Counter((r.PULocationID, r.pickup_hour) for r in kept if r.tpep_pickup_datetime.year == 2024 and r.tpep_pickup_datetime.month == 1)
    got = {(r.PULocationID, r.pickup_hour): r for r in models.demand_forecast(spark, small).collect()}
    assert set(got) == set(month)
    for key, r in got.items():
        assert r.forecast_date == dt.date(2024, 2, 1) and r.history_days == 4
        assert abs(r.forecast_trips - same[key] / 4) < 1e-12
        assert abs(r.all_days_mean - month[key] / 31) < 1e-12


def test_duration_model_beats_hourly_baseline(spark, small):
    rows = {r.model: r for r in models.duration_model(spark, small).collect()}
    fitted, base = rows["linear_zones_hour_weekday_distance"], rows["hourly_mean_baseline"]
    assert fitted.test_trips == base.test_trips > 0 and fitted.train_trips > fitted.test_trips
    assert fitted.rmse < base.rmse and fitted.r2 > 0.3
