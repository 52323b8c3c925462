"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

import oracle
from taxilens.plans import checks, cleaning, demand, feed, models, profiles, refresh, reports, statistics, streams, zones

MODULES = (cleaning, zones, reports, profiles, statistics, checks, streams, refresh, models, feed, demand)


def jobs_with_sql():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and name.isupper() and not name.startswith("_"):
                job = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, name), id=f"{mod.__name__.rsplit('.', 1)[-1]}.{job.__name__}"))
    return out


JOBS = jobs_with_sql()


def test_every_module_has_checked_jobs():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("job,sql", JOBS)
def test_small_scale(spark, small, job, sql):
    ok, msg = oracle.compare(job(spark, small), small, sql)
    assert ok, msg


@pytest.mark.parametrize("job,sql", JOBS)
def test_odd_tables(spark, odd, job, sql):
    ok, msg = oracle.compare(job(spark, odd), odd, sql)
    assert ok, msg


ZONE_SENSITIVE = ("trip_duration", "pickup_hour", "pickup_day_of_week", "out_of_month_trips", "daily_trip_counts", "hourly_share_of_day", "clean_trips")


@pytest.mark.parametrize("job,sql", [j for j in JOBS if j.id.split(".")[-1] in ZONE_SENSITIVE])
def test_results_do_not_depend_on_the_session_time_zone(spark, odd, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ok, msg = oracle.compare(job(spark, odd), odd, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ok, msg
