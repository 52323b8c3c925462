"""Physical plans: filters reach the scan, scans read only needed columns, the dimension is
broadcast, the trips are never shuffled for the zone join, and no row goes through Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from taxilens.operators import zones as Z
from taxilens.plans import cleaning, profiles, reports, statistics, zones


def plan(df) -> str:
    """The physical plan as ``explain("formatted")`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def nodes(p: str, name: str) -> int:
    """How many operators named ``name`` the formatted plan lists."""
    return sum(1 for line in p.splitlines() if re.match(rf"^\(\d+\) {name}\b", line))


def test_validity_bounds_are_pushed_to_parquet(spark, small):
    p = plan(cleaning.valid_trips(spark, small))
    assert "PushedFilters" in p
    for bound in ("GreaterThan(trip_distance,0.0)", "LessThan(trip_distance,100.0)", "LessThanOrEqual(passenger_count,6)"):
        assert bound in p


def test_report_scan_reads_only_needed_columns(spark, small):
    p = plan(reports.borough_stats(spark, small))
    read = [line for line in p.splitlines() if line.startswith("ReadSchema") and "timestamp" in line][0]
    for unused in ("tip_amount", "total_amount", "store_and_fwd_flag", "VendorID"):
        assert unused not in read


def test_zone_joins_are_broadcast(spark, small):
    p = plan(zones.enriched_trips(spark, small))
    assert nodes(p, "BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p


def test_large_dimension_falls_back_to_shuffle_join(spark, small):
    from taxilens.operators import cleaning as clean
    from taxilens.sources.tables import TableFolder

    folder = TableFolder(spark, small)
    lookup = Z.ZoneLookup.of(folder.zones(), row_limit=10)
    assert not lookup.broadcast and lookup.rows is None
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = Z.attach_pickup_zone(clean.clean_trips(folder.trips()), lookup)
        assert "BroadcastHashJoin" not in plan(df)
        assert df.count() == clean.clean_trips(folder.trips()).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reports_aggregate_partially_before_the_shuffle(spark, small):
    p = plan(reports.borough_stats(spark, small))
    assert "partial_count" in p or "partial_sum" in p


@pytest.mark.parametrize(
    "job",
    [cleaning.clean_trips, zones.enriched_trips, reports.all_reports, profiles.borough_hour_matrix, statistics.fare_anomaly_scores,
     statistics.median_duration_by_hour, profiles.pickup_zone_stats],
)
def test_no_python_evaluation(spark, small, job):
    p = plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_pickup_only_report_joins_once(spark, small):
    assert nodes(plan(reports.borough_stats(spark, small)), "BroadcastHashJoin") == 1
    assert "BroadcastHashJoin" not in plan(reports.hourly_stats(spark, small))
