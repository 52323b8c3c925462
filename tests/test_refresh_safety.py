"""A refresh publishes exactly the kept trips, and small results stay right at their edges."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from taxilens.operators import graph, models, statistics
from taxilens.operators import zones as Z
from taxilens.plans import refresh
from taxilens.sinks.writers import write_dataset
from taxilens.sources.tables import TableFolder
from taxilens.sources.zones import read_zones_csv


def test_overwrite_leaves_no_old_partition_in_dynamic_mode(spark, scratch):
    path = os.path.join(scratch, "by_date")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_dataset(spark.range(6).selectExpr("id", "id % 3 as day"), path, partition_by=["day"])
        write_dataset(spark.range(2).selectExpr("id", "id % 3 as day"), path, partition_by=["day"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(path).count() == 2


def test_repeated_zone_ids_are_all_named(spark):
    zones = spark.createDataFrame([(k, "b", f"z{j}", "s") for k in range(30) for j in range(2)], "LocationID int, Borough string, Zone string, service_zone string")
    with pytest.raises(Z.DuplicateZoneError) as error:
        Z.checked_lookup(zones)
    assert all(str(k) in str(error.value) for k in range(30))


def test_csv_strings_stay_as_written(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\r\n1,"","N/A"," x "\r\n2,b,,"a ""q"""\r\n')
    assert [tuple(r) for r in read_zones_csv(spark, path).orderBy("LocationID").collect()] == [(1, "", "N/A", " x "), (2, "b", None, 'a "q"')]


def test_swapped_nulls_change_the_fingerprint(spark):
    one = spark.createDataFrame([("N", None)], "a string, b string")
    other = spark.createDataFrame([(None, "N")], "a string, b string")
    assert refresh.fingerprint(one).first() != refresh.fingerprint(other).first()


def test_audit_notices_surplus_trips(spark, small):
    result = refresh.refresh_tables(spark, small)
    audit = refresh.audit_outputs(spark, result.output_root)
    refresh.require_complete_outputs(audit, result.counts["trips_kept"])
    with pytest.raises(refresh.OutputAuditError):
        refresh.require_complete_outputs(audit, result.counts["trips_kept"] - 1)


def test_ranks_that_do_not_converge_raise(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0)], "src bigint, dst bigint, w double")
    with pytest.raises(RuntimeError, match="max_iter"):
        graph.pagerank(edges, max_iter=2)


def test_a_burst_in_a_quiet_zone_is_reported(spark):
    at = dt.datetime(2024, 1, 10, 4, 30)
    trips = spark.createDataFrame([(7, at, 4)] * 9 + [(8, at, 4)], "PULocationID int, tpep_pickup_datetime timestamp_ntz, pickup_hour int")
    rows = models.zone_hour_anomalies(trips, dt.date(2024, 1, 1), dt.date(2024, 2, 1)).collect()
    assert [(r.PULocationID, r.pickup_date, r.trips, r.expected_trips) for r in rows] == [(7, dt.date(2024, 1, 10), 9, 0.0)]


def test_linear_model_without_spread_has_no_coefficients(spark):
    rows = spark.createDataFrame([(2.0, float(k), 3.0 * k) for k in range(5)], "x double, t double, y double")
    row = statistics.fare_linear_model(rows, "y", "x", "t").first()
    assert row.coef_distance is None and row.rmse is None and row.n == 5


def test_by_date_refresh_writes_few_files_a_date(spark, small, scratch):
    trips = TableFolder(spark, small).trips().repartition(4)
    result = refresh.full_refresh(spark, trips, TableFolder(spark, small).zones(), scratch, partition_by_date=True)
    written = spark.read.parquet(result.paths["processed_trips"])
    assert written.count() == result.counts["trips_kept"] and result.counts["trips_loaded"] == trips.count()
    assert len(written.inputFiles()) == written.select("pickup_date").distinct().count()
