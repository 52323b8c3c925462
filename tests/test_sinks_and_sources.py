"""Readers and writers: CSV zones, tolerant scans, overwrite, one-file reports and partition replacement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import golden as G
from taxilens.operators import cleaning as clean
from taxilens.operators import zones as Z
from taxilens.plans import refresh as RF
from taxilens.sinks.writers import data_file_counts, write_dataset
from taxilens.sources.trips import read_trips
from taxilens.sources.zones import read_zones_csv


def test_csv_zones_keep_text_byte_for_byte(spark, scratch):
    # Made-up zone rows: a quote inside a name, a trailing blank, non-ASCII letters and 'N/A'.
    path = os.path.join(scratch, "zones.csv")
    lines = [
        "LocationID,Borough,Zone,service_zone",
        '1,"North","Harbor ""Old"" Pier","Core Zone"',
        '2,"South","Market ","Outer Zone"',
        '3,"Südfeld","Ærø Crossing","Airports"',
        '4,"N/A","N/A","N/A"',
    ]
    with open(path, "wb") as f:
        f.write(("\r\n".join(lines) + "\r\n").encode("utf-8"))
    rows = [tuple(r) for r in read_zones_csv(spark, path).orderBy("LocationID").collect()]
    assert rows == [
        (1, "North", 'Harbor "Old" Pier', "Core Zone"),
        (2, "South", "Market ", "Outer Zone"),
        (3, "Südfeld", "Ærø Crossing", "Airports"),
        (4, "N/A", "N/A", "N/A"),
    ]
    assert read_zones_csv(spark, path).dtypes[0] == ("LocationID", "int")


def test_tolerant_scan_skips_files_deleted_after_listing(spark, scratch):
    folder = os.path.join(scratch, "trips")
    G.trips(spark).repartition(4).write.parquet(folder)
    df = read_trips(spark, folder, tolerant=True)
    files = sorted(df.inputFiles())
    kept_files = files[1:]
    expected = spark.read.parquet(*kept_files).collect()
    os.remove(files[0].replace("file://", "").replace("file:", ""))
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, expected), key=repr)


def test_tolerant_scan_still_fails_on_missing_folder(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_trips(spark, os.path.join(scratch, "absent"), tolerant=True)


def test_overwrite_leaves_one_copy(spark, scratch):
    out = os.path.join(scratch, "detail")
    detail = Z.enrich(clean.clean_trips(G.trips(spark)), Z.ZoneLookup.of(G.zones(spark)))
    write_dataset(detail.repartition(3), out)
    write_dataset(detail.repartition(3), out)
    assert spark.read.parquet(out).count() == 7
    assert data_file_counts(spark, out).first()["data_files"] >= 2


def test_single_file_report(spark, scratch):
    out = os.path.join(scratch, "report")
    write_dataset(G.trips(spark).repartition(5), out, single_file=True)
    assert data_file_counts(spark, out).first()["data_files"] == 1


def test_dynamic_overwrite_replaces_only_written_dates(spark, scratch):
    out = os.path.join(scratch, "by_date")
    trips = G.trips(spark).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    write_dataset(trips, out, partition_by=["pickup_date"])
    before = {r.pickup_date: r["count"] for r in spark.read.parquet(out).groupBy("pickup_date").count().collect()}
    monday = trips.where("pickup_date = '2024-01-08'").limit(2)
    RF.replace_date_partitions(monday, out)
    after = {r.pickup_date: r["count"] for r in spark.read.parquet(out).groupBy("pickup_date").count().collect()}
    changed = {d for d in before if before[d] != after.get(d)}
    assert [str(d) for d in changed] == ["2024-01-08"] and after[min(changed)] == 2
    assert len(after) == len(before)


def test_full_refresh_counts_and_rerun(spark, scratch):
    first = RF.full_refresh(spark, G.trips(spark), G.zones(spark), scratch)
    assert first.counts == {"trips_loaded": 21, "trips_valid": 12, "trips_kept": 7, "zones_loaded": 5}
    a = RF.dataset_fingerprints(spark, first.paths)
    RF.full_refresh(spark, G.trips(spark), G.zones(spark), scratch)
    assert RF.dataset_fingerprints(spark, first.paths) == a
    audit = RF.require_complete_outputs(RF.audit_outputs(spark, scratch))
    assert {r["dataset"]: r["trips_covered"] for r in audit} == {
        "processed_trips": 7, "borough_stats": 7, "hourly_stats": 7, "weekend_stats": 7
    }


def test_empty_refresh_writes_four_empty_datasets(spark, scratch):
    result = RF.full_refresh(spark, G.trips(spark).limit(0), G.zones(spark), scratch)
    for name, path in result.paths.items():
        df = spark.read.parquet(path)
        assert df.count() == 0 and df.columns, name
    assert spark.read.parquet(result.paths["borough_stats"]).columns == [
        "pickup_borough", "total_trips", "avg_trip_distance", "avg_fare", "avg_duration", "total_revenue", "max_fare", "min_fare"
    ]


def test_audit_fails_on_missing_or_short_output(spark, scratch):
    result = RF.full_refresh(spark, G.trips(spark), G.zones(spark), scratch)
    write_dataset(spark.read.parquet(result.paths["hourly_stats"]).limit(1), result.paths["hourly_stats"] + "_short")
    os.rename(result.paths["hourly_stats"], result.paths["hourly_stats"] + "_old")
    with pytest.raises(RF.OutputAuditError, match="hourly_stats"):
        RF.require_complete_outputs(RF.audit_outputs(spark, scratch))
    os.rename(result.paths["hourly_stats"] + "_short", result.paths["hourly_stats"])
    with pytest.raises(RF.OutputAuditError, match="cover"):
        RF.require_complete_outputs(RF.audit_outputs(spark, scratch))


def test_refresh_rejects_repeated_zone_ids_before_writing(spark, scratch):
    doubled = G.zones(spark).unionByName(G.zones(spark).limit(1))
    with pytest.raises(Z.DuplicateZoneError):
        RF.full_refresh(spark, G.trips(spark), doubled, scratch)
    assert not os.path.exists(os.path.join(scratch, "processed_trips"))


def test_detail_is_written_by_several_tasks(spark, small):
    from taxilens.session import run_folder

    out = run_folder(spark, "test-detail") + "/processed_trips"
    RF.write_detail(spark, small, out)
    assert data_file_counts(spark, out).first()["data_files"] >= 2


def test_date_layout_prunes_partitions(spark, small):
    import contextlib
    import io

    result = RF.refresh_tables(spark, small, partition_by_date=True)
    detail = spark.read.parquet(result.paths["processed_trips"])
    one_day = detail.where(F.col("pickup_date") == F.lit("2024-01-10").cast("date"))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        one_day.explain("formatted")
    assert "PartitionFilters: [isnotnull(pickup_date" in plan.getvalue()
    assert one_day.count() == detail.where("to_date(tpep_pickup_datetime) = '2024-01-10'").count() > 0
