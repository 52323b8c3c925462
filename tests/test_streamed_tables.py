"""Streaming jobs read a table of trips that is one file or a folder of several files."""

from __future__ import annotations

from taxilens.plans import streams


def trips_in_files(spark, small, scratch):
    """The small tables again, with the trips as a folder of three files."""
    spark.read.parquet(f"{small}/trips.parquet").repartition(3).write.parquet(f"{scratch}/trips.parquet")
    spark.read.parquet(f"{small}/zones.parquet").write.parquet(f"{scratch}/zones.parquet")
    return scratch


def assert_same_rows(one, other):
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_incremental_refresh_of_a_folder_of_trip_files(spark, small, scratch):
    found = streams.incremental_refresh(spark, trips_in_files(spark, small, scratch))
    assert_same_rows(found, streams.incremental_refresh(spark, small))


def test_windowed_counts_of_a_folder_of_trip_files(spark, small, scratch):
    found = streams.stream_windowed_counts(spark, trips_in_files(spark, small, scratch)).select("window_start", "window_end", "trip_count")
    assert_same_rows(found, streams.stream_windowed_counts(spark, small).select("window_start", "window_end", "trip_count"))
