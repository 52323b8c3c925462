"""Trips kept current from a feed: any order of deliveries, repeats, broken runs and restarts.

The feed's messages are made up for the tests."""

from __future__ import annotations

import random

import golden
import pytest

from taxilens.operators import feed
from taxilens.operators.reports import borough_report, hourly_report, weekend_report
from taxilens.operators.cleaning import with_pickup_hour, with_weekend_flag
from taxilens.operators.zones import checked_lookup
from taxilens.streaming import corrections

SCHEMA = (
    "message_id bigint, delivery bigint, trip_id bigint, action string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, PULocationID int, DOLocationID int, fare_amount double"
)


def message(number, delivery, trip, action="new", day=8, fare=10.0, riders=1, zone=1):
    return number, delivery, trip, action, golden.ts(f"2024-01-{day:02} 10:00:00"), golden.ts(f"2024-01-{day:02} 10:10:00"), riders, 2.0, zone, 2, fare


MESSAGES = [
    message(1, 1, 1), message(2, 1, 2, day=9), message(3, 1, 3), message(4, 1, 4, fare=0.0), message(5, 1, 5, zone=999),
    message(12, 2, 1, "change", fare=12.0),  # a correction
    message(11, 3, 1, "change", fare=11.0),  # an earlier one that comes later
    message(13, 2, 2, "change", day=10),  # the only trip of its date moves to another date
    message(14, 2, 3, "cancel"), message(15, 3, 3, "change", fare=15.0),  # changed after it was cancelled
    message(16, 3, 4, "change", fare=16.0),  # corrected into the cleaning rules
    message(17, 3, 5, "change", riders=0),  # and out of them
    message(19, 2, 6, "cancel"), message(18, 3, 6),  # cancelled before its first report arrives
]
PUBLISHED = {1: (12, 12.0, 8), 2: (13, 10.0, 10), 3: (15, 15.0, 8), 4: (16, 16.0, 8)}


def published(spark, root):
    return {r.trip_id: (r.message_id, r.fare_amount, r.tpep_pickup_datetime.day) for r in spark.read.parquet(f"{root}/trips").collect()}


def check(spark, root):
    assert published(spark, root) == PUBLISHED
    trips = with_weekend_flag(with_pickup_hour(spark.read.parquet(f"{root}/trips")))
    for name, report in (("borough_stats", borough_report(trips)), ("hourly_stats", hourly_report(trips)), ("weekend_stats", weekend_report(trips))):
        own = sorted(spark.read.parquet(f"{root}/{name}").collect(), key=str)
        assert golden.rows_close([tuple(r) for r in own], [tuple(r) for r in sorted(report.collect(), key=str)])


def deliver(spark, lookup, root, batch, rows):
    corrections.apply_delivery(spark.createDataFrame(rows, SCHEMA), batch, lookup, root)


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1), (2, 1, 2, 3, 3)])
def test_any_order_of_deliveries(spark, scratch, order):
    lookup = checked_lookup(golden.zones(spark))
    for batch, delivery in enumerate(order):
        deliver(spark, lookup, scratch, batch, [m for m in MESSAGES if m[1] == delivery])
    check(spark, scratch)


@pytest.mark.parametrize("broken_write", range(1, 8))
def test_a_broken_batch_runs_again(spark, scratch, monkeypatch, broken_write):
    lookup = checked_lookup(golden.zones(spark))
    deliver(spark, lookup, scratch, 0, [m for m in MESSAGES if m[1] == 1])
    rest, writes, write = [m for m in MESSAGES if m[1] > 1], [0], corrections.write_dataset

    def breaking(*args, **kw):
        writes[0] += 1
        if writes[0] == broken_write:
            raise OSError("made up for the test")
        write(*args, **kw)

    monkeypatch.setattr(corrections, "write_dataset", breaking)
    with pytest.raises(OSError, match="made up"):
        deliver(spark, lookup, scratch, 1, rest)
    monkeypatch.setattr(corrections, "write_dataset", write)
    deliver(spark, lookup, scratch, 1, rest)
    check(spark, scratch)


def test_a_date_lost_while_it_was_replaced_comes_back(spark, scratch, monkeypatch):
    lookup = checked_lookup(golden.zones(spark))
    deliver(spark, lookup, scratch, 0, [m for m in MESSAGES if m[1] == 1] + [message(6, 1, 7)])
    write = corrections.write_dataset

    def breaking(df, path, **kw):
        write(df, path, **kw)
        if path == f"{scratch}/trips":  # as if the write had removed the old trips of a date and then failed
            spark.createDataFrame([], df.drop("pickup_date").schema).write.mode("overwrite").parquet(f"{path}/pickup_date=2024-01-08")
            raise OSError("made up for the test")

    rest = [m for m in MESSAGES if m[1] > 1]
    monkeypatch.setattr(corrections, "write_dataset", breaking)
    with pytest.raises(OSError, match="made up"):
        deliver(spark, lookup, scratch, 1, rest)
    monkeypatch.setattr(corrections, "write_dataset", write)
    deliver(spark, lookup, scratch, 1, rest)
    assert published(spark, scratch) == PUBLISHED | {7: (6, 10.0, 8)}


def test_trips_of_one_date_are_written_by_several_tasks(spark, scratch):
    lookup = checked_lookup(golden.zones(spark))
    rows = spark.createDataFrame([message(k, 1, k) for k in range(1, 401)], SCHEMA).repartition(4)
    with_small_splits = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in with_small_splits}
    try:
        for name, value in with_small_splits.items():
            spark.conf.set(name, value)
        corrections.apply_delivery(rows, 0, lookup, scratch)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    trips = spark.read.parquet(f"{scratch}/trips")
    assert trips.count() == 400 and len(trips.inputFiles()) > 1


def test_restart_reads_only_new_deliveries(spark, scratch):
    landing, out, checkpoint = (f"{scratch}/{x}" for x in ("landing", "out", "checkpoint"))
    for delivery in (1, 2, 3):
        spark.createDataFrame([m for m in MESSAGES if m[1] == delivery], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        corrections.apply_corrections(spark, landing, golden.zones(spark), out, checkpoint)
    check(spark, out)
    assert sorted(r.batch for r in spark.read.parquet(f"{out}/changes").select("batch").distinct().collect()) == [0, 1, 2]


def test_lineage_and_history(spark):
    messages = spark.createDataFrame(random.Random(1).sample(MESSAGES, len(MESSAGES)), SCHEMA)
    rows = {(r.delivery, r.pickup_date.day): tuple(r)[2:] for r in feed.delivery_lineage(messages).collect()}
    # messages, published, replaced, cancelled, rejected
    assert rows == {(1, 8): (4, 0, 4, 0, 0), (1, 9): (1, 0, 1, 0, 0), (2, 8): (3, 1, 1, 1, 0), (2, 10): (1, 1, 0, 0, 0), (3, 8): (5, 2, 2, 0, 1)}
    history = {(r.delivery, r.pickup_borough): (r.total_trips, r.total_revenue) for r in feed.borough_report_history(messages, checked_lookup(golden.zones(spark))).collect()}
    assert history == {(1, "North"): (3, 30.0), (1, None): (1, 10.0), (2, "North"): (2, 22.0), (2, None): (1, 10.0), (3, "North"): (4, 53.0)}
