"""Published trips kept current from a feed of reports, corrections and cancellations.

Deliveries land as files and are read as a stream. Four things are kept under one output folder:

* ``changes``: per delivery batch, the messages that became the latest of their trips. Its narrow
  columns say which message stands for a trip and on which pickup date the trip is published, so a
  correction finds the trip it replaces whatever date it moves to.
* ``trips``: the published trips, one folder per pickup date. A batch rewrites only the dates that its
  trips leave or enter.
* ``begun``: an empty folder for every batch that began to replace trips.
* ``totals``: report totals per pickup date, and from them the borough, hourly and weekend reports.

A batch may run again after a failure, which can have left some dates half replaced. Its changes
depend only on earlier batches and are complete before any trip is touched. So a batch that had begun
takes the trips of its dates from all changes so far, and not from the published ones: a restart loses
no trip and counts none twice, wherever the last run broke off.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions import columns as C
from taxilens.operators import feed
from taxilens.operators.zones import ZoneLookup, checked_lookup
from taxilens.plans.refresh import REPORTS
from taxilens.session import ensure_folder, path_exists
from taxilens.sinks.writers import write_dataset
from taxilens.streaming.refresh import report_state, reports_from_state

EARLIER_DATE = "earlier_date"
#: Replaced trips whose ids are sent to every task, 8 bytes each.
BROADCAST_IDS = 2_000_000


def correction_paths(output_root: str) -> dict[str, str]:
    root = output_root.rstrip("/")
    return {name: f"{root}/{name}" for name in ("changes", "begun", "trips", "totals", *REPORTS)}


def _changes(spark: SparkSession, messages: DataFrame, batch: int, path: str) -> DataFrame:
    """Messages later than all that earlier batches brought about their trips, with the date each trip had."""
    newest = feed.latest_messages(messages).withColumn(C.PICKUP_DATE, C.pickup_date())
    if not path_exists(spark, path):
        return newest.withColumn(EARLIER_DATE, F.lit(None).cast("date"))
    before = spark.read.parquet(path).where(F.col("batch") < batch).select(feed.TRIP_ID, feed.MESSAGE_ID, C.PICKUP_DATE)
    before = before.join(newest.select(feed.TRIP_ID), feed.TRIP_ID, "left_semi")
    known = before.groupBy(feed.TRIP_ID).agg(F.max(feed.MESSAGE_ID).alias("known"), F.max_by(C.PICKUP_DATE, feed.MESSAGE_ID).alias(EARLIER_DATE))
    later = F.col("known").isNull() | (F.col(feed.MESSAGE_ID) > F.col("known"))
    return newest.join(known, feed.TRIP_ID, "left").where(later).drop("known")


def _current_trips(changes: DataFrame, replaced: int, batch: int, dates: list, lookup: ZoneLookup, paths: dict[str, str], again: bool) -> DataFrame:
    """All trips to publish on ``dates`` once the ``changes`` are made, of which ``replaced`` trips were known before."""
    spark = changes.sparkSession
    if again:
        so_far = spark.read.parquet(paths["changes"]).where(F.col("batch") <= batch).drop("batch", EARLIER_DATE)
        return feed.published_trips(feed.latest_messages(so_far).where(F.col(C.PICKUP_DATE).isin(dates)), lookup)
    trips = feed.published_trips(changes.drop(EARLIER_DATE), lookup)
    if not path_exists(spark, paths["trips"]):
        return trips
    current = spark.read.schema(trips.schema).parquet(paths["trips"]).where(F.col(C.PICKUP_DATE).isin(dates))
    # only a trip known before can be among the published ones, and those are few
    gone = changes.where(F.col(EARLIER_DATE).isNotNull()).select(feed.TRIP_ID)
    gone = F.broadcast(gone) if replaced <= BROADCAST_IDS else gone
    return trips.unionByName(current.join(gone, feed.TRIP_ID, "left_anti"))


def apply_delivery(messages: DataFrame, batch: int, lookup: ZoneLookup, output_root: str) -> None:
    """Bring trips and reports up to date with one batch of messages; running it again changes nothing."""
    spark, paths = messages.sparkSession, correction_paths(output_root)
    own, begun = (f"{paths[name]}/batch={batch}" for name in ("changes", "begun"))
    write_dataset(_changes(spark, messages, batch, paths["changes"]), own)
    changes = spark.read.parquet(own)
    moves = changes.groupBy(C.PICKUP_DATE, EARLIER_DATE).agg(F.count(F.lit(1)).alias("n"), F.count_if(feed.is_published()).alias("new")).collect()
    dates = sorted({d for r in moves for d in (r[C.PICKUP_DATE], r[EARLIER_DATE]) if d is not None})
    if not dates:
        return
    trips = _current_trips(changes, sum(r["n"] for r in moves if r[EARLIER_DATE] is not None), batch, dates, lookup, paths, again=path_exists(spark, begun))
    # a date that only loses trips may end up without any; writing no rows would leave the old ones
    emptied = set(dates) - {r[C.PICKUP_DATE] for r in moves if r["new"]}
    if emptied:
        emptied -= {r[0] for r in trips.where(F.col(C.PICKUP_DATE).isin(list(emptied))).select(C.PICKUP_DATE).distinct().collect()}
    ensure_folder(spark, begun)
    write_dataset(trips, paths["trips"], partition_by=[C.PICKUP_DATE], replace_partitions_only=True)
    for date in sorted(emptied):
        write_dataset(spark.createDataFrame([], trips.drop(C.PICKUP_DATE).schema), f"{paths['trips']}/{C.PICKUP_DATE}={date}", single_file=True)
    trips = spark.read.schema(trips.schema).parquet(paths["trips"]).where(F.col(C.PICKUP_DATE).isin(dates))
    # a date without trips still has a row of totals, which replaces the old ones
    days = spark.createDataFrame([(d,) for d in dates], f"{C.PICKUP_DATE} date")
    hours = trips.select(C.PICKUP_DATE, "pickup_borough", C.pickup_hour().alias(C.PICKUP_HOUR), C.weekend_flag(C.day_of_week()).alias(C.IS_WEEKEND), C.DISTANCE, C.FARE, C.DURATION)
    totals = days.join(report_state(hours, [C.PICKUP_DATE]), C.PICKUP_DATE, "left").na.fill(0, ["n"])
    write_dataset(totals.coalesce(1), paths["totals"], partition_by=[C.PICKUP_DATE], replace_partitions_only=True)
    state = spark.read.parquet(paths["totals"]).where("n > 0").coalesce(1).cache()  # a few rows, rolled up without shuffles
    try:
        with ThreadPoolExecutor() as pool:  # small jobs, which mostly wait for their start
            list(pool.map(lambda x: write_dataset(x[1], paths[x[0]], single_file=True), reports_from_state(state).items()))
    finally:
        state.unpersist()


def apply_corrections(
    spark: SparkSession, feed_source: str, zones: DataFrame, output_root: str, checkpoint_root: str, *, processing_time: str | None = None, max_files_per_trigger: int | None = None
) -> dict[str, str]:
    """Apply every delivery in the folder ``feed_source`` that is new since the last call; returns the paths.

    Each subfolder or file is a delivery. With ``processing_time`` the call keeps running and applies
    deliveries as they land. ``trips`` and the three reports can be read between batches.
    """
    lookup = checked_lookup(zones)
    stream = spark.readStream.schema(spark.read.parquet(feed_source).schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        stream.parquet(feed_source)
        .writeStream.option("checkpointLocation", checkpoint_root)
        .foreachBatch(lambda messages, batch: apply_delivery(messages, batch, lookup, output_root))
        .trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return correction_paths(output_root)
