"""Streaming jobs over a table folder: its trips, one file or a folder of files, are read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.plans import sql as S
from taxilens.session import is_folder, run_folder
from taxilens.sources.tables import TableFolder
from taxilens.streaming import refresh as SR
from taxilens.streaming import windows as SW

TRIP_FILES = "trips.parquet"


def _trip_files(spark: SparkSession, tables: str) -> tuple[str, str | None]:
    """The folder to stream the trips from, and the pattern of their file names if it holds other tables too."""
    trips = TableFolder(spark, tables).path("trips")
    return (trips, None) if is_folder(spark, trips) else (tables, TRIP_FILES)


def incremental_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the folder's trips through the incremental refresh; returns the appended detail."""
    folder = TableFolder(spark, tables)
    root = run_folder(spark, "incremental")
    source, pattern = _trip_files(spark, tables)
    paths = SR.incremental_refresh(spark, source, folder.zones(), f"{root}/out", f"{root}/checkpoints", file_pattern=pattern)
    return spark.read.parquet(paths["processed_trips"])


INCREMENTAL_REFRESH_SQL = f"WITH {S.ENRICHED_TRIPS_CTE} SELECT {S.ENRICHED_COLUMNS} FROM enriched"


def stream_windowed_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Kept trips and revenue per one-hour pickup window, maintained by a streaming query."""
    root = run_folder(spark, "windows")
    source, pattern = _trip_files(spark, tables)
    out = SW.stream_windowed_counts(spark, source, f"{root}/out", f"{root}/checkpoint", file_pattern=pattern)
    return spark.read.parquet(out)


STREAM_WINDOWED_COUNTS_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) AS window_start,
       time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       count(*) AS trip_count, sum(fare_amount) AS revenue, avg(trip_duration_minutes) AS avg_duration
FROM kept GROUP BY 1, 2"""
