"""Input and output checks, and one scheduled, checked refresh run.

The scheduled run chains: input manifest check, full refresh, output audit and a summary of the
written files. A run holds a lock file in its output folder for its whole duration, so two runs
never write the same outputs at once; a failed step raises, releases the lock and leaves a retry
free to start over (each step replaces what it writes).
"""

from __future__ import annotations

import datetime as dt
import socket
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import audit as A
from taxilens.plans import refresh as RF
from taxilens.session import run_folder
from taxilens.sources.listing import list_files, local_path
from taxilens.sources.tables import TableFolder

# The output folder a listing of the lake describes.
LAKE_OUTPUT_ROOT = "/lake/output/"
SUMMARY_RUN_ID = "scheduled__2024-02-01T00:00:00"
SUMMARY_RUN_DATE = dt.date(2024, 2, 1)


def missing_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Manifest entries without a usable file in the landing listing."""
    folder = TableFolder(spark, tables)
    return A.missing_inputs(folder.expected_inputs(), folder.file_listing())


def check_inputs(spark: SparkSession, tables: str, datasets: tuple[str, ...] | None = None) -> None:
    """Raise one error naming every required manifest entry (of ``datasets``, when given) that is missing."""
    A.require_inputs(missing_inputs(spark, tables), datasets)


MISSING_INPUTS_SQL = """WITH usable AS (
    SELECT path FROM file_listing
    WHERE length > 0 AND NOT starts_with(split_part(path, '/', -1), '.') AND NOT starts_with(split_part(path, '/', -1), '_')
)
SELECT dataset, path_prefix, required FROM expected_inputs e
WHERE NOT EXISTS (
    SELECT 1 FROM usable u
    WHERE u.path = e.path_prefix OR (right(e.path_prefix, 1) = '/' AND starts_with(u.path, e.path_prefix))
)"""


def output_summary(spark: SparkSession, tables: str, run_id: str = SUMMARY_RUN_ID, run_date: dt.date = SUMMARY_RUN_DATE) -> DataFrame:
    """Data files and bytes per output dataset of the lake listing, with the run id and date."""
    listing = TableFolder(spark, tables).file_listing()
    return A.output_summary(spark, listing, LAKE_OUTPUT_ROOT, run_id, run_date)


OUTPUT_SUMMARY_SQL = f"""WITH names(dataset) AS (VALUES ('processed_trips'), ('borough_stats'), ('hourly_stats'), ('weekend_stats')),
files AS (
    SELECT path, length FROM file_listing
    WHERE length > 0 AND NOT starts_with(split_part(path, '/', -1), '.') AND NOT starts_with(split_part(path, '/', -1), '_')
)
SELECT n.dataset, CAST(count(f.path) AS BIGINT) AS data_files, CAST(coalesce(sum(f.length), 0) AS BIGINT) AS total_bytes,
       '{SUMMARY_RUN_ID}' AS run_id, DATE '{SUMMARY_RUN_DATE.isoformat()}' AS run_date
FROM names n LEFT JOIN files f ON starts_with(f.path, '{LAKE_OUTPUT_ROOT}' || n.dataset || '/')
GROUP BY n.dataset"""


class RunInProgressError(RuntimeError):
    """Another run holds the lock of this output folder."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@contextmanager
def run_lock(spark: SparkSession, output_root: str):
    """Hold ``<output_root>/_run.lock`` for the duration of a run; fails if another run holds it.

    The run that created the lock removes it, also when it fails. A killed run leaves it behind: the
    error names the lock's owner and start, and once that run is known to be dead, deleting the file
    lets the next one proceed. Creating a file only if it is absent is atomic on HDFS and local
    disks; on object stores two runs that start at the same moment may both succeed.
    """
    fs, lock = _fs_and_path(spark, output_root.rstrip("/") + "/_run.lock")
    fs.mkdirs(lock.getParent())
    try:
        held = fs.create(lock, False)
    except Py4JJavaError:
        if not fs.exists(lock):
            raise
        owner = fs.open(lock)
        text = bytes(owner.readAllBytes()).decode()
        owner.close()
        raise RunInProgressError(f"{lock.toString()} is held by {text}; delete it if that run is dead") from None
    held.writeBytes(f"{spark.sparkContext.applicationId} on {socket.gethostname()} since {dt.datetime.now(dt.UTC):%Y-%m-%d %H:%M:%S} UTC")
    held.close()
    try:
        yield
    finally:
        fs.delete(lock, False)


@dataclass
class CheckedRun:
    """What a run wrote, and the manifest entries without a usable file, required ones marked."""

    audit: DataFrame
    summary: DataFrame
    counts: dict
    missing: list
    reports: dict[str, DataFrame]


def checked_run(
    spark: SparkSession,
    trips: str,
    zones: str,
    output_root: str,
    expected_inputs: DataFrame,
    landing_listing: DataFrame,
    *,
    inputs_needed: tuple[str, ...] | None = None,
    run_id: str | None = None,
    run_date: dt.date | None = None,
) -> CheckedRun:
    """One checked run: inputs, full refresh, audit, file summary.

    Stops before any write when a required manifest entry has no usable file (only entries named
    in ``inputs_needed`` when given); every other missing entry is returned. Raises when an output is missing or a report covers a
    different number of trips than the detail.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    run_date = run_date or dt.date.today()
    missing = A.missing_inputs(expected_inputs, landing_listing)
    A.require_inputs(missing, inputs_needed)
    with run_lock(spark, output_root):
        result = RF.full_refresh(spark, trips, zones, output_root)
        audit = RF.audit_outputs(spark, output_root)
        RF.require_complete_outputs(audit, result.counts["trips_kept"])
        summary = A.output_summary(spark, list_files(spark, output_root), local_path(output_root), run_id, run_date)
        summary.collect()
    reports = {name: spark.read.parquet(result.paths[name]) for name in RF.REPORTS}
    return CheckedRun(audit, summary, result.counts, missing.collect(), reports)


# The inputs a refresh reads; other manifest entries are reported but do not stop a run.
REFRESH_INPUTS = ("trips", "zones")


def scheduled_checked_run(spark: SparkSession, tables: str) -> DataFrame:
    """A checked run over a table folder; returns the audit of the outputs it wrote."""
    folder = TableFolder(spark, tables)
    run = checked_run(
        spark,
        folder.path("trips"),
        folder.path("zones"),
        run_folder(spark, "scheduled"),
        folder.expected_inputs(),
        folder.file_listing(),
        inputs_needed=REFRESH_INPUTS,
    )
    return run.audit


SCHEDULED_CHECKED_RUN_SQL = RF.OUTPUT_AUDIT_SQL
