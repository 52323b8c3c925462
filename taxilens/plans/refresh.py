"""The full refresh and the jobs built on it: detail and report writes, partitioned layouts,
output audit and rerun checks.

A refresh reads the raw trips once. The cleaning counts are observed on that same pass
(``DataFrame.observe``), the enriched detail is written in parallel, and the three reports come
from one ``groupingSets`` pass over the written detail, reading back only the few columns they
need. That is three scans of far fewer bytes instead of the raw file being read once per report
and count.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.functions import columns as C
from taxilens.functions import rules as R
from taxilens.operators import cleaning as clean
from taxilens.operators import reports as rep
from taxilens.operators import zones as Z
from taxilens.operators.audit import OUTPUT_DATASETS
from taxilens.plans import sql as S
from taxilens.session import run_folder
from taxilens.sinks.writers import data_file_counts, write_dataset
from taxilens.sources.tables import TableFolder
from taxilens.sources.trips import read_trips
from taxilens.sources.zones import read_zones_csv, read_zones_parquet

REPORTS = ("borough_stats", "hourly_stats", "weekend_stats")
COVERAGE_COLUMN = {"processed_trips": None, "borough_stats": "total_trips", "hourly_stats": "trip_count", "weekend_stats": "trip_count"}


class OutputAuditError(RuntimeError):
    """A written dataset is missing or does not cover the detail's trips."""


@dataclass
class RefreshResult:
    output_root: str
    paths: dict[str, str]
    counts: dict[str, int] = field(default_factory=dict)


def dataset_paths(output_root: str) -> dict[str, str]:
    root = output_root.rstrip("/")
    return {name: f"{root}/{name}" for name in OUTPUT_DATASETS}


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zones from a CSV file (``.csv``) or Parquet data (anything else)."""
    return read_zones_csv(spark, path) if path.lower().endswith(".csv") else read_zones_parquet(spark, path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that would run as one task over ``min_partitions`` tasks.

    For the scan of the trips, not for a join over it: asking a scan for its splits runs no job.
    Any input with more than one split passes through without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() == 1 < target else df


def enriched_detail(trips: DataFrame, lookup: Z.ZoneLookup, rules: R.CleaningRules = R.TRIP_RULES) -> DataFrame:
    return Z.enrich(clean.clean_trips(trips, rules), lookup)


def publish_reports(detail: DataFrame, paths: dict[str, str]) -> None:
    """Compute the three reports in one pass over the enriched trips and write each as one file.

    The long one-pass table is tiny (one row per group) and is cached by the first write, so the
    other two do not read the detail again.
    """
    long = rep.all_reports(detail).cache()
    try:
        for name, report in rep.split_reports(long).items():
            write_dataset(report, paths[name], single_file=True)
    finally:
        long.unpersist()


def full_refresh(
    spark: SparkSession,
    trips: str | DataFrame,
    zones: str | DataFrame,
    output_root: str,
    *,
    partition_by_date: bool = False,
    rules: R.CleaningRules = R.TRIP_RULES,
) -> RefreshResult:
    """Read, clean, enrich and publish: the detail and three reports under ``output_root``.

    Replaces earlier output; a rerun on the same input leaves the same four datasets. Fails with
    an error, before writing anything, when a required trip column is missing or a zone id
    repeats; any later failure also ends in an error.
    """
    trips_df = read_trips(spark, trips) if isinstance(trips, str) else trips
    zones_df = read_zones(spark, zones) if isinstance(zones, str) else zones
    lookup = Z.checked_lookup(zones_df)

    # The counts are observed in the last stage of the write job (after any widening shuffle), where
    # Spark applies each task's metrics once even when tasks or earlier stages are re-run.
    funnel = Observation("refresh_counts")
    valid = R.all_of(rules.validity, raw=True)
    kept = valid & R.all_of(rules.derived, raw=True)
    # For the layout by date, trips of one date meet first: a few files a date, not one per task.
    dated = trips_df.withColumn(C.PICKUP_DATE, C.pickup_date()).hint("rebalance", C.PICKUP_DATE).drop(C.PICKUP_DATE) if partition_by_date else None
    observed = (spread(trips_df) if dated is None else dated).observe(
        funnel,
        F.count(F.lit(1)).alias("trips_loaded"),
        F.count_if(valid).alias("trips_valid"),
        F.count_if(kept).alias("trips_kept"),
    )
    detail = enriched_detail(observed, lookup, rules)
    paths = dataset_paths(output_root)
    if partition_by_date:
        write_dataset(detail.withColumn(C.PICKUP_DATE, C.pickup_date()), paths["processed_trips"], partition_by=[C.PICKUP_DATE])
    else:
        write_dataset(detail, paths["processed_trips"])
    counts = dict(funnel.get)
    counts["zones_loaded"] = lookup.rows if lookup.rows is not None else zones_df.count()
    publish_reports(spark.read.parquet(paths["processed_trips"]), paths)
    return RefreshResult(output_root, paths, counts)


def refresh_tables(spark: SparkSession, tables: str, output_root: str | None = None, **kw) -> RefreshResult:
    """Full refresh of a table folder's trips and zones into ``output_root`` (a new run folder by default)."""
    folder = TableFolder(spark, tables)
    return full_refresh(spark, folder.path("trips"), folder.zones(), output_root or run_folder(spark, "refresh"), **kw)


# ---- audit -------------------------------------------------------------------------------------

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("trips_covered", T.LongType(), True),
    ]
)


def audit_outputs(spark: SparkSession, output_root: str) -> DataFrame:
    """Per dataset: whether it can be read, its rows, and the trips it covers.

    A report covers the sum of its trip counts; the detail covers its own rows. The four read-backs
    are unioned into one plan, so one job answers all of them.
    """
    parts = []
    for name, path in dataset_paths(output_root).items():
        try:
            df = spark.read.parquet(path)
        except AnalysisException:
            parts.append(spark.createDataFrame([(name, False, None, None)], AUDIT_SCHEMA))
            continue
        measure = COVERAGE_COLUMN[name]
        covered = F.count(F.lit(1)) if measure is None else F.coalesce(F.sum(measure), F.lit(0))
        parts.append(
            df.agg(
                F.lit(name).alias("dataset"),
                F.lit(True).alias("present"),
                F.count(F.lit(1)).alias("row_count"),
                covered.cast("bigint").alias("trips_covered"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_complete_outputs(audit: DataFrame, trips_kept: int | None = None) -> list:
    """Raise when a dataset is absent or covers another number of trips than were kept.

    Without ``trips_kept``, the count of the refresh, the reports are held against the detail alone.
    """
    rows = {r["dataset"]: r for r in audit.collect()}
    absent = sorted(n for n, r in rows.items() if not r["present"])
    if absent:
        raise OutputAuditError(f"output datasets are missing: {', '.join(absent)}")
    expected = rows["processed_trips"]["row_count"] if trips_kept is None else trips_kept
    short = sorted(f"{n} covers {r['trips_covered']}" for n, r in rows.items() if r["trips_covered"] != expected)
    if short:
        raise OutputAuditError(f"datasets do not cover the {expected} kept trips: {'; '.join(short)}")
    return list(rows.values())


# ---- jobs over a table folder ----------------------------------------------------------------


def write_detail(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the enriched detail as Parquet (replacing any earlier copy) and read it back."""
    folder = TableFolder(spark, tables)
    output = output or run_folder(spark, "detail") + "/processed_trips"
    detail = enriched_detail(spread(folder.trips()), Z.checked_lookup(folder.zones()))
    write_dataset(detail, output)
    return spark.read.parquet(output)


def refresh_reports(spark: SparkSession, tables: str) -> dict[str, str]:
    """Write the three reports alone, straight from the trips; returns their paths."""
    folder, paths = TableFolder(spark, tables), dataset_paths(run_folder(spark, "reports"))
    publish_reports(enriched_detail(folder.trips(), Z.checked_lookup(folder.zones())), paths)
    return paths


def _report_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = []
    for name in REPORTS:
        df = spark.read.parquet(paths[name])
        parts.append(
            df.agg(
                F.lit(name).alias("dataset"),
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum(COVERAGE_COLUMN[name]), F.lit(0)).cast("bigint").alias("trips_covered"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Write the three reports, one Parquet dataset each, and describe what was written."""
    return _report_rows(spark, refresh_reports(spark, tables))


def write_single_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per written report: its number of data files (one each) and its rows read back."""
    paths = refresh_reports(spark, tables)
    parts = []
    for name in REPORTS:
        files = data_file_counts(spark, paths[name]).select("data_files", F.lit(None).cast("bigint").alias("row_count"))
        rows = spark.read.parquet(paths[name]).agg(F.lit(None).cast("bigint").alias("data_files"), F.count(F.lit(1)).alias("row_count"))
        both = files.unionByName(rows).agg(F.max("data_files").alias("data_files"), F.max("row_count").alias("row_count"))
        parts.append(both.select(F.lit(name).alias("dataset"), "data_files", "row_count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def date_partition_summary(detail: DataFrame) -> DataFrame:
    return detail.groupBy(C.PICKUP_DATE).agg(F.count(F.lit(1)).alias("trip_count"), F.sum(C.FARE).alias("total_fare"))


def partitioned_detail_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the detail in one folder per pickup date, then summarise the partitions read back.

    A reader filtering on ``pickup_date`` skips the other folders (partition pruning).
    """
    result = refresh_tables(spark, tables, partition_by_date=True)
    return date_partition_summary(spark.read.parquet(result.paths["processed_trips"]))


def replace_date_partitions(detail_with_dates: DataFrame, path: str) -> None:
    """Overwrite only the pickup-date partitions present in ``detail_with_dates``."""
    write_dataset(detail_with_dates, path, partition_by=[C.PICKUP_DATE], replace_partitions_only=True)


REWRITE_FIRST_DATE = dt.date(2024, 1, 10)
REWRITE_LAST_DATE = dt.date(2024, 1, 12)
REWRITE_ZONE = 132


def overwrite_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Write the detail by pickup date, then rewrite three dates with one zone's trips only.

    Dynamic partition overwrite replaces exactly the dates present in the second write; every other
    date keeps its first-write files.
    """
    folder = TableFolder(spark, tables)
    path = run_folder(spark, "partitions") + "/processed_trips"
    detail = enriched_detail(folder.trips(), Z.checked_lookup(folder.zones())).withColumn(C.PICKUP_DATE, C.pickup_date())
    write_dataset(detail.hint("rebalance", C.PICKUP_DATE), path, partition_by=[C.PICKUP_DATE])  # a few files a date, not one per task
    written = spark.read.parquet(path)
    rewrite = written.where(
        F.col(C.PICKUP_DATE).between(F.lit(REWRITE_FIRST_DATE), F.lit(REWRITE_LAST_DATE)) & (F.col(C.PICKUP_ZONE_ID) == REWRITE_ZONE)
    )
    staged = run_folder(spark, "partitions-staged") + "/rewrite"
    write_dataset(rewrite, staged, partition_by=[C.PICKUP_DATE])
    replace_date_partitions(spark.read.parquet(staged), path)
    return spark.read.parquet(path).groupBy(C.PICKUP_DATE).agg(F.count(F.lit(1)).alias("trip_count"))


def pipeline_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """The whole refresh of a table folder (detail and three reports written); returns the detail."""
    result = refresh_tables(spark, tables)
    return spark.read.parquet(result.paths["processed_trips"])


def output_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh, read the four datasets back and check them; raises when one is absent or short."""
    result = refresh_tables(spark, tables)
    audit = audit_outputs(spark, result.output_root)
    require_complete_outputs(audit, result.counts["trips_kept"])
    return audit


# ---- multiset comparison -----------------------------------------------------------------------


def _normalised(df: DataFrame, digits: int) -> list:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c.isNotNull(), F.format_string(f"%.{digits - 1}e", c))
        cols += [c, c.isNull()]  # a hash skips NULLs, so their places count on their own
    return cols


def fingerprint(df: DataFrame, digits: int = 10) -> DataFrame:
    """Row count and an order-independent hash of a dataset's rows, in one pass.

    Each row is hashed (doubles first rendered to ``digits`` significant digits, so last-bit
    differences of floating sums do not count) and the hashes are summed as exact decimals: equal
    multisets give equal sums whatever the order or partitioning.
    """
    h = F.xxhash64(*_normalised(df, digits)).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0).cast("decimal(38,0)")).alias("hash"))


def dataset_fingerprints(spark: SparkSession, paths: dict[str, str]) -> dict[str, tuple[int, int]]:
    out = {}
    for name, path in paths.items():
        row = fingerprint(spark.read.parquet(path)).first()
        out[name] = (row["rows"], int(row["hash"]))
    return out


def refresh_idempotence(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full refresh twice into the same folder and compare the four datasets."""
    root = run_folder(spark, "idempotence")
    first = dataset_fingerprints(spark, refresh_tables(spark, tables, root).paths)
    second = dataset_fingerprints(spark, refresh_tables(spark, tables, root).paths)
    rows = [(n, first[n][0], second[n][0], first[n] == second[n]) for n in OUTPUT_DATASETS]
    return spark.createDataFrame(rows, "dataset string, rows_first bigint, rows_second bigint, same_rows boolean")


# ---- reference SQL ---------------------------------------------------------------------------

WRITE_DETAIL_SQL = f"WITH {S.ENRICHED_TRIPS_CTE} SELECT {S.ENRICHED_COLUMNS} FROM enriched"
PIPELINE_END_TO_END_SQL = WRITE_DETAIL_SQL

_DATASET_ROWS_CTE = f"""{S.KEPT_WITH_BOROUGH_CTE},
sizes AS (
    SELECT 'processed_trips' AS dataset, 0 AS ord, count(*) AS row_count, count(*) AS trips_covered FROM kb
    UNION ALL SELECT 'borough_stats', 1, count(DISTINCT pickup_borough) + max(CASE WHEN pickup_borough IS NULL THEN 1 ELSE 0 END), count(*) FROM kb
    UNION ALL SELECT 'hourly_stats', 2, count(DISTINCT pickup_hour), count(*) FROM kb
    UNION ALL SELECT 'weekend_stats', 3, count(DISTINCT is_weekend), count(*) FROM kb
)"""

WRITE_REPORTS_SQL = f"""WITH {_DATASET_ROWS_CTE}
SELECT dataset, CAST(row_count AS BIGINT) AS row_count, CAST(trips_covered AS BIGINT) AS trips_covered
FROM sizes WHERE dataset <> 'processed_trips'"""

WRITE_SINGLE_FILE_SQL = f"""WITH {_DATASET_ROWS_CTE}
SELECT dataset, CAST(1 AS BIGINT) AS data_files, CAST(row_count AS BIGINT) AS row_count
FROM sizes WHERE dataset <> 'processed_trips'"""

OUTPUT_AUDIT_SQL = f"""WITH {_DATASET_ROWS_CTE}
SELECT dataset, true AS present, CAST(row_count AS BIGINT) AS row_count, CAST(trips_covered AS BIGINT) AS trips_covered
FROM sizes"""

REFRESH_IDEMPOTENCE_SQL = f"""WITH {_DATASET_ROWS_CTE}
SELECT dataset, CAST(row_count AS BIGINT) AS rows_first, CAST(row_count AS BIGINT) AS rows_second, true AS same_rows
FROM sizes"""

PARTITIONED_DETAIL_BY_DATE_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count, sum(fare_amount) AS total_fare
FROM kept GROUP BY 1"""

OVERWRITE_PARTITIONS_SQL = f"""WITH {S.KEPT_TRIPS_CTE},
d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID FROM kept),
rewritten AS (
    SELECT DISTINCT pickup_date FROM d
    WHERE pickup_date BETWEEN DATE '{REWRITE_FIRST_DATE}' AND DATE '{REWRITE_LAST_DATE}' AND PULocationID = {REWRITE_ZONE}
)
SELECT pickup_date, count(*) AS trip_count FROM d
WHERE pickup_date NOT IN (SELECT pickup_date FROM rewritten) OR PULocationID = {REWRITE_ZONE}
GROUP BY 1"""
