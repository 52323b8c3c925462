"""Input manifest checks and output summaries over file listings.

A listing is a DataFrame of (path, modificationTime, length), one row per file, so these checks run
as Spark jobs however many files a lake holds. Prefix tests are turned into equality with one of a
file's ancestor folders, so they run as equi-joins rather than a comparison of every file with
every manifest entry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.sources.listing import folder_prefixes, is_data_file

OUTPUT_DATASETS = ("processed_trips", "borough_stats", "hourly_stats", "weekend_stats")


class MissingInputsError(FileNotFoundError):
    """Required inputs have no usable file."""


def missing_inputs(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest entries with no usable file: a non-empty file whose name starts with neither '.'
    nor '_', whose path equals the entry's path, or, for an entry ending in '/', lies below it.

    Comparison is exact (case, blanks and Unicode matter). Each usable file contributes its own
    path and its ancestor folders as candidate keys; these are de-duplicated with partial
    aggregation (a folder over every file collapses inside each task) and anti-joined with the
    manifest.
    """
    usable = listing.where(is_data_file())
    keys = usable.select(F.explode(F.array_union(F.array(F.col("path")), folder_prefixes())).alias("key")).distinct()
    return expected.join(keys, expected["path_prefix"] == keys["key"], "left_anti").select("dataset", "path_prefix", "required")


def require_inputs(missing: DataFrame, datasets: tuple[str, ...] | None = None) -> None:
    """Raise one error naming every missing required input (of ``datasets``, when given)."""
    req = missing.where(F.col("required"))
    if datasets is not None:
        req = req.where(F.col("dataset").isin(list(datasets)))
    names = sorted(r["dataset"] for r in req.select("dataset").collect())
    if names:
        raise MissingInputsError(f"required inputs are missing: {', '.join(names)}")


def output_summary(
    spark: SparkSession,
    listing: DataFrame,
    output_root: str,
    run_id: str,
    run_date: dt.date,
    datasets: tuple[str, ...] = OUTPUT_DATASETS,
) -> DataFrame:
    """Per output dataset: data files and their bytes under ``<output_root>/<dataset>/``.

    Every dataset gets a row, with zeros when it has no files. The dataset of a file is the path
    segment right after the root, found with a string function rather than a prefix comparison
    per dataset.
    """
    root = output_root.rstrip("/") + "/"
    files = listing.where(F.col("path").startswith(root) & is_data_file())
    rest = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    with_set = files.select(F.substring_index(rest, "/", 1).alias("dataset"), F.instr(rest, "/").alias("slash"), "length")
    per_set = with_set.where(F.col("slash") > 0).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("data_files"), F.sum("length").alias("total_bytes")
    )
    names = spark.createDataFrame([(d,) for d in datasets], T.StructType([T.StructField("dataset", T.StringType(), False)]))
    joined = names.join(per_set, "dataset", "left")
    return joined.select(
        "dataset",
        F.coalesce("data_files", F.lit(0)).cast("bigint").alias("data_files"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
        F.lit(run_id).alias("run_id"),
        F.lit(run_date).cast("date").alias("run_date"),
    )
