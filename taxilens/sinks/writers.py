"""Parquet sinks: full replacement, compaction to one file and replacement of single partitions.

Writes go through Spark's commit protocol: tasks write to attempt folders and the job commits
only when every task succeeded, so an executor lost mid-write leaves no partial files behind and a
rerun replaces the previous copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.sources.listing import is_data_file


def write_dataset(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    partition_by: list[str] | None = None,
    replace_partitions_only: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what is there.

    ``single_file`` compacts a small result (a report) into one data file with ``coalesce(1)``; do
    not use it for the trip detail, which is written by as many tasks as it has partitions.
    ``partition_by`` lays the data out in one folder per value. With ``replace_partitions_only``
    an overwrite replaces only the partitions present in ``df`` and leaves the others untouched.
    """
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # stated both ways: a session set to dynamic would otherwise keep partitions that are gone
    writer = writer.option("partitionOverwriteMode", "dynamic" if replace_partitions_only else "static")
    writer.parquet(path)


def data_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """Number of non-empty data files and their bytes below ``path`` (hidden and marker files excluded).

    The listing runs as a Spark job over file metadata only; file contents are never read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*")
        .load(path)
        .select("path", "length")
    )
    return listing.where(is_data_file()).agg(
        F.count(F.lit(1)).alias("data_files"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes")
    )
