"""File listings as DataFrames.

A listing has one row per file: ``path``, ``modificationTime`` and ``length``. It can come from a
stored table or be taken live from a folder tree with Spark's ``binaryFile`` source. Selecting only
those three columns means the file contents are never read, and the listing itself is distributed
across tasks, so it copes with folders of millions of files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_COLUMNS = ("path", "modificationTime", "length")
LOCAL_SCHEME = "^file:(//)?(?=/)"


def local_path(path: str) -> str:
    """A local ``file:`` URI as a plain path; other URIs unchanged."""
    return re.sub(LOCAL_SCHEME, "", path)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data file below ``root``, recursively, as (path, modificationTime, length).

    Spark's file listing skips names starting with '.' or '_'. Local paths are given without the
    ``file:`` scheme, like ``local_path``.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.regexp_replace("path", LOCAL_SCHEME, "").alias("path"), "modificationTime", "length")
    )


def file_name(path: Column | str = "path") -> Column:
    """The last segment of a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def is_data_file(path: Column | str = "path", length: Column | str = "length") -> Column:
    """A usable data file: not empty, and its name starts with neither '.' nor '_'.

    That excludes ``_SUCCESS`` markers, ``.crc`` checksums and other hidden files.
    """
    name = file_name(path)
    size = F.col(length) if isinstance(length, str) else length
    return (size > 0) & ~name.startswith(".") & ~name.startswith("_")


def folder_prefixes(path: Column | str = "path") -> Column:
    """Every ancestor folder of a path, each ending in '/', as an array.

    ``/lake/a/f.parquet`` gives ``["/", "/lake/", "/lake/a/"]``. Turning "path starts with folder"
    into equality with one of these lets a prefix test run as an equi-join.
    """
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda k: F.concat(F.array_join(F.slice(parts, F.lit(1), k), "/"), F.lit("/")),
    )
    return F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>"))
