"""A folder of the project's tables, one Parquet dataset per table: ``<folder>/<name>.parquet``.

This is how jobs find their input: ``trips`` (the fact table), ``zones`` (the zone dimension),
``file_listing`` (a listing of the landing and output folders) and ``expected_inputs`` (the input
manifest of a refresh). Any Hadoop URI works as the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.sources.trips import read_trips


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class TableFolder:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def trips(self) -> DataFrame:
        return read_trips(self.spark, self.path("trips"))

    def zones(self) -> DataFrame:
        return self.table("zones")

    def file_listing(self) -> DataFrame:
        return self.table("file_listing")

    def expected_inputs(self) -> DataFrame:
        return self.table("expected_inputs")
