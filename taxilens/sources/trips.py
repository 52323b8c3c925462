"""Trip input: Parquet reader and the check of the columns a refresh needs.

Only the required columns are declared. Any further column of the stored data passes through
unchanged, in its stored order and type, so the reader adapts to the meter export as it evolves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from taxilens.functions import columns as C


@dataclass(frozen=True)
class RequiredColumn:
    name: str
    kind: str  # "timestamp", "numeric" or "integer"

    def accepts(self, data_type: T.DataType) -> bool:
        if self.kind == "timestamp":
            return isinstance(data_type, (T.TimestampType, T.TimestampNTZType))
        if self.kind == "integer":
            return isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        return isinstance(data_type, T.NumericType)


# The columns a refresh reads, with the kind of type each must have.
REQUIRED_TRIP_COLUMNS = (
    RequiredColumn(C.PICKUP, "timestamp"),
    RequiredColumn(C.DROPOFF, "timestamp"),
    RequiredColumn(C.PASSENGERS, "numeric"),
    RequiredColumn(C.DISTANCE, "numeric"),
    RequiredColumn(C.FARE, "numeric"),
    RequiredColumn(C.PICKUP_ZONE_ID, "integer"),
    RequiredColumn(C.DROPOFF_ZONE_ID, "integer"),
)

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("data_type", T.StringType(), True),
        T.StructField("ok", T.BooleanType(), False),
    ]
)


class MissingColumnsError(ValueError):
    """The trip input lacks required columns or has them with unusable types."""


def column_check_rows(schema: T.StructType, required=REQUIRED_TRIP_COLUMNS) -> list[tuple]:
    """One (column_name, present, data_type, ok) tuple per required column.

    Names match exactly, case included; extra columns are ignored. This inspects the schema only,
    which Spark takes from the file footers without reading any rows.
    """
    by_name = {f.name: f.dataType for f in schema.fields}
    rows = []
    for req in required:
        dtype = by_name.get(req.name)
        present = dtype is not None
        rows.append(
            (
                req.name,
                present,
                dtype.simpleString().lower() if present else None,
                bool(present and req.accepts(dtype)),
            )
        )
    return rows


def required_columns_check(spark: SparkSession, trips: DataFrame, required=REQUIRED_TRIP_COLUMNS) -> DataFrame:
    """The column check as a DataFrame, one row per required column."""
    return spark.createDataFrame(column_check_rows(trips.schema, required), CHECK_SCHEMA)


def require_columns(trips: DataFrame, required=REQUIRED_TRIP_COLUMNS) -> DataFrame:
    """Return ``trips`` unchanged, or raise one error naming every column that is not usable."""
    bad = [(name, dtype) for name, _present, dtype, ok in column_check_rows(trips.schema, required) if not ok]
    if bad:
        detail = ", ".join(f"{n} ({'missing' if t is None else 'type ' + t})" for n, t in bad)
        raise MissingColumnsError(f"trip input is not usable: {detail}")
    return trips


def read_trips(spark: SparkSession, path: str, *, tolerant: bool = False, check: bool = True) -> DataFrame:
    """Read trip Parquet data (a file, a folder or a glob) with its stored schema.

    ``tolerant`` skips files that are deleted between listing and reading instead of failing the
    read; a missing root path is still an error. ``check`` raises when a required column is missing.
    """
    reader = spark.read
    if tolerant:
        reader = reader.option("ignoreMissingFiles", "true")
    trips = reader.parquet(path)
    return require_columns(trips) if check else trips
