"""Monthly trip files whose layout changed over time, read as one table.

Older exports spell a column differently or store it with another type. Files are grouped by the schema
in their footers, each group is read as it is stored and cast to the table's own types. A cast must keep
the value: one that does not fit its new type stops the job and names the column.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.sources.listing import is_data_file, list_files

#: The columns of a trip file in today's layout.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)
#: Footers that are read at once; each is a small request to the storage.
FOOTERS_AT_ONCE = 16


def exact_cast(column: Column, stored: T.DataType, wanted: T.DataType, name: str) -> Column:
    """``column`` as ``wanted``; a value that changes or gets lost raises an error that names the column."""
    if stored == wanted:
        return column
    if not (isinstance(stored, T.NumericType) and isinstance(wanted, T.NumericType)) and not isinstance(stored, T.NullType):
        raise TypeError(f"column {name} is stored as {stored.simpleString()}, which is not read as {wanted.simpleString()}")
    cast = column.try_cast(wanted)
    problem = F.concat(F.lit(f"column {name}: "), column.cast("string"), F.lit(f" does not fit {wanted.simpleString()}"))
    return F.when(column.isNull() | (cast.try_cast(stored) == column), cast).otherwise(F.raise_error(problem).cast(wanted))


def as_table(files: DataFrame, schema: T.StructType) -> DataFrame:
    """Files of one layout with the names, order and types of ``schema``.

    Names match whatever their case. A column that the files lack is NULL; one that the table lacks is an
    error, as is a name that occurs twice.
    """
    stored = defaultdict(list)
    for field in files.schema:
        stored[field.name.lower()].append(field)
    wanted = {f.name.lower() for f in schema}
    extra = sorted(f.name for name, own in stored.items() for f in own if name not in wanted or len(own) > 1)
    if extra:
        raise ValueError(f"columns without a place in the table: {', '.join(extra)}")
    columns = []
    for field in schema:
        own = stored.get(field.name.lower())
        value = exact_cast(F.col(f"`{own[0].name}`"), own[0].dataType, field.dataType, field.name) if own else F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    return files.select(*columns)


def read_months(spark: SparkSession, path: str, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """All Parquet files below ``path``, of whatever layout, as one table."""
    files = sorted(r["path"] for r in list_files(spark, path).where(is_data_file()).select("path").collect())
    if not files:
        raise FileNotFoundError(f"no data files below {path}")
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        layouts = defaultdict(list)
        for file, own in zip(files, pool.map(lambda x: spark.read.parquet(x).schema, files), strict=True):
            layouts[own.json()].append(file)
    table = None
    for own in layouts.values():
        part = as_table(spark.read.parquet(*own), schema)
        table = part if table is None else table.unionByName(part)
    return table
