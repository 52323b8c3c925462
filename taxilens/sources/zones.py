"""Zone dimension readers.

The dimension arrives as a CSV file with a header, quoted strings and CRLF line ends. Its schema is
declared, so no inference pass reads the file twice, and strings are kept byte for byte: the text
``N/A`` stays a string, and blanks inside or at the end of a name are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ZONE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)


def read_zones_csv(spark: SparkSession, path: str, schema: T.StructType = ZONE_CSV_SCHEMA) -> DataFrame:
    """Read zones from CSV with a header line.

    Strings stay exactly as written: the NULL marker is one that no file holds, so ``""`` and
    ``N/A`` are ordinary values; a field with nothing at all between its commas is NULL. Leading and trailing blanks are kept, and the encoding is UTF-8. Line ends may be LF or CRLF.
    """
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "false")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_zones_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
