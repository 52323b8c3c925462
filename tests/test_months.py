"""Trip files of several layouts read as one table."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from taxilens.sources.months import as_table, read_months

SCHEMA = T.StructType([T.StructField("VendorID", T.IntegerType()), T.StructField("riders", T.LongType()), T.StructField("Airport_fee", T.DoubleType())])


def test_layouts_become_one_table(spark, scratch):
    spark.createDataFrame([(1, 6.0, 0.5), (2, None, None)], "VendorID bigint, riders double, airport_fee double").write.parquet(f"{scratch}/a")
    spark.createDataFrame([(3, 4, 1.5)], "VendorID int, riders bigint, Airport_fee double").write.parquet(f"{scratch}/b")
    spark.createDataFrame([(2.5, 5)], "Airport_fee double, RIDERS int").write.parquet(f"{scratch}/c/d")
    table = read_months(spark, scratch, SCHEMA)
    assert table.schema == SCHEMA
    assert sorted(map(tuple, table.collect()), key=str) == [(1, 6, 0.5), (2, None, None), (3, 4, 1.5), (None, 5, 2.5)]


@pytest.mark.parametrize(("value", "kind", "name"), [(6.5, "double", "riders"), (1e300, "double", "riders"), (float("nan"), "double", "riders"), (1 << 40, "bigint", "VendorID")])
def test_a_value_that_does_not_fit_names_its_column(spark, value, kind, name):
    with pytest.raises(Exception, match=f"column {name}: .* does not fit"):
        as_table(spark.createDataFrame([(value,)], f"{name} {kind}"), SCHEMA).collect()


def test_columns_without_a_place_are_an_error(spark):
    with pytest.raises(ValueError, match="tip"):
        as_table(spark.createDataFrame([(1, 2)], "VendorID int, tip int"), SCHEMA)
    with pytest.raises(TypeError, match="column riders"):
        as_table(spark.createDataFrame([("6",)], "riders string"), SCHEMA)


def test_no_files(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_months(spark, scratch, SCHEMA)
