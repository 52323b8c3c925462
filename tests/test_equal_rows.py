"""Grouping by all columns deals the rows first, so that no task holds all distinct rows of a file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxilens.operators import cleaning as clean
from taxilens.operators.quality import duplicate_rows
from taxilens.operators.release import released_trips
from taxilens.operators.zones import checked_lookup


@pytest.mark.parametrize("name", ["copies", "release"])
def test_rows_are_dealt_before_they_are_grouped(spark, small, name):
    trips, zones = (spark.read.parquet(f"{small}/{x}.parquet") for x in ("trips", "zones"))
    df = duplicate_rows(trips) if name == "copies" else released_trips(clean.clean_trips(trips), checked_lookup(zones))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in text and text.rindex("Aggregate") < text.rindex("RepartitionByExpression")


def test_zeros_and_nans_of_either_kind_are_equal(spark):
    rows = spark.range(40).repartition(8).select(F.when(F.col("id") % 2 == 0, 0.0).otherwise(-0.0).alias("zero"), F.lit(float("nan")).alias("nan"), F.lit(None).cast("string").alias("none"))
    assert [r.copies for r in duplicate_rows(rows).collect()] == [40]
