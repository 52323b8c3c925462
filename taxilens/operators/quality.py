"""Data-quality accounting: the cleaning funnel, rejections per rule, quarantine and repeated rows.

The funnel and the rejection counts are single aggregations: every rule becomes one ``count_if``
over the same scan, so one pass over the trips answers all of them, with map-side partial
aggregation and no shuffle of trip rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions import columns as C
from taxilens.functions import rules as R


def cleaning_funnel(trips: DataFrame, zones: DataFrame, rules: R.CleaningRules = R.TRIP_RULES) -> DataFrame:
    """One row: trips loaded, zones loaded, trips passing validity, trips kept.

    Trips and zones are stacked into one relation with a side flag and counted in one aggregation,
    which avoids joining two single-row results.
    """
    valid = R.all_of(rules.validity, raw=True)
    kept = valid & R.all_of(rules.derived, raw=True)
    rows = trips.select(F.lit(False).alias("is_zone"), valid.alias("valid"), kept.alias("kept")).unionByName(
        zones.select(F.lit(True).alias("is_zone"), F.lit(False).alias("valid"), F.lit(False).alias("kept"))
    )
    return rows.agg(
        F.count_if(~F.col("is_zone")).alias("trips_loaded"),
        F.count_if(F.col("is_zone")).alias("zones_loaded"),
        F.count_if(F.col("valid")).alias("trips_valid"),
        F.count_if(F.col("kept")).alias("trips_kept"),
    )


def rejection_reasons(trips: DataFrame, rules: R.CleaningRules = R.TRIP_RULES) -> DataFrame:
    """Per rule: rows it was tested on and rows it rejected.

    Validity rules are tested on every row, derived-value rules on valid rows only. A row can fail
    several rules.
    """
    valid = R.all_of(rules.validity, raw=True)
    measures = []
    for rule in rules.validity:
        measures += [F.count(F.lit(1)).alias(f"{rule.name}__checked"), F.count_if(~rule.passes_raw()).alias(f"{rule.name}__rejected")]
    for rule in rules.derived:
        measures += [F.count_if(valid).alias(f"{rule.name}__checked"), F.count_if(valid & ~rule.passes_raw()).alias(f"{rule.name}__rejected")]
    one_row = trips.agg(*measures)
    per_rule = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule"), F.col(f"{r.name}__checked").alias("checked"), F.col(f"{r.name}__rejected").alias("rejected"))
            for r in rules.all
        ]
    )
    return one_row.select(F.inline(per_rule))


def rejected_trips(trips: DataFrame, rules: R.CleaningRules = R.TRIP_RULES) -> DataFrame:
    """Every trip the cleaning drops, unchanged, with ``reject_reason``: the first rule it fails.

    Kept and rejected rows together are exactly the input.
    """
    labelled = trips.withColumn("reject_reason", R.first_failed(rules.all))
    return labelled.where(F.col("reject_reason").isNotNull())


def rows_together(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in the same task, for grouping by all columns.

    Grouping wide rows before they travel rarely merges any and holds all rows of a scan task in memory,
    as many as its file has. Dealt first, they take the memory of one shuffle partition.
    """
    return df.repartition(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns])


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows occurring more than once, identical in every column, with their count.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. Copies are counted as they arrive, so a
    row repeated very often takes no more memory than any other.
    """
    return rows_together(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """``"2024-01"`` -> (2024-01-01 00:00, 2024-02-01 00:00)."""
    year, mon = (int(x) for x in month.split("-"))
    start = dt.datetime(year, mon, 1)
    end = dt.datetime(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def out_of_month_trips(kept: DataFrame, month: str) -> DataFrame:
    """Per pickup date outside ``month``: kept trips and their fare total."""
    start, end = month_bounds(month)
    pickup = F.col(C.PICKUP)
    lo, hi = C.wall_clock(start), C.wall_clock(end)
    return (
        kept.where((pickup < lo) | (pickup >= hi))
        .groupBy(C.pickup_date().alias(C.PICKUP_DATE))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.sum(C.FARE).alias("total_fare"))
    )


def rejection_rate_by_vendor(trips: DataFrame, rules: R.CleaningRules = R.TRIP_RULES) -> DataFrame:
    """Per meter vendor: rows, rows dropped by the cleaning, and the dropped share.

    A data-quality view of the meter feeds, computed in the same single aggregation pass.
    """
    kept = R.all_of(rules.all, raw=True)
    return trips.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(~kept).alias("rejected")
    ).withColumn("rejected_share", F.col("rejected") / F.col("trips"))


# The charges that make up a meter's total amount, in the order they are added.
CHARGE_COLUMNS = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "Airport_fee",
)


def charge_total_gap() -> Column:
    """total_amount minus the sum of its charges (a missing charge counts as 0)."""
    total = None
    for c in CHARGE_COLUMNS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return F.col("total_amount") - total


def charge_total_mismatches(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per meter vendor: rows whose total differs from the sum of its charges by more than half a cent.

    Amounts are in cents, so any real gap is at least 0.01; the tolerance only absorbs the rounding
    noise of adding doubles. Runs over every row as exported, before cleaning.
    """
    gap = charge_total_gap()
    off = F.coalesce(F.abs(gap) > tolerance, F.lit(True))
    return trips.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(off).alias("mismatched"),
        F.sum(F.when(off, F.abs(gap))).alias("total_gap"),
    ).withColumn("mismatched_share", F.col("mismatched") / F.col("trips"))
