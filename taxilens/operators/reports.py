"""The three published reports over kept trips, their ranked forms, and the one-pass form.

Each report is a ``groupBy().agg()``: Spark aggregates partially inside every scan task before the
shuffle, so a zone or hour holding a large share of all trips costs no more than any other key.
No measure is rounded. Group keys with NULL (a pickup zone missing from the dimension) form their
own group, and the strings ``Unknown`` and ``N/A`` are ordinary boroughs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import columns as C

BOROUGH = "pickup_borough"


def trip_count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def borough_measures() -> list[Column]:
    return [
        trip_count("total_trips"),
        F.avg(C.DISTANCE).alias("avg_trip_distance"),
        F.avg(C.FARE).alias("avg_fare"),
        F.avg(C.DURATION).alias("avg_duration"),
        F.sum(C.FARE).alias("total_revenue"),
        F.max(C.FARE).alias("max_fare"),
        F.min(C.FARE).alias("min_fare"),
    ]


def borough_report(trips: DataFrame, borough: str = BOROUGH) -> DataFrame:
    """Per borough: trips, mean distance, fare and duration, and total, highest and lowest fare."""
    return trips.groupBy(borough).agg(*borough_measures())


def hourly_report(kept: DataFrame) -> DataFrame:
    """Per pickup hour, all dates pooled: trips, mean fare and mean distance."""
    return kept.groupBy(C.PICKUP_HOUR).agg(
        trip_count("trip_count"), F.avg(C.FARE).alias("avg_fare"), F.avg(C.DISTANCE).alias("avg_distance")
    )


def weekend_report(kept: DataFrame) -> DataFrame:
    """Weekday (0) against weekend (1): trips, mean fare, distance and duration."""
    return kept.groupBy(C.IS_WEEKEND).agg(
        trip_count("trip_count"),
        F.avg(C.FARE).alias("avg_fare"),
        F.avg(C.DISTANCE).alias("avg_distance"),
        F.avg(C.DURATION).alias("avg_duration"),
    )


def numbered(report: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small, already aggregated report 1, 2, ... in a total order.

    The window has no partition key, so it runs in one task: use it only on aggregated output
    whose size is bounded by its group keys, never on trips.
    """
    w = Window.orderBy(*order)
    return report.select(F.row_number().over(w).alias(name), *report.columns)


def boroughs_by_volume(borough_stats: DataFrame) -> DataFrame:
    """Busiest borough first; ties by borough name in byte order, NULL first."""
    return numbered(borough_stats, [F.col("total_trips").desc(), F.col(BOROUGH).asc_nulls_first()])


def hours_in_order(hourly_stats: DataFrame) -> DataFrame:
    return numbered(hourly_stats, [F.col(C.PICKUP_HOUR).asc()])


def preview_top_n(kept: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` metric rows of kept trips, longest first, under a total order.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own ``n`` best rows and
    only those meet in the final task.
    """
    order = [
        F.col(C.DURATION).desc(),
        F.col(C.FARE).desc(),
        F.col(C.DISTANCE).desc(),
        F.col(C.FARE_PER_MILE).desc(),
        F.col(C.PICKUP_HOUR).desc(),
        F.col(C.IS_WEEKEND).desc(),
    ]
    top = kept.select(C.DISTANCE, C.FARE, C.DURATION, C.FARE_PER_MILE, C.PICKUP_HOUR, C.IS_WEEKEND).orderBy(*order).limit(n)
    return numbered(top, order, "rank")


# Grouping ids of the one-pass form: a bit is set for each key a grouping set leaves out.
_REPORT_IDS = {"borough": 0b011, "hourly": 0b101, "weekend": 0b110}


def all_reports(enriched: DataFrame) -> DataFrame:
    """The borough, hourly and weekend reports from one pass, as one long table labelled by report.

    One ``groupingSets`` aggregation reads the trips once. Reports are told apart by
    ``grouping_id()``, never by NULL keys, because a NULL borough is a real group. Measures a
    report does not publish are NULL.
    """
    agg = enriched.groupingSets(
        [[BOROUGH], [C.PICKUP_HOUR], [C.IS_WEEKEND]], BOROUGH, C.PICKUP_HOUR, C.IS_WEEKEND
    ).agg(
        F.grouping_id().alias("gid"),
        trip_count("trip_count"),
        F.avg(C.DISTANCE).alias("avg_distance"),
        F.avg(C.FARE).alias("avg_fare"),
        F.avg(C.DURATION).alias("avg_duration"),
        F.sum(C.FARE).alias("total_revenue"),
        F.max(C.FARE).alias("max_fare"),
        F.min(C.FARE).alias("min_fare"),
    )
    gid = F.col("gid")
    report = (
        F.when(gid == _REPORT_IDS["borough"], "borough")
        .when(gid == _REPORT_IDS["hourly"], "hourly")
        .otherwise("weekend")
    )
    is_borough = gid == _REPORT_IDS["borough"]
    has_duration = gid != _REPORT_IDS["hourly"]
    return agg.select(
        report.alias("report"),
        BOROUGH,
        C.PICKUP_HOUR,
        C.IS_WEEKEND,
        "trip_count",
        "avg_distance",
        "avg_fare",
        F.when(has_duration, F.col("avg_duration")).alias("avg_duration"),
        F.when(is_borough, F.col("total_revenue")).alias("total_revenue"),
        F.when(is_borough, F.col("max_fare")).alias("max_fare"),
        F.when(is_borough, F.col("min_fare")).alias("min_fare"),
    )


def split_reports(long: DataFrame) -> dict[str, DataFrame]:
    """The three published reports, with their own column names and order, from the long table."""
    r = F.col("report")
    return {
        "borough_stats": long.where(r == "borough").select(
            BOROUGH,
            F.col("trip_count").alias("total_trips"),
            F.col("avg_distance").alias("avg_trip_distance"),
            "avg_fare",
            "avg_duration",
            "total_revenue",
            "max_fare",
            "min_fare",
        ),
        "hourly_stats": long.where(r == "hourly").select(
            C.PICKUP_HOUR, "trip_count", "avg_fare", F.col("avg_distance")
        ),
        "weekend_stats": long.where(r == "weekend").select(
            C.IS_WEEKEND, "trip_count", "avg_fare", "avg_distance", "avg_duration"
        ),
    }
