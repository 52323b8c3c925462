"""Predictive jobs over kept trips: next-day demand per zone and hour, and trip duration.

The demand forecast is a seasonal average computed with aggregations only. The duration model is
a Spark ML pipeline (zones, hour and weekday indexed and one-hot encoded, plus distance, fitted by
linear least squares), so fitting is one distributed pass that accumulates the normal equations,
and scoring is a projection. The indexers keep one slot per distinct value seen in training, so
the feature count follows the number of zones, not the size of their ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.functions import columns as C


def month_days(month_start: dt.date, month_end: dt.date) -> list[dt.date]:
    return [month_start + dt.timedelta(days=i) for i in range((month_end - month_start).days)]


def demand_forecast(kept: DataFrame, month_start: dt.date, month_end: dt.date, target: dt.date | None = None) -> DataFrame:
    """Forecast kept trips per pickup zone and hour for ``target`` (default: the day after the month).

    For each (zone, hour) the forecast is the mean number of trips at that hour over the month's
    days with the target's weekday, days without trips counting as zero; ``all_days_mean`` is the
    same mean over every day of the month. Only the month's trips are history: out-of-month trips
    are left out. Rows exist for zone-hours with at least one trip in the month.
    """
    target = target or month_end
    days = month_days(month_start, month_end)
    same_weekday = [d for d in days if d.weekday() == target.weekday()]
    lo, hi = C.wall_clock(month_start.isoformat()), C.wall_clock(month_end.isoformat())
    history = kept.where((F.col(C.PICKUP) >= lo) & (F.col(C.PICKUP) < hi))
    is_same = C.pickup_date().isin(same_weekday)
    return history.groupBy(C.PICKUP_ZONE_ID, C.PICKUP_HOUR).agg(
        (F.count_if(is_same) / F.lit(len(same_weekday))).alias("forecast_trips"),
        (F.count(F.lit(1)) / F.lit(len(days))).alias("all_days_mean"),
    ).select(
        C.PICKUP_ZONE_ID,
        F.lit(target).alias("forecast_date"),
        C.PICKUP_HOUR,
        "forecast_trips",
        "all_days_mean",
        F.lit(len(same_weekday)).alias("history_days"),
    )


FEATURE_CATEGORIES = (C.PICKUP_ZONE_ID, C.DROPOFF_ZONE_ID, C.PICKUP_HOUR, C.PICKUP_DAY_OF_WEEK)


def holdout_flag(df: DataFrame, test_share: int = 5) -> DataFrame:
    """Mark about 1/``test_share`` of rows as held out, by a hash of the row (stable on rerun)."""
    h = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(test_share))
    return df.withColumn("held_out", h == 0)


def duration_model(kept: DataFrame, spark: SparkSession, reg: float = 1e-3) -> DataFrame:
    """Fit duration ~ zones + hour + weekday + distance on most kept trips; score the held-out rest.

    Returns one row per model: the fitted model and, for comparison, the mean duration per pickup
    hour learned from the same training rows. Categories unseen in training share one extra slot.
    """
    cols = list(FEATURE_CATEGORIES) + [C.DISTANCE, C.DURATION]
    data = holdout_flag(kept.select(*cols)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = data.where(~F.col("held_out")), data.where(F.col("held_out"))
        indexer = StringIndexer(
            inputCols=list(FEATURE_CATEGORIES), outputCols=[f"{c}_idx" for c in FEATURE_CATEGORIES], handleInvalid="keep"
        )
        encoder = OneHotEncoder(
            inputCols=[f"{c}_idx" for c in FEATURE_CATEGORIES], outputCols=[f"{c}_vec" for c in FEATURE_CATEGORIES], handleInvalid="keep"
        )
        assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURE_CATEGORIES] + [C.DISTANCE], outputCol="features")
        lr = LinearRegression(featuresCol="features", labelCol=C.DURATION, regParam=reg, elasticNetParam=0.0, solver="normal")
        scored = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train).transform(test)

        hourly = train.groupBy(C.PICKUP_HOUR).agg(F.avg(C.DURATION).alias("prediction"), F.count(F.lit(1)).alias("n"))
        n_train = hourly.agg(F.sum("n")).first()[0] or 0
        overall = train.agg(F.avg(C.DURATION)).first()[0]
        baseline = test.join(hourly.drop("n"), C.PICKUP_HOUR, "left").withColumn("prediction", F.coalesce("prediction", F.lit(overall)))
        rows = [held_out_metrics(name, df, n_train) for name, df in (("linear_zones_hour_weekday_distance", scored), ("hourly_mean_baseline", baseline))]
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "model string, train_trips bigint, test_trips bigint, rmse double, mae double, r2 double")


def held_out_metrics(name: str, scored: DataFrame, n_train: int, label: str = C.DURATION) -> tuple:
    """rmse, mae and r2 of ``prediction`` against ``label`` in one aggregation pass."""
    err = F.col("prediction") - F.col(label)
    r = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"), F.var_pop(label).alias("var")
    ).first()
    r2 = None if not r["var"] else 1.0 - r["mse"] / r["var"]
    rmse = None if r["mse"] is None else r["mse"] ** 0.5
    return (name, n_train, r["n"], rmse, r["mae"], r2)


def zone_hour_anomalies(kept: DataFrame, month_start: dt.date, month_end: dt.date, threshold: float = 3.0) -> DataFrame:
    """Zone-hours of the month whose kept-trip count is far from the zone's usual count.

    Every pickup zone with trips in the month gets one cell per hour of the month, built by
    exploding an hourly sequence per zone (so a quiet hour is a real zero, not a missing row), and
    the trip counts are joined onto the cells. A cell's expectation is the mean count of the same
    zone, hour of day and weekday on the other days of the month (leave-one-out); it is flagged
    when the two differ by more than ``threshold`` standard deviations of a Poisson count. The
    deviation is taken between square roots, 2 * (sqrt(trips + 3/8) - sqrt(expected + 3/8)), which
    holds for small and zero expectations too, so a burst in a quiet zone is reported. The per-(zone, hour, weekday) windows hold four or
    five cells each.
    """
    lo, hi = C.wall_clock(month_start.isoformat()), C.wall_clock(month_end.isoformat())
    history = kept.where((F.col(C.PICKUP) >= lo) & (F.col(C.PICKUP) < hi))
    counts = history.groupBy(
        C.PICKUP_ZONE_ID, C.pickup_date().alias(C.PICKUP_DATE), C.PICKUP_HOUR
    ).agg(F.count(F.lit(1)).alias("trips"))
    last_hour = C.wall_clock((dt.datetime.combine(month_end, dt.time()) - dt.timedelta(hours=1)).isoformat(sep=" "))
    cells = (
        counts.select(C.PICKUP_ZONE_ID).distinct()
        .select(C.PICKUP_ZONE_ID, F.explode(F.sequence(lo, last_hour, F.expr("INTERVAL 1 HOUR"))).alias("cell"))
        .select(C.PICKUP_ZONE_ID, F.to_date("cell").alias(C.PICKUP_DATE), F.hour("cell").alias(C.PICKUP_HOUR), F.dayofweek("cell").alias("dow"))
    )
    grid = cells.join(counts, [C.PICKUP_ZONE_ID, C.PICKUP_DATE, C.PICKUP_HOUR], "left").fillna(0, ["trips"])
    same = Window.partitionBy(C.PICKUP_ZONE_ID, C.PICKUP_HOUR, "dow")
    scored = grid.withColumn("n", F.count(F.lit(1)).over(same)).withColumn("total", F.sum("trips").over(same))
    expected = (F.col("total") - F.col("trips")) / (F.col("n") - 1)
    scored = scored.where(F.col("n") > 1).withColumn("expected_trips", expected)
    deviation = 2 * (F.sqrt(F.col("trips") + 0.375) - F.sqrt(F.col("expected_trips") + 0.375))
    return (
        scored.withColumn("deviation", deviation)
        .where(F.abs(F.col("deviation")) > threshold)
        .select(C.PICKUP_ZONE_ID, C.PICKUP_DATE, C.PICKUP_HOUR, F.col("trips").cast("bigint").alias("trips"), "expected_trips", "deviation")
    )
