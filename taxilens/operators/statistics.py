"""Statistics over kept trips: quantiles, distinct counts, sampling, regression and outliers.

Each is expressed with Spark's built-in aggregates, which merge partial states across tasks:
``percentile_approx`` keeps a bounded quantile summary per group, ``approx_count_distinct`` a
HyperLogLog++ sketch, ``percentile`` a value-to-count map, and the co-moment aggregates
(``var_pop``, ``covar_pop``) use numerically stable online updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import columns as C
from taxilens.operators.joins import small_side

def approx_fare_quantiles(with_borough: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fare per pickup borough.

    ``accuracy`` bounds the rank error to about 1/accuracy of the group size, and each returned
    value is an actual fare of the group.
    """
    q = F.percentile_approx(C.FARE, [0.5, 0.9, 0.99], accuracy)
    return (
        with_borough.groupBy("pickup_borough")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("pickup_borough", "trips", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))
    )

def approx_distinct_zone_pairs(with_borough: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct (pickup id, dropoff id) pairs per pickup borough."""
    pair = F.struct(C.PICKUP_ZONE_ID, C.DROPOFF_ZONE_ID)
    return with_borough.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, relative_sd).alias("distinct_pairs")
    )

def scaled_sample_report(sampled_with_borough: DataFrame, fraction: float) -> DataFrame:
    """Per borough, sampled kept trips and their fare scaled up by the sampling fraction."""
    return sampled_with_borough.groupBy("pickup_borough").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_trips"), (F.sum(C.FARE) / F.lit(fraction)).alias("est_revenue")
    )

def duration_quantiles_by_hour(kept: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of duration per pickup hour, interpolated linearly.

    ``percentile`` keeps one counter per distinct value. Kept durations are whole seconds between 0
    and 180 minutes, so a group holds at most 10,799 counters however many trips it has, and the
    counters merge across tasks before the shuffle.
    """
    return kept.groupBy(C.PICKUP_HOUR).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile(C.DURATION, 0.5).alias("median_duration"),
        F.percentile(C.DURATION, 0.9).alias("p90_duration"),
    )

def fare_linear_model(kept: DataFrame, y: str = C.FARE, x1: str = C.DISTANCE, x2: str = C.DURATION) -> DataFrame:
    """Ordinary least squares ``y = intercept + b1 * x1 + b2 * x2`` in one aggregation pass.

    With centred co-moments S (population form), the slopes solve the 2x2 normal equations and
    the intercept follows from the means. For least squares with an intercept the mean squared
    residual is ``var(y) - b1 * cov(x1, y) - b2 * cov(x2, y)``, which gives rmse and r2 without a
    second pass over the trips.
    """
    m = kept.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"),
        F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"),
        F.var_pop(y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y"), det)  # NULL without spread
    b2 = F.try_divide(F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y"), det)
    coef = m.select("*", b1.alias("coef_distance"), b2.alias("coef_duration"))
    residual = F.col("syy") - F.col("coef_distance") * F.col("s1y") - F.col("coef_duration") * F.col("s2y")
    mse = F.when(residual.isNotNull(), F.greatest(residual, F.lit(0.0)))
    return coef.select(
        (F.col("my") - F.col("coef_distance") * F.col("m1") - F.col("coef_duration") * F.col("m2")).alias("intercept"),
        "coef_distance",
        "coef_duration",
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.col("syy"))).alias("r2"),
        F.col("n").cast("bigint").alias("n"),
    )

def fare_anomaly_scores(kept: DataFrame, trip_columns: list[str], threshold: float = 3.0) -> DataFrame:
    """Kept trips whose fare per mile is more than ``threshold`` standard deviations from the mean
    of their pickup zone (population deviation; zones with no spread give no rows).

    Zone statistics are one aggregate (one row per zone id), computed once, checked for size and
    broadcast back to the trips, so the trips are never shuffled by zone and a busy zone does not
    become one oversized task.
    """
    stats = kept.groupBy(C.PICKUP_ZONE_ID).agg(
        F.avg(C.FARE_PER_MILE).alias("zone_mean"), F.stddev_pop(C.FARE_PER_MILE).alias("zone_sd")
    ).where(F.col("zone_sd") > 0)
    joined = kept.join(small_side(stats), C.PICKUP_ZONE_ID, "inner")
    z = (F.col(C.FARE_PER_MILE) - F.col("zone_mean")) / F.col("zone_sd")
    return joined.select(*trip_columns, C.FARE_PER_MILE, z.alias("z")).where(F.abs(F.col("z")) > threshold)
