"""Bump detectors on a vertical-acceleration series.

* Fixed band: a sample is a bump when ``low <= z <= high``.
* Outliers: per drone and event-time window with ``n`` samples, mean ``m`` and
  sample deviation ``s``, a sample is a bump when ``n > 1`` and
  ``|z - m| >= max(threshold * |m|, n_stdev * s)``.  The statistics include
  the sample itself.
* Strongest per bucket: the bump of largest ``|z|`` per drone and bucket,
  ties to the earliest time, then the larger value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadtrace.functions.timeparts import bucket, window_start

DRONE = "drone"
FLEET = "fleet"


def naive_bumps(samples: DataFrame, value: str = "z", low: float = -5.0, high: float = 5.0) -> DataFrame:
    """Rows whose value lies inside [low, high], bounds included."""
    return samples.where(F.col(value).between(F.lit(low), F.lit(high)))


def is_outlier(v: F.Column, n: F.Column, m: F.Column, s: F.Column, threshold: float, n_stdev: float) -> F.Column:
    return (n > 1) & (F.abs(v - m) >= F.greatest(F.abs(m) * F.lit(threshold), s * F.lit(n_stdev)))


def outlier_bumps(
    samples: DataFrame,
    value: str = "z",
    window_ms: int = 2000,
    threshold: float = 0.0,
    n_stdev: float = 1.8,
    scope: str = DRONE,
) -> DataFrame:
    """Rows that are outliers of their event-time window; NaN values are dropped.

    ``scope="drone"`` keeps statistics per drone and window; it is a window
    aggregate on ``(drone_id, window_start_ms)``, the partitioning an upstream
    nearest-attitude join already has, so it adds no shuffle there.
    ``scope="fleet"`` pools all drones of a window: the statistics are a
    partial aggregate per window joined back, so no single task has to hold a
    whole window of the fleet.
    """
    df = samples.where(~F.isnan(F.col(value)))
    if "window_start_ms" not in df.columns:
        df = df.withColumn("window_start_ms", window_start(F.col("ts_ms"), window_ms))
    v = F.col(value)
    if scope == DRONE:
        w = Window.partitionBy("drone_id", "window_start_ms")
        flagged = df.withColumn(
            "_bump", is_outlier(v, F.count(v).over(w), F.avg(v).over(w), F.stddev_samp(v).over(w), threshold, n_stdev)
        )
        return flagged.where("_bump").drop("_bump")
    if scope == FLEET:
        stats = df.groupBy("window_start_ms").agg(
            F.count(v).alias("_n"), F.avg(v).alias("_m"), F.stddev_samp(v).alias("_s")
        )
        j = df.join(stats, "window_start_ms")
        return j.where(is_outlier(v, F.col("_n"), F.col("_m"), F.col("_s"), threshold, n_stdev)).drop("_n", "_m", "_s")
    raise ValueError(f"scope must be '{DRONE}' or '{FLEET}'")


def strongest_per_bucket(bumps: DataFrame, value: str = "z", bucket_ms: int = 2000) -> DataFrame:
    """One row per drone and bucket floor(ts_ms / bucket_ms): drone_id, ts_ms, value.

    A partial ``max_by`` aggregate, so map-side combining shrinks the shuffle.
    """
    v = F.col(value)
    best = F.max_by(F.struct(F.col("ts_ms"), v.alias(value)), F.struct(F.abs(v), -F.col("ts_ms"), v))
    return (
        bumps.withColumn("_bucket", bucket(F.col("ts_ms"), bucket_ms))
        .groupBy("drone_id", "_bucket")
        .agg(best.alias("_b"))
        .select("drone_id", F.col("_b.ts_ms").alias("ts_ms"), F.col(f"_b.{value}").alias(value))
    )


def window_stats(samples: DataFrame, value: str = "z", window_ms: int = 2000) -> DataFrame:
    """Per drone and window: n, mean, sample deviation (NULL for one row), min, max."""
    v = F.col(value)
    return (
        samples.where(~F.isnan(v))
        .withColumn("window_start_ms", window_start(F.col("ts_ms"), window_ms))
        .groupBy("drone_id", "window_start_ms")
        .agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean_z"),
            F.stddev_samp(v).alias("stddev_z"),
            F.min(v).alias("min_z"),
            F.max(v).alias("max_z"),
        )
    )
