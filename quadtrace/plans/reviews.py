"""Reviews of the detectors, the links and the signals, for the people who tune and run them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadtrace.functions.timeparts import window_start
from quadtrace.operators import align, derive, detect, measures
from quadtrace.operators.messages import distinct_messages
from quadtrace.plans import bumps
from quadtrace.plans.common import received_entries
from quadtrace.plans.recordings import backfill
from quadtrace.session import cut_lineage
from quadtrace.sources.decode import decode_lines, entries
from quadtrace.sources.recordings import recording_entries
from quadtrace.sources.tables import flight_recordings, telemetry_lines

BUCKET_MS = 2000
SIGNAL_KEY = ["drone_id", "name", "instance", "field_name", "unit", "value_name", "minute_start_ms"]


def bucket_start() -> Column:
    return window_start(F.col("ts_ms"), BUCKET_MS).alias("bucket_start_ms")


def flight_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Acceleration and attitude of all received messages, decoded once for several readers."""
    found = received_entries(spark, folder, bumps.ROTATION_TYPES)
    return cut_lineage(measures.measure_rows(found, [measures.ACC, measures.ATT]))


def fleet_timeline(rows: DataFrame) -> DataFrame:
    """Per 2 s bucket with a flagship bump: how many of the drones that reported acceleration were hit.

    Reports and bumps first meet per drone and bucket, so a busy drone adds one row.
    """
    reports = rows.where(F.col("kind") == measures.ACC).select("drone_id", bucket_start())
    hits = bumps.normalized_rows(rows).select("drone_id", bucket_start(), F.struct("ts_ms", "axis_accel").alias("hit"))
    drones = reports.unionByName(hits, allowMissingColumns=True).groupBy("bucket_start_ms", "drone_id").agg(F.max("hit").alias("hit"))
    bumped = F.when(F.col("hit").isNotNull(), F.col("drone_id"))
    order = F.when(F.col("hit").isNotNull(), F.struct(-F.abs("hit.axis_accel"), "hit.ts_ms", "drone_id"))
    per_bucket = drones.groupBy("bucket_start_ms").agg(
        F.count(bumped).alias("bumped_drones"),
        F.count("*").alias("reporting_drones"),
        F.sort_array(F.collect_list(bumped)).alias("drone_ids"),
        F.min_by(F.struct("drone_id", "hit.axis_accel"), order).alias("strongest"),
    )
    return per_bucket.where("bumped_drones > 0").select(
        "bucket_start_ms", "bumped_drones", "reporting_drones",
        (F.col("bumped_drones") / F.col("reporting_drones")).alias("bumped_share"),
        "drone_ids", F.col("strongest.drone_id").alias("strongest_drone_id"), F.col("strongest.axis_accel").alias("strongest_axis_accel"),
    )


def fleet_bump_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Tells gusts that strike the fleet from faults of one drone: who was hit at the same moment."""
    return fleet_timeline(flight_measures(spark, folder))


def detector_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """What each of the three bump detectors found per drone and 2 s bucket, to see what the others miss."""
    rows = flight_measures(spark, folder)
    accel = F.col("axis_accel")
    found = bumps.naive_rows(rows).select("drone_id", bucket_start(), F.lit(1).alias("naive"))
    for name, part in (("outlier_accel", bumps.outliers_rows(rows)), ("normalized_accel", bumps.normalized_rows(rows))):
        found = found.unionByName(part.select("drone_id", bucket_start(), accel.alias(name)), allowMissingColumns=True)
    per_bucket = found.groupBy("drone_id", "bucket_start_ms").agg(
        F.count("naive").alias("naive_bumps"), F.max("outlier_accel").alias("outlier_accel"), F.max("normalized_accel").alias("normalized_accel")
    )
    detectors = F.expr("int(naive_bumps > 0) + int(outlier_accel IS NOT NULL) + int(normalized_accel IS NOT NULL)")
    return per_bucket.withColumn("detectors", detectors)


def bumps_by_setting(rows: DataFrame, window_ms: int, thresholds: Sequence[float], n_stdevs: Sequence[float]) -> DataFrame:
    """Counts the earth-frame bumps under every pair of thresholds, in one pass over the samples."""
    settings = list(product(thresholds, n_stdevs))
    keyed = bumps.windowed_measures(rows, window_ms)
    samples = align.rotate_sample(align.nearest_of(keyed, measures.ACC, measures.ATT, ["drone_id", "window_start_ms"])).where("NOT isnan(z)")
    z, w = F.col("z"), Window.partitionBy("drone_id", "window_start_ms")
    stats = samples.withColumns({"n": F.count(z).over(w), "mean": F.avg(z).over(w), "deviation": F.stddev_samp(z).over(w)})
    hit = [detect.is_outlier(z, F.col("n"), F.col("mean"), F.col("deviation"), *s).cast("long").alias(f"s{i}") for i, s in enumerate(settings)]
    names = [f"s{i}" for i in range(len(settings))]
    per_bucket = stats.select("drone_id", bucket_start(), *hit).groupBy("drone_id", "bucket_start_ms").agg(*[F.sum(s).alias(s) for s in names])
    per_drone = per_bucket.groupBy("drone_id").agg(*[F.struct(F.sum(s).alias("bumps"), F.count_if(F.col(s) > 0).alias("grouped")).alias(s) for s in names])
    total = per_drone.agg(*[
        F.struct(
            F.lit(window_ms).cast("long").alias("window_ms"), F.lit(float(t)).alias("threshold"), F.lit(float(d)).alias("n_stdev"),
            F.coalesce(F.sum(f"{s}.bumps"), F.lit(0)).alias("bumps"), F.coalesce(F.sum(f"{s}.grouped"), F.lit(0)).alias("grouped_bumps"),
            F.count_if(F.col(f"{s}.bumps") > 0).alias("drones"),
        ).alias(s)
        for s, (t, d) in zip(names, settings)
    ])
    return total.select(F.inline(F.array(*names)))


def detector_tuning(
    spark: SparkSession, folder: str, windows_ms: Sequence[int] = (2000, 5000), thresholds: Sequence[float] = (0, 0.75, 5), n_stdevs: Sequence[float] = (1, 1.8, 2.5)
) -> DataFrame:
    """How many bumps the earth-frame detector finds under each combination of its constants."""
    rows = flight_measures(spark, folder)
    first, *rest = [bumps_by_setting(rows, w, thresholds, n_stdevs) for w in windows_ms]
    for part in rest:
        first = first.unionByName(part)
    return first


def outages(live: DataFrame, recovered: DataFrame, gap_ms: int = 2000) -> DataFrame:
    """Gaps of more than ``gap_ms`` between a drone's live instants, and what was recovered within.

    ``live`` has drone_id and ts_ms; ``recovered`` has them for each message
    that came another way, with its origin.  All instants form one series per
    drone.  Each belongs to the live instant before it, so one numbering of
    the series gathers every gap with its contents.
    """
    counts = [F.count_if(F.col("origin") == o).alias(n) for o, n in (("live", "uploaded"), ("recording", "recorded"))]
    both = live.select("drone_id", "ts_ms", F.lit(True).alias("live")).unionByName(recovered.select("drone_id", "ts_ms", "origin"), allowMissingColumns=True)
    instants = both.groupBy("drone_id", "ts_ms").agg(F.coalesce(F.max("live"), F.lit(False)).alias("live"), *counts)
    numbered = derive.running_count(derive.with_previous(instants, []), "live", "gap")
    ts, is_live = F.col("ts_ms"), F.col("live")
    per_gap = numbered.groupBy("drone_id", (F.col("gap") - is_live.cast("int")).alias("gap")).agg(
        F.min("_prev.ts_ms").alias("start_ms"),
        F.max(F.when(is_live, ts)).alias("end_ms"),
        *[F.sum(F.when(~is_live, F.col(c)).otherwise(0)).alias(c) for c in ("uploaded", "recorded")],
        F.max(ts - F.col("_prev.ts_ms")).alias("silence_ms"),
    )
    return per_gap.where("gap > 0").where(F.col("end_ms") - F.col("start_ms") > gap_ms).drop("gap")


def outage_recovery(spark: SparkSession, folder: str, gap_ms: int = 2000) -> DataFrame:
    """Every outage of each drone's live link, and how much of it uploads and recordings brought back.

    No live line lies within an outage, so only lines sent later and recorded
    messages are compared by content; live lines just give their times.
    """
    lines = telemetry_lines(spark, folder)
    is_live = F.col("source").startswith("tcp://")
    live = entries(decode_lines(lines.where(is_live), with_fields=False))
    recovered = backfill(entries(decode_lines(lines.where(~is_live))), recording_entries(flight_recordings(spark, folder)))
    return outages(live, recovered, gap_ms)


def rollup(found: DataFrame) -> DataFrame:
    """One row per numeric signal and minute of event time; repeated deliveries count once."""
    minute = window_start(F.col("ts_ms"), 60_000).alias("minute_start_ms")
    fields = distinct_messages(found).select("drone_id", "name", "instance", "ts_ms", F.explode("fields").alias("f"))
    values = fields.select("drone_id", "name", "instance", "ts_ms", minute, F.col("f.name").alias("field_name"), F.col("f.unit").alias("unit"), F.explode("f.values").alias("v"))
    value = F.col("v.value")
    signal = ["drone_id", "name", "instance", "field_name", "unit", F.col("v.name").alias("value_name"), "minute_start_ms"]
    return values.where(value.isNotNull()).groupBy(*signal).agg(
        F.count("*").alias("n"), F.min(value).alias("min_value"), F.max(value).alias("max_value"), F.avg(value).alias("mean_value"),
        F.max_by(value, F.struct("ts_ms", value)).alias("last_value"),
    )


def signal_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric signal of every drone by the minute, for dashboards and for history without the raw lines."""
    return rollup(received_entries(spark, folder))
