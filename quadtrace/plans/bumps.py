"""Bump detection jobs over the live feed.

* naive: fixed band on raw vertical acceleration, no windows;
* outliers: raw z, per-drone 2 s windows, thresholds 5.0 and 1.0;
* normalized (flagship): acceleration rotated into the earth frame with the
  nearest attitude, per-drone 5 s windows, thresholds 0.75 and 2.5;
* peaks: as normalized with 2 s windows, before bucketing.

Every kept bump is reported once per drone and 2 s bucket with a console
event line.  The DataFrame functions compose on entries so batch, recorded
flights and micro-batches of a stream run the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadtrace.functions.text import event_line, shortest_decimal
from quadtrace.functions.timeparts import window_start
from quadtrace.operators import align, derive, detect, measures
from quadtrace.plans.common import received_entries

ACCEL_TYPES = ["AccelSensor"]
ROTATION_TYPES = ["AccelSensor", "AttitudeState"]


# DataFrame-level building blocks ---------------------------------------------
#
# The ``*_rows`` functions start from per-message measure rows
# (drone_id, received_at, ts_ms, kind, v), as both the batch jobs and the
# closed windows of a stream provide them.


def windowed_measures(rows: DataFrame, window_ms: int) -> DataFrame:
    """Keyed measure rows with ``window_start_ms``, hash-partitioned on (drone_id, window).

    This is the job's one large shuffle: de-duplication per key, the
    nearest-attitude scan and the window statistics all run on this
    partitioning without another exchange.  The window key spreads a drone
    with a large share of the rows over many tasks.
    """
    w = rows.withColumn("window_start_ms", window_start(F.col("ts_ms"), window_ms))
    return measures.keyed(w.repartition("drone_id", "window_start_ms"), ["window_start_ms"])


def _bumps_per_bucket(bumps: DataFrame, value: str, bucket_ms: int, extra: list[str] | None = None) -> DataFrame:
    """Strongest bump per drone and bucket: largest |value|, then earliest, then larger value."""
    v = F.col(value)
    keep = ["ts_ms", *(extra or [])]
    best = F.max_by(F.struct(*[F.col(c) for c in keep], v.alias("axis_accel")), F.struct(F.abs(v), -F.col("ts_ms"), v))
    return (
        bumps.withColumn("_bucket", F.floor(F.col("ts_ms") / F.lit(bucket_ms)))
        .groupBy("drone_id", "_bucket")
        .agg(best.alias("_b"))
        .select("drone_id", "_b.ts_ms", "_b.axis_accel", *[f"_b.{c}" for c in extra or []])
    )


def naive_rows(rows: DataFrame, low: float = -5.0, high: float = 5.0) -> DataFrame:
    """Fixed-band bumps on raw z: drone_id, ts_ms, axis_accel."""
    acc = measures.unpack(measures.keyed(rows), measures.ACC, ["drone_id", "ts_ms"])
    return detect.naive_bumps(acc, "z", low, high).select("drone_id", "ts_ms", F.col("z").alias("axis_accel"))


def outlier_samples_rows(
    rows: DataFrame, window_ms: int = 2000, threshold: float = 5.0, n_stdev: float = 1.0, scope: str = detect.DRONE
) -> DataFrame:
    """Raw-z outliers: drone_id, ts_ms, window_start_ms, z."""
    if scope == detect.FLEET:
        acc = measures.unpack(measures.keyed(rows), measures.ACC, ["drone_id", "ts_ms"])
        return detect.outlier_bumps(acc, "z", window_ms, threshold, n_stdev, scope=detect.FLEET)
    k = windowed_measures(rows, window_ms)
    acc = measures.unpack(k, measures.ACC, ["drone_id", "window_start_ms", "ts_ms"])
    return detect.outlier_bumps(acc, "z", window_ms, threshold, n_stdev)


def outliers_rows(
    rows: DataFrame, window_ms: int = 2000, threshold: float = 5.0, n_stdev: float = 1.0, bucket_ms: int = 2000
) -> DataFrame:
    """Strongest raw-z outlier per drone and bucket: drone_id, ts_ms, axis_accel."""
    return _bumps_per_bucket(outlier_samples_rows(rows, window_ms, threshold, n_stdev), "z", bucket_ms)


def rotated_outliers_rows(
    rows: DataFrame, window_ms: int = 5000, threshold: float = 0.75, n_stdev: float = 2.5, tail: str = align.NEAREST
) -> DataFrame:
    """Earth-frame z outliers per drone and window: drone_id, window_start_ms, ts_ms, attitude_ts_ms, x, y, z."""
    k = windowed_measures(rows, window_ms)
    rotated = align.rotate_sample(align.nearest_of(k, measures.ACC, measures.ATT, ["drone_id", "window_start_ms"], tail))
    return detect.outlier_bumps(rotated, "z", window_ms, threshold, n_stdev)


def normalized_rows(
    rows: DataFrame,
    window_ms: int = 5000,
    threshold: float = 0.75,
    n_stdev: float = 2.5,
    bucket_ms: int = 2000,
    tail: str = align.NEAREST,
) -> DataFrame:
    """Strongest earth-frame bump per drone and bucket: drone_id, ts_ms, axis_accel, attitude_ts_ms."""
    bumps = rotated_outliers_rows(rows, window_ms, threshold, n_stdev, tail)
    return _bumps_per_bucket(bumps, "z", bucket_ms, ["attitude_ts_ms"])


def peaks_rows(rows: DataFrame) -> DataFrame:
    """The peaks table: earth-frame outliers in 2 s windows (0.75, 2.5): drone_id, ts_ms, axis_accel."""
    return rotated_outliers_rows(rows, window_ms=2000).select("drone_id", "ts_ms", F.col("z").alias("axis_accel"))


def naive(entries: DataFrame, low: float = -5.0, high: float = 5.0) -> DataFrame:
    return naive_rows(measures.measure_rows(entries, [measures.ACC]), low, high)


def outliers(entries: DataFrame, **kw) -> DataFrame:
    return outliers_rows(measures.measure_rows(entries, [measures.ACC]), **kw)


def fleet_outliers(entries: DataFrame, window_ms: int = 2000, threshold: float = 5.0, n_stdev: float = 1.0) -> DataFrame:
    bumps = outlier_samples_rows(measures.measure_rows(entries, [measures.ACC]), window_ms, threshold, n_stdev, detect.FLEET)
    return bumps.select("drone_id", "ts_ms", "window_start_ms", F.col("z").alias("axis_accel"))


def normalized(entries: DataFrame, **kw) -> DataFrame:
    """Flagship bumps from decoded entries: drone_id, ts_ms, axis_accel, attitude_ts_ms."""
    return normalized_rows(measures.measure_rows(entries, [measures.ACC, measures.ATT]), **kw)


def peaks(entries: DataFrame) -> DataFrame:
    return peaks_rows(measures.measure_rows(entries, [measures.ACC, measures.ATT]))


def grouped_peaks(peak_rows: DataFrame, bucket_ms: int = 2000, floor_ms: int = 1500) -> DataFrame:
    """Strongest peak per 2 s bucket, stored under its time floored to 1,500 ms.

    Kept peaks landing on the same stored time resolve to the later original
    time, which is carried as ``source_ts_ms`` so later upserts can apply the
    same rule.
    """
    best = _bumps_per_bucket(peak_rows, "axis_accel", bucket_ms)
    floored = best.withColumn("event_time", F.floor(F.col("ts_ms") / F.lit(floor_ms)).cast("bigint") * F.lit(floor_ms))
    return (
        floored.groupBy("drone_id", "event_time")
        .agg(F.max_by(F.struct("axis_accel", "ts_ms"), F.col("ts_ms")).alias("_b"))
        .select("drone_id", "event_time", F.col("_b.axis_accel").alias("axis_accel"), F.col("_b.ts_ms").alias("source_ts_ms"))
    )


def with_event_lines(bumps: DataFrame) -> DataFrame:
    """Adds the console line '<drone> @ <date>:<TAB>BUMP DETECTED:<TAB><value>'."""
    return bumps.select(
        "drone_id", "ts_ms", "axis_accel", event_line(F.col("drone_id"), F.col("ts_ms"), F.col("axis_accel")).alias("event")
    )


def print_events(events: DataFrame) -> None:
    """Writes the event lines to the console of the application."""
    for row in events.select("event").toLocalIterator():
        print(row.event)


# Jobs over the stored feed ------------------------------------------------------


def naive_bump_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every acceleration sample with z inside [-5, 5], as a bump event line."""
    return with_event_lines(naive(received_entries(spark, folder, ACCEL_TYPES)))


def outlier_bump_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-z outliers per drone and 2 s window, strongest per 2 s bucket, as event lines."""
    return with_event_lines(outliers(received_entries(spark, folder, ACCEL_TYPES)))


def normalized_bump_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: earth-frame z outliers per 5 s window, strongest per 2 s bucket, as event lines."""
    bumps = normalized(received_entries(spark, folder, ROTATION_TYPES))
    return with_event_lines(bumps.drop("attitude_ts_ms"))


def fleet_scope_outlier_bumps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-z outliers against statistics pooled over all drones per 2 s window."""
    return fleet_outliers(received_entries(spark, folder, ACCEL_TYPES))


def first_fallback_normalized_bumps(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship detection with the lookup that falls back to the window's first attitude."""
    return normalized(received_entries(spark, folder, ROTATION_TYPES), tail=align.FIRST).select(
        "drone_id", "ts_ms", "axis_accel", "attitude_ts_ms"
    )


def peaks_table(spark: SparkSession, folder: str) -> DataFrame:
    """Earth-frame vertical acceleration outliers found in 2 s windows (the peaks table)."""
    return peaks(received_entries(spark, folder, ROTATION_TYPES))


def grouped_peaks_table(spark: SparkSession, folder: str) -> DataFrame:
    """Strongest peak per drone and 2 s bucket, keyed by its time floored to 1,500 ms."""
    return grouped_peaks(peaks(received_entries(spark, folder, ROTATION_TYPES)))


def strongest_bumps(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The fleet's k strongest grouped bumps, ranked by |axis_accel| (top-k report).

    ``row_number`` over a global order after a ``limit``-style top-k: Spark
    plans it as a per-partition top-k and a final merge of k rows per task.
    """
    bumps = normalized(received_entries(spark, folder, ROTATION_TYPES)).select("drone_id", "ts_ms", "axis_accel")
    order = [F.abs(F.col("axis_accel")).desc(), F.col("ts_ms").asc(), F.col("drone_id").asc()]
    top = bumps.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def bump_summary_per_drone(spark: SparkSession, folder: str) -> DataFrame:
    """Per drone: number of grouped bumps, the strongest, first and last bump time."""
    bumps = normalized(received_entries(spark, folder, ROTATION_TYPES))
    v = F.col("axis_accel")
    strongest = F.max_by(F.struct(v.alias("a"), F.col("ts_ms").alias("t")), F.struct(F.abs(v), -F.col("ts_ms")))
    return (
        bumps.groupBy("drone_id")
        .agg(
            F.count(F.lit(1)).alias("bumps"),
            strongest.alias("_s"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
        .select(
            "drone_id",
            "bumps",
            F.col("_s.a").alias("strongest_axis_accel"),
            F.col("_s.t").alias("strongest_ts_ms"),
            "first_ts_ms",
            "last_ts_ms",
        )
    )


def incidents(bumps: DataFrame, gap_ms: int = 10_000) -> DataFrame:
    """Groups a drone's bumps into incidents: a gap above ``gap_ms`` starts a new one.

    Input: drone_id, ts_ms, axis_accel (one per drone and bucket).  Output:
    drone_id, incident (1-based), start_ts_ms, end_ts_ms, bumps,
    strongest_axis_accel and strongest_ts_ms (largest |axis_accel|, ties to
    the earliest).  Gaps and numbering use the chunked scans of
    :mod:`quadtrace.operators.derive`, so no task holds a whole drone.
    """
    prev = derive.with_previous(bumps.select("drone_id", "ts_ms", "axis_accel"), ["axis_accel"])
    flagged = prev.withColumn(
        "_new", F.col("_prev").isNull() | (F.col("ts_ms") - F.col("_prev.ts_ms") > F.lit(gap_ms))
    ).drop("_prev")
    numbered = derive.running_count(flagged, "_new", "incident")
    v = F.col("axis_accel")
    strongest = F.max_by(F.struct(v.alias("a"), F.col("ts_ms").alias("t")), F.struct(F.abs(v), -F.col("ts_ms")))
    return (
        numbered.groupBy("drone_id", "incident")
        .agg(
            F.min("ts_ms").alias("start_ts_ms"),
            F.max("ts_ms").alias("end_ts_ms"),
            F.count(F.lit(1)).alias("bumps"),
            strongest.alias("_s"),
        )
        .select(
            "drone_id", "incident", "start_ts_ms", "end_ts_ms", "bumps",
            F.col("_s.a").alias("strongest_axis_accel"), F.col("_s.t").alias("strongest_ts_ms"),
        )
    )


def bump_clusters(spark: SparkSession, folder: str, gap_ms: int = 10_000) -> DataFrame:
    """The flagship's grouped bumps gathered into incidents of bumps at most 10 s apart."""
    found = normalized(received_entries(spark, folder, ROTATION_TYPES)).select("drone_id", "ts_ms", "axis_accel")
    return incidents(found, gap_ms)


def peak_documents(peak_rows: DataFrame, window_ms: int = 2000) -> DataFrame:
    """One compact JSON document per drone and window listing its peaks by time.

    ``{"drone_id":D,"window_start_ms":W,"peaks":[{"ts_ms":T,"axis_accel":A},...]}``
    with A as the shortest decimal of the double.  A window's list is bounded
    by the drone's sample rate times the window length.
    """
    p = peak_rows.withColumn("window_start_ms", window_start(F.col("ts_ms"), window_ms)).withColumn(
        "_item",
        F.concat(F.lit('{"ts_ms":'), F.col("ts_ms").cast("string"), F.lit(',"axis_accel":'), shortest_decimal(F.col("axis_accel")), F.lit("}")),
    )
    g = p.groupBy("drone_id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("peaks"),
        F.sort_array(F.collect_list(F.struct("ts_ms", "_item"))).alias("_items"),
    )
    # to_json of a one-element array gives the JSON-escaped string between brackets.
    drone_json = F.expr("substr(to_json(array(drone_id)), 2, length(to_json(array(drone_id))) - 2)")
    doc = F.concat(
        F.lit('{"drone_id":'),
        drone_json,
        F.lit(',"window_start_ms":'),
        F.col("window_start_ms").cast("string"),
        F.lit(',"peaks":['),
        F.array_join(F.transform("_items", lambda x: x["_item"]), ","),
        F.lit("]}"),
    )
    return g.select("drone_id", "window_start_ms", "peaks", doc.alias("document"))


def document_export(spark: SparkSession, folder: str) -> DataFrame:
    """Peak documents per drone and 2 s window, for a document index."""
    return peak_documents(peaks(received_entries(spark, folder, ROTATION_TYPES)))
