"""Nearest-in-time alignment of a series with a drone's attitudes.

Both sides are cut into epoch-aligned event-time windows per drone.  The
as-of lookup is one shuffle on ``(drone_id, window_start_ms)`` followed by two
running scans over the union of both sides: ascending for the latest attitude
at or before a sample, descending for the earliest one after it.  That is
linear in the rows of a window (no pairs are formed), and the window key
spreads a long flight of one drone over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadtrace.functions.geometry import rotate_euler_degrees
from quadtrace.functions.timeparts import window_start
from quadtrace.operators.measures import keyed
from quadtrace.schemas import ATTITUDE
from quadtrace.sinks.sizing import broadcast_if_small

NEAREST = "nearest"
FIRST = "first"


def _attitude_struct() -> F.Column:
    return F.struct(F.col("ts_ms"), F.col("roll"), F.col("pitch"), F.col("yaw")).cast(ATTITUDE)


def _nearest_core(u: DataFrame, partition_cols: list[str], tail: str) -> DataFrame:
    """As-of lookup on a union with ``_side`` (0 attitude, 1 sample), ``_att`` and ``_payload``.

    Returns the sample rows with ``attitude`` (NULL rows dropped).
    """
    if tail not in (NEAREST, FIRST):
        raise ValueError(f"tail must be '{NEAREST}' or '{FIRST}'")
    part = Window.partitionBy(*partition_cols)
    up = part.orderBy("ts_ms", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = part.orderBy(F.col("ts_ms").desc(), F.col("_side").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    u = u.withColumn("_prev", F.last("_att", ignorenulls=True).over(up))
    u = u.withColumn("_next", F.last("_att", ignorenulls=True).over(down))
    if tail == FIRST:
        u = u.withColumn("_first", F.min_by("_att", F.col("_att.ts_ms")).over(part))
    u = u.where(F.col("_side") == 1)
    t, prev, nxt = F.col("ts_ms"), F.col("_prev"), F.col("_next")
    nearer = F.when(t - prev["ts_ms"] <= nxt["ts_ms"] - t, prev).otherwise(nxt)
    if tail == NEAREST:
        chosen = F.when(prev.isNull(), nxt).when(nxt.isNull(), prev).otherwise(nearer)
    else:
        chosen = F.when(nxt.isNull(), F.col("_first")).when(prev.isNull(), nxt).otherwise(nearer)
    out = u.withColumn("attitude", chosen).drop("_side", "_att", "_prev", "_next", "_first")
    return out.where(F.col("attitude").isNotNull())


def nearest_attitude(samples: DataFrame, attitudes: DataFrame, window_ms: int, tail: str = NEAREST) -> DataFrame:
    """Pairs each sample with an attitude of its drone in the same window.

    ``samples`` has ``drone_id, ts_ms`` plus payload columns; ``attitudes`` has
    ``drone_id, ts_ms, roll, pitch, yaw`` (one row per key).  The result has the
    sample's columns, ``window_start_ms`` and ``attitude`` (ts_ms, roll, pitch,
    yaw).  With ``tail="nearest"`` the nearer of the latest attitude at or
    before the sample and the earliest after it is taken, ties to the earlier.
    With ``tail="first"`` a sample with no later attitude in its window takes
    the window's first attitude instead.  Samples without an attitude in their
    window are dropped.
    """
    payload = [c for c in samples.columns if c not in ("drone_id", "ts_ms")]
    s = samples.select(
        "drone_id",
        "ts_ms",
        window_start(F.col("ts_ms"), window_ms).alias("window_start_ms"),
        F.lit(1).alias("_side"),
        F.struct(*payload).alias("_payload") if payload else F.lit(None).alias("_payload"),
        F.lit(None).cast(ATTITUDE).alias("_att"),
    )
    a = attitudes.select(
        "drone_id",
        "ts_ms",
        window_start(F.col("ts_ms"), window_ms).alias("window_start_ms"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(s.schema["_payload"].dataType).alias("_payload"),
        _attitude_struct().alias("_att"),
    )
    out = _nearest_core(s.unionByName(a), ["drone_id", "window_start_ms"], tail)
    return out.select(
        "drone_id",
        "ts_ms",
        "window_start_ms",
        *([F.col(f"_payload.{c}").alias(c) for c in payload]),
        "attitude",
    )


def nearest_of(
    rows: DataFrame, sample_kind: str, attitude_kind: str, partition_cols: list[str], tail: str = NEAREST
) -> DataFrame:
    """The as-of lookup on keyed measure rows (drone_id, ts_ms, kind, v, partition columns).

    ``partition_cols`` must start with ``drone_id`` and determine the window,
    and the input should already be hash-partitioned on a subset of them, so
    the lookup adds no shuffle.  Returns sample rows: partition columns,
    ts_ms, v (sample values) and attitude.
    """
    att = F.struct(F.col("ts_ms"), F.col("v")[0].alias("roll"), F.col("v")[1].alias("pitch"), F.col("v")[2].alias("yaw"))
    is_att = F.col("kind") == attitude_kind
    u = rows.where(F.col("kind").isin(sample_kind, attitude_kind)).select(
        *partition_cols,
        "ts_ms",
        F.when(is_att, F.lit(0)).otherwise(F.lit(1)).alias("_side"),
        F.when(~is_att, F.col("v")).alias("_payload"),
        F.when(is_att, att.cast(ATTITUDE)).alias("_att"),
    )
    return _nearest_core(u, partition_cols, tail).withColumnRenamed("_payload", "v")


def latest_before(
    samples: DataFrame, rows: DataFrame, kinds: list[str], max_age_ms: int, chunk_ms: int = 60_000
) -> DataFrame:
    """Adds to each sample the latest values of several measures of its drone, each on its own.

    ``samples`` has drone_id and ts_ms, ``rows`` are per-message measure rows.
    For each kind the sample gets the values of the last row at or before it,
    or NULL if that is more than ``max_age_ms`` older.  One pass serves all
    kinds: time is cut into chunks, and a row also goes to the following chunks
    that it can still reach.  Only chunks that hold a sample are shuffled.
    """
    def chunk(ts: F.Column) -> F.Column:
        return F.floor(ts / F.lit(chunk_ms))

    ts = F.col("ts_ms")
    payload = F.struct(*[c for c in samples.columns if c not in ("drone_id", "ts_ms")])
    s = samples.select("drone_id", chunk(ts).alias("_chunk"), "ts_ms", F.lit(1).alias("_side"), payload.alias("_payload"))
    reach = rows.where(F.col("kind").isin(kinds)).withColumn("_chunk", F.explode(F.sequence(chunk(ts), chunk(ts + max_age_ms))))
    wanted = broadcast_if_small(s.select("drone_id", "_chunk").distinct(), max_rows=1_000_000)
    k = keyed(reach.join(wanted, ["drone_id", "_chunk"], "left_semi"), ["_chunk"]).withColumn("_side", F.lit(0))
    up = Window.partitionBy("drone_id", "_chunk").orderBy("ts_ms", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = s.unionByName(k, allowMissingColumns=True)
    both = both.withColumns({f"_{n}": F.last(F.when(F.col("kind") == n, F.struct("ts_ms", "v")), ignorenulls=True).over(up) for n in kinds})
    fresh = [F.when(ts - F.col(f"_{n}.ts_ms") <= max_age_ms, F.col(f"_{n}.v")).alias(n) for n in kinds]
    return both.where("_side = 1").select("drone_id", "ts_ms", "_payload.*", *fresh)


def rotate_sample(j: DataFrame) -> DataFrame:
    """Rotates sample values v = (x, y, z) with the paired attitude into the earth frame."""
    att = F.col("attitude")
    x, y, z = rotate_euler_degrees(att["roll"], att["pitch"], att["yaw"], (F.col("v")[0], F.col("v")[1], F.col("v")[2]))
    keep = [c for c in j.columns if c not in ("v", "attitude")]
    return j.select(*keep, att["ts_ms"].alias("attitude_ts_ms"), x.alias("x"), y.alias("y"), z.alias("z"))


def earth_frame(samples: DataFrame, attitudes: DataFrame, window_ms: int = 5000, tail: str = NEAREST) -> DataFrame:
    """Rotates (x, y, z) samples into the earth frame with the nearest attitude.

    Output: drone_id, ts_ms, window_start_ms, attitude_ts_ms, x, y, z
    (rotated; gravity stays in z).
    """
    j = nearest_attitude(samples.select("drone_id", "ts_ms", "x", "y", "z"), attitudes, window_ms, tail)
    att = F.col("attitude")
    x, y, z = rotate_euler_degrees(att["roll"], att["pitch"], att["yaw"], (F.col("x"), F.col("y"), F.col("z")))
    return j.select(
        "drone_id",
        "ts_ms",
        "window_start_ms",
        att["ts_ms"].alias("attitude_ts_ms"),
        x.alias("x"),
        y.alias("y"),
        z.alias("z"),
    )


def desired_vs_actual(desired: DataFrame, actual: DataFrame, window_ms: int = 250) -> DataFrame:
    """Pairs each commanded attitude with the nearest measured one in its window.

    Output: drone_id, ts_ms, d_pitch, d_roll, d_yaw, a_pitch, a_roll, a_yaw.
    """
    d = desired.select("drone_id", "ts_ms", F.col("pitch").alias("d_pitch"), F.col("roll").alias("d_roll"), F.col("yaw").alias("d_yaw"))
    j = nearest_attitude(d, actual, window_ms)
    return j.select(
        "drone_id",
        "ts_ms",
        "d_pitch",
        "d_roll",
        "d_yaw",
        F.col("attitude.pitch").alias("a_pitch"),
        F.col("attitude.roll").alias("a_roll"),
        F.col("attitude.yaw").alias("a_yaw"),
    )


def attitude_history(attitudes: DataFrame, window_ms: int = 2000) -> DataFrame:
    """Per drone and window, the time-sorted list of attitudes.

    The list holds one window of one drone, so its size is bounded by the
    drone's sample rate times the window length, not by the data volume.
    """
    w = window_start(F.col("ts_ms"), window_ms)
    return (
        attitudes.withColumn("window_start_ms", w)
        .groupBy("drone_id", "window_start_ms")
        .agg(F.sort_array(F.collect_list(_attitude_struct())).alias("history"))
    )


def attitude_window_bounds(attitudes: DataFrame, window_ms: int = 2000) -> DataFrame:
    """Per drone and window: number of attitudes and first/last timestamps."""
    w = window_start(F.col("ts_ms"), window_ms)
    return (
        attitudes.withColumn("window_start_ms", w)
        .groupBy("drone_id", "window_start_ms")
        .agg(
            F.count(F.lit(1)).alias("attitudes"),
            F.min("ts_ms").alias("starts_at"),
            F.max("ts_ms").alias("ends_at"),
        )
    )


def history_bounds(history: DataFrame) -> DataFrame:
    """Emptiness, first and last timestamp of stored histories (no regrouping)."""
    h = F.col("history")
    return history.select(
        "drone_id",
        "window_start_ms",
        F.size(h).cast("bigint").alias("attitudes"),
        F.try_element_at(h, F.lit(1))["ts_ms"].alias("starts_at"),
        F.try_element_at(h, F.lit(-1))["ts_ms"].alias("ends_at"),
    )
