"""The complete flow: six keyed output tables kept current by upserts.

Tables (logical key first):

* ``peaks`` (drone_id, ts_ms): earth-frame z outliers in 2 s windows;
* ``groupedpeaks`` (drone_id, event_time): strongest peak per 2 s bucket,
  stored under its time floored to 1,500 ms; on collision the later original
  time wins.  It is stored one row per (drone, bucket) and resolved on read,
  so buckets written by different batches never overwrite each other wrongly;
* ``desiredattitude`` / ``actualattitude`` (drone_id, ts_ms);
* ``desiredactualattitude`` (drone_id, ts_ms): command paired with the nearest
  measured attitude in its 250 ms window;
* ``power`` (drone_id, ts_ms).

Every table depends only on the rows of one drone and one 2 s event-time
window (250 ms windows and 2 s buckets nest in it).  That makes the flow
incremental: a micro-batch of closed windows, or a set of windows touched by
late lines, is recomputed from its own rows and upserted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadtrace.functions.timeparts import lateness_ms, window_start
from quadtrace.operators import align, detect, extract, measures
from quadtrace.plans import bumps
from quadtrace.session import scratch_folder
from quadtrace.sinks import keyed
from quadtrace.sinks.keyed import BATCH_WRITER, Change, KeyedTable, TableLog
from quadtrace.sources import decode
from quadtrace.sources.tables import attitude_store, telemetry_lines

FLOW_KINDS = ["acc", "att", "des", "bat"]
FLOW_TYPES = ["AccelSensor", "AttitudeState", "ActuatorDesired", "FlightBatteryState"]
FLOW_WINDOW_MS = 2000
GROUP_FLOOR_MS = 1500

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


def resolve_grouped_peaks(stored: DataFrame) -> DataFrame:
    """Bucket rows -> groupedpeaks rows: floor to 1,500 ms, later original time wins."""
    floored = stored.withColumn(
        "event_time", F.floor(F.col("source_ts_ms") / F.lit(GROUP_FLOOR_MS)).cast("bigint") * F.lit(GROUP_FLOOR_MS)
    )
    return (
        floored.groupBy("drone_id", "event_time")
        .agg(F.max_by(F.struct("axis_accel", "source_ts_ms"), F.col("source_ts_ms")).alias("_b"))
        .select("drone_id", "event_time", "_b.axis_accel", "_b.source_ts_ms")
    )


def fold_grouped_peaks(stored: DataFrame) -> DataFrame:
    """Bucket rows -> one row per floored time; a bucket that readers don't get goes into ``hidden``.

    A span of 1,500 ms meets at most two 2 s buckets, so one such place is enough.
    """
    own = F.struct("source_ts_ms", "bucket", "axis_accel", "_written", "_deleted")
    floored = F.floor(F.col("source_ts_ms") / F.lit(GROUP_FLOOR_MS))
    both = stored.groupBy("drone_id", floored.alias("_cell")).agg(F.sort_array(F.collect_list(own), asc=False).alias("_b"))
    hidden = F.get("_b", F.lit(1))
    return both.select(
        "drone_id",
        *[F.col("_b")[0][c].alias(c) for c in ("bucket", "source_ts_ms", "axis_accel", "_written", "_deleted")],
        F.when(hidden.isNotNull(), F.struct(*[hidden[c].alias(c) for c in _HIDDEN.names])).alias("hidden"),
    )


def unfold_grouped_peaks(stored: DataFrame) -> DataFrame:
    """The bucket rows again."""
    behind = stored.where("hidden IS NOT NULL").select("drone_id", "_deleted", "hidden.*")
    return stored.drop("hidden").unionByName(behind).withColumn("hidden", F.lit(None).cast(_HIDDEN))


_HIDDEN = _schema(("bucket", _L), ("source_ts_ms", _L), ("axis_accel", _D), ("_written", _L))

TABLES = {
    "peaks": (["drone_id", "ts_ms"], _schema(("drone_id", _S), ("ts_ms", _L), ("axis_accel", _D)), None),
    "groupedpeaks": (
        ["drone_id", "bucket"],
        _schema(("drone_id", _S), ("bucket", _L), ("source_ts_ms", _L), ("axis_accel", _D), ("hidden", _HIDDEN)),
        resolve_grouped_peaks,
    ),
    "desiredattitude": (
        ["drone_id", "ts_ms"],
        _schema(("drone_id", _S), ("ts_ms", _L), ("pitch", _D), ("roll", _D), ("yaw", _D)),
        None,
    ),
    "actualattitude": (
        ["drone_id", "ts_ms"],
        _schema(("drone_id", _S), ("ts_ms", _L), ("pitch", _D), ("roll", _D), ("yaw", _D)),
        None,
    ),
    "desiredactualattitude": (
        ["drone_id", "ts_ms"],
        _schema(
            ("drone_id", _S), ("ts_ms", _L), ("d_pitch", _D), ("d_roll", _D), ("d_yaw", _D),
            ("a_pitch", _D), ("a_roll", _D), ("a_yaw", _D),
        ),
        None,
    ),
    "power": (
        ["drone_id", "ts_ms"],
        _schema(
            ("drone_id", _S), ("ts_ms", _L), ("instant_voltage", _D), ("instant_current", _D),
            ("average_current", _D), ("peak_current", _D), ("consumed_energy", _D),
        ),
        None,
    ),
}


def open_table(spark: SparkSession, name: str, path: str, log: TableLog | None = None) -> KeyedTable:
    key, schema, resolve = TABLES[name]
    grouped = name == "groupedpeaks"
    return KeyedTable(
        spark, path, key, schema, resolve, fold_grouped_peaks if grouped else None, unfold_grouped_peaks if grouped else None, log
    )


def open_tables(spark: SparkSession, folder: str) -> dict[str, KeyedTable]:
    """The six tables under ``folder``; they share a log, so every upsert shows in all of them at once."""
    folder = folder.rstrip("/")
    log = TableLog(spark, f"{folder}/log")
    return {name: open_table(spark, name, f"{folder}/{name}", log) for name in TABLES}


def build_outputs(entries: DataFrame) -> dict[str, DataFrame]:
    """The six tables, in stored shape, from decoded entries."""
    return flow_outputs_rows(measures.measure_rows(entries, FLOW_KINDS))


def flow_outputs_rows(rows: DataFrame) -> dict[str, DataFrame]:
    """The six tables from per-message measure rows (one shuffle, on drone and 2 s window)."""
    return flow_outputs_keyed(bumps.windowed_measures(rows, FLOW_WINDOW_MS))


def flow_outputs_keyed(k: DataFrame) -> dict[str, DataFrame]:
    """The six tables, in stored shape, from keyed measure rows partitioned on (drone_id, 2 s window).

    Every table is computed inside that partitioning: 250 ms windows and 2 s
    buckets nest in the 2 s window, so no further large shuffle is needed.
    """
    part = ["drone_id", "window_start_ms"]
    rotated = align.rotate_sample(align.nearest_of(k, measures.ACC, measures.ATT, part))
    peak_rows = detect.outlier_bumps(rotated, "z", FLOW_WINDOW_MS, 0.75, 2.5)
    v = F.col("z")
    kept = peak_rows.groupBy(*part).agg(
        F.max_by(F.struct("ts_ms", v.alias("axis_accel")), F.struct(F.abs(v), -F.col("ts_ms"), v)).alias("_b")
    )
    grouped = kept.select(
        "drone_id",
        F.floor(F.col("window_start_ms") / F.lit(FLOW_WINDOW_MS)).cast("bigint").alias("bucket"),
        F.col("_b.ts_ms").alias("source_ts_ms"),
        F.col("_b.axis_accel").alias("axis_accel"),
        F.lit(None).cast(_HIDDEN).alias("hidden"),
    )
    angles = ["drone_id", "ts_ms", "pitch", "roll", "yaw"]
    desired = measures.unpack(k, measures.DES, ["drone_id", "ts_ms"]).select(*angles)
    actual = measures.unpack(k, measures.ATT, ["drone_id", "ts_ms"]).select(*angles)
    k250 = k.withColumn("_w250", window_start(F.col("ts_ms"), 250))
    pairs = align.nearest_of(k250, measures.DES, measures.ATT, [*part, "_w250"])
    paired = pairs.select(
        "drone_id",
        "ts_ms",
        F.col("v")[1].alias("d_pitch"),
        F.col("v")[0].alias("d_roll"),
        F.col("v")[2].alias("d_yaw"),
        F.col("attitude.pitch").alias("a_pitch"),
        F.col("attitude.roll").alias("a_roll"),
        F.col("attitude.yaw").alias("a_yaw"),
    )
    power = measures.unpack(k, measures.BAT, ["drone_id", "ts_ms"])
    return {
        "peaks": peak_rows.select("drone_id", "ts_ms", v.alias("axis_accel")),
        "groupedpeaks": grouped,
        "desiredattitude": desired,
        "actualattitude": actual,
        "desiredactualattitude": paired,
        "power": power,
    }


def window_keys(stored: DataFrame, name: str) -> DataFrame:
    """(drone_id, window_start_ms) of the 2 s window each stored row belongs to."""
    if name == "groupedpeaks":
        return stored.select("drone_id", (F.col("bucket") * F.lit(FLOW_WINDOW_MS)).alias("window_start_ms"), *TABLES[name][0][1:])
    return stored.select("drone_id", window_start(F.col("ts_ms"), FLOW_WINDOW_MS).alias("window_start_ms"), *TABLES[name][0][1:])


def upsert_outputs(
    tables: dict[str, KeyedTable],
    outputs: dict[str, DataFrame],
    batch_id: int,
    replaced_windows: DataFrame | None = None,
    writer: str = BATCH_WRITER,
) -> None:
    """Upserts the tables as one batch; with ``replaced_windows`` (drone_id, window_start_ms),
    stored peaks and buckets of those windows that the new rows lack are removed."""
    changes = []
    for name, table in tables.items():
        deletes = None
        if replaced_windows is not None and name in ("peaks", "groupedpeaks"):
            stored = window_keys(table.stored_rows(), name)
            deletes = stored.join(replaced_windows, ["drone_id", "window_start_ms"], "left_semi")
        changes.append((table, Change(outputs[name], deletes)))
    keyed.upsert_together(changes, batch_id, writer)


def upsert_grouped_peaks(grouped: DataFrame, path: str) -> None:
    """Upserts grouped peaks into the table at ``path``, stored by 2 s bucket.

    Buckets that share a floored time are resolved on reading, so the peak with
    the later original time wins whichever was written first.
    """
    table = open_table(grouped.sparkSession, "groupedpeaks", path)
    bucket = F.floor(F.col("source_ts_ms") / F.lit(FLOW_WINDOW_MS)).cast("bigint")
    table.upsert(grouped.withColumns({"bucket": bucket, "hidden": F.lit(None).cast(_HIDDEN)}), table.next_batch_id())


def table_counts(spark: SparkSession, tables: dict[str, KeyedTable]) -> DataFrame:
    """One row per table: table_name, rows (logical rows after resolving)."""
    rows = [(name, int(t.read().count())) for name, t in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def decode_and_stage(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Decodes lines once into new ``entries`` and ``rejected_lines`` tables under ``folder``.

    Each run stages into its own sub-folder, so nothing earlier is replaced.
    Writing the decoded entries cuts the lineage: the six tables read the
    stored entries (filtered on the message type at the scan) instead of
    parsing the lines again.  No decoded line is kept in memory: a cheap second
    pass finds the invalid ones.
    """
    run = f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}"
    entries_path, rejects_path = f"{run}/entries", f"{run}/rejected_lines"
    decode.decode_entries(lines).write.mode("errorifexists").parquet(entries_path)
    decode.invalid_lines(lines).write.mode("errorifexists").parquet(rejects_path)
    return spark.read.parquet(entries_path).where(F.col("name").isin(FLOW_TYPES))


def run_complete_flow(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Decodes, builds and upserts the six tables under ``folder``; returns row counts.

    Re-running on the same lines leaves every table unchanged; a later run over
    more lines overwrites equal keys and keeps the rest.
    """
    entries = decode_and_stage(spark, lines, f"{folder}/staging")
    tables = open_tables(spark, f"{folder}/tables")
    batch = max(t.next_batch_id() for t in tables.values())
    upsert_keyed(tables, entries, batch)
    return table_counts(spark, tables)


def upsert_keyed(
    tables: dict[str, KeyedTable], entries: DataFrame, batch: int, replaced_windows: DataFrame | None = None
) -> None:
    """Extracts the keyed measures once (kept for the six writes) and upserts the tables."""
    upsert_measure_rows(tables, measures.measure_rows(entries, FLOW_KINDS), batch, replaced_windows)


def upsert_measure_rows(
    tables: dict[str, KeyedTable], rows: DataFrame, batch: int, replaced_windows: DataFrame | None = None, writer: str = BATCH_WRITER
) -> None:
    """Upserts the six tables from per-message measure rows, keyed once for all six writes."""
    k = bumps.windowed_measures(rows, FLOW_WINDOW_MS).persist()
    try:
        upsert_outputs(tables, flow_outputs_keyed(k), batch, replaced_windows, writer)
    finally:
        k.unpersist()


def _flow_entries(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Entries of the message types the flow needs, decoded once and staged under ``out``."""
    return decode_and_stage(spark, telemetry_lines(spark, folder), f"{out}/staging")


def complete_flow(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The complete flow once over all received lines, into fresh tables."""
    out = out or scratch_folder(spark, "complete_flow")
    entries = _flow_entries(spark, folder, out)
    tables = open_tables(spark, f"{out}/tables")
    upsert_keyed(tables, entries, max(t.next_batch_id() for t in tables.values()))
    return table_counts(spark, tables)


def off_time_windows(entries: DataFrame, limit_ms: int = 2000) -> DataFrame:
    """(drone_id, window_start_ms) of the 2 s windows holding late or early lines."""
    late = lateness_ms(F.col("received_at"), F.col("ts_ms"))
    return (
        entries.where((late > limit_ms) | (late < -limit_ms))
        .select("drone_id", window_start(F.col("ts_ms"), FLOW_WINDOW_MS).alias("window_start_ms"))
        .distinct()
    )


def recompute_windows(tables: dict[str, KeyedTable], entries: DataFrame, touched: DataFrame) -> None:
    """Brings some 2 s windows (drone_id, window_start_ms) up to the result over all their entries.

    Rows of other windows stay as they were, and peaks that no longer hold are
    removed.  Idempotent: a re-run rewrites the same rows.  Only the few
    measures of each entry are shuffled to find those windows, not its fields.
    """
    rows = measures.measure_rows(entries, FLOW_KINDS).withColumn("window_start_ms", window_start(F.col("ts_ms"), FLOW_WINDOW_MS))
    scoped = rows.join(touched, ["drone_id", "window_start_ms"], "left_semi").drop("window_start_ms")
    upsert_measure_rows(tables, scoped, max(t.next_batch_id() for t in tables.values()), replaced_windows=touched)


def reconcile_late_lines(spark: SparkSession, entries: DataFrame, tables: dict[str, KeyedTable], limit_ms: int = 2000) -> None:
    """Brings tables built from on-time lines up to the result over all lines."""
    recompute_windows(tables, entries, off_time_windows(entries, limit_ms))


def on_time_lines(lines: DataFrame, limit_ms: int = 2000) -> DataFrame:
    """Lines a streaming job accepts: invalid ones (to quarantine) and on-time valid ones."""
    decoded = decode.decode_lines(lines)
    late = lateness_ms(F.col("received_at"), F.col("ts_ms"))
    keep = F.col("reason").isNotNull() | ((late >= -limit_ms) & (late <= limit_ms))
    return decoded.where(keep).select("drone_id", "received_at", "line")


def late_data_reconcile(
    spark: SparkSession, folder: str, out: str | None = None, limit_ms: int = 2000
) -> DataFrame:
    """Builds the tables from on-time lines (what the streaming flow keeps), then
    reconciles the windows touched by late and early lines; returns the row counts.

    The lines are decoded once; both steps read the staged entries.
    """
    out = out or scratch_folder(spark, "late_data_reconcile")
    entries = _flow_entries(spark, folder, out)
    late = lateness_ms(F.col("received_at"), F.col("ts_ms"))
    tables = open_tables(spark, f"{out}/tables")
    on_time = entries.where((late >= -limit_ms) & (late <= limit_ms))
    upsert_keyed(tables, on_time, max(t.next_batch_id() for t in tables.values()))
    reconcile_late_lines(spark, entries, tables, limit_ms)
    return table_counts(spark, tables)


def merge_attitude_store(store: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert of measured attitudes into a keyed attitude store.

    Keys among the new rows take the new angles (updated = true, written_at
    left open); other stored rows are kept unchanged (updated = false).
    """
    old = store.dropDuplicates(["drone_id", "event_time"]).select(
        "drone_id", "event_time", "pitch", "roll", "yaw", "written_at"
    )
    fresh = new.select(
        "drone_id",
        F.col("ts_ms").alias("event_time"),
        F.col("pitch").alias("n_pitch"),
        F.col("roll").alias("n_roll"),
        F.col("yaw").alias("n_yaw"),
        F.lit(True).alias("_new"),
    )
    j = old.join(fresh, ["drone_id", "event_time"], "full")
    is_new = F.coalesce(F.col("_new"), F.lit(False))
    return j.select(
        "drone_id",
        "event_time",
        F.when(is_new, F.col("n_pitch")).otherwise(F.col("pitch")).alias("pitch"),
        F.when(is_new, F.col("n_roll")).otherwise(F.col("roll")).alias("roll"),
        F.when(is_new, F.col("n_yaw")).otherwise(F.col("yaw")).alias("yaw"),
        F.when(is_new, F.lit(None).cast("timestamp")).otherwise(F.col("written_at")).alias("written_at"),
        is_new.alias("updated"),
    )


def attitude_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The attitude store after upserting the attitudes of the received lines."""
    new = extract.attitude(decode.decode_entries(telemetry_lines(spark, folder), ["AttitudeState"]))
    return merge_attitude_store(attitude_store(spark, folder), new)


def write_attitude_store(merged: DataFrame, path: str) -> None:
    """Writes the merged store as a new table at ``path`` (which must not exist yet);
    readers switch to it as a whole, and the old store stays untouched."""
    merged.write.mode("errorifexists").parquet(path)
