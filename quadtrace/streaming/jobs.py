"""Structured Streaming versions of the ingest, detector and complete flows.

Lines arrive as files in a landing folder, read in arrival order.  Decoding
and extraction are stateless.  Window functions are not allowed on a
streaming DataFrame, so the stream only *closes* event-time windows: a
watermarked ``groupBy(drone_id, window)`` holds the few extracted numbers of
each message of an open window and emits the window once, when no on-time
line can reach it any more.  ``foreachBatch`` then runs the batch operators on
the closed windows, so stream and batch share one plan.

On-time rule: a valid line counts when its receipt time (ms) minus its event
time lies in [-limit, limit]; other valid lines are set aside as late or early
and never change the output.  Because lines arrive in receipt order, every
later on-time line has an event time at least ``2 * limit`` below the largest
event time seen, so a watermark delay of ``2 * limit`` never drops one.

Every sink writes one partition per micro-batch id and overwrites only that
partition, so a batch replayed after a failure or restart replaces its own
output: no row is written twice and none is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadtrace.functions.timeparts import lateness_ms
from quadtrace.operators import measures
from quadtrace.plans import bumps, tables
from quadtrace.schemas import MESSAGE_COLUMNS, TELEMETRY_LINES
from quadtrace.sources import decode
from quadtrace.sources.existing import read_if_exists

ON_TIME_LIMIT_MS = 2000

ACC, ATT, DES, BAT = measures.ACC, measures.ATT, measures.DES, measures.BAT


# Sources and sinks -------------------------------------------------------------


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Received lines landing as Parquet files, with the fixed line schema."""
    r = spark.readStream.schema(TELEMETRY_LINES)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes a micro-batch's rows into ``path/_batch=<id>``, replacing an earlier attempt."""
    (
        df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows a batch sink holds."""
    stored = read_if_exists(spark, path)
    if stored is not None:
        return stored.drop("_batch")
    if schema is None:
        raise ValueError(f"no batch was written to {path} yet")
    return spark.createDataFrame([], schema)


# Open windows lie on the executors' disks.  In their memory they would grow with
# the feed whenever much of it arrives in one micro-batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(df: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict) -> StreamingQuery:
    """Starts a stream with :data:`STATE_STORE`, as far as the session sets nothing else; a checkpoint keeps its store."""
    conf = df.sparkSession.conf
    unset = [k for k in STATE_STORE if conf.get(k, None) is None]
    for k in unset:
        conf.set(k, STATE_STORE[k])
    try:
        return df.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        for k in unset:
            conf.unset(k)


# Ingest ------------------------------------------------------------------------------


def start_entries_ingest(
    spark: SparkSession,
    landing: str,
    entries_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Decodes arriving lines into an entries table and a quarantine table.

    Decoded lines go straight to the table; invalid ones are found in a second,
    cheap pass over the batch's files, so memory does not grow with the batch.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(decode.decode_entries(batch), entries_path, batch_id)
        write_batch(decode.invalid_lines(batch), rejects_path, batch_id)

    return _start(line_stream(spark, landing, files_per_batch), each, checkpoint, trigger or {"availableNow": True})


def start_text_feeds(
    spark: SparkSession,
    feeds: str,
    entries_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Decodes plain text feeds, one message a line, into an entries table and a quarantine table.

    The files of each drone's feed lie in ``feeds/drone_id=<id>/``, which is where
    the drone of a line comes from.  Lines end at LF, CR LF or CR.
    """
    source = spark.readStream.schema("value string, drone_id string").format("text")
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    # A folder name cannot hold an empty id; Spark writes and reads it as null.
    drone = F.coalesce(F.col("drone_id").cast("string"), F.lit("")).alias("drone_id")
    lines = source.load(feeds).select(drone, F.col("value").alias("line"))

    def each(batch: DataFrame, batch_id: int) -> None:
        valid = decode.decode_text(batch).where("reason IS NULL")
        write_batch(valid.select("drone_id", *MESSAGE_COLUMNS), entries_path, batch_id)
        invalid = decode.decode_text(decode.unlike_plain(batch), with_fields=False).where("reason IS NOT NULL")
        write_batch(invalid.select("drone_id", "line", "reason"), rejects_path, batch_id)

    return _start(lines, each, checkpoint, trigger or {"availableNow": True})


def start_quarantine(
    spark: SparkSession,
    landing: str,
    rejects_path: str,
    late_path: str,
    checkpoint: str,
    limit_ms: int = ON_TIME_LIMIT_MS,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Sets aside invalid lines (with reason) and late or early valid lines."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(decode.invalid_lines(batch), rejects_path, batch_id)
        late = lateness_ms(F.col("received_at"), F.col("ts_ms"))
        off = decode.entries(decode.decode_lines(batch, with_fields=False)).where((late > limit_ms) | (late < -limit_ms))
        off = off.select(
            "drone_id", "received_at", "ts_ms", "name", late.alias("lateness_ms"),
            F.when(late > limit_ms, F.lit("late")).otherwise(F.lit("early")).alias("kind"),
        )
        write_batch(off, late_path, batch_id)

    return _start(line_stream(spark, landing, files_per_batch), each, checkpoint, trigger or {"availableNow": True})


# Sorting lines once for all that follows ---------------------------------------------

SORTED_SCHEMA = (
    "drone_id string, received_at timestamp, line string, reason string, ts_ms bigint, name string,"
    " kind string, v array<double>, standing string"
)
ON_TIME, INVALID = "on_time", "invalid"


def start_line_sorting(
    spark: SparkSession,
    landing: str,
    sorted_path: str,
    checkpoint: str,
    kinds: list[str],
    limit_ms: int = ON_TIME_LIMIT_MS,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Decodes each arriving line once and stores what later steps need of it.

    The table is partitioned by ``standing``: invalid lines with their reason,
    late and early ones, and the measures of those on time.  Spark's file sink
    keeps a log of finished batches, so neither readers nor streams that follow
    the table see a batch twice or in part.
    """
    decoded = decode.decode_lines(line_stream(spark, landing, files_per_batch))
    late = lateness_ms(F.col("received_at"), F.col("ts_ms"))
    standing = (
        F.when(F.col("reason").isNotNull(), F.lit(INVALID))
        .when(late > limit_ms, F.lit("late"))
        .when(late < -limit_ms, F.lit("early"))
        .otherwise(F.lit(ON_TIME))
    )
    rows = measures.with_measures(decoded, kinds).withColumn("standing", standing)
    rows = rows.where((F.col("standing") != ON_TIME) | F.col("v").isNotNull())
    columns = [F.when(F.col("reason").isNotNull(), F.col("line")).alias("line") if c == "line" else c for c in rows.columns]
    return (
        rows.select(*columns).writeStream.format("parquet").partitionBy("standing").option("path", sorted_path)
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def sorted_rejects(spark: SparkSession, sorted_path: str) -> DataFrame:
    """Invalid lines that :func:`start_line_sorting` set aside, with the reason."""
    rows = spark.read.schema(SORTED_SCHEMA).parquet(sorted_path)
    return rows.where(F.col("standing") == INVALID).select("drone_id", "received_at", "line", "reason")


def sorted_off_time(spark: SparkSession, sorted_path: str) -> DataFrame:
    """Valid lines that came too late or too early to count."""
    rows = spark.read.schema(SORTED_SCHEMA).parquet(sorted_path).where(F.col("standing").isin("late", "early"))
    late = lateness_ms(F.col("received_at"), F.col("ts_ms")).alias("lateness_ms")
    return rows.select("drone_id", "received_at", "ts_ms", "name", late, F.col("standing").alias("kind"))


# Closing windows -----------------------------------------------------------------------


def measure_rows(lines: DataFrame, kinds: list[str], limit_ms: int = ON_TIME_LIMIT_MS) -> DataFrame:
    """On-time per-message measures: drone_id, received_at, ts_ms, kind, v (values in order)."""
    decoded = decode.decode_lines(lines, [measures.DEFAULT_TYPES[k] for k in kinds])
    late = lateness_ms(F.col("received_at"), F.col("ts_ms"))
    e = decode.entries(decoded).where((late >= -limit_ms) & (late <= limit_ms))
    return measures.measure_rows(e, kinds)


def close_windows(rows: DataFrame, window_ms: int, delay_ms: int) -> DataFrame:
    """Groups measure rows per drone and epoch-aligned window; emits each window once, when closed."""
    t = rows.withColumn("event_time", F.timestamp_millis(F.col("ts_ms")))
    return (
        t.withWatermark("event_time", f"{delay_ms} milliseconds")
        .groupBy("drone_id", F.window("event_time", f"{window_ms} milliseconds"))
        .agg(F.collect_list(F.struct("received_at", "ts_ms", "kind", "v")).alias("items"))
    )


def window_rows(closed: DataFrame) -> DataFrame:
    """Per-message measure rows of a micro-batch of closed windows."""
    return closed.select("drone_id", F.inline("items"))


def start_detector(
    spark: SparkSession,
    landing: str,
    kind: str,
    events_path: str,
    checkpoint: str,
    limit_ms: int = ON_TIME_LIMIT_MS,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
    print_events: bool = False,
) -> StreamingQuery:
    """A bump detector over the live feed; ``kind`` is 'naive', 'outliers' or 'normalized'.

    Closing windows are 2 s for the naive and raw-outlier detectors and 10 s
    for the normalized one (a multiple of its 5 s windows and 2 s buckets).
    With ``print_events`` each micro-batch's event lines are also printed on
    the application's console, read back from the written batch.
    """
    close_ms = {"naive": 2000, "outliers": 2000, "normalized": 10_000}[kind]
    kinds = [ACC, ATT] if kind == "normalized" else [ACC]
    rows = measure_rows(line_stream(spark, landing, files_per_batch), kinds, limit_ms)
    closed = close_windows(rows, close_ms, 2 * limit_ms)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = window_rows(batch)
            if kind == "naive":
                found = bumps.naive_rows(rows)
            elif kind == "outliers":
                found = bumps.outliers_rows(rows)
            else:
                found = bumps.normalized_rows(rows).drop("attitude_ts_ms")
            write_batch(bumps.with_event_lines(found), events_path, batch_id)
            if print_events:
                written = spark.read.parquet(events_path).where(F.col("_batch") == batch_id)
                bumps.print_events(written.orderBy("ts_ms", "drone_id"))
        finally:
            batch.unpersist()

    return _start(closed, each, checkpoint, trigger or {"availableNow": True})


def start_complete_flow(
    spark: SparkSession,
    sorted_path: str,
    tables_path: str,
    checkpoint: str,
    limit_ms: int = ON_TIME_LIMIT_MS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps the six keyed tables current: closed 2 s windows are upserted per micro-batch.

    Follows the table that :func:`start_line_sorting` fills, always by whole
    batches, so rows arrive in receipt order.  The checkpoint names the writer:
    another stream or a reconciliation on the same tables has batches of its own.
    """
    writer = f"stream-{hashlib.sha1(checkpoint.encode()).hexdigest()[:16]}"
    rows = spark.readStream.schema(SORTED_SCHEMA).parquet(sorted_path).where(F.col("standing") == ON_TIME)
    closed = close_windows(rows, tables.FLOW_WINDOW_MS, 2 * limit_ms)
    keyed_tables = tables.open_tables(spark, tables_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tables.upsert_measure_rows(keyed_tables, window_rows(batch), batch_id, writer=writer)
        finally:
            batch.unpersist()

    return _start(closed, each, checkpoint, trigger or {"availableNow": True})


EVENTS_SCHEMA = "drone_id string, ts_ms bigint, axis_accel double, event string"


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    return read_batches(spark, events_path, EVENTS_SCHEMA)
