"""Upkeep of the six keyed tables: recordings that arrive later, change reports and compaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadtrace.functions.timeparts import window_start
from quadtrace.plans import tables as flow
from quadtrace.plans.recordings import recorded_entries
from quadtrace.session import scratch_folder
from quadtrace.sinks.files import write_new_table
from quadtrace.sinks.keyed import KeyedTable, compact
from quadtrace.sources.recordings import recording_rejects
from quadtrace.sources.tables import flight_recordings

TOLERANCE = 1e-9  # relative; sums over the same rows in another order differ by less
READER_BATCH = "spark.sql.parquet.columnarReaderBatchSize"
RECORDINGS_PER_BATCH = "16"


def _differs(old: Column, new: Column, kind: str) -> Column:
    if kind != "double":
        return ~old.eqNullSafe(new)
    apart = F.abs(old - new) > F.lit(TOLERANCE) * F.greatest(F.abs(old), F.abs(new))
    return ~old.eqNullSafe(new) & F.coalesce(apart, F.lit(True))


def changes_since(table: KeyedTable, version: int) -> DataFrame:
    """Keys that differ between an earlier version of a table and now.

    Returns the table's columns as they are now (for removed keys: NULL beside
    the key) and ``change``: added, changed, removed or same.
    """
    old, new = table.read(version), table.read()
    key = ["drone_id", "event_time" if "event_time" in new.columns else "ts_ms"]
    rest = [(name, kind) for name, kind in new.dtypes if name not in key]
    j = old.select(*key, F.struct(*[n for n, _ in rest]).alias("_old")).join(
        new.select(*key, F.struct(*[n for n, _ in rest]).alias("_new")), key, "full"
    )
    changed = reduce(Column.__or__, [_differs(F.col("_old")[n], F.col("_new")[n], k) for n, k in rest])
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return j.select(*key, "_new.*", change.alias("change"))


def change_report(tables: dict[str, KeyedTable], version: int) -> DataFrame:
    """One row per table: its rows now, and keys added, changed and removed since ``version``."""

    def report(name: str, table: KeyedTable) -> DataFrame:
        def count(kind: str) -> Column:
            return F.count(F.when(F.col("change") == kind, 1)).alias(kind)

        kept = F.count(F.when(F.col("change") != "removed", 1)).alias("rows")
        counts = changes_since(table, version).agg(kept, count("added"), count("changed"), count("removed"))
        return counts.select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [report(name, table) for name, table in tables.items()])


def stage_recordings(spark: SparkSession, recordings: DataFrame, staging: str) -> None:
    """Writes the recordings' messages and unreadable parts as new tables under ``staging``.

    A body can take megabytes and Parquet is read in batches of rows, by default
    thousands, which a task holds in memory.  Here a batch has few recordings.
    """
    before = spark.conf.get(READER_BATCH, None)
    spark.conf.set(READER_BATCH, RECORDINGS_PER_BATCH)
    try:
        write_new_table(recorded_entries(recordings), f"{staging}/recorded_entries")
        write_new_table(recording_rejects(recordings), f"{staging}/recording_rejects")
    finally:
        if before is None:
            spark.conf.unset(READER_BATCH)
        else:
            spark.conf.set(READER_BATCH, before)


def add_recordings(
    spark: SparkSession, tables: dict[str, KeyedTable], entries: DataFrame, recordings: DataFrame, staging: str
) -> DataFrame:
    """Brings the six tables up to the result over received entries and recorded messages together.

    Only the 2 s windows that hold a recorded message are recomputed.  Messages
    and unreadable parts of the recordings are written as new tables under
    ``staging``.  Returns the change report; running again changes nothing.
    """
    stage_recordings(spark, recordings, staging)
    recorded = spark.read.parquet(f"{staging}/recorded_entries").where(F.col("name").isin(flow.FLOW_TYPES))
    touched = recorded.select("drone_id", window_start(F.col("ts_ms"), flow.FLOW_WINDOW_MS).alias("window_start_ms")).distinct()
    version = next(iter(tables.values())).log.version()
    flow.recompute_windows(tables, entries.unionByName(recorded), touched)
    return change_report(tables, version)


def recording_backfill_flow(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The six tables of the received lines, then closed up with what only the recordings hold; reports what changed."""
    out = out or scratch_folder(spark, "recording_backfill")
    entries = flow.decode_and_stage(spark, flow.telemetry_lines(spark, folder), f"{out}/staging")
    tables = flow.open_tables(spark, f"{out}/tables")
    flow.upsert_keyed(tables, entries, max(t.next_batch_id() for t in tables.values()))
    return add_recordings(spark, tables, entries, flight_recordings(spark, folder), scratch_folder(spark, "recordings"))


def compaction_report(spark: SparkSession, tables: dict[str, KeyedTable]) -> DataFrame:
    """Compacts the tables; one row per table with its rows and the rows in storage before and after."""
    before = {name: table.stored_count() for name, table in tables.items()}
    compact(list(tables.values()))
    rows = [(name, t.read().count(), before[name], t.stored_count()) for name, t in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint, stored_before bigint, stored_after bigint")
