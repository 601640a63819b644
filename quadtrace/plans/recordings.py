"""Jobs over uploaded flight recordings: scan, after-flight bump review,
backfilling gaps of the live feed, and per-recording reconciliation.

Message identity is the drone plus the whole decoded content, as for live
lines, so a message carried by several uploads or also by the link counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadtrace.operators.messages import MESSAGE_KEY
from quadtrace.plans import bumps
from quadtrace.plans.ingest import valid_entries
from quadtrace.schemas import ENTRY_COLUMNS
from quadtrace.session import cut_lineage
from quadtrace.sources.existing import read_if_exists
from quadtrace.sources.recordings import recording_entries, scan_recordings
from quadtrace.sources.tables import flight_recordings


def scan_flight_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages of every recording, in all three layouts, with their position."""
    return recording_entries(flight_recordings(spark, folder))


def recorded_entries(recordings: DataFrame) -> DataFrame:
    """Recorded messages shaped as entries; the upload time plays the receipt time."""
    msgs = scan_recordings(recordings, ["uploaded_at"]).where(F.col("reason").isNull())
    return msgs.withColumnRenamed("uploaded_at", "received_at").select(*ENTRY_COLUMNS)


def recorded_flight_bumps(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship bump detection over uploaded recordings instead of the live feed."""
    e = recorded_entries(flight_recordings(spark, folder))
    return bumps.normalized(e).select("drone_id", "ts_ms", "axis_accel")


def backfill(live: DataFrame, recorded: DataFrame) -> DataFrame:
    """Distinct messages of live and recorded entries, with origin 'live' or 'recording'."""
    both = live.select(*MESSAGE_KEY, F.lit(True).alias("_live")).unionByName(
        recorded.select(*MESSAGE_KEY, F.lit(False).alias("_live"))
    )
    return both.groupBy(*MESSAGE_KEY).agg(
        F.when(F.max("_live"), F.lit("live")).otherwise(F.lit("recording")).alias("origin")
    )


def backfill_from_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """The live message set with messages only the recordings hold merged in."""
    return backfill(valid_entries(spark, folder), recording_entries(flight_recordings(spark, folder)))


def merge_backfill(spark: SparkSession, merged: DataFrame, path: str) -> int:
    """Adds the messages that the table at ``path`` lacks; returns the number of the latest addition.

    Each addition is a partition ``version=<n>``.  A message stored as 'recording' is
    added again when the link has delivered it since.  Re-running with the same
    inputs adds nothing.  :func:`read_backfill` reads the table.
    """
    stored = read_if_exists(spark, path)
    latest = -1
    if stored is not None:
        latest = int(stored.agg(F.max("version")).first()[0])
        known = stored.select(*MESSAGE_KEY, F.lit(None).cast("string").alias("origin"), F.col("origin").alias("_stored"))
        both = merged.withColumn("_stored", F.lit(None).cast("string")).unionByName(known)
        both = both.groupBy(*MESSAGE_KEY).agg(F.min("origin").alias("origin"), F.min("_stored").alias("_stored"))
        merged = both.where(F.col("_stored").isNull() | (F.col("origin") < F.col("_stored"))).drop("_stored")
        merged = cut_lineage(merged)
        if merged.isEmpty():
            return latest
    merged.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={latest + 1}")
    return latest + 1


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """The backfilled message table: every message once, 'live' if the link delivered it."""
    return spark.read.parquet(path).groupBy(*MESSAGE_KEY).agg(F.min("origin").alias("origin"))


def reconciliation(recordings: DataFrame, live: DataFrame) -> DataFrame:
    """Per recording: distinct messages, how many the link also delivered, time span."""
    rec = recording_entries(recordings).select("recording_id", *MESSAGE_KEY).dropDuplicates()
    live_keys = live.select(*MESSAGE_KEY).dropDuplicates().withColumn("_live", F.lit(1))
    j = rec.join(live_keys, MESSAGE_KEY, "left")
    per = j.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("recorded"),
        F.count("_live").alias("also_live"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )
    out = recordings.select("recording_id", "drone_id").join(per, "recording_id", "left")
    return out.select(
        "recording_id",
        "drone_id",
        F.coalesce("recorded", F.lit(0)).cast("bigint").alias("recorded"),
        F.coalesce("also_live", F.lit(0)).cast("bigint").alias("also_live"),
        (F.coalesce("recorded", F.lit(0)) - F.coalesce("also_live", F.lit(0))).cast("bigint").alias("only_recorded"),
        "first_ts_ms",
        "last_ts_ms",
    )


def recording_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each recording's messages the link delivered and how many only it holds."""
    return reconciliation(flight_recordings(spark, folder), valid_entries(spark, folder))
