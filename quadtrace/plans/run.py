"""Command-line runner: compute a job over a table folder and write its result.

    python -m quadtrace.plans.run normalized_bump_events /data/telemetry /out/bumps

Keyed results are upserted into a keyed table at the output path (re-running
overwrites equal keys); other results are written as a new table, the
document export as one JSON document per line.  Event jobs also print their
event lines and set aside the invalid lines, with the reason, in a new table
under ``<output>-rejected``.  Jobs that manage their own tables (the complete
flow, reconciliation, recordings and compaction) write under the output path;
``refresh_entries`` keeps the folder's store of decoded lines current.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from quadtrace.plans import bumps, flights, ingest, recordings, reviews, series, tables, upkeep
from quadtrace.plans.common import entry_store
from quadtrace.session import build_session
from quadtrace.sinks import files

DRONE_TS = ["drone_id", "ts_ms"]

# job name -> (function of (spark, folder), key of the keyed table or None)
JOBS = {
    "decode_entries": (ingest.decode_entries, None),
    "rejected_lines": (ingest.rejected_lines, None),
    "distinct_messages": (ingest.distinct_messages, None),
    "validate_against_catalog": (ingest.validate_against_catalog, None),
    "field_profile": (ingest.field_profile, None),
    "late_arrivals": (ingest.late_arrivals, None),
    "out_of_order_arrivals": (ingest.out_of_order_arrivals, None),
    "message_rates": (ingest.message_rates, None),
    "link_latency_quantiles": (ingest.link_latency_quantiles, None),
    "late_line_quarantine": (ingest.late_line_quarantine, None),
    "ingest_quality_gate": (ingest.ingest_quality_gate, None),
    "flight_sessions": (ingest.flight_sessions, ["drone_id", "flight"]),
    "naive_bump_events": (bumps.naive_bump_events, DRONE_TS),
    "outlier_bump_events": (bumps.outlier_bump_events, DRONE_TS),
    "normalized_bump_events": (bumps.normalized_bump_events, DRONE_TS),
    "fleet_scope_outlier_bumps": (bumps.fleet_scope_outlier_bumps, DRONE_TS),
    "first_fallback_normalized_bumps": (bumps.first_fallback_normalized_bumps, DRONE_TS),
    "strongest_bumps": (bumps.strongest_bumps, None),
    "bump_summary_per_drone": (bumps.bump_summary_per_drone, None),
    "bump_clusters": (bumps.bump_clusters, ["drone_id", "incident"]),
    "peaks_table": (bumps.peaks_table, DRONE_TS),
    "grouped_peaks_table": (bumps.grouped_peaks_table, ["drone_id", "event_time"]),
    "document_export": (bumps.document_export, None),
    "raw_acceleration_table": (series.raw_acceleration_table, DRONE_TS),
    "accel_state_series": (series.accel_state_series, DRONE_TS),
    "actual_attitude_table": (series.actual_attitude_table, DRONE_TS),
    "desired_attitude_table": (series.desired_attitude_table, DRONE_TS),
    "desired_thrust_series": (series.desired_thrust_series, DRONE_TS),
    "power_table": (series.power_table, DRONE_TS),
    "barometer_series": (series.barometer_series, DRONE_TS),
    "angular_velocity_series": (series.angular_velocity_series, DRONE_TS),
    "attitude_range_rejects": (series.attitude_range_rejects, None),
    "combined_state": (series.combined_state, DRONE_TS),
    "command_fraction_attitude": (series.command_fraction_attitude, DRONE_TS),
    "attitude_history": (series.attitude_history, ["drone_id", "window_start_ms"]),
    "attitude_window_bounds": (series.attitude_window_bounds, ["drone_id", "window_start_ms"]),
    "vertical_accel_window_stats": (series.vertical_accel_window_stats, ["drone_id", "window_start_ms"]),
    "vertical_accel_quantiles": (series.vertical_accel_quantiles, ["drone_id"]),
    "earth_frame_acceleration": (series.earth_frame_acceleration, DRONE_TS),
    "desired_actual_attitude_table": (series.desired_actual_attitude_table, DRONE_TS),
    "attitude_tracking_error": (series.attitude_tracking_error, ["drone_id", "minute_start_ms"]),
    "vertical_jerk": (series.vertical_jerk, DRONE_TS),
    "attitude_rates": (series.attitude_rates, DRONE_TS),
    "battery_drain_rate": (series.battery_drain_rate, DRONE_TS),
    "attitude_store_upsert": (tables.attitude_store_upsert, ["drone_id", "event_time"]),
    "scan_flight_recordings": (recordings.scan_flight_recordings, None),
    "recorded_flight_bumps": (recordings.recorded_flight_bumps, DRONE_TS),
    "backfill_from_recordings": (recordings.backfill_from_recordings, None),
    "bump_context": (flights.bump_context, DRONE_TS),
    "flight_report": (flights.flight_report, ["drone_id", "start_ms"]),
    "alarm_episodes": (flights.alarm_episodes, ["drone_id", "subsystem", "start_ms"]),
    "fleet_bump_timeline": (reviews.fleet_bump_timeline, ["bucket_start_ms"]),
    "detector_comparison": (reviews.detector_comparison, ["drone_id", "bucket_start_ms"]),
    "detector_tuning": (reviews.detector_tuning, ["window_ms", "threshold", "n_stdev"]),
    "outage_recovery": (reviews.outage_recovery, ["drone_id", "start_ms"]),
    "signal_rollup": (reviews.signal_rollup, reviews.SIGNAL_KEY),
    "recording_reconciliation": (recordings.recording_reconciliation, ["recording_id"]),
}

def compact_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Compacts the six keyed tables below ``out``, where the complete flow wrote them."""
    return upkeep.compaction_report(spark, tables.open_tables(spark, f"{out}/tables"))


SELF_WRITING = {
    "complete_flow": tables.complete_flow,
    "late_data_reconcile": tables.late_data_reconcile,
    "recording_backfill_flow": upkeep.recording_backfill_flow,
    "compact_tables": compact_tables,
}


def run(spark: SparkSession, job: str, folder: str, out: str) -> None:
    if job == "refresh_entries":
        print(f"{entry_store(spark, folder).refresh()} new files decoded")
        return
    if job in SELF_WRITING:
        SELF_WRITING[job](spark, folder, out).show(truncate=False)
        return
    fn, key = JOBS[job]
    result = fn(spark, folder)
    if job == "document_export":
        files.write_documents(result, out)
    elif job == "backfill_from_recordings":
        recordings.merge_backfill(spark, result, out)
    elif job == "grouped_peaks_table":
        tables.upsert_grouped_peaks(result, out)
    elif key is None:
        files.write_new_table(result, out)
    else:
        files.upsert_keyed(result, out, key)
    if job.endswith("_events"):
        files.write_new_table(ingest.rejected_lines(spark, folder), f"{out.rstrip('/')}-rejected/run-{uuid.uuid4().hex}")
        written = files.keyed_table_for(result, out, key).read()
        bumps.print_events(written.orderBy("drone_id", "ts_ms"))


def main() -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted([*JOBS, *SELF_WRITING, "refresh_entries"]))
    p.add_argument("folder", help="folder with the input tables (<name>.parquet)")
    p.add_argument("out", nargs="?", default="", help="output path (refresh_entries needs none)")
    p.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    a = p.parse_args()
    spark = build_session(a.master) if a.master else SparkSession.builder.getOrCreate()
    run(spark, a.job, a.folder, a.out)


if __name__ == "__main__":
    main()
