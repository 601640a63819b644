"""The entry store, backfilling from recordings, compaction and change reports."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import BASE_MS, accel, attitude, desired, lines_df
from quadtrace.plans import ingest, tables, upkeep
from quadtrace.plans.common import entry_store
from quadtrace.plans.recordings import recorded_entries
from quadtrace.sources import decode
from quadtrace.sources.entry_store import EntryStore
from quadtrace.sources.tables import flight_recordings, telemetry_lines


def content(all_tables):
    return {name: sorted(map(str, t.read().collect())) for name, t in all_tables.items()}


def test_backfill_equals_a_full_rebuild(spark, odd_folder, tmp_path):
    out = str(tmp_path / "flow")
    report = {r.table_name: r for r in upkeep.recording_backfill_flow(spark, odd_folder, out).collect()}
    got = tables.open_tables(spark, f"{out}/tables")
    both = decode.decode_entries(telemetry_lines(spark, odd_folder)).unionByName(recorded_entries(flight_recordings(spark, odd_folder)))
    rebuilt = tables.open_tables(spark, str(tmp_path / "rebuilt"))
    tables.upsert_keyed(rebuilt, both, 0)
    assert content(got) == content(rebuilt)
    for name, t in got.items():
        r, before = report[name], t.read(1).count()
        assert r.rows == t.read().count() == before + r.added - r.removed, name
    assert sum(r.added for r in report.values()) > 0

    entries = decode.decode_entries(telemetry_lines(spark, odd_folder))
    again = upkeep.add_recordings(spark, got, entries, flight_recordings(spark, odd_folder), str(tmp_path / "again")).collect()
    assert all((r.added, r.changed, r.removed) == (0, 0, 0) for r in again)


def test_a_peak_that_no_longer_holds_is_removed(spark, tmp_path):
    """A hit among quiet samples stops being an outlier once a recording adds stronger ones."""
    quiet = [accel(BASE_MS + 100 * i, 0.0, 0.0, -9.8) for i in range(10)]
    level = attitude(BASE_MS, 0.0, 0.0, 0.0)
    lines = [*quiet, level, accel(BASE_MS + 1500, 0.0, 0.0, -30.0)]
    entries = decode.decode_entries(lines_df(spark, [("d", BASE_MS + 1600, x) for x in lines]))
    flow = tables.open_tables(spark, str(tmp_path / "tables"))
    tables.upsert_keyed(flow, entries, 0)
    assert [r.ts_ms for r in flow["peaks"].read().collect()] == [BASE_MS + 1500]
    body = "\n".join(json.dumps(json.loads(accel(BASE_MS + 1000 + 50 * i, 0.0, 0.0, -60.0))) for i in range(9))
    recording = spark.createDataFrame([(1, "d", "jsonl", "f.jsonl", body)], "recording_id long, drone_id string, layout string, file_name string, body string")
    recording = recording.withColumn("uploaded_at", F.timestamp_millis(F.lit(BASE_MS + 10_000)))
    report = {r.table_name: r for r in upkeep.add_recordings(spark, flow, entries, recording, str(tmp_path / "s")).collect()}
    assert flow["peaks"].read().isEmpty() and flow["groupedpeaks"].read().isEmpty()
    assert (report["peaks"].rows, report["peaks"].removed, report["actualattitude"].rows) == (0, 1, 1)


def test_a_window_reconciled_while_open_is_completed_by_the_stream(spark, tmp_path):
    lines = [desired(BASE_MS, 0.1, 0.1, 0.1, 0.5), attitude(BASE_MS + 90, 1.0, 1.0, 1.0), attitude(BASE_MS + 10, 2.0, 2.0, 2.0)]
    entries = decode.decode_entries(lines_df(spark, [("d", BASE_MS + 100, x) for x in lines]))
    flow = tables.open_tables(spark, str(tmp_path / "tables"))
    early = entries.where(f"ts_ms <> {BASE_MS + 10}")
    tables.recompute_windows(flow, early, spark.createDataFrame([("d", BASE_MS)], "drone_id string, window_start_ms long"))
    assert flow["desiredactualattitude"].read().first().a_roll == 1.0
    rows = tables.measures.measure_rows(entries, tables.FLOW_KINDS)
    tables.upsert_measure_rows(flow, rows, 0, writer="stream-x")
    assert flow["desiredactualattitude"].read().first().a_roll == 2.0
    assert flow["actualattitude"].read().count() == 2


def test_compaction_report_counts_storage(spark, small_folder, tmp_path):
    entries = decode.decode_entries(telemetry_lines(spark, small_folder))
    flow = tables.open_tables(spark, str(tmp_path / "tables"))
    for batch in range(2):
        tables.upsert_keyed(flow, entries, batch)
    before = content(flow)
    for r in upkeep.compaction_report(spark, flow).collect():
        assert r.stored_before >= 2 * r.rows and r.stored_after == r.rows == len(before[r.table_name])
    assert content(flow) == before
    assert all(r.stored_before == r.stored_after for r in upkeep.compaction_report(spark, flow).collect())


@pytest.fixture
def feed(spark, small_folder, tmp_path):
    """A feed that has received two of four files, with a name that needs escaping."""
    path = str(tmp_path / "my feed" / "telemetry_lines.parquet")
    parts = spark.read.parquet(f"{small_folder}/telemetry_lines.parquet").randomSplit([1.0] * 4, seed=1)
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(path)
    return str(tmp_path / "my feed"), path, parts


def test_each_file_is_decoded_once(spark, feed):
    folder, path, parts = feed
    store = entry_store(spark, folder)
    plain = EntryStore(spark, f"{folder}/other", path)
    assert not store.exists() and store.entries().isEmpty()
    assert store.refresh() == 2 and store.refresh() == 0
    for p in parts[2:]:
        p.coalesce(1).write.mode("append").parquet(path)
    expected = decode.decode_entries(spark.read.parquet(path))
    # Jobs see the new files before the store covers them.
    assert ingest.decode_entries(spark, folder).exceptAll(expected).isEmpty()
    assert ingest.decode_entries(spark, folder).count() == expected.count()
    assert store.refresh() == 2 and store.refresh() == 0
    got = store.entries()
    assert {r.run for r in got.select("run").distinct().collect()} == {1, 2}
    assert got.drop("run").exceptAll(expected).isEmpty() and got.count() == expected.count()
    assert sorted(store.rejects().collect()) == sorted(decode.rejects(decode.decode_lines(spark.read.parquet(path))).collect())
    assert plain.refresh() == 4


def test_a_refresh_that_stops_early_leaves_nothing(spark, feed, monkeypatch):
    folder, path, _ = feed
    store = entry_store(spark, folder)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(spark, "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        store.refresh()
    assert not store.exists()
    assert store.refresh() == 2
    assert store.entries().count() == decode.decode_entries(spark.read.parquet(path)).count()


def test_windows_are_picked_from_measures_not_whole_entries(spark, small_folder, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(tables, "upsert_measure_rows", lambda flow, rows, *a, **k: seen.append(rows))
    entries = decode.decode_entries(telemetry_lines(spark, small_folder))
    entries.write.parquet(str(tmp_path / "entries"))
    stored = spark.read.parquet(str(tmp_path / "entries"))
    tables.recompute_windows(tables.open_tables(spark, str(tmp_path / "tables")), stored, tables.off_time_windows(stored))
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Join LeftSemi") < plan.index("Generate inline")  # what stands lower runs first


def test_few_recordings_are_read_at_a_time(spark, tmp_path, monkeypatch):
    batches, write = [], upkeep.write_new_table

    def watched(df, path):
        batches.append(int(spark.conf.get(upkeep.READER_BATCH)))
        write(df, path)

    monkeypatch.setattr(upkeep, "write_new_table", watched)
    before = spark.conf.get(upkeep.READER_BATCH)
    # A recording made up for the test: one message and one broken line.
    body = accel(BASE_MS, 1.0, 2.0, 3.0) + "\n{"
    schema = "recording_id bigint, drone_id string, layout string, body string"
    recordings = spark.createDataFrame([(1, "d", "jsonl", body)], schema).withColumn("uploaded_at", F.timestamp_millis(F.lit(BASE_MS)))
    upkeep.add_recordings(spark, tables.open_tables(spark, str(tmp_path / "tables")), recorded_entries(recordings), recordings, str(tmp_path / "staging"))
    assert len(batches) == 2 and max(batches) <= 16
    assert spark.conf.get(upkeep.READER_BATCH) == before
    assert spark.read.parquet(str(tmp_path / "staging/recorded_entries")).count() == 1
    assert spark.read.parquet(str(tmp_path / "staging/recording_rejects")).count() == 1
