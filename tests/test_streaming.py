import pytest
from pyspark.sql import functions as F

from conftest import BASE_MS, accel, lines_df
from quadtrace.plans import bumps, ingest, tables, upkeep
from quadtrace.sources.decode import decode_entries, decode_lines, entries
from quadtrace.sources.tables import telemetry_lines
from quadtrace.streaming import jobs

SLICES = 4


def _land_in_order(spark, folder, landing):
    """Writes the table as files in receipt order, then a made-up far-future line that closes all windows."""
    lines = telemetry_lines(spark, folder)
    us = F.unix_micros("received_at")
    lo, hi = lines.agg(F.min(us), F.max(us)).first()
    sliced = lines.withColumn("_s", F.floor((us - F.lit(lo)) * F.lit(SLICES) / F.lit(hi - lo + 1)))
    parts = [sliced.where(F.col("_s") == i).drop("_s") for i in range(SLICES)]
    ts = hi // 1000 + 86_400_000
    flush = spark.range(1).select(
        F.lit("uav-flush").alias("drone_id"),
        F.timestamp_millis(F.lit(ts)).alias("received_at"),
        F.lit("test://flush").alias("source"),
        F.lit(accel(ts, 0.0, 0.0, -9.81)).alias("line"),
    )
    return parts + [flush]


def _run_twice(parts, landing, start):
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(landing)
    for q in start():
        q.awaitTermination()
    for p in parts[2:]:
        p.coalesce(1).write.mode("append").parquet(landing)
    for q in start():
        q.awaitTermination()
    for q in start():
        q.awaitTermination()


@pytest.fixture(scope="module")
def on_time_entries(spark, small_folder):
    return entries(decode_lines(tables.on_time_lines(telemetry_lines(spark, small_folder))))


@pytest.mark.parametrize("kind", ["naive", "outliers", "normalized"])
def test_detector_stream_equals_batch_over_on_time_lines(spark, small_folder, tmp_path, on_time_entries, kind):
    landing, events, ckpt = str(tmp_path / "landing"), str(tmp_path / "events"), str(tmp_path / "ckpt")
    parts = _land_in_order(spark, small_folder, landing)
    _run_twice(parts, landing, lambda: [jobs.start_detector(spark, landing, kind, events, ckpt, files_per_batch=1)])
    got = jobs.read_events(spark, events).where(F.col("drone_id") != "uav-flush").collect()
    batch = {"naive": bumps.naive, "outliers": bumps.outliers, "normalized": bumps.normalized}[kind](on_time_entries)
    expected = bumps.with_event_lines(batch.select("drone_id", "ts_ms", "axis_accel")).collect()
    assert sorted(got) == sorted(expected)
    assert len({(r.drone_id, r.ts_ms) for r in got}) == len(got)


def test_complete_flow_stream_equals_batch_over_on_time_lines(spark, small_folder, tmp_path):
    landing, out, ckpt, lines = (str(tmp_path / n) for n in ("landing", "tables", "ckpt", "sorted"))
    for part in _land_in_order(spark, small_folder, landing):
        part.coalesce(1).write.mode("append").parquet(landing)
        jobs.start_line_sorting(spark, landing, lines, f"{ckpt}/sorting", tables.FLOW_KINDS).awaitTermination()
        jobs.start_complete_flow(spark, lines, out, f"{ckpt}/flow").awaitTermination()
    streamed = tables.open_tables(spark, out)
    ref = str(tmp_path / "batch")
    tables.run_complete_flow(spark, tables.on_time_lines(telemetry_lines(spark, small_folder)), ref)
    batch = tables.open_tables(spark, f"{ref}/tables")
    for name in tables.TABLES:
        assert sorted(streamed[name].read().collect()) == sorted(batch[name].read().collect()), name
    assert sorted(jobs.sorted_rejects(spark, lines).collect()) == sorted(ingest.rejected_lines(spark, small_folder).collect())
    expected = ingest.late_line_quarantine(spark, small_folder)
    assert sorted(jobs.sorted_off_time(spark, lines).select(*expected.columns).collect()) == sorted(expected.collect())

    # Reconciling with the late lines and compacting gives the tables of all lines.
    tables.reconcile_late_lines(spark, decode_entries(telemetry_lines(spark, small_folder)), streamed)
    upkeep.compaction_report(spark, streamed)
    tables.run_complete_flow(spark, telemetry_lines(spark, small_folder), f"{ref}-all")
    for name, t in tables.open_tables(spark, f"{ref}-all/tables").items():
        assert sorted(streamed[name].read().collect()) == sorted(t.read().collect()), name


def test_text_feeds_give_every_line_once_with_its_drone(spark, tmp_path):
    """Feeds made up for the test, with all line ends and drone ids that look like numbers."""
    feeds, entries_path, rejects, ckpt = (str(tmp_path / n) for n in ("feeds", "entries", "rejects", "ckpt"))
    good = accel(BASE_MS, 1.0, 2.0, 3.0)
    texts = {"007": f"{good}\n{good}\r\nbad\r{good}\n", "1e5": f"\n{good[:20]}\r\n", "a b/ä": good}
    for i, (drone, text) in enumerate(texts.items()):
        df = spark.createDataFrame([(drone, text)], "drone_id string, value string")
        df.write.mode("append").partitionBy("drone_id").option("lineSep", "\n").text(feeds)
        if i != 1:
            for _ in range(2):
                jobs.start_text_feeds(spark, feeds, entries_path, rejects, ckpt).awaitTermination()
    got = jobs.read_batches(spark, entries_path)
    assert sorted(r.drone_id for r in got.collect()) == ["007"] * 3 + ["a b/ä"]
    assert got.drop("drone_id").distinct().count() == 1
    aside = sorted((r.drone_id, r.line, r.reason) for r in jobs.read_batches(spark, rejects).collect())
    assert aside == [("007", "", "blank"), ("007", "bad", "not_json"), ("1e5", "", "blank"), ("1e5", "", "blank"), ("1e5", good[:20], "not_json")]


def test_ingest_stream_writes_each_line_once(spark, small_folder, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    ent, rej = str(tmp_path / "entries"), str(tmp_path / "rejects")
    parts = _land_in_order(spark, small_folder, landing)
    _run_twice(parts, landing, lambda: [jobs.start_entries_ingest(spark, landing, ent, rej, ckpt, files_per_batch=1)])
    got = jobs.read_batches(spark, ent).where(F.col("drone_id") != "uav-flush")
    expected = decode_entries(telemetry_lines(spark, small_folder))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    lines = telemetry_lines(spark, small_folder).count()
    assert got.count() + jobs.read_batches(spark, rej).count() == lines


def test_quarantine_stream_equals_batch_quarantine(spark, small_folder, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    rej, late = str(tmp_path / "rejects"), str(tmp_path / "late")
    parts = _land_in_order(spark, small_folder, landing)
    _run_twice(parts, landing, lambda: [jobs.start_quarantine(spark, landing, rej, late, ckpt, files_per_batch=1)])
    got_rej = jobs.read_batches(spark, rej)
    exp_rej = ingest.rejected_lines(spark, small_folder)
    assert sorted(got_rej.collect()) == sorted(exp_rej.collect())
    got_late = jobs.read_batches(spark, late).where(F.col("drone_id") != "uav-flush")
    exp_late = ingest.late_line_quarantine(spark, small_folder)
    assert sorted(got_late.collect()) == sorted(exp_late.select(*got_late.columns).collect())


@pytest.fixture
def kept_frames(monkeypatch, spark):
    """The columns of every DataFrame that a job keeps in memory."""
    kept, frame = [], type(spark.range(0))

    def persist(self, *args, keep=frame.persist):
        kept.append(self.columns)
        return keep(self, *args)

    monkeypatch.setattr(frame, "persist", persist)
    return kept


def _made_up_lines(spark):
    """Lines made up for the test: two valid ones, of which one is late, and two broken ones."""
    good, late = accel(BASE_MS, 1.0, 2.0, 3.0), accel(BASE_MS - 60_000, 1.0, 2.0, 3.0)
    return lines_df(spark, [("a", BASE_MS, good), ("a", BASE_MS, late), ("b", BASE_MS, good[:30]), ("b", BASE_MS, " ")])


def test_ingest_keeps_no_decoded_lines_in_memory(spark, tmp_path, kept_frames):
    landing, ent, rej, ckpt = (str(tmp_path / n) for n in ("landing", "entries", "rejects", "ckpt"))
    _made_up_lines(spark).write.parquet(landing)
    jobs.start_entries_ingest(spark, landing, ent, rej, ckpt).awaitTermination()
    assert jobs.read_batches(spark, ent).count() == 2
    assert sorted(r.reason for r in jobs.read_batches(spark, rej).collect()) == ["blank", "not_json"]
    assert kept_frames == []


def test_text_feeds_keep_no_decoded_lines_in_memory(spark, tmp_path, kept_frames):
    feeds, ent, rej, ckpt = (str(tmp_path / n) for n in ("feeds", "entries", "rejects", "ckpt"))
    _made_up_lines(spark).select("drone_id", F.col("line").alias("value")).write.partitionBy("drone_id").text(feeds)
    jobs.start_text_feeds(spark, feeds, ent, rej, ckpt).awaitTermination()
    assert [r.drone_id for r in jobs.read_batches(spark, ent).collect()] == ["a", "a"]
    assert sorted(r.reason for r in jobs.read_batches(spark, rej).collect()) == ["blank", "not_json"]
    assert kept_frames == []


def test_quarantine_keeps_no_decoded_lines_in_memory(spark, tmp_path, kept_frames):
    landing, late, rej, ckpt = (str(tmp_path / n) for n in ("landing", "late", "rejects", "ckpt"))
    _made_up_lines(spark).write.parquet(landing)
    jobs.start_quarantine(spark, landing, rej, late, ckpt).awaitTermination()
    assert [(r.ts_ms, r.kind) for r in jobs.read_batches(spark, late).collect()] == [(BASE_MS - 60_000, "late")]
    assert sorted(r.reason for r in jobs.read_batches(spark, rej).collect()) == ["blank", "not_json"]
    assert kept_frames == []


def test_staging_keeps_no_decoded_lines_in_memory(spark, tmp_path, kept_frames):
    staged = tables.decode_and_stage(spark, _made_up_lines(spark), str(tmp_path))
    assert staged.count() == 2
    (run,) = tmp_path.iterdir()
    assert sorted(r.reason for r in spark.read.parquet(f"{run}/rejected_lines").collect()) == ["blank", "not_json"]
    assert kept_frames == []


def test_open_windows_are_kept_on_disk(spark, tmp_path):
    landing, events, ckpt = (str(tmp_path / n) for n in ("landing", "events", "ckpt"))
    _made_up_lines(spark).write.parquet(landing)
    query = jobs.start_detector(spark, landing, "naive", events, ckpt)
    query.awaitTermination()
    (state,) = query.recentProgress[0]["stateOperators"]
    assert any(metric.startswith("rocksdb") for metric in state["customMetrics"])
    assert all(spark.conf.get(key, None) is None for key in jobs.STATE_STORE)
