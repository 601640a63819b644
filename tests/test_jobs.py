import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from conftest import BASE_MS, accel, field, lines_df, message
from quadtrace.plans import bumps, ingest, series, tables
from quadtrace.sources.decode import decode_entries
from quadtrace.sources.tables import flight_recordings


@pytest.fixture(scope="module")
def odd_entries(odd_folder):
    t = pq.read_table(f"{odd_folder}/telemetry_lines.parquet").to_pandas()
    return bf.entries(zip(t.drone_id, t.received_at, t.line)), t


def _keyed(rows, value):
    return {(r.drone_id, r.ts_ms): getattr(r, value) for r in rows}


def _same(got, expected, tol=1e-9):
    assert got.keys() == expected.keys()
    for k in expected:
        assert math.isclose(got[k], expected[k], rel_tol=tol, abs_tol=tol), k


def test_naive_matches_brute_force(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    acc = bf.acceleration(ents)
    got = bumps.naive_bump_events(spark, odd_folder).collect()
    _same(_keyed(got, "axis_accel"), {k: v[2] for k, v in acc.items() if -5 <= v[2] <= 5})
    for r in got:
        assert r.event == f"{r.drone_id} @ {bf.event_date(r.ts_ms)}:\tBUMP DETECTED:\t{r.axis_accel!r}"


def test_outliers_match_brute_force(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    z = {k: v[2] for k, v in bf.acceleration(ents).items()}
    got = bumps.outlier_bump_events(spark, odd_folder).collect()
    _same(_keyed(got, "axis_accel"), bf.strongest_per_bucket(bf.outliers(z, 2000, 5.0, 1.0)))
    fleet = bumps.fleet_scope_outlier_bumps(spark, odd_folder).collect()
    _same(_keyed(fleet, "axis_accel"), bf.outliers(z, 2000, 5.0, 1.0, scope="fleet"))


@pytest.mark.parametrize("tail", ["nearest", "first"])
def test_normalized_matches_brute_force(spark, odd_folder, odd_entries, tail):
    ents, _ = odd_entries
    if tail == "nearest":
        got = bumps.normalized_bump_events(spark, odd_folder).collect()
    else:
        got = bumps.first_fallback_normalized_bumps(spark, odd_folder).collect()
    _same(_keyed(got, "axis_accel"), bf.normalized(ents, tail=tail))


def test_peaks_match_brute_force(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    got = bumps.peaks_table(spark, odd_folder).collect()
    _same(_keyed(got, "axis_accel"), bf.normalized(ents, window_ms=2000, bucket=False))


def test_attitude_table_matches_brute_force(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    got = {(r.drone_id, r.ts_ms): (r.roll, r.pitch, r.yaw) for r in series.actual_attitude_table(spark, odd_folder).collect()}
    assert got == bf.attitude(ents)


def test_complete_flow_equals_the_single_tables_and_is_idempotent(spark, small_folder, tmp_path):
    out = str(tmp_path / "flow")
    first = {r.table_name: r.rows for r in tables.complete_flow(spark, small_folder, out).collect()}
    again = {r.table_name: r.rows for r in tables.complete_flow(spark, small_folder, out).collect()}
    assert first == again
    single = {
        "peaks": bumps.peaks_table(spark, small_folder).count(),
        "groupedpeaks": bumps.grouped_peaks_table(spark, small_folder).count(),
        "desiredattitude": series.desired_attitude_table(spark, small_folder).count(),
        "actualattitude": series.actual_attitude_table(spark, small_folder).count(),
        "desiredactualattitude": series.desired_actual_attitude_table(spark, small_folder).count(),
        "power": series.power_table(spark, small_folder).count(),
    }
    assert first == single
    grouped = tables.open_tables(spark, f"{out}/tables")["groupedpeaks"].read()
    expected = bumps.grouped_peaks_table(spark, small_folder)
    assert sorted(grouped.collect()) == sorted(expected.collect())


def test_reconcile_reaches_the_batch_result(spark, odd_folder, tmp_path):
    out = str(tmp_path / "reconcile")
    counts = {r.table_name: r.rows for r in tables.late_data_reconcile(spark, odd_folder, out).collect()}
    full = {r.table_name: r.rows for r in tables.complete_flow(spark, odd_folder, str(tmp_path / "full")).collect()}
    assert counts == full
    rec = tables.open_tables(spark, f"{out}/tables")
    ref = tables.open_tables(spark, str(tmp_path / "full" / "tables"))
    for name in tables.TABLES:
        assert sorted(rec[name].read().collect()) == sorted(ref[name].read().collect()), name


def test_attitude_store_upsert(spark, small_folder):
    merged = tables.attitude_store_upsert(spark, small_folder)
    new = {(r.drone_id, r.ts_ms): (r.pitch, r.roll, r.yaw) for r in series.actual_attitude_table(spark, small_folder).collect()}
    store = spark.read.parquet(f"{small_folder}/attitude_store.parquet").dropDuplicates(["drone_id", "event_time"]).collect()
    rows = merged.collect()
    assert len({(r.drone_id, r.event_time) for r in rows}) == len(rows)
    assert len(rows) == len(new.keys() | {(r.drone_id, r.event_time) for r in store})
    for r in rows:
        key = (r.drone_id, r.event_time)
        assert r.updated == (key in new)
        if r.updated:
            assert (r.pitch, r.roll, r.yaw) == new[key] and r.written_at is None


def test_feed_health_matches_brute_force(spark, odd_folder, odd_entries):
    _, t = odd_entries
    rows = []
    for drone, rec, line in zip(t.drone_id, t.received_at, t.line):
        reason, msg = bf.decode(line)
        if reason is None:
            rec_ms = rec.value // 1_000_000
            rows.append((drone, rec.value // 1000, rec_ms - msg[0], msg[0]))
    late = {r.drone_id: r for r in ingest.late_arrivals(spark, odd_folder).collect()}
    per = defaultdict(list)
    for d, rec_us, lateness, ts in rows:
        per[d].append((rec_us, lateness, ts))
    for d, items in per.items():
        assert late[d].rows == len(items)
        assert late[d].late_rows == sum(1 for _, x, _ in items if x > 2000)
        assert late[d].early_rows == sum(1 for _, x, _ in items if x < -2000)
        assert late[d].max_lateness_ms == max(x for _, x, _ in items)
    ooo = {r.drone_id: r for r in ingest.out_of_order_arrivals(spark, odd_folder).collect()}
    for d, items in per.items():
        count, worst = 0, 0
        for rec_us, _, ts in items:
            earlier = [t2 for r2, _, t2 in items if r2 < rec_us]
            if earlier and ts < max(earlier):
                count += 1
                worst = max(worst, max(earlier) - ts)
        assert (ooo[d].out_of_order, ooo[d].max_regression_ms) == (count, worst), d
    q = {r.drone_id: r for r in ingest.link_latency_quantiles(spark, odd_folder).collect()}
    for d, items in per.items():
        lat = sorted(x for _, x, _ in items)
        n = len(lat)
        for value, p in [(q[d].p50_ms, 0.5), (q[d].p95_ms, 0.95), (q[d].p99_ms, 0.99)]:
            ranks = [i + 1 for i, x in enumerate(lat) if x == value]
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_quality_gate_counts(spark, odd_folder, odd_entries):
    _, t = odd_entries
    gate = ingest.ingest_quality_gate(spark, odd_folder).first()
    reasons = [bf.decode(line)[0] for line in t.line]
    assert gate.lines == len(t)
    assert gate.valid_lines == sum(r is None for r in reasons)
    assert gate.rejected_lines == gate.lines - gate.valid_lines
    assert gate.passed == (gate.rejected_lines == 0)
    assert gate.distinct_messages == ingest.distinct_messages(spark, odd_folder).count()
    assert gate.drones == t.drone_id.nunique()


def test_catalog_deviations(spark):
    catalog = spark.createDataFrame(
        [
            ("AccelSensor", "00000001", "x", "float32", "m/s^2", 1, None),
            ("AccelSensor", "00000001", "y", "float32", "m/s^2", 1, None),
            ("SystemAlarms", "00000002", "Alarm", "enum", "", 2, ["OK", "Warning"]),
        ],
        "entry_name string, object_id string, field_name string, field_type string, unit string, n_values int, enum_options array<string>",
    )
    lines = [
        message("AccelSensor", [field("x", "m/s^2", 1.0), field("y", "m/s^2", 2.0)], BASE_MS, msg_id="00000001"),
        message("AccelSensor", [field("x", "m/s²", 1.0), field("x", "m/s^2", "n/a", 2)], BASE_MS + 1, msg_id="FFFFFFFF"),
        message("SystemAlarms", [field("Alarm", "", "OK", "Bad", ftype="enum")], BASE_MS + 2, msg_id="00000002"),
        message("Unknown", [], BASE_MS + 3),
    ]
    valid = decode_entries(lines_df(spark, [("d", BASE_MS + i, l) for i, l in enumerate(lines)]))
    got = sorted((r.ts_ms - BASE_MS, r.problem, r.detail) for r in ingest.catalog_deviations(valid, catalog).collect())
    assert got == [
        (1, "missing_field", "y"),
        (1, "not_numeric", "x"),
        (1, "repeated_field", "x"),
        (1, "unknown_field", "x"),
        (1, "value_count", "x"),
        (1, "wrong_id", None),
        (2, "bad_enum", "Alarm"),
        (3, "unknown_type", None),
    ]


def test_field_profile_counts(spark):
    lines = [
        message("A", [field("x", "u", 1.0, "t", True), field("x", "u", 3), field("y", "")], BASE_MS),
        message("A", [field("x", "u", -2.0)], BASE_MS + 1),
    ]
    valid = decode_entries(lines_df(spark, [("d", BASE_MS + i, l) for i, l in enumerate(lines)]))
    got = {(r.field_name, r.unit): r for r in ingest.field_profile_of(valid).collect()}
    x = got[("x", "u")]
    assert (x.messages, x.numeric_values, x.text_values, x.other_values, x.empty_fields, x.min_value, x.max_value) == (2, 3, 1, 1, 0, -2.0, 3.0)
    y = got[("y", "")]
    assert (y.messages, y.empty_fields, y.min_value) == (1, 1, None)


def test_strongest_bumps_ranking(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    expected = sorted(bf.normalized(ents).items(), key=lambda kv: (-abs(kv[1]), kv[0][1], kv[0][0]))[:100]
    got = bumps.strongest_bumps(spark, odd_folder).orderBy("rank").collect()
    assert [(r.drone_id, r.ts_ms) for r in got] == [k for k, _ in expected]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_quantiles_are_within_the_rank_error(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    per = defaultdict(list)
    for (d, _), v in bf.acceleration(ents).items():
        per[d].append(v[2])
    for r in series.vertical_accel_quantiles(spark, odd_folder).collect():
        zs = sorted(per[r.drone_id])
        n = len(zs)
        assert r.n == n
        for value, p in [(r.p01, 0.01), (r.p50, 0.5), (r.p99, 0.99)]:
            ranks = [i + 1 for i, z in enumerate(zs) if z == value]
            assert any(abs(k - p * n) <= 0.005 * n + 1 for k in ranks)


def test_plans_stay_in_the_jvm(spark, small_folder):
    for job in (bumps.normalized_bump_events, tables.attitude_store_upsert, series.earth_frame_acceleration, ingest.field_profile):
        plan = job(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_flagship_decodes_each_line_once(spark, small_folder):
    plan = bumps.normalized(
        decode_entries(lines_df(spark, [("d", BASE_MS, accel(BASE_MS, 0, 0, -9.8))]))
    )._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1


def test_other_series_match_brute_force(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    des = {k: max(v)[1] for k, v in bf.desired(ents).items()}
    got = {(r.drone_id, r.ts_ms): (r.roll, r.pitch, r.yaw) for r in series.desired_attitude_table(spark, odd_folder).collect()}
    assert got == {k: v[:3] for k, v in des.items()}
    thrust = {k: max((rec, t) for rec, *_, t in [(x[0][0], *x[1]) for x in v])[1] for k, v in bf.desired(ents).items()}
    got = {(r.drone_id, r.ts_ms): r.thrust for r in series.desired_thrust_series(spark, odd_folder).collect()}
    assert got == thrust
    got = {(r.drone_id, r.ts_ms): (r.instant_voltage, r.instant_current, r.average_current, r.peak_current, r.consumed_energy)
           for r in series.power_table(spark, odd_folder).collect()}
    assert got == bf.battery(ents)
    baro = bf.named(ents, "BaroSensor", [("Altitude", "m"), ("Temperature", "C"), ("Pressure", "kPa")])
    got = {(r.drone_id, r.ts_ms): (r.altitude_m, r.temperature_c, r.pressure_kpa) for r in series.barometer_series(spark, odd_folder).collect()}
    assert got == baro
    gyro = bf.named(ents, "GyroState", [("x", "deg/s"), ("y", "deg/s"), ("z", "deg/s")])
    got = {(r.drone_id, r.ts_ms): (r.roll_rate, r.pitch_rate, r.yaw_rate) for r in series.angular_velocity_series(spark, odd_folder).collect()}
    assert got == gyro
    combined = {(r.drone_id, r.ts_ms): r for r in series.combined_state(spark, odd_folder).collect()}
    att, acc = bf.attitude(ents), bf.acceleration(ents)
    assert combined.keys() == att.keys() | gyro.keys() | acc.keys()
    for k, r in combined.items():
        assert (tuple(r.attitude) if r.attitude else None) == att.get(k)
        assert (tuple(r.acceleration) if r.acceleration else None) == acc.get(k)
        assert (tuple(r.angular_vel)[::-1] if r.angular_vel else None) == gyro.get(k)


def test_range_rejects_and_pairs_match_brute_force(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    expected = set()
    for (drone, ts), items in bf.desired(ents, in_range=False).items():
        for _, (r, p, y, _t) in items:
            if max(abs(r), abs(p), abs(y)) > 180:
                expected.add((drone, ts, "ActuatorDesired", r, p, y))
    for drone, rec, (ts, name, _i, _n, _s, fields) in ents:
        if name == "AttitudeState":
            deg = [f for f in fields if f[2] == "degrees" and f[3]]
            if {f[0] for f in deg} == {"Roll", "Pitch", "Yaw"}:
                rpy = tuple(bf._first(bf._last_named(deg, n)) for n in ["Roll", "Pitch", "Yaw"])
                if all(v is not None for v in rpy) and max(abs(v) for v in rpy) > 180:
                    expected.add((drone, ts, "AttitudeState", *rpy))
    got = {tuple(r) for r in series.attitude_range_rejects(spark, odd_folder).collect()}
    assert got == expected
    des = {k: max(v)[1] for k, v in bf.desired(ents).items()}
    pairs = bf.nearest({k: v for k, v in des.items()}, bf.attitude(ents), 250)
    got = {(r.drone_id, r.ts_ms): (r.a_roll, r.a_pitch, r.a_yaw) for r in series.desired_actual_attitude_table(spark, odd_folder).collect()}
    assert got == {k: rpy for k, (_, rpy) in pairs.items()}


def test_flight_sessions_match_brute_force(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    msgs = {(d, m) for d, _, m in ents}
    per = defaultdict(list)
    for d, m in msgs:
        per[d].append(m[0])
    expected = set()
    for d, ts in per.items():
        ts.sort()
        start, count, flight, prev = ts[0], 0, 1, None
        for t in ts:
            if prev is not None and t - prev > 30_000:
                expected.add((d, flight, start, prev, count))
                flight, start, count = flight + 1, t, 0
            count += 1
            prev = t
        expected.add((d, flight, start, prev, count))
    got = {tuple(r) for r in ingest.flight_sessions(spark, odd_folder).collect()}
    assert got == expected


def test_running_count_across_chunks(spark):
    from quadtrace.operators import derive

    rows = [("a", t, t % 7 == 0) for t in range(0, 5000, 13)] + [("b", t, t % 5 == 0) for t in range(0, 3000, 11)]
    df = spark.createDataFrame(rows, "drone_id string, ts_ms bigint, f boolean")
    got = {(r.drone_id, r.ts_ms): r.c for r in derive.running_count(df, "f", "c", chunk_ms=300).collect()}
    for d in "ab":
        total = 0
        for dd, t, f in rows:
            if dd == d:
                total += f
                assert got[(d, t)] == total


def test_bump_clusters_match_brute_force(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    per = defaultdict(list)
    for (d, ts), a in bf.normalized(ents).items():
        per[d].append((ts, a))
    expected = set()
    for d, items in per.items():
        items.sort()
        groups, cur = [], [items[0]]
        for prev, nxt in zip(items, items[1:]):
            if nxt[0] - prev[0] > 10_000:
                groups.append(cur)
                cur = []
            cur.append(nxt)
        groups.append(cur)
        for i, g in enumerate(groups, 1):
            best = max(g, key=lambda x: (abs(x[1]), -x[0]))
            expected.add((d, i, g[0][0], g[-1][0], len(g), best[1], best[0]))
    got = {tuple(r) for r in bumps.bump_clusters(spark, odd_folder).collect()}
    assert got == expected


def test_histories_bounds_and_window_stats(spark, odd_folder, odd_entries):
    from quadtrace.operators import align

    ents, _ = odd_entries
    att = bf.attitude(ents)
    hist = series.attitude_history(spark, odd_folder)
    rows = hist.collect()
    expected = defaultdict(list)
    for (d, ts), rpy in att.items():
        expected[(d, ts - ts % 2000)].append((ts, *rpy))
    assert {(r.drone_id, r.window_start_ms): [tuple(h) for h in r.history] for r in rows} == {k: sorted(v) for k, v in expected.items()}
    bounds = {tuple(r) for r in series.attitude_window_bounds(spark, odd_folder).collect()}
    assert bounds == {(d, w, len(v), min(v)[0], max(v)[0]) for (d, w), v in expected.items()}
    assert {tuple(r) for r in align.history_bounds(hist).collect()} == bounds
    stats = {(r.drone_id, r.window_start_ms): r for r in series.vertical_accel_window_stats(spark, odd_folder).collect()}
    per = defaultdict(list)
    for (d, ts), v in bf.acceleration(ents).items():
        per[(d, ts - ts % 2000)].append(v[2])
    assert stats.keys() == per.keys()
    for k, zs in per.items():
        r = stats[k]
        assert r.n == len(zs) and r.min_z == min(zs) and r.max_z == max(zs)
        assert math.isclose(r.mean_z, sum(zs) / len(zs), rel_tol=1e-12)
        assert (r.stddev_z is None) if len(zs) == 1 else math.isclose(r.stddev_z, bf.statistics.stdev(zs), rel_tol=1e-9)


def test_message_rates_and_tracking_error(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    msgs = {(d, m) for d, _, m in ents}
    per = defaultdict(list)
    for d, m in msgs:
        per[(d, m[1], m[0] - m[0] % 60_000)].append(m[0])
    got = {(r.drone_id, r.name, r.minute_start_ms): (r.messages, r.first_ts_ms, r.last_ts_ms) for r in ingest.message_rates(spark, odd_folder).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in per.items()}
    des = {k: max(v)[1] for k, v in bf.desired(ents).items()}
    pairs = bf.nearest(des, bf.attitude(ents), 250)
    acc = defaultdict(list)
    for (d, ts), (_, (ar, ap, ay)) in pairs.items():
        dr, dp, dy, _t = des[(d, ts)]
        e = (dy - ay + 180.0) % 360.0 - 180.0
        acc[(d, ts - ts % 60_000)].append((abs(dr - ar), abs(dp - ap), abs(e)))
    got = {(r.drone_id, r.minute_start_ms): r for r in series.attitude_tracking_error(spark, odd_folder).collect()}
    assert got.keys() == acc.keys()
    for k, items in acc.items():
        r = got[k]
        assert r.pairs == len(items)
        for value, i in [(r.mae_roll, 0), (r.mae_pitch, 1), (r.mae_yaw, 2)]:
            assert math.isclose(value, sum(x[i] for x in items) / len(items), rel_tol=1e-9, abs_tol=1e-12)


def test_document_export_round_trips(spark, small_folder):
    import json

    peaks = bumps.peaks_table(spark, small_folder).collect()
    docs = bumps.document_export(spark, small_folder).collect()
    seen = set()
    for r in docs:
        doc = json.loads(r.document)
        assert list(doc) == ["drone_id", "window_start_ms", "peaks"]
        assert (doc["drone_id"], doc["window_start_ms"]) == (r.drone_id, r.window_start_ms)
        assert [p["ts_ms"] for p in doc["peaks"]] == sorted(p["ts_ms"] for p in doc["peaks"]) and len(doc["peaks"]) == r.peaks
        assert " " not in r.document
        for p in doc["peaks"]:
            seen.add((doc["drone_id"], p["ts_ms"], p["axis_accel"]))
    assert seen == {(p.drone_id, p.ts_ms, p.axis_accel) for p in peaks}


def test_every_job_sees_lines_that_arrive_after_a_decoded_copy_was_written(spark, small_folder, tmp_path):
    from quadtrace.plans import ingest, run

    folder = str(tmp_path / "feed")
    lines = spark.read.parquet(f"{small_folder}/telemetry_lines.parquet").limit(20)
    lines.write.parquet(f"{folder}/telemetry_lines.parquet")
    run.run(spark, "decode_entries", folder, f"{folder}/entries.parquet")
    before = ingest.distinct_messages(spark, folder).count()
    new = lines_df(spark, [("new-drone", BASE_MS, accel(BASE_MS, 0, 0, -9.8))]).select(*lines.columns)
    new.write.mode("append").parquet(f"{folder}/telemetry_lines.parquet")
    assert ingest.distinct_messages(spark, folder).count() == before + 1
    assert series.raw_acceleration_table(spark, folder).where("drone_id = 'new-drone'").count() == 1


def test_later_original_time_wins_also_when_it_arrives_first(spark, tmp_path):
    schema = "drone_id string, event_time bigint, axis_accel double, source_ts_ms bigint"
    path = str(tmp_path / "grouped")
    for source in (2100, 1900):
        tables.upsert_grouped_peaks(spark.createDataFrame([("d", 1500, float(source), source)], schema), path)
    rows = tables.open_table(spark, "groupedpeaks", path).read().collect()
    assert [(r.event_time, r.source_ts_ms) for r in rows] == [(1500, 2100)]


def test_attitude_store_is_upserted_in_place_and_backfill_adds_nothing_twice(spark, small_folder, tmp_path):
    from quadtrace.plans import recordings, run
    from quadtrace.sinks import files

    store, messages = str(tmp_path / "store"), str(tmp_path / "messages")
    for _ in range(2):
        run.run(spark, "attitude_store_upsert", small_folder, store)
        run.run(spark, "backfill_from_recordings", small_folder, messages)
    expected = tables.attitude_store_upsert(spark, small_folder)
    written = files.keyed_table_for(expected, store, ["drone_id", "event_time"]).read()
    assert sorted(map(str, written.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
    assert [r.version for r in spark.read.parquet(messages).select("version").distinct().collect()] == [0]
    assert recordings.read_backfill(spark, messages).count() == recordings.backfill_from_recordings(spark, small_folder).count()


def test_runner_writes_keyed_results_idempotently(spark, small_folder, tmp_path, capsys):
    from quadtrace.plans import run
    from quadtrace.sinks import files

    out = str(tmp_path / "naive")
    run.run(spark, "naive_bump_events", small_folder, out)
    run.run(spark, "naive_bump_events", small_folder, out)
    printed = [line for line in capsys.readouterr().out.splitlines() if "BUMP DETECTED" in line]
    expected = bumps.naive_bump_events(spark, small_folder)
    table = files.keyed_table_for(expected, out, ["drone_id", "ts_ms"]).read()
    assert sorted(table.collect()) == sorted(expected.collect())
    assert len(printed) == 2 * expected.count()


def test_two_frame_alignment_agrees_with_the_one_pass_job(spark, small_folder):
    from quadtrace.operators import align, extract
    from quadtrace.plans.common import received_entries

    e = received_entries(spark, small_folder, ["AccelSensor", "AttitudeState", "ActuatorDesired"])
    two = align.earth_frame(extract.acceleration(e), extract.attitude(e), 5000)
    one = series.earth_frame_acceleration(spark, small_folder)
    a = {(r.drone_id, r.ts_ms): (r.attitude_ts_ms, r.z) for r in two.collect()}
    b = {(r.drone_id, r.ts_ms): (r.attitude_ts_ms, r.z) for r in one.collect()}
    assert a == b
    pairs = align.desired_vs_actual(extract.desired_attitude(e), extract.attitude(e), 250)
    assert sorted(pairs.collect()) == sorted(series.desired_actual_attitude_table(spark, small_folder).collect())


def test_commands_and_summaries_match_brute_force(spark, odd_folder, odd_entries):
    ents, _ = odd_entries
    got = {(r.drone_id, r.ts_ms): (r.roll_cmd, r.pitch_cmd, r.yaw_cmd) for r in series.command_fraction_attitude(spark, odd_folder).collect()}
    expected = bf.attitude(ents)
    assert got.keys() == expected.keys()
    for k, angles in expected.items():
        assert all(math.isclose(c, a * -2 / 180, rel_tol=1e-12, abs_tol=1e-15) for c, a in zip(got[k], angles))
    per = defaultdict(list)
    for (d, ts), z in bf.normalized(ents).items():
        per[d].append((ts, z))
    rows = {r.drone_id: r for r in bumps.bump_summary_per_drone(spark, odd_folder).collect()}
    assert rows.keys() == per.keys()
    for d, hits in per.items():
        ts, z = max(hits, key=lambda h: (abs(h[1]), -h[0]))
        r = rows[d]
        assert (r.bumps, r.strongest_ts_ms, r.first_ts_ms, r.last_ts_ms) == (len(hits), ts, min(hits)[0], max(hits)[0])
        assert math.isclose(r.strongest_axis_accel, z, rel_tol=1e-9)


def test_recordings_match_brute_force(spark, odd_folder, odd_entries):
    from quadtrace.plans import recordings

    ents, _ = odd_entries
    live = {(d, m) for d, _, m in ents}
    t = pq.read_table(f"{odd_folder}/flight_recordings.parquet").to_pandas()
    recorded = []
    for r in t[t.layout == "jsonl"].itertuples():
        recorded += [(r.recording_id, *e) for e in bf.entries((r.drone_id, r.uploaded_at, line) for line in r.body.split("\n"))]
    per = defaultdict(set)
    for i, d, _, m in recorded:
        per[i].add((d, m))
    rows = {r.recording_id: r for r in recordings.recording_reconciliation(spark, odd_folder).collect()}
    assert rows.keys() == set(t.recording_id.tolist())
    for i in t[t.layout == "jsonl"].recording_id:
        both = per[i] & live
        assert (rows[i].recorded, rows[i].also_live, rows[i].only_recorded) == (len(per[i]), len(both), len(per[i]) - len(both))
    plain = flight_recordings(spark, odd_folder).where("layout = 'jsonl'")
    found = bumps.normalized(recordings.recorded_entries(plain)).collect()
    _same(_keyed(found, "axis_accel"), bf.normalized([e[1:] for e in recorded]))
