import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import BASE_MS, accel, attitude, desired, field, lines_df, message
from quadtrace.functions.geometry import rotate_euler_degrees
from quadtrace.operators import align, derive, detect, extract
from quadtrace.plans import bumps, tables
from quadtrace.sinks.keyed import KeyedTable, compact
from quadtrace.sources.decode import decode_entries


def entries_of(spark, lines):
    return decode_entries(lines_df(spark, [("d1", BASE_MS + i, l) for i, l in enumerate(lines)]))


def test_acceleration_rules(spark):
    t = BASE_MS
    lines = [
        message("AccelSensor", [field("z", "m/s^2", -9.75), field("x", "m/s^2", 0.25), field("y", "m/s^2", 0)], t),
        message("AccelSensor", [field("x", "m/s^2", 1), field("y", "m/s^2", 2)], t + 1),
        message("AccelSensor", [field("x", "m/s^2", 1), field("y", "m/s^2", 2), field("z", "m/s^2", 3), field("w", "m/s^2", 4)], t + 2),
        message("AccelSensor", [field("x", "m/s²", 1), field("y", "m/s^2", 2), field("z", "m/s^2", 3)], t + 3),
        message("AccelSensor", [field("x", "m/s^2", 1), field("y", "m/s^2", "n/a"), field("z", "m/s^2", 3)], t + 4),
        message("AccelSensor", [field("x", "m/s^2", 1), field("y", "m/s^2"), field("z", "m/s^2", 3), field("t", "C", 20)], t + 5),
        message("AccelState", [field("x", "m/s^2", 1), field("y", "m/s^2", 2), field("z", "m/s^2", 3)], t + 6),
    ]
    got = {r.ts_ms: (r.x, r.y, r.z) for r in extract.acceleration(entries_of(spark, lines)).collect()}
    assert got == {t: (0.25, 0.0, -9.75)}
    state = extract.acceleration(entries_of(spark, lines), "AccelState").collect()
    assert [(r.ts_ms, r.x) for r in state] == [(t + 6, 1.0)]


def test_attitude_rules(spark):
    t = BASE_MS
    lines = [
        attitude(t, 1.0, 2.0, 3.0),
        message("AttitudeState", [field("Roll", "degrees", 1), field("Pitch", "degrees", 2)], t + 1),
        message(
            "AttitudeState",
            [field("Roll", "degrees", 1), field("Pitch", "degrees", 2), field("Yaw", "degrees", 3), field("Extra", "degrees", 4)],
            t + 2,
        ),
        message(
            "AttitudeState",
            [field("Roll", "degrees", 1), field("Pitch", "degrees", 2), field("Yaw", "degrees", 3), field("Roll", "degrees", 2)],
            t + 3,
        ),
        attitude(t + 4, 180, -180, 0),
        attitude(t + 5, 180.01, 0, 0),
        message("StabilizationDesired", [field("Roll", "degrees", 1), field("Pitch", "degrees", 2), field("Yaw", "degrees", 3)], t + 6),
    ]
    got = {r.ts_ms: (r.roll, r.pitch, r.yaw) for r in extract.attitude(entries_of(spark, lines)).collect()}
    assert got == {t: (1.0, 2.0, 3.0), t + 3: (2.0, 2.0, 3.0), t + 4: (180.0, -180.0, 0.0)}
    rej = extract.attitude_range_rejects(entries_of(spark, lines)).collect()
    assert [(r.ts_ms, r.roll) for r in rej] == [(t + 5, 180.01)]


def test_desired_rules(spark):
    t = BASE_MS
    lines = [desired(t, 0.5, -1, 2, -1), desired(t + 1, 2.1, 0, 0, 0.5), desired(t + 2, 0, 0, 0, 0.3)]
    lines.append(message("ActuatorDesired", [field("Roll", "%", 0.1), field("Pitch", "%", 0.1), field("Yaw", "%", 0.1)], t + 3))
    e = entries_of(spark, lines)
    got = {r.ts_ms: (r.roll, r.pitch, r.yaw) for r in extract.desired_attitude(e).collect()}
    assert got == {t: (-45.0, 90.0, -180.0), t + 2: (0.0, 0.0, 0.0)}
    assert all(math.copysign(1, v) > 0 for v in got[t + 2])
    thrust = {r.ts_ms: r.thrust for r in extract.desired_thrust(e).collect()}
    assert thrust == {t: -1.0, t + 2: 0.3}


def test_battery_rules(spark):
    t = BASE_MS

    def battery(ts, cells, extra=()):
        f = [
            field("Voltage", "V", 12.5), field("Current", "A", 10), field("AvgCurrent", "A", 9),
            field("PeakCurrent", "A", 20), field("ConsumedEnergy", "mAh", 300), *extra,
        ]
        if cells is not None:
            f.append(field("NbCells", "", cells, ftype="uint8"))
        return message("FlightBatteryState", f, ts)

    lines = [battery(t, 3), battery(t + 1, None), battery(t + 2, 3.0), battery(t + 3, "4"), battery(t + 4, 3.5),
             battery(t + 5, 4, [field("BoardSupplyVoltage", "V", 5)])]
    got = sorted(r.ts_ms for r in extract.battery(entries_of(spark, lines)).collect())
    assert got == [t, t + 2, t + 5]


def test_latest_receipt_wins_then_greatest_values(spark):
    t = BASE_MS
    rows = [("d1", t + 10, accel(t, 1, 1, 1)), ("d1", t + 20, accel(t, 2, 2, 2)), ("d1", t + 20, accel(t, 3, 0, 0)),
            ("d1", t + 5, accel(t, 9, 9, 9))]
    e = decode_entries(lines_df(spark, rows))
    assert [(r.x, r.y) for r in extract.acceleration(e).collect()] == [(3.0, 0.0)]


def test_fixed_band(spark):
    df = spark.createDataFrame([("d", i, z) for i, z in enumerate([-9.8, -5.0, 0.0, 5.0, 5.01])], "drone_id string, ts_ms bigint, z double")
    assert sorted(r.z for r in detect.naive_bumps(df).collect()) == [-5.0, 0.0, 5.0]


@pytest.mark.parametrize(
    "values,threshold,n_stdev,expected",
    [
        ([-10.0] * 8 + [-40.0], 0.75, 2.5, [-40.0]),
        ([-10.0] * 7 + [-40.0], 0.75, 2.5, []),
        ([-10.0] * 8 + [-40.0], 5.0, 1.0, []),
        ([-10.0], 0.0, 1.8, []),
        ([-10.0] * 3, 0.0, 1.8, [-10.0] * 3),
    ],
)
def test_outlier_rule(spark, values, threshold, n_stdev, expected):
    df = spark.createDataFrame([("d", 1000 + i, v) for i, v in enumerate(values)], "drone_id string, ts_ms bigint, z double")
    got = sorted(r.z for r in detect.outlier_bumps(df, "z", 2000, threshold, n_stdev).collect())
    assert got == expected


def test_strongest_per_bucket_and_grouped_floor(spark):
    df = spark.createDataFrame([("d", 1900, -20.0), ("d", 2100, -30.0), ("d", 3900, 12.0), ("d", 3000, 30.0)],
                               "drone_id string, ts_ms bigint, axis_accel double")
    best = sorted((r.ts_ms, r.axis_accel) for r in detect.strongest_per_bucket(df, "axis_accel").collect())
    assert best == [(1900, -20.0), (2100, -30.0)]  # |-30| ties |30|: the earlier wins
    two = df.where("ts_ms < 2200")
    grouped = [(r.event_time, r.axis_accel, r.source_ts_ms) for r in bumps.grouped_peaks(two).collect()]
    assert grouped == [(1500, -30.0, 2100)]


def _att_df(spark, times):
    return spark.createDataFrame([("d", t, float(t), 0.0, 0.0) for t in times], "drone_id string, ts_ms bigint, roll double, pitch double, yaw double")


def _sample_df(spark, times):
    return spark.createDataFrame([("d", t, 1.0) for t in times], "drone_id string, ts_ms bigint, x double")


def test_nearest_attitude_cases(spark):
    atts = _att_df(spark, [100, 200, 300])
    got = {r.ts_ms: r.attitude.ts_ms for r in align.nearest_attitude(_sample_df(spark, [50, 100, 150, 160, 300, 350, 2100]), atts, 2000).collect()}
    assert got == {50: 100, 100: 100, 150: 100, 160: 200, 300: 300, 350: 300}
    first = {r.ts_ms: r.attitude.ts_ms for r in align.nearest_attitude(_sample_df(spark, [50, 300, 350]), atts, 2000, align.FIRST).collect()}
    assert first == {50: 100, 300: 100, 350: 100}


def test_nearest_attitude_matches_brute_force(spark):
    rnd = random.Random(7)
    att_t = sorted(rnd.sample(range(0, 20_000), 300))
    smp_t = sorted(rnd.sample(range(0, 20_000), 500))
    got = {r.ts_ms: r.attitude.ts_ms for r in align.nearest_attitude(_sample_df(spark, smp_t), _att_df(spark, att_t), 5000).collect()}
    for t in smp_t:
        cands = [a for a in att_t if a // 5000 == t // 5000]
        if not cands:
            assert t not in got
            continue
        assert got[t] == min(cands, key=lambda a: (abs(a - t), a))


@pytest.mark.parametrize(
    "rpy,expected",
    [((90, 0, 0), (1, -3, 2)), ((0, 90, 0), (3, 2, -1)), ((0, 0, 90), (-2, 1, 3)), ((90, 90, 0), (2, -3, -1)),
     ((30, 45, 60), (1.424704, 2.931761, 1.837117))],
)
def test_rotation(spark, rpy, expected):
    df = spark.createDataFrame([tuple(float(a) for a in rpy)], "r double, p double, y double")
    x, y, z = rotate_euler_degrees(F.col("r"), F.col("p"), F.col("y"), (F.lit(1.0), F.lit(2.0), F.lit(3.0)))
    got = df.select(x.alias("x"), y.alias("y"), z.alias("z")).first()
    assert all(abs(a - b) < 1e-6 for a, b in zip(got, expected))


def test_rotation_keeps_length(spark):
    rnd = random.Random(3)
    rows = [(rnd.uniform(-180, 180), rnd.uniform(-180, 180), rnd.uniform(-180, 180), rnd.uniform(-50, 50), rnd.uniform(-50, 50), rnd.uniform(-50, 50)) for _ in range(200)]
    df = spark.createDataFrame(rows, "r double, p double, w double, x double, y double, z double")
    x, y, z = rotate_euler_degrees(F.col("r"), F.col("p"), F.col("w"), (F.col("x"), F.col("y"), F.col("z")))
    for r in df.select("x", "y", "z", x.alias("a"), y.alias("b"), z.alias("c")).collect():
        assert math.isclose(r.x**2 + r.y**2 + r.z**2, r.a**2 + r.b**2 + r.c**2, rel_tol=1e-9)


def test_derivative_example_and_chunk_boundaries(spark):
    df = spark.createDataFrame([("d", 0, 1.0), ("d", 100, 3.0), ("d", 300, 2.0)], "drone_id string, ts_ms bigint, z double")
    got = sorted((r.ts_ms, r.jerk) for r in derive.derivative(df, {"jerk": "z"}).collect())
    assert got == [(100, 0.02), (300, -0.005)]
    rnd = random.Random(5)
    times = sorted(rnd.sample(range(0, 50_000), 400))
    rows = [("a" if i % 3 else "b", t, rnd.uniform(-10, 10)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "drone_id string, ts_ms bigint, z double")
    chunked = {(r.drone_id, r.ts_ms): r.jerk for r in derive.derivative(df, {"jerk": "z"}, chunk_ms=700).collect()}
    expected = {}
    for d in "ab":
        series = [(t, z) for dd, t, z in rows if dd == d]
        for (t0, z0), (t1, z1) in zip(series, series[1:]):
            expected[(d, t1)] = (z1 - z0) / (t1 - t0)
    assert chunked.keys() == expected.keys()
    assert all(math.isclose(chunked[k], expected[k], rel_tol=1e-12) for k in expected)


def test_keyed_table_upserts_are_idempotent(spark, tmp_path):
    schema = tables.TABLES["peaks"][1]
    t = KeyedTable(spark, str(tmp_path / "peaks"), ["drone_id", "ts_ms"], schema)
    first = spark.createDataFrame([("d", 1, 1.0), ("d", 2, 2.0)], schema)
    t.upsert(first, 0)
    t.upsert(first, 0)
    assert sorted(r.ts_ms for r in t.read().collect()) == [1, 2]
    t.upsert(spark.createDataFrame([("d", 2, 5.0), ("d", 3, 3.0)], schema), 1)
    assert sorted((r.ts_ms, r.axis_accel) for r in t.read().collect()) == [(1, 1.0), (2, 5.0), (3, 3.0)]
    t.upsert(spark.createDataFrame([], schema), 2, deletes=spark.createDataFrame([("d", 1)], "drone_id string, ts_ms bigint"))
    assert sorted(r.ts_ms for r in t.read().collect()) == [2, 3]
    assert t.next_batch_id() == 3


def test_the_last_upsert_wins_whoever_wrote_it(spark, tmp_path):
    schema = tables.TABLES["peaks"][1]
    t = KeyedTable(spark, str(tmp_path / "peaks"), ["drone_id", "ts_ms"], schema)

    def rows(*values):
        return spark.createDataFrame([("d", ts, z) for ts, z in values], schema)

    def content():
        return sorted((r.ts_ms, r.axis_accel) for r in t.read().collect())

    t.upsert(rows((1, 1.0), (2, 1.0)), 0, writer="stream-a")
    t.upsert(rows((2, 2.0), (9, 9.0)), t.next_batch_id())  # a reconciliation
    t.upsert(rows((1, 1.0), (2, 1.0)), 0, writer="stream-a")  # a replay is as old as its first attempt
    assert content() == [(1, 1.0), (2, 2.0), (9, 9.0)]
    t.upsert(rows((2, 3.0), (3, 3.0)), 1, writer="stream-a")
    t.upsert(rows((4, 4.0)), 0, writer="stream-b")  # a new checkpoint starts at 0 again
    expected = [(1, 1.0), (2, 3.0), (3, 3.0), (4, 4.0), (9, 9.0)]
    assert content() == expected and t.stored_count() == 7
    compact([t])
    assert content() == expected and t.stored_count() == 5
    t.upsert(rows((4, 4.0)), 0, writer="stream-b")  # a replay of a batch that is compacted already
    t.upsert(rows((9, 0.0)), 2, writer="stream-a")
    assert content() == expected[:-1] + [(9, 0.0)]


def test_compaction_loses_nothing_when_it_stops_or_others_write(spark, tmp_path, monkeypatch):
    schema = tables.TABLES["peaks"][1]
    t = KeyedTable(spark, str(tmp_path / "peaks"), ["drone_id", "ts_ms"], schema)
    for i in range(3):
        t.upsert(spark.createDataFrame([("d", 1, float(i)), ("d", 10 + i, 0.0)], schema), i)
    before = sorted(t.read().collect())
    version = t.log.version()

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(t.log, "commit", stop)
        compact([t])
    assert sorted(t.read().collect()) == before and t.stored_count() == 6

    commit = t.log.commit

    def write_first(entries):  # another writer's batch arrives while the compaction runs
        m.setattr(t.log, "commit", commit)
        t.upsert(spark.createDataFrame([("d", 1, 99.0)], schema), 0, writer="stream")
        commit(entries)

    with monkeypatch.context() as m:
        m.setattr(t.log, "commit", write_first)
        compact([t])
    assert {(r.ts_ms, r.axis_accel) for r in t.read().collect()} == {(1, 99.0), (10, 0.0), (11, 0.0), (12, 0.0)}
    assert sorted(t.read(version).collect()) == before
    compact([t])
    again = t.log.version()
    compact([t])
    assert t.log.version() == again and t.stored_count() == 4


def test_compaction_keeps_peaks_that_share_a_stored_time(spark, tmp_path):
    t = tables.open_table(spark, "groupedpeaks", str(tmp_path / "groupedpeaks"))
    rows = spark.createDataFrame([("d", 0, 1900, 19.0), ("d", 1, 2100, 21.0), ("d", 2, 5000, 50.0)], "drone_id string, bucket long, source_ts_ms long, axis_accel double")
    t.upsert(rows.withColumn("hidden", F.lit(None)), 0)
    before = sorted(t.read().collect())
    compact([t])
    assert sorted(t.read().collect()) == before and t.stored_count() == len(before) == 2
    # Once the later peak no longer holds, the earlier one shows again.
    t.upsert(rows.withColumn("hidden", F.lit(None)).limit(0), 1, deletes=spark.createDataFrame([("d", 1)], "drone_id string, bucket long"))
    assert sorted((r.event_time, r.source_ts_ms) for r in t.read().collect()) == [(1500, 1900), (4500, 5000)]


def test_writers_refuse_to_replace_and_upsert_by_key(spark, tmp_path):
    from quadtrace.sinks import files

    df = spark.createDataFrame([("d", 1, 1.0), ("d", 2, 2.0)], "drone_id string, ts_ms bigint, z double")
    files.write_new_table(df, str(tmp_path / "t"))
    with pytest.raises(Exception):
        files.write_new_table(df, str(tmp_path / "t"))
    path = str(tmp_path / "keyed")
    assert files.upsert_keyed(df, path, ["drone_id", "ts_ms"]) == 0
    assert files.upsert_keyed(df.withColumn("z", F.col("z") * 10), path, ["drone_id", "ts_ms"]) == 1
    got = sorted((r.ts_ms, r.z) for r in files.keyed_table_for(df, path, ["drone_id", "ts_ms"]).read().collect())
    assert got == [(1, 10.0), (2, 20.0)]
    docs = spark.createDataFrame([('{"a":1}',), ('{"b":2}',)], "document string")
    files.write_documents(docs, str(tmp_path / "docs"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "docs")).collect()) == ['{"a":1}', '{"b":2}']


def test_strict_attitude_range_fails_the_job(spark):
    good = entries_of(spark, [attitude(BASE_MS, 1.0, 2.0, 3.0)])
    assert extract.attitude(good, strict=True).count() == 1
    bad = entries_of(spark, [attitude(BASE_MS, 1.0, 2.0, 3.0), attitude(BASE_MS + 1, 181.0, 0.0, 0.0)])
    assert extract.attitude(bad).count() == 1
    with pytest.raises(Exception, match="out of range"):
        extract.attitude(bad, strict=True).collect()
