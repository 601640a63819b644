"""Reviews of detectors, links and signals against plain loops over the jobs they build on."""

from collections import defaultdict

import pytest

from conftest import lines_df
from quadtrace.plans import bumps, ingest, recordings, reviews, series
from quadtrace.sources.decode import decode_entries
from quadtrace.sources.tables import telemetry_lines


def bucket(ts):
    return ts // 2000 * 2000


def test_bumps_by_moment_and_by_detector(spark, odd_folder):
    naive, outlier, normalized = (
        job(spark, odd_folder).select("drone_id", "ts_ms", "axis_accel").collect()
        for job in (bumps.naive_bump_events, bumps.outlier_bump_events, bumps.normalized_bump_events)
    )
    reporting, hits = defaultdict(set), defaultdict(list)
    for r in series.raw_acceleration_table(spark, odd_folder).select("drone_id", "ts_ms").collect():
        reporting[bucket(r.ts_ms)].add(r.drone_id)
    for r in normalized:
        hits[bucket(r.ts_ms)].append((-abs(r.axis_accel), r.ts_ms, r.drone_id, r.axis_accel))
    expected = {
        b: (len(h), len(reporting[b]), len(h) / len(reporting[b]), sorted(x[2] for x in h), min(h)[2], min(h)[3]) for b, h in hits.items()
    }
    assert {r[0]: tuple(r)[1:] for r in reviews.fleet_bump_timeline(spark, odd_folder).collect()} == expected and expected

    found = defaultdict(lambda: [0, None, None])
    for r in naive:
        found[r.drone_id, bucket(r.ts_ms)][0] += 1
    for i, part in ((1, outlier), (2, normalized)):
        for r in part:
            found[r.drone_id, bucket(r.ts_ms)][i] = r.axis_accel
    expected = {(*k, *v, (v[0] > 0) + (v[1] is not None) + (v[2] is not None)) for k, v in found.items()}
    assert {tuple(r) for r in reviews.detector_comparison(spark, odd_folder).collect()} == expected


def test_tuning_agrees_with_the_detectors(spark, odd_folder):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reviews.detector_tuning(spark, odd_folder).collect()}
    assert len(got) == 18
    assert got[2000, 0.75, 2.5][0] == bumps.peaks_table(spark, odd_folder).count()
    flagship = bumps.normalized_bump_events(spark, odd_folder)
    assert got[5000, 0.75, 2.5][1:] == (flagship.count(), flagship.select("drone_id").distinct().count())
    for (w, t, d), counts in got.items():
        for other in ((w, 5, d), (w, t, 2.5)):
            assert all(a >= b for a, b in zip(counts, got[other]))


def test_outages_equal_a_walk_over_each_drone(spark, odd_folder):
    live, recovered = defaultdict(set), defaultdict(list)
    for r in decode_entries(telemetry_lines(spark, odd_folder).where("source LIKE 'tcp://%'")).select("drone_id", "ts_ms").collect():
        live[r.drone_id].add(r.ts_ms)
    for r in recordings.backfill_from_recordings(spark, odd_folder).select("drone_id", "ts_ms", "origin").collect():
        recovered[r.drone_id].append((r.ts_ms, r.origin))
    expected = set()
    for drone, times in live.items():
        times = sorted(times)
        for a, b in zip(times, times[1:]):
            if b - a > 2000:
                within = sorted(m for m in recovered[drone] if a < m[0] < b)
                steps = [a, *[t for t, _ in within], b]
                origins = [o for _, o in within]
                expected.add((drone, a, b, origins.count("live"), origins.count("recording"), max(y - x for x, y in zip(steps, steps[1:]))))
    got = [tuple(r) for r in reviews.outage_recovery(spark, odd_folder).collect()]
    assert len(got) == len(expected) and set(got) == expected and expected


def test_outages_count_what_lies_strictly_within(spark):
    """Made-up instants: an outage of hours, one without recovery, a gap at the limit, messages outside any outage."""
    hours = 9_000_000
    live = spark.createDataFrame([("a", t) for t in (1000, 1000, 3000, 5001, 5001 + hours)] + [("b", 7)], "drone_id string, ts_ms long")
    came = [("a", 0, "live"), ("a", 2000, "live"), ("a", 3000, "recording"), ("a", 9000, "live"), ("a", 9000, "recording"), ("a", 5001 + hours, "live"), ("a", 6001 + hours, "live"), ("b", 9000, "live"), ("c", 5, "live")]
    got = reviews.outages(live, spark.createDataFrame(came, "drone_id string, ts_ms long, origin string"))
    assert {tuple(r) for r in got.collect()} == {("a", 3000, 5001, 0, 0, 2001), ("a", 5001, 5001 + hours, 1, 1, hours - 3999)}


def test_rollup_equals_a_walk_over_all_values(spark, odd_folder):
    values = defaultdict(list)
    for m in ingest.distinct_messages(spark, odd_folder).collect():
        for f in m.fields:
            for v in f["values"]:
                if v.value is not None:
                    values[m.drone_id, m.name, m.instance, f["name"], f.unit, v["name"], m.ts_ms // 60_000 * 60_000].append((m.ts_ms, v.value))
    got = {tuple(r)[:7]: tuple(r)[7:] for r in reviews.signal_rollup(spark, odd_folder).collect()}
    assert got.keys() == values.keys()
    for key, (n, low, high, mean, last) in got.items():
        numbers = [v for _, v in values[key]]
        assert (n, low, high, last) == (len(numbers), min(numbers), max(numbers), max(values[key])[1])
        assert mean == pytest.approx(sum(numbers) / n, rel=1e-9, abs=1e-9)


def test_no_lines_find_nothing(spark, tmp_path):
    lines_df(spark, []).write.parquet(str(tmp_path / "telemetry_lines.parquet"))
    for job in (reviews.fleet_bump_timeline, reviews.detector_comparison, reviews.signal_rollup):
        assert job(spark, str(tmp_path)).isEmpty()
    assert {tuple(r)[3:] for r in reviews.detector_tuning(spark, str(tmp_path)).collect()} == {(0, 0, 0)}
