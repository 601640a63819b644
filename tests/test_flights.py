"""Bumps in context, flights and alarms against plain loops over the same entries."""

import random
from collections import defaultdict

import pytest

from conftest import BASE_MS, field
from quadtrace.operators import align, measures
from quadtrace.plans import bumps
from quadtrace.sources.decode import decode_entries


def by_drone(rows, *columns):
    out = defaultdict(dict)
    for r in rows:
        out[r.drone_id][r.ts_ms] = tuple(r[c] for c in columns)
    return out


def test_age_limit_is_inclusive_and_reaches_across_chunks(spark):
    t = BASE_MS - BASE_MS % 60_000
    rows = spark.createDataFrame(
        [("d", t - 5000, "bat", [1.0]), ("e", t - 5001, "bat", [2.0]), ("f", t + 1, "bat", [3.0]), ("g", t - 1, "bat", [4.0]), ("g", t, "bat", [5.0]), ("h", t - 150_000, "bat", [6.0])],
        "drone_id string, ts_ms long, kind string, v array<double>",
    ).selectExpr("*", "timestamp_millis(ts_ms) AS received_at")
    samples = spark.createDataFrame([(d, t, i) for i, d in enumerate("defgh")], "drone_id string, ts_ms long, i int")
    got = {r.drone_id: r.bat for r in align.latest_before(samples, rows, [measures.BAT], 5000).collect()}
    assert got == {"d": [1.0], "e": None, "f": None, "g": [5.0], "h": None}
    assert align.latest_before(samples, rows, [measures.BAT], 150_000).where("drone_id = 'h'").first().bat == [6.0]
