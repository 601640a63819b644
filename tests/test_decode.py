import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import BASE_MS, accel, field, lines_df, message
from quadtrace.sources import decode
from quadtrace.sources.recordings import recording_entries, recording_rejects
from quadtrace.sources.tables import telemetry_lines

GOOD = accel(BASE_MS, 0.25, 0, -9.75)

# Made-up damaged lines, one per rule.
CASES = [
    (GOOD, None),
    ("  \t" + GOOD + "\r\n", None),
    ("", "blank"),
    (" \t\r\n ", "blank"),
    (GOOD[:-10], "not_json"),
    (GOOD + " x", "not_json"),
    (GOOD + "\x00\x00", "not_json"),
    (GOOD + "}", "not_json"),
    (GOOD + "]", "not_json"),
    (GOOD + "," + GOOD, "not_json"),
    (GOOD.replace("0.25", "NaN"), "not_json"),
    ("[" + GOOD + "]", "not_json"),
    ("5", "not_json"),
    (GOOD.replace('"id":"0A0B0C0D",', ""), "missing_key"),
    (GOOD.replace('"id":"0A0B0C0D"', '"id":null'), "missing_key"),
    (GOOD.replace('"gcs_timestamp_ms":%d,' % BASE_MS, ""), "missing_key"),
    (GOOD.replace('"unit":"m/s^2",', "", 1), "missing_key"),
    (GOOD.replace('"gcs_timestamp_ms":%d' % BASE_MS, '"gcs_timestamp_ms":"%d"' % BASE_MS), "bad_type"),
    (GOOD.replace('"gcs_timestamp_ms":%d' % BASE_MS, '"gcs_timestamp_ms":%d.5' % BASE_MS), "bad_type"),
    (GOOD.replace('"gcs_timestamp_ms":%d' % BASE_MS, '"gcs_timestamp_ms":%d.0' % BASE_MS), "bad_type"),
    (GOOD.replace('"setting":false', '"setting":0'), "bad_type"),
    (GOOD.replace('"instance":0', '"instance":1.5'), "bad_type"),
    (GOOD.replace('"fields":[', '"fields":[5,'), "bad_type"),
    # missing key takes precedence over a wrong type elsewhere
    (GOOD.replace('"id":"0A0B0C0D",', "").replace('"setting":false', '"setting":"no"'), "missing_key"),
]


def test_reasons_follow_the_rules(spark):
    df = lines_df(spark, [("d1", BASE_MS, line) for line, _ in CASES])
    got = {r.line: r.reason for r in decode.decode_lines(df).collect()}
    for line, reason in CASES:
        assert got[line] == reason, line


def test_value_kinds_and_numbers(spark):
    values = [1.5, 3, "On", "5", True, None, {"a": 1}, [1], 0.30000000000000004, 123456789012345678901234, -0.0, 1e-7]
    line = message("X", [field("v", "", *values)], BASE_MS)
    row = decode.decode_entries(lines_df(spark, [("d1", BASE_MS, line)])).collect()[0]
    got = [(v.value, v.text) for v in row.fields[0]["values"]]
    assert got == [
        (1.5, None), (3.0, None), (None, "On"), (None, "5"), (None, None), (None, None), (None, None), (None, None),
        (0.30000000000000004, None), (1.2345678901234568e23, None), (0.0, None), (1e-7, None),
    ]
    assert row.ts_ms == BASE_MS and row.name == "X" and row.id == "0A0B0C0D" and row.instance == 0 and row.setting is False


def test_entries_and_rejects_account_for_every_line(spark):
    df = lines_df(spark, [("d1", BASE_MS + i, line) for i, (line, _) in enumerate(CASES)])
    dec = decode.decode_lines(df)
    assert decode.entries(dec).count() + decode.rejects(dec).count() == len(CASES)


def test_strict_mode_names_the_first_invalid_line(spark):
    df = lines_df(spark, [("d1", BASE_MS, GOOD), ("d2", BASE_MS + 1, "{oops"), ("d3", BASE_MS + 2, "")])
    with pytest.raises(ValueError, match="d2"):
        decode.require_all_valid(decode.decode_lines(df))


def test_matches_brute_force_on_the_odd_table(spark, odd_folder):
    path = f"{odd_folder}/telemetry_lines.parquet"
    t = pq.read_table(path).to_pandas()
    lines = spark.read.parquet(path)
    got = decode.decode_lines(lines).select("line", "reason", "ts_ms", "name", "fields").collect()
    expected = {}
    for line in t.line:
        expected[line] = bf.decode(line)
    for r in got:
        reason, msg = expected[r.line]
        assert r.reason == reason
        if msg is not None:
            fields = tuple(
                (f["name"], f["type"], f["unit"], tuple((v["name"], v["value"], v["text"]) for v in f["values"])) for f in r.fields
            )
            assert (r.ts_ms, r.name) == (msg[0], msg[1])
            assert fields == msg[5]


def test_recordings_in_three_layouts(spark):
    a, b = accel(BASE_MS, 1, 2, 3), accel(BASE_MS + 10, 4, 5, 6)
    rows = [
        (1, "d1", "jsonl", "2026-05-04 07:00:00", "f1", a + "\n\n  \n{bad\n" + b + "\r\n"),
        (2, "d1", "array", "2026-05-04 07:00:00", "f2", "[" + a + ",\n" + b + "]"),
        (3, "d1", "pretty", "2026-05-04 07:00:00", "f3", "[\n  " + a + ",\n  " + b + "\n]\n"),
        (4, "d1", "array", "2026-05-04 07:00:00", "f4", "[" + a + "," + b),
        (5, "d1", "array", "2026-05-04 07:00:00", "f5", "[" + a.replace('"value":1}', '"value":NaN}') + "]"),
        (6, "d1", "array", "2026-05-04 07:00:00", "f6", "[" + a + ", 7]"),
    ]
    df = spark.createDataFrame(rows, "recording_id bigint, drone_id string, layout string, uploaded_at string, file_name string, body string")
    df = df.selectExpr("recording_id", "drone_id", "layout", "cast(uploaded_at as timestamp) uploaded_at", "file_name", "body")
    got = sorted((r.recording_id, r.position, r.ts_ms) for r in recording_entries(df).collect())
    assert got == [
        (1, 1, BASE_MS), (1, 3, BASE_MS + 10),
        (2, 1, BASE_MS), (2, 2, BASE_MS + 10),
        (3, 1, BASE_MS), (3, 2, BASE_MS + 10),
        (6, 1, BASE_MS),
    ]
    bad = sorted((r.recording_id, r.position, r.reason) for r in recording_rejects(df).collect())
    assert (1, 2, "not_json") in bad
    assert (4, None, "not_json_array") in bad and (5, None, "not_json_array") in bad
    assert (6, 2, "not_json") in bad


def test_non_numeric_values_as_zero(spark):
    line = message("X", [field("v", "", 1.5, "On", True, None)], BASE_MS)
    df = lines_df(spark, [("d1", BASE_MS, line)])
    row = decode.entries(decode.decode_lines(df, non_numeric="zero")).collect()[0]
    assert [(v.value, v.text) for v in row.fields[0]["values"]] == [(1.5, None), (0.0, "On"), (0.0, None), (0.0, None)]


# Valid messages made up for the test that leave the sender's usual form in one way each.
UNUSUAL = [
    GOOD.replace('"setting":false', '"setting":false,"extra":{"a":[1,2]}'),
    GOOD.replace('"type":"float32"', '"type":"float32","more":null', 1),
    GOOD.replace(',"value":0.25', ',"value":0.25,"text":"no text"'),
    GOOD.replace(":", ": ").replace(",", ", "),
    GOOD.replace('{"fields"', '{"setting":false,"fields"').replace(',"setting":false}', "}"),
    GOOD.replace('"AccelSensor"', '"Accel\\u0053ensor"'),
]


def test_unusual_but_valid_lines_decode_like_plain_ones(spark):
    df = lines_df(spark, [("d1", BASE_MS, line) for line in [GOOD, *UNUSUAL]])
    rows = decode.decode_lines(df).drop("line").distinct().collect()
    assert len(rows) == 1 and rows[0].reason is None and rows[0].name == "AccelSensor"
    assert [f["values"][0] for f in rows[0].fields] == [("0", 0.25, None), ("0", 0.0, None), ("0", -9.75, None)]


def test_both_ways_of_decoding_agree_on_every_line(spark, odd_folder):
    lines = spark.read.parquet(f"{odd_folder}/telemetry_lines.parquet")
    plain = decode.decode_lines(lines).drop("line")
    # A blank after the first brace keeps a line valid but out of the plain form.
    spaced = lines.withColumn("line", F.regexp_replace("line", r"^(\s*)\{", "$1{ "))
    general = decode.decode_lines(spaced).drop("line")
    assert plain.exceptAll(general).isEmpty() and general.exceptAll(plain).isEmpty()


def test_long_messages_decode(spark):
    line = message("DebugLogEntry", [field("Entry", "", *range(50_000), "end")], BASE_MS)
    row = decode.decode_entries(lines_df(spark, [("d1", BASE_MS, line)])).collect()[0]
    assert len(row.fields[0]["values"]) == 50_001 and row.fields[0]["values"][-1].text == "end"


def test_envelope_only_decoding_accepts_the_same_lines(spark):
    df = lines_df(spark, [("d1", BASE_MS, line) for line, _ in CASES])
    short, full = decode.decode_lines(df, with_fields=False), decode.decode_lines(df)
    assert "fields" not in short.columns
    assert short.exceptAll(full.drop("fields")).isEmpty()


def test_a_file_of_one_row_group_is_decoded_by_several_tasks(spark, tmp_path):
    lines = lines_df(spark, [("d1", BASE_MS + i, accel(BASE_MS + i, 0, 0, -9.8)) for i in range(400)])
    lines.coalesce(1).write.parquet(str(tmp_path / "telemetry_lines.parquet"))
    dealt = telemetry_lines(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert len(dealt) == spark.sparkContext.defaultParallelism and sum(r["count"] for r in dealt) == 400
