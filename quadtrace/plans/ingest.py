"""Ingest and feed-health jobs: decoding, quarantine, de-duplication, schema
checks against the message catalog, lateness and reordering of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadtrace.functions.timeparts import lateness_ms, received_ms
from quadtrace.operators import derive
from quadtrace.operators.messages import MESSAGE_KEY
from quadtrace.plans.common import decoded_lines, received_entries
from quadtrace.session import cut_lineage
from quadtrace.operators.messages import distinct_messages as distinct_of
from quadtrace.sinks.sizing import broadcast_if_small
from quadtrace.sources import decode
from quadtrace.sources.tables import message_catalog

ON_TIME_LIMIT_MS = 2000


def decode_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid received line as a typed entry (repeats kept)."""
    return decode.entries(decoded_lines(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid received line with the first reason it failed."""
    return decode.rejects(decoded_lines(spark, folder))


def valid_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines as entries."""
    return received_entries(spark, folder)


def distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message of each drone once, with first/last receipt time and copy count."""
    return distinct_of(valid_entries(spark, folder))


def message_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages per drone, message type and event-time minute."""
    m = distinct_of(valid_entries(spark, folder))
    return (
        m.withColumn("minute_start_ms", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(60_000)))
        .groupBy("drone_id", "name", "minute_start_ms")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
    )


def _valid_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines with their lateness; their fields are checked but not built."""
    e = received_entries(spark, folder, with_fields=False)
    return e.select("drone_id", "received_at", "ts_ms", "name", lateness_ms(F.col("received_at"), F.col("ts_ms")).alias("lateness_ms"))


def late_arrivals(spark: SparkSession, folder: str, limit_ms: int = ON_TIME_LIMIT_MS) -> DataFrame:
    """Per drone: lines, late and early lines beyond the on-time limit, extremes, late share."""
    t = _valid_timing(spark, folder)
    late = F.col("lateness_ms")
    return (
        t.groupBy("drone_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late > limit_ms, 1)).alias("late_rows"),
            F.count(F.when(late < -limit_ms, 1)).alias("early_rows"),
            F.max(late).alias("max_lateness_ms"),
            F.min(late).alias("min_lateness_ms"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def late_line_quarantine(spark: SparkSession, folder: str, limit_ms: int = ON_TIME_LIMIT_MS) -> DataFrame:
    """Valid lines a streaming job sets aside as late or early, for batch replay."""
    t = _valid_timing(spark, folder)
    late = F.col("lateness_ms")
    return t.where((late > limit_ms) | (late < -limit_ms)).withColumn(
        "kind", F.when(late > limit_ms, F.lit("late")).otherwise(F.lit("early"))
    )


def link_latency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per drone: exact count and approximate median, 95th and 99th percentile of latency."""
    t = _valid_timing(spark, folder)
    q = F.percentile_approx("lateness_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        t.groupBy("drone_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "drone_id",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50_ms"),
            F.col("_q")[1].cast("bigint").alias("p95_ms"),
            F.col("_q")[2].cast("bigint").alias("p99_ms"),
        )
    )


def out_of_order(timing: DataFrame, chunk_ms: int = 600_000) -> DataFrame:
    """Per drone: rows, rows older than a message received strictly earlier, largest shortfall.

    The running maximum is computed per (drone, receipt-time chunk) so a busy
    drone is not one window partition; the maximum of all earlier chunks comes
    from a table with one row per chunk.
    """
    rec = received_ms(F.col("received_at"))
    rec_us = F.unix_micros(F.col("received_at"))
    t = timing.select("drone_id", "ts_ms", rec_us.alias("_rus"), F.floor(rec / F.lit(chunk_ms)).cast("bigint").alias("_chunk"))
    t = cut_lineage(t)
    w = Window.partitionBy("drone_id", "_chunk").orderBy("_rus").rangeBetween(Window.unboundedPreceding, -1)
    inner = t.withColumn("_max_in", F.max("ts_ms").over(w))
    chunk_max = inner.groupBy("drone_id", "_chunk").agg(F.max("ts_ms").alias("_cmax"))
    before = chunk_max.select(
        "drone_id",
        "_chunk",
        F.max("_cmax").over(Window.partitionBy("drone_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_max_before"),
    )
    j = inner.join(before, ["drone_id", "_chunk"], "left")
    prior = F.greatest(F.col("_max_in"), F.col("_max_before"))
    short = F.when(F.col("ts_ms") < prior, prior - F.col("ts_ms"))
    return j.groupBy("drone_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(short).alias("out_of_order"),
        F.coalesce(F.max(short), F.lit(0)).cast("bigint").alias("max_regression_ms"),
    )


def out_of_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per drone: messages that arrived after a newer message of the same drone."""
    return out_of_order(_valid_timing(spark, folder))


def quality_summary(decoded: DataFrame, limit_ms: int = ON_TIME_LIMIT_MS) -> DataFrame:
    """One row for a load: line counts by outcome, distinct drones, and pass/fail.

    One pass: lines are grouped by message identity (invalid lines by drone
    only), which yields the distinct-message count and, from per-group sums,
    every other count; the final aggregate runs over those groups.
    """
    valid = F.col("reason").isNull()
    late = lateness_ms(F.col("received_at"), F.col("ts_ms"))
    off = valid & ((late > limit_ms) | (late < -limit_ms))
    keyed = decoded.withColumn("_valid", valid).withColumn("_off", off)
    groups = keyed.groupBy("drone_id", "_valid", *[c for c in MESSAGE_KEY if c != "drone_id"]).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_off"), 1)).alias("_off_n")
    )
    total = groups.agg(
        F.sum("_n").alias("lines"),
        F.sum(F.when(F.col("_valid"), F.col("_n")).otherwise(0)).alias("valid_lines"),
        F.sum(F.when(~F.col("_valid"), F.col("_n")).otherwise(0)).alias("rejected_lines"),
        F.count(F.when(F.col("_valid"), 1)).alias("distinct_messages"),
        F.sum("_off_n").alias("off_time_lines"),
        F.count_distinct("drone_id").alias("drones"),
    )
    return total.select(
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
        F.col("distinct_messages").cast("bigint").alias("distinct_messages"),
        (F.coalesce("valid_lines", F.lit(0)) - F.col("distinct_messages")).cast("bigint").alias("repeated_lines"),
        F.coalesce("off_time_lines", F.lit(0)).cast("bigint").alias("off_time_lines"),
        F.col("drones").cast("bigint").alias("drones"),
        (F.coalesce("rejected_lines", F.lit(0)) == 0).alias("passed"),
    )


def ingest_quality_gate(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Summary of one load of lines; in strict mode an invalid line stops the job."""
    decoded = decoded_lines(spark, folder)
    if strict:
        decode.require_all_valid(decoded)
    return quality_summary(decoded)


# Catalog checks -------------------------------------------------------------------

_PROBLEMS = """
CASE WHEN _cat IS NULL THEN array(named_struct('problem', 'unknown_type', 'detail', CAST(NULL AS STRING)))
ELSE concat(
  CASE WHEN id <> _cat.object_id THEN array(named_struct('problem', 'wrong_id', 'detail', CAST(NULL AS STRING))) ELSE array() END,
  transform(
    filter(fields, f -> NOT exists(_cat.fields, c -> c.field_name = f.name AND c.unit = f.unit)),
    f -> named_struct('problem', 'unknown_field', 'detail', f.name)),
  transform(
    filter(_cat.fields, c -> NOT exists(fields, f -> f.name = c.field_name)),
    c -> named_struct('problem', 'missing_field', 'detail', c.field_name)),
  transform(
    filter(fields, f -> size(filter(fields, g -> g.name = f.name)) > 1),
    f -> named_struct('problem', 'repeated_field', 'detail', f.name)),
  flatten(transform(fields, f -> CASE WHEN NOT exists(_cat.fields, c -> c.field_name = f.name) THEN array()
    ELSE concat(
      CASE WHEN exists(_cat.fields, c -> c.field_name = f.name AND c.n_values > 0 AND c.n_values <> size(f.values))
           THEN array(named_struct('problem', 'value_count', 'detail', f.name)) ELSE array() END,
      CASE WHEN exists(_cat.fields, c -> c.field_name = f.name AND c.field_type = 'enum'
                        AND exists(f.values, v -> v.text IS NULL OR NOT array_contains(coalesce(c.enum_options, array()), v.text)))
           THEN array(named_struct('problem', 'bad_enum', 'detail', f.name)) ELSE array() END,
      CASE WHEN exists(_cat.fields, c -> c.field_name = f.name AND c.field_type <> 'enum'
                        AND exists(f.values, v -> v.value IS NULL))
           THEN array(named_struct('problem', 'not_numeric', 'detail', f.name)) ELSE array() END)
    END)))
END
"""


def catalog_by_type(catalog: DataFrame) -> DataFrame:
    """One row per message type: object_id and its declared fields."""
    c = catalog.dropDuplicates(["entry_name", "field_name"])
    return c.groupBy("entry_name").agg(
        F.min("object_id").alias("object_id"),
        F.collect_list(F.struct("field_name", "unit", "field_type", "n_values", "enum_options")).alias("fields"),
    )


def catalog_deviations(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per valid line and distinct (problem, detail) against the catalog.

    The catalog, one row per message type, joins each line without shuffling
    the lines when its size is proven small; the checks run inside each row.
    """
    cat = catalog_by_type(catalog).select(
        F.col("entry_name").alias("_entry"), F.struct("object_id", "fields").alias("_cat")
    )
    cat = broadcast_if_small(cat, max_rows=100_000)
    j = valid.join(cat, valid["name"] == cat["_entry"], "left")
    probs = j.select(
        "drone_id", "received_at", "ts_ms", "name", F.explode(F.array_distinct(F.expr(_PROBLEMS))).alias("_p")
    )
    return probs.select("drone_id", "received_at", "ts_ms", "name", "_p.problem", "_p.detail")


def validate_against_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every deviation of valid lines from the declared wire schema."""
    return catalog_deviations(valid_entries(spark, folder), message_catalog(spark, folder))


def field_profile_of(valid: DataFrame) -> DataFrame:
    """Per (message type, field name, unit): messages, value kinds, empty fields, range.

    A line with a repeated (name, unit) field counts once in ``messages``;
    this is marked inside the row, so the aggregation needs no distinct.
    """
    keyed = valid.select(
        "name",
        F.expr(
            """transform(fields, (f, i) -> named_struct(
                 'field_name', f.name, 'unit', f.unit, 'values', f.values,
                 'first', array_position(transform(fields, g -> named_struct('n', g.name, 'u', g.unit)),
                                         named_struct('n', f.name, 'u', f.unit)) = i + 1))"""
        ).alias("_f"),
    )
    f = keyed.select("name", F.inline("_f"))
    vals = F.col("values")
    return (
        f.groupBy("name", "field_name", "unit")
        .agg(
            F.count(F.when(F.col("first"), 1)).alias("messages"),
            F.sum(F.size(F.filter(vals, lambda v: v["value"].isNotNull()))).cast("bigint").alias("numeric_values"),
            F.sum(F.size(F.filter(vals, lambda v: v["text"].isNotNull()))).cast("bigint").alias("text_values"),
            F.sum(F.size(F.filter(vals, lambda v: v["value"].isNull() & v["text"].isNull()))).cast("bigint").alias("other_values"),
            F.count(F.when(F.size(vals) == 0, 1)).alias("empty_fields"),
            F.min(F.array_min(F.transform(vals, lambda v: v["value"]))).alias("min_value"),
            F.max(F.array_max(F.transform(vals, lambda v: v["value"]))).alias("max_value"),
        )
    )


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields, units and kinds of value each message type actually carries."""
    return field_profile_of(valid_entries(spark, folder))


def flight_sessions_of(messages: DataFrame, gap_ms: int = 30_000) -> DataFrame:
    """Flights per drone: a new flight starts when event time jumps by more than ``gap_ms``.

    Input: distinct messages (drone_id, ts_ms).  Output: drone_id, flight
    (1-based), start_ts_ms, end_ts_ms, messages.  Timestamps are first counted
    per (drone, ts_ms); gaps and flight numbers are then found with chunked
    scans, so a drone with a large share of the rows is never one task.
    """
    per_ts = messages.groupBy("drone_id", "ts_ms").agg(F.count(F.lit(1)).alias("_n"))
    with_prev = derive.with_previous(per_ts, ["_n"])
    flagged = with_prev.withColumn(
        "_new", F.col("_prev").isNull() | (F.col("ts_ms") - F.col("_prev.ts_ms") > F.lit(gap_ms))
    ).drop("_prev")
    numbered = derive.running_count(flagged, "_new", "flight")
    return numbered.groupBy("drone_id", "flight").agg(
        F.min("ts_ms").alias("start_ts_ms"),
        F.max("ts_ms").alias("end_ts_ms"),
        F.sum("_n").alias("messages"),
    )


def flight_sessions(spark: SparkSession, folder: str, gap_ms: int = 30_000) -> DataFrame:
    """Each drone's feed split into flights at event-time gaps longer than 30 s."""
    return flight_sessions_of(distinct_of(valid_entries(spark, folder)), gap_ms)
