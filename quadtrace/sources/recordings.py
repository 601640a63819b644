"""Uploaded flight recordings read as typed entries.

A body's layout decides how it splits into messages:

* ``jsonl``: each non-blank line is a message; bad lines are lost alone;
* ``array`` / ``pretty``: the elements of one top-level JSON array; a body
  that is not exactly one complete strict JSON array yields no message.

Messages then go through the same strict decoder as live lines.  One body is
one row, so a recording is split inside its own task and the messages spread
over the cluster afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadtrace.functions.rows import with_columns_once
from quadtrace.sources.decode import decode_text, decode_variants, trim_json_blanks

LINE_LAYOUT = "jsonl"
ARRAY_LAYOUTS = ("array", "pretty")
# The JSON blanks as a SQL string literal.
JSON_BLANKS_SQL = "' \\t\\r\\n'"

MESSAGE_COLUMNS = ["recording_id", "drone_id", "position", "ts_ms", "name", "id", "instance", "setting", "fields"]


def _jsonl_messages(recordings: DataFrame, keep: list[str]) -> DataFrame:
    """Non-blank lines numbered from 1 inside the row, then decoded."""
    blanks = JSON_BLANKS_SQL
    non_blank = F.expr(f"filter(split(body, '\\n'), l -> trim(BOTH {blanks} FROM l) != '')")
    lines = recordings.where(F.col("layout") == LINE_LAYOUT).select(
        *keep, F.posexplode(non_blank).alias("_pos", "line")
    )
    numbered = lines.withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")
    return decode_text(numbered, "line").drop("line")


def _array_messages(recordings: DataFrame, keep: list[str]) -> DataFrame:
    t = trim_json_blanks(F.col("body"))
    parsed = with_columns_once(
        recordings.where(F.col("layout").isin(*ARRAY_LAYOUTS)).select(*keep, t.alias("_t")),
        {
            "_v": F.try_parse_json(F.concat(F.lit('{"k":'), F.col("_t"), F.lit("}"))),
            "_whole": F.try_parse_json(F.concat(F.lit("["), F.col("_t"), F.lit("]"))).isNotNull(),
        },
    )
    arr = F.when(F.col("_whole"), F.try_variant_get(F.col("_v"), "$.k", "array<variant>"))
    items = parsed.select(*keep, F.posexplode(arr).alias("_pos", "_msg"))
    items = items.withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")
    return decode_variants(items, "_msg").drop("_msg")


def scan_recordings(recordings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """All messages of all bodies with ``reason`` (NULL for valid) and position.

    ``extra`` names further columns of the recording to carry along.
    """
    keep = ["recording_id", "drone_id", *extra]
    cols = [*MESSAGE_COLUMNS, *extra, "reason"]
    return _jsonl_messages(recordings, keep).select(*cols).unionByName(_array_messages(recordings, keep).select(*cols))


def recording_entries(recordings: DataFrame) -> DataFrame:
    """Valid messages of the recordings: recording_id, drone_id, position and entry columns."""
    return scan_recordings(recordings).where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)


def recording_rejects(recordings: DataFrame) -> DataFrame:
    """Bad lines and messages (with position) and unreadable array bodies (position NULL)."""
    bad = scan_recordings(recordings).where(F.col("reason").isNotNull()).select("recording_id", "position", "reason")
    t = trim_json_blanks(F.col("body"))
    whole = (
        F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).isNotNull()
        & F.startswith(t, F.lit("["))
    )
    unreadable = recordings.where(F.col("layout").isin(*ARRAY_LAYOUTS) & ~whole).select(
        "recording_id", F.lit(None).cast("int").alias("position"), F.lit("not_json_array").alias("reason")
    )
    return bad.unionByName(unreadable)
