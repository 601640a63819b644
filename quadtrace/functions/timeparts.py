"""Event-time windows and buckets on epoch-millisecond columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start(ts_ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned window [w, w + width) holding ts_ms."""
    return ts_ms - F.pmod(ts_ms, F.lit(width_ms).cast("bigint"))


def bucket(ts_ms: Column, width_ms: int) -> Column:
    """floor(ts_ms / width) as a bucket number."""
    return F.floor(ts_ms / F.lit(width_ms)).cast("bigint")


def received_ms(received_at: Column) -> Column:
    """Receipt time truncated to whole milliseconds since the epoch."""
    return F.unix_millis(received_at)


def lateness_ms(received_at: Column, ts_ms: Column) -> Column:
    """How long after its own event time a line arrived (negative: early)."""
    return received_ms(received_at) - ts_ms


def on_time(received_at: Column, ts_ms: Column, limit_ms: int = 2000) -> Column:
    """True when the lateness lies in [-limit, limit]."""
    late = lateness_ms(received_at, ts_ms)
    return (late >= -limit_ms) & (late <= limit_ms)
