"""Message identity and keyed selection.

A message is identified by its drone and its whole decoded content, so
replayed and resent copies collapse into one row.  Keyed tables keep one row
per key: the latest received copy wins, then a deterministic tie-break on the
values, so results do not depend on shuffle order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ["drone_id", "ts_ms", "name", "id", "instance", "setting", "fields"]


def distinct_messages(entries: DataFrame) -> DataFrame:
    """One row per distinct message with first/last receipt time and copy count.

    A hash aggregate on the full content: copies within a partition combine
    map-side before the shuffle, and the key spreads by timestamp, so one busy
    drone does not land in one task.
    """
    return entries.groupBy(*MESSAGE_KEY).agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Keeps, per key, the values of the row with the greatest ``order`` tuple.

    ``max_by`` over a struct is a partial aggregate: it shrinks each map-side
    partition to one row per key before the shuffle.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    best = F.max_by(F.struct(*values), F.struct(*order_cols)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])
