"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count runs on the (small, aggregated) side itself.  Larger inputs are
    returned unmarked, so the planner falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
