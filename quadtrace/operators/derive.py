"""Backward differences along each drone's time series.

A drone's whole series would be one window partition, and one drone may hold
a large share of all rows.  The series is therefore cut into time chunks:
differences inside a chunk come from ``lag`` over ``(drone_id, chunk)``;
the first row of each chunk takes its predecessor from the last row of the
nearest earlier non-empty chunk, found on a table with one row per chunk.
Only those first rows take part in the join.  The input is read twice (rows
and chunk boundaries), so it is first written to the shared checkpoint
folder; the work upstream of it runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadtrace.session import cut_lineage

DEFAULT_CHUNK_MS = 600_000


def with_previous(df: DataFrame, values: Sequence[str], chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Adds ``_prev`` = struct(ts_ms, *values) of the drone's preceding row.

    ``df`` holds one row per (drone_id, ts_ms).  The first row of a drone
    gets a NULL ``_prev``.
    """
    df = cut_lineage(df)
    row = F.struct(F.col("ts_ms"), *[F.col(v) for v in values])
    chunked = df.withColumn("_chunk", F.floor(F.col("ts_ms") / F.lit(chunk_ms)).cast("bigint")).withColumn("_row", row)
    w = Window.partitionBy("drone_id", "_chunk").orderBy("ts_ms")
    inner = chunked.withColumn("_prev", F.lag("_row").over(w)).withColumn("_is_last", F.lead("ts_ms").over(w).isNull())
    lasts = inner.where("_is_last").select("drone_id", "_chunk", F.col("_row").alias("_last"))
    carried = lasts.select(
        "drone_id",
        "_chunk",
        F.lag("_last").over(Window.partitionBy("drone_id").orderBy("_chunk")).alias("_carry"),
    )
    firsts = inner.where(F.col("_prev").isNull()).drop("_prev")
    firsts = firsts.join(carried, ["drone_id", "_chunk"], "left").withColumnRenamed("_carry", "_prev")
    rest = inner.where(F.col("_prev").isNotNull())
    return rest.unionByName(firsts).drop("_chunk", "_row", "_is_last")


def derivative(
    df: DataFrame, values: dict[str, str], chunk_ms: int = DEFAULT_CHUNK_MS
) -> DataFrame:
    """Per drone, (v - v_prev) / (ts - ts_prev) per millisecond, stamped with the later ts.

    ``values`` maps output column -> input column.  n rows of a drone give
    n - 1 rows.
    """
    src = list(dict.fromkeys(values.values()))
    p = with_previous(df.select("drone_id", "ts_ms", *src), src, chunk_ms).where(F.col("_prev").isNotNull())
    dt = (F.col("ts_ms") - F.col("_prev.ts_ms")).cast("double")
    return p.select(
        "drone_id",
        "ts_ms",
        *[F.try_divide(F.col(c) - F.col(f"_prev.{c}"), dt).alias(out) for out, c in values.items()],
    )


def running_count(df: DataFrame, flag: str, out: str, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Adds ``out`` = number of rows with ``flag`` true up to and including each row, per drone.

    The prefix sum runs inside (drone, chunk) partitions; each chunk adds the
    total of all earlier chunks of its drone, taken from a table with one row
    per chunk.
    """
    f = F.when(F.col(flag), 1).otherwise(0)
    c = cut_lineage(df).withColumn("_chunk", F.floor(F.col("ts_ms") / F.lit(chunk_ms)).cast("bigint"))
    inner = c.withColumn(
        "_in",
        F.sum(f).over(
            Window.partitionBy("drone_id", "_chunk").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = inner.groupBy("drone_id", "_chunk").agg(F.max("_in").alias("_tot"))
    before = totals.select(
        "drone_id",
        "_chunk",
        F.coalesce(
            F.sum("_tot").over(Window.partitionBy("drone_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    j = inner.join(before, ["drone_id", "_chunk"], "left")
    return j.withColumn(out, (F.col("_in") + F.col("_before")).cast("bigint")).drop("_chunk", "_in", "_before")
