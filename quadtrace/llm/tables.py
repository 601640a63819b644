"""Intermediate tables of a job, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quadtrace.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once as Parquet and reads it back.

    Later steps then never recompute it, also after an executor is lost, and
    the planner knows its real size when it chooses between join strategies.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
