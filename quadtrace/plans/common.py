"""The first step most jobs share: read the received lines and decode them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quadtrace.sources.decode import decode_lines, entries
from quadtrace.sources.entry_store import EntryStore
from quadtrace.sources.tables import table_path, telemetry_lines


def entry_store(spark: SparkSession, folder: str) -> EntryStore:
    """The folder's store of decoded lines, kept by the ``refresh_entries`` job."""
    return EntryStore(spark, f"{folder.rstrip('/')}/telemetry_entries", table_path(folder, "telemetry_lines"))


def decoded_lines(
    spark: SparkSession, folder: str, names: Iterable[str] | None = None, with_fields: bool = True
) -> DataFrame:
    """All received lines, decoded; from the folder's entry store where it covers them.

    Restricting to ``names`` lets the scan skip parsing lines that cannot carry those types.
    """
    store = entry_store(spark, folder)
    if store.exists():
        return store.decoded_with_new_lines(names)
    return decode_lines(telemetry_lines(spark, folder), names, with_fields=with_fields)


def received_entries(
    spark: SparkSession, folder: str, names: Iterable[str] | None = None, with_fields: bool = True
) -> DataFrame:
    """All valid received lines as typed entries, optionally only some message types."""
    return entries(decoded_lines(spark, folder, names, with_fields))
