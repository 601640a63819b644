"""Writers for job outputs: new tables, keyed tables and document exports.

Writers never replace an existing path: a new table must not exist yet,
keyed tables take upserts (see :mod:`quadtrace.sinks.keyed`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quadtrace.sinks.keyed import KeyedTable


def write_new_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes ``df`` as a new table (quarantine, late lines, rejected attitudes, ...)."""
    df.write.mode("errorifexists").format(fmt).save(path)


def keyed_table_for(df: DataFrame, path: str, key: Sequence[str]) -> KeyedTable:
    """A keyed table at ``path`` with the schema of ``df``."""
    return KeyedTable(df.sparkSession, path, key, df.schema)


def upsert_keyed(df: DataFrame, path: str, key: Sequence[str]) -> int:
    """Upserts ``df`` into the keyed table at ``path`` as its next batch; returns the batch id.

    Equal keys are overwritten, other rows kept; running the same upsert again
    leaves the table's content unchanged.
    """
    table = keyed_table_for(df, path, key)
    batch = table.next_batch_id()
    table.upsert(df, batch)
    return batch


def write_documents(documents: DataFrame, folder: str, column: str = "document") -> None:
    """Writes one JSON document per line into a new export folder (text files)."""
    documents.select(column).write.mode("errorifexists").text(folder)
