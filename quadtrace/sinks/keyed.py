"""Keyed tables with upserts on plain Parquet.

Every upsert writes its rows into a folder of its own and then adds one line
per table to the tables' log, in a single small file.  Readers see exactly the
folders that the log names, so an upsert shows as a whole or not at all, also
across several tables that share a log, and no writer ever replaces files that
a reader may be using.

Of rows with equal keys the one upserted last counts, whoever wrote it; a
tombstone (``_deleted``) removes its key.  A batch that is replayed after a
failure takes the place, and the age, of its earlier attempt.

:func:`compact` rewrites tables as one folder each with one row per key, and
the log switches readers over.  Batches written meanwhile stay in force.  Folders
out of use are kept, so earlier versions stay readable until the storage's own
retention removes them (:meth:`KeyedTable.retired_folders` lists them).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadtrace.sources.existing import read_if_exists

BATCH_WRITER = "batch"
COMPACTION = "compaction"
LOG_SCHEMA = "version bigint, table string, writer string, batch bigint, written bigint, folder string, replaces array<string>"


class TableLog:
    """The upserts of the keyed tables in one folder, a row per table and batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def rows(self) -> DataFrame:
        stored = read_if_exists(self.spark, self.path, LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA) if stored is None else stored

    def version(self) -> int:
        """The number of the last commit, 0 before the first."""
        return int(self.rows().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0])

    def commit(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def live_folders(self, table: str, version: int | None = None) -> list[str]:
        """Folders that hold the table's rows now, or as they were at ``version``."""
        rows = self.rows().where(F.col("table") == table)
        if version is not None:
            rows = rows.where(F.col("version") <= version)
        replaced = rows.select(F.explode("replaces").alias("folder"))
        return sorted(r.folder for r in rows.join(replaced, "folder", "left_anti").select("folder").collect())


@dataclass
class Change:
    """Rows to upsert into a table and, optionally, keys to remove from it."""

    rows: DataFrame
    deletes: DataFrame | None = None


class KeyedTable:
    """A keyed Parquet table at ``path``.

    ``key`` are the stored key columns.  ``resolve`` optionally turns stored
    rows into what readers get, when several stored keys can meet in one; then
    ``fold`` packs the stored rows into one row for each that readers get, and
    ``unfold`` undoes it.  Tables that are upserted together share a ``log``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: T.StructType,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        unfold: Callable[[DataFrame], DataFrame] | None = None,
        log: TableLog | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self.key = list(key)
        self.schema = schema
        self.columns = [f.name for f in schema.fields if f.name not in self.key]
        self.resolve, self.fold, self.unfold = resolve, fold, unfold
        self.log = log or TableLog(spark, f"{self.path}/log")
        self.stored_schema = T.StructType(
            [*(T.StructField(f.name, f.dataType) for f in schema.fields), T.StructField("_deleted", T.BooleanType()), T.StructField("_written", T.LongType())]
        )

    def write_folder(self, rows: DataFrame) -> str:
        """Writes stored rows into a new folder, which counts once the log names it."""
        folder = f"rows-{uuid.uuid4().hex}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.stored_schema.fields]).write.parquet(f"{self.path}/{folder}")
        return folder

    def changed_rows(self, change: Change, written: int) -> DataFrame:
        """The rows of an upsert, with a tombstone for each deleted key that it doesn't set."""
        out = change.rows.select(*[f.name for f in self.schema.fields]).withColumn("_deleted", F.lit(False))
        if change.deletes is not None:
            gone = change.deletes.select(*self.key).distinct().join(change.rows.select(*self.key), self.key, "left_anti")
            out = out.unionByName(gone.withColumn("_deleted", F.lit(True)), allowMissingColumns=True)
        return out.withColumn("_written", F.lit(written))

    def next_batch_id(self, writer: str = BATCH_WRITER) -> int:
        own = self.log.rows().where((F.col("table") == self.name) & (F.col("writer") == writer))
        return int(own.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]) + 1

    def upsert(self, rows: DataFrame, batch_id: int, deletes: DataFrame | None = None, writer: str = BATCH_WRITER) -> None:
        """Upserts ``rows`` and removes the keys in ``deletes``, as batch ``batch_id`` of ``writer``."""
        upsert_together([(self, Change(rows, deletes))], batch_id, writer)

    def _current(self, version: int | None) -> DataFrame:
        """The newest stored row of every key, tombstones included."""
        folders = self.log.live_folders(self.name, version)
        if not folders:
            return self.spark.createDataFrame([], self.stored_schema)
        stored = self.spark.read.schema(self.stored_schema).parquet(*[f"{self.path}/{f}" for f in folders])
        if self.unfold:
            stored = self.unfold(stored)
        rest = [*self.columns, "_deleted", "_written"]
        newest = F.max_by(F.struct(*rest), F.struct("_written", *rest)).alias("_r")
        return stored.groupBy(*self.key).agg(newest).select(*self.key, "_r.*").where("NOT _deleted")

    def stored_rows(self, version: int | None = None) -> DataFrame:
        """One row per stored key."""
        return self._current(version).select(*[f.name for f in self.schema.fields])

    def read(self, version: int | None = None) -> DataFrame:
        """The table as readers get it, now or at an earlier version of the log."""
        current = self.stored_rows(version)
        return self.resolve(current) if self.resolve else current

    def stored_count(self) -> int:
        """Rows in the folders in use, counting every version of a key."""
        folders = self.log.live_folders(self.name)
        return self.spark.read.parquet(*[f"{self.path}/{f}" for f in folders]).count() if folders else 0

    def retired_folders(self) -> DataFrame:
        """Paths (folder) that no current reader needs."""
        replaced = self.log.rows().where(F.col("table") == self.name).select(F.explode("replaces").alias("folder"))
        return replaced.distinct().select(F.concat(F.lit(f"{self.path}/"), "folder").alias("folder"))


def upsert_together(changes: list[tuple[KeyedTable, Change]], batch_id: int, writer: str = BATCH_WRITER) -> None:
    """Upserts tables that share a log as one commit: readers see all of the batch or nothing."""
    log = changes[0][0].log
    own = (F.col("writer") == writer) & (F.col("batch") == batch_id)
    known = log.rows().agg(
        F.coalesce(F.max("version"), F.lit(0)).alias("version"),
        F.min(F.when(own, F.col("written"))).alias("written"),
        F.collect_list(F.when(own, F.struct("table", "folder"))).alias("earlier"),
    ).first()
    version = known.version + 1
    written = known.written if known.written is not None else version
    entries = []
    for table, change in changes:
        folder = table.write_folder(table.changed_rows(change, written))
        replaces = [e.folder for e in known.earlier if e.table == table.name]
        entries.append((version, table.name, writer, batch_id, written, folder, replaces))
    log.commit(entries)


def compact(tables: Sequence[KeyedTable]) -> None:
    """Rewrites tables that share a log so that each holds one row per key that readers get.

    Tables that already do are left alone.  If the job stops early, the log
    still names the old folders and nothing is lost.
    """
    log = tables[0].log
    version = log.version()
    entries = []
    for table in tables:
        folders = log.live_folders(table.name, version)
        if len(folders) < 2 and all(r.writer == COMPACTION for r in log.rows().where(F.col("folder").isin(folders)).select("writer").collect()):
            continue
        current = table._current(version)
        folder = table.write_folder(table.fold(current) if table.fold else current)
        entries.append((version + 1, table.name, COMPACTION, version + 1, version, folder, folders))
    if entries:
        log.commit(entries)
