"""A stored table of decoded lines that decodes every input file once.

Received lines arrive as Parquet files that do not change once written.  Each
refresh decodes the files that the store does not cover yet, however old they
are, into a folder of its own, and then names that folder and its files in the
store's log, in one small file.  Readers see only folders that the log names:
a refresh that stops early leaves nothing behind that counts, and the next one
decodes its files again.

Rows are sorted by message type within each file, so reading a few types skips
most row groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadtrace.schemas import ENTRY_COLUMNS, FIELDS, TELEMETRY_LINES
from quadtrace.sources import decode
from quadtrace.sources.existing import read_if_exists

LOG_SCHEMA = "run int, folder string, file string"
STORED_SCHEMA = T.StructType(
    [
        T.StructField("drone_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("instance", T.LongType()),
        T.StructField("setting", T.BooleanType()),
        T.StructField("fields", FIELDS),
        T.StructField("run", T.IntegerType()),
    ]
)


class EntryStore:
    """The decoded lines of the Parquet table at ``lines_path``, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, lines_path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.lines_path = lines_path.rstrip("/")
        self.root = "/" + self.lines_path.rsplit("/", 1)[-1]

    def _log(self) -> DataFrame | None:
        return read_if_exists(self.spark, f"{self.path}/log", LOG_SCHEMA)

    def exists(self) -> bool:
        return self._log() is not None

    def _open_files(self) -> list[str]:
        """Files of lines that the store does not cover, by their path within the table.

        They come from the listing that Spark's driver holds anyway.
        """
        lines = read_if_exists(self.spark, self.lines_path, TELEMETRY_LINES)
        if lines is None:
            return []
        log = self._log()
        covered = set() if log is None else {r.file for r in log.select("file").collect()}
        return sorted({path.rpartition(self.root)[2] for path in lines.inputFiles()} - covered)

    def _lines_of(self, files: list[str]) -> DataFrame:
        """The lines of some files; the condition on the path keeps Spark from opening the others."""
        lines = self.spark.read.schema(TELEMETRY_LINES).parquet(self.lines_path)
        return lines.where(F.substring_index("_metadata.file_path", self.root, -1).isin(files))

    def refresh(self) -> int:
        """Decodes the files that are not covered yet; returns how many there were."""
        files = self._open_files()
        if not files:
            return 0
        log = self._log()
        run = 1 if log is None else int(log.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]) + 1
        folder = f"rows-{uuid.uuid4().hex}"
        decoded = decode.decode_lines(self._lines_of(files)).withColumn("run", F.lit(run))
        decoded = decoded.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        stored = decoded.select(*STORED_SCHEMA.names).sortWithinPartitions("name")
        stored.write.parquet(f"{self.path}/{folder}")
        entries = self.spark.createDataFrame([(run, folder, name) for name in files], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return len(files)

    def decoded(self) -> DataFrame:
        """All stored lines: entry columns, ``reason`` and ``line`` of invalid ones, and the run that added them."""
        log = self._log()
        folders = [] if log is None else sorted(r.folder for r in log.select("folder").distinct().collect())
        if not folders:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(*[f"{self.path}/{f}" for f in folders])

    def entries(self) -> DataFrame:
        """Valid lines with the run that added them."""
        return self.decoded().where("reason IS NULL").select(*ENTRY_COLUMNS, "run")

    def rejects(self) -> DataFrame:
        """Invalid lines with the reason they failed."""
        return decode.rejects(self.decoded())

    def decoded_with_new_lines(self, names: Iterable[str] | None = None) -> DataFrame:
        """Stored lines and, decoded on the way, those of files that arrived since the last refresh."""
        columns = [c for c in STORED_SCHEMA.names if c != "run"]
        stored = self.decoded().select(*columns)
        if names is not None:
            names = list(names)
            stored = stored.where(F.col("name").isin(names))
        files = self._open_files()
        if not files:
            return stored
        return stored.unionByName(decode.decode_lines(self._lines_of(files), names).select(*columns))
