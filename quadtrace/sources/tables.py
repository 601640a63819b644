"""Readers for the stored input tables.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame; Catalyst prunes the columns and pushes filters into the Parquet
scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadtrace.schemas import TELEMETRY_LINES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spreads a scan that would leave most of the cluster's cores idle.

    Decoding is CPU-bound per row, and a Parquet row group is read by a single
    task however many splits its file is cut into.  When the scan has few
    splits, a pass over the file footers counts those that hold rows; if they
    occupy less than half of the cores, the rows are dealt out evenly.  Large
    inputs hold rows in many splits and pass through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= 4 * cores:
        return df
    busy = df.select(F.spark_partition_id().alias("split")).distinct().count()
    return df.repartition(cores) if 2 * busy < cores else df


def telemetry_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every received line: drone_id, received_at, source, line."""
    return spread(read_table(spark, folder, "telemetry_lines", TELEMETRY_LINES))


def flight_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded flight logs: recording_id, drone_id, layout, uploaded_at, file_name, body."""
    return spread(read_table(spark, folder, "flight_recordings"))


def message_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Declared wire schema, one row per message type and field."""
    return read_table(spark, folder, "message_catalog")


def attitude_store(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed attitude table left by earlier runs."""
    return read_table(spark, folder, "attitude_store")
