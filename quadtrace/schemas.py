"""Spark types of the decoded telemetry model."""

from pyspark.sql import types as T

VALUE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)

FIELD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("values", T.ArrayType(VALUE)),
    ]
)

FIELDS = T.ArrayType(FIELD)

# Columns of a decoded message, in output order (without drone and receipt time).
MESSAGE_COLUMNS = ["ts_ms", "name", "id", "instance", "setting", "fields"]

ENTRY_COLUMNS = ["drone_id", "received_at"] + MESSAGE_COLUMNS

TELEMETRY_LINES = T.StructType(
    [
        T.StructField("drone_id", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

ATTITUDE = T.StructType(
    [
        T.StructField("ts_ms", T.LongType()),
        T.StructField("roll", T.DoubleType()),
        T.StructField("pitch", T.DoubleType()),
        T.StructField("yaw", T.DoubleType()),
    ]
)
