"""Typed measure series from decoded entries.

Each extractor applies one rule of :mod:`quadtrace.operators.measures` (the
message-type filter runs before any array work) and reduces to one row per
``(drone_id, ts_ms)``: the copy received last wins, then the greatest
values.  Taking the latest receipt over all copies equals taking the latest
``last_received_at`` over distinct messages, so the extractors read entries
directly and shuffle only a few typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadtrace.functions.fields import within_attitude_range
from quadtrace.operators import measures
from quadtrace.operators.messages import latest_per_key

KEY = ["drone_id", "ts_ms"]


def _messages(entries: DataFrame, kind: str, entry_name: str | None = None) -> DataFrame:
    rows = measures.measure_rows(entries, {kind: entry_name or measures.DEFAULT_TYPES[kind]})
    return measures.unpack(rows, kind, ["drone_id", "received_at", "ts_ms"])


def acceleration_messages(entries: DataFrame, entry_name: str = "AccelSensor") -> DataFrame:
    """Per-message (x, y, z): exactly three non-empty m/s^2 fields, sorted by name."""
    return _messages(entries, measures.ACC, entry_name)


def keyed_acceleration(messages: DataFrame) -> DataFrame:
    """One sample per key: latest receipt, then greatest (x, y, z)."""
    xyz = ["x", "y", "z"]
    return latest_per_key(messages, KEY, xyz, ["received_at", *xyz])


def acceleration(entries: DataFrame, entry_name: str = "AccelSensor") -> DataFrame:
    """Keyed body-frame acceleration: drone_id, ts_ms, x, y, z (m/s^2)."""
    return keyed_acceleration(acceleration_messages(entries, entry_name))


def attitude_messages(entries: DataFrame) -> DataFrame:
    """Per-message attitudes that pass every rule, range included."""
    return _messages(entries, measures.ATT)


def keyed_angles(messages: DataFrame) -> DataFrame:
    """One attitude row per key: latest receipt, then greatest (roll, pitch, yaw)."""
    rpy = ["roll", "pitch", "yaw"]
    out = latest_per_key(messages, KEY, rpy, ["received_at", *rpy])
    return out.select("drone_id", "ts_ms", "pitch", "roll", "yaw")


def attitude(entries: DataFrame, strict: bool = False) -> DataFrame:
    """Keyed measured attitude in degrees: drone_id, ts_ms, pitch, roll, yaw.

    With ``strict`` an angle beyond +-180 degrees fails the job instead of
    dropping the message.
    """
    if not strict:
        return keyed_angles(attitude_messages(entries))
    rows = measures.unpack(
        measures.measure_rows(entries, [measures.ATT], in_range=False), measures.ATT, ["drone_id", "received_at", "ts_ms"]
    )
    bad = ~within_attitude_range(F.col("roll"), F.col("pitch"), F.col("yaw"))
    message = F.concat(F.lit("attitude out of range: "), F.col("drone_id"), F.lit(" at "), F.col("ts_ms").cast("string"))
    checked = rows.withColumn("roll", F.when(bad, F.raise_error(message)).otherwise(F.col("roll")))
    return keyed_angles(checked)


def desired_messages(entries: DataFrame) -> DataFrame:
    """Per-message commands (degrees) and thrust that pass every rule, range included."""
    return _messages(entries, measures.DES)


def desired_attitude(entries: DataFrame) -> DataFrame:
    """Keyed commanded attitude in degrees: drone_id, ts_ms, pitch, roll, yaw."""
    return keyed_angles(desired_messages(entries).drop("thrust"))


def desired_thrust(entries: DataFrame) -> DataFrame:
    """Keyed commanded thrust (unscaled, -1 while disarmed): drone_id, ts_ms, thrust."""
    return latest_per_key(desired_messages(entries), KEY, ["thrust"], ["received_at", "thrust"])


def attitude_range_rejects(entries: DataFrame) -> DataFrame:
    """Attitude and command messages rejected only for an angle beyond +-180 degrees.

    One row per distinct (drone_id, ts_ms, name, roll, pitch, yaw); one pass
    over the entries finds both message types.
    """
    rows = measures.measure_rows(entries, [measures.ATT, measures.DES], in_range=False)
    v = F.col("v")
    out_of_range = ~within_attitude_range(v[0], v[1], v[2])
    name = F.when(F.col("kind") == measures.ATT, F.lit(measures.DEFAULT_TYPES[measures.ATT])).otherwise(
        F.lit(measures.DEFAULT_TYPES[measures.DES])
    )
    return rows.where(out_of_range).select(
        "drone_id", "ts_ms", name.alias("name"), v[0].alias("roll"), v[1].alias("pitch"), v[2].alias("yaw")
    ).distinct()


BATTERY_COLUMNS = measures.VALUE_NAMES[measures.BAT]


def keyed_battery(messages: DataFrame) -> DataFrame:
    """One battery row per key: latest receipt, then greatest values in column order."""
    return latest_per_key(messages, KEY, BATTERY_COLUMNS, ["received_at", *BATTERY_COLUMNS])


def battery(entries: DataFrame) -> DataFrame:
    """Keyed battery state: voltage, currents and consumed energy (cell count checked, not output)."""
    return keyed_battery(battery_messages(entries))


def battery_messages(entries: DataFrame) -> DataFrame:
    """Per-message battery readings with all required fields and a whole cell count."""
    return _messages(entries, measures.BAT)


def barometer(entries: DataFrame) -> DataFrame:
    """Keyed barometer readings as sent: altitude_m, temperature_c, pressure_kpa."""
    cols = measures.VALUE_NAMES[measures.BARO]
    return latest_per_key(_messages(entries, measures.BARO), KEY, cols, ["received_at", *cols])


def angular_velocity(entries: DataFrame) -> DataFrame:
    """Keyed body rates in deg/s: roll_rate (x), pitch_rate (y), yaw_rate (z)."""
    cols = measures.VALUE_NAMES[measures.GYRO]
    return latest_per_key(_messages(entries, measures.GYRO), KEY, cols, ["received_at", *cols])
