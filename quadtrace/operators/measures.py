"""All measure kinds of a job extracted in one pass over the decoded entries.

A job that needs, say, acceleration and attitude reads each decoded message
once: one projection picks the rule by message type and yields
``(drone_id, received_at, ts_ms, kind, v)`` with the measure values as an
array in a fixed order.  Jobs then shuffle that single frame once, instead of
decoding and shuffling each kind separately.

Rules (field names and units match exactly):

* ``acc``: exactly three non-empty ``m/s^2`` fields, sorted by name (then
  message order), give x, y, z; all three first values must be numbers.
* ``att``: the non-empty ``degrees`` fields are exactly Roll, Pitch, Yaw; the
  last field of each name gives the angle; numbers within [-180, 180].
* ``des``: among non-empty ``%`` fields, Roll, Pitch, Yaw and Thrust exist;
  the last of each name gives a number; angles are -90 x command, within
  [-180, 180]; values are roll, pitch, yaw (degrees) and thrust.
* ``bat``: among non-empty fields (last of each name), Voltage, Current,
  AvgCurrent, PeakCurrent and ConsumedEnergy with unit A, V or mAh and a
  numeric first value, and a unitless whole-number NbCells; values are
  voltage, current, average current, peak current, consumed energy.
* ``gyro``: fields x, y, z with unit ``deg/s`` (last non-empty of each name),
  numeric first values: roll, pitch and yaw rate.
* ``baro``: Altitude ``m``, Temperature ``C``, Pressure ``kPa`` likewise.

With ``in_range=False`` the attitude and command rules skip the +-180 degree
test, which finds the messages rejected only for their range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadtrace.functions.rows import with_columns_once

ACC, ATT, DES, BAT, GYRO, BARO = "acc", "att", "des", "bat", "gyro", "baro"

VALUE_NAMES = {
    ACC: ["x", "y", "z"],
    ATT: ["roll", "pitch", "yaw"],
    DES: ["roll", "pitch", "yaw", "thrust"],
    BAT: ["instant_voltage", "instant_current", "average_current", "peak_current", "consumed_energy"],
    GYRO: ["roll_rate", "pitch_rate", "yaw_rate"],
    BARO: ["altitude_m", "temperature_c", "pressure_kpa"],
}

# Exact (field name, unit) of each value of the named-field kinds.
_NAMED = {
    GYRO: [("x", "deg/s"), ("y", "deg/s"), ("z", "deg/s")],
    BARO: [("Altitude", "m"), ("Temperature", "C"), ("Pressure", "kPa")],
}

DEFAULT_TYPES = {
    ACC: "AccelSensor",
    ATT: "AttitudeState",
    DES: "ActuatorDesired",
    BAT: "FlightBatteryState",
    GYRO: "GyroState",
    BARO: "BaroSensor",
}

_CANDIDATES = {
    ACC: "array_sort(transform(filter(fields, f -> f.unit = 'm/s^2' AND size(f.values) > 0),"
    " (f, i) -> named_struct('name', f.name, 'pos', i, 'value', get(f.values, 0).value)))",
    ATT: "filter(fields, f -> f.unit = 'degrees' AND size(f.values) > 0)",
    DES: "filter(fields, f -> f.unit = '%' AND size(f.values) > 0)",
    BAT: "filter(fields, f -> size(f.values) > 0)",
    GYRO: "filter(fields, f -> size(f.values) > 0)",
    BARO: "filter(fields, f -> size(f.values) > 0)",
}


def _last(c: str, name: str) -> str:
    return f"try_element_at(filter({c}, f -> f.name = '{name}'), -1)"


def _first_value(c: str, name: str) -> str:
    return f"get({_last(c, name)}.values, 0).value"


def _named_value(c: str, name: str, unit: str) -> str:
    return f"get(try_element_at(filter({c}, f -> f.name = '{name}' AND f.unit = '{unit}'), -1).values, 0).value"


def _values_sql(kind: str, c: str, in_range: bool = True) -> str:
    """SQL for the value array of one kind from its candidates column ``c`` (NULL if not qualifying)."""
    limit = 180 if in_range else "double('inf')"
    if kind == ACC:
        vals = [f"get({c}, {i}).value" for i in range(3)]
        ok = f"size({c}) = 3 AND " + " AND ".join(f"{v} IS NOT NULL" for v in vals)
        return f"CASE WHEN {ok} THEN array({', '.join(vals)}) END"
    if kind == ATT:
        names = f"array_distinct(transform({c}, f -> f.name))"
        exact = f"size({names}) = 3 AND array_contains({names}, 'Roll') AND array_contains({names}, 'Pitch') AND array_contains({names}, 'Yaw')"
        vals = [_first_value(c, n) for n in ["Roll", "Pitch", "Yaw"]]
        ok = exact + "".join(f" AND abs({v}) <= {limit}" for v in vals)
        return f"CASE WHEN {ok} THEN array({', '.join(vals)}) END"
    if kind == DES:
        angles = [f"({_first_value(c, n)}) * -90.0 + 0.0" for n in ["Roll", "Pitch", "Yaw"]]
        thrust = _first_value(c, "Thrust")
        ok = " AND ".join(f"abs({a}) <= {limit}" for a in angles) + f" AND {thrust} IS NOT NULL"
        return f"CASE WHEN {ok} THEN array({', '.join(angles)}, {thrust}) END"
    if kind == BAT:
        names = ["Voltage", "Current", "AvgCurrent", "PeakCurrent", "ConsumedEnergy"]
        conds, vals = [], []
        for n in names:
            conds.append(f"{_last(c, n)}.unit IN ('A', 'V', 'mAh') AND {_first_value(c, n)} IS NOT NULL")
            vals.append(_first_value(c, n))
        cells = _first_value(c, "NbCells")
        conds.append(f"{_last(c, 'NbCells')}.unit = '' AND {cells} IS NOT NULL AND {cells} = floor({cells})")
        return f"CASE WHEN {' AND '.join(conds)} THEN array({', '.join(vals)}) END"
    if kind in _NAMED:
        vals = [_named_value(c, n, u) for n, u in _NAMED[kind]]
        ok = " AND ".join(f"{v} IS NOT NULL" for v in vals)
        return f"CASE WHEN {ok} THEN array({', '.join(vals)}) END"
    raise ValueError(f"unknown measure kind {kind!r}")


def _types(kinds: dict[str, str] | list[str]) -> dict[str, str]:
    return {k: DEFAULT_TYPES[k] for k in kinds} if isinstance(kinds, list) else dict(kinds)


def with_measures(rows: DataFrame, kinds: dict[str, str] | list[str], in_range: bool = True) -> DataFrame:
    """Puts ``kind`` and ``v`` in place of ``fields``; rows that don't qualify keep a NULL ``v``."""
    types = _types(kinds)
    staged = with_columns_once(
        rows, {f"_c_{k}": F.expr(f"CASE WHEN name = '{t}' THEN {_CANDIDATES[k]} END") for k, t in types.items()}
    )
    kind = F.lit(None).cast("string")
    v: Column = F.lit(None).cast("array<double>")
    for k, t in types.items():
        kind = F.when(F.col("name") == t, F.lit(k)).otherwise(kind)
        v = F.when(F.col("name") == t, F.expr(_values_sql(k, f"_c_{k}", in_range))).otherwise(v)
    return with_columns_once(staged.drop("fields"), {"kind": kind, "v": v}).drop(*[f"_c_{k}" for k in types])


def measure_rows(entries: DataFrame, kinds: dict[str, str] | list[str], in_range: bool = True) -> DataFrame:
    """Qualifying messages of the given kinds: drone_id, received_at, ts_ms, kind, v.

    ``kinds`` maps a kind to the message type it is read from (a list uses the
    default types).  Rows of other types are dropped before any array work.
    """
    e = entries.where(F.col("name").isin(list(_types(kinds).values()))).select("drone_id", "received_at", "ts_ms", "name", "fields")
    return with_measures(e, kinds, in_range).where(F.col("v").isNotNull()).select("drone_id", "received_at", "ts_ms", "kind", "v")


def keyed(rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per (drone_id, ts_ms, kind): the latest received, then the greatest values.

    ``extra_keys`` are columns determined by the key (such as a window start)
    kept for the caller's partitioning.
    """
    keys = ["drone_id", *(extra_keys or []), "ts_ms", "kind"]
    best = F.max_by(F.col("v"), F.struct(F.col("received_at"), F.col("v")))
    return rows.groupBy(*keys).agg(best.alias("v"))


def unpack(rows: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Rows of one kind with named value columns."""
    cols = [F.col("v")[i].alias(n) for i, n in enumerate(VALUE_NAMES[kind])]
    base = [c for c in rows.columns if c not in ("kind", "v")] if keep is None else keep
    return rows.where(F.col("kind") == kind).select(*base, *cols)
