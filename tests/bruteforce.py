"""Plain-Python statements of the telemetry rules, for checking the Spark jobs.

Written for clarity, not speed: every rule is applied row by row with the
standard library, so a disagreement points at the Spark plan.
"""

from __future__ import annotations

import json
import math
import statistics
from collections import defaultdict
from datetime import datetime, timezone

ENVELOPE = ["fields", "gcs_timestamp_ms", "id", "instance", "name", "setting"]


def _strict_object(t):
    def bad(_):
        raise ValueError

    def pairs(kv):
        if len({k for k, _ in kv}) != len(kv):
            raise ValueError
        return dict(kv)

    return json.loads(t, parse_constant=bad, object_pairs_hook=pairs)


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def decode(line):
    """(reason, message) for one line; message is (ts, name, id, instance, setting, fields)."""
    t = line.strip(" \t\r\n")
    if t == "":
        return "blank", None
    try:
        v = _strict_object(t)
    except Exception:
        return "not_json", None
    return decode_value(v)


def decode_value(v):
    if not isinstance(v, dict):
        return "not_json", None
    missing = any(v.get(k) is None for k in ENVELOPE)
    fl = v.get("fields")
    if isinstance(fl, list):
        for f in fl:
            if isinstance(f, dict):
                if any(f.get(k) is None for k in ["name", "type", "unit", "values"]):
                    missing = True
                vs = f.get("values")
                if isinstance(vs, list):
                    for x in vs:
                        if isinstance(x, dict) and (x.get("name") is None or "value" not in x):
                            missing = True
    if missing:
        return "missing_key", None
    bad = not (
        _is_int(v["gcs_timestamp_ms"])
        and _is_int(v["instance"])
        and isinstance(v["id"], str)
        and isinstance(v["name"], str)
        and isinstance(v["setting"], bool)
        and isinstance(fl, list)
    )
    if not bad:
        for f in fl:
            if not isinstance(f, dict) or not all(isinstance(f[k], str) for k in ["name", "type", "unit"]):
                bad = True
            elif not isinstance(f["values"], list) or any(
                not isinstance(x, dict) or not isinstance(x["name"], str) for x in f["values"]
            ):
                bad = True
    if bad:
        return "bad_type", None

    def conv(x):
        val = x["value"]
        if isinstance(val, (int, float)) and not isinstance(val, bool):
            return (x["name"], float(val), None)
        if isinstance(val, str):
            return (x["name"], None, val)
        return (x["name"], None, None)

    fields = tuple((f["name"], f["type"], f["unit"], tuple(conv(x) for x in f["values"])) for f in fl)
    return None, (v["gcs_timestamp_ms"], v["name"], v["id"], v["instance"], v["setting"], fields)


def entries(rows):
    """rows: iterable of (drone_id, received_at, line) -> list of (drone, received_at, msg)."""
    out = []
    for drone, rec, line in rows:
        reason, msg = decode(line)
        if reason is None:
            out.append((drone, rec, msg))
    return out


def _first(f):
    return f[3][0][1] if f[3] else None


def _latest(items):
    """items: dict key -> list of (received_at, values) -> key -> values of the max."""
    return {k: max(v)[1] for k, v in items.items()}


def acceleration(ents, entry_name="AccelSensor"):
    acc = defaultdict(list)
    for drone, rec, (ts, name, _i, _n, _s, fields) in ents:
        if name != entry_name:
            continue
        cand = [(f[0], i, _first(f)) for i, f in enumerate(fields) if f[2] == "m/s^2" and f[3]]
        if len(cand) != 3:
            continue
        cand.sort(key=lambda c: (c[0], c[1]))
        xyz = tuple(c[2] for c in cand)
        if any(v is None for v in xyz):
            continue
        acc[(drone, ts)].append(((rec, *xyz), xyz))
    return _latest(acc)


def _last_named(fields, name, cond=lambda f: True):
    hit = [f for f in fields if f[0] == name and f[3] and cond(f)]
    return hit[-1] if hit else None


def attitude(ents):
    att = defaultdict(list)
    for drone, rec, (ts, name, _i, _n, _s, fields) in ents:
        if name != "AttitudeState":
            continue
        deg = [f for f in fields if f[2] == "degrees" and f[3]]
        if {f[0] for f in deg} != {"Roll", "Pitch", "Yaw"}:
            continue
        rpy = tuple(_first(_last_named(deg, n)) for n in ["Roll", "Pitch", "Yaw"])
        if any(v is None or abs(v) > 180 for v in rpy):
            continue
        att[(drone, ts)].append(((rec, *rpy), rpy))
    return _latest(att)


def rotate(roll, pitch, yaw, v):
    x, y, z = v
    r, p, w = math.radians(roll), math.radians(pitch), math.radians(yaw)
    x, y, z = x, math.cos(r) * y - math.sin(r) * z, math.sin(r) * y + math.cos(r) * z
    x, y, z = math.cos(p) * x + math.sin(p) * z, y, -math.sin(p) * x + math.cos(p) * z
    x, y, z = math.cos(w) * x - math.sin(w) * y, math.sin(w) * x + math.cos(w) * y, z
    return x, y, z


def nearest(samples, attitudes, window_ms, tail="nearest"):
    """samples: key -> payload; attitudes: key -> rpy -> key -> (att_ts, rpy)."""
    by_window = defaultdict(list)
    for (drone, ts), rpy in attitudes.items():
        by_window[(drone, ts - ts % window_ms)].append((ts, rpy))
    out = {}
    for (drone, t) in samples:
        cands = sorted(by_window.get((drone, t - t % window_ms), []))
        if not cands:
            continue
        later = [a for a in cands if a[0] > t]
        if tail == "first" and not later:
            out[(drone, t)] = cands[0]
            continue
        out[(drone, t)] = min(cands, key=lambda a: (abs(a[0] - t), a[0]))
    return out


def outliers(series, window_ms, threshold, n_stdev, scope="drone"):
    """series: (drone, ts) -> z -> set of keys that are bumps."""
    groups = defaultdict(list)
    for (drone, ts), z in series.items():
        if math.isnan(z):
            continue
        w = ts - ts % window_ms
        groups[(drone, w) if scope == "drone" else w].append(((drone, ts), z))
    bumps = {}
    for rows in groups.values():
        n = len(rows)
        if n < 2:
            continue
        zs = [z for _, z in rows]
        m = statistics.fmean(zs)
        s = statistics.stdev(zs)
        for k, z in rows:
            if abs(z - m) >= max(abs(m) * threshold, s * n_stdev):
                bumps[k] = z
    return bumps


def strongest_per_bucket(bumps, bucket_ms=2000):
    best = {}
    for (drone, ts), z in bumps.items():
        b = (drone, ts // bucket_ms)
        cand = (abs(z), -ts, z)
        if b not in best or cand > best[b][0]:
            best[b] = (cand, (drone, ts), z)
    return {k: z for _, k, z in best.values()}


def normalized(ents, window_ms=5000, threshold=0.75, n_stdev=2.5, tail="nearest", bucket=True):
    acc = acceleration(ents)
    att = attitude(ents)
    pairs = nearest(acc, att, window_ms, tail)
    rotated = {}
    for k, (ats, rpy) in pairs.items():
        rotated[k] = rotate(*rpy, acc[k])[2]
    bumps = outliers(rotated, window_ms, threshold, n_stdev)
    return strongest_per_bucket(bumps) if bucket else bumps


def event_date(ts_ms):
    d = datetime.fromtimestamp(ts_ms // 1000, tz=timezone.utc)
    return d.strftime("%a %b %d %H:%M:%S UTC %Y")


def desired(ents, in_range=True):
    """(drone, ts) -> (roll, pitch, yaw, thrust) with angles in degrees."""
    out = defaultdict(list)
    for drone, rec, (ts, name, _i, _n, _s, fields) in ents:
        if name != "ActuatorDesired":
            continue
        pct = [f for f in fields if f[2] == "%" and f[3]]
        vals = [_last_named(pct, n) for n in ["Roll", "Pitch", "Yaw", "Thrust"]]
        if any(v is None or _first(v) is None for v in vals):
            continue
        r, p, y, t = (_first(v) for v in vals)
        angles = tuple(a * -90.0 + 0.0 for a in (r, p, y))
        if in_range and any(abs(a) > 180 for a in angles):
            continue
        out[(drone, ts)].append(((rec, *angles, t), (*angles, t)))
    return out


def battery(ents):
    out = defaultdict(list)
    names = ["Voltage", "Current", "AvgCurrent", "PeakCurrent", "ConsumedEnergy"]
    for drone, rec, (ts, name, _i, _n, _s, fields) in ents:
        if name != "FlightBatteryState":
            continue
        picked = [_last_named(fields, n) for n in names]
        if any(f is None or f[2] not in ("A", "V", "mAh") or _first(f) is None for f in picked):
            continue
        cells = _last_named(fields, "NbCells")
        if cells is None or cells[2] != "" or _first(cells) is None or _first(cells) != math.floor(_first(cells)):
            continue
        vals = tuple(_first(f) for f in picked)
        out[(drone, ts)].append(((rec, vals[0]), vals))
    return {k: max(v)[1] for k, v in out.items()}


def named(ents, entry_name, spec):
    """spec: [(field name, unit)] -> (drone, ts) -> values, latest receipt then greatest values."""
    out = defaultdict(list)
    for drone, rec, (ts, name, _i, _n, _s, fields) in ents:
        if name != entry_name:
            continue
        picked = [_last_named(fields, n, lambda f, u=u: f[2] == u) for n, u in spec]
        if any(f is None or _first(f) is None for f in picked):
            continue
        vals = tuple(_first(f) for f in picked)
        out[(drone, ts)].append(((rec, *vals), vals))
    return _latest(out)
