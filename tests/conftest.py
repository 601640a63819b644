import json
import os
from datetime import datetime, timedelta, timezone

import pytest

from quadtrace.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoint")
    s = build_session("local[4]", shuffle_partitions=8, **{"spark.checkpoint.dir": str(ckpt)})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_folder():
    path = os.path.join(DATA_DIR, "odd")
    if not os.path.isdir(path):
        path = os.path.join(DATA_DIR, "sf0.001")
    return path


BASE_MS = 1_777_874_400_000  # 2026-05-04 06:00:00 UTC


def field(name, unit, *values, ftype="float32"):
    return {"name": name, "type": ftype, "unit": unit, "values": [{"name": str(i), "value": v} for i, v in enumerate(values)]}


def message(name, fields, ts_ms, msg_id="0A0B0C0D", instance=0, setting=False):
    return json.dumps(
        {"fields": fields, "gcs_timestamp_ms": ts_ms, "id": msg_id, "instance": instance, "name": name, "setting": setting},
        separators=(",", ":"),
    )


def accel(ts_ms, x, y, z, name="AccelSensor"):
    return message(name, [field("x", "m/s^2", x), field("y", "m/s^2", y), field("z", "m/s^2", z)], ts_ms)


def attitude(ts_ms, roll, pitch, yaw):
    return message(
        "AttitudeState",
        [field("q1", "", 1.0), field("Roll", "degrees", roll), field("Pitch", "degrees", pitch), field("Yaw", "degrees", yaw)],
        ts_ms,
    )


def desired(ts_ms, roll, pitch, yaw, thrust):
    return message(
        "ActuatorDesired",
        [field("Roll", "%", roll), field("Pitch", "%", pitch), field("Yaw", "%", yaw), field("Thrust", "%", thrust)],
        ts_ms,
    )


def at(ms):
    """A receipt timestamp from epoch milliseconds."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)


def lines_df(spark, rows):
    """rows: (drone_id, received_ms, line) -> a telemetry_lines DataFrame."""
    data = [(d, at(r), "tcp://test:1", line) for d, r, line in rows]
    return spark.createDataFrame(data, "drone_id string, received_at timestamp, source string, line string")
