"""Keyed measure tables and series derived from them.

Each job decodes only the message types it needs (lines that cannot carry
them are skipped before parsing) and returns one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadtrace.functions.fields import degrees_to_command
from quadtrace.operators import align, derive, detect, extract, measures
from quadtrace.plans import bumps
from quadtrace.plans.common import received_entries

ATTITUDE = ["AttitudeState"]
DESIRED = ["ActuatorDesired"]


def raw_acceleration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Body-frame acceleration (x, y, z) from AccelSensor messages."""
    return extract.acceleration(received_entries(spark, folder, ["AccelSensor"]))


def accel_state_series(spark: SparkSession, folder: str) -> DataFrame:
    """Acceleration from the estimator's AccelState messages, same rules as the sensor."""
    return extract.acceleration(received_entries(spark, folder, ["AccelState"]), "AccelState")


def actual_attitude_table(spark: SparkSession, folder: str) -> DataFrame:
    """Measured attitude (pitch, roll, yaw in degrees) from AttitudeState messages."""
    return extract.attitude(received_entries(spark, folder, ATTITUDE))


def desired_attitude_table(spark: SparkSession, folder: str) -> DataFrame:
    """Commanded attitude in degrees (-90 x command) from ActuatorDesired messages."""
    return extract.desired_attitude(received_entries(spark, folder, DESIRED))


def desired_thrust_series(spark: SparkSession, folder: str) -> DataFrame:
    """Commanded thrust from the same qualifying ActuatorDesired messages."""
    return extract.desired_thrust(received_entries(spark, folder, DESIRED))


def power_table(spark: SparkSession, folder: str) -> DataFrame:
    """Battery voltage, currents and consumed energy from FlightBatteryState messages."""
    return extract.battery(received_entries(spark, folder, ["FlightBatteryState"]))


def barometer_series(spark: SparkSession, folder: str) -> DataFrame:
    """Barometric altitude, temperature and pressure as sent."""
    return extract.barometer(received_entries(spark, folder, ["BaroSensor"]))


def angular_velocity_series(spark: SparkSession, folder: str) -> DataFrame:
    """Body angular rates (deg/s) from GyroState messages."""
    return extract.angular_velocity(received_entries(spark, folder, ["GyroState"]))


def attitude_range_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Attitude and command messages rejected only for an angle beyond +-180 degrees."""
    return extract.attitude_range_rejects(received_entries(spark, folder, ATTITUDE + DESIRED))


def combined_state(spark: SparkSession, folder: str) -> DataFrame:
    """One state row per drone and sampled instant: attitude, angular velocity, acceleration.

    One decode pass extracts the three kinds; one aggregation on
    (drone_id, ts_ms) de-duplicates each kind and lines them up, so no join is
    needed.  No value is carried over from other instants.
    """
    e = received_entries(spark, folder, ["AttitudeState", "GyroState", "AccelSensor"])
    k = measures.keyed(measures.measure_rows(e, [measures.ATT, measures.GYRO, measures.ACC]))
    v = F.col("v")

    def of(kind: str, names: list[str], order: list[int]) -> F.Column:
        part = F.struct(*[v[i].alias(n) for n, i in zip(names, order)])
        return F.max(F.when(F.col("kind") == kind, part)).alias(kind)

    return k.groupBy("drone_id", "ts_ms").agg(
        of(measures.ATT, ["roll", "pitch", "yaw"], [0, 1, 2]),
        of(measures.GYRO, ["yaw_rate", "pitch_rate", "roll_rate"], [2, 1, 0]),
        of(measures.ACC, ["x", "y", "z"], [0, 1, 2]),
    ).select(
        "drone_id",
        "ts_ms",
        F.col(measures.ATT).alias("attitude"),
        F.col(measures.GYRO).alias("angular_vel"),
        F.col(measures.ACC).alias("acceleration"),
    )


def command_fraction_attitude(spark: SparkSession, folder: str) -> DataFrame:
    """Measured attitude as the command fractions that would request it."""
    att = extract.attitude(received_entries(spark, folder, ATTITUDE))
    return att.select(
        "drone_id",
        "ts_ms",
        degrees_to_command(F.col("roll")).alias("roll_cmd"),
        degrees_to_command(F.col("pitch")).alias("pitch_cmd"),
        degrees_to_command(F.col("yaw")).alias("yaw_cmd"),
    )


def attitude_history(spark: SparkSession, folder: str, window_ms: int = 2000) -> DataFrame:
    """Each drone's attitudes per event-time window as one time-sorted list."""
    return align.attitude_history(extract.attitude(received_entries(spark, folder, ATTITUDE)), window_ms)


def attitude_window_bounds(spark: SparkSession, folder: str, window_ms: int = 2000) -> DataFrame:
    """Per drone and window: number of attitudes, first and last timestamp."""
    return align.attitude_window_bounds(extract.attitude(received_entries(spark, folder, ATTITUDE)), window_ms)


def vertical_accel_window_stats(spark: SparkSession, folder: str, window_ms: int = 2000) -> DataFrame:
    """Per drone and window: n, mean, sample deviation, min and max of raw z."""
    return detect.window_stats(extract.acceleration(received_entries(spark, folder, ["AccelSensor"])), "z", window_ms)


def vertical_accel_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per drone: exact count and approximate 1st, 50th, 99th percentiles of raw z.

    ``percentile_approx`` merges per-partition sketches, so a drone with a
    large share of rows is summarised without gathering its values; the rank
    error is at most n / accuracy.
    """
    acc = extract.acceleration(received_entries(spark, folder, ["AccelSensor"])).where(~F.isnan("z"))
    q = F.percentile_approx("z", [0.01, 0.5, 0.99], accuracy)
    return (
        acc.groupBy("drone_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("drone_id", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"))
    )


def earth_frame_acceleration(spark: SparkSession, folder: str, window_ms: int = 5000) -> DataFrame:
    """Acceleration rotated into the earth frame with the nearest attitude in its window.

    One decode pass yields both kinds; one shuffle on (drone, window) serves
    de-duplication and the as-of lookup.
    """
    e = received_entries(spark, folder, ["AccelSensor", "AttitudeState"])
    k = bumps.windowed_measures(measures.measure_rows(e, [measures.ACC, measures.ATT]), window_ms)
    j = align.nearest_of(k, measures.ACC, measures.ATT, ["drone_id", "window_start_ms"])
    return align.rotate_sample(j).select("drone_id", "ts_ms", "window_start_ms", "attitude_ts_ms", "x", "y", "z")


def desired_actual_attitude_table(spark: SparkSession, folder: str, window_ms: int = 250) -> DataFrame:
    """Each commanded attitude paired with the nearest measured one in its 250 ms window."""
    e = received_entries(spark, folder, ATTITUDE + DESIRED)
    k = bumps.windowed_measures(measures.measure_rows(e, [measures.DES, measures.ATT]), window_ms)
    j = align.nearest_of(k, measures.DES, measures.ATT, ["drone_id", "window_start_ms"])
    return j.select(
        "drone_id",
        "ts_ms",
        F.col("v")[1].alias("d_pitch"),
        F.col("v")[0].alias("d_roll"),
        F.col("v")[2].alias("d_yaw"),
        F.col("attitude.pitch").alias("a_pitch"),
        F.col("attitude.roll").alias("a_roll"),
        F.col("attitude.yaw").alias("a_yaw"),
    )


def tracking_error(pairs: DataFrame, minute_ms: int = 60_000) -> DataFrame:
    """Per drone and minute: pair count and mean absolute roll, pitch and yaw error.

    The yaw error is wrapped into [-180, 180) before taking its magnitude.
    """
    yaw_err = F.pmod(F.col("d_yaw") - F.col("a_yaw") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return (
        pairs.withColumn("minute_start_ms", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(minute_ms)))
        .groupBy("drone_id", "minute_start_ms")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg(F.abs(F.col("d_roll") - F.col("a_roll"))).alias("mae_roll"),
            F.avg(F.abs(F.col("d_pitch") - F.col("a_pitch"))).alias("mae_pitch"),
            F.avg(F.abs(yaw_err)).alias("mae_yaw"),
        )
    )


def attitude_tracking_error(spark: SparkSession, folder: str) -> DataFrame:
    """How closely measured attitude followed the command, per drone and minute."""
    return tracking_error(desired_actual_attitude_table(spark, folder))


def vertical_jerk(spark: SparkSession, folder: str) -> DataFrame:
    """Backward difference of raw z per millisecond along each drone's series."""
    acc = extract.acceleration(received_entries(spark, folder, ["AccelSensor"])).where(~F.isnan("z"))
    return derive.derivative(acc, {"jerk": "z"})


def attitude_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Roll, pitch and yaw rates (degrees per ms) along each drone's attitudes; yaw not unwrapped."""
    att = extract.attitude(received_entries(spark, folder, ATTITUDE))
    return derive.derivative(att, {"roll_rate": "roll", "pitch_rate": "pitch", "yaw_rate": "yaw"})


def battery_drain_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Consumed-energy and voltage rates per millisecond along each drone's battery rows."""
    power = extract.battery(received_entries(spark, folder, ["FlightBatteryState"]))
    return derive.derivative(power, {"energy_rate": "consumed_energy", "voltage_rate": "instant_voltage"})
