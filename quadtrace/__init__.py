"""quadtrace: drone-fleet telemetry analytics on Spark.

Raw ground-station lines (one JSON message each) are decoded into typed
entries, turned into keyed time series (acceleration, attitude, commands,
battery, barometer, gyro), aligned by nearest timestamp, rotated into the
earth frame and scanned for bumps.  Results go to keyed tables that accept
upserts, in batch and in Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters to the scan and keeps
the work inside the JVM.
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
