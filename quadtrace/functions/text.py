"""Console event lines and decimal text for doubles."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

# The formatter below travels with the task, so Python workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Date as a JVM Date prints it, always in UTC: 'Mon May 04 06:12:03 UTC 2026'.
EVENT_DATE_PATTERN = "EEE MMM dd HH:mm:ss 'UTC' yyyy"

BUMP_MESSAGE = "BUMP DETECTED"


def _shortest(x: float) -> str | None:
    if x is None or np.isnan(x):
        return None
    if np.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return np.format_float_positional(x, unique=True, trim="0")


@pandas_udf(T.StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """Shortest positional decimal that reads back as the same double.

    Always has a digit after the point (-5.0, 0.25, 0.000123); never uses an
    exponent.  Arrow-batched; used only on the few rows that are reported.
    """
    return values.map(_shortest, na_action="ignore")


def utc_date_text(ts_ms: Column) -> Column:
    """ts_ms in UTC, truncated to the second, written like 'Mon May 04 06:12:03 UTC 2026'.

    The wall clock is built as TIMESTAMP_NTZ so the session time zone plays no part.
    """
    seconds = F.floor(ts_ms / F.lit(1000)).cast("bigint")
    wall = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(wall, EVENT_DATE_PATTERN)


def event_line(drone_id: Column, ts_ms: Column, value: Column, message: str = BUMP_MESSAGE) -> Column:
    """'<drone> @ <date>:<TAB><message>:<TAB><value>' as printed on the console."""
    return F.concat(
        drone_id,
        F.lit(" @ "),
        utc_date_text(ts_ms),
        F.lit(":\t"),
        F.lit(message),
        F.lit(":\t"),
        shortest_decimal(value),
    )
