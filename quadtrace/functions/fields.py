"""Column functions on attitude angles and command fractions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def command_to_degrees(command: Column) -> Column:
    """A command fraction as an angle: -90 degrees per unit; 0 stays 0.0, never -0.0."""
    return command * F.lit(-90.0) + F.lit(0.0)


def degrees_to_command(angle: Column) -> Column:
    """Inverse of :func:`command_to_degrees`: angle * -2 / 180; 0 stays 0.0."""
    return angle * F.lit(-2.0) / F.lit(180.0) + F.lit(0.0)


def within_attitude_range(*angles: Column) -> Column:
    """True when every angle lies in [-180, 180] degrees."""
    cond = F.lit(True)
    for a in angles:
        cond = cond & (F.abs(a) <= F.lit(180.0))
    return cond
