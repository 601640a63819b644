"""Right-handed rotations of (x, y, z) column triples.

Angles are in radians.  ``rotate_euler`` applies roll about x first, then
pitch about y, then yaw about z: v' = Rz(yaw) Ry(pitch) Rx(roll) v, which
takes body-frame acceleration into the earth frame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = tuple[Column, Column, Column]


def rotate_x(a: Column, v: Vector) -> Vector:
    x, y, z = v
    c, s = F.cos(a), F.sin(a)
    return x, c * y - s * z, s * y + c * z


def rotate_y(a: Column, v: Vector) -> Vector:
    x, y, z = v
    c, s = F.cos(a), F.sin(a)
    return c * x + s * z, y, -s * x + c * z


def rotate_z(a: Column, v: Vector) -> Vector:
    x, y, z = v
    c, s = F.cos(a), F.sin(a)
    return c * x - s * y, s * x + c * y, z


def rotate_euler(roll: Column, pitch: Column, yaw: Column, v: Vector) -> Vector:
    """Rz(yaw) . Ry(pitch) . Rx(roll) . v, angles in radians."""
    return rotate_z(yaw, rotate_y(pitch, rotate_x(roll, v)))


def rotate_euler_degrees(roll: Column, pitch: Column, yaw: Column, v: Vector) -> Vector:
    return rotate_euler(F.radians(roll), F.radians(pitch), F.radians(yaw), v)
