"""Cells of space for joins of places that lie near each other.

Places are put on a sphere and space is cut into cubes.  A straight line is never longer than the way over the
sphere, so places within a distance lie in cubes that the same distance reaches, at every latitude
and across the date line.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharf.functions.geo import EARTH_RADIUS_KM


def _position(lat: Column, lon: Column) -> list[Column]:
    """Kilometres from the centre of the earth along three axes."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [EARTH_RADIUS_KM * part for part in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def cell_of(lat: Column, lon: Column, km: float) -> Column:
    """The cell that a place lies in, for searches within ``km``."""
    return F.xxhash64(*[F.floor(x / (2 * km)) for x in _position(lat, lon)])


def cells_around(lat: Column, lon: Column, km: float) -> Column:
    """All cells, each once, that hold places within ``km`` of a place: up to eight."""
    reach = km * (1 + 1e-9) + 1e-6
    sides = [[F.floor((x + step) / (2 * km)) for step in (-reach, reach)] for x in _position(lat, lon)]
    return F.array_distinct(F.array(*[F.xxhash64(*corner) for corner in product(*sides)]))
