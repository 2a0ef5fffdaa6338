"""Built-in column expressions for bounds, rounding, grid cells and dates.

Everything here stays inside the JVM (no Python UDFs), so it is compiled by
whole-stage code generation wherever it is used.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coordinates are projected UTM metres: the easting lives in `latitud` and the
# northing in `longitud`. Valid ranges, both bounds inclusive.
EAST_MIN = 100_000.0
EAST_MAX = 900_000.0
NORTH_MIN = 4_500_000.0
NORTH_MAX = 9_500_000.0

# Default search radius of the proximity join, in metres.
DEFAULT_RADIUS = 50.0


@dataclass(frozen=True)
class Bounds:
    """Inclusive validity box for projected coordinates."""

    x_min: float = EAST_MIN
    x_max: float = EAST_MAX
    y_min: float = NORTH_MIN
    y_max: float = NORTH_MAX


DEFAULT_BOUNDS = Bounds()


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_bounds(x: str | Column, y: str | Column, bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    """True when both coordinates lie in the box; NULL and NaN give false."""
    x, y = _c(x), _c(y)
    inside = x.between(bounds.x_min, bounds.x_max) & y.between(bounds.y_min, bounds.y_max)
    return F.coalesce(inside, F.lit(False))


def out_of_range(x: str | Column, y: str | Column, bounds: Bounds = DEFAULT_BOUNDS) -> Column:
    """True when a non-NULL coordinate lies outside the box; NaN counts as outside.

    A row whose only defect is a NULL coordinate is not out of range.
    """
    x, y = _c(x), _c(y)
    bad_x = x.isNotNull() & ~x.between(bounds.x_min, bounds.x_max)
    bad_y = y.isNotNull() & ~y.between(bounds.y_min, bounds.y_max)
    return F.coalesce(bad_x | bad_y, F.lit(False))


def finite(c: str | Column) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    return F.coalesce(F.abs(_c(c)) < F.lit(float("inf")), F.lit(False))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half up on the binary value: floor(x * 10^p + 0.5) / 10^p.

    Spark's ``round`` rounds the decimal rendering of a double, which other
    engines do not; this form gives the same answer everywhere.
    """
    scale = float(10**places)
    return F.floor(_c(c) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def cell_index(c: str | Column, size: float) -> Column:
    """Index of the grid cell of width ``size`` holding the coordinate."""
    return F.floor(_c(c) / F.lit(float(size))).cast("bigint")


def z_order(x: str | Column, y: str | Column) -> Column:
    """Position of a grid cell along a Z-order curve, which keeps cells that are close on both axes together.

    The bits of both indices take turns. Indices may lie within 2**30 of zero.
    """

    def spread(c: Column) -> Column:
        c = c.cast("bigint") + F.lit(1 << 30)
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            c = c.bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask))
        return c

    return spread(_c(x)).bitwiseOR(F.shiftleft(spread(_c(y)), 1))


def monday_on_or_before(d: str | Column) -> Column:
    """The Monday on or before a date (ISO weeks start on Monday)."""
    return F.trunc(_c(d), "week")


def iso_week_label(d: str | Column) -> Column:
    """ISO-8601 week label 'YYYY-Www' of a date; 2024-12-30 is '2025-W01'."""
    d = _c(d)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def cutoff_seconds(load_date: str | Column, days_after: int, hour: int = 0) -> Column:
    """Epoch seconds of ``hour``:00 UTC ``days_after`` days after a date.

    Computed from epoch days so the result does not depend on the session
    time zone; compare it with ``unix_seconds(landed_at)``.
    """
    return (F.unix_date(_c(load_date)).cast("bigint") + F.lit(days_after)) * F.lit(86400) + F.lit(
        hour * 3600
    )


def to_date_col(value: str | dt.date) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))
