"""Calendar expressions: timestamps from parts, meteorological and astronomical seasons, cyclical encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by month number.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}
# Order used to break ties between seasons.
SEASON_ORDER = ("Winter", "Spring", "Summer", "Fall")
# Monsoon months overlap summer and fall.
MONSOON_MONTHS = (6, 7, 8, 9)
# Astronomical seasons: (first month, first day) of each season, in calendar order from 21 March.
ASTRONOMICAL_STARTS = (("Spring", 3, 21), ("Summer", 6, 21), ("Fall", 9, 23), ("Winter", 12, 21))


def timestamp_from_parts(year="year", month="month", day="day", hour="hour", minute="minute") -> Column:
    """Timestamp without zone from its parts; null when the parts name no real calendar time."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (year, month, day, hour, minute)]
    return F.try_make_timestamp_ntz(*cols, F.lit(0))


def season_of_month(month: Column | str) -> Column:
    """Meteorological season name of a month number; 'Unknown' outside 1..12 and null for null."""
    m = F.col(month) if isinstance(month, str) else month
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("Unknown")))


def season_rank(season: Column | str) -> Column:
    """Position of a season name in Winter, Spring, Summer, Fall order (0-based), for tie breaking."""
    s = F.col(season) if isinstance(season, str) else season
    expr = None
    for i, name in enumerate(SEASON_ORDER):
        expr = F.when(s == name, F.lit(i)) if expr is None else expr.when(s == name, F.lit(i))
    return expr.otherwise(F.lit(len(SEASON_ORDER)))


def astronomical_season(month: Column | str, day: Column | str) -> Column:
    """Season by solstice and equinox dates: 21 Dec, 21 Mar, 21 Jun and 23 Sep start the seasons."""
    m = F.col(month) if isinstance(month, str) else month
    d = F.col(day) if isinstance(day, str) else day
    md = m * 100 + d
    spring, summer, fall, winter = (s[1] * 100 + s[2] for s in ASTRONOMICAL_STARTS)
    return (
        F.when(md.isNull(), F.lit(None).cast("string"))
        .when(md < spring, "Winter")
        .when(md < summer, "Spring")
        .when(md < fall, "Summer")
        .when(md < winter, "Fall")
        .otherwise("Winter")
    )


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2π·value/period``."""
    angle = value * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(ts)
