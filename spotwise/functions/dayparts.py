"""Dayparts from the local air hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIMETIME = "Primetime"
DAY = "Day"
GREYTIME = "Greytime"
DAYPARTS = [PRIMETIME, DAY, GREYTIME]

# (label, first hour, last hour); a band whose first hour is after its last wraps midnight.
BANDS = [(PRIMETIME, 18, 1), (DAY, 8, 17), (GREYTIME, 2, 7)]


def air_hour(time_text: str | Column) -> Column:
    """Hour of an ``HH:MM:SS`` text, as a long; NULL stays NULL."""
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    return F.substring(t, 1, 2).cast("long")


def daypart_of_hour(hour: str | Column, bands: list[tuple[str, int, int]] = BANDS) -> Column:
    h = F.col(hour) if isinstance(hour, str) else hour
    expr = None
    for label, first, last in bands:
        cond = h.between(first, last) if first <= last else (h >= first) | (h <= last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def daypart(time_text: str | Column, bands: list[tuple[str, int, int]] = BANDS) -> Column:
    return daypart_of_hour(air_hour(time_text), bands)
