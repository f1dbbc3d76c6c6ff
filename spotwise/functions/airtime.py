"""Air date and time of a spot as one value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def air_second(date: str = "fecha_emision", time: str = "hora_emision") -> Column:
    """Seconds since 1970 on the local clock; NULL when either part is missing."""
    part = lambda at: F.substring(time, at, 2).cast("long")
    return F.unix_date(date).cast("long") * 86_400 + part(1) * 3_600 + part(4) * 60 + part(7)


def air_text(date: str = "fecha_emision", time: str = "hora_emision") -> Column:
    """``YYYY-MM-DD HH:MM:SS``, which sorts by time; NULL when either part is missing."""
    return F.concat(F.col(date).cast("string"), F.lit(" "), F.col(time))
