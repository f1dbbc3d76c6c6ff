"""Column expressions that type the raw feed text.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Wall-clock values are handled as text and never pass through a
session time zone, which would shift dates and dayparts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
_WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(text: str | Column) -> Column:
    """``D/M/YYYY`` with optional leading zeros; NULL when it is no real date."""
    return F.try_to_date(_col(text), "d/M/yyyy")


def clock_time(text: str | Column) -> Column:
    """``H:M:S`` with optional leading zeros as zero-padded ``HH:MM:SS``; NULL when invalid."""
    t = _col(text)
    h = F.regexp_extract(t, _TIME, 1)
    m = F.regexp_extract(t, _TIME, 2)
    s = F.regexp_extract(t, _TIME, 3)
    ok = t.rlike(_TIME) & (h.cast("int") < 24) & (m.cast("int") < 60) & (s.cast("int") < 60)
    padded = F.concat_ws(":", F.lpad(h, 2, "0"), F.lpad(m, 2, "0"), F.lpad(s, 2, "0"))
    return F.when(ok, padded)


def wall_clock_parts(text: str | Column) -> tuple[Column, Column]:
    """Date and ``HH:MM:SS`` of the first 19 characters of ``YYYY-MM-DD HH:MM:SS <offset>``.

    The offset is ignored: the provider's clock is the local wall clock. Either part
    is NULL when the prefix is not a real date and time.
    """
    prefix = F.substring(_col(text), 1, 19)
    shaped = prefix.rlike(_WALL_CLOCK)
    date = F.try_to_date(F.substring(prefix, 1, 10), "yyyy-MM-dd")
    time = clock_time(F.substring(prefix, 12, 8))
    ok = shaped & date.isNotNull() & time.isNotNull()
    return F.when(ok, date), F.when(ok, time)


def zero_as_unknown(value: str | Column, sentinel: float = 0.0) -> Column:
    """The provider sends 0 for an unknown cost; negative values are kept."""
    return F.nullif(_col(value), F.lit(sentinel))


def text_flag(text: str | Column) -> Column:
    """``true``/``false`` in any case; anything else (``yes``, ``1``, padded text) is NULL."""
    up = F.upper(_col(text))
    return F.when(up == "TRUE", F.lit(True)).when(up == "FALSE", F.lit(False))


def aired_duration(scheduled: str | Column, truncated: str | Column) -> Column:
    """Scheduled minus truncated seconds; a NULL truncation counts as 0; no floor at 0."""
    return _col(scheduled) - F.coalesce(_col(truncated), F.lit(0).cast("long"))
