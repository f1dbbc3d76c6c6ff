"""Duration ranges used by the dashboard: 0-15 s, 16-30 s, and so on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_bucket(seconds: str | Column, width: int = 15) -> Column:
    """1 for at most ``width`` seconds (zero and negative included), else ceil(s / width)."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(s <= width, F.lit(1).cast("long")).otherwise(F.ceil(s / F.lit(width)).cast("long"))


def bucket_lower(bucket: str | Column, width: int = 15) -> Column:
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.when(b == 1, F.lit(0).cast("long")).otherwise(b * width - width + 1).cast("long")


def bucket_upper(bucket: str | Column, width: int = 15) -> Column:
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return (b * width).cast("long")
