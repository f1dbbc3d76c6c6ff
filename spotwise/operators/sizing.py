"""Broadcast only what is measured to be small.

Joins with a dimension table (a dictionary, a table of per-group means) carry no
hint: Spark's planner broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle join, and
adaptive execution re-checks the real size at run time and splits skewed keys.
An explicit broadcast is used only where the row count has a proven bound, such as
one row per market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Broadcast a table whose row count is bounded by construction (for example one
    row per market or per delivery)."""
    return F.broadcast(df)
