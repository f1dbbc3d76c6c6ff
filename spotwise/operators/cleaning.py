"""Delivery selection and repeat removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_delivery_ids(df: DataFrame, n: int = 2, col: str = "archivo_fuente") -> list[str]:
    """The ``n`` greatest distinct delivery ids in text order.

    A partial aggregation on one column: the shuffle carries one row per delivery and
    partition, and at most ``n`` ids come back to the driver.
    """
    rows = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc(col))
        .limit(n)
        .collect()
    )
    return [r[col] for r in rows]


def latest_deliveries(df: DataFrame, n: int = 2, col: str = "archivo_fuente") -> DataFrame:
    """Rows of the ``n`` newest deliveries; the ids become a literal ``IN`` filter that
    reaches the scan, so a feed partitioned by delivery prunes the older ones."""
    ids = latest_delivery_ids(df, n, col)
    return df.where(F.col(col).isin(ids)) if ids else df.limit(0)


def preference(*leading: Column, rest: list[str]) -> list[Column]:
    """Sort order for picking one row: the leading keys, then every other column
    ascending with NULLs last, so ties resolve the same way on every run."""
    return list(leading) + [F.col(c).asc_nulls_last() for c in rest]


def keep_first(df: DataFrame, key: list[Column | str], order: list[Column]) -> DataFrame:
    """One row per key (NULLs equal): the first by ``order``. Rows are sorted after the
    shuffle, in partitions of bounded size."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
