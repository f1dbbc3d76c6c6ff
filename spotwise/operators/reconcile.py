"""Reconciliation of a market's two newest deliveries.

A delivery is a snapshot of the last few air days, so consecutive deliveries overlap.
A spot in the newest delivery replaces its copy in the previous one. A spot found only
in the previous delivery either aged out of the newest snapshot (it aired on the
previous delivery's first air date, which the newest no longer covers) or was
retracted by the provider; retracted spots are kept and flagged ``is_valid = false``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwise import schemas
from spotwise.operators.cleaning import keep_first, preference

KEY_NAMES = [
    "mercado", "fecha_emision", "hora_emision", "canal_raw", "marca_raw", "version_key", "duration_key",
]


def duration_key() -> Column:
    """Mexico's spots are identified by scheduled seconds (truncation may be revised);
    other markets by aired seconds."""
    return F.when(F.col("mercado") == "MEXICO", F.col("duracion_programada_segundos")).otherwise(
        F.col("duracion_segundos")
    )


def spot_key() -> list[Column]:
    """Identity of a spot across deliveries; a NULL version equals an empty one."""
    return [
        F.col("mercado"),
        F.col("fecha_emision"),
        F.col("hora_emision"),
        F.col("canal_raw"),
        F.col("marca_raw"),
        F.coalesce(F.col("version"), F.lit("")),
        duration_key(),
    ]


def with_spot_key(df: DataFrame) -> DataFrame:
    """``df`` plus the key as named columns (``version_key``, ``duration_key``)."""
    key = spot_key()
    return df.withColumns({"version_key": key[5], "duration_key": key[6]})


def audit_cycle(staged: DataFrame) -> DataFrame:
    """Per market: previous (smallest) and newest (greatest) delivery and the earliest
    non-NULL air date of the previous delivery.

    Two partial aggregations; the result has one row per market.
    """
    per_delivery = staged.groupBy("mercado", "archivo_fuente").agg(F.min("fecha_emision").alias("first_day"))
    return per_delivery.groupBy("mercado").agg(
        F.min("archivo_fuente").alias("previous"),
        F.max("archivo_fuente").alias("newest"),
        F.min_by("first_day", "archivo_fuente").alias("first_date"),
    )


def reconcile_history(unified: DataFrame, aired: DataFrame | None = None) -> DataFrame:
    """One row per spot key over all deliveries, from the latest that reports the spot.

    A spot is valid unless a later delivery dropped it: its delivery is the market's
    newest, or it aired on its delivery's first day, which the next one no longer covers.
    ``aired`` has the same deliveries and air days and may hold repeats; without it
    ``unified`` is read twice. The table of deliveries that is broadcast has one row per
    delivery.
    """
    cols = schemas.names(schemas.UNIFIED)
    rest = [c for c in cols if c not in ("archivo_fuente", "updated_at")]
    order = preference(F.col("archivo_fuente").desc(), F.col("updated_at").desc_nulls_last(), rest=rest)
    deliveries = (unified if aired is None else aired).groupBy("mercado", "archivo_fuente").agg(F.min("fecha_emision").alias("first_date"))
    deliveries = deliveries.withColumn("newest", F.max("archivo_fuente").over(Window.partitionBy("mercado")))
    kept = keep_first(unified, spot_key(), order)
    flagged = kept.join(F.broadcast(deliveries), ["mercado", "archivo_fuente"], "left")
    return flagged.select(*cols, validity(F.col("newest"), F.col("first_date")).alias("is_valid"))


def validity(newest: Column, first_date: Column) -> Column:
    return F.coalesce((F.col("archivo_fuente") == newest) | (F.col("fecha_emision") == first_date), F.lit(False))


def reconcile_deliveries(unified: DataFrame, cycle: DataFrame) -> DataFrame:
    """One row per spot key, newest delivery first, then latest load time.

    ``cycle`` has one row per market, so its broadcast is bounded by the number of
    markets. The window over the spot key is the only full shuffle; the key holds the
    air time, so no single key is large.
    """
    cols = schemas.names(schemas.UNIFIED)
    rest = [c for c in cols if c not in ("archivo_fuente", "updated_at")]
    order = preference(F.col("archivo_fuente").desc(), F.col("updated_at").desc_nulls_last(), rest=rest)
    kept = keep_first(unified, spot_key(), order)
    flagged = kept.join(F.broadcast(cycle.select("mercado", "newest", "first_date")), "mercado", "left")
    return flagged.select(*cols, validity(F.col("newest"), F.col("first_date")).alias("is_valid"))
