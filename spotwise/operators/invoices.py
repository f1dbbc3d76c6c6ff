"""Media invoices next to the monitored spots.

An airing can be billed in several lines (its price, surcharges, credits), so lines are
netted per airing first. Airings are matched with spots by air time, channel and brand,
whatever their letter case.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwise.operators.metrics import money_sum

AIRING = ["fecha_hora", "canal", "marca"]
MARKET = "MEXICO"
# Airings further off the centre than this many spreads do not move the price factor.
CUTOFF = 4.685
MOST_STEPS = 50


def billed_airings(invoices: DataFrame) -> DataFrame:
    """One row per billed airing: its number of invoice lines, their sum, and that sum to
    the cent as ``price``. Missing amounts are skipped; a missing part of the key is a
    value like any other."""
    exact = F.sum(F.col("importe_usd").cast("decimal(38,10)"))
    return invoices.groupBy("fecha_hora", F.lower("canal").alias("canal"), F.lower("marca").alias("marca")).agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("importe_usd").alias("billed_usd"),
        F.round(exact, 2).cast("double").alias("price"),
    )


def _airing_columns() -> dict[str, Column]:
    """The key under which a spot would be billed; NULL parts match nothing."""
    return {
        "fecha_hora": F.concat(F.col("fecha_emision").cast("string"), F.lit(" "), F.col("hora_emision")),
        "canal": F.lower("canal_raw"),
        "marca": F.lower("marca_raw"),
    }


def with_invoiced_cost(spots: DataFrame, invoices: DataFrame) -> DataFrame:
    """``spots`` plus ``invoiced_usd``: the row's part of its airing's price, NULL where
    nothing was billed. Rows of one airing share the price equally, retracted ones only
    when none is valid. Only the billed market is matched."""
    billed = billed_airings(invoices).where(F.col("price").isNotNull()).select(*AIRING, "price")
    keyed = spots.withColumns(_airing_columns())
    matching = keyed.where(F.col("mercado") == MARKET).join(billed, AIRING)
    parts = matching.groupBy(*AIRING).agg(
        F.count_if("is_valid").alias("_valid"), F.count(F.lit(1)).alias("_rows"), F.max("price").alias("_price")
    )
    paying = (F.col("mercado") == MARKET) & (F.col("is_valid") | (F.col("_valid") == 0))
    share = F.col("_price") / F.when(F.col("_valid") > 0, F.col("_valid")).otherwise(F.col("_rows"))
    return keyed.join(parts, AIRING, "left").withColumn("invoiced_usd", F.when(paying, share)).select(
        *[spots[c] for c in spots.columns], "invoiced_usd"
    )


def with_invoiced_as_real(spots: DataFrame, invoices: DataFrame) -> DataFrame:
    """``spots`` with the invoiced cost as real cost of the billed market; zero means
    unknown there as in the feeds."""
    cost = F.when(F.col("mercado") == MARKET, F.nullif("invoiced_usd", F.lit(0.0))).otherwise(F.col("costo_usd_real"))
    return with_invoiced_cost(spots, invoices).withColumn("costo_usd_real", cost).drop("invoiced_usd")


def check_invoices(history: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every billed airing with what monitoring says about it: ``incomplete`` (the key
    lacks a part), ``confirmed``, ``unconfirmed`` (only retracted spots match),
    ``unmonitored`` (no spot at all on that day) or ``not_aired``.

    ``history`` is the spot table over all deliveries. Spots are reduced to one row per
    billed airing before they meet the invoices; the days are a handful of rows.
    """
    monitored = history.where(F.col("mercado") == MARKET).withColumns(_airing_columns())
    billed = billed_airings(invoices)
    seen = monitored.groupBy(*AIRING).agg(F.max("is_valid").alias("_confirmed"))
    days = monitored.select(F.col("fecha_emision").cast("string").alias("_day")).where("_day IS NOT NULL").distinct()
    checked = billed.join(seen, AIRING, "left").join(days, F.substring("fecha_hora", 1, 10) == F.col("_day"), "left")
    missing = F.col("fecha_hora").isNull() | F.col("canal").isNull() | F.col("marca").isNull()
    return checked.select(
        *AIRING,
        "lines",
        "billed_usd",
        F.when(missing, "incomplete")
        .when(F.col("_confirmed"), "confirmed")
        .when(~F.col("_confirmed"), "unconfirmed")
        .when(F.col("_day").isNull(), "unmonitored")
        .otherwise("not_aired")
        .alias("verdict"),
    )


def price_factor(spots: DataFrame) -> DataFrame:
    """How far a market's invoiced costs lie from the estimates it borrows: the factor
    that turns its estimates into its own price level.

    ``spots`` needs mercado, invoiced_usd and costo_usd_estimado and is read once per
    step, so it should be a written table. Credits can net an airing to zero or less;
    such airings have no price level and are left out.

    The factor is the exponential of a robust centre of the log ratios. It starts at
    their median and is refitted with weights that fall to zero for airings far off, so
    wrong invoices and special deals do not move it. Each step is one partial
    aggregation that returns a row per market.

    Columns: mercado, airings, factor, used_share (airings with a weight above zero),
    error_before and error_after (mean absolute log error of the estimates).
    """
    usable = (F.col("invoiced_usd") > 0) & (F.col("costo_usd_estimado") > 0)
    ratios = spots.where(usable).select("mercado", F.ln(F.col("invoiced_usd") / F.col("costo_usd_estimado")).alias("ratio"))
    spark = spots.sparkSession
    centred = lambda rows: F.broadcast(spark.createDataFrame(rows, "mercado string, centre double, spread double"))
    median = lambda x: F.percentile_approx(x, 0.5, 10_000)

    centres = {r.mercado: r.c for r in ratios.groupBy("mercado").agg(median(F.col("ratio")).alias("c")).collect()}
    off = F.abs(F.col("ratio") - F.col("centre"))
    fitted = ratios.join(centred([(m, c, 0.0) for m, c in centres.items()]), "mercado")
    spreads = {r.mercado: r.s / 0.6745 for r in fitted.groupBy("mercado").agg(median(off).alias("s")).collect()}

    distance = off / (CUTOFF * F.col("spread"))
    weight = F.when(F.col("spread") == 0, (off == 0).cast("double")).when(distance < 1, (1 - distance**2) ** 2).otherwise(0.0)
    for _ in range(MOST_STEPS):
        fitted = ratios.join(centred([(m, c, spreads[m]) for m, c in centres.items()]), "mercado").withColumn("weight", weight)
        step = fitted.groupBy("mercado").agg((F.sum(F.col("weight") * F.col("ratio")) / F.sum("weight")).alias("c"))
        moved = {r.mercado: r.c for r in step.collect()}
        settled = all(math.isclose(moved[m], centres[m], abs_tol=1e-9) for m in centres)
        centres = moved
        if settled:
            break
    return (
        ratios.join(centred([(m, c, spreads[m]) for m, c in centres.items()]), "mercado")
        .groupBy("mercado")
        .agg(
            F.count(F.lit(1)).alias("airings"),
            F.exp(F.max("centre")).alias("factor"),
            F.avg((weight > 0).cast("double")).alias("used_share"),
            F.avg(F.abs("ratio")).alias("error_before"),
            F.avg(off).alias("error_after"),
        )
    )
