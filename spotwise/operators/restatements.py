"""Pairs of a retracted spot and the new spot that restates it a few seconds off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise.functions.airtime import air_second, air_text
from spotwise.operators import reconcile
from spotwise.operators.audits import regardless_of_spelling
from spotwise.session import checkpoint_dir

SIDE = ["aired", "canal_raw", "marca_raw", "version", "duration_key"]


def _named(spots: DataFrame, side: str) -> DataFrame:
    """One side of the pairs: its columns in a struct, its air second and what it must
    share with a partner. Names are compared however they are spelled."""
    return spots.select(
        "mercado",
        regardless_of_spelling("canal_raw").alias("channel"),
        regardless_of_spelling("marca_raw").alias("brand"),
        air_second().alias(f"{side}_second"),
        F.struct(
            air_text().alias("aired"), "canal_raw", "marca_raw", F.col("version_key").alias("version"), "duration_key"
        ).alias(side),
    ).where(F.col(f"{side}_second").isNotNull())


def restated_spot_pairs(reconciled: DataFrame, unified: DataFrame, cycle: DataFrame, seconds: int = 60) -> DataFrame:
    """Each retracted spot with the newest delivery's new spot that restates it: same
    market, channel and brand, at most ``seconds`` apart. A spot joins one pair at most.

    Pairs form from the closest one on, ties by the pair's own columns in order. A pair
    that comes first for both of its spots can form at once, so each step forms all
    such pairs together and drops what they exclude. Candidates are found by an equality
    join on slices of time, of which each spot meets its own and both neighbours.
    """
    checkpoint_dir(reconciled.sparkSession)
    is_newest = F.col("archivo_fuente") == F.col("newest")
    in_cycle = unified.join(F.broadcast(cycle.select("mercado", "newest")), "mercado")
    added = reconcile.with_spot_key(in_cycle).groupBy(*reconcile.KEY_NAMES).agg(F.every(is_newest).alias("added")).where("added")
    old = _named(reconcile.with_spot_key(reconciled.where(~F.col("is_valid"))), "old")
    new = _named(added, "new")

    part = lambda second: F.floor(F.col(second) / (seconds + 1))
    near = new.withColumn("slice", F.explode(F.array(*[part("new_second") + i for i in (-1, 0, 1)])))
    met = old.withColumn("slice", part("old_second")).join(near, ["mercado", "channel", "brand", "slice"])
    later = F.col("new_second") - F.col("old_second")
    open_pairs = met.where(F.abs(later) <= seconds).select(
        "mercado", "old", "new", F.struct(F.abs(later).alias("apart"), "mercado", "old", "new").alias("place"), later.alias("seconds_later")
    ).checkpoint()

    formed = open_pairs.limit(0)
    while not open_pairs.isEmpty():
        first = lambda side: open_pairs.groupBy("mercado", side).agg(F.min("place").alias("place"))
        # A pair is first for both sides when its place is the least of either.
        chosen = first("old").join(first("new").select("place"), "place", "left_semi").select("place").checkpoint()
        formed = formed.union(open_pairs.join(chosen, "place", "left_semi").select(open_pairs.columns))
        for side in ("old", "new"):
            taken = chosen.select("place.mercado", f"place.{side}").withColumnsRenamed({"mercado": "taken_in", side: "taken"})
            open_pairs = open_pairs.join(taken, (F.col("mercado") == F.col("taken_in")) & (F.col(side) == F.col("taken")), "left_anti")
        open_pairs = open_pairs.checkpoint()
    columns = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in SIDE]
    return formed.select("mercado", *columns, "seconds_later")
