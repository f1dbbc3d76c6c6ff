"""What differs between two versions of the published spot table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise import schemas

SPOT = ["mercado", "fecha_emision", "hora_emision", "canal_raw", "marca_raw", "version"]
# Every delivery renews these, so a difference says nothing about the spot.
RENEWED = ["archivo_fuente", "updated_at", "costo_usd_estimado", "costo_usd_final"]
COMPARED = sorted(set(schemas.names(schemas.MART)) - set(SPOT) - set(RENEWED))


def day_checksums(mart: DataFrame) -> DataFrame:
    """One row per air day that changes with any compared value of its spots. Stored next
    to a version, it tells which days need not be read to compare it."""
    values = F.xxhash64(*[F.struct(c) for c in [*SPOT[:-1], *COMPARED]], F.coalesce("version", F.lit("")))
    return mart.groupBy("fecha_emision").agg(
        F.count(F.lit(1)).alias("spots"), F.bit_xor(values).alias("xor"), F.sum(F.pmod(values, F.lit(2**31))).alias("total")
    )


def changed_days(old: DataFrame, new: DataFrame) -> list:
    """Air days whose checksums differ; one row per day reaches the driver."""
    either = old.exceptAll(new).union(new.exceptAll(old))
    return [r.fecha_emision for r in either.select("fecha_emision").distinct().collect()]


def mart_changes(old: DataFrame, new: DataFrame, days: list) -> DataFrame:
    """Spots added, removed or changed between two versions of the spot table within
    ``days``, with the columns that changed. ``days`` becomes a filter on the partitions.

    Rows that share market, air time, channel, brand and version are one spot. It changed
    when the sets of values its rows hold, missing ones included, differ in some column.
    """
    known = [d for d in days if d is not None]
    within = F.col("fecha_emision").isin(known) if known else F.lit(False)
    if len(known) < len(days):
        within = within | F.col("fecha_emision").isNull()
    sides = [df.where(within).withColumn("_new", F.lit(is_new)) for df, is_new in ((old, False), (new, True))]
    both = sides[0].unionByName(sides[1]).withColumn("version", F.coalesce("version", F.lit("")))
    # A struct keeps a missing value in the set.
    held = lambda c, side: F.sort_array(F.collect_set(F.when(F.col("_new") == side, F.struct(c))))
    spots = both.groupBy(*SPOT).agg(
        F.max("_new").alias("_in_new"), F.max(~F.col("_new")).alias("_in_old"),
        *[(held(c, False) != held(c, True)).alias(f"_{c}") for c in COMPARED],
    )
    in_both = F.col("_in_new") & F.col("_in_old")
    differing = F.filter(F.array(*[F.when(in_both & F.col(f"_{c}"), F.lit(c)) for c in COMPARED]), lambda c: c.isNotNull())
    change = F.when(~F.col("_in_old"), "added").when(~F.col("_in_new"), "removed").when(F.size("changed_columns") > 0, "changed")
    return spots.withColumn("changed_columns", differing).withColumn("change", change).where("change IS NOT NULL").select(
        *SPOT, "change", "changed_columns"
    )
