"""Dayparts, cost imputation and dictionary lookups.

Each step adds columns and keeps one row per input row (a dictionary key listed twice
yields two rows, as a plain left join does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise import schemas
from spotwise.functions.dayparts import daypart
from spotwise.operators.metrics import money_sum
from spotwise.operators.sizing import broadcast_bounded

LEVEL_KEYS = {
    1: ["mercado", "medio", "segmento_horario"],
    2: ["medio", "segmento_horario"],
    3: ["segmento_horario"],
}


def assign_dayparts(df: DataFrame) -> DataFrame:
    return df.withColumn("segmento_horario", daypart("hora_emision"))


def donors(df: DataFrame) -> DataFrame:
    """Valid rows with a real cost (negative costs included)."""
    return df.where(F.col("is_valid") & F.col("costo_usd_real").isNotNull())


def cost_means_by_level(df: DataFrame) -> DataFrame:
    """Mean donor cost at the three levels, each averaging donor rows directly.

    One grouping-sets aggregation: partial aggregation runs map-side, so the shuffle
    carries a handful of rows per partition. Groups with a NULL grouping value are
    dropped, since such a row never matches its level.
    """
    g = (
        donors(df)
        .groupingSets([LEVEL_KEYS[1], LEVEL_KEYS[2], LEVEL_KEYS[3]], "mercado", "medio", "segmento_horario")
        .agg(
            F.count(F.lit(1)).alias("donors"),
            (money_sum("costo_usd_real") / F.count("costo_usd_real")).alias("mean_cost"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, 1).when(F.col("_gid") == 4, 2).when(F.col("_gid") == 6, 3)
    out = g.withColumn("level", level.cast("long"))
    complete = (
        F.when(F.col("level") == 1, F.col("mercado").isNotNull() & F.col("medio").isNotNull())
        .when(F.col("level") == 2, F.col("medio").isNotNull())
        .otherwise(F.lit(True))
        & F.col("segmento_horario").isNotNull()
    )
    return out.where(complete).select(
        "level", "mercado", "medio", "segmento_horario", "donors", "mean_cost"
    )


def with_level_means(df: DataFrame, means: DataFrame) -> DataFrame:
    """``df`` plus ``_m1``, ``_m2``, ``_m3``: the mean of each level's group, NULL when
    the group has no donors. The means table has one row per group of at most three
    small dimensions, so it is broadcast and no spot is shuffled."""
    out = df
    for level, keys in LEVEL_KEYS.items():
        table = means.where(F.col("level") == level).select(*keys, F.col("mean_cost").alias(f"_m{level}"))
        out = out.join(broadcast_bounded(table), keys, "left")
    return out


def impute_costs(df: DataFrame, means: DataFrame) -> DataFrame:
    """Estimate from level 1, else 2, else 3; final cost is the real one when known."""
    out = with_level_means(df, means)
    estimate = F.coalesce(F.col("_m1"), F.col("_m2"), F.col("_m3"))
    out = out.withColumn("costo_usd_estimado", estimate).withColumn(
        "costo_usd_final", F.coalesce(F.col("costo_usd_real"), F.col("costo_usd_estimado"))
    )
    return out.select(*schemas.names(schemas.COSTED))


def imputation_levels(df: DataFrame, means: DataFrame) -> DataFrame:
    """How deep each market and medium had to go for an estimate: per
    (market, medium, level) the spots and those with a real cost. Level 0 means no
    level had donors, so the estimate is NULL."""
    level = (
        F.when(F.col("_m1").isNotNull(), 1)
        .when(F.col("_m2").isNotNull(), 2)
        .when(F.col("_m3").isNotNull(), 3)
        .otherwise(0)
        .cast("long")
    )
    return (
        with_level_means(df, means)
        .groupBy("mercado", "medio", level.alias("level"))
        .agg(F.count(F.lit(1)).alias("spots"), F.count("costo_usd_real").alias("with_real"))
    )


def normalize_channels(df: DataFrame, ref_canales: DataFrame) -> DataFrame:
    """Exact match on (raw name, market); the name falls back to the raw one."""
    ref = ref_canales.select(
        "canal_raw", "mercado", F.col("canal_normalizado").alias("_canal"), F.col("grupo_canal").alias("_grupo")
    )
    out = df.join(ref, ["canal_raw", "mercado"], "left")
    out = out.withColumn("canal_normalizado", F.coalesce(F.col("_canal"), F.col("canal_raw"))).withColumn(
        "grupo_canal", F.col("_grupo")
    )
    return out.select(*schemas.names(schemas.CHANNELED))


def normalize_brands(df: DataFrame, ref_marcas: DataFrame) -> DataFrame:
    """Exact match on the raw brand name, across markets; falls back to the raw name."""
    ref = ref_marcas.select("marca_raw", F.col("marca_comercial").alias("_marca"))
    out = df.join(ref, ["marca_raw"], "left")
    out = out.withColumn("marca_comercial", F.coalesce(F.col("_marca"), F.col("marca_raw")))
    return out.select(*schemas.names(schemas.BRANDED))


def mart_projection(df: DataFrame) -> DataFrame:
    """The 23 published columns, each carrying its description."""
    return df.select(
        *[
            F.col(name).cast(dtype).alias(name, metadata={"comment": text})
            for name, dtype, text in schemas.MART_COLUMNS
        ]
    )
