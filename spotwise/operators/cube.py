"""The dashboard's summary table and the selections it answers.

The summary holds one row per combination of the five filters' values. Its measures can be
merged: counts, exact sums and sketches of the brands. Every selection of filters is then
an aggregation over the summary alone, however many spots lie behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise.functions.durations import duration_bucket

FILTERS = ["mercado", "medio", "segmento_horario", "is_valid", "bucket"]
# 2**14 registers: a standard error of 0.8 % in at most 16 kB per row.
SKETCH_SIZE = 14


def dashboard_summary(mart: DataFrame) -> DataFrame:
    """One row per combination of filter values, missing ones included."""
    return mart.withColumn("bucket", duration_bucket("duracion_segundos")).groupBy(*FILTERS).agg(
        F.count(F.lit(1)).alias("spots"),
        F.sum(F.col("costo_usd_final").cast("decimal(38,10)")).alias("spend"),
        F.sum("duracion_segundos").alias("seconds"),
        F.count_if(F.col("costo_usd_real").isNull()).alias("estimated"),
        F.hll_sketch_agg("marca_comercial", SKETCH_SIZE).alias("brands"),
    )


def every_selection(summary: DataFrame) -> DataFrame:
    """The scorecards of every selection that holds a spot. A filter left open is NULL;
    rows with a missing value count only where its filter is open."""
    grouped = summary.cube(*FILTERS).agg(
        *[F.grouping(c).alias(f"_open_{c}") for c in FILTERS],
        F.sum("spots").alias("total_spots"),
        F.sum("spend").cast("double").alias("total_spend"),
        (F.sum("seconds") / F.lit(3600.0)).alias("total_hours"),
        F.hll_sketch_estimate(F.hll_union_agg("brands")).alias("distinct_brands"),
        F.sum("estimated").alias("estimated"),
    )
    for c in FILTERS:
        grouped = grouped.where((F.col(f"_open_{c}") == 1) | F.col(c).isNotNull())
    return grouped.where("total_spots > 0").select(
        *FILTERS,
        "total_spots",
        "total_spend",
        F.try_divide("total_spend", "total_spots").alias("cost_per_spot"),
        "total_hours",
        "distinct_brands",
        F.try_divide("estimated", "total_spots").alias("estimated_share"),
    )
