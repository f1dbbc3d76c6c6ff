"""Real costs that look wrong for their medium and daypart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise.operators.enrich import donors
from spotwise.operators.sizing import broadcast_bounded

GROUP = ["mercado", "medio", "segmento_horario"]
# One part in this many of a group's rates is how far a quartile's rank may be off.
RANK_PRECISION = 10_000


def cost_outliers(spots: DataFrame, width: float = 3.0) -> DataFrame:
    """Donors of cost estimates whose cost is ``negative``, or whose cost per second is
    ``high`` or ``low``: more than ``width`` interquartile ranges outside the quartiles of
    its market, medium and daypart, on a logarithmic scale.

    The quartiles come from mergeable sketches, so no group's rates are gathered in one
    place, and there is one row per group to join back.
    """
    priced = (F.col("costo_usd_real") > 0) & (F.col("duracion_segundos") > 0)
    rated = donors(spots).withColumn("rate", F.when(priced, F.col("costo_usd_real") / F.col("duracion_segundos")))
    quartiles = rated.groupBy(*GROUP).agg(F.percentile_approx(F.ln("rate"), [0.25, 0.75], RANK_PRECISION).alias("q"))
    low, high = F.element_at("q", 1), F.element_at("q", 2)
    limits = quartiles.select(
        *[F.col(c).alias(f"_{c}") for c in GROUP],
        (low - width * (high - low)).alias("_low"),
        (high + width * (high - low)).alias("_high"),
    )
    same = [rated[c].eqNullSafe(limits[f"_{c}"]) for c in GROUP]
    kind = (
        F.when(F.col("costo_usd_real") < 0, "negative")
        .when(F.ln("rate") > F.col("_high"), "high")
        .when(F.ln("rate") < F.col("_low"), "low")
    )
    return rated.join(broadcast_bounded(limits), same, "left").withColumn("kind", kind).where("kind IS NOT NULL").select(
        *GROUP, "fecha_emision", "hora_emision", "canal_raw", "marca_raw", "version", "duracion_segundos",
        "costo_usd_real", "rate", "kind",
    )
