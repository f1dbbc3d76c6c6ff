"""Alerts on retracted spots while deliveries still arrive.

A spot is retracted when the delivery after one that holds it lacks it, unless it aired on
the earlier delivery's first day, which the next one no longer covers.

Every batch of arrivals is kept as sightings: which spot stands in which delivery. Rows
arrive in any order, so a batch works out again the alerts of those pairs of consecutive
deliveries that it touches or makes, and gives out only the difference: new alerts, and
withdrawals of those disproved. The alerts that stand are thus those given more often than
withdrawn.

A batch that was cut short runs again with the same rows. It reads only what earlier batches
gave out, so it writes the same alerts again, and readers count equal ones of a batch once.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spotwise.operators import reconcile, staging
from spotwise.plans.pipeline import MARKETS
from spotwise.streaming.feeds import StreamLanding

SPOT = "fecha_emision date, hora_emision string, canal_raw string, marca_raw string, version string, duration_key long"
SPOT_COLUMNS = [c.split()[0] for c in SPOT.split(", ")]
ALERTS = f"mercado string, previous string, newest string, {SPOT}, given int"
ALERT_KEY = ["mercado", "previous", "newest", *SPOT_COLUMNS]
# ``batch`` and ``folder`` are the folders that hold the rows.
SIGHTINGS = f"mercado string, archivo_fuente string, {SPOT}, is_spot boolean, batch long, folder string"
DAYS = "mercado string, archivo_fuente string, first_day date, batch long"
PAIRS = "mercado string, previous string, newest string, first_day date"


def _arrivals(landing: StreamLanding, market: str) -> DataFrame:
    """The spot and delivery of every row that arrives. Rows without a readable air time
    are no spots, but their delivery counts."""
    rows = staging.ROWS[market](landing.stream(market), n_deliveries=None, dedup=False).where("archivo_fuente IS NOT NULL")
    if "duracion_programada_segundos" not in rows.columns:
        rows = rows.withColumn("duracion_programada_segundos", F.lit(None).cast("long"))
    keyed = reconcile.with_spot_key(rows).withColumn("version", F.col("version_key"))
    return keyed.select("mercado", "archivo_fuente", *SPOT_COLUMNS, F.col(staging.REASON).isNull().alias("is_spot"))


def consecutive(days: Iterable[Row]) -> dict[tuple[str, str, str], object]:
    """Every pair of consecutive deliveries (market, previous, newest) with the first air
    day of the previous one."""
    calendar: dict[str, dict] = {}
    for row in days:
        known = calendar.setdefault(row.mercado, {})
        found = (known.get(row.archivo_fuente), row.first_day)
        known[row.archivo_fuente] = min((d for d in found if d is not None), default=None)
    return {
        (market, previous, newest): known[previous] for market, known in calendar.items() for previous, newest in pairwise(sorted(known))
    }


def retracted(sightings: DataFrame, pairs: DataFrame) -> DataFrame:
    """The spots that only the first delivery of a pair holds. ``pairs`` has one row per
    pair of deliveries, so it is broadcast."""
    held = sightings.where("is_spot").groupBy("mercado", *SPOT_COLUMNS).agg(F.collect_set("archivo_fuente").alias("held"))
    opened = held.withColumn("previous", F.explode("held")).join(F.broadcast(pairs), ["mercado", "previous"])
    aged_out = F.coalesce(F.col("fecha_emision") == F.col("first_day"), F.lit(False))
    return opened.where(~F.array_contains("held", F.col("newest")) & ~aged_out).select(*ALERT_KEY)


def _standing(alerts: DataFrame) -> DataFrame:
    given = alerts.select("batch", *ALERT_KEY, "given").distinct()
    return given.groupBy(*ALERT_KEY).agg(F.sum("given").alias("given")).where("given > 0").select(*ALERT_KEY)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _give_alerts(spark: SparkSession, root: str, arrived: DataFrame, batch: int) -> None:
    """Keep the sightings of one batch and write the alerts and withdrawals that follow."""
    folder = F.concat(F.lit("d"), F.col("archivo_fuente"))
    arrived.withColumn("folder", folder).write.mode("append").partitionBy("folder").parquet(f"{root}/sightings/batch={batch}")
    sightings = _read(spark, f"{root}/sightings", SIGHTINGS)
    first_day = F.min(F.when(F.col("is_spot"), F.col("fecha_emision"))).alias("first_day")
    sightings.where(F.col("batch") == batch).groupBy("mercado", "archivo_fuente").agg(first_day).write.mode("append").parquet(
        f"{root}/days/batch={batch}"
    )

    # One row per delivery and batch that brought rows of it.
    days = _read(spark, f"{root}/days", DAYS).collect()
    before, now = consecutive(r for r in days if r.batch < batch), consecutive(days)
    touched = {(r.mercado, r.archivo_fuente) for r in days if r.batch == batch}
    changed = [p for p in now if p not in before or (p[0], p[1]) in touched or (p[0], p[2]) in touched]
    dissolved = before.keys() - now.keys()

    pairs = spark.createDataFrame([(*p, now[p]) for p in changed], PAIRS)
    concerned = sorted({f"d{delivery}" for p in changed for delivery in p[1:]})
    found = retracted(sightings.where(F.col("folder").isin(concerned)), pairs).withColumn("given", F.lit(1))
    if before:
        reviewed = spark.createDataFrame([(*p, None) for p in [*changed, *dissolved]], PAIRS).drop("first_day")
        earlier = _read(spark, f"{root}/alerts", f"{ALERTS}, batch long").where(F.col("batch") < batch)
        stood = _standing(earlier.join(F.broadcast(reviewed), reviewed.columns, "left_semi"))
        found = found.unionByName(stood.withColumn("given", F.lit(-1)))
        found = found.groupBy(*ALERT_KEY).agg(F.sum("given").cast("int").alias("given")).where("given <> 0")
    found.write.mode("append").parquet(f"{root}/alerts/batch={batch}")


def watch_retractions(landing: StreamLanding, root: str) -> None:
    """Process every row that has arrived and add the alerts and withdrawals that follow to
    ``root``/alerts, batch by batch. The checkpoint beside it tells where to go on after a
    stop."""
    arrivals = [_arrivals(landing, market) for market in MARKETS]
    query = (
        arrivals[0].unionByName(arrivals[1])
        .writeStream.foreachBatch(lambda arrived, batch: _give_alerts(landing.spark, root, arrived, batch))
        .queryName("watch_retractions")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def standing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every retracted spot per pair of deliveries, without the alerts withdrawn since."""
    return _standing(_read(spark, f"{root}/alerts", f"{ALERTS}, batch long"))
