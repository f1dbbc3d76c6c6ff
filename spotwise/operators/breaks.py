"""Advertising breaks and silences of each channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwise.functions.airtime import air_second, air_text

CHANNEL = ["mercado", "canal_normalizado"]
DATED = "fecha_emision IS NOT NULL AND hora_emision IS NOT NULL AND canal_normalizado IS NOT NULL"


def ad_breaks(spots: DataFrame, most_gap: int = 30) -> DataFrame:
    """Every spot with its break: the break's start, number of spots, the spot's position
    in it and how many rival brands of its sector share it.

    A break ends when no spot has run for more than ``most_gap`` seconds; it runs on across
    midnight. Spots that start in the same second share break and position.

    Spots collapse to one row per channel and second before anything is ordered, so the
    rows of one channel are bounded by the seconds of the period, not by the spots.
    """
    start = air_second()
    ends = start + F.greatest(F.coalesce("duracion_segundos", F.lit(0)), F.lit(0))
    timed = spots.where(DATED).withColumns({"start": start, "end": ends, "break_start": air_text()})
    seconds = timed.groupBy(*CHANNEL, "start", "break_start").agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("spots"))

    in_order = Window.partitionBy(*CHANNEL).orderBy("start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("start") > F.max("end").over(earlier) + most_gap, F.lit(True))
    # Text of this form sorts by time, so the latest opening so far is the greatest.
    opened = seconds.withColumn("opens", opens).withColumn("break_start", F.max(F.when(F.col("opens"), F.col("break_start"))).over(in_order))
    in_break = Window.partitionBy(*CHANNEL, "break_start")
    before = in_break.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = opened.select(
        *CHANNEL,
        "start",
        "break_start",
        F.sum("spots").over(in_break).alias("break_spots"),
        (F.coalesce(F.sum("spots").over(before), F.lit(0)) + 1).alias("position"),
    )
    rows = timed.drop("break_start", "end").join(placed, [*CHANNEL, "start"])
    brands = rows.where("sector IS NOT NULL AND marca_comercial IS NOT NULL").select(*CHANNEL, "break_start", "sector", "marca_comercial")
    rivals = brands.distinct().groupBy(*CHANNEL, "break_start", "sector").agg((F.count(F.lit(1)) - 1).alias("rivals"))
    counted = F.when(F.col("marca_comercial").isNotNull(), F.col("rivals"))
    return rows.join(rivals, [*CHANNEL, "break_start", "sector"], "left").select(
        *CHANNEL, "fecha_emision", "hora_emision", "marca_comercial", "version", "sector", "duracion_segundos",
        "break_start", "break_spots", "position", F.coalesce(counted, F.lit(0)).cast("long").alias("rivals"),
    )


def channel_outages(spots: DataFrame, least_expected: int = 7) -> DataFrame:
    """Stretches of whole hours without a spot in which a channel usually airs at least
    ``least_expected`` spots. With that many expected, chance leaves a stretch empty less
    than once in a thousand times.

    Spots collapse to one row per channel and hour first. What is usual comes from the
    channel's own hours of the day over all days on which its market has spots. Silences
    run on across midnight and end where the market has no data for a day.
    """
    hour = F.substring("hora_emision", 1, 2).cast("int")
    hourly = spots.where(DATED).groupBy(*CHANNEL, F.unix_date("fecha_emision").alias("day"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("spots")
    ).withColumn("at", F.col("day") * 24 + F.col("hour"))

    # Runs of consecutive days of a market: days minus their rank is the same within a run.
    by_day = Window.partitionBy("mercado").orderBy("day")
    days = hourly.select("mercado", "day").distinct().withColumn("run", F.col("day") - F.row_number().over(by_day))
    runs = days.groupBy("mercado", "run").agg((F.min("day") * 24).alias("first"), (F.max("day") * 24 + 24).alias("end"))
    runs = runs.join(days.groupBy("mercado").agg(F.count(F.lit(1)).alias("days")), "mercado")

    per_hour = hourly.groupBy(*CHANNEL, "hour").agg(F.sum("spots").alias("spots"))
    usual = per_hour.groupBy(*CHANNEL).agg(F.map_from_entries(F.collect_list(F.struct("hour", "spots"))).alias("usual"))
    active = hourly.join(days, ["mercado", "day"]).groupBy(*CHANNEL, "run").agg(F.array_sort(F.collect_set("at")).alias("active"))
    known = usual.join(runs, "mercado").join(active, [*CHANNEL, "run"], "left")

    aired = F.coalesce("active", F.array().cast("array<int>"))
    edges = F.concat(F.array(F.col("first") - 1), aired, F.array("end"))
    between = F.transform(
        F.sequence(F.lit(1), F.size(edges) - 1),
        lambda i: F.struct((F.element_at(edges, i) + 1).alias("first_hour"), F.element_at(edges, i + 1).alias("end_hour")),
    )
    silent = known.select(*CHANNEL, "days", "usual", F.inline(F.filter(between, lambda s: s["end_hour"] > s["first_hour"])))
    hours = F.sequence("first_hour", F.col("end_hour") - 1)
    expected = F.aggregate(hours, F.lit(0).cast("long"), lambda sum_, h: sum_ + F.coalesce(F.try_element_at("usual", h % 24), F.lit(0)))
    start = F.concat(
        F.date_from_unix_date((F.col("first_hour") / 24).cast("int")).cast("string"), F.lit(" "),
        F.lpad((F.col("first_hour") % 24).cast("string"), 2, "0"), F.lit(":00:00"),
    )
    return silent.withColumn("expected", expected).where(F.col("expected") >= least_expected * F.col("days")).select(
        *CHANNEL,
        start.alias("silent_from"),
        (F.col("end_hour") - F.col("first_hour")).cast("long").alias("silent_hours"),
        (F.col("expected") / F.col("days")).alias("expected_spots"),
    )
