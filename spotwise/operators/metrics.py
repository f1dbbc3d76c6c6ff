"""Dashboard figures over the published spot table.

Every metric is one aggregation with map-side partial aggregation; shares divide by a
scalar subquery over the same aggregate, which Spark evaluates once and reuses. Spend
is the sum of final cost; ratios use ``try_divide`` so an empty or zero denominator
gives NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwise.functions import durations
from spotwise.functions.dayparts import daypart_of_hour
from spotwise.functions.media import CABLE
from spotwise.operators import ranking

SPEND = "costo_usd_final"


def valid_spots(mart: DataFrame) -> DataFrame:
    """The dashboard's default selection: spots the provider did not retract."""
    return mart.where(F.col("is_valid"))


def money_sum(value: str | Column) -> Column:
    """Exact sum of a cost column: each value is taken to 10 decimals and summed as a
    decimal, so the total (and any ranking by it) does not depend on row order."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v.cast("decimal(38,10)")).cast("double")


def spend() -> Column:
    return money_sum(SPEND)


def rows() -> Column:
    return F.count(F.lit(1))


def filter_spots(
    mart: DataFrame,
    market: str | None = None,
    medium: str | None = None,
    daypart: str | None = None,
    validity: str = "valid",
    bucket: int | None = None,
) -> DataFrame:
    """The five dashboard filters together; ``None`` means all. ``validity`` is
    ``valid`` (default), ``retracted`` or ``all``. NULL in a filtered column fails."""
    cond = F.lit(True)
    if market is not None:
        cond = cond & (F.col("mercado") == market)
    if medium is not None:
        cond = cond & (F.col("medio") == medium)
    if daypart is not None:
        cond = cond & (F.col("segmento_horario") == daypart)
    if validity == "valid":
        cond = cond & F.col("is_valid")
    elif validity == "retracted":
        cond = cond & ~F.col("is_valid")
    elif validity != "all":
        raise ValueError(f"validity must be valid, retracted or all, not {validity!r}")
    if bucket is not None:
        cond = cond & (durations.duration_bucket("duracion_segundos") == bucket)
    return mart.where(F.coalesce(cond, F.lit(False)))


def _scorecard_aggs() -> list[Column]:
    n = rows()
    return [
        n.alias("total_spots"),
        spend().alias("total_spend"),
        F.try_divide(spend(), n).alias("cost_per_spot"),
        (F.sum("duracion_segundos") / F.lit(3600.0)).alias("total_hours"),
        F.count_distinct("marca_comercial").alias("distinct_brands"),
        F.try_divide(F.count_if(F.col("costo_usd_real").isNull()), n).alias("estimated_share"),
    ]


def scorecards(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Spot count, spend, cost per spot, aired hours, distinct brands, estimated share."""
    return df.groupBy(*by).agg(*_scorecard_aggs()) if by else df.agg(*_scorecard_aggs())


def false_positive_rate(mart: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Retracted share of all published spots, ignoring every filter."""
    keys = by or ["mercado"]
    return mart.groupBy(*keys).agg(
        F.count_if(~F.col("is_valid")).alias("invalid"), rows().alias("total")
    ).withColumn("ratio", F.try_divide(F.col("invalid"), F.col("total")))


def spend_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(rows().alias("spots"), spend().alias("spend"))


def share_of_spots(df: DataFrame, key: str) -> DataFrame:
    grouped = df.groupBy(key).agg(rows().alias("spots"))
    total = grouped.agg(F.sum("spots")).scalar()
    return grouped.withColumn("share", F.try_divide(F.col("spots"), total))


def duration_mix(df: DataFrame) -> DataFrame:
    with_bucket = df.withColumn("bucket", durations.duration_bucket("duracion_segundos"))
    out = share_of_spots(with_bucket, "bucket")
    return out.select(
        "bucket",
        durations.bucket_lower("bucket").alias("lower_s"),
        durations.bucket_upper("bucket").alias("upper_s"),
        "spots",
        "share",
    )


def duration_cumulative(df: DataFrame) -> DataFrame:
    """Running share of spots up to each 15 s bucket; the denominator counts NULL
    durations too. Buckets are bounded by the duration range, not by the data size."""
    mix = duration_mix(df)
    total = mix.agg(F.sum("spots")).scalar()
    present = mix.where(F.col("bucket").isNotNull())
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return present.select(
        "bucket",
        durations.bucket_upper("bucket").alias("upper_s"),
        "spots",
        F.try_divide(F.sum("spots").over(w), total).alias("cumulative_share"),
    )


def daily_volume(df: DataFrame) -> DataFrame:
    """Spots per air date and market over the whole date range, zero-filled.

    The grid comes from one aggregate row (date bounds and the markets present),
    exploded; no join builds pairs.
    """
    bounds = df.agg(
        F.min("fecha_emision").alias("lo"),
        F.max("fecha_emision").alias("hi"),
        F.collect_set("mercado").alias("markets"),
    )
    grid = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("fecha_emision"), F.explode("markets").alias("mercado")
    )
    counts = df.where(F.col("fecha_emision").isNotNull()).groupBy("fecha_emision", "mercado").agg(
        rows().alias("spots")
    )
    out = grid.join(counts, ["fecha_emision", "mercado"], "left")
    return out.select("fecha_emision", "mercado", F.coalesce("spots", F.lit(0)).cast("long").alias("spots"))


def hourly_heatmap(df: DataFrame) -> DataFrame:
    """Spots per market and air hour 0-23, the hour's daypart, and the volume relative
    to the market's busiest hour (a window over each market's 24 rows)."""
    markets = df.agg(F.collect_set("mercado").alias("markets"))
    grid = markets.select(
        F.explode("markets").alias("mercado"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    ).withColumn("hour", F.col("hour").cast("long"))
    counts = (
        df.where(F.col("hora_emision").isNotNull())
        .groupBy("mercado", F.substring("hora_emision", 1, 2).cast("long").alias("hour"))
        .agg(rows().alias("spots"))
    )
    out = grid.join(counts, ["mercado", "hour"], "left").withColumn(
        "spots", F.coalesce("spots", F.lit(0)).cast("long")
    )
    busiest = F.max("spots").over(Window.partitionBy("mercado"))
    return out.select(
        "mercado",
        "hour",
        daypart_of_hour("hour").alias("segmento_horario"),
        "spots",
        F.try_divide(F.col("spots").cast("double"), F.nullif(busiest, F.lit(0))).alias("intensity"),
    )


def top_members(df: DataFrame, member: str, by_spend: bool, k: int = 10) -> DataFrame:
    grouped = df.groupBy(member).agg(spend().alias("spend"), rows().alias("spots"))
    measure = "spend" if by_spend else "spots"
    out = ranking.top_k(grouped, member, measure, k)
    cols = ["rank", member, "spend", "spots"] if by_spend else ["rank", member, "spots"]
    return out.select(*cols)


def top_brands_per_market(df: DataFrame, k: int = 10) -> DataFrame:
    grouped = df.groupBy("mercado", "marca_comercial").agg(spend().alias("spend"), rows().alias("spots"))
    out = ranking.top_k_per_group(grouped, "mercado", "marca_comercial", "spend", k)
    return out.select("mercado", "rank", "marca_comercial", "spend", "spots")


def real_vs_estimated_spend(df: DataFrame) -> DataFrame:
    real = F.col("costo_usd_real").isNotNull()
    return df.groupBy("mercado").agg(
        money_sum(F.when(real, F.col(SPEND))).alias("real_spend"),
        money_sum(F.when(~real, F.col(SPEND))).alias("estimated_spend"),
        spend().alias("total_spend"),
    ).withColumn("estimated_share", F.try_divide(F.col("estimated_spend"), F.col("total_spend")))


def medium_mix(df: DataFrame) -> DataFrame:
    return share_of_spots(df, "medio")


def dashboard(df: DataFrame) -> DataFrame:
    """Every scorecard and chart over the given spots in one long table: the chart, the
    row's market and member (daypart, medium, bucket, date, hour or name), and one row
    per figure. ``df`` is read once per chart, so it should come from a written table."""
    charts = {
        "dashboard_scorecards": (None, scorecards(df)),
        "spend_by_market_daypart": ("segmento_horario", spend_by(df, ["mercado", "segmento_horario"])),
        "medium_mix": ("medio", medium_mix(df)),
        "duration_mix": ("bucket", duration_mix(df)),
        "daily_volume": ("fecha_emision", daily_volume(df)),
        "top_brands_by_spend": ("marca_comercial", top_members(df, "marca_comercial", by_spend=True)),
        "top_channels_by_spots": ("canal_normalizado", top_members(df, "canal_normalizado", by_spend=False)),
        "top_sectors_by_spend": ("sector", top_members(df, "sector", by_spend=True)),
        "real_vs_estimated_spend": (None, real_vs_estimated_spend(df)),
        "top_channel_groups": ("grupo_canal", top_members(df, "grupo_canal", by_spend=False)),
        "hourly_heatmap": ("hour", hourly_heatmap(df).drop("segmento_horario")),
    }
    parts = []
    for name, (member, chart) in charts.items():
        figures = [c for c in chart.columns if c not in ("mercado", member)]
        market = F.col("mercado") if "mercado" in chart.columns else F.lit(None)
        parts.append(
            chart.select(
                F.lit(name).alias("chart"),
                market.cast("string").alias("mercado"),
                (F.col(member) if member else F.lit(None)).cast("string").alias("member"),
                F.inline(F.array(*[
                    F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in figures
                ])),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def creative_rotation(df: DataFrame) -> DataFrame:
    """Spots of each creative (brand and version) per air week, Monday to Sunday, the
    brand's creatives in that week, and the creative's first and last air date. Spots
    without brand, air date or version name no creative."""
    named = df.where(
        F.col("marca_comercial").isNotNull() & F.col("fecha_emision").isNotNull() & F.col("version").rlike(r"(?U)\S")
    )
    weekly = named.groupBy(
        "marca_comercial", "version", F.trunc("fecha_emision", "week").alias("week_start")
    ).agg(rows().alias("spots"), F.min("fecha_emision").alias("_first"), F.max("fecha_emision").alias("_last"))
    creative = Window.partitionBy("marca_comercial", "version")
    return weekly.select(
        "marca_comercial",
        "version",
        "week_start",
        "spots",
        rows().over(Window.partitionBy("marca_comercial", "week_start")).alias("brand_creatives"),
        F.min("_first").over(creative).alias("first_aired"),
        F.max("_last").over(creative).alias("last_aired"),
    )


def period_summary(df: DataFrame) -> DataFrame:
    return df.agg(
        F.min("fecha_emision").alias("first_date"), F.max("fecha_emision").alias("last_date"), rows().alias("spots")
    )


def concentration(df: DataFrame, member: str, by_spend: bool) -> DataFrame:
    """Every member's share of the measure and the running share by rank. NULL members
    are left out of the rows but stay in the denominator."""
    grouped = df.groupBy(member).agg(spend().alias("spend") if by_spend else rows().alias("spots"))
    measure = "spend" if by_spend else "spots"
    total = grouped.agg(money_sum(measure) if by_spend else F.sum(measure)).scalar()
    ranked = ranking.rank_with_running_total(
        grouped.where(F.col(member).isNotNull()), ranking.member_order(measure, member), measure
    )
    return ranked.select(
        "rank",
        member,
        measure,
        F.try_divide(F.col(measure).cast("double"), total).alias("share"),
        F.try_divide(F.col("running_total"), total).alias("cumulative_share"),
    )


def unit_cost_profile(df: DataFrame, dim: str, baseline: str, ratio_name: str) -> DataFrame:
    """Volume, spend and cost per spot per member, and the ratio to the baseline member.
    The dimension has few members, so one window over them gives totals and baseline."""
    grouped = df.groupBy(dim).agg(rows().alias("spots"), spend().alias("spend"))
    members = Window.partitionBy()
    cps = F.try_divide(F.col("spend"), F.col("spots"))
    total_spend = F.sum(F.col("spend").cast("decimal(38,10)")).over(members).cast("double")
    return grouped.select(
        dim,
        "spots",
        "spend",
        F.try_divide(F.col("spots"), F.sum("spots").over(members)).alias("spot_share"),
        F.try_divide(F.col("spend"), total_spend).alias("spend_share"),
        cps.alias("cost_per_spot"),
        F.try_divide(cps, F.max(F.when(F.col(dim) == baseline, cps)).over(members)).alias(ratio_name),
    )


def unit_cost_by_medium(df: DataFrame) -> DataFrame:
    return unit_cost_profile(df, "medio", CABLE, "ratio_to_cable")


def unit_cost_top_brands(df: DataFrame, k: int = 10) -> DataFrame:
    top = top_members(df, "marca_comercial", by_spend=True, k=k)
    totals = df.agg(rows().alias("n"), spend().alias("s"))
    total_spots = totals.select("n").scalar()
    total_spend = totals.select("s").scalar()
    cps = F.try_divide(F.col("spend"), F.col("spots"))
    overall = F.try_divide(total_spend, total_spots)
    return top.select(
        "rank",
        "marca_comercial",
        "spots",
        "spend",
        F.try_divide(F.col("spots"), total_spots).alias("spot_share"),
        F.try_divide(F.col("spend"), total_spend).alias("spend_share"),
        cps.alias("cost_per_spot"),
        F.try_divide(cps, overall).alias("ratio_to_overall"),
    )


def cost_coverage(df: DataFrame) -> DataFrame:
    n = rows()
    with_real = F.count("costo_usd_real")
    return df.groupBy("mercado").agg(
        n.alias("spots"),
        with_real.alias("with_real"),
        F.try_divide(with_real, n).alias("by_spots"),
        money_sum("costo_usd_real").alias("real_spend"),
        spend().alias("spend"),
        F.try_divide(money_sum("costo_usd_real"), spend()).alias("by_spend"),
    )


def approx_distinct_brands(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct commercial brands per market and air day, estimated with a
    HyperLogLog++ sketch of relative standard deviation ``rsd``.

    Each task keeps one fixed-size sketch per group and the shuffle merges sketches,
    so memory does not grow with the number of distinct brands. Spots are exact.
    """
    return df.groupBy("mercado", "fecha_emision").agg(
        F.approx_count_distinct("marca_comercial", rsd).cast("double").alias("brands_estimate"),
        rows().alias("spots"),
    )


def heavy_channels(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Channels carrying at least ``min_share`` of all rows, with their row counts.

    One scan: a partial count per channel in each task, merged by the shuffle, so the
    exchange carries one row per task and channel. The total is the sum of the
    per-channel counts (NULL channel included), taken over the small merged result.
    The counts are exact, which satisfies any error bound an approximate answer
    would have to meet, at the cost of state linear in the number of channels.
    """
    counts = df.groupBy("canal_normalizado").agg(rows().alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("canal_normalizado").isNotNull() & (F.col("_n") >= F.lit(min_share) * F.col("_total")))
        .select("canal_normalizado", F.col("_n").cast("double").alias("spots_estimate"))
    )


def price_per_second(df: DataFrame) -> DataFrame:
    """Real cost per aired second per air day, medium and daypart, over spots with a
    real cost and a positive duration; tracks price levels without imputed values."""
    priced = df.where(F.col("costo_usd_real").isNotNull() & (F.col("duracion_segundos") > 0))
    out = priced.groupBy("fecha_emision", "medio", "segmento_horario").agg(
        rows().alias("spots"),
        F.sum("duracion_segundos").cast("long").alias("aired_seconds"),
        money_sum("costo_usd_real").alias("real_spend"),
    )
    return out.withColumn("cost_per_second", F.try_divide(F.col("real_spend"), F.col("aired_seconds")))


def share_of_voice(df: DataFrame) -> DataFrame:
    """Each commercial brand's aired seconds and share of its sector's aired seconds
    per market and air day. Partial aggregation absorbs a dominant brand; the share
    is a window over the aggregated rows of one (market, day, sector)."""
    per_brand = df.groupBy("mercado", "fecha_emision", "sector", "marca_comercial").agg(
        rows().alias("spots"), F.sum("duracion_segundos").cast("long").alias("aired_seconds")
    )
    sector = Window.partitionBy("mercado", "fecha_emision", "sector")
    return per_brand.withColumn(
        "share_of_voice",
        F.try_divide(F.col("aired_seconds").cast("double"), F.sum("aired_seconds").over(sector)),
    )
