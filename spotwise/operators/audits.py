"""Audits of the provider's deliveries and of the raw feeds.

Most reports pre-aggregate before anything else: raw rows are reduced to one row per
delivery, key or name combination with a partial aggregation, and the small result
is then classified, ranked or joined.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotwise import schemas
from spotwise.functions import parsing
from spotwise.functions.media import classify_medium
from spotwise.operators import reconcile, staging
from spotwise.operators.cleaning import keep_first, preference
from spotwise.operators.sizing import broadcast_bounded
from spotwise.session import checkpoint_dir

RAW_CHANNEL = {"BRASIL": "emisora", "MEXICO": "canal"}
RAW_DURATION_KEY = {"BRASIL": "duracion", "MEXICO": "duracion_programada"}
RAW_KEY = {"BRASIL": staging.BRASIL_KEY, "MEXICO": staging.MEXICO_KEY}


def _tagged(raw: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    return [(m, df.withColumn("mercado", F.lit(m))) for m, df in raw.items()]


def latest_deliveries(raw: dict[str, DataFrame], n: int = 2) -> DataFrame:
    """Per market, the ``n`` greatest delivery ids with their raw row counts."""
    counts = reduce(
        DataFrame.unionByName,
        [
            df.groupBy("archivo_fuente").agg(F.count(F.lit(1)).alias("raw_rows")).withColumn("mercado", F.lit(m))
            for m, df in raw.items()
        ],
    )
    w = Window.partitionBy("mercado").orderBy(F.desc("archivo_fuente"))
    ranked = counts.where(F.col("archivo_fuente").isNotNull()).withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= n).select("mercado", "archivo_fuente", "rank", "raw_rows")


def reaudit_outcomes(reconciled: DataFrame, cycle: DataFrame) -> DataFrame:
    """Per market: rows confirmed by the newest delivery, aged out, and retracted."""
    joined = reconciled.join(F.broadcast(cycle), "mercado", "left")
    from_newest = F.col("archivo_fuente") == F.col("newest")
    aged = ~from_newest & (F.col("fecha_emision") == F.col("first_date"))
    out = joined.groupBy("mercado").agg(
        F.count_if(from_newest).alias("from_newest"),
        F.count_if(F.coalesce(aged, F.lit(False))).alias("aged_out"),
        F.count_if(~F.coalesce(from_newest | aged, F.lit(False))).alias("retracted"),
        F.count(F.lit(1)).alias("total"),
    )
    return out


def retracted_spots(reconciled: DataFrame) -> DataFrame:
    cols = [
        "mercado", "archivo_fuente", "fecha_emision", "hora_emision", "canal_raw", "marca_raw", "version",
        "duracion_segundos", "costo_usd_real", "updated_at",
    ]
    return reconciled.where(~F.col("is_valid")).select(*cols)


def revised_spots(unified: DataFrame, cycle: DataFrame) -> DataFrame:
    """Spot keys present in both deliveries whose cost (Brazil) or truncation (Mexico)
    differs, NULL counting as a value.

    In each delivery the row reconciliation would prefer there (latest load time,
    then the other columns ascending) speaks for the key; picking it is a
    ``row_number() == 1`` limit that Spark applies map-side too, so repeated rows of
    one spot never pile up in one task. One aggregation by spot key then compares
    the two deliveries' values.
    """
    keyed = reconcile.with_spot_key(unified).join(F.broadcast(cycle), "mercado", "left")
    rest = [c for c in schemas.names(schemas.UNIFIED) if c not in ("archivo_fuente", "updated_at")]
    picked = keep_first(
        keyed, [*reconcile.KEY_NAMES, "archivo_fuente"], preference(F.col("updated_at").desc_nulls_last(), rest=rest)
    )
    is_prev = (F.col("archivo_fuente") == F.col("previous")) & (F.col("previous") != F.col("newest"))
    is_new = F.col("archivo_fuente") == F.col("newest")
    value = F.when(F.col("mercado") == "MEXICO", F.col("segundos_truncados").cast("double")).otherwise(
        F.col("costo_usd_real")
    )
    grouped = picked.groupBy(*reconcile.KEY_NAMES).agg(
        F.count_if(is_prev).alias("_np"),
        F.count_if(is_new).alias("_nn"),
        F.max(F.when(is_prev, F.struct(value.alias("v"))))["v"].alias("previous_value"),
        F.max(F.when(is_new, F.struct(value.alias("v"))))["v"].alias("newest_value"),
    )
    changed = grouped.where(
        (F.col("_np") > 0) & (F.col("_nn") > 0) & ~F.col("previous_value").eqNullSafe(F.col("newest_value"))
    )
    field = F.when(F.col("mercado") == "MEXICO", F.lit("segundos_truncados")).otherwise(F.lit("costo_usd_real"))
    return changed.select(
        "mercado", "fecha_emision", "hora_emision", "canal_raw", "marca_raw",
        F.col("version_key").alias("version"), "duration_key", field.alias("field"),
        "previous_value", "newest_value",
    )


def key_collisions(unified: DataFrame, cycle: DataFrame) -> DataFrame:
    """Rows of one delivery that staging kept apart but the spot key merges."""
    keyed = reconcile.with_spot_key(unified)
    groups = keyed.groupBy("archivo_fuente", *reconcile.KEY_NAMES).agg(F.count(F.lit(1)).alias("_n"))
    per_delivery = groups.groupBy("mercado", "archivo_fuente").agg(
        F.count_if(F.col("_n") > 1).alias("groups"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1).otherwise(0)).cast("long").alias("merged_rows"),
    )
    deliveries = cycle.select("mercado", F.explode(F.array_distinct(F.array("previous", "newest"))).alias("archivo_fuente"))
    out = deliveries.join(per_delivery, ["mercado", "archivo_fuente"], "left")
    return out.select(
        "mercado", "archivo_fuente",
        F.coalesce("groups", F.lit(0)).cast("long").alias("groups"),
        F.coalesce("merged_rows", F.lit(0)).cast("long").alias("merged_rows"),
    )


def delivery_ids(raw: dict[str, DataFrame]) -> DataFrame:
    """Every delivery of every market (mercado, archivo_fuente), whatever its rows hold."""
    ids = [df.select("mercado", "archivo_fuente") for _, df in _tagged(raw)]
    return reduce(DataFrame.unionByName, ids).where(F.col("archivo_fuente").isNotNull()).distinct()


def delivery_history_audit(staged_all: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every consecutive pair of deliveries of a market: previous spots confirmed,
    aged out or retracted by the next delivery, and the next delivery's new spots.

    ``staged_all`` holds staged rows of every delivery; repeats may be kept, since
    only distinct (delivery, spot key) pairs count. ``delivered`` lists the deliveries
    (see ``delivery_ids``): one without a single readable row still stands between its
    neighbours and counts as holding no spots. One aggregation by spot key
    gives each spot the deliveries that hold it, and so the neighbouring ones. The
    market's own delivery sequence (one row per delivery) is broadcast to tell
    whether that neighbour is the adjacent delivery.
    """
    first_days = staged_all.groupBy("mercado", "archivo_fuente").agg(F.min("fecha_emision").alias("first_day"))
    deliveries = delivered.join(first_days, ["mercado", "archivo_fuente"], "left")
    seq = Window.partitionBy("mercado").orderBy("archivo_fuente")
    sequence = broadcast_bounded(
        deliveries.select(
            "mercado",
            "archivo_fuente",
            "first_day",
            F.lag("archivo_fuente").over(seq).alias("market_previous"),
            F.lead("archivo_fuente").over(seq).alias("market_next"),
        )
    )
    # Each spot key's deliveries, as a sorted set: the partial aggregation merges
    # copies map-side, and a set holds at most the few deliveries covering the key's
    # air date, however many rows repeat the spot.
    per_key = (
        reconcile.with_spot_key(staged_all)
        .groupBy(*reconcile.KEY_NAMES)
        .agg(F.array_sort(F.collect_set("archivo_fuente")).alias("_ds"))
    )
    at = per_key.select(*reconcile.KEY_NAMES, "_ds", F.posexplode("_ds").alias("_i", "archivo_fuente"))
    neighbours = at.select(
        *reconcile.KEY_NAMES,
        "archivo_fuente",
        F.when(F.col("_i") > 0, F.try_element_at(F.col("_ds"), F.col("_i"))).alias("_before"),
        F.try_element_at(F.col("_ds"), F.col("_i") + 2).alias("_after"),
    ).join(sequence, ["mercado", "archivo_fuente"])
    # Each spot plays two roles: a member of the pair it opens (with the market's
    # next delivery) and of the pair it closes (with the market's previous one); one
    # aggregation by pair counts both.
    aged = F.coalesce(F.col("fecha_emision") == F.col("first_day"), F.lit(False))
    opens = F.when(
        F.col("market_next").isNotNull(),
        F.struct(
            F.col("archivo_fuente").alias("previous"),
            F.col("market_next").alias("newest"),
            F.lit(True).alias("opens"),
            F.col("_after").eqNullSafe(F.col("market_next")).alias("kept"),
            aged.alias("aged"),
        ),
    )
    closes = F.when(
        F.col("market_previous").isNotNull(),
        F.struct(
            F.col("market_previous").alias("previous"),
            F.col("archivo_fuente").alias("newest"),
            F.lit(False).alias("opens"),
            F.col("_before").eqNullSafe(F.col("market_previous")).alias("kept"),
            F.lit(False).alias("aged"),
        ),
    )
    roles = neighbours.select("mercado", F.explode(F.filter(F.array(opens, closes), lambda r: r.isNotNull())).alias("r"))
    r = F.col("r")
    counted = roles.groupBy("mercado", r["previous"].alias("previous"), r["newest"].alias("newest")).agg(
        F.count_if(r["opens"]).alias("previous_spots"),
        F.count_if(r["opens"] & r["kept"]).alias("confirmed"),
        F.count_if(r["opens"] & ~r["kept"] & r["aged"]).alias("aged_out"),
        F.count_if(r["opens"] & ~r["kept"] & ~r["aged"]).alias("retracted"),
        F.count_if(~r["opens"] & ~r["kept"]).alias("new_spots"),
    )
    pairs = sequence.where(F.col("market_previous").isNotNull()).select(
        "mercado", F.col("market_previous").alias("previous"), F.col("archivo_fuente").alias("newest")
    )
    return pairs.join(counted, ["mercado", "previous", "newest"], "left").na.fill(0)


@F.pandas_udf(T.StringType())
def regardless_of_spelling(names: pd.Series) -> pd.Series:
    return names.map(
        lambda n: unicodedata.normalize("NFC", unicodedata.normalize("NFD", n).casefold()).rstrip(" "),
        na_action="ignore",
    )


def channel_respellings(reconciled: DataFrame, ref_canales: DataFrame) -> DataFrame:
    """Channels whose raw name occurs in several spellings: names that differ only in
    letter case, trailing spaces or composed against decomposed accents. One row per
    spelling with its spots, the channel's most frequent spelling (ties: the smallest)
    and whether the dictionary lists this very spelling.

    Spots are counted per name first, so names are compared once each, not per spot.
    """
    names = reconciled.where(F.col("canal_raw").isNotNull()).groupBy("mercado", "canal_raw").agg(
        F.count(F.lit(1)).alias("spots")
    )
    channel = Window.partitionBy("mercado", "_channel")
    most_used = F.min(F.struct((-F.col("spots")).alias("order"), F.col("canal_raw").alias("name"))).over(channel)
    spelled = (
        names.withColumn("_channel", regardless_of_spelling("canal_raw"))
        .withColumns({"main_spelling": most_used["name"], "_spellings": F.count(F.lit(1)).over(channel)})
        .where(F.col("_spellings") > 1)
    )
    listed = ref_canales.select("mercado", "canal_raw").distinct().withColumn("_listed", F.lit(True))
    return spelled.join(listed, ["mercado", "canal_raw"], "left").select(
        "mercado", "canal_raw", "main_spelling", "spots", F.coalesce("_listed", F.lit(False)).alias("in_dictionary")
    )


def retraction_claims(reconciled: DataFrame, unified: DataFrame, cycle: DataFrame) -> DataFrame:
    """Every retracted spot with a verdict: ``uncovered`` when it aired before the newest
    delivery begins, ``restated`` when that delivery holds a new spot at the same market,
    date, time, channel and brand (however spelled), else ``retracted``.

    Both sides of the join are the few spots on which the two deliveries differ, and the
    new ones are counted per slot first.
    """
    slot = ["mercado", "fecha_emision", "hora_emision", "_channel", "_brand"]
    spelled = {"_channel": regardless_of_spelling("canal_raw"), "_brand": regardless_of_spelling("marca_raw")}
    in_cycle = unified.join(F.broadcast(cycle.select("mercado", "newest")), "mercado")
    is_newest = F.col("archivo_fuente") == F.col("newest")
    begins = in_cycle.where(is_newest).groupBy("mercado").agg(F.min("fecha_emision").alias("_begins"))
    new_spots = reconcile.with_spot_key(in_cycle).groupBy(*reconcile.KEY_NAMES).agg(F.every(is_newest).alias("_new"))
    counterparts = new_spots.where("_new").withColumns(spelled).groupBy(*slot).agg(
        F.count(F.lit(1)).alias("counterparts")
    )
    retracted = reconcile.with_spot_key(reconciled.where(~F.col("is_valid"))).withColumns(spelled)
    return (
        retracted.join(counterparts, slot, "left")
        .join(F.broadcast(begins), "mercado", "left")
        .select(
            *reconcile.KEY_NAMES[:5],
            F.col("version_key").alias("version"),
            "duration_key",
            F.coalesce("counterparts", F.lit(0)).cast("long").alias("counterparts"),
            F.when(F.col("fecha_emision") < F.col("_begins"), "uncovered")
            .when(F.col("counterparts") > 0, "restated")
            .otherwise("retracted")
            .alias("verdict"),
        )
    )


def delivery_coverage(staged_all: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per delivery, the air days it covers and whether they are what retraction relies
    on: consecutive days up to the day before the delivery's date, all but one of them
    shared with the delivery before. A delivery without readable rows covers no day."""
    days = staged_all.groupBy("mercado", "archivo_fuente").agg(
        F.array_sort(F.collect_set("fecha_emision")).alias("_days")
    )
    seq = Window.partitionBy("mercado").orderBy("archivo_fuente")
    name = F.col("archivo_fuente")
    dated = F.concat_ws("-", F.substring(name, 1, 4), F.substring(name, 5, 2), F.substring(name, 7, 2))
    covered = (
        delivered.join(days, ["mercado", "archivo_fuente"], "left")
        .withColumn("_days", F.coalesce("_days", F.array().cast("array<date>")))
        .select(
            "mercado",
            "archivo_fuente",
            F.when(name.rlike(r"\A[0-9]{8}\z"), dated.try_cast("date")).alias("delivery_date"),
            F.array_min("_days").alias("first_air_date"),
            F.array_max("_days").alias("last_air_date"),
            F.size("_days").cast("long").alias("air_days"),
            F.lag("archivo_fuente").over(seq).alias("previous"),
            F.coalesce(F.size(F.array_intersect("_days", F.lag("_days").over(seq))), F.lit(0)).alias("_shared"),
        )
        .withColumn("shared_days", F.greatest("_shared", F.lit(0)).cast("long"))
    )
    sound = (
        (F.col("last_air_date") == F.date_sub("delivery_date", 1))
        & (F.date_diff("last_air_date", "first_air_date") + 1 == F.col("air_days"))
        & (F.col("previous").isNull() | (F.col("shared_days") == F.col("air_days") - 1))
    )
    return covered.drop("_shared").withColumn("sound", F.coalesce(sound, F.lit(False)))


def _reasons(market: str) -> Column:
    """Staging rules a raw row breaks, as an array of reason codes."""
    if market == "BRASIL":
        bad_time = (F.col("fecha").isNotNull() & parsing.day_first_date("fecha").isNull()) | (
            F.col("hora").isNotNull() & parsing.clock_time("hora").isNull()
        )
        null_key = (
            F.col("fecha").isNull() | F.col("hora").isNull() | F.col("emisora").isNull()
            | F.col("marca").isNull() | F.col("duracion").isNull()
        )
    else:
        date, _ = parsing.wall_clock_parts("hora_gmt")
        bad_time = F.col("hora_gmt").isNotNull() & date.isNull()
        null_key = (
            F.col("hora_gmt").isNull() | F.col("canal").isNull() | F.col("marca").isNull()
            | F.col("duracion_programada").isNull()
        )
    medium = classify_medium(F.lit(market), F.col("medio"), F.col(RAW_CHANNEL[market]))
    return F.filter(
        F.array(
            F.when(bad_time, F.lit("bad_air_time")),
            F.when(null_key, F.lit("null_key")),
            F.when(F.col("medio").isNull(), F.lit("null_medium")),
            F.when(medium.startswith("UNMAPPED_"), F.lit("unmapped_medium")),
            F.when(F.col("_repeats") > 0, F.lit("repeat_in_delivery")),
        ),
        lambda r: r.isNotNull(),
    )


def _suspects(df: DataFrame, market: str) -> DataFrame:
    """The raw rows that can break a rule: those that do so by themselves, and all rows of
    a key that several rows share. Keys are counted by a hash, so other rows may be among
    them. They are few next to the feed and are written to the checkpoint folder, since the
    steps after this one read them more than once."""
    checkpoint_dir(df.sparkSession)
    hashed = df.withColumn("_key", F.xxhash64(*RAW_KEY[market]))
    shared = hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("_sharing")).where("_sharing > 1")
    alone = F.size(_reasons(market)) > 0
    marked = hashed.withColumn("_repeats", F.lit(0)).withColumn("_alone", alone).join(shared, "_key", "left")
    return marked.where(F.col("_alone") | F.col("_sharing").isNotNull()).select(*df.columns).checkpoint()


def raw_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw rows that break a staging rule, with their reasons, the number of
    raw rows that are copies of it (``copies``) and how many of those are repeats of
    their within-delivery key (``repeats``).

    Only suspects take part: see ``_suspects``. Exact copies collapse first in a partial
    aggregation, so a row copied a million times crosses the shuffle once per task. The row
    staging keeps for each key is joined back; every other row of the key, and every extra
    copy of the kept one, is a repeat. A skewed join partition is split by adaptive
    execution.
    """
    parts = []
    for market, df in raw.items():
        df = _suspects(df, market)
        cols = df.columns
        key = RAW_KEY[market]
        whole = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        rest = [c for c in cols if c not in key and c != "updated_at"]
        kept = keep_first(whole, key, preference(F.col("updated_at").desc_nulls_last(), rest=rest)).select(
            *[F.col(c).alias(f"_kept_{c}") for c in cols]
        )
        joined = whole.join(kept, [whole[c].eqNullSafe(kept[f"_kept_{c}"]) for c in key], "left")
        is_kept = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_kept_{c}")) for c in cols])
        counted = joined.select(
            *cols,
            "_copies",
            F.when(is_kept, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("_repeats"),
        )
        flagged = counted.withColumn("reasons", _reasons(market)).where(F.size("reasons") > 0)
        parts.append(
            flagged.select(
                F.lit(market).alias("mercado"), "archivo_fuente", "updated_at",
                F.col(RAW_CHANNEL[market]).alias("canal_raw"), F.col("marca").alias("marca_raw"),
                F.to_json(F.struct(*[F.col(c) for c in cols])).alias("raw_row"), "reasons",
                F.col("_copies").alias("copies"), F.col("_repeats").alias("repeats"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def validate_raw_feeds(violations: DataFrame) -> DataFrame:
    """Offending raw rows per market, delivery and reason (a row may count under
    several reasons); a repeat counts each extra row of its key."""
    exploded = violations.select("mercado", "archivo_fuente", "copies", "repeats", F.explode("reasons").alias("reason"))
    weight = F.when(F.col("reason") == "repeat_in_delivery", F.col("repeats")).otherwise(F.col("copies"))
    return exploded.groupBy("mercado", "archivo_fuente", "reason").agg(F.sum(weight).cast("long").alias("rows"))


def delivery_repeats(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct staging keys and exact copies per delivery.

    Rows collapse first to distinct whole rows with a multiplicity (a partial
    aggregation), then to keys.
    """
    parts = []
    for market, df in raw.items():
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_mult"))
        keys = whole.groupBy(*RAW_KEY[market]).agg(
            F.sum("_mult").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
        )
        per = keys.groupBy("archivo_fuente").agg(
            F.sum("_rows").cast("long").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.sum("_distinct_rows").cast("long").alias("_distinct_rows"),
        )
        parts.append(per.withColumn("mercado", F.lit(market)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "mercado", "archivo_fuente", "raw_rows", "distinct_keys",
        (F.col("raw_rows") - F.col("distinct_keys")).alias("repeated_rows"),
        (F.col("raw_rows") - F.col("_distinct_rows")).alias("exact_copies"),
    )


def classify_media(raw: dict[str, DataFrame]) -> DataFrame:
    """Each raw (market, medium code, channel) with its taxonomy value and row count;
    classification runs on the aggregate, not on every raw row."""
    parts = [
        df.groupBy(F.col("medio").alias("medio_raw"), F.col(RAW_CHANNEL[m]).alias("canal_raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("mercado", F.lit(m))
        for m, df in raw.items()
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "mercado", "medio_raw", "canal_raw", classify_medium("mercado", "medio_raw", "canal_raw").alias("medio"), "rows"
    )


def unmapped_names(mart: DataFrame, ref_canales: DataFrame, ref_marcas: DataFrame) -> DataFrame:
    """Raw channel and brand names of the mart with no dictionary entry."""
    channels = mart.where(F.col("canal_raw").isNotNull()).groupBy("mercado", "canal_raw").agg(
        F.count(F.lit(1)).alias("spots")
    )
    channel_keys = ref_canales.select("canal_raw", "mercado").where(
        F.col("canal_raw").isNotNull() & F.col("mercado").isNotNull()
    ).distinct()
    ch = channels.join(channel_keys, ["canal_raw", "mercado"], "left_anti").select(
        F.lit("channel").alias("kind"), "mercado", F.col("canal_raw").alias("raw_name"), "spots"
    )
    brands = mart.where(F.col("marca_raw").isNotNull()).groupBy("mercado", "marca_raw").agg(
        F.count(F.lit(1)).alias("spots")
    )
    brand_keys = ref_marcas.select("marca_raw").where(F.col("marca_raw").isNotNull()).distinct()
    br = brands.join(brand_keys, ["marca_raw"], "left_anti").select(
        F.lit("brand").alias("kind"), "mercado", F.col("marca_raw").alias("raw_name"), "spots"
    )
    return ch.unionByName(br)


def lookup_key_conflicts(ref_canales: DataFrame, ref_marcas: DataFrame) -> DataFrame:
    """Dictionary keys that would multiply spots or never match."""

    def issues(df: DataFrame, kind: str, name: str, market: Column) -> DataFrame:
        grouped = df.groupBy(market.alias("mercado"), F.col(name).alias("raw_name")).agg(
            F.count(F.lit(1)).alias("entries")
        )
        raw = F.col("raw_name")
        blank = raw.isNotNull() & (~raw.rlike(r"(?U)\S"))
        null_key = raw.isNull() | (F.col("mercado").isNull() if kind == "channel" else F.lit(False))
        found = F.filter(
            F.array(
                F.when(F.col("entries") > 1, F.lit("repeated_key")),
                F.when(null_key, F.lit("null_key")),
                F.when(blank, F.lit("blank_key")),
                F.when(~blank & raw.rlike(r"(?U)^\s|\s\z"), F.lit("untrimmed_key")),
            ),
            lambda x: x.isNotNull(),
        )
        return grouped.select(
            F.lit(kind).alias("kind"), "mercado", "raw_name", F.explode(found).alias("issue"), "entries"
        )

    return issues(ref_canales, "channel", "canal_raw", F.col("mercado")).unionByName(
        issues(ref_marcas, "brand", "marca_raw", F.lit(None).cast("string"))
    )


def late_reported_spots(unified: DataFrame, cycle: DataFrame) -> DataFrame:
    """Per market and raw channel: spots of the newest delivery, and those among them
    the provider reported late, that is, absent from the previous delivery although
    they aired within the days the previous delivery covered.

    One aggregation by spot key settles presence in each delivery; the covered days
    come from one row per market, so their broadcast is bounded by the markets.
    """
    keyed = reconcile.with_spot_key(unified).join(F.broadcast(cycle), "mercado", "left")
    is_prev = (F.col("archivo_fuente") == F.col("previous")) & (F.col("previous") != F.col("newest"))
    is_new = F.col("archivo_fuente") == F.col("newest")
    covered = broadcast_bounded(
        keyed.where(is_prev).groupBy("mercado").agg(F.max("fecha_emision").alias("previous_last_day"))
    )
    per_key = keyed.groupBy(*reconcile.KEY_NAMES).agg(
        F.max(is_prev).alias("in_prev"),
        F.max(is_new).alias("in_new"),
        F.first("first_date").alias("first_date"),
    )
    late = (
        F.col("in_new")
        & ~F.col("in_prev")
        & F.coalesce(F.col("fecha_emision").between(F.col("first_date"), F.col("previous_last_day")), F.lit(False))
    )
    counts = (
        per_key.join(covered, "mercado", "left")
        .groupBy("mercado", "canal_raw")
        .agg(F.count_if(F.col("in_new")).alias("newest_spots"), F.count_if(late).alias("late_spots"))
        .where(F.col("newest_spots") > 0)
    )
    return counts.withColumn(
        "late_share", F.try_divide(F.col("late_spots").cast("double"), F.col("newest_spots"))
    )
