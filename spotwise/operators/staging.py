"""Staging of each market's raw feed into typed rows.

Both markets follow the same steps: keep the audit cycle's deliveries, drop repeats
inside a delivery by the market's natural key (latest load wins), parse the air date
and time, and rename into the shared vocabulary. Rows whose date or time text is not a
real value are set aside with a reason instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwise import schemas
from spotwise.functions import parsing
from spotwise.operators.cleaning import keep_first, latest_deliveries, preference

REASON = "reject_reason"

# Natural key of a spot inside one delivery, on the raw columns.
BRASIL_KEY = ["archivo_fuente", "fecha", "hora", "emisora", "marca", "version", "duracion"]
MEXICO_KEY = ["archivo_fuente", "hora_gmt", "canal", "marca", "version", "duracion_programada"]


def _dedup(raw: DataFrame, key: list[str]) -> DataFrame:
    rest = [c for c in raw.columns if c not in key and c != "updated_at"]
    return keep_first(raw, key, preference(F.col("updated_at").desc_nulls_last(), rest=rest))


def _cycle(raw: DataFrame, n_deliveries: int | None) -> DataFrame:
    return raw if n_deliveries is None else latest_deliveries(raw, n_deliveries)


def _distinct(rows: DataFrame, key: list[str], dedup: bool, by_spot: list[str] | None) -> DataFrame:
    """``rows``, which have their air time in _date and _time, without repeats. ``by_spot``
    deals them by air time and these columns, so that later steps per spot need no shuffle."""
    if by_spot:
        rows = rows.repartition("_date", "_time", *by_spot)
    # The air time follows from the key.
    return _dedup(rows, [*key, "_date", "_time"]) if dedup else rows


def brasil_rows(raw: DataFrame, n_deliveries: int | None = 2, dedup: bool = True, by_spot: bool = False) -> DataFrame:
    """Staged Brazil columns plus ``fecha``, ``hora`` and ``reject_reason``.
    ``dedup=False`` keeps repeats, for callers that only need distinct spots."""
    parsed = {"_date": parsing.day_first_date("fecha"), "_time": parsing.clock_time("hora")}
    rows = _distinct(_cycle(raw, n_deliveries).withColumns(parsed), BRASIL_KEY, dedup, ["emisora", "marca"] if by_spot else None)
    date, time = F.col("_date"), F.col("_time")
    reason = (
        F.when(F.col("fecha").isNotNull() & date.isNull(), F.lit("bad_air_date"))
        .when(F.col("hora").isNotNull() & time.isNull(), F.lit("bad_air_time"))
    )
    out: list[Column] = [
        F.lit("BRASIL").alias("mercado"),
        F.col("archivo_fuente"),
        F.col("updated_at"),
        F.col("pais"),
        date.alias("fecha_emision"),
        time.alias("hora_emision"),
        F.col("medio").alias("medio_raw"),
        F.col("emisora").alias("canal_raw"),
        F.col("red"),
        F.col("operador"),
        F.col("plaza").alias("localidad"),
        F.col("programa"),
        F.col("evento").alias("spot_tipo"),
        F.col("marca").alias("marca_raw"),
        F.col("producto"),
        F.col("version"),
        F.col("sector"),
        F.col("subsector"),
        F.col("agencia"),
        F.col("duracion").alias("duracion_segundos"),
        parsing.zero_as_unknown("valor_dolar").alias("costo_usd_real"),
        parsing.text_flag("es_primera").alias("es_primera_emision"),
        F.col("fecha"),
        F.col("hora"),
        reason.alias(REASON),
    ]
    return rows.select(*out)


def mexico_rows(raw: DataFrame, n_deliveries: int | None = 2, dedup: bool = True, by_spot: bool = False) -> DataFrame:
    """Staged Mexico columns plus ``hora_gmt`` and ``reject_reason``.
    ``dedup=False`` keeps repeats, for callers that only need distinct spots."""
    parsed = dict(zip(("_date", "_time"), parsing.wall_clock_parts("hora_gmt"), strict=True))
    rows = _distinct(_cycle(raw, n_deliveries).withColumns(parsed), MEXICO_KEY, dedup, ["canal", "marca"] if by_spot else None)
    date, time = F.col("_date"), F.col("_time")
    reason = F.when(F.col("hora_gmt").isNotNull() & date.isNull(), F.lit("bad_wall_clock"))
    out: list[Column] = [
        F.lit("MEXICO").alias("mercado"),
        F.col("archivo_fuente"),
        F.col("updated_at"),
        date.alias("fecha_emision"),
        time.alias("hora_emision"),
        F.col("medio").alias("medio_raw"),
        F.col("canal").alias("canal_raw"),
        F.col("estacion_canal"),
        F.col("grupo_estacion"),
        F.col("grupo_comercial"),
        F.col("localidad"),
        F.col("cobertura"),
        F.col("spot_tipo"),
        F.col("marca").alias("marca_raw"),
        F.col("producto"),
        F.col("version"),
        F.col("sector"),
        F.col("sub_sector").alias("subsector"),
        F.col("categoria"),
        F.col("duracion_programada").alias("duracion_programada_segundos"),
        F.col("seg_truncados").alias("segundos_truncados"),
        parsing.aired_duration("duracion_programada", "seg_truncados").alias("duracion_segundos"),
        F.lit(None).cast("double").alias("costo_usd_real"),
        F.col("hora_gmt"),
        reason.alias(REASON),
    ]
    return rows.select(*out)


STAGED_SCHEMAS = {"BRASIL": schemas.STAGED_BRASIL, "MEXICO": schemas.STAGED_MEXICO}
RAW_TEXT = {"BRASIL": ["fecha", "hora"], "MEXICO": ["hora_gmt"]}
ROWS = {"BRASIL": brasil_rows, "MEXICO": mexico_rows}


def accepted(rows: DataFrame, market: str) -> DataFrame:
    """The staged table: rows without a reject reason, in the declared column order."""
    return rows.where(F.col(REASON).isNull()).select(*schemas.names(STAGED_SCHEMAS[market]))


def quarantined(rows: DataFrame, market: str) -> DataFrame:
    """Rejected rows with the raw text that failed to parse and the reason."""
    cols = ["mercado", "archivo_fuente", "updated_at", *RAW_TEXT[market], "canal_raw", "marca_raw", REASON]
    return rows.where(F.col(REASON).isNotNull()).select(*cols)


def stage(raw: DataFrame, market: str, n_deliveries: int | None = 2, dedup: bool = True, by_spot: bool = False) -> DataFrame:
    """Staged rows of one market, rejected rows left out. ``by_spot`` keeps all rows of a
    spot in one partition."""
    return accepted(ROWS[market](raw, n_deliveries, dedup, by_spot), market)
