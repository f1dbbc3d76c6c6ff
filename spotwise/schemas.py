"""Declared schemas of every input and published table.

Inputs are always read with these schemas, never inferred, so a delivery id such as
``20250613`` stays text and a column that is entirely NULL in one file keeps its type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()
DT = T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FEED_BRASIL = struct(
    ("archivo_fuente", S), ("updated_at", TS), ("pais", S), ("fecha", S), ("hora", S),
    ("medio", S), ("emisora", S), ("plaza", S), ("evento", S), ("marca", S), ("red", S),
    ("operador", S), ("programa", S), ("agencia", S), ("producto", S), ("version", S),
    ("sector", S), ("subsector", S), ("duracion", L), ("valor_dolar", D), ("es_primera", S),
)

FEED_MEXICO = struct(
    ("archivo_fuente", S), ("updated_at", TS), ("hora_gmt", S), ("medio", S), ("canal", S),
    ("marca", S), ("sub_sector", S), ("estacion_canal", S), ("grupo_estacion", S),
    ("grupo_comercial", S), ("cobertura", S), ("categoria", S), ("localidad", S),
    ("spot_tipo", S), ("producto", S), ("version", S), ("sector", S),
    ("duracion_programada", L), ("seg_truncados", L),
)

FEED_LINES = struct(("file_name", S), ("line_no", L), ("line", S))

REF_CANALES = struct(("canal_raw", S), ("mercado", S), ("canal_normalizado", S), ("grupo_canal", S))

REF_MARCAS = struct(("marca_raw", S), ("marca_comercial", S))

INVOICES = struct(("id_linea", L), ("fecha_hora", S), ("canal", S), ("marca", S), ("importe_usd", D))

FEED_SCHEMAS = {"BRASIL": FEED_BRASIL, "MEXICO": FEED_MEXICO}

STAGED_BRASIL = struct(
    ("mercado", S), ("archivo_fuente", S), ("updated_at", TS), ("pais", S),
    ("fecha_emision", DT), ("hora_emision", S), ("medio_raw", S), ("canal_raw", S), ("red", S),
    ("operador", S), ("localidad", S), ("programa", S), ("spot_tipo", S), ("marca_raw", S),
    ("producto", S), ("version", S), ("sector", S), ("subsector", S), ("agencia", S),
    ("duracion_segundos", L), ("costo_usd_real", D), ("es_primera_emision", B),
)

STAGED_MEXICO = struct(
    ("mercado", S), ("archivo_fuente", S), ("updated_at", TS), ("fecha_emision", DT),
    ("hora_emision", S), ("medio_raw", S), ("canal_raw", S), ("estacion_canal", S),
    ("grupo_estacion", S), ("grupo_comercial", S), ("localidad", S), ("cobertura", S),
    ("spot_tipo", S), ("marca_raw", S), ("producto", S), ("version", S), ("sector", S),
    ("subsector", S), ("categoria", S), ("duracion_programada_segundos", L),
    ("segundos_truncados", L), ("duracion_segundos", L), ("costo_usd_real", D),
)

UNIFIED = struct(
    ("mercado", S), ("archivo_fuente", S), ("updated_at", TS), ("fecha_emision", DT),
    ("hora_emision", S), ("medio_raw", S), ("medio", S), ("canal_raw", S), ("localidad", S),
    ("spot_tipo", S), ("marca_raw", S), ("producto", S), ("version", S), ("sector", S),
    ("subsector", S), ("duracion_segundos", L), ("costo_usd_real", D), ("red", S),
    ("operador", S), ("programa", S), ("agencia", S), ("es_primera_emision", B),
    ("estacion_canal", S), ("grupo_estacion", S), ("grupo_comercial", S), ("cobertura", S),
    ("categoria", S), ("duracion_programada_segundos", L), ("segundos_truncados", L),
)

VALIDATED = T.StructType(UNIFIED.fields + [T.StructField("is_valid", B, True)])
DAYPARTED = T.StructType(VALIDATED.fields + [T.StructField("segmento_horario", S, True)])
COSTED = T.StructType(
    DAYPARTED.fields
    + [T.StructField("costo_usd_estimado", D, True), T.StructField("costo_usd_final", D, True)]
)
CHANNELED = T.StructType(
    COSTED.fields
    + [T.StructField("canal_normalizado", S, True), T.StructField("grupo_canal", S, True)]
)
BRANDED = T.StructType(CHANNELED.fields + [T.StructField("marca_comercial", S, True)])

# Published spot table: column name, type and the description stored with the data.
MART_COLUMNS: list[tuple[str, T.DataType, str]] = [
    ("mercado", S, "Market the spot aired in: BRASIL or MEXICO."),
    ("archivo_fuente", S, "Delivery (YYYYMMDD) the row was taken from."),
    ("fecha_emision", DT, "Local air date."),
    ("hora_emision", S, "Local air time as zero-padded HH:MM:SS."),
    ("segmento_horario", S, "Daypart of the air hour: Primetime, Day or Greytime."),
    ("medio", S, "Medium in the shared taxonomy (cable, broadcast, FM or AM radio)."),
    ("canal_raw", S, "Channel name exactly as the provider sent it."),
    ("canal_normalizado", S, "Canonical channel name from the channel dictionary, else the raw name."),
    ("grupo_canal", S, "Owner group of the channel; NULL when the channel is not in the dictionary."),
    ("localidad", S, "City or locality of the airing."),
    ("spot_tipo", S, "Kind of spot."),
    ("marca_raw", S, "Brand name exactly as the provider sent it."),
    ("marca_comercial", S, "Commercial brand name from the brand dictionary, else the raw name."),
    ("producto", S, "Advertised product."),
    ("version", S, "Ad creative; may hold a whole transcript."),
    ("sector", S, "Advertiser sector, in the market's own wording."),
    ("subsector", S, "Advertiser subsector."),
    ("duracion_segundos", L, "Aired duration in seconds."),
    ("costo_usd_real", D, "Cost reported by the provider in USD; NULL when unknown."),
    ("costo_usd_estimado", D, "Mean donor cost of the spot's market, medium and daypart, with fallbacks."),
    ("costo_usd_final", D, "Real cost when known, else the estimate."),
    ("is_valid", B, "False when the provider retracted the spot from its newest delivery."),
    ("updated_at", TS, "Load time of the delivery row."),
]

MART = struct(*[(name, dtype) for name, dtype, _ in MART_COLUMNS])
MART_DESCRIPTIONS = {name: text for name, _, text in MART_COLUMNS}


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
