"""Data assertions over the built tables.

A check counts its violating rows; zero means it passes. Each table is scanned once:
all of its checks are evaluated in a single aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwise.functions.dayparts import DAYPARTS
from spotwise.functions.media import MEDIA

MARKETS = ["BRASIL", "MEXICO"]
CORE = ["mercado", "archivo_fuente", "fecha_emision", "hora_emision", "canal_raw", "marca_raw", "duracion_segundos"]


def breaks(col: str, check: str, values: list[str] | None) -> Column:
    """Whether a row breaks a check of single values; a NULL only breaks ``not_null``."""
    return F.col(col).isNull() if check == "not_null" else F.col(col).isNotNull() & ~F.col(col).isin(list(values))


def check_not_null(col: str) -> Column:
    return F.count_if(breaks(col, "not_null", None))


def check_accepted_values(col: str, values: list[str]) -> Column:
    return F.count_if(breaks(col, "accepted_values", values))


def check_max_distinct(col: str, max_values: int) -> Column:
    return F.when(F.count_distinct(F.col(col)) > max_values, F.lit(1)).otherwise(F.lit(0))


def not_null(*cols: str) -> list[tuple[str, str, object]]:
    return [(c, "not_null", None) for c in cols]


def accepted(col: str, values: list[str]) -> list[tuple[str, str, object]]:
    return [(col, "accepted_values", values)]


def max_distinct(col: str, n: int) -> list[tuple[str, str, object]]:
    return [(col, "max_distinct", n)]


# The project's 73 assertions, by table.
CHECKS: dict[str, list[tuple[str, str, object]]] = {
    "stage_brasil": not_null(*CORE, "medio_raw") + accepted("mercado", ["BRASIL"]) + max_distinct("archivo_fuente", 2),
    "stage_mexico": not_null(*CORE, "medio_raw", "duracion_programada_segundos")
    + accepted("mercado", ["MEXICO"])
    + max_distinct("archivo_fuente", 2),
    "unify_markets": not_null(*CORE, "medio_raw", "medio") + accepted("mercado", MARKETS) + accepted("medio", MEDIA),
    "reconcile_deliveries": not_null(*CORE, "medio", "is_valid")
    + accepted("mercado", MARKETS)
    + accepted("medio", MEDIA),
    "assign_dayparts": not_null("mercado", "fecha_emision", "hora_emision", "is_valid", "segmento_horario")
    + accepted("segmento_horario", DAYPARTS),
    "impute_costs": not_null("mercado", "costo_usd_final"),
    "normalize_channels": not_null("mercado", "canal_raw", "canal_normalizado"),
    "normalize_brands": not_null("mercado", "marca_raw", "marca_comercial"),
    "build_spots_mart": not_null(
        *CORE, "segmento_horario", "medio", "canal_normalizado", "marca_comercial", "costo_usd_final", "is_valid"
    )
    + accepted("mercado", MARKETS)
    + accepted("medio", MEDIA)
    + accepted("segmento_horario", DAYPARTS),
}


def _expr(col: str, check: str, arg) -> Column:
    if check == "not_null":
        return check_not_null(col)
    if check == "accepted_values":
        return check_accepted_values(col, list(arg))
    return check_max_distinct(col, int(arg))


def table_checks(table_name: str, df: DataFrame, checks: list[tuple[str, str, object]]) -> DataFrame:
    """All checks of one table from one aggregation, as rows."""
    aggs = [_expr(c, k, a).cast("long").alias(f"_c{i}") for i, (c, k, a) in enumerate(checks)]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(k).alias("check_name"),
                F.col(f"_c{i}").alias("failures"),
            )
            for i, (c, k, _) in enumerate(checks)
        ]
    )
    return one.select(F.inline(rows))


def failing_rows(df: DataFrame, checks: list[tuple[str, str, object]]) -> DataFrame:
    """Rows that break a check of single values, with the names of all those they break
    (``column:check``) in ``failed_checks``."""
    named = {f"{c}:{k}": breaks(c, k, a) for c, k, a in checks if k != "max_distinct"}
    failed = F.array_compact(F.array(*[F.when(named[n], F.lit(n)) for n in sorted(named)]))
    return df.withColumn("failed_checks", failed).where(F.size("failed_checks") > 0)


def quality_report(tables: dict[str, DataFrame], checks: dict[str, list] = CHECKS) -> DataFrame:
    """``table_name, column_name, check_name, failures`` for every check of every table."""
    parts = [table_checks(name, tables[name], checks[name]) for name in checks if name in tables]
    return reduce(DataFrame.unionByName, parts)
