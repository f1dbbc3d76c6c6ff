"""Both markets in one schema and one medium taxonomy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise import schemas
from spotwise.functions.media import classify_medium


def unify_markets(*staged: DataFrame) -> DataFrame:
    """``UNION ALL`` by name; a column a market lacks is NULL; ``pais`` is dropped."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), staged)
    stacked = stacked.withColumn("medio", classify_medium("mercado", "medio_raw", "canal_raw"))
    cols = [
        (stacked[f.name] if f.name in stacked.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schemas.UNIFIED.fields
    ]
    return stacked.select(*cols)
