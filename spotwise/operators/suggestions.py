"""Dictionary entries that unmapped names probably misspell."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _letters(names: pd.Series) -> pd.Series:
    """Names without white space, in one letter case and Unicode form. Accents stay."""
    fold = lambda n: unicodedata.normalize("NFC", unicodedata.normalize("NFD", n).casefold())
    return names.map(lambda n: re.sub(r"\s+", "", fold(n)), na_action="ignore")


def _signature(text: Column) -> Column:
    """Hashes of letter pairs of which two close texts share at least one.

    One edit changes two pairs at most. A close text is at most a fifth longer, so it lies
    at most a fifth of this text's length in edits away. Of the pairs in a fixed order,
    one more than those edits can change is enough. A pair that occurs again counts as
    another one.
    """
    ended = F.concat(F.lit("\x02"), text, F.lit("\x03"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(ended, i, F.lit(2)))
    before = lambda i: F.slice(pairs, F.lit(1), i + 1)
    numbered = F.transform(pairs, lambda p, i: F.xxhash64(p, F.size(F.filter(before(i), lambda q: q == p))))
    return F.slice(F.array_sort(numbered), F.lit(1), 2 * F.floor(F.length(text) / 5).cast("int") + 1)


def dictionary_suggestions(unmapped: DataFrame, ref_canales: DataFrame, ref_marcas: DataFrame) -> DataFrame:
    """For each unmapped name the closest dictionary entries, all of them if tied.

    Letter case, white space and composed or decomposed accents do not count. An entry is
    close when at most a sixth of the longer text's characters differ and both texts hold
    the same digits in the same order. Channels are compared within their market.

    Only texts that share a letter pair of their signatures are compared in full.
    """
    channels = ref_canales.select(F.lit("channel").alias("kind"), F.col("mercado").alias("scope"), F.col("canal_raw").alias("dictionary_name"))
    brands = ref_marcas.select(F.lit("brand").alias("kind"), F.lit("").alias("scope"), F.col("marca_raw").alias("dictionary_name"))
    scope = F.when(F.col("kind") == "channel", F.col("mercado")).otherwise("")

    def signed(names: DataFrame, name: str, text: str) -> DataFrame:
        spelled = names.withColumn(text, _letters(name)).where(F.length(text) > 0)
        return spelled.withColumn("digits", F.regexp_replace(text, "[^0-9]", "")).withColumn("pair", F.explode(_signature(F.col(text))))

    met = signed(unmapped.withColumn("scope", scope), "raw_name", "text").join(
        signed(channels.union(brands).distinct(), "dictionary_name", "entry_text"), ["kind", "scope", "digits", "pair"]
    )
    columns = ["kind", "mercado", "raw_name", "dictionary_name", "spots"]
    compared = met.select(*columns, "text", "entry_text").distinct().withColumn("edits", F.levenshtein("text", "entry_text").cast("long"))
    close = compared.where(6 * F.col("edits") <= F.greatest(F.length("text"), F.length("entry_text")))
    fewest = F.min("edits").over(Window.partitionBy("kind", "mercado", "raw_name"))
    return close.withColumn("_fewest", fewest).where("edits = _fewest").select(*columns[:4], "edits", "spots")
