"""How every text operator reads its table.

A document is a row with an id and a text. Operators read only those two columns, so
further columns, whatever their names, cannot clash with the operator's own. A missing
text counts as empty. A row is known by ``row_key``, a hash of its id and text: rows
that repeat an id with another text stay apart, exact repeats of a row share one fate,
and a missing id is a value like any other that sorts first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwise.session import checkpoint_dir


def row_key(id_column: str = "doc_id", text_column: str = "text"):
    return F.xxhash64(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def read_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns row_key, doc_id and text of a table of documents."""
    return docs.select(
        row_key(id_column, text_column).alias("row_key"),
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it from
    there, so that a lost executor never sends the job back to the raw texts."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def keep_rows(docs: DataFrame, dropped_keys: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose row_key is not in
    ``dropped_keys`` (one column, row_key)."""
    keys = dropped_keys.select(F.col("row_key").alias("_dropped_row_key"))
    return docs.join(keys, row_key(id_column, text_column) == F.col("_dropped_row_key"), "left_anti")
