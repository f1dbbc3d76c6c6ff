"""Reading the published spot table back: day ranges, its catalog, a CSV extract."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotwise import schemas
from spotwise.session import write_text
from spotwise.sources.tables import TableStore

# Options that make the CSV extract lossless: RFC 4180 quoting (a quote inside a
# field is doubled), no whitespace trimming, microsecond timestamps, NULL written as
# an empty field and an empty text as "" so the two stay apart, multi-line fields.
# On reading, a quoted empty field is first mapped to EMPTY_MARK (the reader would
# otherwise turn it into NULL too) and then back to an empty text. The mark is a text
# that no name contains: a private-use character between two NULs.
EMPTY_MARK = "\u0000\ue000\u0000"
# The header line is a file of its own. It sorts before the parts, so that joining the
# folder's files in order gives one table with one header, and Spark skips it on reading.
HEADER_FILE = "_header.csv"
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}

TYPE_NAMES = {
    T.StringType: "string",
    T.DateType: "date",
    T.LongType: "bigint",
    T.DoubleType: "double",
    T.BooleanType: "boolean",
    T.TimestampType: "timestamp",
}


def read_mart(spark: SparkSession, location: str) -> DataFrame:
    df = spark.read.schema(schemas.MART).parquet(location)
    return df.select(*schemas.names(schemas.MART))


def read_mart_days(spark: SparkSession, location: str, from_date: str, to_date: str) -> DataFrame:
    """Rows whose air date lies in [from_date, to_date]; the filter is on the partition
    column, so only those days' folders are listed and read."""
    lo = _dt.date.fromisoformat(from_date)
    hi = _dt.date.fromisoformat(to_date)
    return read_mart(spark, location).where(F.col("fecha_emision").between(F.lit(lo), F.lit(hi)))


def mart_catalog(spark: SparkSession, location: str, stored: T.StructType | None) -> DataFrame:
    """Columns of the written table, their types and stored descriptions.

    Columns, types and descriptions come from the table's own files (Parquet keeps
    column metadata); a partition column is not inside the files, so its type and
    description come from the schema registered with the table.
    """
    written = spark.read.parquet(location).schema
    registered = {f.name: f for f in (stored.fields if stored else [])}
    rows = []
    for field in written.fields:
        described = field if field.metadata.get("comment") else registered.get(field.name, field)
        dtype = described.dataType
        rows.append((field.name, TYPE_NAMES.get(type(dtype), dtype.simpleString()), described.metadata.get("comment")))
    return spark.createDataFrame(rows, "column_name string, data_type string, description string")


def export_csv(mart: DataFrame, store: TableStore, name: str = "spots_mart_csv") -> DataFrame:
    """Write the mart as a CSV extract with one header line, then read it back with the
    mart's declared schema."""
    location = store.write(mart, name, fmt="csv", options=CSV_OPTIONS)
    write_text(mart.sparkSession, f"{location}/{HEADER_FILE}", ",".join(mart.columns) + "\n")
    return read_csv_extract(store.read(name, schema=schemas.MART, options=CSV_READ_OPTIONS))


def read_csv_extract(df: DataFrame) -> DataFrame:
    """Restore empty texts marked on reading."""
    cols = [
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schemas.MART.fields
    ]
    return df.select(*cols)
