"""Loading incoming CSV delivery files into the markets' raw feed tables.

The input is the files' text lines (``file_name``, ``line_no``, ``line``). Each file's
name carries its market and delivery date (``mercado_<market>_<YYYYMMDD>_<chunk>.csv``)
and its first line names the raw columns. Every line is parsed with built-in string
and array expressions, so the work stays on the executors and scales with the lines.

A run lands every line of the files it has not seen before in a folder of its own,
partitioned by market, outcome and delivery: accepted rows carry their typed feed columns
and the load time, malformed lines and files without a delivery date carry a reason. Then
it writes the names of its files, and last one row that records the run. Readers see
recorded runs only, so a run that stops half-way leaves nothing visible and the next run
loads its files again; a rerun skips every file of a recorded run.

A landing table is the folder ``location`` with ``lines``, ``files`` and ``runs``.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotwise import schemas
from spotwise.session import path_exists

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
REJECTED_FILE = "rejected_file"

MARKET_WORDS = {"brasil": "BRASIL", "mexico": "MEXICO"}

# One field after its leading comma: a run of characters other than comma and quote,
# or a quoted segment, repeated. Matching against "," + line makes every match start
# at a comma, so each field is found exactly once, empty ones included, and the
# possessive quantifiers keep the scan linear in the line's length.
_FIELD = ',((?:[^,"]++|"[^"]*+")*+)'
_FILE = r"mercado_([A-Za-z]+)"
_DATED_FILE = r"mercado_([A-Za-z]+)_([0-9]{8})"

# Columns a delivery file carries, per market: the feed's columns without the
# delivery id and load time, which the loader adds.
FILE_COLUMNS = {
    market: [f for f in schema.fields if f.name not in ("archivo_fuente", "updated_at")]
    for market, schema in schemas.FEED_SCHEMAS.items()
}

FILE_COLUMN_NAMES = {f.name for cols in FILE_COLUMNS.values() for f in cols}

LANDING = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("archivo_fuente", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
    + [
        T.StructField(f.name, f.dataType)
        for f in {f.name: f for cols in FILE_COLUMNS.values() for f in cols}.values()
    ]
    + [T.StructField(c, T.StringType()) for c in ("run", "market", "outcome")]
)
FILES = "file_name string, run string"
RUNS = "run string, finished_at timestamp"


def split_fields(text: Column) -> Column:
    """The fields of one CSV line whose quotes are balanced: split on commas outside
    quotes, enclosing quotes removed, a doubled quote read as one; an empty field is
    NULL."""

    def clean(field: Column) -> Column:
        enclosed = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        body = F.when(enclosed, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)
        return F.when(field == "", F.lit(None).cast("string")).otherwise(F.replace(body, F.lit('""'), F.lit('"')))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1), clean)


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def parse_delivery_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's market and delivery id, its fields and, when it is
    not an accepted data line, the reason. Header lines (line 1) are left out.

    Columns: market, file_name, line_no, archivo_fuente, line, fields, reason.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    word = F.lower(F.regexp_extract(F.col("file_name"), _FILE, 1))
    market = F.element_at(F.create_map(*[F.lit(x) for kv in MARKET_WORDS.items() for x in kv]), word)
    date = F.regexp_extract(F.col("file_name"), _DATED_FILE, 2)
    tagged = lines.select(
        "file_name",
        "line_no",
        "line",
        text.alias("text"),
        F.when(F.regexp_extract(F.col("file_name"), _FILE, 1) != "", market).alias("market"),
        F.when(date != "", date).alias("archivo_fuente"),
    )
    # One header per file; the join is broadcast while the file list is small and a
    # shuffle join (with skewed files split by adaptive execution) beyond that.
    headers = tagged.where(F.col("line_no") == 1).select(
        "file_name", F.col("text").alias("header"), F.size(split_fields(F.col("text"))).alias("width")
    )
    body = (
        tagged.where(F.col("line_no") != 1)
        .join(headers, "file_name", "left")
        .withColumn("_fields", split_fields(F.col("text")))
    )
    reason = (
        F.when(F.col("market").isNull(), F.lit("unknown_market"))
        .when(F.col("archivo_fuente").isNull(), F.lit("no_delivery_date"))
        .when(F.col("header").isNull(), F.lit("no_header"))
        .when(F.col("text") == "", F.lit("empty_line"))
        .when(F.col("text") == F.col("header"), F.lit("repeated_header"))
        .when(quote_count(F.col("text")) % 2 == 1, F.lit("unclosed_quote"))
        .when(F.size(F.col("_fields")) != F.col("width"), F.lit("field_count"))
    )
    return body.select(
        "market",
        "file_name",
        "line_no",
        "archivo_fuente",
        "line",
        F.when(reason.isNull(), F.col("_fields")).alias("fields"),
        reason.alias("reason"),
        F.split(F.col("header"), ",", -1).alias("_header"),
    )


def _typed(market: str) -> list[Column]:
    """The market's feed columns taken from ``fields`` by header position."""
    out = []
    for f in FILE_COLUMNS[market]:
        pos = F.array_position(F.col("_header"), f.name)
        text = F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))
        value = text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)
        out.append(F.when(F.col("market") == market, value).alias(f.name))
    return out


def _unread_number() -> Column:
    """Whether a numeric column of an accepted line holds text that is no number."""
    unread = []
    for market, columns in FILE_COLUMNS.items():
        for f in columns:
            if not isinstance(f.dataType, T.StringType):
                pos = F.array_position(F.col("_header"), f.name)
                text = F.when((F.col("market") == market) & (pos > 0), F.element_at(F.col("fields"), pos.cast("int")))
                unread.append(text.isNotNull() & text.try_cast(f.dataType).isNull())
    return F.coalesce(reduce(or_, unread), F.lit(False))


REJECTS_FILE = ["unknown_market", "no_delivery_date"]


def landing_rows(parsed: DataFrame, load_time: Column) -> DataFrame:
    """Rows of the landing table for parsed lines: accepted lines with their typed
    feed columns, malformed lines and every line of a file rejected whole (unknown
    market or no delivery date) with their text and reason. A line with text in
    place of a number keeps its fields but also its text and the reason ``not_a_number``,
    which keep it out of the raw feed."""
    columns = [f.name for f in LANDING.fields if f.name in FILE_COLUMN_NAMES]
    per_market = {m: dict(zip([f.name for f in FILE_COLUMNS[m]], _typed(m))) for m in FILE_COLUMNS}
    typed_cols = [
        F.coalesce(*[per_market[m][name] for m in per_market if name in per_market[m]])
        .cast(LANDING[name].dataType)
        .alias(name)
        for name in columns
    ]
    outcome = (
        F.when(F.col("reason").isNull(), F.lit(ACCEPTED))
        .when(F.col("reason").isin(REJECTS_FILE), F.lit(REJECTED_FILE))
        .otherwise(F.lit(QUARANTINED))
    )
    reason = F.coalesce(F.col("reason"), F.when(_unread_number(), F.lit("not_a_number")))
    return parsed.select(
        "file_name",
        "line_no",
        "archivo_fuente",
        load_time.alias("updated_at"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        "fields",
        *typed_cols,
        "market",
        outcome.alias("outcome"),
    )


def _recorded(spark: SparkSession, location: str, part: str, schema: T.StructType | str) -> DataFrame:
    """Rows of ``lines`` or ``files`` that recorded runs wrote; none before the first run."""
    if not path_exists(spark, f"{location}/runs"):
        return spark.createDataFrame([], schema)
    runs = spark.read.schema(RUNS).parquet(f"{location}/runs").select("run")
    return spark.read.schema(schema).parquet(f"{location}/{part}").join(runs, "run", "left_semi")


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    return _recorded(spark, location, "lines", LANDING)


def load_lines(lines: DataFrame, location: str, run: str) -> None:
    """Write the lines and file names of one run, which stay unseen until it is recorded."""
    rows = landing_rows(parse_delivery_lines(lines), F.current_timestamp())
    rows.write.partitionBy("market", "outcome", "archivo_fuente").parquet(f"{location}/lines/run={run}")
    lines.select("file_name").distinct().write.parquet(f"{location}/files/run={run}")


def record_run(spark: SparkSession, location: str, run: str) -> None:
    """Make a run's lines and files visible: one row in one file."""
    recorded = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished_at"))
    recorded.coalesce(1).write.mode("append").parquet(f"{location}/runs")


def ingest_deliveries(spark: SparkSession, lines: DataFrame, location: str) -> DataFrame:
    """Land the files of ``lines`` not landed before, then return the accepted lines
    of the files in ``lines``: market, file_name, line_no, archivo_fuente, fields."""
    new_lines = lines.join(_recorded(spark, location, "files", FILES), "file_name", "left_anti")
    if not new_lines.isEmpty():
        run = uuid.uuid4().hex
        load_lines(new_lines, location, run)
        record_run(spark, location, run)
    return accepted_lines(spark, location).join(lines.select("file_name").distinct(), "file_name", "left_semi").select(
        "market", "file_name", "line_no", "archivo_fuente", "fields"
    )


def accepted_lines(spark: SparkSession, location: str) -> DataFrame:
    return (
        read_landing(spark, location)
        .where(F.col("outcome") == ACCEPTED)
        .select("market", "file_name", "line_no", "archivo_fuente", "fields")
    )


def quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Malformed lines, rejected files and lines with an unread number, with their reasons."""
    return (
        read_landing(spark, location)
        .where(F.col("reason").isNotNull())
        .select("market", "file_name", "line_no", "reason", "line")
    )


def raw_feed(spark: SparkSession, location: str, market: str) -> DataFrame:
    """The market's raw feed table as loaded: its declared feed columns. A line with text
    in place of a number stays in quarantine."""
    return (
        read_landing(spark, location)
        .where((F.col("market") == market) & (F.col("outcome") == ACCEPTED) & F.col("reason").isNull())
        .select(*schemas.names(schemas.FEED_SCHEMAS[market]))
    )
