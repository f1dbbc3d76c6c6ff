"""Write web pages to WARC archives and assemble captures from archives.

A capture is a transaction of three records: the response (or a revisit record, when an
earlier capture has the same payload), the request and a metadata record. The latter two
name the first in WARC-Concurrent-To. Records are brought together by that identifier and
become one nested row per capture.

Archives are gzip files of WARC 1.1 records, written and read through Spark's own file
sources, so they may lie in any store that Spark can reach.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 3000
READ_BYTES = 8 << 20
RECORD = (
    "record_id string, record_type string, target_uri string, concurrent_to string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary, fields map<string,string>"
)


def _record_id(role: str) -> Column:
    digest = F.md5(F.concat(F.lit(role), F.to_json(F.struct("page_id", "url", "digest"))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _now() -> Column:
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def _record(record_type: str | Column, record_id: Column, headers: list[Column], block: Column) -> Column:
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(record_type) if isinstance(record_type, str) else record_type),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.concat(F.lit("WARC-Date: "), _now()), *headers, F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write a capture of every page to a new ``folder``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is
    written as a response and the others as revisits of it. A missing payload counts as
    empty, and a missing address or id is left out of the record. Blanks and control characters
    in an address are written percent-encoded. Exact repeats of a page are one capture.
    """
    named = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    named = named.withColumn("digest", F.sha2("html", 256)).withColumn("payload_bytes", F.octet_length("html"))
    originals = (
        named.filter(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", "original")
    )
    joined = named.join(originals, "digest", "left")
    revisits = F.coalesce(~F.struct("page_id", "url").eqNullSafe(F.col("original")), F.lit(False)) & F.col("original").isNotNull()
    of_original = F.md5(F.concat(F.lit("response"), F.to_json(F.struct("original.page_id", "original.url", "digest"))))
    refers = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(of_original, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    address = F.regexp_replace("url", "[\\x00-\\x20\\x7f]", "%20")
    target = F.concat(F.lit("WARC-Target-URI: "), address)
    capture = _record_id("response")
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), capture)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit(END))
    path = F.coalesce(F.nullif(F.regexp_extract(address, "^[a-z]+://[^/?#]*([^#]*)", 1), F.lit("")), F.lit("/"))
    ask = F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(F.regexp_extract(address, "^[a-z]+://([^/?#]*)", 1), F.lit("")), F.lit(END))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"))
    records = joined.withColumn("revisits", revisits).select(F.explode(F.array(
        _record(
            F.when(F.col("revisits"), "revisit").otherwise("response"), capture,
            [target, digest, F.lit("Content-Type: application/http; msgtype=response"), F.when(F.col("revisits"), F.concat(F.lit("WARC-Refers-To: "), refers)),
             F.when(F.col("revisits"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))],
            F.concat(http, F.when(F.col("revisits"), F.lit("")).otherwise(F.col("html"))),
        ),
        _record("request", _record_id("request"), [target, concurrent, F.lit("Content-Type: application/http; msgtype=request")], F.coalesce(ask, F.lit(END))),
        _record("metadata", _record_id("metadata"), [target, concurrent, F.lit("Content-Type: application/warc-fields")],
                F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit(""))),
    )).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {name.decode().lower(): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_archive(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive. The digest is that of the payload as read; records
    without payload, such as revisits, have the one in their header."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = b""
        while (line := stream.readline()).strip():
            head += line
        header = _fields(head)
        block = stream.read(int(header.get("content-length", 0)))
        kind, payload, fields = header.get("warc-type", ""), None, {}
        size, digest = None, header.get("warc-payload-digest", "").removeprefix("sha256:") or None
        if header.get("content-type", "").startswith("application/http"):
            http, _, body = block.partition(b"\r\n\r\n")
            fields = _fields(http.partition(b"\r\n")[2])
            if kind == "response":
                payload, size, digest = body, len(body), hashlib.sha256(body).hexdigest()
            elif kind == "revisit":
                size = int(fields.get("content-length", 0))
        elif header.get("content-type") == "application/warc-fields":
            fields = _fields(block)
        yield {
            "record_id": header.get("warc-record-id"), "record_type": kind, "target_uri": header.get("warc-target-uri"),
            "concurrent_to": header.get("warc-concurrent-to"), "refers_to": header.get("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": size, "payload": payload, "fields": list(fields.items()),
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, one row each."""
    text, number = pa.string(), pa.int64()
    schema = pa.schema([(n, text) for n in ("record_id", "record_type", "target_uri", "concurrent_to", "refers_to", "payload_digest")]
                       + [("payload_bytes", number), ("payload", pa.binary()), ("fields", pa.map_(text, text))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                raw = io.BytesIO(content.as_py())
                zipped = raw.getvalue()[:2] == b"\x1f\x8b"
                for record in parse_archive(io.BufferedReader(gzip.GzipFile(fileobj=raw)) if zipped else raw):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id, target_uri and the structs response, request and
    metadata, each missing where the archives lack that record.

    The shared identifier is the key of one aggregation, which joins all three kinds of
    record in a single shuffle."""
    part = F.struct("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload", "fields")
    of = lambda *kinds: F.first(F.when(F.col("record_type").isin(*kinds), part), ignorenulls=True)
    return (
        records.filter(F.col("record_type").isin("response", "revisit", "request", "metadata"))
        .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
        .agg(F.first("target_uri", ignorenulls=True).alias("target_uri"), of("response", "revisit").alias("response"),
             of("request").alias("request"), of("metadata").alias("metadata"))
    )
