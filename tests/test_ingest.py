"""Loading CSV delivery lines, checked against a character-by-character reader."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from spotwise import schemas
from spotwise.sources import ingest

HEADER_MX = ",".join(f.name for f in ingest.FILE_COLUMNS["MEXICO"])


def read_line(line: str):
    """Fields of one line by walking its characters, or None when a quote is left open."""
    fields, cur, quoted, raw = [], [], False, []
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(raw))
            raw = []
            continue
        raw.append(ch)
    fields.append("".join(raw))
    if quoted:
        return None
    out = []
    for f in fields:
        if f == "":
            out.append(None)
            continue
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        out.append(f.replace('""', '"'))
    return out


def expected_rows(lines):
    headers = {name: text.rstrip("\r") for name, no, text in lines if no == 1}
    out = []
    for name, no, text in lines:
        if no == 1:
            continue
        parts = name.split("_")
        if len(parts) < 3 or parts[0] != "mercado" or parts[1] not in ("brasil", "mexico"):
            continue
        if not (len(parts[2]) >= 8 and parts[2][:8].isdigit()):
            continue
        body = text[:-1] if text.endswith("\r") else text
        header = headers[name]
        if body == "" or body == header:
            continue
        fields = read_line(body)
        if fields is None or len(fields) != len(header.split(",")):
            continue
        out.append((parts[1].upper(), name, no, parts[2][:8], tuple(fields)))
    return sorted(out)


def spark_rows(df):
    return sorted(
        (r.market, r.file_name, r.line_no, r.archivo_fuente, tuple(r.fields)) for r in df.collect()
    )


# Made-up delivery lines for the test, with the kinds of damage real files show.
ODD_LINES = [
    ("mercado_mexico_20250612_0000.csv", 1, HEADER_MX + "\r"),
    ("mercado_mexico_20250612_0000.csv", 2, "2025-06-10 11:52:58 -06:00,Radio - AM,R1,Marca,S,E,G,C,NACIONAL,K,L,T,P,V1,SEC,30,0\r"),
    ("mercado_mexico_20250612_0000.csv", 3, '2025-06-10 11:52:58 -06:00,Radio - FM,"R, 2",M,S,E,G,C,NACIONAL,K,L,T,P,"say ""hi"", bye",SEC,30,'),
    ("mercado_mexico_20250612_0000.csv", 4, ""),
    ("mercado_mexico_20250612_0000.csv", 5, HEADER_MX),
    ("mercado_mexico_20250612_0000.csv", 6, '2025-06-10 11:52:58 -06:00,Radio - FM,"open,M,S,E,G,C,NACIONAL,K,L,T,P,V,SEC,30,0'),
    ("mercado_mexico_20250612_0000.csv", 7, "2025-06-10 11:52:58 -06:00,Radio - FM,R3,M,S"),
    ("mercado_mexico_20250612_0000.csv", 8, ",,,,,,,,,,,,,,,,"),
    ("mercado_mexico_20250612_0000.csv", 9, "2025-06-10 11:52:58 -06:00,Radio - AM,R1,Marca,S,E,G,C,NACIONAL,K,L,T,P,V1,SEC,30,0\r"),
    ("mercado_mexico_reenvio_000.csv", 1, HEADER_MX),
    ("mercado_mexico_reenvio_000.csv", 2, "2025-06-10 11:52:58 -06:00,Radio - AM,R1,Marca,S,E,G,C,NACIONAL,K,L,T,P,V1,SEC,30,0"),
]


def test_odd_lines_match_the_reader(spark, scratch_dir):
    lines = spark.createDataFrame(ODD_LINES, schemas.FEED_LINES)
    out = ingest.ingest_deliveries(spark, lines, f"{scratch_dir}/made_up_landing")
    assert spark_rows(out) == expected_rows(ODD_LINES)
    reasons = {
        (r.line_no, r.reason)
        for r in ingest.quarantine(spark, f"{scratch_dir}/made_up_landing").collect()
    }
    assert reasons == {
        (4, "empty_line"),
        (5, "repeated_header"),
        (6, "unclosed_quote"),
        (7, "field_count"),
        (2, "no_delivery_date"),
    }


def test_a_stopped_run_loses_nothing_and_results_cover_the_input_only(spark, scratch_dir):
    loc = f"{scratch_dir}/stopped_landing"
    lines = spark.createDataFrame(ODD_LINES, schemas.FEED_LINES)
    # Half of the lines were written when the run stopped; it was never recorded.
    ingest.load_lines(lines.where("line_no < 3"), loc, "stopped")
    assert ingest.accepted_lines(spark, loc).count() == 0
    assert spark_rows(ingest.ingest_deliveries(spark, lines, loc)) == expected_rows(ODD_LINES)

    later = [(n.replace("20250612", "20250613"), no, text) for n, no, text in ODD_LINES if "20250612" in n]
    out = ingest.ingest_deliveries(spark, spark.createDataFrame(later, schemas.FEED_LINES), loc)
    assert spark_rows(out) == expected_rows(later)
    assert ingest.accepted_lines(spark, loc).count() == 2 * len(later) - 2 * (len(later) - len(expected_rows(later)))


def test_text_in_place_of_a_number_is_reported(spark, scratch_dir):
    loc = f"{scratch_dir}/unread_numbers"
    name = "mercado_mexico_20250612_0000.csv"
    # Made-up line whose programmed duration is a word.
    bad = "2025-06-10 11:52:58 -06:00,Radio - AM,R1,Marca,S,E,G,C,NACIONAL,K,L,T,P,V1,SEC,thirty,0"
    rows = [(name, 1, HEADER_MX), (name, 2, bad), (name, 3, bad.replace("thirty", "30"))]
    out = ingest.ingest_deliveries(spark, spark.createDataFrame(rows, schemas.FEED_LINES), loc)
    assert out.count() == 2
    assert [tuple(r) for r in ingest.quarantine(spark, loc).collect()] == [("MEXICO", name, 2, "not_a_number", bad)]
    assert {r.duracion_programada for r in ingest.raw_feed(spark, loc, "MEXICO").collect()} == {30}


def test_typed_feed_columns(spark, scratch_dir):
    lines = spark.createDataFrame(ODD_LINES, schemas.FEED_LINES)
    loc = f"{scratch_dir}/typed_landing"
    ingest.ingest_deliveries(spark, lines, loc)
    raw = ingest.raw_feed(spark, loc, "MEXICO")
    assert raw.columns == schemas.names(schemas.FEED_MEXICO)
    row = raw.where(F.col("canal") == "R, 2").first()
    assert row.version == 'say "hi", bye'
    assert row.seg_truncados is None and row.duracion_programada == 30
    assert row.archivo_fuente == "20250612" and row.updated_at is not None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_lines_match_the_reader_and_rerun_adds_nothing(spark, scratch_dir, folder):
    path = f"{data_dir(folder)}/feed_lines.parquet"
    lines = spark.read.schema(schemas.FEED_LINES).parquet(path)
    loc = f"{scratch_dir}/{folder}_landing"
    first = spark_rows(ingest.ingest_deliveries(spark, lines, loc))
    given = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    assert first == expected_rows(given)
    again = spark_rows(ingest.ingest_deliveries(spark, lines, loc))
    assert again == first
