"""A small hand-worked case through the whole chain, and edge cases of the column rules.

The rows are made up for the test; every expected value was worked out by hand from
the rules of staging, reconciliation, dayparts and imputation.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spotwise import schemas
from spotwise.functions import durations, media, parsing
from spotwise.operators import quality
from spotwise.plans import jobs

LOAD = {d: dt.datetime(int(d[:4]), int(d[4:6]), int(d[6:]), 6, 0) for d in ("20240830", "20240831", "20240901")}


def brasil(row, delivery, fecha, hora, medio, emisora, valor):
    return (delivery, LOAD[delivery], "BRASIL", fecha, hora, medio, emisora, "SAO PAULO", "NORMAL", "acme",
            "REDE", None, None, "AG", "P", "v1", "S", "SS", 30, valor, "TRUE")


def mexico(delivery, hora_gmt, medio, canal, version, truncados):
    return (delivery, LOAD[delivery], hora_gmt, medio, canal, "acme", "SS", "EST", "GE", "GC", "NACIONAL",
            "CAT", "CDMX", "SPOT", "P", version, "S", 20, truncados)


BRASIL_ROWS = [
    brasil("B1", "20240830", "23/08/2024", "10:00:00", "TC", "ESPN2", 999.0),
    brasil("B2", "20240831", "24/08/2024", "18:00:00", "TC", "ESPN2", 100.0),
    brasil("B3", "20240831", "25/08/2024", "01:59:59", "TC", "ESPN2", 150.0),
    brasil("B4", "20240901", "25/08/2024", "01:59:59", "TC", "ESPN2", 300.0),
    brasil("B5", "20240901", "25/08/2024", "01:59:59", "TC", "ESPN2", 300.0),
    brasil("B6", "20240831", "26/08/2024", "20:00:00", "TC", "ESPN2", 9000.0),
    brasil("B7", "20240901", "26/08/2024", "21:00:00", "TC", "ESPN2", 0.0),
    brasil("B8", "20240901", "26/08/2024", "22:00:00", "TV", "CANAL UM", 800.0),
    brasil("B9", "20240901", "26/08/2024", "23:00:00", "RD", "RADIO ITATIAIA BH", 0.0),
    brasil("B10", "20240901", "27/08/2024", "08:00:00", "RD", "RADIO SUL FM", 50.0),
    brasil("B11", "20240901", "27/08/2024", "02:00:00", "TV", "CANAL UM", 20.0),
]
MEXICO_ROWS = [
    mexico("20240831", "2024-08-24 07:59:59 -06:00", "Televisión Abierta Local", "CANAL DOS", "v1", None),
    mexico("20240831", "2024-08-25 23:30:00 -06:00", "Televisión de Paga", "ESPN2", None, 0),
    mexico("20240901", "2024-08-25 23:30:00 -06:00", "Televisión de Paga", "ESPN2", "", 5),
    mexico("20240831", "2024-08-26 17:59:59 -06:00", "Radio - AM", "RADIO TRES", "v1", None),
]


@pytest.fixture(scope="module")
def golden(spark, scratch_dir):
    folder = f"{scratch_dir}/golden"
    spark.createDataFrame(BRASIL_ROWS, schemas.FEED_BRASIL).write.parquet(f"{folder}/feed_brasil.parquet")
    spark.createDataFrame(MEXICO_ROWS, schemas.FEED_MEXICO).write.parquet(f"{folder}/feed_mexico.parquet")
    spark.createDataFrame([], schemas.FEED_LINES).write.parquet(f"{folder}/feed_lines.parquet")
    spark.createDataFrame([("ESPN2", "BRASIL", "ESPN 2", "ESPN")], schemas.REF_CANALES).write.parquet(
        f"{folder}/ref_canales.parquet"
    )
    spark.createDataFrame([("acme", "Acme")], schemas.REF_MARCAS).write.parquet(f"{folder}/ref_marcas.parquet")
    return folder


def test_staging_and_mart(spark, golden):
    assert jobs.stage_brasil(spark, golden).count() == 9
    assert jobs.stage_mexico(spark, golden).count() == 4
    mart = {
        (r.mercado, r.fecha_emision.isoformat(), r.hora_emision): r
        for r in jobs.build_spots_mart(spark, golden).collect()
    }
    assert len(mart) == 11
    expected = {
        ("BRASIL", "2024-08-24", "18:00:00"): (True, "Primetime", 200.0, 100.0),
        ("BRASIL", "2024-08-25", "01:59:59"): (True, "Primetime", 200.0, 300.0),
        ("BRASIL", "2024-08-26", "20:00:00"): (False, "Primetime", 200.0, 9000.0),
        ("BRASIL", "2024-08-26", "21:00:00"): (True, "Primetime", 200.0, 200.0),
        ("BRASIL", "2024-08-26", "22:00:00"): (True, "Primetime", 800.0, 800.0),
        ("BRASIL", "2024-08-26", "23:00:00"): (True, "Primetime", 400.0, 400.0),
        ("BRASIL", "2024-08-27", "08:00:00"): (True, "Day", 50.0, 50.0),
        ("BRASIL", "2024-08-27", "02:00:00"): (True, "Greytime", 20.0, 20.0),
        ("MEXICO", "2024-08-24", "07:59:59"): (True, "Greytime", 20.0, 20.0),
        ("MEXICO", "2024-08-25", "23:30:00"): (True, "Primetime", 200.0, 200.0),
        ("MEXICO", "2024-08-26", "17:59:59"): (False, "Day", 50.0, 50.0),
    }
    for key, (valid, daypart, estimate, final) in expected.items():
        row = mart[key]
        assert (row.is_valid, row.segmento_horario) == (valid, daypart), key
        assert row.costo_usd_estimado == pytest.approx(estimate), key
        assert row.costo_usd_final == pytest.approx(final), key
        assert row.marca_comercial == "Acme"
    assert mart[("BRASIL", "2024-08-26", "23:00:00")].medio == "RADIO_AM"
    assert mart[("BRASIL", "2024-08-27", "08:00:00")].medio == "RADIO_FM"
    assert mart[("MEXICO", "2024-08-25", "23:30:00")].duracion_segundos == 15
    assert (mart[("BRASIL", "2024-08-24", "18:00:00")].canal_normalizado, mart[("BRASIL", "2024-08-24", "18:00:00")].grupo_canal) == ("ESPN 2", "ESPN")
    assert (mart[("MEXICO", "2024-08-25", "23:30:00")].canal_normalizado, mart[("MEXICO", "2024-08-25", "23:30:00")].grupo_canal) == ("ESPN2", None)


def test_quality_and_dashboard(spark, golden):
    jobs.build_spots_mart(spark, golden)
    report = jobs.quality_report(spark, golden).collect()
    assert len(report) == 73
    assert [r for r in report if r.failures != 0] == []
    cards = jobs.dashboard_scorecards(spark, golden).first()
    assert cards.total_spots == 9
    assert cards.total_spend == pytest.approx(2090.0)
    assert cards.total_hours == pytest.approx(245 / 3600)
    assert cards.distinct_brands == 1
    assert cards.estimated_share == pytest.approx(4 / 9)
    fpr = {r.mercado: r for r in jobs.false_positive_rate(spark, golden).collect()}
    assert fpr["BRASIL"][1:] == (1, 8, pytest.approx(1 / 8))
    assert fpr["MEXICO"][1:] == (1, 3, pytest.approx(1 / 3))
    spend = {(r.mercado, r.segmento_horario): r.spend for r in jobs.spend_by_market_daypart(spark, golden).collect()}
    assert spend == {
        ("BRASIL", "Primetime"): pytest.approx(1800.0),
        ("BRASIL", "Day"): pytest.approx(50.0),
        ("BRASIL", "Greytime"): pytest.approx(20.0),
        ("MEXICO", "Primetime"): pytest.approx(200.0),
        ("MEXICO", "Greytime"): pytest.approx(20.0),
    }


def found(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_provider_audits(spark, golden):
    assert found(jobs.provider_audit(spark, golden)) == {
        ("BRASIL", "20240831", 1, 2, 0.5), ("BRASIL", "20240901", 0, 6, 0.0),
        ("MEXICO", "20240831", 1, 2, 0.5), ("MEXICO", "20240901", 0, 1, 0.0)}
    assert found(jobs.retraction_by_channel_group(spark, golden)) == {
        ("BRASIL", "ESPN", 1, 4, 0.25), ("BRASIL", None, 0, 4, 0.0), ("MEXICO", None, 1, 3, 1 / 3)}
    assert found(jobs.latest_deliveries(spark, golden)) == {
        ("BRASIL", "20240901", 1, 7), ("BRASIL", "20240831", 2, 3), ("MEXICO", "20240901", 1, 1), ("MEXICO", "20240831", 2, 3)}
    assert found(jobs.reaudit_outcomes(spark, golden)) == {("BRASIL", 6, 1, 1, 8), ("MEXICO", 1, 1, 1, 3)}
    assert found(jobs.retracted_spots(spark, golden), "mercado", "hora_emision", "canal_raw", "costo_usd_real") == {
        ("BRASIL", "20:00:00", "ESPN2", 9000.0), ("MEXICO", "17:59:59", "RADIO TRES", None)}
    assert found(jobs.revised_spots(spark, golden), "mercado", "hora_emision", "field", "previous_value", "newest_value") == {
        ("BRASIL", "01:59:59", "costo_usd_real", 150.0, 300.0), ("MEXICO", "23:30:00", "segundos_truncados", 0.0, 5.0)}
    assert found(jobs.late_reported_spots(spark, golden)) == {
        ("BRASIL", "ESPN2", 2, 1, 0.5), ("BRASIL", "CANAL UM", 2, 1, 0.5), ("BRASIL", "RADIO ITATIAIA BH", 1, 1, 1.0),
        ("BRASIL", "RADIO SUL FM", 1, 0, 0.0), ("MEXICO", "ESPN2", 1, 0, 0.0)}
    assert found(jobs.delivery_history_audit(spark, golden)) == {
        ("BRASIL", "20240830", "20240831", 1, 0, 1, 0, 3), ("BRASIL", "20240831", "20240901", 3, 1, 1, 1, 5),
        ("MEXICO", "20240831", "20240901", 3, 1, 1, 1, 0)}


def test_names_media_and_costs(spark, golden):
    assert found(jobs.unmapped_names(spark, golden), "kind", "mercado", "raw_name", "spots") == {
        ("channel", "BRASIL", "CANAL UM", 2), ("channel", "BRASIL", "RADIO ITATIAIA BH", 1), ("channel", "BRASIL", "RADIO SUL FM", 1),
        ("channel", "MEXICO", "ESPN2", 1), ("channel", "MEXICO", "CANAL DOS", 1), ("channel", "MEXICO", "RADIO TRES", 1)}
    assert {("BRASIL", "TC", "ESPN2", "TELEVISION_CABLE", 7), ("BRASIL", "RD", "RADIO ITATIAIA BH", "RADIO_AM", 1)} < found(jobs.classify_media(spark, golden))
    assert found(jobs.imputation_levels(spark, golden)) == {
        ("BRASIL", "TELEVISION_CABLE", 1, 4, 3), ("BRASIL", "TELEVISION_ABIERTA", 1, 2, 2), ("BRASIL", "RADIO_FM", 1, 1, 1), ("BRASIL", "RADIO_AM", 3, 1, 0),
        ("MEXICO", "TELEVISION_CABLE", 2, 1, 0), ("MEXICO", "TELEVISION_ABIERTA", 2, 1, 0), ("MEXICO", "RADIO_AM", 3, 1, 0)}


def test_dirty_rows_and_dictionaries(spark, scratch_dir):
    """Made-up faults: impossible dates, a spot restated with an empty version and another
    offset, and dictionary keys that repeat or cannot match."""
    folder = f"{scratch_dir}/dirty"
    feed = [brasil("", "20240901", *when, "TC", "C", 1.0) for when in (("31/02/2024", "10:00:00"), ("26/08/2024", "25:00:00"), ("26/08/2024", "10:00:00"))]
    restated = [mexico("20240901", f"2024-08-26 10:00:00 {offset}", "Radio - AM", "R", version, 0) for offset, version in (("-06:00", None), ("-06:00", ""), ("-05:00", ""))]
    channels = [("A", "BRASIL", "a", "g"), ("A", "BRASIL", "b", "g"), ("A", "MEXICO", "a", "g"), ("B\u00a0", "BRASIL", "b", "g"), ("\u00a0 ", "BRASIL", "c", "g"), ("C", None, "c", "g")]
    tables = {"feed_brasil": (feed, schemas.FEED_BRASIL), "feed_mexico": (restated, schemas.FEED_MEXICO), "feed_lines": ([], schemas.FEED_LINES),
              "ref_canales": (channels, schemas.REF_CANALES), "ref_marcas": ([(None, "x"), ("acme", "Acme")], schemas.REF_MARCAS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    assert found(jobs.staging_rejects(spark, folder), "mercado", "raw_air_time") == {("BRASIL", "31/02/2024 10:00:00"), ("BRASIL", "26/08/2024 25:00:00")}
    assert found(jobs.key_collisions(spark, folder)) == {("BRASIL", "20240901", 0, 0), ("MEXICO", "20240901", 1, 2)}
    assert found(jobs.lookup_key_conflicts(spark, folder)) == {
        ("channel", "BRASIL", "A", "repeated_key", 2), ("channel", "BRASIL", "B\u00a0", "untrimmed_key", 1), ("channel", "BRASIL", "\u00a0 ", "blank_key", 1),
        ("channel", None, "C", "null_key", 1), ("brand", None, None, "null_key", 1)}


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_column_rules(spark):
    dates = one_column(spark, ["5/8/2024", "31/02/2024", "05/08/2024", None], "string")
    assert [r[0] for r in dates.select(parsing.day_first_date("v")).collect()] == [
        dt.date(2024, 8, 5), None, dt.date(2024, 8, 5), None,
    ]
    times = one_column(spark, ["1:2:3", "24:00:00", "10:00", "23:59:59"], "string")
    assert [r[0] for r in times.select(parsing.clock_time("v")).collect()] == ["01:02:03", None, None, "23:59:59"]
    clocks = one_column(spark, ["2018-11-04 00:30:00 -06:00", "2024-13-01 00:00:00 -06:00"], "string")
    got = clocks.select(*parsing.wall_clock_parts("v")).collect()
    assert tuple(got[0]) == (dt.date(2018, 11, 4), "00:30:00") and tuple(got[1]) == (None, None)
    costs = one_column(spark, [0.0, None, -5.0], "double")
    assert [r[0] for r in costs.select(parsing.zero_as_unknown("v")).collect()] == [None, None, -5.0]
    flags = one_column(spark, ["true", "False", "yes", "1", "TRUE "], "string")
    assert [r[0] for r in flags.select(parsing.text_flag("v")).collect()] == [True, False, None, None, None]
    aired = spark.createDataFrame([(10, 15), (20, None)], "s long, t long")
    assert [r[0] for r in aired.select(parsing.aired_duration("s", "t")).collect()] == [-5, 20]
    buckets = one_column(spark, [0, 15, 16, 30, 31, None], "long")
    assert [r[0] for r in buckets.select(durations.duration_bucket("v")).collect()] == [1, 1, 2, 2, 3, None]
    codes = spark.createDataFrame(
        [("BRASIL", "RD", "RADIO AMERICA FM"), ("BRASIL", "RD", "AM 1000"), ("BRASIL", "XX", "C"),
         ("BRASIL", "RD", None), ("MEXICO", "Radio - AM", "R"), ("MEXICO", None, "R")],
        "m string, c string, ch string",
    )
    assert [r[0] for r in codes.select(media.classify_medium("m", "c", "ch")).collect()] == [
        "RADIO_AM", "RADIO_FM", "UNMAPPED_BRASIL_XX", "RADIO_FM", "RADIO_AM", None,
    ]


def test_checks_fail_on_dirty_rows(spark):
    df = spark.createDataFrame(
        [("BRASIL", "UNMAPPED_BRASIL_XX", "a"), ("MEXICO", None, "b"), ("BRASIL", "RADIO_FM", "c")],
        "mercado string, medio string, archivo_fuente string",
    )
    checks = quality.not_null("medio") + quality.accepted("medio", media.MEDIA) + quality.max_distinct(
        "archivo_fuente", 2
    )
    got = {(r.column_name, r.check_name): r.failures for r in quality.table_checks("t", df, checks).collect()}
    assert got == {("medio", "not_null"): 1, ("medio", "accepted_values"): 1, ("archivo_fuente", "max_distinct"): 1}
    two_and_null = spark.createDataFrame([("a",), ("b",), (None,)], "archivo_fuente string")
    got = quality.table_checks("t", two_and_null, quality.max_distinct("archivo_fuente", 2)).first()
    assert got.failures == 0
