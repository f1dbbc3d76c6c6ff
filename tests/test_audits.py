"""Audits and extracts on small made-up tables with hand-worked results."""

from __future__ import annotations

import datetime as dt
import glob

from conftest import data_dir
from pyspark.sql import functions as F

from spotwise import schemas
from spotwise.operators import audits, metrics, quality, reconcile, staging
from spotwise.operators.unify import unify_markets
from spotwise.plans import jobs
from spotwise.plans.pipeline import pipeline_for


def test_respelled_channels(spark):
    composed, decomposed = "Am\u00e9rica", "Ame\u0301rica"
    names = ["Globo"] * 2 + ["GLOBO "] * 2 + ["globo"] + [composed, decomposed, "America", " Globo", "Glo bo", None]
    spots = spark.createDataFrame([("BRASIL", n) for n in names] + [("MEXICO", "GLOBO")], "mercado string, canal_raw string")
    dictionary = spark.createDataFrame([("BRASIL", "Globo")] * 2 + [("MEXICO", "globo")], "mercado string, canal_raw string")
    assert {tuple(r) for r in audits.channel_respellings(spots, dictionary).collect()} == {
        ("BRASIL", "Globo", "GLOBO ", 2, True),
        ("BRASIL", "GLOBO ", "GLOBO ", 2, False),
        ("BRASIL", "globo", "GLOBO ", 1, False),
        ("BRASIL", composed, decomposed, 1, False),
        ("BRASIL", decomposed, decomposed, 1, False),
    }


def test_a_delivery_without_readable_rows_keeps_its_place(spark):
    def row(delivery, date):
        values = {"archivo_fuente": delivery, "fecha": date, "hora": "10:00:00", "emisora": "C", "marca": "M", "version": "V"}
        return tuple(values.get(n) for n in schemas.names(schemas.FEED_BRASIL))

    rows = [row("20250610", "09/06/2025"), row("20250611", "no date"), row("20250612", "09/06/2025")]
    raw = spark.createDataFrame(rows, schemas.FEED_BRASIL)
    staged = unify_markets(staging.stage(raw, "BRASIL", None, dedup=False))
    audit = audits.delivery_history_audit(staged, audits.delivery_ids({"BRASIL": raw}))
    assert {tuple(r) for r in audit.collect()} == {
        ("BRASIL", "20250610", "20250611", 1, 0, 1, 0, 0),
        ("BRASIL", "20250611", "20250612", 0, 0, 0, 0, 1),
    }


def test_csv_extract_has_one_header_and_the_catalog_every_column(spark):
    folder = data_dir("sf0.001")
    mart = jobs.build_spots_mart(spark, folder)
    extract = jobs.export_mart_csv(spark, folder)
    assert extract.exceptAll(mart).isEmpty() and mart.exceptAll(extract).isEmpty()
    location = pipeline_for(spark, folder).store.location("spots_mart_csv").removeprefix("file:")
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{location}/*.csv")))
    header = ",".join(schemas.names(schemas.MART))
    assert text.startswith(header + "\n") and text.count(header) == 1

    catalog = {r.column_name: r for r in jobs.mart_catalog(spark, folder).collect()}
    assert set(catalog) == set(schemas.names(schemas.MART))
    assert catalog["fecha_emision"].data_type == "date" and all(r.description for r in catalog.values())


def test_loaded_deliveries_reach_the_spot_table(spark):
    folder = data_dir("sf0.001")
    newest = jobs.ingest_deliveries(spark, folder).groupBy("market").agg({"archivo_fuente": "max"}).collect()
    loaded = {(r.mercado, r.archivo_fuente) for r in jobs.publish_incoming_deliveries(spark, folder).select("mercado", "archivo_fuente").distinct().collect()}
    assert {tuple(r) for r in newest} <= loaded

    table = pipeline_for(spark, folder, loaded=True).mart_location()
    jobs.publish_incoming_deliveries(spark, folder)
    assert pipeline_for(spark, folder, loaded=True).mart_location() == table
    spark.conf.set("spotwise.loaded_deliveries", "true")
    try:
        audited = {(r.mercado, r.newest) for r in jobs.delivery_history_audit(spark, folder).collect()}
        shown = {(r.mercado, r.archivo_fuente) for r in jobs.provider_audit(spark, folder).collect()}
    finally:
        spark.conf.unset("spotwise.loaded_deliveries")
    assert {tuple(r) for r in newest} <= audited & shown


def spot(delivery, day, time="10:00:00", channel="C", brand="M", version="V", seconds=30):
    values = {
        "mercado": "BRASIL", "archivo_fuente": delivery, "fecha_emision": dt.date(2025, 6, day), "hora_emision": time,
        "canal_raw": channel, "marca_raw": brand, "version": version, "duracion_segundos": seconds,
    }
    return tuple(values.get(n) for n in schemas.names(schemas.UNIFIED))


def test_history_keeps_each_spot_with_its_last_verdict(spark):
    spots = [spot("20250610", 8), spot("20250610", 9), spot("20250611", 9), spot("20250610", 9, "11:00:00"),
             spot("20250611", 10, "12:00:00"), spot("20250612", 10), spot("20250612", 11)]
    history = reconcile.reconcile_history(spark.createDataFrame(spots, schemas.UNIFIED))
    assert {(r.archivo_fuente, r.fecha_emision.day, r.hora_emision, r.is_valid) for r in history.collect()} == {
        ("20250610", 8, "10:00:00", True),
        ("20250611", 9, "10:00:00", True),
        ("20250610", 9, "11:00:00", False),
        ("20250611", 10, "12:00:00", False),
        ("20250612", 10, "10:00:00", True),
        ("20250612", 11, "10:00:00", True),
    }


def test_retraction_claims(spark):
    spots = [spot("20250611", 8), spot("20250611", 9), spot("20250611", 10, channel="Globo"), spot("20250611", 10, "11:00:00"),
             spot("20250611", 10, "12:00:00", brand=None), spot("20250612", 10, channel="GLOBO "),
             spot("20250612", 10, channel="globo", version=None), spot("20250612", 10, "12:00:00", brand=None, seconds=20)]
    unified = spark.createDataFrame(spots, schemas.UNIFIED)
    cycle = reconcile.audit_cycle(unified)
    claims = audits.retraction_claims(reconcile.reconcile_deliveries(unified, cycle), unified, cycle)
    assert {(r.fecha_emision.day, r.hora_emision, r.counterparts, r.verdict) for r in claims.collect()} == {
        (9, "10:00:00", 0, "uncovered"),
        (10, "10:00:00", 2, "restated"),
        (10, "11:00:00", 0, "retracted"),
        (10, "12:00:00", 0, "retracted"),
    }


def test_delivery_coverage(spark):
    spots = [spot("20250610", 8), spot("20250610", 9), spot("20250611", 9), spot("20250611", 10), spot("20250612", 11)]
    delivered = spark.createDataFrame(
        [("BRASIL", d) for d in ("20250610", "20250611", "20250612", "20250631")], "mercado string, archivo_fuente string"
    )
    coverage = audits.delivery_coverage(spark.createDataFrame(spots, schemas.UNIFIED), delivered).collect()
    assert {(r.archivo_fuente, r.delivery_date is None, r.air_days, r.previous, r.shared_days, r.sound) for r in coverage} == {
        ("20250610", False, 2, None, 0, True),
        ("20250611", False, 2, "20250610", 1, True),
        ("20250612", False, 1, "20250611", 0, True),
        ("20250631", True, 0, "20250612", 0, False),
    }


def test_creative_rotation(spark):
    aired = [("M", "a", 2), ("M", "a", 8), ("M", "a", 9), ("M", "b", 3), ("M", "\u00a0 ", 3), ("M", None, 3), (None, "a", 3)]
    rows = [(b, v, dt.date(2025, 6, d)) for b, v, d in aired]
    df = spark.createDataFrame(rows, "marca_comercial string, version string, fecha_emision date")
    day = lambda d: dt.date(2025, 6, d)
    assert {tuple(r) for r in metrics.creative_rotation(df).collect()} == {
        ("M", "a", day(2), 2, 2, day(2), day(9)),
        ("M", "a", day(9), 1, 1, day(2), day(9)),
        ("M", "b", day(2), 1, 2, day(3), day(3)),
    }


def test_failing_spots_and_dashboard_agree_with_their_single_jobs(spark):
    folder = data_dir("sf0.001")
    failing = jobs.failing_spots(spark, folder).select(F.explode("failed_checks").alias("c")).groupBy("c").count()
    report = jobs.quality_report(spark, folder).where("table_name = 'build_spots_mart' and failures > 0")
    assert {tuple(r) for r in failing.collect()} == {(f"{r.column_name}:{r.check_name}", r.failures) for r in report.collect()}

    cable = jobs.build_spots_mart(spark, folder).where("medio = 'TELEVISION_CABLE'")
    board = jobs.dashboard_selection(spark, folder).collect()
    figures = {(r.chart, r.mercado, r.member, r.measure): r.value for r in board}
    assert len(figures) == len(board) and len({r.chart for r in board}) == 11
    assert figures["dashboard_scorecards", None, None, "total_spots"] == cable.count()
    assert figures["medium_mix", None, "TELEVISION_CABLE", "share"] == 1.0
