"""Figures and charts over one small made-up table, each worked out by hand: ties, missing
names, missing costs and an empty selection."""

from __future__ import annotations

import datetime as dt

import pytest

from spotwise import schemas
from spotwise.functions.dayparts import DAY
from spotwise.operators import metrics

# Market, day, hour, daypart, medium, channel, group, brand, sector, seconds, real cost, final cost.
SPOTS = [
    ("BRASIL", 1, "10", "Day", "TELEVISION_CABLE", "C1", "G1", "A", "S1", 15, 100.0, 100.0),
    ("BRASIL", 1, "10", "Day", "TELEVISION_CABLE", "C1", "G1", "A", "S1", 16, None, 50.0),
    ("BRASIL", 3, "20", "Primetime", "RADIO_FM", "C2", "G1", "B", "S2", 30, 150.0, 150.0),
    ("MEXICO", 3, "20", "Primetime", "RADIO_FM", "C2", None, "B", "S2", None, None, 50.0),
    ("MEXICO", 3, "20", "Primetime", "TELEVISION_CABLE", "C3", None, None, None, 31, None, None),
]
COLUMNS = ["mercado", "fecha_emision", "hora_emision", "segmento_horario", "medio", "canal_normalizado", "grupo_canal",
           "marca_comercial", "sector", "duracion_segundos", "costo_usd_real", "costo_usd_final"]


@pytest.fixture(scope="module")
def spots(spark):
    rows = [dict(zip(COLUMNS, s, strict=True)) | {"fecha_emision": dt.date(2025, 6, s[1]), "hora_emision": f"{s[2]}:30:00", "is_valid": True} for s in SPOTS]
    return spark.createDataFrame([tuple(r.get(n) for n in schemas.names(schemas.MART)) for r in rows], schemas.MART).cache()


def found(df):
    return {tuple(r) for r in df.collect()}


def test_scorecards(spots):
    assert found(metrics.scorecards(spots, by=["mercado"])) == {
        ("BRASIL", 3, 300.0, 100.0, 61 / 3600, 2, 1 / 3), ("MEXICO", 2, 50.0, 25.0, 31 / 3600, 1, 1.0)}
    assert found(metrics.scorecards(spots.limit(0))) == {(0, None, None, None, 0, None)}


def test_mixes(spots):
    assert found(metrics.medium_mix(spots)) == {("TELEVISION_CABLE", 3, 0.6), ("RADIO_FM", 2, 0.4)}
    assert found(metrics.duration_mix(spots)) == {(1, 0, 15, 1, 0.2), (2, 16, 30, 2, 0.4), (3, 31, 45, 1, 0.2), (None, None, None, 1, 0.2)}
    # A spot without a duration counts in the denominator only.
    assert found(metrics.duration_cumulative(spots)) == {(1, 15, 1, 0.2), (2, 30, 2, 0.6), (3, 45, 1, 0.8)}
    assert metrics.medium_mix(spots.limit(0)).count() == metrics.duration_cumulative(spots.limit(0)).count() == 0


def test_volume_fills_days_and_hours_without_spots(spots):
    assert {(r.fecha_emision.day, r.mercado, r.spots) for r in metrics.daily_volume(spots).collect()} == {
        (1, "BRASIL", 2), (1, "MEXICO", 0), (2, "BRASIL", 0), (2, "MEXICO", 0), (3, "BRASIL", 1), (3, "MEXICO", 2)}
    heat = {(r.mercado, r.hour): (r.segmento_horario, r.spots, r.intensity) for r in metrics.hourly_heatmap(spots).collect()}
    assert len(heat) == 48 and sum(n for _, n, _ in heat.values()) == 5
    assert heat["BRASIL", 10] == ("Day", 2, 1.0) and heat["BRASIL", 20] == ("Primetime", 1, 0.5) and heat["MEXICO", 10] == ("Day", 0, 0.0)


def test_spend(spots):
    assert found(metrics.real_vs_estimated_spend(spots)) == {("BRASIL", 250.0, 50.0, 300.0, 1 / 6), ("MEXICO", None, 50.0, 50.0, 1.0)}
    daily = {(r.fecha_emision.day, r.medio, r.spots, r.spend) for r in metrics.spend_by(spots, ["fecha_emision", "medio"]).collect()}
    assert daily == {(1, "TELEVISION_CABLE", 2, 150.0), (3, "RADIO_FM", 2, 200.0), (3, "TELEVISION_CABLE", 1, None)}
    summary = metrics.period_summary(spots).first().asDict().values()
    assert {dt.date(2025, 6, 1), dt.date(2025, 6, 3), 5} <= set(summary)


def test_rankings(spots):
    brands = [(r["rank"], r.marca_comercial, r.spend, r.spots) for r in metrics.top_members(spots, "marca_comercial", by_spend=True).sort("rank").collect()]
    assert brands[:2] == [(1, "B", 200.0, 2), (2, "A", 150.0, 2)]
    channels = [(r["rank"], r.canal_normalizado, r.spots) for r in metrics.top_members(spots, "canal_normalizado", by_spend=False).sort("rank").collect()]
    assert channels == [(1, "C1", 2), (2, "C2", 2), (3, "C3", 1)]  # tied channels go by name
    per_market = {(r.mercado, r["rank"], r.marca_comercial) for r in metrics.top_brands_per_market(spots, k=1).collect()}
    assert per_market == {("MEXICO", 1, "B"), ("BRASIL", 1, "A")}


def test_unit_costs(spots):
    media = {r.medio: r.asDict() for r in metrics.unit_cost_by_medium(spots).collect()}
    assert media["TELEVISION_CABLE"]["spots"] == 3 and media["TELEVISION_CABLE"]["spend"] == 150.0 and 50.0 in media["TELEVISION_CABLE"].values()
    assert 100.0 in media["RADIO_FM"].values() and 2.0 in media["RADIO_FM"].values()  # twice the cost of a cable spot
    dayparts = {r.segmento_horario: r.ratio_to_day for r in metrics.unit_cost_profile(spots, "segmento_horario", DAY, "ratio_to_day").collect()}
    assert dayparts == {"Day": 1.0, "Primetime": pytest.approx(200 / 3 / 75)}


def test_concentration(spots):
    sectors = metrics.concentration(spots, "sector", by_spend=True).sort("rank").collect()
    shares = [[v for v in r.asDict().values() if isinstance(v, float)] for r in sectors if r.sector]
    assert [r.sector for r in sectors if r.sector] == ["S2", "S1"]
    assert 200 / 350 in shares[0] and 150 / 350 in shares[1] and 1.0 in [round(v, 12) for v in shares[1]]
    assert found(metrics.concentration(spots, "grupo_canal", by_spend=False)) == {(1, "G1", 3, 0.6, 0.6)}
    assert metrics.concentration(spots.limit(0), "sector", by_spend=True).count() == 0


def test_unit_cost_of_the_top_brands(spots):
    assert found(metrics.unit_cost_top_brands(spots)) >= {
        (1, "B", 2, 200.0, 0.4, 200 / 350, 100.0, 100 / 70), (2, "A", 2, 150.0, 0.4, 150 / 350, 75.0, 75 / 70)}
    assert found(metrics.cost_coverage(spots)) == {("BRASIL", 3, 2, 2 / 3, 250.0, 300.0, 250 / 300), ("MEXICO", 2, 0, 0.0, None, 50.0, None)}


def test_unit_cost_without_the_baseline_member(spots):
    radio = metrics.unit_cost_by_medium(spots.where("medio = 'RADIO_FM'")).first()
    assert (radio.spot_share, radio.spend_share, radio.cost_per_spot, radio.ratio_to_cable) == (1.0, 1.0, 100.0, None)
    assert metrics.unit_cost_by_medium(spots.limit(0)).count() == 0


def test_airtime(spots):
    prices = {(r.fecha_emision.day, r.medio, r.spots, r.aired_seconds, r.real_spend) for r in metrics.price_per_second(spots).collect()}
    assert prices == {(1, "TELEVISION_CABLE", 1, 15, 100.0), (3, "RADIO_FM", 1, 30, 150.0)}
    voice = {(r.mercado, r.sector, r.marca_comercial, r.aired_seconds, r.share_of_voice) for r in metrics.share_of_voice(spots).collect()}
    assert voice == {("BRASIL", "S1", "A", 31, 1.0), ("BRASIL", "S2", "B", 30, 1.0), ("MEXICO", "S2", "B", None, None), ("MEXICO", None, None, 31, 1.0)}
