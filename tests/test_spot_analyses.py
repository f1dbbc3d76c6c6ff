"""Analyses of the published spots on small made-up tables, with hand-worked results or a
plain version beside them."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from itertools import product

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from spotwise import schemas
from spotwise.operators import breaks, changes, cube, invoices, metrics, outliers, reconcile, restatements, suggestions
from spotwise.plans import jobs


def table(spark, schema, rows):
    """Rows given as dictionaries; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in schemas.names(schema)) for r in rows], schema)


def day(n):
    return dt.date(2025, 6, n)


# -- invoices ------------------------------------------------------------------------


def mexico(time, channel="Canal A", brand="Marca", valid=True, estimate=100.0, **more):
    return {"mercado": "MEXICO", "fecha_emision": day(2), "hora_emision": time, "canal_raw": channel, "marca_raw": brand,
            "is_valid": valid, "costo_usd_estimado": estimate, "segmento_horario": "Day", "medio": "RADIO_FM"} | more


@pytest.fixture(scope="module")
def billing(spark):
    at = lambda time, amount, channel="Canal A", brand="Marca": (f"2025-06-02 {time}", channel, brand, amount)
    lines = [
        at("10:00:00", 80.0), at("10:00:00", -30.0, "CANAL a"), at("10:00:00", None),  # 50 after a credit
        at("11:00:00", 40.0, "canal a", "MARCA"), at("12:00:00", 5.0), at("12:00:00", -5.0), at("13:00:00", 60.0),
        at("14:00:00", 9_000.0), at("15:00:00", 50.0), at("16:00:00", 30.0), at("17:00:00", -8.0), at("23:00:00", 1.0),
        ("2025-06-09 10:00:00", "Canal A", "Marca", 7.0), (None, "Canal A", "Marca", None), ("2025-06-02 10:00:00", None, "Marca", 3.0),
    ]
    bills = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], schemas.INVOICES)
    spots = [
        mexico("10:00:00"), mexico("11:00:00", valid=False), mexico("12:00:00"), mexico("13:00:00"), mexico("13:00:00", version="b"),
        mexico("13:00:00", valid=False), mexico("14:00:00"), mexico("15:00:00"), mexico("16:00:00", valid=False, estimate=30.0),
        mexico("16:00:00", valid=False, estimate=30.0), mexico("17:00:00"), mexico("18:00:00"),
        mexico("10:00:00", mercado="BRASIL", costo_usd_real=20.0),
    ]
    return table(spark, schemas.COSTED, spots), bills


def test_invoiced_costs(billing):
    spots, bills = billing
    found = sorted((r.hora_emision, r.is_valid, r.invoiced_usd or 0.0) for r in invoices.with_invoiced_cost(spots, bills).where("mercado = 'MEXICO'").collect())
    assert found == [
        ("10:00:00", True, 50.0), ("11:00:00", False, 40.0), ("12:00:00", True, 0.0), ("13:00:00", False, 0.0), ("13:00:00", True, 30.0),
        ("13:00:00", True, 30.0), ("14:00:00", True, 9_000.0), ("15:00:00", True, 50.0), ("16:00:00", False, 15.0),
        ("16:00:00", False, 15.0), ("17:00:00", True, -8.0), ("18:00:00", True, 0.0),
    ]
    real = {(r.mercado, r.hora_emision): r.costo_usd_real for r in invoices.with_invoiced_as_real(spots, bills).where("is_valid").collect()}
    assert real["MEXICO", "12:00:00"] is None and real["MEXICO", "17:00:00"] == -8.0 and real["BRASIL", "10:00:00"] == 20.0


def test_price_factor(spark, billing):
    """Usable ratios are 0.5 (10:00, 15:00 and twice 16:00), 0.4, twice 0.3 and one of 90. Their
    median is 0.5 and half of them equal it, so nothing else counts."""
    spots, bills = billing
    found = invoices.price_factor(invoices.with_invoiced_cost(spots, bills)).collect()
    assert [(r.mercado, r.airings, round(r.factor, 9), r.used_share) for r in found] == [("MEXICO", 8, 0.5, 0.5)]
    # Symmetric ratios around 2 with one wrong invoice: the centre stays at 2.
    ratios = [1.6, 1.8, 2.0, 4 / 1.8, 2.5, 5_000.0]
    rows = [("MEXICO", 10.0 * r, 10.0) for r in ratios] + [("MEXICO", 0.0, 10.0), ("MEXICO", 1.0, None), ("MEXICO", -1.0, 1.0)]
    wide = invoices.price_factor(spark.createDataFrame(rows, "mercado string, invoiced_usd double, costo_usd_estimado double")).first()
    assert wide.airings == 6 and wide.factor == pytest.approx(2.0) and wide.used_share == pytest.approx(5 / 6)
    assert invoices.price_factor(invoices.with_invoiced_cost(spots, bills.limit(0))).count() == 0


def test_checked_invoices(billing):
    spots, bills = billing
    found = {(r.fecha_hora, r.canal): (r.lines, r.billed_usd, r.verdict) for r in invoices.check_invoices(spots, bills).collect()}
    assert found["2025-06-02 10:00:00", "canal a"] == (3, 50.0, "confirmed")
    assert found["2025-06-02 11:00:00", "canal a"] == (1, 40.0, "unconfirmed")
    assert found["2025-06-02 23:00:00", "canal a"] == (1, 1.0, "not_aired")
    assert found["2025-06-09 10:00:00", "canal a"] == (1, 7.0, "unmonitored")
    assert found[None, "canal a"] == (1, None, "incomplete") and found["2025-06-02 10:00:00", None][2] == "incomplete"
    assert sum(lines for lines, _, _ in found.values()) == bills.count()


# -- restated spots ------------------------------------------------------------------


def test_restated_pairs_form_from_the_closest_on(spark):
    rng = random.Random(7)
    names = ["Globo", "GLOBO ", "Otro"]
    start = dt.datetime(2025, 6, 9, 23, 58)

    def spot(delivery, moment, channel, version, date=True):
        return {"mercado": "BRASIL", "archivo_fuente": delivery, "fecha_emision": moment.date() if date else None,
                "hora_emision": moment.strftime("%H:%M:%S"), "canal_raw": channel, "marca_raw": "M", "version": version, "duracion_segundos": 30}

    rows = [spot("20250610", dt.datetime(2025, 6, 5, 12), "Globo", "v"), spot("20250610", start, "Globo", "v", date=False)]
    sides = {"20250610": [], "20250611": []}
    for delivery, version in product(sides, (f"v{i}" for i in range(40))):
        moment, channel = start + dt.timedelta(seconds=rng.randrange(240)), rng.choice(names)
        rows.append(spot(delivery, moment, channel, delivery[-1] + version))
        sides[delivery].append((moment, channel, delivery[-1] + version))
    alike = lambda a, b: a.strip().lower() == b.strip().lower()
    text = lambda s: (str(s[0]), s[1], "M", s[2], 30)
    open_pairs = sorted(
        (abs((n[0] - o[0]).total_seconds()), "BRASIL", text(o), text(n), (n[0] - o[0]).total_seconds())
        for o, n in product(*sides.values()) if alike(o[1], n[1]) and abs((n[0] - o[0]).total_seconds()) <= 60
    )
    expected, taken = set(), set()
    for _, market, old, new, later in open_pairs:
        if not {(0, old), (1, new)} & taken:
            taken |= {(0, old), (1, new)}
            expected.add((market, *old, *new, int(later)))
    unified = table(spark, schemas.UNIFIED, rows)
    cycle = reconcile.audit_cycle(unified)
    found = restatements.restated_spot_pairs(reconcile.reconcile_deliveries(unified, cycle), unified, cycle)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 20


# -- dashboard cube ------------------------------------------------------------------


def test_cube_answers_as_the_scorecards_do(spark):
    rng = random.Random(8)
    pick = lambda *values: rng.choice(values)
    spots = table(spark, schemas.MART, [
        {"mercado": pick("BRASIL", "MEXICO"), "medio": pick("RADIO_FM", "RADIO_AM", None), "segmento_horario": pick("Day", None),
         "is_valid": pick(True, False), "duracion_segundos": pick(10, 20, 16, None), "costo_usd_final": pick(1.1, 2.2, None),
         "costo_usd_real": pick(1.1, None), "marca_comercial": f"M{rng.randrange(300)}"} for _ in range(4_000)])
    found = {tuple(r)[:5]: tuple(r)[5:] for r in cube.every_selection(cube.dashboard_summary(spots)).collect()}
    markets, media, dayparts = ("BRASIL", "MEXICO", None), ("RADIO_FM", "RADIO_AM", None), ("Day", None)
    assert len(found) == 3 * 3 * 2 * 3 * 3
    for market, medium, daypart, valid, bucket in [(None,) * 5, ("BRASIL", None, "Day", True, None), (None, "RADIO_AM", None, False, 2), *list(product(markets, media, dayparts, (True,), (1,)))[:4]]:
        validity = {None: "all", True: "valid", False: "retracted"}[valid]
        exact = metrics.scorecards(metrics.filter_spots(spots, market, medium, daypart, validity, bucket)).first()
        n, spend, per_spot, hours, brands, estimated = found[market, medium, daypart, valid, bucket]
        assert (n, spend, per_spot, estimated) == (exact.total_spots, exact.total_spend, exact.cost_per_spot, exact.estimated_share)
        assert hours == pytest.approx(exact.total_hours) and abs(brands - exact.distinct_brands) <= 0.05 * exact.distinct_brands
    assert cube.every_selection(cube.dashboard_summary(spots.limit(0))).count() == 0


# -- dictionary suggestions ----------------------------------------------------------


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_find_every_close_entry(spark):
    rng = random.Random(9)
    entries = ["CANAL 2", "CANAL 3", "Rádio São João", "abababababab", "tv", " ", None] + ["".join(rng.choices("abcde ", k=rng.randint(3, 24))) for _ in range(150)]
    typo = lambda n: "".join(rng.choice(["", c + "x", "y", c, c, c, c, c, c, c, c, c]) for c in n)
    names = ["CANAL2", "Canal 4", "RADIO SAO JOAO", "Rádio  São João", "babababababa", "TV", " "] + [typo(n) for n in entries[7:]]
    unmapped = spark.createDataFrame(sorted({(k, "BRASIL", n, 3) for n in names for k in ("channel", "brand")}), "kind string, mercado string, raw_name string, spots long")
    channels = table(spark, schemas.REF_CANALES, [{"canal_raw": n, "mercado": m} for n in entries for m in ("BRASIL", "BRASIL")] + [{"canal_raw": "CANAL 4", "mercado": "MEXICO"}])
    brands = table(spark, schemas.REF_MARCAS, [{"marca_raw": n} for n in entries])
    plain = lambda n: unicodedata.normalize("NFC", "".join(n.lower().split()))
    digits = lambda n: [c for c in n if c.isdigit()]
    expected = set()
    for name in set(names):
        a, close = plain(name), []
        for entry in {e for e in entries if e and e.strip()}:
            b = plain(entry)
            if a and digits(a) == digits(b) and 6 * edits(a, b) <= max(len(a), len(b)):
                close.append((edits(a, b), entry))
        expected |= {(k, "BRASIL", name, e, n, 3) for n, e in close if n == min(close)[0] for k in ("channel", "brand")}
    assert {tuple(r) for r in suggestions.dictionary_suggestions(unmapped, channels, brands).collect()} == expected
    assert ("channel", "BRASIL", "CANAL2", "CANAL 2", 0, 3) in expected and len(expected) > 80


# -- breaks and outages --------------------------------------------------------------


def aired(date, time, seconds=10, brand="A", sector="S", channel="C", **more):
    return {"mercado": "BRASIL", "canal_normalizado": channel, "fecha_emision": date, "hora_emision": time, "duracion_segundos": seconds,
            "marca_comercial": brand, "sector": sector, "is_valid": True} | more


def test_ad_breaks(spark):
    spots = [
        aired(day(1), "23:59:30", 20), aired(day(1), "23:59:55", 10, "B"), aired(day(2), "00:00:35", 5, "B"),  # 30 s after the end
        aired(day(2), "00:00:35", -9, "D", "T"), aired(day(2), "00:01:11", None, "E"),  # 31 s after the end
        aired(day(2), "10:00:00", 600), aired(day(2), "10:00:05", 5, None), aired(day(2), "10:10:30", 5, "F", None),  # the long one still counts
        aired(day(2), "10:00:00", 5, channel="other"), aired(None, "10:00:00"), aired(day(2), "10:00:05", 5, None),
    ]
    found = sorted(
        (r.canal_normalizado, str(r.fecha_emision.day), r.hora_emision, r.marca_comercial or "", r.break_start[8:], r.break_spots, r.position, r.rivals)
        for r in breaks.ad_breaks(table(spark, schemas.MART, spots)).collect()
    )
    assert found == [
        ("C", "1", "23:59:30", "A", "01 23:59:30", 4, 1, 1), ("C", "1", "23:59:55", "B", "01 23:59:30", 4, 2, 1),
        ("C", "2", "00:00:35", "B", "01 23:59:30", 4, 3, 1), ("C", "2", "00:00:35", "D", "01 23:59:30", 4, 3, 0),
        ("C", "2", "00:01:11", "E", "02 00:01:11", 1, 1, 0),
        ("C", "2", "10:00:00", "A", "02 10:00:00", 4, 1, 0), ("C", "2", "10:00:05", "", "02 10:00:00", 4, 2, 0),
        ("C", "2", "10:00:05", "", "02 10:00:00", 4, 2, 0), ("C", "2", "10:10:30", "F", "02 10:00:00", 4, 4, 0),
        ("other", "2", "10:00:00", "A", "02 10:00:00", 1, 1, 0),
    ]


def test_channel_outages(spark):
    """Ten spots an hour from 20:00 to 22:59 on days 1 to 4, but none from 21:00 on day 2 to 20:59
    on day 3. Day 6 follows a day without data. Another channel keeps the market's days going."""
    spots = [aired(day(d), f"{h}:{m:02}:00") for d in (1, 2, 3, 4, 6) for h in (20, 21, 22) for m in range(10)
             if not (d == 2 and h > 20 or d == 3 and h < 21)]
    spots += [aired(day(d), "03:00:00", channel="night") for d in (1, 2, 3, 4, 6)]
    found = breaks.channel_outages(table(spark, schemas.MART, spots)).collect()
    # Over five days: 21 and 22 h of day 2 have 40 spots each, 20 h of day 3 has 40.
    assert [tuple(r) for r in found] == [("BRASIL", "C", "2025-06-02 21:00:00", 24, 24.0)]
    quiet = [s for s in spots if s["canal_normalizado"] == "night" and s["fecha_emision"] != day(2)]
    assert breaks.channel_outages(table(spark, schemas.MART, quiet)).count() == 0


# -- cost outliers -------------------------------------------------------------------


def test_cost_outliers(spark):
    spot = lambda cost, seconds=10, medium="RADIO_FM", valid=True: {
        "mercado": "BRASIL", "medio": medium, "segmento_horario": "Day", "costo_usd_real": cost, "duracion_segundos": seconds, "is_valid": valid}
    usual = [spot(100.0 + i) for i in range(40)] + [spot(10_000.0 + i, medium=None) for i in range(40)]
    odd = [spot(10_500.0), spot(1.0), spot(-4.0), spot(100.0, 0), spot(10_500.0, valid=False), spot(150.0), spot(120.0, medium=None)]
    found = outliers.cost_outliers(table(spark, schemas.DAYPARTED, usual + odd)).collect()
    assert {(r.medio, r.costo_usd_real, r.rate, r.kind) for r in found} == {
        ("RADIO_FM", 10_500.0, 1_050.0, "high"), ("RADIO_FM", 1.0, 0.1, "low"), ("RADIO_FM", -4.0, None, "negative"), (None, 120.0, 12.0, "low")}


# -- changes between versions --------------------------------------------------------


def test_mart_changes(spark):
    spot = lambda date, time, version="v", **more: {"mercado": "BRASIL", "fecha_emision": date, "hora_emision": time, "version": version} | more
    old = [spot(day(1), "10:00:00"), spot(day(2), "10:00:00", sector="S", archivo_fuente="1"), spot(day(2), "11:00:00", None), spot(day(2), "12:00:00"),
           spot(None, "10:00:00"), spot(day(3), "10:00:00", producto="a"), spot(day(3), "10:00:00", producto="b")]
    new = [spot(day(1), "10:00:00", archivo_fuente="2"), spot(day(2), "10:00:00", medio="M", archivo_fuente="2"), spot(day(2), "11:00:00", ""),
           spot(day(2), "13:00:00"), spot(None, "10:00:00", is_valid=True), spot(day(3), "10:00:00", producto="b"), spot(day(3), "10:00:00", producto="a")]
    old, new = table(spark, schemas.MART, old), table(spark, schemas.MART, new)
    days = changes.changed_days(changes.day_checksums(old), changes.day_checksums(new))
    assert set(days) == {day(2), None}
    listed = lambda a, b: {(r.fecha_emision, r.hora_emision, r.change, *r.changed_columns) for r in changes.mart_changes(a, b, days).collect()}
    assert listed(old, new) == {
        (day(2), "10:00:00", "changed", "medio", "sector"), (day(2), "12:00:00", "removed"), (day(2), "13:00:00", "added"), (None, "10:00:00", "changed", "is_valid")}
    assert {(r[1], r[2]) for r in listed(new, old)} >= {("12:00:00", "added"), ("13:00:00", "removed")}
    assert changes.changed_days(changes.day_checksums(old), changes.day_checksums(old)) == []


def test_only_changed_days_are_read(spark):
    found = jobs.mart_changes(spark, data_dir("sf0.01"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [fecha_emision" in plan and found.where(F.col("change") == "added").count() > 0
