"""One spot repeated across a large share of the rows: results stay exact.

The rows are made up for the test: one airing is sent thousands of times, as exact
copies and as variants whose city, cost and load time differ.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from spotwise import schemas, session
from spotwise.operators import audits, cleaning, reconcile, staging
from spotwise.operators.unify import unify_markets


def row(delivery, hour, city, cost, minute=0):
    load = dt.datetime(2025, 6, int(delivery[-2:]), 6, minute)
    return (delivery, load, "BRASIL", "10/06/2025", f"{hour:02d}:00:00", "TC", "HOT CHANNEL", city, "NORMAL",
            "HOT BRAND", "REDE", "OP", None, "AG", "P", "v1", "S", "SS", 30, cost, "TRUE")


def test_hot_key_counts(spark):
    rows = []
    for delivery in ("20250611", "20250612"):
        rows += [row(delivery, 10, "RIO", 100.0)] * 3000
        rows += [row(delivery, 10, f"CITY {i}", 100.0 + i, minute=i % 50) for i in range(500)]
        rows += [row(delivery, h, "RIO", 50.0) for h in range(11, 20)]
    rows += [row("20250611", 21, "RIO", 70.0)]
    raw = spark.createDataFrame(rows, schemas.FEED_BRASIL).repartition(16)

    checks = {(r.archivo_fuente, r.reason): r.rows for r in audits.validate_raw_feeds(
        audits.raw_violations({"BRASIL": raw})
    ).collect()}
    assert checks == {("20250611", "repeat_in_delivery"): 3499, ("20250612", "repeat_in_delivery"): 3499}

    repeats = {r.archivo_fuente: r for r in audits.delivery_repeats({"BRASIL": raw}).collect()}
    assert repeats["20250611"].raw_rows == 3510 and repeats["20250611"].distinct_keys == 11
    assert repeats["20250611"].exact_copies == 2999

    staged = staging.stage(raw, "BRASIL")
    assert staged.count() == 21
    kept = staged.where((F.col("hora_emision") == "10:00:00") & (F.col("archivo_fuente") == "20250612")).first()
    assert kept.updated_at == dt.datetime(2025, 6, 12, 6, 49)

    staged_all = unify_markets(staging.stage(raw, "BRASIL", None, dedup=False))
    audit = audits.delivery_history_audit(staged_all, audits.delivery_ids({"BRASIL": raw})).first()
    # The spot missing from the newest delivery aired on the previous delivery's first day.
    assert (audit.previous_spots, audit.confirmed, audit.aged_out, audit.retracted, audit.new_spots) == (11, 10, 1, 0, 0)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_sorted_after_the_shuffle_only(spark):
    session.configure(spark)
    raw = spark.createDataFrame([row("20250611", 10, "RIO", 1.0)], schemas.FEED_BRASIL)
    plan = plan_of(cleaning.keep_first(raw, ["hora"], [F.col("updated_at").desc()]))
    assert plan.count("Sort [") == 1 and "WindowGroupLimit" not in plan


def test_partitions_do_not_depend_on_the_session(spark):
    session.configure(spark)
    raw = spark.createDataFrame([row("20250611", 10, "RIO", 1.0)], schemas.FEED_BRASIL)
    plan = plan_of(cleaning.keep_first(raw, ["hora"], [F.col("updated_at").desc()]))
    assert re.search(r"hashpartitioning\(hora#\d+, 1000\)", plan)


def test_history_needs_one_shuffle_of_the_spots(spark):
    session.configure(spark)
    raw = spark.createDataFrame([row("20250611", 10, "RIO", 1.0), row("20250612", 10, "RIO", 2.0)], schemas.FEED_BRASIL)
    spots = unify_markets(staging.stage(raw, "BRASIL", None, by_spot=True))
    history = reconcile.reconcile_history(spots, spark.createDataFrame([], schemas.UNIFIED))
    assert plan_of(history).count("REPARTITION_BY_COL") == 1
    # The others are for the few rows of the deliveries.
    assert plan_of(history).count("Exchange hashpartitioning") == 3
    assert [r.costo_usd_real for r in history.collect()] == [2.0]


def test_only_rows_that_can_break_a_rule_are_compared(spark):
    rows = [row("20250611", h, "RIO", 1.0) for h in range(20)] + [row("20250611", 5, "LIMA", 1.0)]
    rows.append((*row("20250611", 21, "RIO", 1.0)[:5], None, *row("20250611", 21, "RIO", 1.0)[6:]))
    suspects = audits._suspects(spark.createDataFrame(rows, schemas.FEED_BRASIL), "BRASIL").collect()
    assert sorted(r.hora for r in suspects) == ["05:00:00", "05:00:00", "21:00:00"]
