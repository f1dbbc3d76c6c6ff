"""Approximate dashboard figures stay inside their error bounds of the exact answer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from spotwise.operators import metrics
from spotwise.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_brands_within_five_percent(spark, folder):
    got = {(r.mercado, r.fecha_emision): r for r in jobs.approx_distinct_brands(spark, data_dir(folder)).collect()}
    valid = jobs._valid(spark, data_dir(folder))
    exact = valid.groupBy("mercado", "fecha_emision").agg(
        F.count_distinct("marca_comercial").alias("n"), F.count(F.lit(1)).alias("spots")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        est = got[(r.mercado, r.fecha_emision)]
        assert est.spots == r.spots
        assert abs(est.brands_estimate - r.n) <= 0.05 * r.n
        assert (est.brands_estimate == 0) == (r.n == 0)


def test_distinct_brands_many_values(spark):
    day = dt.date(2025, 6, 1)
    rows = [("BRASIL", day, f"brand {i % 5000}") for i in range(40000)] + [("MEXICO", None, None)]
    df = spark.createDataFrame(rows, "mercado string, fecha_emision date, marca_comercial string")
    got = {r.mercado: r for r in metrics.approx_distinct_brands(df).collect()}
    assert abs(got["BRASIL"].brands_estimate - 5000) <= 250
    assert got["BRASIL"].spots == 40000
    assert got["MEXICO"].brands_estimate == 0 and got["MEXICO"].spots == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_channels_bounds(spark, folder):
    valid = jobs._valid(spark, data_dir(folder))
    n = valid.count()
    exact = {r.canal_normalizado: r["count"] for r in valid.groupBy("canal_normalizado").count().collect()}
    got = {r.canal_normalizado: r.spots_estimate for r in jobs.approx_top_channels(spark, data_dir(folder)).collect()}
    for name, count in exact.items():
        if name is not None and count >= 0.01 * n:
            assert name in got
    for name, estimate in got.items():
        assert exact[name] >= 0.009 * n
        assert abs(estimate - exact[name]) <= 0.001 * n
