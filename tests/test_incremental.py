"""The incrementally kept spot table equals a full build after every delivery."""

from __future__ import annotations

import dataclasses
import os

import compare
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from spotwise import schemas
from spotwise.plans import jobs
from spotwise.plans.incremental import IncrementalMart
from spotwise.plans.pipeline import SpotsPipeline, pipeline_for
from spotwise.sources.feeds import FeedPaths
from spotwise.sources.tables import TableStore


def rows(df):
    return compare.spark_rows(df.select(*schemas.names(schemas.MART)))


def cut_feeds(spark, folder, target, keep):
    """A copy of the tables in ``folder`` holding only the deliveries in ``keep``."""
    paths = FeedPaths.in_folder(folder)
    for market, name in [("BRASIL", "feed_brasil"), ("MEXICO", "feed_mexico")]:
        raw = paths.raw(spark, market)
        ids = [d for m, d in keep if m == market]
        raw.where(F.col("archivo_fuente").isin(ids)).write.parquet(f"{target}/{name}.parquet")
    for name, schema in [("ref_canales", schemas.REF_CANALES), ("ref_marcas", schemas.REF_MARCAS)]:
        spark.read.schema(schema).parquet(f"{folder}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    spark.read.schema(schemas.FEED_LINES).parquet(f"{folder}/feed_lines.parquet").write.parquet(
        f"{target}/feed_lines.parquet"
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_final_table_equals_full_build(spark, folder):
    full = rows(jobs.build_spots_mart(spark, data_dir(folder)))
    incremental = rows(jobs.refresh_mart_incremental(spark, data_dir(folder)))
    assert compare.diff_bags(incremental, full) is None
    again = rows(jobs.refresh_mart_incremental(spark, data_dir(folder)))
    assert compare.diff_bags(again, full) is None


def test_each_step_and_a_restart(spark, scratch_dir):
    folder = data_dir("sf0.01")
    mart = IncrementalMart(spark, FeedPaths.in_folder(folder), f"{scratch_dir}/incremental_steps")
    counts = mart.arrived()
    arrived = list(counts)
    journal = []
    # Apply the first three deliveries, as a run that then stops.
    for i, (market, delivery) in enumerate(arrived[:3]):
        journal.append(mart.apply(market, delivery, counts[market, delivery], journal))
        cut = f"{scratch_dir}/cut_{i}"
        cut_feeds(spark, folder, cut, arrived[: i + 1])
        expected = rows(pipeline_for(spark, cut, fresh=True).mart())
        assert compare.diff_bags(rows(mart.table(journal)), expected) is None
    # A new run resumes at the fourth delivery and applies each remaining one once.
    resumed = IncrementalMart(spark, FeedPaths.in_folder(folder), f"{scratch_dir}/incremental_steps")
    final = rows(resumed.refresh())
    applied = [(r["mercado"], r["archivo_fuente"]) for r in resumed.journal()]
    assert sorted(applied) == sorted(arrived)
    assert compare.diff_bags(final, rows(jobs.build_spots_mart(spark, folder))) is None


def test_a_run_writes_the_table_once(spark, scratch_dir):
    paths, root = FeedPaths.in_folder(data_dir("sf0.001")), f"{scratch_dir}/incremental_once"
    mart = IncrementalMart(spark, paths, root)
    (first, n), *others = mart.arrived().items()
    # A run that stops after its first delivery leaves a table that can be read.
    stopped = rows(mart.table([mart.apply(*first, n, [], write_table=False)]))
    written = rows(IncrementalMart(spark, paths, f"{root}_written").table([mart.apply(*first, n, [])]))
    assert stopped and compare.diff_bags(stopped, written) is None
    before = len(mart.journal())
    mart.refresh()
    assert [r["mart_path"] is not None for r in mart.journal()[before:]] == [False] * (len(others) - 1) + [True]


def test_a_delivery_that_grows_is_applied_again(spark, scratch_dir):
    given, grown = FeedPaths.in_folder(data_dir("sf0.001")), f"{scratch_dir}/grown_feed"
    raw = given.raw(spark, "BRASIL")
    newest = raw.agg(F.max("archivo_fuente")).first()[0]
    late = (F.col("archivo_fuente") == newest) & (F.crc32("hora") % 3 == 0)
    raw.where(~F.coalesce(late, F.lit(False))).write.parquet(grown)
    paths = dataclasses.replace(given, feed_brasil=grown)
    mart = IncrementalMart(spark, paths, f"{scratch_dir}/incremental_grown")
    before, applied = rows(mart.refresh()), len(mart.journal())
    raw.where(late).write.mode("append").parquet(grown)
    after = rows(mart.refresh())
    full = rows(SpotsPipeline(spark, given, TableStore(spark, f"{scratch_dir}/full_grown")).mart())
    assert compare.diff_bags(after, full) is None and compare.diff_bags(before, full) is not None
    assert len(mart.journal()) == applied + 1
    mart.refresh()
    assert len(mart.journal()) == applied + 1


def test_edited_dictionaries_reach_the_table(spark, scratch_dir):
    folder, copy = data_dir("sf0.001"), f"{scratch_dir}/edited_names"
    paths = FeedPaths.in_folder(folder)
    mart = IncrementalMart(spark, paths, f"{scratch_dir}/incremental_names")
    mart.refresh()
    brands = spark.read.schema(schemas.REF_MARCAS).parquet(paths.ref_marcas)
    brands.withColumn("marca_comercial", F.concat(F.lit("New "), "marca_comercial")).write.parquet(f"{copy}/ref_marcas.parquet")
    channels = spark.read.schema(schemas.REF_CANALES).parquet(paths.ref_canales)
    channels.withColumn("grupo_canal", F.lit("New group")).write.parquet(f"{copy}/ref_canales.parquet")
    edited = dataclasses.replace(paths, ref_marcas=f"{copy}/ref_marcas.parquet", ref_canales=f"{copy}/ref_canales.parquet")
    after = IncrementalMart(spark, edited, f"{scratch_dir}/incremental_names").refresh()
    assert after.where(F.col("marca_comercial").startswith("New ")).count() > 0
    full = SpotsPipeline(spark, edited, TableStore(spark, f"{scratch_dir}/full_names")).mart()
    assert compare.diff_bags(rows(after), rows(full)) is None


def test_an_unreadable_journal_is_an_error(spark, scratch_dir):
    mart = IncrementalMart(spark, FeedPaths.in_folder(data_dir("sf0.001")), f"{scratch_dir}/broken_journal")
    os.makedirs(mart.journal_path)
    with open(f"{mart.journal_path}/part-0.parquet", "w") as file:
        file.write("not a table; made up for the test")
    with pytest.raises(Exception, match="part-0"):
        mart.journal()
